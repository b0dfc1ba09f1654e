"""Order versions against DuckDB, and reports reproduced as of a past moment."""

import datetime as dt

from pyspark.sql import functions as F

from oracle import assert_same_rows
from torquelens.plans import history, sales
from torquelens.sources.tables import SalesTables


def test_history_matches_sql(spark, tiny_dir):
    got = history.order_version_history_job(spark, tiny_dir)
    assert_same_rows(got, history.ORDER_VERSION_HISTORY_SQL, tiny_dir)
    assert got.where("version > 1 and size(changed) > 0").count() > 0


def test_reports_as_of_a_moment(spark, tiny_dir):
    tables = SalesTables.load(spark, tiny_dir)
    versions = history.order_version_history(tables.orders).cache()
    for moment in (dt.datetime(2019, 6, 1), dt.datetime(2021, 3, 5, 12), dt.datetime(2030, 1, 1)):
        known = tables.orders.where(F.col("loaded_at") <= F.lit(moment))  # what the feed had delivered by then
        then = SalesTables(history.orders_as_of(versions, moment), tables.buyers, tables.vehicles)
        wanted = sales.feedback_mix(SalesTables(known, tables.buyers, tables.vehicles)).collect()
        assert wanted and sales.feedback_mix(then).collect() == wanted
        assert then.orders.count() == then.orders.select("order_id").distinct().count()
