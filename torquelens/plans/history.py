"""Order versions through time: what was known of each order at any moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from torquelens.sources.tables import SCHEMAS, load_table

ORDER_COLUMNS = tuple(SCHEMAS["car_orders"].fieldNames())
VALUE_COLUMNS = tuple(c for c in ORDER_COLUMNS if c not in ("order_id", "loaded_at"))


def order_version_history(orders: DataFrame) -> DataFrame:
    """Every version of every order, with the time it was valid and what it changed.

    A version is valid from its load until the load of the next one
    (``valid_to``, null for the current one). ``changed`` lists the columns that
    differ from the version before. Exact repeats count once.
    """
    versions = Window.partitionBy("order_id").orderBy("valid_from")
    rows = orders.dropDuplicates(["order_id", "loaded_at"]).withColumnRenamed("loaded_at", "valid_from")
    before = F.lag(F.struct(*VALUE_COLUMNS)).over(versions)
    changed = F.array_compact(F.array(*[
        F.when(F.col("before").isNotNull() & ~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in VALUE_COLUMNS]))
    return (rows.withColumns({"version": F.row_number().over(versions), "valid_to": F.lead("valid_from").over(versions),
                              "before": before})
            .select("order_id", "version", "valid_from", "valid_to", changed.alias("changed"), *VALUE_COLUMNS))


def orders_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The orders as they were known at ``moment``, with the columns of the order feed, so that any report can run on them."""
    valid = (F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return history.where(valid).withColumnRenamed("valid_from", "loaded_at").select(*ORDER_COLUMNS)


def order_version_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_version_history(load_table(spark, base_dir, "car_orders"))


ORDER_VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM car_orders),
v AS (SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
        {", ".join(f"lag({c}) OVER w AS was_{c}" for c in VALUE_COLUMNS)}
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at))
SELECT order_id, version::INTEGER AS version, loaded_at AS valid_from, valid_to,
  CASE WHEN version = 1 THEN [] ELSE list_filter([{", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM was_{c} THEN '{c}' END" for c in VALUE_COLUMNS)}], lambda x: x IS NOT NULL) END AS changed,
  {", ".join(VALUE_COLUMNS)}
FROM v
"""
