"""Picking current versions: results and what the scan reads."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from torquelens.operators.versions import latest_per_key
from torquelens.plans import sales
from torquelens.plans.profiling import _bin
from torquelens.sources.tables import SalesTables


def test_latest_version_keeps_nulls_of_the_winner(spark):
    rows = [("a", 1, "old", 5), ("a", 2, None, 6), ("b", None, "only", 7), ("c", None, "x", 1), ("c", 0, "y", 2)]
    table = spark.createDataFrame(rows, "k string, v int, t string, n int")
    for version in (F.col("v"), F.timestamp_seconds("v")):
        found = latest_per_key(table.withColumn("v", version), "k", "v").select("k", "t", "n").collect()
        assert sorted(map(tuple, found)) == [("a", None, 6), ("b", "only", 7), ("c", "y", 2)]


def test_reports_read_only_their_columns(spark, tiny_dir):
    report = sales.orders_by_quarter(SalesTables.load(spark, tiny_dir))
    plan = report._jdf.queryExecution().executedPlan().toString()
    (read,) = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert {c.split(":")[0] for c in read.split(",")} == {"order_id", "loaded_at", "quarter_number"}


def test_constant_column_falls_in_the_last_bin(spark):
    assert spark.range(1).select(_bin(F.lit(3.0), F.lit(3.0), F.lit(3.0), 10)).first()[0] == 10
