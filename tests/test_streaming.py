"""Streaming jobs reach the batch results, across several micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from torquelens.plans import tickets as tk
from torquelens.sources.tables import load_table
from torquelens.streaming import tickets as st

CURRENT_SQL = """SELECT * FROM car_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1"""


DAILY_SQL = f"""SELECT order_date, count(*) AS orders,
  coalesce(sum(quantity * vehicle_price), 0)::DECIMAL(38,2) AS revenue FROM ({CURRENT_SQL}) GROUP BY order_date"""


def _land(df, folder, col, parts, upto):
    """Write rows into ``parts`` files by ``col`` quantile, the first ``upto`` of them."""
    ts = df.select(F.unix_micros(col).alias("__t"), *df.columns)
    qs = ts.approxQuantile("__t", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + qs + [float("inf")]
    for i in range(upto):
        part = ts.where((F.col("__t") > edges[i]) & (F.col("__t") <= edges[i + 1])).drop("__t")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))


def _glob(folder):
    return os.path.join(folder, "part*", "*.parquet")


def test_ticket_stream_equals_batch_table(spark, sf_dir, work_dir):
    t = load_table(spark, sf_dir, "tickets")
    c = load_table(spark, sf_dir, "ticket_completions")
    tl, cl = os.path.join(work_dir, "t"), os.path.join(work_dir, "c")
    out = os.path.join(work_dir, "out")
    _land(t, tl, "created_at", 3, 2)
    _land(c, cl, "generated_at", 3, 3)
    st.stream_enriched_tickets(spark, _glob(tl), _glob(cl), out)
    _land(t, tl, "created_at", 3, 3)
    got = st.stream_enriched_tickets(spark, _glob(tl), _glob(cl), out)
    want = tk.ticket_enriched_table(t, c)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
