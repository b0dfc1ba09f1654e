"""Loading the raw order feed: current versions, quarantine, keyed upserts, audits.

The order feed arrives with exact repeats, later corrections (same order_id,
later loaded_at) and late rows. These jobs turn it into a clean current-orders
table and report on the feed's quality.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.operators.versions import latest_per_key
from torquelens.session import scratch_path
from torquelens.sources.keyed_table import KeyedTable
from torquelens.sources.tables import SCHEMAS, load_table, table_path

ORDER_COLUMNS = tuple(f.name for f in SCHEMAS["car_orders"].fields)
_DAY_MICROS = 86_400_000_000
BACKFILL_DAYS = 30


def utc_day(ts: F.Column | str) -> F.Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_MICROS).cast("int"))


# --------------------------------------------------------------------------- ingest


@dataclass
class IngestResult:
    current: DataFrame
    quarantine: DataFrame
    counts: dict


def quarantine_reasons(current: DataFrame, buyers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Current orders that fail validation, each with a ``reason`` text.

    Reasons, joined by '; ' when several apply: unknown customer, unknown
    product, missing quantity, missing price.
    """
    known_c = buyers.select("customer_id", F.lit(True).alias("__known_c")).distinct()
    known_p = vehicles.select("product_id", F.lit(True).alias("__known_p")).distinct()
    checked = (current.join(known_c, "customer_id", "left").join(known_p, "product_id", "left"))
    reason = F.concat_ws("; ",
                         F.when(F.col("__known_c").isNull(), F.lit("unknown customer_id")),
                         F.when(F.col("__known_p").isNull(), F.lit("unknown product_id")),
                         F.when(F.col("quantity").isNull(), F.lit("missing quantity")),
                         F.when(F.col("vehicle_price").isNull(), F.lit("missing vehicle_price")))
    return (checked.withColumn("reason", reason).where(F.col("reason") != "")
                   .select(*ORDER_COLUMNS, "reason"))


def ingest_orders(spark: SparkSession, orders_path: str, buyers: DataFrame, vehicles: DataFrame,
                  out_dir: str) -> IngestResult:
    """Load raw order files into ``out_dir/current`` and ``out_dir/quarantine``.

    The files are read with the declared order schema. The current table keeps
    one row per order_id (the latest ``loaded_at``) with values as read;
    failing rows are also written to the quarantine with a reason. Counts of
    rows read, kept, repeated and quarantined go to ``out_dir/counts.json``.
    """
    raw = spark.read.schema(SCHEMAS["car_orders"]).parquet(orders_path)
    current = latest_per_key(raw, "order_id", "loaded_at")
    current.write.mode("overwrite").parquet(f"{out_dir}/current")
    stored = spark.read.schema(SCHEMAS["car_orders"]).parquet(f"{out_dir}/current")
    quarantine_reasons(stored, buyers, vehicles).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    stats = raw.agg(F.count(F.lit(1)).alias("read")).first()
    distinct_rows = raw.distinct().count()
    counts = {"read": stats["read"], "kept": stored.count(),
              "repeated": stats["read"] - distinct_rows, "quarantined": quarantine.count()}
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(f"{out_dir}/counts")
    return IngestResult(stored, quarantine, counts)


def orders_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the order feed of ``base_dir`` into a fresh folder; return the current table."""
    out = scratch_path(spark, "orders_ingest")
    result = ingest_orders(spark, table_path(base_dir, "car_orders"),
                           load_table(spark, base_dir, "buyers"),
                           load_table(spark, base_dir, "vehicles"), out)
    return result.current


# --------------------------------------------------------------------------- upserts


def merge_latest(target: DataFrame, batch: DataFrame, key: str = "order_id",
                 version: str = "loaded_at") -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``: a row replaces the stored one
    only if its ``version`` is later; new keys are inserted.

    Merging is idempotent (applying the same batch again changes nothing) and
    the merge of several batches does not depend on their order.
    """
    return latest_per_key(target.unionByName(batch), key, version)


def apply_load_days(orders: DataFrame, target_dir: str, days_per_commit: int = 1,
                    stop_after: int | None = None) -> DataFrame:
    """Merge the order feed into a keyed table, load day by load day (UTC), and return the table.

    Days are applied in order. Each commit merges ``days_per_commit`` of them and
    records how many rows each had; a run that starts again goes on with the days
    that are missing or have got more rows since, so late arrivals of a day are
    not lost and nothing else is applied twice. One day a commit suits a daily
    run; a backfill of years is quicker with more. ``stop_after`` ends the run
    after so many commits. One number per load day reaches the driver.
    """
    table = KeyedTable(orders.sparkSession, target_dir, SCHEMAS["car_orders"], "order_id", "loaded_at")
    found = orders.groupBy(utc_day("loaded_at").alias("day")).agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()
    pending = [(r["day"], r["n"]) for r in found if table.applied.get(str(r["day"])) != r["n"]]
    for at in range(0, len(pending), days_per_commit)[:stop_after]:
        days = dict(pending[at:at + days_per_commit])
        start = dt.datetime.combine(min(days), dt.time(), dt.UTC)
        end = dt.datetime.combine(max(days), dt.time(), dt.UTC) + dt.timedelta(days=1)
        batch = orders.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
        table.merge(batch, {str(day): n for day, n in days.items()})
    return table.read()


def orders_upsert_batches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the whole order feed into a new keyed table, a month of load days a commit; return the table."""
    return apply_load_days(load_table(spark, base_dir, "car_orders"), scratch_path(spark, "orders_upsert"), BACKFILL_DAYS)


# --------------------------------------------------------------------------- checks


def order_reference_check(orders: DataFrame, buyers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Current orders whose customer or vehicle does not exist, with a flag for each."""
    cur = latest_per_key(orders, "order_id", "loaded_at").select(
        "order_id", "customer_id", "product_id")
    known_c = buyers.select("customer_id", F.lit(True).alias("__c")).distinct()
    known_p = vehicles.select("product_id", F.lit(True).alias("__p")).distinct()
    flagged = (cur.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
                  .select("order_id", "customer_id", "product_id",
                          F.col("__c").isNull().alias("missing_customer"),
                          F.col("__p").isNull().alias("missing_product")))
    return flagged.where(F.col("missing_customer") | F.col("missing_product"))


def order_reference_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_reference_check(load_table(spark, base_dir, "car_orders"),
                                 load_table(spark, base_dir, "buyers"),
                                 load_table(spark, base_dir, "vehicles"))


ORDER_REFERENCE_CHECK_SQL = """
WITH cur AS (SELECT * FROM car_orders
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT order_id, customer_id, product_id,
  customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL) AS missing_customer,
  product_id NOT IN (SELECT product_id FROM vehicles WHERE product_id IS NOT NULL) AS missing_product
FROM cur
WHERE customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
   OR product_id NOT IN (SELECT product_id FROM vehicles WHERE product_id IS NOT NULL)
"""


def order_load_audit(orders: DataFrame) -> DataFrame:
    """Per UTC load day: rows read, exact repeats, corrections and late rows.

    Exact copies share every column, loaded_at included, so the feed is first
    reduced to its distinct rows with a copy count (one aggregate). A
    correction is a row whose order_id has a row loaded earlier; a late row
    was loaded more than 30 days after its order date. Every copy counts.
    """
    cols = list(orders.columns)
    distinct = orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    first_load = distinct.groupBy("order_id").agg(F.min("loaded_at").alias("__first"))
    rows = distinct.join(first_load, "order_id")
    day = utc_day("loaded_at")
    copies = F.col("__copies")
    return (rows.groupBy(day.alias("load_day"))
                .agg(F.sum(copies).cast("long").alias("rows_read"),
                     F.sum(copies - 1).cast("long").alias("repeated_rows"),
                     F.sum(F.when(F.col("loaded_at") > F.col("__first"), copies).otherwise(0))
                      .cast("long").alias("correction_rows"),
                     F.sum(F.when(F.datediff(day, F.col("order_date")) > 30, copies).otherwise(0))
                      .cast("long").alias("late_rows"))
                .orderBy("load_day"))


def order_load_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_load_audit(load_table(spark, base_dir, "car_orders"))


ORDER_LOAD_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM car_orders GROUP BY ALL),
f AS (SELECT *, min(loaded_at) OVER (PARTITION BY order_id) AS first_load FROM d)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_day, sum(copies)::BIGINT AS rows_read,
  sum(copies - 1)::BIGINT AS repeated_rows,
  sum(CASE WHEN loaded_at > first_load THEN copies ELSE 0 END)::BIGINT AS correction_rows,
  sum(CASE WHEN (loaded_at AT TIME ZONE 'UTC')::DATE - order_date > 30 THEN copies ELSE 0 END)::BIGINT
    AS late_rows
FROM f GROUP BY 1 ORDER BY 1
"""


# --------------------------------------------------------------------------- shapes

SHAPE_TABLES = ("vehicles", "buyers", "car_orders", "car_names", "car_specs", "vehicle_shapes",
                "signals", "digit_images", "tickets", "ticket_completions")


def table_shapes(spark: SparkSession, base_dir: str, names=SHAPE_TABLES) -> DataFrame:
    """Row and top-level column counts of each input table (one count job per table)."""
    parts = []
    for name in names:
        df = load_table(spark, base_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"), "row_count",
                               F.lit(len(df.columns)).alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {n}))::INTEGER AS column_count FROM {n}"
    for n in SHAPE_TABLES)
