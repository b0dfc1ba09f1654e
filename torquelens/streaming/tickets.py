"""Streaming upkeep of the enriched ticket table from ticket and completion feeds.

Both feeds are read with ``readStream`` and unioned into one stream of
events; each micro-batch updates two state tables (one row per ticket, and
the latest model call per ticket and stage, a later call replacing an earlier
one whichever order they arrive in) and then re-derives the enriched rows of
just the tickets that the batch touched, upserting them into the enriched
table. Progress is saved in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torquelens.operators.metrics import upsert
from torquelens.operators.versions import latest_per_key
from torquelens.plans.tickets import ENRICHED_COLUMNS, TICKET_KEY, stage_fields, ticket_intake
from torquelens.sources.tables import SCHEMAS, table_path
from torquelens.streaming.orders import VersionedTable

EVENT_SCHEMA = T.StructType([
    T.StructField(TICKET_KEY, T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("support_ticket_text", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("stage", T.StringType()), T.StructField("completion", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("generated_at", T.TimestampType())])

ENRICHED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ENRICHED_COLUMNS])


def stream_enriched_tickets(spark: SparkSession, tickets_path: str, completions_path: str,
                            out_dir: str) -> DataFrame:
    """Run both feeds to the end of their input; return the enriched table."""
    tickets_state = VersionedTable(spark, f"{out_dir}/tickets", SCHEMAS["tickets"])
    calls_state = VersionedTable(spark, f"{out_dir}/calls", SCHEMAS["ticket_completions"])
    enriched = VersionedTable(spark, f"{out_dir}/enriched", ENRICHED_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        new_t = batch.where(F.col("kind") == "ticket").select(*SCHEMAS["tickets"].fieldNames())
        new_c = batch.where(F.col("kind") == "call").select(
            *SCHEMAS["ticket_completions"].fieldNames())
        t_old, c_old = tickets_state.read(before=batch_id), calls_state.read(before=batch_id)
        t_new = t_old.unionByName(new_t).dropDuplicates([TICKET_KEY])
        c_new = latest_per_key(c_old.unionByName(new_c), [TICKET_KEY, "stage"], "generated_at")
        tickets_state.write(t_new, batch_id)
        calls_state.write(c_new, batch_id)
        t_new, c_new = tickets_state.read(), calls_state.read()
        touched = batch.select(TICKET_KEY).distinct()
        intake = ticket_intake(t_new.join(touched, TICKET_KEY, "left_semi"))
        fields = stage_fields(c_new.join(touched, TICKET_KEY, "left_semi"))
        rows = intake.join(fields, TICKET_KEY, "left").select(*ENRICHED_COLUMNS)
        enriched.write(upsert(enriched.read(before=batch_id), rows, TICKET_KEY), batch_id)

    tick = (spark.readStream.schema(SCHEMAS["tickets"]).parquet(tickets_path)
                 .select(TICKET_KEY, F.lit("ticket").alias("kind"), "support_ticket_text",
                         "created_at", *[F.lit(None).cast(t).alias(n) for n, t in
                                         (("stage", "string"), ("completion", "string"),
                                          ("error", "string"), ("generated_at", "timestamp"))]))
    call = (spark.readStream.schema(SCHEMAS["ticket_completions"]).parquet(completions_path)
                 .select(TICKET_KEY, F.lit("call").alias("kind"),
                         F.lit(None).cast("string").alias("support_ticket_text"),
                         F.lit(None).cast("timestamp").alias("created_at"),
                         "stage", "completion", "error", "generated_at"))
    query = (tick.unionByName(call).writeStream.foreachBatch(each)
                 .option("checkpointLocation", f"{out_dir}/_checkpoint")
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return enriched.read()


def ticket_enrichment_stream_job(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    from torquelens.session import scratch_path
    return stream_enriched_tickets(spark, table_path(base_dir, "tickets") + "*",
                                   table_path(base_dir, "ticket_completions") + "*",
                                   out_dir or scratch_path(spark, "ticket_stream"))
