"""Support-ticket enrichment: intake, prompts, model calls, parsing and reports.

Tickets pass through four model stages (category, tags, priority with an ETA,
and a reply draft). Each stage builds a prompt from the ticket and the earlier
stages' fields, calls the caller's model through :func:`generate`, and parses
the completion with column expressions, so only the model call leaves the JVM.
Recorded completions (one row per model call, retries included) can be parsed
and assembled without a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.functions.completions import completion_fields, normalize_eta, strip_reply, trim_completion
from torquelens.functions.text import strip_ws, truncate_text
from torquelens.operators.generation import Backend, generate
from torquelens.operators.ordinal import dense_ordinal
from torquelens.operators.versions import latest_per_key
from torquelens.session import materialize, scratch_path
from torquelens.sources.tables import SCHEMAS, load_table

JSON_STAGES = ("category", "tags", "priority")
STAGES = JSON_STAGES + ("response",)
TICKET_KEY = "support_tick_id"

# Instructions for the four model stages; each asks for one JSON object
# (the reply stage asks for plain text).
CATEGORY_INSTRUCTION = ("Classify the support ticket below into one category. Answer with one "
                        'JSON object and nothing else, in the form {"Category": "<category>"}.')
TAGS_INSTRUCTION = ("List up to four short tags for the support ticket below, given its "
                    'category. Answer with one JSON object: {"tags": "<tag1, tag2, ...>"}.')
PRIORITY_INSTRUCTION = ("Give the priority (High, Medium or Low) and an estimated time to "
                        "resolve the support ticket below, given its category and tags. Answer "
                        'with one JSON object: {"priority": "<priority>", "ETA": "<time>"}.')
REPLY_INSTRUCTION = ("Write a short, polite reply to the customer who sent the support ticket "
                     "below, using its category, tags, priority and ETA.")
RECOMMEND_INSTRUCTION = ("Read the support tickets below and give up to four recommendations "
                         "for improving the service, one per line.")
ANSWER_CUE = "Answer:"


def build_prompts(df: DataFrame, instruction: str, fields: dict[str, str],
                  out: str = "prompt") -> DataFrame:
    """Prompt per row: the instruction, one labelled line per field, and the answer cue.

    Null fields print as empty text, so no prompt is ever null.
    """
    parts = [F.lit(instruction)]
    for label, col in fields.items():
        parts.append(F.concat(F.lit(f"{label}: "), F.coalesce(F.col(col), F.lit(""))))
    parts.append(F.lit(ANSWER_CUE))
    return df.withColumn(out, F.concat_ws("\n", *parts))


# --------------------------------------------------------------------------- intake


def ticket_intake(tickets: DataFrame) -> DataFrame:
    """One row per ticket: stripped text, a blank flag and the creation time."""
    one = tickets.dropDuplicates([TICKET_KEY])
    text = strip_ws("support_ticket_text")
    return one.select(TICKET_KEY, text.alias("text"),
                      (text.isNull() | (text == "")).alias("is_blank"), "created_at")


def ticket_intake_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_intake(load_table(spark, base_dir, "tickets"))


TICKET_INTAKE_SQL = r"""
SELECT DISTINCT support_tick_id,
  regexp_replace(support_ticket_text, '^\s+|\s+$', '', 'g') AS text,
  coalesce(regexp_replace(support_ticket_text, '^\s+|\s+$', '', 'g') = '', true) AS is_blank,
  created_at
FROM tickets
"""


def ticket_prompts(tickets: DataFrame) -> DataFrame:
    """The category prompt of every non-blank ticket."""
    intake = ticket_intake(tickets).where(~F.col("is_blank"))
    return build_prompts(intake, CATEGORY_INSTRUCTION, {"Support ticket": "text"}).select(
        TICKET_KEY, "prompt")


def ticket_prompts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_prompts(load_table(spark, base_dir, "tickets"))


def ticket_digest(tickets: DataFrame, per_chunk: int = 100, max_chars: int = 200) -> DataFrame:
    """Bounded digests of all non-blank tickets, in id order, ``per_chunk`` tickets each.

    Each line is 'id: text' with the text cut to ``max_chars`` characters
    ('...' marks a cut). Tickets are numbered with a distributed dense
    ordinal, so each digest gathers at most ``per_chunk`` lines.
    """
    intake = ticket_intake(tickets).where(~F.col("is_blank"))
    numbered = dense_ordinal(intake, TICKET_KEY, "n")
    lines = numbered.select(
        (F.col("n") / per_chunk).cast("int").alias("chunk"), "n", TICKET_KEY,
        F.concat(F.col(TICKET_KEY), F.lit(": "), truncate_text("text", max_chars)).alias("line"))
    grouped = lines.groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("n", TICKET_KEY, "line"))).alias("items"))
    return grouped.select(
        "chunk", F.col("items")[0][TICKET_KEY].alias("first_id"),
        F.element_at("items", -1)[TICKET_KEY].alias("last_id"),
        F.size("items").alias("tickets"),
        F.array_join(F.transform("items", lambda x: x["line"]), "\n").alias("digest")
    ).orderBy("chunk")


def ticket_digest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_digest(load_table(spark, base_dir, "tickets"))


TICKET_DIGEST_SQL = r"""
WITH i AS (SELECT DISTINCT support_tick_id,
             regexp_replace(support_ticket_text, '^\s+|\s+$', '', 'g') AS text FROM tickets),
n AS (SELECT *, row_number() OVER (ORDER BY support_tick_id) - 1 AS n FROM i
      WHERE coalesce(text <> '', false)),
l AS (SELECT (n // 100)::INTEGER AS chunk, n, support_tick_id,
        support_tick_id || ': ' || CASE WHEN length(text) > 200 THEN substr(text, 1, 200) || '...'
                                        ELSE text END AS line FROM n)
SELECT chunk, first(support_tick_id ORDER BY n) AS first_id, last(support_tick_id ORDER BY n) AS last_id,
  count(*)::INTEGER AS tickets, string_agg(line, chr(10) ORDER BY n) AS digest
FROM l GROUP BY chunk ORDER BY chunk
"""


# --------------------------------------------------------------------------- recorded completions


def latest_calls(completions: DataFrame) -> DataFrame:
    """The current model call of each ticket and stage (the latest ``generated_at``)."""
    return latest_per_key(completions, [TICKET_KEY, "stage"], "generated_at")


def extract_fields(df: DataFrame, col: str = "completion") -> DataFrame:
    """Add parse_ok, category, tags, priority and eta parsed from a completion column."""
    parsed = df.withColumn("parsed", completion_fields(F.col(col)))
    return parsed.select(*df.columns, "parsed.parse_ok", F.col("parsed.Category").alias("category"), "parsed.tags",
                         "parsed.priority", F.col("parsed.ETA").alias("eta"))


def completion_extract(completions: DataFrame) -> DataFrame:
    """Repair and parse the current JSON completion of each ticket and stage."""
    cur = latest_calls(completions.where(F.col("stage").isin(*JSON_STAGES)))
    return extract_fields(cur).select(TICKET_KEY, "stage", F.col("completion").alias("raw"),
                                      "parse_ok", "category", "tags", "priority", "eta")


def completion_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return completion_extract(load_table(spark, base_dir, "ticket_completions"))


def eta_normalize(completions: DataFrame) -> DataFrame:
    """Normalized day label of each ticket's current ETA."""
    pri = completion_extract(completions).where(F.col("stage") == "priority")
    return pri.select(TICKET_KEY, "eta", normalize_eta(F.col("eta")).alias("eta_days"))


def eta_normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return eta_normalize(load_table(spark, base_dir, "ticket_completions"))


def reply_cleanup(completions: DataFrame) -> DataFrame:
    """Each ticket's current reply draft without leading colons and white space."""
    cur = latest_calls(completions.where(F.col("stage") == "response"))
    return cur.select(TICKET_KEY, strip_reply(F.col("completion")).alias("response"), "error")


def reply_cleanup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_cleanup(load_table(spark, base_dir, "ticket_completions"))


REPLY_CLEANUP_SQL = r"""
SELECT support_tick_id, regexp_replace(completion, '^[:\s]+', '') AS response, error
FROM ticket_completions WHERE stage = 'response'
QUALIFY row_number() OVER (PARTITION BY support_tick_id ORDER BY generated_at DESC) = 1
"""


def stage_fields(completions: DataFrame) -> DataFrame:
    """One row per ticket with the parsed fields of its current call of every stage.

    A single aggregate keyed by ticket picks each stage's latest call (max of
    a (generated_at, completion) struct per stage), so the four stages need
    one shuffle rather than one join each.
    """
    per_stage = [F.max(F.when(F.col("stage") == s, F.struct("generated_at", "completion")))
                 .alias(s) for s in STAGES]
    latest = completions.groupBy(TICKET_KEY).agg(*per_stage)
    parsed = latest.select(TICKET_KEY, *[completion_fields(F.col(f"{s}.completion")).alias(s) for s in JSON_STAGES],
                           strip_reply(F.col("response.completion")).alias("response"))
    out = parsed.select(TICKET_KEY, F.col("category.Category").alias("category"), F.col("tags.tags").alias("tags"),
                        F.col("priority.priority").alias("priority"), F.col("priority.ETA").alias("eta"), "response")
    return out.withColumn("eta_days", normalize_eta(F.col("eta")))


ENRICHED_COLUMNS = (TICKET_KEY, "text", "category", "tags", "priority", "eta", "response",
                    "eta_days")


def ticket_enriched_table(tickets: DataFrame, completions: DataFrame) -> DataFrame:
    """Every received ticket with the parsed fields of all stages (nulls where missing)."""
    return (ticket_intake(tickets).join(stage_fields(completions), TICKET_KEY, "left")
            .select(*ENRICHED_COLUMNS))


def ticket_enriched_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the enriched table, and unparsed completions for review, to a new folder; return the table."""
    return write_enriched(load_table(spark, base_dir, "tickets"), load_table(spark, base_dir, "ticket_completions"),
                          scratch_path(spark, "tickets"))


def unparsed_completions(completions: DataFrame) -> DataFrame:
    """Current JSON-stage calls whose completion did not parse, with the raw text for review."""
    return completion_extract(completions).where(~F.col("parse_ok")).select(
        TICKET_KEY, "stage", "raw")


def write_enriched(tickets: DataFrame, completions: DataFrame, out_dir: str) -> DataFrame:
    """Write the enriched table and the unparsed completions; return the written table."""
    ticket_enriched_table(tickets, completions).write.mode("overwrite").parquet(
        f"{out_dir}/enriched")
    unparsed_completions(completions).write.mode("overwrite").parquet(f"{out_dir}/unparsed")
    return tickets.sparkSession.read.parquet(f"{out_dir}/enriched")


def ticket_resume_queue(tickets: DataFrame, completions: DataFrame) -> DataFrame:
    """Tickets whose enrichment is unfinished: the stage to resume at, why, and the calls made so far.

    Later prompts use earlier answers, so a ticket resumes at its first stage
    whose current call is missing, failed or, but for the reply, unparsed. One
    aggregate over the calls finds every stage's current one; blank tickets and
    calls without a ticket are left out.
    """
    of = {s: F.col("stage") == s for s in STAGES}
    calls = completions.groupBy(TICKET_KEY).agg(
        *[F.max(F.when(of[s], F.struct("generated_at", "completion", "error"))).alias(f"{s}_call") for s in STAGES],
        *[F.count_if(of[s]).alias(f"{s}_calls") for s in STAGES])
    waiting = (ticket_intake(tickets).where(~F.col("is_blank")).join(calls, TICKET_KEY, "left")
               .withColumns({f"{s}_fields": completion_fields(F.col(f"{s}_call.completion")) for s in JSON_STAGES}))

    def state(stage: str) -> F.Column:
        call = F.col(f"{stage}_call")
        unparsed = ~F.col(f"{stage}_fields.parse_ok") if stage in JSON_STAGES else F.lit(False)
        reason = F.when(call.isNull(), "missing").when(call["completion"].isNull(), "failed").when(unparsed, "unparsed")
        return F.when(reason.isNotNull(), F.struct(
            F.lit(stage).alias("next_stage"), reason.alias("reason"), call["error"].alias("error"),
            F.coalesce(f"{stage}_calls", F.lit(0)).cast("long").alias("calls")))
    first = F.coalesce(*[state(s) for s in STAGES])
    return waiting.select(TICKET_KEY, first.alias("open")).where(F.col("open").isNotNull()).select(TICKET_KEY, "open.*")


def ticket_resume_queue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_resume_queue(load_table(spark, base_dir, "tickets"), load_table(spark, base_dir, "ticket_completions"))


DISTRIBUTION_FIELDS = ("category", "tags", "priority", "eta", "eta_days")


def ticket_distributions(enriched: DataFrame) -> DataFrame:
    """Ticket counts per field and distinct non-null value of that field."""
    long = enriched.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in DISTRIBUTION_FIELDS])))
    return (long.where(F.col("value").isNotNull()).groupBy("field", "value")
                .agg(F.count(F.lit(1)).alias("tickets")))


def ticket_distributions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_distributions(ticket_enriched_table_job(spark, base_dir))


def eta_by_category(enriched: DataFrame) -> DataFrame:
    """Ticket counts per category and normalized ETA."""
    return (enriched.where(F.col("category").isNotNull() & F.col("eta_days").isNotNull())
                    .groupBy("category", "eta_days").agg(F.count(F.lit(1)).alias("tickets")))


def eta_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return eta_by_category(ticket_enriched_table_job(spark, base_dir))


# --------------------------------------------------------------------------- model stages


def stage_prompts(df: DataFrame, stage: str) -> DataFrame:
    """Add the ``prompt`` of a stage, built from the ticket's text and the fields of the stages before."""
    fields = {"Support ticket": "text", "Category": "category", "Tags": "tags", "Priority": "priority", "ETA": "eta"}
    instruction, known = {"category": (CATEGORY_INSTRUCTION, 1), "tags": (TAGS_INSTRUCTION, 2),
                          "priority": (PRIORITY_INSTRUCTION, 3), "response": (REPLY_INSTRUCTION, 5)}[stage]
    return build_prompts(df, instruction, dict(list(fields.items())[:known]))


def _call_stage(df: DataFrame, stage: str, backend: Backend, fields: dict[str, str], **kw) -> DataFrame:
    """Call the model and add the parsed fields; ``<stage>_call`` keeps the raw answer, its error and whether it parsed."""
    called = generate(stage_prompts(df, stage), "prompt", backend, **kw)
    if stage == "response":
        ok, parsed = F.col("completion").isNotNull(), {"response": strip_reply(strip_ws("completion"))}
    else:
        called = called.withColumn("parsed", completion_fields(trim_completion(F.col("completion"))))
        ok, parsed = F.col("parsed.parse_ok"), {v: F.col("parsed")[k] for k, v in fields.items()}
    return called.select(*df.columns, *[v.alias(k) for k, v in parsed.items()],
                         F.struct("completion", "error", ok.alias("parse_ok")).alias(f"{stage}_call"))


def categorize_tickets(df: DataFrame, backend: Backend, **kw) -> DataFrame:
    """Ask the model for each ticket's category (``text`` column in; ``category`` and ``category_call`` out)."""
    return _call_stage(df, "category", backend, {"Category": "category"}, **kw)


def tag_tickets(df: DataFrame, backend: Backend, **kw) -> DataFrame:
    """Ask the model for comma-separated tags from the text and category."""
    return _call_stage(df, "tags", backend, {"tags": "tags"}, **kw)


def prioritize_tickets(df: DataFrame, backend: Backend, **kw) -> DataFrame:
    """Ask the model for priority and ETA from the text, category and tags."""
    return _call_stage(df, "priority", backend, {"priority": "priority", "ETA": "eta"}, **kw)


def draft_replies(df: DataFrame, backend: Backend, **kw) -> DataFrame:
    """Ask the model for a reply draft from all earlier fields."""
    return _call_stage(df, "response", backend, {}, **kw)


def enrich_tickets(tickets: DataFrame, backend: Backend, **kw) -> DataFrame:
    """End to end: category, tags, priority, ETA, reply and normalized ETA per ticket.

    The stages are chained narrow transformations (no shuffle between them).
    Blank tickets skip the model and keep null fields. ``failed_stages`` names
    the stages whose call failed or gave no usable answer. Model output is not
    deterministic, so write the result before reuse; ``resume_enrichment`` keeps
    every call and repeats only what is unfinished.
    """
    intake = ticket_intake(tickets)
    blank = intake.where("is_blank").select(TICKET_KEY, "text")
    df = categorize_tickets(intake.where(~F.col("is_blank")).select(TICKET_KEY, "text"), backend, **kw)
    df = tag_tickets(df, backend, **kw)
    df = prioritize_tickets(df, backend, **kw)
    df = draft_replies(df, backend, **kw)
    failed = F.array_compact(F.array(*[F.when(~F.col(f"{s}_call.parse_ok"), F.lit(s)) for s in STAGES]))
    enriched = df.withColumn("eta_days", normalize_eta(F.col("eta"))).select(*ENRICHED_COLUMNS, failed.alias("failed_stages"))
    return enriched.unionByName(blank, allowMissingColumns=True)


def resume_enrichment(tickets: DataFrame, calls_dir: str, backend: Backend, **kw) -> DataFrame:
    """Finish the enrichment of all tickets, calling the model only where an answer is missing.

    ``calls_dir`` holds every model call so far, as rows of ticket_completions;
    it may not exist yet. Stage by stage, the tickets that wait there are sent to
    the model and their calls are appended, so a run that stops loses at most
    the stage it was in. Returns the enriched table; tickets whose calls failed
    again stay in ``ticket_resume_queue`` for the next run.
    """
    spark = tickets.sparkSession
    schema = SCHEMAS["ticket_completions"]
    spark.createDataFrame([], schema).write.mode("append").parquet(calls_dir)
    for stage in STAGES:
        calls = spark.read.schema(schema).parquet(calls_dir)
        waiting = ticket_resume_queue(tickets, calls).where(F.col("next_stage") == stage).select(TICKET_KEY)
        known = ticket_enriched_table(tickets, calls).join(waiting, TICKET_KEY, "left_semi")
        answers = generate(stage_prompts(known, stage).select(TICKET_KEY, "prompt"), "prompt", backend, **kw)
        answers.select(TICKET_KEY, F.lit(stage).alias("stage"), "completion", "error",
                       F.current_timestamp().alias("generated_at")).write.mode("append").parquet(calls_dir)
    return ticket_enriched_table(tickets, spark.read.schema(schema).parquet(calls_dir))


def whole_ticket_digests(tickets: DataFrame, per_chunk: int = 100, piece_chars: int = 200) -> DataFrame:
    """Bounded digests that together hold the whole text of every non-blank ticket, in id order.

    Texts are dealt out in pieces of ``piece_chars`` characters, ``per_chunk``
    of them a digest. Pieces of one ticket that meet in a digest are joined
    again; a ticket that goes on in the next digest has its id there too.
    """
    intake = ticket_intake(tickets).where(~F.col("is_blank"))
    pieces = intake.select(TICKET_KEY, F.posexplode(F.regexp_extract_all(
        "text", F.lit(rf"(?s).{{1,{piece_chars}}}"), F.lit(0))).alias("part", "piece"))
    numbered = dense_ordinal(pieces.withColumn("place", F.struct(TICKET_KEY, "part")), "place", "n")
    grouped = numbered.groupBy((F.col("n") / per_chunk).cast("int").alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("n", TICKET_KEY, "part", "piece"))).alias("items"))
    label = lambda x, i: (F.when(i == 0, F.concat(x[TICKET_KEY], F.lit(": ")))
                          .when(x["part"] == 0, F.concat(F.lit("\n"), x[TICKET_KEY], F.lit(": "))).otherwise(""))
    return grouped.select("chunk", F.array_join(F.transform(
        "items", lambda x, i: F.concat(label(x, i), x["piece"])), "").alias("digest"))


def recommend_from_digests(digests: DataFrame, backend: Backend, fan_in: int = 8,
                           **kw) -> DataFrame:
    """Ask the model for up to four recommendations from digests of all tickets.

    Each digest (a bounded chunk) is summarised first; summaries are then
    grouped ``fan_in`` at a time and summarised again, round after round,
    until one row is left. No prompt ever holds more than ``fan_in`` answers. A
    failed model call fails the job: its tickets would be missing from the answer.
    """
    level = 0
    cur = digests.select(F.col("chunk").cast("long").alias("part"), F.col("digest").alias("text"))
    while True:
        asked = generate(build_prompts(cur, RECOMMEND_INSTRUCTION, {"Tickets": "text"}),
                         "prompt", backend, **kw)
        asked = materialize(asked.select("part", "completion", "error"))
        failed = asked.where(F.col("error").isNotNull()).first()
        if failed:
            raise RuntimeError(f"no recommendations for part {failed['part']}: {failed['error']}")
        answers = asked.select("part", F.coalesce(strip_ws("completion"), F.lit("")).alias("text"))
        level += 1
        if cur.count() <= 1:
            return answers.select(F.lit(level).alias("rounds"),
                                  F.col("text").alias("recommendations"))
        cur = (answers.groupBy((F.col("part") / fan_in).cast("long").alias("part"))
                      .agg(F.array_join(F.transform(
                          F.sort_array(F.collect_list(F.struct("part", "text"))),
                          lambda x: x["text"]), "\n").alias("text")))
        cur = materialize(cur)
