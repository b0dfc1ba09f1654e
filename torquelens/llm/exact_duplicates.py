"""Exact duplicates by counting quotient filters.

A text's 64-bit fingerprint splits into a quotient, its leading bits, and a
remainder. Each task counts its fingerprints in a filter that keeps, for every
quotient, the sorted remainders and their counts. The runs of a quotient from
all filters merge into one without loss, since quotient and remainder together
are the whole fingerprint. Only texts whose fingerprint was counted more than
once are then compared, byte by byte; all others never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquelens.llm.storage import stored

RUN = 16_384  # fingerprints that a merged run holds on average
FILTER = 4_000_000  # fingerprints that one task's filter counts before it is handed on
WORD_BITS = 18  # the routing table has 2 ** WORD_BITS words of 64 bits at most
RUNS = "quotient long, remainders binary, counts binary"


def filter_runs(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Build a filter with ``bits`` quotient bits: (quotient, sorted remainders, their counts) for each run."""
    if len(fingerprints) == 0:
        return
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]])
    counts = np.add.reduceat(counts[order], first)
    fingerprints = fingerprints[first]
    low = np.uint64(64 - bits)
    quotients = fingerprints >> low if bits else np.zeros_like(fingerprints)
    remainders = fingerprints - (quotients << low) if bits else fingerprints
    ends = np.r_[np.flatnonzero(quotients[1:] != quotients[:-1]) + 1, len(quotients)]
    begin = 0
    for end in ends:
        yield int(quotients[begin]), remainders[begin:end], counts[begin:end]
        begin = end


def _as_batch(runs: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([q for q, _, _ in runs], pa.int64()), pa.array([r.tobytes() for _, r, _ in runs], pa.binary()),
         pa.array([c.tobytes() for _, _, c in runs], pa.binary())], ["quotient", "remainders", "counts"])


def repeated_fingerprints(rows: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Fingerprints (64-bit, not null) that occur more than once, with their count: (fingerprint, n)."""
    bits = max(0, int(rows.count() // RUN).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def emptied() -> Iterator[pa.RecordBatch]:
            seen = np.concatenate(held) if held else np.zeros(0, np.uint64)
            runs = list(filter_runs(seen, np.ones(len(seen), np.uint64), bits))
            for at in range(0, len(runs), 10_000):
                yield _as_batch(runs[at:at + 10_000])
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            size += len(held[-1])
            if size >= FILTER:
                yield from emptied()
                held, size = [], 0
        yield from emptied()

    def merge(runs: pa.Table) -> pa.Table:
        quotient = np.uint64(runs.column("quotient")[0].as_py())
        remainders = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in runs.column("remainders")])
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in runs.column("counts")])
        _, remainders, counts = next(filter_runs(remainders, counts, 0))
        again = counts > 1
        whole = remainders[again] | (quotient << np.uint64(64 - bits) if bits else np.uint64(0))
        return pa.table({"fingerprint": whole.view(np.int64), "n": counts[again].view(np.int64)})

    return (rows.select(column).mapInArrow(count, RUNS).groupBy("quotient")
            .applyInArrow(merge, "fingerprint long, n long"))


def _word(fingerprint: str) -> Column:
    return F.shiftrightunsigned(fingerprint, 64 - WORD_BITS)


def _bit(fingerprint: str) -> Column:
    return F.shiftrightunsigned(fingerprint, 58 - WORD_BITS).bitwiseAND(F.lit(63)).cast("int")


def _routed(texts: DataFrame, suspects: DataFrame) -> DataFrame:
    """The texts whose range of fingerprints holds a suspect.

    The routing table has one bit for each range and 2 ** 18 rows at most,
    whatever the input, so it is safe to broadcast. Texts that it lets through
    needlessly differ from all others when they are compared.
    """
    words = (suspects.groupBy(_word("fingerprint").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit("fingerprint"))).alias("bits")))
    return (texts.withColumn("word", _word("fingerprint")).join(F.broadcast(words), "word")
            .where(F.getbit("bits", _bit("fingerprint")) == 1))


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group identical texts: (doc_id, keep_id, group_size, kept, text_sha256), one row per input row.

    ``keep_id`` is the largest id of the rows with the same text, and ``kept``
    marks the one row that stays. Texts are compared as they are; a null text
    counts as empty. A null id is smaller than all others, so ``keep_id`` is
    null only where no row of a group has an id. If rows repeat an id together
    with its text, one of them stays. An empty table gives no rows. Other
    columns of the input are ignored, whatever their names.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "fingerprint",
                               F.sha2("text", 256).alias("text_sha256")), "fingerprints")
    suspects = stored(repeated_fingerprints(rows), "repeated-fingerprints")
    # Grouping by the text itself compares all bytes; equal texts of a task combine before they move.
    groups = stored(_routed(texts, suspects).groupBy("fingerprint", "text")
                    .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
                    .where("group_size > 1")
                    .select(F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id"), "equal-texts")
    largest = groups.withColumnRenamed("text_sha256", "digest")
    keepers = (rows.join(largest, (F.col("text_sha256") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy("text_sha256", "group_size", "keep_id").agg(F.min("row").alias("keep_row")))
    keepers = stored(keepers, "kept-rows")
    single = F.col("group_size").isNull()
    return (rows.join(keepers, "text_sha256", "left")
            .select("doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (single | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256"))


def without_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; ids must be unique."""
    stays = exact_copies(documents, id_column, text_column).where("kept").select(F.col("doc_id").alias(id_column))
    return documents.join(stays, id_column, "left_semi")
