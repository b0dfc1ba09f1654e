"""Removal of passages that occur elsewhere in the corpus, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquelens.llm.arrays import mix, pieces, text_buffers
from torquelens.llm.storage import stored
from torquelens.session import ship_package

LENGTH = 200
GRAM = 32
PIECE = 250_000
BLOCK = 250_000
HOT_GROUP = 2_000
_BASE = 0xD6E8FEB86659FD93
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_DOC = "doc struct<id:string,text:long>"


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on (a power of two), by doubling."""
    out, step, power = _CODES[data], 1, _BASE
    while step < size and len(out) > step:
        out = out[:-step] * np.uint64(power) + out[step:]
        step, power = 2 * step, power * power % (1 << 64)
    return mix(out)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The gram that stands for each string of ``length`` bytes: (hash, text, first start, starts, place).

    A string is represented by its gram with the smallest hash, so equal strings
    choose equal grams at equal places, and neighbouring strings mostly share
    one. Each row is a gram and the run of consecutive starts that choose it.
    """
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4
    hashes = gram_hashes(data, GRAM)
    bits = np.uint64(max(len(data), 2).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span, step = length - GRAM + 1, 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if span > step:
        least = np.minimum(least[:-(span - step)], least[span - step:])
    place = (least[:n] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(n), side="right") - 1
    inside = np.arange(n) + length <= offsets[text + 1]
    start = np.flatnonzero(inside)
    if not len(start):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4
    new = np.concatenate([[True], (np.diff(place[start]) != 0) | (np.diff(start) != 1)])
    first = start[new]
    runs = np.diff(np.append(np.flatnonzero(new), len(start)))
    return hashes[place[first]], text[first], first - offsets[text[first]], runs, place[first] - offsets[text[first]]


def _order(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Positions sorted by (high, low, position); both are smaller than their length + 2.

    Up to two million entries fit one integer each, which sorts much faster.
    """
    n = len(high)
    bits = (n + 2).bit_length()
    if 3 * bits > 63:
        return np.lexsort((low, high))
    return np.sort((high << 2 * bits) | (low << bits) | np.arange(n)) & ((1 << bits) - 1)


def repeated_starts(strings: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each string, which of its ``length``-byte substrings also start elsewhere in the list.

    The suffixes are sorted and their Burrows-Wheeler transform is expanded
    breadth-first: the interval of suffixes that begin with w gives, for each
    letter c before it, the interval of cw. The end of an interval of words of
    n + 1 letters, seen for the first time, is a common prefix of n. The search
    stops at ``length``, and what has no boundary by then is repeated.
    """
    sizes = np.array([len(s) for s in strings])
    total = int(sizes.sum()) + len(strings)
    letters = np.zeros(total, np.int64)
    stop = np.cumsum(sizes + 1) - 1
    body = np.ones(total, bool)
    body[stop] = False
    letters[body] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
    end = np.repeat(stop, sizes + 1)
    place = np.arange(total)

    packed = letters.copy()
    for k in range(1, 7):
        packed = packed * 257 + np.where(place + k <= end, letters[np.minimum(place + k, total - 1)], 0)
    rank, step = np.unique(packed, return_inverse=True)[1], 7
    while True:
        later = np.where(place + step <= end, rank[np.minimum(place + step, total - 1)] + 1, 0)
        suffix = _order(rank, later)
        step *= 2
        if step > sizes.max(initial=0):
            break
        new = np.zeros(total, np.int64)
        new[suffix[1:]] = np.cumsum((np.diff(rank[suffix]) != 0) | (np.diff(later[suffix]) != 0))
        rank = new
    position = np.empty(total, np.int64)
    position[suffix] = place

    before = np.where(suffix > 0, letters[suffix - 1], 0)
    to = position[suffix - 1]
    same = np.argsort(before.astype(np.uint16), kind="stable")
    match = before[same][1:] == before[same][:-1]
    following, previous = np.full(total, total), np.full(total, -1)
    following[same[:-1][match]] = same[1:][match]
    previous[same[1:][match]] = same[:-1][match]

    first = letters[suffix]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(first) != 0) | (first[1:] == 0)]))
    low, high = begins, np.append(begins[1:], total)
    boundary = np.zeros(total + 1, bool)
    boundary[0] = True
    for _ in range(length):
        fresh = ~boundary[high]
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
        boundary[high] = True
        width = high - low
        at = np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())
        real = before[at] > 0
        left = np.sort(to[at[real & (previous[at] < np.repeat(low, width))]])
        right = np.sort(to[at[real & (following[at] >= np.repeat(high, width))]])
        low, high = left, right + 1
    again = np.zeros(total, bool)
    again[suffix] = ~(boundary[:-1] & boundary[1:])
    again &= place + length <= end
    return [again[a:a + max(n - length + 1, 0)] for a, n in zip(stop - sizes, sizes)]


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def remove_repeats(documents: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it starts anywhere else too, in the same text or
    another; strings never cross texts and are judged on the input. Returns one
    row per input row: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes), kept (the remaining bytes, which may cut characters) and kept_sha256.
    Null texts are empty. ``length`` must be over 32.

    Each string is represented by its gram with the smallest hash, so repeated
    strings share a gram, and about one gram in 85 bytes is looked up across the
    corpus. Where the bytes around a shared gram are equal as a whole, all
    strings in them are repeated. Different surroundings of one gram are
    compared by expanding their Burrows-Wheeler transform, in blocks of about a
    quarter megabyte. A gram with thousands of different surroundings is compared string
    by string instead, by aggregation, so no task gathers them.
    """
    spark = documents.sparkSession
    ship_package(spark)
    doc = F.struct(F.col(doc_id).cast("string").alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text")).alias("doc")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for lo, hi in pieces(offsets, PIECE):
                gram, row, start, runs, place = anchors(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(lo + row)), pa.array(gram.view(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in (start, runs, place - start))],
                    ["doc", "gram", "start", "runs", "place"])

    grams = stored(documents.select(doc, F.col(text)).mapInArrow(
        find, f"{_DOC}, gram long, start int, runs int, place int"), "grams")
    shared = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    per_doc = (grams.join(shared, "gram").groupBy("doc")
               .agg(F.collect_list(F.struct("gram", "start", "runs", "place")).alias("grams")))
    named = documents.select(doc, F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    hit = F.col("grams").isNotNull()
    texts = stored(named.join(per_doc, "doc", "left").select(
        "doc", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "grams"), "texts")
    touched = texts.where(hit).dropDuplicates(["doc"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row in range(batch.num_rows):
                data = batch.column(1)[row].as_py().encode()
                for g in batch.column(2)[row].as_py():
                    around = data[g["start"]:g["start"] + g["runs"] + length - 1]
                    rows.append(row)
                    out.append((g["gram"], g["start"], g["runs"], g["place"], hashlib.md5(around + bytes([g["place"] % 256])).digest()))
            if rows:
                gram, start, runs, place, key = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(gram), *(pa.array(x, pa.int32()) for x in (start, runs, place)),
                     pa.array(key, pa.binary())], ["doc", "gram", "start", "runs", "place", "around"])

    around = stored(touched.select("doc", "text", "grams").mapInArrow(
        surround, f"{_DOC}, gram long, start int, runs int, place int, around binary"), "surroundings")
    kinds = stored(around.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "runs")).alias("at")), "kinds")
    copies = around.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"], "left_semi").select(
        "doc", "start", "runs")
    mixed = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    open_ = kinds.join(mixed, "gram").select("gram", "n", "kinds", "at.*")
    wanted = open_.groupBy("doc").agg(F.collect_list(F.struct("gram", "start", "runs", "n", "kinds")).alias("open"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for row in range(batch.num_rows):
                data = batch.column(1)[row].as_py().encode()
                for g in batch.column(2)[row].as_py():
                    rows.append(row)
                    out.append((g["gram"], g["start"], g["runs"], g["n"], g["kinds"], data[g["start"]:g["start"] + g["runs"] + length - 1]))
            if rows:
                gram, start, runs, n, many, around_ = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(gram), pa.array(start, pa.int32()), pa.array(runs, pa.int32()),
                     pa.array(n, pa.int64()), pa.array(many, pa.int64()), pa.array(around_, pa.binary())],
                    ["doc", "gram", "start", "runs", "n", "kinds", "bytes"])

    strings = stored(touched.select("doc", "text").join(wanted, "doc").mapInArrow(
        cut, f"{_DOC}, gram long, start int, runs int, n long, kinds long, bytes binary"), "strings")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solve(rows: pa.Table) -> pa.RecordBatch:
            found = repeated_starts(rows["bytes"].to_pylist(), length)
            spans = [_runs(mask) for mask in found]
            owner = np.repeat(np.arange(len(spans)), [len(a) for a, _ in spans])
            low, high = (np.concatenate([s[i] for s in spans]) for i in (0, 1))
            start = rows["start"].to_numpy()[owner] + low
            return pa.RecordBatch.from_arrays(
                [rows["doc"].combine_chunks().take(pa.array(owner)), pa.array(start.astype(np.int32)), pa.array((high - low).astype(np.int32))],
                ["doc", "start", "runs"])

        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column(3).nbytes
            while size > BLOCK:
                rows = pa.Table.from_batches(held)
                gram = rows["gram"].to_numpy()
                breaks = np.flatnonzero(np.diff(gram)) + 1
                ends = np.cumsum([len(x) for x in rows["bytes"].to_pylist()])
                due = breaks[ends[breaks - 1] <= BLOCK]
                at = int(due[-1]) if len(due) else int(breaks[0]) if len(breaks) else 0
                if not at:
                    break
                yield solve(rows.slice(0, at))
                held, size = rows.slice(at).combine_chunks().to_batches(), int(ends[-1] - ends[at - 1])
        if held and size:
            yield solve(pa.Table.from_batches(held))

    repeated = (strings.where(F.col("kinds") <= HOT_GROUP).select("doc", "gram", "start", "bytes")
                .repartition("gram").sortWithinPartitions("gram").mapInArrow(expand, f"{_DOC}, start int, runs int"))
    single = (strings.where(F.col("kinds") > HOT_GROUP)
              .select("doc", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)).alias("k"))
              .select("doc", (F.col("start") + F.col("k")).alias("start"),
                      F.unhex(F.md5(F.substring("bytes", F.col("k") + 1, F.lit(length)))).alias("string")))
    often = single.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    spans = (copies.unionByName(repeated).unionByName(
        single.join(often, "string", "left_semi").select("doc", "start", F.lit(1).alias("runs")))
        .groupBy("doc").agg(F.collect_list(F.struct("start", "runs")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, runs, kept = [], [], []
            for row in range(batch.num_rows):
                data = np.frombuffer(batch.column(2)[row].as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for span in batch.column(3)[row].as_py() or ():
                    change[span["start"]] += 1
                    change[span["start"] + span["runs"] + length - 1] -= 1
                gone = np.cumsum(change)[:-1] > 0
                removed.append(int(gone.sum()))
                runs.append(len(_runs(gone)[0]))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema[doc_id].dataType.simpleString()
    changed = texts.where(hit).select("doc", "doc_id", "n_bytes", "text").join(spans, "doc", "left").select(
        "doc_id", "n_bytes", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    same = texts.where(~hit).select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"),
                                    F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return same.unionByName(changed).withColumn("kept_sha256", F.sha2("kept", 256))


def documents_without_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each document without its repeated passages, as counts and a checksum."""
    return remove_repeats(documents).drop("kept")
