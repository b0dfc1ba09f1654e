"""Packing token sequences by length patterns fitted with non-negative least squares."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from torquelens.llm.storage import stored
from torquelens.llm.tokens import WordTokenizer
from torquelens.session import ship_package

CAPACITY = 2048
CLASSES = 128
MOST_PARTS = 4


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    One row per piece: doc_id, piece, start (ids before it), length, ids_crc32
    (of the ids as little-endian 32-bit numbers). A null or empty text gives one
    piece holding only the end id.
    """
    ship_package(documents.sparkSession)
    kind = documents.schema[doc_id].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordTokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            owner, piece, length, crc = [], [], [], []
            for row, value in enumerate(batch.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    owner.append(row)
                    piece.append(k)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            piece = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece),
                 pa.array(piece.astype(np.int64) * capacity), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(doc_id), F.col(text)).mapInArrow(
        cut, f"doc_id {kind.simpleString()}, piece int, start long, length long, ids_crc32 long")


def _patterns(classes: int, most: int) -> np.ndarray:
    """Every way to fill ``classes`` units with at most ``most`` parts, as counts per part size."""
    found = []

    def extend(parts: list[int], left: int, largest: int) -> None:
        if left == 0:
            found.append(np.bincount(parts, minlength=classes + 1)[1:])
        elif len(parts) < most:
            for size in range(min(left, largest), -(-left // (most - len(parts))) - 1, -1):
                extend([*parts, size], left - size, size)

    extend([], classes, classes)
    return np.array(found, np.float64).T


def _fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Non-negative x with the least squared error of a @ x against b (active-set method)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    scale = 1e-9 * max(1.0, np.abs(a.T @ b).max(initial=0))
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        if used.sum() >= a.shape[0] or slope.max() <= scale:
            break
        used[slope.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 0)
            if not low.any():
                x = trial
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = np.maximum(x + step * (trial - x), 0)
            used &= x > 1e-12
            x[~used] = 0
            if not used.any():
                break
    return x


def plan(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Sequences that hold ``histogram[n]`` pieces of each length n, as (lengths, repeats).

    Lengths fall into classes; the patterns of up to four classes that fill a
    sequence get repeat counts by non-negative least squares against the class
    histogram. Rounded down, each pattern takes real pieces, the longest of each
    class first, and tops up what stays free. The residue is packed longest
    first, each gap by the longest piece that fits. Work depends on the number
    of distinct lengths, not on the number of pieces.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    classes = min(CLASSES, capacity)
    width = capacity / classes
    of = np.ceil(np.arange(capacity + 1) / width).astype(int)
    out: list[tuple[list[int], int]] = []

    def put(sizes: list[int], most: int) -> int:
        """Take one combination of pieces as often as it lasts; 0 if a class has run out."""
        spare, lengths, room = left.copy(), [], capacity
        for size in sizes:
            low, high = np.searchsorted(of, size), np.searchsorted(of, size, side="right")
            there = np.flatnonzero(spare[low:high])
            if not len(there):
                return 0
            lengths.append(int(low + there[-1]))
            spare[lengths[-1]] -= 1
            room -= lengths[-1]
        while room > 0 and len(there := np.flatnonzero(spare[:room + 1])):
            lengths.append(int(there[-1]))
            spare[lengths[-1]] -= 1
            room -= lengths[-1]
        kinds, uses = np.unique(lengths, return_counts=True)
        times = int(min(most, (left[kinds] // uses).min()))
        left[kinds] -= uses * times
        out.append((lengths, times))
        return times

    table = _patterns(classes, MOST_PARTS)
    repeats = np.floor(_fit(table, np.bincount(of, weights=left, minlength=classes + 1)[1:]) + 1e-6).astype(np.int64)
    for k in sorted(np.flatnonzero(repeats), key=lambda k: table[:, k].sum()):
        sizes = [int(s) + 1 for s in np.flatnonzero(table[:, k])[::-1] for _ in range(int(table[s, k]))]
        todo = int(repeats[k])
        while todo and (done := put(sizes, todo)):
            todo -= done
    while left.any():
        put([of[np.flatnonzero(left)[-1]]], int(left.sum()))
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces (with a ``length`` of 1 to ``capacity``) into sequences.

    Adds sequence_id and offset: the pieces of a sequence lie without gaps from
    0. Only the counts per length reach the driver. A piece's place follows from
    its rank among those of its length, counted per written file and summed over
    files, so no task holds all pieces of a frequent length.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in rows.groupBy("length").count().toPandas().itertuples(index=False):
        histogram[length] = n
    slots: dict[int, list[tuple[int, int, int]]] = {}
    used, first = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((int(used[length]), first, offset))
            used[length] += times
            offset += length
        first += times
    shared = spark.sparkContext.broadcast({k: np.array(v, np.int64).T for k, v in slots.items()})

    names = [*pieces.columns, "sequence_id", "offset"]
    part = F.shiftright("__row", 33)
    counts = rows.groupBy("length", part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = counts.select("length", "__part", (F.sum("__n").over(
        Window.partitionBy("length").orderBy("__part")) - F.col("__n")).alias("__before"))
    own = F.row_number().over(Window.partitionBy("length", "__part").orderBy("__row")) - 1
    ranked = (rows.withColumn("__part", part).withColumn("__own", own).join(before, ["length", "__part"])
              .withColumn("__rank", F.col("__own") + F.col("__before")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (batch.num_columns - 2, batch.num_columns - 1))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                own = np.flatnonzero(length == n)
                starts, firsts, offsets = shared.value[int(n)]
                at = np.searchsorted(starts, rank[own], side="right") - 1
                sequence[own], offset[own] = firsts[at] + rank[own] - starts[at], offsets[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequence), pa.array(offset)], names)

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.select(*pieces.columns, F.col("length").alias("__length"), "__rank").mapInArrow(place, schema)


def packed_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2,048 tokens; ``tokenizer`` is a vocabulary file."""
    return pack(token_pieces(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
