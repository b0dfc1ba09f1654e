"""Near-duplicate documents by BagMinHash signatures of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquelens.llm.arrays import mix, pieces, text_buffers, word_hashes
from torquelens.llm.components import shared_buckets, similar_groups
from torquelens.llm.storage import stored
from torquelens.session import ship_package

WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 24, 5
PARITY_LONGS = 16
PIECE_BYTES = 1_000_000  # a worker's arrays take some hundred times the text they come from
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of word shingles of each text: (text index, shingle hash, count), sorted by text.

    A text with fewer words than a shingle has one shingle of all of them.
    """
    hashes, texts, *_ = word_hashes(data, offsets)
    if len(hashes) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = np.bincount(texts, minlength=len(offsets) - 1)
    position = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        later = np.zeros_like(hashes)
        later[:len(hashes) - k] = hashes[k:]
        later[position + k >= n[texts]] = 0
        rolled = mix(rolled * _STEP + later)
    whole = position <= np.maximum(n[texts] - words, 0)
    texts, rolled = texts[whole], rolled[whole]
    order = np.lexsort((rolled, texts))
    texts, rolled = texts[order], rolled[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (rolled[1:] != rolled[:-1])
    at = np.flatnonzero(new)
    return texts[at], rolled[at], np.diff(np.append(at, len(texts)))


def bag_signatures(texts: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """BagMinHash: ``size`` registers per text; two texts agree in one with the
    probability of their weighted Jaccard similarity.

    Weights are cut at 1, 2, 4, ...: each element has a Poisson process on every
    interval of that hierarchy up to its weight, whose points have a time, a
    register and a height. A point counts if its height is under the weight, and
    a register keeps its earliest point. Processes advance together, one point a
    round, and stop once they pass the latest register of their text.
    """
    levels = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(texts)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    text, top = texts[owner], weights[owner].astype(float)
    state = mix(elements[owner] + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
    time = np.zeros(len(owner))
    registers = np.full(n_texts * size, np.inf)
    latest = np.full(n_texts, np.inf)
    while len(text):
        state = state + _STEP
        drawn = mix(state)
        time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 1.0) * 2.0 ** -53) / width
        spread = mix(drawn ^ _STEP)
        register = ((spread & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        height = low + (spread >> np.uint64(32)).astype(float) * 2.0 ** -32 * width
        counts = height < top
        np.minimum.at(registers, text[counts] * size + register[counts], time[counts])
        present = np.unique(text)
        latest[present] = registers.reshape(n_texts, size)[present].max(axis=1)
        going = time < latest[text]
        text, top, state, time, low, width = (x[going] for x in (text, top, state, time, low, width))
    return registers.reshape(n_texts, size)


def parity_bits(texts: np.ndarray, elements: np.ndarray, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """``PARITY_LONGS`` longs per text, in which each shingle, repeats included, flips the bit its hash picks."""
    start = np.repeat(np.cumsum(counts) - counts, counts)
    copy = np.arange(len(start)) - start
    picked = mix(np.repeat(elements, counts) + copy.astype(np.uint64) * _STEP) % np.uint64(64 * PARITY_LONGS)
    flips = np.bincount(np.repeat(texts, counts) * 64 * PARITY_LONGS + picked.astype(np.int64),
                        minlength=n_texts * 64 * PARITY_LONGS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(n_texts, PARITY_LONGS)


def _lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array of longs as an Arrow column of lists."""
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.view(np.int64).ravel()))


def _same_text(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS,
                          min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Group documents whose multisets of word shingles are ``min_similarity`` alike or more.

    Returns one row per input row: doc_id, component_id (the smallest doc_id of
    its group), kept (true for one row per group) and text_md5. Exact copies are
    one item from the start. Others become candidates if all five registers of
    one of 24 bands agree (99.99% of pairs at a similarity of 0.8), and are linked
    by their exact weighted Jaccard similarity. Texts without a word, null ones
    included, are in a group of their own. Of repeated rows one is kept.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(2))
            bands = np.zeros((batch.num_rows, BANDS), np.uint64)
            parity = np.zeros((batch.num_rows, PARITY_LONGS), np.int64)
            sizes = np.zeros(batch.num_rows, np.int64)
            for lo, hi in pieces(offsets, PIECE_BYTES):
                texts, shingles, counts = shingle_counts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], words)
                values = bag_signatures(texts, shingles, counts, hi - lo, BANDS * ROWS).view(np.uint64)
                band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, (hi - lo, 1))
                for k in range(ROWS):
                    band = mix(band ^ values[:, k::ROWS])
                bands[lo:hi] = band
                parity[lo:hi] = parity_bits(texts, shingles, counts, hi - lo)
                sizes[lo:hi] = np.bincount(texts, counts, minlength=hi - lo)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes), _lists(bands), _lists(parity)],
                                             ["doc_id", "item", "size", "bands", "bits"])

    kind = documents.schema[doc_id].dataType.simpleString()
    signed = stored(documents.select(F.col(doc_id).alias("doc_id"), _same_text(F.col(text)), F.col(text))
                    .mapInArrow(sign, f"doc_id {kind}, item binary, size long, bands array<long>, bits array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "signatures")
    members = signed.where("size > 0").select("item", F.explode("bands").alias("bucket")).distinct()
    shared = shared_buckets(members)
    texts = stored(documents.select(_same_text(F.col(text)).alias("item"), F.col(text).alias("text"))
                   .join(shared.select("item").distinct(), "item", "left_semi").dropDuplicates(["item"]), "candidates")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            (left, a), (right, b) = text_buffers(batch.column(2)), text_buffers(batch.column(3))
            for lo, hi in pieces(a + b, PIECE_BYTES):
                sides = [shingle_counts(x[o[lo]:o[hi]], o[lo:hi + 1] - o[lo], words) for x, o in ((left, a), (right, b))]
                pair, shingle, count = (np.concatenate(x) for x in zip(*sides))
                order = np.lexsort((shingle, pair))
                pair, shingle, count = pair[order], shingle[order], count[order]
                both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
                common = np.bincount(pair[both], np.minimum(count[both], count[both + 1]), minlength=hi - lo)
                total = np.bincount(pair, count, minlength=hi - lo) - common
                linked[lo:hi] = common >= min_similarity * total
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(linked)) for c in batch.columns[:2]], ["a", "b"])

    def verify(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.withColumnsRenamed({"item": "a", "text": "text_a"}), "a")
                .join(texts.withColumnsRenamed({"item": "b", "text": "text_b"}), "b")
                .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary"))

    outlines = signed.select("item", F.struct("size", "bits").alias("outline")).dropDuplicates(["item"])
    groups = similar_groups(shared, outlines, min_similarity, PARITY_LONGS, verify).withColumnRenamed("node", "item")
    alone = F.concat(F.lit("row "), F.col("row").cast("string")).cast("binary")
    grouped = signed.select("doc_id", "item", "size", "row").join(groups, "item", "left").withColumn(
        "component", F.when(F.col("size") > 0, F.coalesce("component", "item")).otherwise(alone))
    first = grouped.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return grouped.join(first, "component").select(
        "doc_id", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("item").alias("text_md5"))


def without_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The input rows, with one document left of each group of near-duplicates."""
    kept = near_duplicate_groups(documents, doc_id, text).where("kept").select("doc_id", "text_md5").distinct()
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col(doc_id).alias("id"),
                            _same_text(F.col(text)).alias("md5"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("md5") == F.col("text_md5")), "left_semi")
    return found.dropDuplicates(["id", "md5"]).select("row.*")


def document_groups(documents: DataFrame) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(documents).select("doc_id", "component_id", "kept")
