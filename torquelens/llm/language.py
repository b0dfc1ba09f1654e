"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from torquelens.llm.arrays import mix, pieces, text_buffers
from torquelens.session import ship_package

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
WINDOW_BYTES = 500_000


def _windows(data: np.ndarray, offsets: np.ndarray, limit: int = WINDOW_BYTES) -> Iterator[tuple]:
    """Rows [lo, hi) with their bytes, at most about ``limit`` at a time: (lo, hi, bytes, offsets, overlap).

    A longer text comes in several windows. Each but the last ends with as many
    characters of the next, ``overlap``, as an n-gram that starts before them needs.
    """
    for lo, hi in pieces(offsets, limit):
        at, end = offsets[lo], offsets[hi]
        while end - at > limit:
            leads = at + limit + np.flatnonzero((data[at + limit:at + limit + 4 * max(ORDERS)] & 0xC0) != 0x80)
            if len(leads) < max(ORDERS) or leads[max(ORDERS) - 1] >= end:
                break
            part = data[at:leads[max(ORDERS) - 1]]
            yield lo, hi, part, np.array([0, len(part)]), max(ORDERS) - 1
            at = leads[0]
        yield lo, hi, data[at:end], np.maximum(offsets[lo:hi + 1] - at, 0), 0


def _grams(data: np.ndarray, offsets: np.ndarray, overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: the bucket of every n-gram, and each text's first and last position + 1.

    No n-gram starts in the last ``overlap`` characters.
    """
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    begin, end = leads[offsets[:-1]], leads[offsets[1:]]
    code = chars.astype(np.uint64) + np.uint64(1)
    key = code
    for order in range(1, max(ORDERS) + 1):
        if order > 1:
            if len(key) < 2:
                return
            key = key[:-1] * np.uint64(0x9E3779B97F4A7C15) + code[order - 1:]
        if order in ORDERS:
            hashed = key * np.uint64(0xD6E8FEB86659FD93)
            yield (hashed >> np.uint64(64 - 15)).astype(np.int64), begin, np.maximum(end - max(order - 1, overlap), begin)


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


class LanguageModel:
    """Log-probabilities of each n-gram bucket per language, and the language priors."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray, smoothing: float):
        self.languages = languages
        totals = counts.sum(axis=1, keepdims=True) + smoothing * BUCKETS
        self.weights = np.log((counts + smoothing) / totals).astype(np.float32)
        self.prior = np.log(texts / texts.sum()) if len(texts) else texts


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count n-grams of every labelled text, per language.

    Tasks count into one dense array per language and emit its non-zero cells,
    which Spark sums; the driver receives at most BUCKETS cells per language,
    whatever the number of texts. Rows with a null text or language are skipped.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            labels = np.array(batch.column(1).to_pylist(), dtype=object)
            names, codes = np.unique(labels.astype(str), return_inverse=True)
            for lo, hi, *window in _windows(data, offsets):
                for buckets, begin, end in _grams(*window):
                    owner = np.repeat(codes[lo:hi], end - begin)
                    at = np.repeat(begin - np.concatenate([[0], np.cumsum(end - begin)[:-1]]), end - begin)
                    keys = owner * BUCKETS + buckets[at + np.arange(len(at))]
                    sums = np.bincount(keys, minlength=len(names) * BUCKETS).reshape(len(names), BUCKETS)
                    for k in np.flatnonzero(sums.any(axis=1)):
                        cells.setdefault(names[k], np.zeros(BUCKETS + 1, np.int64))[:BUCKETS] += sums[k]
            for k, n in enumerate(np.bincount(codes, minlength=len(names))):
                cells.setdefault(names[k], np.zeros(BUCKETS + 1, np.int64))[BUCKETS] += n
        for name, row in cells.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used)), pa.array(used.astype(np.int32)), pa.array(row[used])],
                ["lang", "bucket", "n"])

    rows = labelled.select(F.lower(F.col(text)), F.col(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sums = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    languages = sorted(table["lang"].unique().tolist())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[np.searchsorted(np.array(languages, dtype=object), table["lang"].to_numpy(dtype=object))
           if languages else [], table["bucket"].to_numpy(int)] = table["n"].to_numpy(float)
    return LanguageModel(languages, counts[:, :BUCKETS], counts[:, BUCKETS], smoothing)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", lang_pred: str = "lang_pred",
             score: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Add the most probable language of every whole text and its posterior probability.

    Only ``text`` is read for the decision. Null texts and texts without a
    letter get ``und`` and score 0, as does every text when the model has seen
    no language. Ties go to the first language in code-point order. ``keep`` names
    the columns to return besides (all by default); ``lang_pred`` and ``score``
    replace columns so named.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.prior))
    kept = [c for c in (documents.columns if keep is None else keep) if c not in (lang_pred, score)]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, prior = shared.value
        names = np.array([*languages, UNDETERMINED], dtype=object)
        for batch in batches:
            data, offsets = text_buffers(batch.column(len(kept)))
            lettered = batch.column(len(kept) + 1).to_numpy(zero_copy_only=False).astype(bool)
            best = np.full(batch.num_rows, len(languages))
            sure = np.zeros(batch.num_rows)
            if languages:
                joint = np.tile(prior, (batch.num_rows, 1))
                for lo, hi, *window in _windows(data, offsets):
                    for buckets, begin, end in _grams(*window):
                        for k in range(len(languages)):
                            total = np.concatenate([[0.0], np.cumsum(weights[k][buckets], dtype=np.float64)])
                            joint[lo:hi, k] += total[end] - total[begin]
                best = joint.argmax(axis=1)
                sure = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
            best[~lettered], sure[~lettered] = len(languages), 0.0
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(kept))), pa.array(names[best], pa.string()), pa.array(sure)],
                [*kept, lang_pred, score])

    schema = StructType([*(documents.schema[c] for c in kept), StructField(lang_pred, StringType()),
                         StructField(score, DoubleType())])
    inputs = documents.select(*[F.col(f"`{c}`") for c in kept], F.lower(F.col(text)).alias("__lower"),
                              has_letters(F.col(text)).alias("__letters"))
    return inputs.mapInArrow(predict, schema)


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the fold that is kept out of training: crc32 of the id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """Predicted language of each document, by a model that learns from four fifths of them."""
    rows = documents.select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id"), 5))
    model = fit(rows.where(~F.col("held_out")))
    return identify(rows, model, keep=["doc_id", "held_out"])
