"""Language-model scores: hashed maximum entropy over a tree of word classes, with counts inside each class."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquelens.llm.arrays import mix, pieces, text_buffers, word_hashes
from torquelens.llm.language import held_out
from torquelens.llm.storage import stored
from torquelens.session import ship_package

WAYS, LEVELS = 16, 2  # a word's class, 1 of 256, is two choices among sixteen
CLASSES = WAYS ** LEVELS
FEATURES = 1 << 16
SMOOTHING = 0.1
FREQUENT_WORDS = 1 << 18
FIT_TASKS = 16
FIT_TASK_TOKENS = 4_000_000
RATE = 1.0
MERGED_TASKS = 32
_BATCH = 4096
_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NODES = (WAYS ** LEVELS - 1) // (WAYS - 1)
_NODE_FACTORS = mix(np.arange(1, _NODES + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hash, class, text index) of each text's words and its end, in order.

    The first choice of a class is a hash of the word's last two bytes, the rest
    comes from the whole word.
    """
    hashes, texts, starts, ends = word_hashes(data, offsets)
    n = len(offsets) - 1
    last = data[ends - 1].astype(np.uint64) | np.uint64(32)
    before = np.where(ends - starts > 1, data[ends - 2] | 32, 0).astype(np.uint64)
    ending = mix(last * np.uint64(256) + before + _STEP) % np.uint64(WAYS)
    at = np.arange(len(hashes)) + texts
    word, cls = np.full(len(hashes) + n, _END), np.zeros(len(hashes) + n, np.int64)
    word[at], cls[at] = hashes, (ending * np.uint64(CLASSES // WAYS) + hashes % np.uint64(CLASSES // WAYS)).astype(np.int64)
    return word, cls, np.repeat(np.arange(n), np.bincount(texts, minlength=n) + 1)


def features(word: np.ndarray, cls: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashed context of each token: the word before, the word before that (skipping
    one), and the endings of the last three words."""
    def back(x: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(len(x), np.uint64)
        out[k:] = np.where(text[k:] == text[:-k], x[:-k].astype(np.uint64) + np.uint64(1), 0) if len(x) > k else out[k:]
        return out

    one, two = back(word, 1), back(word, 2)
    endings = [back(cls // (CLASSES // WAYS), k) for k in (1, 2, 3)]
    base = np.uint64(WAYS + 1)
    keys = (one, two, (endings[0] * base + endings[1]) * base + endings[2])
    return np.stack([mix(k * _STEP + np.uint64(i + 1)) for i, k in enumerate(keys)])


def _choices(cls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes at which a class is chosen and the choice at each, both (levels, tokens)."""
    nodes, picks, first = [], [], 0
    for level in range(LEVELS):
        above = cls // WAYS ** (LEVELS - level)
        nodes.append(first + above)
        picks.append(cls // WAYS ** (LEVELS - level - 1) % WAYS)
        first += WAYS ** level
    return np.stack(nodes), np.stack(picks)


def _chances(weights: np.ndarray, rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Probability of each choice, (levels * tokens, ways); ``rows`` are the features' weight rows.

    ``prior``, (levels, tokens, ways), is overwritten.
    """
    out = prior.reshape(-1, WAYS)
    for k in range(rows.shape[1]):
        out += np.take(weights, rows[:, k].ravel(), axis=0)
    np.exp(np.minimum(out, 80, out=out), out=out)
    out /= (out @ np.ones(WAYS, np.float32))[:, None]
    return out


def _weight_rows(context: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The weight row of each feature at each node, (levels, features, tokens)."""
    return ((context[None] * _NODE_FACTORS[nodes][:, None]) >> np.uint64(48)).astype(np.uint16)


def class_chances(weights: np.ndarray, context: np.ndarray, cls: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Logarithm of P(class | context) of each token."""
    nodes, picks = _choices(cls)
    chances = _chances(weights, _weight_rows(context, nodes), np.take(prior, nodes, axis=0))
    return np.log(chances[np.arange(picks.size), picks.ravel()]).reshape(picks.shape).sum(axis=0)


def class_prior(sizes: np.ndarray) -> np.ndarray:
    """Logarithm of each choice's share of all tokens at its node, (nodes, ways), from the sizes of all classes."""
    shares = [sizes.reshape(WAYS ** (level + 1), -1).sum(axis=1).reshape(-1, WAYS) for level in range(LEVELS)]
    return np.log(np.concatenate([x / x.sum(axis=1, keepdims=True) for x in shares])).astype(np.float32)


def _texts(batches: Iterator[pa.RecordBatch], column: int, limit: int = 1_000_000):
    for batch in batches:
        data, offsets = text_buffers(batch.column(column))
        for lo, hi in pieces(offsets, limit):
            yield batch, lo, hi, tokens(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])


def word_counts(texts: DataFrame) -> DataFrame:
    """Count every token of all texts: (word, class, n); tasks add up before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def merged() -> tuple[np.ndarray, ...]:
            word, cls, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(word)
            first = np.flatnonzero(np.concatenate([[True], word[order][1:] != word[order][:-1]]))
            return word[order][first], cls[order][first], np.add.reduceat(n[order], first)

        def out() -> pa.RecordBatch:
            word, cls, n = held[0]
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(cls.astype(np.int32)), pa.array(n)],
                                              ["word", "class", "n"])

        for *_, (word, cls, _text) in _texts(batches, 0):
            held.append((word, cls, np.ones(len(word), np.int64)))
            size += len(word)
            if size > 3_000_000:
                held = [merged()]
                size = len(held[0][0])
                if size > 1_500_000:
                    yield out()
                    held, size = [], 0
        if held:
            held = [merged()]
            yield out()

    return texts.mapInArrow(count, "word long, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def _descend(weights: np.ndarray, power: np.ndarray, context: np.ndarray, cls: np.ndarray, prior: np.ndarray, rate: float) -> None:
    """One step of AdaGrad on a batch of tokens, in place; each weight row has one ``power``."""
    nodes, picks = _choices(cls)
    rows = _weight_rows(context, nodes)
    slope = _chances(weights, rows, np.take(prior, nodes, axis=0))
    slope[np.arange(len(slope)), picks.ravel()] -= 1
    flat = rows.transpose(1, 0, 2).ravel()
    order = np.argsort(flat, kind="stable")
    row, slopes = flat[order], np.take(slope, order % len(slope), axis=0)
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    times = np.diff(np.append(first, len(row)))
    used, total, several = row[first], slopes[first], times > 1
    if several.any():  # most rows occur once and need no sum
        ends = np.cumsum(times[several])
        total[several] = np.add.reduceat(slopes[np.repeat(several, times)], ends - times[several], axis=0)
    power[used] += np.einsum("ij,ij->i", total, total)
    weights[used] -= total * (rate / np.sqrt(power[used]))[:, None]


def fit_classes(texts: DataFrame, prior: np.ndarray, rate: float = RATE) -> np.ndarray:
    """Weights of P(class | context), by distributed gradient updates.

    ``prior`` comes from ``class_prior``; the context adds to it. Tasks go through
    their texts once in small batches (AdaGrad). Their weights are averaged block
    by block, those of at most ``MERGED_TASKS`` tasks at a time.
    """
    block = FEATURES // 64

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, power, seen = np.zeros((FEATURES, WAYS), np.float32), np.full(FEATURES, 1e-2, np.float32), 0
        for *_, (word, cls, text) in _texts(batches, 0):
            context = features(word, cls, text)
            for at in range(0, len(cls), _BATCH):
                _descend(own, power, context[:, at:at + _BATCH], cls[at:at + _BATCH], prior, rate)
            seen += len(cls)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(0, FEATURES, block), pa.int32()), pa.array([seen] * 64, pa.int64()),
                 pa.array([own[i:i + block].tobytes() for i in range(0, FEATURES, block)])], ["row", "seen", "weights"])

    def average(group: pd.DataFrame) -> pd.DataFrame:
        mean = sum(np.frombuffer(w, np.float32) * n for w, n in zip(group["weights"], group["seen"] / group["seen"].sum(), strict=True))
        return pd.DataFrame({"row": group["row"].iloc[:1], "seen": [group["seen"].sum()], "part": group["part"].iloc[:1],
                             "weights": [mean.astype(np.float32).tobytes()]})

    parts = stored(texts.mapInArrow(learn, "row int, seen long, weights binary").withColumn("part", F.spark_partition_id()),
                   "class-weights")
    tasks = (parts.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        tasks = -(-tasks // MERGED_TASKS)
        parts = (parts.withColumn("part", F.col("part") % tasks).groupBy("row", "part")
                 .applyInPandas(average, "row int, seen long, part int, weights binary"))
        if tasks == 1:
            break
    weights = np.zeros((FEATURES, WAYS), np.float32)
    for row in parts.collect():
        weights[row["row"]:row["row"] + block] = np.frombuffer(row["weights"], np.float32).reshape(-1, WAYS)
    return weights


def frequent_words(counts: DataFrame, limit: int = FREQUENT_WORDS) -> pd.DataFrame:
    """The most frequent words, at most ``limit``, sorted: all from some count on, so that no task sorts its words."""
    size = F.floor(F.log2("n") * 8).cast("int")
    sizes = counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("size", ascending=False)
    fitting = sizes["size"][sizes["words"].cumsum() <= limit]
    least = int(fitting.min()) if len(fitting) else 2 ** 31 - 1
    return counts.where(size >= least).select("word", "n").toPandas().sort_values("word")


def score_texts(documents: DataFrame, is_test: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Base-10 log-probability of every whole text, learned from the rows that ``is_test`` leaves.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (smoothed word frequencies) and score (the model):
    P(token) = P(class | context) x P(token | class). One of 256 classes follows
    from two choices, each by a maximum-entropy model on hashed n-gram and skip
    features. The second choice tells words of the same ending apart, so the
    context acts on the word itself. The model and the counts within a class are learned from
    all training texts; more tasks share the fitting as they grow, about
    ``FIT_TASK_TOKENS`` tokens each. Null and empty texts hold just their end token.

    Counts of the ``FREQUENT_WORDS`` most frequent words go to every task; those
    of all others are joined by word, so no vocabulary has to fit one machine.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(is_test, F.lit(False)).alias("held_out"),
                            F.col(text).alias("text"))
    training = rows.where(~F.col("held_out"))
    counts = stored(word_counts(training.select("text")), "word-counts")
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    total, distinct = int(by_class["n"].sum()), int(by_class["v"].sum())
    sizes = np.full(CLASSES, SMOOTHING)
    sizes[by_class["class"].to_numpy(int)] += by_class["n"].to_numpy(float) + SMOOTHING * by_class["v"].to_numpy(float)
    inside, prior = np.log10(sizes), class_prior(sizes)
    frequent = frequent_words(counts)
    tasks = max(FIT_TASKS, -(-total // FIT_TASK_TOKENS))
    weights = fit_classes(training.select("text").repartition(tasks), prior)
    shared = spark.sparkContext.broadcast((weights, inside, frequent["word"].to_numpy(), frequent["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, norm, known, known_n = shared.value
        for batch, lo, hi, (word, cls, text_) in _texts(batches, 2):
            context = features(word, cls, text_)
            chosen = np.concatenate([class_chances(own, context[:, i:i + _BATCH], cls[i:i + _BATCH], prior)
                                     for i in range(0, len(cls), _BATCH)]).astype(float) / np.log(10)
            signed = word.view(np.int64)
            at = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
            found = known[at] == signed if len(known) else np.zeros(len(signed), bool)
            seen = np.where(found, np.log10(known_n[at] + SMOOTHING) if len(known) else 0.0, 0.0)
            total_of = lambda x: np.bincount(text_, x, minlength=hi - lo)
            rare = np.flatnonzero(~found)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text_[rare], minlength=hi - lo))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(lo, hi - lo) for c in batch.columns[:2]), pa.array(np.bincount(text_, minlength=hi - lo)),
                 pa.array(total_of(found).astype(np.int64)), pa.array(total_of(seen)), pa.array(total_of(chosen - norm[cls])),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(signed[rare]))],
                ["doc_id", "held_out", "n_tokens", "known", "seen", "classes", "rare"])

    kind = documents.schema[doc_id].dataType.simpleString()
    scored = stored(rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, known long, seen double, "
                                           "classes double, rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_seen")))
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    flat = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (seen - F.col("n_tokens") * flat).alias("base_score"),
        (seen + F.col("classes")).alias("score"))


def document_scores(documents: DataFrame) -> DataFrame:
    """Score all documents, learning from nine tenths of them."""
    return score_texts(documents, held_out(F.col("doc_id"), 10))
