"""Corpus operators against brute-force versions on small tables built here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from torquelens.llm import (components, language, line_dedup, maxent, mixture, near_duplicates, packing,
                            repeated_passages, token_shards, vector_duplicates, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, item int, `__doc` string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts with copies, edits, shared passages and odd rows."""
    rng = random.Random(5)
    base = made_up_words(rng, 120)
    shared = made_up_words(rng, 60)
    rows = [base, base, base.replace(" ", "  ", 1)]
    for k in range(14):
        words = base.split(" ")
        words[rng.randrange(120)] = f"edit{k}"
        rows.append(" ".join(words))
    rows += [made_up_words(rng, 40) + " " + shared + " " + made_up_words(rng, 30) for _ in range(4)]
    rows += [made_up_words(rng, 3000), made_up_words(rng, 80) + "\n" + base[:300] + "\n" + made_up_words(rng, 9)]
    rows += [None, "", " \n\t", "word", "word", "a b c", "12 34 !!", "ää öö\nüü ß 日本語", "x" * 900, "ab" * 300]
    rows += ["ends<|endoftext|>here", "<|startoftext|> <|endoftext|", "one\r\n\r\ntwo\r\n\r\n\t\nthree"]
    rows += ["same line of some length here\nother " + made_up_words(rng, 5) for _ in range(3)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], None, "r", i, None) for i, t in enumerate(texts)]
    rows += [rows[0], (None, "null id with some text", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    wanted = {x: find(x) for a, b in edges for x in (a, b) if a != b}
    found = components.connected_components(spark.createDataFrame([*edges, (None, 3)], "a int, b int")).collect()
    assert len(found) == len(wanted) and {r["node"]: r["component"] for r in found} == wanted


def test_large_bucket_loses_no_chain_of_links(spark, monkeypatch):
    # Each set is 0.8 alike only to its next few neighbours, so a chain holds together by links far from any hub.
    monkeypatch.setattr(components, "BLOCK", 16)
    monkeypatch.setattr(components, "HUBS", 3)
    starts = [*range(30), *range(1000, 1025), 5000, 6000]
    items = spark.createDataFrame([(k, list(range(k, k + 40))) for k in starts], "item long, members array<long>")
    sets = items.select("item", F.transform("members", lambda m: F.xxhash64(m)).alias("set")).checkpoint()
    outlines = sets.select("item", F.struct(F.size("set").alias("size"), line_dedup._parity_bits(F.col("set")).alias("bits"))
                           .alias("outline"))

    def verify(pairs):
        common = F.size(F.array_intersect("set_a", "set_b"))
        return (pairs.join(sets.withColumnsRenamed({"item": "a", "set": "set_a"}), "a")
                .join(sets.withColumnsRenamed({"item": "b", "set": "set_b"}), "b")
                .where(common >= 0.8 * (80 - common)).select("a", "b"))

    shared = components.shared_buckets(sets.select(F.lit(1).alias("bucket"), "item"))
    found = components.similar_groups(shared, outlines, 0.8, line_dedup.PARITY_LONGS, verify).collect()
    assert {r["node"]: r["component"] for r in found} == {k: 0 if k < 1000 else 1000 for k in starts if k < 5000}


def shingles(text: str) -> Counter:
    words = [w.lower() for w in WORD.findall(text or "")]
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_match_all_pairs(documents, nothing):
    found = near_duplicates.near_duplicate_groups(documents).collect()
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    bags = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both, either = sum((bags[i] & bags[j]).values()), sum((bags[i] | bags[j]).values())
            if either and both >= 0.8 * either:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    assert sorted((str(d), str(ids[g])) for (d, _), g in zip(rows, group)) == sorted(
        (str(r["doc_id"]), str(r["component_id"])) for r in found)
    assert sum(r["kept"] for r in found) == len(set(group))
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    left = near_duplicates.without_near_duplicates(documents)
    assert left.columns == documents.columns and left.count() == len(set(group))


def test_signatures_estimate_weighted_similarity():
    elements = np.arange(1, 41, dtype=np.uint64)
    weights = np.array([*([3] * 20), *([1] * 20), *([1] * 20), *([4] * 20)])
    signatures = near_duplicates.bag_signatures(np.repeat([0, 1], 40), np.tile(elements, 2), weights, 2, 4096)
    wanted = np.minimum(weights[:40], weights[40:]).sum() / np.maximum(weights[:40], weights[40:]).sum()
    assert abs((signatures[0] == signatures[1]).mean() - wanted) < 0.04


def test_language_on_held_out_documents(spark, tiny_dir, documents, nothing):
    table = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    found = language.document_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    odd = language.document_languages(documents).collect()
    assert len(odd) == documents.count() and all(0 <= r["score"] <= 1 for r in odd)
    blank = {r["doc_id"] for r in documents.collect() if not re.search(r"[^\W\d_]", r["text"] or "")}
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == blank
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in odd if r["doc_id"] is not None)
    assert language.document_languages(nothing).count() == 0
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language.document_languages(unlabelled).collect()} == {"und"}


def check_passages(rows, found):
    raw = [(r["doc_id"], (r["text"] or "").encode()) for r in rows]
    seen = Counter(d[i:i + 200] for _, d in raw for i in range(len(d) - 199))
    wanted = []
    for doc_id, data in raw:
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        wanted.append((str(doc_id), len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(wanted) == sorted(
        (str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found)


def test_long_texts_are_read_in_windows():
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcé日𝄞 ") for _ in range(n)) for n in (0, 3, 900, 40, 5000, 1, 203)]  # made-up text
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])

    def counts(windows):
        found = Counter()
        for lo, _, *window in windows:
            for order, (buckets, begin, end) in enumerate(language._grams(*window)):
                for row, (a, b) in enumerate(zip(begin, end, strict=True)):
                    found.update((lo + row, order, k) for k in buckets[a:b].tolist())
        return found
    whole = counts(language._windows(data, offsets, 10 ** 6))
    assert sum(n for (_, order, _), n in whole.items() if order == 2) == sum(max(0, len(t) - 2) for t in texts)
    for limit in (100, 101, 102, 103, 997):
        assert counts(language._windows(data, offsets, limit)) == whole


def test_repeated_passages_match_brute_force(spark, tiny_dir, documents, nothing, monkeypatch):
    check_passages(documents.collect(), repeated_passages.documents_without_repeats(documents).collect())
    table = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    rows = table.collect()
    check_passages(rows, repeated_passages.documents_without_repeats(table).collect())
    monkeypatch.setattr(repeated_passages, "HOT_GROUP", 1)
    monkeypatch.setattr(repeated_passages, "BLOCK", 20_000)
    check_passages(rows, repeated_passages.documents_without_repeats(table).collect())
    assert repeated_passages.documents_without_repeats(nothing).count() == 0


def test_interval_expansion_finds_repeated_strings():
    rng = random.Random(2)
    for _ in range(20):
        source = "".join(rng.choice("ab") for _ in range(90))
        strings = [source[rng.randrange(40):][:rng.randint(1, 60)].encode() for _ in range(6)]
        seen = Counter(s[i:i + 9] for s in strings for i in range(len(s) - 8))
        for s, found in zip(strings, repeated_passages.repeated_starts(strings, 9)):
            assert found.tolist() == [seen[s[i:i + 9]] > 1 for i in range(len(s) - 8)]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((1500, 24))
    x[100:160] = x[100] + 0.1 * rng.standard_normal((60, 24))
    x[160:170] = x[100] * 2
    x[300:310] = x[50]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [rows[7], (1500, None, 1), (1501, [0.0] * 24, 1), (1502, [float("nan")] + [1.0] * 23, 1),
             (1503, [None] + [1.0] * 23, 1), (1504, [1.0, 2.0], 1), (1505, [], 1), (1550, [float("inf")] * 24, 1)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")


def test_nearest_vectors_recall(vectors):
    x, table = vectors
    found = {}
    for r in vector_search.nearest_vectors(table).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = sorted(range(1500), key=lambda i: (-round(cosine[i], 12), i))[:5]
        hits += len(set(best) & {v for v, _ in found[q]})
        assert len(found[q]) == 5 and all(abs(cosine[v] - s) < 1e-12 for v, s in found[q])
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.98 * 5 * 30
    assert vector_search.nearest_vectors(table.where("false")).count() == 0
    assert [r["vec_id"] for r in vector_search.nearest_vectors(table.where("vec_id in (50, 51)")).collect()] == [51]


@pytest.mark.parametrize("cell_rows, chunk_rows", [(512, 2048), (64, 32)])
def test_linked_vectors_match_all_pairs(vectors, monkeypatch, cell_rows, chunk_rows):
    x, table = vectors
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_duplicates, "CHUNK_ROWS", chunk_rows)
    found = {r["vec_id"]: r for r in vector_duplicates.vector_groups(table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9 - 1e-12).sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(1500)])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    assert all(found[i]["component_id"] == 100 for i in range(100, 170) if links[i] > 20)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (1500, 1501, 1502, 1503, 1504, 1505, 1550))
    assert vector_duplicates.vector_groups(table.where("false")).count() == 0


def test_pairs_far_apart_on_the_sorted_projection_are_linked(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", 8192)
    monkeypatch.setattr(vector_duplicates, "CHUNK_ROWS", 8192)
    rng = np.random.default_rng(3)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 3000, 64)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.901 * a + math.sqrt(1 - 0.901 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))],
                                  "vec_id long, embedding array<double>")
    assert vector_duplicates.vector_groups(table).where("n_links > 0").count() >= 0.99 * 6000


def test_token_shards_hold_every_document(documents, nothing, texts, work_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = token_shards.RankTokenizer(path)
    rows = token_shards.write_shards(token_shards.token_sequences(documents, path, 64), f"{work_dir}/s", encoder.end,
                                     length=64, per_shard=50).orderBy("slot").collect()
    read = list(token_shards.read_sequences(f"{work_dir}/s"))
    assert [r["slot"] for r in rows] == list(range(len(read)))
    assert all(zlib.crc32(s[:r["n_tokens"]].tobytes()) == r["ids_crc32"] for r, s in zip(rows, read))
    assert sum(int((s[:r["n_tokens"]] == encoder.end).sum()) for r, s in zip(rows, read)) == documents.count()
    assert {d for r in rows for d in r["doc_ids"]} == {None, *range(len(texts))}
    again = list(token_shards.read_sequences(f"{work_dir}/s", 53))
    assert len(again) == len(read) - 53 and all((a == b).all() for a, b in zip(again, read[53:]))
    long = encoder.encode(texts[21])
    assert encoder.decode(long) == texts[21]
    assert token_shards.document_shards(nothing, folder=f"{work_dir}/none").count() == 0


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 100, 1025):
        slots = token_shards.permuted(np.arange(n), n, 9)
        assert sorted(slots.tolist()) == list(range(n))
    assert (slots != token_shards.permuted(np.arange(n), n, 10)).any()


def test_mixture_meets_targets(documents, nothing):
    found = mixture.document_mixture(documents).collect()
    sizes = {(r["doc_id"], r["source"]): len(WORD.findall(r["text"] or "")) for r in documents.collect()}
    totals = {s: sum(r["size"] for r in found if r["source"] == s) for s in (None, "a", "b")}
    weight, left, free, target = {"a": 5, "b": 2, None: 1}, sum(totals.values()), {None, "a", "b"}, {}
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * totals[s]}
        target |= {s: 3 * totals[s] for s in over} if over else share
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    for source in totals:
        own = [r for r in found if r["source"] == source]
        assert all(r["source_size"] == totals[source] and abs(r["target"] - target[source]) < 1e-6 for r in own)
        assert abs(sum(r["taken"] for r in own) - target[source]) <= max(r["size"] for r in own)
    assert all(r["size"] == sizes[r["doc_id"], r["source"]] and r["taken"] <= 3 * r["size"] for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mixture.document_mixture(documents.repartition(5)).collect()))
    assert mixture.document_mixture(nothing).count() == 0
    copies = mixture.take_copies(documents)
    assert copies.columns == documents.columns and copies.count() == sum(r["copies"] for r in found)


def test_mixture_is_close_on_many_documents(spark):
    rows = [(i, "w " * (1 + i % 37), "xyz"[i % 3]) for i in range(6000)]
    found = mixture.document_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in found.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) < 37


def test_scores_of_documents(documents, nothing):
    found = {str(r["doc_id"]): r for r in maxent.document_scores(documents).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [(r["doc_id"], [*WORD.findall((r["text"] or "").translate(lower)), None]) for r in documents.collect()]
    test = lambda d: d is not None and zlib.crc32(str(d).encode()) % 10 == 0
    seen = Counter(t for d, ts in tokens if not test(d) for t in ts)
    total = sum(seen.values())
    for d, ts in tokens:
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in ts)
        r = found[str(d)]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            test(d), len(ts), sum(t in seen for t in ts), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, abs(base)) and r["score"] < 0
    assert maxent.document_scores(nothing).count() == 0


def test_rare_words_are_joined(spark, tiny_dir, monkeypatch):
    table = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    whole = {r["doc_id"]: r for r in maxent.document_scores(table).collect()}
    monkeypatch.setattr(maxent, "frequent_words", lambda counts, find=maxent.frequent_words: find(counts, 50))
    for r in maxent.document_scores(table).collect():
        assert r["n_known"] == whole[r["doc_id"]]["n_known"]
        assert abs(r["base_score"] - whole[r["doc_id"]]["base_score"]) < 1e-6
    test = [r for r in whole.values() if r["held_out"]]
    assert sum(r["score"] for r in test) > sum(r["base_score"] for r in test)


def test_scores_follow_from_weights_and_counts(spark, monkeypatch):
    """Word by word, with made-up weights: the class by two choices, then the word by its share of the class."""
    rng = np.random.default_rng(4)
    weights = rng.normal(size=(maxent.FEATURES, maxent.WAYS)).astype(np.float32)
    monkeypatch.setattr(maxent, "fit_classes", lambda texts, prior: weights)
    words = "alpha beta gamma delta"
    texts = [" ".join(rng.choice(words.split(), size=int(n))) for n in rng.integers(0, 30, 40)] + [f"{words} unseen"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in maxent.score_texts(table, F.col("doc_id") == 40).collect()}

    def read(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return maxent.tokens(data, np.array([0, len(data)]))
    counts, kinds = Counter(), {}
    for text in texts[:-1]:
        for word, kind in zip(*(x.tolist() for x in read(text)[:2]), strict=True):
            counts[word] += 1
            kinds[word] = kind
    sizes = [0.1 + sum(n + 0.1 for w, n in counts.items() if kinds[w] == k) for k in range(maxent.CLASSES)]
    for doc, text in enumerate(texts):
        word, cls, owner = read(text)
        context, score = maxent.features(word, cls, owner), 0.0
        for i, (w, kind) in enumerate(zip(word.tolist(), cls.tolist(), strict=True)):
            low, width = 0, maxent.CLASSES
            for node in (0, 1 + kind // 16):
                width //= 16
                shares = [sum(sizes[low + c * width:low + (c + 1) * width]) for c in range(16)]
                rows = [(int(h) * int(maxent._NODE_FACTORS[node]) >> 48) % 2 ** 16 for h in context[:, i]]
                odds = [share * math.exp(sum(float(weights[r, c]) for r in rows)) for c, share in enumerate(shares)]
                pick = (kind - low) // width
                score += math.log10(odds[pick] / sum(odds))
                low += pick * width
            score += math.log10((counts[w] + 0.1) / sizes[kind])
        assert abs(found[doc] - score) < 1e-3 * max(1, abs(score))


def test_all_training_texts_are_fitted(spark, monkeypatch):
    fitted = []

    def fit(texts, prior):
        fitted.append((texts.count(), texts.rdd.getNumPartitions()))
        return np.zeros((maxent.FEATURES, maxent.WAYS), np.float32)

    monkeypatch.setattr(maxent, "fit_classes", fit)
    monkeypatch.setattr(maxent, "FIT_TASK_TOKENS", 4000, raising=False)
    table = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), "id").alias("text"))
    maxent.score_texts(table, F.col("doc_id") < 1000)
    assert fitted == [(29_000, 22)]


def test_packing_is_gapless_and_tight(documents, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.packed_documents(documents).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for r in rows:
        if r["doc_id"] is not None:
            part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
            assert r["start"] == 2048 * r["piece"] and r["length"] == len(part)
            assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    assert sum(r["length"] for r in rows if r["doc_id"] not in (None, 0)) == sum(len(v) for k, v in ids.items() if k)
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= 1 + math.ceil(sum(r["length"] for r in rows) / 2048 * 1.05)
    assert packing.packed_documents(nothing).count() == 0


def test_pattern_plan_uses_each_piece_once():
    counts = np.random.default_rng(4).integers(0, 30, 2049)
    plan = packing.plan(counts)
    used = np.zeros(2049, int)
    for lengths, times in plan:
        assert times > 0 and sum(lengths) <= 2048
        np.add.at(used, lengths, times)
    assert (used[1:] == counts[1:]).all()
    assert sum(t for _, t in plan) <= 1.02 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_lines_keep_one_of_each_group(spark, documents, nothing):
    # Made-up lines: two nearly equal, one equal, one different, blanks and a repeated short one.
    long = ("the quick brown fox jumps over the lazy dog and runs along the river bank until the evening comes at last "
            "when all the other animals of that wide green valley have gone to sleep under old trees")
    rows = [(1, f"{long} today\nshort\n\nunique line one"), (2, f"{long} again\nshort"), (3, long.upper() + "\n \nshorter"),
            (4, None), (5, ""), (6, "unique line one\nunique line one")]
    found = {r["doc_id"]: r for r in line_dedup.documents_without_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r["text"] for k, r in found.items()} == {1: rows[0][1], 2: "", 3: " \nshorter", 4: None, 5: "", 6: ""}
    assert {k: r["n_removed"] for k, r in found.items()} == {1: 0, 2: 2, 3: 1, 4: 0, 5: 0, 6: 2}
    odd = line_dedup.remove_repeated_lines(documents)
    assert odd.count() == documents.count() and odd.columns == [*documents.columns, "n_lines", "n_removed"]
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_unspaced_lines_match_brute_force(spark):
    # Made-up lines without blanks: URLs that start alike, and Chinese characters in random order.
    rng = random.Random(11)
    lines = ["https://www.example.com/" + "".join(rng.choice("abcdefghijklmnop") for _ in range(150)) for _ in range(20)]
    lines += ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(150)) for _ in range(20)]
    lines += [line[:5] + "#" + line[5:] for line in lines[::2]] + [line[:-1] + "#" for line in lines[1::4]]
    sets = [{line[i:i + 12] for i in range(len(line) - 11)} for line in lines]
    kept = [i for i, own in enumerate(sets) if not any(len(own & s) >= 0.8 * len(own | s) for s in sets[:i])]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert kept == list(range(40)) == sorted(r["doc_id"] for r in found.where("n_removed = 0").collect())


def test_shingles_start_at_words_and_cover_long_runs(spark):
    # Made-up lines: double blanks, tabs, runs of 12 and more characters, and none at all.
    lines = ["a  b\tcd efghijklmnopq r", "abcdefghijkl mnopqrstuvwxyz", "\u4e2d\u6587" * 9 + " end", " x", ""]

    def expected(line):
        starts = [m.start() + i for m in re.finditer(r"\S+", line) for i in range(max(1, len(m[0]) - 11))]
        return {line[i:i + 12] for i in starts}
    got = spark.createDataFrame(list(enumerate(lines)), "id int, line string").select("id", line_dedup._shingles(F.col("line")).alias("set"))
    hashes = spark.createDataFrame([(i, s) for i, line in enumerate(lines) for s in expected(line)], "id int, s string")
    want = hashes.groupBy("id").agg(F.collect_set(F.xxhash64("s")).alias("want"))
    found = {r["id"]: (set(r["set"]), set(r["want"] or ())) for r in got.join(want, "id", "left").collect()}
    assert len(found) == 5 and all(a == b for a, b in found.values())
