"""Exact duplicates against a dictionary of texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from torquelens.llm import exact_duplicates


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    return groups


def test_groups_match_a_dictionary_of_texts(spark):
    rng = random.Random(3)
    # Made-up texts: copies in groups of one to hundreds, near copies, odd rows and a long text.
    rows = [(i, f"text {rng.randrange(400)}") for i in range(600)] + [(i, "hot") for i in range(1000, 1700)]
    rows += [(2000, None), (2001, ""), (2002, " "), (2003, "Hot"), (2004, "hot "), (2005, "x" * 3_000_000),
             (2006, "x" * 3_000_000), (None, "only without an id"), (None, "hot"), (2007, "twice"), (2007, "twice")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, fingerprint string, row int")
    got = exact_duplicates.exact_copies(df.repartition(5)).collect()
    groups = brute_force(rows)
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids) and (-1 if r.keep_id is None else r.keep_id) == max(ids)
        assert not r.kept or r.doc_id == r.keep_id
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(list(by_digest))


def test_empty_table_and_rows_that_stay(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "z")], "doc_id long, text string, source string")
    assert exact_duplicates.exact_copies(df.where("false")).collect() == []
    assert {tuple(r) for r in exact_duplicates.without_copies(df).collect()} == {(2, "a", "y"), (3, "b", "z")}


def test_filters_merge_without_loss(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(-2**63, 2**63 - 1, 60_000)
    values = np.r_[values, values[:5_000], np.repeat(values[:3], 900), [-1, -1, 0, 0, 0]]
    df = spark.createDataFrame([(int(v),) for v in values], "fingerprint long").repartition(7)
    got = {r.fingerprint: r.n for r in exact_duplicates.repeated_fingerprints(df).collect()}
    assert got == {v: n for v, n in Counter(values.tolist()).items() if n > 1}
    assert exact_duplicates.repeated_fingerprints(df.where(F.lit(False))).count() == 0
