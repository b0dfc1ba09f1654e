"""The corpus pipeline, stage by stage, on made-up documents."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, lang_pred string"
WORDS = {"en": "the of and house water light to in that with", "de": "der und das haus wasser licht zu nicht mit ist"}


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two languages, with copies, shared lines, Windows line ends and odd rows."""
    rng = random.Random(6)
    out = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = "\n".join(" ".join(rng.choices(WORDS[lang].split(), k=25)) for _ in range(3))
        out.append((i, text, lang if i % 10 else None, "ab"[i % 2]))
    out += [(200 + i, out[5][1], "de", "a") for i in range(6)]
    out += [(300, None, "en", None), (301, "", None, "a"), (302, "12 34 !!", None, "a"),
            (303, "first line of this one\r\n\r\nsecond line of that one\r\n\r\n", "en", "b"),
            (None, "a text without any id but with words", None, "b")]
    return [(*r, len(r[1] or ""), 0.5, "x", "y") for r in out]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_languages_are_named_and_texts_without_letters_go(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = by_id(corpus_pipeline.known_language(spark, docs, ""))
    assert {r[0] for r in rows} - got.keys() == {300, 301, 302}
    for r in rows:
        if r[0] in got:
            assert tuple(got[r[0]])[:2] == r[:2] and tuple(got[r[0]])[3:] == r[3:]
            assert got[r[0]].lang == (r[2] or ("en", "de")[(r[0] or 0) % 2])


def test_unlabelled_corpus_is_kept(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.known_language(spark, docs, "").collect()
    assert len(got) == len(rows) - 3 and not any(r.lang for r in got)


def test_lines_copies_and_mixture(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    lines = by_id(corpus_pipeline.unrepeated_lines(spark, docs, ""))
    assert lines[303].text == rows[-2][1] and lines[7].text == rows[7][1]  # blank lines and single lines stay
    assert sum(i in lines for i in (5, *range(200, 206))) == 1
    singles = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert singles.columns == docs.columns
    kept = by_id(singles)
    assert sum(i in kept for i in (5, *range(200, 206))) == 1 and {r[0] for r in rows[:120]} - {5} <= kept.keys()
    mixed = corpus_pipeline.weighted_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_run_packs_what_is_left(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and max(r.offset + r.length for r in packed) <= 2048
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
