"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; ``run``
writes it as Parquet to the session's shared folder and hands the reread table
to the next one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquelens.llm import language, line_dedup, mixture, near_duplicates, packing
from torquelens.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, which are in no language, and name the language where ``lang`` is null.

    If no document has a language to learn from, ``lang`` stays as it is.
    """
    lettered = docs.where(language.has_letters(F.col("text")))
    found = language.identify(lettered.select(F.struct(*docs.columns).alias("row"), "text"), language.fit(docs), keep=["row"])
    named = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(language.UNDETERMINED)))
    return found.select(*(named.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-identical lines; documents left without any text go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    rest = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs).select(docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixture.take_copies(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 2,048."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("mixture", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
