"""Corpus jobs over a tables folder holding ``documents`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from torquelens.llm import (exact_duplicates, language, line_dedup, maxent, mixture, near_duplicates, packing,
                            repeated_passages, token_shards, vector_duplicates, vector_search)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-identical documents, so that training sees each text once."""
    return near_duplicates.document_groups(_table(spark, tables, "documents"))


def language_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document."""
    return language.document_languages(_table(spark, tables, "documents"))


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 200 bytes or more that occur elsewhere too."""
    return repeated_passages.documents_without_repeats(_table(spark, tables, "documents"))


def nearest_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest vectors of the query rows."""
    return vector_search.nearest_vectors(_table(spark, tables, "embeddings"))


def vector_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-identical vectors."""
    return vector_duplicates.vector_groups(_table(spark, tables, "embeddings"))


def token_shards_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token shards in training order."""
    return token_shards.document_shards(_table(spark, tables, "documents"))


def mixture_job(spark: SparkSession, tables: str) -> DataFrame:
    """Decide how often the training mix takes each document."""
    return mixture.document_mixture(_table(spark, tables, "documents"))


def language_model_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a language model learned from the corpus."""
    return maxent.document_scores(_table(spark, tables, "documents"))


def packing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into fixed-length training sequences."""
    return packing.packed_documents(_table(spark, tables, "documents"))


def line_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that nearly repeat a line elsewhere in the corpus."""
    return line_dedup.documents_without_repeated_lines(_table(spark, tables, "documents"))


def exact_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Group identical documents and mark the one of each group that stays."""
    return exact_duplicates.exact_copies(_table(spark, tables, "documents"))
