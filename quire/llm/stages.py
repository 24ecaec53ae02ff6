"""The operators as steps that hand a documents table on.

Every step takes documents (``doc_id, text, lang, source, n_chars``) and returns
those it keeps with the same columns, except packing, which ends a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from quire.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier calls toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    copies = exact_dedup.deduplicate(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = ngram_join.ngram_jaccard_components(docs)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents towards tempered shares of source, language and topic."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences: each document's pieces with their token ids."""
    return packing.pack_documents(docs)
