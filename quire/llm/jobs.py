"""Jobs of ``(spark, data_dir)`` that run the training-data operators over the
whole ``documents``, ``embeddings`` and ``pages`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (embedding_dedup, exact_dedup, html_text, mixing, ngram_join, packing, pii,
                       quality, secret_scan, token_counts, toxicity)
from quire.llm.spans import count_kind, spans_text
from quire.sources.tables import read_table


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a shingle similarity of at least 0.8."""
    return ngram_join.ngram_jaccard_components(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.deduplicate(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in each document."""
    found = pii.find_pii(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in pii.BASE_KINDS),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in each document, and how many of them look live. A
    source is the owner of its documents; each language of it is a repository."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"),
                                     F.concat_ws("/", "source", "lang"), F.col("source"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"), "n_live")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document under tempered source, language and topic shares."""
    return mixing.mixing_probabilities(read_table(spark, data_dir, "documents"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document lengths in tokens, with totals for every context limit."""
    return token_counts.length_histogram(token_counts.token_lengths(read_table(spark, data_dir, "documents")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the ``labels`` table."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of one label, at a cosine of at least 0.98."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt from the ``labels`` table."""
    return quality.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
