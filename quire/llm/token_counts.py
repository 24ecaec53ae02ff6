"""Exact histogram of encoded document lengths, with totals for every context
limit.

Documents are aggregated by their number of tokens. Sums over the histogram
then say, for any limit, how many documents fit whole, how many tokens remain
when longer ones are truncated, and which share of the corpus is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tokens import encode, read_vocabulary
from quire.sources.tables import materialize

#: Lengths whose sums are taken together before the running totals.
BLOCK = 1024


def token_lengths(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``length``: the number of tokens of each text; null counts as empty."""
    vocabulary = read_vocabulary(tokenizer_dir)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(encode(t.as_py(), vocabulary)) for t in batch.column("text")], pa.int64())], names=["length"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per occurring length, which is also a context limit.

    Columns: ``length``; ``documents`` with it; ``tokens`` in them;
    ``longer_documents``; ``whole_tokens`` in documents of at most this length;
    ``truncated_total``, the corpus total when longer documents are cut to this
    length; ``quantile``, the share of documents of at most this length. An
    empty table gives no rows.
    """
    # Used twice below; stored, so that texts are encoded once.
    histogram = materialize(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents")), "token-lengths")
    histogram = histogram.withColumn("tokens", F.col("length") * F.col("documents")).withColumn(
        "block", F.floor(F.col("length") / BLOCK))
    # Suffix sums in two levels: over whole blocks, then inside each block.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"),
        *(F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"))
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = {c: F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.col(f"{c[0]}_above") for c in ("documents", "tokens")}
    return (histogram.join(blocks, "block")
            .select("length", "documents", "tokens", longer["documents"].alias("longer_documents"),
                    (F.col("t_all") - longer["tokens"]).alias("whole_tokens"), "d_all")
            .select("length", "documents", "tokens", "longer_documents", "whole_tokens",
                    (F.col("whole_tokens") + F.col("length") * F.col("longer_documents")).alias("truncated_total"),
                    (1 - F.col("longer_documents") / F.col("d_all")).alias("quantile")))
