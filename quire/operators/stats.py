"""Corpus statistics: parseable records, most frequent archives, input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import text


def top_archives(records: DataFrame, size: int = 10, order_col: str = "src_order") -> DataFrame:
    """The archives with the most tags (a paper with two tags of an archive
    adds two); ties go to the archive whose first tag occurs earliest.

    Tags are exploded per record and counted with a partial aggregate, so the
    shuffle carries one row per (task, archive).
    """
    tags = records.select(
        F.col(order_col),
        F.posexplode(text.split_categories("categories")).alias("pos", "tag"))
    counts = tags.groupBy(text.archive("tag").alias("archive")).agg(
        F.count(F.lit(1)).cast("long").alias("tag_count"),
        F.min(F.struct(F.col(order_col), F.col("pos"))).alias("_first"))
    order = [F.desc("tag_count"), F.asc("_first")]
    top = counts.orderBy(*order).limit(size)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "archive", "tag_count"))


def input_files_size(spark: SparkSession, path: str) -> DataFrame:
    """Total bytes of the files under ``path``, from file metadata only.

    A ``binaryFile`` scan that selects only ``length`` lists the files
    without reading their contents.
    """
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(path).select("path", "length"))
    return files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"))


def corpus_size(spark: SparkSession, path: str) -> DataFrame:
    """Size of the input files in mebibytes."""
    return input_files_size(spark, path).select(
        (F.col("bytes") / F.lit(1024 * 1024)).cast("double").alias("file_size_mb"))


def dataset_stats(spark: SparkSession, records: DataFrame, path: str, size: int = 10) -> DataFrame:
    """The statistics report: one row per top archive with the record count
    and input size repeated; a single row of nulls when there are no tags."""
    totals = records.agg(F.count(F.lit(1)).cast("long").alias("total_papers")).crossJoin(
        corpus_size(spark, path))
    top = top_archives(records, size)
    # Both sides of this join hold at most ``size`` and one row.
    return (totals.join(F.broadcast(top), how="left", on=F.lit(True))
            .select("rank", "archive", "tag_count", "total_papers", "file_size_mb"))
