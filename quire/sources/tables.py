"""Readers for the tables a deployment keeps as Parquet folders.

A data folder holds one ``<name>.parquet`` per table: ``paper_records`` (the
metadata snapshot, one raw record per row), ``paper_feed`` (raw JSON Lines
deliveries, one line per row), ``run_log`` and ``search_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import fresh_dir

PAPER_RECORDS = "paper_records"
PAPER_FEED = "paper_feed"
RUN_LOG = "run_log"
SEARCH_REQUESTS = "search_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Text enrichment is CPU-bound per row. A small file with few row groups
    scans as one or two partitions and would leave most cores idle; such an
    input is spread round-robin. A large input already has many more
    partitions than cores and is returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot records with their ``src_order`` row key."""
    return spread(read_table(spark, data_dir, PAPER_RECORDS))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines: line_id, delivery, line_no, received_at, value."""
    return spread(read_table(spark, data_dir, PAPER_FEED))


def read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, RUN_LOG)
    return df.withColumn("papers_processed", F.col("papers_processed").cast("long"))


def read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEARCH_REQUESTS)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back.

    A job that needs a result more than once, or that iterates, keeps its plan
    short this way, and a lost executor costs a re-read instead of a
    recomputation of everything before it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
