"""The keyed paper store: one enriched row per ``arxiv_id``.

Keeping the last record per key is an aggregation, ``max_by(row, order)``,
rather than a window: Spark combines rows map-side before the shuffle, so a
paper id that repeats on a third of all rows still leaves each task only one
partial row per key. It sorts whole rows, so in a snapshot, where few ids repeat,
only the records of repeated ids go through it. Upserts of small batches broadcast the batch (behind a
size check) and never shuffle the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.operators import papers
from quire.operators.sizing import broadcast_if_small
from quire.sources.tables import materialize


def last_per_key(df: DataFrame, key: str = "arxiv_id", order: str = "src_order",
                 order_cols: list[str] | None = None) -> DataFrame:
    """The row with the greatest order value for each key (whole rows).

    ``order_cols`` may name several columns, compared left to right.
    """
    cols = [c for c in df.columns if c != key]
    ordering = (F.struct(*[F.col(c) for c in order_cols]) if order_cols else F.col(order))
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_w")
    return df.groupBy(key).agg(winner).select(key, *[F.col("_w")[c].alias(c) for c in cols])


def last_of_repeated(df: DataFrame, key: str = "arxiv_id", order: str = "src_order", key_limit: int = 1_000_000) -> DataFrame:
    """The rows of ``last_per_key``, for large tables in which few keys repeat.

    Keys alone are counted first. Rows whose key is found once then stay where
    they are, neither sorted nor held in memory.
    """
    repeated = df.groupBy(F.col(key).alias("_key")).count().filter("count > 1").select("_key")
    repeated = broadcast_if_small(materialize(repeated, "repeated-keys"), key_limit)
    same = F.col(key).eqNullSafe(F.col("_key"))
    return df.join(repeated, same, "left_anti").unionByName(
        last_per_key(df.join(repeated, same, "left_semi"), key, order))


def _latest_records(records: DataFrame) -> DataFrame:
    """The last valid raw record per paper id."""
    return last_of_repeated(records.filter(papers.usable_predicate() & papers.reject_reason().isNull()), "id")


def latest_papers(records: DataFrame, *columns: str) -> DataFrame:
    """The last valid record per paper id, normalised (by default all columns)."""
    latest = papers.normalize_papers(_latest_records(records))
    return latest.select("arxiv_id", "src_order", *columns) if columns else latest


def load_paper_store(records: DataFrame, as_of=None) -> DataFrame:
    """Store rows of a whole snapshot: valid records only, last per id.

    Only the records that are kept are normalised and enriched (the costly part).
    They are dealt out by id before it, so that all cores share it however the
    records are filed.
    """
    return papers.enrich_records(_latest_records(records).repartition("id"), as_of).select(
        "src_order", *schemas.ENRICHED_COLUMNS)


def upsert(store: DataFrame, batch: DataFrame, key: str = "arxiv_id",
           order: str = "src_order", batch_row_limit: int = 1_000_000) -> DataFrame:
    """Insert or replace whole rows by key; the batch wins over the store and,
    within the batch, the row with the greatest order value wins.

    The batch is reduced to one row per key; when it is small enough it is
    broadcast, so the stored side is filtered map-side with no exchange.
    """
    latest = last_per_key(batch, key, order)
    keys = broadcast_if_small(latest.select(F.col(key).alias("_key")), batch_row_limit)
    kept = store.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    return kept.unionByName(latest.select(*store.columns))


def store_summary(store: DataFrame) -> DataFrame:
    """Number of stored papers."""
    return store.agg(F.count(F.lit(1)).cast("long").alias("total_papers"))


def top_primary_categories(store: DataFrame, size: int = 5) -> DataFrame:
    """The largest primary-category buckets, ties by key."""
    counts = store.groupBy(F.col("primary_category").alias("key")).agg(
        F.count(F.lit(1)).cast("long").alias("doc_count"))
    top = counts.orderBy(F.desc("doc_count"), F.asc("key")).limit(size)
    return _ranked(top, [F.desc("doc_count"), F.asc("key")]).select("rank", "key", "doc_count")


def recent_years(store: DataFrame, size: int = 5) -> DataFrame:
    """Counts for the latest years present, latest first."""
    counts = store.groupBy("year").agg(F.count(F.lit(1)).cast("long").alias("doc_count"))
    top = counts.orderBy(F.desc("year")).limit(size)
    return _ranked(top, [F.desc("year")]).select("rank", "year", "doc_count")


def _ranked(small: DataFrame, order) -> DataFrame:
    """Rank rows of an already limited (small) frame."""
    from pyspark.sql import Window
    return small.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
