"""The states that a paper's metadata went through, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.analytics import running_before

#: Enriched columns whose changes make a new state, in report order.
COMPARED = ["title", "abstract", "authors", "categories", "journal_ref", "doi", "comments", "version_count"]
#: Feed lines follow all snapshot records.
_FEED_START = 1 << 62


def record_history(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per paper and state: (arxiv_id, state, source, source_line,
    records, changed, is_current).

    ``snapshot`` and ``feed`` are enriched records with ``src_order`` and
    ``line_id``. A state lasts while the compared columns stay the same; null and
    '' differ. Records without an id count as one paper. Only digests of the
    columns are moved, and no step needs all records of a paper in one place.
    """
    digests = F.array(*[F.sha2(F.to_json(F.struct(c)), 256) for c in COMPARED]).alias("digests")
    paper = F.struct("arxiv_id").alias("paper")  # a null id inside a struct still equals itself
    records = snapshot.select(paper, F.col("src_order").alias("at"), digests).unionByName(
        feed.select(paper, (F.col("line_id") + F.lit(_FEED_START)).alias("at"), digests))

    # The record before a record is the greatest of all earlier ones.
    seen = running_before(records.withColumn("record", F.struct("at", "digests")), "paper", "at", "record")
    before = F.col("_before.digests")
    changed = F.filter(F.array(*[F.when(F.get("digests", F.lit(i)) != F.get(before, F.lit(i)), F.lit(c))
                                 for i, c in enumerate(COMPARED)]), lambda c: c.isNotNull())
    marked = seen.select("paper", "at", F.when(before.isNull(), F.array().cast("array<string>"))
                         .otherwise(changed).alias("changed"),
                         before.isNull().alias("is_first"))
    starts = F.when(F.col("is_first") | (F.size("changed") > 0), 1).otherwise(0)
    counted = running_before(marked.withColumn("starts", starts), "paper", "at", "starts", "sum")
    states = (counted.withColumn("state", (F.coalesce("_before", F.lit(0)) + F.col("starts")).cast("int"))
              .groupBy("paper", "state")
              .agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("records"),
                   F.min_by("changed", "at").alias("changed")))
    last = states.groupBy("paper").agg(F.max("state").alias("last"))
    from_feed = F.col("at") >= _FEED_START
    return states.join(last, "paper").select(
        "paper.arxiv_id", "state", F.when(from_feed, "feed").otherwise("snapshot").alias("source"),
        F.when(from_feed, F.col("at") - F.lit(_FEED_START)).otherwise(F.col("at")).alias("source_line"),
        "records", "changed", (F.col("state") == F.col("last")).alias("is_current"))
