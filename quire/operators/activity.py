"""Active authors per archive, from monthly summaries that can be added up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions import dates

#: Size of the sketches of author names; their standard error is below 1%.
SKETCH_SIZE_LOG2 = 14


def archive() -> Column:
    """The primary category up to its first dot."""
    return F.substring_index(F.coalesce("primary_category", F.lit("")), ".", 1)


def monthly_authors(store: DataFrame, as_of=None) -> DataFrame:
    """(archive, month, papers, authors) with one summary per archive and month
    of publication; ``month`` counts from year 0 and ``authors`` is a sketch of
    the distinct names. Papers dated ``as_of`` or later have no known date and
    are left out."""
    month = F.year("published_date") * 12 + F.month("published_date") - 1
    named = store.filter(F.col("published_date") < dates.as_of_literal(as_of)).select(
        archive().alias("archive"), month.alias("month"), F.posexplode_outer("authors").alias("place", "author"))
    return named.groupBy("archive", "month").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).cast("long").alias("papers"),
        F.hll_sketch_agg("author", SKETCH_SIZE_LOG2).alias("authors"))


def active_authors(summaries: DataFrame, months: int = 12) -> DataFrame:
    """(archive, year, month, papers, authors): papers and distinct authors in the
    ``months`` months that end with each month, for every archive and, with a
    null archive, for all together. Reads monthly summaries only."""
    last = summaries.agg(F.max("month").alias("last"))
    ends = F.sequence("month", F.least(F.col("month") + months - 1, F.col("last")))
    spans = (summaries.join(F.broadcast(last)).withColumn("end", F.explode(ends))
             .withColumn("archive", F.explode(F.array("archive", F.lit(None).cast("string")))))
    return spans.groupBy("archive", "end").agg(
        F.sum("papers").alias("papers"), F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors")).select(
        "archive", F.floor(F.col("end") / 12).cast("int").alias("year"), (F.col("end") % 12 + 1).cast("int").alias("month"),
        "papers", "authors")
