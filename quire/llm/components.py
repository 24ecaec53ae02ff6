"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.tables import materialize



def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge table."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(u, v)`` edges between long ids to ``(node, root)`` rows.

    ``root`` is the smallest id reachable from ``node``; roots themselves and
    ids without edges have no row. Every round first links each node's larger
    neighbours, then its smaller ones, to the smallest neighbour ("large star"
    and "small star"), until the edges no longer change. A round aggregates
    and joins the edge table; no component is gathered in one place.
    """
    stars = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .filter("u > v").distinct(), "edges")
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.filter("u > v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))
        )).alias("e")).select("e.*").filter("u > v").distinct()
        stars = materialize(small, "edges")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
