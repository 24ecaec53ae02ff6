"""Analyses over the paper store and the raw inputs: facets, author and
institution counts, collaboration graphs, version histories, sketches and
data-quality findings.

Counts are partial aggregations (combined per task before the shuffle), so a
key that holds a third of all rows still moves only one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import dates, text
from quire.operators import graph


def _count(name: str = "paper_count"):
    return F.count(F.lit(1)).cast("long").alias(name)


def top_institutions(store: DataFrame, size: int = 20) -> DataFrame:
    """Institutions named on the most papers, ties by name."""
    counts = (store.select(F.explode("institutions").alias("institution"))
              .groupBy("institution").agg(_count()))
    order = [F.desc("paper_count"), F.asc("institution")]
    top = counts.orderBy(*order).limit(size)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "institution", "paper_count"))


def top_authors(store: DataFrame) -> DataFrame:
    """Papers per exact author name (a name repeated on a paper counts once)."""
    return (store.select(F.explode(F.array_distinct("authors")).alias("author"))
            .groupBy("author").agg(_count()))


def revision_frequency(store: DataFrame) -> DataFrame:
    """Papers per number of versions."""
    return store.groupBy("version_count").agg(_count())


def topic_trend(store: DataFrame, category: str | None, keyword: str | None) -> DataFrame:
    """Papers per year whose tags contain ``category`` (case-sensitive
    substring of the space-joined tags) and whose stored title and abstract
    contain ``keyword`` (any case)."""
    cond = F.lit(True)
    if category:
        cond = cond & F.array_join("categories", " ").contains(F.lit(category))
    if keyword:
        joined = F.concat(F.col("title"), F.lit(" "), F.col("abstract"))
        cond = cond & F.coalesce(text.contains_ci(joined, keyword), F.lit(False))
    return store.filter(cond).groupBy("year").agg(_count())


def category_year_counts(store: DataFrame) -> DataFrame:
    """Facet table: papers per (primary category, year), per category and
    overall, as one rollup; ``level`` is 2, 1 and 0 respectively."""
    agg = store.rollup("primary_category", "year").agg(
        _count(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return agg.select("primary_category", "year", level.cast("int").alias("level"), "paper_count")


def monthly_submissions(store: DataFrame) -> DataFrame:
    """Papers per primary archive and publication month (year, month), the
    time series behind topic trends. Papers without a date form their own
    (null) month."""
    archive = text.archive("primary_category").alias("archive")
    return (store.groupBy(archive, "year", "month").agg(_count())
            .select("archive", F.col("year").cast("int"), F.col("month").cast("int"), "paper_count"))


def author_activity(store: DataFrame) -> DataFrame:
    """Per exact author name: first and last publication year and number of
    stored papers (a name repeated on one paper counts once), to tell
    active authors from dormant ones. Partial aggregation keeps a prolific
    name to one row per task before the shuffle."""
    rows = store.select(F.explode(F.array_distinct("authors")).alias("author"), "year")
    return rows.groupBy("author").agg(
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
        _count())


# ------------------------------------------------------------ co-authorship

def _paper_authors(store: DataFrame, max_authors: int) -> DataFrame:
    """Sorted distinct author names of papers with at most ``max_authors``."""
    names = F.array_sort(F.array_distinct("authors"))
    return (store.select(names.alias("names"))
              .filter(F.size("names") <= max_authors))


def coauthor_pairs(store: DataFrame, max_authors: int = 50) -> DataFrame:
    """Shared papers per unordered pair of author names (``a < b``).

    Papers with more than ``max_authors`` distinct names are skipped, so a
    paper yields at most max_authors * (max_authors - 1) / 2 pair rows.
    """
    def pairs(s):
        return F.flatten(F.transform(
            s, lambda x, i: F.transform(F.slice(s, i + 2, F.size(s)),
                                        lambda y: F.struct(x.alias("author_a"), y.alias("author_b")))))

    exploded = _paper_authors(store, max_authors).select(F.inline(pairs(F.col("names"))))
    return exploded.groupBy("author_a", "author_b").agg(_count())


def coauthor_components(store: DataFrame, max_authors: int = 50) -> DataFrame:
    """Connected components of the co-author graph.

    Each paper links its authors to its smallest author name (a star has the
    same connectivity as all pairs, with n - 1 edges instead of n(n-1)/2).
    """
    names = _paper_authors(store, max_authors).filter(F.size("names") >= 1)
    star = names.select(F.get(F.col("names"), 0).alias("a"), F.explode("names").alias("b"))
    labels = graph.components(star.select(F.col("b").alias("node")), star.filter("a != b"), "coauthors")
    sizes = labels.groupBy(F.col("label")).agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("author"), F.col("label").alias("component"),
                    "component_size"))


# ------------------------------------------------------------ version data

def version_history(store: DataFrame) -> DataFrame:
    """One row per stored version with its parsed time and the whole days
    since the previous version, computed inside each row (no window)."""
    with_time = F.transform(
        "versions", lambda v: F.struct(v["version"].alias("version"), v["created"].alias("created"),
                                       dates.parse_date_or_null(v["created"]).alias("created_at")))

    def with_gap(arr):
        return F.transform(arr, lambda x, i: F.struct(
            (i + 1).alias("position"), x["version"].alias("version"), x["created"].alias("created"),
            x["created_at"].alias("created_at"),
            F.when(i > 0, dates.days_between(F.get(arr, i - 1)["created_at"], x["created_at"]))
            .alias("days_since_previous")))

    rows = store.select("arxiv_id", text.let(with_time, with_gap).alias("_v"))
    return rows.select("arxiv_id", F.inline("_v")).select(
        "arxiv_id", F.col("position").cast("int"), "version", "created", "created_at",
        F.col("days_since_previous").cast("int"))


# ----------------------------------------------------------------- sketches

def approx_distinct_authors(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names, per primary archive
    and overall (archive null)."""
    names = store.select(text.archive("primary_category").alias("archive"),
                         F.explode_outer("authors").alias("author"))
    agg = names.rollup("archive").agg(
        F.approx_count_distinct("author", rsd).cast("long").alias("distinct_authors"),
        F.grouping_id().alias("_gid"))
    return agg.select(F.when(F.col("_gid") == 0, F.col("archive")).alias("archive"),
                      "distinct_authors")


def approx_length_quantiles(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of abstract and title lengths."""
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    q = store.agg(
        F.percentile_approx("abstract_length", probs, accuracy).alias("abstract_length"),
        F.percentile_approx("title_length", probs, accuracy).alias("title_length"))
    rows = q.select(F.inline(F.array(
        F.struct(F.lit("abstract_length").alias("measure"), F.col("abstract_length").alias("p")),
        F.struct(F.lit("title_length").alias("measure"), F.col("title_length").alias("p")))))
    return rows.select("measure", *[F.get("p", i).cast("int").alias(name)
                                    for i, name in enumerate(["p50", "p90", "p99"])])


def frequent_keywords(store: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keywords carried by at least ``min_share`` of the stored papers.

    Keyword counts come from one partial aggregation; the paper total is a
    one-row aggregate joined by broadcast.
    """
    n = store.agg(F.count(F.lit(1)).alias("_n"))
    counts = (store.select(F.explode(F.array_distinct("keywords")).alias("keyword"))
              .groupBy("keyword").agg(_count()))
    return (counts.join(F.broadcast(n), how="inner", on=F.lit(True))
            .filter(F.col("paper_count") >= F.col("_n") * F.lit(min_share))
            .select("keyword", "paper_count"))


def rising_keywords(store: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` keywords whose share of the year's papers grew most
    since the year before, ties by keyword.

    A keyword counts for its own year and, as the earlier count, for the year
    after, so one aggregation gives both. Gains of a year share a denominator;
    their whole numerators are compared, so rounding never decides. Years whose
    preceding year has no papers are left out.
    """
    def with_year_before(rows, *keys):
        counts = rows.groupBy("year", *keys).agg(_count())
        both = F.array(F.struct("year", F.col("paper_count"), F.lit(0).cast("long").alias("previous_count")),
                       F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("long").alias("paper_count"),
                                F.col("paper_count").alias("previous_count")))
        return counts.select(*keys, F.inline(both)).groupBy("year", *keys).agg(
            F.sum("paper_count").alias("paper_count"), F.sum("previous_count").alias("previous_count"))

    used = with_year_before(store.select("year", F.explode(F.array_distinct("keywords")).alias("keyword")), "keyword")
    years = with_year_before(store.select("year")).filter("paper_count > 0 and previous_count > 0").select(
        "year", F.col("paper_count").alias("_all"), F.col("previous_count").alias("_all_before"))
    # Years have four digits, so their table is always small.
    rows = used.join(F.broadcast(years), "year").withColumn(
        "_rise", F.col("paper_count") * F.col("_all_before") - F.col("previous_count") * F.col("_all"))
    best = Window.partitionBy("year").orderBy(F.desc("_rise"), "keyword")
    return (rows.filter("_rise > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("year", "rank", "keyword", "paper_count", "previous_count",
                    (F.col("paper_count") / F.col("_all") - F.col("previous_count") / F.col("_all_before"))
                    .alias("gain")))


# ---------------------------------------------------------- input findings

def content_digest(df: DataFrame, exclude: list[str]) -> "F.Column":
    """SHA-256 of a row's columns except ``exclude`` (nulls kept distinct)."""
    cols = [c for c in df.columns if c not in exclude]
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def duplicate_ids(records: DataFrame, key: str = "id", order: str = "src_order") -> DataFrame:
    """Ids found on two or more records, with their record count, number of
    different contents and first and last position."""
    digest = content_digest(records, [order])
    return (records.select(F.col(key), F.col(order), digest.alias("_d"))
            .groupBy(key).agg(
                F.count(F.lit(1)).cast("long").alias("records"),
                F.count_distinct("_d").cast("long").alias("distinct_contents"),
                F.min(order).alias("first_src_order"), F.max(order).alias("last_src_order"))
            .filter(F.col("records") >= 2))


def running_before(df: DataFrame, key: str, order: str, value: str, how: str = "max",
                   block_size: int = 1 << 16) -> DataFrame:
    """Add ``_before``: the max (or, with ``how="sum"``, the sum) of ``value``
    over earlier rows of the same key (by ``order``), null for a key's first row.

    Rows are cut into blocks of ``order`` values, so no window sees more
    than one block of a key: block totals are aggregated, their prefix is a
    window over blocks, and each row combines it with a running total inside
    its own block. A key with a third of all rows is spread over its blocks.
    """
    total = {"max": F.max, "sum": F.sum}[how]
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    blocks = blocked.groupBy(key, "_blk").agg(total(value).alias("_total"))
    w_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(key, "_blk", total("_total").over(w_blocks).alias("_earlier"))
    w_rows = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.withColumn("_inner", total(value).over(w_rows)).join(prefix, [key, "_blk"], "left")
    inner, earlier = F.col("_inner"), F.col("_earlier")
    both = F.greatest(inner, earlier) if how == "max" else F.coalesce(inner + earlier, inner, earlier)
    return joined.withColumn("_before", both).drop("_blk", "_inner", "_earlier")


def out_of_order_revisions(feed_rows: DataFrame) -> DataFrame:
    """Ids whose lines arrived with fewer versions than an earlier line.

    ``feed_rows`` are usable feed lines with ``line_id``, ``id`` and
    ``versions``.
    """
    lines = feed_rows.filter(F.col("id").isNotNull()).select(
        "line_id", F.col("id").alias("arxiv_id"),
        F.coalesce(F.size("versions"), F.lit(0)).cast("int").alias("nv"))
    marked = running_before(lines, "arxiv_id", "line_id", "nv")
    late = F.coalesce(F.col("nv") < F.col("_before"), F.lit(False))
    return (marked.groupBy("arxiv_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(late).cast("long").alias("late_lines"),
        F.max("nv").cast("int").alias("max_versions"))
        .filter(F.col("lines") >= 2))
