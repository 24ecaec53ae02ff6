"""Jobs over the keyed paper store.

``load_paper_store`` enriches every valid snapshot record, keeps the last
record per paper id and writes the store, its postings and field statistics
and the rejected records (with their reason) as Parquet tables under the
session's work folder. The facet, analysis and search jobs read those
tables; within one application a data folder's store is built once and
then reused.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire import session as qs
from quire.functions import text
from quire.operators import activity, analytics, identities, influence, papers, phrases, quality, search, semantic, store, trends
from quire.sources import fs, tables

#: Example search text, the most frequent request in the search log.
EXAMPLE_QUERY = "graph neural networks"


@dataclass(frozen=True)
class StoreTables:
    """Paths of one written store and its search tables."""
    store: str
    postings: str
    field_stats: str
    rejects: str


_BUILT: dict[tuple, StoreTables] = {}
_LOCK = threading.Lock()


def snapshot_rejects(records: DataFrame) -> DataFrame:
    """Snapshot records that never enter the store, with their reason:
    a null title, abstract or categories, then enrichment's rejections."""
    normalized = papers.normalize_papers(records)
    reason = (F.when(F.col("title").isNull(), F.lit("null_title"))
              .when(F.col("abstract").isNull(), F.lit("null_abstract"))
              .when(F.col("categories").isNull(), F.lit("null_categories")))
    dropped = records.select("src_order", F.col("id").alias("arxiv_id"), reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())
    rejected = papers.reject_invalid(normalized).filter(F.col("reason").isNotNull())
    return dropped.unionByName(rejected)


def write_store(spark: SparkSession, records: DataFrame, out_dir: str, as_of=None) -> StoreTables:
    """Build the store from raw records and write it with its search tables."""
    paths = StoreTables(f"{out_dir}/store", f"{out_dir}/postings", f"{out_dir}/field_stats",
                        f"{out_dir}/rejects")
    built = store.load_paper_store(records, as_of)
    # The rows are partitioned by their key: a point lookup touches one partition,
    # and the written files carry no duplicates.
    built.write.mode("overwrite").parquet(paths.store)
    stored = spark.read.parquet(paths.store)
    search.write_postings(stored, paths.postings)
    search.field_statistics(stored).coalesce(1).write.mode("overwrite").parquet(paths.field_stats)
    snapshot_rejects(records).write.mode("overwrite").parquet(paths.rejects)
    return paths


def store_tables(spark: SparkSession, data_dir: str, as_of=None) -> StoreTables:
    """The written store of a data folder, built when its records are new or
    have changed."""
    records = fs.file_versions(spark, tables.table_path(data_dir, tables.PAPER_RECORDS))
    key = (spark.sparkContext.applicationId, records, str(as_of))
    with _LOCK:
        if key not in _BUILT:
            out = qs.fresh_dir(spark, "store")
            _BUILT[key] = write_store(spark, tables.read_records(spark, data_dir), out, as_of)
        return _BUILT[key]


def read_store(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return spark.read.parquet(store_tables(spark, data_dir, as_of).store)


def read_search_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = store_tables(spark, data_dir)
    return search.read_postings(spark, t.postings), spark.read.parquet(t.field_stats)


# -------------------------------------------------------------------- jobs

def load_paper_store_job(spark, data_dir):
    return read_store(spark, data_dir).select(
        "arxiv_id", "src_order", "title", "authors", "primary_category", "year",
        "version_count", "keywords", "institutions", "abstract_length")


def indexed_count_job(spark, data_dir):
    return store.store_summary(read_store(spark, data_dir))


def top_primary_categories_job(spark, data_dir):
    return store.top_primary_categories(read_store(spark, data_dir))


def recent_years_job(spark, data_dir):
    return store.recent_years(read_store(spark, data_dir))


def top_institutions_job(spark, data_dir):
    return analytics.top_institutions(read_store(spark, data_dir))


def top_authors_job(spark, data_dir):
    return analytics.top_authors(read_store(spark, data_dir))


def revision_frequency_job(spark, data_dir):
    return analytics.revision_frequency(read_store(spark, data_dir))


def topic_trend_job(spark, data_dir, c: str = "cs", k: str = "learning"):
    return analytics.topic_trend(read_store(spark, data_dir), c, k)


def monthly_submissions_job(spark, data_dir):
    return analytics.monthly_submissions(read_store(spark, data_dir))


def author_activity_job(spark, data_dir):
    return analytics.author_activity(read_store(spark, data_dir))


def search_request_stats_job(spark, data_dir):
    return search.request_stats(tables.read_search_requests(spark, data_dir))


def coauthor_pairs_job(spark, data_dir, max_authors: int = 50):
    return analytics.coauthor_pairs(read_store(spark, data_dir), max_authors)


def coauthor_components_job(spark, data_dir, max_authors: int = 50):
    qs.checkpoint_dir(spark)
    return analytics.coauthor_components(read_store(spark, data_dir), max_authors)


def category_year_counts_job(spark, data_dir):
    return analytics.category_year_counts(read_store(spark, data_dir))


def version_history_job(spark, data_dir):
    return analytics.version_history(read_store(spark, data_dir))


def approx_distinct_authors_job(spark, data_dir):
    return analytics.approx_distinct_authors(read_store(spark, data_dir))


def approx_length_quantiles_job(spark, data_dir):
    return analytics.approx_length_quantiles(read_store(spark, data_dir))


def approx_top_keywords_job(spark, data_dir):
    return analytics.frequent_keywords(read_store(spark, data_dir), 0.01)


def rising_keywords_job(spark, data_dir, k: int = 10):
    return analytics.rising_keywords(read_store(spark, data_dir), k)


def missing_fields_job(spark, data_dir):
    return quality.missing_fields(read_store(spark, data_dir), schemas.ENRICHED_COLUMNS)


def author_identities_job(spark, data_dir):
    return identities.author_identities(
        store.latest_papers(tables.read_records(spark, data_dir), "authors_parsed"))


def author_influence_job(spark, data_dir, damping: float = 0.85):
    people = tables.materialize(author_identities_job(spark, data_dir), "author-identities")
    return influence.author_influence(people, damping)


def active_authors_job(spark, data_dir, months: int = 12):
    """Active authors over every span of ``months`` months, from one written
    summary per archive and month."""
    summaries = activity.monthly_authors(read_store(spark, data_dir))
    return activity.active_authors(tables.materialize(summaries, "monthly-authors"), months)


def latest_clean_texts(spark, data_dir):
    """Title and abstract of each stored paper, cleaned but not cut."""
    kept = store.latest_papers(tables.read_records(spark, data_dir), "title", "abstract")
    return kept.select("arxiv_id", *(text.clean_text(c).alias(c) for c in ("title", "abstract")))


def key_phrases_job(spark, data_dir, min_papers: int = 3):
    return phrases.key_phrases(latest_clean_texts(spark, data_dir), min_papers)


def trend_breaks_job(spark, data_dir):
    return trends.trend_breaks(read_store(spark, data_dir))


def upsert_papers_job(spark, data_dir, as_of=None):
    """Upsert of the later half of the snapshot onto a store of the earlier
    half (split at the median position); equals loading the whole snapshot."""
    records = tables.read_records(spark, data_dir)
    median = records.agg(F.percentile_approx("src_order", 0.5, 10_000).alias("m"))
    with_half = records.join(F.broadcast(median), how="inner", on=F.lit(True))
    old = store.load_paper_store(with_half.filter(F.col("src_order") < F.col("m")).drop("m"), as_of)
    normalized = papers.normalize_papers(with_half.filter(F.col("src_order") >= F.col("m")).drop("m"))
    batch = papers.enrich_papers(normalized, as_of)
    out = qs.fresh_dir(spark, "upsert")
    old.write.mode("overwrite").parquet(f"{out}/old")
    merged = store.upsert(spark.read.parquet(f"{out}/old"), batch)
    merged.write.mode("overwrite").parquet(f"{out}/new")
    return spark.read.parquet(f"{out}/new").select(
        "arxiv_id", "src_order", "title", "authors", "year", "version_count")


def build_postings_job(spark, data_dir):
    postings, _ = read_search_tables(spark, data_dir)
    return postings


def field_statistics_job(spark, data_dir):
    _, stats = read_search_tables(spark, data_dir)
    return stats


def search_papers_job(spark, data_dir, q: str = EXAMPLE_QUERY, size: int = 10):
    postings, stats = read_search_tables(spark, data_dir)
    return search.search(spark, postings, stats, read_store(spark, data_dir), q, size)


def search_all_fields_job(spark, data_dir, q: str = "cs.LG", size: int = 10):
    postings, stats = read_search_tables(spark, data_dir)
    return search.search_all_fields(spark, postings, stats, q, size)


def batch_search_job(spark, data_dir):
    postings, stats = read_search_tables(spark, data_dir)
    return search.batch_search(postings, stats, tables.read_search_requests(spark, data_dir))


def semantic_search_job(spark, data_dir, dimensions: int = 64):
    """Answer the search log by meaning instead of by shared words."""
    return semantic.semantic_search(latest_clean_texts(spark, data_dir), tables.read_search_requests(spark, data_dir), dimensions=dimensions)


# ------------------------------------------------ reference SQL (DuckDB)

#: The store as a CTE: valid records (usable and accepted by enrichment),
#: the last record per id, with split tags and authors.
_STORE_CTE = r"""
WITH valid AS (
  SELECT *,
         regexp_extract_all(categories, '[^\t-\r\x{85}\p{Z}]+') AS cats,
         CASE WHEN ltrim(authors) LIKE '[%' AND json_valid(authors) AND json_type(authors) = 'ARRAY'
              THEN from_json(authors, '["VARCHAR"]')
              ELSE list_filter(list_transform(string_split(replace(authors, ' and ', ', '), ','),
                     lambda x: regexp_replace(x, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')),
                   lambda x: x <> '') END AS names
  FROM paper_records
  WHERE title IS NOT NULL AND abstract IS NOT NULL AND categories IS NOT NULL
    AND authors IS NOT NULL AND authors_parsed IS NOT NULL
    AND NOT list_contains(list_transform(authors_parsed, lambda a: a IS NULL), true)
), store AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_order DESC) = 1
)
"""

#: Number of stored papers.
INDEXED_COUNT_SQL = _STORE_CTE + "SELECT count(*) AS total_papers FROM store"

#: The five largest primary categories of the store.
TOP_PRIMARY_CATEGORIES_SQL = _STORE_CTE + r"""
, counts AS (SELECT coalesce(cats[1], '') AS key, count(*) AS doc_count FROM store GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, key) AS INTEGER) AS rank, key, doc_count
FROM counts ORDER BY doc_count DESC, key LIMIT 5
"""

#: Stored papers per number of versions.
REVISION_FREQUENCY_SQL = _STORE_CTE + r"""
SELECT CAST(greatest(coalesce(len(versions), 0), 1) AS INTEGER) AS version_count,
       count(*) AS paper_count
FROM store GROUP BY 1
"""

#: Stored papers per author name.
TOP_AUTHORS_SQL = _STORE_CTE + r"""
SELECT author, count(*) AS paper_count
FROM (SELECT unnest(list_distinct(names)) AS author FROM store) GROUP BY author
"""

#: Shared stored papers per pair of names, papers of at most 50 names.
COAUTHOR_PAIRS_SQL = _STORE_CTE + r"""
, papers AS (SELECT id, list_distinct(names) AS n FROM store WHERE len(list_distinct(names)) <= 50),
pairs AS (
  SELECT a.id, a.name AS author_a, b.name AS author_b
  FROM (SELECT id, unnest(n) AS name FROM papers) a
  JOIN (SELECT id, unnest(n) AS name FROM papers) b ON a.id IS NOT DISTINCT FROM b.id AND a.name < b.name
)
SELECT author_a, author_b, count(*) AS paper_count FROM pairs GROUP BY author_a, author_b
"""

#: The twenty institutions named on the most stored papers.
TOP_INSTITUTIONS_SQL = _STORE_CTE + r"""
, named AS (
  SELECT DISTINCT src_order, regexp_replace(e[3], '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS institution
  FROM (SELECT src_order, unnest(authors_parsed) AS e FROM store)
  WHERE len(e) >= 3 AND e[3] IS NOT NULL
), counts AS (
  SELECT institution, count(*) AS paper_count FROM named WHERE institution <> '' GROUP BY institution
)
SELECT CAST(row_number() OVER (ORDER BY paper_count DESC, institution) AS INTEGER) AS rank,
       institution, paper_count
FROM counts ORDER BY paper_count DESC, institution LIMIT 20
"""


#: Requests per canonical query of the search log (sorted lower-case words).
SEARCH_REQUEST_STATS_SQL = r"""
WITH r AS (
  SELECT array_to_string(list_sort(regexp_extract_all(lower(query), '[\p{L}\p{N}_]+')), ' ') AS query_key,
         coalesce(size, 10) AS size, asked_at
  FROM search_requests)
SELECT query_key, count(*) AS requests, count(DISTINCT size) AS distinct_sizes,
       CAST(max(size) AS INTEGER) AS max_size, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM r GROUP BY query_key
"""
