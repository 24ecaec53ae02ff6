"""Jobs over the raw snapshot records: per-record derived fields, the
collector's filters and limit, normalisation, validation, enrichment and the
quality scores of the enriched table.

Every job takes ``(spark, data_dir)``, reads ``paper_records`` from the data
folder and returns a DataFrame; parameters have the collector's defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.functions import dates, text
from quire.operators import classify, papers, quality, related
from quire.sources import tables

#: Parameters of the example collection: computer-science papers first
#: submitted in 2023 that mention "learning".
EXAMPLE_CATEGORY = "cs"
EXAMPLE_KEYWORD = "learning"
EXAMPLE_YEAR = 2023


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_records(spark, data_dir)


# ------------------------------------------------------- per-record fields

def clean_text_job(spark, data_dir):
    r = _records(spark, data_dir)
    return r.select("src_order", text.clean_text("title").alias("title"),
                    text.clean_text("abstract").alias("abstract"))


def truncate_text_job(spark, data_dir):
    r = _records(spark, data_dir)
    return r.select("src_order",
                    text.truncate(text.clean_text("title"), text.TITLE_MAX_CHARS).alias("title"),
                    text.truncate(text.clean_text("abstract"), text.ABSTRACT_MAX_CHARS).alias("abstract"))


def text_lengths_job(spark, data_dir):
    t = truncate_text_job(spark, data_dir)
    return t.select("src_order", F.length("title").alias("title_length"),
                    F.length("abstract").alias("abstract_length"))


def split_authors_job(spark, data_dir):
    return _records(spark, data_dir).select("src_order", text.split_authors("authors").alias("authors"))


def coerce_authors_job(spark, data_dir):
    return _records(spark, data_dir).select(
        "src_order", text.coerce_authors("authors").alias("authors_list"))


def collaboration_job(spark, data_dir):
    n = F.size(text.split_authors("authors"))
    return _records(spark, data_dir).select(
        "src_order", n.cast("int").alias("author_count"), (n > 1).alias("is_collaborative"))


def split_categories_job(spark, data_dir):
    return _records(spark, data_dir).select(
        "src_order", text.split_categories("categories").alias("categories"))


def primary_category_job(spark, data_dir):
    return _records(spark, data_dir).select(
        "src_order", text.primary_category(text.split_categories("categories")).alias("primary_category"))


def interdisciplinary_job(spark, data_dir):
    cats = text.split_categories("categories")
    return _records(spark, data_dir).select(
        "src_order", F.when(cats.isNotNull(), text.is_interdisciplinary(cats)).alias("is_interdisciplinary"))


def version_count_job(spark, data_dir):
    return _records(spark, data_dir).select(
        "src_order", F.greatest(F.coalesce(F.size("versions"), F.lit(0)), F.lit(1))
        .cast("int").alias("version_count"))


def version_dates_job(spark, data_dir):
    v = F.col("versions")
    return _records(spark, data_dir).select(
        "src_order", F.get(v, 0)["created"].alias("first_version_date"),
        F.get(v, F.size(v) - 1)["created"].alias("last_version_date"))


def parse_dates_job(spark, data_dir, as_of=None):
    first = F.get(F.col("versions"), 0)["created"]
    return _records(spark, data_dir).select(
        "src_order", dates.parse_date(first, as_of).alias("published_date"),
        dates.parse_date("update_date", as_of).alias("updated_date"))


def year_month_job(spark, data_dir, as_of=None):
    p = parse_dates_job(spark, data_dir, as_of)
    return p.select("src_order", dates.utc_year("published_date").alias("year"),
                    dates.utc_month("published_date").alias("month"))


def days_since_published_job(spark, data_dir, as_of=None):
    p = parse_dates_job(spark, data_dir, as_of)
    return p.select("src_order", dates.days_since("published_date", as_of).alias("days_since_published"))


def journal_ref_job(spark, data_dir):
    return _records(spark, data_dir).select("src_order", text.journal_ref("journal_ref").alias("journal_ref"))


def institutions_job(spark, data_dir):
    return _records(spark, data_dir).select(
        "src_order", text.institutions("authors_parsed").alias("institutions"))


def author_affiliations_job(spark, data_dir):
    return _records(spark, data_dir).select(
        "src_order", text.author_affiliations("authors_parsed").alias("author_affiliations"))


def placeholder_columns_job(spark, data_dir):
    return _records(spark, data_dir).select(
        "src_order", F.lit(None).cast("timestamp").alias("publication_date"),
        F.lit("preprint").alias("publication_type"), F.lit(0).cast("int").alias("citation_count"))


def keyword_tokens_job(spark, data_dir):
    n = papers.normalize_papers(_records(spark, data_dir))
    return n.select("src_order", text.keyword_tokens("title", "abstract").alias("tokens"))


def top_keywords_job(spark, data_dir, max_keywords: int = text.MAX_KEYWORDS):
    n = papers.normalize_papers(_records(spark, data_dir))
    return n.select("src_order", text.top_terms(text.keyword_tokens("title", "abstract"),
                                                max_keywords).alias("keywords"))


# ------------------------------------------------ filters and collection

def filter_category_job(spark, data_dir, c: str = EXAMPLE_CATEGORY):
    return papers.filter_category(_records(spark, data_dir), c).select("src_order", "id", "categories")


def filter_keyword_job(spark, data_dir, k: str = EXAMPLE_KEYWORD):
    return papers.filter_keyword(_records(spark, data_dir), k).select("src_order", "id")


def filter_year_job(spark, data_dir, y: int = EXAMPLE_YEAR):
    return papers.filter_year(_records(spark, data_dir), y).select("src_order", "id")


def first_n_job(spark, data_dir, n: int = 1000):
    return papers.first_n(_records(spark, data_dir), n).select("src_order", "id")


def collect_papers_job(spark, data_dir, category=EXAMPLE_CATEGORY, keyword=EXAMPLE_KEYWORD,
                       year=EXAMPLE_YEAR, limit: int = 1000):
    return papers.collect_papers(_records(spark, data_dir), category, keyword, year, limit)


def normalize_papers_job(spark, data_dir):
    return papers.normalize_papers(_records(spark, data_dir))


def reject_invalid_job(spark, data_dir):
    return papers.reject_invalid(papers.normalize_papers(_records(spark, data_dir)))


def primary_archive_classifier_job(spark, data_dir):
    """Train the archive classifier on tagged papers outside the held-out
    split; predict the held-out papers (to measure accuracy) and the papers
    without categories (to tag them)."""
    with_text = _records(spark, data_dir).filter("title is not null or abstract is not null")
    return classify.classify_archives(with_text.fillna("", ["categories"]).select(*papers.normalized_columns()))


def archive_classifier_accuracy_job(spark, data_dir, cutoff=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)):
    """Learn archives from the topic papers submitted before ``cutoff`` and
    measure the predictions for the later ones."""
    topic_papers = tables.read_table(spark, data_dir, "topic_papers")
    tag = text.primary_category(text.split_categories("categories"))
    return classify.accuracy_after(topic_papers.select(
        "submitted", F.concat_ws(" ", "title", "abstract").alias("doc"),
        F.when(tag != "", text.archive(tag)).alias("archive")), cutoff)


def related_papers_job(spark, data_dir, k: int = 10):
    return related.related_papers(tables.spread(tables.read_table(spark, data_dir, "topic_papers")), k=k)


def enrich_papers_job(spark, data_dir, as_of=None):
    return papers.enrich_records(_records(spark, data_dir), as_of)


def example_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which computer-science papers first submitted in 2023 mention
    "learning", and what are their top keywords? (collected, then enriched)"""
    selected = papers.collect_papers(_records(spark, data_dir), EXAMPLE_CATEGORY,
                                     EXAMPLE_KEYWORD, EXAMPLE_YEAR, 1000)
    enriched = papers.enrich_papers(selected)
    return enriched.select("src_order", "arxiv_id", "title", "primary_category", "year", "keywords")


# ----------------------------------------------------------------- quality

def _enriched_table(spark, data_dir, as_of=None) -> DataFrame:
    return papers.enriched_only(papers.enrich_records(_records(spark, data_dir), as_of))


def quality_completeness_job(spark, data_dir):
    return quality.quality_parts(_enriched_table(spark, data_dir)).select("completeness")


def quality_validity_job(spark, data_dir):
    return quality.quality_parts(_enriched_table(spark, data_dir)).select("validity")


def quality_uniqueness_job(spark, data_dir):
    return quality.quality_parts(_enriched_table(spark, data_dir)).select("uniqueness")


def quality_score_job(spark, data_dir):
    return quality.quality_parts(_enriched_table(spark, data_dir))


def quality_report_job(spark, data_dir):
    return quality.quality_report(_enriched_table(spark, data_dir), schemas.ENRICHED_COLUMNS)


# ------------------------------------------------ reference SQL (DuckDB)

#: Unicode white space, as a regular-expression class.
_WS = r"[\t-\r\x{85}\p{Z}]"

#: Records whose raw category string contains 'cs'.
FILTER_CATEGORY_SQL = r"""
SELECT src_order, id, categories FROM paper_records WHERE contains(categories, 'cs')
"""

#: Records whose raw title and abstract mention 'learning', any case.
FILTER_KEYWORD_SQL = r"""
SELECT src_order, id FROM paper_records
WHERE title IS NOT NULL AND abstract IS NOT NULL
  AND contains(lower(title || ' ' || abstract), 'learning')
"""

#: Records whose first version's creation text contains 2023, or none.
FILTER_YEAR_SQL = r"""
SELECT src_order, id FROM paper_records
WHERE coalesce(len(versions), 0) = 0 OR coalesce(contains(versions[1].created, '2023'), false)
"""

#: The first 1,000 usable records in file order.
FIRST_N_SQL = r"""
SELECT src_order, id FROM paper_records
WHERE title IS NOT NULL AND abstract IS NOT NULL AND categories IS NOT NULL
ORDER BY src_order LIMIT 1000
"""

#: Version counts, at least one.
VERSION_COUNT_SQL = r"""
SELECT src_order, CAST(greatest(coalesce(len(versions), 0), 1) AS INTEGER) AS version_count
FROM paper_records
"""

#: Creation text of the first and last version by position.
VERSION_DATES_SQL = r"""
SELECT src_order,
       CASE WHEN len(versions) > 0 THEN versions[1].created END AS first_version_date,
       CASE WHEN len(versions) > 0 THEN versions[len(versions)].created END AS last_version_date
FROM paper_records
"""

#: Journal reference with '' as missing.
JOURNAL_REF_SQL = r"""
SELECT src_order, nullif(journal_ref, '') AS journal_ref FROM paper_records
"""

#: Constant placeholder columns.
PLACEHOLDER_COLUMNS_SQL = r"""
SELECT src_order, CAST(NULL AS TIMESTAMP) AS publication_date, 'preprint' AS publication_type,
       CAST(0 AS INTEGER) AS citation_count
FROM paper_records
"""

#: Category tags split at white space.
SPLIT_CATEGORIES_SQL = rf"""
SELECT src_order, regexp_extract_all(categories, '[^\t-\r\x{{85}}\p{{Z}}]+') AS categories
FROM paper_records
"""

#: First tag or ''.
PRIMARY_CATEGORY_SQL = rf"""
SELECT src_order,
       CASE WHEN categories IS NOT NULL
            THEN coalesce(regexp_extract_all(categories, '[^\t-\r\x{{85}}\p{{Z}}]+')[1], '') END
       AS primary_category
FROM paper_records
"""

#: Title and abstract with line feeds as spaces, stripped.
CLEAN_TEXT_SQL = rf"""
SELECT src_order,
       regexp_replace(replace(title, chr(10), ' '), '^{_WS}+|{_WS}+$', '', 'g') AS title,
       regexp_replace(replace(abstract, chr(10), ' '), '^{_WS}+|{_WS}+$', '', 'g') AS abstract
FROM paper_records
"""

#: Lengths of the cleaned, cut title and abstract.
TEXT_LENGTHS_SQL = rf"""
SELECT src_order,
       CAST(length(substr(regexp_replace(replace(title, chr(10), ' '), '^{_WS}+|{_WS}+$', '', 'g'), 1, 500))
            AS INTEGER) AS title_length,
       CAST(length(substr(regexp_replace(replace(abstract, chr(10), ' '), '^{_WS}+|{_WS}+$', '', 'g'), 1, 2000))
            AS INTEGER) AS abstract_length
FROM paper_records
"""

#: Share of enriched (valid) records with an abstract over 50 characters.
QUALITY_VALIDITY_SQL = rf"""
SELECT avg(CASE WHEN length(substr(regexp_replace(replace(abstract, chr(10), ' '),
                                                  '^{_WS}+|{_WS}+$', '', 'g'), 1, 2000)) > 50
                THEN 1.0 ELSE 0.0 END) AS validity
FROM paper_records
WHERE title IS NOT NULL AND abstract IS NOT NULL AND categories IS NOT NULL
  AND authors IS NOT NULL AND authors_parsed IS NOT NULL
  AND NOT list_contains(list_transform(authors_parsed, lambda a: a IS NULL), true)
"""

#: Distinct ids over rows of the enriched (valid) records.
QUALITY_UNIQUENESS_SQL = r"""
SELECT CAST(count(DISTINCT coalesce(id, chr(0))) AS DOUBLE) / count(*) AS uniqueness
FROM paper_records
WHERE title IS NOT NULL AND abstract IS NOT NULL AND categories IS NOT NULL
  AND authors IS NOT NULL AND authors_parsed IS NOT NULL
  AND NOT list_contains(list_transform(authors_parsed, lambda a: a IS NULL), true)
"""

#: Non-null share of the 29 enriched cells; the columns that can be null are
#: versions, the two version dates, journal_ref, doi, comments and the
#: always-null publication date.
QUALITY_COMPLETENESS_SQL = r"""
SELECT 1 - CAST(sum(
         (versions IS NULL)::INT
       + (CASE WHEN coalesce(len(versions), 0) > 0 THEN versions[1].created END IS NULL)::INT
       + (CASE WHEN coalesce(len(versions), 0) > 0 THEN versions[len(versions)].created END IS NULL)::INT
       + (nullif(journal_ref, '') IS NULL)::INT + (doi IS NULL)::INT + (comments IS NULL)::INT + 1
       ) AS DOUBLE) / (count(*) * 29) AS completeness
FROM paper_records
WHERE title IS NOT NULL AND abstract IS NOT NULL AND categories IS NOT NULL
  AND authors IS NOT NULL AND authors_parsed IS NOT NULL
  AND NOT list_contains(list_transform(authors_parsed, lambda a: a IS NULL), true)
"""
