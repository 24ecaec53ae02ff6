"""Paper operators: the collector's filters and limit, normalisation,
validation and enrichment.

Each operator maps a DataFrame to a DataFrame with row-local expressions, so
a chain of them compiles into one stage without an exchange; only the
ordered limit (:func:`first_in_order`) needs one, for its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.functions import dates, text


def _off(value) -> bool:
    """Filter parameters None, '' and 0 turn a filter off."""
    return value is None or value == "" or value == 0


# ----------------------------------------------------------------- filters

def category_predicate(category: str | None) -> Column:
    """Case-sensitive plain substring test on the raw category string."""
    if _off(category):
        return F.lit(True)
    return F.coalesce(F.col("categories").contains(F.lit(category)), F.lit(False))


def keyword_predicate(keyword: str | None) -> Column:
    """Case-insensitive substring test on raw ``title + ' ' + abstract``."""
    if _off(keyword):
        return F.lit(True)
    joined = F.concat(F.col("title"), F.lit(" "), F.col("abstract"))
    return F.coalesce(text.contains_ci(joined, keyword), F.lit(False))


def year_predicate(year: int | None) -> Column:
    """The year's digits occur in the first version's ``created`` text;
    records without versions pass, a first version without ``created`` fails."""
    if _off(year):
        return F.lit(True)
    no_versions = F.coalesce(F.size("versions"), F.lit(0)) == 0
    first_created = F.get(F.col("versions"), 0)["created"]
    return no_versions | F.coalesce(first_created.contains(F.lit(str(year))), F.lit(False))


def usable_predicate() -> Column:
    """Records the collector can normalise: title, abstract, categories set."""
    return F.col("title").isNotNull() & F.col("abstract").isNotNull() & F.col("categories").isNotNull()


def filter_category(records: DataFrame, category: str | None) -> DataFrame:
    return records.filter(category_predicate(category))


def filter_keyword(records: DataFrame, keyword: str | None) -> DataFrame:
    return records.filter(keyword_predicate(keyword))


def filter_year(records: DataFrame, year: int | None) -> DataFrame:
    return records.filter(year_predicate(year))


def first_in_order(records: DataFrame, n: int, order_col: str) -> DataFrame:
    """The ``n`` records with the smallest (unique) order key.

    Only the keys are sorted, to find the last one wanted; whole records are
    then filtered where they are, so a large ``n`` gathers none of them.
    """
    keys = records.select(order_col).orderBy(order_col).limit(max(int(n), 0))
    last = keys.agg(F.max(order_col).alias("_last"))
    return records.join(F.broadcast(last), F.col(order_col) <= F.col("_last")).drop("_last")


def first_n(records: DataFrame, n: int, order_col: str = "src_order") -> DataFrame:
    """The ``n`` usable records with the smallest order key (file order)."""
    return first_in_order(records.filter(usable_predicate()), n, order_col)


# ----------------------------------------------------------- normalisation

def normalized_columns(key_col: str = "src_order") -> list[Column]:
    """The 13 normalised columns of a raw record, with its row key first."""
    cats = text.split_categories("categories")
    return [
        F.col(key_col),
        F.col("id").alias("arxiv_id"),
        text.clean_text("title").alias("title"),
        text.clean_text("abstract").alias("abstract"),
        text.split_authors("authors").alias("authors"),
        cats.alias("categories"),
        text.primary_category(cats).alias("primary_category"),
        F.get(F.col("versions"), 0)["created"].alias("published"),
        F.col("update_date").alias("updated"),
        F.col("doi"),
        F.col("journal_ref"),
        F.col("comments"),
        F.col("versions"),
        F.col("authors_parsed"),
    ]


def normalize_papers(records: DataFrame, key_col: str = "src_order") -> DataFrame:
    """Usable raw records renamed and defaulted into the normalised shape."""
    return records.filter(usable_predicate()).select(*normalized_columns(key_col))


def collect_papers(records: DataFrame, category=None, keyword=None, year=None,
                   limit: int | None = 1000, key_col: str = "src_order") -> DataFrame:
    """The first ``limit`` (None: all) usable records in file order that pass
    the category, keyword and year filters, normalised.

    The filters are plain column predicates, so they reach the Parquet scan.
    """
    selected = records.filter(
        usable_predicate() & category_predicate(category)
        & keyword_predicate(keyword) & year_predicate(year))
    top = selected if limit is None else first_in_order(selected, limit, key_col)
    return top.select(*normalized_columns(key_col))


# -------------------------------------------------------------- validation

def reject_reason(authors: Column | None = None, authors_parsed: Column | None = None) -> Column:
    """Why enrichment cannot process a normalised paper, or null."""
    a = F.col("authors") if authors is None else authors
    p = F.col("authors_parsed") if authors_parsed is None else authors_parsed
    null_entry = F.coalesce(F.exists(p, lambda e: e.isNull()), F.lit(False))
    return (F.when(a.isNull(), F.lit("null_authors"))
            .when(p.isNull() | null_entry, F.lit("null_authors_parsed")))


def reject_invalid(normalized: DataFrame, key_col: str = "src_order") -> DataFrame:
    """Every normalised paper with the reason enrichment rejects it (or null)."""
    return normalized.select(F.col(key_col), "arxiv_id", reject_reason().alias("reason"))


# -------------------------------------------------------------- enrichment

def enriched_columns(as_of=None, max_keywords: int = text.MAX_KEYWORDS,
                     title_chars: int = text.TITLE_MAX_CHARS,
                     abstract_chars: int = text.ABSTRACT_MAX_CHARS,
                     affiliation_slot: int = 2) -> list[Column]:
    """The 29 enriched columns of a normalised paper, in export order."""
    title = text.truncate("title", title_chars)
    abstract = text.truncate("abstract", abstract_chars)
    first = F.get(F.col("versions"), 0)["created"]
    last = F.get(F.col("versions"), F.size("versions") - 1)["created"]
    published = dates.parse_date(first, as_of)
    author_count = F.size("authors")
    return [
        F.col("arxiv_id"),
        title.alias("title"),
        abstract.alias("abstract"),
        F.col("authors"),
        author_count.alias("author_count"),
        F.col("categories"),
        F.col("primary_category"),
        published.alias("published_date"),
        dates.parse_date("updated", as_of).alias("updated_date"),
        dates.utc_year(published).alias("year"),
        dates.utc_month(published).alias("month"),
        F.greatest(F.coalesce(F.size("versions"), F.lit(0)), F.lit(1)).alias("version_count"),
        F.col("versions"),
        first.alias("first_version_date"),
        last.alias("last_version_date"),
        text.journal_ref("journal_ref").alias("journal_ref"),
        F.col("doi"),
        F.col("comments"),
        text.institutions("authors_parsed", affiliation_slot).alias("institutions"),
        text.author_affiliations("authors_parsed").alias("author_affiliations"),
        F.lit(None).cast("timestamp").alias("publication_date"),
        F.lit("preprint").alias("publication_type"),
        F.lit(0).cast("int").alias("citation_count"),
        text.top_terms(text.keyword_tokens("title", "abstract"), max_keywords).alias("keywords"),
        F.length(title).alias("title_length"),
        F.length(abstract).alias("abstract_length"),
        (author_count > 1).alias("is_collaborative"),
        text.is_interdisciplinary("categories").alias("is_interdisciplinary"),
        dates.days_since(published, as_of).alias("days_since_published"),
    ]


def enrich_papers(normalized: DataFrame, as_of=None, key_col: str = "src_order",
                  **options) -> DataFrame:
    """Enriched rows of the normalised papers that validation keeps."""
    kept = normalized.filter(reject_reason().isNull())
    return kept.select(F.col(key_col), *enriched_columns(as_of, **options))


def enrich_records(records: DataFrame, as_of=None, key_col: str = "src_order") -> DataFrame:
    """Raw records straight to enriched rows (no filter, no limit)."""
    return enrich_papers(normalize_papers(records, key_col), as_of, key_col)


def enriched_only(df: DataFrame) -> DataFrame:
    """The 29 export columns, without the row key."""
    return df.select(*schemas.ENRICHED_COLUMNS)
