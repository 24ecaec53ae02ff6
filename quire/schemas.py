"""Schemas and column lists of the paper data model.

A paper passes through four shapes: the raw record (one JSON object of a
metadata snapshot), the normalised paper (13 columns), the enriched paper
(29 columns) and the stored paper (enriched, one row per ``arxiv_id``).
Every frame also carries a row key: ``src_order`` for snapshot records,
``line_id`` for feed lines (renamed ``source_line`` in the store).
"""

from __future__ import annotations

from pyspark.sql import types as T

VERSION_TYPE = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("created", T.StringType()),
])
VERSIONS_TYPE = T.ArrayType(VERSION_TYPE)
AUTHORS_PARSED_TYPE = T.ArrayType(T.ArrayType(T.StringType()))
STRING_ARRAY = T.ArrayType(T.StringType())

#: Raw record columns, as a snapshot table stores them. ``authors`` is text;
#: an author list that arrived as a JSON array is kept as its JSON text.
RAW_COLUMNS = [
    "id", "submitter", "authors", "title", "comments", "journal_ref", "doi",
    "categories", "abstract", "versions", "update_date", "authors_parsed",
]

RAW_RECORD_SCHEMA = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("submitter", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("journal_ref", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("versions", VERSIONS_TYPE),
    T.StructField("update_date", T.StringType()),
    T.StructField("authors_parsed", AUTHORS_PARSED_TYPE),
])

#: The 13 normalised columns, in order.
NORMALIZED_COLUMNS = [
    "arxiv_id", "title", "abstract", "authors", "categories", "primary_category",
    "published", "updated", "doi", "journal_ref", "comments", "versions",
    "authors_parsed",
]

NORMALIZED_SCHEMA = T.StructType([
    T.StructField("src_order", T.LongType()),
    T.StructField("arxiv_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("authors", STRING_ARRAY),
    T.StructField("categories", STRING_ARRAY),
    T.StructField("primary_category", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("updated", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("journal_ref", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("versions", VERSIONS_TYPE),
    T.StructField("authors_parsed", AUTHORS_PARSED_TYPE),
])

#: The 29 enriched columns, in export order.
ENRICHED_COLUMNS = [
    "arxiv_id", "title", "abstract", "authors", "author_count", "categories",
    "primary_category", "published_date", "updated_date", "year", "month",
    "version_count", "versions", "first_version_date", "last_version_date",
    "journal_ref", "doi", "comments", "institutions", "author_affiliations",
    "publication_date", "publication_type", "citation_count", "keywords",
    "title_length", "abstract_length", "is_collaborative",
    "is_interdisciplinary", "days_since_published",
]

ENRICHED_SCHEMA = T.StructType([
    T.StructField("arxiv_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("authors", STRING_ARRAY),
    T.StructField("author_count", T.IntegerType()),
    T.StructField("categories", STRING_ARRAY),
    T.StructField("primary_category", T.StringType()),
    T.StructField("published_date", T.TimestampType()),
    T.StructField("updated_date", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("version_count", T.IntegerType()),
    T.StructField("versions", VERSIONS_TYPE),
    T.StructField("first_version_date", T.StringType()),
    T.StructField("last_version_date", T.StringType()),
    T.StructField("journal_ref", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("institutions", STRING_ARRAY),
    T.StructField("author_affiliations", T.StringType()),
    T.StructField("publication_date", T.TimestampType()),
    T.StructField("publication_type", T.StringType()),
    T.StructField("citation_count", T.IntegerType()),
    T.StructField("keywords", STRING_ARRAY),
    T.StructField("title_length", T.IntegerType()),
    T.StructField("abstract_length", T.IntegerType()),
    T.StructField("is_collaborative", T.BooleanType()),
    T.StructField("is_interdisciplinary", T.BooleanType()),
    T.StructField("days_since_published", T.IntegerType()),
])

#: Run-log columns as the run monitor records them.
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("processing_time", T.DoubleType()),
    T.StructField("papers_processed", T.LongType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("category", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("row_limit", T.IntegerType()),
])

#: Searchable fields: analysed text fields, then exact-value fields, in the
#: order used to break ties between equally scoring fields.
TEXT_FIELDS = ["title", "abstract"]
EXACT_FIELDS = ["arxiv_id", "authors", "primary_category", "keywords", "year"]
SEARCH_FIELDS = TEXT_FIELDS + EXACT_FIELDS
