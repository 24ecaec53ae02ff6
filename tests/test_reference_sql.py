"""Queries against their DuckDB reference SQL over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from conftest import data_dir
from quire.plans import input_jobs, record_jobs, store_jobs

TABLES = ["paper_records", "paper_feed", "run_log", "search_requests"]

CASES = {
    "top_archives": (input_jobs.top_archives_job, input_jobs.TOP_ARCHIVES_SQL),
    "duplicate_ids": (input_jobs.duplicate_ids_job, input_jobs.DUPLICATE_IDS_SQL),
    "run_totals": (input_jobs.run_totals_job, input_jobs.RUN_TOTALS_SQL),
    "run_averages": (input_jobs.run_averages_job, input_jobs.RUN_AVERAGES_SQL),
    "last_run": (input_jobs.last_run_job, input_jobs.LAST_RUN_SQL),
    "run_records": (input_jobs.run_records_job, input_jobs.RUN_RECORDS_SQL),
    "filter_category": (record_jobs.filter_category_job, record_jobs.FILTER_CATEGORY_SQL),
    "filter_keyword": (record_jobs.filter_keyword_job, record_jobs.FILTER_KEYWORD_SQL),
    "filter_year": (record_jobs.filter_year_job, record_jobs.FILTER_YEAR_SQL),
    "first_n": (record_jobs.first_n_job, record_jobs.FIRST_N_SQL),
    "version_count": (record_jobs.version_count_job, record_jobs.VERSION_COUNT_SQL),
    "version_dates": (record_jobs.version_dates_job, record_jobs.VERSION_DATES_SQL),
    "journal_ref": (record_jobs.journal_ref_job, record_jobs.JOURNAL_REF_SQL),
    "placeholder_columns": (record_jobs.placeholder_columns_job, record_jobs.PLACEHOLDER_COLUMNS_SQL),
    "split_categories": (record_jobs.split_categories_job, record_jobs.SPLIT_CATEGORIES_SQL),
    "primary_category": (record_jobs.primary_category_job, record_jobs.PRIMARY_CATEGORY_SQL),
    "clean_text": (record_jobs.clean_text_job, record_jobs.CLEAN_TEXT_SQL),
    "text_lengths": (record_jobs.text_lengths_job, record_jobs.TEXT_LENGTHS_SQL),
    "quality_validity": (record_jobs.quality_validity_job, record_jobs.QUALITY_VALIDITY_SQL),
    "quality_uniqueness": (record_jobs.quality_uniqueness_job, record_jobs.QUALITY_UNIQUENESS_SQL),
    "quality_completeness": (record_jobs.quality_completeness_job, record_jobs.QUALITY_COMPLETENESS_SQL),
    "indexed_count": (store_jobs.indexed_count_job, store_jobs.INDEXED_COUNT_SQL),
    "top_primary_categories": (store_jobs.top_primary_categories_job, store_jobs.TOP_PRIMARY_CATEGORIES_SQL),
    "revision_frequency": (store_jobs.revision_frequency_job, store_jobs.REVISION_FREQUENCY_SQL),
    "top_authors": (store_jobs.top_authors_job, store_jobs.TOP_AUTHORS_SQL),
    "coauthor_pairs": (store_jobs.coauthor_pairs_job, store_jobs.COAUTHOR_PAIRS_SQL),
    "top_institutions": (store_jobs.top_institutions_job, store_jobs.TOP_INSTITUTIONS_SQL),
    "search_request_stats": (store_jobs.search_request_stats_job, store_jobs.SEARCH_REQUEST_STATS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck():
    return {}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(folder)}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    got = job(spark, data_dir(folder))
    con = _duck(folder)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert got.columns == cols
    assert _rows(got.collect()) == _rows(expected)
