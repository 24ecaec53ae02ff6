"""Spark queries against plain-Python versions of the same rules, row by row,
over the sample data folders (including the one with odd rows)."""

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from quire.plans import input_jobs, record_jobs
from brute import (clean, days_since, institutions, malformed_reason, parse_date, split_authors,
                   strict_json, tokens, top_keywords)

FOLDERS = ["sf0.01", "odd"]


def _records(folder):
    return pq.read_table(f"{data_dir(folder)}/paper_records.parquet").to_pylist()


def _by_key(df, key="src_order"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_keywords_and_tokens(spark, folder):
    got_tokens = _by_key(record_jobs.keyword_tokens_job(spark, data_dir(folder)))
    got_top = _by_key(record_jobs.top_keywords_job(spark, data_dir(folder)))
    # the enriched table computes keywords beside many other array columns
    got_enriched = _by_key(record_jobs.enrich_papers_job(spark, data_dir(folder)))
    expected_keys = set()
    for r in _records(folder):
        if r["title"] is None or r["abstract"] is None or r["categories"] is None:
            continue
        expected_keys.add(r["src_order"])
        toks = tokens(clean(r["title"]), clean(r["abstract"]))
        assert got_tokens[r["src_order"]].tokens == toks, r["src_order"]
        assert got_top[r["src_order"]].keywords == top_keywords(toks), r["src_order"]
        if r["src_order"] in got_enriched:
            assert got_enriched[r["src_order"]].keywords == top_keywords(toks), r["src_order"]
    assert set(got_tokens) == expected_keys


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_fields(spark, folder):
    d = data_dir(folder)
    authors = _by_key(record_jobs.split_authors_job(spark, d))
    cleaned = _by_key(record_jobs.clean_text_job(spark, d))
    inst = _by_key(record_jobs.institutions_job(spark, d))
    parsed = _by_key(record_jobs.parse_dates_job(spark, d))
    days = _by_key(record_jobs.days_since_published_job(spark, d))
    enriched = _by_key(record_jobs.enrich_papers_job(spark, d))
    for r in _records(folder):
        k = r["src_order"]
        assert authors[k].authors == split_authors(r["authors"]), k
        assert cleaned[k].title == clean(r["title"]) and cleaned[k].abstract == clean(r["abstract"]), k
        assert inst[k].institutions == institutions(r["authors_parsed"]), k
        first = r["versions"][0]["created"] if r["versions"] else None
        assert parsed[k].published_date == parse_date(first), k
        assert parsed[k].updated_date == parse_date(r["update_date"]), k
        assert days[k].days_since_published == days_since(parse_date(first)), k
        if k in enriched:
            e = enriched[k]
            assert e.institutions == institutions(r["authors_parsed"]), k
            assert e.published_date == parse_date(first), k
            assert e.authors == split_authors(r["authors"]), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_lines(spark, folder):
    d = data_dir(folder)
    lines = pq.read_table(f"{d}/paper_feed.parquet").to_pylist()
    got = _by_key(input_jobs.skip_malformed_job(spark, d), "line_id")
    for line in lines:
        assert got[line["line_id"]].reason == malformed_reason(line["value"]), line["value"][:200]
    count = input_jobs.corpus_count_job(spark, d).first().total_papers
    assert count == sum(1 for line in lines if strict_json(line["value"])[0])
