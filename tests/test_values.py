"""Scores, reports and counts against plain-Python versions."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from quire import schemas
from quire.plans import input_jobs, record_jobs, store_jobs
from test_search import _words

FOLDERS = ["sf0.01", "odd"]


def _rows(folder, table):
    return pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist()


def _reject(r):
    if r["authors"] is None:
        return "null_authors"
    return "null_authors_parsed" if r["authors_parsed"] is None or None in r["authors_parsed"] else None


def _parts(rows):
    """Completeness, validity, uniqueness and their mean of enriched rows."""
    nulls = sum(r[c] is None for r in rows for c in schemas.ENRICHED_COLUMNS)
    parts = [1 - nulls / len(rows) / len(schemas.ENRICHED_COLUMNS), sum(r["abstract_length"] > 50 for r in rows) / len(rows), len({r["arxiv_id"] for r in rows}) / len(rows)]
    return pytest.approx([*parts, sum(parts) / 3])


@pytest.mark.parametrize("folder", FOLDERS)
def test_quality_and_rejects(spark, folder):
    d = data_dir(folder)
    enriched = record_jobs.enrich_papers_job(spark, d).collect()
    score = record_jobs.quality_score_job(spark, d).first()
    assert [score[c] for c in ("completeness", "validity", "uniqueness", "quality_score")] == _parts(enriched)
    report = record_jobs.quality_report_job(spark, d).first()
    assert report.total_records == len(enriched)
    assert report.quality_score == pytest.approx(score.completeness) == pytest.approx(1 - report.missing_ratio)
    expected = {(r["src_order"], r["id"], _reject(r)) for r in _rows(folder, "paper_records") if None not in (r["title"], r["abstract"], r["categories"])}
    assert set(map(tuple, record_jobs.reject_invalid_job(spark, d).collect())) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_dataset_stats(spark, folder):
    records = sorted(_rows(folder, "paper_records"), key=lambda r: r["src_order"])
    tags = Counter(t.split(".")[0] for r in records for t in (r["categories"] or "").split())  # ties keep the order of first sight
    size = os.path.getsize(f"{data_dir(folder)}/paper_records.parquet") / 1024 / 1024
    expected = {(i, a, n, len(records), size) for i, (a, n) in enumerate(tags.most_common(10), 1)}
    assert set(map(tuple, input_jobs.dataset_stats_job(spark, data_dir(folder)).collect())) == expected
    assert input_jobs.corpus_size_job(spark, data_dir(folder)).first()[0] == size


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_report(spark, folder):
    log = _rows(folder, "run_log")
    last = max(log, key=lambda r: (r["end_time"], r["batch_id"], r["start_time"]))
    papers, seconds = sum(r["papers_processed"] for r in log), sum(r["processing_time"] for r in log)
    got = input_jobs.run_report_job(spark, data_dir(folder)).first().asDict()
    end = got.pop("last_end_time")
    assert end.replace(tzinfo=None) == last["end_time"].replace(tzinfo=None)
    assert got == pytest.approx({
        "total_runs": len(log), "total_papers": papers, "total_seconds": seconds, "avg_seconds": seconds / len(log), "avg_papers": papers / len(log),
        "success_rate": sum(r["success"] for r in log) / len(log), "last_batch_id": last["batch_id"], "last_papers": last["papers_processed"], "last_seconds": last["processing_time"]})


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_counts(spark, folder):
    d = data_dir(folder)
    store = store_jobs.read_store(spark, d).collect()
    years = Counter(r.year for r in store)
    assert set(map(tuple, store_jobs.recent_years_job(spark, d).collect())) == {(i, y, years[y]) for i, y in enumerate(sorted(years, reverse=True)[:5], 1)}
    topic = Counter(r.year for r in store if "cs" in " ".join(r.categories) and "learning" in f"{r.title} {r.abstract}".lower())
    assert dict(map(tuple, store_jobs.topic_trend_job(spark, d).collect())) == topic
    keywords = Counter(k for r in store for k in set(r.keywords))
    assert dict(map(tuple, store_jobs.approx_top_keywords_job(spark, d).collect())) == {k: n for k, n in keywords.items() if n >= 0.01 * len(store)}


@pytest.mark.parametrize("query", ["cs.LG", "Graph 2023", "the"])
def test_search_over_all_fields(spark, query):
    d = data_dir("sf0.01")
    store = store_jobs.read_store(spark, d).collect()
    scores = defaultdict(dict)
    for field in schemas.SEARCH_FIELDS:
        is_text = field in schemas.TEXT_FIELDS
        terms = {r.arxiv_id: Counter(_words(r[field]) if is_text else r[field] or [] if isinstance(r[field], list) else [] if r[field] is None else [str(r[field])]) for r in store}
        terms = {i: t for i, t in terms.items() if t}
        mean = sum(sum(t.values()) for t in terms.values()) / len(terms)
        for term, times in Counter(_words(query) if is_text else query.split()).items():
            df = sum(term in t for t in terms.values())
            for i, t in terms.items():
                if term in t:
                    norm = 1.2 * (0.25 + 0.75 * sum(t.values()) / mean) if is_text else 1.2
                    part = times * math.log(1 + (len(terms) - df + 0.5) / (df + 0.5)) * t[term] * 2.2 / (t[term] + norm)
                    scores[i][field] = scores[i].get(field, 0) + part
    best = {i: max((round(s, 9), -schemas.SEARCH_FIELDS.index(f)) for f, s in x.items()) for i, x in scores.items()}
    expected = [(n, i, pytest.approx(best[i][0], abs=1e-8), schemas.SEARCH_FIELDS[-best[i][1]]) for n, i in enumerate(sorted(best, key=lambda i: (-best[i][0], i))[:10], 1)]
    assert sorted(map(tuple, store_jobs.search_all_fields_job(spark, d, query).collect())) == expected
