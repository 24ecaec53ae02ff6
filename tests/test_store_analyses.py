"""Monthly submissions, author activity and search-log statistics against
plain-Python versions over the written store and the request log."""

from collections import defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest
import regex

from conftest import data_dir
from quire.plans import store_jobs

FOLDERS = ["sf0.01", "odd"]


def _store_rows(spark, folder):
    return store_jobs.read_store(spark, data_dir(folder)).select(
        "primary_category", "year", "month", "authors").collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_submissions(spark, folder):
    expected = defaultdict(int)
    for r in _store_rows(spark, folder):
        archive = None if r.primary_category is None else r.primary_category.split(".", 1)[0]
        expected[(archive, r.year, r.month)] += 1
    got = {(r.archive, r.year, r.month): r.paper_count
           for r in store_jobs.monthly_submissions_job(spark, data_dir(folder)).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_author_activity(spark, folder):
    expected = {}
    for r in _store_rows(spark, folder):
        for name in set(r.authors or []):
            first, last, n = expected.get(name, (None, None, 0))
            years = [y for y in (first, last, r.year) if y is not None]
            expected[name] = (min(years) if years else None, max(years) if years else None, n + 1)
    got = {r.author: (r.first_year, r.last_year, r.paper_count)
           for r in store_jobs.author_activity_job(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_request_stats(spark, folder):
    requests = pq.read_table(f"{data_dir(folder)}/search_requests.parquet").to_pylist()
    groups = defaultdict(list)
    for r in requests:
        words = [] if r["query"] is None else regex.findall(r"[\p{L}\p{N}_]+", r["query"].lower())
        key = None if r["query"] is None else " ".join(sorted(words))
        groups[key].append(r)
    got = {r.query_key: r for r in store_jobs.search_request_stats_job(spark, data_dir(folder)).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        sizes = [10 if r["size"] is None else r["size"] for r in rows]
        # the session time zone is UTC; collected timestamps are naive UTC
        times = [r["asked_at"].astimezone(timezone.utc).replace(tzinfo=None)
                 for r in rows if r["asked_at"] is not None]
        g = got[key]
        assert (g.requests, g.distinct_sizes, g.max_size) == (len(rows), len(set(sizes)), max(sizes)), key
        assert (g.first_asked is None) == (not times)
        if times:
            assert g.first_asked == min(times) and g.last_asked == max(times), key
