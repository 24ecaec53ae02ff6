"""Feed findings against plain-Python counts over the raw lines."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from brute import malformed_reason, strict_json
from conftest import data_dir
from quire.plans import input_jobs


def _lines(folder):
    return pq.read_table(f"{data_dir(folder)}/paper_feed.parquet").to_pylist()


def _naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_out_of_order_revisions(spark, folder):
    per_id = {}
    for line in sorted(_lines(folder), key=lambda x: x["line_id"]):
        if malformed_reason(line["value"]) is not None:
            continue
        obj = strict_json(line["value"])[1]
        if not isinstance(obj.get("id"), str):
            continue
        v = obj.get("versions")
        per_id.setdefault(obj["id"], []).append(len(v) if isinstance(v, list) else 0)
    expected = {}
    for key, counts in per_id.items():
        if len(counts) < 2:
            continue
        late = sum(1 for i, c in enumerate(counts) if i and c < max(counts[:i]))
        expected[key] = (len(counts), late, max(counts))
    got = {r.arxiv_id: (r.lines, r.late_lines, r.max_versions)
           for r in input_jobs.out_of_order_revisions_job(spark, data_dir(folder)).collect()}
    assert got == expected


def test_quarantine_counts(spark):
    folder = "odd"
    got = {(r.source, r.reason): r.lines
           for r in input_jobs.quarantine_report_job(spark, data_dir(folder)).collect()}
    feed = {}
    for line in _lines(folder):
        reason = malformed_reason(line["value"])
        if reason:
            feed[reason] = feed.get(reason, 0) + 1
    for reason, n in feed.items():
        assert got[("feed", reason)] == n
    recs = pq.read_table(f"{data_dir(folder)}/paper_records.parquet").to_pylist()
    assert got.get(("snapshot", "null_title"), 0) == sum(1 for r in recs if r["title"] is None)
