"""Streaming ingest: batch boundaries, restarts and replays do not change
the result, and the winner per paper is the latest valid feed line."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import split_authors
from conftest import data_dir
from quire.streaming.paper_store import PaperStore

FOLDER = "sf0.01"


def _split_feed(spark, out, parts):
    """Write the feed as ``parts`` files by line_id range (test input)."""
    feed = spark.read.parquet(f"{data_dir(FOLDER)}/paper_feed.parquet")
    n = feed.agg(F.max("line_id")).first()[0] + 1
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        (feed.filter((F.col("line_id") >= lo) & (F.col("line_id") < hi)).coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/staging/part={i}"))
    return [f"{out}/staging/part={i}" for i in range(parts)]


def _copy_in(src, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
    os.link(os.path.join(src, f), os.path.join(dst_dir, f"{name}.parquet"))


def _final(ingest):
    return sorted((r.arxiv_id, r.source_line, r.from_feed)
                  for r in ingest.final_store().select("arxiv_id", "source_line", "from_feed").collect())


def test_batches_write_changes_and_rewrite_only_much_changed_years(spark, tmp_path):
    store = PaperStore(spark, str(tmp_path))
    schema = "arxiv_id string, n int"
    state = {f"{y}01.{i:05d}": 0 for y in (20, 21) for i in range(20)} | {None: 0}
    store.create(spark.createDataFrame(list(state.items()), schema))
    store.commit(0)
    states = [dict(state)]
    batches = [["2001.00001", "2001.00002"], ["2001.00002", None], [], ["2001.00001", "2001.00003", "2001.00004", "2101.00000"],
               ["2201.00001", "odd"]]
    for v, ids in enumerate(batches, 1):
        for _ in range(2):  # an interrupted batch starts again
            store.change(v, spark.createDataFrame([(i, v) for i in ids], schema))
        store.commit(v, v - 1)
        states.append(states[-1] | dict.fromkeys(ids, v))
    assert store.versions() == list(range(6))
    for v, expected in enumerate(states):
        got = [tuple(r) for r in store.rows(v).collect()]
        assert dict(got) == expected and len(got) == len(expected)
    assert {y: (s.written, s.papers, s.changes) for y, s in store.years(5).items()} == {
        "20": (4, 20, 0), "21": (0, 20, 1), "none": (5, 2, 0), "22": (5, 1, 0)}
    assert {r.arxiv_id for r in store.rows(5, ["22", "99"]).collect()} == {"2201.00001"}
    assert not os.path.exists(store.folder(1, "papers"))


def test_store_may_start_empty(spark, tmp_path):
    store = PaperStore(spark, str(tmp_path))
    store.create(spark.createDataFrame([], "arxiv_id string, n int"))
    store.commit(0)
    assert store.rows(0).count() == 0
    store.change(1, spark.createDataFrame([("2201.00001", 1)], "arxiv_id string, n int"))
    store.commit(1, 0)
    assert [tuple(r) for r in store.rows(1).collect()] == [("2201.00001", 1)]
