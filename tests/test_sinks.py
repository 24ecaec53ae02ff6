"""File sinks: write-then-read round trips and failure handling."""

import os

import pytest

from conftest import data_dir
from quire.operators import papers
from quire.plans import collection_run
from quire.sources import tables


def _enriched(spark, folder="odd"):
    return papers.enrich_records(tables.read_records(spark, data_dir(folder)))


def test_collection_run(spark, tmp_out):
    recs = tables.read_records(spark, data_dir("sf0.01"))
    first = collection_run.run_collection(spark, recs, tmp_out, "cs", 2023, "learning", 1000,
                                          publish_target=f"{tmp_out}/pub", batch_id="batch_1")
    selected = papers.collect_papers(recs, "cs", "learning", 2023, 1000)
    assert first.papers == papers.enrich_papers(selected).count() > 0
    assert first.published["published"]
    store1 = spark.read.parquet(first.paths["store"] + "/store")
    second = collection_run.run_collection(spark, recs, tmp_out, "cs", 2023, "learning", 1000,
                                           batch_id="batch_2")
    store2 = spark.read.parquet(second.paths["store"] + "/store")
    assert store1.exceptAll(store2).count() == 0 and store2.exceptAll(store1).count() == 0
    log = collection_run.read_run_log(spark, tmp_out).collect()
    assert [r.success for r in log] == [True, True]
    empty = collection_run.run_collection(spark, recs, tmp_out, "no-such-tag", None, None, 10)
    assert empty.rows is None and len(collection_run.read_run_log(spark, tmp_out).collect()) == 2
