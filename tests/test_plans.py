"""Plan shape: row-level jobs need no exchange and no row-at-a-time Python
(keyword ranking is the one Arrow-batched step); filters and column pruning
reach the Parquet scan."""

from conftest import data_dir
from quire.operators import papers, store
from quire.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_has_no_row_python_or_exchange(spark):
    recs = spark.read.parquet(f"{data_dir('sf0.01')}/paper_records.parquet")
    plan = _plan(papers.enrich_papers(papers.normalize_papers(recs)))
    for node in ("BatchEvalPython", "Exchange"):
        assert node not in plan
    assert plan.count("ArrowEvalPython") <= 1


def test_collect_pushes_filters(spark):
    recs = spark.read.parquet(f"{data_dir('sf0.01')}/paper_records.parquet")
    plan = _plan(papers.collect_papers(recs, "cs", "learning", 2023, 100))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(title), IsNotNull(abstract), IsNotNull(categories)" in plan
    assert "submitter" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_spread_only_small_inputs(spark):
    recs = tables.read_records(spark, data_dir("sf0.01"))
    assert recs.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_only_records_of_repeated_ids_are_sorted(spark):
    recs = spark.read.parquet(f"{data_dir('sf0.001')}/paper_records.parquet")
    once, repeated = store.latest_papers(recs)._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")
    assert "LeftAnti" in once and "LeftSemi" in repeated
