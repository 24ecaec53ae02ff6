"""Keyed store: last valid record per id, upserts, idempotency and facets."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from quire.operators import analytics, papers, store
from quire.plans import store_jobs
from quire.sources import tables
from brute import split_authors


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_upsert_example(spark):
    old = spark.createDataFrame([("a", 1, "a1"), ("b", 2, "b1")], "arxiv_id string, src_order long, v string")
    batch = spark.createDataFrame([("a", 3, "a2"), ("a", 4, "a3")], "arxiv_id string, src_order long, v string")
    merged = store.upsert(old, batch)
    assert _rows(merged, ["arxiv_id", "v"]) == [("a", "a3"), ("b", "b1")]
    again = store.upsert(merged, batch)
    assert _rows(again, ["arxiv_id", "v"]) == [("a", "a3"), ("b", "b1")]


def test_store_is_last_valid_record(spark):
    d = data_dir("odd")
    got = {r.arxiv_id: r.src_order for r in store_jobs.load_paper_store_job(spark, d).collect()}
    expected = {}
    for r in pq.read_table(f"{d}/paper_records.parquet").to_pylist():
        if r["title"] is None or r["abstract"] is None or r["categories"] is None:
            continue
        if split_authors(r["authors"]) is None or r["authors_parsed"] is None:
            continue
        if any(e is None for e in r["authors_parsed"]):
            continue
        if r["id"] not in expected or expected[r["id"]] < r["src_order"]:
            expected[r["id"]] = r["src_order"]
    assert got == expected


def test_upsert_equals_load(spark):
    d = data_dir("sf0.01")
    cols = ["arxiv_id", "src_order", "title", "year", "version_count"]
    assert _rows(store_jobs.upsert_papers_job(spark, d), cols) == \
        _rows(store_jobs.load_paper_store_job(spark, d), cols)


def test_load_is_independent_of_partitioning(spark):
    d = data_dir("sf0.01")
    recs = tables.read_records(spark, d)
    one = store.load_paper_store(recs.coalesce(1))
    many = store.load_paper_store(recs.repartition(13))
    cols = ["arxiv_id", "src_order", "keywords", "published_date"]
    assert _rows(one, cols) == _rows(many, cols)


def test_category_year_rollup(spark):
    df = store_jobs.category_year_counts_job(spark, data_dir("sf0.01"))
    rows = df.collect()
    total = [r.paper_count for r in rows if r.level == 0]
    assert total == [sum(r.paper_count for r in rows if r.level == 2)]
    by_cat = {r.primary_category: r.paper_count for r in rows if r.level == 1}
    for cat, n in by_cat.items():
        assert n == sum(r.paper_count for r in rows if r.level == 2 and r.primary_category == cat)


def test_coauthor_components_match_union_find(spark):
    d = data_dir("sf0.01")
    st = store_jobs.read_store(spark, d)
    got = {r.author: (r.component, r.component_size)
           for r in analytics.coauthor_components(st, 50).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in st.select("authors").collect():
        names = sorted(set(r.authors))
        if not names or len(names) > 50:
            continue
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {}
    for members in groups.values():
        for n in members:
            expected[n] = (min(members), len(members))
    assert got == expected


def test_version_history_gaps(spark):
    df = store_jobs.version_history_job(spark, data_dir("odd"))
    rows = df.filter(F.col("position") > 1).filter(F.col("created_at").isNotNull()).limit(50).collect()
    for r in rows:
        assert r.days_since_previous is not None or r.created_at is None


def test_approximations(spark):
    d = data_dir("sf0.01")
    st = store_jobs.read_store(spark, d)
    exact = {r.archive: r.n for r in st.select(
        F.substring_index("primary_category", ".", 1).alias("archive"), F.explode("authors").alias("a"))
        .groupBy("archive").agg(F.count_distinct("a").alias("n")).collect()}
    exact[None] = st.select(F.explode("authors").alias("a")).distinct().count()
    got = {r.archive: r.distinct_authors for r in analytics.approx_distinct_authors(st).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.05 * v, 5) if v < 100 else abs(got[k] - v) <= 0.05 * v
    n = st.count()
    lengths = sorted(r.abstract_length for r in st.select("abstract_length").collect())
    q = {r.measure: r for r in analytics.approx_length_quantiles(st).collect()}
    import math
    for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        v = getattr(q["abstract_length"], name)
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        target = math.ceil(p * n)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_last_of_repeated_keys_equals_last_per_key(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), (None, 4, "u"), (None, 5, None), ("c", 6, None)],
                                 "arxiv_id string, src_order long, title string")
    expected = sorted(map(str, store.last_per_key(rows).collect()))
    for key_limit in (0, 100):
        assert sorted(map(str, store.last_of_repeated(rows, key_limit=key_limit).collect())) == expected
