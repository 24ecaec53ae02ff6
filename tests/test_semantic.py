"""Search by meaning against a dense decomposition, and on texts made up so that
papers on one subject share no word with the request."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quire.functions import text
from quire.operators import semantic
from quire.plans import store_jobs
from quire.sources import tables

REQUESTS = "request_id long, query string, size int"


def test_other_words_for_the_same_thing(spark):
    # "car" and "automobile" never meet, but keep the same company
    cars = [f"{name} {company}" for name in ("car", "automobile") for company in ("engine wheel", "wheel brake", "engine brake", "road wheel", "engine road")]
    birds = [f"{name} {company}" for name in ("bird", "finch") for company in ("wing nest", "nest song", "wing song", "feather nest", "wing feather")]
    rows = [(f"{kind}{i}", t, None) for kind, texts in (("c", cars), ("b", birds)) for i, t in enumerate(texts)] + [("x", None, None), ("y", "", "the")]
    papers = spark.createDataFrame(rows, "arxiv_id string, title string, abstract string")
    requests = spark.createDataFrame([(1, "automobile", None), (2, " AUTOMOBILE ", 3), (3, "finch", 2_000_000_000), (4, "unheard", 5), (5, "", 5), (6, None, 5), (7, "bird", 0)], REQUESTS)
    found = defaultdict(list)
    for r in semantic.semantic_search(papers, requests, dimensions=2).orderBy("request_id", "rank").collect():
        found[r.request_id].append(r.arxiv_id)
    assert set(found) == {1, 2, 3}
    assert set(found[1]) == {f"c{i}" for i in range(10)} and found[2] == found[1][:3]
    assert set(found[3][:10]) == {f"b{i}" for i in range(10)}
    assert semantic.semantic_search(papers.limit(0), requests).count() == 0
    assert semantic.semantic_search(papers, requests.limit(0)).count() == 0


def test_directions_and_similarities_against_dense_matrices(spark):
    folder, k = data_dir("sf0.001"), 12
    papers = store_jobs.latest_clean_texts(spark, folder)
    space = semantic.learn_space(papers, k)
    tokens = papers.select("arxiv_id", text.keyword_tokens("title", "abstract").alias("words"))
    rows = {r.arxiv_id: r.features.toArray() for r in space.weights.transform(tokens).collect()}
    matrix = np.array(list(rows.values()))
    at = matrix @ space.directions
    assert space.directions.T @ space.directions == pytest.approx(np.eye(k), abs=1e-4)
    assert (at ** 2).sum() >= 0.97 * (np.linalg.svd(matrix[:, matrix.any(0)], compute_uv=False)[:k] ** 2).sum()

    at /= np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-300)
    requests = papers.filter("title <> ''").orderBy("arxiv_id").limit(20).select(F.xxhash64("arxiv_id").alias("request_id"), F.col("title").alias("query"), F.lit(7).alias("size"))
    words = requests.select("request_id", text.keyword_tokens(F.lit(""), "query").alias("words"))
    expected = {}
    for r in space.weights.transform(words).collect():
        q = r.features.toArray() @ space.directions
        if np.linalg.norm(q) > 1e-6:
            expected[r.request_id] = dict(zip(rows, at @ q / np.linalg.norm(q)))
    found = defaultdict(list)
    for r in semantic.semantic_search(papers, requests, dimensions=k).orderBy("request_id", "rank").collect():
        assert r.similarity == pytest.approx(expected[r.request_id][r.arxiv_id], abs=1e-3)
        found[r.request_id].append(r.similarity)
    assert found.keys() == expected.keys()
    for i, values in found.items():
        assert values == pytest.approx(sorted(expected[i].values())[:-8:-1], abs=1e-3)


def test_queries_in_groups_find_the_same(spark):
    rng = np.random.default_rng(5)
    unit = lambda n: [(x / np.linalg.norm(x)).tolist() for x in rng.normal(size=(n, 6))]
    vectors, queries = unit(700), unit(30)
    papers = spark.createDataFrame([(str(i), v) for i, v in enumerate(vectors)], "arxiv_id string, at array<float>").repartition(5)
    asked = spark.createDataFrame([(str(i), 1 + i % 9, v) for i, v in enumerate(queries)], "qkey string, k int, at array<float>")
    found = defaultdict(list)
    for r in semantic.nearest(papers, asked, group=7).collect():
        found[int(r.qkey)].append((-r.similarity, int(r.arxiv_id)))
    for i, q in enumerate(queries):
        expected = np.argsort(-(np.array(vectors) @ q))[:1 + i % 9]
        assert [n for _, n in sorted(found[i])[:1 + i % 9]] == expected.tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_log(spark, folder):
    sizes = {r.request_id: 10 if r["size"] is None else r["size"] for r in tables.read_search_requests(spark, data_dir(folder)).collect()}
    ranks = defaultdict(list)
    for r in store_jobs.semantic_search_job(spark, data_dir(folder)).collect():
        ranks[r.request_id].append(r["rank"])
    assert ranks and all(sorted(x) == list(range(1, len(x) + 1)) and len(x) <= sizes[i] for i, x in ranks.items())


def test_later_papers_replace_only_farther_ones():
    near, names = np.random.default_rng(3).random((6, 40)), np.array([f"p{i}" for i in range(40)], object)
    least = np.array([0, 0.5, 0.9, 2, 0.7, 0.99])
    found, found_names = semantic._nearer(near, names, least)
    for row, kept, kept_names, limit in zip(near, found, found_names, least):
        assert {n: x for x, n in zip(kept, kept_names) if n} == {n: x for x, n in zip(row, names) if x > limit}
    assert semantic._nearer(near, names, np.full(6, 2.0))[0].shape == (6, 0)
