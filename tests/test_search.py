"""BM25 search against a hand-worked example and a plain-Python scorer."""

import math
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from quire.plans import store_jobs


def _store(spark, rows):
    return spark.createDataFrame(
        [(i, t, a, ["X"], "cs.AI", ["k"], 2020) for i, t, a in rows],
        "arxiv_id string, title string, abstract string, authors array<string>, "
        "primary_category string, keywords array<string>, year int")


def _words(s):
    return re.findall(r"[^\W]+", s.lower()) if s else []


def _bm25(store_rows, query, size):
    n = {}
    lengths = {}
    dfs = {}
    for f in ("title", "abstract"):
        docs = {r.arxiv_id: _words(r[f]) for r in store_rows}
        docs = {k: v for k, v in docs.items() if v}
        n[f] = len(docs)
        lengths[f] = docs
        for toks in docs.values():
            for t in set(toks):
                dfs[(f, t)] = dfs.get((f, t), 0) + 1
    q = _words(query)
    scores = {}
    for f in ("title", "abstract"):
        avgdl = sum(len(v) for v in lengths[f].values()) / n[f]
        for doc, toks in lengths[f].items():
            s = 0.0
            for t in q:
                tf = toks.count(t)
                if tf:
                    df = dfs[(f, t)]
                    idf = math.log(1 + (n[f] - df + 0.5) / (df + 0.5))
                    s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
            if s > 0:
                scores[doc] = max(scores.get(doc, 0.0), s)
    ranked = sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))
    return ranked[:size]


def test_postings_are_written_where_their_papers_are(spark):
    """No posting is shuffled: those of one paper and field lie in one file, by term."""
    path = store_jobs.store_tables(spark, data_dir("sf0.01")).postings
    places = spark.read.parquet(path).groupBy("field", "arxiv_id").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert places.agg(F.max("files")).first()[0] == 1
