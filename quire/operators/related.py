"""Further reading: for every paper those with the most similar words.

Papers are vectors of word weights, rare words weighing more. Comparing all pairs
of them is out of the question at any size worth the name. So each word has a
bounded list of the papers in which it weighs most, and a paper looks for others
in the lists of its own heaviest words. The sum over the words found this way
picks a shortlist, and whole vectors are compared for that.

The pairs met on the way take far more room than the papers. So papers are dealt
into groups, each group gets every list and vector it needs once, and pairs exist
only within the task that holds the group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import text
from quire.sources.tables import materialize


def word_vectors(papers: DataFrame, key: str) -> DataFrame:
    """``key, word, weight``: sorted hashes of a paper's words and their weights, as
    a vector of length 1. A weight is the number of times a paper has the word, times
    ln(papers / papers with it). Papers without any weight are left out."""
    found = papers.select(key, F.inline(text.term_counts(text.keyword_tokens("title", "abstract"))))
    counts = materialize(found.select(key, F.xxhash64("term").alias("word"), "tf"), "word-counts")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("papers"))
    weights = counts.join(spread, "word").withColumn("weight", F.col("tf") * F.log(F.lit(float(papers.count())) / F.col("papers"))).filter("weight > 0")
    vectors = weights.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("terms"),  # the words of one paper
                                       F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return vectors.select(key, "terms.word", F.transform("terms.weight", lambda x: x / F.col("length")).alias("weight"))


def _shortlist(key: str, words: int, shortlist: int):
    """For one group of papers, those that share most with each, by the lists of its heaviest words."""
    def likely(papers: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        listed = dict(zip(lists["word"], zip(lists["others"], lists["weights"])))
        found = []
        for own, terms, weights in zip(papers[key], papers["word"], papers["weight"]):
            heaviest = np.argsort(-weights, kind="stable")[:words]
            lookups = [(x, *listed[w]) for x, w in zip(weights[heaviest], terms[heaviest])]
            others, at = np.unique(np.concatenate([o for _, o, _ in lookups]), return_inverse=True)
            shared = np.bincount(at, np.concatenate([x * y for x, _, y in lookups]))
            best = others[np.argsort(-shared, kind="stable")[:shortlist + 1]]
            found.append(best[best != own][:shortlist])
        return pd.DataFrame({"group": papers["group"], key: papers[key], "others": found})

    return likely


def _closest(key: str, k: int):
    """For one group of papers, the ``k`` of each shortlist with the highest cosine."""
    def closest(papers: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        vector = dict(zip(vectors[key], zip(vectors["word"], vectors["weight"])))

        def cosine(v, x, w, y):
            at = np.minimum(np.searchsorted(w, v), len(w) - 1)
            return float(x @ np.where(w[at] == v, y[at], 0.0))

        rows = []
        for own, others in zip(papers[key], papers["others"]):
            alike = sorted((-cosine(*vector[own], *vector[other]), other) for other in others)
            rows += [(own, other, rank, -s) for rank, (s, other) in enumerate(alike[:k], 1) if s < 0]
        return pd.DataFrame(rows, columns=[key, "related_no", "rank", "similarity"])

    return closest


def related_papers(papers: DataFrame, key: str = "paper_no", k: int = 10, words: int = 16, listed: int = 200, shortlist: int = 50,
                   papers_per_task: int = 5_000) -> DataFrame:
    """``key, related_no, rank, similarity``: at most ``k`` related papers of each.

    ``papers`` has a unique ``key``, ``title`` and ``abstract``, which may be null.
    A paper is looked up by its ``words`` heaviest words among the ``listed`` papers
    in which each weighs most, and compared in full with the ``shortlist`` that
    shares most with it. So the work for each paper is bounded. Similarities are
    exact cosines; only which papers are found is approximate. Papers whose words
    are all common to every paper, or that have none, are related to none. A task
    holds about ``papers_per_task`` papers with the lists and vectors they need.
    """
    kind = papers.schema[key].dataType.simpleString()
    vectors = materialize(word_vectors(papers, key), "word-vectors")
    groups = max(papers.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // papers_per_task))
    dealt = vectors.withColumn("group", F.pmod(F.xxhash64(key), F.lit(groups)))

    weights = vectors.select(key, F.explode(F.arrays_zip("word", "weight")).alias("term")).select(key, "term.word", "term.weight")
    best = Window.partitionBy("word").orderBy(F.desc("weight"), key)
    entries = F.collect_list(F.struct(F.col(key).alias("other"), "weight"))  # at most ``listed``
    lists = materialize(weights.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= listed).groupBy("word").agg(
        entries.alias("entries")).select("word", F.col("entries.other").alias("others"), F.col("entries.weight").alias("weights")), "word-lists")

    heaviest = F.slice(F.sort_array(F.transform(F.arrays_zip("word", "weight"), lambda t: F.struct((-t["weight"]).alias("order"), t["word"].alias("word")))), 1, words)
    asked = dealt.select(F.col("group").alias("asking"), F.explode(heaviest).alias("term")).select("asking", F.col("term.word").alias("word")).distinct()
    likely = materialize(dealt.groupBy("group").cogroup(asked.join(lists, "word").groupBy("asking")).applyInPandas(
        _shortlist(key, words, shortlist), f"group long, `{key}` {kind}, others array<{kind}>"), "related-shortlist")

    needed = likely.select(F.col("group").alias("asking"), F.explode(F.array_union("others", F.array(key))).alias(key)).distinct()
    return likely.groupBy("group").cogroup(needed.join(vectors, key).groupBy("asking")).applyInPandas(
        _closest(key, k), f"`{key}` {kind}, related_no {kind}, rank int, similarity double")
