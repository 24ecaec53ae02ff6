"""Search by meaning: papers that use other words than the request are found, too.

Words that keep the same company point the same way in a space of few dimensions,
the strongest ones of the table of papers and words (latent semantic analysis).
Papers and requests are placed there by their words and compared by angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import text
from quire.operators.search import query_key
from quire.sources.tables import materialize

#: Word weights are kept in this many hashed places.
PLACES = 1 << 16
#: Places whose sums travel together while the directions are fitted.
PIECE = 1 << 10
#: Results that one task keeps at a time for all queries together.
CELLS = 4_000_000


@dataclass
class MeaningSpace:
    """Weights of words and the directions that they are projected on."""
    weights: PipelineModel
    directions: np.ndarray

    def place(self, rows: DataFrame, words: Column) -> DataFrame:
        """Add ``at``, the unit vector of each row's ``words``. Rows without a word
        that the space knows are left out."""
        known = rows.sparkSession.sparkContext.broadcast(self.directions)

        @F.pandas_udf("array<float>")
        def project(indices: pd.Series, values: pd.Series) -> pd.Series:
            def one(i, x):
                found = x @ known.value[i]
                length = np.linalg.norm(found)
                return (found / length).astype(np.float32) if length > 1e-6 else None

            return pd.Series([one(i, x) for i, x in zip(indices, values)], dtype=object)

        vector = F.unwrap_udt("features")
        placed = self.weights.transform(rows.withColumn("words", words)).withColumn("at", project(vector["indices"], vector["values"]))
        return placed.select(*rows.columns, "at").filter("at is not null")


def _company(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """The table of papers and words, times itself transposed, times ``basis``."""
    shared = rows.sparkSession.sparkContext.broadcast(basis)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(shared.value)
        for batch in batches:
            for i, x in zip(batch["indices"], batch["values"]):
                total[i] += np.outer(x, x @ shared.value[i])
        for start in range(0, PLACES, PIECE):
            yield pd.DataFrame({"start": [start], "total": [total[start:start + PIECE].tobytes()]})

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32) for x in pieces["total"])
        return pd.DataFrame({"start": pieces["start"][:1], "total": [total.tobytes()]})

    # Pieces of fixed size: their sums are as large as the basis, whatever the number of papers.
    sums = rows.mapInPandas(add, "start int, total binary").groupBy("start").applyInPandas(join, "start int, total binary").toPandas()
    return np.concatenate([np.frombuffer(x, np.float32) for x in sums.sort_values("start")["total"]]).reshape(basis.shape)


def learn_space(papers: DataFrame, dimensions: int = 64, fit_papers: int = 1_000_000, rounds: int = 8) -> MeaningSpace | None:
    """The space of ``papers`` (``arxiv_id, title, abstract``); None if they have no words.

    All papers count towards the weights of words. The directions are fitted on about
    ``fit_papers`` of them, chosen by their ids, which are read once in each of ``rounds``:
    random directions are multiplied by the table until they turn to its strongest ones.
    """
    tokens = papers.select("arxiv_id", text.keyword_tokens("title", "abstract").alias("words")).filter(F.size("words") > 0)
    count = tokens.count()
    if not count:
        return None
    weights = Pipeline(stages=[HashingTF(inputCol="words", outputCol="counts", numFeatures=PLACES), IDF(inputCol="counts", outputCol="weights"),
                               Normalizer(inputCol="weights", outputCol="features")]).fit(tokens)
    chosen = tokens.filter(F.pmod(F.xxhash64("arxiv_id"), F.lit(1 << 30)) < int(min(1, fit_papers / count) * (1 << 30)))
    vector = F.unwrap_udt("features")
    rows = materialize(weights.transform(chosen).select(vector["indices"].alias("indices"), vector["values"].alias("values")), "word-weights")
    found = np.random.default_rng(0).normal(size=(PLACES, dimensions + 16))
    for _ in range(rounds):
        basis = np.linalg.qr(found)[0].astype(np.float32)
        found = _company(rows, basis)
    strength, turn = np.linalg.eigh(basis.T @ found)  # the strongest directions within the basis come last
    kept = np.flatnonzero(strength > 1e-5 * strength.max())[-dimensions:]
    return MeaningSpace(weights, basis @ turn[:, kept])


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of queries, whose falling ``sizes`` say how many papers each keeps."""
    start = 0
    while start < len(sizes):
        stop = start + max(1, min(256, CELLS // int(sizes[start])))
        yield slice(start, stop)
        start = stop


def _largest(near: np.ndarray, names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` largest of each row of ``near``, with their names."""
    if near.shape[1] <= size:
        return near, names
    kept = np.argpartition(-near, size - 1, axis=1)[:, :size]
    return np.take_along_axis(near, kept, 1), np.take_along_axis(names, kept, 1)


def _nearer(near: np.ndarray, names: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What exceeds ``least`` in each row of ``near``, moved to the left, with its names."""
    rows, columns = np.nonzero(near > least[:, None])
    counts = np.bincount(rows, minlength=len(near))
    places = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = np.full((len(near), counts.max(initial=0)), -np.inf, near.dtype)
    found_names = np.empty(found.shape, object)
    found[rows, places], found_names[rows, places] = near[rows, columns], names[columns]
    return found, found_names


def nearest(papers: DataFrame, queries: DataFrame, group: int = 20_000) -> DataFrame:
    """``qkey, arxiv_id, similarity``: for each query the ``k`` papers at the smallest
    angle within each partition of ``papers``, so that the best of all are among them.

    Every query meets every paper, in blocks; ``papers`` is read once for about
    ``group`` queries, whose vectors are sent to all tasks. Groups are smaller if
    their queries ask for very many papers, since a task keeps its best for each.
    """
    asked_for = queries.agg(F.count("qkey").alias("queries"), F.coalesce(F.sum("k"), F.lit(0)).alias("papers")).first()
    groups = max(-(-asked_for.queries // group), -(-asked_for.papers // CELLS))
    found = papers.sparkSession.createDataFrame([], "qkey string, arxiv_id string, similarity double")
    for g in range(groups):
        asked = queries.filter(F.pmod(F.xxhash64("qkey"), F.lit(groups)) == g).orderBy(F.desc("k"), "qkey").toPandas()
        if len(asked):
            found = found.unionByName(_nearest_of(papers, asked))
    return found


def _nearest_of(papers: DataFrame, asked: pd.DataFrame) -> DataFrame:
    shared = papers.sparkSession.sparkContext.broadcast((asked["qkey"].to_numpy(), asked["k"].to_numpy(), np.stack(asked["at"]).astype(np.float32)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, sizes, vectors = shared.value
        blocks = list(_blocks(sizes))
        best = [(np.empty((len(keys[b]), 0), np.float32), np.empty((len(keys[b]), 0), object)) for b in blocks]
        for batch in batches:
            if not len(batch):
                continue
            ids, at = batch["arxiv_id"].to_numpy(), np.stack(batch["at"])
            for i, b in enumerate(blocks):
                size = int(sizes[b.start])
                near = vectors[b] @ at.T
                if best[i][0].shape[1] == size:  # few papers are nearer than those found before
                    near, names = _nearer(near, ids, best[i][0].min(axis=1))
                else:
                    near, names = _largest(near, np.broadcast_to(ids, near.shape), size)
                best[i] = _largest(np.hstack([best[i][0], near]), np.hstack([best[i][1], names]), size)
        for b, (near, names) in zip(blocks, best):
            yield pd.DataFrame({"qkey": np.repeat(keys[b], near.shape[1]), "arxiv_id": names.ravel(), "similarity": near.ravel().astype(float)})

    return papers.select("arxiv_id", "at").mapInPandas(search, "qkey string, arxiv_id string, similarity double").filter("similarity > 0")


def semantic_search(papers: DataFrame, requests: DataFrame, default_size: int = 10, dimensions: int = 64) -> DataFrame:
    """``request_id, rank, arxiv_id, similarity``: the papers closest in meaning to each request.

    ``papers`` has one row per ``arxiv_id`` with ``title`` and ``abstract``; ``requests``
    has ``request_id, query, size`` (null: ``default_size``). Similarity is the cosine,
    rounded to six decimals; papers that tie are ranked by id, but which of them take
    the last places is open. Requests without a known word, or with a size of 0 or
    less, get no rows. Equal requests are answered once.
    """
    asked = requests.select("request_id", "query", query_key(F.col("query")).alias("qkey"),
                            F.coalesce("size", F.lit(default_size)).cast("int").alias("k")).filter("k > 0")
    space = learn_space(papers, dimensions)
    if space is None:
        return asked.limit(0).selectExpr("request_id", "1 as rank", "qkey as arxiv_id", "0D as similarity")
    placed = materialize(space.place(papers, text.keyword_tokens("title", "abstract")).select("arxiv_id", "at"), "paper-meanings")
    most = F.least(F.max("k"), F.lit(placed.count()))
    distinct = asked.groupBy("qkey").agg(most.alias("k"), F.first("query").alias("query"))
    queries = materialize(space.place(distinct, text.keyword_tokens(F.lit(None).cast("string"), "query")), "query-meanings")
    near = nearest(placed, queries).withColumn("similarity", F.round("similarity", 6))
    order = Window.partitionBy("qkey").orderBy(F.desc("similarity"), "arxiv_id")
    ranked = near.withColumn("rank", F.row_number().over(order).cast("int"))
    return asked.join(ranked, "qkey").filter("rank <= k").select("request_id", "rank", "arxiv_id", "similarity")
