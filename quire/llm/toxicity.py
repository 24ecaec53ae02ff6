"""Toxicity scores of texts, learnt from labelled documents.

Words are restored first (see ``deobfuscation``), under a character model of all
texts. A word, or the beginning of one, is evidence as far as labelled toxic
documents have it more often than clean ones, with both shares taken at their
cautious end. A logistic function of a text's strongest evidence gives its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.deobfuscation import Restorer, character_model, count_sequences
from quire.sources.tables import materialize

#: Beginnings of a word that count as features, besides the whole word.
PREFIXES = (4, 5, 6, 7, 8)
#: Evidence weaker than this is not kept, nor are features of fewer toxic documents.
LEAST_EVIDENCE, LEAST_DOCUMENTS = 0.5, 3


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _features(words: dict[str, int]) -> Iterator[tuple[str, int]]:
    for word, n in words.items():
        yield word + " ", n
        for k in PREFIXES:
            if len(word) >= k:
                yield word[:k], n


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-ratio of the share of toxic and clean documents that have a feature,
    each count moved one standard deviation towards no evidence."""
    low = np.maximum(toxic - np.sqrt(toxic), 0.01) / (n_toxic + 1)
    high = (clean + 1 + np.sqrt(clean)) / (n_clean + 1)
    return np.maximum(np.log(low / high), 0)


def _summary(weights: list[tuple[float, int]], words: int) -> list[float]:
    """What the logistic function sees of a text: its strongest evidence, the
    sum of the strongest five, the same by how often they occur, its length."""
    top = sorted(weights, reverse=True)[:5]
    best, length = (top[0][0] if top else 0.0), float(np.log(words + 1))
    return [best, sum(w for w, _ in top), sum(w * n for w, n in top) / (words + 5) ** 0.5, length, best * length]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        w = p * (1 - p) + 1e-6
        b -= np.linalg.solve((x * w[:, None]).T @ x + penalty * np.eye(len(b)), x.T @ (p - y) + penalty * b)
    return b


def toxicity_score(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> Column:
    """An expression over ``text`` that scores toxicity from 0 to 1.

    ``docs`` (``doc_id, text``) is read whole for the character model. Of
    ``labels`` (``doc_id, toxic``), at most ``sample`` rows of each class outside
    the held-out fifth are learnt from, chosen by a hash of their id. Without
    both classes, every score is the share of toxic labels (0 without labels).
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(character_model(count_sequences(docs)))
    usable = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).dropDuplicates(["id"])
    chosen = [usable.filter(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(sample) for c in (0, 1)]
    chosen = materialize(chosen[0].unionByName(chosen[1]), "labelled-ids")
    learnt = materialize(docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
                         .join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled-texts")
    size = {r["toxic"]: r["count"] for r in learnt.groupBy("toxic").count().collect()}
    n_clean, n_toxic = size.get(0, 0), size.get(1, 0)
    if not n_clean or not n_toxic:
        return F.lit(float(n_toxic > 0))

    def document_counts(rows: DataFrame, known: set[str] | None) -> pd.DataFrame:
        """In how many documents each feature (of the known ones) is."""
        known_features = spark.sparkContext.broadcast(known)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            restorer, found = Restorer(model.value), {}
            for batch in batches:
                for text in batch.column("text"):
                    for feature, _ in _features(restorer.words(text.as_py())):
                        if known_features.value is None or feature in known_features.value:
                            found[feature] = found.get(feature, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                             names=["feature", "n"])

        counted = rows.select("text").mapInArrow(count, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
        return (counted if known else counted.filter(F.col("n") >= LEAST_DOCUMENTS)).toPandas()

    # Only features of several toxic documents are counted in clean ones; the
    # sample's size bounds both tables.
    toxic = document_counts(learnt.filter("toxic = 1"), None).set_index("feature").n
    clean = document_counts(learnt.filter("toxic = 0"), set(toxic.index)).set_index("feature").n.reindex(toxic.index, fill_value=0)
    strong = evidence(toxic.to_numpy(float), clean.to_numpy(float), n_toxic, n_clean) >= LEAST_EVIDENCE
    counts = spark.sparkContext.broadcast({f: (int(t), int(c)) for f, t, c in zip(toxic.index[strong], toxic[strong], clean[strong])})

    def summarizer() -> Callable[[str | None, int | None], list[float]]:
        """A function that summarises texts; it remembers words between them.
        A labelled document's own counts are taken off before it is judged."""
        restorer = Restorer(model.value)
        weigh: dict[tuple[str, int | None], float] = {}

        def summary(text: str | None, label: int | None = None) -> list[float]:
            words = restorer.words(text)
            weights = []
            for feature, n in _known(words, counts.value):
                if (feature, label) not in weigh:
                    t, c = counts.value[feature]
                    weigh[feature, label] = float(evidence(np.float64(t - (label == 1)), np.float64(c - (label == 0)), n_toxic, n_clean))
                if weigh[feature, label]:
                    weights.append((weigh[feature, label], n))
            return _summary(weights, sum(words.values()))

        return summary

    def training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = summarizer()
        for batch in batches:
            y = batch.column("toxic").to_pylist()
            x = [summary(text.as_py(), label) for text, label in zip(batch.column("text"), y)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.int32())], names=["x", "y"])

    rows = learnt.mapInArrow(training, "x array<double>, y int").toPandas()  # at most twice ``sample`` rows
    b = fit_logistic(np.array(rows.x.tolist()), rows.y.to_numpy(float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        summary = summarizer()
        for texts in batches:
            x = np.array([summary(text) for text in texts], float).reshape(-1, len(b) - 1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ b[:-1] + b[-1], -30, 30))))

    return score(F.col("text").cast("string"))


def _known(words: dict[str, int], counts: dict[str, tuple[int, int]]) -> Iterator[tuple[str, int]]:
    """The features of the words that count as evidence, with their numbers."""
    found: dict[str, int] = {}
    for feature, n in _features(words):
        if feature in counts:
            found[feature] = found.get(feature, 0) + n
    return iter(found.items())


def score_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``; other columns are ignored. ``predicted`` is 1 from a score of 0.5.
    A null or empty text gets the score of a text without evidence. Repeated rows
    get equal scores; an empty table gives no rows.
    """
    score = toxicity_score(docs, labels, **options)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    scored = docs.select(F.struct("*").alias("doc"), toxicity_score(docs, labels, **options).alias("score"))
    return scored.filter("score < 0.5").select("doc.*")
