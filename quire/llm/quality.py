"""Text quality by logistic regression over hashed word n-grams.

Words, and runs of signs between them, are hashed with their neighbours into a
fixed number of slots. The regression learns one weight for each slot with
follow-the-regularised-leader updates, which keep the weights of rare n-grams at
zero. A text's score is a sparse dot product of its n-gram shares and the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.shingles import mix, word_hashes
from quire.llm.toxicity import held_out
from quire.sources.tables import materialize

#: Slots for n-grams (a power of two), and the longest n-gram.
SLOT_BITS, WORDS = 18, 2
#: Runs of signs, which count as words of their own.
_SIGNS = re.compile(r"([^\w\s]+)")
#: Stands for a word that repeats the one before it.
_AGAIN = np.uint64(0x5851F42D4C957F2D)


def ngram_slots(text: str | None) -> np.ndarray:
    """The slot of every n-gram of the whole text, repeats included."""
    words = word_hashes(_SIGNS.sub(r" \1 ", text or ""))
    again = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else []
    words = np.where(again, _AGAIN, words)
    found, total = [], np.zeros(len(words) + 1, np.uint64)
    for n in range(1, min(WORDS, len(words)) + 1):
        total = mix(total[:-1] + words[n - 1:] + np.uint64(n))
        found.append(total >> np.uint64(64 - SLOT_BITS))
    return np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)


class FollowTheLeader:
    """Per-slot state of the follow-the-regularised-leader updates."""

    def __init__(self, size: int, rate: float = 0.3, smoothing: float = 0.1, l1: float = 0.1, l2: float = 0.01):
        self.gradients, self.squares = np.zeros(size), np.zeros(size)
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The weights that would have done best so far, under the penalties."""
        z = self.gradients[slots]
        strength = (self.smoothing + np.sqrt(self.squares[slots])) / self.rate + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / strength

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        """Take in one text with its distinct slots and their values."""
        weights = self.weights(slots)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        before = self.squares[slots]
        self.squares[slots] = before + gradient ** 2
        self.gradients[slots] += gradient - (np.sqrt(before + gradient ** 2) - np.sqrt(before)) / self.rate * weights


#: The last slot is the constant of the regression.
CONSTANT = 1 << SLOT_BITS
#: Shares of n-grams are small numbers; this brings them near the constant's 1.
SCALE = 30.0


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts as distinct slots with their values."""
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            slots = ngram_slots(text.as_py())
            distinct, counts = np.unique(slots, return_counts=True)
            rows.append((np.append(distinct, CONSTANT).astype(np.int32), np.append(SCALE * counts / max(len(slots), 1), 1.0)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("quality"), pa.array([s for s, _ in rows], pa.list_(pa.int32())),
             pa.array([v for _, v in rows], pa.list_(pa.float64()))], names=["id", "quality", "slots", "shares"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over the examples in their order; gives the weights that aren't zero."""
    model = FollowTheLeader(CONSTANT + 1)
    for batch in batches:
        for label, slots, values in zip(batch.column("quality"), batch.column("slots"), batch.column("shares")):
            model.learn(slots.values.to_numpy(), values.values.to_numpy(), label.as_py())
    weights = model.weights()
    slots = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights[slots])], names=["slot", "weight"])


def learn_weights(docs: DataFrame, labels: DataFrame, sample: int = 20_000, passes: int = 4) -> np.ndarray:
    """The weight of every slot, learnt from at most ``sample`` labelled texts
    outside the held-out fifth, which a hash of their ids chooses.

    The examples are made in parallel. One task then streams them in a fixed
    order, ``passes`` times, and holds nothing but the state of the slots.
    """
    usable = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality")).filter(
        F.col("id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = materialize(usable.groupBy("id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(sample), "labelled-ids")
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "id")
    examples = materialize(texts.select("id", "quality", "text").mapInArrow(
        _examples, "id long, quality int, slots array<int>, shares array<double>"), "quality-examples")
    ordered = (examples.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes)))).repartition(1)
               .sortWithinPartitions("pass", F.xxhash64("id", "pass"), "id"))
    weights = np.zeros(CONSTANT + 1)
    for row in ordered.mapInArrow(_train, "slot long, weight double").collect():  # at most one row for each slot
        weights[row["slot"]] = row["weight"]
    return weights


def quality_score(docs: DataFrame, labels: DataFrame, **options) -> Column:
    """An expression over ``text`` that scores quality from 0 to 1; options as in
    ``learn_weights``."""
    weights = docs.sparkSession.sparkContext.broadcast(learn_weights(docs, labels, **options))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        learnt = weights.value
        total = np.array([SCALE * learnt[slots].mean() if len(slots) else 0.0 for slots in map(ngram_slots, texts)], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(total + learnt[CONSTANT], -30, 30))))

    return score(F.col("text").cast("string"))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, **options) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    ``docs`` needs ``doc_id`` (integer) and ``text``, ``labels`` needs ``doc_id``
    and ``quality``; other columns are ignored. ``predicted`` is 1 from a score of
    ``threshold``. A null or empty text gets the score of the constant alone.
    Labels that are null or neither 0 nor 1 are left out, and of several labels of
    one document the greatest counts; without labels, every score is 0.5. Repeated
    rows get equal scores; an empty table gives no rows.
    """
    score = quality_score(docs, labels, **options)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
