"""Held-out accuracy of quality scores, and the regression's updates against
their definition. The texts are made up: some repeat words or end them in signs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import quality


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(2000)]
    docs, labels = [], []
    for i in range(3000):
        words = rng.choices(vocabulary, k=rng.randint(8, 120))
        if i % 5 == 0:
            words = [w + "$$$" for w in words] if i % 2 else [w for w in words for _ in range(3)]
        docs.append((i, " ".join(words), 0.0, i))
        labels.append((i, int(i % 5 > 0)))
    docs += [(4000, None, 0.0, 0), (4001, "", 0.0, 0), (4001, "", 0.0, 0), (4002, "a b " * 50000, 0.0, 0), (4003, " \n", 0.0, 0), (4004, "$" * 100000, 0.0, 0)]
    labels += [(4000, None), (None, 1), (7, 0), (9, 5)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double, quality int").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_slots_are_those_of_words_and_pairs():
    def slots(text):
        return quality.ngram_slots(text).tolist()

    a, b, ab = slots("oak Elm")
    assert [a, b, ab] == slots(" OAK\n elm ") and slots("elm") == [b] and slots("elm oak")[:2] == [b, a]
    assert slots("elm oak")[2] != ab
    assert len(slots("oak$$ elm")) == 5 and slots("oak$$")[0] == a
    # A repeated word has the same slot whatever it is.
    assert slots("oak oak")[1] == slots("elm elm")[1] not in (a, b)
    assert slots(None) == slots("") == slots(" \t") == []


def test_updates_equal_their_definition():
    """The leader minimises the linearised losses so far plus the penalties."""
    rng = np.random.default_rng(1)
    model = quality.FollowTheLeader(4, rate=0.3, smoothing=0.5, l1=0.05, l2=0.2)
    examples = [(np.sort(rng.choice(4, 2, replace=False)), rng.random(2), int(rng.integers(0, 2))) for _ in range(60)]
    weights, gradients, history = np.zeros(4), [], []
    for slots, values, label in examples:
        assert np.allclose(model.weights(), weights)
        gradient = np.zeros(4)
        gradient[slots] = (1 / (1 + np.exp(-weights[slots] @ values)) - label) * values
        gradients.append(gradient)
        history.append(weights)
        model.learn(slots, values, label)
        # sum g w + 1/2 sum s_t (w - w_t)^2 + l1 |w| + (l2 + smoothing / rate) / 2 w^2, each slot alone
        total = np.sqrt(np.cumsum(np.square(gradients), axis=0)) / 0.3
        steps = np.diff(total, axis=0, prepend=np.zeros((1, 4)))
        pull = np.sum(gradients, axis=0) - (steps * history).sum(0)
        weights = np.where(np.abs(pull) <= 0.05, 0, -(pull - 0.05 * np.sign(pull)) / (total[-1] + 0.2 + 0.5 / 0.3))


def test_held_out_accuracy_and_odd_rows(tables):
    docs, labels = tables
    true = {i: int(i % 5 > 0) for i in range(3000)}
    rows = quality.score_documents(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)
    judged = [r for r in rows if r["held_out"] and r["doc_id"] in true]
    assert len(judged) > 500
    for label in (0, 1):
        found = [r["predicted"] == label for r in judged if true[r["doc_id"]] == label]
        assert np.mean(found) >= 0.95
    empty = {r["score"] for r in rows if r["doc_id"] in (4000, 4001, 4003)}
    assert len(empty) == 1


def test_held_out_labels_are_never_learnt_from(tables):
    docs, labels = tables
    flipped = labels.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert np.array_equal(quality.learn_weights(docs, labels), quality.learn_weights(docs, flipped))


def test_tables_without_labels_or_documents(tables):
    docs, labels = tables
    assert {r["score"] for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(docs.limit(0), labels).count() == 0
