"""Restoring of disguised words, and held-out accuracy of toxicity scores. The
texts are made up, with mild insults as the toxic words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import toxicity
from quire.llm.deobfuscation import Restorer, character_model, count_sequences, decode, letter_sequences

INSULTS = ["idiot", "loser", "stupid", "moron"]


def _disguise(word, rng):
    return rng.choice([
        lambda w: w.translate(str.maketrans("ioes", "10€$".replace("€", "3"))), lambda w: " ".join(w), lambda w: w.replace(w[2], w[2] * 4, 1), lambda w: w])(word)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    docs, labels = [], []
    for i in range(1500):
        words = rng.choices(vocabulary, k=rng.randint(5, 80))
        toxic = int(i % 6 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), _disguise(rng.choice(INSULTS), rng) if i % 4 == 0 else rng.choice(INSULTS))
        docs.append((i, " ".join(words), 0.0, "x"))
        labels.append((i, toxic))
    docs += [(2000, None, 0.0, "x"), (2001, "", 0.0, "x"), (2001, "", 0.0, "x"), (2002, "a " * 50000, 0.0, "x")]
    labels += [(2000, None), (None, 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double, doc string").repartition(4),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_counts_of_letter_sequences(spark):
    docs = spark.createDataFrame([("Éa b",), (None,), ("ea",)], "text string")
    found = {r["sequence"]: r["n"] for r in count_sequences(docs).collect()}
    expected = np.bincount(np.concatenate([letter_sequences("ea b"), letter_sequences("ea")]))
    assert found == {i: n for i, n in enumerate(expected) if n}


def test_disguised_words_are_restored(tables):
    model = character_model(count_sequences(tables[0]))
    for noisy, word in [("1d10t", "idiot"), ("i.d.i.o.t", "idiot"), ("l0s3r", "loser"), ("$tupid", "stupid"), ("stuuuupid", "stupid"), ("m o r o n", "moron")]:
        assert decode(noisy, model) == word
    assert set(Restorer(model).words("An 1d10t, a l o s e r! 5 apples.")) >= {"idiot", "loser", "apples"}


@pytest.mark.parametrize("noisy, word", [
    ("st" + "u" * 45 + "pid", "stupid"), ("mor0n" + "n" * 60, "moron"), ("idio7", "idiot"), ("idio+", "idiot"), ("!diot", "idiot"), ("st.up.id", "stupid"),
    ("id-i-ot", "idiot"), ("iddiott", "idiot"), ("loser!!", "loser"), ("**loser**", "loser"), ("moron42", "moron")])
def test_words_of_a_text_are_restored(tables, noisy, word):
    # The disguised words are made up for the test.
    assert Restorer(character_model(count_sequences(tables[0]))).words(f"({noisy})")[word] == 1


def test_held_out_accuracy_and_odd_rows(tables):
    docs, labels = tables
    rows = toxicity.score_documents(docs, labels).join(labels.withColumnRenamed("doc_id", "id"), F.col("doc_id") == F.col("id"), "left").collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows)
    judged = [r for r in rows if r["held_out"] and r["toxic"] is not None]
    toxic = [r["predicted"] for r in judged if r["toxic"]]
    assert sum(toxic) >= 0.9 * len(toxic) and not any(r["predicted"] for r in judged if not r["toxic"])
    assert not any(r["predicted"] for r in rows if r["doc_id"] >= 2000)


def test_filter_keeps_columns(tables):
    docs, labels = tables
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.schema == docs.schema and 1200 <= kept.count() <= 1300


def test_tables_without_labels_or_documents(tables):
    docs, labels = tables
    assert {r["score"] for r in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0
