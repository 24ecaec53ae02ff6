"""The n-gram join against all pairs compared in plain Python."""

import random
import re

import pytest

from quire.llm import ngram_join


def shingles(text, width=5):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def expected(rows, percent=80):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets)


def sample_texts():
    """Made-up texts: families of edited copies, shared passages, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t\n", "One", "one ", "one two", "ONE  two", "É é", "é é", "a b c d e", "a b c d e f", "x " * 3000]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([8, 40, 200]))] + passage * rng.randint(0, 1)
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    texts += rng.sample(texts[12:], 10)
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


@pytest.mark.parametrize("at_once", [3_000_000, 900])
def test_components_equal_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(ngram_join, "POSTINGS_AT_ONCE", at_once)
    rows = sample_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, class_id string, root int")
    got = sorted(map(tuple, ngram_join.ngram_jaccard_components(docs.repartition(5)).collect()))
    assert got == expected(rows)
    assert len({c for _, _, c in got}) < len(got) - 20


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.ngram_jaccard_components(docs).collect() == []
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (2, "A b\tc")], "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.ngram_jaccard_components(docs).collect())) == [(2, 1, 2), (4, 1, 2), (4, 1, 2)]
