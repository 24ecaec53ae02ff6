"""Packing, token counts, mixing and exact deduplication on small tables."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import exact_dedup, mixing, packing, token_counts

TEXTS = [None, "", " ", "a  b", "a b", "a\n\tb", "é a<|endoftext|>b", "It's 12345 words\n\n", "word " * 5000, "x" * 9000] + ["short text %d" % i for i in range(300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s%d" % (i % 3) if i % 7 else None, "en" if i % 2 else "fr", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, kept int, length int").repartition(3)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("at_once", [8_000_000, 700])
def test_packing_round_trip(docs, ids, monkeypatch, at_once):
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", at_once)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, capacity=64).collect():
        piece = list(np.frombuffer(r["ids"], "<u4"))
        assert len(piece) == r["length"] and r["doc_tokens"] == len(ids[r["doc_id"]]) + 1
        documents[r["doc_id"]].append((r["start"], piece))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: [t for _, p in sorted(x) for t in p] for i, x in documents.items()} == {i: x + [0] for i, x in ids.items()}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    if at_once > 700:
        assert len(sequences) <= sum(len(x) + 1 for x in ids.values()) / 64 + 6


def test_best_fit_takes_the_tightest_open_sequence():
    sequence, offset, used = packing.best_fit_decreasing(np.array([5, 7, 3, 2, 10, 1]), 10)
    assert used == 3 and sequence.tolist() == [2, 1, 1, 2, 0, 2] and offset.tolist() == [0, 0, 7, 5, 0, 7]


SPACES = [" " * 1_000_000, "\n" * 1_000_000, "a" + " \n\t" * 400_000 + "b", "x" + "\n" * 150_000 + "<|endoftext|>" + "\u3000 " * 60_000 + ".", " " * 1500 + "word" * 30_000 + " " * 999]


def test_very_long_white_space(spark):
    """Texts that were made up of little else; none may be cut short."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in SPACES]
    docs = spark.createDataFrame(list(enumerate(SPACES)), "doc_id long, text string")
    pieces = defaultdict(dict)
    for r in packing.pack_documents(docs).collect():
        pieces[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    assert [[t for _, p in sorted(pieces[i].items()) for t in p] for i in range(len(SPACES))] == [ids + [0] for ids in expected]
    assert sorted(r["length"] for r in token_counts.token_lengths(docs).collect()) == sorted(map(len, expected))


def test_length_histogram_equals_plain_sums(docs, ids):
    lengths = [len(x) for x in ids.values()]
    got = {r["length"]: tuple(r)[1:] for r in token_counts.length_histogram(token_counts.token_lengths(docs)).collect()}
    assert set(got) == set(lengths)
    for limit, n in Counter(lengths).items():
        whole = [x for x in lengths if x <= limit]
        assert got[limit][:5] == (n, n * limit, len(lengths) - len(whole), sum(whole), sum(min(x, limit) for x in lengths))
        assert got[limit][5] == pytest.approx(len(whole) / len(lengths))


def test_raking_reaches_every_marginal():
    totals = np.random.default_rng(1).uniform(1, 100, (3, 4, 2))
    targets = [np.array(x) / 10 for x in ([2, 3, 5], [1, 2, 3, 4], [9, 1])]
    fitted = mixing.rake(totals.ravel(), np.stack(np.unravel_index(range(24), totals.shape), 1), targets).reshape(totals.shape)
    for axis, target in enumerate(targets):
        assert fitted.sum(axis=tuple({0, 1, 2} - {axis})) == pytest.approx(target)
    # The weights are a product of one factor for each value.
    log = np.log(fitted / totals)
    assert log - log[:1] - log[:, :1] - log[:, :, :1] + log[:1, :1] + log[:1, :, :1] + log[:, :1, :1] - log[:1, :1, :1] == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("cells", [200_000, 3])
def test_weighted_shares_equal_plain_raking(spark, monkeypatch, cells):
    """The default mix against iterative proportional fitting in plain Python."""
    monkeypatch.setattr(mixing, "MOST_CELLS", cells)
    kinds = [("a", "en", "one two"), ("a", "fr", "x = 1"), ("b", "en", "one two"), ("b", None, "me @ home"), ("c", "fr", "one two"), ("c", "en", "x = 1")]
    rows = [(i, kinds[k][2], *kinds[k][:2]) for i, k in enumerate(np.random.default_rng(0).choice(6, 3000, p=[0.5, 0.05, 0.2, 0.05, 0.15, 0.05]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    rated = mixing.mixing_probabilities(docs, power=0.5).collect()

    tokens = Counter()
    for r in rated:
        tokens[r["source"], r["lang"], r["topic"]] += r["tokens"]
    least = min(tokens.values())
    tempered = {c: n * (n / least) ** -0.5 for c, n in tokens.items()}
    fitted = dict(tokens)
    for _ in range(300):
        for axis in range(3):
            for value in {c[axis] for c in tokens}:
                here = [c for c in tokens if c[axis] == value]
                factor = sum(tempered[c] for c in here) / sum(fitted[c] for c in here)
                fitted |= {c: fitted[c] * factor for c in here}
    for r in rated:
        cell = r["source"], r["lang"], r["topic"]
        assert r["weight"] == pytest.approx(fitted[cell] / tokens[cell], rel=1e-4) and r["probability"] == min(1, r["weight"])


def test_mixing_meets_targets_and_keeps_columns(spark):
    rows = [(i, "one two three", "big" if i % 4 else "small", "en", 7) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    kept = mixing.mix_documents(docs, targets={"source": {"big": 0.5, "small": 0.5}})
    assert kept.schema == docs.schema
    count = dict(map(tuple, kept.groupBy("source").count().collect()))
    assert count["small"] == 2000 and abs(count["big"] - 2000) < 200


@pytest.mark.parametrize("targets", [None, {"source": {"a": 0.7, "b": 0.3}, "lang": {"en": 0.5, "fr": 0.25, "de": 0.25}}])
def test_mixing_keeps_some_of_every_combination(spark, targets):
    linked = [("a", "en")] * 60 + [("b", "fr")] * 20 + [("b", "de")] * 19 + [("b", "en")]
    docs = spark.createDataFrame([(i, "one two three", *x) for i, x in enumerate(linked)], "doc_id long, text string, source string, lang string")
    assert mixing.mixing_probabilities(docs, targets=targets).agg(F.min("probability")).first()[0] > 0.02


def test_mixing_weighs_small_sources_one_by_one(spark):
    rows = [(i, "one two three", f"s{i % 200}" if i % 200 else None, "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    rated = mixing.mixing_probabilities(docs, targets={"source": {None: 0.2, "s1": 0.4, "s2": 0.4}})
    found = {r["source"]: r["p"] for r in rated.groupBy("source").agg(F.max("probability").alias("p")).collect()}
    assert (found.pop(None), found.pop("s1"), found.pop("s2")) == pytest.approx((0.5, 1, 1)) and set(found.values()) == {0.0}


def test_tempering_tells_small_sources_apart(spark):
    rows = [(i, "one two three", f"s{i % 150 if i % 2 else i % 300}", "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    rated = mixing.mixing_probabilities(docs).groupBy("source").agg(F.sum("tokens").alias("n"), F.max("probability").alias("p")).collect()
    least = min(r["n"] for r in rated)
    assert len({r["n"] for r in rated}) > 1 and all(r["p"] == pytest.approx((r["n"] / least) ** -0.1) for r in rated)


def test_mixing_of_odd_rows(spark, docs):
    rated = mixing.mixing_probabilities(docs.unionByName(docs))
    assert rated.count() == 2 * len(TEXTS)
    assert rated.groupBy("doc_id").agg(F.countDistinct("kept").alias("n")).filter("n > 1").count() == 0
    assert mixing.mixing_probabilities(docs.limit(0)).count() == 0


def expected_groups(texts):
    plain = [re.sub("[ \t-\r]+", " ", t or "") for t in texts]
    first, size = {}, Counter(plain)
    for i, t in enumerate(plain):
        first.setdefault(t, i)
    return [(i, first[t], size[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)]


def test_exact_groups(docs):
    assert sorted(map(tuple, exact_dedup.deduplicate(docs).collect())) == expected_groups(TEXTS)


def test_texts_with_one_digest_stay_apart(docs):
    weak = lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)
    got = sorted(tuple(r)[:4] for r in exact_dedup.deduplicate(docs, digest=weak).collect())
    assert got == [r[:4] for r in expected_groups(TEXTS)]


@pytest.mark.parametrize("digits", [1, 64])
def test_later_deliveries_meet_earlier_ones(spark, tmp_path, digits):
    def digest(text):
        return F.substring(exact_dedup.sha256(text), 1, digits)

    # The first delivery has the greatest ids: what came first stays nevertheless.
    deliveries = [[(100 + i, t) for i, t in enumerate(["a", "b  b", None, "c", "c"])],
                  [(50 + i, t) for i, t in enumerate(["b b", "d", "", "d", *map(str, range(30))])],
                  [(i, t) for i, t in enumerate(["a", "c", "new", "d", "7", "7"])]]
    staying = {}
    for n, rows in enumerate(deliveries):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        for i, t in rows:
            staying.setdefault(re.sub(r"\s+", " ", t or ""), i)
        expected = {i: staying[re.sub(r"\s+", " ", t or "")] for i, t in rows}
        for _ in range(2 if n == 1 else 1):  # a repeated delivery changes nothing
            got = exact_dedup.deduplicate(table, digest, str(tmp_path), n).collect()
            assert {r.doc_id: r.keep_id for r in got} == expected and len(got) == len(rows)
            assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    if digits == 64:
        assert {r.doc_id: r.group_size for r in got} == {0: 2, 1: 3, 2: 1, 3: 3, 4: 3, 5: 3}


def test_no_documents_to_compare(docs):
    assert exact_dedup.deduplicate(docs.limit(0)).count() == 0
    assert packing.pack_documents(docs.limit(0)).count() == 0
    assert token_counts.length_histogram(token_counts.token_lengths(docs.limit(0))).count() == 0
