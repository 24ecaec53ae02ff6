"""Groups of spellings against all pairs compared in plain Python. The names are
made up and misspelt for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quire.operators import institutions


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _expected(mentions):
    papers = defaultdict(set)
    for paper, spelling in mentions:
        if spelling is not None:
            papers[spelling].add(paper)
    plain = {s: re.sub(r"[\W_]+", " ", s.lower()).strip() for s in papers}
    label = {n: n for n in plain.values()}
    for a in label:
        for b in label:
            if label[a] != label[b] and abs(len(a) - len(b)) <= max(len(a), len(b)) // 10 and 10 * _distance(a, b) <= max(len(a), len(b)):
                old, new = label[a], label[b]
                label = {n: new if x == old else x for n, x in label.items()}
    out = set()
    for s in papers:
        group = [t for t in papers if label[plain[t]] == label[plain[s]]]
        out.add((s, min(group, key=lambda t: (-len(papers[t]), t)), len(papers[s]), len(set().union(*(papers[t] for t in group)))))
    return out


def _misspelt(name, rng):
    for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
        i = rng.randrange(len(name) + 1)
        name = name[:i] + rng.choice(["", "x", "é", " ", "-"]) + name[i + rng.choice([0, 1]):]
    return rng.choice([str, str.upper])(name)


@pytest.mark.parametrize("longest", [300, 25])
def test_equals_all_pairs(spark, monkeypatch, longest):
    monkeypatch.setattr(institutions, "LONGEST_CUT", longest)
    rng = random.Random(6)
    names = ["University of Northford", "University of Southford", "MIT", "Institute for Advanced Gardening, Ltd.", "Very Long Names Laboratory of the Second National Academy of Everything",
             "Ort", "Lake Town College", "Äther-Institut der Universität Ost"]
    mentions = [(str(i % 170), _misspelt(rng.choice(names), rng)) for i in range(260)]
    mentions += [("1", None), ("2", "--"), ("3", "!"), ("4", "MIT"), ("4", "MIT"), ("5", "long " * 80), ("6", "long " * 78 + "lang lonk")]
    table = spark.createDataFrame([(*m, 1) for m in mentions], "arxiv_id string, spelling string, name int").repartition(3)
    found = [tuple(r) for r in institutions.institution_names(table).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(mentions)


def test_names_within_the_edits_share_a_key():
    rng = random.Random(7)
    for _ in range(3000):
        name = "".join(rng.choice("ab ") for _ in range(rng.randint(10, 45)))
        other = name
        for _ in range(len(name) // 10):
            i = rng.randrange(len(other) + 1)
            other = other[:i] + rng.choice(["", "a", "b"]) + other[i + rng.choice([0, 1]):]
        shorter, longer = sorted([name, other], key=len)
        if _distance(name, other) <= len(longer) // 10:
            assert set(institutions.keys_as_shorter(shorter)) & set(institutions.keys_as_longer(longer)) or len(longer) < 10


def test_no_mentions(spark):
    assert institutions.institution_names(spark.createDataFrame([], "arxiv_id string, spelling string")).count() == 0
