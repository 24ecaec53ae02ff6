"""Author influence and active authors against plain-Python versions."""

from collections import defaultdict

import numpy as np
import pytest

from brute import AS_OF
from conftest import data_dir
from quire.plans import store_jobs


def _influences(rows, damping):
    """The fixed point of the whole matrix of steps."""
    people = sorted({who for _, who in rows})
    place, n = {who: i for i, who in enumerate(people)}, len(people)
    teams = defaultdict(list)
    for paper, who in rows:
        teams[paper].append(place[who])
    teams = [t for t in teams.values() if len(t) > 1]
    shared, steps = np.zeros(n), np.zeros((n, n))
    for t in teams:
        shared[t] += 1
    for t in teams:
        for a in t:
            for b in t:
                if a != b:
                    steps[b, a] += damping / shared[a] / (len(t) - 1)
    jumps = np.where(shared > 0, 1 - damping, 1) / n
    found = np.full(n, 1 / n)
    for _ in range(400):
        found = steps @ found + jumps @ found
    return dict(zip(people, found))


def _check(rows, found, damping):
    expected = _influences(rows, damping)
    assert {(r.name, r.person): r.influence for r in found} == {w: pytest.approx(x, rel=1e-7) for w, x in expected.items()}
    papers = defaultdict(int)
    for _, who in rows:
        papers[who] += 1
    assert {(r.name, r.person): r.papers for r in found} == papers
    assert sum(r.influence for r in found) == pytest.approx(1)


def test_influence_in_the_records(spark):
    folder = data_dir("odd")
    rows = [(r.arxiv_id, (r.name, r.person)) for r in store_jobs.author_identities_job(spark, folder).collect()]
    _check(rows, store_jobs.author_influence_job(spark, folder).collect(), 0.85)


@pytest.mark.parametrize("months", [1, 12])
def test_active_authors(spark, months):
    folder = data_dir("sf0.01")
    papers = [(r.primary_category.split(".")[0], r.published_date.year * 12 + r.published_date.month - 1, set(r.authors))
              for r in store_jobs.read_store(spark, folder).collect() if r.published_date < AS_OF]
    last, expected = max(m for _, m, _ in papers), defaultdict(lambda: [0, set()])
    for archive, month, authors in papers:
        for end in range(month, min(month + months - 1, last) + 1):
            for key in (archive, None):
                span = expected[key, end // 12, end % 12 + 1]
                span[0] += 1
                span[1] |= authors
    found = {(r.archive, r.year, r.month): r for r in store_jobs.active_authors_job(spark, folder, months).collect()}
    assert found.keys() == expected.keys()
    for key, (n, authors) in expected.items():
        assert found[key].papers == n
        assert abs(found[key].authors - len(authors)) <= (5 if len(authors) < 100 else 0.05 * len(authors))
