"""The trie against plain Python, on short chats made up for the test."""

import hashlib
import random

import pytest

from quire.llm import conversation_trie as trie


def expected_trie(conversations):
    """``{(conv_id, depth): other columns}`` of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {p for p in members if any(n[:-1] == p for n in below if n)}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return out


def found_trie(table):
    rows = table.collect()
    found = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


def _rows():
    rng = random.Random(11)
    rows = []
    for c in range(120):
        for turn in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 13])):
            # Mostly the same chat, which some leave at one turn or another.
            word = "same" if rng.random() < 0.85 else rng.choice(["é", "other", "", None])
            rows.append((c, turn, rng.choice(["user", "user", "user", None]) if turn == 1 else "user", word and word * (turn + 1)))
    rows += [(200, None, "system", "first"), (200, 0, "user", "same"), (201, None, "system", "first"), (201, 5, "user", "same"), (202, 3, "user", "b"), (202, 3, "user", "b"),
             (None, 1, "user", "nobody"), (203, 0, "user", "long" * 100_000), (-4, 0, "user", "same")]
    return rows


@pytest.mark.parametrize("block, ids", [(4, 4096), (1, 7), (3, 50)])
def test_equals_plain_python(spark, monkeypatch, block, ids):
    monkeypatch.setattr(trie, "BLOCK", block)
    monkeypatch.setattr(trie, "IDS_AT_ONCE", ids)
    rows, chats = _rows(), {}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        chats.setdefault(c, []).append((role or "", text or ""))
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "conv_id long, turn int, role string, text string, a int, depth int").repartition(3)
    assert found_trie(trie.conversation_trie(table)) == expected_trie(chats)


def test_conversations_without_turns_and_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.conversation_trie(none).count() == 0
    members = spark.createDataFrame([(5,), (3,), (12,)], "conv_id long")
    assert found_trie(trie.trie_of_turns(trie.digested_turns(none), members)) == expected_trie({5: [], 3: [], 12: []})
