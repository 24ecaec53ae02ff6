"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows; the remaining pieces, longest first, each go to the open sequence
whose free room fits them most tightly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tokens import encode, read_vocabulary

#: Tokens that a task gathers before it packs them (16 MB of ids).
TOKENS_AT_ONCE = 4_000_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree.

    Leaf ``c`` lists the sequences with ``c`` free places; an inner node says
    whether any sequence below it is open.
    """

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.width)
        self.sequences: list[list[int]] = [[] for _ in range(self.width)]

    def _update(self, free: int) -> None:
        node = self.width + free
        self.any_open[node] = bool(self.sequences[free])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, sequence: int, free: int) -> None:
        if free:
            self.sequences[free].append(sequence)
            if len(self.sequences[free]) == 1:
                self._update(free)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, free places) of the tightest fit."""
        node = self.width + length
        if not self.any_open[node]:
            # Up to the first open subtree on the right, then down its left edge.
            while node > 1 and (node % 2 or not self.any_open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        free = node - self.width
        sequence = self.sequences[free].pop()
        if not self.sequences[free]:
            self._update(free)
        return sequence, free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each piece, and the number of sequences."""
    tree, used = OpenSequences(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        tree.add(found[0], found[1] - length)
    return sequence, offset, used


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. A document is its token ids followed by ``end_id``, so a null or
    empty text is that one id. Returns one row per piece: ``doc_id``, ``start``
    (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence, without gaps) and
    ``ids`` (little-endian unsigned 32-bit token ids). Every id lies in exactly
    one piece; rows that share a ``doc_id`` are packed as separate documents.

    Each task packs the documents it reads, TOKENS_AT_ONCE ids at a time, so
    nothing is shuffled and a repeated task gives the same sequences.
    """
    vocabulary = read_vocabulary(tokenizer_dir)

    def pack(held: list[tuple[int, np.ndarray]], first_sequence: int) -> tuple[pa.RecordBatch | None, int]:
        pieces = [(doc, start, ids) for doc, ids in held for start in range(0, len(ids), capacity)]
        lengths = np.array([min(capacity, len(ids) - start) for _, start, ids in pieces], np.int64)
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        columns = [[p[0] for p in pieces], [p[1] for p in pieces], lengths, [len(p[2]) for p in pieces], sequence + first_sequence, offset]
        ids = pa.array([p[2][p[1]:p[1] + capacity].tobytes() for p in pieces], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns] + [ids], names=[
            "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), first_sequence + used

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, sequence = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                held.append((doc, np.array(encode(text.as_py(), vocabulary) + [end_id], "<u4")))
                tokens += len(held[-1][1])
                if tokens >= TOKENS_AT_ONCE:
                    out, sequence = pack(held, sequence)
                    held, tokens = [], 0
                    yield from (out.slice(i, 4096) for i in range(0, len(out), 4096))
        if held:
            out, sequence = pack(held, sequence)
            yield from (out.slice(i, 4096) for i in range(0, len(out), 4096))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
