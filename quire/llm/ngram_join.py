"""Similarity join of whole texts on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact up to 64-bit hashing and works in four steps:

1. Documents with the same shingle set form a class; classes are compared.
2. An inverted index, dealt out by ranges of the shingle hash, finds the
   shingles that at least two classes share. A class whose shared shingles are
   too few to reach the threshold with anything has no partner and leaves.
3. Of each remaining class, the rarest shingles that a partner cannot all
   lack are looked up; classes that meet there are brought together.
4. Where they meet, a T-occurrence search links them: the short inverted lists
   of a query are merged and counted, the long ones are set aside and probed by
   binary search only for documents that can still reach the required overlap
   (DivideSkip). Classes already connected aren't compared again, so a large
   group of near copies costs about one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.shingles import shingle_set
from quire.sources.tables import materialize

#: Postings that one task indexes at a time, and those that it searches.
POSTINGS_AT_ONCE, SEARCHED_AT_ONCE = 1_000_000, 2_000_000
#: Counters of the table that tells common shingles from rare ones.
LOAD_BITS = 20

BLOCKS = "part int, hashes binary, owners binary, ids binary, sizes binary, shared binary"


# ---------------------------------------------------------- packed postings

def _planes(values: np.ndarray) -> bytes:
    """Bytes by significance, so that the empty high bytes compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unplanes(data: bytes, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _part(values: np.ndarray, parts: int) -> np.ndarray:
    """Range of the 64-bit value space that each value falls in."""
    return ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _blocks(part, hashes, ids, sizes, shared) -> list[tuple]:
    """Postings (shingle hash, class id, class size, shared?) packed by part."""
    order = np.lexsort((hashes, part))
    part, hashes, ids, sizes, shared = (x[order] for x in (part, hashes, ids, sizes, shared))
    cuts = np.flatnonzero(np.diff(part)) + 1
    rows = []
    for a, b in zip([0, *cuts], [*cuts, len(part)]):
        if a == b:
            continue
        table, first, owner = np.unique(ids[a:b], return_index=True, return_inverse=True)
        rows.append((int(part[a]), _planes(np.diff(hashes[a:b], prepend=np.uint64(0))), _planes(owner.astype(np.uint32)),
                     table.tobytes(), sizes[a:b][first].astype(np.uint32).tobytes(), np.packbits(shared[a:b]).tobytes()))
    return rows


def _unpack(blocks: pd.DataFrame):
    """The postings of several blocks: hashes, class ids, sizes, shared."""
    out = []
    for h, o, i, s, f in zip(blocks.hashes, blocks.owners, blocks.ids, blocks.sizes, blocks.shared):
        owner = _unplanes(o, np.uint32)
        out.append((np.cumsum(_unplanes(h, np.uint64), dtype=np.uint64), np.frombuffer(i, np.uint64)[owner],
                    np.frombuffer(s, np.uint32)[owner], np.unpackbits(np.frombuffer(f, np.uint8), count=len(owner)).astype(bool)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _starts(values: np.ndarray) -> np.ndarray:
    """Positions where a run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)


# ------------------------------------------------------------------- steps

def _class_id(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little")


def shingle_profiles(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, class_id`` of every document; equal shingle sets
    have equal class ids, and a text without words has a null one."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), width)
                sizes.append(len(found))
                ids.append(np.uint64(_class_id(found)).astype(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                names=["doc_id", "n_shingles", "class_id"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        profile, "doc_id long, n_shingles long, class_id long")


def _class_postings(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Packed postings by range of the shingle hash.

    A shingle that several classes of one task share is known as shared at
    once: one posting for it goes to its range, and the others go to ranges of
    the class id. A shingle found everywhere thus sends a posting for each
    task, not for each document, to its range.
    """
    def flush(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in found.values()])
        hashes = np.concatenate(list(found.values()))
        ids = np.repeat(np.array(list(found), np.uint64), sizes)
        sizes = np.repeat(sizes, sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, ids, sizes = hashes[order], ids[order], sizes[order]
        first = _starts(hashes)
        count = np.diff(first, append=len(hashes))
        many = np.repeat(count > 1, count)
        rows = _blocks(_part(hashes[first], parts), hashes[first], ids[first], sizes[first], count > 1)
        rows += _blocks(_part(ids[many], parts), hashes[many], ids[many], sizes[many], np.ones(many.sum(), bool))
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
            names=["part", "hashes", "owners", "ids", "sizes", "shared"])

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                if len(shingles) and (key := _class_id(shingles)) not in found:
                    found[key] = shingles
                    held += len(shingles)
                    if held >= POSTINGS_AT_ONCE:
                        yield flush(found)
                        found, held = {}, 0
        if found:
            yield flush(found)

    return docs.select(F.col("text").cast("string")).mapInArrow(postings, BLOCKS)


def _candidates(postings: DataFrame, parts: int, percent: int) -> DataFrame:
    """``class_id, size, shingles`` of the classes whose shared shingles are
    enough to reach the threshold; ``shingles`` are the shared ones, packed as
    sorted 64-bit values."""
    def shared_only(blocks: pd.DataFrame) -> pd.DataFrame:
        hashes, ids, sizes, shared = _unpack(blocks)
        order = np.lexsort((ids, hashes))
        hashes, ids, sizes, shared = (x[order] for x in (hashes, ids, sizes, shared))
        first = _starts(hashes)
        known = np.logical_or.reduceat(shared, first)
        several = np.maximum.reduceat(ids, first) != np.minimum.reduceat(ids, first)
        keep = np.repeat(known | several, np.diff(first, append=len(hashes)))
        keep[1:] &= (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
        hashes, ids, sizes = hashes[keep], ids[keep], sizes[keep]
        return pd.DataFrame(_blocks(_part(ids, parts), hashes, ids, sizes, np.ones(len(ids), bool)),
                            columns=["part", "hashes", "owners", "ids", "sizes", "shared"])

    def by_class(blocks: pd.DataFrame) -> pd.DataFrame:
        hashes, ids, sizes, _ = _unpack(blocks)
        order = np.lexsort((hashes, ids))
        hashes, ids, sizes = hashes[order], ids[order], sizes[order]
        fresh = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])])
        hashes, ids, sizes = hashes[fresh], ids[fresh], sizes[fresh]
        first = _starts(ids)
        ends = np.append(first[1:], len(ids))
        rows = [(ids[a].astype(np.int64), int(sizes[a]), hashes[a:b].tobytes())
                for a, b in zip(first, ends) if 100 * (b - a) >= percent * int(sizes[a])]
        return pd.DataFrame(rows, columns=["class_id", "size", "shingles"])

    return (postings.groupBy("part").applyInPandas(shared_only, BLOCKS)
            .groupBy("part").applyInPandas(by_class, "class_id long, size long, shingles binary"))


def _loads(candidates: DataFrame) -> np.ndarray:
    """How many candidate postings fall in each of 2^LOAD_BITS hash buckets.

    The table has a fixed size. It only orders shingles from rare to common;
    any order gives the same links.
    """
    pieces, slots = 64, 1 << LOAD_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.uint64)
            total += np.bincount(_bucket(hashes), minlength=slots)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(pieces), pa.int32()), pa.array([x.tobytes() for x in np.split(total, pieces)], pa.binary())],
            names=["piece", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows.counts)
        return pd.DataFrame({"piece": rows.piece[:1], "counts": [total.tobytes()]})

    counts = candidates.select("shingles").mapInArrow(count, "piece int, counts binary")
    rows = counts.groupBy("piece").applyInPandas(add, "piece int, counts binary").collect()
    out = np.zeros((pieces, slots // pieces), np.int64)
    for row in rows:
        out[row["piece"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - LOAD_BITS)).astype(np.int64)


def _meetings(candidates: DataFrame, percent: int) -> DataFrame:
    """``(u, v)`` edges that connect all classes which may link.

    Of two linked classes, both hold a common shingle among their rarest
    ``size - required + 1``. Shingles that no other class has come first in
    that order and meet nothing, so only the rest of them are looked up.
    """
    loads = candidates.sparkSession.sparkContext.broadcast(_loads(candidates))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for owner, size, shingles in zip(*(batch.column(c).to_pylist() for c in ("class_id", "size", "shingles"))):
                shingles = np.frombuffer(shingles, np.uint64)
                order = np.lexsort((shingles, loads.value[_bucket(shingles)]))
                keys.append(shingles[order[:len(shingles) + 1 + percent * -size // 100]])
                owners.append(np.full(len(keys[-1]), owner))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], names=["key", "class_id"])

    held = candidates.mapInArrow(rarest, "key long, class_id long")
    lists = held.groupBy("key").agg(F.min("class_id").alias("v"), F.max("class_id").alias("last")).filter("v < last")
    return held.join(lists, "key").filter("class_id > v").select(F.col("class_id").alias("u"), "v").distinct()


def t_occurrence_links(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest id of the component of each document, by a T-occurrence search.

    ``sets`` are sorted hash arrays that hold at least every shingle two of the
    documents share. Each document queries those before it. Of its inverted
    lists, the longest are set aside (as many as DivideSkip's rule says); the
    short ones are merged and counted; documents in the query's own component
    or with too few occurrences are skipped, and the others are probed by
    binary search for the shingles of the long lists.
    """
    label = np.arange(len(ids))
    lengths = np.array([len(x) for x in sets], np.int64)
    hashes = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    owners = np.repeat(np.arange(len(ids)), lengths)
    order = np.argsort(hashes, kind="stable")
    owners = owners[order]
    first = _starts(hashes[order])
    length = np.diff(first, append=len(hashes))
    number = np.empty(len(hashes), np.int64)  # inverted list of each shingle of each document
    number[order] = np.repeat(np.arange(len(first)), length)
    begin = np.cumsum(lengths) - lengths
    for x in range(len(ids)):
        lists = number[begin[x]:begin[x] + lengths[x]]
        by_length = np.argsort(length[lists], kind="stable")
        required = -(-percent * int(sizes[x]) // 100)
        if not len(lists) or len(lists) < required or length[lists[by_length[-1]]] < 2:
            continue
        aside = min(required - 1, int(required / (0.01 * np.log2(length[lists[by_length[-1]]]) + 1)))
        short, long = by_length[:len(lists) - aside], sets[x][by_length[len(lists) - aside:]]
        runs = [owners[first[k]:first[k] + length[k]] for k in lists[short] if length[k] > 1]
        if not runs:
            continue
        merged = np.concatenate(runs)
        merged = merged[merged < x]
        near, count = np.unique(merged[label[merged] != label[x]], return_counts=True)
        able = (count + aside >= required) & (100 * np.minimum(sizes[near], sizes[x]) >= percent * np.maximum(sizes[near], sizes[x]))
        near, count = near[able], count[able]
        while len(near):
            best = np.argmax(count)
            other = sets[near[best]]
            at = np.minimum(np.searchsorted(other, long), len(other) - 1)
            both = int(count[best]) + int((other[at] == long).sum())
            if 100 * both >= percent * (int(sizes[x]) + int(sizes[near[best]]) - both):
                joined = label[near[best]]
                label[label == label[x]] = joined
                rest = label[near] != joined
            else:
                rest = np.arange(len(near)) != best
            near, count = near[rest], count[rest]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    return smallest[label]


def _links(candidates: DataFrame, percent: int) -> DataFrame:
    """``(u, v)`` edges with the components of the classes' true links.

    Classes that meet are searched in one task. A set of them with more than
    SEARCHED_AT_ONCE shingles is cut into blocks, and every two blocks are
    searched together, so that no task holds a whole large group.
    """
    met = connected_components(_meetings(candidates, percent))
    groups = candidates.join(met, F.col("class_id") == F.col("node"), "left").select(
        "class_id", "size", "shingles", F.coalesce("root", "class_id").alias("group"))
    groups = materialize(groups, "groups")
    weights = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.sum(F.octet_length("shingles") / 8).alias("weight"))
    weights = weights.filter("members > 1")
    bins = int((weights.agg(F.sum("weight")).first()[0] or 0) // SEARCHED_AT_ONCE) + groups.sparkSession.sparkContext.defaultParallelism
    cut = F.ceil(F.col("weight") * 2 / SEARCHED_AT_ONCE).cast("int")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    dealt = (groups.join(weights.withColumn("blocks", F.when(F.col("weight") > SEARCHED_AT_ONCE, cut).otherwise(1)), "group")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("class_id", "size", "shingles",
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(F.col("group")).alias("bin"),
                     F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")).alias("a"),
                     F.greatest("own", "other").alias("b")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows.class_id.to_numpy()
        root = t_occurrence_links(ids, rows["size"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows.shingles], percent)
        return pd.DataFrame({"u": ids, "v": root})[ids != root]

    return dealt.groupBy("bin", "a", "b").applyInPandas(search, "u long, v long")


def ngram_jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Returns ``doc_id, n_shingles, component_id`` for every row, where
    ``component_id`` is the smallest ``doc_id`` reachable by links. Texts
    without words (null, empty, white space) have no shingles and link with
    nothing. Rows that share a ``doc_id`` each get their own result row. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    profiles = materialize(shingle_profiles(docs, width), "profiles")
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total // POSTINGS_AT_ONCE) + 1)
    candidates = materialize(_candidates(_class_postings(docs, width, parts), parts, percent), "candidates")
    links = connected_components(_links(candidates, percent))

    # The smallest document of each class, then of each component of classes.
    classes = profiles.filter("class_id is not null").groupBy("class_id").agg(F.min("doc_id").alias("low"))
    classes = classes.join(links, F.col("class_id") == F.col("node"), "left").select(
        "class_id", "low", F.coalesce("root", "class_id").alias("root"))
    lowest = classes.groupBy("root").agg(F.min("low").alias("component_id"))
    named = classes.join(lowest, "root").select("class_id", "component_id")
    return profiles.join(named, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
