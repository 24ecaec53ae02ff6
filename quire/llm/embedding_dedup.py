"""Near-duplicate embedding vectors by a forest of random projection trees.

Each tree splits the space again and again by random directions, near the middle
of a sample. A vector close to a split goes to both sides, so that near
duplicates rarely part, and several trees make up for those that do. Vectors that
share a leaf are compared exactly, in blocks, and links are joined to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.sources.tables import materialize

#: Vectors of a leaf that one task compares with as many others.
BLOCK_ROWS = 2048


class Tree:
    """Directions and thresholds of one tree, fitted to a sample of unit vectors.

    All nodes of a level share a direction. A node splits at its sample's median;
    below nodes with few sample vectors, at the projection of their mean.
    """

    def __init__(self, sample: np.ndarray, depth: int, seed: int, least: int = 16):
        directions = np.random.default_rng(seed).normal(size=(depth, sample.shape[1]))
        self.directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        projected = sample @ self.directions.T
        node, self.cuts, self.anchored = np.zeros(len(sample), np.int64), [], depth
        for level in range(depth):
            if len(sample) < least << level:
                self.anchored = level
                means = np.array([projected[node == k].mean(0) if (node == k).any() else projected.mean(0) for k in range(1 << level)])
                self.cuts += [means[:, deeper] for deeper in range(level, depth)]
                break
            cut = np.array([np.median(projected[node == k, level]) if (node == k).any() else 0.0 for k in range(1 << level)])
            self.cuts.append(cut)
            node = 2 * node + (projected[:, level] > cut[node])

    def leaves(self, vectors: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every vector, in each leaf that it reaches."""
        projected = vectors @ self.directions.T
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level, cut in enumerate(self.cuts):
            beyond = projected[row, level] - cut[node >> max(0, level - self.anchored)]
            left, right = beyond <= margin, beyond > -margin
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node


def compare(a: pd.DataFrame, b: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between two blocks of a leaf (or inside one): ``vec_id``, the
    ``root`` of its group there and the number of ``links`` counted here.

    A pair may meet in many leaves. It is counted in the first that both
    vectors are in, which their lists of leaves tell.
    """
    same = a is b
    x, y = (np.stack([np.frombuffer(v) for v in t.vector]) for t in (a, b))
    linked = x @ y.T >= threshold
    if same:
        np.fill_diagonal(linked, False)
    rows, cols = linked.any(1), linked.any(0)
    if not rows.any():
        return pd.DataFrame({"vec_id": [], "root": [], "links": []})
    a, b, linked = a[rows], b[cols], linked[np.ix_(rows, cols)]

    here = a.leaf.iloc[0]
    lists = [[np.frombuffer(v, np.int64) for v in t.leaves] for t in (a, b)]
    earlier = np.unique(np.concatenate([v[v < here] for t in lists for v in t]))
    marks = []
    for t in lists:
        mark = np.zeros((len(t), len(earlier)), np.float32)
        for i, v in enumerate(t):
            mark[i, np.searchsorted(earlier, v[v < here])] = 1
        marks.append(mark)
    counted = linked & (marks[0] @ marks[1].T == 0)
    links = [counted @ b.copies.to_numpy(float), counted.T @ a.copies.to_numpy(float)]

    # Groups of the two sides, each row visited once.
    ids = [a.vec_id.to_numpy(), b.vec_id.to_numpy()]
    root = [np.full(len(v), np.iinfo(np.int64).max) for v in ids]
    todo = np.ones(len(a), bool)
    while todo.any():
        group, fresh = np.zeros(len(a), bool), np.zeros(len(a), bool)
        fresh[np.argmax(todo)] = True
        reached = np.zeros(len(b), bool)
        while fresh.any():
            group |= fresh
            reached |= linked[fresh].any(0)
            fresh = linked[:, reached].any(1) & ~group
        low = min(ids[0][group].min(), ids[1][reached].min())
        root[0][group], root[1][reached] = low, low
        todo &= ~group
    sides = (0,) if same else (0, 1)
    return pd.DataFrame({k: np.concatenate([v[s] for s in sides]) for k, v in {"vec_id": ids, "root": root, "links": links}.items()})


def _unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: the vector scaled to length 1, packed as
    doubles, and null where it is missing, zero or not finite."""
    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        def one(v: np.ndarray | None) -> bytes | None:
            if v is None or not len(v):
                return None
            v = np.asarray(v, float)
            size = np.abs(v).max()
            if not np.isfinite(v).all() or not size:
                return None
            return (v / size / np.linalg.norm(v / size)).tobytes()

        return vectors.map(one)

    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             unit(F.col("embedding").cast("array<double>")).alias("vector"))


def near_duplicates(embeddings: DataFrame, threshold: float = 0.98, trees: int = 5, leaf_rows: int = 256,
                    sample: int = 20_000, margin: float = 0.5) -> DataFrame:
    """Group vectors of one label whose cosine is at least ``threshold``.

    ``embeddings`` needs ``vec_id`` (integer), ``embedding`` and ``label``; other
    columns are ignored. Returns ``vec_id, n_links, component_id, kept`` for every
    row: how many other vectors it links with directly, the smallest id reachable
    by links, and whether that is its own. A vector that is null, empty, zero or
    holds a null or non-finite component, or whose label is null, links with
    nothing; so do vectors of different lengths. Equal vectors are compared once.

    Every vector is indexed. The trees are fitted to at most ``sample`` of them,
    and ``margin`` is the spill on each side of a split, in standard deviations of
    the difference between two vectors at the threshold.
    """
    spark = embeddings.sparkSession
    vectors = _unit_vectors(embeddings)
    usable = F.col("vector").isNotNull() & F.col("label").isNotNull()
    key = F.when(usable, F.sha2(F.concat(F.col("vector"), F.col("label").cast("binary")), 256))
    vectors = materialize(vectors.withColumn("key", key), "unit-vectors")
    classes = materialize(vectors.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.octet_length("vector") / 8), "vector-classes")

    found = None
    for size, largest in [(int(r["size"]), r["n"]) for r in classes.groupBy("size", "label").count().groupBy("size")
                          .agg(F.max("count").alias("n")).collect()]:
        pairs = _compared(classes.filter(F.col("size") == size), size, largest, threshold, trees, leaf_rows, sample, margin)
        found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        found = spark.createDataFrame([], "vec_id long, root long, links double")
    found = materialize(found, "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("u"), F.col("root").alias("v")))
    links = found.groupBy("vec_id").agg(F.sum("links").cast("long").alias("links"))
    named = (classes.select("key", "vec_id", "copies").join(links, "vec_id", "left")
             .join(groups, F.col("vec_id") == F.col("node"), "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "vec_id").alias("root")))
    return vectors.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _compared(classes: DataFrame, size: int, largest: int, threshold: float, trees: int, leaf_rows: int,
              sample: int, margin: float) -> DataFrame:
    """``vec_id, root, links`` from every leaf of a new forest over vectors of
    one length, ``largest`` of which share a label."""
    spark = classes.sparkSession
    rows = classes.orderBy(F.xxhash64("key")).limit(sample).select("vector").collect()
    points = np.stack([np.frombuffer(r["vector"]) for r in rows])
    depth = max(0, int(np.ceil(np.log2(largest / leaf_rows))))
    spill = margin * np.sqrt(2 * (1 - threshold) / size)
    forest = spark.sparkContext.broadcast([Tree(points, depth, seed) for seed in range(trees if depth else 1)])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack([np.frombuffer(v) for v in batch.column("vector").to_pylist()])
            found = [tree.leaves(x, spill) for tree in forest.value]
            row = np.concatenate([r for r, _ in found])
            leaf = np.concatenate([n + (i << depth) for i, (_, n) in enumerate(found)])
            order = np.lexsort((leaf, row))
            row, leaf = row[order], leaf[order]
            ends = np.searchsorted(row, np.arange(len(x) + 1))
            lists = pa.array([leaf[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            batch = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), lists.take(pa.array(row))],
                                             names=[*batch.schema.names, "leaf", "leaves"])

    schema = "vec_id long, copies long, label string, vector binary, leaf long, leaves binary"
    placed = materialize(classes.select("vec_id", "copies", "label", "vector").mapInArrow(index, schema), "leaves")
    sizes = placed.groupBy("label", "leaf").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    dealt = (placed.join(sizes, ["label", "leaf"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows["first"].iloc[0], rows.second.iloc[0]
        if first == second:
            return compare(rows, rows, threshold)
        return compare(rows[rows.own == first], rows[rows.own == second], threshold)

    return dealt.groupBy("label", "leaf", "first", "second").applyInPandas(block, "vec_id long, root long, links double")
