"""Hard negatives for contrastive training: rows of other labels that score just
below an anchor's own positives.

The search is exact. Rows are met in buckets of similar length, longest first. A
bucket holds a sorted list for each coordinate. An anchor needs a least score by
then, and so a least cosine with the rows of the bucket; that leaves a feasible
range of values on each coordinate where the anchor itself is large. The rows in
all of these ranges are candidates, and their inner products decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.sources.tables import materialize

#: Anchors that one task compares with its rows, and rows of a bucket.
ANCHORS_AT_ONCE, BUCKET_ROWS = 4096, 8192
#: Rows that one task reads for its anchors, where there are enough tasks.
ROWS_AT_ONCE = 2_000_000
#: Coordinates whose ranges are intersected.
FOCUS = 4
#: Scaled components are cut to this size, so that doubles hold every score of up to
#: 512 of them exactly.
LARGEST = 1 << 22

_INT = np.iinfo(np.int64)


class Bucket:
    """Rows of similar length with a sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.sqrt((vectors ** 2).sum(1))
        self.longest = self.lengths.max(initial=0)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.vectors / np.maximum(self.lengths, 1e-300)[:, None]

    @cached_property
    def order(self) -> np.ndarray:
        """For each coordinate the rows by their value on it."""
        return np.argsort(self.directions, axis=0)

    @cached_property
    def sorted(self) -> np.ndarray:
        return np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more; None when no range leaves rows out."""
        length = np.sqrt(anchor @ anchor)
        if least <= 0:
            return None
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + 1e-9:
            return np.empty(0, np.int64)
        # A row at a small enough angle to the anchor is at a bounded distance
        # from it on every coordinate.
        angle, direction = np.arccos(min(cosine, 1.0)), anchor / length
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        own = np.arccos(np.clip(direction[focus], -1, 1))
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle, 0)) + 1e-9
        starts = [np.searchsorted(self.sorted[:, f], v) for f, v in zip(focus, low)]
        ends = [np.searchsorted(self.sorted[:, f], v, "right") for f, v in zip(focus, high)]
        sizes = np.subtract(ends, starts)
        tightest = int(np.argmin(sizes))
        if sizes[tightest] == len(self.ids):
            return None
        rows = self.order[starts[tightest]:ends[tightest], focus[tightest]]
        for i, f in enumerate(focus):
            if i != tightest and sizes[i] < len(self.ids):
                value = self.directions[rows, f]
                rows = rows[(value >= low[i]) & (value <= high[i])]
        return rows


class Best:
    """The ``k`` best rows of one search, higher scores and smaller ids first."""

    def __init__(self, target: int, low: int | None, high: int | None, k: int):
        self.target, self.k = target, k
        self.low, self.high = _INT.min if low is None else low, _INT.max if high is None else high
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A row needs this score to matter."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def search_bucket(bucket: Bucket, anchors: list[tuple[int, int, np.ndarray, list[Best]]], same_label: bool) -> None:
    """Offer the rows of a bucket to the searches of ``(id, label, vector, searches)``."""
    whole = []
    for anchor in anchors:
        rows = bucket.candidates(anchor[2], min(s.least for s in anchor[3]))
        if rows is None or len(rows) > len(bucket.ids) // 8:
            whole.append(anchor)  # one matrix product is cheaper for these
        elif len(rows):
            _offer(anchor, bucket, rows, bucket.vectors[rows] @ anchor[2], same_label)
    for i in range(0, len(whole), 256):
        part = whole[i:i + 256]
        scores = np.stack([a[2] for a in part]) @ bucket.vectors.T
        least = np.array([float(min(s.least for s in a[3])) for a in part])
        for anchor, row, fits in zip(part, scores, scores >= least[:, None]):
            rows = np.flatnonzero(fits)
            if len(rows):
                _offer(anchor, bucket, rows, row[rows], same_label)


def _offer(anchor: tuple, bucket: Bucket, rows: np.ndarray, scores: np.ndarray, same_label: bool) -> None:
    vec_id, label, _, searches = anchor
    fits = ((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != vec_id)
    rows, scores = rows[fits], scores[fits].astype(np.int64)
    for search in searches:
        search.add(scores, bucket.ids[rows])


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy().astype(float)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _best_rows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, width: int, size: int) -> DataFrame:
    """``anchor_id, target, vec_id, score, rank`` of the ``k`` best rows of every search.

    ``anchors`` has ``vec_id, label, vector`` and ``searches``, an array of
    ``(target, low, high)`` with the scores allowed. Anchors are cut into blocks
    and rows into slices. A task reads the anchors of one block, then streams one
    slice past them, so it holds neither all anchors nor all rows.
    """
    spark = rows.sparkSession
    blocks = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    slices = max(spark.sparkContext.defaultParallelism, -(-size // ROWS_AT_ONCE))
    none = F.lit(None).cast("array<struct<target: long, low: long, high: long>>")
    everyone = rows.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"),
                           F.lit(1).alias("kind"), "vec_id", "label", "vector", "length", none.alias("searches"))
    asking = anchors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
                            F.lit(0).alias("kind"), "vec_id", "label", "vector", F.lit(0.0).alias("length"), "searches")
    met = (everyone.unionByName(asking).repartition(blocks * slices, "block", "slice")
           .sortWithinPartitions("block", "slice", "kind", F.desc("length")))

    def found(anchors: list[tuple]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(anchors), 512):
            hits = [(a[0], s.target, v, x) for a in anchors[i:i + 512] for s in a[3] for v, x in zip(s.ids.tolist(), s.scores.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*hits) if hits else [[]] * 4)], names=["anchor_id", "target", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, anchors, held = None, [], []

        def flush() -> None:
            if held and anchors:
                parts = [np.concatenate(c) for c in zip(*held)]
                search_bucket(Bucket(*parts), anchors, same_label)
            held.clear()

        for batch in batches:
            place = np.stack([batch.column(c).to_numpy() for c in ("block", "slice", "kind")], 1)
            cuts = np.flatnonzero((place[1:] != place[:-1]).any(1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if start == end:
                    continue
                part, (block, slice_, kind) = batch.slice(start, end - start), place[start]
                if here != (block, slice_):
                    flush()
                    yield from found(anchors)
                    here, anchors = (block, slice_), []
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                vectors = _matrix(part.column("vector"), width)
                if kind == 0:
                    for vec_id, label, vector, searches in zip(ids.tolist(), labels, vectors, part.column("searches").to_pylist()):
                        anchors.append((vec_id, label, vector, [Best(s["target"], s["low"], s["high"], k) for s in searches]))
                    continue
                held.append((ids, labels, vectors))
                if sum(len(h[0]) for h in held) >= BUCKET_ROWS:
                    flush()
        flush()
        yield from found(anchors)

    hits = met.mapInArrow(run, "anchor_id long, target long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``embeddings`` needs ``vec_id`` (integer), ``embedding`` and ``label``; other
    columns are ignored. ``anchors`` is a condition on ``vec_id``. Components are
    multiplied by ``scale`` and rounded down, and the score of two rows is the
    inner product of these whole numbers; higher scores come first, ties by the
    smaller ``vec_id``. An anchor's positives are its first ``positives`` other
    rows of the same label. The negatives of a positive are the first ``negatives``
    rows of other labels that score between ``least_percent`` and ``most_percent``
    of it. So a positive with a negative score has none.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Fewer rows than wanted are all returned. Rows with a null id,
    label or vector or a null or non-finite component take no part. A shorter vector
    counts as filled up with zeros, and a scaled component beyond 2^22 as 2^22. Rows
    that repeat a ``vec_id`` are one row, the smallest by label and vector.
    """
    spark = embeddings.sparkSession
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform("x", lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("x"))
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & finite)
            .select("vec_id", F.struct("label", whole.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    rows = materialize(rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v))), "whole-vectors")
    size, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()

    asking = materialize(rows.filter(anchors).select("vec_id", "label", "vector"), "anchors")
    anything = F.expr("array(named_struct('target', vec_id, 'low', cast(null as long), 'high', cast(null as long)))")
    near = materialize(_best_rows(rows, asking.withColumn("searches", anything), positives, True, width or 0, size)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole limits: 100 * score >= least * positive and <= most * positive.
    low, high = F.ceil(F.lit(least_percent) * F.col("positive_score") / 100), F.floor(F.lit(most_percent) * F.col("positive_score") / 100)
    wanted = near.filter(low <= high).groupBy("anchor_id").agg(F.collect_list(F.struct(  # at most ``positives`` of them
        F.col("positive_id").alias("target"), low.cast("long").alias("low"), high.cast("long").alias("high"))).alias("searches"))
    asking = materialize(asking.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    far = _best_rows(rows, asking, negatives, False, width or 0, size)
    return far.withColumnRenamed("target", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
