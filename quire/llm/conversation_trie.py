"""Prefix trie of conversations: every distinct beginning is one node.

Turns are digested in blocks of a fixed length, and conversations are grouped by
their successive block digests first. Where all conversations that reach a block
go on alike, its turns need no further look: each is a node with the same members.
Turn boundaries are worked out only inside blocks where siblings diverge, from one
row for each different block and not for each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.sources.tables import materialize

#: Turns of a block.
BLOCK = 4
#: Consecutive conversation ids whose names are joined before they are hashed.
IDS_AT_ONCE = 4096


def _xor(parts: list[tuple[Column, Column]]) -> tuple[Column, Column]:
    """Digest of several turns; an absent turn changes nothing."""
    total = (F.lit(0).cast("long"), F.lit(0).cast("long"))
    for part in parts:
        total = tuple(t.bitwiseXOR(F.coalesce(p, F.lit(0).cast("long"))) for t, p in zip(total, part))
    return total


def _with_lookup(rows: DataFrame, table: DataFrame, keys: list[str], uses: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each key and
    in ``uses`` the number of ``rows`` with it.

    At most a thousand keys can be used by over a thousandth of all rows each.
    These are broadcast, as the root with all its children would fill one task.
    """
    often = F.col(uses) > max(rows.count() // 1000, 1000)
    common = F.broadcast(table.filter(often))
    return rows.join(common, keys).unionByName(rows.join(common, keys, "left_anti").join(table.filter(~often), keys))


def digested_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, pos, a, b, chars``: each turn's place from 1, the two halves of
    its digest, which depend on its place, and the code points of its text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), F.char_length(text).cast("long").alias("chars"))
    rows = rows.filter("conv_id is not null").withColumn("pos", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "content")).cast("long"))
    return rows.select("conv_id", "pos", *(F.xxhash64(F.lit(half), F.col("pos"), F.col("content")).alias(half) for half in "ab"), "chars")


def _blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's blocks: ``turns`` (at most BLOCK of them), their digest
    ``here_a, here_b``, and that of all turns before, ``before_a, before_b``."""
    blocks = turns.groupBy("conv_id", F.floor((F.col("pos") - 1) / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "a", "b", "chars"))).alias("turns"), *(F.bit_xor(h).alias(f"here_{h}") for h in "ab"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("*", *(F.coalesce(F.bit_xor(f"here_{h}").over(earlier), F.lit(0)).alias(f"before_{h}") for h in "ab"))


def _nodes(blocks: DataFrame, **totals: Column) -> DataFrame:
    """One row for each node below the root, with ``totals`` over its members.

    A node is known by its ``depth`` and the digest ``a, b`` of its turns. Besides
    these there are ``parent_a, parent_b`` and ``chars`` of the last text. Totals
    named ``conv_id`` are minima, all others sums.
    """
    def combined(**columns: Column) -> list[Column]:
        return [(F.min if name == "conv_id" else F.sum)(c).alias(name) for name, c in columns.items()]

    reached = ["block", "before_a", "before_b"]
    # Equal blocks become one row, then each place with one kind of block is told
    # from those where siblings diverge.
    kinds = materialize(blocks.groupBy(*reached, "here_a", "here_b").agg(F.first("turns").alias("turns"), *combined(**totals)), "block-kinds")
    kinds = _with_lookup(kinds, kinds.groupBy(*reached).agg(F.count(F.lit(1)).alias("ways")), reached, "ways")

    def digest(turns: int) -> tuple[Column, Column]:
        held = [F.get("turns", F.lit(i)) for i in range(turns)]
        return _xor([(F.col("before_a"), F.col("before_b")), *((t["a"], t["b"]) for t in held)])

    ends = [digest(i) for i in range(BLOCK + 1)]
    inside = F.array(*(F.struct(
        F.get("turns", F.lit(i))["pos"].alias("depth"), ends[i + 1][0].alias("a"), ends[i + 1][1].alias("b"),
        ends[i][0].alias("parent_a"), ends[i][1].alias("parent_b"), F.get("turns", F.lit(i))["chars"].alias("chars")) for i in range(BLOCK)))
    turns = kinds.select("ways", F.explode(F.slice(inside, F.lit(1), F.size("turns"))).alias("node"), *totals).select("ways", "node.*", *totals)
    node = ["depth", "a", "b", "parent_a", "parent_b", "chars"]
    alike = turns.filter("ways = 1").select(*node, *totals)
    return alike.unionByName(turns.filter("ways > 1").groupBy(*node).agg(*combined(**{name: F.col(name) for name in totals})))


def _digest_of_ends(ends: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256`` from ``conv_id`` and the node where it ends.

    Ids are joined in short pieces first. The pieces of a node then pass through
    one hash in order, so the number of ids at a node doesn't matter.
    """
    node = ["depth", "a", "b"]
    pieces = ends.groupBy(*node, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, digest, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*node, "ids"))):
                if key != here:
                    if here:
                        done.append((*here, digest.hexdigest()))
                    here, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip((*node, "ends_sha256"), d)) for d in done])
                done = []
        if here:
            yield pa.RecordBatch.from_pylist([dict(zip((*node, "ends_sha256"), (*here, digest.hexdigest())))])

    return (pieces.repartition(*node).sortWithinPartitions(*node, "piece").select(*node, "ids")
            .mapInArrow(run, "depth long, a long, b long, ends_sha256 string"))


def trie_of_turns(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The trie of digested turns (``conv_id, pos, a, b, chars``, places without
    gaps); ``members`` has every ``conv_id`` once, also of those without turns."""
    node = ["depth", "a", "b"]
    blocks = materialize(_blocks(turns), "conversation-blocks")
    root = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "parent_a", "parent_b", "chars")]
    top = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(*root, "conv_id", "n_convs")
    nodes = _nodes(blocks, conv_id=F.col("conv_id"), n_convs=F.lit(1)).unionByName(top)
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, node, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")

    # Sums over subtrees. A node's smallest member stands for it, and below that
    # node for all nodes on its own way. So a node's subtree is what its members
    # stand for, less what its smallest member stands for higher up.
    weights = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    weighted = blocks.join(weights, "conv_id", "left")
    sums = _nodes(weighted, all_saved=F.coalesce("saved", F.lit(0)), n_leaves=F.coalesce("leaves", F.lit(0)))
    sums = sums.select(*node, "all_saved", "n_leaves").unionByName(
        weights.agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves")).filter("n_leaves is not null").select(*root[:3], "all_saved", "n_leaves"))
    higher = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("higher", F.coalesce(F.sum("saved").over(higher), F.lit(0))).join(sums, node)

    last = turns.groupBy("conv_id").agg(F.max("pos").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    ends = members.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in node))
    nodes = materialize(nodes.join(_digest_of_ends(ends), node, "left").select(
        *node, "parent_a", "parent_b", "conv_id", "n_convs", "n_children", "n_leaves", (F.col("all_saved") - F.col("higher")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")), "trie")
    parents = nodes.filter("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                                                    F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    below = _with_lookup(nodes.filter("depth > 0"), parents, ["depth", "parent_a", "parent_b"], "siblings")
    return below.unionByName(nodes.filter("depth = 0"), allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conversations`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``;
    other columns are ignored. Turns count in the order of ``turn``, null first and
    equal ones by a hash of their content. Null roles and texts are empty; rows
    without a ``conv_id`` are left out. ``members`` may name all conversations (each
    ``conv_id`` once), so that those without turns count. An empty table gives no rows.

    Returns, for each node, ``conv_id`` (its smallest member), ``depth`` in turns,
    ``parent_conv_id`` (null at the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (code points of its subtree's last texts that sharing saves) and
    ``ends_sha256`` (hash of the comma-joined ids of conversations that end there).
    """
    turns = materialize(digested_turns(conversations), "digested-turns")
    return trie_of_turns(turns, turns.select("conv_id").distinct() if members is None else members.select(F.col("conv_id").cast("long").alias("conv_id")))
