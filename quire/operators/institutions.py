"""Institutions behind different spellings of their names.

Two spellings are alike when few edits turn one into the other. With at most k
edits, one of k + 1 pieces of the shorter name survives whole and stands near its
old place in the longer one. So names are joined on such pieces, and edit distances
are computed for those that share one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators import graph
from quire.sources.tables import materialize

#: Edits allowed in a name are one for this many of its characters.
CHARACTERS_PER_EDIT = 10
#: Names longer than this have too many pieces and are joined by length alone.
LONGEST_CUT = 300


def plain_name(name: Column) -> Column:
    """Lower-case letters and digits, with one space for anything between them."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " "))


def _pieces(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of ``edits + 1`` pieces of nearly equal size."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def keys_as_shorter(name: str) -> list[str]:
    """Keys under which a name waits for names that are as long or longer."""
    n, keys, longer = len(name), [], len(name)
    while longer - longer // CHARACTERS_PER_EDIT <= n:
        if longer > LONGEST_CUT:
            keys.append(f"{longer}")
        elif longer >= CHARACTERS_PER_EDIT:
            keys += [f"{longer} {n} {i} {name[a:b]}" for i, (a, b) in enumerate(_pieces(n, longer // CHARACTERS_PER_EDIT))]
        longer += 1
    return keys


def keys_as_longer(name: str) -> list[str]:
    """Keys of all names that may be alike and are as long or shorter."""
    n = len(name)
    edits = n // CHARACTERS_PER_EDIT
    if n > LONGEST_CUT:
        return [f"{n}"]
    keys = set()
    for shorter in range(n - edits, n + 1) if edits else ():
        for i, (a, b) in enumerate(_pieces(shorter, edits)):
            # With i edits before the piece, or the others after it, it can't move further.
            moved = n - shorter
            first, last = max(0, a - i, a + moved - (edits - i)), min(n - (b - a), a + i, a + moved + (edits - i))
            keys |= {f"{n} {shorter} {i} {name[p:p + b - a]}" for p in range(first, last + 1)}
    return sorted(keys)


def alike_names(names: DataFrame) -> DataFrame:
    """``a, b``: pairs of different ``name`` values within the edits that the longer
    one allows. Pairs that share a piece are compared as they are joined, so only
    alike ones are kept or sent on."""
    keys = {side: F.pandas_udf(lambda names, keys=keys: names.map(keys), T.ArrayType(T.StringType()))
            for side, keys in {"a": keys_as_shorter, "b": keys_as_longer}.items()}
    sides = [names.select(F.col("name").alias(side), F.explode(make("name")).alias("key")).withColumn("key", F.xxhash64("key")) for side, make in keys.items()]
    edits = F.floor(F.char_length("b") / CHARACTERS_PER_EDIT)
    met = sides[0].join(sides[1], "key").filter((F.col("a") != F.col("b")) & (F.levenshtein("a", "b") <= edits))
    return met.select("a", "b").distinct()


def institution_names(mentions: DataFrame) -> DataFrame:
    """``spelling, institution, spelling_papers, institution_papers`` of every spelling.

    ``mentions`` has ``arxiv_id`` and ``spelling``, repeats allowed. Case and signs
    don't tell names apart. Names that are alike, or linked by a chain of alike ones,
    are one institution, called by its spelling on the most papers (the smallest of
    several). ``institution_papers`` counts each paper once.
    """
    mentions = materialize(mentions.select("arxiv_id", "spelling").filter("spelling is not null").distinct(), "mentions")
    spellings = materialize(mentions.groupBy("spelling").agg(F.count(F.lit(1)).alias("spelling_papers")).withColumn("name", plain_name(F.col("spelling"))), "spellings")
    names = materialize(spellings.select("name").distinct(), "plain-names")
    groups = graph.components(names.withColumnRenamed("name", "node"), alike_names(names), "institutions")
    placed = materialize(spellings.join(groups, F.col("name") == F.col("node")).select("spelling", "spelling_papers", "label"), "placed-spellings")
    called = Window.partitionBy("label").orderBy(F.desc("spelling_papers"), "spelling")
    titles = placed.withColumn("place", F.row_number().over(called)).filter("place = 1").select("label", F.col("spelling").alias("institution"))
    papers = mentions.join(placed, "spelling").select("label", "arxiv_id").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("institution_papers"))
    return placed.join(titles, "label").join(papers, "label").select("spelling", "institution", "spelling_papers", "institution_papers")
