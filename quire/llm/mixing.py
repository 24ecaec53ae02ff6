"""Sampling of documents towards target shares of sources, languages and topics.

Iterative proportional fitting: the tokens of all combinations of categories are
weighted until each source, language and topic has its share. The weights are the
probabilities with which documents stay. Unless target shares are given, they are
those of a tempered corpus, in which small categories gain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.sizing import bounded_count, broadcast_if_small
from quire.sources.tables import materialize

#: Combinations of categories that are raked in one array; more are raked as a table.
MOST_CELLS = 200_000


def topic_of(text: Column) -> Column:
    """A coarse topic from what a text mentions: legal, technical, contact or prose."""
    return (F.when(text.rlike("[Ll]icen[cs]e|[Cc]opyright"), "legal")
            .when(text.rlike("[=;{}]"), "technical")
            .when(text.contains("@"), "contact").otherwise("prose"))


def rake(start: np.ndarray, places: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 10_000) -> np.ndarray:
    """The shares nearest to ``start`` that meet all ``targets``.

    ``places[i, d]`` says which value of dimension ``d`` combination ``i`` has,
    and ``targets[d]`` the share of each. Where the targets contradict each other,
    the last round is mixed with a tenth of the present shares, so that no
    combination vanishes."""
    present = fitted = start / max(start.sum(), 1e-300)
    for _ in range(rounds):
        worst = 0.0
        for place, target in zip(places.T, targets):
            share = np.bincount(place, fitted, len(target))
            factor = np.divide(target, share, out=np.ones(len(target)), where=share > 0)
            worst = max(worst, np.abs(factor - 1).max(initial=0))
            fitted = fitted * factor[place]
        if worst < tolerance:
            return fitted
    wanted = np.all([target[place] > 0 for place, target in zip(places.T, targets)], axis=0)
    return np.where(wanted, 0.9 * fitted + 0.1 * present, 0)


def _rake_table(cells: DataFrame, dims: list[str], tolerance: float = 1e-6, rounds: int = 500) -> DataFrame:
    """``cells`` with ``fitted`` as in ``rake``, for any number of combinations.
    They have ``start`` and, for each dimension, ``goal_...``."""
    total = cells.agg(F.sum("start")).first()[0]
    cells = materialize(cells.withColumn("present", F.col("start") / total).withColumn("fitted", F.col("present")), "raked")
    for _ in range(rounds):
        worst = 0.0
        for k in dims:
            factors = materialize(cells.groupBy(F.col(k).alias("value")).agg((F.first(f"goal_{k}") / F.sum("fitted")).alias("factor")), "factors")
            worst = max(worst, factors.agg(F.max(F.abs(F.col("factor") - 1))).first()[0])
            cells = (cells.join(broadcast_if_small(factors, 100_000), F.col(k).eqNullSafe(F.col("value")))
                     .withColumn("fitted", F.col("fitted") * F.col("factor")).drop("value", "factor"))
        cells = materialize(cells, "raked")
        if worst < tolerance:
            return cells
    return cells.withColumn("fitted", 0.9 * F.col("fitted") + 0.1 * F.col("present"))


def _tempered(cells: DataFrame, power: float, least_share: float) -> Column:
    """The rate at which documents of a combination with ``tokens`` stay, so that
    the combinations' shares are raised to ``power``. The smallest ones, which hold
    up to ``least_share`` of all tokens together, stay whole."""
    size = F.floor(8 * F.log2("tokens"))
    sizes = cells.filter("tokens > 0").groupBy(size.alias("size")).agg(F.sum("tokens").alias("held"), F.min("tokens").alias("least"))
    sizes = sorted(sizes.collect())  # at most 8 rows for each doubling
    held, whole = 0, 1
    for _, tokens, whole in sizes:
        held += tokens
        if held > least_share * sum(r["held"] for r in sizes):
            break
    return F.pow(F.greatest(F.col("tokens") / F.lit(float(whole)), F.lit(1.0)), F.lit(power - 1))


def _weighted(cells: DataFrame, targets: dict[str, dict[str | None, float]], dims: list[str]) -> DataFrame:
    """``cells`` that have tokens, with the ``weight`` of each of them, raked to
    the marginals.

    Without ``targets``, these are the marginals of the tempered table, which can
    always be met, and the weights keep its total. With ``targets``, the tempered
    table is raked to them, values they leave out have no row, and the largest
    weight is 1.
    """
    spark, tempered = cells.sparkSession, F.col("tokens") * F.col("rate")
    aimed = cells.filter("tokens > 0").withColumn("start", tempered if targets else F.col("tokens").cast("double"))
    for k in targets or dims:
        goals = (spark.createDataFrame([(v, float(x)) for v, x in targets[k].items() if x > 0], "value string, goal double") if targets
                 else cells.groupBy(F.col(k).alias("value")).agg(F.sum(tempered).alias("goal")))
        aimed = aimed.join(goals, F.col(k).eqNullSafe(F.col("value"))).withColumnRenamed("goal", f"goal_{k}").drop("value")
    aimed = materialize(aimed.withColumn("cell", F.monotonically_increasing_id()), "aimed-cells")
    if targets and aimed.isEmpty():  # no document has the values
        return _weighted(cells, {}, dims)

    aims = list(targets or dims)
    for k in aims:  # the goals of the values that occur sum up to 1
        goal = aimed.groupBy(k).agg(F.first(f"goal_{k}").alias("goal")).agg(F.sum("goal")).first()[0]
        aimed = aimed.withColumn(f"goal_{k}", F.col(f"goal_{k}") / F.lit(goal))
    if bounded_count(aimed, MOST_CELLS) > MOST_CELLS:
        fitted = _rake_table(aimed, aims)
    else:
        rows = aimed.select("cell", "start", *aims, *(f"goal_{k}" for k in aims)).collect()
        values = [{v: i for i, v in enumerate(dict.fromkeys(r[k] for r in rows))} for k in aims]
        places = np.array([[v[r[k]] for v, k in zip(values, aims)] for r in rows], np.int64).reshape(-1, len(aims))
        goals = [np.zeros(len(v)) for v in values]
        for place, r in zip(places, rows):
            for goal, i, k in zip(goals, place, aims):
                goal[i] = r[f"goal_{k}"]
        shares = rake(np.array([r["start"] for r in rows], float), places, goals)
        fitted = aimed.join(spark.createDataFrame([(r["cell"], float(x)) for r, x in zip(rows, shares)], "cell long, fitted double"), "cell")
    fitted = fitted.withColumn("weight", F.col("fitted") / F.col("tokens"))
    scale = fitted.agg(1 / F.max("weight") if targets else F.sum(tempered)).first()[0]
    return fitted.select(*dims, (F.col("weight") * F.lit(scale)).alias("weight"))


def _rated(docs: DataFrame, targets: dict[str, dict[str | None, float]] | None = None,
           power: float = 0.9, least_share: float = 0.01, seed: int = 17) -> DataFrame:
    """Every document as a struct ``doc``, with what mixing says of it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.size(F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")).cast("long")
    dims = {"source": F.col("source").cast("string"), "lang": F.col("lang").cast("string"), "topic": topic_of(text)}
    cells = materialize(docs.select(words.alias("tokens"), *(v.alias(k) for k, v in dims.items()))
                        .groupBy(*dims).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = {k: v for k, v in (targets or {}).items() if v}
    weights = _weighted(cells.withColumn("rate", _tempered(cells, power, least_share)), targets, list(dims))
    weights = weights.unionByName(cells.filter("tokens = 0").select(*dims, F.lit(1.0).alias("weight")))
    weights = materialize(weights.select(*(F.col(k).alias(f"_mix_{k}") for k in dims), F.col("weight").alias("mix_weight")), "weights")

    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rated = docs.select(F.struct("*").alias("doc"), draw.alias("draw"), words.alias("tokens"), *(v.alias(k) for k, v in dims.items()))
    return (rated.join(broadcast_if_small(weights, 100_000), [F.col(k).eqNullSafe(F.col(f"_mix_{k}")) for k in dims], "left")
            .withColumn("mix_weight", F.coalesce("mix_weight", F.lit(0.0))).withColumn("mix_probability", F.least("mix_weight", F.lit(1.0)))
            .select("doc", "tokens", "topic", "mix_weight", "mix_probability", (F.col("draw") < F.col("mix_probability")).alias("kept")))


def mixing_probabilities(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, source, lang, topic, tokens, weight, probability, kept`` of every row.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; other columns
    are ignored. The shares of all combinations of source, language and topic are
    tempered by ``power``, where the smallest ones, up to ``least_share`` of all
    tokens together, stay whole. The present shares are then raked to the sources',
    languages' and topics' shares of that table: with every document's tokens times
    its ``weight``, they are met. A document stays with its weight as probability;
    weights above 1 are kept, though no document is repeated here.

    The option ``targets`` maps ``source``, ``lang`` and ``topic`` to the wanted
    share of tokens of each value, however small or many they are; values that a
    given dimension leaves out are dropped. Targets that no document has are ignored.

    Tokens are white-space words. A null source or language is a value of its
    own. A null or empty text has no tokens and follows its combination. Whether
    a document stays depends on its ``doc_id``, its probability and ``seed``, so
    repeated rows stay or go together. An empty table gives no rows.
    """
    return _rated(docs, **options).select("doc.doc_id", "doc.source", "doc.lang", "topic", "tokens",
                                          F.col("mix_weight").alias("weight"), F.col("mix_probability").alias("probability"), "kept")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that stay, with all their own columns; options as in
    ``mixing_probabilities``."""
    return _rated(docs, **options).filter("kept").select("doc.*")
