"""Two-word terms of the field: neighbours that meet far more often than chance
allows, by the log-likelihood ratio of their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text
from quire.operators.sizing import deal_out
from quire.sources.tables import materialize


def key_phrases(papers: DataFrame, min_papers: int = 3, least_score: float = 10.83, papers_per_task: int = 5_000) -> DataFrame:
    """``phrase, occurrences, papers, score`` of significant pairs of words.

    ``papers`` has one row per ``arxiv_id`` with cleaned ``title`` and ``abstract``.
    A pair is two words of one field with only white space between them. Its score
    compares how often the two meet with how often each stands first or second in
    any pair; the default limit is passed by chance once in a thousand pairs. Pairs
    that meet less than expected, occur in fewer than ``min_papers`` papers or hold
    a stop word or a single character are left out, but count in all totals.

    Pairs are counted within papers first, so the most common pair sends one row
    for each task and not one for each occurrence. A task counts the pairs of about
    ``papers_per_task`` papers, so that they fit in its memory.
    """
    letter = text.WORD_PATTERN.removesuffix("+")
    # A word looks ahead at its neighbour, so it can be the second of a pair, too.
    pattern = rf"(?U)(?<!{letter})({letter}++)(?=\s++({letter}++))"

    def pairs(column: str):
        low = F.lower(F.coalesce(column, F.lit("")))
        return F.arrays_zip(F.regexp_extract_all(low, F.lit(pattern), 1).alias("a"), F.regexp_extract_all(low, F.lit(pattern), 2).alias("b"))

    dealt = deal_out(materialize(papers.select("arxiv_id", "title", "abstract"), "phrase-texts"), "arxiv_id", papers_per_task)
    met = dealt.select("arxiv_id", F.explode(F.concat(pairs("title"), pairs("abstract"))).alias("pair")).select("arxiv_id", "pair.a", "pair.b")
    counts = materialize(met.groupBy("arxiv_id", "a", "b").agg(F.count(F.lit(1)).alias("n")).groupBy("a", "b").agg(
        F.sum("n").alias("k"), F.count(F.lit(1)).alias("papers")), "word-pairs")
    first = counts.groupBy("a").agg(F.sum("k").alias("r"))
    second = counts.groupBy("b").agg(F.sum("k").alias("c"))
    total = F.lit(counts.agg(F.sum("k")).first()[0]).cast("double")

    proper = F.lit(True)
    for side in "ab":
        proper = proper & (F.char_length(side) > 1) & ~F.col(side).isin(text.STOP_WORDS)
    kept = counts.filter((F.col("papers") >= min_papers) & proper).join(first, "a").join(second, "b")
    k, r, c = (F.col(x).cast("double") for x in "krc")

    def part(observed, row, column):
        return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)

    score = 2 * (part(k, r, c) + part(r - k, r, total - c) + part(c - k, total - r, c) + part(total - r - c + k, total - r, total - c))
    return (kept.filter(k * total > r * c).select(F.concat_ws(" ", "a", "b").alias("phrase"), F.col("k").alias("occurrences"), "papers", score.alias("score"))
            .filter(F.col("score") >= least_score))
