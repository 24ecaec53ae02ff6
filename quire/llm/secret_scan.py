"""Secrets in texts, weighed by who has them.

Expressions propose credential-like strings. Over the whole corpus, each one's
hash is counted by distinct repository and owner: a value copied by many owners
is an example from some manual, one that a single owner has looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.spans import match_spans
from quire.sources.tables import materialize

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "signed_token", "private_key")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{12,}+",
    "hex": "(?<![0-9a-f])[0-9a-f]{32,}+",
    "token": r"(?:gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{20,}+)",
    "signed_token": r"eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+",
    "private_key": "-----BEGIN (?:[A-Z]++ )*+PRIVATE KEY-----",
}
NEEDS = {"assign": "[:=]", "private_key": "-----BEGIN"}


def secret_spans(text: Column) -> Column:
    """Array of ``(begin, rank, finish, kind, value)`` by position, then kind.

    ``value`` is the credential itself: for an assignment, what is assigned."""
    def found(rank: int, kind: str) -> Column:
        def named(s: Column) -> Column:
            value = F.regexp_extract(s["value"], ASSIGN, 1) if kind == "assign" else s["value"]
            return F.struct(s["begin"].alias("begin"), F.lit(rank).alias("rank"), s["finish"].alias("finish"),
                            F.lit(kind).alias("kind"), value.alias("value"))

        spans = F.transform(match_spans(text, PATTERNS[kind], NEEDS.get(kind)), named)
        return F.filter(spans, lambda s: F.length(s["value"]) >= 8) if kind == "assign" else spans

    return F.array_sort(F.concat(*(found(i, kind) for i, kind in enumerate(KINDS))))


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, example_owners: int = 3) -> DataFrame:
    """``doc_id``, ``spans`` and ``n_live`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; ``repository`` and ``owner`` are
    expressions over its columns, and null ones count as one repository or
    owner. A span has the fields of ``secret_spans`` and how many distinct
    ``repositories`` and ``owners`` in the corpus have its value. ``n_live``
    counts the spans whose value fewer than ``example_owners`` owners have. A
    null or empty text has no spans; repeated rows each get a row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", secret_spans(text).alias("spans"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner")), "secret-candidates")
    single = found.filter(F.size("spans") > 0).select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn(
        "hash", F.sha2("span.value", 256))
    # Distinct pairs first: a value with many copies shrinks before it is counted.
    spread = (single.select("hash", "repository", "owner").distinct().groupBy("hash")
              .agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")))
    weighed = (single.join(spread, "hash")
               .select("row", F.struct("span.*", "repositories", "owners").alias("span"))
               .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    none = F.array().cast(weighed.schema["spans"].dataType)
    return (found.select("row", "doc_id").join(weighed, "row", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans"))
            .withColumn("n_live", F.size(F.filter("spans", lambda s: s["owners"] < example_owners)).cast("long")))
