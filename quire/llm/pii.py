"""Personal data in texts, with built-in functions only.

Regular expressions propose spans; checks of the digits (Luhn for cards,
mod 97 for bank account numbers, ranges and counts for the rest) confirm or drop
them; words close before a span raise its score. Spans whose form alone proves
little are reported only with such a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.spans import match_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

#: Possessive quantifiers keep the search linear on long runs of one character
#: class; a match starts where such a run starts or where the last match ended.
LOCAL_PART = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A cheap expression that every match of the kind contains.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]",
         "iban": "[A-Z]{2}[0-9]{2}", "national_id": "[0-9]-[0-9]"}
#: Score of a confirmed span by its form alone.
FORM_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
CONTEXT_WORDS = {
    "email": "e-?mail|contact|write to|mailto",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|payment",
    "phone": "phone|\\btel|call|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "national_id": r"\bssn\b|social security|national id|identity",
}
CONTEXT_LENGTH, CONTEXT_SCORE, LEAST_SCORE = 40, 0.3, 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod97_valid(value: Column) -> Column:
    """Whether a bank account number leaves 1 after division by 97: its first
    four characters go last, and A to Z count as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).when(c != "", (r * 100 + F.ascii(c) - 55) % 97).otherwise(r))
    return rest == 1


CONFIRM = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"),
    "card": lambda v: F.length(_digits(v)).between(16, 19) & F.coalesce(F.call_function("luhn_check", _digits(v)), F.lit(False)),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
    "iban": mod97_valid,
    "national_id": lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"),
}


def pii_spans(text: Column) -> Column:
    """Array of ``(kind, begin, finish, value, score)`` by kind, then position."""
    def found(kind: str) -> Column:
        def scored(s: Column) -> Column:
            before = F.greatest(s["begin"] - CONTEXT_LENGTH, F.lit(0))
            context = F.lower(F.substring(text, before + 1, s["begin"] - before))
            score = FORM_SCORE[kind] + F.when(context.rlike(CONTEXT_WORDS[kind]), CONTEXT_SCORE).otherwise(0.0)
            return F.struct(F.lit(kind).alias("kind"), s["begin"].alias("begin"), s["finish"].alias("finish"),
                            s["value"].alias("value"), F.least(score, F.lit(1.0)).alias("score"))

        confirmed = F.filter(match_spans(text, PATTERNS[kind], NEEDS[kind]), lambda s: CONFIRM[kind](s["value"]))
        return F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= LEAST_SCORE)

    return F.concat(*(found(kind) for kind in KINDS))


def find_pii(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of each
    kind, ``spans`` has the leftmost non-overlapping matches that its check
    confirms, as (kind, begin, finish, value, score); positions count code
    points. A null or empty text has none. Repeated rows are judged alike.
    """
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id", pii_spans(F.col("text")).alias("spans"))
