"""Text expressions: cleanup, truncation, tokens, keywords, authors, tags.

Builders return native Column expressions (regular expressions and array
functions) that run inside the JVM. The one exception is ranking a paper's
most frequent tokens (``top_terms``): that is an Arrow-batched pandas UDF,
because a hash count per row in Python measured several times faster than
sorting (token, position) pairs with interpreted higher-order functions.
Tokenisation itself always stays in the JVM.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Unicode white space at either end of a string. An inner run is tried once only,
#: from its start, so that long ones take linear time.
_EDGE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
#: A word: a maximal run of Unicode letters, Unicode numbers and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
#: A category tag: a maximal run of non-white-space characters.
_TAG_PATTERN = r"(?U)\S+"

#: Words never used as keywords (the keyword extractor's stop-word list).
STOP_WORDS = [
    "the", "a", "an", "and", "or", "in", "on", "to", "for", "of", "with",
    "is", "are", "was", "were", "be", "we", "our", "this", "that", "these",
]

#: Default cut lengths of the stored title and abstract, in code points.
TITLE_MAX_CHARS = 500
ABSTRACT_MAX_CHARS = 2000
#: Default number of keywords kept per paper.
MAX_KEYWORDS = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c) -> Column:
    """Turn each line feed into a space, then strip both ends."""
    return strip(F.translate(_col(c), "\n", " "))


def truncate(c, n: int) -> Column:
    """The first ``n`` code points."""
    return F.substring(_col(c), 1, n)


def words(c) -> Column:
    """Lower-cased word tokens of a text, in order (null for null text)."""
    pattern = F.lit(WORD_PATTERN)
    s = F.translate(_col(c), "Σ", "σ")  # its small form must not depend on its place in a word
    # The small form of İ has two characters and would part a word that isn't cut out before.
    return F.when(s.contains("İ"), F.transform(F.regexp_extract_all(s, pattern, 0), F.lower)).otherwise(
        F.regexp_extract_all(F.lower(s), pattern, 0))


def keyword_pattern(stop_words=None) -> str:
    """A regular expression matching the keyword tokens of a lower-cased
    text: whole words of at least two code points that are not stop words."""
    w = r"[\p{L}\p{N}_]"
    stops = "|".join(rf"\Q{x}\E" for x in (stop_words or STOP_WORDS))
    return rf"(?<!{w})(?!(?:{stops})(?!{w})){w}{{2,}}"


def keyword_tokens(title, abstract, stop_words=None) -> Column:
    """Candidate keyword tokens: ``title title abstract``, lower-cased, split
    into words, tokens of at least two code points that are not stop words.

    Words never span the joining spaces, so tokenising the joined text is
    the same as joining the tokens of its parts; a null part is skipped.
    """
    doc = F.lower(F.concat_ws(" ", _col(title), _col(title), _col(abstract)))
    return F.regexp_extract_all(doc, F.lit(keyword_pattern(stop_words)), 0)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda binding)."""
    return F.element_at(F.transform(F.array(value), body), 1)


@lru_cache(maxsize=None)
def _top_terms_udf(k: int):
    @pandas_udf("array<string>")
    def top(tokens: pd.Series) -> pd.Series:
        # Counter keeps first-occurrence order and most_common is stable,
        # so ties go to the token seen first.
        return pd.Series([None if t is None else [w for w, _ in Counter(t).most_common(k)]
                          for t in tokens])
    return top


def top_terms(tokens, k: int) -> Column:
    """The ``k`` most frequent tokens, ties by first occurrence (null for
    null tokens). Counted inside the row, so no shuffle."""
    return _top_terms_udf(max(int(k), 0))(_col(tokens))


def term_counts(tokens) -> Column:
    """Distinct tokens with their counts, as ``array<struct<term, tf>>``,
    from sorted runs (no shuffle, O(n log n) per row)."""
    def from_sorted(s):
        n = F.size(s)
        starts = F.filter(
            F.transform(s, lambda x, j: F.when((j == 0) | (F.get(s, j - 1) != x), j)
                        .otherwise(F.lit(-1))),
            lambda j: j >= 0)
        return let(starts, lambda st: F.transform(st, lambda b, r: F.struct(
            F.get(s, b).alias("term"),
            (F.coalesce(F.get(st, r + 1), n) - b).cast("long").alias("tf"))))

    t = _col(tokens)
    return F.when(t.isNotNull(), let(F.sort_array(F.filter(t, lambda x: x.isNotNull())), from_sorted))


def split_authors(c) -> Column:
    """Author names of an author string; JSON array text passes through.

    ``' and '`` counts as a comma; parts are stripped and empty parts dropped.
    """
    s = _col(c)
    as_array = _json_string_array(s)
    parts = F.split(F.replace(s, F.lit(" and "), F.lit(", ")), ",")
    split_list = F.filter(F.transform(parts, strip), lambda x: x != "")
    return F.when(s.isNull(), F.lit(None)).otherwise(F.coalesce(as_array, split_list))


#: Variant schemas of arrays without elements of other types.
STRING_ARRAYS = ("ARRAY<STRING>", "ARRAY<VOID>")


def parse_json(value: Column) -> Column:
    """The text as a VARIANT, null unless it is exactly one strict JSON value
    with nothing but white space around it.

    The parser ignores what follows a value. So the text is put into an array
    before a mark, and the mark must be the second element.
    """
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(pair, "$[1]", "bigint") == mark) & F.variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(pair, "$[0]", "variant"))


def _json_string_array(s: Column) -> Column:
    """The array of a text holding a JSON array of strings, else null."""
    parsed = parse_json(s)
    is_array = F.schema_of_variant(parsed).isin(*STRING_ARRAYS)
    # Nested conditions, so only texts that start with '[' are parsed.
    return F.when(F.ltrim(s).startswith("["),
                  F.when(is_array, F.try_variant_get(parsed, "$", "array<string>")))


def coerce_authors(c) -> Column:
    """Author value as stored in the search index: a JSON array text passes
    through as its array, any other text becomes a one-element list."""
    s = _col(c)
    return F.when(s.isNull(), F.lit(None)).otherwise(F.coalesce(_json_string_array(s), F.array(s)))


def split_categories(c) -> Column:
    """Tags of a category string: maximal runs of non-white-space."""
    return F.regexp_extract_all(_col(c), F.lit(_TAG_PATTERN), 0)


def archive(tag) -> Column:
    """The archive of a tag: its text before the first '.', or the whole tag."""
    return F.substring_index(_col(tag), ".", 1)


def primary_category(categories) -> Column:
    """First tag, or '' when there is none."""
    cats = _col(categories)
    return F.when(cats.isNotNull(), F.coalesce(F.get(cats, 0), F.lit("")))


def is_interdisciplinary(categories) -> Column:
    """True when the tags span more than one archive (compared exactly)."""
    return F.size(F.array_distinct(F.transform(_col(categories), archive))) > 1


def institutions(authors_parsed, slot: int = 2) -> Column:
    """Distinct stripped affiliations (the ``slot`` element of each parsed
    author entry), non-empty, in order of first appearance."""
    entries = F.filter(_col(authors_parsed), lambda a: F.size(a) > slot)
    names = F.transform(entries, lambda a: strip(F.get(a, slot)))
    return F.array_distinct(F.filter(names, lambda x: x.isNotNull() & (x != "")))


def author_affiliations(authors_parsed) -> Column:
    """Parsed author entries as compact JSON text, '' when none."""
    p = _col(authors_parsed)
    return F.when(F.coalesce(F.size(p), F.lit(0)) > 0, F.to_json(p)).otherwise(F.lit(""))


def journal_ref(c) -> Column:
    """The journal reference, with '' treated as missing."""
    return F.nullif(_col(c), F.lit(""))


def contains_ci(text: Column, needle: str) -> Column:
    """Case-insensitive literal substring test."""
    return F.lower(text).contains(F.lower(F.lit(needle)))
