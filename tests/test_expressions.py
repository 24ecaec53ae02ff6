"""Row-level expressions against hand-worked examples and edge cases."""

import datetime as dt
import json

from pyspark.sql import functions as F

from quire.functions import dates, text
from quire.operators import papers
from quire.sources import jsonl

# A made-up paper record used across the tests.
WORKED = {
    "id": "2301.00001", "title": "Graph\n  Models",
    "abstract": " We study graph-based AI and AI safety.\n",
    "authors": "A. One, B. Two and C. Three", "categories": "cs.AI stat.ML",
    "versions": [{"version": "v1", "created": "Mon, 2 Jan 2023 19:18:42 GMT"},
                 {"version": "v2", "created": "Wed, 1 Feb 2023 08:00:00 GMT"}],
    "update_date": "2023-02-02", "doi": None, "journal-ref": "", "comments": "9 pages",
    "authors_parsed": [["One", "A.", " Inst X "], ["Two", "B.", ""], ["Three", "C.", "Inst X"]],
}


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def _enriched_from_lines(spark, values):
    recs = jsonl.feed_records(_lines(spark, values)).filter(F.col("reason").isNull())
    return papers.enrich_papers(papers.normalize_papers(recs, "line_id"), key_col="line_id")


def test_worked_record(spark):
    row = _enriched_from_lines(spark, [json.dumps(WORKED)]).first()
    assert row.title == "Graph   Models" and row.title_length == 14
    assert row.abstract_length == 38
    assert row.authors == ["A. One", "B. Two", "C. Three"] and row.is_collaborative
    assert row.primary_category == "cs.AI" and row.is_interdisciplinary
    assert row.published_date == dt.datetime(2023, 1, 2, 19, 18, 42)
    assert row.updated_date == dt.datetime(2023, 2, 2)
    assert (row.year, row.month, row.version_count, row.days_since_published) == (2023, 1, 2, 1094)
    assert row.journal_ref is None and row.institutions == ["Inst X"]
    assert row.keywords == ["graph", "models", "ai", "study", "based"]
    nulls = sum(1 for k, v in row.asDict().items() if k != "line_id" and v is None)
    assert nulls == 3


def test_malformed_lines_and_count(spark):
    values = ["{bad", "", "42", '{"title": null}', "{}"]
    reasons = [r.reason for r in jsonl.skip_malformed(_lines(spark, values)).orderBy("line_id").collect()]
    assert reasons == ["not_json", "not_json", "not_object", "null_title", None]
    assert jsonl.corpus_count(_lines(spark, values)).first().total_papers == 3


def test_strict_json(spark):
    # Made-up malformed lines: single quotes, NaN, duplicate keys, a control
    # byte, trailing text and a cut-off object.
    values = ["{'a': 1}", '{"a": NaN}', '{"a": 1, "a": 2}', '{"a": "x\x01"}', '{"a": 1} x',
              '{"a": ', ' {"a": 1} ', "[1, 2]", "null"]
    got = [r.reason for r in jsonl.skip_malformed(_lines(spark, values)).orderBy("line_id").collect()]
    assert got == ["not_json"] * 6 + [None, "not_object", "not_object"]


def test_missing_keys_and_defaults(spark):
    values = ['{"id": "x", "title": "T", "abstract": "A", "categories": "cs.AI", "authors": ["P", "Q"]}']
    scanned = jsonl.scan_jsonl(_lines(spark, values)).first()
    assert scanned.authors is None and scanned.authors_list == ["P", "Q"]
    assert scanned.missing_keys == sorted(["versions", "update_date", "doi", "journal-ref", "comments",
                                           "authors_parsed", "submitter"])
    row = _enriched_from_lines(spark, values).first()
    assert row.authors == ["P", "Q"] and row.version_count == 1 and row.institutions == []


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first().o


def test_split_authors_cases(spark):
    f = text.split_authors("v")
    assert _one(spark, f, "A, B, and C") == ["A", "B", "C"]
    assert _one(spark, f, "J. Doe, Jr.") == ["J. Doe", "Jr."]
    assert _one(spark, f, "A and\n B") == ["A and\n B"]
    assert _one(spark, f, "X (Place) AND Y") == ["X (Place) AND Y"]
    assert _one(spark, f, "") == []
    assert _one(spark, f, None) is None
    assert _one(spark, text.coerce_authors("v"), "A, B and C") == ["A, B and C"]


def test_categories(spark):
    assert _one(spark, text.split_categories("v"), "") == []
    assert _one(spark, text.split_categories("v"), "  cs.AI   cs.CV ") == ["cs.AI", "cs.CV"]
    assert _one(spark, text.primary_category(text.split_categories("v")), "") == ""
    inter = text.is_interdisciplinary(text.split_categories("v"))
    assert _one(spark, inter, "cs.AI cs.CV") is False
    assert _one(spark, inter, "math.CO math-ph") is True
    assert _one(spark, inter, "cs.AI CS.AI") is True
    assert _one(spark, inter, "") is False


def test_clean_and_truncate(spark):
    assert _one(spark, text.clean_text("v"), "Graph\n  Models\n") == "Graph   Models"
    assert _one(spark, text.clean_text("v"), "  x\ty \t\r") == "x\ty"
    assert len(_one(spark, text.truncate(text.clean_text("v"), 500), "é" * 501)) == 500


def test_parse_dates(spark):
    as_of = dt.datetime(2026, 1, 1)
    cases = {
        "2007": dt.datetime(2007, 1, 1), "2007-04": as_of, "junk": as_of, "": as_of, None: as_of,
        "n/a": as_of, "0000": as_of,
        "2023-02-02": dt.datetime(2023, 2, 2),
        "2023-02-02T10:00:00+05:00": dt.datetime(2023, 2, 2, 5, 0),
        "2023-02-02T10:00:00.5Z": dt.datetime(2023, 2, 2, 10, 0, 0, 500000),
        "Mon, 2 Apr 2007 19:18:42 GMT": dt.datetime(2007, 4, 2, 19, 18, 42),
    }
    for value, expected in cases.items():
        assert _one(spark, dates.parse_date("v"), value) == expected, value


def test_days_since(spark):
    f = dates.days_since(dates.parse_date("v"))
    assert _one(spark, f, "2025-12-31T23:00:00Z") == 0
    assert _one(spark, f, "2026-01-01T01:00:00Z") == -1


def test_institutions(spark):
    value = [["a", "b"], ["a", "b", " X "], ["a", "b", "X"], ["a", "b", "", "Y"], ["a", "b", "x"]]
    got = _one(spark, text.institutions("v"), value, "v array<array<string>>")
    assert got == ["X", "x"]
    aff = _one(spark, text.author_affiliations("v"), [["One", "A.", " Inst X "]], "v array<array<string>>")
    assert aff == '[["One","A."," Inst X "]]'
    assert _one(spark, text.author_affiliations("v"), [], "v array<array<string>>") == ""


def test_top_keywords(spark):
    tokens = text.keyword_tokens(F.lit("Beta"), F.col("v"))
    assert _one(spark, text.top_terms(tokens, 5), "alpha alpha x the 42") == ["beta", "alpha", "42"]
    assert _one(spark, text.top_terms(tokens, 5), "") == ["beta"]


def test_filters_and_limit(spark):
    rows = [
        (1, "a", "T", "A", "physics.optics", None, "x", [], None),
        (2, "b", "Deep\nLearning", "x", "CS.AI", None, "x", [{"version": "v1", "created": None}], None),
        (3, "c", "Deep", "Learning", "cs.AI", None, "x", [], [["a", "b"]]),
    ]
    schema = ("src_order long, id string, title string, abstract string, categories string, "
              "authors string, comments string, versions array<struct<version:string,created:string>>, "
              "authors_parsed array<array<string>>")
    df = spark.createDataFrame(rows, schema)
    ids = lambda d: [r.id for r in d.orderBy("src_order").collect()]
    assert ids(papers.filter_category(df, "cs")) == ["a", "c"]
    assert ids(papers.filter_keyword(df, "deep learning")) == ["c"]
    assert ids(papers.filter_year(df, 2023)) == ["a", "c"]
    assert ids(papers.filter_category(df, "")) == ["a", "b", "c"]
    full = df.withColumn("doi", F.lit(None).cast("string")).withColumn(
        "journal_ref", F.lit(None).cast("string")).withColumn("update_date", F.lit("2020"))
    full = full.withColumn("authors_parsed", F.coalesce("authors_parsed", F.array().cast(
        "array<array<string>>")))
    limited = papers.collect_papers(full.withColumn("authors", F.when(F.col("id") != "a", "P")),
                                    limit=2)
    kept = papers.enrich_papers(limited)
    assert [r.arxiv_id for r in kept.collect()] == ["b"]
    assert papers.collect_papers(full, limit=0).count() == 0
