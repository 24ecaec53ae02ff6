"""Odd input must not lose data, mislead a parser or damage a stored result.
All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from quire.functions import dates, text
from quire.operators import analytics, papers, store
from quire.plans import record_jobs, store_jobs
from quire.sources import jsonl, tables

RECORD = ("src_order long, id string, submitter string, authors string, title string, comments string, journal_ref string, "
          "doi string, categories string, abstract string, versions array<struct<version:string,created:string>>, "
          "update_date string, authors_parsed array<array<string>>")


def _records(spark, rows):
    """Records of (id, authors, title, categories)."""
    versions = [("v1", "Mon, 6 Feb 2017 07:30:42 GMT")]
    return spark.createDataFrame(
        [(i, r[0], None, r[1], r[2], None, None, None, r[3], "On " + r[2], versions, "2020-01-01", [["Doe", "J.", ""]])
         for i, r in enumerate(rows)], RECORD)


def _values(spark, values, expression):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expression(F.col("s"))).collect()]


def test_lines_are_one_strict_json_value(spark):
    good = ['{"a":1}', ' {"a": "]"} ', "[1]", "42", '"x"']
    bad = ['{"a":1}]', '{"a":1} ] junk', '{"a":1} {"b":2}', "1, 2", "", "[1] 2", '{"a":1},', None]
    assert _values(spark, good + bad, lambda s: text.parse_json(s).isNotNull()) == [True] * len(good) + [False] * len(bad)
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "line_id long, value string")
    assert jsonl.corpus_count(lines).first()[0] == len(good)


def test_only_arrays_of_strings_are_author_lists(spark):
    assert _values(spark, ['["A"]', '["A"] and B, C', "[1, 2]", "[]"], text.split_authors) == [
        ["A"], ['["A"]', "B", "C"], ["[1", "2]"], []]
    lines = spark.createDataFrame([(1, '{"authors": ["A", "B"]}'), (2, '{"authors": [1, 2]}')], "line_id long, value string")
    found = jsonl.parse_lines(lines).select(*jsonl.scan_columns(F.col("_v"))).select("authors_list").collect()
    assert [r[0] for r in found] == [["A", "B"], None]


def test_dates_end_with_their_text(spark):
    found = _values(spark, ["2023", "2023\n", "2023-01-02\n", "Mon, 2 Apr 2007 19:18:42 GMT\n"], dates.parse_date_or_null)
    assert found[0] is not None and found[1:] == [None] * 3


def test_words_are_cut_before_they_are_lowered(spark):
    found = _values(spark, ["İstanbul ΟΔΟΣ", "ΟΔΟΣ Éa_1", None], text.words)
    assert found == [["i̇stanbul", "οδοσ"], ["οδοσ", "éa_1"], None]


def test_components_of_a_long_chain_of_authors(spark):
    names = [f"n{i * 37 % 101:03d}" for i in range(101)]
    papers_ = spark.createDataFrame([([a, b],) for a, b in zip(names, names[1:])], "authors array<string>")
    found = analytics.coauthor_components(papers_).collect()
    assert {r["component"] for r in found} == {"n000"} and {r["component_size"] for r in found} == {101}


def test_archives_without_authors_are_counted(spark):
    rows = spark.createDataFrame([("cs.LG", ["A"]), ("math.AG", []), ("hep-th", None)], "primary_category string, authors array<string>")
    found = {r["archive"]: r["distinct_authors"] for r in analytics.approx_distinct_authors(rows).collect()}
    assert found == {"cs": 1, "math": 0, "hep-th": 0, None: 1}


def test_upsert_replaces_a_null_id(spark):
    stored = spark.createDataFrame([(None, 1), ("a", 2)], "arxiv_id string, src_order long")
    batch = spark.createDataFrame([(None, 3), (None, 4)], "arxiv_id string, src_order long")
    assert {tuple(r) for r in store.upsert(stored, batch).collect()} == {(None, 4), ("a", 2)}


def test_papers_without_categories_are_tagged(spark, tmp_path):
    rows = [(f"c{i}", "A", f"neural network number{i}", "cs.LG") for i in range(40)]
    rows += [(f"m{i}", "A", f"algebraic variety number{i}", "math.AG") for i in range(40)]
    rows += [("x", "A", "neural network", None), ("y", "A", "algebraic variety", "")]
    _records(spark, rows).write.parquet(f"{tmp_path}/paper_records.parquet")
    found = {r["src_order"] for r in record_jobs.primary_archive_classifier_job(spark, str(tmp_path)).collect()}
    assert found >= {80, 81}


def test_changed_records_give_a_new_store(spark, tmp_path):
    path = tables.table_path(str(tmp_path), tables.PAPER_RECORDS)
    rows = [("a", "A", "deep learning", "cs.LG"), ("b", "B", "graph theory", "math.CO")]
    for n in (1, 2):
        _records(spark, rows[:n]).write.mode("overwrite").parquet(path)
        assert store_jobs.indexed_count_job(spark, str(tmp_path)).first()[0] == n
