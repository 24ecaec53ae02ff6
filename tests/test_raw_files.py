"""JSON Lines files as input: line numbers, file order and failed runs."""

import json
import os

import pytest

from quire.operators import store
from quire.plans import collection_run
from quire.sources import jsonl


def _paper(title, **more):
    return json.dumps({"id": "p1", "title": title, "abstract": "a", "categories": "cs.LG", "authors": "A", **more})


def test_lines_keep_their_place_however_files_are_split(spark, tmp_path):
    texts = {"b.jsonl": [f"long {i} " + "x" * (i % 90) for i in range(400)],
             "a/z.jsonl": ["one", "", "three"], "a/k.jsonl": [f"k{i}" for i in range(50)], "c.jsonl": []}
    for i, (name, lines) in enumerate(texts.items()):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        end = ["\n", "\r\n", "\r", "\n"][i]
        path.write_bytes("".join(line + end for line in lines).encode())
    expected = [(name, i, v) for name in sorted(texts) for i, v in enumerate(texts[name], 1)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "1500b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = sorted(jsonl.read_jsonl_files(spark, str(tmp_path)).collect(), key=lambda r: r.line_id)
            assert [(r.delivery, r.line_no, r.value) for r in rows] == expected
            assert [r.line_id for r in rows] == list(range(1, len(expected) + 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_folder_is_a_recorded_failure(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        collection_run.collect_files(spark, str(tmp_path / "none"), str(tmp_path / "run"))
    runs = collection_run.read_run_log(spark, str(tmp_path / "run")).collect()
    assert [r.success for r in runs] == [False]


def test_statistics_of_files(spark, tmp_path):
    files = {"a/2.jsonl": b'{"categories": "x.A y"}\r\n{"categories": "q.B q.C x"} \r{bad\n42\n', "a/10.jsonl": b'{"categories": " z  y.Q\\tx.B"}\n\n{"categories": 5}\n{"id": "1"}',
             "b.jsonl": b'{"categories": "x"} {}\n{"categories": ""}\n'}
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    size = sum(map(len, files.values())) / 1024 / 1024
    # a/10.jsonl comes before a/2.jsonl, so y is met before q.
    expected = [(1, "x", 3, 7, size), (2, "y", 2, 7, size), (3, "q", 2, 7, size), (4, "z", 1, 7, size)]
    assert sorted(map(tuple, jsonl.file_stats(spark, str(tmp_path)).collect())) == expected
    assert jsonl.file_stats(spark, f"{tmp_path}/none").count() == 0
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "x.jsonl").write_text("1\n")
    assert [tuple(r)[:4] for r in jsonl.file_stats(spark, f"{tmp_path}/empty").collect()] == [(None, None, None, 1)]
