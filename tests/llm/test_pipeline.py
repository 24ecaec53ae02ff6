"""The whole pipeline on the smallest data folder."""

import os

import corpus_pipeline


def test_pipeline_packs_what_the_stages_keep(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    rows = packed.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(r["doc_tokens"] == r["sum(length)"] for r in rows)
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert len(rows) > 0.3 * docs.count()
