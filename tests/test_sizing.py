"""Rows are dealt out to tasks of bounded size, whatever the input's own partitions are."""

from pyspark.sql import functions as F

from quire.operators import sizing
from quire.streaming import paper_store


def _largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tasks_get_a_bounded_number_of_rows(spark):
    rows = spark.range(20_000).coalesce(1)
    assert _largest_task(sizing.deal_out(rows, "id", 500)) < 800
    assert sizing.deal_out(rows.limit(0), "id", 500).count() == 0


def test_store_versions_are_written_by_tasks_of_few_papers(spark, tmp_out):
    papers = spark.range(120_000).select(F.format_string("2401.%06d", "id").alias("arxiv_id")).coalesce(1)
    written = paper_store.PaperStore(spark, tmp_out).create(papers)
    assert written.count() == 120_000
    assert written.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 13_000
