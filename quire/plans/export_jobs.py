"""Jobs that write files and read them back: the run snapshot, CSV and JSON
exports, batch publishing and the collection run itself. Each writes under a
new folder of the session's work folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire import session as qs
from quire.operators import papers
from quire.plans import collection_run
from quire.plans.record_jobs import EXAMPLE_CATEGORY, EXAMPLE_KEYWORD, EXAMPLE_YEAR
from quire.sources import exports, tables


def _enriched(spark, data_dir, as_of=None):
    return papers.enrich_records(tables.read_records(spark, data_dir), as_of)


def csv_sink_job(spark, data_dir):
    """Export all enriched papers as CSV under a category/batch folder and
    read the file back as text columns."""
    out = qs.fresh_dir(spark, "exports")
    path = exports.write_csv(_enriched(spark, data_dir),
                             exports.export_folder(out, "csv", None, collection_run.new_batch_id()))
    return exports.read_csv(spark, path)


def json_sink_job(spark, data_dir):
    out = qs.fresh_dir(spark, "exports")
    path = exports.write_json(_enriched(spark, data_dir),
                              exports.export_folder(out, "json", None, collection_run.new_batch_id()))
    return exports.read_json(spark, path).select(
        "arxiv_id", "title", "authors", "published_date", "publication_date", "versions",
        "keywords", "is_interdisciplinary", "days_since_published")


def snapshot_sink_job(spark, data_dir, category=EXAMPLE_CATEGORY, keyword=EXAMPLE_KEYWORD,
                      year=EXAMPLE_YEAR, limit: int = 1000):
    selected = papers.collect_papers(tables.read_records(spark, data_dir), category, keyword,
                                     year, limit)
    out = qs.fresh_dir(spark, "snapshots")
    path = exports.write_snapshot(selected, out, category, collection_run.new_batch_id())
    return exports.read_snapshot(spark, path)


def publish_batch_job(spark, data_dir):
    target = qs.fresh_dir(spark, "published")
    return exports.publish_batch(spark, _enriched(spark, data_dir), target,
                                 collection_run.new_batch_id())


def collection_run_job(spark, data_dir, category=EXAMPLE_CATEGORY, year=EXAMPLE_YEAR,
                       keyword=EXAMPLE_KEYWORD, limit: int = 1000):
    root = qs.fresh_dir(spark, "collection")
    result = collection_run.run_collection(
        spark, tables.read_records(spark, data_dir), root, category, year, keyword, limit,
        publish_target=f"{root}/published")
    if result.rows is None:
        return (papers.enrich_papers(papers.collect_papers(
            tables.read_records(spark, data_dir), category, keyword, year, limit)).limit(0))
    return result.rows.select("src_order", *[F.col(c) for c in result.rows.columns
                                             if c != "src_order"])
