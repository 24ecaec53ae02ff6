"""Jobs over the raw inputs and the run log: corpus statistics, the feed's
JSON Lines checks, quarantine counts, duplicate and out-of-order findings,
and run totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from quire.operators import analytics, papers, runs, stats
from quire.plans.store_jobs import snapshot_rejects
from quire.sources import jsonl, tables


# ---------------------------------------------------------------- corpus

def corpus_count_job(spark, data_dir):
    return jsonl.corpus_count(tables.read_feed(spark, data_dir))


def top_archives_job(spark, data_dir):
    return stats.top_archives(tables.read_records(spark, data_dir))


def corpus_size_job(spark, data_dir):
    return stats.corpus_size(spark, tables.table_path(data_dir, tables.PAPER_RECORDS))


def dataset_stats_job(spark, data_dir):
    path = tables.table_path(data_dir, tables.PAPER_RECORDS)
    return stats.dataset_stats(spark, tables.read_records(spark, data_dir), path)


def duplicate_ids_job(spark, data_dir):
    return analytics.duplicate_ids(tables.read_records(spark, data_dir))


# ------------------------------------------------------------------ feed

def scan_jsonl_job(spark, data_dir):
    return jsonl.scan_jsonl(tables.read_feed(spark, data_dir))


def skip_malformed_job(spark, data_dir):
    return jsonl.skip_malformed(tables.read_feed(spark, data_dir))


def out_of_order_revisions_job(spark, data_dir):
    rows = jsonl.feed_records(tables.read_feed(spark, data_dir)).filter(F.col("reason").isNull())
    return analytics.out_of_order_revisions(rows)


def feed_rejects(lines):
    """Feed lines that never enter the store, with their reason: malformed
    lines first, then enrichment's rejections."""
    records = jsonl.feed_records(lines)
    malformed = records.filter(F.col("reason").isNotNull()).select("line_id", "reason")
    normalized = papers.normalize_papers(records.filter(F.col("reason").isNull()), "line_id")
    rejected = papers.reject_invalid(normalized, "line_id").filter(F.col("reason").isNotNull())
    return malformed.unionByName(rejected.select("line_id", "reason"))


def quarantine_report_job(spark, data_dir):
    feed = feed_rejects(tables.read_feed(spark, data_dir)).select(
        F.lit("feed").alias("source"), "reason", F.col("line_id").alias("row_key"))
    snap = snapshot_rejects(tables.read_records(spark, data_dir)).select(
        F.lit("snapshot").alias("source"), "reason", F.col("src_order").alias("row_key"))
    return (feed.unionByName(snap).groupBy("source", "reason")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 F.min("row_key").alias("example_id")))


def feed_format_job(spark, data_dir):
    return jsonl.format_profile(tables.read_feed(spark, data_dir))


# --------------------------------------------------------------- run log

def run_totals_job(spark, data_dir):
    return runs.run_totals(tables.read_run_log(spark, data_dir))


def run_averages_job(spark, data_dir):
    return runs.run_averages(tables.read_run_log(spark, data_dir))


def last_run_job(spark, data_dir):
    return runs.last_run(tables.read_run_log(spark, data_dir))


def run_records_job(spark, data_dir):
    return runs.run_records(tables.read_run_log(spark, data_dir))


def run_report_job(spark, data_dir):
    return runs.run_report(tables.read_run_log(spark, data_dir))


# ------------------------------------------------ reference SQL (DuckDB)

#: Archives with the most tags; ties to the archive seen first.
TOP_ARCHIVES_SQL = r"""
WITH tags AS (
  SELECT src_order, t.pos, split_part(t.tag, '.', 1) AS archive
  FROM paper_records,
       LATERAL (SELECT unnest(regexp_extract_all(categories, '[^\t-\r\x{85}\p{Z}]+')) AS tag,
                       generate_subscripts(regexp_extract_all(categories, '[^\t-\r\x{85}\p{Z}]+'), 1) AS pos) t
), counts AS (
  SELECT archive, count(*) AS tag_count, min(src_order * 100000 + pos) AS first_seen
  FROM tags GROUP BY archive
)
SELECT CAST(row_number() OVER (ORDER BY tag_count DESC, first_seen) AS INTEGER) AS rank,
       archive, tag_count
FROM counts ORDER BY tag_count DESC, first_seen LIMIT 10
"""

#: Ids on two or more records, with record and content counts.
DUPLICATE_IDS_SQL = r"""
SELECT id, count(*) AS records,
       count(DISTINCT (submitter, authors, title, comments, journal_ref, doi, categories, abstract,
                       versions, update_date, authors_parsed)) AS distinct_contents,
       min(src_order) AS first_src_order, max(src_order) AS last_src_order
FROM paper_records GROUP BY id HAVING count(*) >= 2
"""

#: Run totals over the run log.
RUN_TOTALS_SQL = r"""
SELECT count(*) AS total_runs, CAST(coalesce(sum(papers_processed), 0) AS BIGINT) AS total_papers,
       CAST(coalesce(sum(processing_time), 0) AS DOUBLE) AS total_seconds
FROM run_log
"""

#: Mean seconds and papers per run.
RUN_AVERAGES_SQL = r"""
SELECT sum(processing_time) / count(*) AS avg_seconds,
       CAST(sum(papers_processed) AS DOUBLE) / count(*) AS avg_papers
FROM run_log HAVING count(*) > 0
"""

#: The most recently finished run.
LAST_RUN_SQL = r"""
SELECT batch_id, start_time, end_time, processing_time, papers_processed, success
FROM run_log ORDER BY end_time DESC, batch_id DESC, start_time DESC LIMIT 1
"""

#: Batch id, duration and success derived per run.
RUN_RECORDS_SQL = r"""
SELECT batch_id,
       'batch_' || strftime(timezone('UTC', start_time), '%Y%m%d_%H%M%S') AS derived_batch_id,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds,
       papers_processed, success,
       ('batch_' || strftime(timezone('UTC', start_time), '%Y%m%d_%H%M%S')) = batch_id AS matches
FROM run_log
"""
