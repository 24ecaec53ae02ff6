"""Run-log queries: every collection run is one row of the log, and totals,
averages and the last run are aggregations over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import dates

RUN_COLUMNS = ["batch_id", "start_time", "end_time", "processing_time",
               "papers_processed", "success"]


def run_records(log: DataFrame) -> DataFrame:
    """Batch id, duration and success derived from each run's timestamps."""
    derived = dates.batch_id("start_time")
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return log.select(
        "batch_id", derived.alias("derived_batch_id"), seconds.cast("double").alias("seconds"),
        "papers_processed", "success", (derived == F.col("batch_id")).alias("matches"))


def _totals(log: DataFrame) -> DataFrame:
    return log.agg(
        F.count(F.lit(1)).cast("long").alias("total_runs"),
        F.coalesce(F.sum("papers_processed"), F.lit(0)).cast("long").alias("total_papers"),
        F.coalesce(F.sum("processing_time"), F.lit(0.0)).cast("double").alias("total_seconds"),
        F.try_divide(F.count_if(F.col("success")), F.count(F.lit(1))).cast("double")
        .alias("success_rate"))


def run_totals(log: DataFrame) -> DataFrame:
    """Total runs, papers and seconds; failed runs count with 0 papers."""
    return _totals(log).select("total_runs", "total_papers", "total_seconds")


def run_averages(log: DataFrame) -> DataFrame:
    """Mean seconds and papers per run; no row for an empty log."""
    t = _totals(log).filter(F.col("total_runs") > 0)
    return t.select((F.col("total_seconds") / F.col("total_runs")).alias("avg_seconds"),
                    (F.col("total_papers") / F.col("total_runs")).alias("avg_papers"))


def last_run(log: DataFrame) -> DataFrame:
    """The most recently finished run (ties: greater batch id, start)."""
    order = [F.desc("end_time"), F.desc("batch_id"), F.desc("start_time")]
    return log.select(*RUN_COLUMNS).orderBy(*order).limit(1)


def run_report(log: DataFrame) -> DataFrame:
    """Totals, averages, success rate and the last run, as one row."""
    t = _totals(log)
    last = last_run(log).select(
        F.col("batch_id").alias("last_batch_id"), F.col("end_time").alias("last_end_time"),
        F.col("papers_processed").alias("last_papers"),
        F.col("processing_time").alias("last_seconds"))
    # One row on each side; the left join keeps the totals row of an empty log.
    joined = t.join(F.broadcast(last), how="left", on=F.lit(True))
    return joined.select(
        "total_runs", "total_papers", "total_seconds",
        F.try_divide(F.col("total_seconds"), F.col("total_runs")).cast("double").alias("avg_seconds"),
        F.try_divide(F.col("total_papers"), F.col("total_runs")).cast("double").alias("avg_papers"),
        "success_rate", "last_batch_id", "last_end_time", "last_papers", "last_seconds")
