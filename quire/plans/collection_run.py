"""The main batch run: collect matching papers, enrich them, score quality,
export, publish, upsert into the keyed paper store and record the run.

Folder layout under the run root::

    snapshots/dataset_{category}_{batch_id}/     selected normalised papers
    exports/processed_{category}_{batch_id}.csv/ CSV export
    exports/processed_{category}_{batch_id}.json/ JSON export
    store/v={seq}_{batch_id}/{store,postings,field_stats}/  store snapshots
    run_log/                                     one row per finished run

The selected papers are written once (the snapshot) and every later step
reads the written enriched table, so a lost executor costs a stage retry,
not the run. A new store snapshot is written next to the one being read and
becomes current only when complete.
"""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.operators import papers, quality, search, store
from quire.sources import exports, fs, jsonl


@dataclass
class RunResult:
    """What a run produced: its rows, reports and written paths."""
    batch_id: str
    rows: DataFrame | None
    papers: int = 0
    quality_score: dict = field(default_factory=dict)
    quality_report: dict = field(default_factory=dict)
    published: dict = field(default_factory=dict)
    facets: dict = field(default_factory=dict)
    paths: dict = field(default_factory=dict)


def new_batch_id(now: _dt.datetime | None = None) -> str:
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"batch_{now:%Y%m%d_%H%M%S}"


def current_store_version(spark: SparkSession, root: str) -> str | None:
    """Path of the latest complete store snapshot under ``root``, if any."""
    base = f"{root.rstrip('/')}/store"
    done = [d for d in fs.list_dirs(spark, base)
            if d.startswith("v=") and fs.is_committed(spark, f"{base}/{d}/field_stats")]
    return f"{base}/{done[-1]}" if done else None


def _empty_store(spark: SparkSession) -> DataFrame:
    s = schemas.ENRICHED_SCHEMA
    return spark.createDataFrame([], "src_order bigint").crossJoin(
        spark.createDataFrame([], s))


def _append_run(spark: SparkSession, root: str, row: tuple) -> None:
    df = spark.createDataFrame([row], schemas.RUN_LOG_SCHEMA)
    df.write.mode("append").parquet(f"{root.rstrip('/')}/run_log")


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.RUN_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/run_log")


def run_collection(spark: SparkSession, records: DataFrame | str, root: str, category=None, year=None,
                   keyword=None, limit: int | None = 1000, as_of=None, publish_target: str | None = None,
                   batch_id: str | None = None) -> RunResult:
    """Run one collection batch over raw records, or over the JSON Lines files
    of a folder when ``records`` is a path; see the module docs.

    Returns the enriched rows (with ``src_order``) read back from the run's
    written table. A run that selects nothing writes nothing and records no
    run. A run that raises records a failed run and re-raises.
    """
    start = _dt.datetime.now(_dt.timezone.utc)
    started = time.monotonic()
    batch_id = batch_id or new_batch_id(start)
    root = root.rstrip("/")
    result = RunResult(batch_id, None)

    try:
        if isinstance(records, str):
            records = jsonl.read_record_files(spark, records)
        selected = papers.collect_papers(records, category, keyword, year, limit)
        if selected.isEmpty():
            return result
        snap = exports.write_snapshot(selected, f"{root}/snapshots", category, batch_id)
        enriched = papers.enrich_papers(exports.read_snapshot(spark, snap), as_of)
        work = f"{root}/runs/{batch_id}/enriched"
        enriched.write.mode("overwrite").parquet(work)
        rows = spark.read.parquet(work)

        csv_path = exports.write_csv(rows, exports.export_folder(f"{root}/exports", "csv",
                                                                 category, batch_id))
        json_path = exports.write_json(rows, exports.export_folder(f"{root}/exports", "json",
                                                                   category, batch_id))
        table = papers.enriched_only(rows)
        result.quality_score = quality.quality_parts(table).first().asDict()
        result.quality_report = quality.quality_report(table, schemas.ENRICHED_COLUMNS).first().asDict()
        if publish_target:
            result.published = exports.publish_batch(spark, rows, publish_target,
                                                     batch_id).first().asDict()

        previous = current_store_version(spark, root)
        old = spark.read.parquet(f"{previous}/store") if previous else _empty_store(spark)
        seq = len(fs.list_dirs(spark, f"{root}/store"))
        version = f"{root}/store/v={seq:06d}_{batch_id}"
        merged = store.upsert(old, rows)
        merged.repartition("arxiv_id").write.mode("overwrite").parquet(f"{version}/store")
        new_store = spark.read.parquet(f"{version}/store")
        search.write_postings(new_store, f"{version}/postings")

        result.facets = {
            "indexed_count": store.store_summary(new_store).first()["total_papers"],
            "top_primary_categories": [r.asDict() for r in
                                       store.top_primary_categories(new_store).collect()],
            "recent_years": [r.asDict() for r in store.recent_years(new_store).collect()],
        }
        result.papers = rows.count()
        result.rows = rows
        # Written last: only a version with field statistics is current.
        (search.field_statistics(new_store).coalesce(1).write.mode("overwrite")
         .parquet(f"{version}/field_stats"))
        result.paths = {"snapshot": snap, "csv": csv_path, "json": json_path, "store": version}
        end = _dt.datetime.now(_dt.timezone.utc)
        _append_run(spark, root, (batch_id, start, end, time.monotonic() - started,
                                  result.papers, True, category, year, keyword, limit))
        return result
    except Exception:
        end = _dt.datetime.now(_dt.timezone.utc)
        _append_run(spark, root, (batch_id, start, end, time.monotonic() - started,
                                  0, False, category, year, keyword, limit))
        raise


def collect_files(spark: SparkSession, folder: str, root: str, limit: int | None = None, **options) -> RunResult:
    """Run a collection over the JSON Lines files of a folder. The result's rows
    name the file (``delivery``) and line (``line_no``) of each paper."""
    result = run_collection(spark, folder, root, limit=limit, **options)
    if result.rows is not None:
        places = jsonl.read_jsonl_files(spark, folder).select(F.col("line_id").alias("src_order"), "delivery", "line_no")
        result.rows = result.rows.join(places, "src_order").select("delivery", "line_no", *schemas.ENRICHED_COLUMNS)
    return result
