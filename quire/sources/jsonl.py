"""Raw JSON Lines: strict parsing, missing-key detection, malformed-line
reasons, and the mapping of feed lines onto the raw record shape.

Lines are read as text and parsed with ``try_parse_json`` into a VARIANT,
which rejects single quotes, NaN, duplicate keys and raw control bytes. The
parser stops after the first value, so a line is also parsed wrapped in
brackets; that form fails when anything but white space follows the value.
A key that is absent gives a SQL null from ``variant_get``; a key holding
JSON null gives a variant null.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire import schemas
from quire.functions import text
from quire.operators.sizing import broadcast_if_small
from quire.sources import fs
from quire.sources.tables import materialize

#: Raw keys a paper object may carry, with the column each maps to.
RAW_KEYS = {
    "id": "id",
    "submitter": "submitter",
    "authors": "authors",
    "title": "title",
    "comments": "comments",
    "journal-ref": "journal_ref",
    "doi": "doi",
    "categories": "categories",
    "abstract": "abstract",
    "versions": "versions",
    "update_date": "update_date",
    "authors_parsed": "authors_parsed",
}

#: Keys whose absence is reported by the scan, sorted by code point.
TRACKED_KEYS = sorted(RAW_KEYS)

#: Reasons a line is not a usable paper, in the order they are tested.
MALFORMED_REASONS = ["not_json", "not_object", "null_title", "null_abstract", "null_categories"]

#: Names of JSON types by the Python type of a parsed value.
JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}

_STRING_KEYS = ["id", "submitter", "title", "comments", "journal-ref", "doi",
                "categories", "abstract", "update_date"]


def _path(key: str) -> str:
    return f'$["{key}"]'


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, _path(key), "variant")


def _type_of(v: Column, key: str) -> Column:
    return F.schema_of_variant(_field(v, key))


def _string(v: Column, key: str) -> Column:
    """String value of a key; null when missing, null or of another type."""
    return F.when(_type_of(v, key) == "STRING", F.variant_get(v, _path(key), "string"))


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_v`` (parsed VARIANT or null) and ``_kind`` (schema of the value)."""
    v = text.parse_json(F.col(value_col))
    return lines.withColumn("_v", v).withColumn("_kind", F.schema_of_variant(F.col("_v")))


def _computed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a step that later filters can't pass.

    Otherwise a filter on anything taken from a parsed line moves below the parse
    and repeats it."""
    return df.select(F.inline(F.array(F.struct("*"))))


def malformed_reason(v: Column) -> Column:
    """The first reason a parsed line is not a usable paper, or null."""
    kind = F.schema_of_variant(v)

    def present_not_string(key):
        return _field(v, key).isNotNull() & (F.schema_of_variant(_field(v, key)) != "STRING")

    return (F.when(v.isNull(), F.lit("not_json"))
            .when(~kind.startswith("OBJECT"), F.lit("not_object"))
            .when(present_not_string("title"), F.lit("null_title"))
            .when(present_not_string("abstract"), F.lit("null_abstract"))
            .when(present_not_string("categories"), F.lit("null_categories")))


def scan_columns(v: Column) -> list[Column]:
    """Typed raw columns of a parsed object; other JSON types give null."""
    cols = [_string(v, key).alias(RAW_KEYS[key]) for key in _STRING_KEYS]
    authors_type = _type_of(v, "authors")
    cols.append(F.when(authors_type == "STRING", F.variant_get(v, _path("authors"), "string"))
                .alias("authors"))
    cols.append(F.when(authors_type.isin(*text.STRING_ARRAYS),
                       F.try_variant_get(v, _path("authors"), "array<string>")).alias("authors_list"))
    cols.append(F.when(_type_of(v, "versions").startswith("ARRAY"),
                       F.try_variant_get(v, _path("versions"),
                                         "array<struct<version:string,created:string>>"))
                .alias("versions"))
    cols.append(F.when(_type_of(v, "authors_parsed").startswith("ARRAY"),
                       F.try_variant_get(v, _path("authors_parsed"), "array<array<string>>"))
                .alias("authors_parsed"))
    missing = F.filter(
        F.array(*[F.when(_field(v, k).isNull(), F.lit(k)) for k in TRACKED_KEYS]),
        lambda x: x.isNotNull())
    cols.append(missing.alias("missing_keys"))
    return cols


def scan_jsonl(lines: DataFrame, key_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """One row per line that is a strict JSON object, with the raw paper
    columns and the list of absent keys."""
    parsed = parse_lines(lines, value_col)
    objects = parsed.filter(F.col("_kind").startswith("OBJECT"))
    v = F.col("_v")
    out = objects.select(F.col(key_col), *scan_columns(v))
    order = ["id", "title", "abstract", "authors", "authors_list", "categories", "versions",
             "update_date", "doi", "journal_ref", "comments", "authors_parsed", "missing_keys"]
    return out.select(key_col, *order)


def number_lines(lines: DataFrame, *order: str) -> DataFrame:
    """Number the lines of text files that were read in pieces.

    ``lines`` has ``delivery`` (the file) and ``block`` (where the piece of the
    file starts), directly above the scan. Adds ``line_no``, the 1-based position
    in the file, and ``line_id``, the position over all files, which follow each
    other by the ``order`` columns and then by name. Only a table with one row per
    piece is sorted, so the length of a file doesn't matter.
    """
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    pieces = materialize(rows.groupBy(*order, "delivery", "block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")).select(
            *order, "delivery", "block", "_first", "_lines"), "file-pieces")

    def earlier(window):
        return F.coalesce(F.sum("_lines").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    starts = pieces.select("delivery", "block", "_first",
                           earlier(Window.orderBy(*order, "delivery", "block")).alias("_all"),
                           earlier(Window.partitionBy("delivery").orderBy("block")).alias("_in_file"))
    position = F.col("_row") - F.col("_first") + 1
    return (rows.join(broadcast_if_small(starts, 1_000_000), ["delivery", "block"])
            .withColumn("line_id", F.col("_all") + position).withColumn("line_no", F.col("_in_file") + position)
            .drop("block", "_row", "_first", "_all", "_in_file"))


def read_jsonl_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the JSON Lines files under a folder: ``delivery`` (the file's
    name below the folder), ``line_no``, ``line_id`` and ``value``.

    Files count in the order of their names. A missing folder raises
    FileNotFoundError.
    """
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"JSON Lines input not found: {path}")
    root = fs.full_path(spark, path)
    name = F.substring(F.col("_metadata.file_path"), len(root) + 2, 1 << 30)
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.when(name == "", F.col("_metadata.file_name")).otherwise(name).alias("delivery"),
        F.col("_metadata.file_block_start").alias("block"), "value")
    return number_lines(lines)


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw records of the JSON Lines files under a folder, in file order
    (``src_order``), without the lines that hold no usable paper."""
    records = feed_records(read_jsonl_files(spark, path))
    return records.filter(F.col("reason").isNull()).drop("reason").withColumnRenamed("line_id", "src_order")


def skip_malformed(lines: DataFrame, key_col: str = "line_id", value_col: str = "value") -> DataFrame:
    """Every line with ``kept`` and the first reason it is unusable."""
    parsed = _computed_once(lines.select(F.col(key_col), text.parse_json(F.col(value_col)).alias("_v")))
    return parsed.select(F.col(key_col), malformed_reason(F.col("_v")).alias("reason")).select(
        key_col, F.col("reason").isNull().alias("kept"), "reason")


def feed_records(lines: DataFrame, key_col: str = "line_id", value_col: str = "value",
                 keep: list[str] | None = None) -> DataFrame:
    """Usable feed lines in the raw record shape, plus ``reason``.

    Lines that are not JSON objects or carry a non-string title, abstract or
    categories keep a reason and null record columns. On usable lines missing
    keys take the collector's defaults: id, title, abstract and categories
    become '', authors, versions and authors_parsed become empty lists (an
    author list arriving as an array is kept as its JSON text), anything else
    stays null.
    """
    extra = [F.col(c) for c in (keep or [])]
    v = text.parse_json(F.col(value_col))
    base = _computed_once(lines.select(F.col(key_col), *extra, v.alias("_v")))
    vv = F.col("_v")
    reason = malformed_reason(vv)

    def defaulted_string(key, default):
        missing = _field(vv, key).isNull()
        return F.when(missing, F.lit(default)).otherwise(_string(vv, key))

    authors_type = _type_of(vv, "authors")
    authors = (F.when(_field(vv, "authors").isNull(), F.lit("[]"))
               .when(authors_type == "STRING", F.variant_get(vv, _path("authors"), "string"))
               .when(authors_type.startswith("ARRAY"), F.to_json(_field(vv, "authors"))))
    versions = F.when(_field(vv, "versions").isNull(),
                      F.array().cast(schemas.VERSIONS_TYPE)).otherwise(
        F.when(_type_of(vv, "versions").startswith("ARRAY"),
               F.try_variant_get(vv, _path("versions"),
                                 "array<struct<version:string,created:string>>")))
    authors_parsed = F.when(_field(vv, "authors_parsed").isNull(),
                            F.array().cast(schemas.AUTHORS_PARSED_TYPE)).otherwise(
        F.when(_type_of(vv, "authors_parsed").startswith("ARRAY"),
               F.try_variant_get(vv, _path("authors_parsed"), "array<array<string>>")))
    cols = {
        "id": defaulted_string("id", ""),
        "submitter": _string(vv, "submitter"),
        "authors": authors,
        "title": defaulted_string("title", ""),
        "comments": _string(vv, "comments"),
        "journal_ref": _string(vv, "journal-ref"),
        "doi": _string(vv, "doi"),
        "categories": defaulted_string("categories", ""),
        "abstract": defaulted_string("abstract", ""),
        "versions": versions,
        "update_date": _string(vv, "update_date"),
        "authors_parsed": authors_parsed,
    }
    kept = reason.isNull()
    record_cols = [F.when(kept, expr).alias(name) for name, expr in cols.items()]
    return base.select(F.col(key_col), *extra, reason.alias("reason"), *record_cols)


def corpus_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Number of lines that are one strict JSON value of any type."""
    return lines.agg(F.count(text.parse_json(F.col(value_col))).cast("long").alias("total_papers"))


def file_stats(spark: SparkSession, path: str, size: int = 10) -> DataFrame:
    """The statistics report of the JSON Lines files under a folder: ``rank,
    archive, tag_count, total_papers, file_size_mb``.

    Counts each line that is one strict JSON value, and the archives of all tags of
    objects with a text under ``categories``. One row per archive of the ``size``
    most frequent, ties to the one seen first, by file name, line and tag; a single
    row without an archive when there are no tags. A missing folder gives no rows.

    The files are read once. Each task sends one row per archive, and lines need no
    numbers, since their place in the file follows from where they were read.
    """
    if not fs.exists(spark, path):
        return spark.createDataFrame([], "rank int, archive string, tag_count bigint, total_papers bigint, file_size_mb double")
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
        text.parse_json(F.col("value")).alias("_v"))
    lines = _computed_once(lines).filter(F.col("_v").isNotNull())
    tags = text.split_categories(F.coalesce(_string(F.col("_v"), "categories"), F.lit("")))
    # A null beside the archives stands for the line itself.
    archives = F.concat(F.array(F.lit(None).cast("string")), F.transform(tags, text.archive))
    counts = materialize(lines.select("place", F.posexplode(archives).alias("pos", "archive")).groupBy("archive").agg(
        F.count(F.lit(1)).alias("tag_count"), F.min(F.struct("place", "pos")).alias("first")), "archive-counts")
    order = [F.desc("tag_count"), F.asc("first")]
    top = counts.filter("archive is not null").orderBy(*order).limit(size).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    total = counts.filter("archive is null").agg(F.coalesce(F.sum("tag_count"), F.lit(0)).alias("total_papers"))
    size_mb = sum(length for _, length, _ in fs.file_versions(spark, path)) / (1024 * 1024)
    return total.join(F.broadcast(top), how="left", on=F.lit(True)).select(
        "rank", "archive", "tag_count", "total_papers", F.lit(float(size_mb)).alias("file_size_mb"))


def format_profile(lines: DataFrame) -> DataFrame:
    """``path, type, lines, first_delivery, last_delivery, example_id``: every key
    path of the delivered objects with the types of its values and since when.

    ``lines`` has ``line_id``, ``delivery`` and ``value``; those that hold no strict
    JSON object don't count. Each line gives its distinct paths and types, and each
    task one row for each of them.
    """
    parsed = _computed_once(lines.select("line_id", "delivery", "value", text.parse_json(F.col("value")).alias("_v")))
    objects = parsed.filter(F.schema_of_variant("_v").startswith("OBJECT"))

    @F.pandas_udf("array<struct<path: string, type: string>>")
    def shapes(values: pd.Series) -> pd.Series:
        return values.map(lambda v: [{"path": p, "type": t} for p, t in sorted(_shapes(json.loads(v)))])

    found = objects.select("line_id", "delivery", F.explode(shapes("value")).alias("s"))
    return found.groupBy("s.path", "s.type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("delivery").alias("first_delivery"), F.max("delivery").alias("last_delivery"), F.min("line_id").alias("example_id"))


def _shapes(record: dict) -> set[tuple[str, str]]:
    """Paths and types of all values inside a JSON object."""
    found, waiting = set(), [("", record)]
    while waiting:
        path, value = waiting.pop()
        inner = ([(f"{path}.{key}" if path else key, v) for key, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
        found |= {(p, JSON_TYPES[type(v)]) for p, v in inner}
        waiting += inner
    return found
