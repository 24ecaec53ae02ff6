"""Data-quality scores of an enriched table, each computed in one
aggregation pass (partial aggregates per task, one tiny final merge)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire import schemas


def _null_cells(columns: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))


def quality_parts(df: DataFrame, columns: list[str] | None = None,
                  id_col: str = "arxiv_id", valid_length: int = 50) -> DataFrame:
    """Completeness, validity, uniqueness and their mean, in one row.

    * completeness: 1 - null cells / (rows x columns); '' and [] are not null
    * validity: share of rows with ``abstract_length > valid_length``
    * uniqueness: distinct ids / rows, a null id counting as one value

    All are null for an empty table.
    """
    cols = columns or schemas.ENRICHED_COLUMNS
    rows = F.count(F.lit(1))
    nulls = F.sum(_null_cells(cols))
    completeness = 1 - F.try_divide(nulls, rows * F.lit(len(cols)))
    validity = F.try_divide(F.count_if(F.col("abstract_length") > valid_length), rows)
    # A struct around the id keeps a null id as one distinct value.
    uniqueness = F.try_divide(F.count_distinct(F.struct(F.col(id_col))), rows)
    parts = df.agg(completeness.cast("double").alias("completeness"),
                   validity.cast("double").alias("validity"),
                   uniqueness.cast("double").alias("uniqueness"))
    score = (F.col("completeness") + F.col("validity") + F.col("uniqueness")) / 3
    return parts.withColumn("quality_score", score.cast("double"))


def quality_report(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The monitor's report: completeness alone, the row count and the share
    of missing cells, over the given (by default all) columns."""
    cols = columns or df.columns
    rows = F.count(F.lit(1))
    missing = F.try_divide(F.sum(_null_cells(cols)), rows * F.lit(len(cols))).cast("double")
    out = df.agg(missing.alias("missing_ratio"), rows.cast("long").alias("total_records"))
    return out.select((1 - F.col("missing_ratio")).alias("quality_score"),
                      "total_records", "missing_ratio")


def delivery_quality(enriched: DataFrame, group_col: str, columns: list[str] | None = None,
                     id_col: str = "arxiv_id", valid_length: int = 50) -> DataFrame:
    """Quality parts per group (for example per feed delivery).

    The distinct-id count is made from a per-(group, id) pre-aggregation, so
    no task holds a whole group's ids.
    """
    cols = columns or schemas.ENRICHED_COLUMNS
    per_row = enriched.select(
        F.col(group_col), F.col(id_col),
        _null_cells(cols).alias("_nulls"),
        (F.col("abstract_length") > valid_length).cast("long").alias("_valid"))
    by_id = per_row.groupBy(group_col, id_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_nulls").alias("_nulls"),
        F.sum("_valid").alias("_valid"))
    agg = by_id.groupBy(group_col).agg(
        F.sum("_rows").cast("long").alias("enriched"),
        F.sum("_nulls").alias("_nulls"), F.sum("_valid").alias("_valid"),
        F.count(F.lit(1)).alias("_ids"))
    completeness = 1 - F.try_divide(F.col("_nulls"), F.col("enriched") * F.lit(len(cols)))
    validity = F.try_divide(F.col("_valid"), F.col("enriched"))
    uniqueness = F.try_divide(F.col("_ids"), F.col("enriched"))
    out = agg.select(group_col, "enriched",
                     completeness.cast("double").alias("completeness"),
                     validity.cast("double").alias("validity"),
                     uniqueness.cast("double").alias("uniqueness"))
    score = (F.col("completeness") + F.col("validity") + F.col("uniqueness")) / 3
    return out.withColumn("quality_score", score.cast("double"))


def missing_fields(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column and ``year``, and per column over all years (year null): the
    papers, how many have a null there and how many '' or an empty list.

    One pass counts all columns per year; the totals add up those counts.
    """
    types = dict(df.dtypes)
    cols = columns or df.columns

    def empty(c):
        if types[c] == "string":
            return F.col(c) == ""
        return F.size(c) == 0 if types[c].startswith("array") else F.lit(False)

    counts = [F.struct(F.lit(c).alias("field"), F.count(F.lit(1)).alias("papers"),
                       F.count_if(F.col(c).isNull()).alias("nulls"),
                       F.count_if(empty(c)).alias("empties")) for c in cols]
    per_year = df.groupBy("year").agg(F.array(*counts).alias("counts")).select("year", F.inline("counts"))
    sums = [F.sum(c).alias(c) for c in ("papers", "nulls", "empties")]
    return per_year.groupingSets([["field", "year"], ["field"]], "field", "year").agg(*sums).select(
        "field", "year", "papers", "nulls", "empties")
