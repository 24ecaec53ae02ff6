"""A versioned paper store whose batches write only what they change.

A version consists of the papers that one batch changed, and of a small table
that names, for each year of paper ids, the version that last wrote all papers
of that year. Reading a version takes those papers and lays later changes over
them. When the changes of a year pass a fifth of its papers, the batch that
brings them also writes that year anew. So a paper is rewritten only after a
proportional number of changes, however large the store is, and a batch reads
only the years that it touches.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.sizing import broadcast_if_small
from quire.operators.store import last_per_key
from quire.sources import fs

BROADCAST_KEYS = 1_000_000
#: Whole papers are sorted by year to be written, so a task gets about so many.
PAPERS_PER_TASK = 10_000


@dataclass(frozen=True)
class Year:
    """The version that last wrote all papers of a year, their number, and the
    number of changes since."""
    written: int
    papers: int
    changes: int


def id_year(arxiv_id: str = "arxiv_id") -> Column:
    """The two digits that name the year in a paper id; ``none`` without any,
    so there are at most 101 values."""
    digits = F.regexp_extract(arxiv_id, "[0-9]{2}", 0)
    return F.when(digits != "", digits).otherwise("none")


def same_id() -> Column:
    """Joins on the paper id treat a null id as a value of its own."""
    return F.col("arxiv_id").eqNullSafe(F.col("_id"))


class PaperStore:
    """Store versions under ``root``, each in a folder ``v=<number>``.

    Rows have one ``arxiv_id`` each. A version counts once its table of years is
    complete; what an interrupted batch left is overwritten by its repetition.
    """

    def __init__(self, spark: SparkSession, root: str, rewrite_share: float = 0.2):
        self.spark, self.root, self.rewrite_share = spark, root, rewrite_share

    def folder(self, version: int, table: str) -> str:
        return f"{self.root}/v={version:012d}/{table}"

    def versions(self) -> list[int]:
        found = [int(d[2:]) for d in fs.list_dirs(self.spark, self.root) if d.startswith("v=")]
        return sorted(v for v in found if fs.is_committed(self.spark, self.folder(v, "years")))

    def years(self, version: int) -> dict[str, Year]:
        rows = self.spark.read.parquet(self.folder(version, "years")).collect()
        return {r.id_year: Year(r.written, r.papers, r.changes) for r in rows}

    def changes(self, versions: list[int]) -> DataFrame:
        """The papers changed by each of some versions, with its ``version``."""
        return self.spark.read.parquet(*(self.folder(v, "changed") for v in versions))

    def rows(self, version: int, id_years: list[str] | None = None) -> DataFrame:
        """The papers of a version, or only those of some years."""
        years = self.years(version)
        if id_years is not None:
            years = {y: years[y] for y in id_years if y in years}
        return self._merged(years, [v for v in self.versions() if v <= version])

    def _merged(self, years: dict[str, Year], versions: list[int]) -> DataFrame:
        folders = [f"{self.folder(y.written, 'papers')}/id_year={name}" for name, y in years.items() if y.papers]
        schema = self.changes([0]).drop("version").schema
        reader = self.spark.read.schema(schema)
        written = reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        changed = {name: y.written for name, y in years.items() if y.changes}
        if not changed:
            return written
        since = F.lit(False)
        for version in sorted(set(changed.values())):
            names = [name for name, v in changed.items() if v == version]
            since |= id_year().isin(names) & (F.col("version") > version)
        changes = self.changes([v for v in versions if v > min(changed.values())]).filter(since)
        keys = broadcast_if_small(changes.select(F.col("arxiv_id").alias("_id")), BROADCAST_KEYS)
        latest = last_per_key(changes, "arxiv_id", "version").drop("version")
        return written.join(keys, same_id(), "left_anti").unionByName(latest)

    def create(self, rows: DataFrame) -> DataFrame:
        """Write the papers of version 0, which ``commit`` completes."""
        rows.limit(0).withColumn("version", F.lit(0)).coalesce(1).write.mode("overwrite").parquet(self.folder(0, "changed"))
        return self._write_papers(0, rows, rows.count())

    def change(self, version: int, rows: DataFrame) -> DataFrame:
        """Write new and changed papers of a version, which ``commit`` completes."""
        rows.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(self.folder(version, "changed"))
        return self.changes([version]).drop("version")

    def _write_papers(self, version: int, rows: DataFrame, papers: int) -> DataFrame:
        # The id is part of the range key, so a large year is split across tasks.
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-papers // PAPERS_PER_TASK))
        (rows.withColumn("id_year", id_year()).repartitionByRange(tasks, "id_year", "arxiv_id")
         .write.mode("overwrite").partitionBy("id_year").parquet(self.folder(version, "papers")))
        return self._papers(version, rows)

    def _papers(self, version: int, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(self.folder(version, "papers"))

    def _count(self, rows: DataFrame) -> dict[str, int]:
        return {r.y: r["count"] for r in rows.groupBy(id_year().alias("y")).count().collect()}

    def commit(self, version: int, previous: int | None = None) -> None:
        """Complete a version after all that belongs to it has been written."""
        if previous is None:
            papers = self._papers(version, self.changes([version]).drop("version"))
            years = {name: Year(version, n, 0) for name, n in self._count(papers).items()}
        else:
            years = self.years(previous)
            for name, n in self._count(self.changes([version])).items():
                year = years.get(name, Year(previous, 0, 0))
                years[name] = replace(year, changes=year.changes + n)
            due = {name: y for name, y in years.items() if y.changes > self.rewrite_share * y.papers}
            if due:
                most = sum(y.papers + y.changes for y in due.values())
                rows = self._write_papers(version, self._merged(due, [*self.versions(), version]), most)
                years |= {name: Year(version, n, 0) for name, n in self._count(rows).items()}
        table = [(name, y.written, y.papers, y.changes) for name, y in years.items()]
        (self.spark.createDataFrame(table, "id_year string, written int, papers long, changes long")
         .coalesce(1).write.mode("overwrite").parquet(self.folder(version, "years")))
