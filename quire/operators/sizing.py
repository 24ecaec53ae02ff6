"""Size checks that decide between a broadcast and a shuffle, and how many tasks share the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_count(df: DataFrame, limit: int) -> int:
    """Number of rows of ``df``, counting no further than ``limit + 1``."""
    return df.limit(limit + 1).count()


def broadcast_if_small(df: DataFrame, row_limit: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``row_limit`` rows.

    The count stops after ``row_limit + 1`` rows, so the check costs little
    even on large inputs; above the limit the join is left to the planner,
    which shuffles both sides (and splits skewed partitions under adaptive
    execution).
    """
    if bounded_count(df, row_limit) <= row_limit:
        return F.broadcast(df)
    return df


def deal_out(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``df`` dealt out by ``key`` to tasks of about ``rows_per_task`` rows, one per core at least.

    For steps that make many rows of each: left alone, the number of rows in a task
    follows from their size before that step, so tasks outgrow their memory.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, key)
