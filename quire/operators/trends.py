"""Months in which an archive's output moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import dates, text


def best_periods(counts: np.ndarray, penalty: float) -> list[int]:
    """First positions of the periods that explain monthly ``counts`` best.

    The cost of a period is that of a constant rate (Poisson), and every period
    after the first costs ``penalty``. If totals are equal within 1e-9, fewer
    periods win, then the earlier first differing break. The best periods from each
    month to the end are found from the last month backwards.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    # cost[i] and later[i]: from month i to the end, cost and number of periods.
    cost, later, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -penalty  # no further period is begun there
    for i in range(n - 1, -1, -1):
        papers, months = sums[i + 1:] - sums[i], np.arange(1, n - i + 1)
        level = np.where(papers > 0, papers * np.log(np.maximum(papers, 1) / months), 0.0)
        totals = -2 * level + penalty + cost[i + 1:]
        close = np.flatnonzero(totals <= totals.min() + 1e-9)
        # The next break ends this period; at the end of the series there is none.
        pick = close[np.lexsort((close, later[i + 1 + close]))[0]]
        cost[i], later[i], following[i] = totals[pick], later[i + 1 + pick] + 1, i + 1 + pick
    starts, i = [], 0
    while i < n:
        starts.append(i)
        i = int(following[i])
    return starts


def trend_breaks(store: DataFrame, as_of=None) -> DataFrame:
    """``archive, period, first_month, last_month, papers, monthly_papers``: the
    periods of steady output of each archive.

    ``store`` has ``primary_category`` and ``published_date``. Papers dated
    ``as_of`` or later have no known date and are left out. Every archive's series
    covers all months of the store, so it has at most a few hundred counts.
    """
    month = F.year("published_date") * 12 + F.month("published_date") - 1
    counts = (store.filter(F.col("published_date") < dates.as_of_literal(as_of))
              .groupBy(text.archive("primary_category").alias("archive"), month.alias("month")).agg(F.count(F.lit(1)).alias("papers")))
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = int(rows["first"].iloc[0]), int(rows["last"].iloc[0])
        series = np.zeros(last - first + 1, np.int64)
        series[rows.month - first] = rows.papers
        starts = best_periods(series, 3 * np.log(len(series)))
        ends = [*starts[1:], len(series)]
        papers = [int(series[a:b].sum()) for a, b in zip(starts, ends)]
        name = [[f"{(first + i) // 12:04d}-{(first + i) % 12 + 1:02d}" for i in x] for x in (starts, [b - 1 for b in ends])]
        return pd.DataFrame({"archive": rows.archive.iloc[0], "period": range(1, len(starts) + 1), "first_month": name[0], "last_month": name[1],
                             "papers": papers, "monthly_papers": [p / (b - a) for p, a, b in zip(papers, starts, ends)]})

    return counts.join(F.broadcast(span), on=F.lit(True)).groupBy("archive").applyInPandas(
        divide, "archive string, period int, first_month string, last_month string, papers bigint, monthly_papers double")
