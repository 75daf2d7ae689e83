"""The dates from which a vendor's records are lastingly better or worse."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import in_half_open, is_true
from farebox.plans.checks import DEFAULT, PICKUP, StudyParams, passes_all

SHORTEST_RUN = 7


def best_runs(trips: np.ndarray, failed: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, int]]:
    """Cut daily counts into runs of at least ``shortest`` days, each with one failure rate, at the lowest cost.

    A run costs as much as its rate explains its rows badly (their negative log
    likelihood), and the logarithm of all rows for being a run of its own. So a
    change counts only when it lasts. Returns the first day and the day after the
    last of each run; fewer days than ``shortest`` are one run.
    """
    days = len(trips)
    if days < 2 * shortest:
        return [(0, days)]
    n, k = np.append(0, np.cumsum(trips)).astype(float), np.append(0, np.cumsum(failed)).astype(float)

    def explained(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part * np.log(np.where(part > 0, part / whole, 1.0))

    least, came_from = np.full(days + 1, np.inf), np.zeros(days + 1, int)
    least[0] = 0
    for end in range(shortest, days + 1):
        starts = np.arange(0, end - shortest + 1)
        rows, bad = n[end] - n[starts], k[end] - k[starts]
        cost = least[starts] + np.log(n[-1]) - explained(bad, rows) - explained(rows - bad, rows)
        came_from[end] = np.argmin(cost)
        least[end] = cost[came_from[end]]
    runs, end = [], days
    while end:
        runs.append((int(came_from[end]), end))
        end = int(came_from[end])
    return runs[::-1]


def vendor_quality_shifts(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Per vendor: runs of pickup dates with a steady share of rows that fail a load rule.

    Every run after a vendor's first begins with a lasting change. Rows are counted
    by vendor and date first, so a task sees one row for each date of a vendor.
    """
    failed = F.count_if(~is_true(passes_all(params)))
    daily = (
        raw.where(in_half_open(PICKUP, params.period_start, params.period_end))
        .groupBy("vendorid", F.to_date(PICKUP).alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"), failed.alias("failed"))
    )

    def cut(own: pa.Table) -> pa.Table:
        own = own.sort_by("day")
        trips, failed = own["trips"].to_numpy(), own["failed"].to_numpy()
        runs = best_runs(trips, failed)
        n, k = [int(trips[a:b].sum()) for a, b in runs], [int(failed[a:b].sum()) for a, b in runs]
        return pa.table(
            {
                "vendorid": own["vendorid"].take([a for a, _ in runs]),
                "from_date": own["day"].take([a for a, _ in runs]),
                "to_date": own["day"].take([b - 1 for _, b in runs]),
                "trips": n,
                "failed": k,
                "pct": [100 * bad / rows for bad, rows in zip(k, n)],
            }
        )

    found = daily.groupBy("vendorid").applyInArrow(cut, "vendorid int, from_date date, to_date date, trips bigint, failed bigint, pct double")
    return found.orderBy("vendorid", "from_date")
