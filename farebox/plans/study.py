"""The whole trip study as one job: ingest, audit, cleaning load and the fourteen analyses.

Steps run in order against a ``Warehouse``. The clean table is written once
(partitioned ORC), so the cleaning rules run a single time. The analyses then
share one column-pruned scan of it: ``analysis_cube`` reduces the clean trips
to a stored table of a few thousand group rows, and each analysis is a small
projection of that table. Each step's result is stored as its own table; the
job returns one row per step. ``ANALYSES`` keeps the stand-alone form of each
analysis, which reads the clean trips directly.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import analysis, audit, cube
from farebox.plans.ingest import ingest_files, quarantine_malformed
from farebox.plans.loading import load_new_clean_table, quarantine_rejects
from farebox.sources.warehouse import Warehouse

# The fourteen analyses of the study, in order.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_avg_fare": analysis.monthly_avg_fare,
    "passenger_distribution": analysis.passenger_distribution,
    "clean_count": analysis.clean_count,
    "passenger_share": analysis.passenger_share,
    "payment_share": analysis.payment_share,
    "avg_tip": analysis.avg_tip,
    "tip_quartiles": analysis.tip_quartiles,
    "extra_charge_share": analysis.extra_charge_share,
    "passenger_tip_corr": analysis.passenger_tip_corr,
    "solo_vs_group_tip": analysis.solo_vs_group_tip,
    "tip_bands": analysis.tip_bands,
    "monthly_avg_speed": analysis.monthly_avg_speed,
    "special_day_speed": analysis.special_day_speed,
    "holiday_speed": analysis.holiday_speed,
}

STEPS_SCHEMA = "step_no int, step string, table_name string, n_rows bigint"


def run_study(
    spark: SparkSession, wh: Warehouse, trips: DataFrame, lines: DataFrame, *, parallel_analyses: int = 4
) -> DataFrame:
    """Run every step and return ``step_no, step, table_name, n_rows``.

    The analyses only read the stored cube (a few thousand rows), so up to
    ``parallel_analyses`` of them are submitted as concurrent Spark jobs.
    """
    steps: list[tuple[int, str, str, int]] = []

    def record(step: str, table: str) -> None:
        steps.append((len(steps) + 1, step, wh.name(table), wh.table(table).count()))

    report = ingest_files(wh, lines)
    steps.append((1, "ingest_trip_files", wh.name("raw_trips"), report.rows))
    quarantine_malformed(wh, lines)
    record("malformed_lines", "malformed_lines")

    wh.overwrite(audit.audit_raw_trips(trips), "audit_raw_trips")
    record("audit_raw_trips", "audit_raw_trips")

    clean = load_new_clean_table(wh, trips)
    steps.append((len(steps) + 1, "clean_and_load_trips", wh.name("clean_trips"), clean.count()))
    quarantine_rejects(wh, trips)
    record("rejected_trips", "rejected_trips")

    wh.overwrite(cube.analysis_cube(clean), "analysis_cube", fmt="parquet")
    record("analysis_cube", "analysis_cube")
    groups = wh.table("analysis_cube")

    def analyse(name: str) -> int:
        wh.overwrite(cube.FROM_CUBE[name](groups), name, fmt="parquet")
        return wh.table(name).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel_analyses)) as pool:
        counts = list(pool.map(analyse, ANALYSES))
    for name, n in zip(ANALYSES, counts):
        steps.append((len(steps) + 1, name, wh.name(name), n))
    return spark.createDataFrame(steps, STEPS_SCHEMA)
