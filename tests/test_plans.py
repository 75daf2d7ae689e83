"""Physical plans: pushdown, pruning, one scan per combined audit, no Python, no global window on detail rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox import queries
from farebox.plans import analysis
from farebox.plans.loading import load_clean_table
from farebox.sources.warehouse import Warehouse
from tests.conftest import data_dir


def plan(df) -> str:
    """The formatted physical plan after execution (adaptive plans show their final form)."""
    df.collect()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_load_rules_reach_the_parquet_scan(spark):
    p = plan(queries.clean_count(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2017-11-01T00:00)" in p
    assert "In(improvement_surcharge, [0.0,0.3])" in p
    assert "GreaterThan(total_amount,0.0)" in p


def test_projection_is_pruned(spark):
    p = plan(queries.tip_bands(spark, data_dir("sf0.001")))
    scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "pulocationid" not in scan and "store_and_fwd_flag" not in scan


@pytest.mark.parametrize("name", ["vendor_scorecard", "audit_raw_trips", "rejection_summary", "time_coverage", "invalid_values"])
def test_combined_audits_scan_once(spark, name):
    p = plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    tree = p[: p.index("\n\n")]
    final = tree.split("== Initial Plan ==")[0]
    assert final.count("Scan parquet ") == 1


@pytest.mark.parametrize("name", ["monthly_avg_fare", "vendor_scorecard", "tip_bands", "ingest_trip_files", "malformed_lines"])
def test_no_python_in_plans(spark, name):
    p = plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_figures_as_known_split_each_line_once(spark):
    df = queries.monthly_figures_as_known(spark, data_dir("sf0.001"))
    # a filter on parsed values below the projection that parses them would split the line again for each value
    assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_share_window_runs_after_aggregation(spark):
    df = queries.passenger_share(spark, data_dir("sf0.001"))
    p = plan(df)
    tree = p[: p.index("\n\n")]
    # the window sits above the final aggregate, so it only sees grouped rows
    assert tree.index("Window") < tree.rindex("HashAggregate")


def test_december_analysis_prunes_the_other_month(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh_plans", database="plans_db")
    from farebox.sources import read_table

    table = load_clean_table(wh, read_table(spark, data_dir("sf0.001"), "trips"))
    p = plan(analysis.special_day_speed(table))
    assert "PartitionFilters: [isnotnull(mnth" in p and "(mnth" in p and "= 12)" in p


def test_join_small_measures_before_broadcasting(spark):
    from farebox.operators import join_small
    from farebox.operators.joins import estimated_bytes

    big = spark.range(0, 5000, numPartitions=4).selectExpr("id % 50 AS k", "id")
    # one row per key, with an odd long name and a null name among them
    small = big.groupBy("k").agg(F.count(F.lit(1)).alias("n")).selectExpr(
        "k", "n", "CASE WHEN k = 7 THEN repeat('x', 300) WHEN k = 8 THEN NULL ELSE CAST(k AS STRING) END AS name"
    )
    assert estimated_bytes(small) >= 50 * (32 + 8 + 8 + 8) + 300
    broadcast = join_small(big, small, "k")
    assert "BroadcastHashJoin" in plan(broadcast)
    # above the bound the planner decides; with its own broadcast off, the join shuffles
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        shuffled = join_small(big, small, "k", max_broadcast_bytes=0)
        shuffled_plan = plan(shuffled)
        shuffled_rows = shuffled.collect()
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in shuffled_plan and "SortMergeJoin" in shuffled_plan
    assert sorted(broadcast.collect()) == sorted(shuffled_rows)
    assert broadcast.count() == 5000
