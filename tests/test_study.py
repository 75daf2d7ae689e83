"""The end-to-end study runs every step in order and its tables agree with the single jobs."""

from __future__ import annotations

import os

import pytest

from farebox.plans import audit, cleaning, cube, files
from farebox.plans.study import ANALYSES, run_study
from farebox.sources import read_table
from farebox.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.oracle import normalise
from tests.test_plans import plan


def test_study_steps_and_counts(spark, scratch):
    src = data_dir("sf0.001")
    trips = read_table(spark, src, "trips")
    lines = read_table(spark, src, "trip_lines")
    wh = Warehouse(spark, os.path.join(scratch, "wh_study"), database="study_db")
    steps = [tuple(r) for r in run_study(spark, wh, trips, lines).collect()]
    names = [s[1] for s in steps]
    assert names == [
        "ingest_trip_files", "malformed_lines", "audit_raw_trips", "clean_and_load_trips", "rejected_trips",
        "analysis_cube", *ANALYSES,
    ]
    assert [s[0] for s in steps] == list(range(1, len(steps) + 1))
    n = {s[1]: s[3] for s in steps}
    assert n["ingest_trip_files"] == files.parse_trip_lines(lines).count()
    assert n["malformed_lines"] == files.malformed_lines(lines).count()
    assert n["audit_raw_trips"] == audit.audit_raw_trips(trips).count()
    clean = cleaning.clean_trips(trips)
    assert n["clean_and_load_trips"] == clean.count()
    assert n["rejected_trips"] == trips.count() - clean.count()
    # every stored analysis, projected from the stored cube, equals the stand-alone job on the cleaned raw rows
    for name, fn in ANALYSES.items():
        alone = fn(clean)
        stored = wh.table(name)
        assert stored.columns == alone.columns, name
        assert n[name] == alone.count(), name
        assert normalise([tuple(r) for r in stored.collect()]) == normalise([tuple(r) for r in alone.collect()]), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cube_projections_match_single_jobs(spark, folder):
    """Each analysis read off the one-scan cube gives the stand-alone job's columns, rows and row order."""
    clean = cleaning.clean_trips(read_table(spark, data_dir(folder), "trips"))
    groups = cube.analysis_cube(clean).cache()
    assert set(cube.FROM_CUBE) == set(ANALYSES)
    for name, fn in ANALYSES.items():
        alone, projected = fn(clean), cube.FROM_CUBE[name](groups)
        assert projected.columns == alone.columns, name
        a = [tuple(r) for r in alone.collect()]
        p = [tuple(r) for r in projected.collect()]
        assert normalise(p) == normalise(a), name
        if name != "passenger_tip_corr":
            assert normalise(p, 6) == normalise(a, 6) and [r[0] for r in p] == [r[0] for r in a], name
    groups.unpersist()


def test_cube_scans_the_clean_trips_once(spark):
    clean = cleaning.clean_trips(read_table(spark, data_dir("sf0.001"), "trips"))
    p = plan(cube.analysis_cube(clean))
    final = p[: p.index("\n\n")].split("== Initial Plan ==")[0]
    assert final.count("Scan parquet ") == 1
    scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "pulocationid" not in scan and "store_and_fwd_flag" not in scan
