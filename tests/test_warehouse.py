"""The partitioned clean table: layout, codec, partial reloads by path and by name, reruns."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from farebox import queries
from farebox.plans import files
from farebox.plans.cleaning import clean_trips
from farebox.plans.checks import StudyParams
from farebox.plans.loading import current_clean_table, load_clean_table, load_new_clean_table, read_slice, reload_slices, rules_state
from farebox.sources import read_table
from farebox.sources.warehouse import Warehouse
from tests.conftest import data_dir


def counts(df):
    return {(r["mnth"], r["vendorid"]): r["n"] for r in df.groupBy("mnth", "vendorid").agg(F.count("*").alias("n")).collect()}


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, data_dir("sf0.001"), "trips")


@pytest.fixture(scope="module")
def resend(spark):
    return read_table(spark, data_dir("sf0.001"), "trip_resend")


def test_layout_codec_and_catalog(spark, scratch, raw):
    wh = Warehouse(spark, os.path.join(scratch, "wh_layout"), database="layout_db")
    table = load_clean_table(wh, raw)
    assert table.columns[-2:] == ["mnth", "vendorid"]
    assert spark.catalog.tableExists("layout_db.clean_trips")
    found = glob.glob(os.path.join(wh.path("clean_trips"), "mnth=*", "vendorid=*", "*.orc"))
    assert found and all("snappy" in os.path.basename(f) for f in found)
    assert counts(table) == counts(clean_trips(raw))
    # a rerun leaves the same rows, none doubled
    assert counts(load_clean_table(wh, raw)) == counts(clean_trips(raw))


@pytest.mark.parametrize("by_name", [True, False])
def test_reload_replaces_only_filled_partitions(spark, scratch, raw, resend, by_name):
    wh = Warehouse(spark, os.path.join(scratch, f"wh_reload_{by_name}"), database=f"reload_db_{int(by_name)}")
    before = counts(load_clean_table(wh, raw))
    filled = counts(clean_trips(resend))
    after = counts(reload_slices(wh, resend, by_name=by_name))
    for key, n in before.items():
        assert after.get(key) == (filled[key] if key in filled else n)
    for key, n in filled.items():
        assert after[key] == n
    # rerunning the reload gives the same table
    assert counts(reload_slices(wh, resend, by_name=by_name)) == after


def test_slice_read_prunes_partitions(spark, scratch, raw):
    wh = Warehouse(spark, os.path.join(scratch, "wh_slice"), database="slice_db")
    load_clean_table(wh, raw)
    dec2 = read_slice(wh, 12, 2)
    plan = dec2._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(mnth" in plan
    expected = clean_trips(raw).where("mnth = 12 AND vendorid = 2")
    assert dec2.count() == expected.count()
    assert read_slice(wh, 12, None).count() == clean_trips(raw).where("mnth = 12 AND vendorid IS NULL").count()
    assert read_slice(wh, 7, 9).count() == 0


@pytest.mark.parametrize("rebalance", [True, False])
def test_files_follow_the_data_not_the_tasks(spark, scratch, raw, rebalance):
    wh = Warehouse(spark, os.path.join(scratch, f"wh_rebalance_{rebalance}"), database=f"rebalance_db_{int(rebalance)}")
    table = load_clean_table(wh, raw.repartition(12), rebalance=rebalance)
    assert counts(table) == counts(clean_trips(raw))
    found = glob.glob(os.path.join(wh.path("clean_trips"), "mnth=*", "vendorid=*", "*.orc"))
    assert (len(found) == len(counts(table))) == rebalance


def copy_of(spark, source, folder, condition="true"):
    for name in ("trips", "trip_resend"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).where(condition).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_inputs_have_tables_of_their_own(spark, raw):
    first = queries.clean_and_load_trips(spark, data_dir("sf0.001"))
    before = first.count()
    assert queries.clean_and_load_trips(spark, data_dir("odd")).count() != before
    assert first.count() == before == clean_trips(raw).count()


def test_a_reload_starts_from_a_clean_base(spark, scratch):
    """A second, different re-send leaves nothing of the first."""
    folder = copy_of(spark, data_dir("sf0.001"), os.path.join(scratch, "resends"))
    queries.reload_resent_trips(spark, folder).count()
    copy_of(spark, data_dir("sf0.001"), folder, "vendorid = 2")
    after = counts(queries.reload_resent_trips(spark, folder))
    told = {(r.mnth, r.vendorid): r for r in queries.reload_impact(spark, folder).collect()}
    assert after == {key: r.rows_after for key, r in told.items()}
    assert all(r.replaced or r.rows_before == r.rows_after for r in told.values())


def test_an_unchanged_table_is_written_once(spark, scratch):
    folder = copy_of(spark, data_dir("sf0.001"), os.path.join(scratch, "slices"))
    first = queries.clean_slice_read(spark, folder)
    before = first.inputFiles()
    queries.clean_and_load_trips(spark, folder)
    assert queries.clean_slice_read(spark, folder).inputFiles() == before
    assert first.count() > 0
    copy_of(spark, data_dir("sf0.001"), folder, "passenger_count = 1")
    assert {r.passenger_count for r in queries.clean_slice_read(spark, folder).collect()} == {1}


def test_every_load_writes_new_files_and_leaves_earlier_results(spark, raw):
    folder = data_dir("sf0.001")
    first = queries.clean_and_load_trips(spark, folder)
    held, rows = first.inputFiles(), len(first.collect())
    second = queries.clean_and_load_trips(spark, folder)
    assert held and not set(held) & set(second.inputFiles())
    queries.trip_study_end_to_end(spark, folder).collect()
    assert len(first.collect()) == len(second.collect()) == rows == clean_trips(raw).count()


def test_changed_rules_load_again(spark, scratch, raw):
    wh = Warehouse(spark, os.path.join(scratch, "wh_rules"), database="rules_db")
    path = os.path.join(data_dir("sf0.001"), "trips.parquet")
    november = StudyParams(period_end="2017-12-01 00:00:00")
    assert rules_state() == rules_state() != rules_state(november)
    assert counts(current_clean_table(wh, raw, path)) == counts(clean_trips(raw))
    assert counts(current_clean_table(wh, raw, path, params=november)) == counts(clean_trips(raw, november))


def test_a_load_replaces_only_the_partitions_it_fills(spark, scratch, raw):
    wh = Warehouse(spark, os.path.join(scratch, "wh_swap"), database="swap_db")
    first = load_new_clean_table(wh, raw)
    before = counts(first)
    december = load_new_clean_table(wh, raw.where("month(tpep_pickup_datetime) = 12 and passenger_count = 1"))
    after = counts(wh.table("clean_trips"))
    assert {m for m, _ in counts(december)} == {12} and (12, None) in before
    assert after == before | counts(december) != before
    assert counts(first) == before
    assert wh.unused_loads("clean_trips", ["mnth", "vendorid"]) == []
    again = load_new_clean_table(wh, raw)
    assert counts(wh.table("clean_trips")) == counts(again) == before
    assert len(wh.unused_loads("clean_trips", ["mnth", "vendorid"])) == 2
    # loads by path follow on
    assert counts(load_clean_table(wh, raw.where("passenger_count = 1"))) == before | counts(clean_trips(raw.where("passenger_count = 1")))
    assert read_slice(wh, 12, 2).count() == clean_trips(raw.where("passenger_count = 1")).where("mnth = 12 and vendorid = 2").count()
    assert counts(load_clean_table(wh, raw.where("vendorid = 2"), keep_others=False)) == counts(clean_trips(raw.where("vendorid = 2")))


def test_an_ingest_leaves_earlier_results(spark):
    first = queries.ingest_trip_files(spark, data_dir("sf0.001"))
    rows = first.count()
    assert queries.ingest_trip_files(spark, data_dir("sf0.001")).count() == rows == len(first.collect())


def test_delivered_files_are_loaded_or_rejected_line_by_line(spark):
    report = queries.load_delivered_files(spark, data_dir("sf0.001"))
    loaded, rejected = report.agg(F.sum("loaded_rows"), F.sum("rejected_rows")).first()
    wh = queries.study_warehouse(spark, data_dir("sf0.001"))
    parsed = files.parse_trip_lines(queries.trip_lines(spark, data_dir("sf0.001")))
    assert counts(wh.table("clean_delivered_trips")) == counts(clean_trips(parsed))
    kept = wh.table("rejected_lines")
    assert kept.columns[:2] == ["file_name", "line_no"] and kept.select("file_name", "line_no").distinct().count() == kept.count() == rejected
    again = queries.load_delivered_files(spark, data_dir("sf0.001"))
    assert sorted(again.collect()) == sorted(report.collect())
    assert wh.table("clean_delivered_trips").count() == loaded
