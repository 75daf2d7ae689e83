"""Delivered-file parsing: leading lines, malformed fields, headers, redeliveries and real text files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farebox.plans import files
from farebox.schema import LINE_SCHEMA, TRIP_COLUMNS
from farebox.plans.ingest import ingest_files
from farebox.plans.known_figures import monthly_figures_as_known
from farebox.sources.delimited import read_lines, read_trip_csv
from farebox.sources.warehouse import Warehouse

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID," \
         "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount," \
         "tolls_amount,improvement_surcharge,total_amount"
GOOD = "1,2017-11-07 20:47:09,2017-11-07 20:59:50,1,2.8,1,N,170,236,1,14.00,0.50,0.50,2.91,0.00,0.30,18.21"
T1 = dt.datetime(2017, 12, 1, 3, 0, 0)
T2 = dt.datetime(2017, 12, 3, 9, 0, 0)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def delivery(name, at, texts):
    return [(name, i + 1, t, at) for i, t in enumerate(texts)]


def test_two_leading_lines_skipped_per_file(spark):
    rows = delivery("a.csv", T1, [HEADER, "", GOOD, GOOD]) + delivery("b.csv", T1, [HEADER, GOOD, GOOD])
    parsed = files.parse_trip_lines(lines_df(spark, rows))
    # b.csv has no blank second line, so its first data row is skipped as line 2
    assert parsed.count() == 3


def test_malformed_fields_become_null_without_failing(spark):
    # Made-up dirty lines: letters in an int, a short row, a long row, a quoted flag,
    # \N and empty fields, a dollar sign, a bad timestamp and a carriage return.
    texts = [
        HEADER, "",
        "1,2017-11-07 20:47:09,2017-11-07 20:59:50,one,2.8,1,N,170,236,1,14.00,0.50,0.50,2.91,0.00,0.30,18.21",
        "1,2017-11-07 20:47:09,2017-11-07 20:59:50,1,2.8",
        GOOD + ",,0.3",
        "1,2017-11-07 20:47:09,2017-11-07 20:59:50,1,2.8,1,\"N\",170,236,1,14.00,0.50,0.50,2.91,0.00,0.30,18.21",
        "\\N,2017-11-07 20:47:09,,1,2.8,1,N,170,236,1,14.00$,0.50,0.50,2.91,0.00,0.30,18.21",
        "1,2017-13-45 99:00:00,2017-11-07 20:59:50,1,2.8,1,N,170,236,1,14.00,0.50,0.50,2.91,0.00,0.30,18.21",
        GOOD + "\r",
        "#" * 3000,
    ]
    df = lines_df(spark, delivery("f.csv", T1, texts))
    parsed = files.parse_trip_lines(df).collect()
    assert len(parsed) == 8
    assert parsed[0]["passenger_count"] is None and parsed[0]["trip_distance"] == 2.8
    assert parsed[1]["ratecodeid"] is None and parsed[1]["total_amount"] is None
    assert parsed[2]["total_amount"] == 18.21
    assert parsed[3]["store_and_fwd_flag"] == '"N"'
    assert parsed[4]["vendorid"] is None and parsed[4]["tpep_dropoff_datetime"] is None
    assert parsed[4]["fare_amount"] is None
    assert parsed[5]["tpep_pickup_datetime"] is None
    assert parsed[6]["total_amount"] == 18.21
    assert all(parsed[7][c] is None for c in TRIP_COLUMNS)

    reasons = {r["line_no"]: r["reason"] for r in files.malformed_lines(df).collect()}
    assert reasons == {3: "bad_value", 4: "too_few_fields", 5: "too_many_fields", 7: "bad_value",
                       8: "bad_value", 10: "too_few_fields"}


def test_latest_delivery_replaces_earlier(spark):
    rows = delivery("a.csv", T1, [HEADER, "", GOOD, GOOD, GOOD]) + delivery("a.csv", T2, [HEADER, "", GOOD])
    df = lines_df(spark, rows)
    assert files.parse_trip_lines(df).count() == 1
    summary = files.load_summary(df).collect()[0]
    assert (summary["delivered_at"], summary["deliveries"], summary["data_lines"]) == (T2, 2, 1)


def test_header_check(spark):
    rows = (
        delivery("ok.csv", T1, [HEADER.lower().replace(",", " , ") + "\r", "", GOOD])
        + delivery("bad.csv", T1, ["a,b,c", "", GOOD])
        + [("nohdr.csv", 3, GOOD, T1)]
    )
    got = {r["file_name"]: (r["n_fields"], r["header_ok"]) for r in files.header_check(lines_df(spark, rows)).collect()}
    assert got == {"ok.csv": (17, True), "bad.csv": (3, False), "nohdr.csv": (0, False)}


def test_redelivery_changes(spark):
    rows = (
        delivery("a.csv", T1, [HEADER, "", GOOD, GOOD, GOOD])
        + delivery("a.csv", T2, [HEADER, "", GOOD, GOOD.replace("14.00", "15.00")])
        + delivery("b.csv", T1, [HEADER, "", GOOD])
    )
    got = [tuple(r) for r in files.redelivery_changes(lines_df(spark, rows)).collect()]
    assert got == [("a.csv", T1, T2, 3, 1, 0, 1)]


def _write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_text_files_skip_per_file_not_per_split(spark, scratch):
    folder = os.path.join(scratch, "split_files")
    for k in range(3):
        _write_text(folder, f"part{k}.csv", [HEADER, ""] + [GOOD] * 3000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        numbered = read_lines(spark, folder)
        assert numbered.rdd.getNumPartitions() > 3
        assert read_trip_csv(spark, folder).count() == 9000
        per_file = numbered.groupBy("file_name").agg(F.min("line_no"), F.max("line_no"), F.count("*")).collect()
        assert sorted(tuple(r)[1:] for r in per_file) == [(1, 3002, 3002)] * 3
        assert numbered.where("line_no = 1").select("line").distinct().collect()[0][0] == HEADER
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_text_file_header_only_layouts(spark, scratch):
    folder = os.path.join(scratch, "header_only")
    _write_text(folder, "x.csv", [HEADER, GOOD, GOOD])
    assert read_trip_csv(spark, folder, 2).count() == 1
    assert read_trip_csv(spark, folder, 1).count() == 2


def test_line_numbers_hold_when_files_are_split_differently(spark, scratch):
    folder = os.path.join(scratch, "resplit")
    for k in range(3):
        _write_text(folder, f"part{k}.csv", [HEADER, ""] + [GOOD] * 2000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    numbered = read_lines(spark, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        assert numbered.agg(F.min("line_no"), F.max("line_no"), F.count("*")).first() == (1, 2002, 6006)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_a_field_with_a_carriage_return_does_not_parse(spark):
    df = lines_df(spark, delivery("a.csv", T1, [HEADER, "", GOOD + "\r\r"]))
    assert files.parse_trip_lines(df).first()["total_amount"] is None
    assert files.malformed_lines(df).first()["reason"] == "bad_value"


def test_ingest_reports_unexpected_headers_before_loading(spark, scratch):
    rows = delivery("ok.csv", T1, [HEADER, "", GOOD]) + delivery("bad.csv", T1, ["a,b", "", GOOD])
    wh = Warehouse(spark, os.path.join(scratch, "wh_headers"), database="headers_db")
    report = ingest_files(wh, lines_df(spark, rows))
    assert [(r.file_name, r.n_fields) for r in report.bad_headers] == [("bad.csv", 2)]
    assert report.rows == len(report.preview) == 2


def test_ingest_stores_and_counts_all_unexpected_headers(spark, scratch):
    rows = [line for i in range(103) for line in delivery(f"bad{i:03}.csv", T1, ["a,b", "", GOOD])]
    wh = Warehouse(spark, os.path.join(scratch, "wh_many_headers"), database="many_headers_db")
    report = ingest_files(wh, lines_df(spark, rows))
    assert report.n_bad_headers == wh.table("unexpected_headers").count() == 103
    assert [r.file_name for r in report.bad_headers] == [f"bad{i:03}.csv" for i in range(100)]


def test_figures_as_known_with_repeated_rows_and_missing_names_and_times(spark):
    # Made-up deliveries: a repeated trip, a rejected one, a missing line, name and time, and files without any trip.
    day = lambda d: dt.datetime(2017, 12, d, 23, 59, 59)
    december, rejected = GOOD.replace("2017-11-07", "2017-12-01"), GOOD.replace(",18.21", ",-1")
    rows = (
        delivery("a.csv", day(1), [HEADER, "", GOOD, GOOD, rejected, None])
        + delivery(None, day(2), [HEADER, "", GOOD])
        + delivery("b.csv", None, [HEADER, "", GOOD])
        + delivery("a.csv", day(3), [HEADER, "", GOOD.replace("18.21", "20"), december])
        + delivery("c.csv", day(4), [HEADER])
        + delivery("a.csv", day(5), [HEADER, "", rejected])
    )
    known = [(r.known_on.day, *r[1:]) for r in monthly_figures_as_known(lines_df(spark, rows)).collect()]
    assert known == [
        (1, 11, 2, 18.21, 14.0),
        (2, 11, 2, 18.21, 14.0),
        (3, 11, 1, 20.0, 14.0),
        (3, 12, 1, 18.21, 14.0),
        (4, 11, 1, 20.0, 14.0),
        (4, 12, 1, 18.21, 14.0),
    ]
