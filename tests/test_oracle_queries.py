"""Every query with a reference statement matches DuckDB on the small, medium and odd tables."""

from __future__ import annotations

import pytest

from farebox import queries
from farebox.plans import analysis_sql as A
from farebox.plans import audit_sql as Q
from farebox.plans import cleaning_sql as C
from farebox.plans import files_sql as FS
from farebox.plans import fleet_sql as U
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = {
    "raw_count": (queries.raw_count, Q.RAW_COUNT),
    "trips_by_vendor": (queries.trips_by_vendor, Q.TRIPS_BY_VENDOR),
    "distinct_vendors": (queries.distinct_vendors, Q.DISTINCT_VENDORS),
    "raw_passenger_counts": (queries.raw_passenger_counts, Q.RAW_PASSENGER_COUNTS),
    "pickup_out_of_period": (queries.pickup_out_of_period, Q.PICKUP_OUT_OF_PERIOD),
    "dropoff_out_of_period": (queries.dropoff_out_of_period, Q.DROPOFF_OUT_OF_PERIOD),
    "pickup_out_of_period_by_vendor": (queries.pickup_out_of_period_by_vendor, Q.CHECK_BY_VENDOR["pickup_out_of_period"]),
    "dropoff_out_of_period_by_vendor": (queries.dropoff_out_of_period_by_vendor, Q.CHECK_BY_VENDOR["dropoff_out_of_period"]),
    "zero_passengers": (queries.zero_passengers, Q.CHECK_BY_VENDOR["zero_passengers"]),
    "negative_distance": (queries.negative_distance, Q.CHECK_BY_VENDOR["negative_distance"]),
    "zero_distance": (queries.zero_distance, Q.CHECK_BY_VENDOR["zero_distance"]),
    "invalid_rate_code": (queries.invalid_rate_code, Q.CHECK_BY_VENDOR["invalid_rate_code"]),
    "invalid_store_flag": (queries.invalid_store_flag, Q.CHECK_BY_VENDOR["invalid_store_flag"]),
    "invalid_payment_type": (queries.invalid_payment_type, Q.CHECK_BY_VENDOR["invalid_payment_type"]),
    "negative_fare": (queries.negative_fare, Q.CHECK_BY_VENDOR["negative_fare"]),
    "zero_fare": (queries.zero_fare, Q.CHECK_BY_VENDOR["zero_fare"]),
    "invalid_extra": (queries.invalid_extra, Q.CHECK_BY_VENDOR["invalid_extra"]),
    "invalid_mta_tax": (queries.invalid_mta_tax, Q.CHECK_BY_VENDOR["invalid_mta_tax"]),
    "invalid_surcharge": (queries.invalid_surcharge, Q.CHECK_BY_VENDOR["invalid_surcharge"]),
    "tip_without_card": (queries.tip_without_card, Q.CHECK_BY_VENDOR["tip_without_card"]),
    "negative_tolls": (queries.negative_tolls, Q.CHECK_BY_VENDOR["negative_tolls"]),
    "negative_total": (queries.negative_total, Q.CHECK_BY_VENDOR["negative_total"]),
    "audit_raw_trips": (queries.audit_raw_trips, Q.AUDIT_RAW_TRIPS),
    "vendor_scorecard": (queries.vendor_scorecard, Q.VENDOR_SCORECARD),
    "time_coverage": (queries.time_coverage, Q.TIME_COVERAGE),
    "invalid_values": (queries.invalid_values, Q.INVALID_VALUES),
    "labelled_code_counts": (queries.labelled_code_counts, Q.LABELLED_CODE_COUNTS),
    "null_counts": (queries.null_counts, Q.NULL_COUNTS),
    "duplicate_trip_rows": (queries.duplicate_trip_rows, Q.DUPLICATE_TRIP_ROWS),
    "rejection_summary": (queries.rejection_summary, C.REJECTION_SUMMARY),
    "raw_clean_reconciliation": (queries.raw_clean_reconciliation, C.RAW_CLEAN_RECONCILIATION),
    "vendor_daily_quality": (queries.vendor_daily_quality, C.VENDOR_DAILY_QUALITY),
    "clean_count": (queries.clean_count, C.CLEAN_COUNT),
    "monthly_avg_fare": (queries.monthly_avg_fare, A.MONTHLY_AVG_FARE),
    "passenger_distribution": (queries.passenger_distribution, A.PASSENGER_DISTRIBUTION),
    "passenger_share": (queries.passenger_share, A.PASSENGER_SHARE),
    "payment_share": (queries.payment_share, A.PAYMENT_SHARE),
    "avg_tip": (queries.avg_tip, A.AVG_TIP),
    "extra_charge_share": (queries.extra_charge_share, A.EXTRA_CHARGE_SHARE),
    "passenger_tip_corr": (queries.passenger_tip_corr, A.PASSENGER_TIP_CORR),
    "solo_vs_group_tip": (queries.solo_vs_group_tip, A.SOLO_VS_GROUP_TIP),
    "tip_bands": (queries.tip_bands, A.TIP_BANDS),
    "monthly_avg_speed": (queries.monthly_avg_speed, A.MONTHLY_AVG_SPEED),
    "special_day_speed": (queries.special_day_speed, A.SPECIAL_DAY_SPEED),
    "holiday_speed": (queries.holiday_speed, A.HOLIDAY_SPEED),
    "daily_speed": (queries.daily_speed, A.DAILY_SPEED),
    "vendor_monthly_summary": (queries.vendor_monthly_summary, A.VENDOR_MONTHLY_SUMMARY),
    "trips_by_pickup_zone": (queries.trips_by_pickup_zone, A.TRIPS_BY_PICKUP_ZONE),
    "hourly_speed_profile": (queries.hourly_speed_profile, A.HOURLY_SPEED_PROFILE),
    "zone_pair_trips": (queries.zone_pair_trips, A.ZONE_PAIR_TRIPS),
    "tip_linear_fit": (queries.tip_linear_fit, A.TIP_LINEAR_FIT),
    "speed_uplift": (queries.speed_uplift, A.SPEED_UPLIFT),
    "tip_quartiles": (queries.tip_quartiles, A.TIP_QUARTILES),
    "fare_per_mile_by_rate_code": (queries.fare_per_mile_by_rate_code, A.FARE_PER_MILE_BY_RATE_CODE),
    "airport_flat_fare": (queries.airport_flat_fare, A.AIRPORT_FLAT_FARE),
    "tip_rate_by_hour": (queries.tip_rate_by_hour, A.TIP_RATE_BY_HOUR),
    "trip_duration_profile": (queries.trip_duration_profile, A.TRIP_DURATION_PROFILE),
    "zone_net_flow": (queries.zone_net_flow, A.ZONE_NET_FLOW),
    "fare_quantiles_by_month": (queries.fare_quantiles_by_month, A.FARE_QUANTILES_BY_MONTH),
    "tip_mean_vs_median": (queries.tip_mean_vs_median, A.TIP_MEAN_VS_MEDIAN),
    "clean_and_load_trips": (queries.clean_and_load_trips, C.CLEAN_TRIPS),
    "clean_partition_counts": (queries.clean_partition_counts, C.CLEAN_PARTITION_COUNTS),
    "clean_slice_read": (queries.clean_slice_read, C.CLEAN_SLICE_DEC_VENDOR2),
    "rejected_trips": (queries.rejected_trips, C.REJECTED_TRIPS),
    "reload_resent_trips": (queries.reload_resent_trips, C.RELOAD_RESENT_TRIPS),
    "reload_impact": (queries.reload_impact, C.RELOAD_IMPACT),
    "ingest_trip_files": (queries.ingest_trip_files, FS.INGEST_TRIP_FILES),
    "malformed_lines": (queries.malformed_lines, FS.MALFORMED_LINES),
    "file_header_check": (queries.file_header_check, FS.FILE_HEADER_CHECK),
    "file_load_summary": (queries.file_load_summary, FS.FILE_LOAD_SUMMARY),
    "redelivered_file_changes": (queries.redelivered_file_changes, FS.REDELIVERED_FILE_CHANGES),
    "stream_ingest_trip_files": (queries.stream_ingest_trip_files, FS.INGEST_TRIP_FILES),
    "stream_hourly_pickups": (queries.stream_hourly_pickups, A.STREAM_HOURLY_PICKUPS),
    "stream_audit_counts": (queries.stream_audit_counts, Q.AUDIT_RAW_TRIPS),
    "stream_clean_load": (queries.stream_clean_load, C.CLEAN_TRIPS),
    "trips_in_progress": (queries.trips_in_progress, U.TRIPS_IN_PROGRESS),
    "shareable_solo_trips": (queries.shareable_solo_trips, U.SHAREABLE_SOLO_TRIPS),
    "fare_outliers_by_zone_pair": (queries.fare_outliers_by_zone_pair, U.FARE_OUTLIERS_BY_ZONE_PAIR),
    "load_delivered_files": (queries.load_delivered_files, FS.LOAD_DELIVERED_FILES),
    "monthly_figures_as_known": (queries.monthly_figures_as_known, FS.MONTHLY_FIGURES_AS_KNOWN),
    "stream_late_deliveries": (queries.stream_late_deliveries, FS.STREAM_LATE_DELIVERIES),
}

SCALES = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    src = data_dir(scale)
    assert_same_rows(fn(spark, src), src, sql)
