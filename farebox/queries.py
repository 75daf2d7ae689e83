"""One function per named query of the trip study.

Each takes a ``SparkSession`` and the folder holding the input tables
(``trips``, ``trip_resend``, ``trip_lines``, ``code_lists`` as Parquet) and
returns a DataFrame. They are thin compositions of ``farebox.plans`` over
``farebox.sources``; the plans take DataFrames, so the same logic runs over
the clean table, a cleaned raw DataFrame or a stream.

Analyses of clean trips read the raw trips and apply the load rules in the
same scan (the rules become Parquet pushed filters). The end-to-end study in
``farebox.plans.study`` instead materialises the clean table once and runs
every analysis against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import analysis, audit, cleaning, files, fleet, ingest, known_figures, loading, study
from farebox.sources import read_table
from farebox.sources.tables import table_path
from farebox.sources.warehouse import Warehouse
from farebox.sources.workspace import join_path, stream_checkpoint, study_database, study_root
from farebox.schema import CLEAN_SCHEMA, TRIP_COLUMNS
from farebox.streaming import aggregates, clean_load, deliveries
from farebox.streaming.sources import stream_table


def raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw trip records."""
    return read_table(spark, source_dir, "trips")


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips passing every load rule, in the clean layout."""
    return cleaning.clean_trips(raw_trips(spark, source_dir))


# ---------------------------------------------------------------- raw audit


def raw_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ``n`` raw rows, all columns unchanged, to eyeball a load."""
    return audit.raw_preview(raw_trips(spark, source_dir))


def raw_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of raw rows as ``n``."""
    return audit.raw_count(raw_trips(spark, source_dir))


def trips_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per vendor id (NULL its own group)."""
    return audit.trips_by_vendor(raw_trips(spark, source_dir))


def pickup_out_of_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose pickup falls outside November and December 2017."""
    return audit.check_total(raw_trips(spark, source_dir), "pickup_out_of_period")


def dropoff_out_of_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose dropoff falls outside November and December 2017 (audit bound ends on 1 January)."""
    return audit.check_total(raw_trips(spark, source_dir), "dropoff_out_of_period")


def pickup_out_of_period_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-period pickups per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "pickup_out_of_period")


def dropoff_out_of_period_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-period dropoffs per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "dropoff_out_of_period")


def distinct_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor ids present in the raw trips."""
    return audit.distinct_vendors(raw_trips(spark, source_dir))


def raw_passenger_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per recorded passenger count, exposing zero, NULL and implausible sizes."""
    return audit.raw_passenger_counts(raw_trips(spark, source_dir))


def zero_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with zero passengers, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "zero_passengers")


def negative_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with a negative distance, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "negative_distance")


def zero_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with a zero distance, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "zero_distance")


def invalid_rate_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose rate code is outside the six documented codes, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "invalid_rate_code")


def invalid_store_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose store-and-forward flag is not exactly Y or N, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "invalid_store_flag")


def invalid_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose payment type is outside the six documented codes, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "invalid_payment_type")


def negative_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with a negative fare, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "negative_fare")


def zero_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with a zero fare, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "zero_fare")


def invalid_extra(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose extra charge is not 0, 0.50 or 1.00, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "invalid_extra")


def invalid_mta_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose MTA tax is not 0 or 0.50, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "invalid_mta_tax")


def invalid_surcharge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose improvement surcharge is not 0 or 0.30, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "invalid_surcharge")


def tip_without_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips tipped although not paid by card, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "tip_without_card")


def negative_tolls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with negative tolls, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "negative_tolls")


def negative_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips with a negative total amount, per vendor."""
    return audit.check_by_vendor(raw_trips(spark, source_dir), "negative_total")


def audit_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sixteen audit checks per vendor in one pass, keeping the non-zero counts."""
    return audit.audit_raw_trips(raw_trips(spark, source_dir))


def vendor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audit check plus ``any_check`` per vendor, with counts, group size and percentage."""
    return audit.vendor_scorecard(raw_trips(spark, source_dir))


def time_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per calendar year and month of each timestamp column (NULLs left out)."""
    return audit.time_coverage(raw_trips(spark, source_dir))


def invalid_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-NULL value outside its column's allowed list, with its row count."""
    return audit.invalid_values(raw_trips(spark, source_dir))


def labelled_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per code of each coded column with the code's readable label."""
    return audit.labelled_code_counts(raw_trips(spark, source_dir), read_table(spark, source_dir, "code_lists"))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per raw column, all seventeen in table order."""
    return audit.raw_null_counts(raw_trips(spark, source_dir))


def duplicate_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical raw rows (NULL equal to NULL) delivered more than once, with their size."""
    return audit.duplicate_trip_rows(raw_trips(spark, source_dir))


# ------------------------------------------------------------------ cleaning


def rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load rule, in order: rows failing it and rows for which it is the first failure."""
    return cleaning.rejection_summary(raw_trips(spark, source_dir))


def raw_clean_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: raw rows, clean rows and rejected rows, where raw = clean + rejected."""
    return cleaning.reconciliation(raw_trips(spark, source_dir))


def vendor_daily_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor and pickup date: raw rows, rows the load rejects, their share and the leading first failure."""
    return cleaning.vendor_daily_quality(raw_trips(spark, source_dir))


def clean_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the clean table as ``total_rec``."""
    return analysis.clean_count(clean_trips(spark, source_dir))


# ----------------------------------------------------------------- analyses


def monthly_avg_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean total amount and mean fare per month, to 2 places."""
    return analysis.monthly_avg_fare(clean_trips(spark, source_dir))


def passenger_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per party size, largest group first."""
    return analysis.passenger_distribution(clean_trips(spark, source_dir))


def passenger_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each party size's percentage of all clean trips, every group included."""
    return analysis.passenger_share(clean_trips(spark, source_dir))


def payment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment type's percentage of all clean trips."""
    return analysis.payment_share(clean_trips(spark, source_dir))


def avg_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean tip over all clean trips, cash trips (tip 0) included, to 2 places."""
    return analysis.avg_tip(clean_trips(spark, source_dir))


def tip_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """25th, 50th and 75th percentile of the tip, each an occurring tip value."""
    return analysis.tip_quartiles(clean_trips(spark, source_dir))


def extra_charge_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of all clean trips with (1) and without (0) an extra charge."""
    return analysis.extra_charge_share(clean_trips(spark, source_dir))


def passenger_tip_corr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of party size and tip, to 2 places; NULL when undefined."""
    return analysis.passenger_tip_corr(clean_trips(spark, source_dir))


def solo_vs_group_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean tip of solo riders (1) against all other parties (0), to 2 places."""
    return analysis.solo_vs_group_tip(clean_trips(spark, source_dir))


def tip_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and share of all clean trips in each tip band."""
    return analysis.tip_bands(clean_trips(spark, source_dir))


def monthly_avg_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean per-trip speed per month (not total distance over total time), to 2 places."""
    return analysis.monthly_avg_speed(clean_trips(spark, source_dir))


def special_day_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean speed on Christmas Day, on New Year's Eve and over all of December, to 3 places."""
    return analysis.special_day_speed(clean_trips(spark, source_dir))


def holiday_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean speed on the holidays (1) against all other days (0), to 2 places."""
    return analysis.holiday_speed(clean_trips(spark, source_dir))


def daily_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup date: trips, mean per-trip speed and mean fare."""
    return analysis.daily_speed(clean_trips(spark, source_dir))


def vendor_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and vendor: trips and mean fare, total, tip and speed."""
    return analysis.vendor_monthly_summary(clean_trips(spark, source_dir))


def fare_quantiles_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare percentiles per month, each an occurring fare (exact unless ``accuracy`` asks for the sketch)."""
    return analysis.fare_quantiles_by_month(clean_trips(spark, source_dir))


def trips_by_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone: trips, unrounded share of all clean trips, mean fare and tip."""
    return analysis.trips_by_pickup_zone(clean_trips(spark, source_dir))


def hourly_speed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per weekday/weekend and pickup hour: trips, mean speed and mean distance."""
    return analysis.hourly_speed_profile(clean_trips(spark, source_dir))


def zone_pair_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup-dropoff zone pair: trips, mean speed and mean total."""
    return analysis.zone_pair_trips(clean_trips(spark, source_dir))


def tip_linear_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of tip on fare and party size over clean card trips."""
    return analysis.tip_linear_fit(clean_trips(spark, source_dir))


def tip_mean_vs_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean tip against its quartiles, and the skewness of the tip distribution."""
    return analysis.tip_mean_vs_median(clean_trips(spark, source_dir))


def speed_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean speed per group less the baseline group's: December against November, holidays against other days."""
    return analysis.speed_uplift(clean_trips(spark, source_dir))


# ------------------------------------------------------- loads and reloads

RELOAD_TABLE = "clean_trips_reloaded"


def study_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The study's tables for this input folder, under the session's warehouse."""
    return Warehouse(spark, study_root(spark, source_dir), study_database(source_dir))


def clean_and_load_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw trips into new files of the partitioned ORC table and return the table."""
    return loading.load_new_clean_table(study_warehouse(spark, source_dir), raw_trips(spark, source_dir))


def clean_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in each month-vendor partition of the clean table."""
    return loading.partition_counts(clean_trips(spark, source_dir))


def clean_slice_read(spark: SparkSession, source_dir: str, mnth: int = 12, vendorid: int | None = 2) -> DataFrame:
    """Load a clean table for slices, unless it is up to date, and read one month-vendor partition of it (default December, vendor 2)."""
    wh = study_warehouse(spark, source_dir)
    loading.current_clean_table(wh, raw_trips(spark, source_dir), table_path(source_dir, "trips"))
    return loading.read_slice(wh, mnth, vendorid, loading.SLICED_TABLE)


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw trips the load drops, with first failed rule and failure count, to the quarantine table."""
    wh = study_warehouse(spark, source_dir)
    return loading.quarantine_rejects(wh, raw_trips(spark, source_dir))


def reload_resent_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the clean table from trips, then replace the month-vendor partitions the re-sent batch fills."""
    wh = study_warehouse(spark, source_dir)
    loading.load_clean_table(wh, raw_trips(spark, source_dir), RELOAD_TABLE, keep_others=False)
    return loading.reload_slices(wh, read_table(spark, source_dir, "trip_resend"), RELOAD_TABLE)


def reload_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month-vendor partition: clean rows before and after the reload, and whether it was replaced."""
    resend = cleaning.clean_trips(read_table(spark, source_dir, "trip_resend"))
    return loading.reload_impact(clean_trips(spark, source_dir), resend)


# ---------------------------------------------------------- delivered files


def trip_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered trip files, one row per line."""
    return read_table(spark, source_dir, "trip_lines")


def ingest_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the latest delivery of every trip file into the raw trip table and register it."""
    wh = study_warehouse(spark, source_dir)
    return ingest.ingest_files(wh, trip_lines(spark, source_dir)).table


def load_delivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the latest deliveries to a clean table of their own; per file, the data lines loaded and rejected."""
    return ingest.load_deliveries(study_warehouse(spark, source_dir), trip_lines(spark, source_dir))


def malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the delivered data lines that do not fit the 17-field layout, with the reason, to their own table."""
    wh = study_warehouse(spark, source_dir)
    return ingest.quarantine_malformed(wh, trip_lines(spark, source_dir))


def file_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: number of header names and whether they are the expected columns in order."""
    return files.header_check(trip_lines(spark, source_dir))


def file_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file name: latest delivery time, number of deliveries, data and malformed lines, pickup range."""
    return files.load_summary(trip_lines(spark, source_dir))


def redelivered_file_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For files delivered twice or more: lines kept, changed, added and removed by the latest delivery."""
    return files.redelivery_changes(trip_lines(spark, source_dir))


# ---------------------------------------------------------------- streaming


def _stream_paths(spark: SparkSession, source_dir: str, job: str) -> tuple[str, str]:
    out = join_path(study_root(spark, source_dir), "streams", job)
    return out, stream_checkpoint(spark, source_dir, job, out)


def stream_clean_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw trips through the load rules into the partitioned clean table (exactly-once file sink)."""
    out, ck = _stream_paths(spark, source_dir, "clean_trips")
    q = clean_load.start_clean_load(stream_table(spark, source_dir, "trips"), out, ck)
    q.awaitTermination()
    return spark.read.schema(CLEAN_SCHEMA).orc(out)


def stream_audit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the per-vendor audit counts current while raw trips stream in."""
    out, ck = _stream_paths(spark, source_dir, "audit_counts")
    aggregates.start_audit_counts(stream_table(spark, source_dir, "trips"), out, ck).awaitTermination()
    return aggregates.current_result(spark, out)


def stream_hourly_pickups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep hourly counts and fare sums of clean trips current while trips stream in out of order."""
    out, ck = _stream_paths(spark, source_dir, "hourly_pickups")
    aggregates.start_hourly_pickups(stream_table(spark, source_dir, "trips"), out, ck).awaitTermination()
    return aggregates.current_result(spark, out).orderBy("hour_start")


def stream_ingest_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream delivered files into the raw trip table, a newer delivery replacing a file's rows."""
    out, ck = _stream_paths(spark, source_dir, "raw_from_files")
    deliveries.start_delivery_load(stream_table(spark, source_dir, "trip_lines"), out, ck).awaitTermination()
    return deliveries.current_rows(spark, out).select(*TRIP_COLUMNS)


def stream_late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream delivered files and count trips delivered on time and late per month and vendor."""
    out, ck = _stream_paths(spark, source_dir, "late_deliveries")
    lines = stream_table(spark, source_dir, "trip_lines")
    deliveries.start_delivery_load(lines, out, ck, columns=deliveries.LATENESS_COLUMNS).awaitTermination()
    return deliveries.lateness_totals(spark, out)


def trip_study_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, audit, cleaning load and the fourteen analyses, in order; one row per step."""
    wh = study_warehouse(spark, source_dir)
    trips, lines = raw_trips(spark, source_dir), trip_lines(spark, source_dir)
    return study.run_study(spark, wh, trips, lines)


def fare_per_mile_by_rate_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rate code, over clean trips with a positive distance: trips, mean fare per mile and overall fare per mile."""
    return analysis.fare_per_mile_by_rate_code(clean_trips(spark, source_dir))


def airport_flat_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean airport flat-rate trips per month and vendor, and how many were charged another fare."""
    return analysis.airport_flat_fare(clean_trips(spark, source_dir))


def tip_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean tip as a percentage of the fare for card trips with a positive fare, by day kind and pickup hour."""
    return analysis.tip_rate_by_hour(clean_trips(spark, source_dir))


def trip_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean trips per month and wall-clock duration band, with the band's unrounded share of the month."""
    return analysis.trip_duration_profile(clean_trips(spark, source_dir))


def zone_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone and calendar date: clean pickups, dropoffs and their difference (where cabs accumulate)."""
    return analysis.zone_net_flow(clean_trips(spark, source_dir))


# -------------------------------------------------------- use of the fleet


def trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clock hour: the most clean trips under way at one instant, and their average number."""
    return fleet.trips_in_progress(clean_trips(spark, source_dir))


def shareable_solo_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone pair: clean solo trips and the rides saved if two that start within ten minutes shared a cab."""
    return fleet.shareable_solo_trips(raw_trips(spark, source_dir))


def fare_outliers_by_zone_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean standard-rate trips whose fare per mile is unusual for their own zone pair."""
    return fleet.fare_outliers_by_zone_pair(clean_trips(spark, source_dir))


def trip_duration_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean December trip with its duration and the one that November's trips lead to expect."""
    return fleet.trip_duration_estimates(clean_trips(spark, source_dir))


def monthly_figures_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date and pickup month: trips, mean total and mean fare of the files delivered until then."""
    return known_figures.monthly_figures_as_known(trip_lines(spark, source_dir))
