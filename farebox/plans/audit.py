"""Audit of the raw trips: row counts, out-of-period records and invalid values.

Single checks are ``violations`` (filter, count per vendor); the combined
audit and the vendor scorecard evaluate all checks in one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import double_text, round_half_up
from farebox.operators import (
    check_counts,
    count_by,
    count_rows,
    duplicate_groups,
    null_counts,
    out_of_list_values,
    value_counts,
    violations,
)
from farebox.plans.checks import DEFAULT, StudyParams, audit_checks
from farebox.schema import TRIP_COLUMNS


def raw_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` raw rows, all columns unchanged, to eyeball a load."""
    return raw.select(*TRIP_COLUMNS).limit(n)


def raw_count(raw: DataFrame) -> DataFrame:
    """Number of raw rows as ``n``."""
    return count_rows(raw, "n")


def trips_by_vendor(raw: DataFrame) -> DataFrame:
    """Raw rows per vendor id (NULL its own group)."""
    return count_by(raw, "vendorid").orderBy("vendorid")


def distinct_vendors(raw: DataFrame) -> DataFrame:
    """Vendor ids present in the raw trips."""
    return raw.select("vendorid").distinct().orderBy("vendorid")


def raw_passenger_counts(raw: DataFrame) -> DataFrame:
    """Raw rows per recorded passenger count, exposing zero, NULL and implausible sizes."""
    return count_by(raw, "passenger_count").orderBy("passenger_count")


def check_total(raw: DataFrame, check: str, params: StudyParams = DEFAULT) -> DataFrame:
    """Rows for which one audit check is TRUE, as a single count ``n``."""
    return count_rows(raw.where(audit_checks(params)[check]), "n")


def check_by_vendor(raw: DataFrame, check: str, params: StudyParams = DEFAULT) -> DataFrame:
    """Rows for which one audit check is TRUE, per vendor; vendors without any are absent."""
    return violations(raw, audit_checks(params)[check], "vendorid")


def audit_raw_trips(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """All sixteen audit checks per vendor in one pass, keeping the non-zero counts."""
    long = check_counts(raw, audit_checks(params), "vendorid")
    return long.where(F.col("n") > 0).select("check_name", "vendorid", "n")


def vendor_scorecard(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Every audit check plus ``any_check`` per vendor, with counts, group size and percentage.

    One scan of the raw trips; zero counts are kept so vendors compare side by side.
    """
    long = check_counts(raw, audit_checks(params), "vendorid", any_name="any_check")
    pct = round_half_up(F.lit(100.0) * F.col("n") / F.col("total"), 2)
    return long.select("vendorid", "check_name", "n", "total", pct.alias("pct"))


def time_coverage(raw: DataFrame, columns: tuple[str, ...] = ("tpep_pickup_datetime", "tpep_dropoff_datetime")) -> DataFrame:
    """Rows per calendar year and month of each timestamp column (NULLs left out).

    The scan is first reduced to the distinct year-month combinations of all
    columns, so only those few rows are unfolded per column.
    """
    parts = []
    for i, c in enumerate(columns):
        parts += [F.year(c).alias(f"__y{i}"), F.month(c).alias(f"__m{i}")]
    combos = raw.groupBy(*parts).agg(F.count(F.lit(1)).alias("__n"))
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__y{i}").alias("yr"), F.col(f"__m{i}").alias("mnth"))
        for i, c in enumerate(columns)
    ]
    return (
        combos.select("__n", F.inline(F.array(*pairs)))
        .where(F.col("yr").isNotNull())
        .groupBy("column_name", "yr", "mnth")
        .agg(F.sum("__n").cast("bigint").alias("n"))
        .orderBy("column_name", "yr", "mnth")
    )


def _code_text(column: str):
    if column in ("extra", "mta_tax", "improvement_surcharge"):
        return double_text
    return lambda c: c.cast("string")


def invalid_values(raw: DataFrame, params: StudyParams = DEFAULT) -> DataFrame:
    """Each non-NULL value outside its column's allowed list, with its row count."""
    allowed = {
        "vendorid": params.vendor_ids,
        "ratecodeid": params.rate_codes,
        "store_and_fwd_flag": params.store_flags,
        "payment_type": params.payment_types,
        "extra": params.extra_values,
        "mta_tax": params.mta_tax_values,
        "improvement_surcharge": params.surcharge_values,
    }
    out = out_of_list_values(raw, allowed, {c: _code_text(c) for c in allowed})
    return out.orderBy("column_name", "value")


CODED_COLUMNS = ("vendorid", "ratecodeid", "store_and_fwd_flag", "payment_type")


def labelled_code_counts(raw: DataFrame, code_lists: DataFrame, columns: tuple[str, ...] = CODED_COLUMNS) -> DataFrame:
    """Rows per code of each coded column with the code's readable label.

    Counts are computed on the raw trips first (a handful of rows per column),
    then joined to the code list on exact column name and code text.
    """
    counts = value_counts(raw, list(columns))
    labels = code_lists.select("column_name", "code", "label").dropDuplicates(["column_name", "code"])
    joined = counts.join(
        labels,
        (counts["column_name"] == labels["column_name"]) & (counts["value"] == labels["code"]),
        "left",
    )
    return joined.select(
        counts["column_name"], counts["value"].alias("code"), labels["label"], counts["n"]
    ).orderBy("column_name", "code")


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """Missing values per raw column, all seventeen in table order."""
    return null_counts(raw, list(TRIP_COLUMNS))


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows (NULL equal to NULL) delivered more than once, with their size."""
    return duplicate_groups(raw, list(TRIP_COLUMNS), "copies")

