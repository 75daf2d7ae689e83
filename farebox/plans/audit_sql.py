"""Reference SQL (DuckDB dialect) for the raw-trip audits, over a view named ``trips``.

Tests run these statements in DuckDB over the same Parquet tables and compare
the rows with the Spark results. ``count(*) FILTER`` is used instead of
``count_if`` because DuckDB's ``count_if`` returns NULL over only NULLs.
"""

PERIOD_START = "TIMESTAMP '2017-11-01 00:00:00'"
PERIOD_END = "TIMESTAMP '2018-01-01 00:00:00'"

PICKUP_OUT = f"(tpep_pickup_datetime < {PERIOD_START} OR tpep_pickup_datetime >= {PERIOD_END})"
DROPOFF_OUT = f"(tpep_dropoff_datetime < {PERIOD_START} OR tpep_dropoff_datetime >= {PERIOD_END})"

# The sixteen audit predicates, in report order.
AUDIT_PREDICATES = {
    "pickup_out_of_period": PICKUP_OUT,
    "dropoff_out_of_period": DROPOFF_OUT,
    "zero_passengers": "passenger_count = 0",
    "negative_distance": "trip_distance < 0",
    "zero_distance": "trip_distance = 0",
    "invalid_rate_code": "ratecodeid NOT IN (1, 2, 3, 4, 5, 6)",
    "invalid_store_flag": "store_and_fwd_flag NOT IN ('Y', 'N')",
    "invalid_payment_type": "payment_type NOT IN (1, 2, 3, 4, 5, 6)",
    "negative_fare": "fare_amount < 0",
    "zero_fare": "fare_amount = 0",
    "invalid_extra": "extra NOT IN (0, 0.5, 1)",
    "invalid_mta_tax": "mta_tax NOT IN (0, 0.5)",
    "invalid_surcharge": "improvement_surcharge NOT IN (0, 0.3)",
    "tip_without_card": "payment_type <> 1 AND tip_amount > 0",
    "negative_tolls": "tolls_amount < 0",
    "negative_total": "total_amount < 0",
}


def _by_vendor(pred: str) -> str:
    return f"SELECT vendorid, count(*) AS n FROM trips WHERE {pred} GROUP BY vendorid"


RAW_COUNT = "SELECT count(*) AS n FROM trips"
TRIPS_BY_VENDOR = "SELECT vendorid, count(*) AS n FROM trips GROUP BY vendorid"
DISTINCT_VENDORS = "SELECT DISTINCT vendorid FROM trips"
RAW_PASSENGER_COUNTS = "SELECT passenger_count, count(*) AS n FROM trips GROUP BY passenger_count"
PICKUP_OUT_OF_PERIOD = f"SELECT count(*) AS n FROM trips WHERE {PICKUP_OUT}"
DROPOFF_OUT_OF_PERIOD = f"SELECT count(*) AS n FROM trips WHERE {DROPOFF_OUT}"

# One statement per single-check query, keyed by check name.
CHECK_BY_VENDOR = {name: _by_vendor(pred) for name, pred in AUDIT_PREDICATES.items()}

AUDIT_RAW_TRIPS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, vendorid, count(*) AS n FROM trips WHERE {pred} GROUP BY vendorid"
    for name, pred in AUDIT_PREDICATES.items()
)

_ANY = " OR ".join(f"({p})" for p in AUDIT_PREDICATES.values())
VENDOR_SCORECARD = " UNION ALL ".join(
    f"SELECT vendorid, '{name}' AS check_name, count(*) FILTER (WHERE {pred}) AS n, count(*) AS total, "
    f"round(100.0 * count(*) FILTER (WHERE {pred}) / count(*), 2) AS pct FROM trips GROUP BY vendorid"
    for name, pred in list(AUDIT_PREDICATES.items()) + [("any_check", _ANY)]
)

TIME_COVERAGE = """
SELECT 'tpep_pickup_datetime' AS column_name, year(tpep_pickup_datetime)::INT AS yr,
       month(tpep_pickup_datetime)::INT AS mnth, count(*) AS n
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'tpep_dropoff_datetime', year(tpep_dropoff_datetime)::INT, month(tpep_dropoff_datetime)::INT, count(*)
FROM trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

INVALID_VALUES = """
SELECT 'vendorid' AS column_name, CAST(vendorid AS VARCHAR) AS value, count(*) AS n
FROM trips WHERE vendorid NOT IN (1, 2) GROUP BY 2
UNION ALL SELECT 'ratecodeid', CAST(ratecodeid AS VARCHAR), count(*)
FROM trips WHERE ratecodeid NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag, count(*)
FROM trips WHERE store_and_fwd_flag NOT IN ('Y', 'N') GROUP BY 2
UNION ALL SELECT 'payment_type', CAST(payment_type AS VARCHAR), count(*)
FROM trips WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY 2
UNION ALL SELECT 'extra', CAST(extra AS VARCHAR), count(*)
FROM trips WHERE extra NOT IN (0, 0.5, 1) GROUP BY 2
UNION ALL SELECT 'mta_tax', CAST(mta_tax AS VARCHAR), count(*)
FROM trips WHERE mta_tax NOT IN (0, 0.5) GROUP BY 2
UNION ALL SELECT 'improvement_surcharge', CAST(improvement_surcharge AS VARCHAR), count(*)
FROM trips WHERE improvement_surcharge NOT IN (0, 0.3) GROUP BY 2
"""

LABELLED_CODE_COUNTS = """
WITH counts AS (
  SELECT 'vendorid' AS column_name, CAST(vendorid AS VARCHAR) AS code, count(*) AS n FROM trips GROUP BY 2
  UNION ALL SELECT 'ratecodeid', CAST(ratecodeid AS VARCHAR), count(*) FROM trips GROUP BY 2
  UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag, count(*) FROM trips GROUP BY 2
  UNION ALL SELECT 'payment_type', CAST(payment_type AS VARCHAR), count(*) FROM trips GROUP BY 2
),
labels AS (SELECT DISTINCT column_name, code, label FROM code_lists)
SELECT c.column_name, c.code, l.label, c.n
FROM counts c LEFT JOIN labels l ON c.column_name = l.column_name AND c.code = l.code
"""

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n_rows FROM trips"
    for c in (
        "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
        "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid", "payment_type", "fare_amount",
        "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    )
)

DUPLICATE_TRIP_ROWS = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
       store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, count(*) AS copies
FROM trips GROUP BY ALL HAVING count(*) > 1
"""
