"""Reference SQL (DuckDB dialect) for the load rules and cleaning, over a view named ``trips``."""

# The thirteen load rules, in evaluation order.
LOAD_RULES = {
    "pickup_in_period": "tpep_pickup_datetime >= TIMESTAMP '2017-11-01 00:00:00' "
    "AND tpep_pickup_datetime < TIMESTAMP '2018-01-01 00:00:00'",
    "dropoff_in_window": "tpep_dropoff_datetime >= TIMESTAMP '2017-11-01 00:00:00' "
    "AND tpep_dropoff_datetime < TIMESTAMP '2018-01-02 00:00:00'",
    "dropoff_after_pickup": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "passengers_not_zero": "passenger_count <> 0",
    "distance_not_negative": "trip_distance >= 0",
    "rate_code_valid": "ratecodeid IN (1, 2, 3, 4, 5, 6)",
    "fare_not_negative": "fare_amount >= 0",
    "extra_valid": "extra IN (0, 0.5, 1)",
    "mta_tax_valid": "mta_tax IN (0, 0.5)",
    "tip_matches_payment": "(payment_type = 1 AND tip_amount >= 0) OR (payment_type <> 1 AND tip_amount = 0)",
    "tolls_not_negative": "tolls_amount >= 0",
    "surcharge_valid": "improvement_surcharge IN (0, 0.3)",
    "total_positive": "total_amount > 0",
}

ALL_RULES = " AND ".join(f"({r})" for r in LOAD_RULES.values())

CLEAN_COLUMNS_SQL = (
    "tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, "
    "store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, month(tpep_pickup_datetime)::INT AS mnth, vendorid"
)


def clean_of(table: str) -> str:
    """Clean rows of ``table`` in the 18-column layout."""
    return f"SELECT {CLEAN_COLUMNS_SQL} FROM {table} WHERE {ALL_RULES}"


CLEAN_TRIPS = clean_of("trips")

_NOT_TRUE = {name: f"coalesce(({r}), false) = false" for name, r in LOAD_RULES.items()}
FIRST_FAILED = "CASE " + " ".join(f"WHEN {c} THEN '{name}'" for name, c in _NOT_TRUE.items()) + " END"
N_FAILED = "(" + " + ".join(f"CASE WHEN {c} THEN 1 ELSE 0 END" for c in _NOT_TRUE.values()) + ")::INT"

REJECTED_TRIPS = f"""
SELECT *, {FIRST_FAILED} AS first_failed_rule, {N_FAILED} AS n_failed_rules
FROM trips WHERE coalesce(({ALL_RULES}), false) = false
"""

REJECTION_SUMMARY = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {c}) AS n_failed, "
    f"count(*) FILTER (WHERE ({FIRST_FAILED}) = '{name}') AS n_first_failed FROM trips"
    for name, c in _NOT_TRUE.items()
)

RAW_CLEAN_RECONCILIATION = f"""
SELECT vendorid, count(*) AS raw_n,
       count(*) FILTER (WHERE coalesce(({ALL_RULES}), false)) AS clean_n,
       count(*) FILTER (WHERE NOT coalesce(({ALL_RULES}), false)) AS rejected_n
FROM trips GROUP BY vendorid
"""

_RULE_NAMES = "[" + ", ".join(f"'{n}'" for n in LOAD_RULES) + "]"

VENDOR_DAILY_QUALITY = f"""
WITH r AS (
  SELECT vendorid, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {FIRST_FAILED} AS rule FROM trips
), c AS (
  SELECT vendorid, pickup_date, rule, count(*) AS n FROM r GROUP BY vendorid, pickup_date, rule
), top AS (
  SELECT vendorid, pickup_date, rule, row_number() OVER (
    PARTITION BY vendorid, pickup_date ORDER BY n DESC, list_position({_RULE_NAMES}, rule)) AS k
  FROM c WHERE rule IS NOT NULL
)
SELECT c.vendorid, c.pickup_date, sum(n)::BIGINT AS raw_rows,
       coalesce(sum(n) FILTER (WHERE c.rule IS NOT NULL), 0)::BIGINT AS rejected_rows,
       round(100.0 * coalesce(sum(n) FILTER (WHERE c.rule IS NOT NULL), 0) / sum(n), 2) AS rejected_pct,
       any_value(t.rule) AS top_rule
FROM c LEFT JOIN top t ON t.k = 1 AND t.vendorid IS NOT DISTINCT FROM c.vendorid
  AND t.pickup_date IS NOT DISTINCT FROM c.pickup_date
GROUP BY c.vendorid, c.pickup_date
"""

CLEAN_COUNT = f"SELECT count(*) AS total_rec FROM ({CLEAN_TRIPS})"

CLEAN_PARTITION_COUNTS = f"SELECT mnth, vendorid, count(*) AS n FROM ({CLEAN_TRIPS}) GROUP BY mnth, vendorid"

CLEAN_SLICE_DEC_VENDOR2 = f"SELECT * FROM ({CLEAN_TRIPS}) WHERE mnth = 12 AND vendorid = 2"

RESEND_CLEAN = clean_of("trip_resend")

RELOAD_RESENT_TRIPS = f"""
WITH base AS ({CLEAN_TRIPS}), resend AS ({RESEND_CLEAN}),
filled AS (SELECT DISTINCT mnth, vendorid FROM resend)
SELECT b.* FROM base b WHERE NOT EXISTS (
  SELECT 1 FROM filled f WHERE f.mnth = b.mnth AND f.vendorid IS NOT DISTINCT FROM b.vendorid)
UNION ALL SELECT * FROM resend
"""

RELOAD_IMPACT = f"""
WITH b AS (SELECT mnth, vendorid, count(*) AS n FROM ({CLEAN_TRIPS}) GROUP BY ALL),
a AS (SELECT mnth, vendorid, count(*) AS n FROM ({RELOAD_RESENT_TRIPS}) GROUP BY ALL),
r AS (SELECT DISTINCT mnth, vendorid FROM ({RESEND_CLEAN})),
k AS (SELECT mnth, vendorid FROM b UNION SELECT mnth, vendorid FROM a)
SELECT k.mnth, k.vendorid, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       EXISTS (SELECT 1 FROM r WHERE r.mnth = k.mnth AND r.vendorid IS NOT DISTINCT FROM k.vendorid) AS replaced
FROM k LEFT JOIN b ON b.mnth = k.mnth AND b.vendorid IS NOT DISTINCT FROM k.vendorid
LEFT JOIN a ON a.mnth = k.mnth AND a.vendorid IS NOT DISTINCT FROM k.vendorid
"""
