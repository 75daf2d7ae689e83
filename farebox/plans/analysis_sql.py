"""Reference SQL (DuckDB dialect) for the analyses of clean trips, over a view named ``trips``."""

from farebox.plans.cleaning_sql import CLEAN_TRIPS

_W = f"WITH clean AS ({CLEAN_TRIPS}) "
SPEED = "trip_distance / ((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600)"
HOLIDAY = (
    "((tpep_pickup_datetime >= TIMESTAMP '2017-12-25 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2017-12-26 00:00:00')"
    " OR (tpep_pickup_datetime >= TIMESTAMP '2017-12-31 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2018-01-01 00:00:00'))"
)

MONTHLY_AVG_FARE = _W + (
    "SELECT mnth, round(avg(total_amount), 2) AS avg_total_amt, round(avg(fare_amount), 2) AS avg_fare_amount "
    "FROM clean GROUP BY mnth"
)
PASSENGER_DISTRIBUTION = _W + (
    "SELECT passenger_count AS passengers, count(*) AS number_of_passengers FROM clean GROUP BY passenger_count"
)
PASSENGER_SHARE = _W + (
    "SELECT passenger_count, round(100.0 * count(*) / (SELECT count(*) FROM clean), 2) AS percentage_count "
    "FROM clean GROUP BY passenger_count"
)
PAYMENT_SHARE = _W + (
    "SELECT payment_type, round(100.0 * count(*) / (SELECT count(*) FROM clean), 2) AS percentage_count "
    "FROM clean GROUP BY payment_type"
)
AVG_TIP = _W + "SELECT round(avg(tip_amount), 2) AS avg_tip_amount FROM clean"
EXTRA_CHARGE_SHARE = _W + (
    "SELECT CASE WHEN extra > 0 THEN 1 ELSE 0 END AS extra, "
    "round(100.0 * count(*) / (SELECT count(*) FROM clean), 2) AS percentage_record FROM clean GROUP BY 1"
)
PASSENGER_TIP_CORR = _W + (
    "SELECT round(CASE WHEN var_pop(passenger_count) > 0 AND var_pop(tip_amount) > 0 "
    "THEN corr(passenger_count, tip_amount) END, 2) AS correlation FROM clean"
)
SOLO_VS_GROUP_TIP = _W + (
    "SELECT CASE WHEN passenger_count = 1 THEN 1 ELSE 0 END AS solo, round(avg(tip_amount), 2) AS avg_tip "
    "FROM clean GROUP BY 1"
)
TIP_BANDS = _W + """
SELECT range_of_tip, count(*) AS no_of_records, (SELECT count(*) FROM clean) AS total_records,
       round(100.0 * count(*) / (SELECT count(*) FROM clean), 2) AS tip_segment_fraction
FROM (SELECT CASE WHEN tip_amount >= 0 AND tip_amount < 5 THEN '[0-5)'
                  WHEN tip_amount >= 5 AND tip_amount < 10 THEN '[5-10)'
                  WHEN tip_amount >= 10 AND tip_amount < 15 THEN '[10-15)'
                  WHEN tip_amount >= 15 AND tip_amount < 20 THEN '[15-20)'
                  WHEN tip_amount >= 20 THEN '>=20' END AS range_of_tip FROM clean)
GROUP BY range_of_tip
"""
MONTHLY_AVG_SPEED = _W + f"SELECT mnth, round(avg({SPEED}), 2) AS avg_speed FROM clean GROUP BY mnth"
SPECIAL_DAY_SPEED = _W + f"""
SELECT round(avg(CASE WHEN mnth = 12 AND day(tpep_pickup_datetime) = 25 THEN {SPEED} END), 3) AS avg_speed_christmas_mph,
       round(avg(CASE WHEN mnth = 12 AND day(tpep_pickup_datetime) = 31 THEN {SPEED} END), 3) AS avg_speed_newyeareve_mph,
       round(avg(CASE WHEN mnth = 12 THEN {SPEED} END), 3) AS avg_speed_overall_mph
FROM clean
"""
HOLIDAY_SPEED = _W + (
    f"SELECT CASE WHEN {HOLIDAY} THEN 1 ELSE 0 END AS holiday, round(avg({SPEED}), 2) AS avg_speed FROM clean GROUP BY 1"
)
DAILY_SPEED = _W + (
    f"SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, avg({SPEED}) AS avg_speed, "
    "avg(fare_amount) AS avg_fare FROM clean GROUP BY 1"
)
VENDOR_MONTHLY_SUMMARY = _W + (
    "SELECT mnth, vendorid, count(*) AS trips, avg(fare_amount) AS avg_fare, avg(total_amount) AS avg_total, "
    f"avg(tip_amount) AS avg_tip, avg({SPEED}) AS avg_speed FROM clean GROUP BY mnth, vendorid"
)
TRIPS_BY_PICKUP_ZONE = _W + (
    "SELECT pulocationid, count(*) AS trips, 100.0 * count(*) / (SELECT count(*) FROM clean) AS pct, "
    "avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip FROM clean GROUP BY pulocationid"
)
HOURLY_SPEED_PROFILE = _W + (
    "SELECT CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind, "
    f"hour(tpep_pickup_datetime)::INT AS hour, count(*) AS trips, avg({SPEED}) AS avg_speed, "
    "avg(trip_distance) AS avg_distance FROM clean GROUP BY 1, 2"
)
ZONE_PAIR_TRIPS = _W + (
    f"SELECT pulocationid, dolocationid, count(*) AS trips, avg({SPEED}) AS avg_speed, avg(total_amount) AS avg_total "
    "FROM clean GROUP BY pulocationid, dolocationid"
)
TIP_LINEAR_FIT = _W + """
, card AS (SELECT tip_amount AS y, fare_amount AS x1, passenger_count::DOUBLE AS x2 FROM clean WHERE payment_type = 1),
m AS (SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
             var_pop(x1) AS s11, var_pop(x2) AS s22, var_pop(y) AS syy,
             covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y FROM card),
b AS (SELECT *, s11 * s22 - s12 * s12 AS det FROM m),
c AS (SELECT *, CASE WHEN det > 1e-10 * s11 * s22 THEN (s22 * s1y - s12 * s2y) / det END AS b1,
                CASE WHEN det > 1e-10 * s11 * s22 THEN (s11 * s2y - s12 * s1y) / det END AS b2 FROM b)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_fare, b2 AS coef_passengers,
       CASE WHEN syy > 0 THEN (CASE WHEN b1 IS NOT NULL THEN b1 * s1y + b2 * s2y
                                    WHEN s11 > 0 THEN s1y * s1y / s11
                                    WHEN s22 > 0 THEN s2y * s2y / s22 ELSE 0 END) / syy END AS r2,
       n
FROM c
"""
SPEED_UPLIFT = _W + f"""
, s AS (SELECT mnth, CASE WHEN {HOLIDAY} THEN 1 ELSE 0 END AS hol, {SPEED} AS speed FROM clean),
g AS (SELECT 'month' AS comparison, mnth AS grp, avg(speed) AS mean_speed FROM s GROUP BY mnth
      UNION ALL SELECT 'holiday', hol, avg(speed) FROM s GROUP BY hol)
SELECT comparison, grp, mean_speed,
       mean_speed - max(CASE WHEN (comparison = 'month' AND grp = 11) OR (comparison = 'holiday' AND grp = 0)
                             THEN mean_speed END) OVER (PARTITION BY comparison) AS delta
FROM g
"""

STREAM_HOURLY_PICKUPS = _W + (
    "SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips, sum(fare_amount) AS fare_sum "
    "FROM clean GROUP BY 1"
)

# Quantiles without interpolation: the smallest value whose cumulative share reaches q.
_TIP_CUM = (
    "SELECT tip_amount AS v, count(*) OVER (ORDER BY tip_amount RANGE UNBOUNDED PRECEDING) AS cum, "
    "count(*) OVER () AS tot FROM clean WHERE tip_amount IS NOT NULL"
)
TIP_QUARTILES = _W + (
    "SELECT min(v) FILTER (WHERE cum >= 0.25::DOUBLE * tot) AS p25, min(v) FILTER (WHERE cum >= 0.5::DOUBLE * tot) AS p50, "
    f"min(v) FILTER (WHERE cum >= 0.75::DOUBLE * tot) AS p75 FROM ({_TIP_CUM})"
)
FARE_QUANTILES_BY_MONTH = _W + """
, c AS (SELECT mnth, fare_amount AS v,
               count(*) OVER (PARTITION BY mnth ORDER BY fare_amount RANGE UNBOUNDED PRECEDING) AS cum,
               count(*) OVER (PARTITION BY mnth) AS tot
        FROM clean WHERE fare_amount IS NOT NULL)
SELECT mnth, min(v) FILTER (WHERE cum >= 0.25::DOUBLE * tot) AS p25, min(v) FILTER (WHERE cum >= 0.5::DOUBLE * tot) AS p50,
       min(v) FILTER (WHERE cum >= 0.75::DOUBLE * tot) AS p75, min(v) FILTER (WHERE cum >= 0.9::DOUBLE * tot) AS p90,
       min(v) FILTER (WHERE cum >= 0.99::DOUBLE * tot) AS p99
FROM c GROUP BY mnth
"""
TIP_MEAN_VS_MEDIAN = _W + f"""
, m AS (SELECT avg(tip_amount) AS mean FROM clean),
mo AS (SELECT avg(power(tip_amount - m.mean, 2)) AS m2, avg(power(tip_amount - m.mean, 3)) AS m3
       FROM clean, m WHERE tip_amount IS NOT NULL),
q AS ({TIP_QUARTILES.replace(_W, "")})
SELECT m.mean, q.p25, q.p50, q.p75, m.mean - q.p50 AS mean_minus_median,
       CASE WHEN mo.m2 > 0 THEN mo.m3 / power(mo.m2, 1.5) END AS skew
FROM m, mo, q
"""

FARE_PER_MILE_BY_RATE_CODE = _W + (
    "SELECT ratecodeid, count(*) AS trips, avg(fare_amount / trip_distance) AS mean_fare_per_mile, "
    "sum(fare_amount) / sum(trip_distance) AS overall_fare_per_mile FROM clean WHERE trip_distance > 0 GROUP BY ratecodeid"
)
AIRPORT_FLAT_FARE = _W + (
    "SELECT mnth, vendorid, count(*) AS trips, count_if(fare_amount = 52.0) AS at_flat_fare, "
    "count_if(fare_amount <> 52.0) AS off_flat_fare, 100.0 * count_if(fare_amount <> 52.0) / count(*) AS pct_off, "
    "avg(CASE WHEN fare_amount <> 52.0 THEN fare_amount END) AS mean_off_fare "
    "FROM clean WHERE ratecodeid = 2 GROUP BY mnth, vendorid"
)
TIP_RATE_BY_HOUR = _W + (
    "SELECT CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind, "
    "hour(tpep_pickup_datetime)::INT AS hour, count(*) AS trips, avg(100.0 * tip_amount / fare_amount) AS avg_tip_pct "
    "FROM clean WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1, 2"
)

TRIP_DURATION_PROFILE = _W + """
, b AS (SELECT mnth, (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0 AS m FROM clean),
g AS (SELECT mnth, CASE WHEN m >= 0 AND m < 5 THEN '[0-5)' WHEN m >= 5 AND m < 10 THEN '[5-10)'
                        WHEN m >= 10 AND m < 20 THEN '[10-20)' WHEN m >= 20 AND m < 30 THEN '[20-30)'
                        WHEN m >= 30 AND m < 60 THEN '[30-60)' WHEN m >= 60 AND m < 120 THEN '[60-120)'
                        WHEN m >= 120 THEN '>=120' END AS duration_band, count(*) AS trips FROM b GROUP BY 1, 2)
SELECT mnth, duration_band, trips, 100.0 * trips / sum(trips) OVER (PARTITION BY mnth) AS pct FROM g
"""
ZONE_NET_FLOW = _W + """
, u AS (SELECT pulocationid AS zone, CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS pickups FROM clean GROUP BY 1, 2),
d AS (SELECT dolocationid AS zone, CAST(tpep_dropoff_datetime AS DATE) AS trip_date, count(*) AS dropoffs FROM clean GROUP BY 1, 2)
SELECT CASE WHEN u.trip_date IS NOT NULL THEN u.zone ELSE d.zone END AS zone, coalesce(u.trip_date, d.trip_date) AS trip_date,
       coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs, coalesce(pickups, 0) - coalesce(dropoffs, 0) AS net
FROM u FULL OUTER JOIN d ON u.zone IS NOT DISTINCT FROM d.zone AND u.trip_date = d.trip_date
"""
