"""Reference SQL (DuckDB dialect) for the use of the fleet, over a view named ``trips``."""

from farebox.plans.cleaning_sql import ALL_RULES, CLEAN_TRIPS

TRIPS_IN_PROGRESS = f"""
WITH steps AS (SELECT t, sum(d) AS d FROM (
    SELECT tpep_pickup_datetime AS t, 1 AS d FROM trips WHERE {ALL_RULES}
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM trips WHERE {ALL_RULES}) GROUP BY t),
spans AS (SELECT t, lead(t) OVER (ORDER BY t) AS until, sum(d) OVER (ORDER BY t) AS n FROM steps),
hours AS (SELECT *, unnest(generate_series(date_trunc('hour', t), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
          FROM spans WHERE n > 0)
SELECT h::TIMESTAMP AS hour_start, max(n)::BIGINT AS peak_trips,
       sum(n * (epoch_us(least(until, h + INTERVAL 1 HOUR)) - epoch_us(greatest(t, h)))) / 3600000000.0 AS mean_trips
FROM hours GROUP BY h
"""

# Trips of a pair are numbered along time; pairing neighbours from the first on is best, and a gap starts anew.
SHAREABLE_SOLO_TRIPS = f"""
WITH solo AS (SELECT DISTINCT * FROM trips WHERE {ALL_RULES} AND passenger_count = 1
              AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL),
gaps AS (SELECT pulocationid, dolocationid, tpep_pickup_datetime AS t, row_number() OVER w AS i,
                coalesce(tpep_pickup_datetime > lag(tpep_pickup_datetime) OVER w + INTERVAL 10 MINUTE, true) AS opens
         FROM solo WINDOW w AS (PARTITION BY pulocationid, dolocationid ORDER BY tpep_pickup_datetime)),
places AS (SELECT *, i - max(CASE WHEN opens THEN i END) OVER (PARTITION BY pulocationid, dolocationid ORDER BY i) AS place FROM gaps)
SELECT pulocationid, dolocationid, count(*) AS solo_trips, count(*) FILTER (WHERE place % 2 = 1) AS saved_rides
FROM places GROUP BY pulocationid, dolocationid
"""

FARE_OUTLIERS_BY_ZONE_PAIR = f"""
WITH metered AS (SELECT *, fare_amount / trip_distance AS fare_per_mile FROM ({CLEAN_TRIPS}) WHERE ratecodeid = 1 AND trip_distance > 0),
quartiles AS (SELECT pulocationid AS a, dolocationid AS b, quantile_disc(fare_per_mile, 0.25) AS q1, quantile_disc(fare_per_mile, 0.75) AS q3
              FROM metered GROUP BY a, b)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, fare_amount, fare_per_mile, q1, q3
FROM metered JOIN quartiles ON pulocationid IS NOT DISTINCT FROM a AND dolocationid IS NOT DISTINCT FROM b
WHERE fare_per_mile < q1 - 1.5 * (q3 - q1) OR fare_per_mile > q3 + 1.5 * (q3 - q1)
"""
