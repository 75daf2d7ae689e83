"""Reference SQL (DuckDB dialect) for delivered-file handling, over a view named ``trip_lines``."""

from farebox.plans.cleaning_sql import ALL_RULES

TRIP_FIELDS = (
    ("vendorid", "INTEGER"),
    ("tpep_pickup_datetime", "TIMESTAMP"),
    ("tpep_dropoff_datetime", "TIMESTAMP"),
    ("passenger_count", "INTEGER"),
    ("trip_distance", "DOUBLE"),
    ("ratecodeid", "INTEGER"),
    ("store_and_fwd_flag", "VARCHAR"),
    ("pulocationid", "INTEGER"),
    ("dolocationid", "INTEGER"),
    ("payment_type", "INTEGER"),
    ("fare_amount", "DOUBLE"),
    ("extra", "DOUBLE"),
    ("mta_tax", "DOUBLE"),
    ("tip_amount", "DOUBLE"),
    ("tolls_amount", "DOUBLE"),
    ("improvement_surcharge", "DOUBLE"),
    ("total_amount", "DOUBLE"),
)

# Plain decimal text accepted per type.
PATTERNS = {
    "INTEGER": "^[+-]?[0-9]+$",
    "DOUBLE": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$",
    "TIMESTAMP": "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def _value(i: int, typ: str) -> str:
    f = f"fields[{i + 1}]"
    if typ == "VARCHAR":
        parsed = f
    else:
        parsed = f"CASE WHEN regexp_matches({f}, '{PATTERNS[typ]}') THEN TRY_CAST({f} AS {typ}) END"
    return f"CASE WHEN {f} IS NOT NULL AND {f} NOT IN ('', '\\N') THEN {parsed} END"


def _bad(i: int, typ: str) -> str:
    f = f"fields[{i + 1}]"
    if typ == "VARCHAR":
        return "false"
    return f"({f} IS NOT NULL AND {f} NOT IN ('', '\\N') AND ({_value(i, typ)}) IS NULL)"


DATA_LINES = """
WITH latest AS (SELECT file_name, max(delivered_at) AS delivered_at FROM trip_lines GROUP BY file_name),
stripped AS (
  SELECT l.file_name, l.line_no, l.line, l.delivered_at,
         CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS text
  FROM trip_lines l JOIN latest USING (file_name, delivered_at) WHERE l.line_no > 2)
SELECT *, string_split(text, ',') AS fields FROM stripped WHERE text <> ''
"""

INGEST_TRIP_FILES = (
    "SELECT "
    + ", ".join(f"{_value(i, t)} AS {c}" for i, (c, t) in enumerate(TRIP_FIELDS))
    + f" FROM ({DATA_LINES})"
)

_ANY_BAD = " OR ".join(_bad(i, t) for i, (c, t) in enumerate(TRIP_FIELDS))
REASON = (
    "CASE WHEN len(fields) < 17 THEN 'too_few_fields' WHEN len(fields) > 17 THEN 'too_many_fields' "
    f"WHEN {_ANY_BAD} THEN 'bad_value' END"
)

MALFORMED_LINES = f"""
SELECT file_name, line_no, line, reason FROM (SELECT *, {REASON} AS reason FROM ({DATA_LINES})) WHERE reason IS NOT NULL
"""

FILE_HEADER_CHECK = """
WITH d AS (SELECT file_name, delivered_at, max(CASE WHEN line_no = 1 THEN line END) AS h
           FROM trip_lines GROUP BY file_name, delivered_at),
n AS (SELECT *, list_transform(string_split(CASE WHEN suffix(h, chr(13)) THEN left(h, length(h) - 1) ELSE h END, ','),
                               lambda x: lower(trim(x, ' '))) AS names FROM d)
SELECT file_name, delivered_at, CASE WHEN h IS NULL THEN 0 ELSE len(names) END::INT AS n_fields,
       coalesce(h IS NOT NULL AND names = ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime',
         'passenger_count', 'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
         'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
         'improvement_surcharge', 'total_amount'], false) AS header_ok
FROM n
"""

FILE_LOAD_SUMMARY = f"""
WITH info AS (SELECT file_name, max(delivered_at) AS delivered_at, count(DISTINCT delivered_at) AS deliveries
              FROM trip_lines GROUP BY file_name),
per AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE ({REASON}) IS NOT NULL) AS bad_lines,
               min({_value(1, 'TIMESTAMP')}) AS min_pickup, max({_value(1, 'TIMESTAMP')}) AS max_pickup
        FROM ({DATA_LINES}) GROUP BY file_name)
SELECT i.file_name, i.delivered_at, i.deliveries, coalesce(p.data_lines, 0) AS data_lines,
       coalesce(p.bad_lines, 0) AS bad_lines, p.min_pickup, p.max_pickup
FROM info i LEFT JOIN per p USING (file_name)
"""

REDELIVERED_FILE_CHANGES = """
WITH d AS (SELECT DISTINCT file_name, delivered_at FROM trip_lines),
r AS (SELECT file_name, delivered_at, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC) AS k FROM d),
pairs AS (SELECT l.file_name, p.delivered_at AS previous_at, l.delivered_at AS latest_at
          FROM r l JOIN r p ON l.file_name = p.file_name AND l.k = 1 AND p.k = 2),
lat AS (SELECT t.file_name, t.line_no, t.line FROM trip_lines t JOIN pairs USING (file_name)
        WHERE t.delivered_at = pairs.latest_at),
prv AS (SELECT t.file_name, t.line_no, t.line FROM trip_lines t JOIN pairs USING (file_name)
        WHERE t.delivered_at = pairs.previous_at),
cmp AS (SELECT coalesce(a.file_name, b.file_name) AS file_name, a.line AS l_text, b.line AS p_text,
               a.line_no IS NOT NULL AS in_l, b.line_no IS NOT NULL AS in_p
        FROM lat a FULL OUTER JOIN prv b ON a.file_name = b.file_name AND a.line_no = b.line_no)
SELECT pairs.file_name, previous_at, latest_at,
       count(*) FILTER (WHERE in_l AND in_p AND l_text = p_text) AS lines_same,
       count(*) FILTER (WHERE in_l AND in_p AND l_text <> p_text) AS lines_changed,
       count(*) FILTER (WHERE in_l AND NOT in_p) AS lines_added,
       count(*) FILTER (WHERE in_p AND NOT in_l) AS lines_removed
FROM pairs JOIN cmp USING (file_name) GROUP BY pairs.file_name, previous_at, latest_at
"""

STREAM_LATE_DELIVERIES = f"""
WITH p AS (SELECT delivered_at, {_value(0, 'INTEGER')} AS vendorid, {_value(1, 'TIMESTAMP')} AS pickup
           FROM ({DATA_LINES})),
q AS (SELECT *, delivered_at > date_trunc('month', pickup) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS late FROM p
      WHERE pickup >= TIMESTAMP '2017-11-01 00:00:00' AND pickup < TIMESTAMP '2018-01-01 00:00:00')
SELECT month(pickup)::INT AS mnth, vendorid, count(*) FILTER (WHERE NOT late) AS on_time_rows,
       count(*) FILTER (WHERE late) AS late_rows
FROM q GROUP BY 1, 2
"""

# For every date, the latest delivery of each file until its end.
MONTHLY_FIGURES_AS_KNOWN = f"""
WITH dates AS (SELECT DISTINCT delivered_at::DATE AS known_on FROM trip_lines),
held AS (SELECT known_on, file_name, max(delivered_at) AS delivered_at
         FROM dates JOIN (SELECT DISTINCT file_name, delivered_at FROM trip_lines) ON delivered_at < known_on + INTERVAL 1 DAY GROUP BY ALL),
stripped AS (SELECT file_name, delivered_at, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
             FROM trip_lines WHERE line_no > 2),
parsed AS (SELECT file_name, delivered_at, {", ".join(f"{_value(i, t)} AS {c}" for i, (c, t) in enumerate(TRIP_FIELDS))}
           FROM (SELECT *, string_split(text, ',') AS fields FROM stripped WHERE text <> '')),
kept AS (SELECT * FROM parsed WHERE {ALL_RULES})
SELECT known_on, month(tpep_pickup_datetime)::INT AS mnth, count(*) AS trips, round(avg(total_amount), 2) AS avg_total_amt, round(avg(fare_amount), 2) AS avg_fare_amount
FROM held JOIN kept USING (file_name, delivered_at) GROUP BY ALL
"""

LOAD_DELIVERED_FILES = f"""
WITH rows AS (SELECT file_name, {", ".join(f"{_value(i, t)} AS {c}" for i, (c, t) in enumerate(TRIP_FIELDS))} FROM ({DATA_LINES})),
per AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE {ALL_RULES}) AS loaded FROM rows GROUP BY file_name)
SELECT f.file_name, max(delivered_at) AS delivered_at, coalesce(any_value(data_lines), 0) AS data_lines, coalesce(any_value(loaded), 0) AS loaded_rows,
       coalesce(any_value(data_lines - loaded), 0) AS rejected_rows
FROM trip_lines f LEFT JOIN per USING (file_name) GROUP BY f.file_name
"""
