"""Schemas of the trip tables.

Every reader passes these schemas explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip columns, in table order (the order of fields in a delivered line).
TRIP_COLUMNS: tuple[str, ...] = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

_INT = T.IntegerType()
_DBL = T.DoubleType()
_TS = T.TimestampNTZType()
_STR = T.StringType()

TRIP_TYPES: dict[str, T.DataType] = {
    "vendorid": _INT,
    "tpep_pickup_datetime": _TS,
    "tpep_dropoff_datetime": _TS,
    "passenger_count": _INT,
    "trip_distance": _DBL,
    "ratecodeid": _INT,
    "store_and_fwd_flag": _STR,
    "pulocationid": _INT,
    "dolocationid": _INT,
    "payment_type": _INT,
    "fare_amount": _DBL,
    "extra": _DBL,
    "mta_tax": _DBL,
    "tip_amount": _DBL,
    "tolls_amount": _DBL,
    "improvement_surcharge": _DBL,
    "total_amount": _DBL,
}

TRIP_SCHEMA = T.StructType([T.StructField(c, TRIP_TYPES[c], True) for c in TRIP_COLUMNS])

# Clean table: the 16 data columns in raw order, then the partition columns
# mnth (pickup month) and vendorid.
PARTITION_COLUMNS: tuple[str, ...] = ("mnth", "vendorid")
CLEAN_DATA_COLUMNS: tuple[str, ...] = tuple(c for c in TRIP_COLUMNS if c != "vendorid")
CLEAN_COLUMNS: tuple[str, ...] = CLEAN_DATA_COLUMNS + PARTITION_COLUMNS
CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, TRIP_TYPES[c], True) for c in CLEAN_DATA_COLUMNS]
    + [T.StructField("mnth", _INT, True), T.StructField("vendorid", _INT, True)]
)

# Delivered text files, one row per line.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _STR, True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", _STR, True),
        T.StructField("delivered_at", _TS, True),
    ]
)

# Readable labels of the coded columns.
CODE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("column_name", _STR, True),
        T.StructField("code", _STR, True),
        T.StructField("label", _STR, True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "trips": TRIP_SCHEMA,
    "trip_resend": TRIP_SCHEMA,
    "trip_lines": LINE_SCHEMA,
    "code_lists": CODE_LIST_SCHEMA,
}
