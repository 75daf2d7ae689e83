"""Delivered trip files: parse, validate and compare deliveries.

Input is the line layout ``file_name, line_no, line, delivered_at`` (one row
per line of a delivered file; see ``farebox.sources.delimited`` for reading
real text files into it). A file name can be delivered more than once; the
latest delivery replaces the earlier ones.

Scale notes. A single file may be very large, so nothing is partitioned by
file name: the latest delivery of each file is found with a small aggregate
(one row per delivery) that is joined back to the lines with a size-checked
broadcast, and per-file summaries are partial aggregates. Line comparison
between two deliveries groups by (file name, line number), which spreads even
one huge file over all reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators import join_small
from farebox.schema import TRIP_COLUMNS, TRIP_TYPES

LEADING_LINES = 2
NULL_TOKENS = ("", "\\N")

# Plain decimal text accepted for each field type. \z is the very end; $ would also match before a carriage return.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith(F.lit("\r")), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery ``(file_name, delivered_at)``."""
    return lines.select("file_name", "delivered_at").distinct()


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Per file name: the latest ``delivered_at`` and how many deliveries it had."""
    return deliveries(lines).groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("deliveries")
    )


def latest_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery only."""
    latest = latest_deliveries(lines).select("file_name", "delivered_at")
    return join_small(lines, latest, ["file_name", "delivered_at"], "left_semi")


def split_lines(lines: DataFrame, leading: int = LEADING_LINES) -> DataFrame:
    """Add ``is_data``, ``text`` (without a trailing carriage return) and its ``fields``.

    Data lines are past the leading lines and not empty. Fields are split at
    every comma; quotes have no meaning.
    """
    return (
        lines.withColumn("text", strip_cr(F.col("line")))
        .withColumn("is_data", F.coalesce((F.col("line_no") > leading) & (F.col("text") != ""), F.lit(False)))
        .withColumn("fields", F.split(F.col("text"), ",", -1))
    )


def data_lines(lines: DataFrame, leading: int = LEADING_LINES) -> DataFrame:
    """Data lines of each file's latest delivery, with their ``text`` and ``fields``."""
    return split_lines(latest_lines(lines), leading).where("is_data").drop("is_data")


def _parse(raw: Column, dtype) -> Column:
    name = dtype.typeName()
    if name == "integer":
        return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))
    if name == "double":
        return F.when(raw.rlike(DOUBLE_PATTERN), raw.try_cast("double"))
    if name == "timestamp_ntz":
        return F.when(raw.rlike(TIMESTAMP_PATTERN), raw.try_cast("timestamp_ntz"))
    return raw


def _field(i: int) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def _is_null_token(raw: Column) -> Column:
    return raw.isNull() | raw.isin(*NULL_TOKENS)


def parsed_columns() -> list[Column]:
    """The 17 typed trip columns from ``fields``; missing, empty, ``\\N`` or unparsable give NULL."""
    out = []
    for i, c in enumerate(TRIP_COLUMNS):
        raw = _field(i)
        out.append(F.when(~_is_null_token(raw), _parse(raw, TRIP_TYPES[c])).alias(c))
    return out


_KIND = {"integer": "int", "double": "double", "timestamp_ntz": "ts", "string": "str"}


def _unparsable(x: Column, kind: Column) -> Column:
    """TRUE when a present field does not parse as its column's kind (a string always parses)."""
    present = x.isNotNull() & ~x.isin(*NULL_TOKENS)
    fails = (
        F.when(kind == "int", ~x.rlike(INT_PATTERN) | x.try_cast("int").isNull())
        .when(kind == "double", ~x.rlike(DOUBLE_PATTERN) | x.try_cast("double").isNull())
        .when(kind == "ts", ~x.rlike(TIMESTAMP_PATTERN) | x.try_cast("timestamp_ntz").isNull())
        .otherwise(F.lit(False))
    )
    return present & fails


def bad_value() -> Column:
    """TRUE when some present field (not empty, not ``\\N``) does not parse as its column's type.

    Written as one higher-order function over the field array, so the array is
    referenced once even when a filter on this test is pushed below the
    projection that splits the line.
    """
    kinds = F.array(*[F.lit(_KIND[TRIP_TYPES[c].typeName()]) for c in TRIP_COLUMNS])
    zipped = F.arrays_zip(F.col("fields").alias("x"), kinds.alias("k"))
    return F.coalesce(F.exists(zipped, lambda z: _unparsable(z["x"], z["k"])), F.lit(False))


def malformed_reason() -> Column:
    """Why a data line does not fit the 17-field layout, NULL when it fits."""
    n = F.size(F.col("fields"))
    k = len(TRIP_COLUMNS)
    return (
        F.when(n < k, F.lit("too_few_fields"))
        .when(n > k, F.lit("too_many_fields"))
        .when(bad_value(), F.lit("bad_value"))
    )


def parse_trip_lines(lines: DataFrame, leading: int = LEADING_LINES) -> DataFrame:
    """Typed 17-column raw trip rows from the latest deliveries, one per data line, none dropped."""
    return data_lines(lines, leading).select(*parsed_columns())


def malformed_lines(lines: DataFrame, leading: int = LEADING_LINES) -> DataFrame:
    """Data lines that do not fit the layout, with the reason; the parse still loads them with NULLs."""
    return (
        data_lines(lines, leading)
        .select("file_name", "line_no", "line", malformed_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def header_check(lines: DataFrame, expected: tuple[str, ...] = TRIP_COLUMNS) -> DataFrame:
    """Per delivery: number of header names and whether they are the expected columns in order.

    Names are trimmed of ASCII spaces and lower-cased after removing one
    trailing carriage return. A delivery without a line 1 has 0 fields and fails.
    """
    # The deliveries are listed without reading any line; only first lines are compared.
    listed = deliveries(lines).withColumn("line", F.lit(None).cast("string"))
    first = lines.where(F.col("line_no") == 1).select("file_name", "delivered_at", "line")
    grouped = listed.unionByName(first).groupBy("file_name", "delivered_at").agg(F.max("line").alias("__h"))
    names = F.transform(F.split(strip_cr(F.col("__h")), ",", -1), lambda x: F.lower(F.btrim(x, F.lit(" "))))
    want = F.array(*[F.lit(c) for c in expected])
    return grouped.select(
        "file_name",
        "delivered_at",
        F.when(F.col("__h").isNull(), F.lit(0)).otherwise(F.size(names)).cast("int").alias("n_fields"),
        F.coalesce(F.col("__h").isNotNull() & (names == want), F.lit(False)).alias("header_ok"),
    )


def load_summary(lines: DataFrame, leading: int = LEADING_LINES) -> DataFrame:
    """Per file name: latest delivery time, number of deliveries, data and malformed lines, pickup range."""
    info = latest_deliveries(lines)
    parsed = data_lines(lines, leading).select(
        "file_name",
        malformed_reason().alias("reason"),
        parsed_columns()[TRIP_COLUMNS.index("tpep_pickup_datetime")].alias("pickup"),
    )
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count("reason").alias("bad_lines"),
        F.min("pickup").alias("min_pickup"),
        F.max("pickup").alias("max_pickup"),
    )
    return (
        info.join(per_file, "file_name", "left")
        .select(
            "file_name",
            "delivered_at",
            F.col("deliveries").cast("bigint"),
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
            "min_pickup",
            "max_pickup",
        )
        .orderBy("file_name")
    )


def redelivery_changes(lines: DataFrame) -> DataFrame:
    """For files delivered twice or more: lines kept, changed, added and removed by the latest delivery.

    The latest delivery is compared with the one just before it, matching lines by line number.
    """
    d = deliveries(lines)
    ranked = d.groupBy("file_name").agg(
        F.max("delivered_at").alias("latest_at"),
        F.count(F.lit(1)).alias("__k"),
    ).where(F.col("__k") >= 2)
    prev = (
        join_small(d, ranked.select("file_name", "latest_at"), "file_name")
        .where(F.col("delivered_at") < F.col("latest_at"))
        .groupBy("file_name", "latest_at")
        .agg(F.max("delivered_at").alias("previous_at"))
    )
    pairs = prev.select("file_name", "previous_at", "latest_at")
    both = pairs.select(
        "file_name", F.explode(F.array(F.col("previous_at"), F.col("latest_at"))).alias("delivered_at"),
        "previous_at", "latest_at",
    )
    tagged = join_small(lines, both, ["file_name", "delivered_at"], "inner").select(
        "file_name", "line_no", "previous_at", "latest_at",
        (F.col("delivered_at") == F.col("latest_at")).alias("is_latest"), "line",
    )
    per_line = tagged.groupBy("file_name", "previous_at", "latest_at", "line_no").agg(
        F.max(F.when(F.col("is_latest"), F.col("line"))).alias("l_text"),
        F.max(F.when(~F.col("is_latest"), F.col("line"))).alias("p_text"),
        F.max(F.col("is_latest").cast("int")).alias("in_l"),
        F.max((~F.col("is_latest")).cast("int")).alias("in_p"),
    )
    both_sides = (F.col("in_l") == 1) & (F.col("in_p") == 1)
    return (
        per_line.groupBy("file_name", "previous_at", "latest_at")
        .agg(
            F.count_if(both_sides & (F.col("l_text") == F.col("p_text"))).alias("lines_same"),
            F.count_if(both_sides & (F.col("l_text") != F.col("p_text"))).alias("lines_changed"),
            F.count_if((F.col("in_l") == 1) & (F.col("in_p") == 0)).alias("lines_added"),
            F.count_if((F.col("in_l") == 0) & (F.col("in_p") == 1)).alias("lines_removed"),
        )
        .orderBy("file_name")
    )
