"""Ingest delivered trip files into the raw trip table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farebox.functions import is_true
from farebox.plans.checks import DEFAULT, StudyParams, passes_all
from farebox.plans.cleaning import to_clean_layout
from farebox.plans.files import data_lines, header_check, latest_deliveries, malformed_lines, parse_trip_lines, parsed_columns
from farebox.schema import PARTITION_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from farebox.sources.warehouse import Warehouse
from farebox.sources.workspace import ensure_checkpoint_dir

RAW_TABLE = "raw_trips"
MALFORMED_TABLE = "malformed_lines"
HEADERS_TABLE = "unexpected_headers"
DELIVERED_TABLE = "clean_delivered_trips"
REJECTED_LINES_TABLE = "rejected_lines"

log = logging.getLogger(__name__)


@dataclass
class IngestReport:
    """What a load reports: the first deliveries with an unexpected header and how many there are, the table, its row count and a short preview."""

    bad_headers: list[Row]
    n_bad_headers: int
    table: DataFrame
    rows: int
    preview: list[Row]


def ingest_files(
    wh: Warehouse, lines: DataFrame, table: str = RAW_TABLE, preview_rows: int = 10, bad_headers: int = 100
) -> IngestReport:
    """Parse the latest deliveries with the declared schema and register them as the raw table.

    Headers are checked before any row is loaded; deliveries whose header does
    not match are all stored in their own table and counted; the first
    ``bad_headers`` of them are also logged and listed. The rows go to new files,
    for which the table's name stands from then on; earlier results can still
    be read. The row count and a preview are read back from the registered
    table, as a check that the load worked.
    """
    unexpected, n_unexpected = report_headers(wh, lines, bad_headers)
    parsed = parse_trip_lines(lines)
    load = wh.new_load(table)
    parsed.write.option("compression", wh.compression).format(wh.fmt).save(load.path(table))
    load.register(table, TRIP_SCHEMA, (), replace=True)
    loaded = load.read_files(table, TRIP_SCHEMA)
    rows = loaded.count()
    preview = loaded.limit(preview_rows).collect()
    log.info("loaded %d raw trip rows into %s", rows, wh.name(table))
    for row in preview:
        log.info("%s", row)
    return IngestReport(unexpected, n_unexpected, loaded, rows, preview)


def report_headers(wh: Warehouse, lines: DataFrame, most: int = 100) -> tuple[list[Row], int]:
    """Store and count the deliveries whose header does not match, and log and return the first ``most`` of them."""
    wh.overwrite(header_check(lines).where("not header_ok"), HEADERS_TABLE)
    stored = wh.table(HEADERS_TABLE)
    n_unexpected = stored.count()
    unexpected = stored.orderBy("file_name", "delivered_at").limit(most).collect()
    if n_unexpected:
        log.warning("%d deliveries with an unexpected header, all in %s", n_unexpected, wh.name(HEADERS_TABLE))
    for row in unexpected:
        log.warning("unexpected header: %s, delivered %s, %d fields", row.file_name, row.delivered_at, row.n_fields)
    return unexpected, n_unexpected


def quarantine_malformed(wh: Warehouse, lines: DataFrame, table: str = MALFORMED_TABLE) -> DataFrame:
    """Write the malformed data lines, with their reason, to their own table."""
    wh.overwrite(malformed_lines(lines), table)
    return wh.table(table)


def load_deliveries(
    wh: Warehouse, lines: DataFrame, table: str = DELIVERED_TABLE, rejected: str = REJECTED_LINES_TABLE, params: StudyParams = DEFAULT
) -> DataFrame:
    """Take the latest delivery of every file to the clean table, and account for each of its data lines.

    Deliveries with an unexpected header are reported first. Lines are parsed
    once, into a checkpoint that both tables are written from. Rows that pass all
    load rules form the clean table by month and vendor; all others are kept
    with their file and line number. Both tables are written anew, so running the
    job again leaves them as they are. Returns per file its delivery time and the
    numbers of data lines, loaded and rejected rows, also for files without any.
    """
    report_headers(wh, lines)
    ensure_checkpoint_dir(wh.spark)
    parsed = data_lines(lines).select("file_name", "line_no", *parsed_columns()).withColumn("loaded", is_true(passes_all(params))).checkpoint()
    wh.overwrite_partitions(to_clean_layout(parsed.where("loaded")), table, PARTITION_COLUMNS, keep_others=False)
    wh.overwrite(parsed.where("not loaded").select("file_name", "line_no", *TRIP_COLUMNS), rejected)
    counts = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"), F.count_if("loaded").alias("loaded_rows"))
    files = latest_deliveries(lines).select("file_name", "delivered_at").join(counts, "file_name", "left")
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return files.select(
        "file_name", "delivered_at", number("data_lines").alias("data_lines"), number("loaded_rows").alias("loaded_rows"),
        (number("data_lines") - number("loaded_rows")).alias("rejected_rows"),
    ).orderBy("file_name")
