"""Loading the clean table: initial load, quarantine of rejects and reload of re-sent slices."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans.checks import DEFAULT, StudyParams, load_rules
from farebox.plans.cleaning import clean_trips, rejected_trips
from farebox.schema import CLEAN_SCHEMA, PARTITION_COLUMNS
from farebox.sources.warehouse import Warehouse, partition_filter

CLEAN_TABLE = "clean_trips"
SLICED_TABLE = "clean_trips_sliced"
REJECTED_TABLE = "rejected_trips"
#: To be raised when the load changes in a way that neither its rules nor their parameters show.
LOAD_VERSION = 1


def load_clean_table(
    wh: Warehouse, raw: DataFrame, table: str = CLEAN_TABLE, params: StudyParams = DEFAULT, *,
    rebalance: bool = True, keep_others: bool = True,
) -> DataFrame:
    """Clean ``raw`` and write it partitioned by month then vendor, replacing only the partitions it fills.

    Without ``keep_others`` all other partitions go, so the table holds this
    load alone. Re-running the load with the same input leaves the same rows.
    Returns the registered table.
    """
    clean = clean_trips(raw, params)
    wh.overwrite_partitions(clean, table, PARTITION_COLUMNS, rebalance=rebalance, keep_others=keep_others)
    return wh.table(table)


def load_new_clean_table(wh: Warehouse, raw: DataFrame, table: str = CLEAN_TABLE, params: StudyParams = DEFAULT) -> DataFrame:
    """Clean ``raw`` into new files, which replace just the month-vendor partitions that it fills.

    Returns the rows of this load. They can be read whatever is loaded later.
    """
    return wh.swap_partitions(clean_trips(raw, params), table, PARTITION_COLUMNS)


def rules_state(params: StudyParams = DEFAULT) -> str:
    """A digest that changes with the load rules, their parameters and ``LOAD_VERSION``."""
    return hashlib.sha256(repr((LOAD_VERSION, params, load_rules(params))).encode()).hexdigest()


def current_clean_table(
    wh: Warehouse, raw: DataFrame, raw_path: str, table: str = SLICED_TABLE, params: StudyParams = DEFAULT
) -> DataFrame:
    """The clean table of the raw trips at ``raw_path``, loaded only if these or the load rules have changed since.

    A table that is up to date keeps its files, so results that read them stay valid.
    """
    state = f"{wh.state_of(raw_path)} {rules_state(params)}"
    if wh.made_from(table) != state:
        load_clean_table(wh, raw, table, params, keep_others=False)
        wh.mark(table, state)
    return wh.table(table)


def quarantine_rejects(
    wh: Warehouse, raw: DataFrame, table: str = REJECTED_TABLE, params: StudyParams = DEFAULT
) -> DataFrame:
    """Write the rows the load drops, with their first failed rule and failure count, to their own table."""
    wh.overwrite(rejected_trips(raw, params), table)
    return wh.table(table)


def reload_slices(
    wh: Warehouse, resend: DataFrame, table: str = CLEAN_TABLE, params: StudyParams = DEFAULT, *, by_name: bool = True
) -> DataFrame:
    """Clean a re-sent batch and replace exactly the month-vendor partitions it fills.

    ``by_name`` inserts through the catalog table; otherwise the files are
    overwritten by path and the table's partitions are refreshed. Either way
    partitions the batch does not fill keep their rows, and a rerun gives the
    same table.
    """
    cleaned = clean_trips(resend, params)
    if by_name and wh.exists(table):
        wh.insert_partitions(cleaned, table, PARTITION_COLUMNS)
        wh.register(table, CLEAN_SCHEMA, PARTITION_COLUMNS)
    else:
        wh.overwrite_partitions(cleaned, table, PARTITION_COLUMNS)
    return wh.table(table)


def read_slice(wh: Warehouse, mnth: int, vendorid: int | None, table: str = CLEAN_TABLE) -> DataFrame:
    """Rows of one month-vendor partition, read from that partition's files only.

    The equality on partition columns becomes a ``PartitionFilters`` entry of
    the scan, so no other partition folder is listed or opened.
    """
    return wh.table(table).where(partition_filter({"mnth": mnth, "vendorid": vendorid}))


def partition_counts(clean: DataFrame) -> DataFrame:
    """Rows per (mnth, vendorid) partition."""
    return clean.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n")).orderBy(*PARTITION_COLUMNS)


def reload_impact(clean: DataFrame, resend_clean: DataFrame) -> DataFrame:
    """Per partition: rows before and after a reload, and whether the reload replaced it.

    A re-sent batch replaces every partition that it has rows of, so the counts
    of both inputs tell the result without writing it.
    """
    counts = clean.withColumn("resent", F.lit(False)).unionByName(resend_clean.withColumn("resent", F.lit(True)))
    rows = counts.groupBy(*PARTITION_COLUMNS).agg(
        F.count_if(~F.col("resent")).alias("rows_before"), F.count_if(F.col("resent")).alias("resent")
    )
    replaced = F.col("resent") > 0
    return rows.select(
        *PARTITION_COLUMNS,
        "rows_before",
        F.when(replaced, F.col("resent")).otherwise(F.col("rows_before")).alias("rows_after"),
        replaced.alias("replaced"),
    ).orderBy(*PARTITION_COLUMNS)
