"""Partitioned ORC tables registered in the catalog.

The clean trip table is ORC with Snappy, partitioned by pickup month and then
vendor. Loads overwrite *only* the partitions present in the new data
(dynamic partition overwrite), so re-running a load, or loading a re-sent
slice, never touches other partitions and never doubles rows: Spark stages
the new files and swaps whole partition folders at job commit, and failed
tasks are retried under the output committer.

Rows are first shuffled by the partition columns, and adaptive execution
splits large partitions, so the number of files follows the size of the data
and not the number of tasks that read it.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.workspace import join_path

DEFAULT_DATABASE = "trip_study"
MADE_FROM = "made_from"
#: Folder name of the partition of rows without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of a block and restore it afterwards."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@dataclass
class Warehouse:
    """Tables of one study: files under ``root``, names in catalog database ``database``."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE
    fmt: str = "orc"
    compression: str = "snappy"

    def path(self, table: str) -> str:
        return join_path(self.root, table)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ensure_database(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def register(
        self,
        table: str,
        schema: T.StructType,
        partition_cols: Sequence[str] = (),
        *,
        fmt: str | None = None,
        replace: bool = False,
    ) -> str:
        """Register the files at ``path(table)`` as an external table and make its partitions visible.

        An older table of that name is dropped (its files stay) when ``replace``
        is set or when it points elsewhere. Dropping an external table never
        deletes data.
        """
        self.ensure_database()
        name = self.name(table)
        location = self.path(table)
        fmt = fmt or self.fmt
        if self.exists(table):
            current = self._location(table)
            if replace or current is None or current.rstrip("/") != self._qualified(location).rstrip("/"):
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if not self.exists(table):
            parts = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
            opts = f"OPTIONS (compression '{self.compression}')" if fmt in ("orc", "parquet") else ""
            self.spark.sql(
                f"CREATE TABLE {name} ({ddl_columns(schema)}) USING {fmt} {opts} {parts} LOCATION '{location}'"
            )
        if partition_cols:
            self.spark.catalog.recoverPartitions(f"{self.database}.{table}")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return name

    def _location(self, table: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else None

    def _exists(self, path: str) -> bool:
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(jvm_path)

    def _qualified(self, path: str) -> str:
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.makeQualified(jvm_path).toString()

    def overwrite_partitions(
        self, df: DataFrame, table: str, partition_cols: Sequence[str], *, rebalance: bool = True, keep_others: bool = True
    ) -> str:
        """Write ``df`` by path, replacing only the partitions it holds, then register the table.

        Without ``keep_others`` the partitions that ``df`` doesn't hold go too.
        By default the rows are shuffled by the partition columns into files of
        even size. Without ``rebalance`` nothing is shuffled, and every scan task
        writes a file for each partition that it meets. A table whose partitions
        were swapped goes on that way, unless all of them go.
        """
        if keep_others and self.exists(table) and self._exists(self.path(f"{table}_loads")):
            self.swap_partitions(df, table, partition_cols, rebalance=rebalance)
            return self.name(table)
        self._unmark(table)
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
            .option("compression", self.compression)
            .partitionBy(*partition_cols)
            .format(self.fmt)
            .save(self.path(table))
        )
        return self.register(table, df.schema, partition_cols, replace=not keep_others)

    def new_load(self, table: str) -> Warehouse:
        """The same database with a new folder for the files of one load of ``table``."""
        return replace(self, root=join_path(self.path(f"{table}_loads"), uuid4().hex))

    def swap_partitions(self, df: DataFrame, table: str, partition_cols: Sequence[str], *, rebalance: bool = True) -> DataFrame:
        """Write ``df`` to new files, point the partitions that it holds to them, and return the rows written.

        Other partitions of the table stay as they are. No file is touched that the
        table had before, so earlier results can still be read, and a load that stops
        halfway changes nothing or leaves whole partitions: running it again is safe.
        Partition columns must be numbers; ``None`` is a partition of its own.
        """
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        folder = self.new_load(table).path(table)
        df.write.option("compression", self.compression).partitionBy(*partition_cols).format(self.fmt).save(folder)
        written = self.spark.read.schema(df.schema).format(self.fmt).load(folder)
        if not self.exists(table):
            self.ensure_database()
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({ddl_columns(df.schema)}) USING {self.fmt} OPTIONS (compression '{self.compression}') "
                f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{self.path(table)}'"
            )
        self._unmark(table)
        for held in written.select(*partition_cols).distinct().collect():
            spec = ", ".join(f"{c} = {'null' if v is None else v}" for c, v in zip(partition_cols, held))
            place = join_path(folder, *(f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(partition_cols, held)))
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{place}'")
            self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION ({spec}) SET LOCATION '{place}'")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return written

    def unused_loads(self, table: str, partition_cols: Sequence[str]) -> list[str]:
        """Folders of earlier loads that no partition of ``table`` points to any more.

        They are only listed: results of an earlier load may still be read, and
        whoever keeps the storage decides when they go.
        """
        folder = self.path(f"{table}_loads")
        if not self._exists(folder):
            return []
        used = set()
        for held in self.table(table).select(*partition_cols).distinct().collect():
            spec = ", ".join(f"{c} = {'null' if v is None else v}" for c, v in zip(partition_cols, held))
            told = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)} PARTITION ({spec})").where("col_name = 'Location'").first()
            used.add(told["data_type"].rstrip("/").rsplit("/", len(partition_cols) + 2)[1])
        loads = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        listed = loads.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(loads)
        return sorted(join_path(folder, name) for name in (status.getPath().getName() for status in listed) if name not in used)

    def insert_partitions(self, df: DataFrame, table: str, partition_cols: Sequence[str]) -> str:
        """Insert into the registered table by name, replacing only the partitions ``df`` holds.

        ``insertInto`` ignores the writer's overwrite-mode option, so the
        session option is switched to dynamic for this statement only. Columns
        are matched by position, so ``df`` must be in the table's column order.
        """
        name = self.name(table)
        self._unmark(table)
        df = df.hint("rebalance", *partition_cols)
        with session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            df.write.insertInto(name, overwrite=True)
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        return name

    def overwrite(self, df: DataFrame, table: str, *, fmt: str | None = None) -> str:
        """Replace a whole unpartitioned table (used for quarantine tables)."""
        fmt = fmt or self.fmt
        df.write.mode("overwrite").option("compression", self.compression).format(fmt).save(self.path(table))
        return self.register(table, df.schema, (), fmt=fmt)

    def state_of(self, path: str) -> str:
        """Size, number of files and last change of the files at ``path``, to tell whether they are still the same."""
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        held = fs.getContentSummary(jvm_path)
        return f"{self._qualified(path)} {held.getLength()} {held.getFileCount()} {fs.getFileStatus(jvm_path).getModificationTime()}"

    def made_from(self, table: str) -> str | None:
        """The state of the input that the table was marked with, if any."""
        if not self.exists(table):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").where(F.col("key") == MADE_FROM).collect()
        return rows[0]["value"] if rows else None

    def mark(self, table: str, state: str) -> None:
        """Note the state of the input that the table was made from."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('{MADE_FROM}' = '{state}')")

    def _unmark(self, table: str) -> None:
        """Before a table's files change, it no longer counts as made from any input."""
        if self.made_from(table):
            self.mark(table, "")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def read_files(self, table: str, schema: T.StructType, *, fmt: str | None = None) -> DataFrame:
        """Read a table's files by path with a declared schema (partition columns typed by it)."""
        return self.spark.read.schema(schema).format(fmt or self.fmt).load(self.path(table))


def partition_filter(values: dict[str, object]) -> Column:
    """Equality on partition columns; a ``None`` value selects the NULL partition."""
    cond = F.lit(True)
    for col, v in values.items():
        cond = cond & (F.col(col).isNull() if v is None else (F.col(col) == F.lit(v)))
    return cond
