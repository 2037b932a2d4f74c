"""Catalog tables with atomic commits."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.operators.skew import join_lookup
from basketwise.schemas import (
    DELIVERED_RECOMMENDATIONS,
    INVOICE_LINES,
    RECOMMENDATIONS,
    conform_to_schema,
)
from basketwise.sources import storage


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


class TableNotEmptyError(RuntimeError):
    """Raised when a load requires an empty table but the table contains rows."""


@dataclass(frozen=True)
class Partitioning:
    """A derived integer partition column and the SQL expression that computes it, which must never return null."""

    column: str
    expression: str


MONTHLY_PARTITIONING = Partitioning(
    "invoice_month", "coalesce(year(invoice_date) * 100 + month(invoice_date), 0)"
)


@dataclass(frozen=True)
class Table:
    """A single-writer table with an enforced schema.

    Each commit writes its rows once, as new partitions of the Parquet table ``<name>_loads``. ``name`` is a view over
    the active partitions, so one catalog update switches all readers without moving files. Commits are logged in
    ``changes_folder``, from which the table can be restored in any catalog. Writes are idempotent per ``change_id``,
    so an interrupted job can safely retry its last step. Superseded partitions are not deleted.
    """

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    partitioning: Partitioning | None = None

    @property
    def changes_folder(self) -> str:
        return f"{self.location.rstrip('/')}/_changes"

    def open(self) -> Self:
        """Create the table, or register the existing data at its location."""
        partition_ddl = f", {self.partitioning.column} INT" if self.partitioning else ""
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._loads} ({self.schema.toDDL()}) USING parquet
                PARTITIONED BY (load_id STRING{partition_ddl}) LOCATION :at""",
            {"at": storage.make_folder(self.spark, self.location)},
        )
        catalog_location = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._loads} AS JSON").first()[0]
        )["location"]
        if storage.qualify_path(self.spark, catalog_location) != storage.qualify_path(
            self.spark, self.location
        ):
            raise ValueError(
                f"{self.name} is already registered at {catalog_location}, not at {self.location}"
            )
        self._checked(
            self.spark.table(self._loads).drop("load_id", *self._partition_columns)
        )
        self._show(self._current())
        return self

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.where(F.col(self.partitioning.column).isin(list(partitions)))
        return df.select(*self.schema.names)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for the rows in ``df``."""
        return [
            value
            for (value,) in df.selectExpr(self.partitioning.expression)
            .distinct()
            .collect()
        ]

    def require_empty(self) -> None:
        self._show(self._current())
        if not self.read().isEmpty():
            raise TableNotEmptyError(f"{self.name} already holds rows")

    def replace(self, df: DataFrame) -> None:
        self._commit(uuid.uuid4().hex, df, kept=[])

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        if change_id is None or not self._is_applied(change_id):
            self._commit(change_id or uuid.uuid4().hex, df, kept=self._current())

    def upsert(self, df: DataFrame, keys: DataFrame, change_id: str) -> None:
        """Replace existing rows matching ``keys``, a materialized DataFrame of distinct keys, with ``df``.

        Only partitions that contain a matching row are rewritten.
        """
        if self._is_applied(change_id):
            return
        loads_df = self.spark.table(self._loads)
        active_folders = self._current()
        matched_df = join_lookup(
            loads_df.where(self._is_among(active_folders)), keys, keys.columns, "semi"
        )
        affected_folders = [
            folder
            for (folder,) in matched_df.selectExpr(self._folder).distinct().collect()
        ]
        unmatched_df = join_lookup(
            loads_df.where(self._is_among(affected_folders)).select(self.schema.names),
            keys,
            keys.columns,
            "anti",
        )
        self._commit(
            change_id,
            unmatched_df.unionByName(self._checked(df)),
            kept=sorted(set(active_folders) - set(affected_folders)),
        )

    @property
    def _loads(self) -> str:
        return f"{self.name}_loads"

    @property
    def _partition_columns(self) -> list[str]:
        return [self.partitioning.column] if self.partitioning else []

    @property
    def _folder(self) -> str:
        """SQL expression for a row's Hive-style partition path."""
        return " || '/' || ".join(
            f"'{name}=' || string({name})"
            for name in ["load_id", *self._partition_columns]
        )

    def _is_among(self, folders: Sequence[str]) -> str:
        return (
            f"({self._folder}) IN ({', '.join(map(repr, folders))})"
            if folders
            else "false"
        )

    def _current(self) -> list[str]:
        return storage.read_latest_version(self.spark, self.changes_folder) or []

    def _is_applied(self, change_id: str) -> bool:
        """Return whether a change is committed. If so, refresh the view in case its job failed before updating it."""
        if applied := change_id in storage.list_version_labels(
            self.spark, self.changes_folder
        ):
            self._show(self._current())
        return applied

    def _commit(self, change_id: str, df: DataFrame, kept: list[str]) -> None:
        load_folder = f"load_id={uuid.uuid4().hex}"
        self._writer(df).parquet(f"{self.location}/{load_folder}")
        new_folders = [load_folder]
        if self.partitioning:
            new_folders = [
                f"{load_folder}/{name}"
                for name in storage.list_names(
                    self.spark, f"{self.location}/{load_folder}"
                )
            ]
        storage.commit_version(
            self.spark, self.changes_folder, kept + new_folders, change_id
        )
        self._show(kept + new_folders)

    def _show(self, folders: Sequence[str]) -> None:
        """Register the given partitions in the catalog and point the view at them."""
        if folders:
            specs = (
                ", ".join(
                    "{}='{}'".format(*level.split("=")) for level in path.split("/")
                )
                for path in folders
            )
            partitions = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(f"ALTER TABLE {self._loads} ADD IF NOT EXISTS {partitions}")
        columns = ", ".join([*self.schema.names, *self._partition_columns])
        ddl_command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        view_query = (
            f"SELECT {columns} FROM {self._loads} WHERE {self._is_among(folders)}"
        )
        self.spark.sql(f"{ddl_command} VIEW {self.name} AS {view_query}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._checked(df)
        if not self.partitioning:
            return df.write
        column = self.partitioning.column
        # Rebalance so small partitions are written as one file and large ones are split across tasks.
        rebalanced_df = df.withColumn(
            column, F.expr(self.partitioning.expression)
        ).hint("rebalance", column)
        return rebalanced_df.write.partitionBy(column)

    def _checked(self, df: DataFrame) -> DataFrame:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise SchemaMismatchError(
                f"{self.name} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_dtypes)


def warehouse_table(spark: SparkSession, name: str, location: str) -> Table:
    """Open or create a table of cleaned invoice lines, partitioned by month."""
    return Table(spark, name, location, INVOICE_LINES, MONTHLY_PARTITIONING).open()


def list_table(spark: SparkSession, name: str, location: str) -> Table:
    """Open or create a table of ranked recommendations."""
    return Table(spark, name, location, RECOMMENDATIONS).open()


def delivery_table(spark: SparkSession, name: str, location: str) -> Table:
    """Open or create a recommendation table with the schema that downstream consumers expect."""
    return Table(spark, name, location, DELIVERED_RECOMMENDATIONS).open()


def scan_sales(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    predicate: Column | str = "true",
) -> DataFrame:
    """Read a table or view by name, with column pruning and predicate pushdown."""
    return spark.table(table).where(predicate).select(*columns)


def load_table(
    uri: str,
    table: Table,
    mode: Literal["overwrite", "append"] = "overwrite",
    change_id: str | None = None,
) -> None:
    """Load published Parquet files into ``table``. Their inferred schema must match the table schema."""
    df = table.spark.read.option("mergeSchema", True).parquet(uri)
    if mode == "append":
        table.append(df, change_id)
    elif mode == "overwrite":
        table.replace(df)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def write_table_if_empty(df: DataFrame, table: Table) -> None:
    """Cast ``df`` to the table schema and write it. Raise ``TableNotEmptyError`` if the table already has rows."""
    table.require_empty()
    table.append(conform_to_schema(df, table.schema))
