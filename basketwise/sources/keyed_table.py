"""A Parquet-backed table with one row per key, designed for frequent small upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwise.sources import storage

COMMIT_MARKER = "_complete"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert writes its rows to a versioned folder, and reads keep the latest row per key.

    Upsert cost therefore scales with the change size rather than the table size. Every ``compact_every`` versions, the
    table is compacted into a full snapshot to keep reads cheap. Folders older than that snapshot can then be expired.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 32

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        active_folders = self._current_folders()
        return int(active_folders[0].partition("-")[0]) if active_folders else -1

    def read(self) -> DataFrame:
        active_folders = self._current_folders()
        versioned_df = self._stored(active_folders)
        return (
            self._newest(versioned_df) if len(active_folders) > 1 else versioned_df
        ).select(*self.schema.names)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Atomically upsert ``df``, which must have unique keys. No-op unless ``version`` is newer than the table's."""
        if version <= self.version():
            return
        active_folders = self._current_folders()
        commit_type = "changes"
        output_df = df.select(
            *self.schema.names, F.lit(version).cast("bigint").alias("_version")
        )
        if len(active_folders) >= self.compact_every:
            commit_type = "snapshot"
            output_df = self._newest(
                self._stored(active_folders).unionByName(output_df)
            )
        target = f"{self.folder}/{version:012d}-{commit_type}"
        output_df.write.mode("overwrite").parquet(target)
        storage.write_marker(self.spark, f"{target}/{COMMIT_MARKER}")

    def _current_folders(self) -> list[str]:
        """List committed folders, newest first, up to and including the latest snapshot."""
        active_folders = []
        for name in reversed(storage.list_names(self.spark, self.folder)):
            if storage.exists(self.spark, f"{self.folder}/{name}/{COMMIT_MARKER}"):
                active_folders.append(name)
                if name.endswith("snapshot"):
                    break
        return active_folders

    def _stored(self, folder_names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema.toDDL()}, _version BIGINT")
        return reader.parquet(*(f"{self.folder}/{name}" for name in folder_names))

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        values = F.struct(*versioned_df.drop(*self.keys).columns)
        latest_df = versioned_df.groupBy(*self.keys).agg(
            F.max_by(values, "_version").alias("values")
        )
        return latest_df.select(*self.keys, "values.*")
