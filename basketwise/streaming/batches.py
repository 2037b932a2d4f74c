"""Shared utilities for the Structured Streaming jobs.

Each job monitors an input folder and writes its output and checkpoint to a dedicated folder. Restarting with the same
folders resumes from the checkpoint. Spark may replay the last micro-batch, so writes are keyed by batch ID to be
idempotent. No job uses a watermark: late-arriving lines must still be counted, and late duplicates still dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from basketwise.limits import SHUFFLE_PARTITIONS, get_task_count
from basketwise.sources import storage

# State is unbounded without a watermark, so store it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. With no ``interval`` (e.g. ``"1 minute"``), a job processes the available files and stops."""

    files_per_batch: int = 1000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # The default maxFileAge would skip files whose timestamp is over a week older than the newest file's.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a folder recursively. Streams don't prune columns, so all of ``schema`` is read."""
    return (
        trigger_config.reader(spark)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def start(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query. State defaults apply to this query only and never override session settings."""
    conf = stream_df.sparkSession.conf
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    defaults = {
        **STATE_STORE_CONF,
        SHUFFLE_PARTITIONS: str(get_task_count(stream_df.sparkSession)),
    }
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, defaults[key])
        return writer.foreachBatch(write_batch).trigger(**trigger).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows within and across micro-batches on ``keys``, or on all columns by default.

    A streaming ``dropDuplicates`` shuffles every row, so a million copies of one row would all go to a single task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys or stream_df.columns)
    )


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotently append a micro-batch to a Parquet table by overwriting the partition for its batch ID."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a table written by ``append_batch``. The result is empty until the first batch is written."""
    paths = [folder] if storage.exists(spark, folder) else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")
