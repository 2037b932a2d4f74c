"""Streaming ingestion and cleaning of CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketwise.operators import cleaning
from basketwise.parallel import run_concurrently
from basketwise.schemas import BIGINT, INVOICE_LINES, RAW_LINES, STRING, struct
from basketwise.sources import csv_exports
from basketwise.sources.storage import materialize, scratch_scope
from basketwise.streaming.batches import (
    TriggerConfig,
    append_batch,
    deduplicate_stream,
    read_batches,
    start,
    read_parquet_stream,
)

LEDGER_SCHEMA = struct(
    file_name=STRING, records=BIGINT, malformed=BIGINT, landed=BIGINT
)


def ingest_csv_exports(
    spark: SparkSession,
    csv_folder: str,
    folder: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Ingest each CSV file once, writing records to ``raw``, malformed ones to ``quarantine`` and counts to ``ledger``."""

    @scratch_scope(spark)
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        inspected_df = materialize(csv_exports.examine_files(batch_df))
        records_df = csv_exports.record_lines(csv_exports.number_lines(inspected_df))
        record_count = F.count("*")
        malformed_count = F.count_if(csv_exports.is_malformed())
        outputs = {
            "raw": csv_exports.raw_records(inspected_df),
            "quarantine": records_df.where(csv_exports.is_malformed()),
            "ledger": records_df.groupBy("file_name")
            .agg(record_count, malformed_count, record_count - malformed_count)
            .toDF(*LEDGER_SCHEMA.names),
        }
        writes = [
            partial(append_batch, df, f"{folder}/{name}", batch_id)
            for name, df in outputs.items()
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return start(
        csv_exports.scan_files(trigger_config.reader(spark), csv_folder),
        folder,
        ingest_batch,
        trigger_config,
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/ledger", LEDGER_SCHEMA)


def deduplicate_raw_lines(raw_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of raw lines, storing a 32-byte digest in state instead of the full line."""
    # Adding 0.0 normalises -0.0 to 0.0; the two are equal but serialise differently.
    normalized_df = raw_df.withColumns(
        {name: F.col(name) + 0.0 for name in ("price", "customer_id")}
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*raw_df.columns)), 256))
    return deduplicate_stream(
        normalized_df.withColumn("digest", digest), ["digest"]
    ).drop("digest")


def clean_lines(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Stream raw Parquet files, appending cleaned lines to ``lines`` and those with invalid dates to ``quarantine``."""
    raw_df = read_parquet_stream(spark, raw_folder, RAW_LINES, trigger_config)
    # Filter out lines that belong in neither output before they add to the deduplication state.
    filtered_df = raw_df.where(
        cleaning.has_unreadable_date()
        | (cleaning.has_customer() & ~cleaning.is_cancellation())
    )

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_batch(
                cleaning.to_warehouse_layout(cleaning.usable_lines(batch_df)),
                f"{folder}/lines",
                batch_id,
            )
            append_batch(
                cleaning.unreadable_date_lines(batch_df),
                f"{folder}/quarantine",
                batch_id,
            )
        finally:
            batch_df.unpersist()

    return start(
        deduplicate_raw_lines(filtered_df), folder, clean_batch, trigger_config
    )


def read_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/lines", INVOICE_LINES)
