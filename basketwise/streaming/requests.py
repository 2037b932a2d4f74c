"""Streaming job that serves recommendation requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from basketwise.models.factors import FactorModel
from basketwise.operators.interactions import get_purchased_pairs
from basketwise.operators.scoring import answer_requests
from basketwise.operators.skew import prefilter_by_keys
from basketwise.schemas import BIGINT, REQUESTS, STRING, struct
from basketwise.sources.storage import materialize, scratch_scope
from basketwise.streaming.batches import (
    TriggerConfig,
    append_batch,
    deduplicate_stream,
    read_batches,
    start,
    read_parquet_stream,
)

ANSWERS = struct(
    request_id=BIGINT, customer_id=BIGINT, status=STRING, items=ArrayType(STRING)
)
# Batches with up to this many customers push the IDs down as an IN predicate; larger batches use a join.
MAX_LISTED_CUSTOMERS = 5_000


def serve_requests(
    model: FactorModel,
    sales: DataFrame,
    requests_folder: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Recommend unpurchased products, appending one row to ``answers`` per distinct request and customer.

    Purchases and customer vectors are snapshotted when the job starts. The snapshots are sorted by customer ID so
    that each micro-batch can skip data outside its customers' ranges.
    """
    snapshots = [
        materialize(df.orderBy("customer_id"))
        for df in (model.customers, get_purchased_pairs(sales))
    ]
    request_stream = read_parquet_stream(
        sales.sparkSession, requests_folder, REQUESTS, pace
    ).drop("requested_at")

    @scratch_scope(sales.sparkSession)
    def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = materialize(batch_df)
        customer_factors, purchases = filter_to_requested_customers(
            requests_df, *snapshots
        )
        responses_df = answer_requests(
            replace(model, customers=customer_factors), requests_df, purchases
        )
        append_batch(
            responses_df.withColumn("items", F.col("items.stock_code")),
            f"{folder}/answers",
            batch_id,
        )

    return start(
        deduplicate_stream(request_stream, ["request_id", "customer_id"]),
        folder,
        serve_batch,
        pace,
    )


def filter_to_requested_customers(
    requests_df: DataFrame, *tables: DataFrame
) -> list[DataFrame]:
    """Prefilter each table to the non-null customer IDs in ``requests_df``. Results may include extra rows."""
    customer_ids_df = requests_df.select("customer_id").dropna().distinct()
    id_rows = customer_ids_df.take(MAX_LISTED_CUSTOMERS + 1)
    if len(id_rows) > MAX_LISTED_CUSTOMERS:
        return [
            prefilter_by_keys(table, customer_ids_df, "customer_id") for table in tables
        ]
    id_literals = ", ".join(f"{row.customer_id:d}L" for row in id_rows)
    return [
        table.where(f"customer_id IN ({id_literals or 'NULL'})") for table in tables
    ]


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/answers", ANSWERS)
