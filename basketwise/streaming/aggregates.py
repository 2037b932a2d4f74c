"""Streaming aggregate marts. Spark holds running totals in state, and each micro-batch upserts the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketwise.functions.dates import format_month, month_start
from basketwise.functions.money import revenue
from basketwise.operators import cleaning
from basketwise.schemas import (
    AMOUNT_SUM,
    BIGINT,
    BOOLEAN,
    INVOICE_LINES,
    RAW_LINES,
    STRING,
    TIMESTAMP_NTZ,
    project_schema,
    struct,
)
from basketwise.sources.keyed_table import KeyedTable
from basketwise.streaming.batches import (
    TriggerConfig,
    deduplicate_stream,
    start,
    read_parquet_stream,
)
from basketwise.streaming.ingest import deduplicate_raw_lines

MONTH_SCHEMA = struct(year_month=STRING, lines=BIGINT, monthly_sales=AMOUNT_SUM)
CUSTOMER_SCHEMA = struct(
    customer_id=BIGINT,
    last_purchase=TIMESTAMP_NTZ,
    frequency=BIGINT,
    monetary=AMOUNT_SUM,
    is_repeat=BOOLEAN,
)
PRODUCT_SCHEMA = struct(
    stock_code=STRING, total_quantity_sold=BIGINT, total_revenue=AMOUNT_SUM
)


def month_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/months", MONTH_SCHEMA, ["year_month"])


def customer_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/customers", CUSTOMER_SCHEMA, ["customer_id"])


def product_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/products", PRODUCT_SCHEMA, ["stock_code"])


def track_months(
    spark: SparkSession,
    lines_folder: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Incrementally update ``month_table``. Late-arriving lines update the month of their invoice date."""
    lines = read_parquet_stream(
        spark,
        lines_folder,
        project_schema(INVOICE_LINES, "invoice_date", "total_price"),
        pace,
    )
    monthly_totals = lines.groupBy(
        month_start(F.col("invoice_date")).alias("month")
    ).agg(F.count("*").alias("lines"), revenue().alias("monthly_sales"))
    output_df = monthly_totals.withColumn("year_month", format_month(F.col("month")))
    return _start_upsert_stream(month_table(spark, folder), output_df, folder, pace)


def track_customers(
    spark: SparkSession,
    lines_folder: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Incrementally update ``customer_table``. An invoice that spans micro-batches counts as one order."""
    schema = project_schema(
        INVOICE_LINES, "customer_id", "invoice", "invoice_date", "total_price"
    )
    lines = read_parquet_stream(spark, lines_folder, schema, pace)
    # Use one state key per order so that a high-volume customer's invoices don't accumulate in one large state value.
    orders = deduplicate_stream(
        lines.select("customer_id", "invoice").dropna(subset="invoice")
    )
    events = lines.drop("invoice").unionByName(orders, allowMissingColumns=True)
    customer_totals = events.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count("invoice").alias("frequency"),
        revenue().alias("monetary"),
    )
    output_df = customer_totals.withColumn("is_repeat", F.col("frequency") > 1)
    return _start_upsert_stream(customer_table(spark, folder), output_df, folder, pace)


def track_products(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Incrementally update ``product_table`` from raw lines, cleaning and deduplicating them first."""
    raw_df = read_parquet_stream(spark, raw_folder, RAW_LINES, pace)
    lines = cleaning.to_warehouse_layout(
        deduplicate_raw_lines(cleaning.usable_lines(raw_df))
    )
    product_totals = lines.groupBy("stock_code").agg(
        F.sum("quantity").alias("total_quantity_sold"), revenue().alias("total_revenue")
    )
    return _start_upsert_stream(
        product_table(spark, folder), product_totals, folder, pace
    )


def _start_upsert_stream(
    table: KeyedTable, totals_df: DataFrame, folder: str, pace: TriggerConfig
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(batch_df, batch_id)
        else:
            # This batch was already applied, but Spark only commits its state if every row is consumed.
            batch_df.write.format("noop").mode("append").save()

    return start(totals_df, folder, upsert_batch, pace, "update")
