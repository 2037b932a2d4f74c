"""A persisted data mart keyed by customer and country, updated incrementally from new invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.money import revenue
from basketwise.operators.skew import prefilter_by_keys
from basketwise.schemas import AMOUNT_SUM, BIGINT, STRING, struct
from basketwise.sources.keyed_table import KeyedTable
from basketwise.sources.snapshots import write_parquet_snapshot
from basketwise.sources.storage import materialize

KEYS = ("customer_id", "country")
SCHEMA = struct(
    customer_id=BIGINT, country=STRING, frequency=BIGINT, total_spent=AMOUNT_SUM
)


class CustomerMart:
    """Tracks processed orders alongside the mart so updates are idempotent: a re-exported invoice counts only once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.orders_folder = f"{base_dir}/orders"
        self.table = KeyedTable(spark, f"{base_dir}/mart", SCHEMA, KEYS)

    def read(self) -> DataFrame:
        return self.table.read()

    def create(self, lines: DataFrame) -> None:
        """Run the initial load from the warehouse's invoice lines, unless the mart already exists."""
        if self.table.version() < 0:
            self.table.upsert(
                _aggregate_customer_totals(self._record(_aggregate_orders(lines), 0)), 0
            )

    def apply(self, clean_lines: DataFrame) -> DataFrame:
        """Merge unprocessed invoices into the mart. Returns the changed rows, marked ``inserted`` or ``updated``."""
        version = self.table.version()
        if version < 0:
            raise RuntimeError("create the mart before applying an export to it")
        incoming = materialize(_aggregate_orders(clean_lines.dropna(subset="invoice")))
        # Ignore orders with a later version: they come from an attempt that stopped before committing to the mart.
        order_log = self.spark.read.schema("invoice STRING, version BIGINT").parquet(
            self.orders_folder
        )
        processed = (
            prefilter_by_keys(
                order_log.where(F.col("version") <= version), incoming, "invoice"
            )
            .select("invoice")
            .distinct()
        )
        increments = _aggregate_customer_totals(
            self._record(incoming.join(processed, "invoice", "anti"), version + 1)
        )

        existing = prefilter_by_keys(self.read(), increments, "customer_id")
        combined = increments.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False))
        )
        totals = combined.groupBy(*KEYS).agg(
            F.sum("frequency").alias("frequency"),
            F.sum("total_spent").alias("total_spent"),
            F.when(F.bool_and("is_new"), "inserted")
            .when(F.bool_or("is_new"), "updated")
            .alias("action"),
        )
        changes = materialize(totals.dropna(subset="action"))
        self.table.upsert(changes, version + 1)
        return changes

    def _record(self, orders: DataFrame, version: int) -> DataFrame:
        return write_parquet_snapshot(orders, f"{self.orders_folder}/version={version}")


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    return lines.groupBy("invoice", *KEYS).agg(revenue().alias("total_price"))


def _aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*KEYS).agg(
        F.count("invoice").alias("frequency"), revenue().alias("total_spent")
    )
