"""Helpers that load dataset tables as inputs to the library's functions."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketwise.models.factors import FactorModel
from basketwise.models.hybrid import HybridModel
from basketwise.operators.interactions import PAIR_KEYS, prepare_interactions
from basketwise.operators.marts import stage_sales
from basketwise.plans.run import Run
from basketwise.sources.datasets import read_table, collect_stop_words
from basketwise.sources.storage import new_scratch_folder
from basketwise.sources.tables import Table

PURCHASES_SQL = "purchases AS (SELECT * FROM invoice_lines WHERE stock_code IS NOT NULL AND quantity > 0)"
DATED_PURCHASES_SQL = f"{PURCHASES_SQL}, dated AS (SELECT * FROM purchases WHERE invoice_date IS NOT NULL)"


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_sales(read_sales(spark, data_dir))


def read_raw_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_invoice_lines")


def interactions(
    spark: SparkSession,
    data_dir: str,
    positive_only: bool = True,
    require_date: bool = False,
) -> DataFrame:
    interactions_df = prepare_interactions(
        read_sales(spark, data_dir), positive_only, require_date
    )
    return interactions_df.select(*PAIR_KEYS, "quantity", "invoice_date")


def past_recommendations(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> DataFrame:
    df = read_table(spark, data_dir, "past_recommendations").withColumnRenamed(
        "list_rank", "rank"
    )
    return (
        df if model_name is None else df.where(df["model"] == model_name).drop("model")
    )


def stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def load_saved_factors(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load all saved collaborative filtering models into a single ``FactorModel``."""
    return FactorModel(
        read_table(spark, data_dir, "customer_factors"),
        read_table(spark, data_dir, "product_factors"),
    )


def load_saved_als(spark: SparkSession, data_dir: str) -> FactorModel:
    return load_saved_factors(spark, data_dir).named("als")


def load_saved_hybrid(spark: SparkSession, data_dir: str) -> HybridModel:
    return HybridModel(
        *(
            read_table(spark, data_dir, f"hybrid_{part}")
            for part in ("customers", "products", "terms")
        )
    )


def get_warehouse_table_name(spark: SparkSession, data_dir: str) -> str:
    """Register the dataset's invoice lines as a temp view for jobs to read, and return its name."""
    view_name = f"invoice_lines_{_hash_location(data_dir)}"
    read_sales(spark, data_dir).createOrReplaceTempView(view_name)
    return view_name


def create_scratch_run(spark: SparkSession) -> Run:
    return Run(spark, new_scratch_folder(spark, "run"))


def create_scratch_table(
    spark: SparkSession,
    table_factory: Callable[..., Table],
    seed_df: DataFrame | None = None,
) -> Table:
    """Create a catalog table that a job can safely modify, optionally seeded with ``seed_df``."""
    location = f"{new_scratch_folder(spark, 'catalog')}/{table_factory.__name__}"
    table = table_factory(
        spark, f"{table_factory.__name__}_{_hash_location(location)}", location
    )
    if seed_df is not None:
        table.append(seed_df)
    return table


def _hash_location(location: str) -> str:
    return hashlib.sha256(location.encode()).hexdigest()[:16]
