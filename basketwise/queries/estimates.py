"""Approximate counts, cutoffs and scores."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.functions.money import cast_amounts_to_double
from basketwise.operators import estimates
from basketwise.operators.rfm import rfm_base
from basketwise.queries import inputs
from basketwise.sources.snapshots import write_parquet_snapshot
from basketwise.sources.storage import materialize, new_scratch_folder


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders by country, month, both and overall, from persisted summaries."""
    summaries = estimates.build_reach_summaries(
        inputs.read_staged_sales(spark, data_dir)
    )
    return estimates.estimate_country_reach(
        write_parquet_snapshot(summaries, new_scratch_folder(spark, "reach"))
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per product."""
    return estimates.estimate_product_reach(inputs.read_staged_sales(spark, data_dir))


def approx_time_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 80th percentile of purchase timestamps and the purchase count on each side of it."""
    return estimates.approx_time_cutoff(
        inputs.interactions(spark, data_dir, require_date=True)
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries. Equal values get equal scores."""
    return cast_amounts_to_double(
        estimates.approx_rfm_scores(
            materialize(rfm_base(inputs.read_staged_sales(spark, data_dir)))
        )
    )
