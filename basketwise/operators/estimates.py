"""Approximate metrics from mergeable sketches, for dashboards that can trade a little accuracy for a small shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.dates import timestamp_ntz_literal
from basketwise.operators.reports import aggregate_by_month
from basketwise.operators.rfm import TILES
from basketwise.operators.splits import TIME_SPLIT_SHARE

# 2^14 HyperLogLog registers give a standard error of about 0.8% in at most 8 KB.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

REACH_LEVELS = {
    "country_month": ["country", "year_month"],
    "country": ["country"],
    "month": ["year_month"],
    "total": [],
}


def _hll_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def build_reach_summaries(staged: DataFrame) -> DataFrame:
    """Return the line count and HyperLogLog sketches of customers and orders for each country and month."""
    return aggregate_by_month(
        staged.dropna(subset=["country", "invoice_date"]),
        "country",
        F.count("*").alias("lines"),
        _hll_sketch("customer_id").alias("customers"),
        _hll_sketch("invoice").alias("orders"),
    )


def estimate_country_reach(summaries: DataFrame) -> DataFrame:
    """Roll up any subset of ``build_reach_summaries`` rows to line, customer and order counts at every ``level``."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("customers", "orders")
    ]
    # REACH_LEVELS is ordered by grouping id.
    level = F.get(F.lit(list(REACH_LEVELS)), F.grouping_id().cast("int"))
    groups = summaries.groupingSets(
        list(REACH_LEVELS.values()), "country", "year_month"
    )
    reach = groups.agg(level.alias("level"), F.sum("lines").alias("lines"), *estimates)
    return reach.select(
        "level", "country", "year_month", "lines", "customers", "orders"
    )


def estimate_product_reach(staged: DataFrame) -> DataFrame:
    """Return each product's exact line count and approximate distinct counts of orders and buyers."""
    return staged.groupBy("stock_code").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_estimate(_hll_sketch("invoice")).alias("orders"),
        F.hll_sketch_estimate(_hll_sketch("customer_id")).alias("buyers"),
    )


def approx_time_cutoff(
    lines: DataFrame, train_fraction: float = TIME_SPLIT_SHARE
) -> DataFrame:
    """Return one row with the approximate ``train_fraction`` date quantile as ``cutoff``, and the exact split sizes."""
    cutoff = timestamp_ntz_literal(
        lines.agg(
            F.percentile_approx("invoice_date", train_fraction, QUANTILE_ACCURACY)
        ).first()[0]
    )
    return lines.agg(
        F.count("*").alias("lines"),
        cutoff.alias("cutoff"),
        F.count_if(F.col("invoice_date") < cutoff).alias("train_lines"),
        F.count_if(F.col("invoice_date") >= cutoff).alias("test_lines"),
    )


def approx_rfm_scores(rfm_metrics: DataFrame, num_tiles: int = TILES) -> DataFrame:
    """Score materialized ``rfm.rfm_base`` output by approximate quantile boundaries. Equal values get equal scores."""
    signs = {"recency": -1, "frequency": 1, "monetary": 1}
    signed_metrics = {
        name: F.col(name).cast("double") * sign for name, sign in signs.items()
    }
    probabilities = [step / num_tiles for step in range(1, num_tiles)]
    quantiles = [
        F.percentile_approx(metric, probabilities, QUANTILE_ACCURACY).alias(name)
        for name, metric in signed_metrics.items()
    ]
    boundaries = rfm_metrics.agg(*quantiles).first()

    def score_metric(name: str) -> Column:
        exceeds_boundary = [
            (signed_metrics[name] > boundary).cast("int")
            for boundary in boundaries[name] or []
        ]
        return F.when(signed_metrics[name].isNotNull(), sum(exceeds_boundary, F.lit(1)))

    return rfm_metrics.withColumns(
        {f"{name}_score": score_metric(name) for name in signed_metrics}
    )
