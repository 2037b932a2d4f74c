"""Jobs that train, evaluate and update collaborative filtering models. Each reads the warehouse table by name."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.dates import timestamp_ntz_literal
from basketwise.models.als import AlsSettings, LeastSquares, fit_als
from basketwise.models.collaborative import fit_bpr, fit_logistic_mf
from basketwise.models.factors import FactorModel
from basketwise.operators import metrics, splits
from basketwise.operators.interactions import (
    PAIR_KEYS,
    interaction_matrix,
    is_interaction,
)
from basketwise.operators.scoring import held_out_rank, recommend_unseen
from basketwise.parallel import run_concurrently
from basketwise.plans.run import Run
from basketwise.plans.serving import Recommender
from basketwise.schemas import create_small_dataframe
from basketwise.sources.snapshots import (
    export_recommendations_csv,
    write_parquet_snapshot,
)
from basketwise.sources.storage import materialize, materialize_alone
from basketwise.sources.tables import scan_sales

log = logging.getLogger(__name__)

Trainer = Callable[[DataFrame], FactorModel]
TRAINERS: Mapping[str, Trainer] = {
    "als": fit_als,
    "bpr": fit_bpr,
    "lmf": fit_logistic_mf,
}


@dataclass(frozen=True)
class TimeHoldout:
    """A time-based train/test split. The ground truth is the test purchases of known products by known customers."""

    pairs: DataFrame
    train: DataFrame
    truth: DataFrame


def scan_dated_purchases(
    spark: SparkSession, table: str, *extra_cols: str
) -> DataFrame:
    return scan_sales(
        spark,
        table,
        [*PAIR_KEYS, "quantity", "invoice_date", *extra_cols],
        is_interaction(require_date=True),
    )


def build_time_holdout(lines: DataFrame, cutoff: datetime | None) -> TimeHoldout:
    pairs = splits.aggregate_split_pairs(splits.time_split(lines, cutoff))
    ground_truth = materialize(metrics.truth_sets(splits.drop_cold_start(pairs)))
    return TimeHoldout(pairs, splits.select_split(pairs, "train"), ground_truth)


def evaluate_models(
    models: FactorModel, holdout: TimeHoldout, k: int = metrics.TOP_K
) -> DataFrame:
    """Compute ranking metrics for each model's top ``k`` recommendations, excluding training purchases."""
    recommendations = recommend_unseen(
        models.for_customers(holdout.truth, skip_unknown=True), holdout.train, k
    )
    return metrics.ranking_metrics_by_model(
        recommendations, holdout.truth, models.products, k
    )


def train_recommender(
    spark: SparkSession,
    table: str,
    output_dir: str,
    settings: AlsSettings = AlsSettings(),
) -> Recommender:
    """Fit ALS on the earliest 80% of purchases, and save the model with its training data for serving."""
    lines = scan_dated_purchases(spark, table)
    train = splits.select_split(
        splits.aggregate_split_pairs(
            splits.time_split(lines, splits.time_cutoff(lines))
        ),
        "train",
    )
    return Recommender(fit_als(train, settings), train).save(output_dir)


def recommend_from_purchases(
    spark: SparkSession,
    table: str,
    output_dir: str,
    settings: AlsSettings = AlsSettings(),
    n: int = 5,
) -> DataFrame:
    """Fit ALS on the earliest 80% of purchases and return the top ``n`` unseen products per training customer.

    Writes to ``output_dir``: the ``Recommender`` as ``model``, the recommendations as ``lists`` (Parquet) and ``csv``,
    and a one-row ``report`` with the cutoff, both split sizes and the ranking metrics on the remaining 20%.
    """
    lines = scan_dated_purchases(spark, table)
    cutoff = splits.time_cutoff(lines)
    holdout = build_time_holdout(lines, cutoff)
    recommender = Recommender(fit_als(holdout.train, settings), holdout.train).save(
        f"{output_dir}/model"
    )
    recommendations = write_parquet_snapshot(
        recommender.lists(n), f"{output_dir}/lists"
    )
    export_recommendations_csv(recommendations, f"{output_dir}/csv", with_rank=False)
    split_sizes = holdout.pairs.select(
        F.struct(*(F.sum(name).alias(name) for name in ("train_lines", "test_lines")))
    )
    metrics_df = metrics.ranking_metrics(recommendations, holdout.truth, n).withColumn(
        "sizes", split_sizes.scalar()
    )
    report = metrics_df.select(
        timestamp_ntz_literal(cutoff).alias("cutoff"),
        "sizes.*",
        F.lit(n).alias("k"),
        "*",
    ).drop("sizes")
    log.info(
        "collaborative recommender: %s",
        write_parquet_snapshot(report, f"{output_dir}/report").first().asDict(),
    )
    return recommendations


def compare_models(
    spark: SparkSession,
    table: str,
    trainers: Mapping[str, Trainer] = TRAINERS,
    k: int = metrics.TOP_K,
    sample_size: int | None = None,
) -> DataFrame:
    """Train each model on the same time split and return a row of metrics for each.

    Evaluates all customers with test purchases, or a sample of ``sample_size`` of them for a quick estimate.
    """
    lines = scan_dated_purchases(spark, table)
    holdout = build_time_holdout(lines, splits.time_cutoff(lines))
    if sample_size is not None:
        holdout = replace(holdout, truth=_sample(holdout.truth, sample_size))
    return _build_metrics_report(
        _recommend_per_model(holdout, trainers, k), holdout.truth, k
    )


def compare_by_customer(
    spark: SparkSession,
    table: str,
    output_dir: str,
    trainers: Mapping[str, Trainer] = TRAINERS,
    k: int = metrics.TOP_K,
) -> DataFrame:
    """Like ``compare_models``, but return ``truth_size``, ``items`` and ``hits`` per ``model`` and evaluated customer.

    Metrics for any customer sample can be derived from these rows. Overall metrics are written to ``output_dir``.
    """
    lines = scan_dated_purchases(spark, table)
    holdout = build_time_holdout(lines, splits.time_cutoff(lines))
    recs_by_model = _recommend_per_model(holdout, trainers, k)
    for row in write_parquet_snapshot(
        _build_metrics_report(recs_by_model, holdout.truth, k), output_dir
    ).collect():
        log.info("model comparison: %s", row.asDict())
    return _union_model_results(
        {
            name: metrics.customer_hits(recs, holdout.truth)
            for name, recs in recs_by_model.items()
        }
    )


def leave_one_out_evaluation(
    spark: SparkSession,
    table: str,
    settings: AlsSettings = AlsSettings(),
    sample_size: int | None = None,
) -> DataFrame:
    """Hold out each customer's latest purchase, fit ALS on the rest, and evaluate the held-out product's rank.

    Evaluates all customers with a held-out purchase, or a sample of ``sample_size`` of them for a quick estimate.
    """
    pairs = materialize(splits.leave_last_out_pairs(scan_dated_purchases(spark, table)))
    trained_model = fit_als(pairs.where("lines > 0"), settings)
    # A product whose lines were all held out stays in the catalogue and scores 0.
    products = (
        pairs.select("stock_code")
        .distinct()
        .join(trained_model.products, "stock_code", "left")
    )
    zero_factors = F.array_repeat(F.lit(0.0), settings.factors)
    catalogue = materialize(
        products.withColumn("factors", F.coalesce("factors", zero_factors))
    )
    model = FactorModel(trained_model.customers, catalogue)
    if sample_size is not None:
        sampled_customers = _sample(
            pairs.where("held_out").select("customer_id"), sample_size
        )
        model = model.for_customers(sampled_customers, skip_unknown=True)
    metrics_df = metrics.leave_one_out_metrics(held_out_rank(model, pairs))
    product_count = F.lit(catalogue.count()).cast("bigint")
    return metrics_df.select(
        "customers", product_count.alias("products"), "hit_rate", "mrr", "median_rank"
    )


def warm_start_als(
    run: Run,
    table: str,
    saved_factors: DataFrame,
    settings: AlsSettings = AlsSettings(iterations=5),
) -> DataFrame:
    """Warm-start ALS from saved product factors, adding new customers and products.

    The model is checkpointed as ``sweep-<n>`` in the run directory after each iteration, and a resumed run continues
    from the last checkpoint. Returns each iteration's ``objective`` with the customer and product counts.
    """
    spark = run.spark

    @cache
    def get_solver() -> LeastSquares:
        purchases = scan_sales(spark, table, [*PAIR_KEYS, "quantity"], is_interaction())
        # Snapshot the matrix so a resumed run sees the same purchases, even if the warehouse table has changed.
        return LeastSquares(
            run.snapshot("matrix", lambda: interaction_matrix(purchases)), settings
        )

    def run_iteration(iteration: int) -> tuple[int, float, int, int]:
        previous_factors = (
            saved_factors
            if iteration == 1
            else FactorModel.load(spark, run.path(f"sweep-{iteration - 1}")).products
        )
        initial_state = get_solver().start(previous_factors)
        updated_state = get_solver().sweep(initial_state)
        get_solver().model(initial_state, updated_state).save(
            run.path(f"sweep-{iteration}")
        )
        return (
            iteration,
            get_solver().objective(updated_state),
            get_solver().totals.customers,
            get_solver().product_count,
        )

    rows = [
        run.step(f"sweep-{iteration}", partial(run_iteration, iteration))
        for iteration in range(1, settings.iterations + 1)
    ]
    return create_small_dataframe(
        spark, rows, "sweep int, objective double, customers bigint, products bigint"
    )


def _sample(customers: DataFrame, size: int) -> DataFrame:
    return splits.sample_customers(customers, size).where("sampled").drop("sampled")


def _recommend_per_model(
    holdout: TimeHoldout, trainers: Mapping[str, Trainer], k: int
) -> dict[str, DataFrame]:
    """Train the models concurrently and materialize each model's top ``k`` unseen products per evaluated customer."""
    spark = holdout.train.sparkSession

    def train_and_recommend(trainer: Trainer) -> DataFrame:
        return Recommender(trainer(holdout.train), holdout.train).lists(
            k, holdout.truth
        )

    actions = [
        partial(materialize_alone, spark, partial(train_and_recommend, trainer))
        for trainer in trainers.values()
    ]
    return dict(zip(trainers, run_concurrently(spark, actions)))


def _build_metrics_report(
    recs_by_model: Mapping[str, DataFrame], ground_truth: DataFrame, k: int
) -> DataFrame:
    return _union_model_results(
        {
            name: metrics.ranking_metrics(recs, ground_truth, k)
            for name, recs in recs_by_model.items()
        }
    )


def _union_model_results(results_by_model: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("model"), "*")
            for name, df in results_by_model.items()
        ),
    )
