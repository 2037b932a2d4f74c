"""Offline evaluation of published recommendations and saved models against later purchases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketwise.operators import metrics, scoring, splits
from basketwise.operators.interactions import get_purchased_pairs
from basketwise.operators.skew import join_lookup
from basketwise.plans.collaborative import (
    TimeHoldout,
    evaluate_models,
    build_time_holdout,
)
from basketwise.plans.hybrid import evaluate
from basketwise.queries import inputs
from basketwise.queries.inputs import DATED_PURCHASES_SQL
from basketwise.queries.interactions import LAST_OUT_SQL
from basketwise.queries.recommending import FACTOR_SCORES_SQL, hybrid_ranks_sql
from basketwise.sources.storage import materialize

# When the dataset's models were saved and its past recommendations were served.
TRAINING_CUTOFF = datetime(2023, 11, 1)

TRUTH_SQL = f"""{DATED_PURCHASES_SQL},
    train AS (FROM dated WHERE invoice_date < '{TRAINING_CUTOFF}'),
    truth AS (
        SELECT DISTINCT customer_id, stock_code
        FROM dated SEMI JOIN train USING (customer_id) SEMI JOIN train t USING (stock_code)
        WHERE invoice_date >= '{TRAINING_CUTOFF}'
    )"""


def _metrics_sql(models_table: str) -> str:
    """Build CTEs that compute metrics for each ``model`` in ``models_table`` from ``truth`` and ``lists``."""
    return f"""
    models AS (SELECT DISTINCT model FROM {models_table}),
    assessed AS (
        SELECT model, customer_id, count(*) AS size, count(hit) AS hits
        FROM (FROM models, truth)
        LEFT JOIN (SELECT DISTINCT model, customer_id, stock_code, 1 AS hit FROM lists)
        USING (model, customer_id, stock_code) GROUP BY ALL
    ),
    means AS (
        SELECT model, count(hits) AS customers, coalesce(avg(sign(hits)), 0) AS hit_rate,
               coalesce(avg(hits / 5), 0) AS "precision", coalesce(avg(hits / size), 0) AS recall
        FROM models LEFT JOIN assessed USING (model) GROUP BY model
    ),
    metrics AS (SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1 FROM means)"""


HELD_OUT_RANKS_SQL = f"""{LAST_OUT_SQL}, {FACTOR_SCORES_SQL},
    ordered AS (
        SELECT model, customer_id, stock_code,
               row_number() OVER (PARTITION BY model, customer_id
                                  ORDER BY CASE WHEN seen IS NULL THEN score END DESC NULLS LAST, stock_code) AS rank
        FROM factor_scores
        LEFT JOIN (SELECT DISTINCT customer_id, stock_code, 1 AS seen FROM last_out WHERE NOT held)
        USING (customer_id, stock_code)
    ),
    ranks AS (FROM ordered SEMI JOIN (FROM last_out WHERE held) USING (customer_id, stock_code))"""


def _build_holdout(spark: SparkSession, data_dir: str) -> TimeHoldout:
    return build_time_holdout(
        inputs.interactions(spark, data_dir, require_date=True), TRAINING_CUTOFF
    )


def _build_leave_last_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.leave_last_out_pairs(
        inputs.interactions(spark, data_dir, require_date=True)
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, precision, recall and F1 at k=5 for each model's published recommendations."""
    recommendations = inputs.past_recommendations(spark, data_dir)
    return metrics.ranking_metrics_by_model(
        recommendations, _build_holdout(spark, data_dir).truth, recommendations
    )


RANKING_METRICS_SQL = f"""
    WITH {TRUTH_SQL}, lists AS (FROM past_recommendations WHERE list_rank <= 5), {_metrics_sql("past_recommendations")}
    SELECT * FROM metrics"""


def customer_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each customer's published hybrid recommendations against their later purchases."""
    recommendations = inputs.past_recommendations(spark, data_dir, "hybrid")
    return metrics.customer_metrics(
        recommendations, _build_holdout(spark, data_dir).truth
    )


CUSTOMER_RANKING_METRICS_SQL = f"""
    WITH {TRUTH_SQL},
    lists AS (
        SELECT DISTINCT customer_id, stock_code FROM past_recommendations WHERE model = 'hybrid' AND list_rank <= 5
    )
    SELECT customer_id, count(t.stock_code) AS truth_size, count(l.stock_code) AS list_size,
           count(*) FILTER (t.stock_code = l.stock_code) AS hits, hits / 5 AS "precision", hits / truth_size AS recall
    FROM truth t FULL JOIN lists l USING (customer_id, stock_code) GROUP BY customer_id HAVING truth_size > 0"""


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved collaborative filtering models on purchases made after they were trained."""
    return evaluate_models(
        inputs.load_saved_factors(spark, data_dir), _build_holdout(spark, data_dir)
    )


EVALUATE_SAVED_MODELS_SQL = f"""
    WITH {TRUTH_SQL}, {FACTOR_SCORES_SQL},
    lists AS (
        FROM factor_scores SEMI JOIN truth USING (customer_id) ANTI JOIN train USING (customer_id, stock_code)
        QUALIFY row_number() OVER (PARTITION BY model, customer_id ORDER BY score DESC, stock_code) <= 5
    ),
    {_metrics_sql("product_factors")}
    SELECT * FROM metrics"""


def evaluate_saved_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved hybrid model on test purchases of known products by known customers, allowing repurchases."""
    model = inputs.load_saved_hybrid(spark, data_dir)
    test_lines = splits.time_split(
        inputs.interactions(spark, data_dir, require_date=True), TRAINING_CUTOFF
    ).where("split = 'test'")
    test_pairs = join_lookup(
        get_purchased_pairs(test_lines),
        model.products.select("stock_code"),
        ["stock_code"],
        "semi",
    )
    return evaluate(
        model,
        materialize(
            metrics.truth_sets(test_pairs).join(model.customers, "customer_id", "semi")
        ),
    )


EVALUATE_SAVED_HYBRID_SQL = f"""
    WITH {DATED_PURCHASES_SQL}, {hybrid_ranks_sql()},
    truth AS (
        SELECT DISTINCT customer_id, stock_code
        FROM dated SEMI JOIN hybrid_customers USING (customer_id) SEMI JOIN hybrid_products USING (stock_code)
        WHERE invoice_date >= '{TRAINING_CUTOFF}'
    ),
    lists AS (SELECT 'hybrid' AS model, * FROM hybrid_ranks WHERE rank <= 5),
    {_metrics_sql("(SELECT 'hybrid' AS model)")}
    SELECT * EXCLUDE (model) FROM metrics"""


def held_out_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's latest purchase within the catalogue using the saved ALS model."""
    return scoring.held_out_rank(
        inputs.load_saved_als(spark, data_dir),
        _build_leave_last_out_pairs(spark, data_dir),
    )


HELD_OUT_RANK_SQL = f"WITH {HELD_OUT_RANKS_SQL} SELECT customer_id, stock_code, rank FROM ranks WHERE model = 'als'"


def leave_one_out_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out hit rate at k=10, mean reciprocal rank and median rank per saved collaborative model."""
    models = inputs.load_saved_factors(spark, data_dir)
    ranks = scoring.held_out_rank(models, _build_leave_last_out_pairs(spark, data_dir))
    return metrics.leave_one_out_metrics(ranks, models=models.products)


LEAVE_ONE_OUT_METRICS_SQL = f"""
    WITH {HELD_OUT_RANKS_SQL}
    SELECT model, count(rank) AS customers, coalesce(avg((rank <= 10)::INT), 0) AS hit_rate,
           coalesce(avg(1 / rank), 0) AS mrr, coalesce(median(rank), 0)::DOUBLE AS median_rank
    FROM (SELECT DISTINCT model FROM product_factors) LEFT JOIN ranks USING (model) GROUP BY model"""
