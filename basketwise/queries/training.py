"""Recommender training, validation and tuning. Each model is saved, and results are read back from storage."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.models import als, collaborative
from basketwise.models.hybrid import HISTORY_HYBRID, IDENTITY_HYBRID
from basketwise.operators.interactions import interaction_matrix
from basketwise.plans import collaborative as collaborative_jobs
from basketwise.plans import hybrid as hybrid_jobs
from basketwise.plans import selection
from basketwise.queries import inputs
from basketwise.sources.datasets import read_table
from basketwise.sources.storage import new_scratch_folder


def _fit_and_save(
    spark: SparkSession, data_dir: str, fit: collaborative_jobs.Trainer
) -> DataFrame:
    matrix = interaction_matrix(inputs.interactions(spark, data_dir))
    return fit(matrix).save(new_scratch_folder(spark, "model")).entries()


def _build_hybrid_args(
    spark: SparkSession, data_dir: str
) -> tuple[str, frozenset[str], str]:
    """Return the warehouse table name, the stop words and a new scratch folder for the model."""
    return (
        inputs.get_warehouse_table_name(spark, data_dir),
        inputs.stop_words(spark, data_dir),
        new_scratch_folder(spark, "model"),
    )


def fit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit implicit-feedback alternating least squares (ALS) and return the customer and product factors."""
    return _fit_and_save(spark, data_dir, als.fit_als).drop("bias")


def fit_bpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Bayesian personalised ranking (BPR) and return the factors and product biases."""
    return _fit_and_save(spark, data_dir, collaborative.fit_bpr)


def fit_logistic_mf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic matrix factorisation and return the factors and biases."""
    return _fit_and_save(spark, data_dir, collaborative.fit_logistic_mf)


def fit_hybrid_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hybrid model on all purchases, using customer identity and description words as features."""
    table, stop_words, folder = _build_hybrid_args(spark, data_dir)
    model = hybrid_jobs.train_hybrid(
        hybrid_jobs.all_lines(spark, table), stop_words, folder, IDENTITY_HYBRID
    )
    return model.factor_model().entries()


def fit_hybrid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hybrid model on active customers' purchases, using purchase history and description terms as features."""
    table, stop_words, folder = _build_hybrid_args(spark, data_dir)
    model = hybrid_jobs.train_hybrid(
        hybrid_jobs.active_purchases(spark, table), stop_words, folder, HISTORY_HYBRID
    )
    return model.factor_model().entries()


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the saved ALS model on current purchases and return the objective after each of five iterations."""
    table = inputs.get_warehouse_table_name(spark, data_dir)
    saved_model = inputs.load_saved_als(spark, data_dir)
    return collaborative_jobs.warm_start_als(
        inputs.create_scratch_run(spark), table, saved_model.products
    )


def collaborative_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer, using ALS trained on the earliest 80% of purchases."""
    table = inputs.get_warehouse_table_name(spark, data_dir)
    return collaborative_jobs.recommend_from_purchases(
        spark, table, new_scratch_folder(spark, "collaborative")
    )


def compare_collaborative_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-5 ranking metrics for the three collaborative models on the same temporal split."""
    return collaborative_jobs.compare_models(
        spark, inputs.get_warehouse_table_name(spark, data_dir)
    )


def sampled_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collaborative model's recommendations and hits for every evaluated customer, for later sampling."""
    table = inputs.get_warehouse_table_name(spark, data_dir)
    return collaborative_jobs.compare_by_customer(
        spark, table, new_scratch_folder(spark, "comparison")
    )


def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an ALS model, save it with its purchase history and serve all recommendation requests."""
    table = inputs.get_warehouse_table_name(spark, data_dir)
    folder = new_scratch_folder(spark, "model")
    recommender = collaborative_jobs.train_recommender(spark, table, folder)
    return recommender.answer(read_table(spark, data_dir, "recommendation_requests"))


def select_best_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ALS, hybrid and popularity models by precision on one temporal split, with and without repurchases."""
    return selection.select_best_recommender(
        spark, *_build_hybrid_args(spark, data_dir)
    )


def leave_one_out_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each customer's latest purchase and evaluate its rank after training on the rest."""
    return collaborative_jobs.leave_one_out_evaluation(
        spark, inputs.get_warehouse_table_name(spark, data_dir)
    )


def hybrid_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the history-based hybrid model on a per-customer 90/10 holdout split."""
    return hybrid_jobs.evaluate_holdout(spark, *_build_hybrid_args(spark, data_dir))


def hybrid_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the identity-based hybrid model with 3-fold cross-validation."""
    return hybrid_jobs.cross_validate(spark, *_build_hybrid_args(spark, data_dir))


def tune_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four hybrid hyperparameter configurations on the same holdout set and flag the best."""
    return hybrid_jobs.tune_hybrid(spark, *_build_hybrid_args(spark, data_dir))
