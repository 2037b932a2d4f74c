"""Jobs that publish and refresh recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.models.factors import FactorModel
from basketwise.models.hybrid import HybridModel
from basketwise.operators.interactions import PAIR_KEYS, get_purchased_pairs
from basketwise.operators.scoring import (
    answer_requests,
    recommend_top_n,
    recommend_unseen,
    explode_recommendations,
)
from basketwise.plans.run import Run
from basketwise.sources.snapshots import (
    export_recommendations_csv,
    write_parquet_snapshot,
    publish_dataset,
)
from basketwise.sources.storage import materialize
from basketwise.sources.tables import Table, write_table_if_empty


def batch_scoring(model: HybridModel, csv_dir: str, table: Table, n: int = 5) -> None:
    """Write every customer's top ``n`` recommendations to CSV and to a table.

    If the table already holds rows, ``TableNotEmptyError`` is raised before anything is scored or written.
    """
    table.require_empty()
    recommendations = materialize(recommend_top_n(model.factor_model(), n))
    export_recommendations_csv(recommendations, csv_dir)
    write_table_if_empty(recommendations, table)


def recommend_for_requests(
    model: FactorModel, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Process recommendation requests, returning one row per request, customer and rank.

    Writes to ``output_dir``: all responses as ``answers``, and each request's null and unknown customers as
    ``unknown_customers``.
    """
    responses = write_parquet_snapshot(
        answer_requests(model, requests), f"{output_dir}/answers"
    )
    publish_dataset(
        responses.where("status != 'ok'").drop("status", "items"),
        f"{output_dir}/unknown_customers",
    )
    return explode_recommendations(responses.drop("status"))


def refresh_recommendations(
    run: Run, model: FactorModel, sales: DataFrame, target_table: Table, n: int = 5
) -> DataFrame:
    """Upsert recommendations for customers in the model whose list is missing or contains a product they have bought.

    Returns those customers with ``action`` set to ``inserted`` or ``replaced``. All other lists are unchanged.
    """
    purchases = run.snapshot("bought", lambda: get_purchased_pairs(sales))

    def find_customers_to_refresh() -> DataFrame:
        recommended_pairs = target_table.read().select(*PAIR_KEYS).distinct()
        flagged = recommended_pairs.join(
            purchases.withColumn("stale", F.lit(True)), list(PAIR_KEYS), "left"
        )
        stale_flags = flagged.groupBy("customer_id").agg(
            (F.count("stale") > 0).alias("stale")
        )
        action = F.when(F.col("stale").isNull(), "inserted").when(
            F.col("stale"), "replaced"
        )
        return (
            model.customers.join(stale_flags, "customer_id", "left")
            .select("customer_id", action.alias("action"))
            .dropna()
        )

    customers_to_refresh = run.snapshot("due", find_customers_to_refresh)
    updates = run.snapshot(
        "renewed",
        lambda: recommend_unseen(
            model.for_customers(customers_to_refresh, skip_unknown=True), purchases, n
        ),
    )
    run.step(
        "upsert",
        lambda: target_table.upsert(
            updates, customers_to_refresh.select("customer_id"), run.id()
        ),
    )
    return customers_to_refresh
