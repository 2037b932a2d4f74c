"""Queries that score with the saved models and publish the recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.models.als import fold_in
from basketwise.operators import popularity, scoring
from basketwise.operators.interactions import (
    PAIR_KEYS,
    get_purchased_pairs,
    interaction_matrix,
)
from basketwise.plans import publishing
from basketwise.queries import inputs
from basketwise.queries.features import NEW_PRODUCT_FEATURES_SQL
from basketwise.queries.inputs import PURCHASES_SQL
from basketwise.sources import snapshots, tables
from basketwise.sources.datasets import read_table
from basketwise.sources.storage import materialize, new_scratch_folder

FACTOR_SCORES_SQL = """
    factor_scores AS (
        SELECT model, customer_id, stock_code, list_dot_product(c.factors::DOUBLE[], p.factors::DOUBLE[]) AS score
        FROM customer_factors c JOIN product_factors p USING (model)
    )"""

UNSEEN_RANKS_SQL = f"""{PURCHASES_SQL}, {FACTOR_SCORES_SQL},
    unseen AS (
        SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS rank,
               stock_code, score
        FROM factor_scores ANTI JOIN purchases USING (customer_id, stock_code) WHERE model = 'als'
    )"""

_SAVED_FEATURES_SQL = """
    SELECT stock_code, unnest(features, recursive := true) FROM hybrid_products
    UNION ALL SELECT stock_code, NULL, NULL FROM hybrid_products"""


def hybrid_ranks_sql(
    features_sql: str = _SAVED_FEATURES_SQL, order_by: str = "score"
) -> str:
    """Build the ``hybrid_ranks`` CTE, which ranks every product in ``features_sql`` for each customer."""
    return f"""
    term_scores AS (
        SELECT customer_id, term, list_dot_product(c.embedding::DOUBLE[], t.embedding::DOUBLE[]) + t.bias AS score
        FROM hybrid_customers c, hybrid_terms t
    ),
    weights AS ({features_sql}),
    hybrid_scores AS (
        SELECT customer_id, stock_code, bias::DOUBLE + coalesce(sum(weight * score ORDER BY term), 0) AS score
        FROM (SELECT customer_id, bias, weights.* FROM hybrid_customers, weights)
        LEFT JOIN term_scores USING (customer_id, term) GROUP BY customer_id, stock_code, bias
    ),
    hybrid_ranks AS (
        SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY {order_by} DESC, stock_code) AS rank,
               stock_code, score
        FROM hybrid_scores
    )"""


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct customer-product pair in the sales data with the saved ALS model."""
    pairs_df = inputs.read_sales(spark, data_dir).select(*PAIR_KEYS).dropna().distinct()
    return scoring.score_pairs(inputs.load_saved_als(spark, data_dir), pairs_df)


SCORE_PAIRS_SQL = f"""
    WITH {FACTOR_SCORES_SQL}
    SELECT customer_id, stock_code, score
    FROM (SELECT DISTINCT customer_id, stock_code FROM invoice_lines WHERE stock_code IS NOT NULL)
    LEFT JOIN (FROM factor_scores WHERE model = 'als') USING (customer_id, stock_code)"""


def hybrid_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore past recommendations with the saved hybrid model."""
    pairs_df = (
        inputs.past_recommendations(spark, data_dir).select(*PAIR_KEYS).distinct()
    )
    return scoring.score_pairs(
        inputs.load_saved_hybrid(spark, data_dir).factor_model(), pairs_df
    )


HYBRID_PAIR_SCORES_SQL = f"""
    WITH {hybrid_ranks_sql()}
    SELECT DISTINCT customer_id, stock_code, h.score
    FROM past_recommendations LEFT JOIN hybrid_scores h USING (customer_id, stock_code)"""


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unpurchased products for each customer in the saved ALS model."""
    return scoring.recommend_unseen(
        inputs.load_saved_als(spark, data_dir),
        get_purchased_pairs(inputs.read_sales(spark, data_dir)),
    )


RECOMMEND_UNSEEN_SQL = f"WITH {UNSEEN_RANKS_SQL} SELECT * FROM unseen WHERE rank <= 5"


def approx_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``recommend_unseen`` by scoring only each customer's best-matching product clusters."""
    purchased_df = get_purchased_pairs(inputs.read_sales(spark, data_dir))
    return scoring.recommend_unseen(
        inputs.load_saved_als(spark, data_dir), purchased_df, approximate=True
    )


def recommend_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold new customers into the saved ALS model without retraining and recommend five unpurchased products each."""
    matrix_df = materialize(interaction_matrix(inputs.interactions(spark, data_dir)))
    return scoring.recommend_unseen(
        fold_in(inputs.load_saved_als(spark, data_dir), matrix_df),
        matrix_df,
        decimals=6,
    )


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved hybrid model's top-N products for the customer in each request."""
    model = inputs.load_saved_hybrid(spark, data_dir)
    requests_df = read_table(spark, data_dir, "recommendation_requests")
    return publishing.recommend_for_requests(
        model.factor_model(), requests_df, new_scratch_folder(spark, "requests")
    )


RECOMMEND_FOR_REQUESTS_SQL = f"""
    WITH {hybrid_ranks_sql()}
    SELECT DISTINCT request_id, customer_id, rank, stock_code, score
    FROM recommendation_requests JOIN hybrid_ranks USING (customer_id) WHERE rank <= coalesce(top_n, 10)"""


def recommend_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five new products per customer, scored by the hybrid model from text features only."""
    model = inputs.load_saved_hybrid(spark, data_dir).for_new_products(
        inputs.read_raw_invoice_lines(spark, data_dir)
    )
    return scoring.recommend_top_n(model.factor_model(), 5, decimals=6)


RECOMMEND_NEW_PRODUCTS_SQL = f"""
    WITH {hybrid_ranks_sql(NEW_PRODUCT_FEATURES_SQL, "round(score, 6)")} SELECT * FROM hybrid_ranks WHERE rank <= 5"""


def popular_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five unpurchased products per customer, ranked by distinct buyer count."""
    return popularity.popular_unseen(inputs.read_sales(spark, data_dir))


POPULAR_UNSEEN_SQL = f"""
    WITH {PURCHASES_SQL},
    popular AS (SELECT stock_code, count(DISTINCT customer_id) AS buyers FROM purchases GROUP BY ALL)
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, stock_code) AS rank,
           stock_code, buyers
    FROM (FROM (SELECT DISTINCT customer_id FROM invoice_lines), popular)
    ANTI JOIN purchases USING (customer_id, stock_code) QUALIFY rank <= 5"""


def hybrid_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved hybrid model's top five products per customer to CSV and a table, and return the table."""
    table = inputs.create_scratch_table(spark, tables.delivery_table)
    publishing.batch_scoring(
        inputs.load_saved_hybrid(spark, data_dir),
        new_scratch_folder(spark, "csv"),
        table,
    )
    return table.read()


HYBRID_BATCH_SCORING_SQL = f"""
    WITH {hybrid_ranks_sql()}
    SELECT customer_id::VARCHAR AS customer_id, stock_code, score, rank FROM hybrid_ranks WHERE rank <= 5"""


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the hybrid model, reload it and return all of its entries."""
    return (
        inputs.load_saved_hybrid(spark, data_dir)
        .save(new_scratch_folder(spark, "model"))
        .entries()
    )


MODEL_STORE_ROUND_TRIP_SQL = """
    SELECT 'customer' AS kind, customer_id::VARCHAR AS id, bias::DOUBLE AS bias, NULL::DOUBLE AS idf,
           NULL::VARCHAR[] AS terms, embedding::DOUBLE[] AS vector
    FROM hybrid_customers
    UNION ALL SELECT 'term', term, bias, idf, NULL, embedding FROM hybrid_terms
    UNION ALL SELECT 'product', stock_code, NULL, NULL, [f.term FOR f IN features], [f.weight FOR f IN features]
              FROM hybrid_products"""


def export_recommendations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ALS recommendations (without ranks) and hybrid recommendations (with ranks) to CSV and read both back."""

    def round_trip_csv(model_name: str, with_rank: bool) -> DataFrame:
        output_dir = new_scratch_folder(spark, f"{model_name}-csv")
        snapshots.export_recommendations_csv(
            inputs.past_recommendations(spark, data_dir, model_name),
            output_dir,
            with_rank,
        )
        return snapshots.read_recommendations_csv(spark, output_dir, with_rank).select(
            F.lit(model_name).alias("model"), "*"
        )

    return round_trip_csv("als", with_rank=False).unionByName(
        round_trip_csv("hybrid", with_rank=True), allowMissingColumns=True
    )


EXPORT_RECOMMENDATIONS_CSV_SQL = """
    SELECT model, customer_id, stock_code, score, CASE WHEN model = 'hybrid' THEN list_rank END AS rank
    FROM past_recommendations WHERE model IN ('als', 'hybrid')"""


def load_recommendations_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hybrid recommendations into an empty table, falling back to ALS if the table is still empty."""
    table = inputs.create_scratch_table(spark, tables.delivery_table)
    for model_name in ("hybrid", "als"):
        try:
            tables.write_table_if_empty(
                inputs.past_recommendations(spark, data_dir, model_name), table
            )
        except tables.TableNotEmptyError:
            break
    return table.read()


LOAD_RECOMMENDATIONS_IF_EMPTY_SQL = """
    SELECT customer_id::VARCHAR AS customer_id, stock_code, score, list_rank AS rank FROM past_recommendations
    WHERE model = (SELECT max(model) FROM past_recommendations WHERE model IN ('als', 'hybrid'))"""


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stale or missing recommendation lists and return all published lists with the action taken on each."""
    published_table = inputs.create_scratch_table(
        spark, tables.list_table, inputs.past_recommendations(spark, data_dir, "als")
    )
    model = inputs.load_saved_als(spark, data_dir)
    sales_df = inputs.read_sales(spark, data_dir)
    actions_df = publishing.refresh_recommendations(
        inputs.create_scratch_run(spark), model, sales_df, published_table
    )
    return (
        published_table.read()
        .join(actions_df, "customer_id", "left")
        .fillna({"action": "kept"})
    )


REFRESH_RECOMMENDATIONS_SQL = f"""
    WITH {UNSEEN_RANKS_SQL},
    published AS (
        SELECT customer_id, list_rank AS rank, stock_code, score FROM past_recommendations WHERE model = 'als'
    ),
    stale AS (SELECT customer_id FROM published JOIN purchases USING (customer_id, stock_code)),
    due AS (
        SELECT customer_id,
               CASE WHEN customer_id NOT IN (SELECT customer_id FROM published) THEN 'inserted'
                    WHEN customer_id IN (FROM stale) THEN 'replaced' END AS action
        FROM customer_factors WHERE model = 'als'
    )
    SELECT * FROM unseen JOIN due USING (customer_id) WHERE rank <= 5 AND action IS NOT NULL
    UNION ALL SELECT published.*, 'kept' FROM published LEFT JOIN due USING (customer_id) WHERE action IS NULL"""
