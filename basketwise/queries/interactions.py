"""Queries that prepare recommender training data: interactions, ID dictionaries, splits and samples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators import interactions, splits
from basketwise.operators.interactions import PAIR_KEYS, is_interaction
from basketwise.operators.skew import join_lookup
from basketwise.parallel import run_concurrently
from basketwise.queries import inputs
from basketwise.queries.inputs import DATED_PURCHASES_SQL, PURCHASES_SQL
from basketwise.sources.storage import materialize

TIMED_SQL = f"""{DATED_PURCHASES_SQL},
    cutoff AS (
        SELECT invoice_date FROM dated
        QUALIFY row_number() OVER (ORDER BY invoice_date) - 1 = (4 * (count(*) OVER () - 1) + 4) // 5
    ),
    timed AS (SELECT *, CASE WHEN invoice_date < (FROM cutoff) THEN 'train' ELSE 'test' END AS split FROM dated)"""

LAST_OUT_SQL = f"""{DATED_PURCHASES_SQL},
    last_out AS (
        SELECT *,
               row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC, stock_code, quantity) = 1 AS held
        FROM dated QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
    )"""


def _build_id_dictionaries(pairs_df: DataFrame) -> list[DataFrame]:
    """Build and materialize the customer and product ID dictionaries concurrently."""

    def materialize_dictionary(column: str) -> DataFrame:
        return materialize(interactions.build_id_dictionary(pairs_df, column))

    return run_concurrently(
        pairs_df.sparkSession,
        [partial(materialize_dictionary, column) for column in PAIR_KEYS],
    )


def active_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases of customers with at least five purchase lines."""
    purchases_df = interactions.prepare_interactions(inputs.read_sales(spark, data_dir))
    lines_df = purchases_df.select(
        *PAIR_KEYS, F.col("quantity").cast("double"), "description"
    )
    return interactions.filter_active_customers(lines_df)


ACTIVE_CUSTOMER_LINES_SQL = f"""
    WITH {PURCHASES_SQL}
    SELECT customer_id, stock_code, quantity::DOUBLE AS quantity, description
    FROM purchases QUALIFY count(*) OVER (PARTITION BY customer_id) >= 5"""


def interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data size for each of the three recommender jobs."""
    sales_df = inputs.read_sales(spark, data_dir)
    inactive_df = interactions.find_inactive_customers(
        interactions.prepare_interactions(sales_df)
    )
    flagged_df = join_lookup(
        sales_df,
        inactive_df.withColumn("inactive", F.lit(True)),
        ["customer_id"],
        "left",
    )
    subset_filters = {
        "hybrid_identity": is_interaction(positive_only=False),
        "collaborative": is_interaction(require_date=True),
        "hybrid_history": is_interaction() & F.col("inactive").isNull(),
    }
    return interactions.interaction_profile(flagged_df, subset_filters)


_PROFILE_SQL = """count(*) AS interactions, count(DISTINCT customer_id) AS customers,
    count(DISTINCT stock_code) AS products, count(*) / nullif((SELECT count(*) FROM whole), 0) AS share"""

INTERACTION_PROFILE_SQL = f"""
    WITH {DATED_PURCHASES_SQL}, whole AS (FROM invoice_lines)
    SELECT 'hybrid_identity' AS data_set, {_PROFILE_SQL}
    FROM whole WHERE stock_code IS NOT NULL AND quantity IS NOT NULL
    UNION ALL SELECT 'collaborative', {_PROFILE_SQL} FROM dated
    UNION ALL SELECT 'hybrid_history', {_PROFILE_SQL} FROM ({ACTIVE_CUSTOMER_LINES_SQL})"""


def time_split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the interactions, customers and products in the time split's train and test sets."""
    split_filters = {split: F.col("split") == split for split in ("train", "test")}
    return interactions.interaction_profile(time_split(spark, data_dir), split_filters)


TIME_SPLIT_PROFILE_SQL = f"""
    WITH {TIMED_SQL}, whole AS (FROM timed)
    SELECT 'train' AS data_set, {_PROFILE_SQL} FROM timed WHERE split = 'train'
    UNION ALL SELECT 'test', {_PROFILE_SQL} FROM timed WHERE split = 'test'"""


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product IDs with their dense indexes after an encode/decode round trip."""
    interactions_df = inputs.interactions(spark, data_dir, positive_only=False)
    mapping_dfs = []
    for entity, column, dictionary_df in zip(
        ("customer", "product"), PAIR_KEYS, _build_id_dictionaries(interactions_df)
    ):
        indexes_df = (
            interactions.encode_ids(interactions_df, dictionary_df, "idx")
            .select("idx")
            .distinct()
        )
        decoded_df = interactions.decode_ids(indexes_df, dictionary_df, "idx")
        mapping_dfs.append(
            decoded_df.select(
                F.lit(entity).alias("side"),
                F.col(column).cast("string").alias("id"),
                "idx",
            )
        )
    return DataFrame.union(*mapping_dfs)


ID_DICTIONARIES_SQL = """
    WITH used AS (SELECT * FROM invoice_lines WHERE stock_code IS NOT NULL AND quantity IS NOT NULL)
    SELECT 'customer' AS side, customer_id::VARCHAR AS id, dense_rank() OVER (ORDER BY customer_id) - 1 AS idx FROM used
    UNION SELECT 'product', stock_code, dense_rank() OVER (ORDER BY stock_code) - 1 FROM used"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse customer-product matrix of purchased quantities."""
    matrix_df = materialize(
        interactions.interaction_matrix(inputs.interactions(spark, data_dir))
    )
    for dictionary_df, index_column in zip(
        _build_id_dictionaries(matrix_df), ("customer_idx", "product_idx")
    ):
        matrix_df = interactions.encode_ids(matrix_df, dictionary_df, index_column)
    return matrix_df.select(*PAIR_KEYS, "customer_idx", "product_idx", "weight")


INTERACTION_MATRIX_SQL = f"""
    WITH {PURCHASES_SQL}
    SELECT customer_id, stock_code, dense_rank() OVER (ORDER BY customer_id) - 1 AS customer_idx,
           dense_rank() OVER (ORDER BY stock_code) - 1 AS product_idx, sum(quantity)::DOUBLE AS weight
    FROM purchases GROUP BY customer_id, stock_code"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split purchases into train and test sets at the exact 80th percentile of invoice date."""
    interactions_df = inputs.interactions(spark, data_dir, require_date=True)
    return splits.time_split(interactions_df, splits.time_cutoff(interactions_df))


TIME_SPLIT_SQL = f"WITH {TIMED_SQL} SELECT customer_id, stock_code, quantity, invoice_date, split FROM timed"


def warm_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time split's test matrix, excluding cold-start customers and products."""
    return splits.drop_cold_start(
        splits.aggregate_split_pairs(time_split(spark, data_dir))
    )


WARM_TEST_PAIRS_SQL = f"""
    WITH {TIMED_SQL}, train AS (FROM timed WHERE split = 'train')
    SELECT customer_id, stock_code, (sum(quantity) FILTER (split = 'test'))::DOUBLE AS weight,
           bool_or(split = 'train') AS repurchase
    FROM timed SEMI JOIN train USING (customer_id) SEMI JOIN train t USING (stock_code)
    GROUP BY customer_id, stock_code HAVING weight IS NOT NULL"""


def per_customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split each customer's purchases 90/10 into train and test sets."""
    return splits.per_customer_split(inputs.interactions(spark, data_dir))


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign all interactions to three equal-sized folds."""
    return splits.kfold_split(inputs.interactions(spark, data_dir, positive_only=False))


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each customer's latest purchase for testing, dropping customers with fewer than two purchases."""
    return splits.leave_last_out_split(
        inputs.interactions(spark, data_dir, require_date=True)
    )


LEAVE_LAST_OUT_SPLIT_SQL = f"""
    WITH {LAST_OUT_SQL}
    SELECT customer_id, stock_code, quantity, invoice_date, CASE WHEN held THEN 'test' ELSE 'train' END AS split
    FROM last_out"""


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least two purchases, flagging a deterministic sample of 100."""
    customers_df = interactions.count_lines_per_customer(
        inputs.interactions(spark, data_dir, require_date=True)
    )
    return splits.sample_customers(customers_df.where("lines > 1"))


def earliest_lines_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 1,000 purchase lines from customers with at least two purchases."""
    return splits.sample_earliest_lines(
        inputs.interactions(spark, data_dir, require_date=True)
    )


EARLIEST_LINES_SAMPLE_SQL = f"""
    WITH {LAST_OUT_SQL}
    SELECT customer_id, stock_code, quantity, invoice_date FROM last_out
    ORDER BY invoice_date, customer_id, stock_code, quantity LIMIT 1000"""
