"""Build recommender training data from invoice lines.

Lines are deduplicated to customer-product pairs before being collected per customer. This bounds each group by the
catalogue size, even for trade accounts with very many lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.money import safe_divide
from basketwise.limits import get_task_count
from basketwise.operators.ordering import with_position
from basketwise.operators.skew import join_lookup
from basketwise.sources.storage import materialize

PAIR_KEYS = ("customer_id", "stock_code")

# Customers with fewer purchase lines than this have too little data for the history-based hybrid model.
MIN_ACTIVE_LINES = 5


def is_interaction(positive_only: bool = True, require_date: bool = False) -> Column:
    quantity = F.col("quantity")
    condition = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull()
    condition &= quantity > 0 if positive_only else quantity.isNotNull()
    return condition & F.col("invoice_date").isNotNull() if require_date else condition


def prepare_interactions(
    sales: DataFrame, positive_only: bool = True, require_date: bool = False
) -> DataFrame:
    """Keep lines with a non-null customer, product and quantity. By default, keep only purchases, not returns."""
    return sales.where(is_interaction(positive_only, require_date))


def count_lines_per_customer(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(F.count("*").alias("lines"))


def find_inactive_customers(
    lines: DataFrame, min_lines: int = MIN_ACTIVE_LINES
) -> DataFrame:
    """Return a materialized DataFrame of customers with fewer than ``min_lines`` lines."""
    return materialize(
        count_lines_per_customer(lines)
        .where(F.col("lines") < min_lines)
        .select("customer_id")
    )


def filter_active_customers(
    lines: DataFrame, min_lines: int = MIN_ACTIVE_LINES
) -> DataFrame:
    """Keep the lines of customers with at least ``min_lines`` lines by anti-joining the smaller, inactive set."""
    return join_lookup(
        lines, find_inactive_customers(lines, min_lines), ["customer_id"], "anti"
    ).select(*lines.columns)


def get_purchased_pairs(sales: DataFrame) -> DataFrame:
    """Return the distinct customer-product pairs with a purchase (the binary interaction matrix)."""
    return prepare_interactions(sales).select(*PAIR_KEYS).distinct()


def interaction_matrix(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate total quantity (``weight``) and line count (``lines``) by customer, product and ``group_cols``."""
    weight = F.sum(F.col("quantity").cast("double"))
    return lines.groupBy(*PAIR_KEYS, *group_cols).agg(
        weight.alias("weight"), F.count("*").alias("lines")
    )


def repartition_by_customer(df: DataFrame) -> DataFrame:
    """Hash-partition distinct pairs or per-customer rows across all tasks, so the results join without a shuffle.

    Map-side aggregation of distinct pairs into lists would not shrink the shuffle, and would sort them twice.
    """
    return df.repartition(get_task_count(df.sparkSession), "customer_id")


def collect_product_sets(pairs: DataFrame, output_col: str) -> DataFrame:
    """Collect distinct pairs into one array of stock codes per customer."""
    return (
        repartition_by_customer(pairs)
        .groupBy("customer_id")
        .agg(F.collect_list("stock_code").alias(output_col))
    )


def interaction_profile(lines: DataFrame, subsets: Mapping[str, Column]) -> DataFrame:
    """Return each named subset's interaction, customer and product counts, and its share of all lines."""
    counts = [F.count_if(condition).alias(name) for name, condition in subsets.items()]
    # Grouping sets give per-customer and per-product line counts for every subset in a single scan.
    entity_counts = lines.groupingSets(
        [[column] for column in PAIR_KEYS], *PAIR_KEYS
    ).agg(
        (F.grouping("customer_id") == 0).alias("is_customer"),
        F.count("*").alias("all_lines"),
        *counts
    )
    is_customer = F.col("is_customer")

    def sum_line_counts(name: str) -> Column:
        return F.coalesce(F.sum(F.when(is_customer, F.col(name))), F.lit(0))

    profiles = [
        F.struct(
            F.lit(name).alias("data_set"),
            sum_line_counts(name).alias("interactions"),
            F.count_if(is_customer & (F.col(name) > 0)).alias("customers"),
            F.count_if(~is_customer & (F.col(name) > 0)).alias("products"),
            safe_divide(sum_line_counts(name), sum_line_counts("all_lines")).alias(
                "share"
            ),
        )
        for name in subsets
    ]
    return entity_counts.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def build_id_dictionary(df: DataFrame, id_col: str) -> DataFrame:
    """Map a column's distinct non-null values to a zero-based index ``idx``, in ascending order."""
    ids = df.select(id_col).dropna().distinct()
    return with_position(ids, [id_col]).select(
        id_col, (F.col("position") - 1).alias("idx")
    )


def encode_ids(df: DataFrame, dictionary: DataFrame, index_col: str) -> DataFrame:
    """Add each id's dictionary index as ``index_col``. Rows whose id is not in the dictionary are dropped."""
    return join_lookup(
        df,
        dictionary.withColumnRenamed("idx", index_col),
        dictionary.drop("idx").columns,
    )


def decode_ids(df: DataFrame, dictionary: DataFrame, index_col: str) -> DataFrame:
    """Add the original ids by looking up ``index_col`` in the dictionary."""
    return join_lookup(df, dictionary.withColumnRenamed("idx", index_col), [index_col])
