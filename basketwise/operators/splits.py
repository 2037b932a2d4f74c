"""Train/test splitting and sampling.

Random values are derived by hashing the seed with each row's values, so they are deterministic across runs, input
order, partitioning and task retries. Duplicate lines are treated separately and may land in different splits.
"""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.dates import descending_time_key, timestamp_ntz_literal
from basketwise.functions.hashing import uniform
from basketwise.operators.interactions import (
    PAIR_KEYS,
    repartition_by_customer,
    filter_active_customers,
)
from basketwise.operators.ordering import (
    get_num_ranges,
    time_quantile,
    with_group_position,
    with_tile,
)
from basketwise.operators.skew import (
    find_hot_keys,
    join_lookup,
    with_duplicate_index,
    with_salt_bucket_count,
)
from basketwise.sources.storage import materialize

SEED = 42
TIME_SPLIT_SHARE = 0.8


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test").alias("split")


def time_cutoff(lines: DataFrame, share: float = TIME_SPLIT_SHARE) -> datetime | None:
    """Return the ``share`` quantile of ``invoice_date``. Lines with equal timestamps stay in the same split."""
    return time_quantile(lines, "invoice_date", share)


def time_split(lines: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Add ``split``: ``train`` for lines before the cutoff and ``test`` for the rest."""
    return lines.select(
        "*", _split_label(F.col("invoice_date") < timestamp_ntz_literal(cutoff))
    )


def aggregate_split_pairs(split_lines: DataFrame) -> DataFrame:
    """Materialize one row per customer-product pair, with its total quantity and line count in each split."""
    aggregations = []
    for split in ("train", "test"):
        in_split = F.col("split") == split
        weight = F.sum(F.when(in_split, F.col("quantity").cast("double")))
        aggregations += [
            weight.alias(f"{split}_weight"),
            F.count_if(in_split).alias(f"{split}_lines"),
        ]
    return materialize(split_lines.groupBy(*PAIR_KEYS).agg(*aggregations))


def select_split(pairs: DataFrame, split: str) -> DataFrame:
    """Return the ``train`` or ``test`` split from ``aggregate_split_pairs`` as an interaction matrix."""
    weight = F.col(f"{split}_weight")
    line_count = F.col(f"{split}_lines")
    return pairs.where(line_count > 0).select(
        *PAIR_KEYS, weight.alias("weight"), line_count.alias("lines")
    )


def drop_cold_start(pairs: DataFrame) -> DataFrame:
    """Return the test pairs from ``aggregate_split_pairs`` whose customer and product each occur in the training set."""
    train = select_split(pairs, "train")
    test = pairs.where("test_lines > 0").join(
        train.select("customer_id").distinct(), "customer_id", "semi"
    )
    warm_pairs = join_lookup(
        test, materialize(train.select("stock_code").distinct()), ["stock_code"], "semi"
    )
    return warm_pairs.select(
        *PAIR_KEYS,
        F.col("test_weight").alias("weight"),
        (F.col("train_lines") > 0).alias("repurchase"),
    )


def _with_random_value(
    lines: DataFrame, hash_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add ``copy`` and a uniform random ``draw`` in [0, 1). Together with ``hash_cols`` they form a unique sort key."""
    return with_duplicate_index(lines).withColumn(
        "draw", uniform(seed, *hash_cols, "copy")
    )


def per_customer_split(
    lines: DataFrame, share: float = 0.9, seed: int = SEED
) -> DataFrame:
    """Add ``customer_lines`` and ``split``, assigning a random ``share`` of each customer's lines to training.

    The training count is rounded down, but a customer's only line goes to training. Very large customers are ranked
    across several tasks to avoid skew.
    """
    window = Window.partitionBy("customer_id")
    order_cols = ["draw", *lines.columns, "copy"]
    position_exprs = {
        "position": F.row_number().over(window.orderBy(*order_cols)),
        "position_total": F.count("*").over(window),
    }
    hot_keys = find_hot_keys(lines, ["customer_id"])
    if hot_keys is None:
        ranked = _with_random_value(lines, lines.columns, seed).withColumns(
            position_exprs
        )
    else:
        bucketed = with_salt_bucket_count(lines, hot_keys, ["customer_id"])
        regular, skewed = (
            _with_random_value(bucketed.where(predicate), lines.columns, seed)
            for predicate in ("slices = 1", "slices > 1")
        )
        ranked_skewed = with_group_position(
            skewed,
            "customer_id",
            order_cols,
            ranges=F.floor(F.col("draw") * F.col("slices")),
        )
        ranked = regular.withColumns(position_exprs).unionByName(ranked_skewed)
    fraction = Fraction(str(share))
    total = F.col("position_total")
    is_train = (
        F.col("position").cast("bigint") * fraction.denominator
        <= total * fraction.numerator
    ) | (total == 1)
    return ranked.select(
        *lines.columns, total.alias("customer_lines"), _split_label(is_train)
    )


def kfold_split(lines: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Add a random 1-based ``fold``. Fold sizes differ by at most one line, with the larger folds first."""
    randomized = materialize(_with_random_value(lines, lines.columns, seed))
    range_id = F.floor(F.col("draw") * get_num_ranges(lines.sparkSession))
    tiled = with_tile(randomized, ["draw", *lines.columns, "copy"], folds, range_id)
    return tiled.select(*lines.columns, F.col("tile").alias("fold"))


def leave_last_out_split(lines: DataFrame) -> DataFrame:
    """Add ``split`` to dated lines, holding out each customer's latest line for testing.

    Customers with fewer than two lines are dropped. Ties are broken by lowest stock code, then lowest quantity.
    """
    other_cols = [
        name
        for name in lines.columns
        if name not in (*PAIR_KEYS, "invoice_date", "quantity")
    ]
    recency_key = F.struct(
        descending_time_key(F.col("invoice_date")).alias("age"),
        "stock_code",
        "quantity",
        *other_cols,
    )
    customers = lines.groupBy("customer_id").agg(
        F.min(recency_key).alias("latest"), F.count("*").alias("lines")
    )
    latest = materialize(customers.where("lines > 1").drop("lines"))
    flagged = join_lookup(lines, latest, ["customer_id"]).withColumn(
        "latest", recency_key == F.col("latest")
    )
    # Only duplicates of the latest line need an index to distinguish them.
    indexed = with_duplicate_index(flagged.where("latest")).unionByName(
        flagged.where("NOT latest"), allowMissingColumns=True
    )
    return indexed.select(*lines.columns, _split_label(~F.col("copy").eqNullSafe(1)))


def leave_last_out_pairs(lines: DataFrame) -> DataFrame:
    """Build an interaction matrix that excludes the lines ``leave_last_out_split`` would hold out.

    ``held_out`` flags the pair of each held-out line; its ``lines`` count is 0 if it had no other line. Nothing is
    held out for customers with a single line.
    """
    quantity = F.col("quantity").cast("double")
    pairs = lines.groupBy(*PAIR_KEYS).agg(
        F.sum(quantity).alias("weight"),
        F.count("*").alias("lines"),
        F.max("invoice_date").alias("last_date"),
        F.max_by(quantity, F.struct("invoice_date", -quantity)).alias("last_quantity"),
    )
    window = Window.partitionBy("customer_id")
    is_latest = (
        F.row_number().over(window.orderBy(F.desc("last_date"), "stock_code")) == 1
    )
    held_out_count = F.col("held_out").cast("int")
    return (
        repartition_by_customer(pairs)
        .withColumn("held_out", is_latest & (F.sum("lines").over(window) > 1))
        .select(
            *PAIR_KEYS,
            (F.col("weight") - held_out_count * F.col("last_quantity")).alias("weight"),
            (F.col("lines") - held_out_count).alias("lines"),
            "held_out",
        )
    )


def sample_customers(customers: DataFrame, n: int = 100, seed: int = SEED) -> DataFrame:
    """Flag exactly ``n`` customers as ``sampled``, or all of them if there are fewer. Expects one row per customer."""
    sampled_ids = (
        customers.select("customer_id")
        .orderBy(uniform(seed, "customer_id"), "customer_id")
        .limit(n)
    )
    # The broadcast side has at most n rows.
    flagged = customers.join(
        F.broadcast(sampled_ids.withColumn("sampled", F.lit(True))),
        "customer_id",
        "left",
    )
    return flagged.fillna({"sampled": False})


def sample_earliest_lines(
    lines: DataFrame, n: int = 1000, min_lines: int = 2
) -> DataFrame:
    """Return the ``n`` earliest lines across customers with at least ``min_lines`` lines."""
    return (
        filter_active_customers(lines, min_lines)
        .orderBy("invoice_date", *PAIR_KEYS, "quantity")
        .limit(n)
    )
