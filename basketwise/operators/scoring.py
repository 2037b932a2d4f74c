"""Scores, top-N lists and ranks from a factor model."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from basketwise.models.factors import FactorModel
from basketwise.operators.catalogue import Catalogue
from basketwise.operators.catalogue_scan import CatalogueQuery, scan_catalogue
from basketwise.operators.clustered_catalogue import CALIBRATION_CUSTOMERS
from basketwise.operators.interactions import (
    PAIR_KEYS,
    repartition_by_customer,
    collect_product_sets,
)
from basketwise.operators.skew import join_lookup
from basketwise.schemas import BIGINT, DOUBLE, STRING, struct
from basketwise.sources.storage import materialize

DEFAULT_REQUEST_LENGTH = 10
ITEMS = ArrayType(struct(stock_code=STRING, score=DOUBLE))


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Score distinct customer-product pairs with one model. ``score`` is null if either id is unknown to the model.

    Pairs are grouped by customer to avoid copying a vector for every pair.
    """
    query_df = collect_product_sets(pairs, "wanted").join(
        model.customer_vectors(), "customer_id", "left"
    )
    partial_scores = F.collect_list("answer")
    merge_expr = F.aggregate(
        partial_scores, partial_scores[0], lambda acc, x: F.zip_with(acc, x, F.ifnull)
    )
    query = CatalogueQuery(
        Catalogue.scores_of, ArrayType(DOUBLE), ["customer_id", "wanted"]
    )
    scored = scan_catalogue(model, query_df, query, merge_expr)
    return scored.select(
        "customer_id", F.inline(F.arrays_zip("wanted", "answer"))
    ).toDF(*PAIR_KEYS, "score")


def recommend_top_n(
    model: FactorModel, n: int = DEFAULT_REQUEST_LENGTH, decimals: int | None = None
) -> DataFrame:
    """Return each customer's top ``n`` products, including past purchases, as rows with a one-based ``rank``.

    Ties are broken by ascending stock code. If ``decimals`` is set, scores are compared after rounding.
    """
    customers = model.customer_vectors().withColumn("top_n", F.lit(n))
    return explode_recommendations(
        _compute_top_n_lists(model, customers, None, decimals).drop("top_n")
    )


def recommend_unseen(
    model: FactorModel,
    purchases: DataFrame,
    n: int = 5,
    approximate: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Like ``recommend_top_n``, but exclude the distinct customer-product pairs in ``purchases``.

    With ``approximate``, only the most promising part of the catalogue is scored. List lengths are unchanged and
    scores remain exact, but recall is about 98%.
    """
    customers = model.customer_vectors().withColumn("top_n", F.lit(n))
    return explode_recommendations(
        _compute_top_n_lists(model, customers, purchases, decimals, approximate).drop(
            "top_n"
        )
    )


def explode_recommendations(lists: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per product, with ``rank``, ``stock_code`` and ``score``."""
    keys = lists.drop("items").columns
    exploded = lists.select(*keys, F.posexplode("items").alias("place", "item"))
    return exploded.select(
        *keys, (F.col("place") + 1).cast("bigint").alias("rank"), "item.*"
    )


def answer_requests(
    model: FactorModel, requests: DataFrame, purchases: DataFrame | None = None
) -> DataFrame:
    """Return the ``status`` and ranked ``items`` for each distinct request and customer.

    A null or unknown customer gets the status ``unknown_customer`` and no items, without affecting other customers in
    the request. Each customer is scored once per list length, no matter how many requests include them.
    """
    top_n = F.coalesce("top_n", F.lit(DEFAULT_REQUEST_LENGTH)).alias("top_n")
    normalized_requests = requests.select("request_id", "customer_id", top_n)
    customers = (
        normalized_requests.drop("request_id")
        .distinct()
        .join(model.customer_vectors(), "customer_id")
    )
    lists = materialize(_compute_top_n_lists(model, customers, purchases))
    return join_lookup(
        normalized_requests.distinct(), lists, ["customer_id", "top_n"], "left"
    ).select(
        "request_id",
        "customer_id",
        F.when(F.col("items").isNull(), "unknown_customer")
        .otherwise("ok")
        .alias("status"),
        F.coalesce("items", F.array()).alias("items"),
    )


def held_out_rank(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Return the one-based rank of each customer's held-out product among all products in the model.

    ``pairs`` comes from ``splits.leave_last_out_pairs``. Products in a customer's training lines rank last, including
    the held-out product if it is a repurchase. Customers and held-out products unknown to the model are dropped.
    """
    in_training = F.col("lines") > 0
    baskets = pairs.groupBy("customer_id").agg(
        F.collect_list(F.when(in_training, F.col("stock_code"))).alias("excluded"),
        F.max(F.when(F.col("held_out"), F.col("stock_code"))).alias("stock_code"),
        F.bool_or(F.col("held_out") & in_training).alias("repurchase"),
    )
    customers = repartition_by_customer(model.customer_vectors()).join(
        baskets, "customer_id"
    )
    targets = model.product_vectors().withColumnRenamed("vector", "target")
    query_df = join_lookup(customers, targets, [*model.keys, "stock_code"])
    keys = [*model.keys, "customer_id", "stock_code"]
    counts = scan_catalogue(
        model,
        query_df,
        CatalogueQuery(Catalogue.products_ahead, BIGINT, keys),
        F.sum("answer"),
    )
    return counts.select(*keys, (F.col("answer") + 1).alias("rank"))


def _with_excluded_products(
    customers: DataFrame, purchases: DataFrame | None
) -> DataFrame:
    if purchases is None:
        # Use empty arrays: Spark takes quadratic time to serialize consecutive null arrays to Python.
        return repartition_by_customer(customers).withColumn(
            "excluded", F.array().cast("array<string>")
        )
    return repartition_by_customer(customers).join(
        collect_product_sets(purchases, "excluded"), "customer_id", "left"
    )


def _compute_top_n_lists(
    model: FactorModel,
    customers: DataFrame,
    purchases: DataFrame | None,
    decimals: int | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Replace each customer's ``vector`` with their ``top_n`` highest-scoring ``items``."""
    keys = customers.drop("vector").columns
    query_df = _with_excluded_products(customers, purchases)
    calibration_sample = None
    if approximate:
        sampled_customers = customers.orderBy(F.xxhash64("customer_id"), *keys).limit(
            CALIBRATION_CUSTOMERS
        )
        sampled_purchases = purchases.join(
            F.broadcast(sampled_customers.select("customer_id")), "customer_id", "semi"
        )
        calibration_sample = _with_excluded_products(
            sampled_customers, sampled_purchases
        ).toArrow()

    def with_sort_key(item: Column) -> Column:
        score = item["score"] if decimals is None else F.round(item["score"], decimals)
        return F.struct((-score).alias("demerit"), item.alias("item"))

    ordered = F.sort_array(
        F.transform(F.flatten(F.collect_list("answer")), with_sort_key)
    )["item"]
    merge_expr = F.slice(ordered, 1, F.greatest("top_n", F.lit(0)))
    query = CatalogueQuery(
        partial(Catalogue.top_lists, decimals=decimals), ITEMS, keys, calibration_sample
    )
    lists = scan_catalogue(model, query_df, query, merge_expr)
    return lists.withColumnRenamed("answer", "items")
