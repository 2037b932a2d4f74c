import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwise.models.factors import FactorModel
from basketwise.operators import scoring
from basketwise.operators.catalogue import Catalogue
from basketwise.operators.clustered_catalogue import (
    ClusteredCatalogue,
    cluster_products,
)
from basketwise.queries import recommending
from basketwise.schemas import create_small_dataframe
from tests.comparing import assert_same_rows


def dot(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += a * b
    return total


def make_random_scoring_inputs(seed, num_products, num_customers):
    """Generate random product vectors and customer requests.

    Many product vectors are duplicates, and their dot products are sensitive to summation order.
    Each customer excludes a few, nearly all or all products as already purchased.
    """
    rng = np.random.default_rng(seed)
    distinct_vectors = rng.normal(size=(num_products // 2 + 1, 19))
    catalogue = {
        f"P{i}": distinct_vectors[rng.integers(len(distinct_vectors))].tolist()
        for i in range(num_products)
    }
    customers = [
        {
            "vector": (rng.normal(size=19) * (i % 10 > 0)).tolist(),
            "excluded": [
                "unknown",
                *(
                    code
                    for code in catalogue
                    if rng.random() < (0.1, 0.1, 0.98, 1)[i % 4]
                ),
            ],
            "top_n": (5, 5, 0, 1, 1000)[i % 5],
        }
        for i in range(num_customers)
    ]
    schema = pa.schema({"stock_code": pa.string(), "vector": pa.list_(pa.float64())})
    return (
        catalogue,
        pa.table([list(catalogue), list(catalogue.values())], schema),
        customers,
    )


def brute_force_recommendations(catalogue, customer):
    scores = {
        code: dot(customer["vector"], catalogue[code])
        for code in catalogue.keys() - customer["excluded"]
    }
    ranked_codes = sorted(scores, key=lambda code: (-scores[code], code))
    return [{"stock_code": code, "score": scores[code]} for code in ranked_codes]


@settings(deadline=None, max_examples=25, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(0, 150))
def test_top_n_exactly_matches_brute_force(seed, num_products):
    catalogue, product_table, customers = make_random_scoring_inputs(
        seed, num_products, 20
    )
    expected = [
        brute_force_recommendations(catalogue, customer)[: customer["top_n"]]
        for customer in customers
    ]
    assert (
        Catalogue(product_table).top_lists(pa.Table.from_pylist(customers)).to_pylist()
        == expected
    )


@settings(deadline=None, max_examples=25, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(1, 150))
def test_ranks_match_brute_force(seed, num_products):
    catalogue, product_table, customers = make_random_scoring_inputs(
        seed, num_products, 20
    )
    expected = []
    for i, customer in enumerate(customers):
        code = f"P{i * 7 % num_products}"
        customer |= {
            "stock_code": code,
            "target": catalogue[code],
            "repurchase": code in customer["excluded"],
        }
        ranked_codes = [
            item["stock_code"]
            for item in brute_force_recommendations(catalogue, customer)
        ] + sorted(customer["excluded"])
        expected.append(ranked_codes.index(code))
    assert (
        Catalogue(product_table)
        .products_ahead(pa.Table.from_pylist(customers))
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize("products", [0, 3, 300])
def test_approx_top_n_has_full_length_and_high_recall_on_unclustered_data(products):
    catalogue, product_table, customers = make_random_scoring_inputs(1, products, 400)
    customers = [customer | {"top_n": 5} for customer in customers]
    hits = []
    clustered_catalogue = ClusteredCatalogue(
        cluster_products(product_table, pa.Table.from_pylist(customers[:64]))
    )
    for customer, approx in zip(
        customers,
        clustered_catalogue.top_lists(pa.Table.from_pylist(customers)).to_pylist(),
    ):
        exact = brute_force_recommendations(catalogue, customer)
        assert len(approx) == len(exact[:5]) and approx == [
            item for item in exact if item in approx
        ]
        hits += [item["score"] >= exact[:5][-1]["score"] for item in approx]
    assert sum(hits) >= 0.9 * len(hits)


def test_approx_top_n_has_high_recall_on_saved_model(spark, data_dir):
    fifth_score_df = (
        recommending.recommend_unseen(spark, data_dir)
        .where("rank = 5")
        .selectExpr("customer_id", "score AS fifth")
    )
    approx_rows = (
        recommending.approx_recommend_unseen(spark, data_dir)
        .join(fifth_score_df, "customer_id")
        .collect()
    )
    assert len(approx_rows) == 5 * fifth_score_df.count()
    assert np.mean([row.score >= row.fifth for row in approx_rows]) >= 0.9


def test_approx_top_n_is_independent_of_partitioning(spark, configure):
    def make_factors(num_rows, key_expr):
        factors_expr = (
            f"transform(sequence(1, 8), n -> hash(id, n, {num_rows}) / 1e9) AS factors"
        )
        return spark.range(num_rows).selectExpr(key_expr, factors_expr)

    model = FactorModel(
        make_factors(600, "id AS customer_id"),
        make_factors(900, "string(id) AS stock_code"),
    )
    purchases_df = spark.range(600).selectExpr(
        "id AS customer_id", "string(id) AS stock_code"
    )
    expected = scoring.recommend_unseen(model, purchases_df, approximate=True).collect()
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 11,
        }
    )
    assert_same_rows(
        scoring.recommend_unseen(model, purchases_df, approximate=True), expected
    )


@pytest.fixture
def model(spark):
    factor_schema = "bias float, factors array<float>"
    return FactorModel(
        create_small_dataframe(
            spark,
            [(1, 0.5, [1.0, 0.0]), (2, 0.0, [0.0, 1.0])],
            f"customer_id bigint, {factor_schema}",
        ),
        create_small_dataframe(
            spark,
            [("a", 0.25, [2.0, 0.0]), ("b", 0.0, [0.0, 3.0])],
            f"stock_code string, {factor_schema}",
        ),
    )


def test_for_customers_accepts_single_id_or_list(model):
    assert_same_rows(
        scoring.recommend_top_n(model.for_customers(1)),
        [(1, 1, "a", 2.75), (1, 2, "b", 0.5)],
    )
    assert_same_rows(
        scoring.recommend_top_n(model.for_customers([2, 2, 9], skip_unknown=True), 1),
        [(2, 1, "b", 3.0)],
    )


def test_for_customers_rejects_unknown_id_by_default(model):
    with pytest.raises(ValueError, match="9"):
        model.for_customers([1, 9])
