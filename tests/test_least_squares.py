from fractions import Fraction

import numpy as np
import pytest
from basketwise.plans.collaborative import warm_start_als
from basketwise.queries import inputs, recommending
from tests.comparing import assert_same_rows

CUSTOMERS, PRODUCTS = 30, 12


@pytest.fixture(scope="module")
def quantities():
    rng = np.random.default_rng(5)
    quantity_matrix = rng.integers(1, 40, (CUSTOMERS, PRODUCTS)) * (
        rng.random((CUSTOMERS, PRODUCTS)) < 0.25
    )
    quantity_matrix[0, :] = quantity_matrix[:, 0] = 1
    return quantity_matrix


@pytest.fixture(scope="module")
def start():
    """Return saved product factors for a warm start. The last two products are new and initialized to zero."""
    return (
        np.random.default_rng(6).normal(size=(PRODUCTS, 4))
        * (np.arange(PRODUCTS) < PRODUCTS - 2)[:, None]
    )


def run_dense_als_iteration(quantities, product_factors):
    def solve_factors(confidence, preference, fixed_factors):
        normal_matrices = [
            fixed_factors.T * weights @ fixed_factors + 0.1 * np.eye(4)
            for weights in confidence
        ]
        return np.linalg.solve(
            normal_matrices, ((confidence * preference) @ fixed_factors)[:, :, None]
        )[:, :, 0]

    confidence = np.maximum(quantities, 1)
    preference = quantities > 0
    customer_factors = solve_factors(confidence, preference, product_factors)
    product_factors = solve_factors(confidence.T, preference.T, customer_factors)
    weighted_errors = (
        confidence * (preference - customer_factors @ product_factors.T) ** 2
    )
    return (
        customer_factors,
        product_factors,
        weighted_errors.sum()
        + 0.1 * ((customer_factors**2).sum() + (product_factors**2).sum()),
    )


def solve_normal_equations_exactly(confidence, fixed_factors):
    """Solve the normal equations for one factor vector using rational arithmetic."""
    to_fractions = np.vectorize(Fraction, otypes=[object])
    fixed_factors = to_fractions(fixed_factors)
    is_purchased = confidence > 0
    confidence = to_fractions(np.maximum(confidence, 1))
    normal_matrix = fixed_factors.T * confidence @ fixed_factors + to_fractions(
        0.1 * np.eye(4)
    )
    augmented = np.column_stack(
        [normal_matrix, confidence[is_purchased] @ fixed_factors[is_purchased]]
    )
    for i in range(4):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, -1].astype(float)


def make_dense_interactions(spark, num_customers):
    pairs_df = spark.range(6 * num_customers)
    return pairs_df.selectExpr(
        "id div 6 AS customer_id",
        "string(id % 6) AS stock_code",
        "1D + id % 37 AS weight",
    )


@pytest.mark.parametrize("dataset", ["data_dir", "odd_dir", "empty_dir"])
def test_new_customer_recommendations_match_exact_fold_in(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    model = inputs.load_saved_als(spark, dataset_dir)
    interactions_pdf = inputs.interactions(spark, dataset_dir).toPandas()
    factors_by_code = dict(sorted(model.products.collect()))
    stock_codes = list(factors_by_code)
    product_factors = np.array(list(factors_by_code.values()))
    interactions_pdf = interactions_pdf[
        interactions_pdf.stock_code.isin(stock_codes)
        & ~interactions_pdf.customer_id.isin(model.customers.toPandas().customer_id)
    ]
    expected = []
    for customer_id, customer_pdf in interactions_pdf.groupby("customer_id"):
        units = (
            customer_pdf.groupby("stock_code")
            .quantity.sum()
            .reindex(stock_codes, fill_value=0)
            .to_numpy()
        )
        normal_matrix = product_factors.T * np.maximum(
            units, 1
        ) @ product_factors + 0.1 * np.eye(product_factors.shape[1])
        scores = product_factors @ np.linalg.solve(
            normal_matrix, units @ product_factors
        )
        top_indices = sorted(
            np.flatnonzero(units == 0), key=(-scores.round(6)).__getitem__
        )[:5]
        expected += [
            (customer_id, rank, stock_codes[i], float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    assert expected or dataset != "data_dir"
    assert_same_rows(recommending.recommend_new_customers(spark, dataset_dir), expected)
