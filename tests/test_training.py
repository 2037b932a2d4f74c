from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from basketwise.functions.matrices import CsrMatrix
from basketwise.operators.interactions import interaction_matrix
from basketwise.operators.scoring import recommend_top_n, recommend_unseen
from basketwise.schemas import INVOICE_LINES, create_small_dataframe
from basketwise.sources.storage import get_shared_folder
from tests.shops import make_themed_invoice_lines


@pytest.fixture(scope="module")
def shown(spark):
    return create_small_dataframe(spark, make_themed_invoice_lines()[0], INVOICE_LINES)


def log_sigmoid(values):
    return -np.logaddexp(0, -values)


def bpr_objective(scores):
    log_likelihoods = (
        log_sigmoid(scores.bought[:, None] - scores.drawn) * scores.is_unbought
    )
    return (
        scores.weight
        * log_likelihoods.sum(axis=1)
        / np.maximum(scores.is_unbought.sum(axis=1), 1)
    ).sum()


def logistic_objective(scores):
    negative_term = (
        (log_sigmoid(-scores.drawn) * scores.is_unbought).mean(axis=1)
        * scores.catalogue_size
        / scores.basket_size
    )
    return (scores.weight * log_sigmoid(scores.bought) + negative_term).sum()


def warp_objective(scores):
    total = 0.0
    for positive_score, sampled_scores, is_negative, weight in zip(
        scores.bought, scores.drawn, scores.is_unbought, scores.weight
    ):
        for attempt, score in enumerate(sampled_scores, 1):
            if is_negative[attempt - 1] and score > positive_score - 1:
                total -= (
                    weight
                    * np.log(1 + (scores.catalogue_size - 1) // attempt)
                    * (1 + score - positive_score)
                )
                break
    return total


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(70, 400)) * (
        rng.random((70, 400)) < np.linspace(0, 1, 70)[:, None] ** 4
    )
    rows, columns = np.nonzero(dense)
    sparse = CsrMatrix.from_entries(
        rows[::-1], columns[::-1], dense[rows, columns][::-1], 70
    )
    right = rng.normal(size=(400, 3))
    np.testing.assert_allclose(sparse @ right, dense @ right, atol=1e-12)
    row_indices = np.array([50, 0, 20])
    nonzero_columns, transposed = sparse.take(row_indices).transposed()
    np.testing.assert_allclose(
        transposed @ right[:3],
        dense[row_indices].T[nonzero_columns] @ right[:3],
        atol=1e-12,
    )
