import numpy as np
import pytest

from basketwise.functions.matrices import CsrMatrix

CUSTOMERS, PRODUCTS, TERMS = 200, 50, 30


def to_sparse_rows(dense):
    rows, columns = np.nonzero(dense)
    return CsrMatrix.from_entries(
        rows, columns, dense[rows, columns].astype(float), len(dense)
    )


@pytest.mark.parametrize("height", [0, 1, 300])
def test_unweighted_sums_exactly_match_binary_matrix_product(height):
    rng = np.random.default_rng(2)
    binary_matrix = to_sparse_rows(
        rng.random((height, 400)) < np.linspace(0, 1, height)[:, None] ** 3
    )
    dense = rng.normal(size=(400, 66)).astype(np.float32)
    np.testing.assert_array_equal(
        binary_matrix.plain_sums(np.pad(dense, ((0, 1), (0, 0)))), binary_matrix @ dense
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([[0, 0], [0, 0]], [0, 0]),
        (
            [[1, 0], [0, 0], [0, 1], [1, 0], [1, 1], [0, 0], [1 + 2**-52, 0], [1, 1]],
            [0, 1, 2, 0, 3, 1, 4, 3],
        ),
    ],
)
def test_distinct_deduplicates_only_identical_rows(rows, expected):
    dense = np.reshape(rows, (-1, 2))
    distinct_rows, inverse_indices = to_sparse_rows(dense).distinct()
    assert inverse_indices.tolist() == expected and len(distinct_rows) == len(
        set(expected)
    )
    np.testing.assert_array_equal((distinct_rows @ np.eye(2))[inverse_indices], dense)


def test_matrix_is_tiled_once_per_dtype(monkeypatch):
    requested_sizes = []
    original_tiles = CsrMatrix._tiles
    monkeypatch.setattr(
        CsrMatrix,
        "_tiles",
        lambda matrix, size: requested_sizes.append(size)
        or original_tiles(matrix, size),
    )
    weights = np.random.default_rng(4).random((PRODUCTS, TERMS))
    matrix = to_sparse_rows(weights)
    for dtype in [np.float32, np.float64] * 2:
        np.testing.assert_array_equal(
            matrix @ np.eye(TERMS, dtype=dtype), weights.astype(dtype), strict=True
        )
    assert requested_sizes == [4 * TERMS, 8 * TERMS]


def test_empty_rows_sum_to_zero_despite_uninitialized_memory(monkeypatch):
    original_einsum = np.einsum
    nan_backed_empty = np.ndarray(
        (2, 0, 4), buffer=np.full(8, np.nan), strides=(0, 0, 0)
    )

    def einsum_with_nan_buffer(subscripts, values, gathered, out):
        return original_einsum(
            subscripts, values, gathered if gathered.size else nan_backed_empty, out=out
        )

    monkeypatch.setattr(np, "einsum", einsum_with_nan_buffer)
    weights = np.array([[0, 0], [0, 0], [1, 2]])
    np.testing.assert_array_equal(
        to_sparse_rows(weights) @ np.ones((2, 4)), weights @ np.ones((2, 4))
    )
