"""Executor-side scoring of one batch of customers against one catalogue shard.

A matrix multiplication selects a few candidate products, and only those are rescored with a fixed summation order.
Equal vectors therefore tie exactly, regardless of batch, shard or processor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketwise.functions.matrices import (
    CsrMatrix,
    get_list_lengths,
    lookup_indexes,
    to_list_array,
    to_matrix,
    to_numpy,
)

# Number of matrix cells computed at a time; small enough to fit in the CPU cache.
CELLS_PER_BATCH = 500_000
# Upper bound on how much summation order can change a dot product, relative to the product of the vector norms.
ROUNDING_TOLERANCE = 1e-12


class CellIndexes(NamedTuple):
    """Row and column indexes into the customer-by-product matrix."""

    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def joined(cls, parts: list[CellIndexes]) -> CellIndexes:
        return cls(*np.hstack([np.empty((2, 0), np.int64), *parts]))


@dataclass(frozen=True)
class CustomerBatch:
    """Customer vectors, their excluded products, and the tolerance (``slack``) within which two scores may tie."""

    vectors: np.ndarray
    excluded: CsrMatrix
    slack: np.ndarray

    def __len__(self) -> int:
        return len(self.vectors)

    def take(self, rows: np.ndarray) -> CustomerBatch:
        return CustomerBatch(
            self.vectors[rows], self.excluded.take(rows), self.slack[rows]
        )


class Catalogue:
    """Product vectors sorted by stock code, so that ties are broken by the lower column index."""

    def __init__(self, products: pa.Table):
        products = products.sort_by("stock_code")
        self.codes = products["stock_code"].combine_chunks()
        self.vectors = to_matrix(products["vector"])

    def scores_of(self, customers: pa.Table) -> pa.Array:
        """Score each customer's ``wanted`` products. A null ``vector`` or an unknown product gives a null score."""
        has_vector = to_numpy(customers["vector"].is_valid())
        vectors = to_matrix(customers["vector"].drop_null())
        lengths = get_list_lengths(customers["wanted"])
        rows = np.repeat(np.cumsum(has_vector) - 1, lengths)
        columns = lookup_indexes(pc.list_flatten(customers["wanted"]), self.codes)
        is_valid = np.repeat(has_vector, lengths) & (columns >= 0)
        scores = np.zeros(len(columns))
        scores[is_valid] = _dot_products(
            vectors, self.vectors, CellIndexes(rows[is_valid], columns[is_valid])
        )
        return to_list_array(pa.array(scores, mask=~is_valid), lengths)

    def top_lists(self, customers: pa.Table, decimals: int | None = None) -> pa.Array:
        """Return the ``top_n`` products not in ``excluded`` for each customer ``vector``, as (stock_code, score)."""
        batch = self._batch(customers, 0 if decimals is None else 10.0**-decimals)
        limits = np.clip(to_numpy(customers["top_n"]), 0, len(self.codes))
        candidates = []
        for n in np.unique(limits[limits > 0]):
            customer_rows = np.flatnonzero(limits == n)
            cells = self.candidates(batch.take(customer_rows), int(n))
            candidates.append(CellIndexes(customer_rows[cells.rows], cells.columns))
        best = self.best_of(batch, CellIndexes.joined(candidates), limits, decimals)
        items = pa.StructArray.from_arrays(
            [self.codes.take(best.columns), best.values], ["stock_code", "score"]
        )
        return to_list_array(items, best.lengths)

    def products_ahead(self, customers: pa.Table) -> pa.Array:
        """Count the products ranked above each customer's ``stock_code``, whose vector is ``target``.

        Products in ``excluded`` all tie for last place, including the target if it is a ``repurchase``.
        """
        batch = self._batch(customers)
        all_rows = np.arange(len(batch))
        target_score = _dot_products(
            batch.vectors,
            to_matrix(customers["target"]),
            CellIndexes(all_rows, all_rows),
        )
        target_column = np.searchsorted(
            to_numpy(self.codes), to_numpy(customers["stock_code"])
        )

        ranks = np.zeros(len(batch), np.int64)
        for chunk, scores in self._scores(batch):
            margin = scores - target_score[chunk, None]
            tolerance = batch.slack[chunk, None]
            near_ties = _nonzero_cells(np.abs(margin) <= tolerance)
            rows = chunk[near_ties.rows]
            exact_margin = (
                _dot_products(
                    batch.vectors, self.vectors, CellIndexes(rows, near_ties.columns)
                )
                - target_score[rows]
            )
            outranks = (exact_margin > 0) | (
                (exact_margin == 0) & (near_ties.columns < target_column[rows])
            )
            ranks[chunk] = (margin > tolerance).sum(axis=1) + np.bincount(
                near_ties.rows[outranks], minlength=len(chunk)
            )

        excluded_rows = batch.excluded.entry_rows()
        excluded_before = np.bincount(
            excluded_rows[batch.excluded.columns < target_column[excluded_rows]],
            minlength=len(batch),
        )
        repurchase_ranks = len(self.codes) - batch.excluded.lengths + excluded_before
        return pa.array(
            np.where(to_numpy(customers["repurchase"]), repurchase_ranks, ranks)
        )

    def candidates(self, batch: CustomerBatch, n: int) -> CellIndexes:
        """Return a small set of candidate cells that contains each customer's top ``n``."""
        candidates = []
        for chunk, scores in self._scores(batch):
            cells = find_top_n_candidates(scores, n, batch.slack[chunk])
            candidates.append(CellIndexes(chunk[cells.rows], cells.columns))
        return CellIndexes.joined(candidates)

    def best_of(
        self,
        batch: CustomerBatch,
        cells: CellIndexes,
        limits: np.ndarray,
        decimals: int | None,
    ) -> CsrMatrix:
        """Rescore the candidate cells exactly and return each customer's best in rank order, up to their limit."""
        scores = _dot_products(batch.vectors, self.vectors, cells)
        sort_key = (
            scores
            if decimals is None
            else np.trunc(scores * 10.0**decimals + np.copysign(0.5, scores))
        )
        order = np.lexsort((cells.columns, -sort_key, cells.rows))
        counts = np.bincount(cells.rows, minlength=len(batch))
        ranks = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        selected = order[ranks < np.repeat(limits, counts)]
        return CsrMatrix(
            np.minimum(counts, limits), cells.columns[selected], scores[selected]
        )

    def _batch(self, customers: pa.Table, abs_tolerance: float = 0) -> CustomerBatch:
        vectors = to_matrix(customers["vector"])
        max_norm = np.linalg.norm(self.vectors, axis=1).max(initial=0)
        tolerance = (
            ROUNDING_TOLERANCE * max_norm * np.linalg.norm(vectors, axis=1)
            + abs_tolerance
        )
        return CustomerBatch(
            vectors,
            CsrMatrix.from_lists(customers["excluded"], None, self.codes),
            tolerance,
        )

    def _scores(self, batch: CustomerBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of row indexes with their scores for all products. Excluded products score ``-inf``."""
        if not len(self.codes):
            return
        for chunk in _iter_chunks(len(batch), len(self.codes)):
            scores = batch.vectors[chunk] @ self.vectors.T
            excluded = batch.excluded.take(chunk)
            scores[excluded.entry_rows(), excluded.columns] = -np.inf
            yield chunk, scores


def find_top_n_candidates(
    scores: np.ndarray, n: int, tolerance: np.ndarray
) -> CellIndexes:
    """Return candidate cells covering each row's top ``n`` finite scores and any within rounding tolerance of them."""
    width = scores.shape[1]
    # The n-th largest maximum over column ranges is a lower bound on the n-th highest score, and avoids a full sort.
    maxima = np.maximum.reduceat(
        scores, np.arange(0, width, max(1, width // (8 * n))), axis=1
    )
    threshold = np.sort(maxima, axis=1)[:, -min(n, width)]
    is_candidate = (
        scores >= np.maximum(threshold - tolerance, np.finfo(np.float64).min)[:, None]
    )
    # When many products tie, as they do for a zero vector, only the first n tied products can be selected.
    tied_rows = np.flatnonzero(
        np.count_nonzero(maxima >= threshold[:, None], axis=1) > n
    )
    is_tied = scores[tied_rows] == threshold[tied_rows, None]
    is_candidate[tied_rows] &= ~is_tied | (np.cumsum(is_tied, axis=1) <= n)
    return _nonzero_cells(is_candidate)


def _nonzero_cells(mask: np.ndarray) -> CellIndexes:
    return CellIndexes(*np.divmod(np.flatnonzero(mask), mask.shape[1]))


def _iter_chunks(num_rows: int, width: int) -> Iterator[np.ndarray]:
    chunk_size = max(32, CELLS_PER_BATCH // max(width, 1))
    return (
        np.arange(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def _dot_products(
    left: np.ndarray, right: np.ndarray, cells: CellIndexes
) -> np.ndarray:
    """Compute the given cells of ``left @ right.T``, summing each one sequentially from first term to last."""
    scores = np.empty(len(cells.rows))
    for chunk in _iter_chunks(len(scores), left.shape[1]):
        scores[chunk] = np.cumsum(
            left[cells.rows[chunk]] * right[cells.columns[chunk]], axis=1
        )[:, -1]
    return scores
