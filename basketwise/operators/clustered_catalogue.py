"""Executor-side approximate top-N search over one catalogue shard."""

import math

import numpy as np
import pyarrow as pa

from basketwise.functions.matrices import (
    CsrMatrix,
    factorize_indexes,
    lookup_indexes,
    to_matrix,
    to_numpy,
)
from basketwise.operators.catalogue import (
    Catalogue,
    CellIndexes,
    CustomerBatch,
    find_top_n_candidates,
)

TARGET_RECALL = 0.98
CALIBRATION_CUSTOMERS = 256
CLUSTERING_ITERATIONS = 6


def cluster_products(products: pa.Table, calibration_customers: pa.Table) -> pa.Table:
    """Add each product's spherical k-means ``cluster``, and ``probes``, the number of clusters to search per customer.

    The probe count is tuned against the exact top-N lists of ``calibration_customers``, so a catalogue that clusters
    poorly makes the search slower rather than less accurate.
    """
    products = products.sort_by("stock_code")
    catalogue = Catalogue(products)
    num_products = len(products)
    labels = np.arange(num_products) % max(1, math.isqrt(num_products))
    num_probes = 1
    for _ in range(CLUSTERING_ITERATIONS if num_products else 0):
        sums = _build_membership_matrix(labels) @ catalogue.vectors
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(np.float64).tiny
        )
        nearest = [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in np.array_split(catalogue.vectors, len(centroids))
        ]
        _, labels = factorize_indexes(np.concatenate(nearest))
    if num_products and len(calibration_customers):
        exact_lists = catalogue.top_lists(calibration_customers)
        top_products = lookup_indexes(
            exact_lists.flatten().field("stock_code"), catalogue.codes
        )
        cluster_ranks = _rank_clusters(
            to_matrix(calibration_customers["vector"]),
            _compute_centroids(labels, catalogue.vectors),
        )
        probe_depths = cluster_ranks[
            to_numpy(exact_lists.value_parent_indices()), labels[top_products]
        ]
        num_probes += int(
            np.quantile(np.append(probe_depths, 0), TARGET_RECALL, method="higher")
        )
    return products.append_column("cluster", pa.array(labels)).append_column(
        "probes", pa.repeat(num_probes, num_products)
    )


class ClusteredCatalogue(Catalogue):
    """An index over ``cluster_products`` output that probes only the clusters with the highest-scoring centroids."""

    def __init__(self, products: pa.Table):
        products = products.sort_by("stock_code")
        super().__init__(products)
        self.cluster = to_numpy(products["cluster"])
        self.probes = to_numpy(products["probes"]).max(initial=1)
        self.centres, membership = _compute_centroids(
            self.cluster, self.vectors
        ), _build_membership_matrix(self.cluster)
        self.members = np.split(membership.columns, membership.starts[1:])

    def candidates(self, batch: CustomerBatch, n: int) -> CellIndexes:
        approx = self._probe(
            batch, n, _rank_clusters(batch.vectors, self.centres), self.probes
        )

        # Fall back to exact search for customers who bought nearly all of their top clusters, to avoid short lists.
        needs_fallback = np.bincount(approx.rows, minlength=len(batch)) < n
        fallback_rows = np.flatnonzero(needs_fallback)
        exact = super().candidates(batch.take(fallback_rows), n)
        use_approx = ~needs_fallback[approx.rows]
        return CellIndexes.joined(
            [
                CellIndexes(approx.rows[use_approx], approx.columns[use_approx]),
                CellIndexes(fallback_rows[exact.rows], exact.columns),
            ]
        )

    def _probe(
        self, batch: CustomerBatch, n: int, cluster_ranks: np.ndarray, num_probes: int
    ) -> CellIndexes:
        """Return each customer's top-``n`` candidates from their ``num_probes`` highest-ranked clusters."""
        scores = np.full(
            (len(batch), num_probes, min(n, max(map(len, self.members)))), -np.inf
        )
        products = np.zeros(scores.shape, np.int64)
        excluded = CellIndexes(batch.excluded.entry_rows(), batch.excluded.columns)
        excluded_clusters = self.cluster[excluded.columns]
        is_probed = cluster_ranks[excluded.rows, excluded_clusters] < num_probes

        for cluster, members in enumerate(self.members):
            rows = np.flatnonzero(cluster_ranks[:, cluster] < num_probes)
            member_scores = batch.vectors[rows] @ self.vectors[members].T
            exclusions = np.flatnonzero(is_probed & (excluded_clusters == cluster))
            member_scores[
                np.searchsorted(rows, excluded.rows[exclusions]),
                np.searchsorted(members, excluded.columns[exclusions]),
            ] = -np.inf
            k = min(n, len(members))
            top_k = np.argpartition(member_scores, -k, axis=1)[:, -k:]
            scores[rows, cluster_ranks[rows, cluster], :k] = np.take_along_axis(
                member_scores, top_k, axis=1
            )
            products[rows, cluster_ranks[rows, cluster], :k] = members[top_k]

        cells = find_top_n_candidates(scores.reshape(len(batch), -1), n, batch.slack)
        return CellIndexes(cells.rows, products.reshape(len(batch), -1)[cells])


def _build_membership_matrix(labels: np.ndarray) -> CsrMatrix:
    return CsrMatrix.from_entries(
        labels, np.arange(len(labels)), np.ones(len(labels)), labels.max(initial=-1) + 1
    )


def _compute_centroids(labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    membership = _build_membership_matrix(labels)
    return (membership @ vectors) / membership.lengths[:, None]


def _rank_clusters(customer_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's zero-based rank for each customer, by descending centroid score."""
    order = np.argsort(-(customer_vectors @ centroids.T), axis=1)
    ranks = np.empty(order.shape, np.int32)
    np.put_along_axis(ranks, order, np.arange(len(centroids), dtype=np.int32), axis=1)
    return ranks
