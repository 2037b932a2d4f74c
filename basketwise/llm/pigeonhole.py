"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al., 2018).

The bits are split into partitions, each with a threshold of at least -1, such that ``sum(threshold + 1)`` equals
``max_distance + 1``. Two fingerprints within ``max_distance`` are then within the threshold in at least one partition.
This holds for any such allocation, so each fingerprint uses the one that minimises its estimated candidates.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.llm.tallies import aggregate_counts
from basketwise.operators.skew import join_lookup, join_salted
from basketwise.sources.storage import materialize

FINGERPRINT_BITS = 64
MAX_DISTANCE = 4
# Maximum bit width of each histogram used to estimate candidate counts.
HISTOGRAM_BITS = 11
PROBES_PER_BATCH = 1 << 20
BUCKET_KEYS = ["partition", "bucket"]


@dataclass(frozen=True)
class DistanceHistogram:
    """Fraction of all fingerprints at Hamming distance 0, 1, ... from each of the sorted ``values`` observed under ``mask``."""

    mask: int
    values: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class BitPartition:
    bits: Sequence[int]
    histograms: Sequence[DistanceHistogram]

    def costs(
        self, fingerprints: np.ndarray, num_fingerprints: int, max_distance: int
    ) -> np.ndarray:
        """Return each fingerprint's cost (probes plus estimated candidates) for thresholds -1 to ``max_distance``."""
        shares = np.zeros((len(fingerprints), max_distance + 1))
        shares[:, 0] = 1
        for histogram in self.histograms:
            segment_shares = histogram.shares[
                np.searchsorted(histogram.values, fingerprints & histogram.mask)
            ]
            shares = np.column_stack(
                [
                    (shares[:, : d + 1] * segment_shares[:, d::-1]).sum(axis=1)
                    for d in range(max_distance + 1)
                ]
            )
        costs = num_fingerprints * shares.cumsum(axis=1) + _hamming_ball_sizes(
            len(self.bits), max_distance
        )
        return np.pad(costs, ((0, 0), (1, 0)))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 32
) -> DataFrame:
    """Return ``(left, right)`` edges that directly or transitively connect all fingerprints within ``max_distance``.

    ``fingerprints`` must be materialized and have a unique ``fingerprint`` column. Probes are verified pairwise against
    buckets with at most ``max_bucket_size`` members. The number of pairs is quadratic in the bucket size, so larger
    buckets use a meet-in-the-middle search instead, which is also exact. ``max_bucket_size`` affects only performance.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    fingerprints = fingerprints.select("fingerprint")
    num_fingerprints = fingerprints.count()
    if not num_fingerprints:
        return fingerprints.select(
            F.col("fingerprint").alias("left"), F.col("fingerprint").alias("right")
        )
    partitions = plan_partitions(fingerprints, num_fingerprints, max_distance)
    members = fingerprints.select(
        F.col("fingerprint").alias("right"),
        _explode_masked_fingerprints([part.bits for part in partitions]).alias(
            *BUCKET_KEYS
        ),
    )
    probes = materialize(
        _generate_probes(fingerprints, partitions, num_fingerprints, max_distance)
    )
    hot_buckets = materialize(
        members.groupBy(*BUCKET_KEYS).count().where(F.col("count") > max_bucket_size)
    )
    members, probes = (
        join_lookup(df, hot_buckets, BUCKET_KEYS, "left") for df in (members, probes)
    )
    is_hot = F.col("count").isNotNull()

    candidates = join_salted(
        *(df.where(~is_hot).drop("count") for df in (probes, members)), BUCKET_KEYS
    )
    left, right = F.col("left"), F.col("right")
    verified = candidates.where(
        (left < right) & (F.bit_count(left.bitwiseXOR(right)) <= max_distance)
    )
    hot_fingerprints = (
        members.where(is_hot)
        .select(right)
        .union(probes.where(is_hot).select(left))
        .distinct()
    )
    return verified.select(left, right).unionByName(
        _link_by_midpoints(hot_fingerprints, max_distance)
    )


def plan_partitions(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> list[BitPartition]:
    """Choose the bit partitions and build their histograms, using all fingerprints for both steps."""

    def add_cooccurrences(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        bits = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1
        ).astype(float)
        counts += (bits.T @ bits).astype(np.int64)

    cooccurrence = (
        aggregate_counts(
            fingerprints, (FINGERPRINT_BITS, FINGERPRINT_BITS), add_cooccurrences
        )
        / num_fingerprints
    )
    groups = group_bits(
        cooccurrence, choose_partition_count(num_fingerprints, max_distance)
    )
    group_segments = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS)) for bits in groups
    ]
    histograms = iter(
        _build_histograms(
            fingerprints,
            [segment for segments in group_segments for segment in segments],
            num_fingerprints,
            max_distance,
        )
    )
    return [
        BitPartition(bits, [next(histograms) for _ in segments])
        for bits, segments in zip(groups, group_segments)
    ]


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniform fingerprints. Larger inputs get fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        costs = np.concatenate(
            [
                [0],
                _hamming_ball_sizes(width, max_distance)
                * (1 + num_fingerprints / 2**width),
            ]
        )
        return costs[
            allocate_thresholds([costs[None, :]] * num_partitions)[0] + 1
        ].sum()

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(cooccurrence: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into equal-width groups of correlated bits, given their pairwise co-occurrence frequencies.

    This concentrates skew in a few partitions, which the affected fingerprints can skip.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(abs_correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the lowest-cost valid thresholds by dynamic programming: one row per fingerprint, one column per partition.

    ``costs[p][f, u]`` is the cost for fingerprint ``f`` of allocating ``u`` units (threshold ``u - 1``) to partition
    ``p``. The state is the number of units allocated so far.
    """
    num_rows, num_states = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, units::-1] + cost[:, : units + 1]
            for units in range(num_states)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining = np.full(num_rows, num_states - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _build_histograms(
    fingerprints: DataFrame,
    segments: Sequence,
    num_fingerprints: int,
    max_distance: int,
) -> list[DistanceHistogram]:
    value_counts = (
        fingerprints.select(
            _explode_masked_fingerprints(segments).alias("piece", "value")
        )
        .groupBy("piece", "value")
        .count()
    )
    segment_ids, masked_values, counts = (
        column.to_numpy() for column in value_counts.toArrow().sort_by("value").columns
    )
    histograms = []
    for segment_id, bits in enumerate(segments):
        values, shares = (
            masked_values[segment_ids == segment_id],
            counts[segment_ids == segment_id] / num_fingerprints,
        )
        distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
        shares_by_distance = np.column_stack(
            [(distances == d) @ shares for d in range(max_distance + 1)]
        )
        histograms.append(
            DistanceHistogram(_build_bitmask(bits), values, shares_by_distance)
        )
    return histograms


def _generate_probes(
    fingerprints: DataFrame,
    partitions: Sequence[BitPartition],
    num_fingerprints: int,
    max_distance: int,
) -> DataFrame:
    """Pair each fingerprint (``left``) with every bucket within its allocated threshold in each partition."""

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(
                [
                    part.costs(values, num_fingerprints, max_distance)
                    for part in partitions
                ]
            )
            for part_id, (part, part_thresholds) in enumerate(
                zip(partitions, thresholds.T)
            ):
                for threshold in np.unique(part_thresholds[part_thresholds >= 0]):
                    probe_values = values[part_thresholds == threshold]
                    flip_masks = _enumerate_flip_masks(part.bits, threshold)
                    for chunk in np.array_split(
                        probe_values,
                        math.ceil(
                            len(probe_values) * len(flip_masks) / PROBES_PER_BATCH
                        ),
                    ):
                        buckets = (
                            (chunk & _build_bitmask(part.bits))[:, None] ^ flip_masks
                        ).ravel()
                        columns = [
                            np.repeat(chunk, len(flip_masks)),
                            np.full(len(buckets), part_id, np.int32),
                            buckets,
                        ]
                        yield pa.record_batch(columns, ["left", *BUCKET_KEYS])

    return fingerprints.mapInArrow(
        generate_probe_batches, "left long, partition int, bucket long"
    )


def _link_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect near-duplicate fingerprints in column ``right``, with constant work per fingerprint.

    Two fingerprints within ``max_distance`` share a midpoint halfway between them. Every fingerprint that generates a
    midpoint is linked to the smallest fingerprint within ``max_distance // 2`` of it. At distance 2, at most 65
    fingerprints share a midpoint.
    """
    inner_radius = max_distance // 2
    flip_masks = F.explode(
        F.lit(
            _enumerate_flip_masks(range(FINGERPRINT_BITS), max_distance - inner_radius)
        )
    ).alias("flip")
    midpoint_window = Window.partitionBy(F.col("right").bitwiseXOR(F.col("flip")))
    representative = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("right"))
    ).over(midpoint_window)
    return (
        fingerprints.select("right", flip_masks)
        .select(representative.alias("left"), "right")
        .where("left != right")
    )


def _explode_masked_fingerprints(groups: Sequence[Sequence[int]]) -> Column:
    return F.posexplode(
        F.array(
            *(
                F.col("fingerprint").bitwiseAND(F.lit(_build_bitmask(bits)))
                for bits in groups
            )
        )
    )


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << 63) if bit == 63 else 1 << int(bit) for bit in bits)


def _enumerate_flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    return np.array(
        [
            _build_bitmask(subset)
            for num_flips in range(max_flips + 1)
            for subset in combinations(bits, num_flips)
        ],
        np.int64,
    )


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum(
        [math.comb(width, num_flips) for num_flips in range(max_distance + 1)]
    )
