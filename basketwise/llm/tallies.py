"""Distributed aggregation of a fixed-size count array over a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_CELLS = 4096
SLICE_SCHEMA = "start long, counts binary"


def aggregate_counts(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Call ``accumulate(counts, batch)`` on every record batch, and return the sum of the per-task count arrays.

    Each task updates one array in place. The arrays are shuffled in slices and summed incrementally, so that neither a
    task nor the driver ever holds more than one, regardless of the number of tasks. Integer sums are order-independent.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(counts, batch)
        flat_counts = counts.ravel()
        return _to_record_batches(
            {
                start: flat_counts[start : start + SLICE_CELLS]
                for start in range(0, flat_counts.size, SLICE_CELLS)
            }
        )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, counts in _slices(batch):
                sums[start] = sums.get(start, 0) + counts
        return _to_record_batches(sums)

    totals_df = (
        df.mapInArrow(count_partition, SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(merge_slices, SLICE_SCHEMA)
    )
    flat_counts = np.zeros(math.prod(shape), np.int64)
    for start, counts in _slices(totals_df.toArrow()):
        flat_counts[start : start + len(counts)] = counts
    pa.default_memory_pool().release_unused()
    return flat_counts.reshape(shape)


def _to_record_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    nonzero_starts = [start for start, counts in slices.items() if counts.any()]
    for offset in range(0, len(nonzero_starts), 64):
        starts = nonzero_starts[offset : offset + 64]
        yield pa.record_batch(
            {"start": starts, "counts": [slices[start].tobytes() for start in starts]}
        )


def _slices(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
        yield start, np.frombuffer(counts.as_buffer(), np.int64)
