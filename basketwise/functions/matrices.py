"""Conversions between Arrow list columns and NumPy matrices, for linear algebra on executors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Approximate number of bytes to gather at a time, so rows are still in the CPU cache when they are used.
GATHER_BYTES = 256 * 1024


def to_numpy(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def get_list_lengths(column: ArrowColumn) -> np.ndarray:
    return to_numpy(pc.list_value_length(column).fill_null(0)).astype(np.int64)


def to_matrix(column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a column of equal-length lists to a writable matrix."""
    values = to_numpy(pc.list_flatten(column)).astype(dtype)
    return values.reshape(len(column), values.size // max(len(column), 1))


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float32 bytes. Spark transfers binary values much faster than arrays."""
    packed = np.ascontiguousarray(matrix, np.float32)
    offsets = np.arange(len(packed) + 1, dtype=np.int32) * np.int32(
        packed.itemsize * packed.shape[1]
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(packed),
        [None, pa.py_buffer(offsets), pa.py_buffer(packed.ravel())],
    )


def unpack_rows(column: ArrowColumn, width: int) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` into a read-only matrix."""
    return np.frombuffer(b"".join(to_numpy(column)), np.float32).reshape(-1, width)


def take_rows(matrix: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
    """Return a copy of ``matrix[rows]``. ``take`` copies bytes directly, avoiding fancy indexing's per-row overhead."""
    return matrix[rows].copy() if isinstance(rows, slice) else matrix.take(rows, axis=0)


def put_rows(matrix: np.ndarray, rows: np.ndarray | slice, values: np.ndarray) -> None:
    """Set ``matrix[rows] = values``, copying each row as one item. Both must be contiguous and share a dtype."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype)[:, 0][rows] = values.view(row_dtype)[:, 0]


def lookup_indexes(values: ArrowColumn, vocabulary: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or -1 if it is not found."""
    return to_numpy(pc.index_in(values, vocabulary).fill_null(-1)).astype(np.int64)


def factorize_indexes(indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique indexes and the inverse mapping. Counting is faster than the sort in ``np.unique``."""
    is_used = np.bincount(indexes) > 0
    return np.flatnonzero(is_used), (np.cumsum(is_used) - 1).take(indexes)


class CsrMatrix:
    """A compressed sparse row (CSR) matrix, stored as row lengths, column indexes and values."""

    # Maximum entries per padded batch, which bounds the size of the dense arrays built from it.
    GROUP_ENTRIES = 16_384

    def __init__(self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.lengths = lengths
        self.columns = columns
        self.values = values
        self.starts = np.cumsum(lengths) - lengths
        self._kept_tiles = {}

    @classmethod
    def from_lists(
        cls, keys: ArrowColumn, values: ArrowColumn | None, vocabulary: ArrowColumn
    ) -> CsrMatrix:
        """Build from lists of keys and values (1 if None). ``vocabulary`` sets the columns; other keys are dropped."""
        lengths = get_list_lengths(keys)
        columns = lookup_indexes(pc.list_flatten(keys), vocabulary)
        matrix = cls(
            lengths,
            columns,
            (
                np.ones(len(columns))
                if values is None
                else to_numpy(pc.list_flatten(values))
            ),
        )
        return matrix.where(columns >= 0)

    @classmethod
    def from_entries(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
    ) -> CsrMatrix:
        # NumPy uses radix sort for 16-bit integers, which is several times faster than sorting wider types.
        order = np.argsort(rows.astype(np.min_scalar_type(num_rows)), kind="stable")
        return cls(np.bincount(rows, minlength=num_rows), columns[order], values[order])

    def __len__(self) -> int:
        return len(self.lengths)

    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> CsrMatrix:
        lengths = self.lengths[rows]
        shift = self.starts[rows] - (np.cumsum(lengths) - lengths)
        entries = np.repeat(shift, lengths) + np.arange(lengths.sum())
        return CsrMatrix(lengths, self.columns.take(entries), self.values.take(entries))

    def where(self, mask: np.ndarray) -> CsrMatrix:
        """Filter entries by a boolean mask, preserving the number of rows."""
        lengths = np.bincount(self.entry_rows()[mask], minlength=len(self))
        return CsrMatrix(lengths, self.columns[mask], self.values[mask])

    def transposed(self) -> tuple[np.ndarray, CsrMatrix]:
        """Return the indexes of the non-empty columns, and the transpose with one row for each of them."""
        used_columns, rows = factorize_indexes(self.columns)
        return used_columns, CsrMatrix.from_entries(
            rows, self.entry_rows(), self.values, len(used_columns)
        )

    def distinct(self) -> tuple[CsrMatrix, np.ndarray]:
        """Deduplicate rows, keeping the first occurrence. Return the result and each original row's index in it."""
        entries = np.rec.fromarrays([self.columns, self.values])
        offsets = (
            np.append(self.starts, len(entries)).astype(np.int64) * entries.itemsize
        )
        rows = pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(entries)],
        )
        first_indexes, inverse = factorize_indexes(lookup_indexes(rows, rows))
        return self.take(first_indexes), inverse

    def padded(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the non-empty rows, bucketed by length, as zero-padded (rows, columns, values) batches.

        Padding to equal length lets each batch be processed with a single batched matrix multiplication.
        """
        nonempty_rows = np.flatnonzero(self.lengths)
        length_buckets = np.ceil(2 * np.log2(self.lengths[nonempty_rows])).astype(
            np.uint8
        )
        for bucket in np.flatnonzero(np.bincount(length_buckets)):
            bucket_rows = nonempty_rows[length_buckets == bucket]
            offsets = np.arange(self.lengths[bucket_rows].max())
            batch_size = max(1, self.GROUP_ENTRIES // len(offsets))
            for start in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[start : start + batch_size]
                valid_mask = offsets < self.lengths[rows, None]
                entries = (self.starts[rows, None] + offsets) * valid_mask
                yield rows, self.columns.take(entries), self.values.take(
                    entries
                ) * valid_mask

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        dense, dim = np.ascontiguousarray(dense), dense.shape[1]
        inverse_order = self._by_width[0]
        product = np.empty((len(self), dim), dense.dtype)
        for rows, columns, values in self._weighted_tiles(dim, dense.dtype):
            if columns.size:
                np.einsum(
                    "rk,rkd->rd", values, dense.take(columns, axis=0), out=product[rows]
                )
            else:
                # With empty operands, einsum adds uninitialized memory to the result.
                product[rows] = 0
        return product.take(inverse_order, axis=0)

    def plain_sums(self, dense: np.ndarray) -> np.ndarray:
        """Compute an unweighted ``self @ dense`` by summing rows. ``dense`` must end with an all-zero padding row."""
        inverse_order, _, columns, _ = self._by_width
        sums = np.empty((len(self), dense.shape[1]), dense.dtype)
        for rows, entries, shape in self._tiles(dense[0].nbytes):
            np.add.reduce(
                dense.take(columns[entries].reshape(shape).T, axis=0), out=sums[rows]
            )
        return sums.take(inverse_order, axis=0)

    def _weighted_tiles(
        self, dim: int, dtype: np.dtype
    ) -> list[tuple[slice, np.ndarray, np.ndarray]]:
        """Return each tile's (rows, columns, values). Cached because training reuses the same matrix at every step."""
        if (dim, dtype) not in self._kept_tiles:
            _, _, columns, values = self._by_width
            values = values.astype(dtype, copy=False)
            self._kept_tiles[dim, dtype] = [
                (rows, columns[entries].reshape(shape), values[entries].reshape(shape))
                for rows, entries, shape in self._tiles(dim * dtype.itemsize)
            ]
        return self._kept_tiles[dim, dtype]

    def _tiles(
        self, entry_bytes: int
    ) -> Iterator[tuple[slice, slice, tuple[int, int]]]:
        """Split the ``_by_width`` runs into (rows, entries, shape) tiles that each gather about ``GATHER_BYTES``."""
        for start_row, end_row, entry_offset, width in self._by_width[1]:
            rows_per_tile = max(1, GATHER_BYTES // max(width * entry_bytes, 1))
            for row in range(start_row, end_row, rows_per_tile):
                num_rows = min(rows_per_tile, end_row - row)
                start = entry_offset + (row - start_row) * width
                yield slice(row, row + num_rows), slice(
                    start, start + num_rows * width
                ), (num_rows, width)

    @cached_property
    def _by_width(
        self,
    ) -> tuple[np.ndarray, list[tuple[int, int, int, int]], np.ndarray, np.ndarray]:
        """Pad each row by at most 25% with zero entries in the last column, and sort the rows by padded width.

        Returns each row's sorted index, a (start row, end row, entry offset, width) run per width, columns and values.
        """
        shifts = np.maximum(np.frexp(self.lengths)[1] - 3, 0)
        widths = -(-self.lengths >> shifts) << shifts
        order = np.argsort(
            widths.astype(np.min_scalar_type(widths.max(initial=0))), kind="stable"
        )
        inverse_order, widths = np.empty_like(order), widths[order]
        inverse_order[order] = np.arange(len(self))
        starts = np.append(0, np.cumsum(widths))
        padded_indexes = np.repeat(
            starts[inverse_order] - self.starts, self.lengths
        ) + np.arange(len(self.columns))
        columns = np.full(starts[-1], -1, np.intp)
        values = np.zeros(starts[-1], self.values.dtype)
        columns[padded_indexes], values[padded_indexes] = self.columns, self.values
        bounds = pairwise(
            np.flatnonzero(np.diff(widths, prepend=-1, append=-1) != 0).tolist()
        )
        runs = [
            (start_row, end_row, starts.item(start_row), widths.item(start_row))
            for start_row, end_row in bounds
        ]
        return inverse_order, runs, columns, values
