"""Ragged arrays backed by flat NumPy arrays, for vectorised Arrow batch processing in tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
ROW_BYTES = 512


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> list[np.ndarray]:
        """Return all rows as a list of arrays."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert the rows' raw bytes to an Arrow binary array."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


def bounds_from_sizes(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def index_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, start + 1, ..., start + size - 1`` of each range."""
    bounds = bounds_from_sizes(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def from_binary(column: pa.Array, dtype: type = np.uint8) -> RaggedArray:
    """Convert a string or binary column to a ragged array of ``dtype``. Nulls become empty rows."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return RaggedArray(values, (bounds - bounds[0]) // values.itemsize)


def from_matrix(matrix: np.ndarray) -> RaggedArray:
    """Convert a matrix to a ragged array with equal-length rows."""
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_bounds(column: pa.ListArray) -> np.ndarray:
    """Return the offsets of each list within ``column.flatten()``. Nulls count as empty lists."""
    return bounds_from_sizes(pc.fill_null(column.value_lengths(), 0).to_numpy())


def block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> list[slice]:
    """Split a column on row boundaries into slices of about ``size`` bytes, to bound memory use."""
    row_sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy() + ROW_BYTES
    starts = np.flatnonzero(
        np.diff(bounds_from_sizes(row_sizes)[:-1] // size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    column_name: str = "text",
    size: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks using the :func:`block_slices` of ``column_name``."""
    for batch in batches:
        for block in block_slices(batch[column_name], size):
            yield batch[block]


def iter_small_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run :func:`iter_text_blocks` with blocks sized so per-word arrays fit in the CPU cache."""
    return iter_text_blocks(batches, size=BLOCK_BYTES // 3)
