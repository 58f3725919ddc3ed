"""A Bloom filter of bounded size, which tasks ask about whole arrays of keys."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.words import mix64

# Cells of 64 bits, 16 MB in all. A fuller filter passes more keys, and never fewer.
_CELL_BITS = 21

# A sparse table is halved up to this many times, to stay in the processor's cache.
_MAX_FOLDS = 3


class BloomFilter:
    """The 64-bit keys in the only column of a DataFrame. Only the cells in use travel."""

    def __init__(self, keys: DataFrame):
        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [*_get_cells_and_masks(batch[0].to_numpy())], ["cell", "bits"]
                )

        cells = keys.mapInArrow(locate, "cell int, bits bigint").groupBy("cell")
        cells = cells.agg(F.bit_or("bits").alias("bits")).toArrow()
        self._cells = cells["cell"].to_numpy()
        self._bits = cells["bits"].to_numpy()
        self._folds = min(_MAX_FOLDS, max(0, _CELL_BITS - len(cells).bit_length()))
        self._table = None

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for each of the filter's keys, and for few others."""
        if self._table is None:
            self._table = np.zeros(1 << _CELL_BITS - self._folds, np.int64)
            np.bitwise_or.at(self._table, self._cells >> self._folds, self._bits)
        cells, bits = _get_cells_and_masks(keys)
        return self._table.take(cells >> self._folds) & bits == bits


def _get_cells_and_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's cell, and its two bits there."""
    hashes = mix64(keys.view(np.uint64))
    cells = hashes >> 64 - _CELL_BITS
    low = hashes.view(np.int64)
    return cells.astype(np.int32), 1 << (low & 63) | 1 << (low >> 6 & 63)
