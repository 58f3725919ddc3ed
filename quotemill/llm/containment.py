"""A MinHash index for finding short items contained in long texts.

MinHash estimates Jaccard similarity, which is very low between an item and a long text containing
it. Following Zhu, Nargesian, Pu and Miller, "LSH Ensemble" (2016), sets are partitioned by size and
the containment threshold is converted to a Jaccard bound per partition. Here the items are
partitioned, and each text is split into overlapping windows sized for each partition. This makes
the bound, and therefore the number of hash functions, independent of text length.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from quotemill.llm.ragged import RaggedArray, bounds_from_sizes, index_ranges
from quotemill.llm.words import distinct, odd_multipliers

# Partition p holds items with up to CELL_SIZE * 2 ** p shingles and uses windows twice that size.
CELL_SIZE = 16

_FILTER_SIZE = 1 << 22


class ContainmentIndex:
    """Size-partitioned MinHash index of items, each a non-empty set of shingle hashes.

    ``miss_rate`` is the approximate worst-case false negative rate for an item whose containment is
    exactly ``percent``. A pair is a candidate if its MinHash values collide for any hash function.
    """

    def __init__(self, items: list[np.ndarray], percent: int, miss_rate: float):
        self._items = RaggedArray(
            np.concatenate(items), bounds_from_sizes([len(item) for item in items])
        )
        self._percent = percent
        levels = np.ceil(np.log2(np.maximum(self._items.sizes / CELL_SIZE, 1))).astype(
            int
        )
        self._top_level = levels.max()

        num_hashes_by_level = {}
        for level in np.unique(levels).tolist():
            min_size = self._items.sizes[levels == level].min()
            min_overlap = math.ceil(min_size * percent / 100)
            jaccard = min_overlap / (2 * CELL_SIZE * 2**level + min_size - min_overlap)
            num_hashes_by_level[level] = math.ceil(
                math.log(miss_rate) / math.log1p(-jaccard)
            )
        self._orders = odd_multipliers(max(num_hashes_by_level.values()))

        hashes32 = self._items.values.astype(np.uint32)
        starts = self._items.bounds[:-1]
        sketches = np.array(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in self._orders
            ]
        )
        self._tables = {}
        self._filter = np.zeros(_FILTER_SIZE, bool)
        for level, num_hashes in num_hashes_by_level.items():
            members = np.flatnonzero(levels == level)
            minhashes = sketches[:num_hashes, members]
            keys = (np.arange(num_hashes)[:, None] << 32 | minhashes).ravel()
            sort_order = np.argsort(keys)
            item_indices = members[sort_order % len(members)].astype(np.int32)
            self._tables[level] = num_hashes, keys[sort_order], item_indices
            self._filter[minhashes % _FILTER_SIZE] = True

    def contained(self, texts: RaggedArray) -> Iterator[tuple[int, int, float]]:
        """Search shingle rows and yield each ``(row, item, containment)`` meeting the threshold."""
        for row, items in sorted(self._candidates(texts).items()):
            items = np.array(sorted(items))
            row_shingles = distinct(texts.row(row))
            sizes = self._items.bounds[items + 1] - self._items.bounds[items]
            item_shingles = self._items.values[
                index_ranges(self._items.bounds[items], sizes)
            ]
            is_present = (
                row_shingles.take(
                    np.searchsorted(row_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            overlaps = np.add.reduceat(
                is_present, bounds_from_sizes(sizes)[:-1], dtype=np.int64
            )
            for hit in np.flatnonzero(100 * overlaps >= self._percent * sizes):
                yield row, int(items[hit]), overlaps[hit] / sizes[hit]

    def _candidates(self, texts: RaggedArray) -> dict[int, set[int]]:
        cell_counts = -(-texts.sizes // CELL_SIZE)
        rows = np.repeat(np.arange(len(cell_counts)), cell_counts)
        cell_indices = index_ranges(np.zeros_like(cell_counts), cell_counts)
        # Pad each text's last cell with its last shingle, which leaves the minima unchanged.
        offsets = (
            texts.bounds[rows]
            + cell_indices * CELL_SIZE
            + np.arange(CELL_SIZE)[:, None]
        )
        cells = texts.values.astype(np.uint32)[
            np.minimum(offsets, texts.bounds[rows + 1] - 1)
        ]
        sketches = np.array(
            [(cells * multiplier).min(axis=0) for multiplier in self._orders]
        )

        candidates = defaultdict(set)
        for level in range(self._top_level + 1):
            next_cells = np.arange(len(rows)) + (np.diff(rows, append=-1) == 0)
            sketches = np.minimum(sketches, sketches.take(next_cells, axis=1))
            if level in self._tables:
                for row, item in self._collisions(level, sketches, rows):
                    candidates[row].add(item)
            # Every second window becomes a cell of the next partition.
            even = np.flatnonzero(cell_indices % 2 == 0)
            sketches = sketches.take(even, axis=1)
            rows = rows[even]
            cell_indices = cell_indices[even] // 2
        return candidates

    def _collisions(
        self, level: int, sketches: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple]:
        num_hashes, keys, item_indices = self._tables[level]
        filter_hits = np.flatnonzero(
            self._filter.take(sketches[:num_hashes] & _FILTER_SIZE - 1)
        )
        hash_idx, window_idx = np.divmod(filter_hits, max(1, len(rows)))
        probes = hash_idx << 32 | sketches[hash_idx, window_idx]
        starts = np.searchsorted(keys, probes)
        match_counts = np.searchsorted(keys, probes, side="right") - starts
        colliding_items = item_indices[index_ranges(starts, match_counts)]
        pairs = distinct(
            np.repeat(rows[window_idx], match_counts) << 32 | colliding_items
        )
        return (divmod(pair, 1 << 32) for pair in pairs.tolist())
