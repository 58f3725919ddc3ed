"""An LSH Forest index for maximum inner product search over one shard of vectors.

Follows Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree hashes a vector to a string of
random-hyperplane bits and is stored as a sorted array of hashes, so vectors that share a prefix
form a contiguous range. A query starts at its longest matching prefix across the trees. The prefix
is then shortened in all trees together, one bit at a time, until the ranges hold enough candidates.

Random hyperplanes approximate angular distance. An extra coordinate gives all vectors the same
norm, so the smallest angle corresponds to the largest inner product (Neyshabur and Srebro, 2015).
"""

from collections.abc import Iterator

import numpy as np

from quotemill.llm.ragged import index_ranges

LABEL_BITS = 32


class PrefixForest:
    """An LSH Forest over the rows of ``vectors``, which must be in ascending order of ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        self._ids, self._vectors = ids, vectors
        shape = trees, vectors.shape[1] + 1, LABEL_BITS
        self._planes = np.random.default_rng(0).standard_normal(shape, np.float32)

        # Centring preserves the ranking for any query and distributes the hashes more evenly.
        scaled = vectors / np.abs(vectors).max()
        centred = scaled - scaled.mean(axis=0)
        squared_norms = np.square(centred).sum(axis=1)
        hashes = self._labels(
            np.column_stack([centred, np.sqrt(squared_norms.max() - squared_norms)])
        )
        self._members = np.argsort(hashes, axis=1, kind="stable").astype(np.int32)
        self._sorted_labels = np.take_along_axis(hashes, self._members, axis=1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's top ``k`` ids and scores, searching about ``budget`` tree entries."""
        num_trees, num_vectors = self._members.shape
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        starts, ends = self._ranges(
            self._labels(np.pad(scaled, ((0, 0), (0, 1)))), budget
        )
        for query_id, query, start, end in zip(query_ids, queries, starts.T, ends.T):
            is_candidate = np.zeros(num_vectors, bool)
            entries = index_ranges(
                start + num_vectors * np.arange(num_trees), end - start
            )
            is_candidate[self._members.take(entries)] = True
            top_k = self._best(query_id, query, k, np.flatnonzero(is_candidate))
            yield top_k if len(top_k[0]) == k else self.exact(query_id, query, k)

    def exact(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top ``k`` ids and scores by brute-force search."""
        return self._best(query_id, query, k, np.arange(len(self._ids)))

    def budget_for(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> int:
        """Return a search budget that achieves the target ``recall`` on these queries."""
        ground_truth = [
            self.exact(query_id, query, k)[0]
            for query_id, query in zip(query_ids, queries)
        ]
        budget = 16 * k
        while budget < self._members.size:
            results = self.search(query_ids, queries, k, budget)
            hits = sum(
                len(set(ids) & set(true_ids))
                for (ids, _), true_ids in zip(results, ground_truth)
            )
            if hits >= recall * sum(map(len, ground_truth)):
                break
            budget += budget // 2
        return budget

    def _labels(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the vectors' LSH hashes, with one row per tree."""
        vectors = vectors.astype(np.float32)
        sign_bits = (vectors @ planes > 0 for planes in self._planes)
        packed = [np.packbits(bits, axis=1).view(">u4")[:, 0] for bits in sign_bits]
        return np.array(packed, np.uint32)

    def _ranges(self, hashes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the candidate range for each tree and query."""
        prefix_lengths = np.zeros(hashes.shape[1], np.int64)
        for tree, query_hashes in zip(self._sorted_labels, hashes):
            positions = np.searchsorted(tree, query_hashes)
            for neighbour in (
                tree.take(positions - 1, mode="clip"),
                tree.take(positions, mode="clip"),
            ):
                prefix_lengths = np.maximum(
                    prefix_lengths, LABEL_BITS - np.frexp(neighbour ^ query_hashes)[1]
                )

        starts, ends = np.zeros((2, *hashes.shape), np.int64)
        active_queries = np.arange(hashes.shape[1])
        while len(active_queries):
            suffix_mask = (
                (1 << LABEL_BITS - prefix_lengths[active_queries]) - 1
            ).astype(np.uint32)
            for tree, query_hashes, start, end in zip(
                self._sorted_labels, hashes, starts, ends
            ):
                start[active_queries] = np.searchsorted(
                    tree, query_hashes[active_queries] & ~suffix_mask
                )
                end[active_queries] = np.searchsorted(
                    tree, query_hashes[active_queries] | suffix_mask, side="right"
                )
            active_queries = np.flatnonzero(
                ((ends - starts).sum(axis=0) < budget) & (prefix_lengths > 0)
            )
            prefix_lengths[active_queries] -= 1
        return starts, ends

    def _best(
        self, query_id: int, query: np.ndarray, k: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self._ids[rows] != query_id]
        # Unlike a BLAS product, einsum scores identical vectors equally regardless of row position.
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        if len(rows) > k:
            is_top_k = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[is_top_k], scores[is_top_k]
        order = np.argsort(-scores, kind="stable")[:k]
        return self._ids[rows[order]], scores[order]
