"""Self-join signatures on Hamming distance using multi-index hashing.

Follows Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
Each signature is split into ``m`` chunks. If two signatures differ in fewer than ``m * (e + 1)``
positions, some chunk differs in at most ``e``. Each chunk is therefore hashed once per combination
of ``e`` masked positions, which guarantees that such signatures share a bucket.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.ragged import RaggedArray, from_binary, from_matrix
from quotemill.llm.tables import filter_by_keys
from quotemill.llm.tiles import TileSize, find_spanning_edges
from quotemill.llm.words import mix64, odd_multipliers
from quotemill.session import materialise

# Data type of a single signature symbol.
SYMBOL_DTYPE = np.uint16

_COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """Signature layout (``chunks * chunk_length`` symbols) and the mismatches allowed per chunk."""

    chunks: int = 32
    chunk_length: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        """Number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys per signature."""
        terms = (signatures.astype(np.uint64) + 1) * odd_multipliers(
            self.length, np.uint64
        )
        terms = terms.reshape(len(signatures), self.chunks, self.chunk_length)
        unmasked = combinations(
            range(self.chunk_length), self.chunk_length - self.chunk_errors
        )
        return mix64(
            np.hstack([terms[:, :, positions].sum(axis=2) for positions in unmasked])
        ).view(np.int64)

    def within_radius(self, signatures: RaggedArray) -> np.ndarray:
        """Return a boolean matrix marking signature pairs within Hamming distance ``radius``."""
        symbols = np.ascontiguousarray(
            signatures.values.view(SYMBOL_DTYPE).reshape(-1, self.length).T
        )
        num_signatures = symbols.shape[1]
        distances = np.zeros((num_signatures, num_signatures), np.uint16)
        batch_size = max(1, _COMPARISONS_PER_BATCH // symbols.size)
        for start in range(0, num_signatures, batch_size):
            rows = slice(start, start + batch_size)
            mismatches = symbols[:, rows, None] != symbols[:, None, start:]
            distances[rows, start:] = mismatches.sum(axis=0, dtype=np.uint16)
        return np.maximum(distances, distances.T) <= self.radius


def find_hamming_edges(
    signatures: DataFrame, index: MultiIndex = MultiIndex(), tile: TileSize = TileSize()
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``index.radius``.

    ``signatures`` must have one ``(node, signature)`` row per node and is scanned multiple times.
    """

    @F.arrow_udf("array<bigint>")
    def compute_bucket_keys(column: pa.Array) -> pa.Array:
        keys = index.buckets(
            from_binary(column, SYMBOL_DTYPE).values.reshape(-1, index.length)
        )
        return from_matrix(keys).to_lists()

    bucketed_nodes = signatures.select(
        F.explode(compute_bucket_keys("signature")).alias("group"), "node"
    )

    # Similar signatures collide in dozens of buckets, so deduplicate buckets with the same members.
    candidate_buckets = (
        bucketed_nodes.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = filter_by_keys(
        bucketed_nodes, bucketed_nodes["group"], candidate_buckets, keep=True
    )
    members = members.withColumn(
        "payload_bytes", F.lit(index.length * SYMBOL_DTYPE().itemsize)
    )
    payloads = signatures.select("node", F.col("signature").alias("payload"))
    return find_spanning_edges(
        materialise(members), payloads, index.within_radius, tile
    )
