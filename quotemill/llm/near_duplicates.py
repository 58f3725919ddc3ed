"""Near-duplicate detection using b-bit MinHash signatures and a multi-index Hamming join.

1. All documents with the same shingle set are collapsed into one node.
2. The Hamming join connects nodes with similar signatures into candidate groups.
3. Within each candidate group, edges are verified against the full shingle sets.
4. The connected components of the verified edges are the near-duplicate groups.

Only signatures are shuffled for the whole corpus. Shingle sets are recomputed for the nodes that
have a candidate match. Shingles and whole sets are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.hamming import SYMBOL_DTYPE, MultiIndex, find_hamming_edges
from quotemill.llm.ragged import RaggedArray, iter_text_blocks
from quotemill.llm.tables import filter_by_keys, select_keyed_texts, row_key
from quotemill.llm.tiles import TileSize, find_spanning_edges
from quotemill.llm.words import distinct, odd_multipliers, text_shingles
from quotemill.operators.components import connected_components
from quotemill.operators.joins import skew_join
from quotemill.session import materialise

_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    The default index has 160 symbols and a Hamming radius of 63. Its false negative rate is 2 in
    100,000 for pairs at exactly 75 percent similarity, and 5 in a billion at 80 percent.
    A lower ``percent`` needs shorter chunks.
    """

    shingle_words: int = 5
    percent: int = 75
    index: MultiIndex = MultiIndex()
    tile: TileSize = TileSize()

    def confirmed(self, sets: RaggedArray) -> np.ndarray:
        """Return a mask of the set pairs that meet the threshold. Sets are given as hash bytes."""
        sets = RaggedArray(sets.values.view(np.uint64), sets.bounds // 8)
        overlap = _intersection_sizes(sets)
        return 100 * overlap >= self.percent * (
            np.add.outer(sets.sizes, sets.sizes) - overlap
        )


def find_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id``
    is the minimum ``doc_id`` in the connected component, and ``kept`` flags that document.

    Null or blank texts have no shingles and match nothing. Texts are never truncated. Duplicate
    rows get the same result, and rows that share only their id are evaluated independently. A row
    with a null id is matched like any other, but is never kept. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    signatures = materialise(_compute_signatures(texts, rule))
    nodes = materialise(
        signatures.where("n_shingles > 0")
        .groupBy("node", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"))
    )
    candidate_groups = connected_components(
        find_hamming_edges(nodes, rule.index, rule.tile)
    )
    candidates = materialise(
        candidate_groups.join(nodes, "node").select(
            F.col("component").alias("group"),
            "node",
            (F.col("n_shingles") * 8).alias("payload_bytes"),
            "row_key",
        )
    )
    candidate_texts = filter_by_keys(
        texts, texts["row_key"], candidates.select("row_key"), keep=True
    )
    sets = materialise(
        _build_shingle_payloads(candidate_texts, rule.shingle_words).distinct()
    )
    edges = find_spanning_edges(
        candidates.drop("row_key"), sets, rule.confirmed, rule.tile
    )

    components = nodes.join(connected_components(edges), "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")
    )
    min_doc_ids = components.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    labels = skew_join(components, min_doc_ids, ["component"]).select(
        "node", "first_id"
    )
    component_id = F.coalesce("first_id", "doc_id")
    return skew_join(signatures, labels, ["node"], "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row per group from :func:`find_duplicate_groups`, with all columns of ``docs``.

    Texts without words are all kept, and rows with a null id are all dropped. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    duplicate_keys = materialise(
        find_duplicate_groups(docs, rule)
        .groupBy("row_key", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    unique_docs = filter_by_keys(
        docs, row_key(docs), duplicate_keys.select("row_key"), keep=False
    )
    exact_duplicate_keys = duplicate_keys.where("kept").select("row_key")
    if exact_duplicate_keys.isEmpty():
        return unique_docs
    exact_duplicates = filter_by_keys(
        docs, row_key(docs), exact_duplicate_keys, keep=True
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def _compute_shingle_sets(block: pa.RecordBatch, width: int) -> list[np.ndarray]:
    return [distinct(row) for row in text_shingles(block["text"], width).rows()]


def _compute_node_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(hashes) for hashes in sets], np.uint64
    ).view(np.int64)


def _compute_signatures(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    multipliers = odd_multipliers(rule.index.length)[:, None]

    def compute_minhash(hashes: np.ndarray) -> bytes:
        hashes32 = hashes.astype(np.uint32)
        mins = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes32), 1024):
            np.minimum(
                mins,
                (multipliers * hashes32[start : start + 1024]).min(axis=1),
                out=mins,
            )
        return mins.astype(SYMBOL_DTYPE).tobytes()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = _compute_shingle_sets(block, rule.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "row_key": block["row_key"],
                    "node": _compute_node_ids(sets),
                    "n_shingles": [len(hashes) for hashes in sets],
                    "signature": [compute_minhash(hashes) for hashes in sets],
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, row_key bigint, node bigint, n_shingles bigint, signature binary",
    )


def _build_shingle_payloads(texts: DataFrame, width: int) -> DataFrame:
    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = _compute_shingle_sets(block, width)
            payloads = [hashes.tobytes() for hashes in sets]
            yield pa.record_batch(
                {"node": _compute_node_ids(sets), "payload": payloads}
            )

    return texts.mapInArrow(build_payloads, "node bigint, payload binary")


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose."""
    order = np.argsort(sets.values, kind="stable")
    values = sets.values[order]
    rows = sets.owners()[order]
    is_duplicate = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    n_sets = len(sets.sizes)
    n_columns = columns.max(initial=-1) + 1
    overlap = np.zeros((n_sets, n_sets), np.int64)
    step = max(1, _CELLS_PER_BATCH // n_sets)
    for start in range(0, n_columns, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((n_sets, min(step, n_columns - start)), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, sets.sizes)
    return overlap
