"""Find the positions in each text whose short seed also occurs in an earlier text.

There is one seed per word, so both seeds and results are shuffled as packed buckets rather than
individual rows. A *record* is two 64-bit integers: a ``doc_id``, and a word position with its seed
in the upper 32 bits.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.ragged import (
    RaggedArray,
    bounds_from_sizes,
    index_ranges,
    iter_small_text_blocks,
)
from quotemill.llm.words import distinct, mix64, text_shingles
from quotemill.session import materialise

# Two seeds fit in one 64-bit integer. Hash collisions only add candidates, which alignment rejects.
SEED_BITS = 31

# Target bytes of input text per bucket. The seeds in a bucket are sorted together.
BUCKET_BYTES = 8 << 20

_RECORDS_PER_BATCH = 1 << 20
_RECORD_BYTES = 16
_POSITION_MASK = (1 << 32) - 1
_PACKED_SCHEMA = "bucket bigint, records binary"


def to_short_seeds(hashes: np.ndarray) -> np.ndarray:
    """Return the upper ``SEED_BITS`` bits of each hash."""
    return (hashes >> 64 - SEED_BITS).view(np.int64)


def find_repeated_positions(
    texts: DataFrame, width: int, min_successors: int
) -> DataFrame:
    """Return ``doc_id`` and ``repeats``, the packed (start, size) ranges of repeated positions.

    Seeds are ``width`` words long. A text is included if one of its repeated positions is followed
    by ``min_successors`` more, with the running density never below one per ``width + 1`` words.
    Positions from texts with the same id are merged.
    """
    stats = texts.agg(
        F.sum(F.octet_length("text")), F.min("doc_id"), F.max("doc_id")
    ).first()
    total_bytes, min_id, max_id = (stat or 0 for stat in stats)
    # Widely spread ids compress poorly, so use two passes to keep only half the seeds on disk.
    turns = 1 if max_id - min_id < 1 << 32 else 2
    num_buckets = total_bytes // (BUCKET_BYTES * turns) + 1

    def find_repeats(bucket: pa.Table) -> pa.Table:
        records = _unpack_records(bucket)
        seeds = records[:, 1] >> 32
        is_repeat = seeds < 0
        unresolved = np.flatnonzero(~is_repeat)
        is_repeat[unresolved] = _has_earlier_occurrence(
            seeds[unresolved].astype(np.int32), records[unresolved, 0]
        )
        records = records.compress(is_repeat, axis=0)
        records[:, 1] &= _POSITION_MASK
        return pa.Table.from_batches(
            [
                _pack_records(
                    records, _hash_doc_ids_to_buckets(records[:, 0], num_buckets)
                )
            ]
        )

    def build_ranges(doc_bucket: pa.Table) -> pa.Table:
        return _find_dense_ranges(
            _unpack_records(doc_bucket), width + 1, min_successors
        )

    pass_results = [
        materialise(
            texts.select("doc_id", "text")
            .mapInArrow(
                partial(
                    _partition_seeds,
                    width=width,
                    count=num_buckets,
                    turn=turn,
                    turns=turns,
                ),
                _PACKED_SCHEMA,
            )
            .groupBy("bucket")
            .applyInArrow(find_repeats, _PACKED_SCHEMA)
        )
        for turn in range(turns)
    ]
    doc_buckets = reduce(DataFrame.union, pass_results).groupBy("bucket")
    return materialise(
        doc_buckets.applyInArrow(build_ranges, "doc_id bigint, repeats binary")
    )


def _partition_seeds(
    batches: Iterator[pa.RecordBatch], width: int, count: int, turn: int, turns: int
) -> Iterator[pa.RecordBatch]:
    """Partition the records of one pass into ``count`` buckets by seed.

    Records already found to be repeats within a batch are marked with a negative seed and
    partitioned by ``doc_id`` instead, so that the most frequent seeds do not skew their buckets.
    """
    for hashes, doc_ids, positions in _iter_seeds_for_pass(batches, width, turn, turns):
        is_repeat = _has_earlier_occurrence(hashes, doc_ids)
        seeds = np.where(is_repeat, -1, to_short_seeds(hashes))
        records = np.column_stack([doc_ids, seeds << 32 | positions])
        buckets = hashes.astype(np.uint32) // turns % count
        buckets[is_repeat] = _hash_doc_ids_to_buckets(doc_ids[is_repeat], count)
        yield _pack_records(records, buckets)


def _iter_seeds_for_pass(
    batches: Iterator[pa.RecordBatch], width: int, turn: int, turns: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield hashes, ids and positions, buffering enough blocks to give each bucket many records."""
    chunks = []
    for block in iter_small_text_blocks(batches):
        hashes = text_shingles(block["text"], width)
        doc_ids = block["doc_id"].to_numpy().repeat(hashes.sizes)
        positions = index_ranges(0 * hashes.sizes, hashes.sizes)
        in_pass = (
            hashes.values.astype(np.uint32) % turns == turn
            if turns > 1
            else slice(None)
        )
        chunks.append((hashes.values[in_pass], doc_ids[in_pass], positions[in_pass]))
        if sum(len(chunk[0]) for chunk in chunks) >= _RECORDS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*chunks)))
            chunks = []
    if chunks:
        yield tuple(map(np.concatenate, zip(*chunks)))


def _has_earlier_occurrence(seeds: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the seeds that also occur with a smaller document id."""
    order = np.argsort(seeds)
    is_repeat = np.zeros(len(seeds), bool)
    is_boundary = np.ones(len(seeds) + 1, bool)
    is_boundary[1:-1] = np.diff(seeds[order]) != 0
    duplicates = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
    order = order[duplicates]
    starts = np.flatnonzero(is_boundary[duplicates])
    grouped_ids = doc_ids[order]
    sizes = np.diff(starts, append=len(order))
    is_repeat[order] = grouped_ids > np.minimum.reduceat(grouped_ids, starts).repeat(
        sizes
    )
    return is_repeat


def _hash_doc_ids_to_buckets(doc_ids: np.ndarray, count: int) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64)) % count


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, transposing their bytes for better compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(buckets.astype(np.int64))
    record_bytes = records.take(order, 0).view(np.uint8)
    bucket_ids = np.flatnonzero(sizes)
    bounds = bounds_from_sizes(sizes)
    payloads = [
        record_bytes[bounds[bucket] : bounds[bucket + 1]].T.copy().tobytes()
        for bucket in bucket_ids
    ]
    return pa.record_batch(
        {"bucket": bucket_ids, "records": pa.array(payloads, pa.binary())}
    )


def _unpack_records(rows: pa.Table) -> np.ndarray:
    payloads = (
        np.frombuffer(payload, np.uint8) for payload in rows["records"].to_pylist()
    )
    record_bytes = np.concatenate(
        [payload.reshape(_RECORD_BYTES, -1) for payload in payloads], axis=1
    )
    return record_bytes.T.copy().view(np.int64)


def _find_dense_ranges(
    records: np.ndarray, spacing: int, min_successors: int
) -> pa.Table:
    doc_ids, rows = np.unique(records[:, 0], return_inverse=True)
    keys = distinct(rows << 32 | records[:, 1])
    dense_starts = np.arange(len(keys) - min_successors)
    for step in range(1, min_successors + 1):
        dense_starts = dense_starts[
            keys[dense_starts + step] - keys[dense_starts] <= step * spacing
        ]

    keys = keys[np.isin(keys >> 32, keys[dense_starts] >> 32)]
    starts = np.flatnonzero(np.diff(keys, prepend=-2) > 1)
    ranges = np.column_stack(
        [keys[starts] & _POSITION_MASK, np.diff(starts, append=len(keys))]
    )
    rows, counts = np.unique(keys[starts] >> 32, return_counts=True)
    repeats = RaggedArray(
        ranges.astype(np.int32).ravel(), 2 * bounds_from_sizes(counts)
    )
    return pa.table({"doc_id": doc_ids[rows], "repeats": repeats.to_binary()})
