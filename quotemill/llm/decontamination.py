"""Detect and remove documents that contain benchmark test items.

The item index (see ``containment``) is shipped to the executors, so documents are never shuffled.
Its size is estimated up front: a benchmark too large for one index is split into shards, and the
documents are scanned once per shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.containment import ContainmentIndex
from quotemill.llm.ragged import iter_text_blocks
from quotemill.llm.tables import filter_by_keys, select_keyed_texts, row_key
from quotemill.llm.words import distinct, shingles, split_words, text_shingles
from quotemill.operators.joins import skew_join
from quotemill.session import materialise

_LEAKS_SCHEMA = "doc_id bigint, row_key bigint, item_id bigint, containment double"

# Approximate size of one item's MinHash values in the index.
_SKETCH_BYTES = 1_024


@dataclass(frozen=True)
class ContainmentRule:
    """A document leaks an item if it has at least ``percent`` of the item's distinct shingles.

    ``miss_rate`` is the false negative rate at exactly that threshold. ``shard_bytes`` is the
    approximate size of each index shard.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 1e-6
    shard_bytes: int = 32 << 20


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``item_id`` and the exact ``containment`` for each leak.

    ``items`` must have ``item_id`` and ``text`` columns. See ``words`` for tokenisation and
    shingling. An item shorter than one shingle matches wherever all its words appear consecutively.
    Null and blank texts never match, and long texts are not truncated. Null ids are preserved.
    Items are deduplicated, but duplicate documents are each reported. Other columns are ignored,
    and empty input returns no rows.
    """
    items = items.select(items["item_id"].cast("bigint"), "text")
    items = items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    index_bytes = (
        items.agg(F.sum(F.octet_length("text") + _SKETCH_BYTES)).first()[0] or 0
    )
    num_shards = index_bytes // rule.shard_bytes + 1
    texts = select_keyed_texts(docs)
    shard_results = []
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        leaks = _search_leaks(texts, shard_items.distinct().toArrow(), rule)
        # Materialise each shard's result so its index is freed before the next one is built.
        shard_results.append(materialise(leaks))
    return reduce(DataFrame.union, shard_results)


def build_leak_report(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum ``containment`` per row."""
    leaks = (
        find_leaks(docs, items, rule)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("ids"),
            F.max("containment").alias("top"),
        )
    )
    return skew_join(
        select_keyed_texts(docs).drop("text"), leaks, ["row_key"], "left"
    ).select(
        "doc_id",
        F.col("top").isNotNull().alias("contaminated"),
        F.coalesce("ids", F.array()).alias("item_ids"),
        F.coalesce("top", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving all columns."""
    contaminated_keys = find_leaks(docs, items, rule).select("row_key").distinct()
    return filter_by_keys(docs, row_key(docs), contaminated_keys, keep=False)


def _search_leaks(
    texts: DataFrame, items: pa.Table, rule: ContainmentRule
) -> DataFrame:
    if not items.num_rows:
        return texts.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    item_texts, item_ids = (
        items[name].combine_chunks() for name in ("text", "item_id")
    )
    widths = np.minimum(np.diff(split_words(item_texts).bounds), rule.shingle_words)
    indexes = []
    for width in np.unique(widths).tolist():
        members = np.flatnonzero(widths == width)
        shingle_sets = [
            distinct(row)
            for row in text_shingles(item_texts.take(members), width).rows()
        ]
        index = ContainmentIndex(shingle_sets, rule.percent, rule.miss_rate)
        indexes.append((width, index, item_ids.take(members)))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            word_hashes = split_words(block["text"]).hashes()
            for width, index, ids in indexes:
                if leaks := list(index.contained(shingles(word_hashes, width))):
                    rows, item_indices, containments = map(np.array, zip(*leaks))
                    leak_batch = block.select(["doc_id", "row_key"]).take(rows)
                    leak_batch = leak_batch.append_column(
                        "item_id", ids.take(item_indices)
                    )
                    yield leak_batch.append_column(
                        "containment", pa.array(containments)
                    )

    return texts.mapInArrow(search_batches, _LEAKS_SCHEMA)
