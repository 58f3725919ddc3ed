"""Passage-length seeds for finding the exact duplicates that short seeds miss.

A short seed matches the first text that contains it, which may have little else in common: in a
passage made up of common lines, each line matches a different source. A full-length seed avoids
these false matches, but one starts at every word, so seeds are prefiltered before they become rows.

A long seed's *core* is its minimizer: the minimum hash of its half-width shingles. Equal seeds have
equal cores, and about a dozen consecutive seeds share one. A seed is *open* if any of its words is
not covered by a known passage. A core is only expanded into seeds if it is open in a text later
than the first one that contains it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.ragged import (
    RaggedArray,
    bounds_from_sizes,
    index_ranges,
    list_bounds,
    iter_small_text_blocks,
)
from quotemill.llm.tables import filter_by_keys, split_by_lookup
from quotemill.llm.words import is_first_in_row, shingles, sliding_minima, split_words
from quotemill.operators.joins import skew_join
from quotemill.session import materialise


def extract_long_seeds(
    texts: DataFrame, known_passages: DataFrame, width: int
) -> DataFrame:
    """Return each ``width``-word ``seed`` with ``doc_id``, ``place``, ``is_first`` and ``is_open``.

    ``known_passages`` holds the ``passages`` found so far, keyed by ``row_key``. If a seed is open
    in one text and occurs in an earlier one, all of its occurrences are returned.
    """
    unmatched, matched = split_by_lookup(texts, known_passages)
    cores = _extract_cores(
        matched.unionByName(unmatched, allowMissingColumns=True), width
    )
    last_open_doc_id = F.max(F.when(F.col("is_open"), F.col("doc_id")))
    candidate_cores = (
        cores.groupBy("core")
        .agg((F.min("doc_id") < last_open_doc_id).alias("is_contested"))
        .where("is_contested")
        .select("core")
    )
    row_cores = materialise(
        filter_by_keys(cores, cores["core"], candidate_cores, keep=True)
        .groupBy("row_key")
        .agg(F.collect_set("core").alias("cores"))
        .join(known_passages, "row_key", "left")
    )
    candidate_texts = filter_by_keys(
        texts, texts["row_key"], row_cores.select("row_key"), keep=True
    )
    return _expand_cores_to_seeds(
        skew_join(candidate_texts, row_cores, ["row_key"]), width
    )


class _SeedPositions(NamedTuple):
    """Word hashes for a batch of texts, plus parallel arrays with one entry per seed position."""

    words: RaggedArray
    rows: np.ndarray
    places: np.ndarray
    cores: np.ndarray
    is_open: np.ndarray


def _find_seed_positions(block: pa.RecordBatch, width: int) -> _SeedPositions:
    words = split_words(block["text"]).hashes()
    core_width = width // 2 + 1
    counts = np.maximum(words.sizes - width + 1, 0)
    ngrams = shingles(words, core_width)
    rows = np.repeat(np.arange(len(counts)), counts)
    positions = index_ranges(0 * counts, counts)
    cores = sliding_minima(ngrams.values, width - core_width + 1)[
        ngrams.bounds[rows] + positions
    ]

    passages = block["passages"].flatten()
    is_uncovered = np.ones(len(words.values), bool)
    offsets = np.repeat(words.bounds[:-1], np.diff(list_bounds(block["passages"])))
    for start, end in zip(
        *(offsets + passages.field(name).to_numpy() for name in ("start", "end"))
    ):
        is_uncovered[start:end] = False
    uncovered_cumsum = bounds_from_sizes(is_uncovered)
    starts = words.bounds[rows] + positions
    is_open = uncovered_cumsum[starts + width] > uncovered_cumsum[starts]
    return _SeedPositions(words, rows, positions, cores.view(np.int64), is_open)


def _extract_cores(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per run of seeds sharing a ``core``, with ``is_open`` true if any is open."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_small_text_blocks(batches):
            _, rows, positions, cores, is_open = _find_seed_positions(block, width)
            starts = np.flatnonzero((positions == 0) | (cores != np.roll(cores, 1)))
            yield pa.record_batch(
                {
                    "core": cores[starts],
                    "doc_id": block["doc_id"].take(rows[starts]),
                    "row_key": block["row_key"].take(rows[starts]),
                    "is_open": np.logical_or.reduceat(is_open, starts),
                }
            )

    return texts.mapInArrow(
        extract_batches, "core bigint, doc_id bigint, row_key bigint, is_open boolean"
    )


def _expand_cores_to_seeds(texts: DataFrame, width: int) -> DataFrame:
    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_small_text_blocks(batches):
            words, rows, positions, cores, is_open = _find_seed_positions(block, width)
            is_candidate = np.isin(cores, block["cores"].flatten().to_numpy())
            rows = rows[is_candidate]
            positions = positions[is_candidate]
            ngrams = shingles(words, width)
            seeds = ngrams.values[ngrams.bounds[rows] + positions].view(np.int64)
            yield pa.record_batch(
                {
                    "seed": seeds,
                    "doc_id": block["doc_id"].take(rows),
                    "place": positions.astype(np.int32),
                    "is_first": is_first_in_row(seeds, rows),
                    "is_open": is_open[is_candidate],
                }
            )

    schema = "seed bigint, doc_id bigint, place int, is_first boolean, is_open boolean"
    return texts.mapInArrow(expand_batches, schema)
