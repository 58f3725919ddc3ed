"""Candidate generation for fuzzy passage matching, using pairs of short seeds.

Each edit's penalty must be offset by matching words on both sides, so a passage starts and ends
with ``edit_penalty`` matching words. Every n-gram of that length is a seed. A *bracket* pairs an
opening seed, where a passage could start, with a closing seed at least a passage's length later.
Every fuzzy passage shares a bracket with its source. Single seeds are too common to identify a
source, but few texts share a bracket by chance.

The same scoring rule prunes brackets without false negatives: counting from either end of a
passage, at least one in ``edit_penalty + 1`` positions always has a seed found in an earlier text.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.bit_filter import BloomFilter
from quotemill.llm.chaining import PassageRule
from quotemill.llm.ragged import (
    RaggedArray,
    bounds_from_sizes,
    from_binary,
    from_matrix,
    index_ranges,
    list_bounds,
    iter_small_text_blocks,
)
from quotemill.llm.repeated_seeds import (
    SEED_BITS,
    find_repeated_positions,
    to_short_seeds,
)
from quotemill.llm.tables import filter_by_keys
from quotemill.llm.words import odd_multipliers, shingles, split_words
from quotemill.operators.joins import skew_join
from quotemill.session import materialise

_STARTS_PER_BATCH = 1_024

# Spaces the keys of different texts far enough apart that no match score can bridge the gap.
_POSITION_BITS = 40

# Candidate texts are looked up by bracket width. These are the buckets' upper bounds, in words.
_WIDTH_LIMITS = 72, 96, 144

# The ``opening`` seed occurs at every position from ``first`` to ``last`` (e.g. a repeated word),
# and a closing seed occurs ``nearest`` to ``furthest`` words later. Brackets are ordered narrowest
# first. ``sketch`` has one byte per word from ``last`` onwards, zero-padded past the end of the
# text. Openings share a ``context`` hash if they match over the maximum alignment distance.
_OPENING_SCHEMA = (
    "opening bigint, first int, last int, sketch binary, context bigint, "
    "brackets array<struct<bracket: bigint, nearest: int, furthest: int>>"
)


class _Seeds(NamedTuple):
    """Selected seeds of a block's ``words``. Sorted ``keys`` pack row (high bits) and position."""

    words: RaggedArray
    keys: np.ndarray
    values: np.ndarray


def find_openings(
    texts_df: DataFrame, known_df: DataFrame, rule: PassageRule, lookahead: int
) -> DataFrame:
    """Return openings that could start outside known passages, with ``doc_id`` and ``row_key``.

    ``known_df`` contains the ``passages`` found so far, keyed by ``row_key``.
    """
    (min_width, max_width), spacing = (
        _closing_seed_distance_bounds(rule),
        rule.edit_penalty + 1,
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_small_text_blocks(batches):
            seeds, is_start = _find_start_seeds(block, rule)
            (first, last), keys = _find_seed_runs(seeds, is_start), seeds.keys
            # The number of seeds before a passage's first closing seed bounds the distance to it.
            max_span = spacing * (np.searchsorted(keys, keys[last] + min_width) - first)
            limit = np.minimum(keys[first] + max_span, keys[last] + max_width)
            ends = _furthest_ends(spacing * np.arange(len(keys)) - keys)[first]
            runs = first, last, keys[first] + min_width, np.minimum(limit, keys[ends])
            yield from _build_opening_batches(
                block.select(["doc_id", "row_key"]), seeds, runs, rule, lookahead
            )

    repeats_df = find_repeated_positions(
        texts_df, rule.edit_penalty, max(0, ceil(min_width / spacing))
    )
    texts_df = filter_by_keys(
        texts_df, texts_df["doc_id"], repeats_df.select("doc_id"), keep=True
    )
    texts_df = skew_join(
        skew_join(texts_df, repeats_df, ["doc_id"]), known_df, ["row_key"], "left"
    )
    return materialise(
        texts_df.mapInArrow(
            scan_batches, f"doc_id bigint, row_key bigint, {_OPENING_SCHEMA}"
        )
    )


def find_openings_with_brackets(
    texts_df: DataFrame, targets_df: DataFrame, rule: PassageRule, lookahead: int
) -> DataFrame:
    """Return ``doc_id`` and each opening that has a ``bracket`` in ``targets_df``.

    The result may include a few false positives. A bracket's ``furthest`` value limits the widths
    searched, unless it is null.
    """
    seed_length = rule.edit_penalty
    spacing = rule.edit_penalty + 1
    min_width, max_width = _closing_seed_distance_bounds(rule)
    min_width, max_width = (
        min_width * seed_length // spacing,
        max_width * spacing // seed_length,
    )

    bracket = F.col("bracket")
    opening = F.shiftright(bracket, SEED_BITS)
    closing = bracket % (1 << SEED_BITS)
    seed_filter = BloomFilter(
        targets_df.select(F.explode(F.array(opening, closing, F.bitwise_not(opening))))
    )
    search_width = F.least(
        F.col("furthest").cast("bigint") * spacing / seed_length, F.lit(max_width)
    )
    max_bucket = sum((search_width > limit).cast("int") for limit in _WIDTH_LIMITS)
    bracket_filter = BloomFilter(
        targets_df.select(F.explode(F.sequence(bracket, bracket + max_bucket)))
    )

    def is_candidate(brackets: np.ndarray, widths: np.ndarray) -> np.ndarray:
        return bracket_filter.may_hold(
            brackets + np.searchsorted(_WIDTH_LIMITS, widths)
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_small_text_blocks(batches):
            words = split_words(block["text"]).hashes()
            hashes = shingles(words, seed_length)
            values = to_short_seeds(hashes.values)
            hits = np.flatnonzero(seed_filter.may_hold(values))
            rows = np.searchsorted(hashes.bounds, hits, side="right") - 1
            seeds = _Seeds(
                words, rows << _POSITION_BITS | hits - hashes.bounds[rows], values[hits]
            )
            first, last = _find_seed_runs(seeds, seed_filter.may_hold(~seeds.values))
            runs = (
                first,
                last,
                seeds.keys[first] + min_width,
                seeds.keys[last] + max_width,
            )
            yield from _build_opening_batches(
                block.select(["doc_id"]), seeds, runs, rule, lookahead, is_candidate
            )

    return texts_df.select("doc_id", "text").mapInArrow(
        scan_batches, f"doc_id bigint, {_OPENING_SCHEMA}"
    )


def _closing_seed_distance_bounds(rule: PassageRule) -> tuple[int, int]:
    """Return the minimum and maximum distance from a passage's start to its first closing seed.

    An alignment's score drops for every ``edit_penalty`` words without a seed, until it terminates.
    """
    min_width = rule.min_words - rule.edit_penalty
    return min_width, min_width + rule.max_edits * rule.edit_penalty**2


def _find_start_seeds(
    block: pa.RecordBatch, rule: PassageRule
) -> tuple[_Seeds, np.ndarray]:
    """Return the repeated seeds of texts where a passage could start, and a mask of the starts."""
    words = split_words(block["text"]).hashes()
    min_width = _closing_seed_distance_bounds(rule)[0]
    hashes = shingles(words, rule.edit_penalty)
    repeats = from_binary(block["repeats"], np.int32)
    starts, sizes = repeats.values.reshape(-1, 2).T
    rows = repeats.owners()[::2]
    sizes = np.clip(hashes.sizes[rows] - starts, 0, sizes)
    keys = index_ranges(rows << _POSITION_BITS | starts, sizes)
    values = to_short_seeds(
        hashes.values[index_ranges(hashes.bounds[rows] + starts, sizes)]
    )

    seed_counts = np.searchsorted(keys, keys + min_width) - np.arange(len(keys))
    is_start = seed_counts * (rule.edit_penalty + 1) >= min_width
    passages = block["passages"].flatten()
    row_offsets = (
        np.repeat(np.arange(len(block)), np.diff(list_bounds(block["passages"])))
        << _POSITION_BITS
    )
    passage_bounds = [
        row_offsets + passages.field(name).to_numpy() for name in ("start", "end")
    ]
    for start, end in zip(*np.searchsorted(keys, passage_bounds)):
        is_start[start:end] = False
    row_has_start = np.isin(keys >> _POSITION_BITS, keys[is_start] >> _POSITION_BITS)
    return (
        _Seeds(words, keys[row_has_start], values[row_has_start]),
        is_start[row_has_start],
    )


def _furthest_ends(scores: np.ndarray) -> np.ndarray:
    """For each seed, find the furthest end seed such that the two bound all scores between them."""
    score_list = scores.tolist()
    ends = list(range(len(scores)))
    stack = []
    for seed in reversed(range(len(score_list))):
        while stack and score_list[stack[-1]] >= score_list[seed]:
            end = ends[stack.pop()]
            if score_list[end] >= score_list[ends[seed]]:
                ends[seed] = end
        stack.append(seed)
    return np.array(ends, np.int64)


def _find_seed_runs(
    seeds: _Seeds, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive starts with the same seed."""
    starts = np.flatnonzero(is_start)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(seeds.keys[starts]) > 1) | (
        np.diff(seeds.values[starts]) != 0
    )
    return starts[is_boundary[:-1]], starts[is_boundary[1:]]


def _build_opening_batches(
    id_batch: pa.RecordBatch,
    seeds: _Seeds,
    runs: tuple[np.ndarray, ...],
    rule: PassageRule,
    lookahead: int,
    is_candidate: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size batches with one row for each run that has a bracket.

    ``runs`` holds each run's first and last seed index and its minimum and maximum closing key.
    """
    words, keys, values = seeds
    for offset in range(0, len(runs[0]), _STARTS_PER_BATCH):
        first, last, min_keys, max_keys = (
            column[offset : offset + _STARTS_PER_BATCH] for column in runs
        )
        range_starts = np.maximum(np.searchsorted(keys, min_keys), last)
        sizes = np.maximum(
            np.searchsorted(keys, max_keys, side="right") - range_starts, 0
        )
        run_ids = np.repeat(np.arange(len(sizes)), sizes)
        closing = index_ranges(range_starts, sizes)
        brackets = values[last][run_ids] << SEED_BITS | values[closing]
        widths = keys[closing] - keys[last][run_ids]
        if is_candidate:
            mask = is_candidate(brackets, widths)
            run_ids = run_ids[mask]
            brackets = brackets[mask]
            widths = widths[mask]
        if len(run_ids):
            run_ids, bracket_lists = _group_brackets_by_run(
                run_ids, brackets, widths, last - first
            )
            run_spans = (last - first)[run_ids]
            last = last[run_ids]
            rows, positions = np.divmod(keys[last], 1 << _POSITION_BITS)
            sketches, contexts = _sketch_following_words(
                words, rows, positions, rule, lookahead
            )
            columns = {
                "opening": values[last],
                "first": (positions - run_spans).astype(np.int32),
                "last": positions.astype(np.int32),
                "sketch": sketches,
                "context": contexts + run_spans,
                "brackets": bracket_lists,
            }
            id_columns = dict(zip(id_batch.schema.names, id_batch.take(rows).columns))
            yield pa.record_batch(id_columns | columns)


def _group_brackets_by_run(
    run_ids: np.ndarray, brackets: np.ndarray, widths: np.ndarray, run_spans: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct run IDs and a deduplicated list of brackets for each."""
    group_keys = run_ids << SEED_BITS | brackets & (1 << SEED_BITS) - 1
    order = np.argsort(group_keys, kind="stable")
    is_boundary = np.diff(group_keys[order], prepend=-1, append=-1) != 0
    first = order[is_boundary[:-1]]
    last = order[is_boundary[1:]]
    first, last = np.sort(first), last[np.argsort(first)]
    nearest = widths[first]
    furthest = widths[last] + run_spans[run_ids[last]]
    fields = [brackets[first], nearest.astype(np.int32), furthest.astype(np.int32)]
    bracket_structs = pa.StructArray.from_arrays(
        fields, ["bracket", "nearest", "furthest"]
    )
    run_ids, counts = np.unique(run_ids[first], return_counts=True)
    return run_ids, RaggedArray(bracket_structs, bounds_from_sizes(counts)).to_lists()


def _sketch_following_words(
    words: RaggedArray,
    rows: np.ndarray,
    positions: np.ndarray,
    rule: PassageRule,
    lookahead: int,
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a sketch and a context hash of the word window starting at each position."""
    max_width = _closing_seed_distance_bounds(rule)[1]
    seed_length = rule.edit_penalty
    length = max(max_width + max_width // seed_length, lookahead) + seed_length
    indexes = (words.bounds[rows] + positions)[:, None] + np.arange(
        length + length // seed_length
    )
    in_bounds = indexes < words.bounds[rows + 1, None]
    windows = words.values.take(indexes, mode="clip") * in_bounds
    sketches = np.maximum(windows.astype(np.uint8), in_bounds)
    contexts = windows[:, :length] @ odd_multipliers(length, np.uint64)
    return from_matrix(sketches).to_binary(), contexts.view(np.int64)
