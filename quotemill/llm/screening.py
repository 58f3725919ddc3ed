"""Filter texts that share a bracket down to pairs that could share a passage starting there.

Texts with two lines in common share brackets regardless of what lies between those lines, so there
are too many pairs to materialise as rows. Instead, openings are cogrouped in tiles of bounded size,
and each task aligns the sketches of many pairs at once. Equal words have equal sketches, so there
are no false negatives for passages that start at an opening.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quotemill.llm.chaining import PassageRule
from quotemill.llm.ragged import (
    bounds_from_sizes,
    from_binary,
    index_ranges,
    list_bounds,
)
from quotemill.llm.words import distinct
from quotemill.operators.joins import broadcast_if_small
from quotemill.session import materialise

# Approximate maximum number of openings with the same seed in one tile.
TILE_OPENINGS = 8_192

_PAIRS_PER_BATCH = 1 << 15
_PAIR_SCHEMA = "doc_id bigint, first int, last int, source struct<doc_id: bigint, first: int, last: int>"


class _JoinSide(NamedTuple):
    """One side's openings and flattened brackets. ``rows`` maps each bracket to its opening."""

    doc_ids: np.ndarray
    slack: np.ndarray
    sketches: np.ndarray
    rows: np.ndarray
    brackets: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray


def pack_brackets() -> Column:
    """Pack ``brackets`` into four bytes each. This is lossy, but only adds false positives."""

    def pack(bracket: Column) -> Column:
        nearest, furthest = (
            F.least(bracket[name], F.lit(255)) for name in ("nearest", "furthest")
        )
        return ((bracket["bracket"] % (1 << 15) * 256 + nearest) * 256 + furthest).cast(
            "int"
        )

    return F.transform("brackets", pack)


def find_candidate_pairs(
    openings: DataFrame, source_openings: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return ``doc_id``, ``first`` and ``last`` for each opening and each candidate ``source``.

    Both inputs must have brackets packed by :func:`pack_brackets` and are read twice. See
    :func:`could_align` for the meaning of an opening's ``goal``. Its ``previous_source`` only needs
    to share a bracket, because sketches do not cover the preceding words.
    """

    def screen_pairs(own: pa.Table, other: pa.Table) -> pa.Table:
        candidates = [np.empty((2, 0), np.int64)]
        if len(own) and len(other):
            sides = (_side(own), _side(other))
            goals = own["goal"].to_numpy()
            previous_ids = pc.coalesce(own["previous_source"], own["doc_id"]).to_numpy()
            for pairs in _candidates(*sides, rule):
                is_previous = previous_ids[pairs[0]] == sides[1].doc_ids[pairs[1]]
                candidates.append(
                    pairs[
                        :, is_previous | _is_candidate_pair(*sides, pairs, goals, rule)
                    ]
                )
        rows, source_rows = np.concatenate(candidates, axis=1)
        pairs, sources = (
            table.select(["doc_id", "first", "last"]) for table in (own, other)
        )
        fields = [
            column.combine_chunks() for column in sources.take(source_rows).columns
        ]
        source = pa.StructArray.from_arrays(fields, sources.schema.names)
        return pairs.take(rows).append_column("source", source)

    counts = [side.groupBy("opening").count() for side in (openings, source_openings)]
    key_counts = (
        counts[0]
        .toDF("opening", "own")
        .join(counts[1].toDF("opening", "other"), "opening")
    )
    key_counts = materialise(key_counts)
    hot_keys = broadcast_if_small(
        key_counts.where(F.greatest("own", "other") > TILE_OPENINGS)
    )
    num_tiles = {
        side: F.ceil(F.coalesce(side, F.lit(1)) / TILE_OPENINGS)
        for side in ("own", "other")
    }
    total_rows = F.sum(
        F.col("own") * num_tiles["other"] + F.col("other") * num_tiles["own"]
    )
    num_groups = (key_counts.agg(total_rows).first()[0] or 0) // TILE_OPENINGS + 1

    def group_by_tile(df: DataFrame, side: str, opposite: str) -> GroupedData:
        """Hash each row to one tile on its side and replicate it for every opposite tile."""
        replicated = df.join(hot_keys, "opening", "left").select(
            *df.columns,
            F.pmod(F.xxhash64("doc_id", "first"), num_tiles[side]).alias(
                f"{side}_tile"
            ),
            F.explode(F.sequence(F.lit(0), num_tiles[opposite] - 1)).alias(
                f"{opposite}_tile"
            ),
        )
        group = F.pmod(
            F.xxhash64("opening", "own_tile", "other_tile"), F.lit(num_groups)
        )
        return replicated.withColumn("group", group).groupBy("group")

    cogrouped = group_by_tile(openings, "own", "other").cogroup(
        group_by_tile(source_openings, "other", "own")
    )
    return cogrouped.applyInArrow(screen_pairs, _PAIR_SCHEMA)


def could_align(
    sketches: tuple[np.ndarray, np.ndarray],
    pairs: np.ndarray,
    leading_repeats: np.ndarray,
    goals: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return a mask of the sketch pairs that could align into a passage from their first words.

    ``pairs`` holds sketch indices, and ``leading_repeats`` holds how many extra copies of the first
    word precede each sketch. Both have one row for the texts and one for the sources. A nonzero
    goal is the position in the text's sketch where removed text ends: the passage may then start
    later, but must extend past that position. Pairs still undecided at the end of their sketches
    count as possible matches.
    """
    penalty = rule.edit_penalty
    sketch_length = sketches[0].shape[1]
    max_score = rule.max_edits * penalty + 1
    dtype = np.min_scalar_type(-max_score - 2 * penalty).type
    # Two scores per number of source words consumed, starting at ``band_start``: the remaining
    # penalty budget plus one, and ``max_score`` minus the penalties not yet offset by matches.
    # Both are zero where every alignment has been pruned.
    state = np.tile(np.array([[[1]], [[max_score]]], dtype), pairs.shape[1])
    state[0, :, goals > 0] = max_score
    min_lengths = np.maximum(
        rule.min_words, (goals + leading_repeats[0] + 1) * (goals > 0)
    )
    active = np.arange(pairs.shape[1])
    offsets = pairs * sketch_length
    band_start = 0
    is_possible = np.zeros(len(active), bool)
    for position in range(sketch_length * penalty // (penalty + 1)):
        band_width = state.shape[1]
        source_positions = np.arange(band_start, band_start + band_width)[:, None]
        word = sketches[0].take(
            offsets[0] + np.maximum(position - leading_repeats[0], 0)
        )
        source_words = sketches[1].take(
            offsets[1] + np.maximum(source_positions - leading_repeats[1], 0)
        )
        is_match = (source_words == word) & (word > 0) & (state[0] > 0)

        penalised = state - dtype(penalty)
        state = np.zeros((2, band_width + 2, len(active)), dtype)
        state[:, 1:-1] = np.minimum(
            penalised + is_match * dtype(penalty + 1), dtype(max_score)
        )
        np.maximum(state[:, :-2], penalised, out=state[:, :-2])
        for cell in range(1, band_width + 2):
            np.maximum(
                state[:, cell], state[:, cell - 1] - dtype(penalty), out=state[:, cell]
            )
        if position + 1 >= rule.min_words:
            is_accepted = ((state[0] > 0) & (state[1] == max_score)).any(axis=0)
            is_accepted &= position + 1 >= min_lengths[active]
            is_possible[active[is_accepted]] = True
            state *= ~is_accepted

        is_viable = state[0] > 0
        cells, is_active = np.flatnonzero(is_viable.any(axis=1)), is_viable.any(axis=0)
        if not len(cells):
            return is_possible
        state = (state * is_viable)[:, cells[0] : cells[-1] + 1]
        band_start = band_start + cells[0]
        if 4 * np.count_nonzero(is_active) < 3 * len(active):
            arrays = state, active, offsets, leading_repeats
            state, active, offsets, leading_repeats = (
                array.compress(is_active, axis=-1) for array in arrays
            )
    is_possible[active[state[0].any(axis=0)]] = True
    return is_possible


def _side(openings: pa.Table) -> _JoinSide:
    first, last, doc_ids = (
        openings[name].to_numpy() for name in ("first", "last", "doc_id")
    )
    sketches = from_binary(openings["sketch"].combine_chunks()).values.reshape(
        len(openings), -1
    )
    brackets = openings["brackets"].combine_chunks()
    rows = np.repeat(np.arange(len(openings)), np.diff(list_bounds(brackets)))
    packed = brackets.flatten().to_numpy()
    join_keys = openings["opening"].to_numpy()[rows] << 16 | packed >> 16
    return _JoinSide(
        doc_ids,
        last - first,
        sketches,
        rows,
        join_keys,
        packed >> 8 & 255,
        packed & 255,
    )


def _candidates(
    own: _JoinSide, other: _JoinSide, rule: PassageRule
) -> Iterator[np.ndarray]:
    """Yield row indices pairing openings with earlier ones sharing a bracket of similar width."""
    ratio_num = rule.edit_penalty
    ratio_den = rule.edit_penalty + 1
    order = np.argsort(other.brackets)
    match_starts, match_ends = (
        other.brackets[order].searchsorted(own.brackets, side)
        for side in ("left", "right")
    )
    match_counts = match_ends - match_starts
    batch_starts = np.flatnonzero(
        np.diff(
            bounds_from_sizes(match_counts)[:-1] // (8 * _PAIRS_PER_BATCH), prepend=-1
        )
    )
    for start, end in pairwise([*batch_starts, len(match_counts)]):
        own_idx = np.repeat(np.arange(start, end), match_counts[start:end])
        other_idx = order[
            index_ranges(match_starts[start:end], match_counts[start:end])
        ]
        rows = own.rows[own_idx]
        source_rows = other.rows[other_idx]
        is_valid = own.doc_ids[rows] > other.doc_ids[source_rows]
        is_valid &= (
            other.furthest[other_idx] * ratio_den >= own.nearest[own_idx] * ratio_num
        )
        is_valid &= (
            own.furthest[own_idx] * ratio_den >= other.nearest[other_idx] * ratio_num
        )
        pairs = np.array(
            np.divmod(distinct(rows[is_valid] << 32 | source_rows[is_valid]), 1 << 32)
        )
        for offset in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
            yield pairs[:, offset : offset + _PAIRS_PER_BATCH]


def _is_candidate_pair(
    own: _JoinSide,
    other: _JoinSide,
    pairs: np.ndarray,
    goals: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return a mask of pairs that could yield a passage, trying every combination of run ends."""
    slack = np.array([own.slack[pairs[0]], other.slack[pairs[1]]])
    unequal = np.flatnonzero(slack[0] != slack[1])
    both_runs = np.flatnonzero(slack.all(axis=0))
    pair_idx = np.concatenate(
        [np.arange(pairs.shape[1]), unequal, both_runs, both_runs]
    )
    one_sided = [slack[:, both_runs] * mask for mask in ([[1], [0]], [[0], [1]])]
    leading_repeats = np.concatenate(
        [np.minimum(slack, slack[::-1]), slack[:, unequal], *one_sided], axis=1
    )
    sketches = (own.sketches, other.sketches)
    rows = pairs[:, pair_idx]
    goals = goals[pairs[0, pair_idx]]
    is_possible = could_align(sketches, rows, leading_repeats, 0 * goals, rule)
    retry = np.flatnonzero(~is_possible & (goals > 0))
    is_possible[retry] = could_align(
        sketches, rows[:, retry], leading_repeats[:, retry], goals[retry], rule
    )
    return np.isin(np.arange(pairs.shape[1]), pair_idx[is_possible])
