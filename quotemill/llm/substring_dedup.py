"""Remove passages that are exact or near duplicates of passages in earlier documents.

1. Reduce each text to its minimizers: word k-mers that are sampled identically in equal passages.
2. Join every occurrence of a seed to its first occurrence in the corpus. A passage found in a
   million documents therefore produces a million pairs rather than a million squared.
3. Fetch the context around each pair's seeds, then chain and align them with ``chaining``.
4. Repeat steps 2 and 3 on the remaining text, using ``extract_long_seeds``.
5. For each opening (a position where a fuzzy passage could still start), look up the earliest
   document containing one of its ``brackets``.
6. Where that yields no passage, use ``screening`` to compare all brackets against all earlier
   documents containing them, and align the candidate pairs.

As a result, every word of every exact duplicate is found, and a word is kept only after checking
every earlier text in which a passage could start with it. Steps 1 to 5 leave little work for
step 6. That step is quadratic in the number of texts that share a bracket but no passage, but
those pairs are never materialised as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.brackets import find_openings_with_brackets, find_openings
from quotemill.llm.chaining import Passage, PassageRule, find_passages, passages_from
from quotemill.llm.long_seeds import extract_long_seeds
from quotemill.llm.ragged import (
    RaggedArray,
    bounds_from_sizes,
    from_binary,
    list_bounds,
    iter_small_text_blocks,
)
from quotemill.llm.screening import pack_brackets, find_candidate_pairs
from quotemill.llm.tables import filter_by_keys, select_keyed_texts, split_by_lookup
from quotemill.llm.words import is_first_in_row, shingles, sliding_minima, split_words
from quotemill.operators.joins import skew_join
from quotemill.session import materialise

# Words of context fetched beyond a pair's outermost seeds. More distant repeats have their own seeds.
CONTEXT_WORDS = 256

_WORD_DTYPE = np.uint32
_PASSAGE_SCHEMA = ", ".join(f"{name} int" for name in Passage._fields)


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``source_doc_id`` and the :class:`Passage` fields per repeat.

    The source always has the smaller id, so rows with the same id are never matched to each other,
    and rows with a null id are excluded. Passages from different sources may overlap. Duplicate
    rows are reported once.
    """
    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    # Minimizers are only a cheap first pass. Pairs with closely spaced seeds usually share just a
    # phrase, so they are deferred to the bracket search, which does not depend on minimizers.
    min_span = (rule.min_words - rule.seed_words) // 2 - (rule.window - 1)
    seeds = _extract_seeds(texts, rule)
    positions = F.col("anchors.place")
    pairs = _build_anchored_pairs(seeds, _find_first_occurrences(seeds))
    pairs = pairs.where(F.array_max(positions) - F.array_min(positions) >= min_span)
    passages = materialise(_align_pairs(texts, pairs, rule))

    seeds = extract_long_seeds(texts, _group_passages_by_row(passages), rule.min_words)
    pairs = _build_anchored_pairs(
        seeds.where("is_open"), _find_first_occurrences(seeds)
    )
    exact_passages = _align_pairs(
        texts, pairs, replace(rule, seed_words=rule.min_words)
    )
    passages = passages.union(materialise(exact_passages))
    return passages.union(
        _find_fuzzy_passages(texts, _group_passages_by_row(passages), rule)
    )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_words`` and ``passages`` for each row.

    ``passages`` lists the row's :func:`find_repeated_passages` results by position in the original
    text. The earliest document containing a passage keeps it. Passages are removed along with their
    trailing whitespace. Null, empty and short texts and rows with a null id are unchanged, and long
    texts are searched in full. Duplicate rows get the same result. Other columns are ignored, and
    empty input gives empty output.
    """

    def strip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_small_text_blocks(batches):
            texts, removed_counts = _strip_passages(block["text"], block["passages"])
            columns = [block["doc_id"], texts, removed_counts, block["passages"]]
            yield pa.record_batch(columns, column_names)

    passages = _group_passages_by_row(find_repeated_passages(docs, rule))
    unmatched, matched = split_by_lookup(select_keyed_texts(docs), passages)
    unmatched = unmatched.select(
        "doc_id",
        "text",
        F.lit(0).cast("bigint").alias("n_removed_words"),
        F.array()
        .cast(passages.schema["passages"].dataType.simpleString())
        .alias("passages"),
    )
    column_names = unmatched.columns
    return unmatched.union(
        matched.mapInArrow(strip_batches, unmatched.schema.simpleString())
    )


def find_minimizers(hashes: RaggedArray, window: int) -> np.ndarray:
    """Return the indices of hashes that are the minimum of ``window`` consecutive ones in their row.

    When the same hash is selected consecutively, as in periodic text, only the first and last
    occurrences are kept.
    """
    rows = hashes.owners()
    num_windows = max(0, len(hashes.values) - window + 1)
    minima = sliding_minima(hashes.values, window) * (
        rows[:num_windows] == rows[window - 1 :]
    )
    selected = np.zeros(len(rows), bool)
    for shift in range(window):
        selected[shift : shift + num_windows] |= (
            hashes.values[shift : shift + num_windows] == minima
        )

    selected = np.flatnonzero(selected)
    is_boundary = np.ones(len(selected) + 1, bool)
    is_boundary[1:-1] = (np.diff(hashes.values[selected]) != 0) | (
        np.diff(rows[selected]) != 0
    )
    return selected[is_boundary[:-1] | is_boundary[1:]]


def _extract_seeds(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each ``seed`` with its ``doc_id``, ``place`` and whether it ``is_first`` in its text."""

    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_small_text_blocks(batches):
            kmers = shingles(split_words(block["text"]).hashes(), rule.seed_words)
            selected = find_minimizers(kmers, rule.window)
            rows = np.searchsorted(kmers.bounds, selected, side="right") - 1
            seeds = kmers.values[selected].view(np.int64)
            # Give the endpoints of a passage-length periodic run a separate seed. Otherwise they
            # would join to the first text containing the pattern, however short its run.
            is_long = np.diff(selected) + rule.seed_words >= rule.min_words
            runs = np.flatnonzero(
                is_long & (np.diff(seeds) == 0) & (np.diff(rows) == 0)
            )
            seeds[runs] = seeds[runs + 1] = ~seeds[runs]
            yield pa.record_batch(
                {
                    "seed": seeds,
                    "doc_id": block["doc_id"].take(rows),
                    "place": (selected - kmers.bounds[rows]).astype(np.int32),
                    "is_first": is_first_in_row(seeds, rows),
                }
            )

    schema = "seed bigint, doc_id bigint, place int, is_first boolean"
    return texts.select("doc_id", "text").mapInArrow(select_seeds, schema)


def _find_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Return the first ``source_doc_id`` and ``source_place`` of each ``seed`` in multiple texts."""
    return (
        seeds.where("is_first")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_doc_id"),
            F.min_by("place", "doc_id").alias("source_place"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1")
        .drop("holders")
    )


def _build_anchored_pairs(seeds: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Pair ``doc_id`` with each earlier ``source_doc_id``, listing seed positions as ``anchors``."""
    anchors = F.sort_array(F.collect_set(F.struct("place", "source_place")))
    # First occurrences are unique and relatively few, so use a hash join to avoid sorting the seeds.
    return (
        skew_join(seeds, first_occurrences.hint("shuffle_hash"), ["seed"])
        .where("doc_id > source_doc_id")
        .groupBy("doc_id", "source_doc_id")
        .agg(anchors.alias("anchors"))
    )


def _find_fuzzy_passages(
    texts: DataFrame, known_passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find near-duplicate passages that start outside ``known_passages``."""
    max_distance = CONTEXT_WORDS + rule.seed_words
    openings = find_openings(texts, known_passages, rule, max_distance)
    pairs = _build_endpoint_pairs(
        _find_earliest_sources(texts, openings, rule, max_distance)
    )
    passages = materialise(_align_pairs(texts, pairs, rule, passages_from))

    unresolved = materialise(
        _filter_unresolved_openings(
            openings, known_passages, _group_passages_by_row(passages), max_distance
        )
    )
    source_openings = materialise(
        find_openings_with_brackets(
            texts, unresolved.select(F.inline("brackets")), rule, max_distance
        )
        .withColumn("brackets", pack_brackets())
        .groupBy("opening", "context")
        .agg(
            F.min(F.struct("doc_id", "first", "last", "sketch", "brackets")).alias(
                "source"
            )
        )
        .select("opening", "source.*")
    )
    unresolved = unresolved.withColumn("brackets", pack_brackets())
    pairs = _build_endpoint_pairs(
        find_candidate_pairs(unresolved, source_openings, rule)
    )
    return passages.union(materialise(_align_pairs(texts, pairs, rule, passages_from)))


def _filter_unresolved_openings(
    openings: DataFrame,
    known_passages: DataFrame,
    new_passages: DataFrame,
    max_distance: int,
) -> DataFrame:
    """Return the openings not covered by ``new_passages``.

    Aligning from an opening may also yield a passage that starts in already removed text within
    ``max_distance`` words. It must extend past ``goal`` to remove anything more; zero means there
    is no such text. ``previous_source`` is the source of the last passage to end before the opening.
    """
    last = F.col("last")

    def covers_opening(passage: Column) -> Column:
        return (passage["start"] <= F.col("first")) & (last < passage["end"])

    def is_nearby(passage: Column) -> Column:
        return (passage["start"] < last + max_distance) & (
            last - max_distance < passage["end"]
        )

    def extend_end(end: Column, passage: Column) -> Column:
        return F.when(passage["start"] > end, end).otherwise(
            F.greatest(end, passage["end"])
        )

    unresolved = skew_join(openings, new_passages, ["row_key"], "left")
    unresolved = unresolved.where(
        F.isnull("passages") | ~F.exists("passages", covers_opening)
    )
    unresolved = skew_join(
        unresolved,
        known_passages.withColumnRenamed("passages", "known"),
        ["row_key"],
        "left",
    )
    nearby = (
        F.filter(F.coalesce(name, F.array()), is_nearby)
        for name in ("passages", "known")
    )
    unresolved = unresolved.withColumn("near", F.sort_array(F.concat(*nearby)))
    following = F.filter("near", lambda passage: passage["end"] > last)
    goal = F.aggregate(following, F.lit(None).cast("int"), extend_end) - last
    ends = F.transform(
        "near", lambda x: F.struct(x["end"], x["source_doc_id"].alias("source"))
    )
    previous_source = F.array_max(
        F.filter(ends, lambda passage: passage["end"] <= last)
    )["source"]
    return unresolved.select(
        *("opening", "doc_id", "first", "last", "sketch", "brackets"),
        F.when(previous_source.isNotNull(), 1)
        .when(goal < max_distance, goal)
        .otherwise(0)
        .alias("goal"),
        previous_source.alias("previous_source"),
    )


def _find_earliest_sources(
    texts: DataFrame, openings: DataFrame, rule: PassageRule, max_distance: int
) -> DataFrame:
    """Join each opening to the first ``source`` of its narrowest bracket, if similar in width."""
    ratio_num = rule.edit_penalty
    ratio_den = rule.edit_penalty + 1
    narrowest = openings.select(
        "doc_id", "first", "last", F.inline(F.slice("brackets", 1, 1))
    )
    any_width = narrowest.withColumn("furthest", F.lit(None))
    first_occurrences = (
        find_openings_with_brackets(texts, any_width, rule, max_distance)
        .select("doc_id", "first", "last", F.inline("brackets"))
        .groupBy("bracket")
        .agg(
            F.min(F.struct("doc_id", "first", "last", "nearest", "furthest")).alias(
                "source"
            )
        )
    )
    return (
        skew_join(narrowest, first_occurrences, ["bracket"])
        .where(F.col("doc_id") > F.col("source.doc_id"))
        .where(
            F.col("source.furthest").cast("bigint") * ratio_den
            >= F.col("nearest") * ratio_num
        )
        .where(
            F.col("furthest").cast("bigint") * ratio_den
            >= F.col("source.nearest") * ratio_num
        )
    )


def _build_endpoint_pairs(openings: DataFrame) -> DataFrame:
    """Build pairs like :func:`_build_anchored_pairs`, anchored at opening and ``source`` ends."""
    endpoint_anchors = [
        F.struct(
            F.col(own).alias("place"), F.col("source")[other].alias("source_place")
        )
        for own, other in product(("first", "last"), repeat=2)
    ]
    return (
        openings.withColumn("anchor", F.explode(F.array(*endpoint_anchors)))
        .select("doc_id", F.col("source.doc_id").alias("source_doc_id"), "anchor.*")
        .distinct()
        .groupBy("doc_id", "source_doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "source_place"))).alias(
                "anchors"
            )
        )
    )


def _align_pairs(
    texts: DataFrame,
    pairs: DataFrame,
    rule: PassageRule,
    search: Callable = find_passages,
) -> DataFrame:
    """Fetch the words around each pair's anchors from both texts, and align them."""
    pairs = materialise(pairs)
    doc_ids = pairs.select(F.explode(F.array("doc_id", "source_doc_id"))).distinct()
    texts = filter_by_keys(texts, texts["doc_id"], doc_ids, keep=True)
    words = materialise(_compute_word_hashes(texts).distinct())

    positions = F.col("anchors.place")
    source_positions = F.col("anchors.source_place")
    first = F.array_min(positions)
    last = F.array_max(positions)
    source_first = F.array_min(source_positions)
    # All cycles of a periodic passage map to the source's first, so fetch as much source as text.
    source_last = F.greatest(F.array_max(source_positions), source_first + last - first)
    own_context = _slice_context(first, last + rule.seed_words)
    source_context = _slice_context(source_first, source_last + rule.seed_words)
    source_words = words.select(F.col("doc_id").alias("source_doc_id"), "words")
    pairs = (
        skew_join(pairs, source_words, ["source_doc_id"])
        .withColumn("source", source_context)
        .drop("words")
    )
    pairs = (
        skew_join(pairs, words, ["doc_id"]).withColumn("own", own_context).drop("words")
    )
    return _aligned(pairs, rule, search)


def _group_passages_by_row(passages: DataFrame) -> DataFrame:
    passage = F.struct(*Passage._fields, "source_doc_id")
    sorted_passages = F.sort_array(F.collect_set(passage)).alias("passages")
    return materialise(passages.groupBy("row_key").agg(sorted_passages))


def _compute_word_hashes(texts: DataFrame) -> DataFrame:
    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_small_text_blocks(batches):
            hashes = split_words(block["text"]).hashes()
            words = RaggedArray(
                hashes.values.astype(_WORD_DTYPE), hashes.bounds
            ).to_binary()
            yield block.drop_columns("text").append_column("words", words)

    return texts.mapInArrow(hash_words, "doc_id bigint, row_key bigint, words binary")


def _slice_context(first: Column, last: Column) -> Column:
    """Slice ``words`` to a range padded by ``CONTEXT_WORDS``, and include its start ``offset``."""
    offset = F.greatest(first - CONTEXT_WORDS, F.lit(0))
    word_bytes = _WORD_DTYPE().itemsize
    words = F.substring(
        "words", offset * word_bytes + 1, (last + CONTEXT_WORDS - offset) * word_bytes
    )
    return F.struct(offset.alias("offset"), words.alias("words"))


def _aligned(pairs: DataFrame, rule: PassageRule, search: Callable) -> DataFrame:
    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch[name].flatten() for name in ("own", "source")]
            offsets = np.column_stack([offset for offset, _ in sides])
            texts, sources = (from_binary(words, _WORD_DTYPE) for _, words in sides)
            anchors = np.column_stack(batch["anchors"].flatten().flatten())
            rows, passages = [], []
            for row, (start, end) in enumerate(pairwise(list_bounds(batch["anchors"]))):
                words = texts.row(row).tolist(), sources.row(row).tolist()
                matches = search(
                    *words, (anchors[start:end] - offsets[row]).tolist(), rule
                )
                rows += [row] * len(matches)
                passages += matches
            if passages:
                fields = np.array(passages, np.int32)
                fields[:, :4] += offsets[rows].repeat(2, axis=1)
                keys = batch.select(["doc_id", "row_key", "source_doc_id"]).take(rows)
                column_names = [*keys.schema.names, *Passage._fields]
                yield pa.record_batch(
                    [*keys.columns, *map(pa.array, fields.T)], column_names
                )

    schema = f"doc_id bigint, row_key bigint, source_doc_id bigint, {_PASSAGE_SCHEMA}"
    return pairs.mapInArrow(align_batches, schema)


def _strip_passages(
    texts: pa.Array, passages: pa.ListArray
) -> tuple[pa.Array, pa.Array]:
    """Return the texts with their passages removed, and the number of words removed from each."""
    words = split_words(texts)
    flat_passages = passages.flatten()
    word_offsets = np.repeat(words.bounds[:-1], np.diff(list_bounds(passages)))
    starts, ends = (
        word_offsets + flat_passages.field(name).to_numpy() for name in ("start", "end")
    )
    text_ends = np.repeat(words.texts.bounds[1:], np.diff(list_bounds(passages)))
    byte_ends = np.minimum(np.append(words.starts, text_ends[-1:])[ends], text_ends)

    is_word_removed = np.zeros(len(words.starts), bool)
    is_byte_kept = np.ones(len(words.texts.values), bool)
    for start, end, byte_end in zip(starts, ends, byte_ends):
        is_word_removed[start:end], is_byte_kept[words.starts[start] : byte_end] = (
            True,
            False,
        )
    stripped = RaggedArray(
        words.texts.values[is_byte_kept],
        bounds_from_sizes(is_byte_kept)[words.texts.bounds],
    )
    removed_counts = np.diff(bounds_from_sizes(is_word_removed)[words.bounds])
    return stripped.to_binary().view(pa.string()), pa.array(removed_counts)
