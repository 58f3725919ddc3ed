"""Segmentation of words that are too long for the quadratic-time fold in ``piece_lattice``.

Produces the same ids in time close to linear in the word length.
"""

import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.llm.piece_lattice import unknown_cost
from quotemill.llm.piece_model import PieceModel


def segment_long_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` to ``(word, count)`` rows, for words of any length."""

    def encode_word(word: str) -> Iterator[int]:
        for piece in (_segment_bpe if model.by_merges else _segment_unigram)(
            word, model
        ):
            if piece in model.pieces:
                yield model.pieces[piece][0]
            else:
                yield from (model.first_byte_id + byte for byte in piece.encode())

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [list(encode_word(word)) for word in batch["word"].to_pylist()]
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    schema = "word string, count bigint, ids array<int>"
    return words.select("word", "count").mapInArrow(segment_batches, schema)


def _segment_bpe(word: str, model: PieceModel) -> list[str]:
    """Segment a word by repeatedly merging the top-scoring adjacent pair, leftmost on ties."""
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_merge_candidate(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(word):
            if piece := model.pieces.get(word[start : ends[middle]]):
                heapq.heappush(heap, (-piece[1], start, middle, ends[middle]))

    for start in range(len(word)):
        push_merge_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_merge_candidate(prev_starts[start])
            push_merge_candidate(start)
    return [word[start:end] for start, end in enumerate(ends) if end]


def _segment_unigram(word: str, model: PieceModel) -> list[str]:
    """Find the segmentation with the highest total score using the Viterbi algorithm."""
    max_piece_len = max(map(len, model.pieces))
    unk_cost = unknown_cost(model)
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = []
        for start in range(max(end - max_piece_len, 0), end):
            if (piece := model.pieces.get(word[start:end])) or start == end - 1:
                candidates.append(
                    (best[start][0] + (-piece[1] if piece else unk_cost), start)
                )
        best.append(min(candidates))
    pieces, end = [], len(word)
    while end:
        pieces.append(word[best[end][1] : end])
        end = best[end][1]
    return pieces[::-1]
