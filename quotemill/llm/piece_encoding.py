"""SentencePiece encoding and decoding of whole documents.

Texts are split into words wherever no piece spans two adjacent characters, which cannot change
the result. Each distinct word in the corpus is segmented once by ``piece_lattice``.

Joining every word occurrence to its ids would shuffle many times the corpus size, with heavy skew
on the most common words. Instead, the most frequent words are broadcast, up to a fixed byte limit,
and only the rare ones are joined. During the join, each document is stored in the ``draft`` column
as the varint-encoded frequency ranks of its words, about a third of the size of its text.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.long_runs import segment_long_words
from quotemill.llm.piece_lattice import segment_words
from quotemill.llm.piece_model import PieceModel
from quotemill.llm.ragged import (
    BLOCK_BYTES,
    RaggedArray,
    bounds_from_sizes,
    from_binary,
    list_bounds,
    iter_text_blocks,
)
from quotemill.llm.tables import select_keyed_texts
from quotemill.llm.words import hash_spans
from quotemill.operators.joins import skew_join
from quotemill.session import eager_shuffle_cleanup, workspace
from quotemill.sinks.tables import publish_table

# Lattice segmentation is quadratic in word length, so longer words are handled by ``long_runs``.
MAX_WORD_BYTES = 256

# Placeholder in ``draft`` for the document's next rare word. Frequent word codes start at 1.
_RARE_WORD_CODE = 0


def encode(
    docs: DataFrame,
    model: PieceModel,
    broadcast_bytes: int = 32 << 20,
    decoded: bool = False,
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``row_key`` and the piece ``ids``.

    If ``decoded`` is true, also return the ``text`` that the ids decode to. This is equivalent to
    applying :func:`decode`, but avoids a second Python process per task.

    The ids match the SentencePiece library, except that a literal U+2581 is encoded as bytes rather
    than as a space, so that it survives decoding. ``broadcast_bytes`` does not affect the ids.

    A null text yields null ids, and an empty text an empty array. Duplicate rows and rows with a
    null or duplicate ``doc_id`` are encoded normally. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_keyed_texts(docs)
    splitter = _WordSplitter(model)
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark):
        # Short rows take far less space as Parquet than in a checkpoint.
        counts = publish_table(
            _count_words(texts, splitter), workspace(spark, "word_counts")
        )
        lexicon = publish_table(
            _build_lexicon(counts, model), workspace(spark, "piece_lexicon")
        )
    fits_broadcast = _frequency_bucket() >= _find_frequency_cutoff(
        lexicon, broadcast_bytes
    )
    # A word that occurs only once is cheaper to join than to broadcast.
    is_frequent = fits_broadcast & (F.col("count") > 1)
    frequent_words = (
        lexicon.where(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    ranker = _WordRanker(splitter, frequent_words["word"].combine_chunks())

    # Words that are too rare for the broadcast cannot skew this join.
    rare_occurrences, rare_lexicon = (
        df.withColumn("word", F.xxhash64("word"))
        for df in (_extract_rare_words(texts, ranker), lexicon.where(~is_frequent))
    )
    rare_ids = (
        rare_occurrences.join(rare_lexicon, "word")
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"].alias(
                "rare_ids"
            )
        )
    )
    coded_docs = skew_join(
        _encode_word_codes(texts, ranker), rare_ids, ["row_key"], "left"
    )
    return _resolve_piece_ids(
        coded_docs,
        frequent_words["ids"].combine_chunks(),
        _PieceDecoder(model) if decoded else None,
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = _PieceDecoder(model)

    @F.arrow_udf("string")
    def decode_pieces(column: pa.Array) -> pa.Array:
        return decoder(column)

    return decode_pieces(ids)


class _PieceDecoder:
    """Decodes piece ids to text by concatenating the bytes of each piece."""

    def __init__(self, model: PieceModel):
        self._surfaces = model.surfaces()
        self._prefix = b" " * model.leading_blank

    def __call__(self, column: pa.ListArray) -> pa.Array:
        ids = pc.fill_null(column.flatten(), -1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._surfaces))
        pieces = from_binary(self._surfaces.take(pa.array(ids, mask=is_unknown)))
        rows = RaggedArray(pieces.values, pieces.bounds[list_bounds(column)]).rows()
        texts = [
            row.tobytes().removeprefix(self._prefix).decode(errors="replace")
            for row in rows
        ]
        return pc.if_else(column.is_valid(), pa.array(texts, pa.string()), None)


class _WordSplitter:
    """Splits texts into words that can be segmented independently."""

    def __init__(self, model: PieceModel):
        self._separable = model.separable_pairs()
        self._leading_blank = model.leading_blank

    def __call__(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words in order, and each text's offsets into it."""
        data, bounds = from_binary(column)
        if self._leading_blank:
            is_nonempty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
            bounds = bounds + bounds_from_sizes(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        return RaggedArray(data, word_bounds).to_binary().view(
            pa.string()
        ), np.searchsorted(word_bounds, bounds)


class _WordRanker:
    """Looks up each word's rank among the frequent words by its 64-bit hash."""

    def __init__(self, splitter: _WordSplitter, frequent_words: pa.Array):
        self._splitter, self._frequent = splitter, pd.Index(
            self._hashes(frequent_words)
        )

    def __call__(self, column: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return all words in order, and one row of word codes per text."""
        words, bounds = self._splitter(column)
        codes = self._frequent.get_indexer(self._hashes(words)).astype(np.int32) + 1
        return words, RaggedArray(codes, bounds)

    @staticmethod
    def _hashes(words: pa.Array) -> np.ndarray:
        spans = from_binary(words)
        return hash_spans(spans.values, spans.bounds[:-1], spans.sizes)


def _count_words(texts: DataFrame, splitter: _WordSplitter) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = splitter(batch["text"])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(counts: DataFrame, model: PieceModel) -> DataFrame:
    is_long = F.octet_length("word") > MAX_WORD_BYTES
    if counts.where(is_long).isEmpty():
        return segment_words(counts, model)
    long_word_lexicon = segment_long_words(counts.where(is_long), model)
    return segment_words(counts.where(~is_long), model).union(long_word_lexicon)


def _frequency_bucket() -> Column:
    """Return a word's log-scale frequency bucket. Hashing splits equally frequent words 16 ways."""
    return F.floor(F.log2("count") * 2) * 16 + F.pmod(F.xxhash64("word"), F.lit(16))


def _find_frequency_cutoff(lexicon: DataFrame, budget: int) -> int:
    """Return the lowest cutoff bucket that keeps the words and ids within ``budget`` bytes."""
    entry_bytes = F.octet_length("word") + 4 * F.size("ids") + 16
    bucket_sizes = (
        lexicon.groupBy(_frequency_bucket()).agg(F.sum(entry_bytes)).collect()
    )
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        budget -= bucket_bytes
        if budget < 0:
            return bucket + 1
    return 0


def _extract_rare_words(texts: DataFrame, ranker: _WordRanker) -> DataFrame:
    """Return each occurrence of a rare ``word``, with its word index in the text as ``place``."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words, codes = ranker(block["text"])
            rare_indices = np.flatnonzero(codes.values == _RARE_WORD_CODE)
            rows = np.searchsorted(codes.bounds, rare_indices, side="right") - 1
            positions = (rare_indices - codes.bounds[rows]).astype(np.int32)
            keys = block["row_key"].take(rows)
            yield pa.record_batch(
                {"row_key": keys, "place": positions, "word": words.take(rare_indices)}
            )

    return texts.mapInArrow(extract_batches, "row_key bigint, place int, word string")


def _encode_word_codes(texts: DataFrame, ranker: _WordRanker) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            _, codes = ranker(block["text"])
            varints = pc.if_else(block["text"].is_valid(), _encode_varints(codes), None)
            yield block.drop_columns("text").append_column("draft", varints)

    return texts.mapInArrow(
        encode_batches, "doc_id bigint, row_key bigint, draft binary"
    )


def _resolve_piece_ids(
    coded_docs: DataFrame, frequent_ids: pa.ListArray, decoder: _PieceDecoder | None
) -> DataFrame:
    """Replace each word code in the ``draft`` column with that word's piece ids."""
    frequent_ids = frequent_ids.cast(pa.list_(pa.int32()))

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, "draft", BLOCK_BYTES // 4):
            codes = _decode_varints(block["draft"])
            is_rare = codes.values == _RARE_WORD_CODE
            rare_ids = block["rare_ids"].flatten().cast(frequent_ids.type)
            word_ids = pa.concat_arrays(
                [frequent_ids.take(codes.values[~is_rare] - 1), rare_ids]
            )
            positions = np.empty(len(is_rare), np.int64)
            positions[np.argsort(is_rare, kind="stable")] = np.arange(len(positions))
            word_ids = word_ids.take(positions)
            ids = pa.ListArray.from_arrays(
                word_ids.offsets.take(codes.bounds),
                word_ids.values,
                mask=block["draft"].is_null(),
            )
            encoded = block.select(["doc_id", "row_key"]).append_column("ids", ids)
            yield encoded.append_column("text", decoder(ids)) if decoder else encoded

    schema = "doc_id bigint, row_key bigint, ids array<int>"
    return coded_docs.mapInArrow(
        resolve_batches, f"{schema}, text string" if decoder else schema
    )


def _encode_varints(codes: RaggedArray) -> pa.Array:
    """Encode integers as varints: seven data bits per byte, plus a high continuation bit."""
    widths = 1 + sum(codes.values >= 1 << bits for bits in (7, 14, 21, 28))
    bounds = bounds_from_sizes(widths)
    data = np.empty(bounds[-1], np.uint8)
    positions = bounds[:-1]
    remaining = codes.values
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining & 127 | has_more * 128
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return RaggedArray(data, bounds[codes.bounds]).to_binary()


def _decode_varints(column: pa.Array) -> RaggedArray:
    data, bounds = from_binary(column)
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1)
    codes = data[ends].astype(np.int32)
    for offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset)
        codes[pending] = codes[pending] << 7 | data[ends[pending] - offset] & 127
    return RaggedArray(codes, np.searchsorted(ends, bounds))
