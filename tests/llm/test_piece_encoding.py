"""Test the lattice encoder against SentencePiece, a brute-force search and decode round trips."""

import os
import random
from collections import Counter
from itertools import product

import pytest
import sentencepiece

from quotemill.llm import jobs
from quotemill.llm.piece_encoding import decode, encode
from quotemill.llm.piece_lattice import segment_words
from quotemill.llm.piece_model import PieceModel
from tests.llm.corpus import make_documents_df, make_df, generate_words
from tests.support import read_rows, physical_plan, collect_rows


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(path) -> PieceModel:
    return PieceModel.load(path)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def round_trip(spark, model, rows, **options) -> list[dict]:
    encoded_df = encode(make_documents_df(spark, rows), model, **options)
    return collect_rows(encoded_df.withColumn("text", decode(encoded_df["ids"], model)))


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_ids_match_sentencepiece_regardless_of_broadcast_size(
    spark, model, library, broadcast_bytes
):
    rng, pieces = random.Random(1), list(model.pieces)
    texts = ["".join(rng.choices(pieces, k=20)) for _ in range(300)]
    texts += [" " * n + "a" * n + "=" * n + " " * (n % 3) for n in range(40)]
    texts += [
        "\n",
        "\r\n\t x\0",
        "𝔘nknown 🫠 ǅ ﬁ",
        "<s></s><unk><0x41>",
        " ".join(generate_words(1, 50_000)),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (5, None),
    ]
    result = round_trip(spark, model, rows, broadcast_bytes=broadcast_bytes)
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        assert row["ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )


def test_round_trip_preserves_literal_space_markers_and_oversized_words(spark, model):
    texts = ["a▁b ▁", "a" * 100_000, " " * 5_000, "éà" * 3_000, "но" * 1_000]
    decoded = [row["text"] for row in round_trip(spark, model, enumerate(texts))]
    assert sorted(decoded) == sorted(texts)


def test_ids_match_sentencepiece_for_long_runs(spark, model, library):
    texts = [
        f"x{unit * n}y"
        for unit in (" ", "-", "=", "a", "er", "но")
        for n in (257, 1_001)
    ]
    texts.append("".join(random.Random(3).choices("aenst", k=5_000)))
    result = round_trip(spark, model, enumerate(texts))
    assert {row["text"]: row["ids"] for row in result} == {
        x: library.encode(x) for x in texts
    }


def test_long_run_uses_most_likely_pieces(spark):
    pieces = {"a": (256, -5.0), "b": (257, -5.0), "ab": (258, -1.0), "ba": (259, -9.0)}
    unigram_model = PieceModel(
        pieces, first_byte_id=0, by_merges=False, leading_blank=False
    )
    (row,) = round_trip(spark, unigram_model, [(1, "b" + "ab" * 300)])
    assert row["ids"] == [257] + [258] * 300


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(2)
    pieces = ["a", "b", "ab", "ba", "aab", "bab", "abba", "bb"]
    vocab = {piece: (256 + i, -rng.uniform(1, 6)) for i, piece in enumerate(pieces)}

    def enumerate_paths(word: str) -> list[list[str]]:
        prefixes = [piece for piece in pieces if word.startswith(piece)]
        return (
            [[p, *rest] for p in prefixes for rest in enumerate_paths(word[len(p) :])]
            if word
            else [[]]
        )

    words = [
        "".join(letters) for n in range(1, 8) for letters in product("ab", repeat=n)
    ]
    word_counts_df = make_df(
        spark, [(word, 1) for word in [*words, "aéb"]], "word string, count bigint"
    )
    segmented_df = segment_words(
        word_counts_df, PieceModel(vocab, first_byte_id=0, by_merges=False)
    )
    downstream_plan = physical_plan(segmented_df).partition("Generate")[0]
    assert "BroadcastHashJoin" in downstream_plan and "Exchange" not in downstream_plan
    result = {row["word"]: row["ids"] for row in collect_rows(segmented_df)}
    assert result.pop("aéb") == [256, 0xC3, 0xA9, 257]
    for word in words:
        best_path = max(
            enumerate_paths(word),
            key=lambda path: sum(vocab[piece][1] for piece in path),
        )
        assert sorted(result[word]) == sorted(vocab[piece][0] for piece in best_path)


def test_decode_skips_special_and_invalid_ids(spark, model, library):
    ids = [1, *library.encode("Hi"), None, -4, 10**6, model.first_byte_id + 0xFF, 2]
    ids_df = make_df(spark, [(ids,)], "ids array<int>")
    assert ids_df.select(decode(ids_df["ids"], model)).first()[0] == "Hi\ufffd"


def test_sample_documents_match_sentencepiece_and_round_trip(spark, sample, library):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    result = collect_rows(jobs.piece_ids(spark, sample))
    assert {row["doc_id"]: row["ids"] for row in result} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in result
    )
