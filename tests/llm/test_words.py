"""Test batched word splitting and hashing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.ragged import BLOCK_BYTES, block_slices
from quotemill.llm.words import split_words, text_shingles
from tests.llm.corpus import shingle_set, words_of

TEXT_FRAGMENTS = [*"aAbÉé \n\x0b\x1c\xa0\0😀", "abcdefgh", "z" * 31]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    hashes = split_words(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    assert hashes.sizes.tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlaps_match_reference(texts, width):
    hashed = [
        set(row) for row in text_shingles(pa.array(texts, pa.string()), width).rows()
    ]
    reference = [shingle_set(text, width) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    ]
    assert overlaps[0] == overlaps[1]


def test_blocks_contain_each_text_once_without_splitting():
    texts = pa.array(["a" * 3 * BLOCK_BYTES, None, *["b" * 1_000] * 2_000, ""])
    blocks = [texts[block_slice] for block_slice in block_slices(texts)]
    assert (
        pa.concat_arrays(blocks) == texts and len(blocks[0]) == 1 and len(blocks) == 4
    )
    assert block_slices(texts[:0]) == []
