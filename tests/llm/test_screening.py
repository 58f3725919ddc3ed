"""Test the alignment prefilters against brute-force searches: no filter may miss a passage."""

import random
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import repeated_seeds, screening
from quotemill.llm.bit_filter import BloomFilter
from quotemill.llm.chaining import PassageRule, passages_from
from quotemill.llm.ragged import index_ranges
from quotemill.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import make_documents_df, generate_words


def could_align(
    text: list[int], source: list[int], rule: PassageRule, target_offset: int = 0
) -> bool:
    sketches = tuple(
        np.array([(words + [0] * 200)[:200]], np.uint8) for words in (text, source)
    )
    zeros = np.zeros((2, 1), int)
    return screening.could_align(
        sketches, zeros, zeros, np.array([target_offset]), rule
    )[0]


@given(*[st.lists(st.integers(1, 3), max_size=40)] * 2)
def test_sketch_filter_accepts_every_passage_start(text, source):
    rule, text, source = (
        PassageRule(12, edit_penalty=2),
        [1] * 6 + text,
        [1] * 6 + source,
    )
    if any(
        passage[0] == passage[2] == 0
        for passage in passages_from(text, source, [(0, 0)], rule)
    ):
        assert could_align(text, source, rule)


def test_later_passage_is_accepted_only_if_it_extends_past_removed_text():
    source, rule = list(range(1, 101)), PassageRule()
    text = source[:8] + [200] * 5 + source[13:]
    assert [could_align(text, source, rule, offset) for offset in (0, 99, 100)] == [
        False,
        True,
        False,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hits = BloomFilter(spark.range(-5_000, 5_000)).may_hold(np.arange(-5_000, 100_000))
    assert hits[:10_000].all() and hits[10_000:].sum() < 10


def test_repeated_positions_match_brute_force_across_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeated_seeds, "BUCKET_BYTES", 200)
    rng = random.Random(1)
    words_by_doc = {
        rng.getrandbits(64) - 2**63: rng.choices("abcdef", k=60) for _ in range(60)
    }
    first_doc_ids, expected = {}, set()
    for doc_id in sorted(words_by_doc):
        for pos in range(57):
            if (
                first_doc_ids.setdefault(
                    tuple(words_by_doc[doc_id][pos : pos + 4]), doc_id
                )
                != doc_id
            ):
                expected.add((doc_id, pos))

    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in words_by_doc.items()]
    )
    assert expected == {
        (doc_id, pos)
        for doc_id, repeats in repeated_seeds.find_repeated_positions(
            docs_df, 4, 0
        ).collect()
        for pos in index_ranges(*np.frombuffer(repeats, np.int32).reshape(-1, 2).T)
    }


def test_removes_every_passage_start_when_groups_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(screening, "TILE_OPENINGS", 8)
    # Generate synthetic near-duplicates with word substitutions, deletions and insertions.
    rng = random.Random(1)
    original = generate_words(1, 20) + ["la"] * 12 + generate_words(2, 50)

    def apply_random_edit(word: str) -> list[str]:
        random_word = str(rng.random())
        return rng.choices(
            [[word], [random_word], [], [word, random_word]], [27, 1, 1, 1]
        )[0]

    texts = [
        [new_word for word in original for new_word in apply_random_edit(word)]
        for _ in range(40)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    removed = {
        (row.doc_id, i) for row in result for x in row.passages for i in range(*x[:2])
    }
    passage_starts = set()
    for (_, source), (doc_id, text) in combinations(enumerate(texts), 2):
        seed_positions = {tuple(source[j : j + 4]): j for j in range(len(source) - 3)}
        for i in range(len(text) - 49):
            if (
                text[i] != "la"
                and (j := seed_positions.get(tuple(text[i : i + 4]))) is not None
            ):
                passages = passages_from(text, source, [(i, j)], PassageRule())
                passage_starts.update(
                    (doc_id, i) for x in passages if (x[0], x[2]) == (i, j)
                )
    assert len(passage_starts) > 40 and passage_starts <= removed
