"""Test chaining, alignment and removal of repeated passages against brute-force searches."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import jobs, substring_dedup
from quotemill.llm.chaining import (
    FenwickMax,
    Match,
    Passage,
    PassageRule,
    build_chains,
    find_passages,
)
from quotemill.llm.ragged import RaggedArray, bounds_from_sizes
from quotemill.llm.substring_dedup import find_minimizers, remove_repeated_passages
from tests.llm.corpus import make_documents_df, mutate_words, generate_words, words_of
from tests.support import read_rows


def edit_distance(a: list, b: list) -> int:
    row = np.arange(len(b) + 1)
    b_words = np.array(b)
    offsets = np.arange(len(b) + 1)
    for word in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_words != word))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def assert_dedup_complete_and_correct(
    words_by_doc: dict[int, list[str]], result: list
) -> None:
    first_doc_ids, repeated = {}, set()
    for doc_id in sorted(words_by_doc):
        for start in range(len(words_by_doc[doc_id]) - 49):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words_by_doc[doc_id][start : start + 50])), doc_id
                )
                != doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(start, start + 50))

    removed = set()
    for row in result:
        doc_words = words_by_doc[row.doc_id]
        assert len(words_of(row.text)) == len(doc_words) - row.n_removed_words
        for start, end, source_start, source_end, edits, source_id in row.passages:
            assert (
                edit_distance(
                    doc_words[start:end],
                    words_by_doc[source_id][source_start:source_end],
                )
                <= edits
            )
            removed.update((row.doc_id, pos) for pos in range(start, end))
    assert repeated and not repeated - removed


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 99))))
def test_fenwick_tree_returns_prefix_maxima(updates):
    tree = FenwickMax(10, -1)
    for index, value in updates:
        tree.raise_to(index, value)
    for end in range(11):
        assert tree.best_before(end) == max(
            (v for i, v in updates if i < end), default=-1
        )


@given(
    st.lists(st.tuples(st.integers(1, 15), st.integers(0, 40)), min_size=1, max_size=12)
)
def test_first_chain_score_matches_quadratic_search_optimum(steps):
    rule = PassageRule()
    starts = np.cumsum([step for step, _ in steps]).tolist()
    matches = [Match(10 * start, 10 * pos, 6) for start, (_, pos) in zip(starts, steps)]
    match_reward = 2 * (6 + rule.max_gap)

    def gap_penalty(a: Match, b: Match) -> int:
        return b.start - a.start + b.source_start - a.source_start - 12

    best_scores = []
    for match in matches:
        candidate_scores = [
            s - gap_penalty(m, match)
            for m, s in zip(matches, best_scores)
            if m[1] < match[1]
        ]
        best_scores.append(match_reward + max([0, *candidate_scores]))
    chain = next(build_chains(matches, rule))
    assert match_reward * len(chain) - sum(map(gap_penalty, chain, chain[1:])) == max(
        best_scores
    )


@given(*[st.lists(st.integers(0, 2), max_size=60)] * 2)
def test_edit_distance_is_never_underestimated_in_repetitive_texts(text, source):
    rule = PassageRule(min_words=6, seed_words=3)
    first_positions = {
        tuple(source[j : j + 3]): j for j in reversed(range(len(source) - 2))
    }
    seeds = (tuple(text[i : i + 3]) for i in range(len(text)))
    anchors = [
        (i, first_positions[seed])
        for i, seed in enumerate(seeds)
        if seed in first_positions
    ]
    for start, end, source_start, source_end, edits in find_passages(
        text, source, anchors, rule
    ):
        assert edit_distance(text[start:end], source[source_start:source_end]) <= edits
        assert 4 * edits <= end - start


@given(*[st.lists(st.integers(0, 1), max_size=60)] * 2)
def test_every_seed_of_min_passage_length_is_covered(text, source):
    first_positions = {
        tuple(source[j : j + 5]): j for j in reversed(range(len(source) - 4))
    }
    seeds = (tuple(text[i : i + 5]) for i in range(len(text)))
    anchors = [
        (i, first_positions[seed])
        for i, seed in enumerate(seeds)
        if seed in first_positions
    ]
    passages = find_passages(
        text, source, anchors, PassageRule(min_words=5, seed_words=5)
    )
    covered = {pos for passage in passages for pos in range(passage.start, passage.end)}
    assert {start + offset for start, _ in anchors for offset in range(5)} <= covered


def test_single_seed_aligns_passage_with_all_edit_types():
    source = list(range(100))
    text = (
        [-1] * 30
        + source[10:30]
        + [-2]
        + source[31:50]
        + source[52:70]
        + [-3]
        + source[70:90]
    )
    passages = find_passages(text + [-4] * 30, source, [(55, 35)], PassageRule())
    assert passages == [Passage(30, 109, 10, 90, 4)]


def test_clustered_edits_between_seeds_do_not_split_passage():
    source = list(range(100))
    text = [-1 if word in (60, 64, 68, 72) else word for word in source]
    passages = find_passages(text, source, [(10, 10), (85, 85)], PassageRule())
    assert passages == [Passage(0, 100, 0, 100, 4)]


@given(st.lists(st.integers(0, 12), min_size=1, max_size=5), st.integers(1, 5))
def test_minimizers_match_sliding_window_minima(sizes, window):
    values = random.Random(sum(sizes)).sample(range(1, 1_000), sum(sizes))
    hashes = RaggedArray(np.array(values, np.uint64), bounds_from_sizes(sizes))
    windows = (
        row[i : i + window]
        for row in hashes.rows()
        for i in range(len(row) - window + 1)
    )
    minima = set(map(min, windows))
    assert set(hashes.values[find_minimizers(hashes, window)]) == minima


def test_removes_repeated_passages_from_later_documents(spark):
    passage = generate_words(1, 120)
    long_passage = generate_words(2, 60_000)
    near_duplicate = passage[:10] + mutate_words(passage[10:110], 5, 1) + passage[110:]
    cases = {
        0: ([], ["la"] * 30, None),
        1: ([], generate_words(3, 300) + passage + generate_words(4, 300), None),
        2: (generate_words(5, 40), passage, generate_words(6, 40)),
        3: (generate_words(7, 40), near_duplicate, []),
        4: ([], passage[:50], generate_words(8, 9)),
        5: ([], passage[:49] + generate_words(9, 9), None),
        6: ([], generate_words(10, 70) * 2, None),
        7: ([], long_passage, None),
        8: (["start"], long_passage, ["end"]),
        9: ([], ["la"] * 2_000, None),
        10: ([], ["LA"] * 2_000, ["end"]),
        **{i: ([f"a{i}"], passage, [f"z{i}"]) for i in range(100, 400)},
    }
    rows, expected = [], []
    for doc_id, (prefix, repeat, suffix) in cases.items():
        text = " ".join(prefix + repeat + (suffix or []))
        expected_text = (
            text
            if suffix is None
            else "".join(f"{word} " for word in prefix) + " ".join(suffix)
        )
        rows.append((doc_id, text))
        expected.append((doc_id, expected_text, 0 if suffix is None else len(repeat)))
    unchanged = [(20, None), (21, ""), (None, rows[1][1]), (2, "same id, other text")]
    expected += [expected[1], *((*row, 0) for row in unchanged)]
    result = remove_repeated_passages(
        make_documents_df(spark, [*rows, rows[1], *unchanged])
    ).collect()
    assert sorted((row[:3] for row in result), key=repr) == sorted(expected, key=repr)
    assert next(row.passages for row in result if row.doc_id == 3) == [
        (40, 160, 300, 420, 5, 1)
    ]


def test_removes_passage_composed_of_common_lines(spark):
    passage = generate_words(1, 60)
    lines = [passage[start : start + 12] for start in range(0, 49, 6)]
    texts = [*lines, passage, ["before", *passage, "after"]]
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    (row,) = result_df.where("n_removed_words > 0").collect()
    assert (row.doc_id, row.text, row.passages) == (
        10,
        "before after",
        [(1, 61, 0, 60, 0, 9)],
    )


def test_finds_passages_down_to_min_identity(spark):
    # The substituted words are synthetic test data.
    cases = [(59, 10), (54, 5), (64, 6), (99, 5), (53, 7)] * 8
    rows, expected = [], {}
    for source_id, (length, step) in enumerate(cases):
        source = generate_words(source_id, length)
        mutated = [
            f"x{source_id}" if (i + 1) % step == 0 else word
            for i, word in enumerate(source)
        ]
        if source_id % 2:
            source = [word for word, other in zip(source, mutated) if word == other]
        rows += [
            (source_id, " ".join(source)),
            (100 + source_id, " ".join(["before", *mutated, "after"])),
        ]
        expected[100 + source_id] = [
            (1, length + 1, 0, len(source), length // step, source_id)
        ]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .where("n_removed_words > 0")
        .collect()
    )
    assert {row.doc_id: row.passages for row in result} == expected


def test_finds_near_duplicate_when_many_earlier_texts_share_its_seeds(spark):
    # The substituted word and the texts that only partially match the passage are synthetic.
    passage = generate_words(1, 60)
    lines = [passage[start : start + 12] for start in range(0, 49, 6)]
    partial_matches = [
        passage[:18] + generate_words(seed, 24) + passage[42:] for seed in range(2, 22)
    ]
    texts = [
        *lines,
        *partial_matches,
        passage,
        ["before", *passage[:30], "other", *passage[31:], "after"],
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    (row,) = result_df.where("n_removed_words > 0").collect()
    assert (row.doc_id, row.text, row.passages) == (
        30,
        "before after",
        [(1, 61, 0, 60, 1, 29)],
    )


def test_shared_header_and_footer_do_not_trigger_all_pairs_alignment(
    spark, monkeypatch
):
    original_align = substring_dedup._aligned
    pair_counts = []

    def align_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_align(pairs_df, *args)

    monkeypatch.setattr(substring_dedup, "_aligned", align_spy)
    # The header, footer and substituted word are synthetic test data.
    texts = [
        generate_words(1, 18) + generate_words(seed, 24) + generate_words(2, 18)
        for seed in range(3, 203)
    ]
    texts.append([*texts[150][:30], "other", *texts[150][31:]])
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    (row,) = result_df.where("n_removed_words > 0").collect()
    assert (row.doc_id, row.passages) == (200, [(0, 60, 0, 60, 1, 150)])
    assert sum(pair_counts) < 3 * len(texts)


def test_removes_all_exact_duplicates_in_runs_and_shuffled_lines(spark):
    rng = random.Random(1)
    lines = [generate_words(seed, 9) for seed in range(3)]

    def generate_fragment() -> list[str]:
        run = rng.choice([["la"], ["tra", "la"]]) * rng.randint(1, 70)
        return rng.choice([run, *lines, *lines, [str(rng.random())]])

    words_by_doc = {
        doc_id: [word for _ in range(12) for word in generate_fragment()]
        for doc_id in range(150)
    }
    words_by_doc[150] = ["la"] * 50_000
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in words_by_doc.items()]
    )
    assert_dedup_complete_and_correct(
        words_by_doc, remove_repeated_passages(docs_df).collect()
    )


def test_deduplicates_sample_documents_without_false_positives(spark, sample):
    words_by_doc = {
        row["doc_id"]: words_of(row["text"]) for row in read_rows(sample, "documents")
    }
    assert_dedup_complete_and_correct(
        words_by_doc, jobs.texts_without_repeats(spark, sample).collect()
    )
