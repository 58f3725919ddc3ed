"""Tests for benchmark leak detection against a brute-force containment reference."""

from collections import Counter

import pytest

from quotemill.llm import jobs
from quotemill.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_leaks,
    build_leak_report,
)
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    mutate_words,
    generate_words,
    shingle_set,
    words_of,
)
from tests.support import read_rows, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(docs, items) -> set[tuple[int, int, float]]:
    items = [
        (item_id, min(len(words_of(text)), 5), shingle_set(text))
        for item_id, text in items
    ]
    return {
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for width in {width for _, width, _ in items} - {0}
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text, width)) for doc_id, text in docs
        )
        for item_id, item_width, item_shingles in items
        if item_width == width
        and 100 * len(doc_shingles & item_shingles) >= 75 * len(item_shingles)
    }


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(shard_bytes=15_000)]
)
def test_leaks_match_brute_force_across_item_sizes(spark, rule):
    items = [
        generate_words(size, size)
        for size in (3, 5, 6, 8, 14, 20, 21, 37, 59, 130, 700, 3_000)
    ]
    docs = [
        items[0],
        items[3][:7],
        generate_words(1, 50_000) + items[1] + generate_words(2, 50_000),
    ]
    docs.append(items[9][:60] + generate_words(4, 2_000) + items[9][60:] + items[4])
    for seed in range(10_000, 10_240):
        item = items[seed % len(items)]
        mutated = mutate_words(item, len(item) * (seed % 7) // 80, seed)
        docs.append(
            generate_words(seed, seed % 97)
            + mutated
            + generate_words(2 * seed, seed % 13)
        )
    docs = [(doc_id, " ".join(words).title()) for doc_id, words in enumerate(docs)]
    items = [(item_id, "\n".join(words).title()) for item_id, words in enumerate(items)]
    leaks = find_leaks(
        make_documents_df(spark, docs), make_df(spark, items, ITEM_SCHEMA), rule
    ).drop("row_key")
    expected = brute_force_overlaps(docs, items)
    assert sorted(map(tuple, leaks.collect())) == sorted(expected)
    assert (1, 3, 0.75) in expected and 150 < len(expected) < 230


def test_detects_items_shorter_than_shingle_width(spark):
    items = list(enumerate(["a", "b c", "d e f", "g h i j"]))
    docs = [
        (item_id, f"it says {text.upper()} and then goes on") for item_id, text in items
    ]
    docs += [(4, "c b d e x f g h i"), (5, "x b c")]
    leaks = find_leaks(
        make_documents_df(spark, docs), make_df(spark, items, ITEM_SCHEMA)
    ).drop("row_key")
    assert sorted(map(tuple, leaks.collect())) == [
        *((n, n, 1.0) for n in range(4)),
        (5, 1, 1.0),
    ]


def test_handles_nulls_blank_text_and_duplicate_ids(spark):
    item_text, other_text = (" ".join(generate_words(seed, 30)) for seed in range(2))
    items = make_df(
        spark,
        [(1, item_text), (1, item_text), (None, other_text), (2, None), (3, " ")],
        ITEM_SCHEMA,
    )
    clean_rows = [(1, "same id, other text"), (2, None), (3, ""), (3, ""), (None, " ")]
    docs = make_documents_df(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (None, item_text),
            (4, other_text),
            *clean_rows,
        ],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert Counter(map(tuple, clean_df.select("doc_id", "text").collect())) == Counter(
        clean_rows
    )
    flagged_rows = build_leak_report(docs, items).where("contaminated").collect()
    leak_counts = Counter((row.doc_id, *row.item_ids) for row in flagged_rows)
    assert leak_counts == {(1, 1): 2, (None, 1): 1, (4,): 1}


def test_sample_leaks_match_brute_force(spark, sample):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_rows(sample, "benchmark")]
    report = collect_rows(jobs.benchmark_leaks(spark, sample))
    leaks = {(row["doc_id"], item_id) for row in report for item_id in row["item_ids"]}
    assert len(report) == len(docs)
    assert leaks == {leak[:2] for leak in brute_force_overlaps(docs, items)} != set()
