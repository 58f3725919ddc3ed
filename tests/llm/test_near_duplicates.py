"""Tests for the Hamming join and near-duplicate grouping against an all-pairs reference."""

from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest

from quotemill.llm import jobs
from quotemill.llm.hamming import SYMBOL_DTYPE, MultiIndex, find_hamming_edges
from quotemill.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_duplicate_groups,
)
from quotemill.llm.tiles import TileSize, find_spanning_edges
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    mutate_words,
    generate_words,
    shingle_set,
)
from tests.support import read_rows, collect_rows


def connected_component_labels(
    count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(count))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [shingle_set(text) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    labels = connected_component_labels(len(shingle_sets), edges)
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def as_tuples(groups) -> list[tuple]:
    return sorted(map(tuple, groups.drop("row_key").collect()))


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(4, 3, 0), MultiIndex(3, 6, 2)]
)
def test_signatures_at_radius_share_bucket_with_evenly_spread_errors(index):
    signatures = np.zeros((3, index.chunks, index.chunk_length), SYMBOL_DTYPE)
    signatures[1:, :, : index.chunk_errors + 1] = 1
    signatures[1, -1, 0] = 0
    base, at_radius, beyond_radius = map(set, index.buckets(signatures.reshape(3, -1)))
    assert (
        signatures[1].sum() == index.radius
        and base & at_radius
        and not base & beyond_radius
    )


def test_hamming_join_components_match_brute_force(spark):
    index = MultiIndex(chunks=2, chunk_length=5, chunk_errors=1)
    signatures = (
        np.random.default_rng(0).integers(4, size=(300, 10)).astype(SYMBOL_DTYPE)
    )
    df = make_df(
        spark, enumerate(map(bytes, signatures)), "node bigint, signature binary"
    )
    expected_pairs = np.argwhere((signatures[:, None] != signatures).sum(axis=2) <= 3)
    edges = find_hamming_edges(df, index, TileSize(members=2)).collect()
    assert connected_component_labels(300, edges) == connected_component_labels(
        300, expected_pairs.tolist()
    )
    assert 30 < len(set(connected_component_labels(300, edges))) < 270


def test_comparisons_scale_linearly_for_large_group_of_duplicates(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def compare_payloads(payloads):
        comparison_count.add(len(payloads.values) ** 2)
        return payloads.values[:, None] == payloads.values

    rows = [(1, node, 1, b"x" if node == 0 else b"y") for node in range(4_000)]
    members = make_df(
        spark, rows, "group bigint, node bigint, payload_bytes bigint, payload binary"
    )
    members, payloads = members.drop("payload"), members.select("node", "payload")
    edges = find_spanning_edges(
        members, payloads, compare_payloads, TileSize(20)
    ).collect()
    assert set(connected_component_labels(4_000, set(edges))) == {0, 1}
    assert comparison_count.value < 4_000 * 20 * 10


@pytest.mark.parametrize("tile", [TileSize(), TileSize(members=8)])
def test_duplicate_groups_match_brute_force(spark, tile):
    base_doc = generate_words(1, 150)
    passage = generate_words(2, 60)
    long_doc = generate_words(3, 40_000)
    texts = [mutate_words(base_doc, seed % 9, seed) for seed in range(120)]
    texts += [passage + generate_words(seed, seed % 25) for seed in range(200, 250)]
    texts += [
        generate_words(4, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    texts += [
        generate_words(5, 8),
        generate_words(5, 7),
        generate_words(6, 103),
        generate_words(6, 78),
        long_doc,
        mutate_words(long_doc, 500, 1),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [None, None, "", " \n", "One two", "one\tTWO ", "one two three"]
    texts += ["É", "é", "a " * 9, "a " * 5]
    groups = find_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), SimilarityRule(tile=tile)
    )
    assert as_tuples(groups) == brute_force_duplicate_groups(texts)


def test_deduplication_handles_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 80)) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (2, text_b),
        (None, text_c),
        (3, None),
        (4, None),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    row_counts = Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    )
    assert row_counts == Counter([(1, text_a), (2, text_b), (3, None), (4, None)])


def test_sample_duplicate_groups_match_brute_force(spark, sample):
    rows = sorted(read_rows(sample, "documents"), key=lambda row: row["doc_id"])
    ids = [row["doc_id"] for row in rows]
    expected = brute_force_duplicate_groups([row["text"] for row in rows])
    groups = as_tuples(jobs.near_duplicate_groups(spark, sample))
    assert groups == [
        (ids[i], size, ids[label], is_canonical)
        for i, size, label, is_canonical in expected
    ]
