"""Test the quality classifier on held-out labels, and its k-NN vote against a full sort."""

import zlib

import numpy as np
import pytest

from quotemill.llm import jobs
from quotemill.llm.quality import score_documents, train_quality_model, predict_knn
from tests.llm.corpus import make_documents_df, make_df, write_corpus, generate_words
from tests.support import read_rows, physical_plan, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_text(seed: int) -> str:
    """Return prose for even seeds, and all-caps spam or a repeated word for odd seeds."""
    words = generate_words(seed, 40 + seed % 50)
    spam_words = (
        [f"{word.upper()}!!" for word in words] if seed % 4 == 1 else words[:1] * 60
    )
    return " ".join(spam_words if seed % 2 else words)


def test_knn_weights_labels_by_cosine_similarity():
    rng = np.random.default_rng(0)
    raw_vectors = rng.normal(size=(2, 1_500, 8))
    queries, vectors = raw_vectors / np.linalg.norm(raw_vectors, axis=2, keepdims=True)
    labels = rng.integers(2, size=1_500).astype(float)
    neighbours = [np.argsort(-(vectors @ query))[:7] for query in queries]
    expected = [
        np.average(labels[n], weights=vectors[n] @ q)
        for q, n in zip(queries, neighbours)
    ]
    assert predict_knn(queries, vectors, labels, 7) == pytest.approx(expected, abs=1e-8)


def test_knn_includes_all_tied_neighbours():
    assert predict_knn(
        np.eye(2)[:1], np.eye(2)[[0, 0, 0, 0, 1]], np.array([1.0, 0, 0, 0, 1]), 2
    ) == [0.25]


def test_handles_null_blank_long_and_duplicate_rows(spark):
    training_rows = [(doc_id, generate_text(doc_id)) for doc_id in range(200)]
    long_text = " ".join(generate_words(0, 50) + ["spam"] * 200_000)
    edge_cases = [
        (300, None),
        (301, " "),
        (302, long_text),
        (None, generate_text(400)),
        *training_rows[:1] * 100,
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    labels += [(0, 1), (None, 1), (2, None), (300, 1), (999, 0)]
    docs_df = make_documents_df(spark, training_rows + edge_cases)
    model = train_quality_model(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), max_examples=150
    )
    scores = score_documents(docs_df, model).collect()
    assert len(model.labels) == 150 and len(scores) == 304 and len(set(scores)) == 204
    assert [dict(scores)[doc_id] for doc_id in (300, 301, 302, None, 0)] == [
        0,
        0,
        0,
        1,
        1,
    ]


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(flip: bool) -> list:
        held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(60)]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[(doc_id, generate_text(doc_id)) for doc_id in range(60)],
            labels=[(n, (n + 1 + (flip and held_out[n])) % 2) for n in range(60)],
        )
        rows = sorted(jobs.quality_scores(spark, corpus_dir).collect())
        assert [row.held_out for row in rows] == held_out
        return rows

    assert compute_scores(flip=False) == compute_scores(flip=True)


def test_scores_are_neutral_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    model = train_quality_model(docs_df, make_df(spark, [], LABEL_SCHEMA))
    assert score_documents(docs_df, model).collect() == [(1, 0.5)]


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    result_df = jobs.quality_scores(spark, sample)
    assert "Exchange" not in physical_plan(result_df)
    held_out = [
        row
        for row in collect_rows(result_df)
        if row["held_out"] and row["doc_id"] in labels
    ]
    for label, min_recall in ((1, 0.98), (0, 0.7)):
        predicted = [
            row["predicted"] for row in held_out if labels[row["doc_id"]] == label
        ]
        assert predicted.count(label) >= min_recall * len(predicted) > 0
