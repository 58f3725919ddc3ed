"""A k-nearest-neighbour document quality classifier in a latent semantic space.

A text's terms are its words, word shapes and repetition levels. The space is fitted by latent
semantic analysis (LSA) on a bounded sample of labelled texts, whose vectors are then broadcast.
Each document is compared with all of them by exact cosine similarity, block by block, and scored by
a similarity-weighted vote of its nearest neighbours. The corpus is never shuffled.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.ragged import RaggedArray, block_slices, from_matrix
from quotemill.llm.tables import select_keyed_texts, use_small_batches
from quotemill.llm.words import Words, shingles, split_words
from quotemill.operators.matrices import as_matrix

N_WORD_TERMS = 768
REPEAT_WIDTHS, REPEAT_LEVELS = (1, 4), 12
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
)
_OTHER_ASCII, _NOT_ASCII, _CLASSES = range(len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 3)
N_TERMS = N_WORD_TERMS + _CLASSES**3 + len(REPEAT_WIDTHS) * REPEAT_LEVELS

_PRODUCTS_PER_BATCH = 1 << 20


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The LSA ``projection`` matrix, with the projected training vectors and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 6_000,
    dimensions: int = 64,
) -> QualityModel:
    """Train a model from ``labels_df`` rows ``(doc_id, quality)``, where 1 is good and 0 is bad.

    At most ``max_examples`` labelled documents are sampled by hash, which bounds the data collected
    and broadcast. Null ids and labels are skipped, and multiple labels for a document are averaged.
    Texts that share an id are deduplicated by keeping the lexicographically greatest.
    """

    @F.arrow_udf("array<float>")
    def vectorise_udf(texts: pa.Array) -> pa.Array:
        terms = np.vstack(
            [compute_term_vectors(texts[block]) for block in block_slices(texts)]
        )
        return from_matrix(terms.astype(np.float32)).to_lists()

    texts_df = select_keyed_texts(docs_df)
    sampled_labels_df = (
        labels_df.where(labels_df["quality"].isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "label", vectorise_udf("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = (
        as_matrix(examples["terms"]) if examples.num_rows else np.zeros((0, N_TERMS))
    )
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    gram = (terms.T @ terms) * np.outer(idf, idf)
    projection = idf[:, None] * np.linalg.eigh(gram).eigenvectors[:, -dimensions:]
    vectors = _normalise_rows(
        (terms @ projection.astype(terms.dtype)).astype(np.float64)
    )
    return QualityModel(projection, vectors, examples["label"].to_numpy())


def quality_score(docs_df: DataFrame, model: QualityModel, k: int = 15) -> Column:
    """Return a column with the similarity-weighted mean label of the ``k`` nearest examples.

    Only ``text`` is read, without truncation. Examples tied with the k-th neighbour also vote, so
    identical texts get identical scores. Null, empty or blank texts score 0. A text with no similar
    examples gets the mean training label, or 0.5 if the model has no examples.
    """
    use_small_batches(docs_df.sparkSession)
    sc = docs_df.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.projection, model.vectors, model.labels))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        projection, vectors, labels = broadcast_model.value
        scores = np.zeros(len(texts))
        for block in block_slices(texts):
            terms = compute_term_vectors(texts[block])
            predictions = predict_knn(
                _normalise_rows(terms @ projection), vectors, labels, k
            )
            scores[block] = predictions * terms.any(axis=1)
        return pa.array(scores)

    return score(docs_df["text"])


def score_documents(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the text's :func:`quality_score` as ``score`` for each row.

    Null ids and duplicate rows are preserved. Other columns are ignored, and empty input produces
    empty output.
    """
    return docs_df.select("doc_id", quality_score(docs_df, model).alias("score"))


def predict_knn(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of the ``k`` nearest neighbours, given unit vectors."""
    if not len(labels):
        return np.full(len(queries), 0.5)
    scores = np.full(len(queries), labels.mean())
    k = min(k, len(labels))
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(labels))
    for start in range(0, len(queries), batch_size):
        similarities = queries[start : start + batch_size] @ vectors.T
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
        rows, neighbours = np.nonzero(
            similarities >= np.maximum(kth_similarity - 1e-12, 1e-9)
        )
        weights = similarities[rows, neighbours]
        total_weight = np.bincount(rows, weights, len(similarities))
        positive_weight = np.bincount(
            rows, weights * labels[neighbours], len(similarities)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + batch_size],
            where=total_weight > 0,
        )
    return scores.round(9)


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text: square roots of relative term frequencies per feature group."""
    words = split_words(texts)
    hashes = words.hashes()
    row_indices = hashes.owners()

    def count_terms(
        num_terms: int, rows: np.ndarray, terms: np.ndarray, weights=None
    ) -> np.ndarray:
        return np.bincount(
            rows * num_terms + terms, weights, len(texts) * num_terms
        ).reshape(-1, num_terms)

    feature_groups = [
        count_terms(
            N_WORD_TERMS, row_indices, (hashes.values % N_WORD_TERMS).astype(np.int64)
        ),
        count_terms(_CLASSES**3, row_indices, _compute_word_shapes(words)),
    ]
    for width in REPEAT_WIDTHS:
        level_counts = count_terms(
            REPEAT_LEVELS, *_count_repeats(shingles(hashes, width))
        )
        # Each repetition level also counts towards the lower ones, so high levels look similar.
        level_counts[:, :0:-1] = level_counts[:, :0:-1].cumsum(axis=1)
        feature_groups.append(level_counts)
    return np.hstack([_normalise_rows(np.sqrt(group)) for group in feature_groups])


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Encode each word's shape from the character classes of its first, middle and last bytes."""
    byte_classes = np.repeat([_OTHER_ASCII, _NOT_ASCII], 128)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        byte_classes[list(characters.encode())] = class_id
    positions = words.starts, (words.starts + words.ends) // 2, words.ends - 1
    first, middle, last = (
        byte_classes[words.texts.values[position]] for position in positions
    )
    return (first * _CLASSES + middle) * _CLASSES + last


def _count_repeats(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, log2 count bucket and count of each distinct hash in each row."""
    keys = np.sort(hashes.owners() << 44 | (hashes.values >> 20).view(np.int64))
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(starts, append=len(keys))
    return (
        keys[starts] >> 44,
        np.minimum(np.frexp(counts)[1], REPEAT_LEVELS) - 1,
        counts,
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
