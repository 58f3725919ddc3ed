"""PII detection in text using weak supervision.

Patterns generate candidate spans, and the regex, gazetteer and context labelers in ``pii_rules``
vote on them. Spark counts the vote patterns over the whole corpus, and expectation-maximisation
estimates each labeler's reliability from those counts. The weighted votes are then used to train
the span classifier, which is applied in a second pass without a shuffle.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import weak_labels
from quotemill.llm.pii_rules import KINDS, LABELERS, Candidate, find_candidates
from quotemill.llm.ragged import RaggedArray, list_bounds
from quotemill.llm.tables import select_keyed_texts
from quotemill.session import materialise

N_FEATURES = 1 << 16

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "score": pa.float64(),
    }
)
_SHAPE_PATTERNS = [(re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d"), "9")]


@dataclass(frozen=True, eq=False)
class SpanClassifier:
    """PII classifier with labeler ``reliabilities``, in labeler order, and hashed feature weights."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def score(self, candidate: Candidate) -> float:
        """Return the probability that a candidate span is PII."""
        log_odds = weak_labels.vote_log_odds(
            np.array(_apply_labelers(candidate)), self.reliabilities
        )
        return float(
            weak_labels.sigmoid(
                log_odds + self.weights[_extract_features(candidate)].sum()
            )
        )


def train_span_classifier(
    docs_df: DataFrame, max_examples: int = 50_000
) -> SpanClassifier:
    """Train a classifier on the corpus's candidate spans, without ground-truth labels.

    Reliabilities are estimated from all spans. Feature weights are fitted on at most
    ``max_examples`` distinct examples, sampled by hash. If there are no spans, all labelers keep
    their prior reliability.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                span
                for text in batch["text"]
                for span in find_candidates(text.as_py() or "")
            ]
            votes = pa.array(map(_apply_labelers, spans), pa.list_(pa.int8()))
            features = pa.array(map(_extract_features, spans), pa.list_(pa.int32()))
            yield pa.record_batch({"votes": votes, "features": features})

    schema = "votes array<tinyint>, features array<int>"
    spans_df = (
        select_keyed_texts(docs_df).select("text").mapInArrow(extract_examples, schema)
    )
    examples_df = materialise(spans_df.groupBy("votes", "features").count())

    # Safe to collect: the number of labelers bounds the vote patterns, regardless of corpus size.
    pattern_counts = sorted(examples_df.groupBy("votes").agg(F.sum("count")).collect())
    reliabilities = weak_labels.estimate_reliabilities(
        np.reshape([votes for votes, _ in pattern_counts], (-1, len(LABELERS))),
        np.array([count for _, count in pattern_counts]),
    )
    sample = (
        examples_df.orderBy(F.xxhash64("votes", "features"))
        .limit(max_examples)
        .toArrow()
    )
    votes, features = (sample[name].combine_chunks() for name in ("votes", "features"))
    votes = votes.flatten().to_numpy().reshape(-1, len(LABELERS))
    weights = weak_labels.train_feature_weights(
        RaggedArray(features.flatten().to_numpy(), list_bounds(features)),
        weak_labels.vote_log_odds(votes, reliabilities),
        N_FEATURES,
    )
    return SpanClassifier(reliabilities, weights)


def find_personal_data(
    docs_df: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the detected PII ``spans`` for each row.

    A span is ``(kind, start, end, is_base, score)``, with end-exclusive code point offsets. Base
    matches are always kept. Any other span is kept if its score is at least ``threshold`` and it
    does not overlap a base match or a higher-scoring kept span; ties go to the earliest span.
    Spans are sorted by kind and start.

    Null or empty texts have no spans, and long texts are not truncated. Null ids and duplicate rows
    are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def detect_spans(text: str) -> list[tuple]:
        scored_spans = [
            (span, classifier.score(span)) for span in find_candidates(text)
        ]
        covered_mask, spans = bytearray(len(text)), []
        for span, score in sorted(
            scored_spans, key=lambda x: (not x[0].is_base, -x[1], x[0].start)
        ):
            if span.is_base or (
                score >= threshold and not any(covered_mask[span.start : span.end])
            ):
                covered_mask[span.start : span.end] = b"\1" * len(span.text)
                spans.append((span.kind, span.start, span.end, span.is_base, score))
        return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))

    @F.arrow_udf(
        "array<struct<kind:string,start:int,end:int,is_base:boolean,score:double>>"
    )
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [detect_spans(text.as_py() or "") for text in texts], pa.list_(_SPAN_TYPE)
        )

    return select_keyed_texts(docs_df).select(
        "doc_id", "text", detect_spans_udf("text").alias("spans")
    )


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS.values()]


def _extract_features(span: Candidate) -> list[int]:
    """Hash the span's shape, first and last words and preceding words, each prefixed by kind."""
    shape = span.text
    for pattern, replacement in _SHAPE_PATTERNS:
        shape = pattern.sub(replacement, shape)
    feature_names = [
        f"shape {shape}",
        *(f"first {word}" for word in span.words[:1]),
        *(f"last {word}" for word in span.words[-1:]),
        *(f"before {word}" for word in span.before[-2:]),
    ]
    return [
        zlib.crc32(f"{span.kind} {name}".encode()) % N_FEATURES
        for name in feature_names
    ]
