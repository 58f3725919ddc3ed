"""Test weakly supervised PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import jobs, weak_labels
from quotemill.llm.pii import find_personal_data, train_span_classifier
from quotemill.llm.pii_rules import find_candidates
from tests.llm.corpus import make_documents_df, generate_words
from tests.support import read_rows, collect_rows


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        weighted = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(match)))
        )
        return sum(extract_digits(weighted)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def spans_by_text(spark, texts, training_texts=()) -> dict[str, list[tuple[str, str]]]:
    classifier = train_span_classifier(
        make_documents_df(spark, enumerate([*texts, *training_texts]))
    )
    result = collect_rows(
        find_personal_data(make_documents_df(spark, enumerate(texts)), classifier)
    )
    return {
        row["text"]: [
            (x["kind"], row["text"][x["start"] : x["end"]]) for x in row["spans"]
        ]
        for row in result
    }


TEXT_FRAGMENTS = [
    "a@b.c",
    "1.2.3",
    "256",
    "007",
    "+1",
    "4111111111111111",
    *"@_. -(😀٣",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_candidates(text) if span.is_base
    ] == reference_base_spans(text)


def test_expectation_maximisation_recovers_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    classes = rng.choice([-1, 1], (40_000, 1))
    is_correct = rng.random((40_000, 5)) < reliabilities
    has_vote = rng.random((40_000, 5)) < 0.6
    votes = classes * np.where(is_correct, 1, -1) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert (
        np.abs(
            weak_labels.estimate_reliabilities(patterns, counts) - reliabilities
        ).max()
        < 0.02
    )


def test_classifier_detects_additional_pii_and_ignores_other_numbers(spark):
    expected = {
        "😀 please call 212-555-0187 today": [("phone", "212-555-0187")],
        "write to jane.doe [at] example [dot] org": [
            ("email", "jane.doe [at] example [dot] org")
        ],
        "her ssn is 123-45-6789": [("national_id", "123-45-6789")],
        "iban DE89 3704 0044 0532 0130 00.": [("iban", "DE89 3704 0044 0532 0130 00")],
        "amex 3782 822463 10005": [("card", "3782 822463 10005")],
        "Mary Smith, born 1980-02-03": [
            ("birth_date", "1980-02-03"),
            ("name", "Mary Smith"),
        ],
        "Dr. Quorn lives at 12 Elm Street": [
            ("address", "12 Elm Street"),
            ("name", "Quorn"),
        ],
        "call +1 (212) 555-0187": [("phone", "+1 (212) 555-0187")],
        "released 2021-05-06 under the Apache License": [],
        "order 1234567890123456 from Blue Harbour": [],
    }
    assert spans_by_text(spark, list(expected)) == expected


def test_classifier_learns_contexts_not_covered_by_labeling_functions(spark):
    text = "hotline 0301234567 or hotline 030 1234567"
    assert spans_by_text(spark, [text]) == {text: []}
    training_texts = [
        f"call {word} hotline 030 7654321" for word in generate_words(1, 300)
    ]
    assert spans_by_text(spark, [text], training_texts) == {
        text: [("phone", "030 1234567")]
    }


def test_handles_null_empty_long_and_duplicate_rows(spark):
    long_text = (
        "a" * 300_000 + " @ " + "1" * 300_000 + " 0" + "0" * 5_000 + ".1.2.3 x@y.z"
    )
    rows = [(1, None), (2, ""), (None, "x@y.z"), (3, long_text), (3, long_text)]
    docs_df = make_documents_df(spark, rows)
    result = collect_rows(find_personal_data(docs_df, train_span_classifier(docs_df)))
    kinds = sorted(
        ([span["kind"] for span in row["spans"]], row["doc_id"]) for row in result
    )
    assert kinds == [([], 1), ([], 2), (["email"], None), *[(["email", "ip"], 3)] * 2]


def test_sample_documents_have_base_spans_and_no_false_positives(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    result = collect_rows(jobs.personal_data(spark, sample))
    assert len(result) == len(texts) and any(row["spans"] for row in result)
    for row in result:
        spans = reference_base_spans(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        span_diff = set(row["spans"].split(",")) ^ set(serialized.split(","))
        # The base pattern misses a card number that is adjacent to another number.
        for kind, start, end in (span.split(":") for span in span_diff - {""}):
            isolated_spans = reference_base_spans(
                texts[row["doc_id"]][int(start) : int(end)]
            )
            assert f"{kind}:{start}:{end}" not in serialized and isolated_spans == [
                ("card", 0, 16)
            ]
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == serialized.count(kind)
