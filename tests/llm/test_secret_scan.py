"""Test secret scanning against reference regexes. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest

from quotemill.llm import jobs
from quotemill.llm.markov import train_randomness_model
from quotemill.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import make_documents_df, make_df, generate_words
from tests.support import read_rows, physical_plan, collect_rows

KEY = "q7Zk2XwP9vLb4RtY8mHc3JdF"
HEX = "9f86d081884c7d659a2feaa0c55ad015"


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    name_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", name_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    texts = [" ".join(generate_words(seed, 200)) for seed in range(20)]
    return jobs.build_randomness_model(make_documents_df(spark, enumerate(texts)))


def scan_texts(spark, model, texts) -> list[list[dict]]:
    rows = collect_rows(scan_secrets(make_documents_df(spark, enumerate(texts)), model))
    return [row["spans"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_base_spans_match_reference_patterns(spark, model):
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "AKIA",
        "ABCD1234",
        HEX[:16],
        ": ",
        *'=" 😀x',
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_500)]
    for text, spans in zip(texts, scan_texts(spark, model, texts)):
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_base"]
        ]
        assert base_spans == reference_base_spans(text), text


def test_distinguishes_random_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = [
        "calculateMonthlyInterestRate",
        "MAXIMUM_RECONNECT_ATTEMPTS",
        "internationalization",
        "src/main/resources/templates",
        "annual-financial-report-2024",
        "ConcurrentModificationException",
        "Donaudampfschifffahrtsgesellschaft",
        "1234567890123456789",
        "".join(generate_words(99, 5)),
    ]
    result = scan_texts(
        spark, model, [f"see {token} here" for token in identifiers + keys]
    )
    assert result[: len(identifiers)] == [[]] * len(identifiers)
    assert (
        result.count([{"kind": "random", "start": 4, "end": 36, "is_base": False}])
        >= 196
    )


def test_markov_chains_learn_from_labelled_samples(spark):
    samples = [
        ("ab" * 50, True),
        ("aabb" * 25, False),
        (None, True),
        ("é ab", None),
        ("", False),
    ]
    trained_model = train_randomness_model(
        make_df(spark, samples, "token string, is_random boolean")
    )
    assert [
        len(spans)
        for spans in scan_texts(spark, trained_model, ["ab" * 12, "aabb" * 6])
    ] == [1, 0]


def test_redaction_handles_edge_cases(spark, model):
    expected = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        f'😀 token = "{HEX}" and {KEY}.': '😀 <SECRET>" and <SECRET>.',
        f"{HEX} {HEX}": "<SECRET> <SECRET>",
        f"é {HEX}\n" * 20_000: "é <SECRET>\n" * 20_000,
    }
    docs_df = make_documents_df(spark, [*enumerate(expected), (None, KEY), (None, KEY)])
    redacted_df = redact_secrets(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    rows = sorted(
        collect_rows(redacted_df),
        key=lambda row: (row["doc_id"] is None, row["doc_id"]),
    )
    assert [row["text"] for row in rows] == [*expected.values(), "<SECRET>", "<SECRET>"]
    assert scan_texts(spark, model, [None, ""]) == [[], []]


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    result_df = jobs.secrets(spark, sample)
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    rows = collect_rows(result_df)
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = reference_base_spans(texts[row["doc_id"]])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert row["spans"] == serialized
        assert all(
            row[f"n_{kind}"] == serialized.count(kind)
            for kind in ("assign", "access", "hex")
        )
