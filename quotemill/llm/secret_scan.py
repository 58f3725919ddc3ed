"""Detect credentials in text using known formats and a Markov chain randomness score.

Scanning and redaction are column expressions that use only built-in functions. They need no
shuffle and run no Python on executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.evaluation import evaluate_once
from quotemill.llm.markov import TOKEN_CHARACTER, RandomnessModel
from quotemill.llm.spans import cumulative_max_ends, redact, find_regex_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Assignments to sensitive names, cloud access key ids, long hex strings, and any long token.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = "[0-9a-f]{32,}"
LONG_TOKEN_PATTERN = f"{TOKEN_CHARACTER}{{16,}}"
MIN_ASSIGNED_LENGTH = 8

# Require a likelihood ratio of about 3,000, because most long tokens are not random.
MIN_LOG_RATIO = 8.0


def find_secret_spans(
    text: Column, model: RandomnessModel, min_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Return a text's secrets as ``(kind, start, end, is_base)``, sorted by start and then kind.

    Base matches are always kept, even when different kinds overlap. An assignment's span includes
    the name. A long token containing a letter is reported as ``random`` if its log-likelihood ratio
    is at least ``min_ratio``, unless it is contained in a base match.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.score(token) >= min_ratio)

    def tag_with_kind(spans: Column, kind_index: int) -> Column:
        kind = F.lit(kind_index).alias("number")
        return F.transform(
            spans,
            lambda x: F.struct(x["start"].alias("start"), kind, x["end"].alias("end")),
        )

    def to_secret_span(span: Column, prev_max_end: Column) -> Column:
        is_base = span["number"] < len(BASE_KINDS)
        fields = {
            "kind": F.lit(list(KINDS))[span["number"]],
            "start": span["start"],
            "end": span["end"],
            "is_base": is_base,
        }
        result = F.struct(*(value.alias(name) for name, value in fields.items()))
        return F.when(is_base | (span["end"] > prev_max_end), result)

    spans_by_kind = [
        find_regex_spans(text, ASSIGNMENT_PATTERN, has_long_value),
        find_regex_spans(text, ACCESS_KEY_PATTERN, F.isnotnull),
        find_regex_spans(text, HEX_KEY_PATTERN, F.isnotnull),
        find_regex_spans(text, LONG_TOKEN_PATTERN, is_random),
    ]
    return evaluate_once(
        F.sort_array(
            F.concat(
                *(tag_with_kind(spans, i) for i, spans in enumerate(spans_by_kind))
            )
        ),
        lambda spans: F.array_compact(
            F.zip_with(spans, cumulative_max_ends(spans), to_secret_span)
        ),
    )


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the result of :func:`find_secret_spans`, for each row.

    Null or empty texts have no spans, and long texts are scanned in full. Null ids and duplicate
    rows pass through. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", find_secret_spans(docs["text"], model).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, keeping all rows and other columns."""
    text = docs["text"]
    return docs.withColumn(
        "text", redact(text, find_secret_spans(text, model), placeholder)
    )
