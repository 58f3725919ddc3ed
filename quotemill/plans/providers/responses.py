"""Parsing of raw JSON responses from the fallback stock provider and the coin provider."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import CRYPTO
from quotemill.functions.evaluation import with_non_inlined_column
from quotemill.functions.json_objects import (
    decode_text,
    explode_members,
    get_member_content,
    get_member_json,
    parse_members,
    with_fields,
)
from quotemill.functions.numbers import parse_number, percentage_change
from quotemill.functions.times import format_timestamp
from quotemill.plans.providers.watchlists import match_requested_entries

# JSON keys of the fallback provider's quote object and of the fields read from it.
QUOTE_OBJECT_FIELD = "Global Quote"
SYMBOL_FIELD = "01. symbol"
METRIC_FIELDS = {
    "high_price": "03. high",
    "price": "05. price",
    "volume": "06. volume",
    "previous_close": "08. previous close",
}

# The coin provider's metric keys are the requested currency followed by one of these suffixes.
METRIC_SUFFIXES = {
    "price": "",
    "market_cap": "_market_cap",
    "change_24h": "_24h_change",
}


def is_successful_response() -> Column:
    """Check whether a request received a response with a non-error HTTP status."""
    return F.col("http_status") < 400


def parse_fallback_quotes(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each distinct response with a non-empty quote, passing through the ``keep`` columns."""
    usable_responses = _with_quote_object(
        responses.where(is_successful_response())
    ).where(F.col("has_data"))
    fields = (SYMBOL_FIELD, *METRIC_FIELDS.values())
    quote = F.col("quote")
    metrics = {
        name: parse_number(quote[field]) for name, field in METRIC_FIELDS.items()
    }
    typed_quotes = with_fields(
        usable_responses, "quote", F.col("quote_json"), fields
    ).select(
        "cycle_id",
        F.col("symbol").alias("requested_symbol"),
        decode_text(quote[SYMBOL_FIELD]).alias("symbol"),
        *[
            metrics[n].alias(n)
            for n in ("price", "volume", "high_price", "previous_close")
        ],
        "fetched_at",
        *keep,
    )
    derived_columns = {
        "percentage_change": percentage_change(F.col("price"), F.col("previous_close")),
        "time_now": format_timestamp(F.col("fetched_at")),
    }
    return typed_quotes.distinct().withColumns(derived_columns).drop("fetched_at")


def parse_coin_responses(responses: DataFrame) -> DataFrame:
    """Parse the metrics of each coin in each usable response, without deduplicating."""

    def parse_metric(suffix: str) -> Column:
        return parse_number(
            get_member_content(F.col("figures"), F.concat("currency", F.lit(suffix)))
        )

    coins = explode_members(responses.where(is_successful_response()), F.col("body"))
    metrics = F.when(F.col("json_type") == "object", parse_members(F.col("content")))
    return coins.withColumn("figures", metrics).select(
        "cycle_id",
        F.col("member_name").alias("symbol"),
        "currency",
        *[parse_metric(suffix).alias(name) for name, suffix in METRIC_SUFFIXES.items()],
        "fetched_at",
    )


def build_coin_quotes(
    responses: DataFrame, cycles: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Build one quote per cycle and returned watchlist coin, in the requested currency."""
    return match_requested_entries(
        parse_coin_responses(responses).distinct(), cycles, watchlists, CRYPTO
    ).select(
        "cycle_id",
        "list_position",
        F.col("symbol").alias("coin"),
        "currency",
        *METRIC_SUFFIXES,
        F.lit(None).cast("double").alias("volume"),
        format_timestamp(F.col("fetched_at")).alias("time_now"),
    )


def classify_responses(
    fallback_responses: DataFrame, coin_responses: DataFrame
) -> DataFrame:
    """Label each distinct response from either provider as usable or with its failure type."""
    fallback = _with_quote_object(fallback_responses).withColumn(
        "provider", F.lit("fallback")
    )
    coin = with_non_inlined_column(
        coin_responses, "members", parse_members(F.col("body"))
    ).withColumns({"has_data": F.size("members") > 0, "provider": F.lit("coin")})
    outcome = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(~is_successful_response(), "http_error")
        .when(F.col("members").isNull(), "unreadable")
        .when(F.col("has_data"), "usable")
        .otherwise("no_data")
    )
    return (
        fallback.unionByName(coin, allowMissingColumns=True)
        .select(
            "provider", "cycle_id", "symbol", "fetched_at", outcome.alias("outcome")
        )
        .distinct()
    )


def _with_quote_object(responses: DataFrame) -> DataFrame:
    body = F.col("body")
    parsed = with_non_inlined_column(responses, "members", parse_members(body))
    with_quote_json = with_non_inlined_column(
        parsed,
        "quote_json",
        get_member_json(body, F.col("members"), QUOTE_OBJECT_FIELD),
    )
    return with_quote_json.withColumn("has_data", F.col("quote_json").startswith('{"'))
