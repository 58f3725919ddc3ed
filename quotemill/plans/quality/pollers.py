"""Provider health and poll interval metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feeds import POLL_INTERVAL_SECONDS
from quotemill.functions.times import (
    SECONDS_PER_HOUR,
    floor_time,
    seconds_between,
    utc_date,
)
from quotemill.operators.median import exact_median
from quotemill.operators.ordered import OrderedGroups
from quotemill.operators.runs import run_length_encode
from quotemill.plans.providers.bars import REQUEST_KEYS, build_primary_quotes
from quotemill.plans.providers.responses import (
    parse_fallback_quotes,
    classify_responses,
)
from quotemill.session import materialise

CYCLE_ORDER = ["started_at", "cycle_id"]


def compute_hourly_health(
    fallback_responses: DataFrame, coin_responses: DataFrame
) -> DataFrame:
    """Count requests by outcome for each provider and hour."""
    outcome = F.col("outcome")
    return (
        classify_responses(fallback_responses, coin_responses)
        .groupBy(
            "provider",
            floor_time(F.col("fetched_at"), SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(outcome == "no_answer").alias("no_answer"),
            F.count_if(outcome == "http_error").alias("http_errors"),
            F.count_if(outcome == "unreadable").alias("unreadable"),
            F.count_if(outcome == "no_data").alias("no_data"),
            F.count_if(outcome == "usable").alias("usable"),
        )
    )


def with_failure_flag(cycles: DataFrame, errors: DataFrame) -> DataFrame:
    """Add a ``failed`` column that flags cycles with any primary provider error."""
    failures = errors.select("cycle_id", F.lit(True).alias("failed")).distinct()
    return cycles.join(failures, "cycle_id", "left").fillna({"failed": False})


def find_outages(cycles: DataFrame, errors: DataFrame) -> DataFrame:
    """Find each poller's runs of failed cycles, with the start time of the next successful cycle."""
    cycles_by_poller = OrderedGroups.of(
        with_failure_flag(cycles, errors), ["watchlist_id"], CYCLE_ORDER
    )
    return (
        run_length_encode(cycles_by_poller, "failed")
        .where("failed")
        .select(
            "watchlist_id",
            "first_cycle_id",
            F.col("first_started_at").alias("started_at"),
            F.col("last_started_at").alias("last_failed_at"),
            F.col("length").alias("cycles"),
            F.col("next_started_at").alias("recovered_at"),
        )
    )


def compare_provider_prices(
    bars: DataFrame, fallback_responses: DataFrame
) -> DataFrame:
    """Summarise differences between same-cycle fallback and primary prices, per symbol."""
    primary = build_primary_quotes(bars).select(
        *REQUEST_KEYS, F.col("price").alias("primary")
    )
    fallback = parse_fallback_quotes(fallback_responses).select(
        "cycle_id",
        F.col("requested_symbol").alias("symbol"),
        F.col("price").alias("fallback"),
    )
    diff_pct = F.abs(F.col("fallback") - F.col("primary")) / F.col("primary") * 100
    price_diffs = materialise(
        primary.join(fallback, REQUEST_KEYS)
        .where((F.col("primary") > 0) & (F.col("fallback") > 0))
        .select(*REQUEST_KEYS, diff_pct.alias("difference"))
    )
    return exact_median(
        OrderedGroups.of(price_diffs, ["symbol"], ["cycle_id"]),
        F.col("difference"),
        "median_diff_pct",
        pairs=F.sum("copies"),
        unequal=F.sum(F.when(F.col("value") > 0, F.col("copies")).otherwise(0)),
        max_diff_pct=F.max("value"),
    ).select("symbol", "pairs", "unequal", "median_diff_pct", "max_diff_pct")


def summarise_poll_intervals(
    cycles: DataFrame, stall_seconds: int = 2 * POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Summarise cycle intervals per poller and day; those over ``stall_seconds`` count as stalls."""
    group_keys = ["watchlist_id", "poll_date"]
    dated_cycles = cycles.withColumn("poll_date", utc_date(F.col("started_at")))
    stall_count = F.when(F.col("value") > stall_seconds, F.col("copies")).otherwise(0)
    return exact_median(
        OrderedGroups.of(dated_cycles, group_keys, CYCLE_ORDER).with_previous(
            previous="started_at"
        ),
        seconds_between(F.col("previous"), F.col("started_at")),
        "median_seconds",
        cycles=F.sum("copies"),
        max_seconds=F.max("value"),
        stalls=F.sum(stall_count),
        stalled_seconds=F.sum(stall_count * F.zeroifnull("value")),
    ).select(
        *group_keys,
        "cycles",
        "median_seconds",
        "max_seconds",
        "stalls",
        "stalled_seconds"
    )
