"""Jobs that audit the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.quality import pollers, quotes, topics
from quotemill.sources.tables import read_table, read_tables


def provider_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests by outcome for each provider and hour."""
    tables = read_tables(spark, folder, "fallback_responses", "coin_responses")
    return pollers.compute_hourly_health(*tables)


def primary_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find each poller's runs of consecutive primary provider errors, with recovery times."""
    return pollers.find_outages(
        *read_tables(spark, folder, "poll_cycles", "primary_errors")
    )


def provider_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the two stock providers' prices per symbol, for cycles where both responded."""
    return pollers.compare_provider_prices(
        *read_tables(spark, folder, "bar_history", "fallback_responses")
    )


def poller_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise poll intervals and stall durations per poller and day."""
    return pollers.summarise_poll_intervals(read_table(spark, folder, "poll_cycles"))


def decode_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the data loss per numeric field when decoding as 32-bit floats without repairs."""
    return topics.measure_float32_loss(read_table(spark, folder, "topic_messages"))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and JSON types that producers send, and whether consumers recognise them."""
    return topics.detect_schema_drift(read_table(spark, folder, "topic_messages"))


def topic_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each partition's missing offsets and most frequent key."""
    return topics.audit_partitions(read_table(spark, folder, "topic_messages"))


def topic_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when a topic was idle for two poll intervals, such as during a broker outage."""
    return topics.find_idle_periods(read_table(spark, folder, "topic_messages"))


def approx_publish_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly percentiles of the latency from quote fetch to arrival at the broker."""
    return topics.compute_publish_latency(read_table(spark, folder, "topic_messages"))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that account for at least 1% of a topic's messages and cause partition skew."""
    return topics.find_hot_keys(read_table(spark, folder, "topic_messages"))


def archive_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, non-finite and suspicious values in each numeric archive column, per feed."""
    return quotes.profile_columns(read_table(spark, folder, "quote_archive"))


def late_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Find quotes that arrived after a newer quote for the same instrument, with their lateness."""
    return quotes.find_late_arrivals(read_table(spark, folder, "quote_archive"))


def quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each instrument's price history, with the number of missed polls."""
    return quotes.find_gaps(read_table(spark, folder, "quote_archive"))


def bad_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find quotes whose price deviates from the centred rolling median by more than 25%."""
    return quotes.find_price_outliers(read_table(spark, folder, "quote_archive"))


def coin_change_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each coin quote's provider-reported 24-hour change against the archive."""
    return quotes.check_reported_changes(read_table(spark, folder, "quote_archive"))


def approx_active_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct instruments quoted per day and per trailing week."""
    return quotes.estimate_active_instruments(
        read_table(spark, folder, "quote_archive")
    )
