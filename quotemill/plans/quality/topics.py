"""Data quality audits of message payloads and their distribution across topics and partitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feeds import FEEDS, POLL_INTERVAL_SECONDS, member_name
from quotemill.functions.json_objects import explode_members
from quotemill.functions.numbers import parse_number
from quotemill.functions.times import SECONDS_PER_HOUR, floor_time, seconds_between
from quotemill.plans.messages.decode import (
    decode_messages,
    key_text,
    filter_by_feeds,
    value_text,
)
from quotemill.session import materialise

PARTITION_KEYS = ["topic", "partition_no"]


def total_value_bytes() -> Column:
    """Return an aggregate expression for the total size of message values in bytes."""
    return F.sum(F.zeroifnull(F.length("msg_value")))


def measure_float32_loss(messages: DataFrame) -> DataFrame:
    """Measure dropped values and rounding error under strict float32 decoding, per topic and numeric field."""
    fields = [
        F.struct(
            F.lit(feed.topic).alias("topic"), F.lit(member_name(metric)).alias("field")
        )
        for feed in FEEDS
        for metric in feed.metrics
    ]
    declared_fields = messages.sparkSession.range(1).select(F.inline(F.array(*fields)))

    numeric_fields = sorted(
        {member_name(metric) for feed in FEEDS for metric in feed.metrics}
    )
    number = F.col("number")
    is_string = F.col("json_type") == "string"
    rounding_error = F.when(~is_string, F.abs(number - number.cast("float")))
    losses = (
        explode_members(filter_by_feeds(messages), value_text())
        .where(F.col("member_name").isin(numeric_fields))
        .withColumn("number", parse_number(F.col("content")))
        .groupBy("topic", F.col("member_name").alias("field"))
        .agg(
            F.count(number).alias("usable"),
            F.count(F.when(is_string, number)).alias("dropped"),
            F.count_if(rounding_error > 0).alias("rounded"),
            F.max(rounding_error).alias("max_error"),
        )
    )
    count_columns = ["usable", "dropped", "rounded"]
    return declared_fields.join(losses, ["topic", "field"], "left").fillna(
        0, subset=count_columns
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each field and JSON type seen per topic, and flag whether the field is in the consumer schema."""
    in_schema = F.lit(False)
    for feed in FEEDS:
        in_schema |= (F.col("topic") == feed.topic) & F.col("member_name").isin(
            *feed.members
        )
    return (
        explode_members(messages, value_text())
        .groupBy("topic", "member_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
        .withColumn("in_schema", in_schema)
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report the size, missing offsets and most frequent key of each topic partition."""
    has_key = F.col("msg_key").isNotNull()
    top_key = F.min(
        F.when(has_key, F.struct((-F.col("messages")).alias("negated"), "msg_key"))
    )
    partition_stats = (
        messages.groupBy(*PARTITION_KEYS, "msg_key")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            total_value_bytes().alias("value_bytes"),
        )
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("value_bytes").alias("value_bytes"),
            F.count_if(has_key).alias("distinct_keys"),
            top_key.alias("top"),
        )
    )
    expected_count = F.col("last_offset") - F.col("first_offset") + 1
    return partition_stats.join(_count_offset_gaps(messages), PARTITION_KEYS).select(
        *PARTITION_KEYS,
        "messages",
        "first_offset",
        "last_offset",
        (expected_count - F.col("messages")).alias("missing_offsets"),
        "gaps",
        "value_bytes",
        "distinct_keys",
        key_text(F.col("top.msg_key")).alias("top_key"),
        F.zeroifnull(-F.col("top.negated")).alias("top_key_messages"),
    )


def find_idle_periods(
    messages: DataFrame, threshold_seconds: int = 2 * POLL_INTERVAL_SECONDS
) -> DataFrame:
    """Find periods longer than ``threshold_seconds`` in which a topic received no messages.

    An ``ongoing`` period is measured up to the latest message across all topics. Messages are
    bucketed by the threshold, so no idle period fits inside a bucket and only each bucket's first
    and last timestamps need comparing.
    """
    logged_at = F.col("logged_at")
    buckets = materialise(
        messages.groupBy(
            "topic", floor_time(logged_at, threshold_seconds).alias("slot")
        ).agg(F.min(logged_at).alias("first"), F.max(logged_at).alias("silent_from"))
    )
    (latest_micros,) = buckets.agg(F.max(F.unix_micros("silent_from"))).first()
    resumed_at = F.lead("first").over(Window.partitionBy("topic").orderBy("slot"))
    idle_end = F.coalesce(
        "resumed", F.timestamp_micros(F.lit(latest_micros).cast("long"))
    )
    return (
        buckets.withColumn("resumed", resumed_at)
        .select(
            "topic",
            "silent_from",
            idle_end.alias("silent_until"),
            seconds_between(F.col("silent_from"), idle_end).alias("silent_seconds"),
            F.col("resumed").isNull().alias("ongoing"),
        )
        .where(F.col("silent_seconds") > threshold_seconds)
    )


def compute_publish_latency(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate hourly fetch-to-broker latency percentiles in seconds, with rank error up to 1/``accuracy``."""
    latency = seconds_between(F.col("event_time"), F.col("logged_at"))
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = F.percentile_approx("latency", list(quantiles.values()), accuracy)
    return (
        decode_messages(messages, metrics=[])
        .withColumn("latency", latency)
        .groupBy(
            "topic",
            floor_time(F.col("logged_at"), SECONDS_PER_HOUR).alias("hour_start"),
        )
        .agg(
            F.count("latency").alias("messages"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("latency").alias("max_seconds"),
        )
        .where(F.col("messages") > 0)
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of their topic's keyed messages.

    Only one frequent-items sketch per task and topic is shuffled. Its error is below a tenth of
    ``min_share``, so the result includes every qualifying key and none below half the threshold.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.hex("msg_key"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        messages.where(F.col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(sketch.alias("frequent"), F.count("*").alias("topic_total"))
        .select("topic", F.inline("frequent"), "topic_total")
        .where(F.col("count") >= 0.75 * min_share * F.col("topic_total"))
        .select(
            "topic",
            key_text(F.unhex("item")).alias("msg_key"),
            F.col("count").alias("messages"),
            "topic_total",
        )
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count offset gaps per partition, using 64-bit bitmaps to avoid a sort.

    A gap starts after each offset ``n`` for which ``n + 1`` is missing, except the last offset.
    """
    offset = F.col("msg_offset") + F.col("step")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(offset, F.lit(64)).cast("int")
    )
    missing_successors = F.col("successors").bitwiseAND(F.bitwise_not("present"))
    return (
        messages.select(
            *PARTITION_KEYS, "msg_offset", F.explode(F.lit([0, 1])).alias("step")
        )
        .groupBy(*PARTITION_KEYS, F.shiftright(offset, 6))
        .agg(
            F.bit_or(F.when(F.col("step") == 0, bitmask).otherwise(0)).alias("present"),
            F.bit_or(F.when(F.col("step") == 1, bitmask).otherwise(0)).alias(
                "successors"
            ),
        )
        .groupBy(*PARTITION_KEYS)
        .agg((F.sum(F.bit_count(missing_successors)) - 1).alias("gaps"))
    )
