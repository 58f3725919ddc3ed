"""Collapse repeated polls into a history of price versions (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.runs import run_length_encode
from quotemill.plans.series import SERIES_KEYS, group_by_series


def build_price_versions(archive: DataFrame) -> DataFrame:
    """Return one row per run of consecutive equal prices, valid until the next run starts."""
    return run_length_encode(group_by_series(archive), "price").select(
        *SERIES_KEYS,
        F.col("run_no").alias("version_no"),
        "price",
        F.col("first_event_time").alias("valid_from"),
        F.col("next_event_time").alias("valid_to"),
        F.col("last_event_time").alias("last_seen"),
        F.col("length").alias("quotes"),
    )
