"""Chart and summary tables for the price report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.labels import format_price
from quotemill.operators.ordered import OrderedGroups, row_number
from quotemill.session import materialise


def build_chart_points(records: DataFrame) -> DataFrame:
    """Number each feed's records in arrival order and add dollar price labels."""
    chart_columns = ["seq", "time_now", "instrument", "price"]
    feed_groups = OrderedGroups.of(
        materialise(records.select("feed", *chart_columns)), ["feed"], ["seq"]
    )
    return feed_groups.accumulate(point_no=row_number()).rows.select(
        "feed",
        "point_no",
        *chart_columns,
        format_price(F.col("price")).alias("price_label")
    )


def summarise_instruments(records: DataFrame) -> DataFrame:
    """Compute record counts, time range and price range for each non-null instrument."""
    return (
        records.where(F.col("instrument").isNotNull())
        .groupBy("feed", "instrument")
        .agg(
            F.count("*").alias("points"),
            F.count("price").alias("priced"),
            F.min("time_now").alias("first_time"),
            F.max("time_now").alias("last_time"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
