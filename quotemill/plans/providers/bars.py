"""Quotes from the primary stock provider, which returns a few daily bars per request."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.feeds import FINANCIAL
from quotemill.functions.evaluation import with_non_inlined_column
from quotemill.functions.numbers import finite_or_null, is_finite, percentage_change
from quotemill.functions.times import format_timestamp, time_sort_key
from quotemill.plans.providers.watchlists import get_feed_entries
from quotemill.session import cached
from quotemill.sinks.tables import KeyedTable

REQUEST_KEYS = ["cycle_id", "symbol"]
DAILY_BAR_SCHEMA = (
    "symbol string, bar_date date, close_price double, high_price double, volume bigint, "
    "fetched_at timestamp, cycle_id bigint, first_fetched_at timestamp, changed boolean"
)


def with_previous_close(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and add the previous bar's close from the same response."""
    responses = _group_bars_by_response(
        bars.withColumn("close_price", finite_or_null(F.col("close_price"))),
        "close_price",
    )
    close = F.col("bar.close_price")
    previous_close = F.get("bars", F.col("index") - 1)["close_price"]
    return responses.select("*", F.posexplode("bars").alias("index", "bar")).select(
        *REQUEST_KEYS,
        "bar.bar_date",
        "bar.close_price",
        previous_close.alias("previous_close"),
        percentage_change(close, previous_close).alias("percentage_change"),
        (F.col("index") == F.size("bars") - 1).alias("is_latest"),
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest raw bar of each response, with the previous bar's close."""
    responses = _group_bars_by_response(
        bars, "close_price", "high_price", "volume", "fetched_at"
    )
    return responses.select(
        *REQUEST_KEYS,
        F.element_at("bars", -1).alias("bar"),
        F.try_element_at("bars", F.lit(-2))["close_price"].alias("previous_close"),
    ).select(*REQUEST_KEYS, "bar.*", "previous_close")


def build_primary_quotes(bars: DataFrame) -> DataFrame:
    """Build one quote for each cycle and symbol that has bars."""
    return _bars_to_quotes(get_latest_bars(bars), REQUEST_KEYS)


def get_latest_stock_quotes(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return one quote per watchlist stock, from the latest version of its last two daily bars."""
    version = time_sort_key("fetched_at", "cycle_id")
    value_columns = ("fetched_at", "close_price", "high_price", "volume")
    latest_first_window = Window.partitionBy("symbol").orderBy(F.desc("bar_date"))
    latest_bars = (
        with_non_inlined_column(bars, "version", version)
        .groupBy("symbol", "bar_date")
        .agg(*[F.max_by(name, "version").alias(name) for name in value_columns])
        .select(
            "*",
            F.lead("close_price").over(latest_first_window).alias("previous_close"),
            F.row_number().over(latest_first_window).alias("age"),
        )
        .where(F.col("age") == 1)
    )
    watchlist_symbols = (
        get_feed_entries(watchlists, FINANCIAL).select("symbol").distinct()
    )
    return _bars_to_quotes(
        latest_bars.join(watchlist_symbols, "symbol", "left_semi"), ["symbol"]
    )


def open_daily_bar_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the daily bar table, keyed by symbol and trading day."""
    return KeyedTable(spark, path, DAILY_BAR_SCHEMA, keys=["symbol", "bar_date"])


def upsert_daily_bars(table: KeyedTable, bars: DataFrame) -> None:
    """Upsert a batch of bars, taking all of each bar's values from its latest fetch.

    Batches may overlap, repeat or arrive out of order. Bars without a finite close are ignored.
    """
    valid_bars = bars.where(is_finite(F.col("close_price"))).withColumns(
        {
            "high_price": finite_or_null(F.col("high_price")),
            "first_fetched_at": F.col("fetched_at"),
            "changed": F.lit(False),
        }
    )
    batch = _deduplicate_daily_bars(valid_bars)
    if not table.exists():
        table.create(batch)
        return
    with cached(batch):
        existing_bars = table.read(matching=batch)
        table.upsert(_deduplicate_daily_bars(existing_bars.unionByName(batch)))


def _group_bars_by_response(bars: DataFrame, *value_columns: str) -> DataFrame:
    """Collect each response's bars in date order, one per day, deduplicating before the shuffle."""
    distinct_bars = F.collect_set(F.struct("bar_date", *value_columns))
    return bars.groupBy(*REQUEST_KEYS).agg(
        F.sort_array(F.array_distinct(distinct_bars)).alias("bars")
    )


def _bars_to_quotes(latest_bars: DataFrame, keys: list[str]) -> DataFrame:
    price = finite_or_null(F.col("close_price"))
    previous_close = finite_or_null(F.col("previous_close"))
    return latest_bars.select(
        *keys,
        "bar_date",
        price.alias("price"),
        F.col("volume").cast("double").alias("volume"),
        finite_or_null(F.col("high_price")).alias("high_price"),
        previous_close.alias("previous_close"),
        percentage_change(price, previous_close).alias("percentage_change"),
        format_timestamp(F.col("fetched_at")).alias("time_now"),
    )


def _deduplicate_daily_bars(bars: DataFrame) -> DataFrame:
    version = F.struct("fetched_at", "cycle_id", "close_price", "high_price", "volume")
    close_changed = F.min("close_price") != F.max("close_price")
    return (
        bars.groupBy("symbol", "bar_date")
        .agg(
            F.max(version).alias("bar"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            (F.bool_or("changed") | close_changed).alias("changed"),
        )
        .select("symbol", "bar_date", "bar.*", "first_fetched_at", "changed")
    )
