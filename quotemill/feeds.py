"""Definitions of the financial and crypto feeds and their message fields."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

POLL_INTERVAL_SECONDS = 150


@dataclass(frozen=True)
class Feed:
    """A quote stream and its identifiers in watchlists, the message broker and the store.

    ``id_members`` are the message fields that can identify the instrument, in priority order.
    ``metrics`` are the numeric columns of a decoded message.
    """

    name: str
    topic: str
    asset_class: str
    id_members: tuple[str, ...]
    metrics: tuple[str, ...]

    @property
    def id_column(self) -> str:
        """Name of the instrument ID column in archives and served records."""
        return self.id_members[0]

    @property
    def members(self) -> tuple[str, ...]:
        """Message fields declared by consumers of this feed."""
        return (self.id_column, *map(member_name, self.metrics), "time_now")


FINANCIAL = Feed(
    name="financial",
    topic="financial_data",
    asset_class="stock",
    id_members=("symbol",),
    metrics=("price", "volume", "high_price", "percentage_change"),
)
CRYPTO = Feed(
    name="crypto",
    topic="crypto_data",
    asset_class="crypto",
    id_members=("coin", "symbol"),
    metrics=("price", "market_cap", "change_24h", "volume"),
)
FEEDS = (FINANCIAL, CRYPTO)
METRICS = tuple(dict.fromkeys(FINANCIAL.metrics + CRYPTO.metrics))


def member_name(column: str) -> str:
    """Map a column to its message field. Only ``24h_change`` differs, as it starts with a digit."""
    return "24h_change" if column == "change_24h" else column


def select_by_feed(
    build_expr: Callable[[Feed], Column], feeds: Sequence[Feed] = FEEDS
) -> Column:
    """Select an expression based on the row's ``feed`` column, or null for an unknown feed."""
    return F.coalesce(
        *[F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in feeds]
    )


def feed_of_topic(topic: Column, feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return the feed name for a topic, or null if the topic is unknown."""
    return F.coalesce(*[F.when(topic == feed.topic, feed.name) for feed in feeds])


def feed_for_asset_class(asset_class: Column) -> Column:
    """Return the feed name for a watchlist asset class, or null if the class is unknown."""
    return F.coalesce(
        *[F.when(asset_class == feed.asset_class, feed.name) for feed in FEEDS]
    )
