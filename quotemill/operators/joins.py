"""Join helpers for lookup tables that grow with the input data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.session import materialise


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream reuses its partitioning. Aggregating the lookup by the join keys, or aggregating
    right after the join, silently disables this. Adding a key hash to the join keys avoids both.
    """
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"The keys {keys} must have the same types on both sides to hash alike"
        )
    hashed = [side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (df, lookup)]
    return hashed[0].join(hashed[1], ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger DataFrames fall back to a shuffle join, where AQE splits skewed partitions.
    """
    df = materialise(df)
    return F.broadcast(df) if df.count() <= max_rows else df
