"""As-of join that finds each row's nearest match in time without generating candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import seconds_between
from quotemill.operators.ordered import OrderedGroups, running_max, running_min


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: Column,
    match: Sequence[str],
    tolerance_seconds: float,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each left row, holding the named columns of its matching right row.

    The first ``match`` column is the right side's timestamp. The matching row has the same keys and
    the latest timestamp at or before ``at``, with ties broken by the largest remaining columns.
    With ``forward``, it has the earliest timestamp at or after ``at``, with ties broken by the
    smallest. ``match`` is null if no row is within the tolerance. Both sides are unioned and
    sorted, so the join costs one sort regardless of how dense the timestamps are.
    """

    def with_sort_keys(df: DataFrame, timestamp: Column, sorts_last: bool) -> DataFrame:
        return df.withColumns(
            {
                "_time": timestamp,
                "_side": F.lit(sorts_last),
                "_tie": F.xxhash64(*df.columns),
            }
        )

    order_by = ["_time", "_side", "_tie"]
    left_rows = with_sort_keys(left, at, sorts_last=not forward)
    right_rows = with_sort_keys(right, F.col(match[0]), sorts_last=forward).select(
        *keys, *order_by, F.struct(*match).alias("_offer")
    )
    candidate = F.col("_offer")
    nearest = (
        running_min(candidate, backward=True) if forward else running_max(candidate)
    )
    merged = OrderedGroups.of(
        left_rows.unionByName(right_rows, allowMissingColumns=True), keys, order_by
    )
    gap_secs = F.abs(seconds_between(F.col("_time"), F.col("match")[match[0]]))
    return (
        merged.accumulate(match=nearest)
        .rows.where(candidate.isNull())
        .select(
            *left.columns,
            F.when(gap_secs <= tolerance_seconds, F.col("match")).alias("match")
        )
    )
