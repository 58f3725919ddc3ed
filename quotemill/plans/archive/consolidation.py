"""Consolidate the consumer's per-feed archives into a single table for analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.ordered import OrderedGroups, row_number, running_max
from quotemill.session import materialise


def assign_arrival_seq(archives: DataFrame, after: int = 0) -> DataFrame:
    """Assign each archived message a ``seq`` greater than ``after``, in arrival order.

    A broker's clock can move backwards, so arrival time is the running maximum of ``logged_at``
    per topic partition. This keeps ``seq`` increasing with the offset within each partition.
    """
    partitions = OrderedGroups.of(archives, ["feed", "partition_no"], ["msg_offset"])
    with_arrival = materialise(
        partitions.accumulate(arrival=running_max(F.col("logged_at"))).rows
    )
    arrivals = OrderedGroups.of(
        with_arrival, [], ["arrival", "feed", "partition_no", "msg_offset"]
    )
    numbered = arrivals.accumulate(seq=row_number()).rows
    return numbered.withColumn("seq", F.col("seq") + after).drop("arrival")
