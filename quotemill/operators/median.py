"""Exact medians for groups of any size.

Spark's ``median`` buffers a group's distinct values in one task's memory, so it is only used for
groups that fit in one block. For larger groups, values are pre-aggregated into counts before the
shuffle and then ranked block by block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.ordered import OrderedGroups, running_sum
from quotemill.session import materialise


def exact_median(
    groups: OrderedGroups, value: Column, alias: str, **extra_aggs: Column
) -> DataFrame:
    """Return each group's median, ignoring nulls and averaging the middle two for an even count.

    ``extra_aggs`` are additional aggregates. Their input rows have a nullable ``value`` column and
    a ``copies`` column with the number of original rows that each one represents.
    """
    keys = groups.keys
    agg_cols = [column.alias(name) for name, column in extra_aggs.items()]
    unsplit_medians = (
        groups.whole_rows.withColumns({"value": value, "copies": F.lit(1)})
        .groupBy(*groups.block_keys)
        .agg(F.median("value").alias(alias), *agg_cols)
        .select(*keys, alias, *extra_aggs)
    )
    if groups.marks is None:
        return unsplit_medians

    value_counts = materialise(
        groups.split_rows.groupBy(*keys, value.alias("value")).agg(
            F.count("*").alias("copies")
        )
    )
    non_null_count = F.when(F.col("value").isNotNull(), F.col("copies"))
    ranked = OrderedGroups.of(value_counts, keys, ["value"]).accumulate(
        at_most=running_sum(non_null_count),
        at_least=running_sum(non_null_count, backward=True),
    )
    middle = F.when(
        F.abs(F.col("at_most") - F.col("at_least")) <= non_null_count, F.col("value")
    )
    return unsplit_medians.unionByName(
        ranked.rows.groupBy(*keys).agg(F.avg(middle).alias(alias), *agg_cols)
    )
