"""Skew-tolerant window functions over groups of any size.

``Window.partitionBy(key)`` sends a whole group to one task, which fails when one instrument holds
a third of the data. :class:`OrderedGroups` samples sort keys as *boundaries* and range-partitions
each large group into *blocks* at every sixteenth boundary. Windows run per block, and blocks
exchange only what they need: the rows adjacent to their edges, or a single partial aggregate.
Small groups are not split, and the results match those of a regular window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.evaluation import with_non_inlined_column
from quotemill.session import cached, materialise

BLOCK_ROWS_SETTING = "spark.quotemill.blockRows"
DEFAULT_BLOCK_ROWS = 65_536
BOUNDARIES_PER_BLOCK = 16

# Boundary limit, scaled down for wider sort keys. Blocks exceed their target size to stay within
# it. This caps the broadcast size: 64 MB when each boundary is a timestamp and a number.
MAX_MARKS = 2**21
_BOUNDARY_BYTES = 64


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate up to the current row, or from it to the end if ``backward``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    backward: bool = False


def running_sum(
    value: Column, inclusive: bool = True, backward: bool = False
) -> RunningAggregate:
    """Return a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b), inclusive, backward
    )


def running_max(
    value: Column, inclusive: bool = True, backward: bool = False
) -> RunningAggregate:
    """Return a running maximum, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, F.greatest, inclusive, backward)


def running_min(
    value: Column, inclusive: bool = True, backward: bool = False
) -> RunningAggregate:
    """Return a running minimum, which is null until the first non-null value."""
    return RunningAggregate(value, F.min, F.least, inclusive, backward)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each group, as a long."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows, each assigned to a block within its group.

    Keys must not be null, and the order columns must uniquely identify a row within its group.
    ``marks`` holds the sampled boundaries, or None if no group is large enough to split.
    """

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    marks: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Split large groups into blocks. Triggers a Spark job over the key and order columns."""
        boundaries, max_boundaries = _sample_boundaries(rows, keys, order)
        if boundaries is None:
            blocked = rows.withColumns({"_block": F.lit(0), "_last_block": F.lit(0)})
        else:
            indexed = _count_preceding_boundaries(
                _with_boundaries(rows, keys, boundaries), order, max_boundaries
            )
            blocked = indexed.withColumn("_block", _block_index(F.col("_passed")))
        return cls(blocked, tuple(keys), tuple(order), boundaries)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal block columns."""
        return self.blocked.drop("_block", "_passed", "_last_block")

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block.

        Includes ``_last_block`` so the :attr:`split_rows` filter is pushed down below any window.
        """
        return [*self.keys, "_last_block", "_block"]

    @property
    def is_split(self) -> Column:
        """Whether a row's group has more than one block."""
        return F.col("_last_block") > 0

    @property
    def whole_rows(self) -> DataFrame:
        """The rows of groups that fit in a single block."""
        return self.blocked.where(F.col("_last_block") == 0)

    @property
    def split_rows(self) -> DataFrame:
        """The rows of groups that span multiple blocks."""
        return self.blocked.where(self.is_split)

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns that depend only on the current row."""
        return replace(self, blocked=self.blocked.withColumns(columns))

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows without reassigning blocks. Any :meth:`look_around` call must come first."""
        return replace(self, blocked=self.blocked.where(condition))

    def look_around(
        self,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "OrderedGroups":
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        Each block is padded with rows from adjacent blocks, up to that many boundaries away. Every
        boundary is itself a row, so the padding always covers the window frame.
        """
        if max(before, after) >= BOUNDARIES_PER_BLOCK:
            raise ValueError(
                f"A window may reach at most {BOUNDARIES_PER_BLOCK - 1} rows"
            )
        window_cols = columns(Window.partitionBy(*self.block_keys).orderBy(*self.order))
        if self.marks is None:
            return self.with_columns(**window_cols)

        first_block = F.greatest(_block_index(F.col("_passed") - after), F.lit(0))
        last_block = F.least(_block_index(F.col("_passed") + before), "_last_block")
        padded = self.blocked.withColumnRenamed("_block", "_home").withColumn(
            "_block", F.explode(F.sequence(first_block, last_block))
        )
        unpadded = padded.withColumns(window_cols).where(
            F.col("_block") == F.col("_home")
        )
        return replace(self, blocked=unpadded.drop("_home"))

    def with_previous(self, **sources: str) -> "OrderedGroups":
        """Add lag columns with the previous row's values, or null for a group's first row."""
        return self.look_around(
            lambda window: {
                name: F.lag(source).over(window) for name, source in sources.items()
            },
            before=1,
        )

    def accumulate(
        self, peers: Sequence[str] = (), **aggs: RunningAggregate
    ) -> "OrderedGroups":
        """Add running aggregates over whole groups.

        ``peers`` is a prefix of the order columns. Rows in the same block that tie on these columns
        all get the value of the last tied row in the aggregate's direction.
        """
        partials = self.blocked.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    _running_window(
                        self.block_keys, self.order, agg.backward, agg.inclusive
                    )
                )
                for name, agg in aggs.items()
            }
        )
        if peers:
            peer_window = (
                Window.partitionBy(*self.block_keys, *peers)
                .orderBy(*self.order[len(peers) :])
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            partials = partials.withColumns(
                {
                    name: (F.first(name) if agg.backward else F.last(name)).over(
                        peer_window
                    )
                    for name, agg in aggs.items()
                }
            )
        if self.marks is None:
            return replace(self, blocked=partials)

        carry_aggs = {f"_carried_{name}": agg for name, agg in aggs.items()}
        block_totals = self.split_rows.groupBy(*self.block_keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in carry_aggs.items()]
        )
        carry_over = block_totals.withColumns(
            {
                name: agg.aggregate(F.col(name)).over(
                    _running_window(
                        self.keys, ["_block"], agg.backward, inclusive=False
                    )
                )
                for name, agg in carry_aggs.items()
            }
        )
        combined = partials.join(carry_over, self.block_keys, "left").withColumns(
            {
                name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
                for name, agg in aggs.items()
            }
        )
        return replace(self, blocked=combined.select(partials.columns))


def _running_window(
    keys: Sequence[str], order: Sequence[str], backward: bool, inclusive: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if backward else F.asc, order)
    )
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def _block_index(boundary_count: Column) -> Column:
    return F.floor(boundary_count / BOUNDARIES_PER_BLOCK).cast("int")


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the keys to a fixed width so that long values cannot inflate the broadcast."""
    return F.xxhash64(F.lit(0), *keys)


def _sample_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each large group's sorted boundaries and an upper bound on their count per group."""
    block_rows = int(
        rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    stride = max(1, block_rows // BOUNDARIES_PER_BLOCK)
    sample = rows.where(F.xxhash64(*keys, *order) % stride == 0).select(
        _group_hash(keys).alias("_group"), F.struct(*order).alias("position")
    )
    with cached(sample):
        width = F.octet_length(F.col("position").cast("string"))
        large_groups = (
            sample.groupBy("_group")
            .agg(F.count("*").alias("count"), F.max(width).alias("width"))
            .where(F.col("count") > BOUNDARIES_PER_BLOCK)
        )
        total_count, max_count, max_width = large_groups.agg(
            F.sum("count"), F.max("count"), F.max("width")
        ).first()
        if total_count is None:
            return None, 0
        boundary_limit = math.ceil(MAX_MARKS / math.ceil(max_width / _BOUNDARY_BYTES))
        downsample_factor = math.ceil(total_count / (0.9 * boundary_limit))
        boundaries = (
            sample.where(F.hash("_group", "position") % downsample_factor == 0)
            .join(large_groups, "_group", "left_semi")
            .limit(boundary_limit)
            .groupBy("_group")
            .agg(F.sort_array(F.collect_set("position")).alias("_marks"))
        )
        return materialise(boundaries), min(boundary_limit, max_count)


def _with_boundaries(
    rows: DataFrame, keys: Sequence[str], boundaries: DataFrame
) -> DataFrame:
    return (
        rows.withColumn("_group", _group_hash(keys))
        .join(F.broadcast(boundaries), "_group", "left")
        .withColumn("_last_block", _block_index(F.zeroifnull(F.array_size("_marks"))))
        .drop("_group")
    )


def _count_preceding_boundaries(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add the number of boundaries at or before each row, using binary search.

    The search is unrolled into projections so that generated code reads the boundaries in place; a
    higher-order function would copy the whole array for every row. The result must not be inlined,
    because a predicate pushed down through the projections would triple in size at each one.
    """
    sort_key = F.struct(*order)
    index = F.col("_found")
    rows = rows.withColumn("_found", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        should_advance = F.get("_marks", index + (2**bit - 1)) <= sort_key
        rows = rows.withColumn(
            "_found", F.when(should_advance, index + 2**bit).otherwise(index)
        )
    return with_non_inlined_column(rows.drop("_marks"), "_passed", index).drop("_found")
