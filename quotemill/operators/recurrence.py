"""Row-by-row recurrences over ordered groups of any size.

A recurrence depends on the previous row's result, so it cannot be expressed as a window function.
Groups that are split into blocks use a three-step parallel scan: summarise each block's effect on
an arbitrary input state, scan the summaries to compute each block's initial state, and then
evaluate each block from that state.
"""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.operators.ordered import OrderedGroups

State = list[float]


class Recurrence(Protocol):
    """A stateful computation over a group's values. Each group starts with an empty state."""

    columns: str

    def run(
        self, values: np.ndarray, state: State
    ) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the indices of rows to keep and their values for ``columns`` (a DDL schema)."""

    def summarise(self, values: np.ndarray) -> list[float]:
        """Return the block summary that :meth:`advance` needs to update the state."""

    def advance(self, state: State, summary: list[float]) -> State:
        """Return a block's final state, given its initial state and summary."""


def run_recurrence(
    groups: OrderedGroups, value_col: str, recurrence: Recurrence
) -> DataFrame:
    """Apply ``recurrence`` to ``value_col`` within each group, in sort order."""
    input_cols = groups.rows.columns
    output_schema = _extend_schema(groups.rows, recurrence.columns)
    arrow_schema = to_arrow_schema(output_schema)
    sort_keys = [(name, "ascending") for name in groups.order]

    def run_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys)
        indices, new_cols = recurrence.run(
            block[value_col].to_numpy(), block["_state"][0].as_py()
        )
        return pa.table(
            block.select(input_cols).take(indices).columns + new_cols,
            schema=arrow_schema,
        )

    empty_state = F.array().cast("array<double>")
    if groups.marks is None:
        initialised = groups.blocked.withColumn("_state", empty_state)
    else:
        states = _compute_initial_states(groups, value_col, recurrence)
        initialised = groups.blocked.join(states, groups.block_keys, "left").withColumn(
            "_state", F.coalesce("_state", empty_state)
        )
    return initialised.groupBy(*groups.block_keys).applyInArrow(
        run_block, output_schema
    )


def _compute_initial_states(
    groups: OrderedGroups, value_col: str, recurrence: Recurrence
) -> DataFrame:
    keys = list(groups.keys)
    block_keys = groups.block_keys
    sort_keys = [(name, "ascending") for name in groups.order]
    list_type = pa.list_(pa.float64())

    def summarise_block(block: pa.Table) -> pa.Table:
        summary = recurrence.summarise(block.sort_by(sort_keys)[value_col].to_numpy())
        key_row = block.select(block_keys).slice(0, 1)
        return key_row.append_column("summary", pa.array([summary], list_type))

    def scan_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state = None, []
        for batch in batches:
            states = []
            for key, summary in zip(batch.select(keys).to_pylist(), batch["summary"]):
                if key != current_key:
                    current_key, state = key, []
                states.append(state)
                state = recurrence.advance(state, summary.as_py())
            yield batch.select(block_keys).append_column(
                "_state", pa.array(states, list_type)
            )

    blocks = groups.blocked.select(block_keys)
    return (
        groups.split_rows.select(*block_keys, *groups.order, value_col)
        .groupBy(*block_keys)
        .applyInArrow(summarise_block, _extend_schema(blocks, "summary array<double>"))
        .repartition(*keys)
        .sortWithinPartitions(*block_keys)
        .mapInArrow(scan_summaries, _extend_schema(blocks, "_state array<double>"))
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)]).toNullable()
