"""Pairwise comparison within groups, for results that require evaluating all pairs."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import skew_join


def compare_within_groups(
    df: DataFrame,
    group_col: str,
    item_cols: Sequence[str],
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    tile: int = 512,
) -> DataFrame:
    """Apply ``compare`` once to each pair of distinct rows in a group and return its output.

    ``compare`` receives a table and two arrays of row indices, with the lower-sorting item first.
    Pairs are never materialised as rows, so only its output is shuffled. Large groups are
    hash-partitioned into tiles of about ``tile`` rows, and each call covers one pair of tiles.
    """

    def compare_tiles(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by([(name, "ascending") for name in item_cols])
        left, right = np.triu_indices(len(tiles), k=1)
        if tiles["_low"][0] != tiles["_high"][0]:
            tile_ids = tiles["_home"].to_numpy()
            is_cross_tile = tile_ids[left] != tile_ids[right]
            left = left[is_cross_tile]
            right = right[is_cross_tile]
        return compare(tiles, left, right)

    tile_counts = df.groupBy(group_col).agg(F.ceil(F.count("*") / tile).alias("_tiles"))
    return (
        skew_join(df, tile_counts, [group_col])
        .withColumn("_home", F.pmod(F.xxhash64(*item_cols), "_tiles"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        .withColumns(
            {"_low": F.least("_home", "_other"), "_high": F.greatest("_home", "_other")}
        )
        .groupBy(group_col, "_low", "_high")
        .applyInArrow(compare_tiles, schema)
    )
