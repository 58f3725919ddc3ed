"""Link similar members within arbitrarily large groups, using tasks of bounded size.

Candidate pairs are never materialised as rows. Each task compares two tiles of a group in memory
and emits only the edges needed to connect its matches. Two passes avoid quadratic cost for large
groups of similar members:

1. Compare every tile with the group's first tile, which is a random sample of the group. Members
   connected to the sample's highest-degree node are resolved (the ``settled`` column).
2. Compare unresolved members with each other and with resolved members. Pairs of resolved members
   are skipped because they are already in the same connected component.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.ragged import RaggedArray, from_binary, list_bounds
from quotemill.operators.joins import skew_join
from quotemill.session import materialise

# Maps the binary payloads of n members to a symmetric n x n boolean adjacency matrix.
Matcher = Callable[[RaggedArray], np.ndarray]


@dataclass(frozen=True)
class TileSize:
    """Upper bounds on the average member count and payload size of a tile."""

    members: int = 512
    payload_bytes: int = 4 << 20

    def tiles_for(self, condition: Column) -> Column:
        """Return an aggregate counting the tiles needed for members that match ``condition``."""
        member_bytes = F.greatest(
            F.lit(self.payload_bytes // self.members), "payload_bytes"
        )
        total_bytes = F.sum(
            F.when(
                condition, F.least(member_bytes, F.lit(self.payload_bytes))
            ).otherwise(0)
        )
        return F.ceil(total_bytes / self.payload_bytes)


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, tile_size: TileSize
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all within-group matches.

    ``members`` has distinct rows ``(group, node, payload_bytes)`` and is read twice. ``payloads``
    has one row ``(node, payload)`` for each node.
    """
    tile_counts = members.groupBy("group").agg(
        tile_size.tiles_for(F.lit(True)).alias("tiles")
    )
    tile_id = _assign_tile("tiles")
    n_tiles = F.col("tiles")
    partner_tiles = F.when(
        tile_id == 0, F.sequence(F.lit(1), F.greatest(n_tiles - 1, F.lit(1)))
    )
    sample_pairs = skew_join(members, tile_counts, ["group"]).select(
        "group",
        "node",
        F.lit(0).alias("low"),
        F.explode(partner_tiles.otherwise(F.array(tile_id))).alias("high"),
        (tile_id == 0).alias("in_sample"),
        ((tile_id > 0) & (n_tiles > 2)).alias("unfinished"),
    )
    results = materialise(_compare_tile_pairs(sample_pairs, payloads, matcher))

    pending = results.where("unfinished")
    if not pending.where("NOT settled").isEmpty():
        results = results.union(
            _compare_tile_pairs(
                _pair_unresolved_tiles(pending, tile_size), payloads, matcher
            )
        )
    return results.where("node != root").select("node", "root").toDF("a", "b")


def _assign_tile(count: str) -> Column:
    return F.pmod(F.xxhash64("group", "node"), F.col(count))


def _pair_unresolved_tiles(members: DataFrame, tile_size: TileSize) -> DataFrame:
    """Reassign members to tiles, unresolved first, and pair each unresolved tile with all tiles."""
    is_resolved = F.col("settled")
    tile_counts = members.groupBy("group").agg(
        tile_size.tiles_for(~is_resolved).alias("loose_tiles"),
        tile_size.tiles_for(is_resolved).alias("other_tiles"),
    )
    n_unresolved_tiles = F.col("loose_tiles")
    tile_id = F.when(
        is_resolved, n_unresolved_tiles + _assign_tile("other_tiles")
    ).otherwise(_assign_tile("loose_tiles"))
    n_partners = F.when(is_resolved, n_unresolved_tiles).otherwise(
        n_unresolved_tiles + F.col("other_tiles")
    )
    return (
        skew_join(members, tile_counts.where(n_unresolved_tiles > 0), ["group"])
        .withColumns(
            {
                "home": tile_id,
                "partner": F.explode(F.sequence(F.lit(0), n_partners - 1)),
            }
        )
        .select(
            "group",
            "node",
            F.least("home", "partner").alias("low"),
            F.greatest("home", "partner").alias("high"),
            F.lit(False).alias("in_sample"),
            F.lit(False).alias("unfinished"),
        )
    )


def _compare_tile_pairs(
    tile_pairs: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compute each member's component ``root`` and ``settled`` flag within its tile pair."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, in_sample, is_pending, payload = batch["members"].flatten().flatten()
            in_sample = in_sample.to_numpy(zero_copy_only=False)
            payload = from_binary(payload)
            roots = np.empty(len(node), np.int64)
            is_resolved = np.zeros(len(node), bool)
            for start, end in pairwise(list_bounds(batch["members"]).tolist()):
                bounds = payload.bounds[start : end + 1]
                adjacency = matcher(
                    RaggedArray(
                        payload.values[bounds[0] : bounds[-1]], bounds - bounds[0]
                    )
                )
                roots[start:end] = start + _find_component_roots(adjacency)
                sample = np.flatnonzero(in_sample[start:end])
                if 0 < len(sample) < end - start:
                    hub = sample[adjacency[np.ix_(sample, sample)].sum(axis=1).argmax()]
                    is_resolved[start:end] = roots[start:end] == roots[start + hub]
            yield pa.record_batch(
                {
                    "group": batch["group"].take(
                        batch["members"].value_parent_indices()
                    ),
                    "node": node,
                    "root": node.take(roots),
                    "payload_bytes": payload.sizes,
                    "unfinished": is_pending,
                    "settled": is_resolved,
                }
            )

    member = F.struct("node", "in_sample", "unfinished", "payload")
    return (
        skew_join(tile_pairs, payloads, ["node"])
        .groupBy("group", "low", "high")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .mapInArrow(
            compare_batches,
            "group bigint, node bigint, root bigint, payload_bytes bigint, "
            "unfinished boolean, settled boolean",
        )
        .where("node != root OR unfinished")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
