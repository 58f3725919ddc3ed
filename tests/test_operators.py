"""Operator tests against brute-force results, with a hot key and groups split into blocks."""

import statistics
from collections import Counter
from itertools import combinations, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.operators import ordered
from quotemill.operators.asof import asof_join
from quotemill.operators.components import EDGE_SCHEMA, connected_components
from quotemill.operators.joins import broadcast_if_small, skew_join
from quotemill.operators.median import exact_median
from quotemill.operators.neighbours import nearest_neighbours
from quotemill.operators.ordered import (
    OrderedGroups,
    row_number,
    running_max,
    running_sum,
)
from quotemill.operators.pairs import compare_within_groups
from quotemill.operators.runs import run_length_encode
from tests.support import assert_same_rows, physical_plan, collect_rows


def window_by_key():
    return Window.partitionBy("key").orderBy("time", "id")


def make_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def generate_skewed_rows(count=900, seed=1):
    """Generate rows where about half share one key, and about half of those share one time."""
    rng = Random(seed)
    return [
        {
            "key": "hot" if rng.random() < 0.5 else f"cold{rng.randrange(40)}",
            "time": 50 if rng.random() < 0.5 else rng.randrange(100),
            "id": row_id,
            "value": rng.choice([None, *range(60)]),
        }
        for row_id in range(count)
    ]


@pytest.fixture(params=["whole", "cut"])
def groups(request, spark):
    if request.param == "cut":
        request.getfixturevalue("small_blocks")
    return OrderedGroups.of(
        make_df(spark, generate_skewed_rows()), ["key"], ["time", "id"]
    )


def test_look_around_matches_native_window(groups):
    def build_columns(window):
        return {
            "earlier": F.lag("value", 15).over(window),
            "nearby": F.collect_list("id").over(window.rowsBetween(-2, 9)),
        }

    actual_df = groups.look_around(build_columns, before=15, after=9).rows
    assert_same_rows(
        actual_df, collect_rows(groups.rows.withColumns(build_columns(window_by_key())))
    )


def test_look_around_rejects_frame_larger_than_block(groups):
    with pytest.raises(ValueError, match="at most 15"):
        groups.look_around(lambda window: {}, before=16)


def test_running_aggregates_match_native_window(groups):
    value = F.col("value")
    actual = groups.accumulate(
        place=row_number(),
        peak=running_max(value, inclusive=False),
        rest=running_sum(value, backward=True),
    )
    expected_columns = {
        "place": F.row_number().over(window_by_key()),
        "peak": F.max(value).over(
            window_by_key().rowsBetween(Window.unboundedPreceding, -1)
        ),
        "rest": F.sum(value).over(
            window_by_key().rowsBetween(0, Window.unboundedFollowing)
        ),
    }
    assert_same_rows(
        actual.rows, collect_rows(groups.rows.withColumns(expected_columns))
    )


def test_peer_totals_in_unsplit_groups_match_range_window(groups):
    value = F.col("value")
    by_time = Window.partitionBy("key").orderBy("time")
    unsplit_groups = groups.where(~groups.is_split)
    actual = unsplit_groups.accumulate(
        peers=["time"],
        so_far=running_sum(value),
        rest=running_sum(value, backward=True),
    )
    expected_columns = {
        "so_far": F.sum(value).over(by_time.rangeBetween(Window.unboundedPreceding, 0)),
        "rest": F.sum(value).over(by_time.rangeBetween(0, Window.unboundedFollowing)),
    }
    assert_same_rows(
        actual.rows, collect_rows(unsplit_groups.rows.withColumns(expected_columns))
    )


@pytest.mark.parametrize("max_marks", [ordered.MAX_MARKS, 128])
def test_hot_key_with_identical_timestamps_is_split_across_blocks(
    spark, monkeypatch, max_marks
):
    monkeypatch.setattr(ordered, "MAX_MARKS", max_marks)
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id % 999) key", "0 time", "id"
    )
    grouped = OrderedGroups.of(df, ["key"], ["time", "id"])
    (max_block_rows,) = (
        grouped.blocked.groupBy(grouped.block_keys).count().agg(F.max("count")).first()
    )
    assert max_block_rows < 250_000
    assert grouped.marks.agg(F.sum(F.size("_marks"))).first()[0] <= max_marks

    hot_df = (
        grouped.with_previous(previous="id")
        .accumulate(place=row_number())
        .rows.where("key = -1")
    )
    assert (
        hot_df.where("coalesce(previous, -3) = id - 3 AND place = id / 3 + 1").count()
        == 1_000_000
    )


@pytest.mark.usefixtures("small_blocks")
def test_lag_and_row_number_are_correct_near_max_boundary_count(spark):
    grouped = OrderedGroups.of(spark.range(1_800_000), [], ["id"])
    numbered_df = (
        grouped.with_previous(previous="id").accumulate(place=row_number()).rows
    )
    assert (
        numbered_df.where("coalesce(previous, -1) = id - 1 AND place = id + 1").count()
        == 1_800_000
    )


@pytest.mark.usefixtures("small_blocks")
def test_wide_sort_keys_produce_fewer_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_MARKS", 1_000)
    grouped = OrderedGroups.of(
        spark.range(900).selectExpr("id", "lpad(id, 630) name"), [], ["name"]
    )
    assert 50 < grouped.marks.select(F.size("_marks")).first()[0] <= 100
    assert (
        grouped.accumulate(place=row_number()).rows.where("place = id + 1").count()
        == 900
    )


@pytest.mark.usefixtures("small_blocks")
def test_run_length_encode_merges_runs_across_blocks(spark):
    values = [1] * 70 + [2, 1, 1] + [3] * 40
    rows = [
        {"key": 0, "id": row_id, "value": value} for row_id, value in enumerate(values)
    ]
    runs_df = run_length_encode(
        OrderedGroups.of(make_df(spark, rows), ["key"], ["id"]), "value"
    )
    actual_df = runs_df.orderBy("run_no").select(
        "value", "length", "first_id", "last_id", "next_id"
    )
    assert [*map(tuple, actual_df.collect())] == [
        (1, 70, 0, 69, 70),
        (2, 1, 70, 70, 71),
        (1, 2, 71, 72, 73),
        (3, 40, 73, 112, None),
    ]


@pytest.mark.usefixtures("small_blocks")
def test_medians_are_exact(spark):
    large_groups = {
        "unknown": [None] * 40,
        "even": range(40),
        "odd": range(41),
        "halves": [1, 9] * 20,
    }
    rows = generate_skewed_rows()
    for key, values in large_groups.items():
        rows += [
            {"key": key, "id": row_id, "value": value}
            for row_id, value in enumerate(values)
        ]
    rows.sort(key=lambda row: row["key"])
    expected = []
    for key, group in groupby(rows, key=lambda row: row["key"]):
        non_null = [float(row["value"]) for row in group if row["value"] is not None]
        expected.append(
            {"key": key, "median": statistics.median(non_null) if non_null else None}
        )
    grouped = OrderedGroups.of(make_df(spark, rows), ["key"], ["id"])
    assert_same_rows(exact_median(grouped, F.col("value"), "median"), expected)


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_match(spark, forward):
    left = generate_skewed_rows(300, seed=2)
    right = generate_skewed_rows(120, seed=3)

    def find_match_id(row):
        earliest = row["time"] if forward else row["time"] - 3
        candidates = [
            (right_row["time"], right_row["id"])
            for right_row in right
            if right_row["key"] == row["key"]
            and earliest <= right_row["time"] <= earliest + 3
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    dfs = [
        make_df(spark, s).withColumn("time", F.timestamp_seconds("time"))
        for s in (left, right)
    ]
    joined_df = asof_join(*dfs, ["key"], F.col("time"), ["time", "id"], 3, forward)
    assert_same_rows(
        joined_df.select("id", F.col("match.id").alias("partner")),
        [{"id": row["id"], "partner": find_match_id(row)} for row in left],
    )


def test_tiled_comparison_emits_each_pair_once(spark):
    def emit_pairs(members, left_idx, right_idx):
        assert len(members) < 30
        return pa.table(
            {"a": members["item"].take(left_idx), "b": members["item"].take(right_idx)}
        )

    items_by_key = {0: range(40), 1: range(30, 45), 2: [7]}
    rows = [
        {"list": key, "item": item}
        for key, items in items_by_key.items()
        for item in items
    ]
    assert_same_rows(
        compare_within_groups(
            make_df(spark, rows), "list", ["item"], emit_pairs, EDGE_SCHEMA, tile=8
        ),
        [
            {"a": a, "b": b}
            for items in items_by_key.values()
            for a, b in combinations(items, 2)
        ],
    )


@pytest.mark.parametrize("edges_per_batch", [3, 10_000])
def test_connected_components_of_chain_star_and_pair(spark, edges_per_batch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(500, n) for n in range(501, 700)]
        + [(901, 900)]
    )
    actual_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges])
    )
    members_df = actual_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = [[*range(300)], [*range(500, 700)], [900, 901]]
    assert sorted(row["nodes"] for row in collect_rows(members_df)) == expected


def test_nearest_neighbours_meets_recall_target_with_many_leaves_and_duplicates(spark):
    vectors = np.random.default_rng(5).standard_normal((3_000, 16))
    vectors[:1_000] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = vectors @ vectors.T
    np.fill_diagonal(expected, -np.inf)
    kth_best = np.sort(expected, axis=1)[:, -5]

    points_df = spark.createDataFrame(
        pa.table({"id": range(3_000), "vector": list(vectors)})
    )
    neighbours = collect_rows(nearest_neighbours(points_df, k=5, leaf_size=256))
    assert Counter(row["rank_no"] for row in neighbours) == dict.fromkeys(
        range(1, 6), 3_000
    )
    similarities = [row["similarity"] for row in neighbours]
    assert similarities == pytest.approx(
        [expected[row["id"], row["peer"]] for row in neighbours]
    )
    assert (
        np.mean([row["similarity"] >= kth_best[row["id"]] - 1e-9 for row in neighbours])
        >= 0.9
    )


@pytest.mark.parametrize("count", [1, 3])
def test_nearest_neighbours_returns_all_pairs_with_fewer_than_k_points(spark, count):
    points_df = spark.createDataFrame(
        pa.table({"id": range(count), "vector": list(np.eye(count))})
    )
    assert nearest_neighbours(points_df, k=5).count() == count * (count - 1)


@pytest.fixture
def no_automatic_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_skew_join_splits_hot_key_when_joining_an_aggregate(no_automatic_broadcast):
    spark = no_automatic_broadcast
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, -1, id % 999) key", "id"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"]).groupBy("key").sum()
    assert len(joined_df.collect()) == 1_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(
    no_automatic_broadcast, max_rows, is_broadcast
):
    spark = no_automatic_broadcast
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
