"""Test atomic commits, idempotency and cleanup for tables and topics, plus checkpoint config."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotemill.session import get_checkpoint_dir
from quotemill.sinks.daily import DailyTable
from quotemill.sinks.folders import FolderWriter
from quotemill.sinks.tables import KeyedTable, VersionedTable
from quotemill.sources.topics import KafkaTopics, TopicFolders
from tests.support import make_message, table


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_skips_existing_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert ids(versioned_table.read()) == []
    for version, first_id in [(0, 0), (0, 10), (1, 20)]:
        versioned_table.append(spark.range(first_id, first_id + 2), version)
    assert ids(versioned_table.read()) == [0, 1, 20, 21]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint")
    versioned_table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        versioned_table.replace(spark.range(99).where("assert_true(id < 98) IS NULL"))
    assert ids(versioned_table.read()) == [0, 1]
    versioned_table.append(spark.range(5, 6))
    assert ids(versioned_table.read()) == [0, 1, 5]


def test_cleanup_only_deletes_directories_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    reopened_table = VersionedTable(spark, str(tmp_path), "id bigint")
    for count in (2, 3, 4):
        reopened_table.replace(spark.range(count))
    assert ids(reopened_table.read()) == [0, 1, 2, 3]
    assert [Path(path).name for path in reopened_table.superseded()] == [
        "version=0",
        "version=2",
    ]

    FolderWriter(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("compact_every", [2, 64])
def test_upsert_updates_inserts_and_deletes_rows(spark, tmp_path, compact_every):
    def make_df(first_id, last_id, value):
        return spark.range(first_id, last_id + 1).withColumn("value", F.lit(value))

    keyed_table = KeyedTable(
        spark, str(tmp_path), "value string, id bigint", ["id"], compact_every
    )
    keyed_table.create(make_df(0, 3, "start"))
    keyed_table.upsert(make_df(3, 4, "first"), 0, removed=spark.range(1, 3))
    keyed_table.upsert(make_df(4, 5, "second"), 1)
    keyed_table.upsert(make_df(0, 9, "replayed"), 1)
    keyed_table.upsert(make_df(2, 2, "back"), 2)
    assert {row.id: row.value for row in keyed_table.read().collect()} == {
        0: "start",
        2: "back",
        3: "first",
        4: "second",
        5: "second",
    }
    assert keyed_table.read().count() == 5


def make_daily_df(spark, day_range, value):
    columns = "0L AS id", "timestamp_seconds(id * 86400) AS at", f"{value} AS n"
    return spark.range(*day_range).selectExpr(*columns)


def test_daily_table_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    daily_table = DailyTable(
        spark, str(tmp_path), "id bigint, at timestamp, n int", "at", ["id"], 2
    )
    daily_table.upsert(make_daily_df(spark, (0, 3), 0), 0)
    file_count = len(daily_table.read([2]).inputFiles())
    daily_table.upsert(
        make_daily_df(spark, (3, 30), 1), 1, removed=make_daily_df(spark, (0, 1), 1)
    )
    assert len(daily_table.read([29]).inputFiles()) == file_count == 1

    for version in (2, 3, 3, 4, 5):
        updates_df = make_daily_df(spark, (29, 30), version)
        daily_table.upsert(updates_df, version, removed=updates_df)
    assert [row.n for row in daily_table.read().orderBy("at").collect()] == [
        0,
        0,
        *[1] * 26,
        5,
    ]
    assert [path.parent.name for path in tmp_path.glob("days/*/layer=whole")] == [
        "day=29"
    ]
    remaining_versions = sorted(
        path.name for path in tmp_path.glob("days/day=29/layer=changes/*")
    )
    assert remaining_versions == ["version=4", "version=5"]


def test_partially_committed_batch_is_invisible_until_replayed(spark, tmp_path):
    daily_table = DailyTable(
        spark, str(tmp_path), "id bigint, at timestamp, n int", "at"
    )
    original_commit = FolderWriter.commit

    def fail_on_second_partition(writer, staging_path, target_path):
        assert "day=1" not in target_path, "stopped"
        original_commit(writer, staging_path, target_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        AssertionError, match="stopped"
    ):
        patch.setattr(FolderWriter, "commit", fail_on_second_partition)
        daily_table.upsert(make_daily_df(spark, (0, 2), 0), 0)
    assert daily_table.read().count() == 0
    daily_table.upsert(make_daily_df(spark, (0, 2), 0), 0)
    assert daily_table.read().count() == 2


def test_publish_does_not_evaluate_replayed_batch(spark, tmp_path):
    batch_df = table(spark, "topic_messages", [make_message(0, b"1")])
    TopicFolders(str(tmp_path)).create(spark, ["financial_data"])
    TopicFolders(str(tmp_path)).publish(batch_df, "first")
    TopicFolders(str(tmp_path)).publish(
        batch_df.where("assert_true(false) IS NULL"), "first"
    )


def test_topic_folders_skip_duplicate_labels_and_assign_unique_offsets(spark, tmp_path):
    topics = TopicFolders(str(tmp_path))
    topics.create(spark, ["a", "b", "quiet"])
    batch_df = table(
        spark, "topic_messages", [make_message(0, b"1", topic=name) for name in "aab"]
    )
    topics.publish(batch_df.where("topic = 'a'"), "first")
    topics.publish(batch_df, "first")
    topics.publish(batch_df, "second")
    topics.publish(batch_df.limit(0), "third")

    published_df = topics.read(spark)
    assert dict(published_df.groupBy("topic").count().collect()) == {"a": 4, "b": 2}
    assert published_df.select("topic", "msg_offset").distinct().count() == 6
    assert list((tmp_path / "quiet").iterdir()) == []


def test_key_partitioning_is_stable_and_offsets_increase_across_batches(
    spark, tmp_path
):
    topics = TopicFolders(str(tmp_path))
    topics.create(spark, ["financial_data"])
    keyed_df = table(
        spark,
        "topic_messages",
        [make_message(0, b"1", msg_key=b"%d" % n) for n in range(30)],
    )
    for batch_id in (1, 2):
        topics.publish(
            keyed_df.withColumn("origin_id", F.lit(batch_id).cast("long")),
            str(batch_id),
        )

    published_rows = topics.read(spark).orderBy("msg_offset").collect()
    assert [row.origin_id for row in published_rows] == [1] * 30 + [2] * 30
    assert {row.partition_no for row in published_rows} == {0, 1, 2}
    assert len({(bytes(row.msg_key), row.partition_no) for row in published_rows}) == 30


def test_kafka_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    kafka = KafkaTopics("broker.invalid:9092", {"maxOffsetsPerTrigger": "1000"})
    expected_options = {
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert expected_options.items() <= kafka.reader_options(["a", "b"]).items()
    assert kafka.writer_options()["kafka.acks"] == "all"

    messages_df = table(spark, "topic_messages", [make_message(7, b"{}", msg_key=b"A")])
    records_df = kafka.as_records(messages_df)
    assert records_df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    consumed_df = records_df.selectExpr(
        "*", "0 AS partition", "7L AS offset", "now() AS timestamp"
    )
    assert kafka.as_messages(consumed_df).dtypes == messages_df.dtypes


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///work"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
