"""Streaming recovery tests covering incremental input, injected failures and restarts."""

import os
from contextlib import contextmanager
from dataclasses import replace
from operator import itemgetter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.feeds import CRYPTO, FINANCIAL
from quotemill.plans.archive import jobs as archive
from quotemill.plans.messages import jobs as messages
from quotemill.plans.messages import sql as messages_sql
from quotemill.plans.providers import jobs as providers
from quotemill.plans.serving import jobs as serving
from quotemill.plans.serving import sql as serving_sql
from quotemill.plans.serving.store import read_export
from quotemill.session import setting_by_default
from quotemill.sinks.folders import FolderWriter
from quotemill.sinks.receivers import DryRunReceiver, Receiver, StoreDown
from quotemill.sources.tables import (
    BATCH_BYTES_SETTING,
    SCHEMAS,
    read_table,
    stream_table,
)
from quotemill.sources.topics import MessageLog, TopicFolders
from quotemill.streaming import jobs, sql
from quotemill.streaming.alerts import PriceJumps
from quotemill.streaming.consumer import (
    read_receipts,
    run_archiver,
    run_consumer,
    start_archive,
    start_push,
)
from quotemill.streaming.deliveries import DeliveryMatches
from quotemill.streaming.intake import open_store, start_intake
from quotemill.streaming.monitors import BatchLog
from quotemill.streaming.prices import ActivitySessions, DistinctQuotes, LiveCandles
from quotemill.streaming.producer import start_producer
from quotemill.streaming.runner import (
    STATE_STORE_SETTING,
    StreamSettings,
    start_foreach_batch,
    supervise_queries,
)
from tests.support import (
    assert_same_rows,
    at,
    append_rows,
    read_rows,
    make_message,
    run_duckdb_query,
    collect_rows,
    format_timestamp,
    write_tables,
)

STREAMED_TABLES = ["poll_cycles", "topic_messages", "push_requests"]

# Each case is a job, its reference SQL, and any columns to exclude from the comparison.
STREAM_CASES = [
    (jobs.stream_ingest, messages_sql.PUBLISHED_CYCLES, "msg_value"),
    (jobs.parquet_archive, messages_sql.DECODED_MESSAGES),
    (jobs.push_sink, sql.DRY_RUN_RECEIPTS, "envelope"),
    (jobs.stream_fanout, sql.SINK_TOTALS),
    (jobs.store_append, serving_sql.STORED_RECORDS, "payload"),
    (jobs.responses_to_report, sql.INSTRUMENT_REPORT),
    (jobs.batch_count, sql.TOPIC_TOTALS, "batches", "largest_batch"),
    (jobs.stream_feed_health, sql.HEALTH_WINDOWS),
    (jobs.stream_candles, sql.FIVE_MINUTE_CANDLES),
    (jobs.stream_dedupe, sql.DISTINCT_QUOTES),
    (jobs.stream_activity_sessions, sql.ACTIVITY_SESSIONS),
    (jobs.latest_quote_upsert, sql.LATEST_QUOTES),
    (jobs.stream_price_alerts, sql.PRICE_JUMPS),
    (jobs.stream_breakouts, sql.BREAKOUTS),
    (jobs.stream_push_match, sql.DELIVERY_MATCHES),
]


@pytest.fixture
def one_file_per_batch(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


def land_incrementally(source_dir: str, target_dir: Path, in_order: bool = False):
    """Write the streamed tables to the landing directory in three chunks, yielding after each."""
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    for name, rows in tables.items():
        if name not in STREAMED_TABLES:
            append_rows(target_dir, name, rows)
        elif not in_order:
            Random(3).shuffle(rows)
    for chunk in range(3):
        for name in STREAMED_TABLES:
            rows = tables[name]
            append_rows(
                target_dir,
                name,
                rows[chunk * len(rows) // 3 : (chunk + 1) * len(rows) // 3],
            )
        yield chunk


def delete_last_commits(workspace: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in workspace.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_quote_message(offset: int, seconds: int, price: float = 1.0) -> dict:
    return make_message(
        offset, {"symbol": "A", "price": price, "time_now": format_timestamp(seconds)}
    )


@contextmanager
def stopping_before(folder: str):
    """Inject a failure before any commit to or under `folder`, and assert that it is raised."""
    original_commit = FolderWriter.commit

    def commit_or_fail(writer, staged, target):
        if f"/{folder}/" in f"{target}/":
            raise OSError("stopped")
        original_commit(writer, staged, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(FolderWriter, "commit", commit_or_fail)
        yield


@pytest.mark.parametrize("case", STREAM_CASES, ids=lambda case: case[0].__name__)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, awkward, tmp_path, lasting_workspace, case
):
    job, reference_sql, *ignored_columns = case
    landing_dir = tmp_path / "landed"
    for _ in land_incrementally(
        awkward, landing_dir, in_order=job is jobs.stream_price_alerts
    ):
        delete_last_commits(lasting_workspace)
        actual_df = job(spark, str(landing_dir))
    assert_same_rows(
        actual_df, run_duckdb_query(awkward, reference_sql), ignore=ignored_columns
    )


@pytest.mark.usefixtures("one_file_per_batch")
@pytest.mark.parametrize(
    "case",
    [*STREAM_CASES, (jobs.stream_report, sql.CHART_POINTS_BY_RUN)],
    ids=lambda case: case[0].__name__,
)
def test_out_of_order_backlog_is_processed_in_multiple_batches(
    spark, awkward, tmp_path, lasting_workspace, case
):
    job, reference_sql, *ignored_columns = case
    list(land_incrementally(awkward, tmp_path / "landed"))
    # Limit records per file so that sorted copies also span multiple files.
    with setting_by_default(spark, "spark.sql.files.maxRecordsPerFile", "200"):
        actual_df = job(spark, str(tmp_path / "landed"))
    assert_same_rows(
        actual_df, run_duckdb_query(awkward, reference_sql), ignore=ignored_columns
    )
    assert list(lasting_workspace.rglob("commits/2"))


@pytest.mark.usefixtures("lasting_workspace")
@pytest.mark.parametrize(
    ("job", "statement", "last_table"),
    [
        (jobs.stream_price_alerts, sql.PRICE_JUMPS, "last_prices"),
        (jobs.stream_push_match, sql.DELIVERY_MATCHES, "delivery_matches/days"),
    ],
    ids=["alerts", "matches"],
)
def test_recovers_from_failure_between_writes_within_a_batch(
    spark, awkward, tmp_path, job, statement, last_table
):
    landing_dir = tmp_path / "landed"
    for chunk in land_incrementally(awkward, landing_dir, in_order=True):
        if chunk == 1:
            with stopping_before(last_table):
                job(spark, str(landing_dir))
        else:
            actual_df = job(spark, str(landing_dir))
    assert_same_rows(actual_df, run_duckdb_query(awkward, statement))


@pytest.mark.usefixtures("lasting_workspace")
def test_failure_between_landing_and_archiving_preserves_run_numbers(spark, awkward):
    def fail_second_run(spark, source, settings, run_no):
        assert run_no == 1, "stopped"
        run_archiver(spark, source, settings, run_no)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        AssertionError, match="stopped"
    ):
        patch.setattr(jobs.consumer, "run_archiver", fail_second_run)
        jobs.checkpoint_resume(spark, awkward)
    assert_same_rows(
        jobs.checkpoint_resume(spark, awkward),
        run_duckdb_query(awkward, sql.ARCHIVE_BY_RUN),
    )


def test_history_stays_append_only_after_failed_commit(
    spark, awkward, lasting_workspace
):
    def read_history():
        return collect_rows(
            read_table(spark, f"{lasting_workspace}/history/tables", "quote_archive")
        )

    with stopping_before("quote_archive.parquet/batches/version=1"):
        jobs.archive_consolidate(spark, awkward)
    before = read_history()
    appended = collect_rows(jobs.archive_consolidate(spark, awkward))
    assert_same_rows(
        appended, run_duckdb_query(awkward, sql.APPENDED_HISTORY), ignore=["seq"]
    )

    after = read_history()
    max_seq_before = max(row["seq"] for row in before)
    assert_same_rows([row for row in after if row["seq"] <= max_seq_before], before)
    original_seqs = [row["seq"] for row in read_rows(awkward, "quote_archive")]
    assert (
        len({row["seq"] for row in after})
        == len(after)
        == len(original_seqs) + len(appended)
    )
    assert max(original_seqs) < min(row["seq"] for row in appended)
    partition_cols = "run_no", "feed", "partition_no"
    by_offset = itemgetter(*partition_cols, "msg_offset")
    by_seq = itemgetter(*partition_cols, "seq")
    assert sorted(appended, key=by_offset) == sorted(appended, key=by_seq)


@pytest.mark.parametrize("table", ["price_report", "export", "price_report_totals"])
def test_store_report_and_export_are_consistent_after_partial_write(
    spark, awkward, lasting_workspace, table
):
    with stopping_before(f"{table}/batches/version=1"):
        jobs.stream_report(spark, awkward)
    assert_same_rows(
        jobs.stream_report(spark, awkward),
        run_duckdb_query(awkward, sql.CHART_POINTS_BY_RUN),
    )
    root = f"{lasting_workspace}/live_report/tables"
    expected = run_duckdb_query(awkward, serving_sql.STORED_RECORDS)
    assert_same_rows(
        read_export(spark, f"{root}/export"), expected, ignore=["json_line"]
    )
    assert_same_rows(
        open_store(spark, root).read(), expected, ignore=["payload", "received_at"]
    )


def test_alerts_use_offset_order_and_reject_late_offsets(spark, tmp_path, settings):
    append_rows(
        tmp_path,
        "topic_messages",
        [make_quote_message(0, 0, 100), make_quote_message(2, 0, 100)],
    )
    append_rows(
        tmp_path,
        "topic_messages",
        [make_quote_message(1, 0, 110), make_quote_message(4, 0, 100)],
    )
    price_jumps = PriceJumps(spark, settings)
    source = MessageLog(str(tmp_path), files_per_batch=1)
    with setting_by_default(spark, "spark.sql.files.maxRecordsPerFile", "2"):
        supervise_queries(price_jumps.start_all(source))
    assert sorted(row.msg_offset for row in price_jumps.alerts().collect()) == [1, 2]

    append_rows(tmp_path, "topic_messages", [make_quote_message(3, 0, 120)])
    with pytest.raises(StreamingQueryException, match="out of order for financial 0 A"):
        supervise_queries(price_jumps.start_all(source))


def test_state_store_defaults_to_rocksdb_without_changing_session_conf(
    spark, awkward, settings
):
    query = LiveCandles(spark, settings).start(MessageLog(awkward))
    supervise_queries(query)
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_unavailable_store_fails_batch_without_writing_receipts(
    spark, tmp_path, settings
):
    class UnavailableReceiver(Receiver):
        def send(self, envelope, delivery_id):
            raise StoreDown("no answer")

    append_rows(
        tmp_path,
        "topic_messages",
        [make_quote_message(offset, 0) for offset in range(3)],
    )
    with pytest.raises(StreamingQueryException, match="no answer"):
        supervise_queries(
            start_push(
                spark,
                MessageLog(str(tmp_path)),
                FINANCIAL,
                UnavailableReceiver(),
                settings,
            )
        )
    run_consumer(spark, MessageLog(str(tmp_path)), DryRunReceiver(), settings)
    receipts = read_receipts(spark, settings.output_root).collect()
    assert [row.delivered for row in receipts] == [True] * 3


@pytest.mark.usefixtures("lasting_workspace")
@pytest.mark.parametrize(
    "job",
    [
        providers.daily_bar_upsert,
        messages.archive_republish,
        messages.message_quarantine,
        serving.feed_export,
        archive.archive_merge,
        archive.archive_compaction,
        archive.archive_retention,
        jobs.financial_archive,
        jobs.checkpoint_resume,
        jobs.archive_consolidate,
        jobs.stream_report,
        jobs.push_retry,
        jobs.responses_to_report,
    ],
)
def test_job_is_idempotent(spark, awkward, job):
    first_run_rows = collect_rows(job(spark, awkward))
    assert first_run_rows
    assert_same_rows(job(spark, awkward), first_run_rows)


def test_archive_excludes_files_from_uncommitted_batch(
    spark, awkward, lasting_workspace
):
    jobs.financial_archive(spark, awkward)
    delete_last_commits(lasting_workspace)
    for metadata_file in lasting_workspace.rglob("_spark_metadata/*"):
        metadata_file.unlink()
    assert_same_rows(
        jobs.financial_archive(spark, awkward),
        run_duckdb_query(awkward, sql.FINANCIAL_ARCHIVE),
    )


def test_committed_batches_are_not_pushed_again(spark, tmp_path, settings):
    sent_log_path = str(tmp_path / "sent.txt")

    class RecordingReceiver(Receiver):
        def send(self, envelope, delivery_id):
            with open(sent_log_path, "a") as log_file:
                log_file.write(f"{delivery_id}\n")
            return 200

    for offsets in ([0, 1], [2], []):
        append_rows(
            tmp_path,
            "topic_messages",
            [make_quote_message(offset, 0) for offset in offsets],
        )
        supervise_queries(
            start_push(
                spark,
                MessageLog(str(tmp_path)),
                FINANCIAL,
                RecordingReceiver(),
                settings,
            )
        )
    sent_ids = sorted(Path(sent_log_path).read_text().split())
    assert sent_ids == ["financial/0/0", "financial/0/1", "financial/0/2"]


def test_task_crash_during_push_leaves_one_receipt_per_message(
    spark, tmp_path, settings
):
    crash_marker = tmp_path / "died"

    class CrashOnceReceiver(Receiver):
        def send(self, envelope, delivery_id):
            if delivery_id.endswith("/1") and not crash_marker.exists():
                crash_marker.touch()
                os._exit(1)
            return 200

    append_rows(
        tmp_path,
        "topic_messages",
        [make_quote_message(offset, 0) for offset in range(3)],
    )
    run_consumer(spark, MessageLog(str(tmp_path)), CrashOnceReceiver(), settings)
    receipts = read_receipts(spark, settings.output_root).where("delivered").collect()
    assert crash_marker.exists() and sorted(row.msg_offset for row in receipts) == [
        0,
        1,
        2,
    ]


def test_producer_with_new_checkpoint_is_not_treated_as_replay(
    spark, awkward, tmp_path
):
    topics = TopicFolders(str(tmp_path / "topics"))
    for name in ("first", "second"):
        supervise_queries(
            start_producer(
                spark, awkward, topics, StreamSettings.one_off(tmp_path / name)
            )
        )
    assert topics.read(spark).count() == 2 * len(
        run_duckdb_query(awkward, messages_sql.PUBLISHED_CYCLES)
    )


def test_request_outcome_counts_reconcile_across_runs(
    spark, awkward, tmp_path, settings
):
    for _ in land_incrementally(awkward, tmp_path):
        delete_last_commits(tmp_path)
        supervise_queries(
            start_intake(stream_table(spark, str(tmp_path), "push_requests"), settings)
        )
    outcomes = [
        row["outcome"]
        for row in run_duckdb_query(awkward, serving_sql.REQUEST_OUTCOMES)
    ]
    store = open_store(spark, settings.output_root)
    assert store.outcomes() == {name: outcomes.count(name) for name in set(outcomes)}


def test_each_batch_is_logged_with_its_size(spark, tmp_path, settings):
    for offsets in ([0, 1, 2], [3]):
        append_rows(
            tmp_path,
            "topic_messages",
            [make_message(offset, None) for offset in offsets],
        )
    batch_log = BatchLog(spark, settings)
    supervise_queries(batch_log.start(MessageLog(str(tmp_path), files_per_batch=1)))
    assert [*map(tuple, batch_log.totals().collect())] == [("financial_data", 4, 2, 3)]
    assert len(batch_log.table.days()) == 1


def test_late_quote_merges_two_sessions(spark, tmp_path, settings):
    sessions = ActivitySessions(spark, settings)
    counts = []
    for batch in (
        [make_quote_message(0, 0), make_quote_message(1, 1200)],
        [make_quote_message(2, 600)],
    ):
        append_rows(tmp_path, "topic_messages", batch)
        supervise_queries(sessions.start(MessageLog(str(tmp_path))))
        counts.append(sessions.read().count())
    assert counts == [2, 1]
    (merged,) = collect_rows(sessions.read())
    assert (merged["first_time"], merged["last_time"], merged["quotes"]) == (
        at(0),
        at(1200),
        3,
    )


@pytest.mark.parametrize("kind", [DistinctQuotes, LiveCandles])
def test_watermark_drops_late_quotes(spark, tmp_path, settings, kind):
    pipeline = kind(spark, replace(settings, lateness_seconds=1000))
    for batch in (
        [make_quote_message(0, 9000)],
        [make_quote_message(1, 0), make_quote_message(2, 8500)],
    ):
        append_rows(tmp_path, "topic_messages", batch)
        supervise_queries(pipeline.start(MessageLog(str(tmp_path))))
    assert pipeline.read().count() == 2


@pytest.mark.usefixtures("lasting_workspace")
def test_log_compaction_preserves_delivery_matches(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(DeliveryMatches, "FOLD_LOG_EVERY", 1)
    for _ in land_incrementally(awkward, tmp_path / "landed"):
        actual_df = jobs.stream_push_match(spark, str(tmp_path / "landed"))
    assert_same_rows(actual_df, run_duckdb_query(awkward, sql.DELIVERY_MATCHES))


def test_lateness_threshold_evicts_old_match_log_entries(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(DeliveryMatches, "FOLD_LOG_EVERY", 0)
    quotes = [
        {**make_quote_message(second, second), "logged_at": at(second)}
        for second in (0, 1, 701)
    ]
    folder = write_tables(tmp_path, topic_messages=quotes)
    requests_df = stream_table(spark, folder, "push_requests")
    matches = DeliveryMatches(
        spark, replace(settings, lateness_seconds=100), requests_df
    )
    supervise_queries(matches.start(MessageLog(folder)))
    retained_rows = spark.read.parquet(
        settings.output("delivery_log/days/*/layer=whole")
    ).collect()
    assert sorted(row.msg_offset for row in retained_rows) == [1, 701]
    assert matches.read().count() == 3


def test_missing_source_fails_on_startup(spark, tmp_path, settings):
    with pytest.raises(FileNotFoundError, match="topic_messages"):
        start_archive(spark, MessageLog(str(tmp_path)), FINANCIAL, settings)


def test_missing_topic_stops_already_started_queries(spark, tmp_path, settings):
    topics = TopicFolders(str(tmp_path / "topics"))
    topics.create(spark, [FINANCIAL.topic])
    with pytest.raises(FileNotFoundError, match=CRYPTO.topic):
        run_consumer(
            spark, topics, DryRunReceiver(), replace(settings, interval_seconds=1)
        )
    assert spark.streams.active == []


def test_failed_query_stops_other_queries(spark, awkward, settings):
    def fail_batch(_batch_df, _batch_id):
        raise OSError("disk full")

    interval_settings = replace(settings, interval_seconds=1)
    source = MessageLog(awkward)
    queries = [
        start_archive(spark, source, FINANCIAL, interval_settings),
        start_foreach_batch(
            source.stream(spark), interval_settings, "failing", fail_batch
        ),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        supervise_queries(queries)
    assert spark.streams.active == []


def test_missing_checkpoint_raises_to_prevent_data_loss(
    spark, awkward, tmp_path, settings
):
    run_archiver(spark, MessageLog(awkward), settings)
    new_settings = replace(settings, checkpoint_root=str(tmp_path / "elsewhere"))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        run_archiver(spark, MessageLog(awkward), new_settings)
