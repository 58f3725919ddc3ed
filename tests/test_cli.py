"""End-to-end tests for CLI commands, run in the order an operator would use them."""

from pathlib import Path

import pytest

from quotemill.cli import JOBS, LIVE_TABLES, main
from quotemill.plans.messages.sql import DECODED_MESSAGES, PUBLISHED_CYCLES
from quotemill.plans.providers.sql import LATEST_STOCK_QUOTES
from quotemill.plans.serving.sql import CHART_POINTS, STORED_RECORDS
from quotemill.plans.serving.store import read_export
from quotemill.sinks.receivers import DryRunReceiver
from quotemill.sources.tables import read_table
from tests.support import assert_same_rows, read_rows, run_duckdb_query


@pytest.fixture
def roots(tmp_path) -> list[str]:
    return [
        f"--output-root={tmp_path}/out",
        f"--checkpoint-root={tmp_path}/progress",
        "--once",
    ]


@pytest.fixture
def push_url(monkeypatch) -> str:
    """Replace the HTTP receiver with a dry-run receiver and return a dummy --push-url option."""
    monkeypatch.setattr("quotemill.cli.HttpReceiver", lambda _url: DryRunReceiver())
    return "--push-url=http://store.invalid/api/update"


def test_list_prints_job_names_and_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.split()[:3] == ["top_movers", "Each", "day's"] for line in lines)
    assert all(len(line.split()) > 3 for line in lines)


def test_catalogue_documents_every_job():
    catalogue = (Path(__file__).parents[1] / "JOBS.md").read_text()
    for name, job in JOBS.items():
        assert f"| `{name}` | {job.__doc__} |" in catalogue


def test_run_writes_job_output(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["run", "latest_stock_quote", "--tables", awkward, "--output", output_path],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_duckdb_query(awkward, LATEST_STOCK_QUOTES)
    )


def test_date_option_is_accepted_only_by_jobs_that_support_it(spark, awkward, tmp_path):
    options = [
        "--tables",
        awkward,
        "--output",
        str(tmp_path / "result"),
        "--date",
        "2024-02-05",
    ]
    main(["run", "archive_retention", *options], spark)
    (summary,) = spark.read.parquet(f"{tmp_path}/result").collect()
    assert summary.instrument == "once"
    with pytest.raises(SystemExit):
        main(["run", "top_movers", *options], spark)


def test_produce_then_consume_with_custom_topic_names(
    spark, awkward, tmp_path, roots, push_url
):
    topic_options = [
        f"--topic-root={tmp_path}/topics",
        "--financial-topic=shares",
        "--crypto-topic=coins",
    ]
    main(["produce", "--tables", awkward, *topic_options, *roots], spark)
    main(["consume", push_url, *topic_options, *roots], spark)

    assert any((tmp_path / "topics/shares").iterdir())
    published_topics = [
        row["topic"] for row in run_duckdb_query(awkward, PUBLISHED_CYCLES)
    ]
    for feed in ("financial", "crypto"):
        for output in ("data", "receipts"):
            output_df = spark.read.parquet(f"{tmp_path}/out/{feed}_{output}")
            assert output_df.count() == published_topics.count(f"{feed}_data")

    main(["retry", push_url, roots[0]], spark)
    retry_receipts_df = spark.read.parquet(f"{tmp_path}/out/retry_receipts/batches")
    assert (
        retry_receipts_df.count()
        == retry_receipts_df.where("instrument IS NULL OR price IS NULL").count()
        > 0
    )


def test_dry_run_uses_separate_output_and_checkpoint_directories(
    spark, awkward, tmp_path, roots
):
    main(["consume", "--dry-run", "--log", awkward, *roots], spark)
    for root in ("out", "progress"):
        assert [path.name for path in (tmp_path / root).iterdir()] == ["dry_run"]


@pytest.mark.usefixtures("small_blocks")
def test_consume_then_consolidate(spark, awkward, tmp_path, roots, push_url):
    main(["consume", push_url, "--log", awkward, *roots], spark)
    for _ in range(2):
        main(["consolidate", roots[0], "--tables", str(tmp_path)], spark)

    arrival_time_by_offset = {}
    max_time_by_partition = {}
    for row in sorted(
        read_rows(awkward, "topic_messages"), key=lambda row: row["msg_offset"]
    ):
        partition = (row["topic"], row["partition_no"])
        logged_at = row["logged_at"]
        arrival_time_by_offset[row["msg_offset"]] = max_time_by_partition[partition] = (
            max(max_time_by_partition.get(partition, logged_at), logged_at)
        )
    expected_rows = sorted(
        run_duckdb_query(awkward, DECODED_MESSAGES),
        key=lambda msg: (
            arrival_time_by_offset[msg["msg_offset"]],
            msg["topic"],
            msg["partition_no"],
            msg["msg_offset"],
        ),
    )
    for seq, row in enumerate(expected_rows, start=1):
        row |= {"seq": seq, "feed": row["topic"].removesuffix("_data")}
    archive_df = read_table(spark, str(tmp_path), "quote_archive")
    assert_same_rows(
        archive_df,
        [{name: row[name] for name in archive_df.columns} for row in expected_rows],
    )


def test_intake_then_report(spark, awkward, tmp_path, roots, capsys):
    main(["intake", "--tables", awkward, *roots], spark)
    for _ in range(2):
        main(["report", roots[0]], spark)
    expected_rows = run_duckdb_query(awkward, STORED_RECORDS)
    assert f"'stored': {len(expected_rows)}" in capsys.readouterr().out
    assert_same_rows(
        read_export(spark, f"{tmp_path}/out/export"),
        expected_rows,
        ignore=["json_line"],
    )


def test_live_report_also_runs_intake(spark, awkward, tmp_path, roots):
    main(["live-report", "--tables", awkward, *roots], spark)
    points_df = spark.read.parquet(f"{tmp_path}/out/price_report/batches").drop(
        "version", "run_no"
    )
    assert_same_rows(points_df, run_duckdb_query(awkward, CHART_POINTS))


def test_follow_populates_all_live_tables(spark, awkward, tmp_path, roots):
    main(["follow", *LIVE_TABLES, "--tables", awkward, "--log", awkward, *roots], spark)
    for table_cls in LIVE_TABLES.values():
        output_df = spark.read.parquet(
            f"{tmp_path}/out/{table_cls.NAME}", recursiveFileLookup=True
        )
        assert not output_df.isEmpty()
