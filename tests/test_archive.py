"""Tests for the table contents produced by archive maintenance jobs."""

import math
from datetime import UTC, date, datetime

import pytest

from quotemill.plans.archive.backfill import backfill, open_backfilled_archive
from quotemill.plans.archive.compaction import compact, deduplicate_archive
from quotemill.plans.archive.retention import RetainedArchive
from quotemill.plans.archive.sql import EXPIRED_DAY_SUMMARIES
from quotemill.plans.providers.bars import open_daily_bar_table, upsert_daily_bars
from quotemill.plans.providers.sql import DAILY_BARS
from quotemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    read_rows,
    run_duckdb_query,
    collect_rows,
    table,
)

CUTOFF = datetime(2024, 2, 19, tzinfo=UTC)


def test_backfill_preserves_existing_rows_and_continues_sequence(
    spark, awkward, tmp_path
):
    existing_rows = read_rows(awkward, "quote_archive")
    target_table = open_backfilled_archive(spark, str(tmp_path))
    archive_df = read_table(spark, awkward, "quote_archive")
    target_table.replace(archive_df.selectExpr("*", "bigint(NULL) AS copies"))
    backfill(target_table, read_table(spark, awkward, "topic_messages"))

    assert_same_rows(
        target_table.read().where("copies IS NULL"), existing_rows, ignore=["copies"]
    )
    new_rows = collect_rows(target_table.read().where("copies IS NOT NULL"))
    new_seqs = {row["seq"] for row in new_rows}
    assert len(new_seqs) == len(new_rows) and min(new_seqs) > max(
        row["seq"] for row in existing_rows
    )
    assert any(row["high_price"] for row in new_rows) and any(
        row["change_24h"] for row in new_rows
    )


def test_deduplication_treats_signed_zeros_as_equal_and_preserves_sign(spark):
    rows = [
        {"seq": seq, "feed": "crypto", "price": zero, "volume": math.nan}
        for seq, zero in [(2, 0.0), (1, -0.0)]
    ]
    (retained_row,) = deduplicate_archive(table(spark, "quote_archive", rows)).collect()
    assert (retained_row.seq, math.copysign(1, retained_row.price)) == (1, -1)


def test_compaction_deduplicates_and_writes_one_file_per_small_partition(
    spark, awkward, tmp_path
):
    report = collect_rows(
        compact(read_table(spark, awkward, "quote_archive"), str(tmp_path / "once"))
    )
    files = list(tmp_path.glob("once/snapshots/*/feed=*/archive_day=*/*.parquet"))
    assert {row["files"] for row in report} == {1} and len(files) == len(report)

    compacted_df = spark.read.parquet(str(tmp_path / "once/snapshots/version=0")).drop(
        "archive_day"
    )
    assert deduplicate_archive(compacted_df).count() == sum(
        row["rows_after"] for row in report
    )


@pytest.mark.parametrize(
    "stopped_cutoff", [date(2024, 1, 1), date(2024, 2, 17), CUTOFF.date()]
)
def test_interrupted_expiry_does_not_lose_or_duplicate_summaries(
    spark, awkward, tmp_path, stopped_cutoff
):
    def fail_replace(*_):
        raise OSError("stopped")

    source_df = read_table(spark, awkward, "quote_archive")
    interrupted_archive = RetainedArchive(spark, str(tmp_path))
    interrupted_archive.quotes.replace = fail_replace
    with pytest.raises(OSError, match="stopped"):
        interrupted_archive.expire(stopped_cutoff, source_df)

    recovered_archive = RetainedArchive(spark, str(tmp_path))
    recovered_archive.expire(CUTOFF.date(), source_df)
    assert_same_rows(
        recovered_archive.summaries(), run_duckdb_query(awkward, EXPIRED_DAY_SUMMARIES)
    )
    rows = read_rows(awkward, "quote_archive")
    unexpired_rows = [row for row in rows if (row["event_time"] or CUTOFF) >= CUTOFF]
    assert_same_rows(recovered_archive.quotes.read(), unexpired_rows)


def test_bar_upsert_handles_overlapping_and_out_of_order_batches(
    spark, awkward, tmp_path
):
    bars_df = read_table(spark, awkward, "bar_history")
    target_table = open_daily_bar_table(spark, str(tmp_path))
    for batch_filter in (
        "cycle_id > 600",
        "cycle_id < 300",
        "cycle_id BETWEEN 200 AND 700",
    ):
        upsert_daily_bars(target_table, bars_df.where(batch_filter))
    assert_same_rows(target_table.read(), run_duckdb_query(awkward, DAILY_BARS))
