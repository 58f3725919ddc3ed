"""Compare each SQL-expressible job with its reference SQL on sample, edge-case and empty tables."""

import pytest

from quotemill.models import jobs as models
from quotemill.models import sql as models_sql
from quotemill.plans.archive import jobs as archive
from quotemill.plans.archive import sql as archive_sql
from quotemill.plans.market import jobs as market
from quotemill.plans.market import sql as market_sql
from quotemill.plans.messages import jobs as messages
from quotemill.plans.messages import sql as messages_sql
from quotemill.plans.providers import jobs as providers
from quotemill.plans.providers import sql as providers_sql
from quotemill.plans.quality import jobs as quality
from quotemill.plans.quality import sql as quality_sql
from quotemill.plans.serving import jobs as serving
from quotemill.plans.serving import sql as serving_sql
from quotemill.streaming import jobs as streaming
from quotemill.streaming import sql as streaming_sql
from tests.support import assert_same_rows, physical_plan, run_duckdb_query

# (job, reference SQL, *ignored columns). Columns the SQL leaves unspecified are tested elsewhere.
JOB_SQL_CASES = [
    (providers.provider_failover, providers_sql.STOCK_QUOTES_WITH_FAILOVER),
    (providers.fallback_cycles, providers_sql.CYCLES_NEEDING_FALLBACK),
    (providers.fallback_quote, providers_sql.FALLBACK_QUOTES),
    (providers.crypto_quote, providers_sql.COIN_QUOTES),
    (providers.coin_dollar_prices, providers_sql.COIN_QUOTES_IN_USD),
    (providers.usable_responses, providers_sql.USABLE_RESPONSES),
    (providers.watchlist_filter, providers_sql.RETURNED_ENTRIES),
    (providers.watchlist_coverage, providers_sql.ENTRY_COVERAGE),
    (providers.stock_quote, providers_sql.PRIMARY_QUOTES),
    (providers.latest_bar, providers_sql.LATEST_BARS),
    (providers.previous_close, providers_sql.PREVIOUS_CLOSES),
    (providers.percentage_change, providers_sql.CHANGES_BY_PROVIDER),
    (providers.ingest_stamp, providers_sql.FETCH_TIMESTAMPS),
    (providers.latest_stock_quote, providers_sql.LATEST_STOCK_QUOTES),
    (providers.daily_bar_upsert, providers_sql.DAILY_BARS),
    (messages.topic_sink, messages_sql.PUBLISHED_CYCLES, "msg_value"),
    (messages.archive_republish, messages_sql.REPUBLISHED_ARCHIVE, "msg_value"),
    (messages.quote_coerce, messages_sql.DECODED_MESSAGES),
    (messages.decode_strict, messages_sql.FLOAT32_MESSAGES),
    (messages.message_quarantine, messages_sql.QUARANTINED_MESSAGES),
    (serving.feed_project, serving_sql.SERVED_RECORDS),
    (serving.envelope_validate, serving_sql.REQUEST_OUTCOMES),
    (serving.feed_scan, serving_sql.STORED_RECORDS),
    (serving.feed_export, serving_sql.STORED_RECORDS, "json_line"),
    (serving.price_label, serving_sql.PRICE_LABELS),
    (serving.price_report, serving_sql.CHART_POINTS),
    (serving.store_replay_dedupe, serving_sql.DEDUPLICATED_RECORDS),
    (serving.coin_id_repair, serving_sql.RECOVERED_COIN_NAMES),
    (serving.push_reconciliation, serving_sql.RECONCILED_DAYS),
    (archive.archive_merge, archive_sql.BACKFILLED_QUOTES),
    (archive.archive_compaction, archive_sql.COMPACTED_PARTITIONS, "files"),
    (archive.archive_retention, archive_sql.EXPIRED_DAY_SUMMARIES),
    (archive.price_validity_history, archive_sql.PRICE_VERSIONS),
    (quality.provider_health, quality_sql.HOURLY_PROVIDER_HEALTH),
    (quality.primary_outages, quality_sql.OUTAGES),
    (quality.provider_disagreement, quality_sql.PROVIDER_DIFFERENCES),
    (quality.poller_stalls, quality_sql.POLL_INTERVALS),
    (quality.decode_loss_audit, quality_sql.FLOAT32_LOSSES),
    (quality.payload_schema_drift, quality_sql.FIELD_TYPES),
    (quality.topic_partition_audit, quality_sql.PARTITION_LOADS),
    (quality.topic_silences, quality_sql.IDLE_PERIODS),
    (quality.archive_quality_profile, quality_sql.COLUMN_PROFILES),
    (quality.late_quotes, quality_sql.LATE_ARRIVALS),
    (quality.quote_gaps, quality_sql.HISTORY_GAPS),
    (quality.bad_ticks, quality_sql.PRICE_OUTLIERS),
    (quality.coin_change_check, quality_sql.CHECKED_COIN_CHANGES),
    (market.chart_series, market_sql.DAILY_ARRAYS),
    (market.chart_series_pages, market_sql.PAGED_ARRAYS),
    (market.ohlc_candles, market_sql.CANDLES),
    (market.price_grid_fill, market_sql.RESAMPLED_PRICES),
    (market.chart_downsample, market_sql.DOWNSAMPLED_QUOTES),
    (market.moving_average, market_sql.TRAILING_HOUR_STATS),
    (market.daily_volatility, market_sql.REALISED_VOLATILITY),
    (market.max_drawdown, market_sql.MAX_DRAWDOWNS),
    (market.top_movers, market_sql.BIGGEST_MOVERS),
    (market.coin_dominance, market_sql.MARKET_SHARES),
    (market.daily_vwap, market_sql.VOLUME_WEIGHTED_PRICES),
    (market.stock_in_coin_terms, market_sql.STOCKS_IN_COIN),
    (market.market_beta, market_sql.BETAS),
    (market.price_trend_forecast, market_sql.GROWTH_TRENDS),
    (market.watchlist_board, market_sql.WATCHLIST_PRICES),
    (market.watchlist_performance, market_sql.WATCHLIST_INDEXES),
    (market.watchlist_value_at_risk, market_sql.VALUES_AT_RISK),
    (market.watchlist_correlations, market_sql.WATCHED_CORRELATIONS),
    (market.comovement_groups, market_sql.CORRELATED_GROUPS),
    (streaming.topic_source, streaming_sql.RAW_FEED_MESSAGES),
    (streaming.stream_ingest, messages_sql.PUBLISHED_CYCLES, "msg_value"),
    (streaming.financial_archive, streaming_sql.FINANCIAL_ARCHIVE),
    (streaming.crypto_archive, streaming_sql.CRYPTO_ARCHIVE),
    (streaming.parquet_archive, messages_sql.DECODED_MESSAGES),
    (streaming.checkpoint_resume, streaming_sql.ARCHIVE_BY_RUN),
    (streaming.archive_consolidate, streaming_sql.APPENDED_HISTORY, "seq"),
    (streaming.stream_report, streaming_sql.CHART_POINTS_BY_RUN),
    (streaming.push_sink, streaming_sql.DRY_RUN_RECEIPTS, "envelope"),
    (streaming.push_retry, streaming_sql.RETRY_RECEIPTS),
    (streaming.stream_fanout, streaming_sql.SINK_TOTALS),
    (streaming.store_append, serving_sql.STORED_RECORDS, "payload"),
    (streaming.responses_to_report, streaming_sql.INSTRUMENT_REPORT),
    (streaming.batch_count, streaming_sql.TOPIC_TOTALS, "batches", "largest_batch"),
    (streaming.stream_feed_health, streaming_sql.HEALTH_WINDOWS),
    (streaming.stream_candles, streaming_sql.FIVE_MINUTE_CANDLES),
    (streaming.stream_dedupe, streaming_sql.DISTINCT_QUOTES),
    (streaming.stream_activity_sessions, streaming_sql.ACTIVITY_SESSIONS),
    (streaming.latest_quote_upsert, streaming_sql.LATEST_QUOTES),
    (streaming.stream_price_alerts, streaming_sql.PRICE_JUMPS),
    (streaming.stream_breakouts, streaming_sql.BREAKOUTS),
    (streaming.stream_push_match, streaming_sql.DELIVERY_MATCHES),
    (models.next_move_classifier, models_sql.HELD_OUT_NEXT_MOVES, "probability_up"),
    (models.failover_risk, models_sql.HELD_OUT_CYCLES, "probability"),
    (models.volatility_forecast, models_sql.HELD_OUT_TYPICAL_MOVES, "predicted"),
    (models.instrument_clusters, models_sql.MOVE_PROFILES, "cluster_no"),
]


@pytest.mark.parametrize("case", JOB_SQL_CASES, ids=lambda case: case[0].__name__)
def test_job_matches_reference_sql(spark, folder, case):
    job, sql, *ignored_columns = case
    result_df = job(spark, folder)
    plan = physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert_same_rows(result_df, run_duckdb_query(folder, sql), ignore=ignored_columns)
