"""Each job against its reference SQL on the stored tables (sf0.01 and the odd-rows folder)."""

from __future__ import annotations

import os

import pytest

from quotestream.plans import averages, ingest, market, messages, streams, warehouse
from tests.conftest import compare_with_sql

CASES = [
    (averages.avg_by_asset, averages.MEANS_BY_ASSET_FROM_TICKS_SQL),
    (averages.avg_by_asset_history, averages.MEANS_BY_ASSET_FROM_HISTORY_SQL),
    (averages.avg_low_high, averages.LOW_HIGH_MEANS_SQL),
    (averages.avg_low_high_by_asset, averages.LOW_HIGH_MEANS_BY_ASSET_SQL),
    (averages.cast_tick_metrics, averages.TICK_METRICS_SQL),
    (averages.tick_cast_rejects, averages.TICK_TEXT_REJECTS_SQL),
    (market.snapshot_quotes, market.SNAPSHOT_QUOTES_SQL),
    (market.current_snapshot, market.CURRENT_SNAPSHOT_SQL),
    (market.latest_update, market.LATEST_UPDATE_SQL),
    (market.select_quote, market.SELECT_QUOTE_SQL),
    (market.top_ranked, market.TOP_RANKED_SQL),
    (market.sort_quotes, market.SORT_QUOTES_SQL),
    (market.page_quotes, market.PAGE_QUOTES_SQL),
    (market.search_quotes, market.SEARCH_ALL_SQL),
    (market.latest_snapshot, market.LATEST_SNAPSHOT_SQL),
    (market.hourly_series, market.HOURLY_SERIES_SQL),
    (ingest.scan_responses, ingest.SCAN_RESPONSES_SQL),
    (ingest.normalize_quotes, ingest.NORMALIZE_QUOTES_SQL),
    (ingest.validate_quotes, ingest.VALIDATE_QUOTES_SQL),
    (ingest.rejected_quotes, ingest.REJECTED_QUOTES_SQL),
    (ingest.poll_position, ingest.POLL_POSITION_SQL),
    (ingest.quotes_as_events, ingest.QUOTES_AS_EVENTS_SQL),
    (ingest.top_by_market_cap, ingest.TOP_BY_MARKET_CAP_SQL),
    (ingest.poll_counts, ingest.POLL_COUNTS_SQL),
    (ingest.daily_poll_summary, ingest.DAILY_POLL_SUMMARY_SQL),
    (ingest.repeated_poll_elements, ingest.REPEATED_POLL_ELEMENTS_SQL),
    (messages.decode_averages, messages.DECODE_AVERAGES_SQL),
    (messages.relay_rejects, messages.RELAY_REJECTS_SQL),
    (messages.compact_averages_topic, messages.COMPACT_TOPIC_SQL),
    (messages.feed_report, messages.FEED_REPORT_SQL),
    (messages.average_report, messages.AVERAGE_REPORT_SQL),
    (streams.updates_per_file, streams.UPDATES_PER_FILE_SQL),
    (streams.tick_lateness, streams.TICK_LATENESS_SQL),
    (streams.averages_changelog, streams.AVERAGES_CHANGELOG_SQL),
    (warehouse.orphan_history_rows, warehouse.ORPHAN_HISTORY_ROWS_SQL),
    (warehouse.orphan_ticks, warehouse.ORPHAN_TICKS_SQL),
    (warehouse.repeated_quotes, warehouse.REPEATED_QUOTES_SQL),
    (warehouse.extract_history, warehouse.EXTRACT_HISTORY_SQL),
    (warehouse.commit_polls, warehouse.COMMIT_POLLS_SQL),
    (ingest.conform_history, ingest.CONFORM_HISTORY_SQL),
    (ingest.publish_quotes, ingest.PUBLISH_QUOTES_SQL),
    (messages.relay_events, messages.RELAY_EVENTS_SQL),
    (messages.encode_averages, messages.ENCODE_AVERAGES_SQL),
    (market.market_report, market.MARKET_REPORT_SQL),
    (market.market_table_view, market.MARKET_TABLE_VIEW_SQL),
    (market.market_table_from_history, market.MARKET_TABLE_FROM_HISTORY_SQL),
    (market.series_report, market.SERIES_REPORT_SQL),
    (market.price_chart_view, market.PRICE_CHART_VIEW_SQL),
    (streams.latest_events, messages.LATEST_EVENTS_SQL),
    (streams.live_feed_job, messages.LIVE_FEED_SQL),
    (streams.history_averages_to_topic, streams.HISTORY_MEANS_AS_MESSAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    compare_with_sql(job(spark, folder), folder, sql)
