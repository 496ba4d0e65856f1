"""Streaming jobs that read the stored tables as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import session
from quotestream.operators import changelog as C
from quotestream.plans import averages
from quotestream.operators import reports as R
from quotestream.plans.warehouse import export_history
from quotestream.schemas import APPENDED_HISTORY
from quotestream.sources import tables
from quotestream.streaming.averages import AveragesService
from quotestream.streaming.feed import LiveFeed, message_stream
from quotestream.streaming.ingest import poll_stream, run_poll_ingest


def updates_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets and rows per landed tick file, in landing order."""
    session.prepare(spark)
    return C.updates_per_file(tables.price_ticks(spark, tables_dir))


def tick_lateness(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Per landed tick file: unreadable times, rows late by more than ``hours``, largest lag."""
    session.prepare(spark)
    return C.tick_lateness(tables.price_ticks(spark, tables_dir), hours)


def averages_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-file changelog of the running means, planned as a batch job."""
    session.prepare(spark)
    return C.averages_changelog(tables.price_ticks(spark, tables_dir))


def _feed(spark: SparkSession, tables_dir: str, n: int = 100) -> LiveFeed:
    session.prepare(spark)
    feed = LiveFeed(spark, session.work_dir(spark, "live_feed"), n)
    feed.run(message_stream(spark, *tables.stream_location(spark, tables_dir, "avg_messages")))
    return feed


def latest_events(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The newest n relayed events, consumed from the averages topic as a stream."""
    feed = _feed(spark, tables_dir, n).feed()
    return feed.select("place", "topic", "partition", "offset", *[c for c in feed.columns if c.startswith(("cryptocurrency_id", "avg_"))])


def live_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's live feed: newest 100 relayed events, formatted."""
    feed = _feed(spark, tables_dir).feed()
    return R.feed_report(feed).drop("topic", "partition", "offset")


def history_averages_to_topic(spark: SparkSession, tables_dir: str, runs: int = 1) -> DataFrame:
    """Export history as Avro tick files in ``runs`` incremental runs, stream them
    into running means and publish; returns the topic's latest value per key."""
    session.prepare(spark)
    history = tables.price_history(spark, tables_dir)
    work = session.work_dir(spark, "history_to_topic")
    export = os.path.join(work, "export")
    if runs > 1:
        bounds = history.agg(F.min("id"), F.max("id")).first()
        lo, hi = bounds[0], bounds[1]
        for i in range(1, runs):
            export_history(spark, history, export, upto_id=lo + (hi - lo) * i // runs)
    export_history(spark, history, export)
    service = AveragesService(spark, os.path.join(export, "ticks"), os.path.join(work, "service"), files_per_batch=None)
    service.run(every=None, sinks=("topic",))
    return service.topic_latest()


def ingest_polls_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed polls ingested continuously; returns every history row the store committed."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    store_root = session.work_dir(spark, "poll_ingest_store")
    store = run_poll_ingest(
        spark,
        poll_stream(spark, *tables.stream_location(spark, tables_dir, "coin_polls")),
        tables.assets(spark, tables_dir),
        tables.price_history(spark, tables_dir),
        store_root,
    )
    history = store.read("history")
    if history is None:
        return spark.createDataFrame([], APPENDED_HISTORY)
    return history


# Reference SQL (DuckDB) for the per-file changelog, over the stored tables.

_TYPED_TICKS = f"""(SELECT t.*, f.batch_id FROM ({averages.TICK_EXACT_SQL}) t
  JOIN (SELECT file_name, CAST(row_number() OVER (ORDER BY landed_at, file_name) - 1 AS BIGINT) AS batch_id
        FROM (SELECT file_name, min(landed_at) AS landed_at FROM price_ticks GROUP BY file_name)) f
  USING (file_name))"""

UPDATES_PER_FILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY landed_at, file_name) - 1 AS BIGINT) AS batch_id, file_name,
  CAST(n_assets AS BIGINT) AS n_assets, CAST(n_rows AS BIGINT) AS n_rows
FROM (SELECT file_name, min(landed_at) AS landed_at,
        count(DISTINCT cryptocurrency_id) + max(CASE WHEN cryptocurrency_id IS NULL THEN 1 ELSE 0 END) AS n_assets,
        count(*) AS n_rows
      FROM price_ticks GROUP BY file_name)
"""

# Brute force: every (batch, asset) of that batch against all rows of the asset up to it.
AVERAGES_CHANGELOG_SQL = f"""
SELECT k.batch_id, k.cryptocurrency_id, {averages.means_sql("t.")}
FROM (SELECT DISTINCT batch_id, cryptocurrency_id FROM {_TYPED_TICKS}) k
JOIN {_TYPED_TICKS} t ON t.cryptocurrency_id IS NOT DISTINCT FROM k.cryptocurrency_id AND t.batch_id <= k.batch_id
GROUP BY k.batch_id, k.cryptocurrency_id
"""

LATEST_PER_KEY_AVERAGES_SQL = f"""
SELECT CAST(cryptocurrency_id AS VARCHAR) AS key,
  CAST(json_object('cryptocurrency_id', cryptocurrency_id, 'avg_price', avg_price,
    'avg_market_cap', avg_market_cap, 'avg_market_cap_rank', avg_market_cap_rank,
    'avg_total_volume', avg_total_volume, 'avg_high_24h', avg_high_24h, 'avg_low_24h', avg_low_24h,
    'avg_price_change_pct', avg_price_change_pct, 'avg_market_cap_change_pct', avg_market_cap_change_pct)
    AS VARCHAR) AS value
FROM ({averages.MEANS_BY_ASSET_FROM_TICKS_SQL}) a
"""

HISTORY_MEANS_AS_MESSAGES_SQL = f"""
SELECT CAST(cryptocurrency_id AS VARCHAR) AS key,
  CAST(json_object('cryptocurrency_id', cryptocurrency_id, 'avg_price', avg_price,
    'avg_market_cap', avg_market_cap, 'avg_market_cap_rank', avg_market_cap_rank,
    'avg_total_volume', avg_total_volume, 'avg_high_24h', avg_high_24h, 'avg_low_24h', avg_low_24h,
    'avg_price_change_pct', avg_price_change_pct, 'avg_market_cap_change_pct', avg_market_cap_change_pct)
    AS VARCHAR) AS value
FROM ({averages.MEANS_BY_ASSET_FROM_HISTORY_SQL}) a
"""

TICK_LATENESS_SQL = r"""
SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_rows,
  count(*) FILTER (WHERE t IS NULL) AS n_unreadable,
  count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(t)) / 3.6e9 > 24) AS n_late,
  max((epoch_us(landed_at) - epoch_us(t)) / 3.6e9) AS max_lag_hours
FROM (SELECT file_name, landed_at,
        CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
             THEN CAST(TRY_CAST(trim(timestamp) AS TIMESTAMPTZ) AS TIMESTAMP) END AS t
      FROM price_ticks) x
GROUP BY file_name
"""

PUBLISH_AVERAGES_SQL = f"""
SELECT batch_id, 'cal_avg_crypto_currency' AS topic, CAST(cryptocurrency_id AS VARCHAR) AS key,
  CAST(json_object('cryptocurrency_id', cryptocurrency_id, 'avg_price', avg_price,
    'avg_market_cap', avg_market_cap, 'avg_market_cap_rank', avg_market_cap_rank,
    'avg_total_volume', avg_total_volume, 'avg_high_24h', avg_high_24h, 'avg_low_24h', avg_low_24h,
    'avg_price_change_pct', avg_price_change_pct, 'avg_market_cap_change_pct', avg_market_cap_change_pct)
    AS VARCHAR) AS value
FROM ({AVERAGES_CHANGELOG_SQL}) c
"""

REPORT_BATCHES_SQL = f"""
SELECT batch_id, cryptocurrency_id, count(*) OVER (PARTITION BY batch_id) AS n_assets,
  '$' || format('{{:,.2f}}', avg_price) AS price,
  '$' || format('{{:,.0f}}', avg_market_cap) AS market_cap,
  format('{{:.1f}}', avg_market_cap_rank) AS rank,
  '$' || format('{{:,.0f}}', avg_total_volume) AS volume,
  '$' || format('{{:,.2f}}', avg_high_24h) AS high,
  '$' || format('{{:,.2f}}', avg_low_24h) AS low,
  format('{{:.2f}}', avg_price_change_pct) || '%' AS price_change,
  format('{{:.2f}}', avg_market_cap_change_pct) || '%' AS market_cap_change
FROM ({AVERAGES_CHANGELOG_SQL}) c
"""
