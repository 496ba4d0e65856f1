"""Market analysis over stored history, polls and published means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import session
from quotestream.operators import audit, correlations, daily, gaps
from quotestream.plans import averages, ingest, messages
from quotestream.sources import tables
from quotestream.sources.candles import CandleStore


def daily_candles(spark: SparkSession, tables_dir: str, store_dir: str | None = None, runs: int = 3) -> DataFrame:
    """The table of daily candles per asset after all new history is taken, in ``runs`` steps by id.

    With ``store_dir`` the table is kept there, and a later call takes only what is
    new. A first load in steps loses one step at most if it is stopped.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    history = tables.price_history(spark, tables_dir)
    store = CandleStore(spark, store_dir or session.work_dir(spark, "candles"))
    last = store.last_id()
    new = history if last is None else history.where(F.col("id") > last)
    low, high = new.agg(F.min("id"), F.max("id")).first()
    for step in range(1, runs + 1 if high is not None else 1):
        store.update(history, low + (high - low) * step // runs)
    return store.table()


def market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total market cap and volume of each day, and the leading asset's share."""
    session.prepare(spark)
    return daily.market_totals(tables.price_history(spark, tables_dir), tables.assets(spark, tables_dir))


def asset_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volatility of each asset's daily returns and its deepest fall from a peak."""
    session.prepare(spark)
    return daily.asset_risk(tables.price_history(spark, tables_dir), tables.assets(spark, tables_dir))


def return_correlations(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Correlation of the daily returns of each pair of assets."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    returns = daily.daily_returns(tables.price_history(spark, tables_dir), tables.assets(spark, tables_dir))
    return correlations.return_correlations(returns, min_days)


def asset_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin, the stretches of polls in which it was missing."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    return gaps.asset_price_gaps(ingest.normalized(tables.coin_polls(spark, tables_dir)))


def audit_averages(spark: SparkSession, tables_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Which published means are missing, unexpected or wrong against the tick files."""
    fresh = averages.avg_by_asset(spark, tables_dir)
    return audit.audit_averages(fresh, messages.compact_averages_topic(spark, tables_dir), tolerance)


# Reference SQL (DuckDB) for the jobs above, over the stored tables.

DAILY_CANDLES_SQL = """
SELECT cryptocurrency_id, CAST(timestamp AS DATE) AS day,
  arg_min(price, (timestamp, id)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (timestamp, id)) AS close,
  arg_max(market_cap, (timestamp, id)) AS market_cap, arg_max(total_volume, (timestamp, id)) AS total_volume, count(*) AS quotes
FROM price_history GROUP BY ALL
"""

_DAILY_CLOSES_SQL = """
SELECT cryptocurrency_id AS a, CAST(timestamp AS DATE) AS day, arg_max(market_cap, (timestamp, id)) AS cap
FROM price_history WHERE cryptocurrency_id IN (SELECT id FROM cryptocurrencies) GROUP BY ALL
"""

_DAILY_RETURNS_SQL = f"""
SELECT x.a, x.day, CAST(x.cap AS DOUBLE) / y.cap - 1 AS r
FROM ({_DAILY_CLOSES_SQL}) x JOIN ({_DAILY_CLOSES_SQL}) y ON x.a = y.a AND x.day = y.day + 1 AND y.cap > 0
"""

MARKET_TOTALS_SQL = """
WITH known AS (SELECT * FROM price_history WHERE cryptocurrency_id IN (SELECT id FROM cryptocurrencies)),
days AS (SELECT DISTINCT CAST(timestamp AS DATE) AS day FROM known),
shown AS (
  SELECT d.day, h.cryptocurrency_id AS a, arg_max(h.market_cap, (h.timestamp, h.id)) AS cap, arg_max(h.total_volume, (h.timestamp, h.id)) AS volume
  FROM days d JOIN known h ON CAST(h.timestamp AS DATE) <= d.day GROUP BY ALL)
SELECT day, count(*) AS assets, CAST(sum(cap) AS DECIMAL(38,0)) AS total_market_cap, CAST(sum(volume) AS DECIMAL(38,0)) AS total_volume,
  arg_max(a, (cap, -a)) AS leader_id, CAST(max(cap) AS DOUBLE) / nullif(CAST(sum(cap) AS DOUBLE), 0) AS leader_share
FROM shown GROUP BY day
"""

ASSET_RISK_SQL = f"""
WITH falls AS (
  SELECT a, max(CASE WHEN peak > 0 THEN 1 - CAST(cap AS DOUBLE) / peak END) AS fall, count(*) AS days
  FROM (SELECT *, max(cap) OVER (PARTITION BY a ORDER BY day) AS peak FROM ({_DAILY_CLOSES_SQL})) GROUP BY a)
SELECT a AS cryptocurrency_id, days, coalesce(n, 0) AS returns, volatility, fall AS max_drawdown
FROM falls LEFT JOIN (SELECT a, count(*) AS n, stddev_samp(r) AS volatility FROM ({_DAILY_RETURNS_SQL}) GROUP BY a) USING (a)
"""

RETURN_CORRELATIONS_SQL = f"""
WITH r AS ({_DAILY_RETURNS_SQL})
SELECT x.a AS asset_a, y.a AS asset_b, count(*) AS days,
  CASE WHEN min(x.r) < max(x.r) AND min(y.r) < max(y.r) THEN corr(x.r, y.r) END AS correlation
FROM r x JOIN r y ON x.day = y.day AND x.a < y.a GROUP BY ALL HAVING count(*) >= 3
"""

ASSET_PRICE_GAPS_SQL = f"""
WITH quotes AS (SELECT poll_id, coin_id FROM ({ingest.NORMALIZE_QUOTES_SQL})),
polls AS (
  SELECT poll_id, requested_at, row_number() OVER (ORDER BY requested_at, poll_id) AS n
  FROM coin_polls WHERE poll_id IN (SELECT poll_id FROM quotes)),
coins AS (SELECT coin_id, min(n) AS born FROM quotes JOIN polls USING (poll_id) WHERE coin_id IS NOT NULL GROUP BY coin_id),
missing AS (
  SELECT coin_id, n, poll_id, n - row_number() OVER (PARTITION BY coin_id ORDER BY n) AS run
  FROM coins JOIN polls ON n > born WHERE (coin_id, poll_id) NOT IN (SELECT (coin_id, poll_id) FROM quotes WHERE coin_id IS NOT NULL)),
runs AS (
  SELECT coin_id, arg_min(poll_id, n) AS first_missed_poll, arg_max(poll_id, n) AS last_missed_poll, count(*) AS missed_polls, min(n) - 1 AS b, max(n) + 1 AS e
  FROM missing GROUP BY coin_id, run)
SELECT coin_id, first_missed_poll, last_missed_poll, missed_polls, p.requested_at AS last_seen_at, q.requested_at AS next_seen_at
FROM runs JOIN polls p ON p.n = b LEFT JOIN polls q ON q.n = e
"""
