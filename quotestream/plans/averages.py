"""Batch per-asset and global means over the tick export and the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream import session
from quotestream.operators import aggregates
from quotestream.sources import tables

# DuckDB reading of one decimal text column under the plain-decimal rule.
_NUM = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') THEN CAST(trim({c}, ' \t\n\r\f') AS DOUBLE) END"

TICK_RECORDS_SQL = """
SELECT id, cryptocurrency_id, price, market_cap, market_cap_rank, total_volume, high_24h, low_24h,
  price_change_percentage_24h, market_cap_change_percentage_24h, timestamp
FROM price_ticks
"""

TICK_METRICS_SQL = f"""
SELECT id, cryptocurrency_id,
  {_NUM.format(c='price')} AS price,
  market_cap, market_cap_rank, total_volume,
  {_NUM.format(c='high_24h')} AS high_24h,
  {_NUM.format(c='low_24h')} AS low_24h,
  {_NUM.format(c='price_change_percentage_24h')} AS price_change_percentage_24h,
  {_NUM.format(c='market_cap_change_percentage_24h')} AS market_cap_change_percentage_24h,
  timestamp, file_name, landed_at
FROM price_ticks
"""

# DuckDB reading of one decimal text column as an exact DECIMAL(38,18).
_DEC = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') THEN CAST(trim({c}, ' \t\n\r\f') AS DECIMAL(38,18)) END"

TICK_EXACT_SQL = f"""
SELECT id, cryptocurrency_id,
  {_DEC.format(c='price')} AS price,
  market_cap, market_cap_rank, total_volume,
  {_DEC.format(c='high_24h')} AS high_24h,
  {_DEC.format(c='low_24h')} AS low_24h,
  {_DEC.format(c='price_change_percentage_24h')} AS price_change_percentage_24h,
  {_DEC.format(c='market_cap_change_percentage_24h')} AS market_cap_change_percentage_24h,
  timestamp, file_name, landed_at
FROM price_ticks
"""


def exact_mean_sql(d: str, whole: bool = False) -> str:
    """Mean of a DECIMAL(38,18) (or integer, ``whole``) column computed with integer arithmetic:
    the exact sum, the quotient rounded half away from zero at 18 decimals, then one rounding to double."""
    if whole:
        return f"CAST(sum(CAST({d} AS HUGEINT)) AS DOUBLE) / nullif(count({d}), 0)"
    units = f"CAST(replace(CAST({d} AS VARCHAR), '.', '') AS HUGEINT)"
    total, n = f"sum({units})", f"count({d})"
    quotient = f"sign({total}) * ((abs({total}) * 2 + {n}) // (2 * {n}))"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({quotient} AS VARCHAR) || 'e-18' AS DOUBLE) END"


def means_sql(prefix: str = "", decimals=True) -> str:
    d = (lambda c: f"CAST({prefix}{c} AS DECIMAL(38,18))") if decimals else (lambda c: f"{prefix}{c}")
    return f"""
  {exact_mean_sql(d('price'))} AS avg_price,
  {exact_mean_sql(prefix + 'market_cap', whole=True)} AS avg_market_cap,
  {exact_mean_sql(prefix + 'market_cap_rank', whole=True)} AS avg_market_cap_rank,
  {exact_mean_sql(prefix + 'total_volume', whole=True)} AS avg_total_volume,
  {exact_mean_sql(d('high_24h'))} AS avg_high_24h,
  {exact_mean_sql(d('low_24h'))} AS avg_low_24h,
  {exact_mean_sql(d('price_change_percentage_24h'))} AS avg_price_change_pct,
  {exact_mean_sql(d('market_cap_change_percentage_24h'))} AS avg_market_cap_change_pct"""


MEANS_BY_ASSET_FROM_TICKS_SQL = f"""
SELECT cryptocurrency_id, {means_sql()}
FROM ({TICK_EXACT_SQL}) t
GROUP BY cryptocurrency_id
"""

MEANS_BY_ASSET_FROM_HISTORY_SQL = f"""
SELECT cryptocurrency_id, {means_sql()}
FROM price_history
GROUP BY cryptocurrency_id
"""

LOW_HIGH_MEANS_SQL = f"""
SELECT {exact_mean_sql('low_24h')} AS avg_low_24h, {exact_mean_sql('high_24h')} AS avg_high_24h
FROM ({TICK_EXACT_SQL}) t
"""

LOW_HIGH_MEANS_BY_ASSET_SQL = f"""
SELECT cryptocurrency_id, {exact_mean_sql('low_24h')} AS avg_low_24h, {exact_mean_sql('high_24h')} AS avg_high_24h
FROM ({TICK_EXACT_SQL}) t
GROUP BY cryptocurrency_id
"""

TICK_TEXT_REJECTS_SQL = """
SELECT id, file_name, column_name, raw_text FROM (
  UNPIVOT (SELECT id, file_name, price, high_24h, low_24h,
                  price_change_percentage_24h, market_cap_change_percentage_24h
           FROM price_ticks)
  ON price, high_24h, low_24h, price_change_percentage_24h, market_cap_change_percentage_24h
  INTO NAME column_name VALUE raw_text)
WHERE NOT regexp_full_match(raw_text, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
"""


def _typed_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return aggregates.cast_tick_metrics(tables.price_ticks(spark, tables_dir))


def _exact_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return aggregates.exact_tick_metrics(tables.price_ticks(spark, tables_dir))


def avg_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time per-asset means over the tick export (the flagship report)."""
    return aggregates.avg_by_asset(_exact_ticks(spark, tables_dir))


def avg_by_asset_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset means over the typed history; decimals are averaged exactly."""
    session.prepare(spark)
    return aggregates.avg_by_asset(tables.price_history(spark, tables_dir))


def avg_low_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global means of the 24-hour low and high over all ticks."""
    return aggregates.avg_low_high(_exact_ticks(spark, tables_dir))


def avg_low_high_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of the 24-hour low and high per asset over all ticks."""
    return aggregates.avg_low_high_by_asset(_exact_ticks(spark, tables_dir))


def cast_tick_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick export with its decimal text columns read as doubles."""
    return _typed_ticks(spark, tables_dir)


def tick_cast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null decimal text of the tick export that is not a number."""
    session.prepare(spark)
    return aggregates.tick_cast_rejects(tables.price_ticks(spark, tables_dir))
