"""Jobs over the averages topic log and the reports built from averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream import session
from quotestream.operators import messages as M
from quotestream.operators import reports as R
from quotestream.plans import averages
from quotestream.sources import tables
from quotestream.sources.topics import write_quarantine

RELAY_COLUMNS = ("topic", "partition", "offset", "accepted") + M.AVERAGE_FIELDS + ("out_value",)


def _relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return M.relay_events(tables.avg_messages(spark, tables_dir))


def encode_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-asset means of the tick export as keyed JSON messages."""
    return M.encode_averages(averages.avg_by_asset(spark, tables_dir))


def decode_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient decode of every averages topic record."""
    session.prepare(spark)
    return M.decode_averages(tables.avg_messages(spark, tables_dir))


def relay_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict relay decode of every record, re-encoded with explicit nulls."""
    return _relay(spark, tables_dir).select(*RELAY_COLUMNS)


def relay_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the relay refuses, written to a quarantine table and returned."""
    rejects = M.relay_rejects(_relay(spark, tables_dir))
    path = session.work_dir(spark, "relay_rejects")
    return write_quarantine(spark, rejects, path)


def compact_averages_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted value per key of the averages changelog."""
    return M.compact_topic(_relay(spark, tables_dir))


def feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live feed text of every accepted record."""
    return R.feed_report(M.relayed(_relay(spark, tables_dir)))


def average_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text of the per-asset means of the tick export."""
    return R.average_report(averages.avg_by_asset(spark, tables_dir))


# Reference SQL (DuckDB) for the message jobs, over the stored tables.

_FIELDS = M.AVERAGE_FIELDS
_MEANS = M.AVERAGE_FIELDS[1:]
_NUMBER_TEXT = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_PARSED = """(SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                       THEN CAST(value AS JSON) END AS v FROM avg_messages)"""


def _t(f: str) -> str:
    return f"json_type(v, '$.{f}')"


def _s(f: str) -> str:
    return f"(v->>'$.{f}')"


_NUM_KINDS = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"

DECODE_AVERAGES_SQL = f"""
SELECT topic, partition, "offset",
  CASE WHEN {_t('cryptocurrency_id')} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({_s('cryptocurrency_id')} AS INT) END
    AS cryptocurrency_id,
  {', '.join(f"CASE WHEN {_t(c)} IN {_NUM_KINDS} THEN CAST({_s(c)} AS DOUBLE) END AS {c}" for c in _MEANS)}
FROM {_PARSED} m
"""


def _strict(f: str) -> str:
    if f == "cryptocurrency_id":
        return (
            f"CASE WHEN {_t(f)} IN {_NUM_KINDS} THEN TRY_CAST(trunc(CAST({_s(f)} AS DOUBLE)) AS INT) "
            f"WHEN {_t(f)} = 'VARCHAR' AND regexp_full_match({_s(f)}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({_s(f)}) AS INT) END"
        )
    return (
        f"CASE WHEN {_t(f)} IN {_NUM_KINDS} THEN CAST({_s(f)} AS DOUBLE) "
        f"WHEN {_t(f)} = 'VARCHAR' AND regexp_full_match({_s(f)}, '{_NUMBER_TEXT}') "
        f"THEN CAST(trim({_s(f)}) AS DOUBLE) END"
    )


_KNOWN = ", ".join(f"'{c}'" for c in _FIELDS)
_REFUSED = " OR ".join(f"({_t(c)} IS NOT NULL AND {_t(c)} <> 'NULL' AND c_{c} IS NULL)" for c in _FIELDS)

RELAY_SQL = f"""
SELECT *, CASE WHEN value IS NULL THEN 'null value' WHEN v IS NULL THEN 'malformed'
               WHEN len(list_filter(json_keys(v), lambda k: k NOT IN ({_KNOWN}))) > 0 THEN 'unknown key'
               WHEN {_REFUSED} THEN 'bad value' END AS reason
FROM (SELECT *, {', '.join(f"{_strict(c)} AS c_{c}" for c in _FIELDS)} FROM {_PARSED} m) s
"""

RELAY_EVENTS_SQL = f"""
SELECT topic, partition, "offset", reason IS NULL AS accepted,
  {', '.join(f"CASE WHEN reason IS NULL THEN c_{c} END AS {c}" for c in _FIELDS)},
  CASE WHEN reason IS NULL THEN CAST(json_object({', '.join(f"'{c}', c_{c}" for c in _FIELDS)}) AS VARCHAR) END
    AS out_value
FROM ({RELAY_SQL}) r
"""

RELAY_REJECTS_SQL = f"""
SELECT topic, partition, "offset", key, value, reason FROM ({RELAY_SQL}) r WHERE reason IS NOT NULL
"""

COMPACT_TOPIC_SQL = f"""
SELECT key, topic, partition, "offset", {', '.join(f"c_{c} AS {c}" for c in _FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM ({RELAY_SQL}) r WHERE reason IS NULL AND key IS NOT NULL)
WHERE rn = 1
"""

LATEST_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS INT) AS place,
  topic, partition, "offset", {', '.join(f"c_{c} AS {c}" for c in _FIELDS)}
FROM ({RELAY_SQL}) r WHERE reason IS NULL
ORDER BY timestamp DESC, partition DESC, "offset" DESC LIMIT 100
"""


def _fixed_binary(x: str) -> str:
    """Two decimals, half away from zero on the exact binary value of a double
    (printf expands the double exactly; the decimal round is half away from zero)."""
    body = f"CAST(CAST(round(CAST(printf('%.25f', abs({x})) AS DECIMAL(38,25)), 2) AS DECIMAL(38,2)) AS VARCHAR)"
    return f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END || {body})"


def _short_usd(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN {x} >= 1e9 THEN '$' || {_fixed_binary(f'({x} / 1e9)')} || 'B' "
        f"WHEN {x} >= 1e6 THEN '$' || {_fixed_binary(f'({x} / 1e6)')} || 'M' "
        f"WHEN {x} >= 1e3 THEN '$' || {_fixed_binary(f'({x} / 1e3)')} || 'K' "
        f"ELSE '$' || {_fixed_binary(x)} END"
    )


def _feed_pct(x: str) -> str:
    return f"CASE WHEN {x} > 0 THEN '+' ELSE '' END || {_fixed_binary(x)} || '%'"


def _dir(x: str) -> str:
    return f"CASE WHEN {x} >= 0 THEN 'up' WHEN {x} < 0 THEN 'down' END"


FEED_REPORT_SQL = f"""
SELECT topic, partition, "offset", c_cryptocurrency_id AS cryptocurrency_id,
  {_short_usd('c_avg_price')} AS price, {_short_usd('c_avg_market_cap')} AS market_cap,
  {_short_usd('c_avg_total_volume')} AS volume, {_short_usd('c_avg_high_24h')} AS high,
  {_short_usd('c_avg_low_24h')} AS low,
  '#' || CAST(CAST(floor(c_avg_market_cap_rank + 0.5) AS BIGINT) AS VARCHAR) AS rank,
  {_feed_pct('c_avg_price_change_pct')} AS price_change,
  {_feed_pct('c_avg_market_cap_change_pct')} AS market_cap_change,
  {_dir('c_avg_price_change_pct')} AS price_direction,
  {_dir('c_avg_market_cap_change_pct')} AS market_cap_direction
FROM ({RELAY_SQL}) r WHERE reason IS NULL
"""

ENCODE_AVERAGES_SQL = f"""
SELECT CAST(cryptocurrency_id AS VARCHAR) AS key,
  CAST(json_object({', '.join(f"'{c}', {c}" for c in _FIELDS)}) AS VARCHAR) AS value
FROM ({averages.MEANS_BY_ASSET_FROM_TICKS_SQL}) a
"""

AVERAGE_REPORT_SQL = f"""
SELECT cryptocurrency_id,
  '$' || format('{{:,.2f}}', avg_price) AS price,
  '$' || format('{{:,.0f}}', avg_market_cap) AS market_cap,
  format('{{:.1f}}', avg_market_cap_rank) AS rank,
  '$' || format('{{:,.0f}}', avg_total_volume) AS volume,
  '$' || format('{{:,.2f}}', avg_high_24h) AS high,
  '$' || format('{{:,.2f}}', avg_low_24h) AS low,
  format('{{:.2f}}', avg_price_change_pct) || '%' AS price_change,
  format('{{:.2f}}', avg_market_cap_change_pct) || '%' AS market_cap_change
FROM ({averages.MEANS_BY_ASSET_FROM_TICKS_SQL}) a
"""

LIVE_FEED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS INT) AS place,
  c_cryptocurrency_id AS cryptocurrency_id,
  {_short_usd('c_avg_price')} AS price, {_short_usd('c_avg_market_cap')} AS market_cap,
  {_short_usd('c_avg_total_volume')} AS volume, {_short_usd('c_avg_high_24h')} AS high,
  {_short_usd('c_avg_low_24h')} AS low,
  '#' || CAST(CAST(floor(c_avg_market_cap_rank + 0.5) AS BIGINT) AS VARCHAR) AS rank,
  {_feed_pct('c_avg_price_change_pct')} AS price_change,
  {_feed_pct('c_avg_market_cap_change_pct')} AS market_cap_change,
  {_dir('c_avg_price_change_pct')} AS price_direction,
  {_dir('c_avg_market_cap_change_pct')} AS market_cap_direction
FROM ({RELAY_SQL}) r WHERE reason IS NULL
ORDER BY timestamp DESC, partition DESC, "offset" DESC LIMIT 100
"""
