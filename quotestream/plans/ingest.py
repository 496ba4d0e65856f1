"""Ingest jobs over landed market API responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotestream import session
from quotestream.operators import ingest as I
from quotestream.sources import responses, tables
from quotestream.sources.folders import write_new
from quotestream.sources.topics import write_kafka, write_quarantine, write_topic_batch
from quotestream.schemas import QUOTES_TOPIC


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.coin_polls(spark, tables_dir)


def normalized(polls: DataFrame) -> DataFrame:
    return I.normalize_quotes(responses.explode_responses(polls))


def scan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every good response body."""
    return responses.scan_responses(_polls(spark, tables_dir))


def repeated_poll_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements repeated inside one poll response, with the position of their first copy."""
    return responses.repeated_elements(_polls(spark, tables_dir))


def normalize_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response elements as 11-field quotes with coin_id and parse_error."""
    return normalized(_polls(spark, tables_dir)).select(*I.QUOTE_COLUMNS, "parse_error")


def validate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes whose nine essential fields are present."""
    return I.validate_quotes(normalized(_polls(spark, tables_dir))).select(*I.QUOTE_COLUMNS)


def rejected_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused elements with the reason, written to a quarantine table."""
    rejects = I.rejected_quotes(normalized(_polls(spark, tables_dir)))
    return write_quarantine(spark, rejects, session.work_dir(spark, "rejected_quotes"))


def conform_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes rounded to the stored types, with the first violation."""
    return I.conform_history(I.validate_quotes(normalized(_polls(spark, tables_dir))))


def _positioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.poll_position(I.validate_quotes(normalized(_polls(spark, tables_dir))))


def poll_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based position of each valid quote in its poll."""
    return _positioned(spark, tables_dir).select("poll_id", "pos", "position")


def quotes_as_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes relabelled as quote events keyed by symbol."""
    return I.quotes_as_events(_positioned(spark, tables_dir))


def publish_quotes(spark: SparkSession, tables_dir: str, servers: str | None = None) -> DataFrame:
    """Quote event messages, sent to the quote topic and returned as sent.

    With ``servers`` they go to Kafka through Spark's Kafka sink, otherwise to a file topic.
    """
    messages = I.quote_messages(I.quotes_as_events(_positioned(spark, tables_dir)))
    folder = session.work_dir(spark, "quote_topic")
    sent = os.path.join(folder, "sent")
    write_new(messages, sent)
    stored = spark.read.parquet(sent)
    if servers:
        write_kafka(stored, servers, QUOTES_TOPIC)
    else:
        write_topic_batch(stored.select("key", "value"), folder, QUOTES_TOPIC, 0)
    return stored


def top_by_market_cap(spark: SparkSession, tables_dir: str, n: int = 250) -> DataFrame:
    """The n largest market caps among each poll's valid quotes."""
    return I.top_by_market_cap(I.validate_quotes(normalized(_polls(spark, tables_dir))), n)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    elements = responses.explode_responses(_polls(spark, tables_dir), keep_empty=True)
    return I.poll_counts_in_one_pass(I.normalize_quotes(elements, keep=("requested_at", "http_status", "body_missing")))


def poll_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: fetched, valid and rejected counts and the outcome."""
    return _counts(spark, tables_dir).select("poll_id", "fetched", "valid", "rejected", "status")


def daily_poll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ingest health: polls by outcome and coins fetched, valid and rejected."""
    return I.daily_poll_summary(_counts(spark, tables_dir))


# Reference SQL (DuckDB) for the ingest stages, over the stored tables.

SCAN_RESPONSES_SQL = r"""
SELECT poll_id, CAST(i - 1 AS INT) AS pos, coalesce(CAST(e AS VARCHAR), 'null') AS coin
FROM (SELECT poll_id, unnest(CAST(b AS JSON[])) AS e, generate_subscripts(CAST(b AS JSON[]), 1) AS i
      FROM (SELECT poll_id, CAST(body AS JSON) AS b FROM coin_polls
            WHERE http_status BETWEEN 200 AND 299 AND json_valid(body))
      WHERE json_type(b) = 'ARRAY')
"""

_NUMBER_TEXT = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _sql_number(field: str) -> str:
    t = f"json_type(e, '$.{field}')"
    s = f"(e->>'$.{field}')"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({s} AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '\\s*') THEN 0.0 "
        f"WHEN regexp_full_match({s}, '{_NUMBER_TEXT}') THEN CAST(trim({s}) AS DOUBLE) END "
        f"WHEN {t} = 'NULL' THEN 0.0 END"
    )


_ISO = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?"

NORMALIZE_QUOTES_SQL = f"""
SELECT poll_id, pos,
  CASE WHEN json_type(e, '$.id') IS NOT NULL AND json_type(e, '$.id') <> 'NULL'
       THEN CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN e->>'$.id' ELSE CAST(e->'$.id' AS VARCHAR) END END AS coin_id,
  CASE WHEN json_type(e, '$.name') IS NOT NULL AND json_type(e, '$.name') <> 'NULL'
       THEN CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e->>'$.name' ELSE CAST(e->'$.name' AS VARCHAR) END END AS name,
  CASE WHEN json_type(e, '$.symbol') = 'VARCHAR' THEN upper(e->>'$.symbol') END AS symbol,
  {_sql_number('current_price')} AS price,
  {_sql_number('market_cap')} AS market_cap,
  {_sql_number('market_cap_rank')} AS market_cap_rank,
  {_sql_number('total_volume')} AS total_volume,
  {_sql_number('high_24h')} AS high_24h,
  {_sql_number('low_24h')} AS low_24h,
  {_sql_number('price_change_percentage_24h')} AS price_change_percentage_24h,
  {_sql_number('market_cap_change_percentage_24h')} AS market_cap_change_percentage_24h,
  strftime(CAST(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS last_updated,
  coalesce((json_type(e, '$.symbol') IS NOT NULL AND json_type(e, '$.symbol') NOT IN ('VARCHAR', 'NULL'))
    OR (json_type(e, '$.last_updated') IS NOT NULL AND json_type(e, '$.last_updated') <> 'NULL'
        AND NOT (json_type(e, '$.last_updated') = 'VARCHAR' AND e->>'$.last_updated' = '')
        AND t IS NULL), false) AS parse_error
FROM (SELECT poll_id, pos, CAST(coin AS JSON) AS e,
        CASE WHEN json_type(CAST(coin AS JSON), '$.last_updated') = 'VARCHAR'
              AND regexp_full_match(CAST(coin AS JSON)->>'$.last_updated', '{_ISO}')
             THEN TRY_CAST(CAST(coin AS JSON)->>'$.last_updated' AS TIMESTAMPTZ) END AS t
      FROM ({SCAN_RESPONSES_SQL}) s)
"""

_VALID = """NOT parse_error AND name IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL
  AND market_cap IS NOT NULL AND market_cap_rank IS NOT NULL AND total_volume IS NOT NULL
  AND high_24h IS NOT NULL AND low_24h IS NOT NULL AND last_updated IS NOT NULL
  AND name <> '' AND symbol <> ''"""

VALIDATE_QUOTES_SQL = f"""
SELECT poll_id, pos, coin_id, name, symbol, price, market_cap, market_cap_rank, total_volume, high_24h,
  low_24h, price_change_percentage_24h, market_cap_change_percentage_24h, last_updated
FROM ({NORMALIZE_QUOTES_SQL}) n WHERE {_VALID}
"""

REJECTED_QUOTES_SQL = f"""
SELECT poll_id, pos, coin_id, market_cap_rank,
  CASE WHEN parse_error THEN 'parse_error' ELSE 'missing_essential' END AS reason
FROM ({NORMALIZE_QUOTES_SQL}) n WHERE NOT ({_VALID})
"""

REPEATED_POLL_ELEMENTS_SQL = f"""
SELECT poll_id, pos, first_pos, coin FROM (
  SELECT poll_id, pos, coin, min(pos) OVER (PARTITION BY poll_id, CAST(CAST(coin AS JSON) AS VARCHAR)) AS first_pos
  FROM ({SCAN_RESPONSES_SQL}) s)
WHERE pos > first_pos
"""

POLL_POSITION_SQL = f"""
SELECT poll_id, pos, CAST(row_number() OVER (PARTITION BY poll_id ORDER BY pos) AS INT) AS position
FROM ({VALIDATE_QUOTES_SQL}) v
"""

QUOTES_AS_EVENTS_SQL = f"""
SELECT poll_id, pos, symbol AS key,
  CAST(row_number() OVER (PARTITION BY poll_id ORDER BY pos) AS INT) AS cryptocurrency_id,
  price AS avg_price, market_cap AS avg_market_cap, market_cap_rank AS avg_market_cap_rank,
  total_volume AS avg_total_volume, high_24h AS avg_high_24h, low_24h AS avg_low_24h,
  CASE WHEN price_change_percentage_24h IS NULL OR isnan(price_change_percentage_24h) THEN 0.0
       ELSE price_change_percentage_24h END AS avg_price_change_pct,
  CASE WHEN market_cap_change_percentage_24h IS NULL OR isnan(market_cap_change_percentage_24h) THEN 0.0
       ELSE market_cap_change_percentage_24h END AS avg_market_cap_change_pct
FROM ({VALIDATE_QUOTES_SQL}) v
"""

TOP_BY_MARKET_CAP_SQL = f"""
SELECT poll_id, pos, market_cap, CAST(place AS INT) AS place FROM (
  SELECT poll_id, pos, market_cap,
         row_number() OVER (PARTITION BY poll_id ORDER BY market_cap DESC, pos) AS place
  FROM ({VALIDATE_QUOTES_SQL}) v)
WHERE place <= 250
"""

POLL_COUNTS_SQL = f"""
SELECT p.poll_id, CAST(coalesce(c.fetched, 0) AS INT) AS fetched, CAST(coalesce(c.valid, 0) AS INT) AS valid,
  CAST(coalesce(c.fetched, 0) - coalesce(c.valid, 0) AS INT) AS rejected,
  CASE WHEN p.http_status IS NULL OR p.http_status NOT BETWEEN 200 AND 299 OR p.body IS NULL OR p.body = ''
         THEN 'fetch failed'
       WHEN coalesce(c.valid, 0) = 0 THEN 'no valid data' ELSE 'ok' END AS status
FROM coin_polls p
LEFT JOIN (SELECT poll_id, count(*) AS fetched, count(*) FILTER (WHERE {_VALID}) AS valid
           FROM ({NORMALIZE_QUOTES_SQL}) n GROUP BY poll_id) c ON c.poll_id = p.poll_id
"""

DAILY_POLL_SUMMARY_SQL = f"""
SELECT CAST(p.requested_at AS DATE) AS day, count(*) AS polls,
  count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'no valid data') AS no_valid,
  count(*) FILTER (WHERE status = 'fetch failed') AS failed,
  CAST(sum(fetched) AS BIGINT) AS fetched, CAST(sum(valid) AS BIGINT) AS valid,
  CAST(sum(rejected) AS BIGINT) AS rejected
FROM ({POLL_COUNTS_SQL}) c JOIN coin_polls p USING (poll_id)
GROUP BY 1
"""


def _sql_round(col: str, scale: int, to_type: str) -> str:
    """Half away from zero on the shortest spelling of the double, then an overflow-checked cast."""
    return f"TRY_CAST(round(TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,12)), {scale}) AS {to_type})"


_CONFORMED = {
    "price": _sql_round("price", 2, "DECIMAL(18,2)"),
    "market_cap": _sql_round("market_cap", 0, "BIGINT"),
    "market_cap_rank": _sql_round("market_cap_rank", 0, "INT"),
    "total_volume": _sql_round("total_volume", 0, "BIGINT"),
    "high_24h": _sql_round("high_24h", 2, "DECIMAL(18,2)"),
    "low_24h": _sql_round("low_24h", 2, "DECIMAL(18,2)"),
    "price_change_percentage_24h": _sql_round("price_change_percentage_24h", 5, "DECIMAL(10,5)"),
    "market_cap_change_percentage_24h": _sql_round("market_cap_change_percentage_24h", 5, "DECIMAL(10,5)"),
}

_FAILS = {"name": "length(name) > 100", "symbol": "length(symbol) > 20"}
_FAILS.update({c: f"(c_{c} IS NULL AND {c} IS NOT NULL)" for c in _CONFORMED})

CONFORM_HISTORY_SQL = f"""
SELECT poll_id, pos,
  CASE WHEN NOT ({_FAILS['name']}) THEN name END AS name,
  CASE WHEN NOT ({_FAILS['symbol']}) THEN symbol END AS symbol,
  {', '.join(f"c_{c} AS {c}" for c in _CONFORMED)},
  CAST(last_updated AS TIMESTAMP) AS timestamp,
  CASE {' '.join(f"WHEN {cond} THEN '{c}'" for c, cond in _FAILS.items())} END AS violation,
  NOT ({' OR '.join(_FAILS.values())}) AS ok
FROM (SELECT *, {', '.join(f"{expr} AS c_{c}" for c, expr in _CONFORMED.items())}
      FROM ({VALIDATE_QUOTES_SQL}) v) x
"""

PUBLISH_QUOTES_SQL = f"""
SELECT poll_id, pos, 'crypto_events' AS topic, key,
  CAST(json_object('cryptocurrency_id', cryptocurrency_id, 'avg_price', avg_price, 'avg_market_cap', avg_market_cap,
    'avg_market_cap_rank', avg_market_cap_rank, 'avg_total_volume', avg_total_volume, 'avg_high_24h', avg_high_24h,
    'avg_low_24h', avg_low_24h, 'avg_price_change_pct', avg_price_change_pct,
    'avg_market_cap_change_pct', avg_market_cap_change_pct) AS VARCHAR) AS value
FROM ({QUOTES_AS_EVENTS_SQL}) e
"""
