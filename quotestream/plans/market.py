"""Dashboard views over snapshot documents and over stored history."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import session
from quotestream.operators import market as V
from quotestream.operators.numbering import global_row_number
from quotestream.operators import reports as R
from quotestream.schemas import QUOTE_FIELDS
from quotestream.sources import snapshots as S
from quotestream.sources import tables


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return S.with_document_time(tables.dashboard_snapshots(spark, tables_dir))


def snapshot_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot document unnested to one row per coin."""
    session.prepare(spark)
    return S.snapshot_quotes(tables.dashboard_snapshots(spark, tables_dir))


def current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coins of the newest snapshot document."""
    docs = _docs(spark, tables_dir)
    return V.current_snapshot(snapshot_quotes(spark, tables_dir), docs)


def latest_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-water mark of snapshot document time."""
    return V.latest_update(_docs(spark, tables_dir))


def search_quotes(spark: SparkSession, tables_dir: str, text: str = "") -> DataFrame:
    """Snapshot quotes whose displayed text contains the search text."""
    return V.search_quotes(snapshot_quotes(spark, tables_dir), text).select("snapshot_id", "pos")


def select_quote(spark: SparkSession, tables_dir: str, symbol: str = "BTC") -> DataFrame:
    """The coin to chart in each snapshot."""
    return V.select_quote(snapshot_quotes(spark, tables_dir), symbol)


def top_ranked(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best-ranked coins of each snapshot."""
    return V.top_ranked(snapshot_quotes(spark, tables_dir), k)


def sort_quotes(spark: SparkSession, tables_dir: str, keys=V.DEFAULT_SORT) -> DataFrame:
    """Place of each quote within its snapshot under the given sort keys."""
    return V.sort_quotes(snapshot_quotes(spark, tables_dir), keys).select("snapshot_id", "pos", "place")


def page_quotes(
    spark: SparkSession, tables_dir: str, text: str = "", keys=V.DEFAULT_SORT, page: int = 0, size: int = 25
) -> DataFrame:
    """One page of every snapshot's table after search and sort."""
    paged = V.page_quotes(snapshot_quotes(spark, tables_dir), text, keys, page, size)
    return paged.select("snapshot_id", "pos", "row_in_page", "page_count")


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market table text of every snapshot quote."""
    return R.market_report(snapshot_quotes(spark, tables_dir))


def market_table_view(
    spark: SparkSession, tables_dir: str, text: str = "", keys=V.DEFAULT_SORT, page: int = 0, size: int = 25
) -> DataFrame:
    """The current snapshot searched, sorted, paged and formatted."""
    current = current_snapshot(spark, tables_dir)
    paged = V.page_quotes(current, text, keys, page, size)
    report = R.market_report(paged, keys=("row_in_page", "page_count"))
    return report


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored quote of every known asset."""
    session.prepare(spark)
    return V.latest_snapshot(tables.price_history(spark, tables_dir), tables.assets(spark, tables_dir))


def _latest_history_time(history: DataFrame):
    return history.agg(F.max("timestamp")).first()[0]


def hourly_series(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """Hourly price and market cap per asset for the hours ending at as_of."""
    session.prepare(spark)
    history = tables.price_history(spark, tables_dir)
    if as_of is None:
        as_of = _latest_history_time(history)
    return V.hourly_series(history, as_of, hours)


def series_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Chart text of every hourly point."""
    series = hourly_series(spark, tables_dir, as_of)
    return R.series_report(series).select("cryptocurrency_id", "hour_start", "label", "epoch_ms", "axis", "tooltip")


def market_table_from_history(spark: SparkSession, tables_dir: str, document_dir: str | None = None) -> DataFrame:
    """The market table built from stored history, also written as a snapshot document.

    The document goes to the new folder ``document_dir``, or to one under the checkpoint folder.
    """
    snap = latest_snapshot(spark, tables_dir)
    order = [F.col("market_cap_rank").asc_nulls_last(), F.col("cryptocurrency_id").asc()]
    placed = global_row_number(snap, order, "place").withColumn("place", F.col("place").cast("int")).checkpoint()
    write_snapshot_document(placed, document_dir or session.work_dir(spark, "snapshot_document"))
    report = R.market_report(placed.withColumnRenamed("cryptocurrency_id", "cid"), keys=("cid", "place"))
    return report.withColumnRenamed("cid", "cryptocurrency_id")


def write_snapshot_document(placed: DataFrame, path: str) -> None:
    """Write the dashboard's snapshot document: one JSON object with ``last_updated`` and ``coins`` in rank order.

    The coins are written one after the other into one line, so no task holds the
    whole document however large the market is.
    """
    doc_time = placed.agg(F.max("last_updated")).first()[0]
    coin = F.to_json(F.struct(*QUOTE_FIELDS), {"ignoreNullFields": "false"})
    lines = placed.select("place", F.concat(F.when(F.col("place") > 1, ",").otherwise(""), coin).alias("line"))
    head = f'{{"snapshot_id":0,"last_updated":{json.dumps(doc_time)},"coins":['
    ends = placed.sparkSession.createDataFrame([(0, head), (2**31 - 1, "]}")], "place int, line string")
    lines.union(ends).coalesce(1).sortWithinPartitions("place").select("line").write.mode("errorifexists").option("lineSep", " ").text(path)


def price_chart_view(spark: SparkSession, tables_dir: str, symbol: str = "BTC", as_of=None) -> DataFrame:
    """The chart of the coin picked in the current snapshot: 24 hourly points, formatted."""
    current = current_snapshot(spark, tables_dir)
    picked = V.select_quote(current, symbol).select("symbol")
    asset = tables.assets(spark, tables_dir).join(F.broadcast(picked), "symbol", "left_semi").select("id")
    history = tables.price_history(spark, tables_dir)
    if as_of is None:
        as_of = _latest_history_time(history)
    chosen = history.join(F.broadcast(asset.withColumnRenamed("id", "cryptocurrency_id")), "cryptocurrency_id", "left_semi")
    series = V.hourly_series(chosen, as_of)
    return R.series_report(series).select(
        "hour_start", "label", "epoch_ms", "price", "market_cap", "axis", "tooltip"
    ).orderBy("hour_start")


# Reference SQL (DuckDB) for the snapshot views, over the stored tables.

SNAPSHOT_QUOTES_SQL = r"""
SELECT snapshot_id,
  CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
         THEN try_strptime(last_updated, '%Y-%m-%dT%H:%M:%SZ')
       WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') END AS snapshot_at,
  CAST(i - 1 AS INT) AS pos,
  c.name, c.symbol, c.price, c.market_cap, c.market_cap_rank, c.total_volume, c.high_24h, c.low_24h,
  c.price_change_percentage_24h, c.market_cap_change_percentage_24h, c.last_updated
FROM (SELECT snapshot_id, last_updated, unnest(coins) AS c, generate_subscripts(coins, 1) AS i
      FROM dashboard_snapshots)
WHERE c IS NOT NULL
"""

CURRENT_SNAPSHOT_SQL = f"""
WITH q AS ({SNAPSHOT_QUOTES_SQL}),
docs AS (SELECT snapshot_id,
  CASE WHEN regexp_full_match(last_updated, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
         THEN try_strptime(last_updated, '%Y-%m-%dT%H:%M:%SZ')
       WHEN regexp_full_match(last_updated, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
         THEN try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') END AS t
  FROM dashboard_snapshots),
cur AS (SELECT snapshot_id FROM docs ORDER BY t DESC NULLS LAST, snapshot_id DESC LIMIT 1)
SELECT q.* FROM q WHERE snapshot_id IN (SELECT snapshot_id FROM cur)
"""

LATEST_UPDATE_SQL = r"""
SELECT max(CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
         THEN try_strptime(last_updated, '%Y-%m-%dT%H:%M:%SZ')
       WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(last_updated, '%Y-%m-%d %H:%M:%S') END) AS last_updated
FROM dashboard_snapshots
"""

SELECT_QUOTE_SQL = f"""
SELECT snapshot_id, pos, symbol, matched FROM (
  SELECT snapshot_id, pos, symbol, coalesce(symbol = 'BTC', false) AS matched,
         row_number() OVER (PARTITION BY snapshot_id
                            ORDER BY CASE WHEN symbol = 'BTC' THEN 0 ELSE 1 END, pos) AS rn
  FROM ({SNAPSHOT_QUOTES_SQL}) q)
WHERE rn = 1
"""

TOP_RANKED_SQL = f"""
SELECT snapshot_id, CAST(place AS INT) AS place, pos, name, symbol, market_cap_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY coalesce(market_cap_rank, 0), pos) AS place
  FROM ({SNAPSHOT_QUOTES_SQL}) q)
WHERE place <= 5
"""

SORT_QUOTES_SQL = f"""
SELECT snapshot_id, pos,
  CAST(row_number() OVER (PARTITION BY snapshot_id ORDER BY market_cap_rank ASC NULLS LAST, pos) AS INT) AS place
FROM ({SNAPSHOT_QUOTES_SQL}) q
"""

PAGE_QUOTES_SQL = f"""
SELECT snapshot_id, pos, CAST(place AS INT) AS row_in_page, CAST(ceil(n / 25.0) AS INT) AS page_count FROM (
  SELECT snapshot_id, pos,
    row_number() OVER (PARTITION BY snapshot_id ORDER BY market_cap_rank ASC NULLS LAST, pos) AS place,
    count(*) OVER (PARTITION BY snapshot_id) AS n
  FROM ({SNAPSHOT_QUOTES_SQL}) q)
WHERE place <= 25
"""

SEARCH_ALL_SQL = f"SELECT snapshot_id, pos FROM ({SNAPSHOT_QUOTES_SQL}) q"

LATEST_SNAPSHOT_SQL = """
SELECT h.cryptocurrency_id, a.name, a.symbol,
  CAST(h.price AS DOUBLE) AS price, CAST(h.market_cap AS DOUBLE) AS market_cap,
  CAST(h.market_cap_rank AS DOUBLE) AS market_cap_rank, CAST(h.total_volume AS DOUBLE) AS total_volume,
  CAST(h.high_24h AS DOUBLE) AS high_24h, CAST(h.low_24h AS DOUBLE) AS low_24h,
  CAST(h.price_change_percentage_24h AS DOUBLE) AS price_change_percentage_24h,
  CAST(h.market_cap_change_percentage_24h AS DOUBLE) AS market_cap_change_percentage_24h,
  strftime(h.timestamp, '%Y-%m-%d %H:%M:%S') AS last_updated, h.id AS history_id
FROM (SELECT *, row_number() OVER (PARTITION BY cryptocurrency_id ORDER BY timestamp DESC, id DESC) AS rn
      FROM price_history) h
JOIN cryptocurrencies a ON a.id = h.cryptocurrency_id
WHERE h.rn = 1
"""

# Brute force: for every asset and hour, the latest qualifying row by a correlated lookup.
HOURLY_SERIES_SQL = """
WITH p AS (SELECT max(timestamp) AS as_of FROM price_history),
hours AS (SELECT date_trunc('hour', as_of) - to_hours(23 - i) AS h, as_of FROM p, range(24) t(i)),
ids AS (SELECT DISTINCT cryptocurrency_id FROM price_history)
SELECT ids.cryptocurrency_id, CAST(hours.h AS TIMESTAMP) AS hour_start,
  (SELECT CAST(x.price AS DOUBLE) FROM price_history x
    WHERE x.cryptocurrency_id = ids.cryptocurrency_id AND x.timestamp < hours.h + INTERVAL 1 HOUR
      AND x.timestamp <= hours.as_of ORDER BY x.timestamp DESC, x.id DESC LIMIT 1) AS price,
  (SELECT CAST(x.market_cap AS DOUBLE) FROM price_history x
    WHERE x.cryptocurrency_id = ids.cryptocurrency_id AND x.timestamp < hours.h + INTERVAL 1 HOUR
      AND x.timestamp <= hours.as_of ORDER BY x.timestamp DESC, x.id DESC LIMIT 1) AS market_cap
FROM ids, hours
"""


def _shortest_decimal(x: str) -> str:
    """The shortest decimal spelling of a double, as an exact decimal."""
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"


def _sql_dollars(x: str, decimals: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-$' ELSE '$' END) || "
        f"CASE WHEN {decimals} = 6 THEN format('{{:,.6f}}', round({_shortest_decimal(f'abs({x})')}, 6)) "
        f"ELSE format('{{:,.2f}}', round({_shortest_decimal(f'abs({x})')}, 2)) END END"
    )


def _sql_compact(x: str, decimals: int) -> str:
    units = [(1, ""), (1e3, "K"), (1e6, "M"), (1e9, "B"), (1e12, "T")]
    cases = []
    for u, s in units:
        r = f"round({_shortest_decimal(f'(abs({x}) / {u})')}, {decimals})"
        fmt = "{:,." + str(decimals) + "f}" if s == "T" else "{:." + str(decimals) + "f}"
        body = f"format('{fmt}', {r}) || '{s}'"
        cases.append(body if s == "T" else f"WHEN {r} < 1000 THEN {body}")
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-$' ELSE '$' END) || "
        f"CASE {' '.join(cases[:-1])} ELSE {cases[-1]} END END"
    )


def _sql_change(x: str) -> str:
    exact = f"CAST(CAST(round(CAST(printf('%.25f', abs({x})) AS DECIMAL(38,25)), 2) AS DECIMAL(38,2)) AS VARCHAR)"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} >= 0 THEN '+' ELSE '-' END) || {exact} || '%' END"


def _sql_market_columns() -> str:
    return f"""
  CASE WHEN market_cap_rank = trunc(market_cap_rank) THEN CAST(CAST(market_cap_rank AS BIGINT) AS VARCHAR)
       ELSE CAST(market_cap_rank AS VARCHAR) END AS rank,
  name || ' (' || symbol || ')' AS label,
  {_sql_dollars('price', 'CASE WHEN price < 1 THEN 6 ELSE 2 END')} AS price,
  {_sql_change('price_change_percentage_24h')} AS change,
  CASE WHEN price_change_percentage_24h >= 0 THEN 'up' WHEN price_change_percentage_24h < 0 THEN 'down' END AS direction,
  {_sql_compact('market_cap', 2)} AS market_cap,
  {_sql_compact('total_volume', 2)} AS volume,
  {_sql_dollars('high_24h', 'CASE WHEN high_24h < 1 THEN 6 ELSE 2 END')} AS high,
  {_sql_dollars('low_24h', 'CASE WHEN low_24h < 1 THEN 6 ELSE 2 END')} AS low"""


MARKET_REPORT_SQL = f"SELECT snapshot_id, pos, {_sql_market_columns()} FROM ({SNAPSHOT_QUOTES_SQL}) q"

MARKET_TABLE_VIEW_SQL = f"""
SELECT CAST(place AS INT) AS row_in_page, CAST(ceil(n / 25.0) AS INT) AS page_count, {_sql_market_columns()}
FROM (SELECT *, row_number() OVER (ORDER BY market_cap_rank ASC NULLS LAST, pos) AS place, count(*) OVER () AS n
      FROM ({CURRENT_SNAPSHOT_SQL}) c) q
WHERE place <= 25
"""

MARKET_TABLE_FROM_HISTORY_SQL = f"""
SELECT cryptocurrency_id, CAST(row_number() OVER (ORDER BY market_cap_rank ASC NULLS LAST, cryptocurrency_id) AS INT) AS place,
  {_sql_market_columns()}
FROM ({LATEST_SNAPSHOT_SQL}) s
"""

_SERIES_COLUMNS = f"""
  CAST(hour(hour_start) AS VARCHAR) || ':00' AS label,
  epoch_ms(hour_start) AS epoch_ms,
  {_sql_compact('price', 0)} AS axis,
  CASE WHEN price IS NULL THEN NULL ELSE (CASE WHEN price < 0 THEN '-$' ELSE '$' END)
       || format('{{:,.2f}}', round({_shortest_decimal('abs(price)')}, 2)) END AS tooltip"""

SERIES_REPORT_SQL = f"SELECT cryptocurrency_id, hour_start, {_SERIES_COLUMNS} FROM ({HOURLY_SERIES_SQL}) s"

PRICE_CHART_VIEW_SQL = f"""
WITH pick AS ({SELECT_QUOTE_SQL.replace(SNAPSHOT_QUOTES_SQL, CURRENT_SNAPSHOT_SQL)}),
asset AS (SELECT id FROM cryptocurrencies WHERE symbol IN (SELECT symbol FROM pick))
SELECT hour_start, {_SERIES_COLUMNS.split(',', 2)[0]}, epoch_ms(hour_start) AS epoch_ms, price, market_cap,
  {_sql_compact('price', 0)} AS axis,
  CASE WHEN price IS NULL THEN NULL ELSE (CASE WHEN price < 0 THEN '-$' ELSE '$' END)
       || format('{{:,.2f}}', round({_shortest_decimal('abs(price)')}, 2)) END AS tooltip
FROM ({HOURLY_SERIES_SQL}) s WHERE cryptocurrency_id IN (SELECT id FROM asset)
"""
