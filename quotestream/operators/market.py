"""Market views: the current snapshot, search, sort, pages, chart choices and
the snapshot and hourly series derived from stored history.

Per-snapshot orderings use windows partitioned by snapshot, so each task holds
one snapshot (a few hundred coins) at most; per-asset picks use ``max_by`` /
``min_by`` partial aggregates so a hot asset is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions.text import plain_number

# Columns the market table displays and can search or sort on.
DISPLAYED_COLUMNS = (
    "market_cap_rank",
    "name",
    "price",
    "price_change_percentage_24h",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
)

DEFAULT_SORT = (("market_cap_rank", "asc"),)


def current_document(snapshots_with_time: DataFrame) -> DataFrame:
    """One-row frame with the id of the newest document (null times lose, ties to the larger id)."""
    order = F.struct(F.col("snapshot_at"), F.col("snapshot_id"))
    return snapshots_with_time.agg(F.max_by("snapshot_id", order).alias("snapshot_id")).where(
        F.col("snapshot_id").isNotNull()
    )


def current_snapshot(quotes: DataFrame, snapshots_with_time: DataFrame) -> DataFrame:
    """Quotes of the current document only; the one-row key side is broadcast."""
    current = current_document(snapshots_with_time)
    return quotes.join(F.broadcast(current), "snapshot_id", "left_semi")


def latest_update(snapshots_with_time: DataFrame) -> DataFrame:
    """High-water mark of document time over every document."""
    return snapshots_with_time.agg(F.max("snapshot_at").alias("last_updated"))


def display_text(c: str) -> Column:
    col = F.col(c)
    return col if c == "name" else plain_number(col)


def search_quotes(quotes: DataFrame, text: str = "", columns=DISPLAYED_COLUMNS) -> DataFrame:
    """Quotes where the lower-cased text occurs literally in any displayed column's text."""
    if text == "":
        return quotes
    needle = F.lower(F.lit(text))
    hit = F.lit(False)
    for c in columns:
        hit = hit | F.coalesce(F.lower(display_text(c)).contains(needle), F.lit(False))
    return quotes.where(hit)


def _sort_exprs(keys) -> list[Column]:
    out = []
    for c, d in keys:
        if c not in DISPLAYED_COLUMNS:
            raise ValueError(f"not a displayed column: {c}")
        col = F.lower(F.col(c)) if c == "name" else F.col(c)
        out.append(col.asc_nulls_last() if d.lower().startswith("asc") else col.desc_nulls_last())
    out.append(F.col("pos").asc())
    return out


def sort_quotes(quotes: DataFrame, keys=DEFAULT_SORT, part: str = "snapshot_id") -> DataFrame:
    """place = 1-based position within each snapshot under the given keys, ties to pos."""
    w = Window.partitionBy(part).orderBy(*_sort_exprs(keys))
    return quotes.withColumn("place", F.row_number().over(w).cast("int"))


def page_quotes(
    quotes: DataFrame,
    text: str = "",
    keys=DEFAULT_SORT,
    page: int = 0,
    size: int = 25,
    part: str = "snapshot_id",
) -> DataFrame:
    """One page per snapshot after search and sort, with row_in_page and page_count."""
    if size not in (10, 25, 50, 100):
        raise ValueError("page size must be 10, 25, 50 or 100")
    found = search_quotes(quotes, text)
    w = Window.partitionBy(part).orderBy(*_sort_exprs(keys))
    counted = found.select(
        "*",
        F.row_number().over(w).alias("_place"),
        F.count(F.lit(1)).over(Window.partitionBy(part)).alias("_n"),
    )
    lo, hi = page * size, (page + 1) * size
    return (
        counted.where((F.col("_place") > lo) & (F.col("_place") <= hi))
        .withColumn("row_in_page", (F.col("_place") - lo).cast("int"))
        .withColumn("page_count", F.ceil(F.col("_n") / size).cast("int"))
        .drop("_place", "_n")
    )


def select_quote(quotes: DataFrame, symbol: str = "BTC") -> DataFrame:
    """Per snapshot, the first quote with exactly that symbol, else the first quote."""
    hit = F.coalesce(F.col("symbol") == F.lit(symbol), F.lit(False))
    order = F.struct(F.when(hit, 0).otherwise(1), F.col("pos"))
    picked = quotes.groupBy("snapshot_id").agg(
        F.min_by(F.struct("pos", "symbol", hit.alias("matched")), order).alias("q")
    )
    return picked.select("snapshot_id", "q.pos", "q.symbol", "q.matched")


def top_ranked(quotes: DataFrame, k: int = 5) -> DataFrame:
    """The k best ranks of each snapshot (null rank as 0, ties to pos)."""
    w = Window.partitionBy("snapshot_id").orderBy(F.coalesce(F.col("market_cap_rank"), F.lit(0.0)), "pos")
    return (
        quotes.withColumn("place", F.row_number().over(w).cast("int"))
        .where(F.col("place") <= k)
        .select("snapshot_id", "place", "pos", "name", "symbol", "market_cap_rank")
    )


VALUE_COLUMNS = (
    "price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_percentage_24h",
    "market_cap_change_percentage_24h",
)


def latest_snapshot(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Newest history row of every known asset, with name and symbol, values as double."""
    row = F.struct(F.col("id").alias("history_id"), "timestamp", *VALUE_COLUMNS)
    newest = history.groupBy("cryptocurrency_id").agg(
        F.max_by(row, F.struct("timestamp", "id")).alias("r")
    )
    named = newest.join(
        assets.select(F.col("id").alias("cryptocurrency_id"), "name", "symbol"), "cryptocurrency_id"
    )
    return named.select(
        "cryptocurrency_id",
        "name",
        "symbol",
        *[F.col(f"r.{c}").cast("double").alias(c) for c in VALUE_COLUMNS],
        F.date_format(F.col("r.timestamp"), "yyyy-MM-dd HH:mm:ss").alias("last_updated"),
        F.col("r.history_id").alias("history_id"),
    )


def hourly_series(history: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Each asset's price and market cap at the end of each of ``hours`` hours ending at as_of.

    Rows are bucketed per asset into the window's hours (or a seed bucket for
    earlier rows) and reduced with ``max_by`` before any shuffle; each asset then
    carries at most hours+1 points, from which the hourly values are read with
    array functions, so no task ever holds an asset's full history.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    first_hour = F.date_trunc("hour", as_of_ts).cast("timestamp_ntz") - F.expr(f"INTERVAL {hours - 1} HOURS")
    ts = F.col("timestamp")
    offset = F.floor((F.unix_micros(ts.cast("timestamp")) - F.unix_micros(first_hour.cast("timestamp"))) / F.lit(3_600_000_000))
    bucket = F.when(ts > as_of_ts, F.lit(None)).when(ts < first_hour, F.lit(-1)).otherwise(offset)
    points = (
        history.select("cryptocurrency_id", "id", "timestamp", "price", "market_cap", bucket.cast("int").alias("bucket"))
        .groupBy("cryptocurrency_id", "bucket")
        .agg(
            F.max_by(
                F.struct(F.col("price").cast("double").alias("price"), F.col("market_cap").cast("double").alias("market_cap")),
                F.struct("timestamp", "id"),
            ).alias("v")
        )
    )
    per_asset = points.groupBy("cryptocurrency_id").agg(
        F.collect_list(F.when(F.col("bucket").isNotNull(), F.struct("bucket", "v"))).alias("pts")
    )
    grid = per_asset.select(
        "cryptocurrency_id", "pts", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("h")
    )
    # The point with the greatest bucket at or before this hour carries forward.
    best = F.array_max(F.filter("pts", lambda p: p["bucket"] <= F.col("h")))
    return grid.select(
        "cryptocurrency_id",
        (first_hour + F.make_interval(hours=F.col("h"))).cast("timestamp_ntz").alias("hour_start"),
        best["v"]["price"].alias("price"),
        best["v"]["market_cap"].alias("market_cap"),
    )
