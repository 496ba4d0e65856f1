"""Daily figures from stored quotes: market totals, returns and the risk of single assets.

A day is a UTC day of the quote's own time. Each asset's quotes are first reduced
to the last one of each day, on the map side too, so an asset with a third of all
rows goes on with one row a day like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSET = "cryptocurrency_id"


def daily_closes(history: DataFrame, assets: DataFrame) -> DataFrame:
    """The last quote (by time, then id) of every known asset and day: market_cap and total_volume."""
    last = F.max(F.struct("timestamp", "id", "market_cap", "total_volume"))
    closes = (
        history.where("timestamp is not null")
        .groupBy(ASSET, F.to_date("timestamp").alias("day"))
        .agg(last.alias("last"))
        .select(ASSET, "day", "last.market_cap", "last.total_volume")
    )
    return closes.join(assets.select(F.col("id").alias(ASSET)), ASSET, "left_semi")


# Days as numbers from 0 for every date Spark knows; all of them are under 2 ** _DAY_BITS.
_DAY_BITS, _DAY_SHIFT = 22, 719_528


def _day_number(day: Column) -> Column:
    return F.unix_date(day) + _DAY_SHIFT


def _validity_blocks(start: Column, end: Column) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... days (level, block) that make up the days start to end - 1."""

    def of_level(level: Column) -> Column:
        size = F.expr("1L").cast("long") * F.pow(F.lit(2), level).cast("long")
        first, beyond = F.ceil(start / size).cast("long"), F.floor(end / size).cast("long")
        odd = F.when((first < beyond) & (first % 2 == 1), F.struct(level.alias("level"), first.alias("block")))
        last = F.when((first < beyond) & (beyond % 2 == 1), F.struct(level.alias("level"), (beyond - 1).alias("block")))
        return F.array(odd, last)

    levels = F.sequence(F.lit(0), F.floor(F.log2(end - start)).cast("int"))
    return F.array_compact(F.flatten(F.transform(levels, of_level)))


def market_totals(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Per day with quotes: assets quoted so far, the sums of their newest market caps and volumes, and the leader.

    A quote stays valid until the asset's next one. The sums grow by each day's
    changes. For the leader, the time in which a market cap is valid is cut into
    aligned blocks of 1, 2, 4, ... days; the greatest cap of each block is kept, and
    a day looks at the few blocks that hold it. So no asset needs a row for a day
    without a quote. Equal caps go to the smallest id.
    """
    by_asset = Window.partitionBy(ASSET).orderBy("day")
    closes = daily_closes(history, assets)

    def change(c: str) -> Column:
        return F.col(c).cast("decimal(20,0)") - F.coalesce(F.lag(c).over(by_asset), F.lit(0)).cast("decimal(20,0)")

    valid = closes.select(
        ASSET, "day", "market_cap",
        change("market_cap").alias("cap_change"),
        change("total_volume").alias("volume_change"),
        F.lag("day").over(by_asset).isNull().cast("long").alias("new"),
        _day_number(F.col("day")).alias("start"),
        F.coalesce(_day_number(F.lead("day").over(by_asset)), F.lit(2**_DAY_BITS)).alias("end"),
    )
    changes = valid.groupBy("day").agg(
        F.sum("new").alias("new"), F.sum("cap_change").alias("cap_change"), F.sum("volume_change").alias("volume_change")
    )
    # One row a day: few enough for one task however many quotes there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        "day",
        F.sum("new").over(so_far).alias("assets"),
        F.sum("cap_change").over(so_far).cast("decimal(38,0)").alias("total_market_cap"),
        F.sum("volume_change").over(so_far).cast("decimal(38,0)").alias("total_volume"),
    )
    blocks = valid.select(ASSET, "market_cap", F.inline(_validity_blocks(F.col("start"), F.col("end"))))
    greatest = blocks.groupBy("level", "block").agg(F.max(F.struct("market_cap", (-F.col(ASSET)).alias("minus_id"))).alias("top"))
    level = F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS))).alias("level")
    places = changes.select("day", level).withColumn(
        "block", F.floor(_day_number(F.col("day")) / F.pow(F.lit(2), F.col("level"))).cast("long")
    )
    leaders = places.join(greatest, ["level", "block"]).groupBy("day").agg(F.max("top").alias("top"))
    return totals.join(leaders, "day").select(
        *totals.columns,
        (-F.col("top.minus_id")).alias("leader_id"),
        F.try_divide(F.col("top.market_cap").cast("double"), F.col("total_market_cap").cast("double")).alias("leader_share"),
    )


def _with_returns(closes: DataFrame) -> DataFrame:
    """``change``: the close over that of the calendar day before, minus 1, if both are there and the earlier is above 0."""
    by_asset = Window.partitionBy(ASSET).orderBy("day")
    before, day_before = F.lag("market_cap").over(by_asset), F.lag("day").over(by_asset)
    change = F.col("market_cap").cast("double") / before.cast("double") - 1
    return closes.withColumn("change", F.when((F.date_diff("day", day_before) == 1) & (before > 0), change))


def daily_returns(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Rows (cryptocurrency_id, day, change) of all days with a return."""
    return _with_returns(daily_closes(history, assets)).where("change is not null").select(ASSET, "day", "change")


def asset_risk(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Per known asset with quotes: days and returns counted, volatility of the returns, and the deepest fall from a peak.

    Market cap stands for price, which is stored with two decimals only. Days
    before the first market cap above 0 have no peak and don't count for the fall.
    """
    closes = _with_returns(daily_closes(history, assets))
    so_far = Window.partitionBy(ASSET).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("market_cap").over(so_far)
    fall = F.when(peak > 0, 1 - F.col("market_cap").cast("double") / peak.cast("double"))
    return closes.withColumn("fall", fall).groupBy(ASSET).agg(
        F.count("*").alias("days"),
        F.count("change").alias("returns"),
        F.stddev_samp("change").alias("volatility"),
        F.max("fall").alias("max_drawdown"),
    )
