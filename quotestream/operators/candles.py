"""Daily price candles that can be put together from any parts of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["cryptocurrency_id", "day"]
#: The quote that opens or closes the day, with what decides which one it is.
_OPENING = ("opened_at", "opened_id", "open")
_CLOSING = ("closed_at", "closed_id", "close", "market_cap", "total_volume")


def quotes_as_candles(history: DataFrame) -> DataFrame:
    """Each stored quote as a candle of its own; quotes without a time have no day and stay out."""
    return history.where("timestamp is not null").select(
        "cryptocurrency_id",
        F.to_date("timestamp").alias("day"),
        *(F.col(c).alias(name) for at in ("opened", "closed") for c, name in (("timestamp", f"{at}_at"), ("id", f"{at}_id"))),
        *(F.col("price").alias(c) for c in ("open", "high", "low", "close")),
        "market_cap",
        "total_volume",
        F.lit(1).cast("long").alias("quotes"),
    )


def merge_candles(parts: DataFrame) -> DataFrame:
    """One candle per asset and day from any number of partial ones, in any order."""
    merged = parts.groupBy(*KEYS).agg(
        F.min(F.struct(*_OPENING)).alias("first"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max(F.struct(*_CLOSING)).alias("last"), F.sum("quotes").alias("quotes"),
    )
    return merged.select(*KEYS, "first.*", "high", "low", "last.*", "quotes")


def candle_table(candles: DataFrame) -> DataFrame:
    """The columns for readers."""
    return candles.select(*KEYS, "open", "high", "low", "close", "market_cap", "total_volume", "quotes")
