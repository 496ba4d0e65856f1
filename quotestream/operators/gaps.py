"""Stretches of polls in which an asset was missing from the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.operators.numbering import global_row_number


def asset_price_gaps(quotes: DataFrame) -> DataFrame:
    """One row per gap: an unbroken run of counted polls without an asset that an earlier one had.

    ``quotes`` has a row (poll_id, requested_at, coin_id) for each element of a
    response; polls without any don't count. Polls are numbered in order, and two
    appearances of a coin whose numbers aren't neighbours have a gap between them,
    so only appearances are looked at, never all coins in all polls.
    """
    seen = quotes.select("poll_id", "requested_at", "coin_id").distinct().checkpoint()
    polls = global_row_number(seen.select("poll_id", "requested_at").distinct(), ["requested_at", "poll_id"], "n").checkpoint()
    total = polls.count()
    by_coin = Window.partitionBy("coin_id").orderBy("n")
    appearances = seen.where("coin_id is not null").select("poll_id", "coin_id").join(polls, "poll_id")
    gaps = appearances.select(
        "coin_id",
        (F.col("n") + 1).alias("first"),
        (F.coalesce(F.lead("n").over(by_coin), F.lit(total + 1)) - 1).alias("last"),
        F.col("requested_at").alias("last_seen_at"),
        F.lead("requested_at").over(by_coin).alias("next_seen_at"),
    ).where("last >= first")
    begins = polls.select(F.col("n").alias("first"), F.col("poll_id").alias("first_missed_poll"))
    ends = polls.select(F.col("n").alias("last"), F.col("poll_id").alias("last_missed_poll"))
    return gaps.join(begins, "first").join(ends, "last").select(
        "coin_id", "first_missed_poll", "last_missed_poll",
        (F.col("last") - F.col("first") + 1).cast("long").alias("missed_polls"), "last_seen_at", "next_seen_at",
    )
