"""Landed market API responses: one stored row per poll, its body a JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions import json as J


def fetched_ok(polls: DataFrame) -> Column:
    """A poll whose request succeeded (HTTP 2xx)."""
    return F.col("http_status").between(200, 299)


def body_elements(polls: DataFrame) -> Column:
    """The body as an array of variants; null unless it is one complete JSON array."""
    v = F.when(fetched_ok(polls), J.parse(F.col("body")))
    return F.try_variant_get(v, "$", "array<variant>")


def explode_responses(polls: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per array element (``element`` variant, 0-based ``pos``).

    With ``keep_empty`` a poll without elements still yields one row whose pos
    is null, so per-poll counts can be taken in the same pass.
    """
    arr = body_elements(polls)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    cols = [c for c in ("poll_id", "requested_at", "http_status") if c in polls.columns]
    empty_body = F.col("body").isNull() | (F.col("body") == "")
    return polls.select(
        *cols, empty_body.alias("body_missing"), explode(arr).alias("pos", "element")
    ).withColumn("pos", F.col("pos").cast("int"))


def repeated_elements(polls: DataFrame) -> DataFrame:
    """Elements that repeat an earlier element of the same response (equal as parsed JSON).

    The variant's JSON text has its object keys sorted, so equal elements have
    equal text; a window per (poll, element) finds each copy's first position.
    Each window holds the copies of one element of one poll.
    """
    from pyspark.sql import Window

    rows = explode_responses(polls).select("poll_id", "pos", J.to_text(F.col("element")).alias("coin"))
    first = F.min("pos").over(Window.partitionBy("poll_id", "coin"))
    return (
        rows.withColumn("first_pos", first)
        .where(F.col("pos") > F.col("first_pos"))
        .select("poll_id", "pos", "first_pos", "coin")
    )


def scan_responses(polls: DataFrame) -> DataFrame:
    """One row per element of every good response: poll_id, pos and the element as JSON text."""
    rows = explode_responses(polls)
    return rows.select("poll_id", "pos", J.to_text(F.col("element")).alias("coin"))
