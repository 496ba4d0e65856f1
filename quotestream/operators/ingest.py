"""Ingest of raw quote elements: normalize, validate, quarantine and conform.

Every step is a column expression over the exploded elements, so one poll's
elements stay in the task that read the poll; only per-poll counts and
positions need a shuffle, and those are keyed by poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.functions import json as J
from quotestream.functions.numbers import FEED_NUMBER, stripped
from quotestream.functions.rows import keep_where
from quotestream.schemas import QUOTES_TOPIC

# Quote number fields and the response field each one reads.
NUMBER_SOURCES = (
    ("price", "current_price"),
    ("market_cap", "market_cap"),
    ("market_cap_rank", "market_cap_rank"),
    ("total_volume", "total_volume"),
    ("high_24h", "high_24h"),
    ("low_24h", "low_24h"),
    ("price_change_percentage_24h", "price_change_percentage_24h"),
    ("market_cap_change_percentage_24h", "market_cap_change_percentage_24h"),
)
NUMBER_FIELDS = tuple(q for q, _ in NUMBER_SOURCES)

ESSENTIAL = (
    "name",
    "symbol",
    "price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "last_updated",
)

QUOTE_COLUMNS = (
    "poll_id",
    "pos",
    "coin_id",
    "name",
    "symbol",
    *NUMBER_FIELDS,
    "last_updated",
)

# ISO 8601 date-time: date, optional time with fraction, optional Z or offset.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def _number(fv: Column, k: Column) -> Column:
    """Coerce one JSON value to double: numbers as is; null, '' and blank text as 0;
    numeric text as its value; absent, other text, objects and booleans as null."""
    text = stripped(J.as_string(fv))
    from_text = F.when(text == "", F.lit(0.0)).when(text.rlike(FEED_NUMBER), text.try_cast("double"))
    return (
        F.when(k.rlike(J.NUMBER_KINDS), J.as_double(fv))
        .when(k == "STRING", from_text)
        .when(k == "VOID", F.lit(0.0))
    )


def normalize_quotes(elements: DataFrame, keep=("requested_at", "http_status")) -> DataFrame:
    """Turn response elements into 11-field quotes plus coin_id and parse_error."""
    e = F.col("element")
    names = ["id", "name", "symbol", "last_updated"] + [src for _, src in NUMBER_SOURCES]
    staged = elements.withColumns({f"_f_{n}": J.field(e, n) for n in names})
    staged = staged.withColumns({f"_k_{n}": J.kind(F.col(f"_f_{n}")) for n in names})
    sym_k, time_k = F.col("_k_symbol"), F.col("_k_last_updated")
    time_text = J.as_string(F.col("_f_last_updated"))
    time_readable = time_text.rlike(ISO_TIME)
    parsed_time = F.when(time_readable, F.trim(time_text).try_cast("timestamp"))
    bad_symbol = F.col("_f_symbol").isNotNull() & (sym_k != "STRING") & (sym_k != "VOID")
    bad_time = (
        F.col("_f_last_updated").isNotNull()
        & (time_k != "VOID")
        & ~((time_k == "STRING") & (time_text == ""))
        & parsed_time.isNull()
    )
    out = staged.select(
        "*",
        J.as_string(F.col("_f_id")).alias("coin_id"),
        F.when(F.col("_k_name") != "VOID", J.as_string(F.col("_f_name"))).alias("name"),
        F.when(sym_k == "STRING", F.upper(J.as_string(F.col("_f_symbol")))).alias("symbol"),
        *[_number(F.col(f"_f_{src}"), F.col(f"_k_{src}")).alias(q) for q, src in NUMBER_SOURCES],
        F.date_format(parsed_time, "yyyy-MM-dd HH:mm:ss").alias("last_updated"),
        F.coalesce(bad_symbol | bad_time, F.lit(False)).alias("parse_error"),
    )
    kept = [c for c in keep if c in elements.columns]
    return out.select(*QUOTE_COLUMNS, "parse_error", *kept)


def is_valid(quotes: DataFrame) -> Column:
    """All nine essential fields present, name and symbol not empty, no parse error."""
    cond = ~F.col("parse_error")
    for c in ESSENTIAL:
        cond = cond & F.col(c).isNotNull()
    return F.coalesce(cond & (F.col("name") != "") & (F.col("symbol") != ""), F.lit(False))


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """The quotes whose essential fields are all present."""
    return keep_where(quotes, is_valid(quotes)).drop("parse_error")


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """The quotes validation refuses, with the reason."""
    reason = F.when(F.col("parse_error"), F.lit("parse_error")).otherwise(F.lit("missing_essential"))
    return keep_where(quotes, ~is_valid(quotes)).select(
        "poll_id", "pos", "coin_id", "market_cap_rank", reason.alias("reason")
    )


# Stored column types and the exclusive magnitude limit of each decimal type.
_DECIMALS = {
    "price": ("decimal(18,2)", 2),
    "high_24h": ("decimal(18,2)", 2),
    "low_24h": ("decimal(18,2)", 2),
    "price_change_percentage_24h": ("decimal(10,5)", 5),
    "market_cap_change_percentage_24h": ("decimal(10,5)", 5),
}
_WHOLE = {"market_cap": "bigint", "market_cap_rank": "int", "total_volume": "bigint"}

CONFORM_ORDER = (
    "name",
    "symbol",
    "price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_percentage_24h",
    "market_cap_change_percentage_24h",
    "timestamp",
)


def conform_history(valid: DataFrame) -> DataFrame:
    """Round valid quotes to the stored types and name the first value the store would refuse.

    Decimal casts round the shortest spelling half away from zero and give null on
    overflow. Whole numbers go through a decimal too: as a double, 2**63 would pass for
    the greatest bigint.
    """
    typed = {}
    for c in CONFORM_ORDER:
        if c in _DECIMALS:
            typed[c] = F.col(c).try_cast(_DECIMALS[c][0])
        elif c in _WHOLE:
            typed[c] = F.col(c).try_cast("decimal(38,0)").try_cast(_WHOLE[c])
        elif c == "timestamp":
            typed[c] = F.col("last_updated").try_cast("timestamp_ntz")
        else:
            typed[c] = F.col(c)
    fails = {
        "name": F.length("name") > 100,
        "symbol": F.length("symbol") > 20,
    }
    for c in CONFORM_ORDER[2:]:
        fails[c] = typed[c].isNull() & (F.col(c if c != "timestamp" else "last_updated").isNotNull())
    violation = None
    for c in CONFORM_ORDER:
        violation = F.when(fails[c], F.lit(c)) if violation is None else violation.when(fails[c], F.lit(c))
    staged = valid.select("poll_id", "pos", *[F.when(~fails[c], typed[c]).alias(c) for c in CONFORM_ORDER], violation.alias("violation"))
    return staged.withColumn("ok", F.col("violation").isNull())


def poll_position(valid: DataFrame) -> DataFrame:
    """1-based position of each valid quote within its poll, in array order."""
    w = Window.partitionBy("poll_id").orderBy("pos")
    return valid.withColumn("position", F.row_number().over(w).cast("int"))


def quotes_as_events(positioned: DataFrame) -> DataFrame:
    """Valid quotes relabelled as quote events keyed by symbol; percentages null/NaN -> 0."""

    def zero(c):
        return F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))

    return positioned.select(
        "poll_id",
        "pos",
        F.col("symbol").alias("key"),
        F.col("position").alias("cryptocurrency_id"),
        F.col("price").alias("avg_price"),
        F.col("market_cap").alias("avg_market_cap"),
        F.col("market_cap_rank").alias("avg_market_cap_rank"),
        F.col("total_volume").alias("avg_total_volume"),
        F.col("high_24h").alias("avg_high_24h"),
        F.col("low_24h").alias("avg_low_24h"),
        zero("price_change_percentage_24h").alias("avg_price_change_pct"),
        zero("market_cap_change_percentage_24h").alias("avg_market_cap_change_pct"),
    )


def quote_messages(events: DataFrame, topic: str = QUOTES_TOPIC) -> DataFrame:
    """Quote events as topic messages: key symbol, value the nine fields as JSON."""
    fields = [
        "cryptocurrency_id",
        "avg_price",
        "avg_market_cap",
        "avg_market_cap_rank",
        "avg_total_volume",
        "avg_high_24h",
        "avg_low_24h",
        "avg_price_change_pct",
        "avg_market_cap_change_pct",
    ]
    return events.select(
        "poll_id", "pos", F.lit(topic).alias("topic"), "key", F.to_json(F.struct(*fields)).alias("value")
    )


def top_by_market_cap(valid: DataFrame, n: int = 250) -> DataFrame:
    """The n largest market caps of each poll, ties to the lower pos."""
    w = Window.partitionBy("poll_id").orderBy(F.col("market_cap").desc(), F.col("pos"))
    return (
        valid.withColumn("place", F.row_number().over(w).cast("int"))
        .where(F.col("place") <= n)
        .select("poll_id", "pos", "market_cap", "place")
    )


def poll_meta(polls: DataFrame) -> DataFrame:
    """The small per-poll columns the ingest needs after parsing (no bodies)."""
    return polls.select(
        "poll_id",
        "requested_at",
        "http_status",
        (F.col("body").isNull() | (F.col("body") == "")).alias("body_missing"),
    )


def _counted(quotes: DataFrame, *keys: str) -> DataFrame:
    return quotes.groupBy(*keys).agg(
        F.count("pos").cast("int").alias("fetched"),
        F.count_if(is_valid(quotes)).cast("int").alias("valid"),
    )


def poll_counts(polls: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per poll: fetched elements, valid and rejected quotes and an outcome.

    ``quotes`` is stored :func:`normalize_quotes` output for ``polls``. Counting is a
    partial aggregate per poll; the join back to the polls carries only their
    small columns, never the bodies.
    """
    meta = polls if "body_missing" in polls.columns else poll_meta(polls)
    counts = meta.join(_counted(quotes, "poll_id"), "poll_id", "left")
    return _with_outcome(counts.fillna(0, subset=["fetched", "valid"]))


def poll_counts_in_one_pass(quotes: DataFrame) -> DataFrame:
    """As :func:`poll_counts`, for quotes that keep a row without ``pos`` for each poll without elements.

    The quotes carry requested_at, http_status and body_missing, so that each body is read once.
    """
    return _with_outcome(_counted(quotes, "poll_id", "requested_at", "http_status", "body_missing"))


def _with_outcome(counts: DataFrame) -> DataFrame:
    failed = F.col("http_status").isNull() | ~F.col("http_status").between(200, 299) | F.col("body_missing")
    status = (
        F.when(failed, F.lit("fetch failed"))
        .when(F.col("valid") == 0, F.lit("no valid data"))
        .otherwise(F.lit("ok"))
    )
    return counts.select(
        "poll_id",
        "requested_at",
        "fetched",
        "valid",
        (F.col("fetched") - F.col("valid")).cast("int").alias("rejected"),
        status.alias("status"),
    )


def daily_poll_summary(counts: DataFrame) -> DataFrame:
    """Per UTC day: polls by outcome and coins fetched, valid and rejected."""
    return counts.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "no valid data").alias("no_valid"),
        F.count_if(F.col("status") == "fetch failed").alias("failed"),
        F.sum("fetched").cast("long").alias("fetched"),
        F.sum("valid").cast("long").alias("valid"),
        F.sum("rejected").cast("long").alias("rejected"),
    )
