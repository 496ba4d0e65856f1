"""Column layouts of the tables and messages the jobs exchange (Spark DDL)."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight per-asset means in the order every message and report uses.
MEAN_COLUMNS = (
    "avg_price",
    "avg_market_cap",
    "avg_market_cap_rank",
    "avg_total_volume",
    "avg_high_24h",
    "avg_low_24h",
    "avg_price_change_pct",
    "avg_market_cap_change_pct",
)

# Quote metric columns, paired with the mean each one feeds.
METRIC_COLUMNS = (
    "price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_percentage_24h",
    "market_cap_change_percentage_24h",
)

MEAN_OF = dict(zip(METRIC_COLUMNS, MEAN_COLUMNS))

# Tick columns whose decimals travel as text.
DECIMAL_TEXT_COLUMNS = (
    "price",
    "high_24h",
    "low_24h",
    "price_change_percentage_24h",
    "market_cap_change_percentage_24h",
)

TICK_COLUMNS = (
    "id",
    "cryptocurrency_id",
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

TICK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("cryptocurrency_id", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("market_cap_rank", T.IntegerType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("high_24h", T.StringType()),
        T.StructField("low_24h", T.StringType()),
        T.StructField("price_change_percentage_24h", T.StringType()),
        T.StructField("market_cap_change_percentage_24h", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)


HISTORY_COLUMNS = (
    "id",
    "cryptocurrency_id",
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

# History rows as the poll ingest appends them: the poll and place each comes from, then the columns above.
APPENDED_HISTORY = """
poll_id BIGINT, pos INT, id BIGINT, cryptocurrency_id BIGINT, price DECIMAL(18,2), market_cap BIGINT,
market_cap_rank INT, total_volume BIGINT, high_24h DECIMAL(18,2), low_24h DECIMAL(18,2),
price_change_percentage_24h DECIMAL(10,5), market_cap_change_percentage_24h DECIMAL(10,5), timestamp TIMESTAMP_NTZ
"""


# Fields of one snapshot coin, in document order.
QUOTE_FIELDS = (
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
    "last_updated",
)

# Topic names used by the services.
AVERAGES_TOPIC = "cal_avg_crypto_currency"
QUOTES_TOPIC = "crypto_events"
