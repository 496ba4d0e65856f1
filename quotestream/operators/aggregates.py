"""Per-asset and global means of quote metrics.

Means skip nulls column by column and are null when a column has no values.
Every row counts, repeats and late rows included. The aggregation is a plain
``groupBy().agg()`` so Spark combines partial sums on the map side: a hot
asset holding a third of all rows still shuffles one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.functions.numbers import (
    EXACT_DECIMAL,
    is_unreadable_decimal,
    plain_decimal_to_double,
    plain_decimal_to_exact,
)
from quotestream.schemas import DECIMAL_TEXT_COLUMNS, MEAN_OF, METRIC_COLUMNS

# Before the name of a column, names its exact twin.
EXACT_OF = "_exact_"


def cast_tick_metrics(ticks: DataFrame) -> DataFrame:
    """Read the five decimal text columns of ticks as doubles; bad text becomes null."""
    return ticks.withColumns({c: plain_decimal_to_double(F.col(c)) for c in DECIMAL_TEXT_COLUMNS})


def exact_tick_metrics(ticks: DataFrame) -> DataFrame:
    """Read the five decimal text columns of ticks as doubles and, beside them, as exact decimals for sums."""
    exact = {EXACT_OF + c: plain_decimal_to_exact(F.col(c)) for c in DECIMAL_TEXT_COLUMNS}
    return cast_tick_metrics(ticks.withColumns(exact))


def tick_cast_rejects(ticks: DataFrame) -> DataFrame:
    """One row per tick and decimal column whose non-null text is not a number."""
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))
            for c in DECIMAL_TEXT_COLUMNS
        ]
    )
    return (
        ticks.select("id", "file_name", F.inline(entries))
        .where(is_unreadable_decimal(F.col("raw_text")))
        .select("id", "file_name", "column_name", "raw_text")
    )


def sum_parts(df: DataFrame, c: str) -> dict[str, Column]:
    """What a mean needs from the rows of a group.

    ``exact`` is a sum that does not depend on row order. It is null if it would
    overflow, and ``unfit`` counts values that the exact type can't hold, such as
    1e20 or 1e-19; ``plain``, the sum of doubles, then takes its place.
    """
    dtype, value, twin = dict(df.dtypes)[c], F.col(c), EXACT_OF + c
    unfit = F.lit(0)
    if twin in df.columns:
        exact = F.try_sum(twin)
        unfit = F.count_if(value.isNotNull() & ~F.coalesce(F.col(twin).cast("double") == value, F.lit(False)))
    elif dtype in ("bigint", "int", "smallint", "tinyint"):
        exact = F.try_sum(value.cast("decimal(38,0)"))
    else:
        exact = F.try_sum(value)
    return {"exact": exact, "count": F.count(c), "plain": F.sum(value.cast("double")), "unfit": unfit}


def mean_of_parts(exact: Column, count: Column, plain: Column, unfit: Column) -> Column:
    """The mean from the parts of :func:`sum_parts`, null when there are no values."""
    total = exact.try_cast(EXACT_DECIMAL)
    quotient = F.coalesce(F.try_divide(total, count).cast("double"), F.try_divide(exact.cast("double"), count))
    return F.when((unfit == 0) & exact.isNotNull(), quotient).otherwise(F.try_divide(plain, count))


def _mean(df: DataFrame, c: str) -> Column:
    return mean_of_parts(**sum_parts(df, c))


def mean_expressions(df: DataFrame, metrics=METRIC_COLUMNS) -> list[Column]:
    return [_mean(df, c).cast("double").alias(MEAN_OF[c]) for c in metrics]


def avg_by_asset(quotes: DataFrame, key: str = "cryptocurrency_id") -> DataFrame:
    """Unweighted means of the eight metrics per asset.

    ``quotes`` holds numeric metric columns: typed history or ticks after
    :func:`exact_tick_metrics`. Decimal and integer columns are summed exactly,
    so the means do not depend on row order, partitioning or batch split.
    """
    return quotes.groupBy(key).agg(*mean_expressions(quotes))


def avg_low_high(quotes: DataFrame) -> DataFrame:
    """Global means of the 24-hour low and high; one row even for empty input."""
    return quotes.agg(
        _mean(quotes, "low_24h").cast("double").alias("avg_low_24h"),
        _mean(quotes, "high_24h").cast("double").alias("avg_high_24h"),
    )


def avg_low_high_by_asset(quotes: DataFrame, key: str = "cryptocurrency_id") -> DataFrame:
    """Means of the 24-hour low and high per asset."""
    return quotes.groupBy(key).agg(
        _mean(quotes, "low_24h").cast("double").alias("avg_low_24h"),
        _mean(quotes, "high_24h").cast("double").alias("avg_high_24h"),
    )