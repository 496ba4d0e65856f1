"""Correlation of every pair of assets over the days that both have.

Assets are dealt into blocks, and each two blocks meet in one task as matrices of
assets by days with zeros for missing days. Products of these matrices and of
their masks give all the sums that Pearson's formula needs for all pairs at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Assets in a block, about.
BLOCK = 256
#: Below this share of the raw sum of squares the variance has lost digits and is computed pair by pair.
_UNSURE = 1e-5


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values less their asset's mean, zero where missing, and where they are."""
    values, there = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for i, (at, changes) in enumerate(zip(rows["days"], rows["changes"], strict=True)):
        place = np.searchsorted(days, at)
        values[i, place], there[i, place] = np.asarray(changes) - np.mean(changes), 1
    return values, there


def _one_by_one(x: np.ndarray, y: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Correlation of matching rows over the days in ``both``; NaN where one side is constant there."""
    n = both.sum(1)
    constant = np.zeros(len(n), bool)
    parts = []
    for side in (x, y):
        constant |= np.where(both, side, -np.inf).max(1) == np.where(both, side, np.inf).min(1)
        parts.append(np.where(both, side - (np.where(both, side, 0).sum(1) / n)[:, None], 0))
    with np.errstate(all="ignore"):
        found = (parts[0] * parts[1]).sum(1) / np.sqrt((parts[0] ** 2).sum(1)) / np.sqrt((parts[1] ** 2).sum(1))
    return np.where(constant, np.nan, found)


def correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each row of ``x`` with each row of ``y``."""
    n = in_x @ in_y.T
    sum_x, sum_y, product = x @ in_y.T, in_x @ y.T, x @ y.T
    raw_x, raw_y = n * (x**2 @ in_y.T), n * (in_x @ (y**2).T)
    spread_x, spread_y = raw_x - sum_x**2, raw_y - sum_y**2
    with np.errstate(all="ignore"):
        found = (n * product - sum_x * sum_y) / np.sqrt(spread_x) / np.sqrt(spread_y)
    unsure = np.argwhere((n > 0) & ~((spread_x > _UNSURE * raw_x) & (spread_y > _UNSURE * raw_y)))
    step = max(1, (1 << 22) // max(1, x.shape[1]))
    for at in range(0, len(unsure), step):
        i, j = unsure[at : at + step].T
        found[i, j] = _one_by_one(x[i], y[j], (in_x[i] * in_y[j]).astype(bool))
    return n.astype(np.int64), np.clip(found, -1, 1)


def _pairs(rows: pd.DataFrame, min_days: int) -> pd.DataFrame:
    days = np.unique(np.concatenate(rows["days"].to_list()))
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    a = rows[rows["block"] == low].sort_values("asset")
    b = a if low == high else rows[rows["block"] == high]
    n, found = correlations(*_matrix(a, days), *_matrix(b, days))
    enough = n >= min_days
    i, j = np.nonzero(np.triu(enough, 1) if low == high else enough)
    ids = np.stack([a["asset"].to_numpy()[i], b["asset"].to_numpy()[j]])
    return pd.DataFrame({"asset_a": ids.min(0), "asset_b": ids.max(0), "days": n[i, j], "correlation": found[i, j]})


def return_correlations(returns: DataFrame, min_days: int = 3) -> DataFrame:
    """Pearson correlation of the daily returns of each two assets with ``min_days`` or more days in common.

    ``returns`` has one row (cryptocurrency_id, day, change) for each asset and day.
    The correlation is null if one asset's returns are all equal on the common days.
    """
    day = F.struct(F.unix_date("day").alias("day"), "change")
    series = (
        returns.groupBy(F.col("cryptocurrency_id").alias("asset"))
        .agg(F.sort_array(F.collect_list(day)).alias("series"))  # a number for each day on the calendar at most
        .where(F.size("series") >= min_days)
        .select("asset", F.col("series.day").alias("days"), F.col("series.change").alias("changes"))
        .checkpoint()
    )
    blocks = 1 + series.count() // BLOCK
    dealt = series.withColumn("block", F.pmod(F.xxhash64("asset"), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = met.groupBy("low", "high").applyInPandas(
        lambda rows: _pairs(rows, max(min_days, 1)), "asset_a long, asset_b long, days long, correlation double"
    )
    return found.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))
