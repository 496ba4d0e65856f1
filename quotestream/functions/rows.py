"""Row selection on flags that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, evaluated once per row.

    A plain ``where`` on a flag derived from parsed JSON is pushed below the
    projections that compute it, with the whole derivation copied into the
    filter, so the JSON would be parsed again for every reference. Emitting
    each kept row through a generator (an array of one row, or none) keeps the
    condition above the projections, where it reads the computed columns.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
