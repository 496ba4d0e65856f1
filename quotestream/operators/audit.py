"""Compare published means with freshly computed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.schemas import MEAN_OF

MEANS = tuple(MEAN_OF.values())


def _differs(c: str, tolerance: float) -> Column:
    fresh, published = F.col(f"fresh.{c}"), F.col(f"published.{c}")
    far = F.abs(fresh - published) > tolerance * F.greatest(F.abs(fresh), F.abs(published))
    return F.coalesce(far, fresh.isNull() != published.isNull())


def audit_averages(fresh: DataFrame, published: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row per key on either side: missing (only fresh), unexpected (only published), wrong or equal.

    ``fresh`` has the means by cryptocurrency_id, ``published`` the newest message of each
    key. Means are equal within ``tolerance`` times the greater magnitude; ``differing`` names those that aren't.
    """
    expected = fresh.where("cryptocurrency_id is not null").select(
        F.col("cryptocurrency_id").cast("string").alias("key"), F.struct(*MEANS).alias("fresh")
    )
    both = expected.join(published.select("key", F.struct(*MEANS).alias("published")), "key", "full")
    named = F.array_compact(F.array(*(F.when(_differs(c, tolerance), F.lit(c)) for c in MEANS)))
    there = F.col("fresh").isNotNull() & F.col("published").isNotNull()
    differing = F.when(there, named).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("published").isNull(), "missing")
        .when(F.col("fresh").isNull(), "unexpected")
        .when(F.size("differing") > 0, "wrong")
        .otherwise("equal")
    )
    return both.withColumn("differing", differing).select("key", status.alias("status"), "differing")
