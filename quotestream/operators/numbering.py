"""Global numbering without funnelling rows through one task.

A global ``row_number()`` or running sum without ``partitionBy`` moves every row
into a single partition. These helpers range-partition the rows on the order
columns, number or sum inside each partition, and add the totals of the
partitions before it; only one row per partition ever meets in one task.

The partitioned rows are checkpointed: Spark finds the limits of ranges by
sampling, so a second run of the same plan could cut the rows elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.session import checkpoint_root


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_offsets(
    df: DataFrame, order: list[Column | str], size: str, out: str = "start", parts: int | None = None
) -> DataFrame:
    """Add ``out`` = the sum of ``size`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order (unique per row) for the result to be exact.
    """
    ordered = [F.col(c) if isinstance(c, str) else c for c in order]
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(_parts(df, parts), *ordered).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_part").orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(size).over(before), F.lit(0)))
    totals = local.groupBy("_part").agg(F.sum(size).alias("_total"))
    # One row per partition: a bounded table, so a single-partition window is fine here.
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("_part", F.coalesce(F.sum("_total").over(prior), F.lit(0)).alias("_base"))
    joined = local.join(F.broadcast(bases), "_part")
    return joined.withColumn(out, (F.col("_base") + F.col("_local")).cast("long")).drop("_part", "_base", "_local")


def global_row_number(df: DataFrame, order: list[Column | str], out: str = "n", parts: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based place of each row in ``order`` (a total order)."""
    counted = df.withColumn("_one", F.lit(1))
    numbered = running_offsets(counted, order, "_one", "_before", parts)
    return numbered.withColumn(out, F.col("_before") + 1).drop("_one", "_before")
