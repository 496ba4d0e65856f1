"""Reading the stored history from a SQL database over JDBC.

The read is split into ``num_partitions`` ranges of the id column, so the
database is scanned in parallel, and an incremental read pushes its
``id > after_id`` predicate to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_history(
    spark: SparkSession,
    url: str,
    table: str = "price_history",
    after_id: int | None = None,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """History rows with id greater than ``after_id`` (all rows when None)."""
    props = dict(properties or {})
    bounds_query = f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}" + (
        f" WHERE id > {int(after_id)}" if after_id is not None else ""
    ) + ") b"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props).where(F.lit(False))
    rows = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
    return rows if after_id is None else rows.where(F.col("id") > F.lit(int(after_id)))
