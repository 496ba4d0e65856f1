"""Snapshot documents: ``{coins: [quote, ...], last_updated}`` unnested to quote rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.schemas import QUOTE_FIELDS

ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
SPACED = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def document_time(text: Column) -> Column:
    """Document time read as UTC from 'YYYY-MM-DDTHH:MM:SSZ' or 'YYYY-MM-DD HH:MM:SS', else null."""
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    spaced = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return (
        F.when(text.rlike(ISO_Z), iso).when(text.rlike(SPACED), spaced).cast("timestamp_ntz")
    )


def with_document_time(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("snapshot_at", document_time(F.col("last_updated")))


def snapshot_quotes(snapshots: DataFrame) -> DataFrame:
    """One row per non-null coin with its document time and 0-based array position."""
    docs = with_document_time(snapshots)
    rows = docs.select("snapshot_id", "snapshot_at", F.posexplode("coins").alias("pos", "coin"))
    return rows.where(F.col("coin").isNotNull()).select(
        "snapshot_id",
        "snapshot_at",
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"coin.{c}").alias(c) for c in QUOTE_FIELDS],
    )


def read_snapshot_documents(spark, path: str) -> DataFrame:
    """Read snapshot documents written as JSON (one document per line or file)."""
    from pyspark.sql import types as T

    coin = T.StructType(
        [T.StructField("name", T.StringType()), T.StructField("symbol", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in QUOTE_FIELDS[2:-1]]
        + [T.StructField("last_updated", T.StringType())]
    )
    schema = T.StructType(
        [
            T.StructField("snapshot_id", T.LongType()),
            T.StructField("last_updated", T.StringType()),
            T.StructField("coins", T.ArrayType(coin)),
        ]
    )
    return spark.read.schema(schema).json(path)
