"""The snapshot documents' time high-water mark, kept as a streaming aggregate.

In complete mode every trigger re-emits the maximum document time seen so far,
so a stale document landing late never moves the mark back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestream import session
from quotestream.operators.market import latest_update
from quotestream.sources.folders import read_batches, write_batch
from quotestream.sources.snapshots import with_document_time

COIN = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("symbol", T.StringType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h",
            "price_change_percentage_24h", "market_cap_change_percentage_24h",
        )
    ]
    + [T.StructField("last_updated", T.StringType())]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("coins", T.ArrayType(COIN)),
    ]
)


def snapshot_stream(spark: SparkSession, folder: str, name_glob: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFileAge", session.ANY_FILE_AGE).option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(folder)


def run_latest_update(spark: SparkSession, documents: DataFrame, work: str, every: str | None = None) -> DataFrame:
    """Keep the high-water mark over a document stream; returns every emitted value by batch."""
    session.prepare_streaming(spark, work)
    marks = latest_update(with_document_time(documents.select("snapshot_id", "last_updated")))

    def record(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), os.path.join(work, "marks"), batch_id)

    writer = (
        marks.writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(work, "_checkpoint"))
        .foreachBatch(record)
    )
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    q = writer.start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    return read_batches(spark, os.path.join(work, "marks"))
