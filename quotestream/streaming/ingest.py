"""Continuous poll ingest: landed polls read as a stream, each micro-batch
ingested as one atomic run of the ingest store.

The run id is the micro-batch id, so a batch replayed after a failure either
finds its run committed and does nothing, or overwrites its unfinished run.
Polls inside a batch are taken in arrival order, and batches run in order, so
the store ends the same whatever the batch split.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotestream import session
from quotestream.plans.warehouse import IngestStore, ingest_polls_into

POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def poll_stream(spark: SparkSession, folder: str, name_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Polls landed as Parquet files in ``folder`` (optionally only files matching ``name_glob``)."""
    reader = spark.readStream.schema(POLL_SCHEMA).option("maxFileAge", session.ANY_FILE_AGE).option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_poll_ingest(spark: SparkSession, polls: DataFrame, dimension: DataFrame, history: DataFrame,
                    store_root: str, every: str | None = None, timeout: float | None = None) -> IngestStore:
    """Ingest landed polls continuously into the store; returns the store."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_polls_into(spark, batch, dimension, history, store_root, run=batch_id)

    writer = (
        polls.writeStream.queryName("poll_ingest")
        .option("checkpointLocation", os.path.join(store_root, "_checkpoint"))
        .foreachBatch(ingest)
    )
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    q = writer.start()
    try:
        q.awaitTermination(timeout)
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError("poll ingest query failed") from q.exception()
    return IngestStore(spark, store_root)
