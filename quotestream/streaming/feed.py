"""The live feed: consume the averages topic, relay strictly decoded events and
keep the newest ones.

Each micro-batch decodes its records with the strict relay, writes refused
records to a quarantine table, and merges the accepted ones into the feed kept
from the previous batch. The feed is bounded state: at most ``n`` rows, stored
per batch id, so a replayed batch recomputes the same feed from the same
predecessor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotestream import session
from quotestream.operators import messages as M
from quotestream.sources.folders import batch_path, complete_attempts, read_batches, write_batch
from quotestream.sources.topics import read_kafka_stream

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

FEED_COLUMNS = ("topic", "partition", "offset", "timestamp") + M.AVERAGE_FIELDS


def message_stream(spark: SparkSession, folder: str, name_glob: str | None = None) -> DataFrame:
    """Topic records landed as Parquet files in ``folder`` (optionally only files matching
    ``name_glob``), read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", session.ANY_FILE_AGE).option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(folder)


def topic_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Topic records from Kafka (needs the Kafka connector on the classpath)."""
    return read_kafka_stream(spark, servers, topic)


class LiveFeed:
    """Feed state and quarantine under one work folder."""

    def __init__(self, spark: SparkSession, work: str, n: int = 100):
        self.spark = spark
        self.work = work
        self.n = n

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        relay = M.relay_events(batch).persist()
        try:
            write_batch(M.relay_rejects(relay), os.path.join(self.work, "rejects"), batch_id)
            events = M.relayed(relay).select(*FEED_COLUMNS)
            previous = batch_path(self.spark, os.path.join(self.work, "feed"), batch_id - 1) if batch_id > 0 else None
            if previous is not None:
                events = self.spark.read.parquet(previous).select(*FEED_COLUMNS).unionByName(events)
            write_batch(M.latest_events(events, self.n), os.path.join(self.work, "feed"), batch_id)
        finally:
            relay.unpersist()

    def run(self, messages: DataFrame, every: str | None = None, timeout: float | None = None) -> None:
        writer = (
            messages.writeStream.queryName("live_feed")
            .option("checkpointLocation", os.path.join(self.work, "_checkpoint"))
            .foreachBatch(self.handle)
        )
        writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
        q = writer.start()
        try:
            q.awaitTermination(timeout)
        finally:
            if q.isActive:
                q.stop()
        if q.exception() is not None:
            raise RuntimeError("live feed query failed") from q.exception()

    def feed(self) -> DataFrame:
        """The newest feed, place 1 newest."""
        states = complete_attempts(self.spark, os.path.join(self.work, "feed"))
        if not states:
            raise FileNotFoundError("the live feed has not processed any batch")
        return M.number_feed(self.spark.read.parquet(states[max(states)]))

    def rejects(self) -> DataFrame:
        return read_batches(self.spark, os.path.join(self.work, "rejects"))
