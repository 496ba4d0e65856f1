"""The stored candle table: a folder per update, and a list of the folder that counts for each day.

An update reads the stored candles of the days that new quotes touch, merges them,
writes these days anew and then publishes a new list, in which the other days
keep their folders. The list also holds the last id taken, so candles and
progress change together: an update that fails before publishing leaves nothing
that counts. One update runs at a time. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.operators.candles import candle_table, merge_candles, quotes_as_candles
from quotestream.sources.folders import latest_version, write_version

_LIST = "day date, folder string, last_id long"


class CandleStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _days(self) -> DataFrame:
        """The published list, at most one row for each day on the calendar."""
        version = latest_version(self.spark, os.path.join(self.root, "published"))
        return self.spark.read.schema(_LIST).parquet(version) if version else self.spark.createDataFrame([], _LIST)

    def last_id(self) -> int | None:
        """The greatest history id taken so far."""
        return self._days().agg(F.max("last_id")).first()[0]

    def _read(self, days: DataFrame) -> DataFrame | None:
        folders = [r["folder"] for r in days.select("folder").collect()]
        return self.spark.read.parquet(*folders) if folders else None

    def update(self, history: DataFrame, upto_id: int | None = None) -> int:
        """Take the quotes with an id above the last one taken (up to ``upto_id``); returns how many days changed."""
        listed, last = self._days().checkpoint(), self.last_id()
        fresh = history if last is None else history.where(F.col("id") > last)
        fresh = fresh if upto_id is None else fresh.where(F.col("id") <= upto_id)
        candles = merge_candles(quotes_as_candles(fresh)).checkpoint()
        newest = fresh.agg(F.max("id")).first()[0]
        if newest is None:
            return 0
        touched = candles.select("day").distinct()
        stored = self._read(listed.join(touched, "day", "left_semi"))
        merged = candles if stored is None else merge_candles(candles.unionByName(stored))
        run = os.path.join(self.root, "candles", uuid.uuid4().hex)
        # The day is also a column of the files, so that each folder can be read by itself.
        days = merged.withColumn("of", F.col("day")).repartition("day")
        days.write.mode("errorifexists").partitionBy("of").parquet(run)
        written = touched.select("day", F.concat(F.lit(f"{run}/of="), F.col("day").cast("string")).alias("folder"))
        kept = listed.join(touched, "day", "left_anti").select("day", "folder")
        published = kept.unionByName(written).withColumn("last_id", F.lit(newest).cast("long")).coalesce(1)
        write_version(published, os.path.join(self.root, "published"))
        return written.count()

    def table(self) -> DataFrame:
        """All candles as published last."""
        candles = self._read(self._days())
        return candle_table(merge_candles(quotes_as_candles(_no_quotes(self.spark))) if candles is None else candles)


def _no_quotes(spark: SparkSession) -> DataFrame:
    columns = "id long, cryptocurrency_id long, price decimal(18,2), market_cap long, total_volume long, timestamp timestamp_ntz"
    return spark.createDataFrame([], columns)
