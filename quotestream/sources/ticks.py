"""Tick records as files: Avro with the schema embedded, and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotestream import session
from quotestream.schemas import TICK_COLUMNS, TICK_SCHEMA
from quotestream.sources.folders import write_new


def write_ticks_avro(spark: SparkSession, ticks: DataFrame, path: str) -> None:
    """Write to the new folder ``path`` Avro files of the tick records (schema embedded in each file)."""
    write_new(ticks.select(*TICK_COLUMNS), path, session.avro_format(spark))


def scan_ticks_avro(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of Avro tick files with the schema stored in the files."""
    return spark.read.format(session.avro_format(spark)).load(path)


def write_ticks_json(ticks: DataFrame, path: str) -> None:
    """Write to the new folder ``path`` JSON-lines files of the tick records, one object per row, nulls included."""
    rows = ticks.select(*TICK_COLUMNS)
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def scan_ticks_json(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of JSON-lines tick files, inferring the schema (integers come back as bigint)."""
    found = spark.read.json(path)
    return found if found.columns else spark.read.schema(TICK_SCHEMA).json(path)
