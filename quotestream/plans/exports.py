"""Tick export round trips and the batch low/high jobs over exported files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotestream import session
from quotestream.operators import aggregates
from quotestream.sources import tables, ticks
from quotestream.sources.folders import write_version


def scan_ticks_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tick records as Avro and scan them back with the embedded schema."""
    session.prepare(spark)
    path = os.path.join(session.work_dir(spark, "ticks_avro"), "ticks")
    ticks.write_ticks_avro(spark, tables.price_ticks(spark, tables_dir), path)
    return ticks.scan_ticks_avro(spark, path)


def scan_ticks_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tick records as JSON lines and scan them back inferring the schema."""
    session.prepare(spark)
    path = os.path.join(session.work_dir(spark, "ticks_json"), "ticks")
    ticks.write_ticks_json(tables.price_ticks(spark, tables_dir), path)
    return ticks.scan_ticks_json(spark, path)


def write_result(result: DataFrame, path: str, show: bool = True, rows: int = 20) -> DataFrame:
    """Write a result as JSON lines under ``path``, in place of an earlier one, and preview it; returns it as written.

    Each run writes a version of its own and the newest complete one counts
    (``sources.folders.latest_version``). Nothing in the folder is ever deleted.
    """
    written = result.sparkSession.read.schema(result.schema).json(write_version(result, path, "json"))
    if show:
        written.show(rows, truncate=False)
    return written


def low_high_job(spark: SparkSession, avro_path: str, output_path: str, show: bool = True) -> DataFrame:
    """Global means of the 24-hour low and high over an Avro tick export, written as JSON."""
    session.prepare(spark)
    typed = aggregates.exact_tick_metrics(ticks.scan_ticks_avro(spark, avro_path))
    return write_result(aggregates.avg_low_high(typed), output_path, show)


def low_high_by_asset_job(spark: SparkSession, input_path: str, output_path: str, show: bool = True) -> DataFrame:
    """Per-asset means of the 24-hour low and high over JSON-lines tick files, written as JSON."""
    session.prepare(spark)
    typed = aggregates.exact_tick_metrics(ticks.scan_ticks_json(spark, input_path))
    return write_result(aggregates.avg_low_high_by_asset(typed), output_path, show)
