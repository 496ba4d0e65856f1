"""Access to the stored tables of one data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds a stored table: its folder, or the data folder filtered
    to the table's file name when the table is a single file."""
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return path, None
    return tables_dir, os.path.basename(path)


def price_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_ticks")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_history")


def assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cryptocurrencies")


def coin_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coin_polls")


def avg_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "avg_messages")


def dashboard_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_snapshots")
