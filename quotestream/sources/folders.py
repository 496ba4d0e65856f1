"""Writing without deleting.

Every write goes to a folder that does not exist yet. A micro-batch's output
goes to a new attempt folder under ``batch=<id>``; when a batch is replayed
after a failure and one of its attempts is already complete (it has Spark's
``_SUCCESS`` marker), nothing is written again. Readers take the first
complete attempt of each batch, so a replay neither duplicates nor loses rows,
and no earlier output is ever removed.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a folder that must not exist yet."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the newest version under ``root``; earlier versions and other files stay as they are."""
    return write_new(df, os.path.join(root, f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"), fmt)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version under ``root``, if any."""
    jvm, fs = _fs(spark, root)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(root, "version=*", "_SUCCESS")))
    return max((st.getPath().getParent().toString() for st in found or []), default=None)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def complete_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """The first complete attempt folder of every batch under ``root``."""
    jvm, fs = _fs(spark, root)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(root, "batch=*", "attempt=*", "_SUCCESS")))
    attempts: dict[int, list[str]] = {}
    for st in found or []:
        attempt = st.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        attempts.setdefault(batch, []).append(attempt.toString())
    return {b: sorted(paths)[0] for b, paths in attempts.items()}


def batch_path(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The complete attempt folder of one batch, if any."""
    jvm, fs = _fs(spark, root)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(_batch_dir(root, batch_id), "attempt=*", "_SUCCESS")))
    paths = sorted(st.getPath().getParent().toString() for st in (found or []))
    return paths[0] if paths else None


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one batch's output once; a replay finds the complete attempt and writes nothing."""
    done = batch_path(df.sparkSession, root, batch_id)
    if done is not None:
        return done
    attempt = f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return write_new(df, os.path.join(_batch_dir(root, batch_id), attempt), fmt)


def read_batches(spark: SparkSession, root: str, batches=None, fmt: str = "parquet") -> DataFrame | None:
    """All complete batches under ``root`` (or only ``batches``), or None when there are none."""
    done = complete_attempts(spark, root)
    if batches is not None:
        wanted = set(batches)
        done = {b: p for b, p in done.items() if b in wanted}
    if not done:
        return None
    return spark.read.format(fmt).load([done[b] for b in sorted(done)])
