"""Session settings and shared-folder helpers used by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Spark ships Avro as an external module; the class name works when the short
# name is not registered.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

#: ``maxFileAge`` of all file streams: more than any two file times lie apart, so no file is too old to be read.
ANY_FILE_AGE = "100000000d"

_avro_format: str | None = None


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC times and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # As in most JSON parsers, the last of an object's repeated keys counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: How checkpoints on a local disk are written, unless the session says otherwise. Every new file there costs
#: one or more processes, for its permissions. Spark's usual way of renaming starts four more for each file,
#: to look for links; this one renames as safely. Its own checksums would repeat those that local files have anyway.
LOCAL_CHECKPOINTS = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def prepare_streaming(spark: SparkSession, work: str) -> SparkSession:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, changelog
    checkpoints) unless the session already names a state store provider.
    A query keeps the provider its checkpoint was started with.
    ``work`` is the folder that checkpoints are written under."""
    prepare(spark)
    local = _fs(spark, work)[1].getUri().getScheme() == "file"
    manager, ours = next(iter(LOCAL_CHECKPOINTS.items()))
    if local and spark.conf.get(manager, None) is None:
        for name, value in LOCAL_CHECKPOINTS.items():
            spark.conf.set(name, value)
    elif not local and spark.conf.get(manager, None) == ours:
        for name in LOCAL_CHECKPOINTS:
            spark.conf.unset(name)
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


#: Most partitions that a stream's state is cut into. State is a small row for each asset, and every
#: partition writes files of its own at each micro-batch, however few assets that touches.
STATE_PARTITIONS = 4


def start_stream(spark: SparkSession, writer: DataStreamWriter, every: str | None) -> StreamingQuery:
    """Start a stream with state for each asset; with ``every=None`` it ends after what has landed.

    Its state has ``STATE_PARTITIONS`` at most, or as many as its checkpoint was started with.
    """
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), STATE_PARTITIONS)))  # a query keeps the settings it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(name, usual)


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name that this Spark installation understands."""
    global _avro_format
    if _avro_format is None:
        jvm = spark.sparkContext._jvm
        chosen = AVRO_FORMATS[-1]
        try:
            lookup = jvm.org.apache.spark.sql.execution.datasources.DataSource
            lookup.lookupDataSource("avro", spark._jsparkSession.sessionState().conf())
            chosen = "avro"
        except Exception:
            chosen = AVRO_FORMATS[-1]
        _avro_format = chosen
    return _avro_format


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master an unset value is replaced by a fresh folder so that
    notebooks and tests work; on a cluster the setting is required because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    known = spark.sparkContext._jsc.sc().getCheckpointDir()
    if known.isDefined():
        return root or known.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="quotestream-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "quotestream", job, uuid.uuid4().hex)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, with those above it, unless it exists."""
    jpath, fs = _fs(spark, path)
    fs.mkdirs(jpath)
