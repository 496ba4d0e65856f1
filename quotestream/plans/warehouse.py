"""Jobs over the asset table and the history store, and the full poll ingest.

The ingest store is a folder of Parquet tables, each written per run and attempt:
added assets, appended history, quarantined elements, the poll log and the quote
events. A run becomes visible only when its commit marker (a small table under
``_commits``) names its folders, so a poll's assets and history appear
together or not at all. Polls already in a committed run's poll log are skipped,
so replaying polls stores nothing twice.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream import session
from quotestream.functions.numbers import decimal_text
from quotestream.operators import ingest as I
from quotestream.operators import warehouse as W
from quotestream.plans import ingest as ingest_sql
from quotestream.plans.ingest import normalized
from quotestream.schemas import HISTORY_COLUMNS, QUOTES_TOPIC, TICK_SCHEMA
from quotestream.sources import tables
from quotestream.sources.folders import read_batches, write_batch, write_new
from quotestream.sources.topics import topic_batch_written, write_topic_batch


class IngestFrames:
    """The stages of one ingest over a set of polls, planned lazily.

    Bodies are parsed once: the normalized quotes are checkpointed to the
    shared checkpoint folder, and every later stage reads that copy.
    """

    def __init__(self, polls: DataFrame, assets: DataFrame, max_history_id: int):
        self.polls = I.poll_meta(polls).checkpoint(eager=True)
        self.known_assets = assets
        self.max_history_id = max_history_id
        self.normalized = normalized(polls).checkpoint(eager=True)
        self.valid = I.validate_quotes(self.normalized)
        self.conformed = I.conform_history(self.valid)
        self.decisions = W.commit_polls(self.polls, self.conformed)
        self.committed = W.committed_quotes(self.valid, self.decisions)

    @cached_property
    def added(self) -> DataFrame:
        return W.upsert_assets(self.known_assets, self.committed)

    @cached_property
    def assets(self) -> DataFrame:
        return W.asset_table(self.known_assets, self.added)

    @cached_property
    def resolved(self) -> DataFrame:
        return W.resolve_asset_ids(self.committed, self.known_assets, self.added)

    @cached_property
    def history(self) -> DataFrame:
        return W.append_history(self.resolved, self.conformed, self.decisions, self.max_history_id)


def ingest_frames(polls: DataFrame, assets: DataFrame, max_history_id: int) -> IngestFrames:
    """Plan the whole ingest of ``polls`` against the current asset table."""
    return IngestFrames(polls, assets, max_history_id)


def _max_id(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]


def _frames(spark: SparkSession, tables_dir: str) -> IngestFrames:
    session.prepare(spark)
    session.checkpoint_root(spark)
    polls = tables.coin_polls(spark, tables_dir)
    assets = tables.assets(spark, tables_dir)
    return ingest_frames(polls, assets, _max_id(tables.price_history(spark, tables_dir)))



def commit_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: whether its assets and history are stored, and how many rows."""
    f = _frames(spark, tables_dir)
    return f.decisions.select("poll_id", "outcome", "stored")


def upsert_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset table after adding every new pair of committed quotes; written and returned."""
    f = _frames(spark, tables_dir)
    path = write_new(f.assets, session.work_dir(spark, "assets"))
    return spark.read.parquet(path)


def resolve_asset_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset id each committed quote is stored under."""
    f = _frames(spark, tables_dir)
    return f.resolved.select("poll_id", "pos", F.col("cryptocurrency_id").cast("long"))


def asset_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed quotes silently merged into an asset with another name or symbol."""
    f = _frames(spark, tables_dir)
    return W.asset_clashes(f.resolved).withColumn("cryptocurrency_id", F.col("cryptocurrency_id").cast("long"))


def append_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows appended for committed quotes; written to a history table and returned."""
    f = _frames(spark, tables_dir)
    path = write_new(f.history, session.work_dir(spark, "history"))
    return spark.read.parquet(path)


def orphan_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose asset id is missing from the asset table."""
    session.prepare(spark)
    return W.orphans(tables.price_history(spark, tables_dir), tables.assets(spark, tables_dir)).select(*HISTORY_COLUMNS)


def orphan_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows whose asset id is missing from the asset table."""
    session.prepare(spark)
    ticks = tables.price_ticks(spark, tables_dir)
    return W.orphans(ticks, tables.assets(spark, tables_dir)).select(*TICK_SCHEMA.fieldNames())


def repeated_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows storing again a quote already stored under a smaller id."""
    session.prepare(spark)
    return W.repeated_quotes(tables.price_history(spark, tables_dir))


# ---------------------------------------------------------------- export


def history_as_ticks(history: DataFrame, after_id=None) -> DataFrame:
    """History rows after ``after_id`` as tick records: decimals and time as text."""
    rows = history if after_id is None else history.where(F.col("id") > F.lit(after_id))
    return rows.select(
        "id",
        "cryptocurrency_id",
        decimal_text(F.col("price")).alias("price"),
        "market_cap",
        "market_cap_rank",
        "total_volume",
        decimal_text(F.col("high_24h")).alias("high_24h"),
        decimal_text(F.col("low_24h")).alias("low_24h"),
        decimal_text(F.col("price_change_percentage_24h")).alias("price_change_percentage_24h"),
        decimal_text(F.col("market_cap_change_percentage_24h")).alias("market_cap_change_percentage_24h"),
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
    )


def export_history(spark: SparkSession, history: DataFrame, folder: str, upto_id=None) -> DataFrame:
    """One incremental export run: rows after the last exported id (up to ``upto_id``) as Avro tick files.

    The largest exported id is recorded under ``_state`` only after the files
    are complete, so a failed run is simply run again: it writes a new attempt
    and readers of the export take the first complete one.
    Returns the rows exported by this run.
    """
    state = os.path.join(folder, "_state")
    after = None
    if session.path_exists(spark, state):
        after = spark.read.parquet(state).agg(F.max("last_id")).first()[0]
    rows = history if upto_id is None else history.where(F.col("id") <= F.lit(upto_id))
    ticks = history_as_ticks(rows, after)
    last = ticks.agg(F.max("id")).first()[0]
    if last is None:
        return ticks.limit(0)
    run = write_batch(ticks, os.path.join(folder, "ticks"), int(after) + 1 if after is not None else 0, session.avro_format(spark))
    # A retry finds the files of the first complete attempt; rows that came since go with the next run.
    exported = spark.read.format(session.avro_format(spark)).load(run)
    last = exported.agg(F.max("id")).first()[0]
    spark.createDataFrame([(int(last),)], "last_id BIGINT").write.mode("append").parquet(state)
    return exported


def extract_history(spark: SparkSession, tables_dir: str, after_id=None) -> DataFrame:
    """Export history after ``after_id`` as Avro tick files; returns the exported records."""
    session.prepare(spark)
    history = tables.price_history(spark, tables_dir)
    folder = session.work_dir(spark, "history_export")
    if after_id is not None:
        spark.createDataFrame([(int(after_id),)], "last_id BIGINT").write.mode("append").parquet(
            os.path.join(folder, "_state")
        )
    return export_history(spark, history, folder)


# ---------------------------------------------------------------- full ingest


class IngestStore:
    """Tables of the ingest store, each readable only through committed runs.

    Every attempt of a run writes new folders. The commit marker, one row for each
    table with the folder that counts and the run's largest history id, makes them
    visible together; folders of failed attempts are named nowhere.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.attempt = uuid.uuid4().hex
        self.written: dict[str, str] = {}

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def commits(self) -> dict[int, dict[str, str]]:
        """For each committed run, the folder of each table."""
        marks = read_batches(self.spark, self.path("_commits"))
        runs: dict[int, dict[str, str]] = {}
        for row in marks.select("run", "table", "path").collect() if marks is not None else []:
            runs.setdefault(row["run"], {})[row["table"]] = row["path"]
        return runs

    def committed_runs(self) -> list[int]:
        return sorted(self.commits())

    def last_history_id(self) -> int:
        marks = read_batches(self.spark, self.path("_commits"))
        return 0 if marks is None else marks.agg(F.max("last_id")).first()[0]

    def write(self, table: str, run: int, df: DataFrame) -> DataFrame:
        """Write a table of this attempt and return it as written."""
        path = os.path.join(self.path(table), f"run={run:012d}", f"attempt={self.attempt}")
        self.written[table] = write_new(df, path)
        return self.spark.read.parquet(path)

    def read(self, table: str, runs=None) -> DataFrame | None:
        commits = self.commits()
        paths = [tables[table] for run, tables in sorted(commits.items()) if runs is None or run in set(runs)]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, run: int, last_id: int) -> None:
        rows = [(run, table, path, last_id) for table, path in self.written.items()]
        marker = self.spark.createDataFrame(rows, "run BIGINT, table STRING, path STRING, last_id BIGINT")
        write_batch(marker.coalesce(1), self.path("_commits"), run)

    def publish(self) -> None:
        """Send the quote events of committed runs that aren't on the topic yet."""
        topic = self.path("topic")
        for run, tables in sorted(self.commits().items()):
            if not topic_batch_written(self.spark, topic, QUOTES_TOPIC, run):
                write_topic_batch(self.spark.read.parquet(tables["events"]), topic, QUOTES_TOPIC, run)


def ingest_polls_into(spark: SparkSession, polls: DataFrame, dimension: DataFrame, history: DataFrame,
                      store_root: str, run: int | None = None) -> DataFrame:
    """Ingest ``polls`` into the store as one atomic run and return the appended history rows.

    Polls already logged by a committed run are skipped. The run's tables are
    written first, then the commit marker, then the quote events are published. A
    run that fails before its marker leaves nothing that counts; events that a
    failure kept back go out with the next run.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    store = IngestStore(spark, store_root)
    runs = store.commits()
    if run is None:
        run = (max(runs) + 1) if runs else 0
    elif run in runs:
        store.publish()
        return spark.read.parquet(runs[run]["history"])
    logged = store.read("polls")
    if logged is not None:
        polls = polls.join(logged.select("poll_id"), "poll_id", "left_anti")
    added_before = store.read("assets")
    assets = dimension.select("id", "name", "symbol")
    if added_before is not None:
        assets = assets.unionByName(added_before.select("id", "name", "symbol"))
    before = max(_max_id(history), store.last_history_id())

    f = ingest_frames(polls, assets, before)
    counts = I.poll_counts(f.polls, f.normalized)
    poll_log = counts.join(f.decisions.select("poll_id", "outcome", "stored"), "poll_id", "left")

    store.write("quarantine", run, I.rejected_quotes(f.normalized))
    store.write("assets", run, f.added.drop("first_seq"))
    appended = store.write("history", run, f.history)
    store.write("polls", run, poll_log)
    with_quotes = f.decisions.where(F.col("outcome") != "skipped").select("poll_id")
    events = I.quote_messages(I.quotes_as_events(I.poll_position(f.valid.join(with_quotes, "poll_id", "left_semi"))))
    store.write("events", run, events.select("key", "value"))
    store.commit(run, max(before, _max_id(appended)))
    store.publish()
    return appended


def ingest_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The poll ingest as one batch job over every landed poll; returns the appended history."""
    store = session.work_dir(spark, "ingest_store")
    return ingest_polls_into(
        spark,
        tables.coin_polls(spark, tables_dir),
        tables.assets(spark, tables_dir),
        tables.price_history(spark, tables_dir),
        store,
    )


# Reference SQL (DuckDB) for the history checks and export, over the stored tables.

ORPHAN_HISTORY_ROWS_SQL = """
SELECT h.* FROM price_history h
WHERE h.cryptocurrency_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cryptocurrencies a WHERE a.id = h.cryptocurrency_id)
"""

ORPHAN_TICKS_SQL = """
SELECT id, cryptocurrency_id, price, market_cap, market_cap_rank, total_volume, high_24h, low_24h,
  price_change_percentage_24h, market_cap_change_percentage_24h, timestamp
FROM price_ticks t
WHERE t.cryptocurrency_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cryptocurrencies a WHERE a.id = t.cryptocurrency_id)
"""

REPEATED_QUOTES_SQL = """
SELECT h.id, h.cryptocurrency_id, h.timestamp, min(e.id) AS first_id
FROM price_history h JOIN price_history e
  ON e.id < h.id
 AND e.cryptocurrency_id IS NOT DISTINCT FROM h.cryptocurrency_id AND e.price IS NOT DISTINCT FROM h.price
 AND e.market_cap IS NOT DISTINCT FROM h.market_cap AND e.market_cap_rank IS NOT DISTINCT FROM h.market_cap_rank
 AND e.total_volume IS NOT DISTINCT FROM h.total_volume AND e.high_24h IS NOT DISTINCT FROM h.high_24h
 AND e.low_24h IS NOT DISTINCT FROM h.low_24h
 AND e.price_change_percentage_24h IS NOT DISTINCT FROM h.price_change_percentage_24h
 AND e.market_cap_change_percentage_24h IS NOT DISTINCT FROM h.market_cap_change_percentage_24h
 AND e.timestamp IS NOT DISTINCT FROM h.timestamp
GROUP BY h.id, h.cryptocurrency_id, h.timestamp
"""

EXTRACT_HISTORY_SQL = """
SELECT id, cryptocurrency_id, CAST(price AS VARCHAR) AS price, market_cap, market_cap_rank, total_volume,
  CAST(high_24h AS VARCHAR) AS high_24h, CAST(low_24h AS VARCHAR) AS low_24h,
  CAST(price_change_percentage_24h AS VARCHAR) AS price_change_percentage_24h,
  CAST(market_cap_change_percentage_24h AS VARCHAR) AS market_cap_change_percentage_24h,
  strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM price_history
"""

COMMIT_POLLS_SQL = f"""
SELECT p.poll_id,
  CASE WHEN coalesce(c.valid, 0) = 0 THEN 'skipped' WHEN c.bad > 0 THEN 'aborted' ELSE 'committed' END AS outcome,
  CAST(CASE WHEN coalesce(c.valid, 0) > 0 AND c.bad = 0 THEN c.valid ELSE 0 END AS INT) AS stored
FROM coin_polls p
LEFT JOIN (SELECT poll_id, count(*) AS valid, count(*) FILTER (WHERE NOT ok) AS bad
           FROM ({ingest_sql.CONFORM_HISTORY_SQL}) x GROUP BY poll_id) c USING (poll_id)
"""
