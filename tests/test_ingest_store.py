"""The ingest store: atomic runs, replays that change nothing, and the stream
ending where the batch job ends whatever the batch split."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quotestream.plans.streams import ingest_polls_stream
from quotestream.plans.warehouse import IngestStore, ingest_polls, ingest_polls_into
from quotestream.sources import tables
from quotestream.streaming.ingest import poll_stream, run_poll_ingest

HISTORY_KEY = ["poll_id", "pos", "id", "cryptocurrency_id", "price", "timestamp"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*HISTORY_KEY).collect())


def test_replaying_polls_stores_nothing_twice(spark, sf001):
    polls = tables.coin_polls(spark, sf001)
    dim, hist = tables.assets(spark, sf001), tables.price_history(spark, sf001)
    root = tempfile.mkdtemp(prefix="store-")
    first = rows(ingest_polls_into(spark, polls, dim, hist, root))
    again = ingest_polls_into(spark, polls, dim, hist, root)
    assert again.count() == 0
    store = IngestStore(spark, root)
    assert store.committed_runs() == [0, 1]
    assert rows(store.read("history")) == first
    assert store.read("polls").count() == polls.count()


@pytest.mark.parametrize("stopped_at", ["assets", "history", "events"])
def test_a_run_that_dies_after_writing_a_table_loses_and_repeats_nothing(spark, sf001, monkeypatch, stopped_at):
    polls = tables.coin_polls(spark, sf001)
    dim, hist = tables.assets(spark, sf001), tables.price_history(spark, sf001)
    expected = rows(ingest_polls_into(spark, polls, dim, hist, tempfile.mkdtemp(prefix="store-")))
    root = tempfile.mkdtemp(prefix="store-")
    write = IngestStore.write

    def dies(self, table, run, df):
        written = write(self, table, run, df)
        if table == stopped_at:
            raise InterruptedError
        return written

    some = [r["poll_id"] for r in polls.select("poll_id").orderBy("poll_id").limit(2).collect()]
    with monkeypatch.context() as patch:
        patch.setattr(IngestStore, "write", dies)
        with pytest.raises(InterruptedError):
            ingest_polls_into(spark, polls.where(F.col("poll_id").isin(some)), dim, hist, root)
    assert rows(ingest_polls_into(spark, polls, dim, hist, root)) == expected
    assert rows(IngestStore(spark, root).read("history")) == expected


def test_stream_in_batches_with_a_restart_matches_the_batch_job(spark, sf001):
    polls = tables.coin_polls(spark, sf001)
    dim, hist = tables.assets(spark, sf001), tables.price_history(spark, sf001)
    expected = rows(ingest_polls_into(spark, polls, dim, hist, tempfile.mkdtemp(prefix="store-")))

    landing = tempfile.mkdtemp(prefix="polls-")
    ordered = [r["poll_id"] for r in polls.orderBy("requested_at", "poll_id").select("poll_id").collect()]
    root = tempfile.mkdtemp(prefix="store-")
    # Land the polls in two files; stop after the first and restart from the checkpoint.
    for i, chunk in enumerate([ordered[: len(ordered) // 2], ordered[len(ordered) // 2 :]]):
        polls.where(F.col("poll_id").isin(chunk)).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part-{i}"))
        os.utime(os.path.join(landing, f"part-{i}"), (1_700_000_000 + i, 1_700_000_000 + i))
        store = run_poll_ingest(spark, poll_stream(spark, landing), dim, hist, root)
    assert rows(store.read("history")) == expected
    assert store.read("assets").count() == IngestStore(spark, root).read("assets").count()


def test_a_stream_without_polls_has_the_columns_of_the_batch_job(spark, sf0001, tmp_path):
    for name in ("coin_polls", "cryptocurrencies", "price_history"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if name == "coin_polls" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    nothing = ingest_polls_stream(spark, str(tmp_path))
    assert nothing.isEmpty()
    assert nothing.dtypes == ingest_polls(spark, sf0001).dtypes
