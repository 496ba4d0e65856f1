"""Dashboard views, the live feed and the streaming means on hand-built rows.

Coins and prices below are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from quotestream import session
from quotestream.operators import market as V
from quotestream.streaming.feed import LiveFeed, message_stream


def quotes(spark, n, snapshot=1):
    rows = [(snapshot, i, f"Coin {i}", f"C{i}", float(i + 1), 1e6 * (n - i), float(i + 1)) for i in range(n)]
    return spark.createDataFrame(
        rows, "snapshot_id BIGINT, pos INT, name STRING, symbol STRING, price DOUBLE, market_cap DOUBLE, market_cap_rank DOUBLE"
    ).withColumns({c: F.lit(None).cast("double") for c in ("total_volume", "high_24h", "low_24h", "price_change_percentage_24h")})


def test_search_does_not_look_at_symbols(spark):
    q = quotes(spark, 5)
    assert V.search_quotes(q, "c3").count() == 0
    assert V.search_quotes(q, "COIN 3").count() == 1
    assert V.search_quotes(q, "%").count() == 0
    assert V.search_quotes(q, "").count() == 5


def test_select_missing_symbol_takes_first_row(spark):
    row = V.select_quote(quotes(spark, 4), "BTC").first()
    assert (row["pos"], row["matched"]) == (0, False)
    row = V.select_quote(quotes(spark, 4), "C2").first()
    assert (row["pos"], row["matched"]) == (2, True)


def test_pages_of_sixty_rows(spark):
    q = quotes(spark, 60)
    sizes = [V.page_quotes(q, page=p, size=25).count() for p in range(4)]
    assert sizes == [25, 25, 10, 0]
    assert {r["page_count"] for r in V.page_quotes(q, page=2, size=25).collect()} == {3}
    ordered = []
    for p in range(3):
        ordered += [r["pos"] for r in V.page_quotes(q, page=p, size=25).orderBy("row_in_page").collect()]
    assert ordered == list(range(60))


def test_sort_by_name_descending_nulls_last(spark):
    q = quotes(spark, 3).withColumn("name", F.when(F.col("pos") == 1, F.lit(None)).otherwise(F.col("name")))
    placed = {r["pos"]: r["place"] for r in V.sort_quotes(q, [("name", "desc")]).collect()}
    assert placed == {2: 1, 0: 2, 1: 3}


def test_hourly_series_carries_values_forward(spark):
    rows = [(1, 10, "2025-01-01 01:10:00", 1.0), (2, 10, "2025-01-01 01:50:00", 2.0), (3, 10, "2025-01-01 04:05:00", 3.0)]
    history = spark.createDataFrame(rows, "id BIGINT, cryptocurrency_id BIGINT, timestamp STRING, price DOUBLE")
    history = history.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")).withColumn("market_cap", F.col("price") * 10)
    series = V.hourly_series(history, "2025-01-01 23:30:00").orderBy("hour_start").collect()
    assert len(series) == 24
    assert series[0]["price"] is None
    assert [s["price"] for s in series[1:4]] == [2.0, 2.0, 2.0]
    assert all(s["price"] == 3.0 for s in series[4:])


def test_live_feed_stream_keeps_bounded_state(spark):
    work = tempfile.mkdtemp(prefix="feed-")
    landing = os.path.join(work, "landing")
    for batch in range(3):
        rows = [("1", f'{{"cryptocurrency_id":1,"avg_price":{batch * 50 + i}}}', "t", 0, batch * 50 + i, f"2025-01-01 0{batch}:00:{i:02d}") for i in range(50)]
        rows.append(("2", "{bad", "t", 0, batch * 50 + 999, "2025-01-01 09:00:00"))
        df = spark.createDataFrame(rows, "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp STRING")
        df.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(landing)
    feed = LiveFeed(spark, os.path.join(work, "feed"), n=100)
    feed.run(message_stream(spark, landing))
    result = feed.feed().orderBy("place").collect()
    assert len(result) == 100 and result[0]["avg_price"] == 149.0 and result[-1]["avg_price"] == 50.0
    assert feed.rejects().count() == 3


def land(spark, folder, batch, rows):
    schema = ("id BIGINT, cryptocurrency_id BIGINT, price STRING, market_cap BIGINT, market_cap_rank INT, total_volume BIGINT, "
              "high_24h STRING, low_24h STRING, price_change_percentage_24h STRING, market_cap_change_percentage_24h STRING, timestamp STRING")
    df = spark.createDataFrame(rows, schema).coalesce(1)
    df.write.mode("overwrite").format(session.avro_format(spark)).save(os.path.join(folder, f"file-{batch}"))


def tick(i, asset, price, ts="2025-01-01 00:00:00"):
    return (i, asset, price, 100, 1, 10, price, price, None, None, ts)


def test_latest_update_stream_never_moves_back(spark):
    from quotestream.streaming.snapshots import SNAPSHOT_SCHEMA, run_latest_update, snapshot_stream

    work = tempfile.mkdtemp(prefix="marks-")
    landing = os.path.join(work, "landing")
    times = ["2025-01-02 00:00:00", "2025-01-01T00:00:00Z", "not a time", "2025-01-03T00:00:00Z"]
    for i, t in enumerate(times):
        spark.createDataFrame([(i, t, None)], SNAPSHOT_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"doc-{i}"))
        os.utime(os.path.join(landing, f"doc-{i}"), (1_700_000_000 + i, 1_700_000_000 + i))
        marks = run_latest_update(spark, snapshot_stream(spark, landing), os.path.join(work, "state"))
    values = [r["last_updated"] for r in marks.orderBy("batch_id").collect()]
    assert [str(v) for v in values] == ["2025-01-02 00:00:00", "2025-01-02 00:00:00", "2025-01-02 00:00:00", "2025-01-03 00:00:00"]


def test_streams_read_tables_stored_as_files_or_folders(spark, sf0001):
    from quotestream.plans import streams
    from quotestream.sources import tables

    folder = tempfile.mkdtemp(prefix="tables-")
    tables.avg_messages(spark, sf0001).repartition(3).write.parquet(os.path.join(folder, "avg_messages.parquet"))
    as_folder = streams.latest_events(spark, folder).collect()
    as_file = streams.latest_events(spark, sf0001).collect()
    assert len(as_folder) == len(as_file) == 100
    assert [r["offset"] for r in as_folder] == [r["offset"] for r in as_file]


def test_a_file_dated_1970_is_read_after_newer_ones(spark):
    from quotestream.streaming.ingest import POLL_SCHEMA, poll_stream

    folder, work = tempfile.mkdtemp(prefix="polls-"), tempfile.mkdtemp(prefix="polls-read-")
    for poll in (1, 2):
        row = tuple(poll if f.name == "poll_id" else None for f in POLL_SCHEMA)
        spark.createDataFrame([row], POLL_SCHEMA).coalesce(1).write.parquet(f"{folder}/{poll}")
        if poll == 2:
            for name in os.listdir(f"{folder}/2"):
                os.utime(f"{folder}/2/{name}", (86400, 86400))
        stream = poll_stream(spark, folder).writeStream.option("checkpointLocation", f"{work}/state")
        stream.trigger(availableNow=True).start(f"{work}/out", format="parquet").awaitTermination()
    assert sorted(r["poll_id"] for r in spark.read.parquet(f"{work}/out").collect()) == [1, 2]


def count_calls(monkeypatch, where, name):
    calls, plain = [], getattr(where, name)
    monkeypatch.setattr(where, name, lambda df: (calls.append(df.isStreaming), plain(df))[1])
    return calls
