"""Round trips of the tick export through Avro and JSON lines, and clash reports on stored polls."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quotestream.plans import exports, warehouse
from quotestream.schemas import TICK_COLUMNS
from quotestream.sources import tables


def multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_lines_round_trip_keeps_every_row(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    back = exports.scan_ticks_json(spark, folder)
    assert dict(back.dtypes)["market_cap_rank"] == "bigint"
    assert dict(back.dtypes)["price"] == "string"
    original = tables.price_ticks(spark, folder).withColumn("market_cap_rank", F.col("market_cap_rank").cast("bigint"))
    assert multiset(back, TICK_COLUMNS) == multiset(original, TICK_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_avro_round_trip_keeps_types_and_rows(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    back = exports.scan_ticks_avro(spark, folder)
    original = tables.price_ticks(spark, folder).select(*TICK_COLUMNS)
    assert back.dtypes == original.dtypes
    assert multiset(back, TICK_COLUMNS) == multiset(original, TICK_COLUMNS)


def display_text(v) -> str | None:
    """Plain shortest spelling of a number: no exponent, no trailing zeros or point."""
    if v is None or isinstance(v, str):
        return v
    from decimal import Decimal

    text = format(Decimal(repr(float(v))), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


@pytest.mark.parametrize("needle", ["1", "COIN", "0.0", "e", " ", "%"])
def test_search_matches_a_python_model(spark, sf001, needle):
    from quotestream.operators import market as V
    from quotestream.sources import snapshots

    quotes = snapshots.snapshot_quotes(tables.dashboard_snapshots(spark, sf001))
    columns = V.DISPLAYED_COLUMNS
    expected = set()
    for r in quotes.collect():
        texts = [display_text(r[c]) for c in columns]
        if any(t is not None and needle.lower() in t.lower() for t in texts):
            expected.add((r["snapshot_id"], r["pos"]))
    got = {(r["snapshot_id"], r["pos"]) for r in V.search_quotes(quotes, needle).collect()}
    assert got == expected


@pytest.mark.parametrize("as_of", ["2026-01-15 12:34:56", "2026-01-01 00:30:00"])
def test_hourly_series_at_an_earlier_time_matches_brute_force(spark, sf001, as_of):
    from quotestream.plans import market
    from tests.conftest import compare_with_sql

    sql = market.HOURLY_SERIES_SQL.replace(
        "SELECT max(timestamp) AS as_of FROM price_history", f"SELECT TIMESTAMP '{as_of}' AS as_of"
    )
    assert sql != market.HOURLY_SERIES_SQL
    compare_with_sql(market.hourly_series(spark, sf001, as_of=as_of), sf001, sql)


@pytest.mark.parametrize(
    "keys,text,page,size",
    [([("name", "desc")], "1", 1, 10), ([("price", "asc"), ("market_cap", "desc")], "", 0, 50), ([("total_volume", "desc")], "coin", 2, 25)],
)
def test_pages_match_a_python_model(spark, sf001, keys, text, page, size):
    from quotestream.operators import market as V
    from quotestream.sources import snapshots

    quotes = snapshots.snapshot_quotes(tables.dashboard_snapshots(spark, sf001))
    rows = quotes.collect()
    expected = set()
    for sid in {r["snapshot_id"] for r in rows}:
        found = [
            r for r in rows
            if r["snapshot_id"] == sid
            and (text == "" or any(t is not None and text.lower() in t.lower() for t in (display_text(r[c]) for c in V.DISPLAYED_COLUMNS)))
        ]
        ordered = sorted(found, key=lambda r: r["pos"])
        for column, direction in reversed(keys):
            present = [r for r in ordered if r[column] is not None]
            missing = [r for r in ordered if r[column] is None]
            key = (lambda r: r[column].lower()) if column == "name" else (lambda r: r[column])
            ordered = sorted(present, key=key, reverse=(direction == "desc")) + missing
        pages = -(-len(ordered) // size)
        for i, r in enumerate(ordered[page * size:(page + 1) * size]):
            expected.add((sid, r["pos"], i + 1, pages))
    got = {tuple(r) for r in V.page_quotes(quotes, text, keys, page, size).select("snapshot_id", "pos", "row_in_page", "page_count").collect()}
    assert got == expected


def test_top_k_parameters_match_the_reference_sql(spark, sf001):
    from quotestream.plans import ingest, market
    from tests.conftest import compare_with_sql

    top_caps = ingest.TOP_BY_MARKET_CAP_SQL.replace("WHERE place <= 250", "WHERE place <= 5")
    assert top_caps != ingest.TOP_BY_MARKET_CAP_SQL
    compare_with_sql(ingest.top_by_market_cap(spark, sf001, n=5), sf001, top_caps)
    top_ranks = market.TOP_RANKED_SQL.replace("WHERE place <= 5", "WHERE place <= 3")
    assert top_ranks != market.TOP_RANKED_SQL
    compare_with_sql(market.top_ranked(spark, sf001, k=3), sf001, top_ranks)


def test_snapshot_documents_read_from_json(spark):
    import json
    import tempfile

    from quotestream.sources import snapshots

    # Made-up dashboard documents: one with two coins and a null element, one without coins.
    coin = {"name": "Made Up", "symbol": "MDU", "price": 1.5, "market_cap": 10.0, "market_cap_rank": 1.0,
            "total_volume": 2.0, "high_24h": 1.6, "low_24h": 1.4, "price_change_percentage_24h": None,
            "market_cap_change_percentage_24h": 0.5, "last_updated": "2025-01-01T00:00:00Z"}
    docs = [
        {"snapshot_id": 1, "last_updated": "2025-01-01T00:00:05Z", "coins": [coin, None, dict(coin, name="Other", pos=9)]},
        {"snapshot_id": 2, "last_updated": "2025-01-01 00:01:00"},
    ]
    folder = tempfile.mkdtemp(prefix="docs-")
    with open(os.path.join(folder, "docs.json"), "w") as out:
        out.write("\n".join(json.dumps(d) for d in docs))
    quotes = snapshots.snapshot_quotes(snapshots.read_snapshot_documents(spark, folder)).collect()
    assert [(q["snapshot_id"], q["pos"], q["name"]) for q in sorted(quotes, key=lambda q: q["pos"])] == [(1, 0, "Made Up"), (1, 2, "Other")]
    assert str(quotes[0]["snapshot_at"]) == "2025-01-01 00:00:05"


def test_snapshot_document_of_the_history_reads_back_in_rank_order(spark, sf001, tmp_path):
    from quotestream.plans import market
    from quotestream.sources import snapshots

    table = market.market_table_from_history(spark, sf001, str(tmp_path / "document")).collect()
    documents = snapshots.read_snapshot_documents(spark, str(tmp_path / "document"))
    assert documents.count() == 1 and documents.first()["last_updated"] is not None
    coins = sorted(snapshots.snapshot_quotes(documents).collect(), key=lambda q: q["pos"])
    assert [f"{c['name']} ({c['symbol']})" for c in coins] == [r["label"] for r in sorted(table, key=lambda r: r["place"])]


def test_a_market_of_any_size_is_one_document(spark, tmp_path):
    """The coins are made up."""
    from quotestream.plans import market
    from quotestream.sources import snapshots

    coins = spark.range(12_000).selectExpr(
        "cast(id + 1 as int) as place", "concat('Coin \"', id, '\"') as name", "cast(id as string) as symbol", "cast(id as double) as price",
        *(f"cast(null as double) as {c}" for c in ("market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h", "price_change_percentage_24h", "market_cap_change_percentage_24h")),
        "'2026-01-31 00:00:00' as last_updated",
    )
    market.write_snapshot_document(coins.repartition(7), str(tmp_path / "document"))
    (document,) = snapshots.read_snapshot_documents(spark, str(tmp_path / "document")).collect()
    assert [c["price"] for c in document["coins"]] == list(range(12_000)) and document["coins"][5]["name"] == 'Coin "5"'
    market.write_snapshot_document(coins.limit(0), str(tmp_path / "empty"))
    assert snapshots.read_snapshot_documents(spark, str(tmp_path / "empty")).first()["coins"] == []


def test_a_second_result_replaces_the_first_and_leaves_other_files(spark, tmp_path):
    from quotestream.plans.exports import write_result
    from quotestream.sources.folders import latest_version

    folder = tmp_path / "result"
    folder.mkdir()
    (folder / "notes.txt").write_text("kept")
    for value in (1, 2, 2):
        written = write_result(spark.createDataFrame([(value,)], "x long"), str(folder), show=False)
        current = spark.read.schema("x long").json(latest_version(spark, str(folder)))
        assert written.collect() == current.collect() == [(value,)]
    assert (folder / "notes.txt").read_text() == "kept"


def test_incremental_export_runs_cover_every_row_once(spark, sf001):
    import tempfile

    from quotestream.plans import streams
    from tests.conftest import compare_with_sql

    history = tables.price_history(spark, sf001)
    folder = tempfile.mkdtemp(prefix="export-")
    ids = sorted(r["id"] for r in history.select("id").collect())
    parts = [warehouse.export_history(spark, history, folder, upto_id=ids[len(ids) // 3]),
             warehouse.export_history(spark, history, folder, upto_id=ids[2 * len(ids) // 3]),
             warehouse.export_history(spark, history, folder)]
    exported = sorted(r["id"] for p in parts for r in p.select("id").collect())
    assert exported == ids
    assert warehouse.export_history(spark, history, folder).count() == 0
    compare_with_sql(streams.history_averages_to_topic(spark, sf001, runs=3), sf001, streams.HISTORY_MEANS_AS_MESSAGES_SQL)
