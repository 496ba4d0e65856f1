"""Ingest of hand-built response bodies: each case changes one field of a valid coin.

The coins, names and symbols below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from quotestream.functions import json as J
from quotestream.operators import ingest as I
from quotestream.sources import responses

VALID = {
    "id": "made-up-coin",
    "symbol": "mdc",
    "name": "Made Up Coin",
    "current_price": 12.5,
    "market_cap": 1000000.0,
    "market_cap_rank": 3,
    "total_volume": 5000.0,
    "high_24h": 13.0,
    "low_24h": 12.0,
    "price_change_percentage_24h": 1.5,
    "market_cap_change_percentage_24h": -0.5,
    "last_updated": "2025-03-01T23:25:38.000Z",
}

ABSENT = object()


def coin(**changes):
    c = dict(VALID)
    for k, v in changes.items():
        if v is ABSENT:
            c.pop(k, None)
        else:
            c[k] = v
    return c


def polls(spark, bodies):
    rows = [(i + 1, f"2025-03-0{1 + i % 9} 10:00:00", 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "poll_id BIGINT, requested_at STRING, http_status INT, body STRING").withColumn(
        "requested_at", F.col("requested_at").cast("timestamp_ntz")
    )


def normalize_one(spark, element):
    body = "[" + (element if isinstance(element, str) else json.dumps(element)) + "]"
    df = I.normalize_quotes(responses.explode_responses(polls(spark, [body])))
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def validation_outcome(spark, element):
    body = "[" + (element if isinstance(element, str) else json.dumps(element)) + "]"
    quotes = I.normalize_quotes(responses.explode_responses(polls(spark, [body])))
    valid = I.validate_quotes(quotes).collect()
    rejected = I.rejected_quotes(quotes).collect()
    assert len(valid) + len(rejected) == 1
    return ("kept", valid[0]) if valid else (rejected[0]["reason"], rejected[0])


def test_symbol_is_upper_cased(spark):
    assert normalize_one(spark, coin(symbol="abc"))["symbol"] == "ABC"


@pytest.mark.parametrize("t", ["2025-03-01T23:25:38.999Z", "2025-03-02T06:25:38+07:00"])
def test_time_is_utc_and_truncated(spark, t):
    assert normalize_one(spark, coin(last_updated=t))["last_updated"] == "2025-03-01 23:25:38"


@pytest.mark.parametrize(
    "t,expected",
    [
        ("2025-03-01T23:25:38+0700", "2025-03-01 16:25:38"),
        ("2025-03-01T23:25:38-05:30", "2025-03-02 04:55:38"),
        ("2025-03-01T23:25", "2025-03-01 23:25:00"),
        ("2025-03-01", "2025-03-01 00:00:00"),
        ("2025-03-01T23:25:38.123456789Z", "2025-03-01 23:25:38"),
    ],
)
def test_other_iso_spellings(spark, t, expected):
    row = normalize_one(spark, coin(last_updated=t))
    assert (row["last_updated"], row["parse_error"]) == (expected, False)


@pytest.mark.parametrize("change", [{"last_updated": "nope"}, {"last_updated": "2025-13-01T00:00:00Z"}, {"symbol": 7}])
def test_parse_errors_are_rejected(spark, change):
    reason, _ = validation_outcome(spark, coin(**change))
    assert reason == "parse_error"


@pytest.mark.parametrize("element", [coin(last_updated=None), coin(name=""), "null", coin(current_price=ABSENT), coin(current_price="x")])
def test_missing_essentials_are_rejected(spark, element):
    reason, _ = validation_outcome(spark, element)
    assert reason == "missing_essential"


@pytest.mark.parametrize("change", [{"name": " "}, {"current_price": -1}])
def test_blank_names_and_negative_prices_pass(spark, change):
    assert validation_outcome(spark, coin(**change))[0] == "kept"


@pytest.mark.parametrize("value,expected", [("1.5", 1.5), (None, 0.0), ("", 0.0), ("  ", 0.0), (" 9.7e-05 ", 9.7e-05)])
def test_price_coercion(spark, value, expected):
    kind, row = validation_outcome(spark, coin(current_price=value))
    assert kind == "kept"
    assert row["price"] == pytest.approx(expected)


def test_absent_percentage_is_null_and_zero_in_events(spark):
    body = "[" + json.dumps(coin(price_change_percentage_24h=ABSENT)) + "]"
    quotes = I.normalize_quotes(responses.explode_responses(polls(spark, [body])))
    valid = I.validate_quotes(quotes)
    assert valid.first()["price_change_percentage_24h"] is None
    events = I.quotes_as_events(I.poll_position(valid)).first()
    assert events["avg_price_change_pct"] == 0.0
    assert events["cryptocurrency_id"] == 1


def test_conform_rounds_and_flags_violations(spark):
    bodies = [
        json.dumps([coin(current_price=0.004)]),
        json.dumps([coin(price_change_percentage_24h=123456)]),
        json.dumps([coin(symbol="S" * 21)]),
        json.dumps([coin(current_price=1.005)]),
    ]
    valid = I.validate_quotes(I.normalize_quotes(responses.explode_responses(polls(spark, bodies))))
    rows = {r["poll_id"]: r for r in I.conform_history(valid).collect()}
    assert str(rows[1]["price"]) == "0.00" and rows[1]["ok"]
    assert rows[2]["violation"] == "price_change_percentage_24h" and rows[2]["price_change_percentage_24h"] is None
    assert rows[3]["violation"] == "symbol" and not rows[3]["ok"]
    assert str(rows[4]["price"]) == "1.01"


@pytest.mark.parametrize("body", ["{}", "[]", "not json", '[{"a":1}', None, ""])
def test_bodies_without_an_array_give_no_rows(spark, body):
    assert responses.scan_responses(polls(spark, [body])).count() == 0


def test_failed_fetch_status(spark):
    df = polls(spark, ["[]", None, json.dumps([coin()])]).withColumn(
        "http_status", F.when(F.col("poll_id") == 2, F.lit(None)).otherwise(F.col("http_status"))
    )
    quotes = I.normalize_quotes(responses.explode_responses(df))
    status = {r["poll_id"]: (r["status"], r["fetched"], r["valid"]) for r in I.poll_counts(df, quotes).collect()}
    assert status == {1: ("no valid data", 0, 0), 2: ("fetch failed", 0, 0), 3: ("ok", 1, 1)}


def test_numbers_beside_any_white_space(spark):
    """Made-up texts with non-breaking spaces, a byte order mark and blanks only."""
    texts = [" 1.5 ", "﻿2e1", "   ", "", "1 5", "x"]
    body = json.dumps([{"id": "a", "current_price": t} for t in texts])
    polls = spark.createDataFrame([(1, 200, body)], "poll_id long, http_status int, body string")
    found = I.normalize_quotes(responses.explode_responses(polls.withColumn("requested_at", F.localtimestamp())))
    assert [r["price"] for r in found.orderBy("pos").collect()] == [1.5, 20.0, 0.0, 0.0, None, None]


def test_the_first_whole_number_beyond_bigint_is_a_violation(spark):
    columns = {c: F.lit(1.0) for c in I.NUMBER_FIELDS}
    row = spark.range(1).select(F.lit(1).alias("poll_id"), F.lit(0).alias("pos"), F.lit("n").alias("name"), F.lit("s").alias("symbol"), F.lit("2026-01-01 00:00:00").alias("last_updated"), *(v.alias(c) for c, v in columns.items()))
    for cap, violation in ((2.0**63, "market_cap"), (9.2e18, None), (2.5, None)):
        found = I.conform_history(row.withColumn("market_cap", F.lit(cap))).first()
        assert found["violation"] == violation
    assert found["market_cap"] == 3


def test_a_body_that_imitates_the_end_mark_is_refused(spark):
    """The texts are made up to fool the parser."""
    texts = ['[{"a":1}],"end"] junk', '[1],"x"]', '[1] 2', '[{"a":1}]', " 7 ", None, ""]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", J.to_text(J.parse(F.col("t"))).alias("v"))
    assert [r["v"] for r in found.orderBy("i").collect()] == [None, None, None, '[{"a":1}]', "7", None, None]
