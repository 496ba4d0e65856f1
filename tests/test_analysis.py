"""Market analysis: the jobs against SQL on the stored tables, and their laws on small made-up ones."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from statistics import stdev

import pytest
from tests.conftest import compare_with_sql, data_dir
from pyspark.sql import functions as F

from quotestream.operators import correlations, daily, gaps
from quotestream.operators.audit import MEANS, audit_averages
from quotestream.plans import analysis
from quotestream.sources.candles import CandleStore

SQL = {
    "daily_candles": analysis.DAILY_CANDLES_SQL,
    "market_totals": analysis.MARKET_TOTALS_SQL,
    "asset_risk": analysis.ASSET_RISK_SQL,
    "return_correlations": analysis.RETURN_CORRELATIONS_SQL,
    "asset_price_gaps": analysis.ASSET_PRICE_GAPS_SQL,
}
HISTORY = "id long, cryptocurrency_id long, price decimal(18,2), market_cap long, total_volume long, timestamp timestamp_ntz"


@pytest.mark.parametrize("name", SQL)
def test_job_equals_sql(spark, name):
    folder = data_dir("sf0.01")
    compare_with_sql(getattr(analysis, name)(spark, folder), folder, SQL[name], rel=1e-7)


def history(spark, seed=1, n=400, assets=12, days=40):
    """Made-up quotes: late rows, ties in time, zero caps and days without quotes."""
    draw, start = random.Random(seed), dt.datetime(2025, 12, 20)
    rows = []
    for i in range(n):
        at = start + dt.timedelta(days=draw.choice([0, 1, 2, 3, 9, 10, 11, draw.randrange(days)]), hours=draw.randrange(3))
        cap = draw.choice([0, 10**17, 5, draw.randrange(10**6)])
        rows.append((i * 3, draw.randrange(assets), Decimal(i * 7 % 50) / 4, cap, draw.randrange(10**4), at))
    return spark.createDataFrame(rows, HISTORY)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_candles_do_not_depend_on_the_runs(spark, tmp_path):
    quotes = history(spark).cache()
    tables = []
    for name, bounds in (("once", [None]), ("often", [30, 31, 600, 600, None, None])):
        store = CandleStore(spark, str(tmp_path / name))
        assert store.table().isEmpty() and store.last_id() is None
        changed = [store.update(quotes, upto) for upto in bounds]
        tables.append(rows_of(store.table()))
        assert store.last_id() == 1197
    assert tables[0] == tables[1] and len(tables[0]) > 100
    assert changed[1] == changed[3] == changed[5] == 0 and all(changed[i] for i in (0, 2, 4))


def test_a_stopped_candle_update_leaves_nothing(spark, tmp_path, monkeypatch):
    quotes, store = history(spark).cache(), CandleStore(spark, str(tmp_path))
    store.update(quotes, 600)
    before = rows_of(store.table())

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr("quotestream.sources.candles.write_version", stop)
        with pytest.raises(OSError):
            store.update(quotes)
    assert rows_of(store.table()) == before and store.last_id() == 600
    store.update(quotes)
    assert store.table().agg(F.sum("quotes")).first()[0] == 400


def test_totals_hold_caps_until_the_next_quote(spark):
    quotes, assets = history(spark).cache(), spark.range(1, 12)
    everything = [r for r in quotes.collect() if r["cryptocurrency_id"]]
    expected = []
    for day in sorted({r["timestamp"].date() for r in everything}):
        newest = {}
        for r in sorted(everything, key=lambda r: (r["timestamp"], r["id"])):
            if r["timestamp"].date() <= day:
                newest[r["cryptocurrency_id"]] = r
        total = sum(r["market_cap"] for r in newest.values())
        leader = max(newest.values(), key=lambda r: (r["market_cap"], -r["cryptocurrency_id"]))
        share = leader["market_cap"] / total if total else None
        expected.append((day, len(newest), total, sum(r["total_volume"] for r in newest.values()), leader["cryptocurrency_id"], pytest.approx(share)))
    assert rows_of(daily.market_totals(quotes, assets)) == expected
    late = spark.createDataFrame([(9999, 3, None, 7 * 10**17, 1, dt.datetime(2025, 12, 30, 1))], HISTORY)
    changed = rows_of(daily.market_totals(quotes.unionByName(late), assets))
    assert [r for r in changed if r[0] < dt.date(2025, 12, 30)] == [r for r in expected if r[0] < dt.date(2025, 12, 30)]
    assert daily.market_totals(quotes.limit(0), assets).isEmpty()


def test_correlations_of_all_pairs(spark, monkeypatch):
    """Made-up returns: missing days, constant stretches, and huge values on days that a pair doesn't share."""
    draw, rows = random.Random(5), {}
    for asset in range(30):
        for day in range(25):
            if draw.random() < 0.6:
                rows[asset, day] = 0.25 if asset % 5 == 0 and day < 20 else draw.gauss(0, 1e-9 if day < 12 and asset % 3 == 0 else 100)
    made = [(a, dt.date(2026, 1, 1) + dt.timedelta(days=d), r) for (a, d), r in rows.items()]
    returns = spark.createDataFrame(made, "cryptocurrency_id long, day date, change double")
    expected = {}
    for a in range(30):
        for b in range(a + 1, 30):
            common = [(rows[a, d], rows[b, d]) for d in range(25) if (a, d) in rows and (b, d) in rows]
            if len(common) >= 4:
                means = [math.fsum(x) / len(common) for x in zip(*common, strict=True)]
                xy, xx, yy = (math.fsum((p[i] - means[i]) * (p[j] - means[j]) for p in common) for i, j in ((0, 1), (0, 0), (1, 1)))
                constant = any(len(set(x)) == 1 for x in zip(*common, strict=True))
                expected[a, b] = len(common), None if constant else pytest.approx(xy / math.sqrt(xx) / math.sqrt(yy), abs=1e-7)
    for block in (256, 7):
        monkeypatch.setattr(correlations, "BLOCK", block)
        found = correlations.return_correlations(returns, 4).collect()
        assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected and len(found) == len(expected)
    assert correlations.return_correlations(returns.limit(0)).isEmpty()


def test_risk_of_odd_assets(spark):
    caps = {1: [100, 50, 80, 20], 2: [0, 0], 3: [0, 10, None, 20, 5], 4: [7]}
    rows = [(a * 100 + i, a, None, c, 0, dt.datetime(2026, 1, 1 + i)) for a, cs in caps.items() for i, c in enumerate(cs) if c is not None]
    found = {r[0]: tuple(r)[1:] for r in daily.asset_risk(spark.createDataFrame(rows, HISTORY), spark.range(9)).collect()}
    assert found[1] == (4, 3, pytest.approx(stdev([-0.5, 0.6, -0.75])), pytest.approx(0.8))
    assert found[2] == (2, 0, None, None) and found[3] == (4, 1, None, 0.75) and found[4] == (1, 0, None, 0.0)


def test_gaps_and_appearances_make_up_all_polls(spark):
    draw = random.Random(8)
    rows = [(p, dt.datetime(2026, 1, 1) + dt.timedelta(hours=p // 2), f"c{c}" if c else None) for p in range(60) for c in range(9) if draw.random() < 0.1 + c / 10]
    quotes = spark.createDataFrame(rows, "poll_id long, requested_at timestamp_ntz, coin_id string")
    found = gaps.asset_price_gaps(quotes.union(quotes)).collect()
    counted = sorted({p for p, *_ in rows})
    for coin in {c for *_, c in rows if c}:
        seen = {p for p, _, c in rows if c == coin}
        missed = sum(r["missed_polls"] for r in found if r["coin_id"] == coin)
        assert len(seen) + missed == sum(p >= min(seen) for p in counted)
    for r in found:
        between = [p for p in counted if r["first_missed_poll"] <= p <= r["last_missed_poll"]]
        assert len(between) == r["missed_polls"] and not {p for p, _, c in rows if c == r["coin_id"]} & set(between)
    assert gaps.asset_price_gaps(quotes.limit(0)).isEmpty()


def test_audit_names_what_differs(spark):
    def means(keys, kind):
        schema = ", ".join([f"{kind}", *(f"{c} double" for c in MEANS)])
        return spark.createDataFrame([(k, *values, *[1.0] * (8 - len(values))) for k, *values in keys], schema)

    fresh = means([(1,), (2, 5.0, None), (3, 1.0 + 1e-12), (4,), (None,)], "cryptocurrency_id long")
    published = means([("1",), ("2", 5.1, 2.0), ("3",), ("04",)], "key string")
    found = {r["key"]: (r["status"], r["differing"]) for r in audit_averages(fresh, published).collect()}
    assert found == {"1": ("equal", []), "2": ("wrong", list(MEANS[:2])), "3": ("equal", []), "4": ("missing", []), "04": ("unexpected", [])}


def test_published_means_pass_their_audit(spark, sf0001):
    found = analysis.audit_averages(spark, sf0001)
    assert found.select("key").distinct().count() == found.count() > 0
