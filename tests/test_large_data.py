"""Results that must not change with the number or size of values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotestream import session
from quotestream.functions import json as J
from quotestream.functions import text as X
from quotestream.operators import aggregates as A
from quotestream.operators.numbering import global_row_number
from quotestream.plans.exports import low_high_by_asset_job
from quotestream.schemas import TICK_COLUMNS, TICK_SCHEMA
from quotestream.sources.ticks import write_ticks_json


def test_twenty_thousand_rows_get_each_number_once(spark):
    ids = spark.range(20_000).select(F.xxhash64("id").alias("id"))
    numbered = global_row_number(ids, ["id"], "n").agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(numbered) == (20_000, 1, 20_000)


def ticks(spark, prices):
    rows = [(i, asset, price, None, None, None, None, None, None, None, None) for i, (asset, price) in enumerate(prices)]
    fields = {f.name: f.dataType.simpleString() for f in TICK_SCHEMA}
    return spark.createDataFrame(rows, ", ".join(f"{c} {fields[c]}" for c in TICK_COLUMNS))


@pytest.mark.parametrize(
    ("prices", "mean"),
    [(["60000000000000000000"] * 2, 6e19), (["1" + "0" * 20, "2"], 5e19), (["1" + "0" * 30], 1e30), (["0." + "0" * 19 + "3", "0"], 1.5e-20), (["0.1", "0.2"], 0.15)],
)
def test_means_count_values_of_any_size(spark, prices, mean):
    found = A.avg_by_asset(A.exact_tick_metrics(ticks(spark, [(1, p) for p in prices]))).first()
    assert found["avg_price"] == pytest.approx(mean, rel=1e-12)


def test_report_numbers_are_rounded_from_the_exact_value(spark):
    values = [912345678901234.125, 1.2345678901234567e19, 0.125, 1.005, 2.675, 99.995, 0.5, 1.5, 2.5, 1e-20, 8.5e27]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for decimals in (0, 2):
        rounded = X.with_exact_rounding(df, {"a": ("x", decimals, True)}).select("x", X.fixed_text("x", "a", decimals, True))
        assert all(text == f"{x:,.{decimals}f}" for x, text in rounded.collect())


def test_plain_numbers_keep_all_digits(spark):
    values = [1.2e-19, 1.23456789e-11, 0.0, -0.5, 1e7, 1e21, 0.001234, 12345678.125, -1.5e-20]
    found = spark.createDataFrame([(v,) for v in values], "x double").select("x", X.plain_number(F.col("x"))).collect()
    for x, text in found:
        plain = format(Decimal(repr(x)), "f")
        assert text == (plain.rstrip("0").rstrip(".") if "." in plain else plain)


def test_only_one_complete_json_value_is_read(spark):
    session.prepare(spark)
    # Made-up messages, most of them damaged on purpose.
    cases = {
        '{"a":1} x': None, '{"a":1}{"b":2}': None, '{"a":1}}': None, '[{"a":1}] trailing': None, '1],[2': None, "": None,
        '{"a":1,"a":2}': '{"a":2}', ' {"a":1} ': '{"a":1}', "[1,2]": "[1,2]",
    }
    df = spark.createDataFrame([(c,) for c in cases], "t string").select("t", J.to_text(J.parse(F.col("t"))))
    assert {t: parsed for t, parsed in df.collect()} == cases


def test_columns_without_any_value_survive_json_files(spark, tmp_path):
    write_ticks_json(ticks(spark, [(1, "5"), (2, None)]), str(tmp_path / "ticks"))
    found = low_high_by_asset_job(spark, str(tmp_path / "ticks"), str(tmp_path / "out"), show=False).collect()
    assert sorted(r["cryptocurrency_id"] for r in found) == [1, 2] and all(r["avg_low_24h"] is None for r in found)
