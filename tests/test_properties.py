"""Properties checked on generated inputs: exact rounding, number reading, order independence."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotestream.functions import text as X
from quotestream.functions.numbers import PLAIN_DECIMAL, plain_decimal_to_double
from quotestream.operators import aggregates

finite = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)
# Values near two-decimal ties, where the exact binary value decides.
near_ties = st.builds(lambda k, s: (k + 0.5) / 100 * s, st.integers(0, 10**7), st.sampled_from([1, -1]))


def python_fixed(x: float, decimals: int, rounding) -> str:
    q = Decimal(1).scaleb(-decimals)
    value = Decimal(x).quantize(q, rounding=rounding)
    text = f"{abs(value):f}"
    return ("-" if x < 0 else "") + text


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(finite, near_ties, st.sampled_from([0.125, 1.005, 2.675, 1800.325, -0.001, 0.0])), min_size=50, max_size=300))
def test_exact_binary_rounding_matches_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "y DOUBLE")
    staged = X.with_exact_rounding(df, {"e": ("y", 2, True), "u": ("y", 2, False)})
    rows = staged.select("y", X.fixed_text("y", "e", 2, False).alias("e"), X.fixed_text("y", "u", 2, False).alias("u")).collect()
    for r in rows:
        assert r["e"] == python_fixed(r["y"], 2, ROUND_HALF_EVEN), r
        assert r["u"] == python_fixed(r["y"], 2, ROUND_HALF_UP), r


texts = st.one_of(
    st.from_regex(r"\s?[+-]?[0-9]{1,6}(\.[0-9]{1,5})?\s?", fullmatch=True),
    st.sampled_from(["", "n/a", "NaN", "Infinity", "-", "null", "1,234.56", "12.3.4", "1e5", ".5", "5.", " 12.50 "]),
    st.text(max_size=8),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=20, max_size=200))
def test_plain_decimal_reading_matches_a_python_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    got = [r["v"] for r in df.select(plain_decimal_to_double(F.col("t")).alias("v")).collect()]
    for text, value in zip(values, got):
        if re.fullmatch(PLAIN_DECIMAL.strip("^$"), text, flags=re.ASCII):
            assert value is not None and math.isclose(value, float(text.strip()), rel_tol=1e-15), (text, value)
        else:
            assert value is None, (text, value)


def test_means_do_not_depend_on_order_or_partitioning(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/price_ticks.parquet")
    base = sorted(aggregates.avg_by_asset(aggregates.exact_tick_metrics(ticks)).collect(), key=lambda r: str(r[0]))
    for seed in (1, 2):
        shuffled = ticks.repartition(7, F.rand(seed)).orderBy(F.rand(seed + 10))
        again = sorted(aggregates.avg_by_asset(aggregates.exact_tick_metrics(shuffled)).collect(), key=lambda r: str(r[0]))
        assert again == base
