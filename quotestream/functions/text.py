"""Display formatting as column expressions (no Python per row).

Three rounding rules appear in the reports:

* report style: ties to even on the exact binary value, as Python's format
  does (0.125 -> 0.12, 1.005 -> 1.00);
* fixed-point style: half away from zero on the exact binary value, as a
  browser's ``toFixed`` does (0.125 -> 0.13);

  both through :func:`with_exact_rounding` and :func:`fixed_text`;
* display style (:func:`grouped`): half away from zero on the shortest decimal
  spelling of the double (1.005 -> 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Veltkamp splitting constant (2**27 + 1) for error-free products of doubles.
_SPLIT = 134217729.0
_HALF = 2.0**32


def with_exact_rounding(df: DataFrame, specs: dict[str, tuple[str, int, bool]]) -> DataFrame:
    """Add ``_r_<name>``: |y| * 10**decimals rounded to an integer on the exact binary value of y.

    ``specs`` maps a name to (column holding y, decimals, ties_even). |y| falls into its
    whole part and its fraction without loss. The product fraction * P is split into p + err exactly
    (Dekker's algorithm), so the distance to the half-way point has its true sign; only
    an exact binary tie uses the tie rule (to even, or away from zero). The steps are
    separate projections so each generated expression stays small.
    """
    stage0, stage1, stage2, stage3 = {}, {}, {}, {}
    for name, (y, _, _) in specs.items():
        a = F.abs(F.col(y))
        stage0[f"_w_{name}"] = a - a % F.lit(1.0)
        stage0[f"_f_{name}"] = a % F.lit(1.0)
    df = df.withColumns(stage0)
    for name, (_, decimals, _) in specs.items():
        stage1[f"_p_{name}"] = F.col(f"_f_{name}") * F.lit(float(10**decimals))
        stage1[f"_c_{name}"] = F.col(f"_f_{name}") * F.lit(_SPLIT)
    df = df.withColumns(stage1)
    for name, (_, decimals, _) in specs.items():
        f, c, p = F.col(f"_f_{name}"), F.col(f"_c_{name}"), F.col(f"_p_{name}")
        hi = c - (c - f)
        scale = F.lit(float(10**decimals))
        stage2[f"_e_{name}"] = (f - hi) * scale - (p - hi * scale)
        stage2[f"_k_{name}"] = F.floor(p)
    df = df.withColumns(stage2)
    for name, (_, decimals, ties_even) in specs.items():
        p, e, k, w = (F.col(f"_{t}_{name}") for t in ("p", "e", "k", "w"))
        d = (p - k - F.lit(0.5)) + e
        odd = (k % 2 == 1) if decimals else (w % F.lit(2.0) == 1)
        up = F.when(d > 0, F.lit(True)).when(d < 0, F.lit(False)).otherwise(odd if ties_even else F.lit(True))
        rounded = (k + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("decimal(4,0)")
        # A long holds either half exactly; a direct cast to decimal would round from 2**53 on.
        high, low = F.floor(w / F.lit(_HALF)), (w % F.lit(_HALF)).cast("long")
        high = F.when(w < F.lit(_HALF * 2.0**62), high.cast("decimal(20,0)"))
        whole = (high * F.lit(int(_HALF)).cast("decimal(10,0)") + low) * F.lit(10**decimals).cast("decimal(4,0)")
        stage3[f"_r_{name}"] = (whole + rounded).cast("decimal(38,0)")
    df = df.withColumns(stage3)
    return df.drop(*[f"_{t}_{n}" for n in specs for t in ("p", "c", "e", "k", "w", "f")])


def fixed_text(df_y: str, name: str, decimals: int, group: bool) -> Column:
    """Text of a value rounded by :func:`with_exact_rounding` ('-' kept for negatives)."""
    y = F.col(df_y)
    r = F.col(f"_r_{name}")
    digits = r.cast("string")
    digits = F.lpad(digits, F.greatest(F.length(digits), F.lit(decimals + 1)), F.lit("0"))
    text = F.substring(digits, F.lit(1), F.length(digits) - decimals)
    if group:
        text = F.format_number(text.cast("decimal(38,0)"), 0)
    if decimals:
        text = F.concat(text, F.lit("."), F.right(digits, F.lit(decimals)))
    signed = F.concat(F.when(y < 0, F.lit("-")).otherwise(F.lit("")), text)
    fallback = F.format_number(y, decimals)
    if not group:
        fallback = F.regexp_replace(fallback, ",", "")
    return F.when(y.isNull() | F.isnan(y), F.lit(None)).when(r.isNotNull(), signed).otherwise(fallback)


def grouped(x: Column, decimals: int) -> Column:
    """Comma-grouped fixed decimals, half away from zero on the shortest spelling."""
    return F.format_string(f"%,.{decimals}f", x)


def dollars(x: Column, decimals: int) -> Column:
    """'$1,234.50'; negatives as '-$1,234.50'."""
    body = grouped(F.abs(x), decimals)
    return F.when(x.isNotNull(), F.concat(F.when(x < 0, F.lit("-$")).otherwise(F.lit("$")), body))


def plain_number(x: Column) -> Column:
    """Shortest plain decimal spelling without exponent or trailing zeros ('10000000', '0.000123')."""
    text = F.abs(x).cast("string")
    mantissa, power = F.split_part(text, F.lit("E"), F.lit(1)), F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    power = F.coalesce(power, F.lit(0))
    whole, part = F.split_part(mantissa, F.lit("."), F.lit(1)), F.split_part(mantissa, F.lit("."), F.lit(2))
    # The digits with so many zeros on both sides that the point can move to its place.
    digits = F.concat(F.repeat(F.lit("0"), -power), whole, part, F.repeat(F.lit("0"), power))
    point = F.length(whole) + F.greatest(power, F.lit(0))
    moved = F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))
    plain = F.regexp_replace(F.regexp_replace(moved, r"\.?0*$", ""), r"^0+(?=\d)", "")
    signed = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), plain)
    return F.when(x.isNotNull() & ~F.isnan(x), signed)


_UNITS = ((1e12, "T"), (1e9, "B"), (1e6, "M"), (1e3, "K"))


def compact_dollars(x: Column, decimals: int, group_top: bool = True) -> Column:
    """Compact dollars with unit T, B, M or K, moving up a unit when rounding reaches 1000.

    Rounding is half away from zero on the shortest spelling of the scaled value.
    """
    a = F.abs(x)
    sign = F.when(x < 0, F.lit("-$")).otherwise(F.lit("$"))
    # Scale by each unit; pick the largest unit whose rounded value is at least 1.
    choices = [(1.0, "")] + [(u, s) for u, s in reversed(_UNITS)]
    expr = None
    for u, s in choices:
        scaled = F.round(a / F.lit(u), decimals)
        body = F.concat(F.format_string(f"%{',' if s == 'T' and group_top else ''}.{decimals}f", scaled), F.lit(s))
        cond = scaled < 1000 if s != "T" else F.lit(True)
        expr = F.when(cond, body) if expr is None else expr.when(cond, body)
    return F.when(x.isNotNull(), F.concat(sign, expr))


def short_unit(x: Column) -> tuple[Column, Column]:
    """(scaled value, unit) for short dollars: B, M or K from 1e9, 1e6, 1e3, else no unit."""
    scaled = (
        F.when(x >= 1e9, x / F.lit(1e9)).when(x >= 1e6, x / F.lit(1e6)).when(x >= 1e3, x / F.lit(1e3)).otherwise(x)
    )
    unit = F.when(x >= 1e9, F.lit("B")).when(x >= 1e6, F.lit("M")).when(x >= 1e3, F.lit("K")).otherwise(F.lit(""))
    return scaled, unit


def direction(x: Column) -> Column:
    return F.when(x >= 0, F.lit("up")).when(x < 0, F.lit("down"))


def hour_label(ts: Column) -> Column:
    """Unpadded UTC hour then ':00' ('0:00', '13:00')."""
    return F.concat(F.hour(ts).cast("string"), F.lit(":00"))
