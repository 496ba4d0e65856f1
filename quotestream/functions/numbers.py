"""Reading numbers from text without ever failing a job on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point followed by digits,
# with surrounding white space allowed. Exponents, grouping commas, NaN and
# Infinity are not numbers under this rule.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"

# Numeric text as a quote feed may send it, without white space around: a plain
# decimal, a leading or trailing point, and an optional exponent ("9.7e-05").
FEED_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space of any kind, non-breaking spaces and the byte order mark included.
SPACE = r"[\s\x0B\x{85}\p{Z}\x{FEFF}]"


def stripped(text: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(text, f"^{SPACE}+|{SPACE}+$", "")


def plain_decimal_to_double(text: Column) -> Column:
    """The double a plain decimal text spells, else null (never an error)."""
    return F.when(text.rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))


# Exact type for decimal text and decimal columns inside sums: 20 integer and
# 18 fractional digits.
EXACT_DECIMAL = "decimal(38,18)"


def plain_decimal_to_exact(text: Column) -> Column:
    """The exact decimal a plain decimal text spells, else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), F.trim(text).try_cast(EXACT_DECIMAL))


def is_unreadable_decimal(text: Column) -> Column:
    """True for non-null text that is not a plain decimal."""
    return text.isNotNull() & ~text.rlike(PLAIN_DECIMAL)


def decimal_text(value: Column) -> Column:
    """Plain text of a decimal value with its full scale ('0.00', '-1.19393')."""
    return value.cast("string")
