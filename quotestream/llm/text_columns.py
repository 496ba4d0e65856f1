"""Words and characters of text columns, as built-in column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_list(text: Column) -> Column:
    """All runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    words = F.btrim(text, F.lit(BLANKS))
    return F.when(words == "", F.array().cast("array<string>")).otherwise(F.split(words, r"[\x20\x09-\x0D]+"))


def word_characters(text: Column) -> Column:
    """Code points of the text that are not blanks."""
    return F.length(reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), BLANKS, text)).cast("long")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to the regular expression class ``characters``.

    Quick for rare ones, as all others go in long runs.
    """
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")
