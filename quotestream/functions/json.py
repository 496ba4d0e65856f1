"""JSON field access through Spark's variant type.

Parsing a text once into a variant lets a job tell a JSON null from an absent
field and a number from a numeric string, which typed ``from_json`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
INTEGER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT)$"


def parse(text: Column) -> Column:
    """Variant of a JSON text; null when the text is not one complete JSON value.

    Spark's parser stops after the first value, so the text is read as the first
    of two array elements: only then is the second one the end mark, a hash that no
    text can hold of itself. Of repeated keys in an object the last counts (see
    ``session.prepare``).
    """
    mark = F.md5(text.cast("binary"))
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>")
    # Inside the function the parsed array is a value; written out, it would be parsed for each use.
    whole = F.transform(F.array(both), lambda b: F.when((F.size(b) == 2) & (F.try_variant_get(b[1], "$", "string") == mark), b[0]))
    return whole[0]


def is_object_text(text: Column) -> Column:
    """True when a text that parses as JSON is an object (first token '{')."""
    return text.rlike(r"^\s*\{")


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """Type name of a variant value: BIGINT, DOUBLE, DECIMAL(p,s), STRING, VOID (JSON null), ..."""
    return F.schema_of_variant(value)


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def to_text(value: Column) -> Column:
    """JSON text of a variant value; a JSON null gives 'null'."""
    return F.when(value.isNotNull(), F.to_json(value))
