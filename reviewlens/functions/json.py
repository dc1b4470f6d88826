"""JSON checks on Spark variant values.

Landed payloads are parsed once with ``try_parse_json`` into a VARIANT; these column
helpers then test JSON types exactly (a JSON integer is not a string "5" and not
4.0), which a typed ``from_json`` cannot tell apart because it coerces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(col: Column | str) -> Column:
    """VARIANT of a JSON text; NULL when the text is NULL, empty or not valid JSON."""
    return F.try_parse_json(col)


def get(v: Column, path: str, type_name: str = "variant") -> Column:
    """Field at a JSON path, as a variant or cast to ``type_name``; NULL if absent or not castable."""
    return F.try_variant_get(v, path, type_name)


def kind(v: Column) -> Column:
    """Type name of a scalar variant (STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    # Casting to an empty struct succeeds only for objects and copies no fields.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_list(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as array<variant>; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).isin(*_INTEGER_TYPES), F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | k.startswith("DECIMAL"), F.lit(False))


def is_null_or_absent(v: Column) -> Column:
    """True when a field is missing or holds JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def integer_or_null(v: Column) -> Column:
    """The value when it is a JSON integer that fits an int, else NULL."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "int"))


def string_or_null(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))
