"""Typed access to raw JSON request bodies through Spark's VARIANT type.

A body is well formed when, after surrounding JSON white space, it holds
exactly one JSON value and no object in it repeats a key. ``try_parse_json``
already refuses repeated keys and bad syntax, but it stops after the first
value and ignores whatever follows, so ``{"a":1}{"b":2}`` would pass. Two
wrapped parses close that gap without leaving the JVM:

* ``[body]`` must parse to an array with exactly one element, and
* ``{"k":body}`` must parse.

Trailing text that starts with ``]`` survives the first wrapper but breaks
the second; text starting with ``}`` breaks the first; text starting with
``,`` either breaks the first or gives it a second element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names for JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def parse_value(body: Column) -> Column:
    """VARIANT of a well-formed body, or SQL null when it is malformed.

    A body that is the JSON literal ``null`` gives a variant null, which is
    not SQL null: it is well formed.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    guard = F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    return F.when(guard.isNotNull() & first.isNotNull() & second.isNull(), first)


def json_type(v: Column) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN or VOID (JSON null); SQL null when absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def parse_object(body: Column) -> Column:
    """VARIANT of a body that is exactly one JSON object, else SQL null."""
    v = parse_value(body)
    return F.when(is_object(v), v)


def field(obj: Column, key: str) -> Column:
    """The value under a top-level key: SQL null when the key is absent,
    a variant null when it holds JSON null."""
    return F.try_variant_get(obj, f"$['{key}']", "variant")


def is_present(v: Column) -> Column:
    """The key exists (its value may be JSON null)."""
    return v.isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(json_type(v) == "BOOLEAN", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(_NUMBER_TYPES), F.lit(False))


def as_string(v: Column) -> Column:
    """Text of a JSON string, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """Value of a JSON number as a double, else null."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_decimal(v: Column, precision: int = 38, scale: int = 6) -> Column:
    """Value of a JSON number as a decimal (null when it does not fit)."""
    return F.when(is_number(v), F.try_variant_get(v, "$", f"decimal({precision},{scale})"))


def as_boolean(v: Column) -> Column:
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))


def json_text(v: Column) -> Column:
    """The value written back as compact JSON text."""
    return F.to_json(v)


def number_text(body: Column, key: str) -> Column:
    """A JSON number under a top-level key as the body writes it (``1e3`` stays
    ``1e3``), else null. The text counts only if it has the parsed value, so a
    key of the same name inside another object isn't taken for it."""
    pattern = f'"{key}"' + r"\s*:\s*(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    value = as_double(field(parse_object(body), key))
    return F.get(F.filter(F.regexp_extract_all(body, F.lit(pattern), F.lit(1)),
                          lambda t: t.try_cast("double") == value), 0)


def without_password(body: Column) -> Column:
    """The body's text with the value of every ``password`` key hidden, also when
    the text breaks off inside it."""
    return F.regexp_replace(body, r'("password"\s*:\s*)("(?:[^"\\]|\\.)*(?:"|\\?$)|[^",}\s][^,}]*)', '$1"***"')


def object_keys(obj: Column) -> Column:
    """Top-level keys of an object, sorted by code point."""
    return F.sort_array(F.json_object_keys(F.to_json(obj)))
