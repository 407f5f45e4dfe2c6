"""Reading numbers out of text and rounding them the JavaScript way.

Everything here is a regular expression followed by ``try_cast``, so bad
input gives null instead of failing the job (ANSI mode raises on bad casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordyard.functions.text import JS_WHITESPACE_CLASS

_JS_WS = "[" + JS_WHITESPACE_CLASS + "]"
_ASCII_WS = r"[ \t\n\r\f\x{0B}]"

# A plain decimal number: sign, digits with an optional fraction (or a dot
# and digits), optional exponent.
DECIMAL_SYNTAX = r"[+\-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+\-]?[0-9]+)?"


def trim_js(c: Column) -> Column:
    return F.regexp_replace(c, "^" + _JS_WS + "+|" + _JS_WS + r"+\z", "")


def trim_ascii(c: Column) -> Column:
    return F.regexp_replace(c, "^" + _ASCII_WS + "+|" + _ASCII_WS + r"+\z", "")


def leading_int(c: Column) -> Column:
    """parseInt: optional sign and the digits after leading white space, as
    BIGINT; null when there is no digit or the value is out of range."""
    digits = F.regexp_extract(c, "^" + _JS_WS + r"*([+\-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def leading_float(c: Column) -> Column:
    """parseFloat: the longest leading decimal number after white space."""
    text = F.regexp_extract(c, "^" + _JS_WS + "*(" + DECIMAL_SYNTAX + ")", 1)
    return F.when(text != "", text.try_cast("double"))


def whole_number(c: Column) -> Column:
    """Number(): the whole trimmed text read as a decimal number; null for
    blank text or anything that is not decimal syntax."""
    t = trim_js(c)
    return F.when(t.rlike("^" + DECIMAL_SYNTAX + r"\z"), t.try_cast("double"))


def numeric_text_value(c: Column) -> Column:
    """Value of text that reads as a number after trimming ASCII white space."""
    t = trim_ascii(c)
    return F.when(t.rlike("^" + DECIMAL_SYNTAX + r"\z"), t.try_cast("double"))


def round_half_up(x: Column) -> Column:
    """Math.round: halves go toward +infinity (-2.5 -> -2, 2.5 -> 3)."""
    return F.floor(x + F.lit(0.5)).cast("bigint")


def fixed_text(exact: Column, digits: int) -> Column:
    """x rounded half away from zero to ``digits`` decimals, shown with exactly
    that many decimals and no exponent. ``exact`` must be a decimal."""
    return F.round(exact, digits).try_cast(f"decimal(38,{digits})").cast("string")
