"""Text measures and formats that must agree with JavaScript semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters JavaScript's \s matches: tab, line feed, vertical tab, form
# feed, carriage return, space, no-break space, the Unicode space separators,
# the line and paragraph separators and the byte-order mark. Written as the
# body of a Java regex character class.
JS_WHITESPACE_CLASS = (r"\t\n\x{0B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}"
                       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}")

# Line terminators that end a line for JavaScript's '.': LF, CR, U+2028, U+2029.
JS_LINE_BREAK_CLASS = r"\n\r\x{2028}\x{2029}"


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as JavaScript's String.length counts it."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def decimal_text(c: Column) -> Column:
    """Shortest plain text of a decimal: no trailing fraction zeros, no dot when
    whole, no exponent (1250.500000 -> '1250.5', 10.00 -> '10', 0 -> '0')."""
    plain = c.cast("string")
    has_dot = plain.contains(".")
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")
    text = F.when(has_dot, trimmed).otherwise(plain)
    return F.when(text == "-0", F.lit("0")).otherwise(text)


def text_or_null(c: Column) -> Column:
    """The value, or the word 'null' when it is null (as string concatenation
    in JavaScript renders it)."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone:
    whole days since the epoch, counted from the instant itself."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
