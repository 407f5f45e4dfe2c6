"""Validation rules as column expressions.

Each rule returns the first error code that applies, or null when the value
passes. Codes are ``<field>.<rule>``; within a field the order is required,
type, min, max, then pattern or format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordyard.functions.text import JS_LINE_BREAK_CLASS, JS_WHITESPACE_CLASS, utf16_length

# Characters allowed in the local part of an address besides letters and digits.
EMAIL_LOCAL_SPECIALS = "!#$%&'*+/=?^_`{|}~-"
# Endings (top-level labels) the sign-up rule accepts, compared without case.
EMAIL_ENDINGS = ("com", "net", "org", "es")
EMAIL_MAX_CHARS = 254
EMAIL_LOCAL_MAX_BYTES = 64

_ATOM = r"[\p{L}\p{Nd}" + EMAIL_LOCAL_SPECIALS.replace("-", r"\-").replace("^", r"\^") + r"]+"
_LABEL = r"[\p{L}\p{Nd}](?:[\p{L}\p{Nd}\-]*[\p{L}\p{Nd}])?"
EMAIL_PATTERN = (r"^" + _ATOM + r"(?:\." + _ATOM + r")*@(?:" + _LABEL + r"\.)+(?i:"
                 + "|".join(EMAIL_ENDINGS) + r")\z")
_WS = "[" + JS_WHITESPACE_CLASS + "]"

# Sign-up name rule: length 4..50 (UTF-16 units) of ASCII letters, the
# Spanish acute vowels and ene in either case, and white space.
NAME_MIN, NAME_MAX = 4, 50
NAME_LETTERS = "áéíóúÁÉÍÓÚñÑ"
NAME_PATTERN = r"^[A-Za-z" + NAME_LETTERS + JS_WHITESPACE_CLASS + r"]+\z"

# Sign-up password rule: length 6..30 with a lower-case letter, an upper-case
# letter and a digit (ASCII) before the first line break.
PASSWORD_MIN, PASSWORD_MAX = 6, 30

# Looser address rule used by the login form.
BASIC_EMAIL_PATTERN = r"^(?i)[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}\z"

# Column limits of the SQL users table, in characters.
SQL_LENGTH_LIMITS = (("name", 50), ("email", 50), ("password", 255))

# Required user fields, in reporting order; the text ones also refuse ''.
USER_REQUIRED = ("name", "email", "password", "created_at", "active")
USER_TEXT_FIELDS = ("name", "email", "password")

# Product creation: title at least 4 UTF-16 units; price and stock above zero.
TITLE_MIN = 4


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def email_error(email: Column) -> Column:
    local = F.substring_index(email, "@", 1)
    ok = (email.rlike(EMAIL_PATTERN)
          & ~email.rlike(_WS)
          & (F.length(email) <= EMAIL_MAX_CHARS)
          & (F.octet_length(local) <= EMAIL_LOCAL_MAX_BYTES))
    return (F.when(_blank(email), F.lit("email.required"))
            .when(~ok, F.lit("email.format")))


def name_error(name: Column) -> Column:
    n = utf16_length(name)
    return (F.when(_blank(name), F.lit("name.required"))
            .when(n < NAME_MIN, F.lit("name.min"))
            .when(n > NAME_MAX, F.lit("name.max"))
            .when(~name.rlike(NAME_PATTERN), F.lit("name.pattern")))


def password_error(password: Column) -> Column:
    n = utf16_length(password)
    first_line = F.regexp_extract(password, "^[^" + JS_LINE_BREAK_CLASS + "]*", 0)
    strong = first_line.rlike("[a-z]") & first_line.rlike("[A-Z]") & first_line.rlike("[0-9]")
    return (F.when(_blank(password), F.lit("password.required"))
            .when(n < PASSWORD_MIN, F.lit("password.min"))
            .when(n > PASSWORD_MAX, F.lit("password.max"))
            .when(~strong, F.lit("password.pattern")))


def basic_email_valid(email: Column) -> Column:
    return F.coalesce(email.rlike(BASIC_EMAIL_PATTERN), F.lit(False))


def missing_fields(fields=USER_REQUIRED, text_fields=USER_TEXT_FIELDS) -> Column:
    """Array of '<field>.required' codes for the missing fields, in order."""
    checks = []
    for f in fields:
        c = F.col(f)
        miss = _blank(c) if f in text_fields else c.isNull()
        checks.append(F.when(miss, F.lit(f"{f}.required")))
    return F.array_compact(F.array(*checks))


def length_violations(limits=SQL_LENGTH_LIMITS) -> Column:
    """Array of '<field>.max' codes for fields over their character limit."""
    checks = [F.when(F.length(F.col(f)) > n, F.lit(f"{f}.max")) for f, n in limits]
    return F.array_compact(F.array(*checks))


def product_error(title: Column, price: Column, stock: Column) -> Column:
    """First failing field of a stored catalogue row."""
    return (F.when(title.isNull() | (utf16_length(title) < TITLE_MIN), F.lit("title.invalid"))
            .when(price.isNull() | ~(price > 0), F.lit("price.invalid"))
            .when(stock.isNull() | ~(stock > 0), F.lit("stock.invalid")))
