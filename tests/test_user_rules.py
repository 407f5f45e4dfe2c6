"""Sign-up rules on the stored users against plain Python readings of the
rules, on the regular and the odd table sets."""

import os
import tempfile

import pytest

from recordyard.plans import users
from tests import models

# JavaScript's white space: tab, line feed, vertical tab, form feed, carriage
# return, space, no-break space, U+1680, U+2000..U+200A, line and paragraph
# separators, U+202F, U+205F, U+3000 and the byte order mark.
JS_SPACE = set("\t\n\x0b\x0c\r \u00a0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff") | {
    chr(c) for c in range(0x2000, 0x200B)}
LOCAL_SPECIALS = set("!#$%&'*+/=?^_`{|}~-")
NAME_EXTRA = set("áéíóúÁÉÍÓÚñÑ")


def _letter_or_digit(ch):
    return ch.isalpha() or ch.isdecimal()


def email_error(e):
    if e is None or e == "":
        return "email.required"
    if any(ch in JS_SPACE for ch in e) or len(e) > 254 or e.count("@") != 1:
        return "email.format"
    local, domain = e.split("@")
    parts = local.split(".")
    if not all(p and all(_letter_or_digit(ch) or ch in LOCAL_SPECIALS for ch in p) for p in parts):
        return "email.format"
    if len(local.encode("utf-8")) > 64:
        return "email.format"
    labels = domain.split(".")
    if len(labels) < 2 or labels[-1].lower() not in ("com", "net", "org", "es"):
        return "email.format"
    for label in labels[:-1]:
        if not label or not _letter_or_digit(label[0]) or not _letter_or_digit(label[-1]):
            return "email.format"
        if not all(_letter_or_digit(ch) or ch == "-" for ch in label):
            return "email.format"
    return None


def name_error(n):
    if n is None or n == "":
        return "name.required"
    size = models.utf16_len(n)
    if size < 4:
        return "name.min"
    if size > 50:
        return "name.max"
    ok = all(("a" <= ch <= "z") or ("A" <= ch <= "Z") or ch in NAME_EXTRA or ch in JS_SPACE for ch in n)
    return None if ok else "name.pattern"


def password_error(p):
    if p is None or p == "":
        return "password.required"
    size = models.utf16_len(p)
    if size < 6:
        return "password.min"
    if size > 30:
        return "password.max"
    first = p
    for brk in ("\n", "\r", "\u2028", "\u2029"):
        first = first.split(brk)[0]
    strong = (any("a" <= ch <= "z" for ch in first) and any("A" <= ch <= "Z" for ch in first)
              and any("0" <= ch <= "9" for ch in first))
    return None if strong else "password.pattern"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("field,job,rule", [
    ("email", users.validate_email, email_error),
    ("name", users.validate_name, name_error),
    ("password", users.validate_password, password_error),
])
def test_rule_matches_reading(spark, scale, field, job, rule):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["_id"]: (r["error_code"], r["ok"]) for r in job(spark, folder).collect()}
    stored = models.rows(folder, "users")
    want = {u["_id"]: (rule(u[field]), rule(u[field]) is None) for u in stored}
    assert got == want


def _first_holders(stored):
    first = {}
    for u in sorted((u for u in stored if u["email"] is not None), key=lambda u: (u["created_at"], u["_id"])):
        first.setdefault(u["email"], u["_id"])
    return first


def split_error(u, first):
    for f in ("name", "email", "password", "created_at", "active"):
        if u[f] is None or (f in ("name", "email", "password") and u[f] == ""):
            return f"{f}.required"
    for code in (email_error(u["email"]), name_error(u["name"]), password_error(u["password"])):
        if code:
            return code
    for f, n in (("name", 50), ("email", 50), ("password", 255)):
        if len(u[f]) > n:
            return f"{f}.max"
    return "email.unique" if first[u["email"]] != u["_id"] else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_users_matches_reading(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["_id"]: (r["status"], r["error_code"]) for r in users.split_users_by_rules(spark, folder).collect()}
    stored = models.rows(folder, "users")
    first = _first_holders(stored)
    want = {}
    for u in stored:
        code = split_error(u, first)
        want[u["_id"]] = ("accepted" if code is None else "rejected", code)
    assert got == want


def _register_error(v):
    if not isinstance(v, dict):
        return "body.malformed"
    for field, rule in (("email", email_error), ("name", name_error), ("password", password_error)):
        x = v.get(field)
        if x is None:
            return f"{field}.required"
        if not isinstance(x, str):
            return f"{field}.type"
        code = rule(x)
        if code:
            return code
    if set(v) - {"email", "name", "password"}:
        return "body.unknown_key"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_register_users_matches_reading(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = {r["seq"]: (r["status"], r["error_code"], r["email"])
           for r in users.register_users(spark, folder, out).collect()}
    held = {u["email"] for u in models.rows(folder, "users") if u["email"] is not None}
    calls = sorted((c for c in models.distinct_by(models.rows(folder, "requests"), "seq")
                    if c["route"] == "auth.register"), key=lambda c: c["seq"])
    want, accepted = {}, 0
    for c in calls:
        v = models.parse_json(c["body"])
        code = _register_error(v)
        email = v.get("email") if isinstance(v, dict) and isinstance(v.get("email"), str) else None
        if code is None and email in held:
            code = "email.unique"
        if code is None:
            held.add(email)
            accepted += 1
        want[c["seq"]] = ("accepted" if code is None else "rejected", code, email)
    assert got == want
    snapshot = spark.read.parquet(f"{out}/users")
    assert snapshot.count() == len(models.rows(folder, "users")) + accepted
    assert snapshot.filter("modified_at IS NULL AND active").count() >= accepted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_registration_matches_reading(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r["seq"]: (r["error_code"], r["ok"]) for r in users.validate_registration(spark, folder).collect()}
    calls = [c for c in models.distinct_by(models.rows(folder, "requests"), "seq") if c["route"] == "auth.register"]
    want = {}
    for c in calls:
        code = _register_error(models.parse_json(c["body"]))
        want[c["seq"]] = (code, code is None)
    assert got == want
