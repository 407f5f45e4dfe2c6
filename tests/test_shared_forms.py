"""The redacted call log, the search index and retention against plain versions."""

import json
import os
import unicodedata
from collections import Counter

import duckdb
import pytest
import regex

from recordyard.functions.redaction import hide_passwords
from recordyard.plans import archive, chat, requests
from tests import models

FOLDERS = ["sf0.01", "odd"]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


# The passwords here are made up for this test.
@pytest.mark.parametrize("text, want, hidden", [
    ('{"password": "x\\"y", "a" : 1.50}', '{"password": "***", "a" : 1.50}', 1),
    ('{"PassWord" :\n[1, {"password": 2}] ,"b":{"password":null}}', '{"PassWord" :\n"***" ,"b":{"password":"***"}}', 2),
    ('{"p\\u0061ssword":{"k":[]}}', '{"p\\u0061ssword":"***"}', 1),
    ('["password", {"my password": "password", "c": "\\"password\\": 1"}]', None, 0),
    ('{"password":' + "9" * 5000 + "}", '{"password":"***"}', 1), ('"password"', None, 0), ("7", None, 0)])
def test_only_values_of_password_keys_are_hidden(text, want, hidden):
    assert hide_passwords(text) == (want or text, hidden)
    assert hide_passwords(want or text)[0] == (want or text)


def _no_passwords(value):
    if isinstance(value, dict):
        return all(v == "***" if k.lower() == "password" else _no_passwords(v) for k, v in value.items())
    return all(map(_no_passwords, value)) if isinstance(value, list) else True


@pytest.mark.parametrize("folder", FOLDERS)
def test_shared_log_holds_every_call_without_passwords(spark, folder, out_dir):
    got = {r["seq"]: r for r in requests.redact_request_log(spark, _root(folder), out_dir).collect()}
    log = {r["seq"]: r for r in models.rows(_root(folder), "requests")}
    assert got.keys() == log.keys()
    for seq, r in got.items():
        body = models.parse_json(log[seq]["body"])
        assert (r["body"] is None) == (body is models.ABSENT)
        if r["body"] is not None:
            assert _no_passwords(json.loads(r["body"]))
            assert r["n_hidden"] or r["body"] == log[seq]["body"]
    assert any(r["n_hidden"] for r in got.values())


def _simple_lower(text):
    return "".join("i" if c == "İ" else c.lower() for c in text)


@pytest.mark.parametrize("folder", FOLDERS)
def test_index_holds_every_word_of_every_message(spark, folder, out_dir):
    got = {(r["word"], r["_id"]): (r["chanel_id"], r["n"]) for r in archive.message_search_index(spark, _root(folder), out_dir).collect()}
    want = {}
    for m in models.distinct_by(models.rows(_root(folder), "messages"), "_id"):
        words = regex.findall(r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*", unicodedata.normalize("NFC", m["content"] or ""))
        want |= {(w, m["_id"]): (m["chanel_id"], n) for w, n in Counter(map(_simple_lower, words)).items()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_retention_equals_sql(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("users", "members", "messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{_root(folder)}/{name}.parquet'")
    got = sorted(tuple(r) for r in chat.user_retention(spark, _root(folder)).collect())
    assert got == sorted(con.execute(chat.USER_RETENTION_SQL).fetchall()) and got
