"""Jobs over request bodies against strict Python JSON readings of the log."""

import os
import re

import pytest

from recordyard.plans import requests
from tests import models

OBJECT_ID = re.compile(r"[0-9a-f]{24}")


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _calls(folder, route=None):
    rows = models.distinct_by(models.rows(folder, "requests"), "seq")
    return [r for r in rows if route is None or r["route"] == route]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_json_bodies(spark, scale):
    folder = _folder(scale)
    got = {r["seq"]: (r["route"], r["well_formed"], r["is_object"], r["keys"])
           for r in requests.parse_json_bodies(spark, folder).collect()}
    want = {}
    for c in _calls(folder):
        v = models.parse_json(c["body"])
        obj = isinstance(v, dict)
        want[c["seq"]] = (c["route"], v is not models.ABSENT, obj, sorted(v) if obj else None)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_defaults(spark, scale):
    folder = _folder(scale)
    got = {r["seq"]: (r["id_user"], r["id_workspace"], r["role"], r["created_at"])
           for r in requests.apply_defaults(spark, folder).collect()}
    want = {}
    for c in _calls(folder, "members.create"):
        v = models.parse_json(c["body"])
        if not isinstance(v, dict):
            continue
        role = v.get("role", "user")
        if role is not None and not isinstance(role, str):
            continue  # a number or boolean role is not fixed by the rule
        text = [v.get(k) if isinstance(v.get(k), str) else None for k in ("id_user", "id_workspace")]
        want[c["seq"]] = (*text, role, c["received_at"].replace(tzinfo=None))
    assert {k: got[k] for k in want} == want
    assert len(got) == sum(isinstance(models.parse_json(c["body"]), dict)
                           for c in _calls(folder, "members.create"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_schema(spark, scale):
    folder = _folder(scale)
    got = {r["seq"]: (r["ok"], r["error_code"], r["id_user"], r["id_workspace"], r["role"])
           for r in requests.conform_schema(spark, folder).collect()}
    want = {}
    for c in _calls(folder, "members.create"):
        v = models.parse_json(c["body"])
        if not isinstance(v, dict):
            want[c["seq"]] = (False, "body.malformed", None, None, None)
            continue
        role = v.get("role")
        if role is not None and not isinstance(role, (str, dict, list)):
            continue  # numbers and booleans become their JSON text; the spelling is not fixed here
        error = None
        for k in ("id_user", "id_workspace"):
            x = v.get(k)
            if error is None and x is not None and not (isinstance(x, str) and OBJECT_ID.fullmatch(x)):
                error = f"{k}.type"
        if error is None and isinstance(role, (dict, list)):
            error = "role.type"
        if error:
            want[c["seq"]] = (False, error, None, None, None)
        else:
            want[c["seq"]] = (True, None, v.get("id_user"), v.get("id_workspace"), role)
    assert {k: got[k] for k in want} == want
    assert len(got) == len(_calls(folder, "members.create"))


def test_assign_object_ids(spark):
    folder = _folder("sf0.01")
    first = {r["seq"]: (r["route"], r["new_id"]) for r in requests.assign_object_ids(spark, folder).collect()}
    again = {r["seq"]: (r["route"], r["new_id"]) for r in requests.assign_object_ids(spark, folder).collect()}
    assert first == again
    creates = [c for c in _calls(folder) if c["route"].endswith(".create")
               and c["route"].split(".")[0] in ("users", "workspaces", "channels", "members", "messages")]
    assert set(first) == {c["seq"] for c in creates}
    ids = [i for _, i in first.values()]
    assert all(OBJECT_ID.fullmatch(i) for i in ids) and len(set(ids)) == len(ids)
    stored = {r["_id"] for t in ("users", "workspaces", "channels", "members", "messages")
              for r in models.rows(folder, t)}
    assert not stored & set(ids)
