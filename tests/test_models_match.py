"""Jobs against plain sequential replays over the stored tables."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from recordyard.plans import catalogue, changes, inventory, requests
from tests import models


def _by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_ingest_products_matches_replay(spark, sf001, out_dir):
    got = _by_seq(requests.ingest_product_requests(spark, sf001, out_dir),
                  "status", "error_code", "product_id", "title", "price", "stock")
    want = models.ingest_products(sf001)
    assert got == want
    catalogue = spark.read.parquet(f"{out_dir}/products")
    n_old = pq.read_metadata(f"{sf001}/products.parquet").num_rows
    n_new = sum(1 for v in want.values() if v[0] == "accepted")
    assert catalogue.count() == n_old + n_new
    ids = [r["id"] for r in catalogue.select("id").collect()]
    assert len(set(ids)) == len(ids)


def test_sum_requests_matches_replay(spark, sf001):
    got = _by_seq(requests.sum_requests(spark, sf001), "status", "error_code", "result")
    want = models.sum_requests(sf001)
    assert got.keys() == want.keys()
    for k, (s, e, r) in want.items():
        gs, ge, gr = got[k]
        assert (gs, ge) == (s, e), k
        assert (gr is None and r is None) or abs(gr - r) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_ledger_matches_replay(spark, folder, out_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = _by_seq(inventory.store_ledger(spark, root, out_dir), "outcome", "cash_after", "lot_stock")
    want, closing, _ = models.store_ledger(models.rows(root, "stores"), models.rows(root, "store_items"),
                                           models.rows(root, "store_ops"))
    assert got.keys() == want.keys()
    for k, (o, c, s) in want.items():
        go, gc, gs = got[k]
        assert (go, gs) == (o, s), (k, got[k], want[k])
        assert (gc is None and c is None) or Decimal(gc) == Decimal(c)
    lots = spark.read.parquet(f"{out_dir}/replay").filter("kind = 'lot'").collect()
    assert {r["seq"]: r["stock"] for r in lots} == closing


@pytest.mark.parametrize("table", ["workspaces", "channels", "members", "messages", "users"])
def test_apply_changes_matches_replay(spark, sf001, out_dir, table):
    fn = getattr(changes, {"workspaces": "apply_workspace_changes", "channels": "apply_channel_changes",
                           "members": "apply_member_changes", "messages": "apply_message_changes",
                           "users": "apply_user_changes"}[table])
    got = _by_seq(fn(spark, sf001, out_dir), "outcome", "error_code")
    calls = [r for r in models.rows(sf001, "requests") if r["route"].split(".")[0] == table]
    stored = models.distinct_by(models.rows(sf001, table), "_id")
    want, final = models.apply_changes(stored, calls, table)
    assert got == want
    snap = spark.read.parquet(f"{out_dir}/snapshot")
    assert snap.count() == len(final)
    kept = {r["_id"]: r.asDict() for r in snap.collect() if r["_id"] in final}
    for rid, row in kept.items():
        for col, val in final[rid].items():
            if hasattr(val, "tzinfo") and val.tzinfo is not None:
                val = val.replace(tzinfo=None)
            assert row[col] == val, (rid, col)


def test_store_revenue_by_day_matches_replay(spark, sf001, out_dir):
    got = {(r["store_id"], r["day"]): (r["n_sales"], Decimal(r["revenue"]))
           for r in inventory.store_revenue_by_day(spark, sf001, out_dir).collect()}
    stores, ops = models.rows(sf001, "stores"), models.rows(sf001, "store_ops")
    want_ops, _, _ = models.store_ledger(stores, models.rows(sf001, "store_items"), ops)
    cash = {s["store_id"]: s["cash"] for s in stores}
    by_seq = {o["seq"]: o for o in ops}
    want = {}
    for seq in sorted(want_ops):
        outcome, after, _ = want_ops[seq]
        op = by_seq[seq]
        if op["store_id"] in cash and after is not None:
            if op["op"] == "sell" and outcome == "ok":
                key = (op["store_id"], op["op_time"].date())
                n, total = want.get(key, (0, Decimal(0)))
                want[key] = (n + 1, total + after - cash[op["store_id"]])
            cash[op["store_id"]] = after
    assert got.keys() == want.keys()
    for k, (n, total) in want.items():
        assert got[k][0] == n and abs(got[k][1] - total) < Decimal("0.000001"), k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_sale_matches_replay(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = _by_seq(inventory.store_sale(spark, root), "outcome", "revenue", "cash_after", "stock_after")
    want = models.store_sales(models.rows(root, "stores"), models.rows(root, "store_items"),
                              models.rows(root, "store_ops"))
    assert got.keys() == want.keys()
    for k, (o, rev, cash, stock) in want.items():
        go, grev, gcash, gstock = got[k]
        assert (go, gstock) == (o, stock), (k, got[k], want[k])
        assert Decimal(grev) == rev and (gcash is None) == (cash is None)
        assert cash is None or Decimal(gcash) == cash


@pytest.mark.parametrize("key", ["workspaces_insert", "channels_insert", "members_insert", "messages_insert",
                                 "workspaces_update", "channels_update", "members_update", "messages_update",
                                 "channels_delete", "members_delete", "messages_delete"])
def test_single_action_jobs_match_replay(spark, sf001, out_dir, key):
    table, kind = key.split("_")
    action = {"insert": "create", "update": "update", "delete": "delete"}[kind]
    got = _by_seq(getattr(changes, key)(spark, sf001, out_dir), "outcome", "error_code")
    calls = [r for r in models.rows(sf001, "requests") if r["route"] == f"{table}.{action}"]
    stored = models.distinct_by(models.rows(sf001, table), "_id")
    want, final = models.apply_changes(stored, calls, table)
    assert got == want
    if action == "create":  # stored rows are left alone and new ones appended
        assert not os.path.exists(f"{out_dir}/snapshot")
        assert len(stored) + spark.read.parquet(f"{out_dir}/created").count() == len(final)
    else:
        assert spark.read.parquet(f"{out_dir}/snapshot").count() == len(final)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_users_insert_matches_reading(spark, folder, out_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["seq"]: (r["status"], r["error_code"], r["new_id"] is not None)
           for r in changes.users_insert(spark, root, out_dir).collect()}
    held = {u["email"] for u in models.rows(root, "users") if u["email"] is not None}
    calls = sorted((c for c in models.distinct_by(models.rows(root, "requests"), "seq")
                    if c["route"] == "users.create"), key=lambda c: c["seq"])
    want = {}
    for c in calls:
        v = models.parse_json(c["body"])
        code = None
        if not isinstance(v, dict):
            code = "body.malformed"
        else:
            for k in ("name", "email", "password"):
                if not (isinstance(v.get(k), str) and v[k] != ""):
                    code = f"{k}.required"
                    break
        if code is None and v["email"] in held:
            code = "email.unique"
        if code is None:
            held.add(v["email"])
        want[c["seq"]] = ("accepted" if code is None else "rejected", code, code is None)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_users_update_matches_replay(spark, folder, out_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = _by_seq(changes.users_update(spark, root, out_dir), "_id", "old_name", "old_email", "old_active",
                  "new_name", "new_email", "new_active")
    calls = [r for r in models.rows(root, "requests") if r["route"] == "users.update"]
    want, final = models.users_update(models.rows(root, "users"), calls)
    assert got == want
    snap = {r["_id"]: (r["name"], r["email"], r["password"], r["active"])
            for r in spark.read.parquet(f"{out_dir}/snapshot").collect()}
    assert snap == {k: (r["name"], r["email"], r["password"], r["active"]) for k, r in final.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_closing_lots_matches_replay(spark, folder, out_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["lot_seq"]: (r["stock"], r["closing_cash"])
           for r in inventory.store_closing_lots(spark, root, out_dir).collect()}
    stores = models.rows(root, "stores")
    lots = models.rows(root, "store_items")
    _, closing, cash = models.store_ledger(stores, lots, models.rows(root, "store_ops"))
    owner = {lot["seq"]: lot["store_id"] for lot in lots}
    owner.update({o["seq"]: o["store_id"] for o in models.rows(root, "store_ops")})
    assert {k: v[0] for k, v in got.items()} == closing
    for seq, (_, c) in got.items():
        want = cash.get(owner[seq])
        assert (c is None and want is None) or Decimal(c) == want


def test_write_text_reads_back(spark, sf001, out_dir):
    got = {r["store_id"]: r["text"] for r in inventory.write_text(spark, sf001, out_dir).collect()}
    assert sorted(r["value"] for r in inventory.read_back_text(spark, f"{out_dir}/cash").collect()) == sorted(got.values())
    smaller = inventory.write_text(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), out_dir)
    texts = sorted(r["text"] for r in smaller.collect())  # a second run replaces all lines of the first
    assert sorted(r["value"] for r in inventory.read_back_text(spark, f"{out_dir}/cash").collect()) == texts
    for s in models.rows(sf001, "stores"):
        text = got[s["store_id"]]
        assert Decimal(text) == s["cash"] and "e" not in text.lower()
        assert "." not in text or not text.endswith(("0", "."))


def test_build_json_records_parse_back(spark, sf001):
    import json
    got = {r["id"]: json.loads(r["json"], parse_float=Decimal) for r in catalogue.build_json_records(spark, sf001).collect()}
    for p in models.rows(sf001, "products"):
        doc = got[p["id"]]
        assert set(doc) == {"id", "title", "price", "stock"}
        assert (doc["id"], doc["title"], doc["stock"]) == (p["id"], p["title"], p["stock"])
        assert (doc["price"] is None and p["price"] is None) or Decimal(doc["price"]) == p["price"]


def test_products_by_id_with_a_list(spark, sf001):
    stored = {p["id"] for p in models.rows(sf001, "products")}
    asked = [0, 1, 1, 2, None, max(stored) + 5]
    got = sorted(r["id"] for r in catalogue.products_by_id(spark, sf001, asked).collect())
    assert got == sorted({i for i in asked if i is not None} & stored)
