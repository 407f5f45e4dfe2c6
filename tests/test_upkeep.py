"""Upkeep, audit, archive and restocking jobs against plain versions of them."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.readwriter import DataFrameWriter
from recordyard.plans import archive, chat, restock, upkeep
from recordyard.sources.tables import load
from tests import models

FOLDERS = ["sf0.01", "odd"]


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def _sql(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("users", "workspaces", "channels", "members", "messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows), key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphans_are_removed_with_what_hangs_on_them(spark, folder, out_dir):
    got = _rows(upkeep.remove_orphans(spark, _root(folder), f"{out_dir}/first"))
    assert got == _sql(_root(folder), upkeep.REMOVE_ORPHANS_SQL)
    assert {r[2] for r in got} == {"missing", "removed"}
    tables = {name: load(spark, _root(folder), name) for name in ("users", "workspaces")}
    for name in upkeep.PARENTS:
        tables[name] = spark.read.parquet(f"{out_dir}/first/{name}/cause=kept")
        stored = load(spark, _root(folder), name, distinct=True)
        assert tables[name].columns == stored.columns
        assert tables[name].exceptAll(stored).isEmpty()
        assert tables[name].count() == stored.count() - sum(r[0] == name for r in got)
    again = upkeep.drop_orphans(tables, f"{out_dir}/second")
    assert all(rows.filter("cause != 'kept'").isEmpty() for rows in again.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_users_keep_their_memberships(spark, folder, out_dir):
    got = _rows(upkeep.merge_duplicate_users(spark, _root(folder), f"{out_dir}/first"))
    assert got == _sql(_root(folder), upkeep.MERGE_DUPLICATE_USERS_SQL)
    users, members = (spark.read.parquet(f"{out_dir}/first/{name}") for name in ("users", "members"))
    kept = {r[0]: r[2] for r in got}
    want = {m["_id"]: kept.get(m["id_user"], m["id_user"]) for m in models.rows(_root(folder), "members")}
    assert {m["_id"]: m["id_user"] for m in members.collect()} == want
    assert upkeep.merge_users(users, members, f"{out_dir}/second").isEmpty()


def _audit(root):
    """Calls one by one over the tables as they are at each."""
    held = {t: {r["_id"]: dict(r) for r in models.rows(root, t)} for t in ("members", "channels")}
    types = {"members": {"id_user": str, "id_workspace": str, "role": str},
             "channels": {"id_workspace": str, "name": str, "active": bool}}
    out = []
    for call in sorted(models.distinct_by(models.rows(root, "requests"), "seq"), key=lambda r: r["seq"]):
        table, _, action = call["route"].partition(".")
        if table not in ("members", "channels", "messages"):
            continue
        body = models.parse_json(call["body"])
        if not isinstance(body, dict):
            continue
        if table == "messages":
            names = [body.get(k) for k in ("sender_member_id", "chanel_id", "content")]
            if action == "create" and all(isinstance(n, str) and n for n in names):
                member, channel = held["members"].get(names[0]), held["channels"].get(names[1])
                same = member and channel and member["id_workspace"] and member["id_workspace"] == channel["id_workspace"]
                verdict = "no_member" if not member else "no_channel" if not channel else "ok" if same else "other_workspace"
                out.append((call["seq"], *names[:2], member and member["role"], verdict))
        elif action == "delete":
            held[table].pop(call["target_id"], None)
        elif action == "update" and call["target_id"] in held[table]:
            new = {k: v for k, v in body.items() if k in types[table]}
            if all(v is None or isinstance(v, types[table][k]) for k, v in new.items()):
                held[table][call["target_id"]].update(new)
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_posts_are_audited_as_of_their_call(spark, folder):
    assert _rows(upkeep.audit_message_posts(spark, _root(folder))) == _audit(_root(folder))


def test_audited_calls_are_read_and_parsed_once(spark, out_dir, monkeypatch):
    reads, original = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        reads.append(self._df._jdf.queryExecution().executedPlan().toString().count("requests.parquet"))
        return original(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    upkeep.audit_message_posts(spark, _root("odd")).write.parquet(f"{out_dir}/audit")
    assert sum(reads) == 3  # posts, and changes of members and of channels


def test_later_calls_never_count_in_the_audit(spark, tmp_path):
    # Ids and calls are made up for this test.
    when = dt.datetime(2024, 1, 1)
    spark.createDataFrame([("m", "u", "w", "user", when)], load(spark, _root("odd"), "members").schema) \
        .write.parquet(f"{tmp_path}/members.parquet")
    spark.createDataFrame([("c", "w", "general", True, when, None)], load(spark, _root("odd"), "channels").schema) \
        .write.parquet(f"{tmp_path}/channels.parquet")
    post = '{"chanel_id": "c", "sender_member_id": "m", "content": "x"}'
    log = [("messages.create", None, post), ("members.update", "m", '{"role": null}'), ("messages.create", None, post),
           ("channels.update", "c", '{"id_workspace": "v"}'), ("messages.create", None, post),
           ("members.update", "m", '{"role": "admin", "id_workspace": "v"}'), ("messages.create", None, post),
           ("channels.delete", "c", "{}"), ("messages.create", None, post),
           ("members.delete", "m", "{}"), ("messages.create", None, post)]
    spark.createDataFrame([(i, when, *call) for i, call in enumerate(log)], load(spark, _root("odd"), "requests").schema) \
        .write.parquet(f"{tmp_path}/requests.parquet")
    got = {r["seq"]: (r["role"], r["verdict"]) for r in upkeep.audit_message_posts(spark, str(tmp_path)).collect()}
    assert got == {0: ("user", "ok"), 2: (None, "ok"), 4: (None, "other_workspace"), 6: ("admin", "ok"),
                   8: ("admin", "no_channel"), 10: (None, "no_member")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_archive_holds_every_message_once_and_in_order(spark, folder, out_dir):
    root = _root(folder)
    got = {(r["chanel_id"], r["day"]): (r["id_workspace"], [tuple(m) for m in r["messages"]])
           for r in archive.export_chat_archive(spark, root, out_dir).collect()}
    by_id = {t: {r["_id"]: r for r in models.rows(root, t)} for t in ("channels", "workspaces", "members", "users")}
    want, aside = defaultdict(list), set()
    for m in models.distinct_by(models.rows(root, "messages"), "_id"):
        channel = by_id["channels"].get(m["chanel_id"])
        if not channel or channel["id_workspace"] not in by_id["workspaces"]:
            aside.add(m["_id"])
            continue
        user = by_id["users"].get(by_id["members"].get(m["sender_member_id"], {}).get("id_user"))
        at = m["created_at"].replace(tzinfo=None)
        want[m["chanel_id"], at.date()].append((m["_id"], at, m["sender_member_id"], user and user["name"], m["content"]))
    assert got == {k: (by_id["channels"][k[0]]["id_workspace"], sorted(v, key=lambda m: (m[1], m[0]))) for k, v in want.items()}
    assert {r["_id"] for r in spark.read.parquet(f"{out_dir}/unplaced").collect()} == aside


@pytest.mark.parametrize("folder", FOLDERS)
def test_restocking_takes_the_cheapest_offer_that_suffices(spark, folder, out_dir):
    root = _root(folder)
    stores, lots, ops = (models.rows(root, t) for t in ("stores", "store_items", "store_ops"))
    outcomes, _, _ = models.store_ledger(stores, lots, ops)
    missed = defaultdict(int)
    for op in models.distinct_by(ops, "seq"):
        if op["op"] == "sell" and (op["qty"] or 0) > 0 and outcomes[op["seq"]][0] == "insufficient_stock":
            missed[op["store_id"], op["item_id"]] += op["qty"]
    first = {}
    for offer in sorted(models.rows(root, "supplier_items"), key=lambda r: r["seq"]):
        first.setdefault((offer["supplier_id"], offer["item_id"]), offer)
    cash = {s["store_id"]: s["cash"] for s in stores}
    for seq, store in sorted((op["seq"], op["store_id"]) for op in models.distinct_by(ops, "seq")):
        cash[store] = outcomes[seq][1]
    got = {(r["store_id"], r["item_id"]): r for r in restock.plan_restock(spark, root, out_dir).collect()}
    assert {k: r["missed_qty"] for k, r in got.items()} == missed and missed
    for (store, _), r in got.items():
        fit = [o for o in first.values() if o["name"] == r["name"] and (o["stock"] is None or o["stock"] >= r["missed_qty"])]
        best = min(fit, key=lambda o: (o["price"], o["seq"]), default=None)
        assert (r["offer_seq"], r["supplier_id"], r["unit_price"]) == (
            (best["seq"], best["supplier_id"], best["price"]) if best else (None, None, None))
        assert r["cost"] == (best and best["price"] * r["missed_qty"])
        assert r["affordable"] == (best and r["cost"] <= cash[store])


def test_offers_without_stock_limit_and_ties(spark):
    offers = spark.createDataFrame(
        [("tea", Decimal(3), 9, 1, None), ("tea", Decimal(2), 5, 2, 10), ("tea", Decimal(2), 4, 3, 10),
         ("tea", Decimal(1), 7, 4, 2), (None, Decimal(1), 8, 5, None)],
        "name string, price decimal(18,2), seq long, supplier_id long, stock long")
    wanted = spark.createDataFrame([("tea", 2), ("tea", 10), ("tea", 11), ("Tea", 1), (None, 1)], "name string, qty long")
    got = {(r["name"], r["qty"]): r["offer"] and r["offer"]["seq"] for r in restock.cheapest_offers(wanted, offers).collect()}
    assert got == {("tea", 2): 7, ("tea", 10): 4, ("tea", 11): 9, ("Tea", 1): None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_workspace_listing_counts_apart(spark, folder):
    assert _rows(chat.workspace_listing_page(spark, _root(folder))) == _sql(_root(folder), chat.WORKSPACE_LISTING_PAGE_SQL)


def test_roles_become_known_ones(spark, tmp_path):
    when = dt.datetime(2024, 1, 1)
    roles = {"admin": "admin", " OWNER ": "owner", "\tUser\n": "user", "ad min": "user", "ádmin": "user", "": "user",
             None: "user", "administrator": "user", "admin\nadmin": "user"}
    spark.createDataFrame([(str(i), "u", "w", role, when) for i, role in enumerate(roles)],
                          load(spark, _root("odd"), "members").schema).write.parquet(f"{tmp_path}/members.parquet")
    got = {r["_id"]: r["role"] for r in chat.member_roles_normalised(spark, str(tmp_path)).collect()}
    assert got == {str(i): want for i, want in enumerate(roles.values())}
