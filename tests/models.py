"""Plain sequential Python versions of the jobs, used as brute-force
references: they read the same Parquet files and replay rows one by one."""

from __future__ import annotations

import json
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

ABSENT = object()


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct_by(rs, key):
    seen, out = set(), []
    for r in rs:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def parse_json(text):
    """Strict JSON: one value, JSON white space around it, no repeated keys,
    no NaN or Infinity. Returns ABSENT when malformed."""
    if text is None:
        return ABSENT

    def pairs(kv):
        keys = [k for k, _ in kv]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(kv)

    def const(name):
        raise ValueError(name)

    if text.strip(" \t\n\r") == "":
        return ABSENT
    try:
        return json.loads(text, object_pairs_hook=pairs, parse_constant=const)
    except (ValueError, RecursionError):
        return ABSENT


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def utf16_len(s):
    return len(s.encode("utf-16-be")) // 2


def ingest_products(folder):
    products = rows(folder, "products")
    calls = sorted(distinct_by([r for r in rows(folder, "requests") if r["route"] == "products.create"], "seq"),
                   key=lambda r: r["seq"])
    next_id = len(products) + 1
    out = {}
    for r in calls:
        obj = parse_json(r["body"])
        if not isinstance(obj, dict):
            out[r["seq"]] = ("rejected", "body.malformed", None, None, None, None)
            continue
        t, p, s = obj.get("title", ABSENT), obj.get("price", ABSENT), obj.get("stock", ABSENT)
        if not (isinstance(t, str) and utf16_len(t) >= 4):
            err = "title.invalid"
        elif not (is_number(p) and p > 0):
            err = "price.invalid"
        elif not (is_number(s) and s > 0):
            err = "stock.invalid"
        else:
            err = None
        if err:
            out[r["seq"]] = ("rejected", err, None, None, None, None)
            continue
        price = Decimal(repr(p)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        stock = int(Decimal(repr(s)).to_integral_value(ROUND_DOWN))
        out[r["seq"]] = ("accepted", None, next_id, t, price, stock)
        next_id += 1
    return out


def sum_requests(folder):
    calls = distinct_by([r for r in rows(folder, "requests") if r["route"] == "sum"], "seq")
    out = {}
    for r in calls:
        obj = parse_json(r["body"])
        if not isinstance(obj, dict):
            out[r["seq"]] = (400, "body.malformed", None)
        elif not is_number(obj.get("numero_1", ABSENT)):
            out[r["seq"]] = (400, "numero_1.type", None)
        elif not is_number(obj.get("numero_2", ABSENT)):
            out[r["seq"]] = (400, "numero_2.type", None)
        else:
            out[r["seq"]] = (200, None, float(obj["numero_1"]) + float(obj["numero_2"]))
    return out


def store_ledger(stores, lots, ops):
    """Outcome, cash after and lot stock of each operation; closing lots."""
    cash = {s["store_id"]: s["cash"] for s in stores}
    held = {}
    for lot in sorted(lots, key=lambda x: x["seq"]):
        held.setdefault(lot["store_id"], []).append(dict(lot))
    out = {}
    for op in sorted(distinct_by(ops, "seq"), key=lambda x: x["seq"]):
        sid, kind, qty = op["store_id"], op["op"], op["qty"]
        mine = held.setdefault(sid, [])
        first = next((x for x in mine if x["item_id"] == op["item_id"]), None)
        lot_stock = None
        if qty is None or (kind in ("buy", "add") and (op["price"] is None or op["margin"] is None)):
            res = "invalid"
        elif sid not in cash:
            res = "no_store"
        elif kind in ("sell", "decrement"):
            if first is None:
                res = "not_found"
            elif first["stock"] < qty:
                res, lot_stock = "insufficient_stock", first["stock"]
            else:
                first["stock"] -= qty
                if kind == "sell":
                    cash[sid] += first["price"] * first["margin"] * qty
                res, lot_stock = "ok", first["stock"]
        elif kind == "buy":
            cost = op["price"] * qty
            if cost > cash[sid]:
                res = "insufficient_cash"
            else:
                cash[sid] -= cost
                mine.append({"seq": op["seq"], "store_id": sid, "item_id": op["item_id"], "name": op["name"],
                             "description": op["description"], "price": op["price"], "stock": qty,
                             "margin": op["margin"]})
                res, lot_stock = "ok", qty
        elif kind == "add":
            mine.append({"seq": op["seq"], "store_id": sid, "item_id": op["item_id"], "name": op["name"],
                         "description": op["description"], "price": op["price"], "stock": qty, "margin": op["margin"]})
            res, lot_stock = "ok", qty
        elif kind == "set_stock":
            if first is None:
                res = "not_found"
            else:
                first["stock"] = qty
                res, lot_stock = "ok", qty
        elif kind == "delete":
            if first is None:
                res = "not_found"
            else:
                mine.remove(first)
                res = "ok"
        else:
            res = "invalid"
        out[op["seq"]] = (res, cash.get(sid) if sid in cash else None, lot_stock)
    closing = {lot["seq"]: lot["stock"] for mine in held.values() for lot in mine}
    return out, closing, cash


def apply_changes(table_rows, calls, table):
    """Sequential replay of one table's create/update/delete calls."""
    specs = {
        "users": ({"name": "name", "email": "email", "password": "password"},
                  {"name": str, "email": str, "password": str, "active": bool}),
        "workspaces": ({"name": "name"}, {"name": str, "url_image": str, "active": bool}),
        "channels": ({"workspace_id": "id_workspace", "name": "name"},
                     {"id_workspace": str, "name": str, "active": bool}),
        "members": ({"id_user": "id_user", "id_workspace": "id_workspace"},
                    {"id_user": str, "id_workspace": str, "role": str}),
        "messages": ({"chanel_id": "chanel_id", "sender_member_id": "sender_member_id", "content": "content"},
                     {"chanel_id": str, "sender_member_id": str, "content": str}),
    }
    required, patchable = specs[table]
    current = {r["_id"]: dict(r) for r in table_rows}
    out = {}
    for c in sorted(distinct_by(calls, "seq"), key=lambda r: r["seq"]):
        action = c["route"].split(".")[1]
        obj = parse_json(c["body"])
        if not isinstance(obj, dict):
            out[c["seq"]] = ("rejected", "body.malformed")
            continue
        if action == "create":
            err = next((f"{k}.required" for k in required
                        if not (isinstance(obj.get(k), str) and obj.get(k) != "")), None)
            if err is None and table == "users" and any(u.get("email") == obj["email"] for u in current.values()):
                err = "email.unique"
            if err:
                out[c["seq"]] = ("rejected", err)
            else:
                new_id = f"new{c['seq']}"
                row = {required[k]: obj[k] for k in required}
                if table == "users":
                    row["active"] = True
                current[new_id] = row
                out[c["seq"]] = ("applied", None)
            continue
        target = c["target_id"]
        if target not in current:
            out[c["seq"]] = ("not_found", None)
            continue
        if action == "delete":
            del current[target]
            out[c["seq"]] = ("applied", None)
            continue
        err = next((f"{k}.type" for k, t in patchable.items()
                    if k in obj and obj[k] is not None and not (isinstance(obj[k], t)
                                                                and (t is not str or not isinstance(obj[k], bool)))), None)
        if err is None and table == "users" and "email" in obj and obj["email"] is not None:
            mine = current[target].get("email")
            if obj["email"] != mine and any(u.get("email") == obj["email"] for k, u in current.items() if k != target):
                err = "email.unique"
        if err:
            out[c["seq"]] = ("rejected", err)
            continue
        for k in patchable:
            if k in obj:
                current[target][k] = obj[k]
        out[c["seq"]] = ("applied", None)
    return out, current


def store_sales(stores, lots, ops):
    """Sales only, against opening cash and each item's first opening lot."""
    cash = {s["store_id"]: s["cash"] for s in stores}
    first = {}
    for lot in sorted(lots, key=lambda x: x["seq"]):
        first.setdefault((lot["store_id"], lot["item_id"]), dict(lot))
    out = {}
    sells = [o for o in distinct_by(ops, "seq") if o["op"] == "sell"]
    for op in sorted(sells, key=lambda x: x["seq"]):
        sid, qty = op["store_id"], op["qty"]
        lot = first.get((sid, op["item_id"]))
        revenue = Decimal(0)
        if lot is None:
            res = "not_found"
        elif qty is None:
            res = "invalid"
        elif lot["stock"] < qty:
            res = "insufficient_stock"
        else:
            lot["stock"] -= qty
            revenue = lot["price"] * lot["margin"] * qty
            if sid in cash:
                cash[sid] += revenue
            res = "ok"
        out[op["seq"]] = (res, revenue, cash.get(sid), lot["stock"] if lot is not None else None)
    return out


def users_update(users, calls):
    """Each applied user patch with the row before and after it."""
    kinds = {"name": str, "email": str, "password": str, "active": bool}
    current = {u["_id"]: dict(u) for u in users}
    holders = {}
    for u in users:
        if u["email"] is not None:
            holders.setdefault(u["email"], set()).add(u["_id"])
    out = {}
    for c in sorted(distinct_by(calls, "seq"), key=lambda c: c["seq"]):
        v = parse_json(c["body"])
        if not isinstance(v, dict) or c["target_id"] not in current:
            continue
        if any(k in v and v[k] is not None and not isinstance(v[k], t) for k, t in kinds.items()):
            continue
        if "email" in v and holders.get(v["email"], set()) - {c["target_id"]}:
            continue
        row = current[c["target_id"]]
        old = (row["name"], row["email"], row["active"])
        for k in kinds:
            if k in v:
                row[k] = v[k]
        out[c["seq"]] = (c["target_id"], *old, row["name"], row["email"], row["active"])
    return out, current
