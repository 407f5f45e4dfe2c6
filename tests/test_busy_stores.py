"""Stores with long logs, replayed in parts, against the sequential model."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from recordyard.plans import inventory
from recordyard.sources.tables import table_schema
from tests import models


@pytest.fixture(scope="module")
def log():
    """Made up: store 1 has most of the operations and is short of cash now and then."""
    rng = random.Random(11)

    def money(most):
        return Decimal(rng.randint(1, most * 100)).scaleb(-2)

    stores = [{"store_id": s, "name": "s", "cash": Decimal(cash).quantize(Decimal("0.000001"))}
              for s, cash in ((1, 9_000), (2, 0), (3, 10_000))]
    lots = [{"seq": n, "store_id": rng.randint(1, 4), "item_id": rng.randint(1, 6), "name": f"n{n}", "description": None,
             "price": money(20), "stock": rng.randint(0, 30), "margin": Decimal("1.2500")} for n in range(20)]
    ops = []
    for seq in range(100, 1600):
        op = rng.choice(["sell", "sell", "decrement", "buy", "buy", "add", "set_stock", "delete", "delete"])
        full = op in ("buy", "add")
        ops.append({"seq": seq * 3, "store_id": rng.choice([1, 1, 1, 1, 2, 3, 4]), "op": op, "item_id": rng.randint(1, 7),
                    "qty": rng.choice([None, -2, 0, *range(1, 12)]), "name": f"o{seq}" if full else None, "description": None,
                    "price": money(30) if full and rng.random() < 0.98 else None,
                    "margin": Decimal("1.1000") if full else None, "op_time": None})
    return stores, lots, ops


def frames(spark, log):
    names = "stores", "store_items", "store_ops"
    return [spark.createDataFrame([tuple(r[f] for f in table_schema(n).names) for r in rows], table_schema(n))
            for n, rows in zip(names, log)]


def test_a_busy_store_is_replayed_by_item_and_range_as_in_order(spark, log, out_dir, monkeypatch):
    stores, lots, ops = frames(spark, log)
    whole = inventory.folds.sorted_fold
    read = []

    def watched(events, keys, *rest):
        read.append((keys, events.groupBy(*keys).count().agg(F.max("count")).first()[0]))
        return whole(events, keys, *rest)

    monkeypatch.setattr(inventory.folds, "sorted_fold", watched)
    replay = inventory.replay_ledger(stores, lots, ops, out_dir, busy=300).cache()
    monkeypatch.undo()
    outcomes, closing, cash = models.store_ledger(*log)
    got = {r["seq"]: (r["outcome"], r["cash_after"], r["lot_stock"]) for r in replay.filter("kind = 'op'").collect()}
    assert got == outcomes
    held = replay.filter("kind = 'lot'").collect()
    assert {r["seq"]: r["stock"] for r in held} == closing
    assert all(r["cash_after"] == cash.get(r["store_id"]) for r in held)
    in_order = inventory.replay_ledger(stores, lots, ops, out_dir)
    assert sorted(map(str, replay.collect())) == sorted(map(str, in_order.select(replay.columns).collect()))
    busy = sum(op["store_id"] == 1 for op in log[2])
    assert max(n for _, n in read) < 0.6 * busy  # no task had to read the whole store
    assert {len(keys) for keys, _ in read} == {1, 2}


def test_purchases_of_a_busy_store_are_replayed_in_ranges(spark, log, out_dir):
    stores, _, ops = frames(spark, log)
    buys = ops.filter("op = 'buy'")
    parts = inventory.replay_purchases(stores, buys, out_dir, busy=40)
    in_order = inventory.replay_purchases(stores, buys, out_dir)
    rows = sorted(map(str, in_order.collect()))
    assert sorted(map(str, parts.select(in_order.columns).collect())) == rows
    assert sum("insufficient_cash" in r for r in rows) > 20 < sum("'ok'" in r for r in rows)
