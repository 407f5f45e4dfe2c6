"""Building blocks against brute-force versions on small inputs built here."""

import os
import random
import tempfile

from recordyard.functions.ids import consecutive_ids, fresh_object_ids
from recordyard.operators import folds


def test_consecutive_ids_have_no_gaps(spark):
    seqs = random.Random(7).sample(range(10**12), 3000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint").repartition(13)
    got = {r["seq"]: r["row_id"] for r in consecutive_ids(df, "seq", "row_id", 5, partitions=7).collect()}
    assert got == {s: i + 5 for i, s in enumerate(sorted(seqs))}


def test_fresh_object_ids_avoid_taken_ids(spark):
    rows = spark.createDataFrame([(i, "users.create") for i in range(200)], "seq bigint, route string")
    first = {r["seq"]: r["new_id"] for r in fresh_object_ids(
        rows, "users", ["route", "seq"], spark.createDataFrame([], "_id string")).collect()}
    taken = spark.createDataFrame([(first[3],), (first[50],)], "_id string")
    again = {r["seq"]: r["new_id"] for r in fresh_object_ids(rows, "users", ["route", "seq"], taken).collect()}
    assert len(set(again.values())) == 200
    assert first[3] not in again.values() and first[50] not in again.values()
    assert all(again[k] == v for k, v in first.items() if k not in (3, 50))
    assert all(len(v) == 24 and int(v, 16) >= 0 for v in again.values())


def _floored(amounts, start):
    out, b = [], start
    for a in amounts:
        b = max(0, b - a)
        out.append(b)
    return out


def test_floored_balance_matches_sequential_loop(spark):
    rnd = random.Random(3)
    rows, want = [], {}
    for acct in range(4):
        n = 1 if acct == 0 else 60 * acct
        seqs = sorted(rnd.sample(range(1, 10_000), n))
        amounts = [rnd.choice([rnd.randint(-30, 60), 0, 100, -5]) for _ in seqs]
        rows += [(s, acct, a) for s, a in zip(seqs, amounts)]
        want.update(dict(zip(seqs, _floored(amounts, 100))))
    df = spark.createDataFrame(rows, "seq bigint, acct bigint, amount bigint")
    for width in (16, 1 << 20):
        got = {r["seq"]: r["balance"]
               for r in folds.floored_balance(df, ["acct"], "seq", "amount", 100, width=width).collect()}
        assert got == want


def test_running_sum_over_chunks(spark):
    rows = [(s, s % 3, (s * 7) % 11 - 5) for s in range(1, 400)]
    df = spark.createDataFrame(rows, "seq bigint, k bigint, v bigint")
    from pyspark.sql import functions as F
    got = {r["seq"]: r["total"] for r in folds.running_sum(df, ["k"], "seq", F.col("v"), "total", width=10).collect()}
    want, acc = {}, {}
    for s, k, v in rows:
        acc[k] = acc.get(k, 0) + v
        want[s] = acc[k]
    assert got == want


def test_nest_items_round_trip(spark):
    from recordyard.plans import inventory
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    nested = inventory.nest_items(spark, folder, out)
    lots = spark.read.parquet(f"{folder}/store_items.parquet")
    stores = spark.read.parquet(f"{folder}/stores.parquet").select("store_id")
    listed = lots.join(stores, "store_id", "left_semi").select(*lots.columns)
    back = spark.read.parquet(f"{out}/lots").select(*lots.columns)
    assert sorted(back.collect()) == sorted(listed.collect())
    assert nested.count() == stores.count()


def test_running_last_over_chunks(spark):
    from pyspark.sql import functions as F
    rnd = random.Random(5)
    rows = [(s, s % 2, rnd.choice([None, None, rnd.randint(0, 9)])) for s in range(1, 300)]
    df = spark.createDataFrame(rows, "seq bigint, k bigint, v bigint")
    for include in (True, False):
        got = {r["seq"]: r["out"] for r in folds.running_last(
            df, ["k"], "seq", {"out": (F.col("v"), include)}, width=8).collect()}
        want, last = {}, {}
        for s, k, v in rows:
            if include and v is not None:
                last[k] = v
            want[s] = last.get(k)
            if not include and v is not None:
                last[k] = v
        assert got == want


def test_scan_table_other_format_and_missing_column(spark):
    from recordyard.sources.tables import scan_table
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up messages with no created_at field in the files
    rows = [("a" * 24, "b" * 24, "c" * 24, "hola\n"), ("d" * 24, "b" * 24, "e" * 24, None)]
    spark.createDataFrame(rows, "_id string, chanel_id string, sender_member_id string, content string") \
        .write.json(f"{folder}/messages.json")
    df = scan_table(spark, folder, "messages", fmt="json")
    assert [f.name for f in df.schema.fields] == ["_id", "chanel_id", "sender_member_id", "content", "created_at"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(r + (None,) for r in rows)
