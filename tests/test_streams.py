"""Streaming jobs on small made-up logs delivered in several pieces, each
piece followed by a restart from the checkpoint."""

import os
import tempfile
from decimal import Decimal
from recordyard.streaming import batches
from recordyard.streaming import products as sp


def _root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _requests(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, route string, target_id string, "
                                       "body string")


def test_product_ingestion_numbers_across_batches(spark):
    import datetime
    t = datetime.datetime(2025, 3, 1, 12, 0, 0)
    root = _root()
    inbox, out, chk = f"{root}/inbox", f"{root}/out", f"{root}/chk"
    first = [
        (1, t, "products.create", None, '{"title": "Mesa grande", "price": 10.005, "stock": 3.7}'),
        (2, t, "products.create", None, '{"title": "abc", "price": 1, "stock": 1}'),
        (3, t, "users.create", None, '{"name": "Ana"}'),
    ]
    second = [
        (2, t, "products.create", None, '{"title": "abc", "price": 1, "stock": 1}'),
        (4, t, "products.create", None, ' {"title": "Silla", "price": "5", "stock": 1} '),
        (5, t, "products.create", None, '{"title": "Lámpara", "price": 0.5, "stock": 2}'),
        (5, t, "products.create", None, '{"title": "Lámpara", "price": 0.5, "stock": 2}'),
    ]
    for rows in (first, second):
        _requests(spark, rows).write.mode("append").parquet(inbox)
        sp.start_ingest(sp.requests_source(spark, inbox), out, 11, chk).awaitTermination()
    got = {r["seq"]: (r["status"], r["error_code"], r["product_id"], r["price"], r["stock"])
           for r in sp.ingested(spark, out).collect()}
    assert sp.ingested(spark, out).count() == 4
    assert got == {
        1: ("accepted", None, 11, Decimal("10.01"), 3),
        2: ("rejected", "title.invalid", None, None, None),
        4: ("rejected", "price.invalid", None, None, None),
        5: ("accepted", None, 12, Decimal("0.50"), 2),
    }
    assert sorted(r["seq"] for r in sp.rejected(spark, out).collect()) == [2, 4]
    base = spark.createDataFrame([(10, "Vieja", Decimal("1.00"), 1)], sp.PRODUCT_SCHEMA)
    assert sorted(r["id"] for r in sp.catalogue(spark, out, base).collect()) == [10, 11, 12]


def test_few_folders_are_left_after_many_batches(spark, monkeypatch):
    root, previous = _root(), None
    monkeypatch.setattr(batches, "MERGED", 3)
    for number in range(14):
        folder = f"{root}/rows/{number}"
        spark.createDataFrame([(number,)], "seq bigint").coalesce(1).write.parquet(folder)
        batches.commit(spark, root, number, previous, number, {"n": number}, {"rows": ("seq bigint", [folder])})
        previous = batches.latest_before(spark, root, number + 1)
    assert [level for level, _ in previous["parts"]["rows"]] == [2, 1, 0, 0]
    assert sorted(r[0] for r in batches.output(spark, batches.latest(spark, root), "rows", "seq bigint").collect()) == list(range(14))
    # A record that was cut off while it was written doesn't count.
    os.makedirs(f"{batches._record_folder(root, 14)}/cut-off")
    assert not batches.is_committed(spark, root, 14) and batches.latest(spark, root) == previous
    assert batches.latest(spark, f"{root}/none") is None
