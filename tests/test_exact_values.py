"""Numbers, times and texts stay exact, and passwords stay out of side outputs."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from recordyard.functions import jsonbody as J
from recordyard.functions.ids import consecutive_ids
from recordyard.plans import catalogue, changes, requests, users


def test_many_rows_of_several_columns_get_ids_in_order(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("text"), "id")
    got = consecutive_ids(rows, "key", "n", partitions=9).select("n", "key").toPandas().sort_values("n")
    assert got["n"].tolist() == list(range(1, 300_001))
    assert got["key"].is_monotonic_increasing


def test_product_prices_and_stocks_are_not_rounded_before_the_checks(spark):
    bodies = [{"title": "Table", "price": "P", "stock": 1}, {"title": "Chair", "price": 2, "stock": "S"}]
    texts = [json.dumps(bodies[0]).replace('"P"', p) for p in ("0.0000001", "1.0049999999")]
    texts.append(json.dumps(bodies[1]).replace('"S"', "0.9999999"))
    calls = spark.createDataFrame([(i, dt.datetime(2025, 1, 1), t) for i, t in enumerate(texts)],
                                  "seq long, received_at timestamp, body string")
    tiny, below, part = requests.product_call_checks(calls).orderBy("seq").collect()
    assert tiny["status"] == "accepted" and tiny["price"] == 0
    assert below["price"] == Decimal("1.00")
    assert part["status"] == "accepted" and part["stock"] == 0


def test_numbers_are_read_as_they_are_written(spark):
    body = spark.createDataFrame([('{"a": 1e3}',), ('{"o": {"a": 7}, "a": 185.0}',), ('{"a": "5"}',)], "body string")
    assert [r[0] for r in body.select(J.number_text(F.col("body"), "a")).collect()] == ["1e3", "185.0", None]


def test_large_values_are_shown_with_fixed_decimals(spark):
    value = spark.createDataFrame([(1, "a", 1e20, None), (2, "a", 2.25, Decimal("2.25"))],
                                  "seq long, field string, x double, exact decimal(38,18)")
    shown = [r["fixed_text"] for r in requests.round_numbers(value).orderBy("seq").collect()]
    assert shown == ["100000000000000000000.0", "2.3"]


def test_passwords_are_hidden_in_bodies(spark):
    # Made up for this test.
    texts = ['{"password": "se\\"cret", "name": "x"}', '{"name": "x", "password":"secr', '{"password": 12345}']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "b string")
           .select(J.without_password(F.col("b"))).collect()]
    assert got == ['{"password": "***", "name": "x"}', '{"name": "x", "password":"***"', '{"password": "***"}']


def test_no_password_of_a_rejected_row_is_written(spark, sf001, out_dir):
    users.split_users_by_rules(spark, sf001, f"{out_dir}/split")
    users.register_users(spark, sf001, f"{out_dir}/register")
    changes.users_insert(spark, sf001, f"{out_dir}/insert")
    checked = spark.read.parquet(f"{out_dir}/split/checked")
    assert checked.filter("status = 'rejected' and password is not null").isEmpty()
    for job in ("register", "insert"):
        calls = spark.read.parquet(f"{out_dir}/{job}/calls")
        assert calls.filter("status = 'rejected' and password is not null").isEmpty()
        rejected = spark.read.parquet(f"{out_dir}/{job}/rejected")
        assert rejected.filter(F.col("body").rlike(r'"password"\s*:\s*"[^*"]')).isEmpty()


def test_projected_fields_have_their_names_and_prune_the_scan(spark, sf001):
    named = catalogue.project_fields(spark, sf001)
    assert named.columns == ["id", "Product name", "Unit price"]
    assert "stock" not in named._jdf.queryExecution().executedPlan().toString()
