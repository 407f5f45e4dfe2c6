"""Tables kept as buckets and layers of changes, and what change jobs leave on disk."""

import datetime as dt
import hashlib
import os

from recordyard.functions.ids import fresh_object_ids
from recordyard.operators import changes as operators
from recordyard.operators import versions
from recordyard.plans import changes
from recordyard.sources.tables import CHAT_TABLES, TABLE_DDL, load, table_path
from recordyard.streaming import changes as stream
from recordyard.streaming.products import requests_source
from tests import models

NOW = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def call(seq, route, target, body):
    return seq, NOW, route, target, body


def message_tables(spark, folder, calls):
    rows = [(f"{n:024x}", "c", "m", f"text {n}", NOW) for n in range(3000)]
    spark.createDataFrame(rows + rows[:5], TABLE_DDL["messages"]).write.parquet(f"{folder}/messages.parquet")
    for table in set(CHAT_TABLES) - {"messages"}:
        spark.createDataFrame([], TABLE_DDL[table]).write.parquet(f"{folder}/{table}.parquet")
    deliver(spark, folder, calls, "overwrite")


def deliver(spark, folder, calls, mode):
    spark.createDataFrame(calls, TABLE_DDL["requests"]).write.mode(mode).parquet(f"{folder}/requests.parquet")


def files(version):
    return {b: sorted(os.listdir(f"{folder}/bucket={b}")) for b, folder in version["buckets"].items()}


def test_a_change_to_one_row_rewrites_its_bucket_only(spark, out_dir, monkeypatch):
    monkeypatch.setattr(versions.compacted, "__defaults__", (47,))  # so that 3005 rows give 64 buckets
    first, second, third = (f"{out_dir}/{n}" for n in range(3))
    message_tables(spark, out_dir, [call(1, "messages.update", f"{5:024x}", '{"content": "new"}')])
    changes.messages_update(spark, out_dir, first)
    before = versions.load(spark, f"{first}/version")
    assert before["n_buckets"] == len(before["buckets"]) == 64
    deliver(spark, out_dir, [call(2, "messages.update", f"{9:024x}", '{"content": null}'),
                             call(3, "messages.delete", f"{7:024x}", "{}")], "overwrite")
    changes.messages_update(spark, out_dir, second, previous=first)
    changes.messages_delete(spark, out_dir, third, previous=second)
    after = versions.load(spark, f"{second}/version")
    assert sum(after["buckets"][b] != before["buckets"][b] for b in before["buckets"]) == 1
    assert len(os.listdir(f"{second}/snapshot")) <= 3  # a bucket, and Spark's mark of success
    rows = {int(r["_id"], 16): r["content"] for r in changes.changed_table(spark, third).collect()}
    assert rows == {n: {5: "new", 9: None}.get(n, f"text {n}") for n in range(3000) if n != 7}
    assert changes.changed_table(spark, first).filter("content is null").isEmpty()  # an older version stays readable


def test_the_stream_writes_changes_only_and_equals_the_batch_jobs(spark, out_dir):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log = load(spark, source, "requests").filter("route like '%s.%'").cache()
    initial = {t: table_path(source, t) for t in CHAT_TABLES}
    cuts = [0, *log.approxQuantile("seq", [0.5], 0), 1e18]
    for low, high in zip(cuts, cuts[1:]):
        log.filter(f"seq > {low} and seq <= {high}").write.mode("append").parquet(f"{out_dir}/inbox")
        stream.start_changes(requests_source(spark, f"{out_dir}/inbox"), f"{out_dir}/out", initial, f"{out_dir}/chk",
                             most_layers=1).awaitTermination()
    got = {r["seq"]: (r["outcome"], r["error_code"]) for r in stream.applied(spark, f"{out_dir}/out").collect()}
    snapshots = [path for path, _, _ in os.walk(f"{out_dir}/out/work") if path.endswith("/snapshot")]
    assert snapshots and all("/000000000001-" in path for path in snapshots)  # only the second batch merged layers
    want = {}
    for table in CHAT_TABLES:
        calls = [r for r in models.rows(source, "requests") if r["route"].startswith(f"{table}.")]
        stored = models.distinct_by(models.rows(source, table), "_id")
        outcomes, final = models.apply_changes(stored, calls, table)
        want |= outcomes
        rows = [r.asDict() for r in stream.current_table(spark, f"{out_dir}/out", table, initial).collect()]
        assert len(rows) == len(final)
        times = "created_at", "modified_at"
        kept = {r["_id"]: {c: v for c, v in r.items() if c not in times} for r in rows if r["_id"] in final}
        assert kept == {k: {c: v for c, v in r.items() if c not in times} for k, r in final.items() if k in kept}
        assert len(kept) == sum(r["_id"] in final for r in stored)
    assert got == want


def test_a_batch_searches_the_stored_ids_once(spark, out_dir, monkeypatch):
    searches = []

    def counted(*args, **kwargs):
        searches.append(args)
        return fresh_object_ids(*args, **kwargs)

    for module in (operators, stream):
        monkeypatch.setattr(module, "fresh_object_ids", counted, raising=False)
    message_tables(spark, out_dir, [
        call(1, "messages.create", None, '{"chanel_id": "c", "sender_member_id": "m", "content": "x"}'),
        call(2, "workspaces.create", None, '{"name": "w"}'), call(3, "channels.create", None, '{"workspace_id": "w", "name": "c"}'),
        call(4, "members.create", None, '{"id_user": "u", "id_workspace": "w"}')])
    # The id that the new message would get first belongs to a workspace.
    taken = hashlib.sha256(b"messages:0:messages.create:1").hexdigest()[:24]
    spark.createDataFrame([(taken, "old", None, NOW, None, True)], TABLE_DDL["workspaces"]).write.mode("overwrite").parquet(
        f"{out_dir}/workspaces.parquet")
    initial = {t: table_path(out_dir, t) for t in CHAT_TABLES}
    stream.start_changes(requests_source(spark, f"{out_dir}/requests.parquet"), f"{out_dir}/out", initial,
                         f"{out_dir}/chk").awaitTermination()
    ids = [r["row_id"] for r in stream.applied(spark, f"{out_dir}/out").collect()]
    assert len(searches) == 1 and len({taken, *ids}) == 5 and None not in ids


def test_rows_without_a_call_are_left_out_before_layers_are_merged(spark, out_dir):
    message_tables(spark, out_dir, [call(1, "messages.update", f"{5:024x}", '{"content": "new"}'),
                                    call(2, "messages.delete", f"{7:024x}", "{}")])
    first = versions.first_version("messages", table_path(out_dir, "messages"))
    changes.apply_changes(first, load(spark, out_dir, "requests"), versions.used_ids(spark, first), f"{out_dir}/work")
    called = spark.createDataFrame([(f"{n:024x}",) for n in (5, 6, 7)], "_id string")
    rows = versions.read(spark, versions.with_layer(first, f"{out_dir}/work/layer"), among=called).collect()
    assert {int(r["_id"], 16): r["content"] for r in rows} == {5: "new", 6: "text 6"}


def test_no_folder_holds_passwords_of_rejected_calls(spark, out_dir):
    # Made-up passwords.
    rows = [("1" * 24, "Ana", "ana@mail.com", "stored-one", NOW, None, True)]
    source = f"{out_dir}/tables"
    message_tables(spark, source, [
        call(1, "users.create", None, '{"name": "B", "email": "ana@mail.com", "password": "hush-taken"}'),
        call(2, "users.create", None, '{"name": "", "email": "c@mail.com", "password": "hush-noname"}'),
        call(3, "users.create", None, '{"name": "D", "email": "d@mail.com", "password": "hush-broken"'),
        call(4, "users.update", "2" * 24, '{"password": "hush-nobody"}'),
        call(5, "users.update", "1" * 24, '{"password": "hush-type", "active": "yes"}'),
        call(6, "users.create", None, '{"name": "E", "email": "e@mail.com", "password": "kept"}')])
    spark.createDataFrame(rows, TABLE_DDL["users"]).write.mode("overwrite").parquet(f"{source}/users.parquet")
    initial = {t: table_path(source, t) for t in CHAT_TABLES}
    assert changes.apply_user_changes(spark, source, f"{out_dir}/work/batch").filter("outcome = 'applied'").count() == 1
    stream.start_changes(requests_source(spark, f"{source}/requests.parquet"), f"{out_dir}/work/stream", initial,
                         f"{out_dir}/chk").awaitTermination()
    seen = 0
    for folder, _, names in os.walk(f"{out_dir}/work"):
        if any(n.endswith(".parquet") for n in names):
            text = str(spark.read.parquet(folder).collect())
            assert "hush" not in text, folder
            seen += "kept" in text
    assert seen
