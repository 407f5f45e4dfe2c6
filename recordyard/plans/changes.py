"""Jobs that keep the chat tables current from the request log.

``apply_<table>_changes`` apply a table's create, update and delete calls in
call order and write the new snapshot and the rejected calls; the batch
jobs (``users_insert``, ``users_update``, ``users_delete``,
``workspaces_delete``) apply one kind of call as a single step against the
table as it was before the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.functions import jsonbody as J
from recordyard.functions.ids import fresh_object_ids
from recordyard.operators import changes as ch
from recordyard.operators import folds, reads, versions
from recordyard.operators.emails import refused_claims
from recordyard.plans.requests import calls, chat_ids
from recordyard.session import run_folder
from recordyard.sources.files import write_json_records
from recordyard.sources.tables import load, table_path

OUTCOME_COLS = ["seq", "route", "outcome", "error_code", "row_id"]


def table_calls(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return calls(spark, tables_dir, f"{table}.create", f"{table}.update", f"{table}.delete")


def apply_changes(version: dict, call_df: DataFrame, taken: DataFrame | None, out_dir: str) -> DataFrame:
    """Apply one table's calls in seq order and return one outcome row per call.
    New rows get ids that are not ``taken``, or the ``new_id`` of their call.

    Under ``out_dir``, ``created/`` holds the new rows with their call's ``seq``,
    ``layer/`` what changes in the table, and ``rejected/`` the rejected calls.
    Passwords are written for applied calls only.
    """
    spark, spec = call_df.sparkSession, ch.SPECS[version["table"]]
    targets = versions.read(spark, version, among=ch.called_ids(call_df))
    outcomes = ch.resolve_outcomes(ch.parse_calls(call_df, spec), targets)
    if spec.unique == "email":
        new = F.col("action") == "create"
        claims = outcomes.filter("outcome = 'applied' and (action != 'update' or set_email)").select(
            "seq", "action", F.when(new, F.concat(F.lit("new:"), "seq")).otherwise(F.col("target_id")).alias("user"),
            F.when(new, F.col("new_email")).when(F.col("action") == "update", F.col("val_email")).alias("email"))
        refused = refused_claims(claims, versions.read(spark, version), f"{out_dir}/emails")
        outcomes = outcomes.join(refused.withColumn("_refused", F.lit(True)), "seq", "left")
        outcomes = (outcomes.withColumn("outcome", F.when(F.col("_refused"), "rejected").otherwise(F.col("outcome")))
                    .withColumn("error_code", F.when(F.col("_refused"), "email.unique").otherwise(F.col("error_code")))
                    .drop("_refused"))
    if "password" in spec.columns:
        applied, rejected = F.col("outcome") == "applied", F.col("outcome") == "rejected"
        outcomes = (outcomes.withColumns({c: F.when(applied, F.col(c)) for c in ("new_password", "val_password")})
                    .withColumn("body", F.when(rejected, J.without_password(F.col("body")))))
    outcomes.write.parquet(f"{out_dir}/calls")
    outcomes = spark.read.parquet(f"{out_dir}/calls")
    ch.created_rows(outcomes, spec, taken).write.parquet(f"{out_dir}/created")
    created = spark.read.parquet(f"{out_dir}/created")
    versions.write_layer(outcomes, created, spec.name, f"{out_dir}/layer")
    (outcomes.filter(F.col("outcome") == "rejected")
     .select("seq", "received_at", "route", "target_id", J.without_password(F.col("body")).alias("body"), "error_code")
     .write.parquet(f"{out_dir}/rejected"))
    new_ids = created.select("seq", F.col("_id").alias("_new_id"))
    return (outcomes.join(new_ids, "seq", "left")
            .select("seq", "route", "outcome", "error_code",
                    F.when(F.col("action") == "create", F.col("_new_id")).otherwise(F.col("target_id")).alias("row_id")))


def _apply(spark: SparkSession, tables_dir: str, table: str, call_df: DataFrame, out_dir: str, previous: str | None = None,
           rewrite: bool = True) -> DataFrame:
    """Apply calls to a stored table, or to what an earlier job left under
    ``previous``. The new table is described by ``version/``; its ``snapshot/``
    holds the buckets that changed, which at first are all."""
    old = (versions.load(spark, f"{previous}/version") if previous
           else versions.first_version(table, table_path(tables_dir, table)))
    outcomes = apply_changes(old, call_df, chat_ids(spark, tables_dir), out_dir)
    new = versions.with_layer(old, f"{out_dir}/layer")
    versions.save(spark, versions.compacted(spark, new, f"{out_dir}/snapshot") if rewrite else new, f"{out_dir}/version")
    return outcomes


def changed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table as a change job left it under ``out_dir``."""
    return versions.read(spark, versions.load(spark, f"{out_dir}/version"))


def _apply_all(spark, tables_dir, table, out_dir):
    return _apply(spark, tables_dir, table, table_calls(spark, tables_dir, table),
                  out_dir or run_folder(spark, f"apply_{table}_changes"))


def apply_user_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users create/update/delete in call order, email kept unique."""
    return _apply_all(spark, tables_dir, "users", out_dir)


def apply_workspace_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Workspace calls in call order; deletes do not cascade."""
    return _apply_all(spark, tables_dir, "workspaces", out_dir)


def apply_channel_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Channel calls in call order; a create's workspace_id becomes id_workspace."""
    return _apply_all(spark, tables_dir, "channels", out_dir)


def apply_member_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Membership calls in call order; role defaults to 'user' when left out."""
    return _apply_all(spark, tables_dir, "members", out_dir)


def apply_message_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Message calls in call order; repeated stored copies count as one row."""
    return _apply_all(spark, tables_dir, "messages", out_dir)


def apply_action(spark: SparkSession, tables_dir: str, table: str, action: str, out_dir: str | None = None,
                 previous: str | None = None) -> DataFrame:
    """Apply only one kind of call ('create', 'update' or 'delete') for one chat
    table, in call order; writes the changed table and the rejected calls like
    the full change jobs. Creates leave stored rows alone, so they only add a
    layer to the version. ``previous`` is the folder of an earlier change job on
    the same table: its result is changed, and only the buckets that hold called
    rows are written."""
    return _apply(spark, tables_dir, table, calls(spark, tables_dir, f"{table}.{action}"),
                  out_dir or run_folder(spark, f"{table}_{action}"), previous, rewrite=action != "create")


def workspaces_insert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add workspaces from the log's create calls; the image is optional."""
    return apply_action(spark, tables_dir, "workspaces", "create", out_dir)


def channels_insert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add channels; the workspace named by workspace_id need not exist."""
    return apply_action(spark, tables_dir, "channels", "create", out_dir)


def members_insert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add memberships; role defaults to 'user' and repeated pairs are allowed."""
    return apply_action(spark, tables_dir, "members", "create", out_dir)


def messages_insert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add messages."""
    return apply_action(spark, tables_dir, "messages", "create", out_dir)


def workspaces_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patch workspaces in call order; fields left out keep their value."""
    return apply_action(spark, tables_dir, "workspaces", "update", out_dir)


def channels_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patch channels in call order."""
    return apply_action(spark, tables_dir, "channels", "update", out_dir)


def members_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patch memberships in call order."""
    return apply_action(spark, tables_dir, "members", "update", out_dir)


def messages_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    previous: str | None = None) -> DataFrame:
    """Patch messages in call order."""
    return apply_action(spark, tables_dir, "messages", "update", out_dir, previous)


def channels_delete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove channels; their messages stay."""
    return apply_action(spark, tables_dir, "channels", "delete", out_dir)


def members_delete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove memberships; their messages stay."""
    return apply_action(spark, tables_dir, "members", "delete", out_dir)


def messages_delete(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    previous: str | None = None) -> DataFrame:
    """Remove messages."""
    return apply_action(spark, tables_dir, "messages", "delete", out_dir, previous)


# -- one-step batches ------------------------------------------------------------

def users_insert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add a batch of users: required fields, then email unique against the
    stored table and, within the batch, first by seq."""
    from recordyard.plans.users import first_claims
    out_dir = out_dir or run_folder(spark, "users_insert")
    users = load(spark, tables_dir, "users")
    batch = calls(spark, tables_dir, "users.create")
    obj = J.parse_object(F.col("body"))
    req = [F.when(~F.coalesce(J.as_string(J.field(obj, k)) != "", F.lit(False)), F.lit(f"{k}.required"))
           for k in ("name", "email", "password")]
    err = F.coalesce(F.when(obj.isNull(), F.lit("body.malformed")), *req)
    checked = batch.select("seq", "route", "received_at", J.without_password(F.col("body")).alias("body"),
                           err.alias("error_code"),
                           *[J.as_string(J.field(obj, k)).alias(k) for k in ("name", "email", "password")])
    checked = first_claims(checked, users)
    checked = checked.withColumn("status", F.when(F.col("error_code").isNull(), "accepted").otherwise("rejected"))
    checked = checked.withColumn("password", F.when(F.col("error_code").isNull(), F.col("password")))
    checked.write.parquet(f"{out_dir}/calls")
    checked = spark.read.parquet(f"{out_dir}/calls")
    accepted = fresh_object_ids(checked.filter(F.col("status") == "accepted"), "users", ["route", "seq"],
                                chat_ids(spark, tables_dir), "new_id")
    accepted.write.parquet(f"{out_dir}/accepted")
    accepted = spark.read.parquet(f"{out_dir}/accepted")
    new_users = accepted.select(F.col("new_id").alias("_id"), "name", "email", "password",
                                F.col("received_at").alias("created_at"),
                                F.lit(None).cast("timestamp").alias("modified_at"), F.lit(True).alias("active"))
    users.unionByName(new_users).write.parquet(f"{out_dir}/snapshot")
    (checked.filter(F.col("status") == "rejected").select("seq", "received_at", "body", "error_code")
     .write.parquet(f"{out_dir}/rejected"))
    return (checked.join(accepted.select("seq", "new_id"), "seq", "left")
            .select("seq", "status", "error_code", "new_id"))


def users_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply a batch of user patches; per target and field the last setter
    wins. Returns each applied patch with the row just before and after it."""
    out_dir = out_dir or run_folder(spark, "users_update")
    spec = ch.SPECS["users"]
    users = load(spark, tables_dir, "users")
    parsed = ch.parse_calls(calls(spark, tables_dir, "users.update"), spec).filter(
        ~F.col("_malformed") & F.col("_type_err").isNull())
    stored = users.select(F.col("_id").alias("target_id"), *[F.col(c).alias(f"old0_{c}") for c in spec.patchable])
    p = parsed.join(stored, "target_id", "inner")
    holders = users.filter(F.col("email").isNotNull()).select(F.col("email").alias("_e"), F.col("_id").alias("_holder"))
    clash = (p.filter(F.col("set_email")).join(holders, F.col("val_email") == F.col("_e"))
             .filter(F.col("_holder") != F.col("target_id")).select("seq").distinct())
    p = p.join(clash, "seq", "left_anti")
    # Per field, the value before and after each patch is the last setter's
    # value so far (a struct, so a patch setting null is told apart from
    # one leaving the field out), scanned in seq-range chunks per target.
    fields = ("name", "email", "active", "password")
    scans = {}
    for c in fields:
        setter = F.when(F.col(f"set_{c}"), F.struct(F.col(f"val_{c}").alias("v")))
        scans[f"_before_{c}"] = (setter, False)
        scans[f"_upto_{c}"] = (setter, True)
    p = folds.running_last(p, ["target_id"], "seq", scans)
    cols = ["seq", F.col("target_id").alias("_id")]
    for c in fields:
        before, upto = F.col(f"_before_{c}"), F.col(f"_upto_{c}")
        cols.append(F.when(before.isNotNull(), before["v"]).otherwise(F.col(f"old0_{c}")).alias(f"old_{c}"))
        cols.append(F.when(upto.isNotNull(), upto["v"]).otherwise(F.col(f"old0_{c}")).alias(f"new_{c}"))
    applied = p.select(*cols)
    applied.write.parquet(f"{out_dir}/applied")
    applied = spark.read.parquet(f"{out_dir}/applied")
    _write_user_snapshot(users, applied, f"{out_dir}/snapshot")
    return applied.select("seq", "_id", "old_name", "old_email", "old_active", "new_name", "new_email", "new_active")


def _write_user_snapshot(users: DataFrame, applied: DataFrame, path: str) -> None:
    """Stored users with each target's row as left by its last applied patch."""
    last = (applied.groupBy("_id").agg(F.max_by(F.struct(*[F.col(f"new_{c}").alias(c) for c in
                                                            ("name", "email", "password", "active")]),
                                                 F.col("seq")).alias("_last")))
    snap = users.join(last, "_id", "left").select(
        "_id", *[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
                 for c in ("name", "email", "password")],
        "created_at", "modified_at",
        F.when(F.col("_last").isNotNull(), F.col("_last.active")).otherwise(F.col("active")).alias("active"))
    snap.write.parquet(path)


def users_delete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove the targeted users; memberships and messages stay."""
    out_dir = out_dir or run_folder(spark, "users_delete")
    users = load(spark, tables_dir, "users")
    targets = calls(spark, tables_dir, "users.delete").select("target_id")
    users.join(targets.withColumnRenamed("target_id", "_id"), "_id", "left_anti").write.parquet(f"{out_dir}/snapshot")
    return reads.lookup(users, "_id", targets).select("_id", "name", "email", "created_at", "active")


def workspaces_delete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove the targeted workspaces and count the channels left orphaned."""
    out_dir = out_dir or run_folder(spark, "workspaces_delete")
    ws = load(spark, tables_dir, "workspaces")
    targets = calls(spark, tables_dir, "workspaces.delete").select("target_id")
    ws.join(targets.withColumnRenamed("target_id", "_id"), "_id", "left_anti").write.parquet(f"{out_dir}/snapshot")
    removed = reads.lookup(ws, "_id", targets).select("_id", "name", "active")
    per_ws = (load(spark, tables_dir, "channels").groupBy("id_workspace")
              .agg(F.count(F.lit(1)).alias("orphaned_channels")))
    return (removed.join(per_ws, removed["_id"] == per_ws["id_workspace"], "left")
            .select("_id", "name", "active",
                    F.coalesce(F.col("orphaned_channels"), F.lit(0)).cast("bigint").alias("orphaned_channels")))


WORKSPACES_DELETE_SQL = """
SELECT w._id, w.name, w.active, (SELECT count(*) FROM channels c WHERE c.id_workspace = w._id) AS orphaned_channels
FROM workspaces w WHERE w._id IN (SELECT target_id FROM requests WHERE route = 'workspaces.delete')"""

USERS_DELETE_SQL = """
SELECT _id, name, email, created_at, active FROM users
WHERE _id IN (SELECT target_id FROM requests WHERE route = 'users.delete')"""


def export_active_workspaces(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the active workspaces as JSON records (nulls kept) and return
    them read back from the folder."""
    out_dir = out_dir or run_folder(spark, "export_active_workspaces")
    active = reads.only_active(load(spark, tables_dir, "workspaces"))
    return write_json_records(active, f"{out_dir}/workspaces")


EXPORT_ACTIVE_WORKSPACES_SQL = "SELECT * FROM workspaces WHERE active"
