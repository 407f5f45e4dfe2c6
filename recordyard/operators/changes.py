"""Bulk create, update and delete of table rows from a call log.

Parquet tables cannot be updated in place, so a change job reads the current
rows and the calls, and writes what changes. The jobs are joins and aggregates,
not a row-by-row replay:

* a call's outcome depends on its own body and on whether its target row
  still exists at that point of the log; a row exists from the start (when
  it is stored) until the first valid delete of it, found with a ``min``
  aggregate per target;
* the final value of each field is the value of the last applied update
  that sets it, found with ``max_by`` per target. A patch tells a field set
  to null apart from a field left out, so the aggregate works on structs.

Creates make rows with fresh ids, which no call of the same log can target.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordyard.functions import jsonbody as J
from recordyard.functions.ids import fresh_object_ids


@dataclass(frozen=True)
class TableSpec:
    """How calls map onto one table.

    ``create_fields``: body key -> column for creates; ``required``: body
    keys that must be non-empty strings on create; ``patchable``: column ->
    JSON type ('string' or 'boolean') an update may set; ``create_defaults``:
    column -> value when a create leaves the key out.
    """
    name: str
    columns: tuple
    create_fields: dict
    required: tuple
    patchable: dict
    create_defaults: dict = field(default_factory=dict)
    active_on_create: bool = False
    unique: str | None = None


SPECS = {
    "users": TableSpec(
        "users", ("_id", "name", "email", "password", "created_at", "modified_at", "active"),
        {"name": "name", "email": "email", "password": "password"}, ("name", "email", "password"),
        {"name": "string", "email": "string", "password": "string", "active": "boolean"},
        active_on_create=True, unique="email"),
    "workspaces": TableSpec(
        "workspaces", ("_id", "name", "url_image", "created_at", "modified_at", "active"),
        {"name": "name", "url_image": "url_image"}, ("name",),
        {"name": "string", "url_image": "string", "active": "boolean"}, active_on_create=True),
    "channels": TableSpec(
        "channels", ("_id", "id_workspace", "name", "active", "created_at", "modified_at"),
        {"workspace_id": "id_workspace", "name": "name"}, ("workspace_id", "name"),
        {"id_workspace": "string", "name": "string", "active": "boolean"}, active_on_create=True),
    "members": TableSpec(
        "members", ("_id", "id_user", "id_workspace", "role", "created_at"),
        {"id_user": "id_user", "id_workspace": "id_workspace", "role": "role"}, ("id_user", "id_workspace"),
        {"id_user": "string", "id_workspace": "string", "role": "string"}, create_defaults={"role": "user"}),
    "messages": TableSpec(
        "messages", ("_id", "chanel_id", "sender_member_id", "content", "created_at"),
        {"chanel_id": "chanel_id", "sender_member_id": "sender_member_id", "content": "content"},
        ("chanel_id", "sender_member_id", "content"),
        {"chanel_id": "string", "sender_member_id": "string", "content": "string"}),
}

_SQL_TYPES = {"string": "string", "boolean": "boolean"}
_MOST_SENT = 1_000_000  # target ids that may go to every executor


def _typed(v: Column, json_type: str) -> Column:
    return J.as_string(v) if json_type == "string" else J.as_boolean(v)


def _type_ok(v: Column, json_type: str) -> Column:
    good = J.is_string(v) if json_type == "string" else J.is_boolean(v)
    return ~J.is_present(v) | J.is_json_null(v) | good


def parse_calls(calls: DataFrame, spec: TableSpec) -> DataFrame:
    """Add action, body checks and the typed values each call carries.

    Columns added: ``action`` (create/update/delete), ``_malformed``,
    ``_create_err`` (first '<key>.required'), ``_type_err`` (first
    '<column>.type' of an update), and for every patchable column ``c``:
    ``set_c`` (the update holds the key) and ``val_c`` (its typed value).
    """
    obj = J.parse_object(F.col("body"))
    action = F.substring_index(F.col("route"), ".", -1)
    create_err = F.coalesce(*[
        F.when(~F.coalesce(J.as_string(J.field(obj, k)) != "", F.lit(False)), F.lit(f"{k}.required"))
        for k in spec.required])
    type_err = F.coalesce(*[F.when(~_type_ok(J.field(obj, c), t), F.lit(f"{c}.type"))
                            for c, t in spec.patchable.items()])
    cols = [F.col("*"), action.alias("action"), obj.isNull().alias("_malformed"),
            create_err.alias("_create_err"), type_err.alias("_type_err")]
    for key, col in spec.create_fields.items():
        v = J.field(obj, key)
        if col in spec.create_defaults:
            val = F.when(~J.is_present(v), F.lit(spec.create_defaults[col])).otherwise(J.as_string(v))
        else:
            val = J.as_string(v)
        cols.append(val.alias(f"new_{col}"))
    for c, t in spec.patchable.items():
        v = J.field(obj, c)
        cols.append(J.is_present(v).alias(f"set_{c}"))
        cols.append(_typed(v, t).alias(f"val_{c}"))
    return calls.select(*cols)


def called_ids(calls: DataFrame) -> DataFrame:
    """The ids that calls name as their target, to pick those rows of a table."""
    called = calls.filter("target_id is not null").select(F.col("target_id").alias("_id")).distinct()
    # When sent to every executor, only stored ids with a call are shuffled.
    return F.broadcast(called) if called.count() <= _MOST_SENT else called


def resolve_outcomes(parsed: DataFrame, targets: DataFrame) -> DataFrame:
    """Outcome and error code of every call, and ``_deleted_at`` per target.

    A target exists when it is stored, that is among ``targets``, and no valid
    delete came before. Rows without a call may be left out of ``targets``."""
    ids = (targets.select("_id").distinct()
           .select(F.col("_id").alias("_tid"), F.lit(True).alias("_stored")))
    p = parsed.join(ids, parsed["target_id"] == ids["_tid"], "left").drop("_tid")
    p = p.withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))
    valid_delete = (F.col("action") == "delete") & ~F.col("_malformed") & F.col("_stored")
    first_delete = (p.filter(valid_delete).groupBy("target_id").agg(F.min("seq").alias("_deleted_at")))
    p = p.join(first_delete, "target_id", "left")
    alive = F.col("_stored") & (F.col("_deleted_at").isNull() | (F.col("seq") < F.col("_deleted_at")))
    a = F.col("action")
    outcome = (F.when(F.col("_malformed"), F.lit("rejected"))
               .when(a == "create", F.when(F.col("_create_err").isNull(), F.lit("applied")).otherwise(F.lit("rejected")))
               .when((a == "delete") & (F.col("seq") == F.col("_deleted_at")), F.lit("applied"))
               .when(~alive, F.lit("not_found"))
               .when((a == "update") & F.col("_type_err").isNotNull(), F.lit("rejected"))
               .otherwise(F.lit("applied")))
    error = (F.when(F.col("_malformed"), F.lit("body.malformed"))
             .when(a == "create", F.col("_create_err"))
             .when((a == "update") & alive, F.col("_type_err")))
    return p.withColumn("outcome", outcome).withColumn(
        "error_code", F.when(F.col("outcome") == "rejected", error))


def last_values(patches: DataFrame, spec: TableSpec, key: str = "target_id") -> DataFrame:
    """Per target, the last set value of each patchable column (a struct, null
    when no patch sets it), and whether a delete is among the calls (``_gone``)."""
    aggs = [F.max_by(F.struct(F.col(f"val_{c}").alias("v")), F.when(F.col(f"set_{c}"), F.col("seq"))).alias(f"last_{c}")
            for c in spec.patchable]
    return patches.groupBy(key).agg(*aggs, F.max(F.col("action") == "delete").alias("_gone"))


def patched(table: DataFrame, last: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows with the ``last`` values set for their ``_id``, without deleted ones."""
    kept = table.join(last, "_id", "left").filter(~F.coalesce("_gone", F.lit(False)))
    return kept.select(*(F.when(F.col(f"last_{c}").isNotNull(), F.col(f"last_{c}.v")).otherwise(F.col(c)).alias(c)
                         if c in spec.patchable else F.col(c) for c in spec.columns))


def created_rows(outcomes: DataFrame, spec: TableSpec, taken: DataFrame | None) -> DataFrame:
    """Rows made by applied creates, with the call time and fresh ids that are
    not ``taken``; without ``taken``, each call brings its ``new_id``."""
    creates = outcomes.filter((F.col("action") == "create") & (F.col("outcome") == "applied"))
    with_ids = (creates.withColumnRenamed("new_id", "_id") if taken is None
                else fresh_object_ids(creates, spec.name, ["route", "seq"], taken, "_id"))
    types = {"created_at": "timestamp", "modified_at": "timestamp", "active": "boolean"}
    cols = []
    for c in spec.columns:
        if c == "_id":
            cols.append(F.col("_id"))
        elif c == "created_at":
            cols.append(F.col("received_at").alias("created_at"))
        elif c == "modified_at":
            cols.append(F.lit(None).cast("timestamp").alias(c))
        elif c == "active":
            cols.append(F.lit(True).alias("active"))
        elif f"new_{c}" in creates.columns:
            cols.append(F.col(f"new_{c}").alias(c))
        else:
            cols.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    return with_ids.select(*cols, "seq")
