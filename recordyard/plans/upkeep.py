"""Jobs that put stored chat tables right, and one that audits their use.

Deletes don't cascade and stored emails may repeat, so rows can be left without
a parent and users can exist twice. The jobs here mend that and write new
snapshots; the stored tables stay as they are. Ids are unique in each table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.operators import changes as ch
from recordyard.operators import folds
from recordyard.plans.requests import calls
from recordyard.session import run_folder
from recordyard.sources.tables import TABLE_DDL, load

# -- rows without parents --------------------------------------------------------

# Child table -> its links (column, parent table), parents before children.
PARENTS = {
    "channels": (("id_workspace", "workspaces"),),
    "members": (("id_user", "users"), ("id_workspace", "workspaces")),
    "messages": (("chanel_id", "channels"), ("sender_member_id", "members")),
}


def _with_cause(child: DataFrame, links: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows with ``cause``: 'missing' if a parent isn't stored, 'removed' if one
    is removed (its ``gone`` is true), else 'kept'."""
    columns, gone = child.columns, []
    for i, (column, parent) in enumerate(links):
        parent = parent.select(F.col("_id").alias(f"_parent{i}"), F.col("gone").alias(f"_gone{i}"))
        child = child.join(parent, F.col(column) == F.col(f"_parent{i}"), "left")
        gone.append(F.col(f"_gone{i}"))
    missing, removed = reduce(Column.__or__, [g.isNull() for g in gone]), reduce(Column.__or__, gone)
    return child.select(*columns, F.when(missing, "missing").when(removed, "removed").otherwise("kept").alias("cause"))


def drop_orphans(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Channels, members and messages with the ``cause`` of their removal.

    Each table is judged and written once, to ``out_dir/<table>/cause=<cause>``:
    the rows under ``cause=kept`` are the cleaned snapshot, and the removed ones
    lie beside it. Messages are the largest table and only meet the ids of their
    parents.
    """
    spark = tables["messages"].sparkSession
    judged = {name: tables[name].withColumn("gone", F.lit(False)) for name in ("users", "workspaces")}
    for name, links in PARENTS.items():
        path = f"{out_dir}/{name}"
        _with_cause(tables[name], [(c, judged[p]) for c, p in links]).write.partitionBy("cause").parquet(path)
        judged[name] = (spark.read.schema(f"{TABLE_DDL[name]}, cause STRING").parquet(path)
                        .withColumn("gone", F.col("cause") != "kept"))
    return {name: judged[name].drop("gone") for name in PARENTS}


def remove_orphans(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove channels, memberships and messages whose parents are gone, and
    whatever hangs on the removed rows. Returns one row per removed one."""
    tables = {name: load(spark, tables_dir, name, distinct=True) for name in ("users", "workspaces", *PARENTS)}
    judged = drop_orphans(tables, out_dir or run_folder(spark, "remove_orphans"))
    return reduce(DataFrame.union, [rows.filter("cause != 'kept'").select(F.lit(name).alias("table_name"), "_id", "cause")
                                    for name, rows in judged.items()])


REMOVE_ORPHANS_SQL = """
WITH c AS (SELECT _id, CASE WHEN id_workspace IN (SELECT _id FROM workspaces) THEN 'kept' ELSE 'missing' END AS cause
           FROM channels),
     m AS (SELECT _id, CASE WHEN id_user IN (SELECT _id FROM users) AND id_workspace IN (SELECT _id FROM workspaces)
                            THEN 'kept' ELSE 'missing' END AS cause FROM members),
     t AS (SELECT x._id, CASE WHEN c._id IS NULL OR m._id IS NULL THEN 'missing'
                              WHEN c.cause != 'kept' OR m.cause != 'kept' THEN 'removed' ELSE 'kept' END AS cause
           FROM (SELECT DISTINCT * FROM messages) x
           LEFT JOIN c ON x.chanel_id = c._id LEFT JOIN m ON x.sender_member_id = m._id)
SELECT 'channels' AS table_name, _id, cause FROM c WHERE cause != 'kept'
UNION ALL SELECT 'members', _id, cause FROM m WHERE cause != 'kept'
UNION ALL SELECT 'messages', _id, cause FROM t WHERE cause != 'kept'"""


# -- users that exist twice --------------------------------------------------------

def merge_users(users: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Merge users that share an email into the earliest of them, and hand it
    their memberships. Writes ``users/`` and ``members/`` under ``out_dir``."""
    spark = users.sparkSession
    named = users.filter("email != ''").select("_id", "email", "created_at")
    first = (named.groupBy("email").agg(F.min(F.struct("created_at", "_id")).alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("email", F.col("first._id").alias("kept_id")))
    named.join(first, "email").filter("_id != kept_id").select("_id", "email", "kept_id").write.parquet(f"{out_dir}/merged")
    merged = spark.read.parquet(f"{out_dir}/merged")
    users.join(merged, "_id", "left_anti").write.parquet(f"{out_dir}/users")
    moved = merged.select(F.col("_id").alias("id_user"), "kept_id")
    (members.join(moved, "id_user", "left").withColumn("id_user", F.coalesce("kept_id", "id_user"))
     .select(members.columns).write.parquet(f"{out_dir}/members"))
    counts = members.join(moved, "id_user", "left_semi").groupBy(F.col("id_user").alias("_id")).agg(F.count("*").alias("n"))
    return merged.join(counts, "_id", "left").select("_id", "email", "kept_id", F.coalesce("n", F.lit(0)).alias("moved_members"))


def merge_duplicate_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Make stored emails unique without losing a membership; one row per user
    that was merged into another. Emails are compared exactly; missing and
    empty ones don't count."""
    return merge_users(load(spark, tables_dir, "users"), load(spark, tables_dir, "members"),
                       out_dir or run_folder(spark, "merge_duplicate_users"))


MERGE_DUPLICATE_USERS_SQL = """
WITH f AS (SELECT _id, email, first_value(_id) OVER (PARTITION BY email ORDER BY created_at, _id) AS kept_id
           FROM users WHERE email != '')
SELECT _id, email, kept_id, (SELECT count(*) FROM members m WHERE m.id_user = f._id) AS moved_members
FROM f WHERE _id != kept_id"""


# -- who posted where ----------------------------------------------------------------

def _kept(rows: DataFrame, folder: str) -> DataFrame:
    """Rows that several steps read, written once."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def rows_at_call(posts: DataFrame, column: str, table: DataFrame, changes: DataFrame, spec: ch.TableSpec,
                 fields: dict[str, str], folder: str) -> DataFrame:
    """``posts`` with the row that ``column`` names as it was just before each
    post's ``seq``: ``fields`` (column -> output name), and ``has_<table>``,
    whether there was one.

    ``changes`` are the table's update and delete calls. Their parsed bodies and
    the events of both are written under ``folder``. The last value set
    before a post is scanned in ranges of ``seq``, so a row that a large share of
    posts name is spread over many tasks.
    """
    parsed = _kept(ch.parse_calls(changes, spec).select(
        "seq", "target_id", "action", "_malformed", "_create_err", "_type_err",
        *(f"{kind}_{c}" for c in fields for kind in ("set", "val"))), f"{folder}/{spec.name}/calls")
    targets = table.join(ch.called_ids(parsed), "_id", "left_semi")
    applied = ch.resolve_outcomes(parsed, targets).filter("outcome = 'applied'")
    events = (applied.select(F.col("target_id").alias(column), "seq", F.when(F.col("action") == "delete", True).alias("_delete"),
                             *(F.when(F.col(f"set_{c}"), F.struct(F.col(f"val_{c}").alias("v"))).alias(f"_set_{c}")
                               for c in fields))
              .unionByName(posts.withColumn("_post", F.lit(True)), allowMissingColumns=True))
    values = {"_deleted": (F.col("_delete"), False)} | {f"_last_{c}": (F.col(f"_set_{c}"), False) for c in fields}
    at_call = folds.running_last(_kept(events, f"{folder}/{spec.name}/events"), [column], "seq", values).filter("_post")
    stored = table.select(F.col("_id").alias("_stored"), *(F.col(c).alias(f"_old_{c}") for c in fields))
    there = F.col("_stored").isNotNull() & F.col("_deleted").isNull()
    return (at_call.join(stored, F.col(column) == F.col("_stored"), "left")
            .select(*posts.columns, there.alias(f"has_{spec.name}"),
                    *(F.when(there, F.when(F.col(f"_last_{c}").isNotNull(), F.col(f"_last_{c}.v")).otherwise(F.col(f"_old_{c}")))
                      .alias(name) for c, name in fields.items())))


def audit_message_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every message posted in the call log, whether its sender belonged to
    the channel's workspace at that moment, and with which role.

    Memberships and channels are taken as earlier calls left them, so a role
    that was changed or a membership that was removed later doesn't count.
    """
    folder = out_dir or run_folder(spark, "audit_message_posts")
    # Written before they are filtered: Spark would move the filter below the
    # parsing, and a filter parses a body anew for each field that it checks.
    posts = _kept(ch.parse_calls(calls(spark, tables_dir, "messages.create"), ch.SPECS["messages"]).select(
        "seq", F.col("new_sender_member_id").alias("sender_member_id"), F.col("new_chanel_id").alias("chanel_id"),
        (~F.col("_malformed") & F.col("_create_err").isNull()).alias("applied")), f"{folder}/posts").filter("applied").drop("applied")
    for column, name, fields in (("sender_member_id", "members", {"id_workspace": "_theirs", "role": "role"}),
                                 ("chanel_id", "channels", {"id_workspace": "_its"})):
        posts = rows_at_call(posts, column, load(spark, tables_dir, name),
                             calls(spark, tables_dir, f"{name}.update", f"{name}.delete"), ch.SPECS[name], fields, folder)
    verdict = (F.when(~F.col("has_members"), "no_member").when(~F.col("has_channels"), "no_channel")
               .when(F.col("_theirs") == F.col("_its"), "ok").otherwise("other_workspace"))
    return posts.select("seq", "sender_member_id", "chanel_id", "role", verdict.alias("verdict"))
