"""Reads over the team-chat tables: listings, lookups, links and counts.

Listings filter on ``active`` where the service does (users, workspaces) and
not where it does not (channels, memberships, messages). Passwords are never
returned by reads or joins. Messages may be delivered twice as identical
rows; every job that lists or counts messages counts each ``_id`` once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.functions.text import JS_WHITESPACE_CLASS, utc_day
from recordyard.operators import aggregates, reads, relations
from recordyard.sources.tables import COPY_KEYS, distinct_records, load

USER_PUBLIC = ["_id", "name", "email", "created_at", "modified_at", "active"]


def _targets(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Ids the request log acts on for one entity: the natural batch of lookups."""
    req = load(spark, tables_dir, "requests")
    return (req.filter(F.col("route").startswith(entity + ".") & F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("_id")))


def users_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users without their passwords."""
    return reads.only_active(load(spark, tables_dir, "users")).select(*USER_PUBLIC)


USERS_ACTIVE_SQL = "SELECT _id, name, email, created_at, modified_at, active FROM users WHERE active"


def workspaces_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active workspaces, as the workspace listing serves them."""
    return reads.only_active(load(spark, tables_dir, "workspaces"))


WORKSPACES_ACTIVE_SQL = "SELECT * FROM workspaces WHERE active"


def channels_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every channel, inactive ones included."""
    return load(spark, tables_dir, "channels")


CHANNELS_ALL_SQL = "SELECT * FROM channels"


def members_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every membership, orphans and repeated pairs included."""
    return load(spark, tables_dir, "members")


MEMBERS_ALL_SQL = "SELECT * FROM members"


def messages_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once."""
    return load(spark, tables_dir, "messages", distinct=True)


MESSAGES_ALL_SQL = "SELECT DISTINCT * FROM messages"


def users_by_id(spark: SparkSession, tables_dir: str, ids: Iterable | DataFrame | None = None) -> DataFrame:
    """Users by id, active or not, without passwords. By default the ids are
    the targets of the log's user calls."""
    ids = _targets(spark, tables_dir, "users") if ids is None else ids
    return reads.lookup(load(spark, tables_dir, "users"), "_id", ids).select(*USER_PUBLIC)


USERS_BY_ID_SQL = """
SELECT _id, name, email, created_at, modified_at, active FROM users
WHERE _id IN (SELECT target_id FROM requests WHERE starts_with(route, 'users.'))"""


def workspaces_by_id(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    ids = _targets(spark, tables_dir, "workspaces") if ids is None else ids
    return reads.lookup(load(spark, tables_dir, "workspaces"), "_id", ids)


WORKSPACES_BY_ID_SQL = """
SELECT * FROM workspaces
WHERE _id IN (SELECT target_id FROM requests WHERE starts_with(route, 'workspaces.'))"""


def channels_by_id(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    ids = _targets(spark, tables_dir, "channels") if ids is None else ids
    return reads.lookup(load(spark, tables_dir, "channels"), "_id", ids)


CHANNELS_BY_ID_SQL = """
SELECT * FROM channels
WHERE _id IN (SELECT target_id FROM requests WHERE starts_with(route, 'channels.'))"""


def members_by_id(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    ids = _targets(spark, tables_dir, "members") if ids is None else ids
    return reads.lookup(load(spark, tables_dir, "members"), "_id", ids)


MEMBERS_BY_ID_SQL = """
SELECT * FROM members
WHERE _id IN (SELECT target_id FROM requests WHERE starts_with(route, 'members.'))"""


def messages_by_id(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    ids = _targets(spark, tables_dir, "messages") if ids is None else ids
    return distinct_records(reads.lookup(load(spark, tables_dir, "messages"), "_id", ids), "messages")


MESSAGES_BY_ID_SQL = """
SELECT DISTINCT * FROM messages
WHERE _id IN (SELECT target_id FROM requests WHERE starts_with(route, 'messages.'))"""


def users_by_email(spark: SparkSession, tables_dir: str, emails: Iterable | DataFrame | None = None) -> DataFrame:
    """Active users whose email equals a requested one exactly; several users
    may share an email and all are returned. By default the requested emails
    are the stored emails trimmed and lower-cased, as a client would type them."""
    users = reads.only_active(load(spark, tables_dir, "users"))
    if emails is None:
        emails = load(spark, tables_dir, "users").select(
            F.lower(F.trim("email")).alias("requested_email"))
    if isinstance(emails, DataFrame):
        wanted = emails.select(F.col(emails.columns[0]).alias("requested_email"))
    else:
        wanted = users.sparkSession.createDataFrame([(e,) for e in emails], "requested_email string")
    wanted = wanted.filter(F.col("requested_email").isNotNull()).distinct()
    return (wanted.join(users, wanted["requested_email"] == users["email"], "inner")
            .select("requested_email", "_id", "name", "email", "created_at", "active"))


USERS_BY_EMAIL_SQL = """
SELECT q.requested_email, u._id, u.name, u.email, u.created_at, u.active
FROM (SELECT DISTINCT lower(trim(email)) AS requested_email FROM users WHERE email IS NOT NULL) q
JOIN users u ON u.email = q.requested_email WHERE u.active"""


def members_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships with their user's name and email and their workspace."""
    members = load(spark, tables_dir, "members")
    out = relations.attach(members, "id_user", load(spark, tables_dir, "users"),
                           {"name": "user_name", "email": "user_email"})
    out = relations.attach(out, "id_workspace", load(spark, tables_dir, "workspaces"),
                           {"name": "workspace_name", "active": "workspace_active"})
    return out.select("_id", "id_user", "id_workspace", "role", "user_name", "user_email",
                      "workspace_name", "workspace_active")


MEMBERS_RESOLVED_SQL = """
SELECT m._id, m.id_user, m.id_workspace, m.role, u.name AS user_name, u.email AS user_email,
       w.name AS workspace_name, w.active AS workspace_active
FROM members m LEFT JOIN users u ON m.id_user = u._id LEFT JOIN workspaces w ON m.id_workspace = w._id"""


def channels_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels with their workspace's name and status."""
    out = relations.attach(load(spark, tables_dir, "channels"), "id_workspace",
                           load(spark, tables_dir, "workspaces"),
                           {"name": "workspace_name", "active": "workspace_active"})
    return out.select("_id", "id_workspace", "name", "active", "workspace_name", "workspace_active")


CHANNELS_RESOLVED_SQL = """
SELECT c._id, c.id_workspace, c.name, c.active, w.name AS workspace_name, w.active AS workspace_active
FROM channels c LEFT JOIN workspaces w ON c.id_workspace = w._id"""


def messages_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with channel, the channel's workspace, and the sender's role
    and name through the membership. Missing links leave nulls.

    The parents are resolved among themselves first (channel with its
    workspace, membership with its user), so the messages, by far the
    largest table, take part in two joins instead of four: at most two
    shuffles of the message rows when the parents are too big to broadcast.
    Parent ids are unique, so every message keeps exactly one row."""
    msgs = load(spark, tables_dir, "messages", distinct=True)
    places = relations.attach(load(spark, tables_dir, "channels"), "id_workspace",
                              load(spark, tables_dir, "workspaces"), {"name": "workspace_name"})
    senders = relations.attach(load(spark, tables_dir, "members"), "id_user",
                               load(spark, tables_dir, "users"), {"name": "sender_name"})
    out = relations.attach(msgs, "chanel_id", places,
                           {"name": "channel_name", "id_workspace": "workspace_id",
                            "workspace_name": "workspace_name"})
    out = relations.attach(out, "sender_member_id", senders,
                           {"role": "sender_role", "id_user": "sender_user_id", "sender_name": "sender_name"})
    return out.select("_id", "chanel_id", "created_at", "content", "channel_name", "workspace_id",
                      "workspace_name", "sender_member_id", "sender_role", "sender_user_id",
                      "sender_name")


MESSAGES_RESOLVED_SQL = """
SELECT m._id, m.chanel_id, m.created_at, m.content, c.name AS channel_name,
       c.id_workspace AS workspace_id, w.name AS workspace_name, m.sender_member_id,
       mb.role AS sender_role, mb.id_user AS sender_user_id, u.name AS sender_name
FROM (SELECT DISTINCT * FROM messages) m
LEFT JOIN channels c ON m.chanel_id = c._id
LEFT JOIN workspaces w ON c.id_workspace = w._id
LEFT JOIN members mb ON m.sender_member_id = mb._id
LEFT JOIN users u ON mb.id_user = u._id"""


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose declared parent is missing, for each of the five links."""
    parts = []
    for link, child, col, parent in relations.CHAT_LINKS:
        found = relations.orphans(load(spark, tables_dir, child), col, load(spark, tables_dir, parent), link)
        # Repeated deliveries are merged after the anti-join, over the few
        # orphans, instead of over the whole child table.
        parts.append(found.distinct() if child in COPY_KEYS else found)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_REFERENCES_SQL = """
SELECT DISTINCT 'channel_workspace' AS link, _id AS child_id, id_workspace AS missing_id FROM channels
 WHERE id_workspace IS NOT NULL AND id_workspace NOT IN (SELECT _id FROM workspaces)
UNION ALL SELECT DISTINCT 'member_user', _id, id_user FROM members
 WHERE id_user IS NOT NULL AND id_user NOT IN (SELECT _id FROM users)
UNION ALL SELECT DISTINCT 'member_workspace', _id, id_workspace FROM members
 WHERE id_workspace IS NOT NULL AND id_workspace NOT IN (SELECT _id FROM workspaces)
UNION ALL SELECT DISTINCT 'message_channel', _id, chanel_id FROM messages
 WHERE chanel_id IS NOT NULL AND chanel_id NOT IN (SELECT _id FROM channels)
UNION ALL SELECT DISTINCT 'message_sender', _id, sender_member_id FROM messages
 WHERE sender_member_id IS NOT NULL AND sender_member_id NOT IN (SELECT _id FROM members)"""


def message_counts_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per channel id, flagging ids whose channel is gone."""
    counts = aggregates.counts_per_key(load(spark, tables_dir, "messages"), "chanel_id", "_id",
                                       "n_messages")
    channel_ids = load(spark, tables_dir, "channels").select(
        F.col("_id").alias("_cid"), F.lit(True).alias("_exists")).dropDuplicates(["_cid"])
    return (counts.join(channel_ids, counts["chanel_id"] == channel_ids["_cid"], "left")
            .select("chanel_id", "n_messages",
                    F.coalesce(F.col("_exists"), F.lit(False)).alias("channel_exists")))


MESSAGE_COUNTS_BY_CHANNEL_SQL = """
SELECT m.chanel_id, count(DISTINCT m._id) AS n_messages,
       bool_or(c._id IS NOT NULL) AS channel_exists
FROM messages m LEFT JOIN (SELECT DISTINCT _id FROM channels) c ON m.chanel_id = c._id
GROUP BY m.chanel_id"""


def channel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel id and UTC day of creation: distinct messages, distinct
    sending memberships, and how many of the messages were stamped before the
    second encoded in their own id (late deliveries). Channels that no longer
    exist keep their counts."""
    msgs = load(spark, tables_dir, "messages", distinct=True)
    id_second = F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).cast("bigint"))
    return (msgs.groupBy("chanel_id", utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.countDistinct("sender_member_id").alias("n_senders"),
                 F.count(F.when(F.col("created_at") < id_second, 1)).alias("n_late")))


CHANNEL_ACTIVITY_SQL = """
SELECT chanel_id, CAST(created_at AS DATE) AS day, count(*) AS n_messages,
       count(DISTINCT sender_member_id) AS n_senders,
       count(*) FILTER (WHERE created_at < to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT)) AS n_late
FROM (SELECT DISTINCT * FROM messages)
GROUP BY chanel_id, CAST(created_at AS DATE)"""


def sample_gate(spark: SparkSession, tables_dir: str, p: float = 0.5, seed: int = 42) -> DataFrame:
    """Pass each distinct message when its seeded uniform draw exceeds p."""
    # The draw depends on _id only, so copies pass or fail together and are
    # merged after the gate, over the rows that pass.
    gated = reads.bernoulli_gate(load(spark, tables_dir, "messages"), "_id", p, seed)
    return distinct_records(gated, "messages")


# Roles the service grants; any other text, after trimming and lower-casing,
# or a missing role counts as 'other'.
KNOWN_ROLES = ("owner", "admin", "user")


def workspace_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workspace id named by memberships: memberships, distinct users,
    memberships per role (trimmed and lower-cased; unknown or missing roles
    as 'other'), and whether the workspace still exists."""
    members = load(spark, tables_dir, "members")
    role = F.lower(F.trim(F.col("role")))
    counts = members.groupBy("id_workspace").agg(
        F.count(F.lit(1)).alias("n_memberships"),
        F.countDistinct("id_user").alias("n_users"),
        *[F.count(F.when(role == r, 1)).alias(f"n_role_{r}") for r in KNOWN_ROLES],
        F.count(F.when(~F.coalesce(role.isin(*KNOWN_ROLES), F.lit(False)), 1)).alias("n_role_other"))
    ids = load(spark, tables_dir, "workspaces").select(
        F.col("_id").alias("_wid"), F.lit(True).alias("_exists")).dropDuplicates(["_wid"])
    return (counts.join(ids, counts["id_workspace"] == ids["_wid"], "left")
            .withColumn("workspace_exists", F.coalesce(F.col("_exists"), F.lit(False)))
            .drop("_wid", "_exists"))


WORKSPACE_MEMBER_COUNTS_SQL = """
SELECT m.id_workspace, count(*) AS n_memberships, count(DISTINCT m.id_user) AS n_users,
       count(*) FILTER (WHERE lower(trim(m.role)) = 'owner') AS n_role_owner,
       count(*) FILTER (WHERE lower(trim(m.role)) = 'admin') AS n_role_admin,
       count(*) FILTER (WHERE lower(trim(m.role)) = 'user') AS n_role_user,
       count(*) FILTER (WHERE m.role IS NULL OR lower(trim(m.role)) NOT IN ('owner', 'admin', 'user'))
         AS n_role_other,
       bool_or(w._id IS NOT NULL) AS workspace_exists
FROM members m LEFT JOIN (SELECT DISTINCT _id FROM workspaces) w ON m.id_workspace = w._id
GROUP BY m.id_workspace"""


def workspace_listing_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active workspace with its number of memberships and channels, those
    of missing users and inactive channels included."""
    out = reads.only_active(load(spark, tables_dir, "workspaces"))
    columns = out.columns
    for table, name in (("members", "n_members"), ("channels", "n_channels")):
        sizes = load(spark, tables_dir, table).groupBy(F.col("id_workspace").alias("_id")).agg(F.count("*").alias(name))
        out = out.join(sizes, "_id", "left")
    return out.select(*columns, *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_members", "n_channels")))


WORKSPACE_LISTING_PAGE_SQL = """
SELECT w.*, (SELECT count(*) FROM members m WHERE m.id_workspace = w._id) AS n_members,
       (SELECT count(*) FROM channels c WHERE c.id_workspace = w._id) AS n_channels
FROM workspaces w WHERE w.active"""


def member_roles_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships with one of the known roles for permission checks: case and
    surrounding white space don't matter, and anything else counts as 'user'."""
    members = load(spark, tables_dir, "members")
    space = f"[{JS_WHITESPACE_CLASS}]*"
    role = F.lower(F.regexp_extract("role", rf"\A{space}((?i:{'|'.join(KNOWN_ROLES)})){space}\z", 1))
    return members.withColumn("role", F.when(role != "", role).otherwise("user"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month in which users joined and each month since then, up to that of
    the latest message: how many joined, and how many of them posted.

    Messages are first reduced to one row per sender and month where they lie,
    so only those rows are joined."""
    def month(time: str) -> Column:
        return F.trunc(utc_day(F.col(time)), "month").alias("month")

    messages = load(spark, tables_dir, "messages")
    joined = load(spark, tables_dir, "users").select(F.col("_id").alias("id_user"), month("created_at").alias("cohort_month"))
    senders = load(spark, tables_dir, "members").select(F.col("_id").alias("sender_member_id"), "id_user")
    posting = (messages.select("sender_member_id", month("created_at")).distinct().join(senders, "sender_member_id")
               .select("id_user", "month").distinct().join(joined, "id_user")
               .groupBy("cohort_month", "month").agg(F.count("*").alias("n_posting")))
    last = messages.agg(F.max("created_at").alias("created_at")).select(month("created_at")).scalar()
    cohorts = joined.groupBy("cohort_month").agg(F.count("*").alias("n_users")).withColumn("last", last)
    months = F.when(F.col("cohort_month") <= F.col("last"), F.sequence("cohort_month", "last", F.expr("interval 1 month")))
    return (cohorts.select("cohort_month", F.explode(months).alias("month"), "n_users")
            .join(posting, ["cohort_month", "month"], "left")
            .select("cohort_month", "month", "n_users", F.coalesce("n_posting", F.lit(0)).alias("n_posting")))


USER_RETENTION_SQL = """
WITH c AS (SELECT _id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM users),
     n AS (SELECT cohort_month, count(*) AS n_users FROM c GROUP BY cohort_month),
     g AS (SELECT cohort_month, n_users, CAST(unnest(generate_series(CAST(cohort_month AS TIMESTAMP),
                  (SELECT CAST(date_trunc('month', max(created_at)) AS TIMESTAMP) FROM messages), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM n),
     p AS (SELECT c.cohort_month, CAST(date_trunc('month', x.created_at) AS DATE) AS month, count(DISTINCT c._id) AS n_posting
           FROM messages x JOIN members m ON x.sender_member_id = m._id JOIN c ON m.id_user = c._id GROUP BY 1, 2)
SELECT g.cohort_month, g.month, g.n_users, coalesce(p.n_posting, 0) AS n_posting
FROM g LEFT JOIN p ON g.cohort_month = p.cohort_month AND g.month = p.month"""


def sample_gate_sql(p: float = 0.5, seed: int = 42) -> str:
    """The gate in SQL: the same md5-based draw, over distinct messages."""
    return f"""
SELECT * FROM (SELECT DISTINCT * FROM messages)
WHERE ('0x' || substr(md5('{int(seed)}:' || _id), 1, 13))::BIGINT / {float(1 << 52)} > {float(p)}"""


SAMPLE_GATE_SQL = sample_gate_sql()


def scan_messages(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                  options: dict | None = None) -> DataFrame:
    """The messages table as stored, under its declared schema."""
    from recordyard.sources.tables import scan_table
    return scan_table(spark, tables_dir, "messages", fmt=fmt, options=options)


SCAN_MESSAGES_SQL = "SELECT * FROM messages"


def count_rows(spark: SparkSession, tables_dir: str, tables: Iterable[str] | None = None) -> DataFrame:
    """Stored row count and emptiness of each table."""
    from recordyard.sources.tables import TABLE_DDL
    names = list(tables or TABLE_DDL)
    parts = [aggregates.row_count(load(spark, tables_dir, t), t) for t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COUNT_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(*) = 0 AS is_empty FROM {t}"
    for t in ("users", "workspaces", "channels", "members", "messages", "requests", "products", "stores",
              "store_items", "store_ops", "supplier_items", "supplier_orders"))
