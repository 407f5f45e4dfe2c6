"""Rule checks over stored users, sign-up calls and migration of old shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.functions import jsonbody as J
from recordyard.functions import rules
from recordyard.functions.ids import fresh_object_ids
from recordyard.operators import validation
from recordyard.plans.requests import calls as request_calls
from recordyard.session import run_folder
from recordyard.sources.tables import CHAT_TABLES, load, table_schema


def _users(spark, tables_dir):
    return load(spark, tables_dir, "users")


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which required fields each user misses."""
    missing = rules.missing_fields()
    return _users(spark, tables_dir).select("_id", missing.alias("missing"),
                                           (F.size(missing) == 0).alias("ok"))


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users over the SQL table's column length limits."""
    v = rules.length_violations()
    return _users(spark, tables_dir).select("_id", v.alias("violations"), (F.size(v) == 0).alias("ok"))


CHECK_LENGTH_SQL = """
SELECT _id, list_filter([CASE WHEN length(name) > 50 THEN 'name.max' END,
                         CASE WHEN length(email) > 50 THEN 'email.max' END,
                         CASE WHEN length(password) > 255 THEN 'password.max' END], lambda x: x IS NOT NULL) AS violations,
       coalesce(length(name) <= 50, true) AND coalesce(length(email) <= 50, true)
         AND coalesce(length(password) <= 255, true) AS ok
FROM users"""

CHECK_REQUIRED_SQL = """
SELECT _id, list_filter([CASE WHEN name IS NULL OR name = '' THEN 'name.required' END,
                         CASE WHEN email IS NULL OR email = '' THEN 'email.required' END,
                         CASE WHEN password IS NULL OR password = '' THEN 'password.required' END,
                         CASE WHEN created_at IS NULL THEN 'created_at.required' END,
                         CASE WHEN active IS NULL THEN 'active.required' END], lambda x: x IS NOT NULL) AS missing,
       NOT (name IS NULL OR name = '' OR email IS NULL OR email = '' OR password IS NULL
            OR password = '' OR created_at IS NULL OR active IS NULL) AS ok
FROM users"""


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user with an email, the first holder of that email (earliest
    created_at, then smallest _id) and whether this row is it."""
    users = _users(spark, tables_dir).filter(F.col("email").isNotNull()).select("_id", "email", "created_at")
    out = validation.first_holders(users, "email", ["created_at", "_id"], "_id")
    return out.select("_id", "email", "first_id", (F.col("_id") == F.col("first_id")).alias("is_first"))


CHECK_UNIQUE_SQL = """
SELECT _id, email, first_id, _id = first_id AS is_first FROM (
  SELECT _id, email, first_value(_id) OVER (PARTITION BY email ORDER BY created_at, _id) AS first_id
  FROM users WHERE email IS NOT NULL)"""


def validate_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    err = rules.email_error(F.col("email"))
    return _users(spark, tables_dir).select("_id", "email", err.alias("error_code"),
                                           err.isNull().alias("ok"))


def validate_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    err = rules.name_error(F.col("name"))
    return _users(spark, tables_dir).select("_id", "name", err.alias("error_code"),
                                           err.isNull().alias("ok"))


def validate_password(spark: SparkSession, tables_dir: str) -> DataFrame:
    err = rules.password_error(F.col("password"))
    return _users(spark, tables_dir).select("_id", err.alias("error_code"), err.isNull().alias("ok"))


def validate_email_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = rules.basic_email_valid(F.col("email"))
    return _users(spark, tables_dir).select(
        "_id", "email", valid.alias("valid"),
        F.when(valid, F.lit(200)).otherwise(F.lit(400)).alias("status"))


VALIDATE_EMAIL_BASIC_SQL = """
SELECT _id, email, coalesce(regexp_full_match(email, '(?i)[a-z0-9._%+\\-]+@[a-z0-9.\\-]+\\.[a-z]{2,}'), false) AS valid,
       CASE WHEN coalesce(regexp_full_match(email, '(?i)[a-z0-9._%+\\-]+@[a-z0-9.\\-]+\\.[a-z]{2,}'), false)
            THEN 200 ELSE 400 END AS status
FROM users"""


def user_rule_errors(users: DataFrame) -> DataFrame:
    """First failing rule of each user: required fields, then the email,
    name and password rules on present fields, then the SQL length limits,
    then first-writer-wins on the email."""
    missing = rules.missing_fields()
    lengths = rules.length_violations()
    with_first = validation.first_holders(users, "email", ["created_at", "_id"], "_id")
    err = validation.first_error(
        F.get(missing, 0),
        rules.email_error(F.col("email")),
        rules.name_error(F.col("name")),
        rules.password_error(F.col("password")),
        F.get(lengths, 0),
        F.when(F.col("_id") != F.col("first_id"), F.lit("email.unique")),
    )
    return with_first.withColumn("error_code", err).drop("first_id")


def split_users_by_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split stored users into accepted and rejected rows.

    Writes ``accepted/`` (the accepted users) and ``rejected/`` (rejected
    users with their error code, without passwords) under ``out_dir`` and
    returns one status row per user, read back from what was written.
    """
    out_dir = out_dir or run_folder(spark, "split_users_by_rules")
    checked = user_rule_errors(_users(spark, tables_dir))
    checked = (checked.withColumn("status", validation.status_of(F.col("error_code")))
               .withColumn("password", F.when(F.col("error_code").isNull(), F.col("password"))))
    checked.write.partitionBy("status").parquet(f"{out_dir}/checked")
    written = spark.read.parquet(f"{out_dir}/checked")
    (written.filter(F.col("status") == "accepted").drop("status", "error_code")
     .write.parquet(f"{out_dir}/accepted"))
    (written.filter(F.col("status") == "rejected").drop("status", "password")
     .write.parquet(f"{out_dir}/rejected"))
    return written.select("_id", "status", "error_code")


# -- sign-up calls ---------------------------------------------------------

REGISTER_FIELDS = ("email", "name", "password")


def _field_error(obj, name, rule):
    v = J.field(obj, name)
    return (F.when(~J.is_present(v) | J.is_json_null(v), F.lit(f"{name}.required"))
            .when(~J.is_string(v), F.lit(f"{name}.type"))
            .otherwise(rule(J.as_string(v))))


def registration_errors(calls: DataFrame) -> DataFrame:
    """Per sign-up call: the parsed email and the first rule failure, before
    uniqueness. Order: malformed body, email, name, password, unknown key."""
    obj = J.parse_object(F.col("body"))
    unknown = F.filter(J.object_keys(obj), lambda k: ~k.isin(*REGISTER_FIELDS))
    err = validation.first_error(
        F.when(obj.isNull(), F.lit("body.malformed")),
        _field_error(obj, "email", rules.email_error),
        _field_error(obj, "name", rules.name_error),
        _field_error(obj, "password", rules.password_error),
        F.when(F.size(unknown) > 0, F.lit("body.unknown_key")),
    )
    return calls.select(
        *(c for c in calls.columns if c != "body"), J.without_password(F.col("body")).alias("body"),
        J.as_string(J.field(obj, "email")).alias("email"),
        J.as_string(J.field(obj, "name")).alias("name"),
        F.when(err.isNull(), J.as_string(J.field(obj, "password"))).alias("password"),
        err.alias("error_code"))


def validate_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sign-up rules alone on the log's registration calls: the first
    failure in the order malformed body, email, name, password, unknown key,
    with no uniqueness check and nothing stored. ok is true without failure."""
    checked = registration_errors(request_calls(spark, tables_dir, "auth.register"))
    return checked.select("seq", "email", "error_code", F.col("error_code").isNull().alias("ok"))


def first_claims(checked: DataFrame, existing: DataFrame, key: str = "email") -> DataFrame:
    """First-writer-wins on ``key`` for rows that passed their checks: a key
    held by any existing row, or by a passing row with a smaller seq, gives
    'email.unique'."""
    passing = checked.filter(F.col("error_code").isNull())
    first_seq = passing.groupBy(key).agg(F.min("seq").alias("_first_seq"))
    flagged = validation.taken_by(checked.join(first_seq, key, "left"), key, existing, key, "_held")
    unique_err = F.when(F.col("error_code").isNull() & (F.col("_held") | (F.col("seq") != F.col("_first_seq"))),
                        F.lit("email.unique"))
    return (flagged.withColumn("error_code", F.coalesce(F.col("error_code"), unique_err))
            .drop("_first_seq", "_held"))


def register_users(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check sign-up calls and add the accepted ones as active users.

    Writes ``users/`` (the new users snapshot: stored rows plus accepted
    calls) and ``rejected/`` (rejected calls with their error code) and
    returns one outcome row per call.
    """
    out_dir = out_dir or run_folder(spark, "register_users")
    users = load(spark, tables_dir, "users")
    calls = request_calls(spark, tables_dir, "auth.register")
    # The rule checks are written once; the uniqueness step reads them twice.
    registration_errors(calls).write.parquet(f"{out_dir}/checked")
    checked = first_claims(spark.read.parquet(f"{out_dir}/checked"), users)
    checked = (checked.withColumn("status", validation.status_of(F.col("error_code")))
               .withColumn("password", F.when(F.col("error_code").isNull(), F.col("password"))))
    checked.write.parquet(f"{out_dir}/calls")
    calls_out = spark.read.parquet(f"{out_dir}/calls")
    accepted = calls_out.filter(F.col("status") == "accepted")
    taken = _all_chat_ids(spark, tables_dir)
    new_users = fresh_object_ids(accepted, "users", ["route", "seq"], taken, "_id").select(
        "_id", "name", "email", "password", F.col("received_at").alias("created_at"),
        F.lit(None).cast("timestamp").alias("modified_at"), F.lit(True).alias("active"))
    users.unionByName(new_users).write.parquet(f"{out_dir}/users")
    (calls_out.filter(F.col("status") == "rejected").select("seq", "received_at", "route", "body", "error_code")
     .write.parquet(f"{out_dir}/rejected"))
    return calls_out.select("seq", "status", "error_code", "email")


def _all_chat_ids(spark, tables_dir) -> DataFrame:
    ids = None
    for t in CHAT_TABLES:
        part = load(spark, tables_dir, t).select("_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids


# -- migration of older user shapes -----------------------------------------

def migrate_users(current: DataFrame, v1: DataFrame, sql_rows: DataFrame,
                  rejected_dir: str | None = None) -> DataFrame:
    """Bring old-shape (``create_at``) and SQL-shape (integer id, zone-less
    times) users into the current schema and keep email unique.

    SQL ids become 24-digit zero-padded hex object ids and their zone-less
    times are UTC, whatever the session time zone. Rows without an email, and all but the first holder of an
    email (earliest created_at, then smallest _id), are rejected; with
    ``rejected_dir`` they are written there with their reason.
    """
    def utc_instant(name: str):
        local = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(name).cast("timestamp_ntz"))
        return local.cast("timestamp").alias(name)

    cols = [f.name for f in table_schema("users").fields]
    old = v1.withColumnRenamed("create_at", "created_at").select(*cols).withColumn("source", F.lit("v1"))
    sql = sql_rows.select(
        F.lpad(F.lower(F.hex(F.col("id"))), 24, "0").alias("_id"), "name", "email", "password",
        utc_instant("created_at"), utc_instant("modified_at"),
        "active").withColumn("source", F.lit("sql"))
    cur = current.select(*cols).withColumn("source", F.lit("current"))
    every = cur.unionByName(old).unionByName(sql)
    ranked = validation.first_holders(every, "email", ["created_at", "_id"], "_id")
    reason = (F.when(F.col("email").isNull(), F.lit("email.required"))
              .when(F.col("_id") != F.col("first_id"), F.lit("email.unique")))
    judged = ranked.withColumn("reason", reason).drop("first_id")
    if rejected_dir:
        judged.filter(F.col("reason").isNotNull()).drop("password").write.parquet(rejected_dir)
    return judged.filter(F.col("reason").isNull()).drop("reason")


# -- the SQL-shaped users table -----------------------------------------------

USERS_SQL_DDL = """
CREATE TABLE {table} (
  id BIGINT NOT NULL,
  name VARCHAR(50) NOT NULL,
  email VARCHAR(50) NOT NULL,
  password VARCHAR(255) NOT NULL,
  active BOOLEAN NOT NULL DEFAULT true,
  created_at TIMESTAMP_NTZ NOT NULL DEFAULT CAST(current_timestamp() AS TIMESTAMP_NTZ),
  modified_at TIMESTAMP_NTZ
) USING parquet LOCATION '{location}'"""


def create_users_sql_table(spark: SparkSession, tables_dir: str, table: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Create the SQL-shaped users table (integer key, length limits,
    defaults) and fill it from the stored users.

    Rows missing a required field, over a length limit, or not the first
    holder of their email are written to ``rejected/`` with their reason and
    left out, since the table's limits would abort the whole insert. The
    others get consecutive ids in (created_at, _id) order; a null ``active``
    is left out of the insert so the column default fills it.
    """
    import uuid

    from recordyard.functions.ids import consecutive_ids
    out_dir = out_dir or run_folder(spark, "create_table")
    table = table or f"users_sql_{uuid.uuid4().hex[:12]}"
    spark.sql(USERS_SQL_DDL.format(table=table, location=f"{out_dir}/table"))
    missing = rules.missing_fields(("name", "email", "password"))
    lengths = rules.length_violations()
    checked = validation.first_holders(_users(spark, tables_dir), "email", ["created_at", "_id"], "_id")
    reason = validation.first_error(F.get(missing, 0), F.get(lengths, 0),
                                    F.when(F.col("_id") != F.col("first_id"), F.lit("email.unique")))
    (checked.withColumn("reason", reason).drop("first_id")
     .withColumn("password", F.when(F.col("reason").isNull(), F.col("password"))).write.parquet(f"{out_dir}/checked"))
    checked = spark.read.parquet(f"{out_dir}/checked")
    checked.filter(F.col("reason").isNotNull()).drop("password").write.parquet(f"{out_dir}/rejected")
    fit = checked.filter(F.col("reason").isNull()).withColumn("_order", F.struct("created_at", "_id"))
    def utc_wall(c):
        # zone-less UTC time of an instant, whatever the session time zone
        return F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz"))

    numbered = consecutive_ids(fit, "_order", "id").select(
        "id", "name", "email", "password", "active",
        F.coalesce(utc_wall(F.col("created_at")), utc_wall(F.current_timestamp())).alias("created_at"),
        utc_wall(F.col("modified_at")).alias("modified_at"))
    view = f"{table}_input"
    numbered.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} SELECT * FROM {view} WHERE active IS NOT NULL")
    spark.sql(f"INSERT INTO {table} (id, name, email, password, created_at, modified_at) "
              f"SELECT id, name, email, password, created_at, modified_at FROM {view} WHERE active IS NULL")
    spark.catalog.dropTempView(view)
    return spark.table(table)


CREATE_TABLE_SQL = """
WITH firsts AS (SELECT email, arg_min(_id, (created_at, _id)) AS first_id FROM users
                WHERE email IS NOT NULL GROUP BY email),
fit AS (SELECT u.* FROM users u JOIN firsts f ON u.email = f.email AND u._id = f.first_id
        WHERE coalesce(u.name, '') <> '' AND coalesce(u.email, '') <> '' AND coalesce(u.password, '') <> ''
          AND length(u.name) <= 50 AND length(u.email) <= 50 AND length(u.password) <= 255)
SELECT row_number() OVER (ORDER BY created_at, _id) AS id, name, email, password,
       coalesce(active, true) AS active, CAST(created_at AS TIMESTAMP) AS created_at,
       CAST(modified_at AS TIMESTAMP) AS modified_at
FROM fit"""
