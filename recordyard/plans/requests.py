"""Jobs over the service's request log: parsing bodies, answering addition
calls, ingesting product-creation calls and numbering calls.

The log may hold retried deliveries (identical rows with the same ``seq``);
each call counts once. Bodies are raw JSON text and are read through Spark's
VARIANT type, so a number sent as a string is told apart from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.functions import jsonbody as J
from recordyard.functions import numbers
from recordyard.functions.ids import consecutive_ids, fresh_object_ids
from recordyard.functions.text import utf16_length
from recordyard.functions.redaction import without_passwords
from recordyard.operators import validation
from recordyard.session import run_folder
from recordyard.sources.tables import CHAT_TABLES, load


def calls(spark: SparkSession, tables_dir: str, *routes: str) -> DataFrame:
    """Distinct calls of the given routes (all routes when none given)."""
    req = load(spark, tables_dir, "requests")
    if routes:
        req = req.filter(F.col("route").isin(*routes))
    return req.dropDuplicates(["seq"])


# -- parsing ---------------------------------------------------------------

def parse_bodies(req: DataFrame) -> DataFrame:
    """Flag well-formed bodies and list the top-level keys of objects."""
    v = J.parse_value(F.col("body"))
    obj = F.when(J.is_object(v), v)
    return req.select("seq", "route", v.isNotNull().alias("well_formed"),
                      J.is_object(v).alias("is_object"), J.object_keys(obj).alias("keys"))


def parse_json_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_bodies(calls(spark, tables_dir))


# -- addition calls --------------------------------------------------------

def _number_error(obj: Column, key: str) -> Column:
    return F.when(~J.is_number(J.field(obj, key)), F.lit(f"{key}.type"))


def answer_sums(sum_calls: DataFrame) -> DataFrame:
    """Add numero_1 and numero_2 when both are JSON numbers (zero included);
    anything else is a 400 with the first offending field."""
    obj = J.parse_object(F.col("body"))
    err = validation.first_error(F.when(obj.isNull(), F.lit("body.malformed")),
                                 _number_error(obj, "numero_1"), _number_error(obj, "numero_2"))
    total = J.as_double(J.field(obj, "numero_1")) + J.as_double(J.field(obj, "numero_2"))
    return sum_calls.select("seq", F.when(err.isNull(), F.lit(200)).otherwise(F.lit(400)).alias("status"),
                            err.alias("error_code"), F.when(err.isNull(), total).alias("result"))


def sum_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_sums(calls(spark, tables_dir, "sum"))


def checked_add(operands: DataFrame) -> DataFrame:
    """Add a and b, refusing a null or zero operand with a 400 that names it;
    a is checked first."""
    a, b = F.col("a"), F.col("b")
    bad = lambda c: c.isNull() | (c == 0) | F.isnan(c)
    err = F.when(bad(a), F.lit("a.invalid")).when(bad(b), F.lit("b.invalid"))
    return operands.select("seq", "a", "b", F.when(err.isNull(), F.lit(200)).otherwise(F.lit(400)).alias("status"),
                           err.alias("error_code"), F.when(err.isNull(), a + b).alias("result"))


def parse_numbers(texts: DataFrame) -> DataFrame:
    """Leading integer, leading decimal number and whole-text number of each text."""
    t = F.col("text")
    return texts.select("seq", "field", "text", numbers.leading_int(t).alias("as_int"),
                        numbers.leading_float(t).alias("as_float"), numbers.whole_number(t).alias("as_number"))


def validate_numeric_text(texts: DataFrame) -> DataFrame:
    """Keep texts that read as a decimal number, with their value."""
    v = numbers.numeric_text_value(F.col("text"))
    return texts.select("seq", "field", "text", v.alias("value")).filter(F.col("value").isNotNull())


def round_numbers(values: DataFrame, digits: int = 1) -> DataFrame:
    """Whole rounding with halves up, and fixed-decimal text of each value.

    ``values`` holds ``x`` (double) and ``exact`` (the decimal as written);
    fixed text is computed on the exact decimal, and on ``x`` where that is
    too large for one (such a double is a whole number)."""
    return values.select("seq", "field", "x", numbers.round_half_up(F.col("x")).alias("rounded"),
                         F.coalesce(numbers.fixed_text(F.col("exact"), digits),
                                    numbers.fixed_text(F.col("x").try_cast(f"decimal(38,{digits})"), digits))
                         .alias("fixed_text"))


def classify_errors(errors: DataFrame) -> DataFrame:
    """Client errors keep their status and message; anything without a
    non-zero status is a server error shown as a generic 500."""
    s = F.col("status")
    client = s.isNotNull() & (s != 0)
    return errors.select(
        "seq", F.when(client, F.lit("client")).otherwise(F.lit("server")).alias("kind"),
        F.when(client, s).otherwise(F.lit(500)).cast("int").alias("http_status"),
        F.when(client, F.col("message")).otherwise(F.lit("Internal server error")).alias("message"))


# -- membership-creation bodies ---------------------------------------------

OBJECT_ID_PATTERN = r"^[0-9a-f]{24}\z"


def member_defaults(member_calls: DataFrame) -> DataFrame:
    """Fill what a membership-creation call leaves out: role 'user' when the
    key is absent (an explicit null stays null), created_at the call time."""
    obj = J.parse_object(F.col("body"))
    role = J.field(obj, "role")
    role_val = (F.when(~J.is_present(role), F.lit("user"))
                .when(J.is_json_null(role), F.lit(None).cast("string"))
                .when(J.is_string(role), J.as_string(role))
                .otherwise(J.json_text(role)))
    return (member_calls.filter(obj.isNotNull())
            .select("seq", J.as_string(J.field(obj, "id_user")).alias("id_user"),
                    J.as_string(J.field(obj, "id_workspace")).alias("id_workspace"),
                    role_val.alias("role"), F.col("received_at").alias("created_at")))


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_defaults(calls(spark, tables_dir, "members.create"))


def _oid_error(obj: Column, key: str) -> Column:
    v = J.field(obj, key)
    bad = J.is_present(v) & ~J.is_json_null(v) & ~F.coalesce(J.as_string(v).rlike(OBJECT_ID_PATTERN), F.lit(False))
    return F.when(bad, F.lit(f"{key}.type"))


def conform_members(member_calls: DataFrame) -> DataFrame:
    """Cast membership bodies to the membership schema: object ids must be
    24 lower-case hex digits, role is text (numbers and booleans become their
    JSON text); unknown keys are dropped."""
    obj = J.parse_object(F.col("body"))
    role = J.field(obj, "role")
    role_bad = J.is_present(role) & ~J.is_json_null(role) & ~(J.is_string(role) | J.is_number(role) | J.is_boolean(role))
    err = validation.first_error(F.when(obj.isNull(), F.lit("body.malformed")),
                                 _oid_error(obj, "id_user"), _oid_error(obj, "id_workspace"),
                                 F.when(role_bad, F.lit("role.type")))
    role_text = F.when(J.is_string(role), J.as_string(role)).when(~J.is_json_null(role), J.json_text(role))
    ok = err.isNull()
    return member_calls.select(
        "seq", ok.alias("ok"), err.alias("error_code"),
        F.when(ok, J.as_string(J.field(obj, "id_user"))).alias("id_user"),
        F.when(ok, J.as_string(J.field(obj, "id_workspace"))).alias("id_workspace"),
        F.when(ok, role_text).alias("role"))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_members(calls(spark, tables_dir, "members.create"))


# -- numbering ---------------------------------------------------------------

def assign_sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number every distinct call 1, 2, 3, ... in seq order with no gaps."""
    return consecutive_ids(calls(spark, tables_dir).select("seq"), "seq", "row_id")


ASSIGN_SEQUENCE_IDS_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS row_id FROM (SELECT DISTINCT seq FROM requests)"""


CREATE_ROUTES = tuple(f"{t}.create" for t in CHAT_TABLES)


def chat_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object id held in the five chat tables."""
    out = None
    for t in CHAT_TABLES:
        part = load(spark, tables_dir, t).select("_id")
        out = part if out is None else out.unionByName(part)
    return out


def assign_object_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh, repeatable object id for each creation call."""
    creates = calls(spark, tables_dir, *CREATE_ROUTES).select("seq", "route")
    return fresh_object_ids(creates, "recordyard", ["route", "seq"], chat_ids(spark, tables_dir), "new_id")


# -- product ingestion -------------------------------------------------------

TITLE_MIN_UNITS = 4


def product_call_checks(product_calls: DataFrame) -> DataFrame:
    """Validate product-creation calls: first failure among a malformed body,
    title (a JSON string of at least 4 UTF-16 units), price and stock (JSON
    numbers above zero). Accepted rows carry the price rounded half up to
    cents and the stock truncated toward zero."""
    obj = J.parse_object(F.col("body"))
    title = J.as_string(J.field(obj, "title"))
    price = J.as_decimal(J.field(obj, "price"), scale=18)
    price_d = J.as_double(J.field(obj, "price"))
    stock = J.as_decimal(J.field(obj, "stock"), scale=18)
    stock_d = J.as_double(J.field(obj, "stock"))
    price_pos = F.coalesce(price_d > 0, F.lit(False))
    stock_pos = F.coalesce(stock_d > 0, F.lit(False))
    err = validation.first_error(
        F.when(obj.isNull(), F.lit("body.malformed")),
        F.when(~F.coalesce(utf16_length(title) >= TITLE_MIN_UNITS, F.lit(False)), F.lit("title.invalid")),
        F.when(~price_pos, F.lit("price.invalid")),
        F.when(~stock_pos, F.lit("stock.invalid")))
    ok = err.isNull()
    rounded = F.coalesce(F.round(price, 2), F.round(price_d, 2).cast("decimal(38,6)"))
    whole = F.coalesce(stock.try_cast("bigint"), stock_d.try_cast("bigint"))
    return product_calls.select(
        "seq", "received_at", "body", validation.status_of(err).alias("status"), err.alias("error_code"),
        F.when(ok, title).alias("title"), F.when(ok, rounded.try_cast("decimal(18,2)")).alias("price"),
        F.when(ok, whole).alias("stock"))


def number_products(checked: DataFrame, first_id: int) -> DataFrame:
    """Give accepted rows consecutive product ids from ``first_id`` in seq order."""
    accepted = consecutive_ids(checked.filter(F.col("status") == "accepted"), "seq", "product_id", first_id)
    rejected = checked.filter(F.col("status") != "accepted").withColumn("product_id", F.lit(None).cast("bigint"))
    return accepted.unionByName(rejected)


OUTCOME_COLS = ["seq", "status", "error_code", "product_id", "title", "price", "stock"]


def ingest_product_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate product-creation calls and append the accepted ones to the catalogue.

    Writes ``outcomes/`` (one row per call), ``products/`` (the new
    catalogue: stored rows plus accepted calls) and ``rejected/`` (the
    rejected calls with their error code); returns the outcomes.
    """
    out_dir = out_dir or run_folder(spark, "ingest_product_requests")
    products = load(spark, tables_dir, "products")
    # The checked calls are written once: numbering reads them several times
    # (range sampling, per-partition counts, the numbered rows), and the
    # JSON checks should not run again for each read.
    product_call_checks(calls(spark, tables_dir, "products.create")).write.parquet(f"{out_dir}/checked")
    checked = spark.read.parquet(f"{out_dir}/checked")
    numbered = number_products(checked, products.count() + 1)
    numbered.write.parquet(f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    new_rows = outcomes.filter(F.col("status") == "accepted").select(
        F.col("product_id").alias("id"), "title", "price", "stock")
    products.unionByName(new_rows).write.parquet(f"{out_dir}/products")
    (outcomes.filter(F.col("status") == "rejected").select("seq", "received_at", "body", "error_code")
     .write.parquet(f"{out_dir}/rejected"))
    return outcomes.select(*OUTCOME_COLS)


def redact_request_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A copy of the call log that can be shared: the same calls, each once, with
    no passwords in them. Bodies that aren't well-formed JSON become null, since
    broken text may hold a password too. Written to ``out_dir/requests``."""
    path = f"{out_dir or run_folder(spark, 'redact_request_log')}/requests"
    log = load(spark, tables_dir, "requests", distinct=True)
    safe = without_passwords(F.when(J.parse_value(F.col("body")).isNotNull(), F.col("body")))
    (log.withColumn("safe", safe).select("seq", "received_at", "route", "target_id", "safe.body", "safe.n_hidden")
     .write.parquet(path))
    return spark.read.parquet(path)
