"""Continuous product ingestion from the request log.

Each micro-batch takes the ``products.create`` calls it has not seen, checks
them with the same rules as the batch job and numbers the accepted ones after
the last id given out by earlier batches, so ids stay consecutive with no gap
or repeat however the log is cut into micro-batches and however often the
query restarts. Per micro-batch the job writes its outcomes, the accepted
products (the catalogue's new rows) and the rejected calls, then commits a
progress record holding the largest seq seen and the next free id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordyard.plans.requests import OUTCOME_COLS, number_products, product_call_checks
from recordyard.sources.tables import table_schema
from recordyard.streaming import batches

OUTCOME_SCHEMA = ("seq bigint, received_at timestamp, body string, status string, error_code string, "
                  "title string, price decimal(18,2), stock bigint, product_id bigint")
PRODUCT_SCHEMA = "id bigint, title string, price decimal(18,2), stock bigint"
REJECTED_SCHEMA = "seq bigint, received_at timestamp, body string, error_code string"


def ingest_batch(batch: DataFrame, batch_id: int, root: str, first_id: int) -> None:
    """Ingest one micro-batch of request-log rows (any routes)."""
    spark = batch.sparkSession
    if batches.is_committed(spark, root, batch_id):
        return
    prev = batches.latest_before(spark, root, batch_id)
    last_seq = prev["last_seq"] if prev else None
    next_id = prev["info"]["next_id"] if prev else first_id
    seen = batches.output(spark, prev, "outcomes", OUTCOME_SCHEMA)
    product_calls = batches.unseen(batch.filter(F.col("route") == "products.create"), last_seq, seen)

    attempt = batches.new_attempt(batch_id)
    product_call_checks(product_calls).write.parquet(f"{root}/checked/{attempt}")
    numbered = number_products(spark.read.parquet(f"{root}/checked/{attempt}"), next_id)
    numbered.select(*[f.split()[0] for f in OUTCOME_SCHEMA.split(", ")]).write.parquet(
        f"{root}/outcomes/{attempt}")
    outcomes = spark.read.parquet(f"{root}/outcomes/{attempt}")
    (outcomes.filter(F.col("status") == "accepted")
     .select(F.col("product_id").alias("id"), "title", "price", "stock")
     .write.parquet(f"{root}/products/{attempt}"))
    (outcomes.filter(F.col("status") == "rejected").select("seq", "received_at", "body", "error_code")
     .write.parquet(f"{root}/rejected/{attempt}"))
    summary = outcomes.agg(F.max("seq").alias("max_seq"),
                           F.count(F.when(F.col("status") == "accepted", 1)).alias("n_accepted")).first()
    seqs = [s for s in (last_seq, summary["max_seq"]) if s is not None]
    schemas = {"outcomes": OUTCOME_SCHEMA, "products": PRODUCT_SCHEMA, "rejected": REJECTED_SCHEMA}
    batches.commit(spark, root, batch_id, prev, max(seqs) if seqs else None, {"next_id": next_id + summary["n_accepted"]},
                   {name: (schema, [f"{root}/{name}/{attempt}"]) for name, schema in schemas.items()})


def start_ingest(requests: DataFrame, root: str, first_id: int, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ingestion over a streaming DataFrame of request-log rows.
    ``first_id`` is the catalogue's row count at stream start plus one."""
    writer = (requests.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, root, first_id)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def requests_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of request-log rows (Parquet files under ``folder``)."""
    reader = spark.readStream.schema(table_schema("requests"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def ingested(spark: SparkSession, root: str) -> DataFrame:
    """One outcome row per product-creation call handled so far."""
    return batches.output(spark, batches.latest(spark, root), "outcomes", OUTCOME_SCHEMA).select(*OUTCOME_COLS)


def catalogue(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """The catalogue now: the rows at stream start plus every accepted call."""
    return products.select("id", "title", "price", "stock").unionByName(
        batches.output(spark, batches.latest(spark, root), "products", PRODUCT_SCHEMA))


def rejected(spark: SparkSession, root: str) -> DataFrame:
    return batches.output(spark, batches.latest(spark, root), "rejected", REJECTED_SCHEMA)
