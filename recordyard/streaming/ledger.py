"""Continuous store ledger: the store operation log as a stream, with each
store's cash and lots carried from one micro-batch to the next.

The stream carries rows of the common event shape (``operators.inventory.
EVENT_COLUMNS``): a store's opening cash (kind 0) and opening lots (kind 1)
arrive first, then its operations (kind 2) in ``seq`` order. Each micro-batch
reads the state of the stores it touches, replays their operations with the
batch job's replay, and writes the outcomes and what changed: a row per lot
that is new, gone or has another stock, and a row per store. So a store's
outcomes don't depend on how the log is cut into micro-batches, and a large
store costs no more to write than its changes.

* A repeated delivery is dropped, however long after the first one it comes.
  Outcomes tell which operations were seen, and are read only from the smallest
  ``seq`` on that comes again.
* An operation whose ``seq`` is below the last applied one of its store is
  reported as ``late`` and changes nothing.
* State never expires: balances live forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordyard.operators import inventory as inv
from recordyard.plans.inventory import replay_ledger
from recordyard.streaming import batches

OUTCOME_SCHEMA = "seq bigint, store_id bigint, op string, outcome string, cash_after decimal(38,6), lot_stock bigint"
OPENED_SCHEMA = "store_id bigint, kind int, seq bigint"
STORE_SCHEMA = "store_id bigint, known boolean, cash decimal(38,6), last_seq bigint, batch bigint"
LOT_SCHEMA = ("store_id bigint, seq bigint, item_id bigint, name string, description string, price decimal(18,2), "
              "stock bigint, margin decimal(9,4), gone boolean, batch bigint")
_LOT = ["store_id", "seq", "item_id", "name", "description", "price", "stock", "margin"]


def _latest(rows: DataFrame, *keys: str) -> DataFrame:
    """The last written row of each key."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("last")).select(*keys, "last.*").select(rows.columns)


def _latest_stores(rows: DataFrame) -> DataFrame:
    return _latest(rows, "store_id")


def _latest_lots(rows: DataFrame) -> DataFrame:
    return _latest(rows, "store_id", "seq")


def _state(spark: SparkSession, record: dict | None) -> tuple[DataFrame, DataFrame]:
    """Stores and held lots as of a batch."""
    return (_latest_stores(batches.output(spark, record, "stores", STORE_SCHEMA)),
            _latest_lots(batches.output(spark, record, "lots", LOT_SCHEMA)).filter("not gone"))


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Replay one micro-batch of store events and write what it changes under ``root``."""
    spark = batch.sparkSession
    if batches.is_committed(spark, root, batch_id):
        return
    prev = batches.latest_before(spark, root, batch_id)
    folder = f"{root}/work/{batches.new_attempt(batch_id)}"
    opened = batches.output(spark, prev, "opened", OPENED_SCHEMA)
    openings = (batch.filter("kind < 2").withColumn("seq", F.coalesce("seq", F.lit(-1))).dropDuplicates(["store_id", "kind", "seq"])
                .join(opened, ["store_id", "kind", "seq"], "left_anti"))
    last_seq = prev["last_seq"] if prev else None
    ops = batches.unseen(batch.filter("kind = 2"), last_seq, batches.output(spark, prev, "outcomes", OUTCOME_SCHEMA))
    openings.unionByName(ops).write.parquet(f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")

    touched = events.select("store_id").distinct()
    stores, lots = (df.join(touched, "store_id", "left_semi") for df in _state(spark, prev))
    late = F.coalesce(F.col("seq") < F.col("last_seq"), F.lit(False))
    ops = events.filter("kind = 2").join(stores.select("store_id", "last_seq", F.col("cash").alias("now")), "store_id", "left")
    known = stores.filter("known").select("store_id", "cash").union(events.filter("kind = 0").select("store_id", "cash"))
    held = lots.select(_LOT).unionByName(events.filter("kind = 1").select(_LOT))
    (replay_ledger(known, held, ops.filter(~late).select(events.columns), f"{folder}/busy")
     .write.partitionBy("kind").parquet(f"{folder}/replay"))
    replay = spark.read.schema(inv.LEDGER_SCHEMA).parquet(f"{folder}/replay")

    columns = [c.split()[0] for c in OUTCOME_SCHEMA.split(", ")]
    too_late = ops.filter(late).withColumns({"outcome": F.lit("late"), "cash_after": F.col("now"),
                                             "lot_stock": F.lit(None).cast("bigint")})
    (replay.filter("kind = 'op'").select(columns).unionByName(too_late.select(columns)).write.parquet(f"{folder}/outcomes"))
    cash = replay.filter("kind = 'cash'").select("store_id", F.lit(True).alias("known"), F.col("cash_after").alias("cash"))
    applied = replay.filter("kind = 'op'").groupBy("store_id").agg(F.max("seq").alias("last"))
    (touched.join(stores.select("store_id", "last_seq"), "store_id", "left").join(cash, "store_id", "left")
     .join(applied, "store_id", "left")
     .select("store_id", F.coalesce("known", F.lit(False)).alias("known"), "cash",
             F.greatest("last_seq", "last").alias("last_seq"), F.lit(batch_id).cast("bigint").alias("batch"))
     .write.parquet(f"{folder}/stores"))
    closing = replay.filter("kind = 'lot'").select(_LOT)
    before = lots.select("store_id", "seq", F.col("stock").alias("was"), F.lit(True).alias("old"))
    changed = closing.join(before, ["store_id", "seq"], "left").filter("old is null or stock != was").select(_LOT)
    sold_off = lots.select(_LOT).join(closing, ["store_id", "seq"], "left_anti")
    (changed.withColumn("gone", F.lit(False)).unionByName(sold_off.withColumn("gone", F.lit(True)))
     .withColumn("batch", F.lit(batch_id).cast("bigint")).write.parquet(f"{folder}/lots"))
    events.filter("kind < 2").select("store_id", "kind", "seq").write.parquet(f"{folder}/opened")

    seqs = [s for s in (last_seq, events.filter("kind = 2").agg(F.max("seq")).first()[0]) if s is not None]
    schemas = {"outcomes": OUTCOME_SCHEMA, "opened": OPENED_SCHEMA, "stores": STORE_SCHEMA, "lots": LOT_SCHEMA}
    batches.commit(spark, root, batch_id, prev, max(seqs, default=None), {},
                   {name: (schema, [f"{folder}/{name}"]) for name, schema in schemas.items()},
                   {"stores": _latest_stores, "lots": _latest_lots})


def events_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of store events (Parquet files under ``folder``)."""
    reader = spark.readStream.schema(inv.EVENT_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_ledger(events: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ledger over a stream of events, with outcomes and state under ``root``."""
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, root)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def ledger_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per applied, refused or late operation so far."""
    return batches.output(spark, batches.latest(spark, root), "outcomes", OUTCOME_SCHEMA)


def closing_lots(spark: SparkSession, root: str) -> DataFrame:
    """The lots held now, with their store's cash."""
    stores, lots = _state(spark, batches.latest(spark, root))
    return (lots.join(stores.select("store_id", F.col("cash").alias("closing_cash")), "store_id", "left")
            .select("store_id", F.col("seq").alias("lot_seq"), "item_id", "name", "price", "stock", "margin", "closing_cash"))


def closing_cash(spark: SparkSession, root: str) -> DataFrame:
    """Each known store's cash now."""
    return _state(spark, batches.latest(spark, root))[0].filter("known").select("store_id", "cash")
