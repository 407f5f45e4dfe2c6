"""Continuous chat-table changes: a stream of create, update and delete calls
keeps the five chat tables current.

Each micro-batch takes the calls it has not seen and, for every table that
has calls in it, runs the batch change job (``plans.changes.apply_changes``)
against that table as it stands, which applies the calls in seq order exactly
as the batch job does over the whole log. Only the changes are written, as a
new layer over the table, and the progress record names the current version of
every table. Readers merge the layers. After every so many layers the buckets
that they touch are written anew (``operators.versions``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordyard.functions.ids import fresh_object_ids
from recordyard.operators import versions
from recordyard.plans.changes import OUTCOME_COLS, apply_changes
from recordyard.sources.tables import CHAT_TABLES
from recordyard.streaming import batches

ROUTES = tuple(f"{t}.{a}" for t in CHAT_TABLES for a in ("create", "update", "delete"))
MOST_LAYERS = 20  # of changes over a table before they are merged into its buckets
REJECTED_SCHEMA = ("seq bigint, received_at timestamp, route string, target_id string, body string, "
                   "error_code string")
OUTCOME_SCHEMA = "seq bigint, route string, outcome string, error_code string, row_id string"


def apply_batch(batch: DataFrame, batch_id: int, root: str, initial: dict[str, str], most_layers: int = MOST_LAYERS) -> None:
    """Apply one micro-batch of request-log rows to the five tables.
    ``initial`` maps each chat table to its Parquet path at stream start."""
    spark = batch.sparkSession
    if batches.is_committed(spark, root, batch_id):
        return
    prev = batches.latest_before(spark, root, batch_id)
    last_seq = prev["last_seq"] if prev else None
    current = prev["info"]["versions"] if prev else {t: versions.first_version(t, p) for t, p in initial.items()}
    seen = batches.output(spark, prev, "outcomes", OUTCOME_SCHEMA)
    calls = batches.unseen(batch.filter(F.col("route").isin(*ROUTES)), last_seq, seen)
    # Kept in the session, not written: the bodies hold passwords.
    calls = calls.withColumn("_table", F.substring_index("route", ".", 1)).persist()
    touched = [r["_table"] for r in calls.select("_table").distinct().collect()]
    # New ids are found for all tables together, so that the stored ids are read once.
    taken = reduce(DataFrame.unionByName, (versions.used_ids(spark, v) for v in current.values()))
    numbered = fresh_object_ids(calls, F.col("_table"), ["route", "seq"], taken).persist()

    attempt = batches.new_attempt(batch_id)

    def apply_to(table: str) -> tuple[DataFrame, dict]:
        out = f"{root}/work/{attempt}/{table}"
        outcomes = apply_changes(current[table], numbered.filter(F.col("_table") == table).drop("_table"), None, out)
        version = versions.with_layer(current[table], f"{out}/layer")
        if len(version["layers"]) > most_layers:
            version = versions.compacted(spark, version, f"{out}/snapshot")
        return outcomes, version

    # No table's changes depend on another table, so all are applied side by side.
    with ThreadPoolExecutor(len(CHAT_TABLES)) as pool:
        running = {t: pool.submit(inheritable_thread_target(spark)(apply_to), t) for t in touched}
        done = {t: job.result() for t, job in running.items()}
    after = current | {t: version for t, (_, version) in done.items()}
    parts = [spark.createDataFrame([], OUTCOME_SCHEMA), *(outcomes for outcomes, _ in done.values())]
    reduce(DataFrame.unionByName, parts).select(*OUTCOME_COLS).write.parquet(f"{root}/outcomes/{attempt}")
    max_seq = calls.agg(F.max("seq")).first()[0]
    numbered.unpersist()
    calls.unpersist()
    seqs = [s for s in (last_seq, max_seq) if s is not None]
    batches.commit(spark, root, batch_id, prev, max(seqs) if seqs else None, {"versions": after},
                   {"outcomes": (OUTCOME_SCHEMA, [f"{root}/outcomes/{attempt}"]),
                    "rejected": (REJECTED_SCHEMA, [f"{root}/work/{attempt}/{t}/rejected" for t in sorted(touched)])})


def start_changes(requests: DataFrame, root: str, initial: dict[str, str], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  most_layers: int = MOST_LAYERS) -> StreamingQuery:
    """Keep the chat tables current from a streaming DataFrame of request-log rows."""
    writer = (requests.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, root, initial, most_layers)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def applied(spark: SparkSession, root: str) -> DataFrame:
    """One outcome row per chat call handled so far."""
    return batches.output(spark, batches.latest(spark, root), "outcomes", OUTCOME_SCHEMA)


def current_table(spark: SparkSession, root: str, table: str, initial: dict[str, str]) -> DataFrame:
    """A chat table as of the latest committed micro-batch."""
    prev = batches.latest(spark, root)
    return versions.read(spark, prev["info"]["versions"][table] if prev else versions.first_version(table, initial[table]))


def rejected_calls(spark: SparkSession, root: str) -> DataFrame:
    """The side sink: every rejected call of the committed micro-batches,
    across the five tables, with its error code."""
    return batches.output(spark, batches.latest(spark, root), "rejected", REJECTED_SCHEMA)
