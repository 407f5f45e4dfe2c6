"""Exactly-once bookkeeping for ``foreachBatch`` jobs.

Spark may run a micro-batch again after a failure (same batch id). Each run of
a batch writes its outputs into fresh folders and, as its very last step, a
one-row record that names them. Readers take only folders that the latest
record names, so what an interrupted run leaves is never read, and a batch that
has a record is skipped when Spark runs it again.

A record holds all that the next batch and readers need: the largest ``seq``
seen, job-specific counters, and the folders of every output so far. Whenever
``MERGED`` folders of an output have come together, their rows are written once
more as one folder, and so on with those, so after ten thousand batches some
dozens are left. Records lie in folders by the digits of their batch number,
and the latest is found without listing the others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.sources.files import folder_names

RECORD_SCHEMA = "batch_id bigint, last_seq bigint, info string, parts string"
MERGED = 20


def new_attempt(batch_id: int) -> str:
    return f"{batch_id:012d}-{uuid.uuid4().hex}"


def _record_folder(root: str, batch_id: int) -> str:
    digits = f"{batch_id:012d}"
    return "/".join([root, "progress", *(digits[k:k + 2] for k in range(0, 12, 2))])


def _record(spark: SparkSession, root: str, batch_id: int) -> dict | None:
    folder = _record_folder(root, batch_id)
    done = [name for name in folder_names(spark, folder) if "_SUCCESS" in folder_names(spark, f"{folder}/{name}")]
    if not done:
        return None
    row = spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/{done[0]}").first().asDict()
    return row | {"info": json.loads(row["info"]), "parts": json.loads(row["parts"])}


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return _record(spark, root, batch_id) is not None


def latest_before(spark: SparkSession, root: str, batch_id: int) -> dict | None:
    """The record of the batch before ``batch_id``, if there is one."""
    return _record(spark, root, batch_id - 1) if batch_id else None


def latest(spark: SparkSession, root: str) -> dict | None:
    """The record of the last finished batch, if any."""
    folder, digits = f"{root}/progress", ""
    while len(digits) < 12:
        names = folder_names(spark, folder)
        if not names:
            return None
        digits, folder = digits + names[-1], f"{folder}/{names[-1]}"
    # The last batch may have been interrupted while its record was written.
    return _record(spark, root, int(digits)) or latest_before(spark, root, int(digits))


def commit(spark: SparkSession, root: str, batch_id: int, previous: dict | None, last_seq: int | None, info: dict,
           outputs: dict[str, tuple[str, list[str]]],
           merges: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Record the batch as done, after all of its outputs are written.
    ``outputs`` maps names to their schema and this batch's folders. ``merges``
    may say which rows of an output still count when folders become one."""
    attempt = new_attempt(batch_id)
    parts = dict(previous["parts"]) if previous else {}
    for name, (schema, folders) in outputs.items():
        own = [*parts.get(name, []), *([0, folder] for folder in folders)]
        while len(own) >= MERGED and own[-MERGED][0] == own[-1][0]:
            level, folder = own[-1][0] + 1, f"{root}/merged/{name}/{attempt}-{own[-1][0] + 1}"
            rows = spark.read.schema(schema).parquet(*(f for _, f in own[-MERGED:]))
            (merges or {}).get(name, lambda df: df)(rows).hint("rebalance").write.parquet(folder)
            own[-MERGED:] = [[level, folder]]
        parts[name] = own
    (spark.createDataFrame([(batch_id, last_seq, json.dumps(info), json.dumps(parts))], RECORD_SCHEMA)
     .coalesce(1).write.parquet(f"{_record_folder(root, batch_id)}/{attempt}"))


def output(spark: SparkSession, record: dict | None, name: str, schema: str) -> DataFrame:
    """All rows of an output up to the batch of ``record``."""
    folders = [folder for _, folder in record["parts"].get(name, [])] if record else []
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def unseen(batch: DataFrame, last_seq: int | None, seen: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows equal in ``seq`` count once, and a row
    at or below the largest seq of earlier batches is dropped only when an
    earlier batch already handled its seq."""
    batch = batch.dropDuplicates(["seq"])
    if last_seq is None:
        return batch
    fresh = batch.filter(batch["seq"] > last_seq)
    older = batch.filter(batch["seq"] <= last_seq)
    first = older.agg(F.min("seq")).first()[0]
    if first is None:
        return fresh
    # The filter spares files that hold earlier calls only.
    return fresh.unionByName(older.join(seen.filter(F.col("seq") >= first).select("seq"), "seq", "left_anti"))
