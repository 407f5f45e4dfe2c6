"""Versions of a stored table that share what didn't change.

A version names the folders a table is made of: its rows, split into buckets by
the hash of ``_id``, and layers of later changes. Adding a layer writes only the
changes, and reading merges the layers in. Compaction writes the buckets that
have changes anew and keeps the others, so no folder is ever changed or
removed, and older versions stay readable.

A version is a plain dict that fits in a JSON text: ``table``; ``flat``, the
path of a table without buckets; ``buckets``, the folder of each bucket; and
``layers``. A layer folder holds ``created`` (new rows) and ``patches`` (a row
per changed id: the value last set for each column, and whether it was deleted).
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.operators import changes as ch
from recordyard.sources.tables import TABLE_DDL, distinct_records, table_schema

BUCKET_ROWS = 1_000_000  # rows of a bucket, about, when a table is first split


def first_version(table: str, path: str) -> dict:
    """A stored table as it is; its repeated copies count as one row."""
    return {"table": table, "flat": path, "buckets": {}, "n_buckets": 0, "layers": []}


def with_layer(version: dict, folder: str) -> dict:
    return {**version, "layers": [*version["layers"], folder]}


def write_layer(outcomes: DataFrame, created: DataFrame, table: str, folder: str) -> None:
    """Write what applied calls change: new rows, and one row per changed id."""
    spec = ch.SPECS[table]
    applied = outcomes.filter("action != 'create' and outcome = 'applied'")
    ch.last_values(applied, spec).withColumnRenamed("target_id", "_id").write.parquet(f"{folder}/patches")
    created.select(*spec.columns).write.parquet(f"{folder}/created")


def _base(spark: SparkSession, version: dict, only: set[int] | None, among: DataFrame | None) -> DataFrame:
    table = version["table"]
    reader = spark.read.schema(table_schema(table))
    paths = [f"{folder}/bucket={b}" for b, folder in version["buckets"].items() if only is None or int(b) in only]
    paths += [version["flat"]] * bool(version["flat"])
    rows = reader.parquet(*paths) if paths else spark.createDataFrame([], table_schema(table))
    if among is not None:
        rows = rows.join(among, "_id", "left_semi")
    return distinct_records(rows, table) if version["flat"] else rows


def used_ids(spark: SparkSession, version: dict) -> DataFrame:
    """Ids that new rows must not get: all stored ones, and some deleted since."""
    paths = [f"{folder}/bucket={b}" for b, folder in version["buckets"].items()]
    paths += [version["flat"]] * bool(version["flat"]) + [f"{folder}/created" for folder in version["layers"]]
    return spark.read.schema("_id string").parquet(*paths) if paths else spark.createDataFrame([], "_id string")


def _patches(spark: SparkSession, version: dict) -> DataFrame:
    """The changes of all layers, each with the number of its layer."""
    spec = ch.SPECS[version["table"]]
    last = ", ".join(f"last_{c} struct<v: {t}>" for c, t in spec.patchable.items())
    reader = spark.read.schema(f"_id string, {last}, _gone boolean")
    return reduce(DataFrame.unionByName, (reader.parquet(f"{folder}/patches").withColumn("_layer", F.lit(n))
                                          for n, folder in enumerate(version["layers"])))


def read(spark: SparkSession, version: dict, only: set[int] | None = None, among: DataFrame | None = None) -> DataFrame:
    """The table at this version; with ``only``, the rows of some buckets. Where
    only the rows with some ids matter, ``among`` names them: most others are
    then left out before copies are dropped and layers merged in."""
    base, spec = _base(spark, version, only, among), ch.SPECS[version["table"]]
    if not version["layers"]:
        return base
    created = spark.read.schema(table_schema(version["table"])).parquet(*(f"{f}/created" for f in version["layers"]))
    last = [F.max_by(f"last_{c}", F.when(F.col(f"last_{c}").isNotNull(), F.col("_layer"))).alias(f"last_{c}")
            for c in spec.patchable]
    patches = _patches(spark, version).groupBy("_id").agg(*last, F.max("_gone").alias("_gone"))
    if only is not None:
        chosen = _bucket(version["n_buckets"]).isin(sorted(only))
        created, patches = created.filter(chosen), patches.filter(chosen)
    return ch.patched(base.unionByName(created), patches, spec)


def _bucket(n: int) -> Column:
    return F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")


def compacted(spark: SparkSession, version: dict, folder: str, bucket_rows: int = BUCKET_ROWS) -> dict:
    """The same table without layers. Only buckets with changes are written, to
    ``folder``; a table without buckets is split into them."""
    table, n, only = version["table"], version["n_buckets"], None
    if version["flat"]:
        n = -(-spark.read.parquet(version["flat"]).count() // bucket_rows) or 1
    elif version["layers"]:
        created = spark.read.schema("_id string").parquet(*(f"{f}/created" for f in version["layers"]))
        changed = _patches(spark, version).select("_id").union(created)
        only = {r[0] for r in changed.select(_bucket(n)).distinct().collect()}  # as many as there are buckets at most
    if only == set() or not (version["layers"] or version["flat"]):
        return {**version, "layers": []}
    rows = read(spark, version, only).withColumn("bucket", _bucket(n))
    # With several buckets, rows are dealt by bucket first, so that each has few files.
    (rows.hint("rebalance", "bucket") if n > 1 else rows).write.partitionBy("bucket").parquet(folder)
    written = spark.read.schema(f"{TABLE_DDL[table]}, bucket int").parquet(folder).select("bucket").distinct().collect()
    kept = {b: f for b, f in version["buckets"].items() if only is not None and int(b) not in only}
    return {"table": table, "flat": None, "buckets": kept | {str(r[0]): folder for r in written}, "n_buckets": n, "layers": []}


def save(spark: SparkSession, version: dict, folder: str) -> None:
    """Write a version's description as a text of one line."""
    spark.createDataFrame([(json.dumps(version),)], "value string").coalesce(1).write.text(folder)


def load(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(folder).first()[0])
