"""Identifier generation: object ids for new rows and gap-free sequence ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordyard.session import run_folder

_MOST_HASHES = 5_000_000  # hashes of new ids that may go to every executor
_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def object_id(namespace: str | Column, *keys: Column, salt: int = 0) -> Column:
    """A 24-digit lower-case hex id derived from a namespace and key columns.

    The same input always gives the same id, so a retried task or a rerun of
    the job produces the same rows.
    """
    parts = [F.lit(namespace), F.lit(str(salt))] + [k.cast("string") for k in keys]
    return F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 24)


def fresh_object_ids(df: DataFrame, namespace: str | Column, keys: list[str], taken: DataFrame,
                     id_col: str = "new_id", max_rounds: int = 8) -> DataFrame:
    """Give every row an object id that no row of ``taken`` (one column of
    existing ids) holds and that no other row gets.

    Ids are hashes, so a clash is astronomically rare; still, every clash is
    found by a distributed join and re-hashed with the next salt, until none
    is left.
    """
    out = df.withColumn(id_col, object_id(namespace, *[F.col(k) for k in keys]))
    n_new = df.count()
    if n_new == 0:
        return out  # nothing to number: the stored ids need not be read
    taken_ids = taken.toDF("_taken")
    for salt in range(1, max_rounds + 1):
        repeated = out.groupBy(id_col).count().filter(F.col("count") > 1).select(id_col)
        # The existing ids are the large side: they are probed against short
        # hashes of the new ids first, so the id columns of the tables are
        # scanned once and only ids with an equal hash are compared and shuffled.
        new_ids = out.select(F.col(id_col).alias("_taken"))
        probed = taken_ids
        if n_new <= _MOST_HASHES:
            hashes = F.broadcast(new_ids.select(F.xxhash64("_taken").alias("_hash")))
            probed = taken_ids.join(hashes, F.xxhash64(taken_ids["_taken"]) == hashes["_hash"], "left_semi")
        in_use = probed.join(new_ids, "_taken", "left_semi").select(F.col("_taken").alias(id_col))
        clashes = repeated.unionByName(in_use).distinct()
        if clashes.limit(1).count() == 0:
            return out
        marked = clashes.withColumn("_clash", F.lit(True))
        out = (out.join(marked, id_col, "left")
               .withColumn(id_col, F.when(F.col("_clash"),
                                          object_id(namespace, *[F.col(k) for k in keys], salt=salt))
                           .otherwise(F.col(id_col)))
               .drop("_clash"))
    raise RuntimeError("could not find unused object ids")


def consecutive_ids(df: DataFrame, order_col: str, id_col: str = "row_id",
                    start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... (plus ``start`` - 1) in ``order_col`` order with no
    gaps, without sending all rows through one task.

    Rows are range-partitioned on the order column once and written with their
    partition and place in it. Counts and numbers both come from what was
    written, since a second partitioning may draw other borders. A row's number
    is the running sum of the counts before its partition (one small row per
    partition) plus its place. ``order_col`` must be unique.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "numbering")
    (df.repartitionByRange(n_parts, order_col).sortWithinPartitions(order_col)
     .withColumn("_mid", F.monotonically_increasing_id())
     .withColumn("_part", F.shiftright("_mid", _POS_BITS))
     .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)).drop("_mid")
     .write.parquet(folder))
    placed = spark.read.parquet(folder)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    base = start if isinstance(start, Column) else F.lit(start)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base + F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_off"))
