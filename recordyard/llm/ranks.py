"""Places of rows within their group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordyard.session import run_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in the low 33 bits


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within the rows of equal
    ``group`` (never null), and ``size``, how many those are.

    Within each partition, rows of a group must stand together, as after
    ``sortWithinPartitions``. They are written once in that order; a group's
    rows in one partition then need one number, which a small table holds.
    Partitions count in their order, so places follow the order of range
    partitioned rows. No task reads more of a hot group than its partition.
    """
    folder = run_folder(rows.sparkSession, "places")
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    every = Window.partitionBy(group)
    before = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (placed.groupBy(group, "_part").agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n"))
              .select(group, "_part", F.sum("n").over(every).alias("size"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("_shift")))
    return (placed.join(shifts, [group, "_part"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))
