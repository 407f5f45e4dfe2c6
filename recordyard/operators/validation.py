"""Splitting rows into accepted and rejected under declared rules.

A failing row is never an error of the job: it is set aside with an
``error_code`` and the job carries on. Uniqueness is first-writer-wins: the
first holder of a key, in a stated order, keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_error(*codes: Column) -> Column:
    """The first non-null error code, in the order given."""
    return F.coalesce(*codes)


def first_holders(df: DataFrame, key: str, order: list[str], id_col: str,
                  first_col: str = "first_id") -> DataFrame:
    """Add ``first_col``: the ``id_col`` of the first row (by ``order``) holding
    each non-null ``key``; rows with a null key get null.

    The first holder per key comes from an aggregate (``min`` of a struct,
    partially aggregated before the shuffle), joined back on the key, so a
    key shared by many rows is never gathered into one window partition.
    """
    firsts = (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.min(F.struct(*[F.col(c) for c in order], F.col(id_col).alias("_fid")))
                   ["_fid"].alias(first_col)))
    return df.join(firsts, key, "left")


def taken_by(df: DataFrame, key: str, holders: DataFrame, holder_key: str,
             flag: str = "taken") -> DataFrame:
    """Flag rows whose key is already held by a row of ``holders``."""
    held = (holders.select(F.col(holder_key).alias("_holder_key"))
            .filter(F.col("_holder_key").isNotNull()).distinct())
    return (df.join(held.withColumn(flag, F.lit(True)), F.col(key) == F.col("_holder_key"), "left")
            .drop("_holder_key")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def status_of(error: Column) -> Column:
    return F.when(error.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
