"""Counts, sums and list building."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows", (F.col("n_rows") == 0).alias("is_empty"))


def counts_per_key(df: DataFrame, key: str, distinct_col: str, name: str) -> DataFrame:
    """Distinct ``distinct_col`` values per ``key``.

    Spark plans this as an aggregate on (key, distinct_col) first, which
    spreads a hot key over many tasks, followed by a partial/final count.
    """
    return df.groupBy(key).agg(F.count_distinct(distinct_col).alias(name))


def nest(parent: DataFrame, child: DataFrame, key: str, order: str, fields: list[str],
         list_col: str = "items") -> DataFrame:
    """One row per parent with its children as a list ordered by ``order``.

    Parents with no children get an empty list; children whose parent is
    missing are not listed. The list of one parent is a single value, so the
    largest parent bounds the size of one row.
    """
    structs = (child.groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct(order, *fields))).alias(list_col)))
    empty = F.array().cast(structs.schema[list_col].dataType)
    out = parent.join(structs, key, "left")
    return out.withColumn(list_col, F.coalesce(F.col(list_col), empty))


def unnest(nested: DataFrame, key: str, list_col: str = "items") -> DataFrame:
    """Back to one row per child (the inverse of :func:`nest`)."""
    return nested.select(key, F.inline(F.col(list_col)))
