"""Ordered state machines and prefix scans per key.

Two shapes of "apply these operations in order" occur:

* **Associative scans** (running sums, running maxima, a balance floored at
  zero). These are split into seq-range chunks: each chunk is scanned by a
  window partitioned by (key, chunk), chunk summaries are combined by a small
  window over the chunk table, and the offsets are joined back. A chunk holds
  at most ``width`` rows because ``seq`` is unique, so no task holds more
  than that however hot a key is.

* **Guarded folds** (take stock only when enough is left, pay only when the
  cash covers it). A refused operation leaves the state alone, so the result
  is not a scan and must be replayed in order. The log is hash-partitioned
  by key and sorted inside each partition (Spark's sort spills to disk); a
  pandas iterator then walks the rows in order, holding only the state of
  the key it is on. Memory is bounded by one key's state, not its log.
  Rows cross to Python as Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

DEFAULT_CHUNK_WIDTH = 1 << 20


def sorted_fold(events: DataFrame, key_cols: list[str], order_cols: list[str],
                make_state: Callable[[tuple], object], schema: str,
                partitions: int | None = None) -> DataFrame:
    """Replay ``events`` per key in order through a state machine.

    ``make_state(key)`` returns an object with ``apply(row) -> list[dict]``
    (output rows for one event) and ``finish() -> list[dict]`` (rows emitted
    when the key's events are exhausted, such as closing state). Rows arrive
    as plain Python values (int, Decimal, str, None) through Arrow batches.
    """
    spark = events.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = events.repartition(n, *key_cols).sortWithinPartitions(*key_cols, *order_cols)
    out_schema = spark.createDataFrame([], schema).schema
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, state, out = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                key = tuple(row[k] for k in key_cols)
                if key != current_key:
                    if state is not None:
                        out.extend(state.finish())
                    current_key, state = key, make_state(key)
                out.extend(state.apply(row))
            if len(out) >= 10000:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                out = []
        if state is not None:
            out.extend(state.finish())
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return ordered.mapInArrow(run, out_schema)


def _chunked(df: DataFrame, order_col: str, width: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(width)))


def with_ranges(df: DataFrame, key: str, order_col: str, rows: int) -> DataFrame:
    """Add ``range``, from 0 per key: consecutive stretches in ``order_col`` order
    with fewer than twice ``rows`` rows each. ``order_col`` is a unique integer.
    A key with up to ``rows`` rows within ``rows`` values has the range 0 only.
    """
    d = _chunked(df, order_col, rows)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (d.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select(key, "_chunk", F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / rows).alias("range")))
    return d.join(ranges, [key, "_chunk"]).drop("_chunk")


def running_sum(df: DataFrame, key_cols: list[str], order_col: str, value: Column, out_col: str,
                width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``out_col``: the running sum of ``value`` per key in ``order_col``
    order (the current row included)."""
    d = _chunked(df.withColumn("_v", value), order_col, width)
    local_w = (Window.partitionBy(*key_cols, "_chunk").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.sum("_v").over(local_w))
    chunks = d.groupBy(*key_cols, "_chunk").agg(F.sum("_v").alias("_total"))
    before = Window.partitionBy(*key_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*key_cols, "_chunk", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (d.join(chunks, [*key_cols, "_chunk"])
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_v", "_local", "_offset", "_chunk"))


def floored_balance(df: DataFrame, key_cols: list[str], order_col: str, amount: str, start: int,
                    out_col: str = "balance", width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Balance per key starting at ``start`` that each amount lowers and that
    never goes below zero: b_i = max(0, b_(i-1) - a_i).

    With t_i the running sum of amounts and T_i its running maximum,
    b_i = max(start, T_i) - t_i, so the fold is two associative scans.
    """
    d = _chunked(df, order_col, width)
    local_w = (Window.partitionBy(*key_cols, "_chunk").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_u", F.sum(amount).over(local_w))
    d = d.withColumn("_umax", F.max("_u").over(local_w))
    chunks = d.groupBy(*key_cols, "_chunk").agg(F.sum(amount).alias("_total"), F.max("_u").alias("_peak"))
    before = Window.partitionBy(*key_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    chunks = chunks.withColumn("_prior_max", F.max(F.col("_offset") + F.col("_peak")).over(before))
    t = F.col("_offset") + F.col("_u")
    big_t = F.greatest(F.col("_prior_max"), F.col("_offset") + F.col("_umax"))
    return (d.join(chunks.select(*key_cols, "_chunk", "_offset", "_prior_max"), [*key_cols, "_chunk"])
            .withColumn(out_col, (F.greatest(F.lit(start), big_t) - t).cast("bigint"))
            .drop("_chunk", "_u", "_umax", "_offset", "_prior_max"))


def running_last(df: DataFrame, key_cols: list[str], order_col: str, values: dict[str, tuple[Column, bool]],
                 width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add, for each ``out_col -> (value, include_current)``, the last
    non-null ``value`` per key in ``order_col`` order, up to the current row
    (``include_current``) or up to the row before it.

    "Last non-null" is associative, so it is scanned like a running sum:
    a window per (key, seq-range chunk), the last non-null value of each
    chunk carried over a small window on the chunk table, and the two
    combined with one join for all columns. A hot key's rows are spread over
    its chunks.
    """
    names = list(values)
    d = _chunked(df, order_col, width)
    for i, name in enumerate(names):
        d = d.withColumn(f"_lv{i}", values[name][0])
    upto = Window.partitionBy(*key_cols, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    prior = upto.rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[F.last(f"_lv{i}", True).over(upto if values[n][1] else prior).alias(f"_local{i}")
                        for i, n in enumerate(names)])
    chunks = d.groupBy(*key_cols, "_chunk").agg(
        *[F.max_by(f"_lv{i}", F.when(F.col(f"_lv{i}").isNotNull(), F.col(order_col))).alias(f"_tail{i}")
          for i in range(len(names))])
    before = Window.partitionBy(*key_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*key_cols, "_chunk",
                           *[F.last(f"_tail{i}", True).over(before).alias(f"_carry{i}") for i in range(len(names))])
    out = d.join(chunks, [*key_cols, "_chunk"])
    out = out.select("*", *[F.coalesce(F.col(f"_local{i}"), F.col(f"_carry{i}")).alias(n)
                            for i, n in enumerate(names)])
    return out.drop("_chunk", *[f"_{p}{i}" for p in ("lv", "local", "carry") for i in range(len(names))])
