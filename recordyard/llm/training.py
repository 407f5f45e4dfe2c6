"""Bounded samples of labelled texts, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: a fixed quarter of all ids."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def labelled_texts(documents: DataFrame, labels: DataFrame, target: str, key: str = "doc_id",
                   text: str = "text", max_rows: int = 12_000) -> DataFrame:
    """Texts with their label (``y``, 0 or 1) for at most ``max_rows`` ids that
    aren't held out, the same ones at each call. Rows without label, id or
    document are left out."""
    known = (labels.select(F.col(key).alias("_key"), F.col(target).cast("double").alias("y"))
             .filter(F.col("_key").isNotNull() & F.col("y").isNotNull() & ~held_out(F.col("_key")))
             .orderBy(F.xxhash64("_key"), "_key", "y").limit(max_rows))
    # The sample is small by its bound, so the documents needn't be shuffled.
    return (documents.select(F.col(key).alias("_key"), F.col(text).alias("text"))
            .join(F.broadcast(known), "_key").select("text", "y"))


def hashed_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, chosen by the hash of ``key``: spread over
    all rows, and the same ones at each call."""
    share = 1.5 * max_rows / max(rows.count(), 1)
    order = F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(1 << 30))
    return rows.filter(order < int(min(share, 1) * (1 << 30))).orderBy(order, key).limit(max_rows)
