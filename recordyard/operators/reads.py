"""Listings and key lookups over stored tables.

A lookup takes either a Python list of keys, which becomes an ``IN`` filter
pushed down to the Parquet scan, or a DataFrame of keys, which becomes a
left-semi join so a batch of any size is answered in one distributed pass.
Either way a key asked for twice returns its rows once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def only_active(df: DataFrame, flag: str = "active") -> DataFrame:
    """Rows whose flag is true; false and null are left out."""
    return df.filter(F.col(flag))


def without(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def lookup(df: DataFrame, key: str, keys: Iterable | DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals one of ``keys`` exactly."""
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(key)).filter(F.col(key).isNotNull())
        return df.join(wanted, key, "left_semi")
    values = [k for k in dict.fromkeys(keys) if k is not None]
    return df.filter(F.col(key).isin(values) if values else F.lit(False))


def contains_text(df: DataFrame, col: str, piece: str) -> DataFrame:
    """Rows whose text contains ``piece`` exactly (case and accents matter)."""
    return df.filter(F.col(col).contains(F.lit(piece)))


def between_inclusive(df: DataFrame, col: str, lo, hi) -> DataFrame:
    c = F.col(col)
    return df.filter((c >= F.lit(lo)) & (c <= F.lit(hi)))


def with_overrides(df: DataFrame, key: str, fields: list[str], overrides: dict) -> DataFrame:
    """Pair each row's original struct with a copy whose named fields are
    replaced by literals (a None literal sets null); the original is kept."""
    types = dict(df.dtypes)
    original = F.struct(*[F.col(f) for f in fields])
    copy = original
    for name, value in overrides.items():
        copy = copy.withField(name, F.lit(value).cast(types[name]))
    return df.select(F.col(key), original.alias("original"), copy.alias("copy"))


def uniform_draw(seed: int, key: Column) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the key,
    so the same seed selects the same rows on any partitioning.

    The draw is the first 52 bits of md5('<seed>:<key>') over 2^52, a
    definition any SQL engine with md5 can reproduce."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(float(1 << 52))


def bernoulli_gate(df: DataFrame, key: str, p: float, seed: int) -> DataFrame:
    """Keep a row when its draw exceeds ``p``: about 1 - p of the rows pass."""
    return df.filter(uniform_draw(seed, F.col(key)) > F.lit(float(p)))
