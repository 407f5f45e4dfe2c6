"""Near-duplicate embeddings by a pivot-permutation index.

A bounded sample of vectors serves as pivots. Each vector is described by its
nearest pivots and stands on their inverted lists. Vectors that meet on a list
and share enough pivots are candidates, whose cosine is then computed in
double precision. Lists are kept per label, and a long list is compared in
blocks of bounded size by several tasks. Only counts of links and the groups
within a block leave a task, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from recordyard.llm.components import local_roots
from recordyard.llm.training import hashed_sample
from recordyard.operators.components import connected_components

_BLOCK = 1500  # vectors of a list that are compared at a time
_SLICE = 512  # vectors that are compared with all pivots at a time
_APART = 0.9  # pivots have a smaller cosine than this with each other


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(units: np.ndarray) -> np.ndarray:
    """The vectors without those that lie close to an earlier one. A dense group
    would otherwise supply many pivots, and noise would decide which of them a
    member gets, so that similar vectors shared too few."""
    kept = units[:0]
    for start in range(0, len(units), _SLICE):
        new = units[start:start + _SLICE]
        new = new[~(new @ kept.T >= _APART).any(axis=1)]
        own: list[int] = []
        for i, close in enumerate(new @ new.T >= _APART):
            if not close[own].any():
                own.append(i)
        kept = np.concatenate((kept, new[own]))
    return kept


def pivots_wanted(vectors: int, largest: int, near: int) -> int:
    """How many pivots to sample for ``vectors`` of which the most frequent label
    has ``largest``: enough for its lists to fill half a block on average, so that
    a vector is sent about ``near`` times however large the table is."""
    return max(16 + int(2 * vectors**0.5), 2 * near * largest // _BLOCK)


def _linked_part(near: int, shared: int, least: float):
    """Links within one block, or between two blocks, of one pivot's list."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = (int(group[c].iloc[0]) for c in ("pivot", "low", "high"))
        group = group.sort_values("id", kind="stable")
        ids, units = group["id"].to_numpy(), _unit(group["vector"].tolist())
        pivots, own = np.stack(group["pivots"].tolist()), group["own"].to_numpy()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        a, b = [], []
        for start in range(0, len(left), 256):
            rows = left[start:start + 256]
            i, j = np.nonzero(units[rows] @ units[right].T >= least)
            i, j = rows[i], right[j]
            keep = (ids[i] < ids[j]) if low == high else (ids[i] != ids[j])
            i, j = i[keep], j[keep]
            both = np.zeros((len(i), near), bool)  # which of i's pivots j has as well
            for k in range(near):
                both |= pivots[i] == pivots[j, k][:, None]
            # A pair may meet on several lists; that of its smallest shared pivot counts it.
            smallest = np.where(both, pivots[i], np.iinfo(np.int32).max).min(axis=1, initial=np.iinfo(np.int32).max)
            keep = (both.sum(axis=1) >= min(shared, near)) & (smallest == pivot)
            a.append(i[keep])
            b.append(j[keep])
        i, j = np.concatenate(a or [left]), np.concatenate(b or [left])
        links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        root = local_roots(len(ids), i, j)
        met = links > 0
        return pd.DataFrame({"id": ids[met], "links": links[met], "root": ids[root[met]]})

    return compare


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    least: float = 0.98, near: int = 6, shared: int = 2, max_pivots: int = 16_384) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors of the same
    label with a cosine of at least ``least``), ``component_id`` (the smallest
    key that links lead to) and ``kept`` (whether that is its own).

    A vector that is null, empty or zero, holds null or non-finite components
    or has no label links with nothing, and so do vectors of different length.
    Rows that share a key don't link with each other. Pairs that share fewer
    than ``shared`` of their ``near`` nearest pivots are missed; links that are
    found are always right. Pivots are at most ``max_pivots`` vectors, of which
    no two lie close together; their number grows with the table up to there, and
    beyond it the lists grow instead.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.col(label).alias("label"))
    whole = rows.filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    size = whole.groupBy("label").count().agg(F.sum("count").alias("all"), F.max("count").alias("largest")).first()
    wanted = min(max_pivots, pivots_wanted(size["all"] or 0, size["largest"] or 0, near))
    found: dict[int, list] = {}
    for sampled in hashed_sample(whole, "id", wanted).select("vector").toArrow()["vector"]:
        found.setdefault(len(sampled.values), []).append(sampled.values.to_numpy())
    pivots = spark.sparkContext.broadcast({size: _spread(_unit(own)) for size, own in found.items()})

    @F.arrow_udf(ArrayType(IntegerType()))
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = np.tile(np.arange(near, dtype=np.int32), (len(batch), 1))  # few or no pivots: one list for all
            sizes = np.array([len(x.values) for x in batch])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                if len(own := pivots.value.get(int(size), ())) > near:
                    for some in np.split(at, range(_SLICE, len(at), _SLICE)):
                        cosines = _unit([batch[int(i)].values.to_numpy() for i in some]) @ own.T
                        out[some] = np.argpartition(-cosines, near, axis=1)[:, :near]
            yield pa.array(list(out), pa.list_(pa.int32()))

    described = whole.withColumn("size", F.size("vector")).withColumn("pivots", nearest.asNondeterministic()("vector"))
    listed = described.withColumn("pivot", F.explode("pivots"))
    lengths = (listed.groupBy("label", "size", "pivot").count()
               .select("label", "size", "pivot", F.ceil(F.col("count") / _BLOCK).cast("int").alias("blocks")))
    blocks = (listed.join(lengths, ["label", "size", "pivot"])
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    parts = (blocks.groupBy("label", "size", "pivot", "low", "high")
             .applyInPandas(_linked_part(near, shared, least), "id long, links long, root long").checkpoint())
    links = parts.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(parts.select("id", "root")).withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return (rows.select("id").join(links, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
