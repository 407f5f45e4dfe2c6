"""Near-duplicate documents: a similarity join on word n-grams (shingles).

A T-occurrence search in the manner of DivideSkip. Two sets that are similar
enough share at least T shingles, so they also share one of the few shingles
that are first in any fixed order. The order puts frequent shingles last:
their long inverted lists are skipped. The short lists are merged by a shuffle
that counts how often two documents meet; whoever can still reach T is checked
by binary search for the shingles of one set in the other.

Groups of copies stay cheap. Equal sets count as one document. In each list
all members are first compared with the smallest document only, and after that
only members of different groups are compared with each other. Most of those
pairs are told apart by a sketch: bit i says whether an odd number of a set's
shingles fall on i. Two sketches never differ in more bits than the sets differ
in shingles, so no similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from recordyard.llm.training import hashed_sample
from recordyard.llm.words import spaced_words, text_function
from recordyard.operators.components import connected_components
from recordyard.session import run_folder

_MOST_SENT = 1_000_000  # document keys that may go to every executor
_SKETCH_LONGS = 16  # 1024 bits tell sets of up to some 700 shingles apart; beyond that fewer pairs are spared
_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted 63-bit hashes of a text's distinct runs of ``size`` words; of all
    its words together if it has fewer."""
    words = spaced_words(text)
    if not words:
        return np.empty(0, np.int64)
    size = min(size, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.full(len(words) - size + 1, len(_FACTORS) * size, np.uint64)
    for k in range(size):
        total = total * _FACTORS[k] + hashes[k:k + len(total)]
        total ^= total >> np.uint64(29)
    return np.unique((total * _FACTORS[-1] >> np.uint64(1)).astype(np.int64))


def _sketch(every: np.ndarray) -> np.ndarray:
    """Which of the sketch's bits an odd number of shingles fall on, as longs."""
    bits = 64 * _SKETCH_LONGS
    odd = np.bincount((every >> 16) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _first_shingles(size: int, percent: int, frequent: np.ndarray) -> Callable[[bytes], tuple]:
    def pick(text: bytes) -> tuple:
        every = shingles(text, size)
        count = len(every) - -(-percent * len(every) // 100) + 1 if len(every) else 0
        if len(frequent):
            at = np.searchsorted(frequent, every).clip(max=len(frequent) - 1)
            common = frequent[at] == every
        else:
            common = np.zeros(len(every), bool)
        first = np.concatenate((every[~common], every[common]))[:count]
        return len(every), xxhash.xxh3_128_hexdigest(every.tobytes()), first, int((~common).sum()), _sketch(every)

    return pick


@F.arrow_udf(LongType())
def _overlap(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """How many elements two sorted arrays share, by binary search in the longer one."""
    for left, right in batches:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = sorted((a.values.to_numpy(), b.values.to_numpy()), key=len)
            out.append(int((b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a).sum()))
        yield pa.array(out, pa.int64())


def _needed(percent: int, n: Column, m: Column) -> Column:
    """T: the least overlap of two sets of ``n`` and ``m`` shingles that are similar enough."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def _similar(pairs: DataFrame, documents: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar enough."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    named = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    if named.count() <= _MOST_SENT:
        named = F.broadcast(named)  # spares a shuffle of all texts
    every = text_function("array<long>", lambda: lambda text: shingles(text, size))
    (documents.join(named, "id", "left_semi").select("id", every("text").alias("set"))
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    met = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
           .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("n"), _overlap("set_a", "set_b").alias("both")))
    met.filter(F.col("both") * 100 >= percent * (F.col("n") - F.col("both"))).select("a", "b").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def _with_heads(lists: DataFrame, frequent: int) -> DataFrame:
    """Every entry of the inverted lists with the ``head`` of its list, which is
    the smallest document on it.

    Only lists of the ``frequent`` shingles may be long; one may hold a third of
    all documents. Their heads are aggregated where the rows lie, so that no
    task reads such a list as a whole.
    """
    up_to_here = Window.partitionBy("shingle").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    short = (lists.filter("rank < rare").select("id", "n", "rank", "shingle")
             .withColumn("head", F.first(F.struct("id", "n", "rank")).over(up_to_here)))
    long = lists.filter("rank >= rare").select("id", "n", "rank", "shingle")
    heads = (long.groupBy("shingle").agg(F.min("id").alias("id"), F.min_by("n", "id").alias("n"),
                                         F.min_by("rank", "id").alias("rank"))
             .select("shingle", F.struct("id", "n", "rank").alias("head")))
    if frequent <= _MOST_SENT:
        heads = F.broadcast(heads)
    return short.unionByName(long.join(heads, "shingle"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 75, sample_rows: int = 20_000) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``, the
    smallest key that links lead to.

    Two documents link when their overlap is at least ``percent`` per cent of
    their union. Null texts and texts without words have no shingles and link
    with nothing. Which shingles count as frequent is told by at most
    ``sample_rows`` documents; this sets the order and so the speed, never the
    result. Shingles are told apart by 63-bit hashes. Keys are expected to be
    unique; a repeated row takes the component of its text, and so does a row
    with a null key.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    every = text_function("array<long>", lambda: lambda t: shingles(t, size))
    often = (hashed_sample(documents, "id", sample_rows).repartition(32, "id")  # the sample comes as one partition
             .select(F.explode(every("text")).alias("shingle"))
             .groupBy("shingle").count().filter("count > 1").select("shingle").toArrow()["shingle"])
    frequent = spark.sparkContext.broadcast(np.sort(often.to_numpy()))
    first = text_function("n long, content string, first array<long>, rare long, sketch array<long>",
                          lambda: _first_shingles(size, percent, frequent.value))
    documents.select("id", first("text").alias("s")).select("id", "s.*").write.parquet(f"{folder}/first")
    first_of = spark.read.parquet(f"{folder}/first")

    # Equal sets: only the smallest document goes on.
    whole = first_of.filter("n > 0 and id is not null")
    smallest = whole.groupBy("content").agg(F.min("id").alias("same"))
    alone = whole.join(smallest.select(F.col("same").alias("id")), "id", "left_semi")
    lists = alone.select("id", F.col("n").cast("int").alias("n"), "rare", F.posexplode("first").alias("rank", "shingle"))
    _with_heads(lists, len(often)).filter("id != head.id").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    def unmatched(n: str) -> Column:
        """How many of a document's first shingles are not among those it shares."""
        return F.col(n) - F.ceil(percent * F.col(n) / F.lit(100)) + 1 - F.col("count")

    def able(n: str, m: str) -> Column:
        """Whether documents that met ``count`` times in their first shingles can reach T.
        The one whose first shingles end earlier has shown all it shares up to there."""
        least = _needed(percent, F.col(n), F.col(m))
        return ((F.least(n, m) >= least) & ((unmatched(n) <= F.col(n) - least)
                                            | (unmatched(m) <= F.col(m) - least)))

    heads = (met.groupBy(F.col("head.id").alias("a"), F.col("id").alias("b"), F.col("head.n").alias("n"),
                         F.col("n").alias("m")).count().filter(able("n", "m")).select("a", "b"))
    links = _similar(heads, documents, size, percent, f"{folder}/heads")
    groups = connected_components(links)

    # Members of lists that hold more than one group, and then pairs across groups.
    # The first shingle that two similar sets share has a low rank in both, so the first
    # one that a document shares with anyone rules out partners that need a lower rank.
    every = (met.select("shingle", "id", "n", "rank")
             .union(met.select("shingle", "head.id", "head.n", "head.rank").distinct()))
    lead = every.groupBy("id").agg(F.min("rank").alias("lead"))
    members = (every.drop("rank").join(lead, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = (members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("shingle"))
    sketches = alone.select("id", "sketch").distinct()  # repeated rows count once
    members = members.join(mixed, "shingle", "left_semi").join(sketches, "id")
    other = members.toDF(*(f"other_{c}" for c in members.columns))
    least = _needed(percent, F.col("n"), F.col("other_n"))
    differing = sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("other_sketch", F.lit(i))))
                    for i in range(_SKETCH_LONGS))
    across = (members.join(other, (F.col("shingle") == F.col("other_shingle")) & (F.col("id") < F.col("other_id"))
                           & (F.col("component") != F.col("other_component"))
                           & (F.col("lead") <= F.col("n") - least)
                           & (F.col("other_lead") <= F.col("other_n") - least)
                           & (differing <= F.col("n") + F.col("other_n") - 2 * least))
              .groupBy(F.col("id").alias("a"), F.col("other_id").alias("b"), "n", F.col("other_n").alias("m")).count()
              .filter(able("n", "m")).select("a", "b"))
    links = links.union(_similar(across, documents, size, percent, f"{folder}/across"))

    groups = connected_components(links)
    found = smallest.join(groups.withColumnRenamed("node", "same"), "same", "left") \
        .select("content", F.coalesce("component", "same").alias("component"))
    return (first_of.join(found, "content", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id")))
