"""Packing of token sequences for training with little padding.

Texts are encoded and cut into pieces that fit a sequence, and pieces are
packed together under three limits: tokens, documents and attention cost (the
sum of squared lengths). All three needs of a piece follow from its length. So
the packing is planned on the number of pieces of each length, a table that
doesn't grow with the corpus, for many equal sequences at a time; then each
piece looks up its place.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.llm.bpe import Encoder
from recordyard.llm.ranks import numbered
from recordyard.llm.words import text_function


def token_pieces(text: Column, vocabulary: dict, end: int, most: int = 1024) -> Column:
    """The tokens of a text and then ``end``, as an array of pieces with ``start``,
    ``length`` and ``ids`` (4 bytes a token, little-endian).

    Only a text of more than ``most`` tokens is cut. All its pieces have that
    length but the first, which takes what doesn't fill one. A null or empty
    text has the token ``end`` only.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[bytes], list[tuple[int, int, bytes]]]:
        encoder = Encoder(shared.value)

        def pieces(data: bytes) -> list[tuple[int, int, bytes]]:
            ids = np.array([*encoder.encode(data.decode()), end], "<u4")
            cuts = [0, *range(len(ids) % most or most, len(ids), most), len(ids)]
            return [(a, b - a, ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]

        return pieces

    return text_function("array<struct<start: int, length: int, ids: binary>>", prepare)(text)


def tightest(needs: np.ndarray, free: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Prefers sequences with little left afterwards, by weighted norm."""
    return -np.linalg.norm((free - needs) * weights, axis=1)


def best_aligned(needs: np.ndarray, free: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Prefers sequences whose free room the piece fills best: the weighted
    dot-product of both, as a share of the room's own."""
    return (free * weights) @ (needs * weights) / np.maximum(((free * weights) ** 2).sum(axis=1), 1e-300)


def plan(counts: dict[int, int], limits: tuple[int, int, int], weights: tuple[float, float, float],
         score: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[list[tuple[int, ...]], int]:
    """Where the pieces of each length go, and the number of sequences.

    The longest pieces come first. Each goes into the open sequence that
    ``score`` likes best among those with room under every limit, and takes as
    many of its equals along as fit. Sequences with equal contents are handled
    as one range, so the work depends on the number of lengths only. A piece
    that breaks a limit by itself has a sequence of its own.

    A placement is (length, first piece, first sequence, pieces a sequence, offset).
    """
    limit = np.array(limits, float)
    weight = np.array(weights, float) / limit
    first, number, used = [], [], np.empty((0, 3))  # ranges of equal sequences
    placed, total = [], 0
    for length in sorted(counts, reverse=True):
        needs, done = np.array([length, 1, length * length], float), 0
        while done < counts[length]:
            left, free = counts[length] - done, limit - used
            fits = np.flatnonzero((free >= needs).all(axis=1))
            if len(fits):
                at = int(fits[np.argmax(score(needs, free[fits], weight))])
            else:
                at = len(first)
                first.append(total)
                number.append(left)  # as many as could be needed; the rest is given back below
                used = np.vstack([used, np.zeros(3)])
            each = min(max(1, int(((limit - used[at]) // needs).min())), left)
            taken = min(number[at], left // each)
            placed.append((length, done, first[at], each, int(used[at][0])))
            done += taken * each
            if at == len(first) - 1 and not len(fits):
                number[at], total = taken, total + taken
            elif taken < number[at]:  # the others stay as they were
                first.append(first[at] + taken)
                number.append(number[at] - taken)
                used = np.vstack([used, used[at]])
                number[at] = taken
            used[at] += each * needs
    return placed, total


def pack(pieces: DataFrame, length: str = "length", max_tokens: int = 1024, max_documents: int | None = None,
         max_cost: int | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of the piece in it.

    ``length`` is from 1 to ``max_tokens``; other rows get nulls. Without
    ``max_documents`` and ``max_cost``, only tokens are limited. Both rules of
    choice are tried on the counts, and the one with fewer sequences is taken.
    Columns of the two new names are replaced, and repeated rows are packed
    like any others.
    """
    spark = pieces.sparkSession
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    size = F.when(F.col(length).between(1, max_tokens), F.col(length)).otherwise(0).cast("int")
    rows = numbered(pieces.select(F.struct(*kept).alias("row"), size.alias("tokens")).sortWithinPartitions("tokens"), "tokens")
    counts = {n: count for n, count in rows.groupBy("tokens").count().collect() if n}  # at most max_tokens rows
    limits = max_tokens, max_documents or max_tokens, max_cost or max_tokens ** 2
    placed, _ = min((plan(counts, limits, weights, score) for score in (tightest, best_aligned)), key=lambda p: p[1])
    spots = (spark.createDataFrame(placed, "tokens int, piece long, sequence long, each long, start long")
             .groupBy("tokens").agg(F.array_sort(F.collect_list(F.struct("piece", "sequence", "each", "start"))).alias("spots")))
    spot = F.element_at(F.filter("spots", lambda s: s["piece"] <= F.col("place")), -1)
    rank = F.col("place") - F.col("spot.piece")
    # One row per length at most, so this side always fits.
    return (rows.join(F.broadcast(spots), "tokens", "left").withColumn("spot", spot)
            .select("row.*", (F.col("spot.sequence") + F.floor(rank / F.col("spot.each"))).alias("sequence_id"),
                    (F.col("spot.start") + rank % F.col("spot.each") * F.col("tokens")).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The tokens of each sequence (``sequence_id``, ``ids``), put together from
    the ``ids`` of its pieces. A sequence has a bounded number of tokens."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return (packed.filter("sequence_id is not null").groupBy("sequence_id")
            .agg(F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part)).alias("ids")))
