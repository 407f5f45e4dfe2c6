"""Fill-in-the-middle examples: a text is cut at two line ends, and its middle
moves behind the rest, so that a model learns to write what is missing.

The line ends of a text are kept as a compressed set: places are split by
their high 16 bits into containers, and each container is a sorted array, a
bitmap or a list of runs, whichever suits it. The containers' running counts
say which of them holds the n-th line end, so a cut needs one search among
the containers and one within.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from recordyard.llm.words import texts_of

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
_ARRAY_MOST = 4096  # values from which a bitmap of 65,536 bits is smaller than an array


class PlaceSet:
    """A set of ascending places below 2^32 that finds its n-th member."""

    def __init__(self, places: np.ndarray) -> None:
        highs, first = np.unique(places >> 16, return_index=True)
        self.highs = highs.tolist()
        self.before = np.append(first, len(places))  # members in earlier containers
        lows = (places & 0xFFFF).astype(np.uint16)
        self.containers = [self._container(lows[a:b]) for a, b in zip(self.before[:-1], self.before[1:])]

    @staticmethod
    def _container(lows: np.ndarray) -> tuple[str, np.ndarray, np.ndarray | None]:
        starts = np.flatnonzero(np.diff(lows.astype(np.int32), prepend=-2) != 1)
        if len(starts) * 2 < min(len(lows), _ARRAY_MOST):
            return "runs", lows[starts], starts
        if len(lows) <= _ARRAY_MOST:
            return "array", lows, None
        bits = np.zeros(1 << 16, np.uint8)
        bits[lows] = 1
        words = np.packbits(bits).view(np.uint64)
        return "bitmap", words, np.cumsum(np.bitwise_count(words), dtype=np.int32)

    def select(self, n: int) -> int:
        """The member that has ``n`` smaller ones."""
        at = int(np.searchsorted(self.before, n, side="right")) - 1
        kind, values, counts = self.containers[at]
        n -= int(self.before[at])
        if kind == "array":
            low = int(values[n])
        elif kind == "runs":
            run = int(np.searchsorted(counts, n, side="right")) - 1
            low = int(values[run]) + n - int(counts[run])
        else:
            word = int(np.searchsorted(counts, n, side="right"))
            inside = n - (int(counts[word - 1]) if word else 0)
            bits = np.unpackbits(values[word:word + 1].view(np.uint8))
            low = word * 64 + int(np.flatnonzero(bits)[inside])
        return (self.highs[at] << 16) | low


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, counted in code points; the last may lack a line break."""
    points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(points == 10) + 1
    return ends if not len(points) or points[-1] == 10 else np.append(ends, len(points))


def _cuts(text: Column, one: Column, other: Column) -> Column:
    """Number of lines, and the code points before each of two cuts: after
    ``one`` and ``other`` lines, both modulo the number of places to cut at."""
    kind = DataType.fromDDL("struct<n: bigint, first: bigint, last: bigint>")

    @F.arrow_udf(kind)
    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            rows = []
            for data, *drawn in zip(texts_of(texts), *(d.to_pylist() for d in draws)):
                ends = line_ends(data)
                known = PlaceSet(ends)
                lines = sorted(d % (len(ends) + 1) for d in drawn)
                first, last = (known.select(n - 1) if n else 0 for n in lines)
                rows.append({"n": len(ends), "first": first, "last": last})
            yield pa.array(rows, to_arrow_type(kind))

    return run.asNondeterministic()(text, one, other)  # so that Spark computes it once for all its uses


def fill_in_middle(text: Column, key: Column, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> Column:
    """A struct of ``output``, ``form``, ``n`` (lines), ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the texts are changed, and ``suffix_first`` percent of those
    have form ``spm`` (suffix, prefix, middle); the others have ``psm``. Both
    choices and the cuts depend only on ``seed`` and ``key``, so a rerun gives
    the same examples and another seed gives others. An empty text, or one that
    holds a mark itself, stays as it is, with form ``plain`` and null lengths. A
    null text counts as empty and a null key as ''. Texts of any length are cut
    anywhere.
    """
    whole = F.coalesce(text, F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    one, other, changed, order = (F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4))
    held = [F.contains(whole, F.lit(mark)) for mark in MARKS.values()]
    plain = (whole == "") | held[0] | held[1] | held[2] | (changed % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")

    def built(cuts: Column) -> Column:
        prefix = F.concat(F.lit(MARKS["prefix"]), F.substr(whole, F.lit(1), cuts["first"].cast("int")))
        middle = F.concat(F.lit(MARKS["middle"]), F.substr(whole, (cuts["first"] + 1).cast("int"),
                                                          (cuts["last"] - cuts["first"]).cast("int")))
        suffix = F.concat(F.lit(MARKS["suffix"]), F.substr(whole, (cuts["last"] + 1).cast("int")))
        output = (F.when(form == "plain", whole).when(form == "spm", F.concat(suffix, prefix, middle))
                  .otherwise(F.concat(prefix, suffix, middle)))
        return F.struct(output.alias("output"), form.alias("form"), cuts["n"].alias("n"),
                        F.when(form != "plain", cuts["first"]).alias("prefix_chars"),
                        F.when(form != "plain", cuts["last"] - cuts["first"]).alias("middle_chars"))

    # One element, so that the cuts are computed once and used by name.
    return F.transform(F.array(_cuts(text, one, other)), built)[0]


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(MARKS.values()))
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2])))
