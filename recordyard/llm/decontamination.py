"""Benchmark decontamination: find passages of test items in training documents.

The normalised word n-grams of all items form a hash set that is broadcast to
the executors. Each document is read once: a rolling hash over its word window
picks possible hits, which are then compared word by word. A set that is too
large to broadcast is cut into blocks of bounded size, scanned one after
another.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from recordyard.llm.words import plain_words, text_function, texts_of
from recordyard.session import run_folder

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FILTER_BITS = 20
_HITS = "n_words long, spans array<struct<start: int, stop: int>>, items array<string>"


def item_windows(benchmark: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per item and distinct window: ``window`` consecutive words, or
    all words of an item that has fewer. An item without words has no row."""
    words = text_function("array<string>", lambda: lambda t: [w.decode() for w in plain_words(t)])
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             words(F.col(text)).alias("words"))
            .filter(F.size("words") > 0)
            .select("item", F.explode(F.transform(F.sequence(F.lit(0), last),
                                                  lambda i: F.slice("words", i + 1, window))).alias("window"))
            .distinct())


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], stop)
        else:
            out.append((start, stop))
    return out


@F.arrow_udf(ArrayType(StructType().add("start", "integer").add("stop", "integer")))
def _merged_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([_merged((s["start"], s["stop"]) for s in spans) for spans in batch.to_pylist()], batch.type)


def _scanner(windows: list[tuple[str, list[str]]]) -> Callable[[bytes], tuple]:
    """A function from a text to its word count, hit spans and items."""
    numbers: dict[bytes, int] = {}
    items: dict[tuple[int, ...], list[str]] = {}
    for item, words in windows:
        key = tuple(numbers.setdefault(w.encode(), len(numbers) + 1) for w in words)
        items.setdefault(key, []).append(item)
    lengths = sorted({len(key) for key in items})
    factors = np.random.default_rng(7).integers(1, 2**63, max(lengths, default=1), dtype=np.uint64) | np.uint64(1)
    shift = np.uint64(64 - _FILTER_BITS)

    def hashes(ids: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(ids) - length + 1, np.uint64)
        for k in range(length):
            total += ids[k:k + len(total)] * factors[k]
        return total >> shift

    seen = {}
    for length in lengths:
        seen[length] = np.zeros(1 << _FILTER_BITS, bool)
        keys = np.array([key for key in items if len(key) == length], np.uint64)
        seen[length][(keys * factors[:length]).sum(axis=1, dtype=np.uint64) >> shift] = True

    def scan(text: bytes) -> tuple:
        words = plain_words(text)
        ids = np.fromiter(map(numbers.get, words, repeat(0)), np.uint64, len(words))
        hits, found = [], set()
        for length in lengths:
            if len(ids) < length:
                continue
            for start in np.flatnonzero(seen[length][hashes(ids, length)]).tolist():
                if names := items.get(tuple(ids[start:start + length].tolist())):
                    hits.append((start, start + length))
                    found.update(names)
        return len(words), _merged(hits), sorted(found)

    return scan


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leak",
                  window: int = 10, item_id: str = "item_id", item_text: str = "text",
                  max_windows: int = 200_000) -> DataFrame:
    """``documents`` with a column ``into`` that tells what they share with ``benchmark``.

    The column holds ``n_words``, ``spans`` (word positions inside any
    occurrence of a window, end exclusive) and ``items`` (distinct ids, as
    strings). A column of that name is replaced. Null and empty texts have no
    words and no hits; with an empty benchmark nothing is hit. At most about
    ``max_windows`` windows are broadcast at a time; more of them take more
    passes over the documents, with the results so far written in between.
    """
    spark = documents.sparkSession
    windows = item_windows(benchmark, window, item_id, item_text)
    blocks = -(-windows.count() // max_windows) or 1
    out = documents
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([(r.item, r.window) for r in part.toLocalIterator()])
        scan = text_function(_HITS, lambda shared=shared: _scanner(shared.value))
        if not block:
            out = out.withColumn(into, scan(F.col(text)))
            continue
        folder = run_folder(spark, "decontamination")
        out.withColumn("_more", scan(F.col(text))).write.parquet(folder)
        both = spark.read.parquet(folder)
        out = both.withColumn(into, F.struct(
            F.col(f"{into}.n_words").alias("n_words"),
            _merged_spans.asNondeterministic()(F.concat(f"{into}.spans", "_more.spans")).alias("spans"),
            F.array_sort(F.array_union(f"{into}.items", "_more.items")).alias("items"))).drop("_more")
    return out


def hit_words(leak: Column) -> Column:
    """How many words of a document lie in hit spans; overlapping spans count once."""
    places = F.flatten(F.transform(leak["spans"], lambda s: F.sequence(s["start"], s["stop"] - 1)))
    return F.size(F.array_distinct(places)).cast("long")


@F.arrow_udf(StringType())
def without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The text without the words in ``spans``; the rest is unchanged."""
    for texts, spans in batches:
        out = []
        for text, cut in zip(texts_of(texts), spans.to_pylist(), strict=True):
            places = [m.span() for m in _WORD.finditer(text)] if cut else []
            for span in sorted(cut or [], key=lambda s: -s["start"]):
                start, stop = places[span["start"]][0], places[span["stop"] - 1][1]
                text = text[:start] + text[stop:]
            out.append(text.decode())
        yield pa.array(out, pa.string())
