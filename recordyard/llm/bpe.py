"""Byte-level BPE encoding and decoding with a tokenizer file.

Texts are cut into pieces by the vocabulary's split pattern. A piece that is
long and has no split inside (a file of digits, a line of one repeated sign)
is encoded by tree concatenation: its halves are encoded side by side, then a
growing window of tokens around the join is encoded again until the window
starts and ends with the tokens that the halves have there. From then on both
sides agree with the encoding of the whole, since a token sequence is the
right one as soon as every two neighbours are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from recordyard.llm.words import text_function

# How this kind of vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 2048  # bytes encoded at once; a longer piece without a split is halved
_LONG = re.compile(r"\S{%d}|\s{%d}" % (LEAF, LEAF))
_SIDE_BY_SIDE = 1 << 17  # bytes from which halves are worth a thread each


def read_vocabulary(path: str) -> dict:
    """The vocabulary and special tokens of a tokenizer file beside the driver."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Such files write every byte as a printable character: printable Latin-1
    # as itself, the others as the characters from U+0100 on, in order.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in stored["model"]["vocab"].items()
             if token not in special}
    return {"ranks": ranks, "special": special}


class Encoder:
    """Encodes and decodes single texts with one vocabulary."""

    def __init__(self, vocabulary: dict) -> None:
        self.special = vocabulary["special"]
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._bpe = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=vocabulary["ranks"],
                                      special_tokens=self.special)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written in it count as such."""
        ids, done = [], 0
        for found in self._special.finditer(text):
            ids += self._ordinary(text[done:found.start()])
            ids.append(self.special[found.group()])
            done = found.end()
        return ids + self._ordinary(text[done:] if done else text)

    def decode(self, ids: list[int]) -> str:
        return self._bpe.decode(ids)

    def _ordinary(self, text: str) -> list[int]:
        if not _LONG.search(text):
            return self._bpe.encode_ordinary(text)
        ids, short = [], []
        for piece in regex.finditer(SPLIT, text):
            if len(piece.group()) * 4 <= LEAF or len(data := piece.group().encode()) <= LEAF:
                short.append(piece.group())
                continue
            ids += self._bpe.encode_ordinary("".join(short)) if short else []
            ids += self.unsplit(data)
            short = []
        return ids + self._bpe.encode_ordinary("".join(short))

    def unsplit(self, data: bytes) -> list[int]:
        """Token ids of bytes that the pattern doesn't split."""
        if len(data) <= LEAF:
            return self._bpe._encode_single_piece(data)
        halves = data[:len(data) // 2], data[len(data) // 2:]
        if len(data) >= _SIDE_BY_SIDE:
            with ThreadPoolExecutor(2) as pool:
                left, right = pool.map(self.unsplit, halves)
        else:
            left, right = map(self.unsplit, halves)
        return self._joined(left, right)

    def _joined(self, left: list[int], right: list[int]) -> list[int]:
        size = 4
        while True:
            before, after = left[-size:], right[:size]
            window = self._bpe._encode_single_piece(self._bpe.decode_bytes(before + after))
            if ((size >= len(left) or window[0] == before[0])
                    and (size >= len(right) or window[-1] == after[-1])):
                return left[:-size] + window + right[size:]
            size *= 2


def encode_texts(text: Column, vocabulary: dict) -> Column:
    """Token ids of a text as an array; none for a null or empty text."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[bytes], list[int]]:
        encoder = Encoder(shared.value)
        return lambda data: encoder.encode(data.decode())

    return text_function("array<int>", prepare)(text)


def decode_tokens(ids: Column, vocabulary: dict) -> Column:
    """The text of an array of token ids, special tokens included; null ids
    give an empty text. Bytes that are no UTF-8 become U+FFFD."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf(StringType())
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield pa.array([encoder.decode(row.as_py() or []) for row in batch], pa.string())

    return run(ids)
