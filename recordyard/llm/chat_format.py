"""Conversations as training text, with a mask of what the model learns to write."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordyard.llm.chat_template import Template

CONTROLS = ("<turn>", "<says>", "</turn>")
TURNS = ("{% for message in messages %}<turn>{{ message.role | escape }}<says>"
         "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
         "{% else %}{{ message.text | escape }}{% endif %}</turn>\n{% endfor %}")
_ROWS = 1000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, _ROWS).columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of bounded length and size, so that a long conversation streams through."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == _ROWS or size > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(turns: DataFrame, template: str = TURNS, controls: tuple[str, ...] = CONTROLS,
                         key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The formatted text of each conversation in pieces: ``conv_id``, ``piece``
    (from 0), ``text`` and ``learnt``. The pieces of a conversation follow each
    other in one partition.

    Turns go by ``turn``, null first; ties by role and then text, and a
    repeated row is a turn of its own. A null role or text is empty. Turns
    without a conversation id form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()), ("learnt", pa.bool_())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, controls)

        def pieces() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                messages = ({"role": r or "", "text": t or ""} for _, r, t in rows)
                for n, (piece, learnt) in enumerate(compiled.render(messages=messages)):
                    yield conversation, n, piece, learnt

        return _batches(pieces(), schema)

    ordered = (turns.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
                            F.col(role).alias("role"), F.col(text).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return (ordered.select("conv_id", "role", "text")
            .mapInArrow(render, "conv_id long, piece long, text string, learnt boolean"))


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns, and the
    text that the model learns. Takes the pieces as ``format_conversations``
    gives them for its own template, and holds one turn at a time."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                count = learnt_chars = chars = 0
                held: list[str] = []
                for _, _, piece, learnt in rows:
                    chars += len(piece)
                    held.append(piece)
                    if learnt:
                        own = Template.unescape(piece)
                        learnt_chars += len(own)
                        loss.update(own.encode())
                    if "</turn>" not in piece:
                        continue
                    *whole, rest = "".join(held).split("</turn>\n")
                    held = [rest]
                    for turn in whole:
                        role, _, said = turn.removeprefix("<turn>").partition("<says>")
                        turns.update(f"{Template.unescape(role)}\n{Template.unescape(said)}\n".encode())
                        count += 1
                yield conversation, count, turns.hexdigest(), learnt_chars, loss.hexdigest(), chars

        return _batches(digests(), schema)

    return pieces.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
