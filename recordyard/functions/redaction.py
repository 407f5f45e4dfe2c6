"""Hiding passwords in JSON texts that otherwise stay as they are."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

_STRING = re.compile(r'"(?:[^"\\]|\\.)*"([ \t\n\r]*:[ \t\n\r]*)?')  # with the colon if it is a key
_VALUE = json.JSONDecoder(parse_int=str, parse_float=str)  # only where a value ends matters
_HIDDEN = '"***"'


def hide_passwords(text: str) -> tuple[str, int]:
    """A well-formed JSON text with the value of every key named password
    replaced, at any depth and whatever its type, and the number of such values.
    Escapes in the key's name are resolved, and its case doesn't matter."""
    parts, done, at, hidden = [], 0, 0, 0
    while found := _STRING.search(text, at):
        at = found.end()
        if found[1] and json.loads(text[found.start():found.start(1)]).lower() == "password":
            parts += text[done:at], _HIDDEN
            done = at = _VALUE.raw_decode(text, at)[1]
            hidden += 1
    return "".join(parts) + text[done:], hidden


@F.arrow_udf(StructType().add("body", StringType()).add("n_hidden", LongType()))
def without_passwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``hide_passwords`` of each text; a null text stays null and hides none."""
    for batch in batches:
        found = [(None, 0) if text is None else hide_passwords(text) for text in batch.to_pylist()]
        yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                          pa.array([f[1] for f in found], pa.int64())], ["body", "n_hidden"])
