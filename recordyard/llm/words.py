"""Words of a text, and column functions that run Python on whole batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# In UTF-8 every byte of a non-ASCII character is 0x80 or above, so words can be
# cut from the bytes: A-Z is lower-cased, digits, letters and all non-ASCII
# characters stay, and everything else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_SLICE = 256  # texts turned into Python objects at a time


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-case words between ASCII white space, punctuation included."""
    return text.lower().split()


def texts_of(batch: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    for start in range(0, len(batch), _SLICE):
        for text in batch.slice(start, _SLICE).cast(pa.large_binary()).to_pylist():
            yield text or b""


def text_function(returns: str, prepare: Callable[[], Callable[[bytes], object]]) -> Callable[[Column], Column]:
    """A column function from a text to a value of type ``returns``.

    ``prepare`` runs once per Python worker and gives the function of one
    text. The column counts as non-deterministic only so that Spark does not
    compute it again for each place that refers to it.
    """
    kind: DataType = DataType.fromDDL(returns)

    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function, arrow = prepare(), to_arrow_type(kind)
        for batch in batches:
            # Results leave Python slice by slice: as lists they take many times their size.
            parts = [pa.array([function(text) for text in texts_of(batch.slice(start, _SLICE))], type=arrow)
                     for start in range(0, len(batch), _SLICE)]
            yield pa.concat_arrays(parts or [pa.array([], type=arrow)])

    return run.asNondeterministic()
