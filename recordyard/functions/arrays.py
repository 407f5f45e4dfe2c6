"""Array edits on ordered lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_with_previous(arr: Column, value: Column) -> Column:
    """Remove the first occurrence of ``value`` and the element just before it.

    An absent value leaves the list unchanged; a value in first place is
    removed alone. Later occurrences stay.
    """
    pos = F.array_position(arr, value)  # 1-based, 0 when absent
    kept = F.filter(arr, lambda x, i: (i != pos - 1) & (i != pos - 2))
    return F.when(pos == 0, arr).otherwise(kept)


def drop_last(arr: Column) -> Column:
    """The list without its last element (empty stays empty)."""
    return F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0)))
