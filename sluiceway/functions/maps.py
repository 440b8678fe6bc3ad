"""Building maps from entries whose keys may repeat."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_entries(text: Column, between: str = "/", within: str = "=") -> Column:
    """``a=1/b`` as a list of ``(key, value)``. Empty entries are skipped; ``b`` gets null."""
    entries = F.array_remove(F.split(text, re.escape(between)), "")
    halves = F.transform(entries, lambda entry: F.split(entry, re.escape(within), 2))
    return F.transform(
        halves,
        lambda half: F.struct(half[0].alias("key"), F.get(half, 1).alias("value")),
    )


def map_from_entries_last_wins(entries: Column) -> Column:
    """A map in which the last entry of a key wins, whatever the session's duplicate-key policy."""

    def is_last(entry: Column, index: Column) -> Column:
        later = F.slice(entries, index + 2, F.size(entries))
        return ~F.array_contains(later["key"], entry["key"])

    return F.map_from_entries(F.filter(entries, is_last))
