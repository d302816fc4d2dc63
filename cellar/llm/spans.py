"""Spans found in texts: their column type and the digests reports show.

A span is half-open, counted in code points. Scanners return spans as an
array column; the helpers here turn such a column into counts and strings
with Spark's own functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the column's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many base spans of ``kind`` there are."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


class Covered:
    """The stretches of a text that some spans cover, for quick overlap tests."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end) - 1
        return before >= 0 and self.ends[before] > start

    def holds(self, start: int, end: int) -> bool:
        """Whether all of a stretch is covered."""
        before = bisect_right(self.starts, start) - 1
        return before >= 0 and self.ends[before] >= end
