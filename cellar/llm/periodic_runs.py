"""Find stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period p, at least four
periods and six words long, that neither neighbouring word extends. Runs come
from templates gone wrong, looping scrapers and models stuck in a cycle.

Many texts are searched at once. Blocks whose length is a power of two are laid
over the words at half their length. All suffixes are sorted, so the places where a
block stands form one range of the suffix array, and a wavelet matrix over that
array answers where the block stands next. A run with period p holds a block of
p to 2p - 1 words, which stands next exactly p words on: two neighbouring places
start a progression, and its step is the candidate period. The progression is then
followed to both ends by comparing whole blocks, which is exact.

Words are runs of characters other than space and the ASCII line and tab
characters. A NULL text has no words. Memory is some 4 log2(n) + 100 bytes a word for a text
of n words; short texts are searched together in stretches of ``STRETCH`` words.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS, LEAST_WORDS = 4, 6
STRETCH = 1 << 17
FOUND_TYPE = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class WaveletMatrix:
    """Answers, for ranges of a sequence, which of its values comes next after a given one."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values) - 1).bit_length())
        self.zeros = []  # per bit, highest first: how many of the first i values lack it
        for bit in range(self.bits - 1, -1, -1):
            lacks = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(lacks)]).astype(np.int32))
            values = np.concatenate([values[lacks], values[~lacks]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on in positions ``low`` to ``high`` (exclusive); -1 if none."""
        out = np.full(len(low), -1, np.int64)
        for at in range(0, len(low), 1 << 16):
            a, b, value = (x[at:at + (1 << 16)] for x in (low, high, least))
            place = self._smaller(a, b, value)
            found = np.flatnonzero(place < b - a)
            out[at + found] = self._smallest(a[found], b[found], place[found])
        return out

    def _smaller(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller than its limit."""
        count = np.zeros(len(low), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = (limit >> (self.bits - 1 - level)) & 1 == 1
            a, b = zeros[low], zeros[high]
            count += np.where(ones, b - a, 0)
            low, high = np.where(ones, zeros[-1] + low - a, a), np.where(ones, zeros[-1] + high - b, b)
        return count

    def _smallest(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value that has ``place`` smaller ones in its range."""
        value = np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            ones = place >= b - a
            place = np.where(ones, place - (b - a), place)
            low, high = np.where(ones, zeros[-1] + low - a, a), np.where(ones, zeros[-1] + high - b, b)
            value = value * 2 + ones
        return value


def block_classes(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and per block length 1, 2, 4, ... where each position's class starts in it.

    Two positions have one class if the same words of the same text follow them for the whole block.
    ``words`` numbers the words and ``ends`` gives the end of the text that each one stands in.
    Lengths go up until no block stands twice.
    """
    n = len(words)
    order = np.lexsort((words, ends))
    key = ends[order] * (int(words.max()) + 1) + words[order]
    live, slots = order, np.arange(n)
    start = np.zeros(n, np.int32)
    levels: list[np.ndarray] = []
    while True:
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        first = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        start = start.copy()
        start[live] = first
        repeated = ~(fresh & np.concatenate([fresh[1:], [True]]))
        live, slots = live[repeated], slots[repeated]
        if not len(live):
            return order, levels
        levels.append(start)
        # Blocks twice as long: sort each class by what follows. A text's last block has no follower.
        after = live + (1 << (len(levels) - 1))
        follower = np.where(after < ends[live], start[np.minimum(after, n - 1)].astype(np.int64), -1)
        key = start[live].astype(np.int64) * (n + 1) + follower + 1
        by_key = np.argsort(key, kind="stable")
        live, key = live[by_key], key[by_key]
        order[slots] = live


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(start, length, period) rows of every run, by start, then period."""
    n = len(words)
    order, levels = block_classes(words, ends) if n else (None, [])
    if not levels:
        return np.zeros((0, 3), np.int64)
    places = WaveletMatrix(order)
    found = []
    for level, start in enumerate(levels):
        size = 1 << level
        block = np.arange(0, n, max(1, size // 2))
        low = start[block].astype(np.int64)
        members = np.bincount(start, minlength=n)
        block, low = block[members[low] > 1], low[members[low] > 1]
        inside = block + 1 < n
        block, low = block[inside], low[inside]
        step = places.successor(low, low + members[low], block + 1) - block
        near = (step > size // 2) & (step <= size)
        found.append(np.stack([block[near], step[near]], 1))
    at, period = np.concatenate(found).T
    left, right = at.copy(), at + period
    for level in range(len(levels) - 1, -1, -1):
        start, size = levels[level], 1 << level
        more = (right < n) & (start[right - period] == start[np.minimum(right, n - 1)])
        right = np.where(more, right + size, right)
        before = left - size
        more = (before >= 0) & (start[np.maximum(before, 0)] == start[np.maximum(before, 0) + period])
        left = np.where(more, before, left)
    length = right - left
    whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.unique(np.stack([left, period, length], 1)[whole], axis=0)[:, [0, 2, 1]]


def _stretches(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of some texts at a time."""
    held, size = [], 0
    for text in texts:
        # Splitting bytes cuts at ASCII white space only.
        held.append((text.as_py() or "").encode().split())
        size += len(held[-1])
        if size >= STRETCH:
            yield held
            held, size = [], 0
    yield held


def _search(texts: pa.Array) -> pa.Array:
    counts, runs_per_text, collapsed = [], [], []
    runs = [np.zeros((0, 3), np.int64)]
    for stretch in _stretches(texts):
        sizes = np.array([len(words) for words in stretch], np.int64)
        ends = np.cumsum(sizes)
        numbers = pa.array([w for words in stretch for w in words], pa.binary()).dictionary_encode()
        found = find_runs(numbers.indices.to_numpy().astype(np.int64), np.repeat(ends, sizes))
        owner = np.searchsorted(ends, found[:, 0], "right")
        change = np.zeros(int(sizes.sum()) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        kept = np.cumsum(change) == 0
        held = np.bincount(owner, minlength=len(stretch))
        for words, end, repeats in zip(stretch, ends, held):
            collapsed.append(b" ".join(compress(words, kept[end - len(words):end]) if repeats else words).decode())
        found[:, 0] -= (ends - sizes)[owner]
        counts.append(sizes)
        runs_per_text.append(held)
        runs.append(found)
    start, length, period = map(pa.array, np.concatenate(runs).T)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(runs_per_text))]).astype(np.int32)
    each = pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(pa.array(offsets), each),
         pa.array(collapsed, pa.string())], ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text", into: str = "periodic") -> DataFrame:
    """``docs`` with a struct of each text's word count, its runs, and the text with runs collapsed.

    The collapsed text keeps the first period of every run and joins its words by single
    spaces. An existing column named ``into`` is replaced; all others stay as they are.
    """
    search = F.arrow_udf(_search, FOUND_TYPE)
    return docs.withColumn(into, search(F.col(text)))


def most_repeated(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first, then that of the shorter period. NULL without runs."""
    # Quotients of whole numbers below 2**26 are equal as doubles only if they are equal.
    ranked = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run")))
    return F.array_max(ranked)["run"]


def run_report(docs: DataFrame) -> DataFrame:
    """Per (doc_id, text) row: its most repeated run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    runs = F.col("periodic.runs")
    best = F.col("best")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", most_repeated(runs)).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * best["length"] / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed"), 256).alias("collapsed_sha256"))
