"""Pack documents into fixed-length token sequences with a controlled mixture.

Each source is a queue of tokens: its documents one after the other, each ended
by a separator. Windows, one sequence long, are filled by deficit round-robin. In
every window a source is owed its target share of the window. It is served in
whole chunks, so that documents are not cut into crumbs, and what it is still
owed carries over to the next window. So at the end of any window each source is
within about a chunk of its target, and sources take turns at being served early. A
queue that has run dry leaves its share to the others, so all tokens are packed.

What a source has been served after ``w`` windows depends only on ``w`` and on
the sources' totals. So each task places its own documents by arithmetic,
whatever partition they are in, and deficits carry across partitions for free.
The only data that moves are token counts per source and partition.

Sequences follow each other without gaps; only the very last one is short. A
document with a NULL or empty text is packed as its separator alone.
"""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellar.session import materialize

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary, source string")
_LONG_RUN = 50_000


class ByteTokenizer:
    """The ids that a byte-level BPE file gives a text, computed by a faster encoder.

    ``path`` is a ``tokenizers`` JSON file whose ids are merge ranks. Texts with
    very long unbroken runs, which the fast encoder can't split, go to the
    original one.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
                 if piece not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=special)
        self.slow = None

    def encode(self, text: str) -> list[int]:
        if len(text) > _LONG_RUN and max(map(len, text.split(" "))) > _LONG_RUN or " " * _LONG_RUN in text:
            self.slow = self.slow or Tokenizer.from_file(self.path)
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all", disallowed_special=())


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write bytes as letters: printable ones as themselves, the rest from U+0100."""
    printable = {b for a, z in (("!", "~"), ("¡", "¬"), ("®", "ÿ")) for b in range(ord(a), ord(z) + 1)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def tokenize(docs: DataFrame, tokenizer_file: str, separator: int = 0) -> DataFrame:
    """(doc_id, source, part, before, n, ids): tokens, and those before them in source and partition.

    ``ids`` holds little-endian unsigned 32-bit numbers. The result is written
    out, as the order of its rows is the order of the queues.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sums = ByteTokenizer(tokenizer_file), {}
        for batch in batches:
            doc, source, part = (batch.column(i) for i in (0, 1, 3))
            for at in range(0, batch.num_rows, 256):
                texts = batch.column(2).slice(at, 256).to_pylist()
                ids = [np.array([*tokenizer.encode(t or ""), separator], "<u4") for t in texts]
                before = []
                for s, x in zip(source.slice(at, 256).to_pylist(), ids):
                    before.append(sums.get(s, 0))
                    sums[s] = before[-1] + len(x)
                yield pa.RecordBatch.from_arrays(
                    [doc.slice(at, 256), source.slice(at, 256), part.slice(at, 256),
                     pa.array(before, pa.int64()), pa.array(map(len, ids), pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "source", "part", "before", "n", "ids"])

    rows = docs.select("doc_id", "source", "text", F.spark_partition_id().alias("part"))
    return materialize(rows.mapInArrow(
        encode, "doc_id long, source string, part int, before long, n long, ids binary"))


class Schedule:
    """How many tokens each source has been served after any number of windows."""

    def __init__(self, totals: list[int], targets: list[float], window: int, chunk: int = 1):
        self.window, self.chunk, self.totals = window, chunk, np.array(totals, np.int64)
        # Sources with equal shares would all be due in the same window; a head start spreads them.
        self.ahead = np.arange(len(totals)) * chunk // max(1, len(totals))
        left, weight = self.totals.astype(float), np.array(targets, float)
        weight = np.where(left > 0, np.maximum(weight, 1e-9), 0)
        # Between two moments at which a queue runs dry, service is a straight line.
        times, served = [0.0], [np.zeros(len(totals))]
        while (left > 0).any():
            rate = weight * (left > 0) / (weight * (left > 0)).sum() * window
            step = np.min(left[rate > 0] / rate[rate > 0])
            dry = (left > 0) & (left <= rate * step * (1 + 1e-12))
            left = np.where(dry, 0.0, left - rate * step)
            times.append(times[-1] + step)
            served.append(self.totals - left)
        self.times, self.served_at = np.array(times), np.array(served)
        self.windows = int(np.ceil(times[-1])) + 1
        self._blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """For 64 windows: tokens served before each, and what to add to a place in a queue to get its position."""
        if number not in self._blocks:
            if len(self._blocks) * 64 * len(self.totals) > 4_000_000:
                self._blocks.clear()
            windows = np.arange(number * 64, number * 64 + 65)
            owed = np.stack([np.interp(windows, self.times, s) for s in self.served_at.T], axis=1)
            due = np.floor(owed + 1e-6).astype(np.int64)
            served = np.minimum((due + self.ahead) // self.chunk * self.chunk, self.totals)
            served = np.where((due >= self.totals) | (windows >= self.windows - 1)[:, None], self.totals, served)
            # A window begins after everything served so far; sources take turns in order.
            share = np.diff(served, axis=0)
            start = served[:-1].sum(1, keepdims=True) + np.cumsum(share, axis=1) - share
            self._blocks[number] = served, start - served[:-1]
        return self._blocks[number]

    def served(self, windows: int) -> np.ndarray:
        """Tokens of each source after so many windows; what is owed beyond whole chunks waits."""
        return self._block(windows // 64)[0][windows % 64]

    def _first_window(self, source: int, at: int) -> int:
        """A window shortly before the one that serves a token."""
        due = (at // self.chunk + 1) * self.chunk - self.ahead[source]
        due = min(due, self.totals[source]) - 0.5
        return max(0, int(np.interp(due, self.served_at[:, source], self.times)) - 2)

    def place(self, source: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Where tokens ``start`` to ``start + length`` of a source go: (skipped, count, position)."""
        end, at = start + length, start
        window = self._first_window(source, at)
        while at < end:
            served, shift = self._block(window // 64)
            count = min(end, int(served[window % 64 + 1, source])) - at
            if count > 0:
                yield at - start, count, at + int(shift[window % 64, source])
                at += count
                window = max(window, self._first_window(source, at) - 1) if at < end else window
            window += 1


def pack(docs: DataFrame, tokenizer_file: str, targets: dict[str | None, float] | None = None,
         length: int = 1024, window: int | None = None, chunk: int = 256,
         broadcast_rows: int = 1_000_000) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` tokens.

    ``docs`` needs doc_id, source and text. ``targets`` gives each source's share
    of a window; without it, sources keep the shares they have in the corpus. A
    window is one sequence unless given, and sources are served ``chunk`` tokens
    at a time.
    The source names and totals are held by every task, so ``source`` should
    name data sets, not single sites.
    """
    tokens = tokenize(docs, tokenizer_file)
    parts = materialize(tokens.groupBy("source", "part").agg(F.sum("n").alias("n")))
    totals = parts.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.asc_nulls_last("source")).collect()
    order = {r.source: i for i, r in enumerate(totals)}
    shares = [r.n if targets is None else targets.get(r.source, 0.0) for r in totals]
    schedule = Schedule([r.n for r in totals], shares, window or length, chunk)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    # One row per source and partition: sent to every task while it is small, so tokens stay put.
    small = parts.count() <= broadcast_rows
    queued = tokens.alias("t").join(
        (F.broadcast(bases) if small else bases).alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")) & (F.col("t.part") == F.col("b.part"))
    ).select("doc_id", "t.source", (F.col("base") + F.col("before")).alias("queue"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for doc, source, queue, ids in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns)):
                    n = len(ids) // 4
                    for skipped, count, position in schedule.place(order[source], queue, n):
                        while count:
                            sequence, offset = divmod(position, length)
                            here = min(count, length - offset)
                            rows.append((doc, skipped, here, n, sequence, offset,
                                         ids[4 * skipped:4 * (skipped + here)], source))
                            skipped, count, position = skipped + here, count - here, position + here
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary(), pa.string()])],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "source"])

    return queued.mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids, n): the packed sequences themselves, each at most one sequence long."""
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(joined.alias("p"), F.sum("length").alias("n")).select(
        "sequence_id", F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"), "n")


def packing_report(spark, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its checksum and its place in the packed sequences."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    return pack(docs, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                   "doc_tokens", "sequence_id", "offset", "source")
