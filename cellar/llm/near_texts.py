"""Join texts whose word shingles overlap, by a MinHash LSH forest and an exact check.

Each text gets a signature of MinHash values, dealt out to several tries. Two
texts are candidates when they stand under the same node in one of the tries.
Prefixes start at full length and are shortened where that finds more: first
under nodes with few texts, which cost little to compare, then for each text under its least
crowded nodes, until texts at the threshold meet in some trie with the target
probability. So phrases that very many texts share keep long prefixes. Candidates are
then compared by the exact Jaccard similarity of their shingle sets.

Identical texts are one entry in the tries and count as linked with each other.
A text without words links with nothing, not even with its copies. Links are
counted, not listed, so a large group of copies costs no list of pairs.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.bucket_links import bucket_links, crowded_buckets
from cellar.llm.components import connected_components
from cellar.llm.shingles import shingle_hashes
from cellar.llm.skew import join_spread
from cellar.session import materialize

TRIES, DEPTH = 16, 8
# Prefixes are always shortened under nodes with up to this many texts.
CROWD = 256


def prefix_plan(threshold: float, target_recall: float, tries: int = TRIES, depth: int = DEPTH) -> tuple[int, int]:
    """How long a shortened prefix is, and in how many tries a text needs it.

    The length is the greatest with which pairs at the threshold meet often enough. With the others
    at full length, some tries fewer than all do.
    """
    missed = lambda length: 1 - threshold ** length
    for length in range(depth, 1, -1):
        for needed in range(tries + 1):
            if missed(length) ** needed * missed(depth) ** (tries - needed) <= 1 - target_recall:
                return length, needed
    return 1, tries


def _signatures(texts: pa.Array, words: int, seed: int = 11) -> np.ndarray:
    """One row of MinHash values per text; all ones for a text without words."""
    rng = np.random.default_rng(seed)
    n = TRIES * DEPTH
    factor = rng.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, n, np.uint32)
    out = np.full((len(texts), n), 0xFFFFFFFF, np.uint32)
    for row, hashes, counts in shingle_hashes(texts, words):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        held = np.flatnonzero(counts)
        if not len(held):
            continue
        starts = (np.cumsum(counts) - counts)[held]
        for i in range(n):
            out[row + held, i] = np.minimum.reduceat(short * factor[i] + shift[i], starts)
    return out


def _sign(docs: DataFrame, words: int, length: int) -> DataFrame:
    """(doc_id, node, short, full): the text's digest, and its trie nodes at two prefix lengths."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                ids, texts = (c.slice(at, 512) for c in batch.columns)
                signature = _signatures(texts, words).reshape(len(texts), TRIES, DEPTH)
                worded = (signature != 0xFFFFFFFF).any((1, 2))
                key = np.tile(np.arange(TRIES, dtype=np.uint64), (len(texts), 1))
                keys = []
                for i in range(DEPTH):
                    key = (key ^ signature[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(32)
                    if i + 1 in (length, DEPTH):
                        keys.append(pa.ListArray.from_arrays(
                            pa.array(np.arange(0, key.size + 1, TRIES), pa.int32()), pa.array(key.view(np.int64).ravel())))
                nodes = [hashlib.md5(t.encode()).digest() if w else None
                         for t, w in zip(texts.to_pylist(), worded)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(nodes, pa.binary()), keys[0], keys[-1]], ["doc_id", "node", "short", "full"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, node binary, short array<long>, full array<long>")


def shorten(texts: DataFrame, needed: int, crowd: int = CROWD) -> DataFrame:
    """``texts`` (node, short, full, ...) with ``keys``: per trie, the node at the prefix length that is used there.

    All texts under a node use the same length. It stays long if more than
    ``crowd`` texts stand there and none of them needs it short to have ``needed`` short prefixes.
    """
    placed = texts.select("node", F.posexplode("short").alias("trie", "short"))
    crowded = placed.groupBy("short").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).withColumn("size", F.col("n"))
    inside = materialize(join_spread(placed, crowded, "short", "n", [F.col("node")]).where("size is not null"))
    least = F.array_sort(F.collect_list(F.struct("size", "short")))
    opened = inside.groupBy("node").agg(least.alias("at")).select(F.explode(F.slice(
        "at", F.lit(1), F.greatest(F.lit(0), F.size("at") - (TRIES - needed)))).alias("at")).select("at.short").distinct()
    long = inside.join(opened, "short", "left_anti").groupBy("node").agg(F.collect_set("trie").alias("long"))
    keys = F.when(F.col("long").isNull(), F.col("short")).otherwise(F.transform(
        "short", lambda key, trie: F.when(F.array_contains("long", trie), F.get("full", trie)).otherwise(key)))
    return texts.join(long, "node", "left").withColumn("keys", keys).drop("short", "full", "long")


def _digest_filter(nodes: DataFrame) -> np.ndarray:
    """Marks for the digests that are wanted, by their first three bytes.

    A fixed two megabytes, however many digests there are. Others may share a
    mark, so what passes still has to be joined.
    """
    mark = F.conv(F.hex(F.substring("node", 1, 3)), 16, 10).cast("long")
    words = nodes.groupBy(F.shiftright(mark, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(conv(hex(substring(node, 3, 1)), 16, 10) as int) % 64)")).alias("bits"))
    out = np.zeros(1 << 18, np.int64)
    for word, bits in words.collect():
        out[word] = bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _shingle_sets(docs: DataFrame, words: int, wanted: np.ndarray) -> DataFrame:
    """(node, payload): digest and sorted distinct shingle hashes of texts that pass the filter."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                texts = batch.column(0).slice(at, 512)
                nodes = [hashlib.md5(t.encode()).digest() for t in texts.to_pylist()]
                passed = [i for i, n in enumerate(nodes) if wanted[int.from_bytes(n[:3], "big")]]
                payloads = []
                for _, hashes, counts in shingle_hashes(texts.take(pa.array(passed, pa.int64())), words):
                    payloads += [np.unique(x).tobytes() for x in np.split(hashes, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([nodes[i] for i in passed], pa.binary()), pa.array(payloads, pa.binary())],
                    ["node", "payload"])

    return docs.where("text is not null").select("text").mapInArrow(sets, "node binary, payload binary")


def similar_sets(payloads: list[bytes], threshold: float) -> np.ndarray:
    """Which of the sets have at least the threshold's Jaccard similarity, as a square matrix."""
    sets = [np.frombuffer(p, np.uint64) for p in payloads]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    column = np.cumsum(count > 1)[code[shared]] - 1
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(column.max(initial=-1)) + 1, 8192):  # a slice of the shared shingles at a time
        here = (column >= low) & (column < low + 8192)
        held = np.zeros((len(sets), min(8192, int(column.max()) + 1 - low)), np.float32)
        held[owner[here], column[here] - low] = 1
        common += held @ held.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def join_near_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5,
                    target_recall: float = 0.995) -> DataFrame:
    """(doc_id, node, root, class_id, n_links) for each row of ``docs`` (doc_id, text).

    ``node`` is the text's MD5 digest and ``root`` the digest that stands for its
    class; both are NULL for a text without words.
    ``n_links`` is how many other rows have a text at least this similar;
    ``class_id`` is the smallest doc_id that links lead to, the row's own included.
    """
    length, needed = prefix_plan(threshold, target_recall)
    signed = materialize(_sign(docs, words, length))
    nodes = materialize(shorten(signed.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.first("short").alias("short"), F.first("full").alias("full")), needed))
    buckets = materialize(crowded_buckets(nodes))
    wanted = materialize(nodes.join(buckets.select("node").distinct(), "node"))
    # Only the shingles of candidates move between tasks, never the texts.
    sets = _shingle_sets(docs, words, _digest_filter(wanted)).dropDuplicates(["node"])
    items = wanted.join(sets, "node")
    links = bucket_links(buckets, items, lambda p: similar_sets(p, threshold))
    return summarise(signed, links, "doc_id", "class_id")


def summarise(rows: DataFrame, links: DataFrame, row_id: str, group_id: str) -> DataFrame:
    """(row id, node, root, group id, n_links) per row, from nodes' link counts and the groups that links tie.

    ``root`` is one node of the group, so it tells groups apart whose rows have no id or share one.
    """
    totals = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min(row_id).alias("first"), F.count(F.lit(1)).alias("weight"))
    placed = materialize(nodes.join(totals, "node", "left").join(roots, "node", "left").select(
        "node", "first", F.coalesce("root", "node").alias("root"),
        (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    groups = placed.groupBy("root").agg(F.min("first").alias(group_id))
    known = placed.join(groups, "root").select("node", "root", group_id, "n_links")
    return rows.join(known, "node", "left").select(
        row_id, "node", "root", F.coalesce(group_id, row_id).alias(group_id), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """``docs`` with one row per class of similar texts: the one with the smallest doc_id.

    Texts without words all stay, and so do different texts whose doc_id is NULL or the same.
    """
    joined = join_near_texts(docs, threshold, words)
    first = joined.where(F.col("node").isNotNull() & F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy(
        "root", "doc_id").agg(F.min("node").alias("node"))
    digest = F.unhex(F.md5("text"))
    worded = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("__node", digest)
    kept = worded.alias("d").join(
        first.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("__node") == F.col("f.node")),
        "left_semi").dropDuplicates(["doc_id", "__node"]).drop("__node")
    rest = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return kept.unionByName(rest)


def near_text_report(spark, source_dir: str) -> DataFrame:
    """Per document: its class of near-identical texts and the number of its links."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return join_near_texts(docs).select("doc_id", "class_id", "n_links")
