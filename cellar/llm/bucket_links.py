"""Compare the items that share a bucket in one of several hash tables.

A pair may meet in many tables; it is compared in the first only, so counts of
links are exact without a list of pairs. Crowded buckets are cut into blocks,
and every two blocks of a bucket meet in one small task: no task holds a whole
bucket, and what comes out is one row per item and block, not one per pair.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.session import materialize

# Rows compared at once; a task holds two blocks at most.
BLOCK = 512
LINKS = "node binary, n_links long, root binary"


def crowded_buckets(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """(node, tab, key, one, two) of buckets with two items or more, cut into pairs of blocks.

    ``items`` has node (distinct) and keys, an array with the bucket in each
    table. Buckets that hold the same items as one of an earlier table are left out.
    """
    placed = items.select("node", F.posexplode("keys").alias("tab", "key"))
    number = F.xxhash64("node")
    full = placed.groupBy("tab", "key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(number).alias("x"),
        F.sum(F.shiftright(number, 24)).alias("s")).where("n > 1")
    once = full.groupBy("n", "x", "s").agg(F.min(F.struct("tab", "key")).alias("at")).select("at.*", "n")
    blocks = F.ceil(F.col("n") / block).cast("int")
    mine = F.pmod(F.xxhash64("node", "tab"), blocks.cast("long")).cast("int")
    return (placed.join(once, ["tab", "key"]).withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("node", "tab", "key", F.least("mine", "other").alias("one"),
                    F.greatest("mine", "other").alias("two"), "mine"))


def bucket_links(buckets: DataFrame, items: DataFrame,
                 linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """(node, n_links, root) rows: links found in one block pair, and the group they tie the node to.

    ``items`` adds weight (how many rows share the node), keys and payload.
    ``linked`` takes payloads and returns which of them link, as a square
    matrix. A node's counts must be summed, and (node, root) taken as edges.
    """
    group = ["tab", "key", "one", "two"]
    rows = (buckets.join(items, "node").repartition(*group).sortWithinPartitions(*group)
            .select(*group, "mine", "node", "weight", "keys", "payload"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for members in _groups(batches):
            out += _links_within(members, linked)
            if len(out) > 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    return materialize(rows.mapInArrow(compare, LINKS))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.binary()))],
        ["node", "n_links", "root"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of each group, which stand together but may go on in the next batch."""
    group, key = [], None
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for row in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                if row[:4] != key:
                    if group:
                        yield group
                    group, key = [], row[:4]
                group.append(row)
    if group:
        yield group


def _links_within(members: list[tuple], linked: Callable[[list[bytes]], np.ndarray]) -> list[tuple]:
    tab, _, one, two = members[0][:4]
    mine, nodes, weights, keys, payloads = zip(*(m[4:] for m in members))
    fresh = np.ones((len(members), len(members)), bool)
    np.fill_diagonal(fresh, False)
    if one != two:  # pairs inside one block are compared where the block meets itself
        mine = np.array(mine)
        fresh &= mine[:, None] != mine[None, :]
    for earlier in np.array(keys)[:, :tab].T:
        fresh &= earlier[:, None] != earlier[None, :]
    if not fresh.any():
        return []
    links = linked(payloads) & fresh
    counts = links @ np.array(weights, np.int64)
    # Smallest index reachable: labels spread along links until none changes.
    root = np.arange(len(members))
    while True:
        best = np.where(links, root[None, :], len(members)).min(1)
        new = np.minimum(root, best)
        new = np.minimum(new, new[new])
        if (new == root).all():
            break
        root = new
    return [(nodes[i], int(counts[i]), nodes[root[i]]) for i in np.flatnonzero(counts)]
