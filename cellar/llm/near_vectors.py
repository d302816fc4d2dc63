"""Link embedding vectors that point the same way, by Euclidean p-stable hashing.

Vectors are scaled to length one, where a cosine of at least 0.95 means a
distance of at most 0.32. Each hash table projects them on random lines, cuts
the lines into cells, and joins the cells into a bucket. Vectors that share a
bucket in any table are compared by their exact cosine in double precision.

A pair right at the threshold meets with the target probability, and closer pairs
nearly always. The more vectors there are, the more lines a table has and the more tables
there are, so that a vector meets about one unrelated vector whatever their number.

Vectors that are NULL, all zero, or hold NULL or non-finite components link
with nothing. Vectors of different lengths never link.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.bucket_links import bucket_links, crowded_buckets
from cellar.llm.near_texts import summarise
from cellar.session import materialize


def _keys(unit: np.ndarray, tables: int, lines: int, cell: float, seed: int = 5) -> np.ndarray:
    """The bucket of each row in each table, as 32-bit numbers."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    directions = rng.standard_normal((unit.shape[1], tables * lines))
    offsets = rng.uniform(0, cell, tables * lines)
    cells = np.floor((unit @ directions + offsets) / cell).astype(np.int64)
    factors = rng.integers(1, 1 << 62, lines) * 2 + 1
    mixed = (cells.reshape(len(unit), tables, lines) * factors).sum(2) + unit.shape[1]
    return ((mixed ^ (mixed >> 31)) * np.int64(0x1B03738712FAD5C9) >> 32).astype(np.int64)


def same_direction(payloads: list[bytes], threshold: float) -> np.ndarray:
    """Which vectors have at least the threshold's cosine, as a square matrix."""
    lengths = [len(p) for p in payloads]
    if len(set(lengths)) > 1:  # two lengths met by chance: none links across them
        out = np.zeros((len(payloads), len(payloads)), bool)
        for n in set(lengths):
            own = np.flatnonzero(np.array(lengths) == n)
            out[np.ix_(own, own)] = same_direction([payloads[i] for i in own], threshold)
        return out
    x = np.frombuffer(b"".join(payloads), np.float64).reshape(len(payloads), -1)
    norms = np.sqrt((x * x).sum(1))
    return x @ x.T >= threshold * norms[:, None] * norms[None, :]


def _same_cell(distance: float, cell: float) -> float:
    """How likely one random line puts two vectors at this distance into one cell."""
    t = cell / distance
    return math.erf(t / math.sqrt(2)) - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def table_plan(rows: int, threshold: float, cell: float, target_recall: float) -> tuple[int, int]:
    """Numbers of tables and of lines a table: the fewest with which a vector meets one unrelated one at most."""
    near, far = _same_cell(math.sqrt(2 - 2 * threshold), cell), _same_cell(math.sqrt(2), cell)
    for lines in count(1):
        tables = math.ceil(math.log(1 - target_recall) / math.log1p(-near ** lines))
        if rows * tables * far ** lines <= 1:
            return tables, lines


def link_vectors(vectors: DataFrame, threshold: float = 0.95, target_recall: float = 0.99,
                 cells: float = 8.0) -> DataFrame:
    """(vec_id, component_id, n_links) for each row of ``vectors`` (vec_id, embedding).

    ``cells`` is the width of a cell in units of the largest distance that links.
    """
    cell = cells * float(np.sqrt(2 - 2 * threshold))
    tables, lines = table_plan(vectors.count(), threshold, cell, target_recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                ids, embeddings = (c.slice(at, 1024) for c in batch.columns)
                rows = [None if v is None or not len(v) or None in v else np.array(v, np.float64)
                        for v in embeddings.to_pylist()]
                # Scaling by the largest component keeps squares within range and directions as they are.
                rows = [v / np.abs(v).max() if v is not None and np.isfinite(v).all() and v.any() else None
                        for v in rows]
                keys = np.zeros((len(rows), tables), np.int64)
                for n in {len(v) for v in rows if v is not None}:
                    own = [i for i, v in enumerate(rows) if v is not None and len(v) == n]
                    x = np.array([rows[i] for i in own])
                    keys[own] = _keys(x / np.sqrt((x * x).sum(1))[:, None], tables, lines, cell)
                payloads = [None if v is None else v.tobytes() for v in rows]
                nodes = [None if p is None else hashlib.md5(p).digest() for p in payloads]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(nodes, pa.binary()), pa.ListArray.from_arrays(
                        pa.array(np.arange(0, keys.size + 1, tables), pa.int32()), pa.array(keys.ravel())),
                     pa.array(payloads, pa.binary())], ["vec_id", "node", "keys", "payload"])

    signed = materialize(vectors.select("vec_id", "embedding").mapInArrow(
        sign, "vec_id long, node binary, keys array<long>, payload binary"))
    items = signed.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.first("keys").alias("keys"), F.first("payload").alias("payload"))
    links = bucket_links(materialize(crowded_buckets(items)), items, lambda p: same_direction(p, threshold))
    return summarise(signed.select("vec_id", "node"), links, "vec_id", "component_id")


def near_vector_report(spark, source_dir: str) -> DataFrame:
    """Per vector: its links, its group, and whether it stays when each group keeps one."""
    linked = link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return linked.select("vec_id", "n_links", "component_id",
                         F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
