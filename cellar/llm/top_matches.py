"""Find, for each query vector, the vectors with the highest inner products, exactly.

The search is MaxScore over components. A query's components are its terms, and a
vector's weight in a term is its component. Terms are split by what they can add to a
score: with the others left out, the non-essential ones cannot lift any vector of the
shard to half of the query's k-th best score so far. Essential terms are summed for all vectors;
the others are looked up only for vectors that can still get among the best k.
What a set of terms can add is bounded by the query's length in them times the longest
vector's length, which is much tighter for dense vectors than the sum of largest weights.

Vectors are dealt to shards and queries to blocks. Every block meets every shard in a
group of its own, which holds one block in memory and streams the shard. The best k of
each group are merged at the end, so results do not depend on how rows are dealt.

Scores are inner products of components times 256, rounded down; missing components of
shorter vectors count as 0. Vectors that are NULL or hold a NULL or non-finite
component take no part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.integer_vectors import is_finite, whole_numbers
from cellar.session import materialize

QUERY_BLOCK, SHARD = 1 << 14, 1 << 20
SHARDS = 32
CELLS = 1 << 21  # scores held at once
FOUND = "query long, query_id long, vec_id long, score long"


def _matrix(numbers: pa.Array) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = numbers.value_lengths().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = numbers.flatten().to_numpy()
    return out


def _widened(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x


class BestMatches:
    """The best k vectors so far of each query in a block. Vectors must come in the order that settles ties."""

    def __init__(self, rows: np.ndarray, queries: np.ndarray, k: int):
        self.rows, self.queries, self.k = rows, queries, k
        self.scores = np.full((len(rows), k), -np.inf)
        self.ids = np.full((len(rows), k), -1, np.int64)  # places in the order of arrival
        self.seen = 0

    def add(self, rows: np.ndarray, x: np.ndarray) -> None:
        width = max(x.shape[1], self.queries.shape[1])
        self.queries, x = _widened(self.queries, width), _widened(x, width)
        least = self.scores[:, -1]
        longest = np.sqrt((x * x).sum(1).max(initial=0))
        # Terms from the weakest on are non-essential while their bound stays within half of the score to beat.
        by_weight = np.argsort(np.abs(self.queries), axis=1)
        weakest = np.take_along_axis(self.queries, by_weight, 1)
        reach = np.sqrt(np.cumsum(weakest * weakest, axis=1)) * longest
        optional = np.zeros(self.queries.shape, bool)
        np.put_along_axis(optional, by_weight, reach <= np.maximum(least, 0)[:, None] / 2, 1)
        rest = np.where(optional, self.queries, 0)
        bound = np.sqrt((rest * rest).sum(1))[:, None] * np.sqrt((x * x).sum(1))[None, :]
        scores = (self.queries - rest) @ x.T
        # Scores are whole numbers, and later vectors lose ties; half a point absorbs the bound's rounding.
        query, vector = np.nonzero(scores + bound > least[:, None] + 0.5)
        score = scores[query, vector]
        for at in range(0, len(query), 1 << 15):
            part = slice(at, at + (1 << 15))
            score[part] += np.einsum("ij,ij->i", rest[query[part]], x[vector[part]])
        better = (score > least[query]) & (self.rows[query] != rows[vector])
        self._merge(query[better], score[better], self.seen + vector[better])
        self.seen += len(rows)

    def _merge(self, query: np.ndarray, score: np.ndarray, place: np.ndarray) -> None:
        touched = np.unique(query)
        held = np.repeat(touched, self.k)
        query = np.concatenate([held, query])
        score = np.concatenate([self.scores[touched].ravel(), score])
        place = np.concatenate([self.ids[touched].ravel(), place])
        order = np.lexsort((place, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, rank, query = order[rank < self.k], rank[rank < self.k], query[rank < self.k]
        self.scores[query, rank], self.ids[query, rank] = score[order], place[order]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for each row of (vec_id, embedding) that is a query.

    Ties go to the smaller vec_id. A row is never its own match; another row with the same vec_id can be.
    """
    numbers = materialize(vectors.where(is_finite(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.coalesce(is_query, F.lit(False)).alias("asks"),
        whole_numbers(F.col("embedding")).alias("numbers")))
    rows, asking = numbers.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, shards = 1 + asking // QUERY_BLOCK, SHARDS + rows // SHARD
    some = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vector = ["row", "vec_id", "numbers"]
    sides = numbers.where("asks").select(F.lit(0).alias("side"), some(blocks, 1).alias("block"),
                                         every(shards).alias("shard"), *vector).unionByName(
        numbers.select(F.lit(1).alias("side"), every(blocks).alias("block"), some(shards, 2).alias("shard"), *vector))
    dealt = sides.repartition(blocks * shards, "block", "shard").sortWithinPartitions(
        "block", "shard", "side", F.asc_nulls_last("vec_id"), "row")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asked, best, ids = None, [], None, []

        def found() -> Iterator[pa.RecordBatch]:
            if best is not None:
                query, rank = np.nonzero(best.ids >= 0)
                who = pa.concat_arrays(ids).take(pa.array(best.ids[query, rank]))
                asking_ids = pa.concat_arrays([a.column("vec_id") for a in asked]).take(pa.array(query))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(best.rows[query]), asking_ids, who, pa.array(best.scores[query, rank].astype(np.int64))],
                    ["query", "query_id", "vec_id", "score"])

        for part in _stretches(batches):
            place = part.column("block")[0].as_py(), part.column("shard")[0].as_py()
            if place != group:
                yield from found()
                group, asked, best, ids = place, [], None, []
            if part.column("side")[0].as_py() == 0:
                asked.append(part)
            elif asked:
                if best is None:
                    queries = [_matrix(a.column("numbers")) for a in asked]
                    width = max(q.shape[1] for q in queries)
                    best = BestMatches(np.concatenate([a.column("row").to_numpy() for a in asked]),
                                       np.concatenate([_widened(q, width) for q in queries]), k)
                ids.append(part.column("vec_id"))
                x, rows = _matrix(part.column("numbers")), part.column("row").to_numpy()
                at = 0
                while at < len(x):  # few vectors at first, so that there is a score to beat early
                    more = max(1, min(CELLS // len(best.rows), 32 + best.seen))
                    best.add(rows[at:at + more], x[at:at + more])
                    at += more
        yield from found()

    merged = dealt.mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one block, shard and side at a time; a long stretch comes in several parts."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("block", "shard", "side")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def match_report(spark, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding vector."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
