"""Clusters and best matches of vectors against plain loops over whole numbers. All vectors are made up."""

import hashlib
import math

import numpy as np
import pytest

from cellar.llm import centroids, top_matches
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, cluster string, score int"


def made_up_vectors(spark, width, count=260):
    """Vectors with copies, ties, repeated ids and odd rows."""
    rng = np.random.default_rng(width)
    x = rng.standard_normal((count, width)).astype(np.float32) * 0.2
    x[count // 3:count // 2] = x[0]  # one very common vector
    x[-20:] = x[1:21]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (1000, None), (1050, [math.nan] * width), (1100, [math.inf] + [0.1] * (width - 1)), (1150, [None] * width),
        (1200, [0.0] * width), (1250, [0.5] * (width - 1)), (1300, []), (50, x[5].tolist()), (None, x[6].tolist())]
    return rows, spark.createDataFrame([(*r, "mine", -1) for r in rows], VECTORS)


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def brute_clusters(rows, k, rounds, width):
    kept = [(i, whole(v)) for i, v in rows if v is not None and len(v) == width and whole(v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    start = sorted(kept, key=lambda r: (r[0] is None, r[0] is not None and digest(f"2:{r[0]}"), r[1]))[:k]
    middle = [v for _, v in start]
    near = lambda v: min(range(len(middle)), key=lambda c: (squared(v, middle[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v), []).append(v)
        middle = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else middle[c]
                  for c in range(len(middle))]
    placed = [(i, near(v), squared(v, middle[near(v)])) for i, v in kept]
    total = sum(d for *_, d in placed)
    return [(i, c, d, sum(e for _, b, e in placed if b == c), total, digest(",".join(map(str, middle[c]))))
            for i, c, d in placed]


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("k", [7, 400])
def test_clusters_match_brute_force(spark, k):
    rows, vectors = made_up_vectors(spark, 8)
    got = centroids.cluster_vectors(vectors.repartition(3), clusters=k, rounds=3, components=8)
    assert in_order(got.collect()) == in_order(brute_clusters(rows, k, 3, 8))
    assert centroids.cluster_vectors(vectors.where("false")).count() == 0


def test_equal_distance_favours_the_smaller_number():
    middle = np.array([[4, 0], [0, 0], [4, 0], [2, 2]])
    assert centroids.nearest(np.array([[2, 0], [4, 0], [0, 1], [1, 1]]), *centroids.bisectors(middle)).tolist() == [0, 0, 1, 1]


def brute_matches(rows, k):
    kept = [(i, whole(v)) for i, v in rows if whole(v) is not None]
    for n, (asking, q) in enumerate(kept):
        if asking is not None and asking % 50 == 0:
            others = [(-sum(a * b for a, b in zip(q, v)), i is None, i or 0, i) for m, (i, v) in enumerate(kept) if m != n]
            for rank, (score, _, _, found) in enumerate(sorted(others)[:k], 1):
                yield asking, rank, found, -score


@pytest.mark.parametrize("block, shards, cells", [(1 << 14, 32, 1 << 21), (3, 2, 100)])
def test_matches_equal_brute_force(spark, monkeypatch, block, shards, cells):
    for name, value in (("QUERY_BLOCK", block), ("SHARDS", shards), ("CELLS", cells)):
        monkeypatch.setattr(top_matches, name, value)
    rows, vectors = made_up_vectors(spark, 8)
    got = top_matches.top_matches(vectors.repartition(3), F.col("vec_id") % 50 == 0)
    assert in_order(got.collect()) == in_order(brute_matches(rows, 5))


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(50, [1.0, -2.0]), (7, [-1.0])], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 50 == 0
    assert list(map(tuple, top_matches.top_matches(two, asks).collect())) == [(50, 1, 7, -65536)]
    assert top_matches.top_matches(two.where("vec_id = 50"), asks).count() == 0
    assert top_matches.top_matches(two.where("false"), asks).count() == 0
