"""Runs of repeating words against a search that tries every period. All texts are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from cellar.llm import periodic_runs

REPORT = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]


def brute_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i - start + period
            shorter = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if i > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def brute_report(doc_id, text):
    words = (text or "").encode().split()
    runs = brute_runs(words)
    inside = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    digest = lambda b: hashlib.sha256(b).hexdigest()
    return (doc_id, len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
            digest("".join("%d,%d,%d\n" % r for r in runs).encode()),
            digest(b" ".join(w for i, w in enumerate(words) if i not in inside)))


def made_up_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        while rng.random() < 0.8:
            cycle = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 8))]
            words += cycle * rng.choice([1, 1, 2, 4, 5, 9]) + cycle[:rng.randint(0, 2)]
        yield " ".join(words)


def test_report_matches_brute_force(spark):
    texts = [None, "", " \n\t ", "word", "a a a a a", "a a a a a a", "\xa0é 🎉 " * 5, "a\x0bb\x0c" * 4,
             "x y " * 3000 + "end", "a b a b a b a b c a b a b a b a b", *made_up_texts(2, 150)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, periodic string")
    got = periodic_runs.run_report(docs.union(docs.limit(1))).select(*REPORT).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [brute_report(0, None)] + [
        brute_report(i, t) for i, t in enumerate(texts)]
    assert periodic_runs.run_report(docs.where("false")).count() == 0


def test_texts_searched_together_stay_apart(monkeypatch):
    texts = ["a b a b", "a b a b", *made_up_texts(3, 60)]
    together = periodic_runs._search(pa.array(texts)).to_pylist()
    monkeypatch.setattr(periodic_runs, "STRETCH", 1)
    assert together == periodic_runs._search(pa.array(texts)).to_pylist()
    assert not together[0]["runs"]


def test_successors_match_a_plain_search():
    rng = np.random.default_rng(4)
    values = rng.permutation(300)
    low = rng.integers(0, 300, 500)
    high = np.minimum(300, low + rng.integers(0, 40, 500))
    least = rng.integers(0, 300, 500)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert periodic_runs.WaveletMatrix(values).successor(low, high, least).tolist() == want
