"""Score documents for toxicity by their worst passages.

Words get log-odds of standing in toxic against other labelled documents, with
Dirichlet priors, shrunk to the lower end of their confidence interval so that
rare words count for nothing. A word is counted once per distinct preceding
word: copies of one document then weigh no more than the document itself.

Every whole text is scanned once for its maximal scoring segments: passages
whose words sum to more than any part or extension of them. Under the words of
harmless text the best segment of ``n`` words follows an extreme-value law, so
each segment's score becomes "how many segments this good would harmless text
of this length hold". The significant ones add up, and a logistic curve fitted
on the training documents turns the sum into a probability.

A NULL or empty text has no passages and gets the score of harmless text.
Columns other than the text pass through; an existing column with the output's
name is replaced.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")
# How many passages as strong a harmless text may be expected to hold.
CHANCE = 0.05
# Each harmless word takes this much off a running passage.
DRIFT = 0.05
_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
_SCANNED = pa.struct([("words", pa.int64()), ("passages", _PASSAGES)])
_JUDGED = pa.struct([("score", pa.float64()), ("words", pa.int64()), ("evidence", pa.float64()),
                     ("passages", _PASSAGES)])
SCANNED_TYPE = "struct<words:bigint,passages:array<struct<start:bigint,end:bigint,score:double>>>"
JUDGED_TYPE = ("struct<score:double,words:bigint,evidence:double,"
               "passages:array<struct<start:bigint,end:bigint,score:double>>>")


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores with the extreme-value and logistic parameters behind the final score."""

    scores: dict[str, float]
    decay: float = 1.0       # lambda: how fast high scores get rare in harmless text
    density: float = 0.01    # K: how densely harmless text holds segments
    slope: float = 1.0
    offset: float = -3.0

    def evidence(self, words: int, segments: list[tuple[int, int, float]]) -> float:
        """Sum over significant segments of minus the log of their expected number by chance.

        Significant means expected less than once in ``1 / CHANCE`` harmless texts of that length.
        """
        chance = math.log(max(self.density * max(words, 1), 1e-12))
        above = (self.decay * s - chance for _, _, s in segments)
        return sum(e for e in above if e > -math.log(CHANCE))

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def maximal_segments(places: list[int], scores: list[float], drift: float = DRIFT
                     ) -> list[tuple[int, int, float]]:
    """All maximal scoring segments in linear time, as (first word, last word, score).

    ``places`` are the positions of words with a score of their own; the words
    between them cost ``drift`` each.
    """
    # Each open segment keeps the running total before it and at its end.
    opened: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for place, score in zip(places, scores):
        total -= drift * (place - before - 1)
        left, total, before = total, total + score, place
        if score <= 0:
            continue
        first, right = place, total
        # ``link`` names the nearest earlier segment that starts from a lower total.
        link = len(opened) - 1
        while True:
            while link >= 0 and opened[link][2] >= left:
                link = opened[link][4]
            if link < 0 or opened[link][3] >= right:
                opened.append((first, place, left, right, link))
                break
            first, _, left, _, earlier = opened[link]
            del opened[link:]
            link = earlier
    return [(a, b, right - left) for a, b, left, right, _ in opened]


def _as_dicts(segments: list[tuple[int, int, float]]) -> list[dict]:
    return [dict(zip(("start", "end", "score"), s)) for s in segments]


def scan_words(text: str, scores: dict[str, float]) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and the maximal segments in word positions."""
    words = _WORD.findall(text.lower())
    places = [i for i, w in enumerate(words) if w in scores]
    return len(words), maximal_segments(places, [scores[words[i]] for i in places])


def _word_scores(train: DataFrame, prior: float, z: float, least_effect: float
                 ) -> tuple[dict[str, float], float]:
    """Scored words, with the rate at which the scores of harmless passages thin out."""
    words = F.array_remove(F.split(F.lower("text"), r"[\P{L}]+"), "")
    pairs = (train.select("toxic", words.alias("words"))
             .select("toxic", F.explode(F.arrays_zip(
                 F.col("words").alias("word"),
                 F.concat(F.array(F.lit("")), "words").alias("before"))).alias("pair"))
             .select("toxic", "pair.word", "pair.before").where("word is not null").distinct())
    counts = pairs.groupBy("word").agg(
        F.sum(F.col("toxic")).cast("double").alias("a"),
        F.sum(1 - F.col("toxic")).cast("double").alias("b"))
    totals = counts.agg(F.sum("a"), F.sum("b")).first()
    na, nb = (float(x or 0) + 1 for x in totals)
    odds = F.log((F.col("a") + prior) / na) - F.log((F.col("b") + prior) / nb)
    error = F.sqrt(1 / (F.col("a") + prior) + 1 / (F.col("b") + prior))
    sure = F.signum(odds) * F.greatest(F.abs(odds) - z * error, F.lit(0.0))
    kept = counts.select("word", sure.alias("s"), "b").where(F.abs("s") >= least_effect).collect()
    scores = {r.word: r.s for r in kept}
    # The decay solves: harmless text's mean of exp(decay * score) is one.
    s = np.array([-DRIFT] + [r.s for r in kept])
    p = np.array([0.0] + [r.b / nb for r in kept])
    p[0] = max(0.0, 1 - p.sum())
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (p * np.exp(np.minimum(middle * s, 700))).sum() < 1 else (low, middle)
    return scores, min(low, 3.0)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with smoothed targets so that clean splits converge."""
    ones, zeros = y.sum(), len(y) - y.sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    design, w = np.column_stack([x, np.ones_like(x)]), np.array([0.5, -2.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - target) + 1e-3 * w
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w = w - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 1e-3), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = 20_000, prior: float = 0.5,
        z: float = 2.2, least_effect: float = 0.7) -> ToxicityModel:
    """Learn from about ``train_rows`` labelled documents, picked by a hash of their id.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; other
    values are left out, and of repeated labels the highest counts). The bound
    keeps the picked labels small enough to broadcast and the learned word list
    small enough to ship to every task.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    share = min(1.0, train_rows / max(1, usable.count()))
    picked = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    train = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
             .where(F.col("text").isNotNull()).dropDuplicates(["text"]))
    scores, decay = _word_scores(train, prior, z, least_effect)

    @F.arrow_udf(SCANNED_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        found = (scan_words(t, scores) for t in texts.to_pylist())
        return pa.array([{"words": n, "passages": _as_dicts(s)} for n, s in found], _SCANNED)

    rows = train.select("toxic", scan("text").alias("s")).collect()
    if not {0, 1} <= {r.toxic for r in rows}:
        return ToxicityModel(scores, decay)
    # Density: segments above a middling score per harmless word, scaled back to score zero.
    floor = 1.0
    chance = sum(x.score >= floor for r in rows if not r.toxic for x in r.s.passages)
    harmless_words = sum(r.s.words for r in rows if not r.toxic)
    density = (chance + 0.5) / max(1, harmless_words) * math.exp(decay * floor)
    model = ToxicityModel(scores, decay, density)
    x = np.array([model.evidence(r.s.words, [tuple(s) for s in r.s.passages]) for r in rows])
    slope, offset = _logistic(np.minimum(x, 50.0), np.array([r.toxic for r in rows], float))
    return ToxicityModel(scores, decay, density, slope, offset)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column: score, words, evidence and the significant passages.

    Passages are in word positions, last word included.
    """
    @F.arrow_udf(JUDGED_TYPE)
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            words, segments = scan_words(t or "", model.scores)
            worth = [s for s in segments if model.evidence(words, [s]) > 0]
            evidence = min(model.evidence(words, worth), 50.0)
            out.append({"score": model.probability(evidence), "words": words, "evidence": evidence,
                        "passages": _as_dicts(worth)})
        return pa.array(out, _JUDGED)

    return docs.withColumn(into, judge(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(spark, source_dir: str) -> DataFrame:
    """Per document: its toxicity score and verdict, from a model that saw two thirds of the labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    value = F.col("toxicity.score")
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), value.alias("score"),
        (value >= 0.7).cast("int").alias("predicted"), F.size("toxicity.passages").alias("n_passages"))
