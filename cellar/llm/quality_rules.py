"""Keep or reject documents by weak supervision over simple quality rules.

Each rule looks at one measure of a text and votes for good, votes for bad, or
abstains. No rule is trusted as such: expectation maximisation over the votes
of the whole corpus estimates how often each rule votes which way on good and
on bad documents, and a document is kept when its posterior probability of
being good is high enough. Two hard limits (too few words, mostly repeated
phrases) reject regardless of the votes.

Everything is a Spark SQL expression. The estimation reads only the number of
documents per combination of votes, of which there are at most ``3 ** rules``.

A NULL text has no words and fails the word limit.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.spans import SPACE
from cellar.session import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Rule name: (measure, vote good up to this value, vote bad from this value).
RULES = {
    "symbols_per_word": (lambda: F.col("n_symbols") / F.col("n_words"), 0.05, 0.1),
    "symbols_per_character": (lambda: F.col("n_symbols") / F.col("word_chars"), 0.01, 0.02),
    "repeated_phrases": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.2, 0.3),
    "repeated_lines": (lambda: F.col("n_dup_lines") / F.col("n_words"), 0.005, 0.02),
    "few_words": (lambda: F.lit(1.0) / F.col("n_words"), 1 / 60, 1 / 40),
    "few_characters": (lambda: F.lit(1.0) / F.col("word_chars"), 1 / 300, 1 / 150),
}

# Where estimation starts: how often a cast vote is "bad" on bad and on good documents.
# A rule sees one kind of fault, so even bad documents get most votes for good.
BAD_VOTES_START = {0: 0.4, 1: 0.02}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts in ``MEASURES`` taken over each whole text.

    ``n_repeat_words`` counts the words inside any three-word window that
    occurs twice or more in the same text. Existing columns with these names
    are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words, windows = F.col("__words"), F.col("__windows")
    n = F.size(words)
    with_words = docs.withColumn("__words", F.array_remove(F.split(body, SPACE), ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    with_windows = with_words.withColumns({
        "__windows": F.transform(
            F.slice(words, 1, F.greatest(n - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2])),
        "__lines": lines,
    })
    # Equal windows stand next to each other once sorted; each pair marks both positions.
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    with_order = with_windows.withColumn("__ordered", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), ordered))
    ordered = F.col("__ordered")
    twice = F.flatten(F.zip_with(
        ordered, F.slice(ordered, 2, F.size(windows)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(
            F.array().cast("array<int>"))))
    inside = F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2))))
    return with_order.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.when(ordered.isNull(), 0).otherwise(F.size(inside)).cast("long"),
    }).drop("__words", "__windows", "__lines", "__ordered")


def votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 to abstain; a text without words gets no good vote."""
    return {
        name: F.when(F.col("n_words") == 0, -1).when(value() <= good, 1).when(value() >= bad, -1)
        .otherwise(0)
        for name, (value, good, bad) in RULES.items()
    }


def _posterior(model: dict) -> Column:
    """Probability of good given the vote columns, under the estimated vote rates."""
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for name in RULES:
        vote = F.col(name)
        step = F.lit(0.0)
        for v in (-1, 1):
            step = F.when(vote == v, math.log(model[name, v, 1] / model[name, v, 0])).otherwise(step)
        odds = odds + step
    return 1 / (1 + F.exp(-odds))


def estimate(voted: DataFrame, most_rounds: int = 25, change: float = 1e-4) -> dict:
    """How often each rule votes which way on good and bad documents, by EM.

    Abstaining says nothing about quality, so only cast votes are modelled. A
    few imagined documents that agree with the start keep every rate off 0 and 1.
    """
    patterns = materialize(voted.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")))
    start = {(name, v, c): BAD_VOTES_START[c] if v == -1 else 1 - BAD_VOTES_START[c]
             for name in RULES for v in (-1, 1) for c in (0, 1)}
    model = {"good": 0.8, **start}
    for _ in range(most_rounds):
        weight = {1: F.col("n") * F.col("p"), 0: F.col("n") * (1 - F.col("p"))}
        sums = patterns.withColumn("p", _posterior(model)).agg(
            F.sum("n").alias("all"), F.sum(weight[1]).alias("good"),
            *[F.sum(F.when(F.col(name) == v, weight[c]).otherwise(0.0)).alias(f"{name}_{v}_{c}")
              for name in RULES for v in (-1, 1) for c in (0, 1)]).first()
        if not sums["all"]:
            return model
        new = {"good": (sums["good"] + 8) / (sums["all"] + 10)}
        for name, v, c in start:
            cast = sums[f"{name}_-1_{c}"] + sums[f"{name}_1_{c}"]
            new[name, v, c] = (sums[f"{name}_{v}_{c}"] + 10 * start[name, v, c]) / (cast + 10)
        moved = max(abs(new[k] - model[k]) for k in new)
        model = new
        if moved < change:
            break
    return model


def judge(docs: DataFrame, text: str = "text", least_words: int = 50,
          most_repeated: int = 50, least_quality: float = 0.5) -> DataFrame:
    """``docs`` without the text, with its measures, ``base_failed``, ``quality`` and ``kept``.

    ``most_repeated`` is the percentage of words in repeated phrases above
    which a document fails whatever the rules say.
    """
    measured = materialize(measure(docs, text).drop(text)).withColumns(votes())
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    quality = _posterior(estimate(measured))
    return (measured.withColumn("base_failed", failed).withColumn("quality", quality)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality))
            .drop(*RULES))


def rate(docs: DataFrame, text: str = "text", into: str = "rating") -> DataFrame:
    """``docs`` with a struct of each text's ``quality`` and ``n_words``.

    Quality is the probability of being good, to three places so that reruns agree. The
    documents are written once together with their votes, so no text is measured twice.
    An existing column named ``into`` is replaced; all others stay as they are. A text
    without words gets a low quality, a NULL text too.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into])
    measured = measure(docs.select(kept.alias("__doc"), F.col(text).alias("__text")), "__text")
    voted = materialize(measured.withColumns(votes()).select("__doc", "n_words", *RULES))
    quality = F.round(_posterior(estimate(voted)), 3)
    return voted.select("__doc.*", F.struct(quality.alias("quality"), "n_words").alias(into))


def quality_report(spark, source_dir: str) -> DataFrame:
    """Per document: its measures, whether a hard limit rejects it, and the verdict."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", *MEASURES, "base_failed", "kept", "quality")
