"""Find personal data in text: fixed patterns, then a skip-chain random field.

Four patterns always report: e-mail addresses, IP addresses, card numbers that
pass the Luhn test, and international phone numbers. A conditional random
field then labels the remaining words that hold a digit or an at sign. Its
potentials come from word shapes, the word before, and neighbouring labels;
skip edges join repeated or similar words anywhere in the document, and loopy
message passing spreads what the patterns found along them. So a phone number
written out once is also found where only its local part is repeated.

The potentials are learned from the corpus itself, with the patterns' matches
as labels, on a bounded sample of documents (``sample_rows``).

A NULL text has no spans. Columns other than the text pass through untouched;
an existing column with the output's name is replaced.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.spans import Covered, base_spans, count_of, joined

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,base:boolean,score:double>>"

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats: the next character can never continue an earlier choice.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# A whole word that holds a digit or an at sign.
_CANDIDATE = re.compile(
    r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_EDGES = "\"'`.,;:!?#*$%&|<>[]{}=/\\"
_MARK = -30.0
# Words labelled together; longer texts are read in several stretches, which bounds the memory.
STRETCH = 1 << 14


def passes_luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, by kind as listed, then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text)
              if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


class Word:
    """A word that may be part of personal data, with what the field looks at."""

    __slots__ = ("start", "end", "shape", "before", "twin", "label", "number")

    def __init__(self, text: str, start: int, end: int, number: int):
        body = text[start:end]
        core = body.strip(_EDGES)
        self.start = start + body.find(core) if core else start
        self.end = self.start + len(core)
        self.number = number
        digits = _NOT_DIGIT.sub("", core)
        self.shape = re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 20)),
                            re.sub(r"[^\W\d_]+", "a", core[:40].replace("0", "1")))[:16]
        if 13 <= len(digits) <= 19:
            self.shape += "+" if passes_luhn(digits) else "-"
        head = text[max(0, start - 40):start].split()
        self.before = head[-1].strip(_EDGES).lower()[:20] if head else ""
        # Words with the same twin key refer to the same thing.
        self.twin = core.split("@")[0].lower() if "@" in core else digits[-7:]
        self.label = 0


def candidate_words(text: str, spans: list[tuple[str, int, int]]) -> Iterator[list[Word]]:
    """The words the field labels, a stretch at a time; those inside a pattern's span carry its label."""
    by_label = {k: Covered((a, b) for kind, a, b in spans if kind == k) for k in KINDS}
    words, number, end = [], 0, -3
    for m in _CANDIDATE.finditer(text):
        number += m.start() - end > 2
        words.append(w := Word(text, *m.span(), number))
        end = w.end
        w.label = next((i for i, k in enumerate(KINDS, 1) if by_label[k].touches(w.start, w.end)), 0)
        if len(words) == STRETCH:
            yield words
            words = []
    yield words


class Potentials:
    """Log potentials of the field, from counts of features under each label."""

    def __init__(self, counts: dict[tuple[str, str, int], int]):
        k, by = len(LABELS), defaultdict(lambda: np.zeros(len(LABELS)))
        for (family, value, label), n in counts.items():
            by[family, value][label] += n
        self.prior = by["label", ""] + np.array([10.0] + [0.1] * (k - 1))
        total = self.prior / self.prior.sum()
        # Each feature adds how much it changes the odds of the labels.
        self.features = {key: np.log((n + total) / (n.sum() + 1) / total)
                         for key, n in by.items() if key[0] in ("shape", "before")}
        steps = np.array([by["step", str(i)] for i in range(k)]) + 0.5
        self.step = np.log(steps / steps.sum(0) / (steps.sum(1, keepdims=True) / steps.sum()))
        self.base = np.log(total)
        self.skip = np.eye(k) * 2.0

    def of(self, word: Word) -> np.ndarray:
        if word.label:
            return np.where(np.arange(len(LABELS)) == word.label, 0.0, _MARK)
        shape, before = self.features.get(("shape", word.shape)), self.features.get(("before", word.before))
        out = self.base.copy()
        if shape is not None:
            out += shape
        if before is not None:
            out += 0.5 * before
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def label_marginals(words: list[Word], potentials: Potentials, told: dict[str, np.ndarray] | None = None,
                    rounds: int = 10) -> np.ndarray:
    """Each word's label probabilities by loopy message passing over chain and skip edges.

    ``told`` carries what earlier stretches of the text found to be personal data over
    to its repeats in this stretch, and takes up what this one finds.
    """
    told = {} if told is None else told
    nodes = np.array([potentials.of(w) for w in words])
    ends, tables, last = [], [], {}
    for i, w in enumerate(words):
        if w.twin in told and w.twin not in last:
            nodes[i] += _log_sum(told[w.twin][:, None] + potentials.skip, 0)
        if i and words[i - 1].number == w.number:
            ends.append((i - 1, i))
            tables.append(potentials.step)
        if len(w.twin) >= 3:
            if w.twin in last:
                ends.append((last[w.twin], i))
                tables.append(potentials.skip)
            last[w.twin] = i
    if ends:
        one, two = np.array(ends).T
        source, target = np.concatenate([one, two]), np.concatenate([two, one])
        table = np.concatenate([np.array(tables), np.array(tables).transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(one)) + len(one), np.arange(len(one))])
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(rounds):
            beliefs = nodes.copy()
            np.add.at(beliefs, target, messages)
            sent = _log_sum((beliefs[source] - messages[back])[:, :, None] + table, 1)
            messages = 0.5 * messages + 0.5 * (sent - _log_sum(sent, 1)[:, None])
        nodes = nodes.copy()
        np.add.at(nodes, target, messages)
    marginals = nodes - _log_sum(nodes, 1)[:, None]
    if len(words) == STRETCH:  # the text goes on
        told.update((twin, marginals[i]) for twin, i in last.items() if marginals[i].argmax())
    return np.exp(marginals)


def scan_text(text: str | None, potentials: Potentials, least_score: float = 0.9) -> list[dict]:
    """All spans of one text, by kind as listed, then start."""
    if not text:
        return []
    spans = pattern_spans(text)
    found = [(k, a, b, True, 1.0) for k, a, b in spans]
    covered, run, told = Covered((a, b) for _, a, b in spans), None, {}
    for words in candidate_words(text, spans):
        # In a text of one stretch, words that all have labels need no look.
        if not told and len(words) < STRETCH and all(w.label for w in words):
            continue
        for w, p in zip(words, label_marginals(words, potentials, told)):
            label = int(p.argmax())
            fits = (not w.label and label and p[label] >= least_score and w.start < w.end
                    and not covered.touches(w.start, w.end))
            if fits and run and run[0] == LABELS[label] and run[5] == w.number:
                run = (run[0], run[1], w.end, False, min(run[4], float(p[label])), w.number)
                found[-1] = run[:5]
            elif fits:
                run = (LABELS[label], w.start, w.end, False, float(p[label]), w.number)
                found.append(run[:5])
            else:
                run = None
    found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [dict(zip(("kind", "start", "end", "base", "score"), s)) for s in found]


def learn_potentials(docs: DataFrame, text: str = "text", sample_rows: int = 20_000,
                     least_count: int = 5) -> Potentials:
    """Count features and labels over about ``sample_rows`` documents, picked by a hash of the text.

    What returns to the driver is one row per shape, preceding word and label
    seen at least ``least_count`` times in that bounded sample.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select(F.col(text).alias("text")).where(
        F.pmod(F.xxhash64(text), F.lit(1_000_003)) < F.lit(int(share * 1_000_003)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for t in batch.column(0).to_pylist():
                before = None
                for w in chain.from_iterable(candidate_words(t, pattern_spans(t)) if t else ()):
                    counts["label", "", w.label] += 1
                    counts["shape", w.shape, w.label] += 1
                    counts["before", w.before, w.label] += 1
                    if before and before.number == w.number:
                        counts["step", str(before.label), w.label] += 1
                    before = w
            family, value, label = zip(*counts) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(family, pa.string()), pa.array(value, pa.string()),
                 pa.array(label, pa.int32()), pa.array(list(counts.values()), pa.int64())],
                ["family", "value", "label", "n"])

    rows = (sample.mapInArrow(count, "family string, value string, label int, n long")
            .groupBy("family", "value", "label").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count).collect())
    return Potentials({(r.family, r.value, r.label): r.n for r in rows})


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data",
                       sample_rows: int = 20_000, least_score: float = 0.9) -> DataFrame:
    """``docs`` with an array column of the personal-data spans of every whole text."""
    potentials = learn_potentials(docs, text, sample_rows)
    struct = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                 ("base", pa.bool_()), ("score", pa.float64())]))

    @F.arrow_udf(SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t, potentials, least_score) for t in texts.to_pylist()], struct)

    return docs.withColumn(into, scan(F.col(text)))


def personal_data_report(spark, source_dir: str) -> DataFrame:
    """Per document: counts of each fixed pattern, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("personal_data")
    return find_personal_data(docs).select(
        "doc_id", *[count_of(spans, k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(base_spans(spans)), 256).alias("base_sha256"),
        joined(spans).alias("spans"))
