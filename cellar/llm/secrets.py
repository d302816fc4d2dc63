"""Find credentials in text: fixed patterns, then assignment-aware lexing.

Three patterns always report: a value assigned to a password-like name, an
access key id, and a long run of hex digits. Beyond them, the scanner lexes
``name = literal``, ``name: literal`` and ``"name": "literal"`` pairs as they
stand in source and configuration files, remembers what each name was bound
to, follows names used as values (``key = "..."`` then ``password = key``),
and scores every literal by how sensitive the names are that it reaches and
by how random it looks.

A NULL text has no spans. Columns other than the text pass through untouched;
an existing column with the output's name is replaced.
"""

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.spans import Covered, base_spans, count_of, joined

KINDS = ("assign", "access", "hex", "literal")
SPANS_TYPE = ("array<struct<kind:string,start:bigint,end:bigint,base:boolean,"
              "name:string,score:double>>")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Lexing of name-literal pairs around an assignment sign.
_SIGN = re.compile(r":=|=>|[=:]")
_NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-.")
_QUOTED = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`""")
# An equals sign can only pad the end of a bare value; elsewhere it assigns.
_BARE = re.compile(r"\$?\{?([A-Za-z0-9+/_.~-]++={0,2}+)\}?")
_JOIN = re.compile(r"[ \t]*\+?[ \t]*(?=[\"'])")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|dummy|your|todo|none|null|(.)\1{5}")

# How strongly a part of a target name says that its value is a credential.
SENSITIVE_NAMES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0,
    "token": 0.9, "apikey": 0.9, "credential": 0.9, "credentials": 0.9, "auth": 0.7,
    "bearer": 0.7, "signature": 0.5, "private": 0.5, "access": 0.4, "key": 0.5, "api": 0.4,
    "salt": 0.4, "session": 0.3, "cookie": 0.3,
}


def name_score(name: str) -> float:
    """0 to 1: how likely a variable called ``name`` holds a credential."""
    return min(1.0, sum(SENSITIVE_NAMES.get(p.lower(), 0.0) for p in set(_NAME_PARTS.findall(name))))


def literal_score(value: str) -> float:
    """0 to 1: how much ``value`` looks like a random credential and not like a word."""
    n = len(value)
    if n < 8 or " " in value or _PLACEHOLDER.search(value):
        return 0.0
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    classes = sum((any(c.islower() for c in value), any(c.isupper() for c in value),
                   any(c.isdigit() for c in value), any(not c.isalnum() for c in value)))
    if classes < 2 or not any(c.isdigit() for c in value):
        return 0.0
    return min(1.0, entropy / min(4.0, math.log2(n)) * (0.7 + 0.1 * classes))


def _name_before(text: str, sign: int, floor: int) -> str:
    """The name that ends just before an assignment sign; empty if there is none."""
    i = sign
    while i > floor and text[i - 1] in " \t":
        i -= 1
    if i > floor and text[i - 1] in "\"'":
        i -= 1
    end = i
    while i > floor and text[i - 1] in _NAME_CHARS:
        i -= 1
    return text[i:end].strip("-.")


class Literal:
    """A value in the text, in one piece or joined from several, and the most sensitive name that it reaches."""

    __slots__ = ("parts", "sensitive", "name")

    def __init__(self, parts: list[tuple[int, int]]):
        self.parts, self.sensitive, self.name = parts, 0.0, ""


def assigned_literals(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, score) of literals bound to sensitive names, directly or through others."""
    bound: dict[str, Literal] = {}
    literals: list[Literal] = []
    floor = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < floor:
            continue
        name = _name_before(text, sign.start(), floor)
        at = sign.end()
        while at < len(text) and text[at] in " \t":
            at += 1
        parts, bare, value = [], None, _QUOTED.match(text, at)
        while value:
            parts.append(value.span(value.lastindex))
            floor = value.end()
            more = _JOIN.match(text, floor)
            value = _QUOTED.match(text, more.end()) if more else None
        if not parts and (bare := _BARE.match(text, at)):
            parts = [bare.span(1)]
        if not name or not parts:
            continue
        # A name that was bound before stands for its literal.
        literal = bound.get(bare[1]) if bare else None
        if literal is None:
            literal = Literal(parts)
            literals.append(literal)
        bound[name] = literal
        sensitive = name_score(name)
        if sensitive > literal.sensitive:
            literal.sensitive, literal.name = sensitive, name
    found = []
    for literal in literals:  # each is read once, however many names it has
        if literal.sensitive:
            score = literal.sensitive * literal_score("".join(text[a:b] for a, b in literal.parts))
            found += [(a, b, literal.name, score) for a, b in literal.parts if score]
    return found


def _quoted_value(text: str, found: re.Match) -> tuple[int, int] | None:
    """All of the quoted value that an assignment pattern found the start of."""
    value = _QUOTED.match(text, found.start(1) - 1)
    return value.span(value.lastindex) if value else None


def scan_text(text: str | None, least_score: float = 0.4) -> list[dict]:
    """Every credential span of one text, by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    found = []
    signs = "=" in text or ":" in text
    assigned = [m for m in _ASSIGN.finditer(text) if len(m[1]) >= 6] if signs else []
    found += [("assign", *m.span(), True, None, 1.0) for m in assigned]
    found += [("access", *m.span(), True, None, 1.0)
              for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span(), True, None, 1.0) for m in _HEX.finditer(text)]
    if signs:
        # A password may hold characters that end its pattern; what follows up to the quote belongs to it.
        covered = Covered((a, b) for _, a, b, *_ in found)
        found += [("literal", *value, False, _name_before(text, _SIGN.search(text, m.start()).start(), 0), 1.0)
                  for m in assigned if (value := _quoted_value(text, m)) and not covered.holds(*value)]
        covered = Covered((a, b) for _, a, b, *_ in found)
        found += [("literal", a, b, False, name, score)
                  for a, b, name, score in assigned_literals(text)
                  if score >= least_score and not covered.holds(a, b)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "base", "name", "score"), s)) for s in found]


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets",
                 least_score: float = 0.4) -> DataFrame:
    """``docs`` with an array column of the credential spans of every whole text."""
    struct = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                 ("base", pa.bool_()), ("name", pa.string()),
                                 ("score", pa.float64())]))

    @F.arrow_udf(SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t, least_score) for t in texts.to_pylist()], struct)

    return docs.withColumn(into, scan(F.col(text)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark.

    ``spans`` must be sorted by start, as ``find_secrets`` returns them.
    """
    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, marks in zip(texts.to_pylist(), found.to_pylist()):
            pieces, at = [], 0
            for span in marks or ():
                if span["start"] >= at:
                    pieces += [t[at:span["start"]], mark]
                at = max(at, span["end"])
            out.append(t if not pieces else "".join([*pieces, t[at:]]))
        return pa.array(out, pa.string())

    return masked(text, spans)


def secret_report(spark, source_dir: str) -> DataFrame:
    """Per document: counts of each fixed pattern, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    spans = F.col("secrets")
    return found.select(
        "doc_id",
        count_of(spans, "assign").alias("n_assign"),
        count_of(spans, "access").alias("n_access"),
        count_of(spans, "hex").alias("n_hex"),
        F.sha2(joined(base_spans(spans)), 256).alias("base_sha256"),
        joined(spans).alias("spans"))
