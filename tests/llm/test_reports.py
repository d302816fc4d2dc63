"""What the reports return, column by column, against plain Python over small tables.

All texts, credentials, personal data, vectors and pages here are made up for the tests.
"""

import base64
import hashlib
import os
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellar.llm import (near_texts, near_vectors, packing, personal_data, secrets, source_mix, url_trust,
                        warc_bundles)
from cellar.session import scratch_path

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PLAIN = " ".join(f"word{i}" for i in range(90))
TEXTS = [None, "", " \n\t ", "word", "é \xa0x 🎉 " * 3, PLAIN, PLAIN, PLAIN + " end", PLAIN.replace("word40", "other"),
         "x" * 30_000, 'é password: "hunter22", TOKEN=abc secret = abcde= api_key\' : "Zz.9/+-_"',
         "AKIA" + "Z9" * 9 + " AKIASHORT " + "0a" * 13 + " " + "f" * 23 + "G", "token=token=token=abcdef passwd:\n123456",
         "me@mail.example.org, a.b+c@x.example @none.example q@local 1.2.3.4 1.2.3.4.5 300.1.1.1 0.0.0.255",
         "4111 1111 1111 1111 and 4111-1111-1111-1112 +49 (30) 555-0199 +1 2 +12345678901234567",
         "call +49 30 5550199 now, 5550199 later, or 5550199 " * 3, "a b c d e f g h " * 60]


@pytest.fixture(scope="module")
def folder(spark):
    """Tables of a few rows, with a source and a column that some rows lack."""
    path = scratch_path(spark, "small-tables")
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def check_spans(row, want, kinds, order):
    """Base spans are the expected ones; the report's digest and its list of all spans hold them."""
    listed = [s.split(":") for s in row.spans.split(",") if s]
    text = ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(want, key=order))
    assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest(), (row, text)
    assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(row.spans.split(","))
    for kind in kinds:
        assert row[f"n_{kind}"] == sum(k == kind for k, *_ in want)
    found = [(k, int(a), int(b)) for k, a, b in listed]
    assert found == sorted(found, key=order)


def test_secret_report(spark, folder):
    kinds = ("assign", "access", "hex", "literal")
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    got = by_id(secrets.secret_report(spark, folder))
    for i, text in enumerate(TEXTS):
        text = text or ""
        want = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        check_spans(got[i], want, kinds[:3], lambda s: (s[1], kinds.index(s[0])))


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_report(spark, folder):
    kinds = ("email", "ip", "card", "phone")
    digits = lambda t: re.sub("[^0-9]", "", t)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)}
    got = by_id(personal_data.personal_data_report(spark, folder))
    for i, text in enumerate(TEXTS):
        want = [(k, *m.span()) for k, (p, fits) in patterns.items() for m in re.finditer(p, text or "") if fits(m[0])]
        check_spans(got[i], want, kinds, lambda s: (kinds.index(s[0]), s[1]))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_packing_report(spark, folder):
    original = Tokenizer.from_file(TOKENIZER)
    ids = [[*original.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]
    pieces, places = defaultdict(int), defaultdict(list)
    for r in packing.packing_report(spark, folder).collect():
        mine = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(mine.tobytes()), len(ids[r.doc_id]))
        pieces[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert dict(pieces) == {i: len(x) for i, x in enumerate(ids)}
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1024


def groups(links):
    """Smallest member that links lead to, per item."""
    least = list(range(len(links)))
    for _ in links:
        least = [min(least[j] for j in [i, *mine]) for i, mine in enumerate(links)]
    return least


def test_near_text_report(spark, folder):
    words = [(t or "").encode().split() for t in TEXTS]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
             for i, a in enumerate(sets)]
    got = by_id(near_texts.near_text_report(spark, folder))
    assert [(got[i].class_id, got[i].n_links) for i in range(len(TEXTS))] == list(zip(groups(links), map(len, links)))


def test_near_vector_report(spark, folder):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((60, 16))
    for i in range(20, 30):  # a chain in which only neighbours are near
        x[i] = 3 * np.cos(i / 4) * np.eye(16)[0] + 3 * np.sin(i / 4) * np.eye(16)[1]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = [[j for j in np.flatnonzero(row >= 0.95) if j != i] for i, row in enumerate(unit @ unit.T)]
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").write.parquet(
        f"{folder}/embeddings.parquet")
    got = by_id(near_vectors.near_vector_report(spark, folder), "vec_id")
    assert [tuple(got[i]) for i in range(60)] == [
        (i, len(mine), least, i == least) for i, (mine, least) in enumerate(zip(links, groups(links)))]


def test_mix_report(spark, folder):
    got = by_id(source_mix.mix_report(spark, folder))
    sizes = [len((t or "").encode().split()) for t in TEXTS]
    by_source = defaultdict(int)
    for i, n in enumerate(sizes):
        by_source[got[i].source] += n
    for i, n in enumerate(sizes):
        assert (got[i]["size"], got[i].source_size) == (n, by_source[got[i].source]) and got[i].taken <= 2 * n


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
PAGES = [("http://Example.COM/en/x?y", "same"), ("https://www.example.com/en/", "same"), ("http://a.example.com/en", ""),
         ("http://net/es/#x", None), ("ftp://b.net/fr/1", "é" * 4000), ("http://annet/es/", "<a href='http://b.net/'>"),
         (None, "same"), ("no host", "same"), ("http://", "x"), ("http://c.org?/en/", "y"), ("a://b://c.com/", "")]


def test_page_reports(spark, folder):
    rows = [(i, *p) for i, p in enumerate(PAGES)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4).write.parquet(f"{folder}/pages.parquet")
    judged = by_id(url_trust.url_report(spark, folder), "page_id")
    archived = by_id(warc_bundles.archive_report(spark, folder), "page_id")
    bodies = [(html or "").encode() for _, html in PAGES]
    for i, (url, _) in enumerate(PAGES):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in RULES
                if path.startswith(p) and (host.lower() == h or host.lower().endswith("." + h))]
        _, rule, verdict = max(fits, default=(0, None, judged[i].verdict))
        assert tuple(judged[i])[:5] == (i, host.lower(), path, rule, verdict)
        last = max(j for j, b in enumerate(bodies) if b == bodies[i])
        r = archived[i]
        assert (r.payload_bytes, r.payload_digest) == (
            len(bodies[i]), base64.b32encode(hashlib.sha1(bodies[i]).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last == i else ("revisit", last))


def test_links_from_others_do_not_clear_a_host_that_links_to_blocked_ones(spark):
    links = {"bad.net": [], "ring.org": ["bad.net"]} | {f"good{i}.com": ["ring.org"] for i in range(40)}
    pages = [(i, f"http://{host}/es/", " ".join(f'<a href="http://{to}/">x</a>' for to in targets))
             for i, (host, targets) in enumerate(links.items())]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = url_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.host for r in judged.where("verdict = 'block'").collect()} == {"bad.net", "ring.org"}


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(24).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.col("id").cast("string").alias("html"))
    index = warc_bundles.write_bundles(pages.repartition(24, "page_id"), scratch_path(spark, "bundles"), bundle_bytes=1)
    read = warc_bundles.read_bundles(index).withColumn("task", F.spark_partition_id())
    assert read.select("task").distinct().count() > 5
    assert sorted(int(r.payload) for r in read.collect()) == list(range(24))


# -- very long texts --------------------------------------------------------------------------

def test_long_texts_are_scanned_in_linear_time():
    start = time.process_time()
    assert secrets.scan_text("a=" * 500_000) == []
    named = "".join(f"password{i} = first\n" for i in range(20_000))
    assert len(secrets.scan_text('first = "' + "Zx8kQ2mN" * 20_000 + '"\n' + named)) == 1
    assert time.process_time() - start < 60


def test_repeats_are_found_across_stretches_of_a_long_text(monkeypatch):
    counts = {("label", "", 0): 500, ("label", "", 4): 100, ("step", "4", 4): 90, ("step", "0", 0): 90}
    potentials = personal_data.Potentials(counts)
    text = "call +49 30 5550199 now " + " and ".join(str(n) for n in range(100, 140)) + " or 5550199 again"
    whole = personal_data.scan_text(text, potentials, least_score=0.5)
    monkeypatch.setattr(personal_data, "STRETCH", 10)
    parts = personal_data.scan_text(text, potentials, least_score=0.5)
    kinds = lambda spans: [(s["kind"], text[s["start"]:s["end"]]) for s in spans]
    assert ("phone", "5550199") in kinds(parts) and kinds(parts) == kinds(whole)
