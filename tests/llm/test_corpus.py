"""Corpus operators against brute force, round trips and held-out labels.

All texts, credentials, personal data and web pages here are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellar.llm import (near_texts, near_vectors, packing, personal_data, quality_rules, secrets,
                        source_mix, toxicity, url_trust, warc_bundles)
from cellar.session import materialize, scratch_path
from conftest import data_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")

ODD_TEXTS = [None, "", " \n\t ", "word", "word", "É \xa0x 🎉 " * 3, "a b c d e f g h " * 400, "x" * 60_000]


def documents(spark, texts, **extra):
    """Rows with odd neighbours: a NULL source and columns named like the operators' own."""
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "en", len(t or ""), -1, "mine")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, n_chars long, size long, secrets string")


# -- secrets --------------------------------------------------------------------------

def test_secret_patterns_and_bound_names():
    text = 'key1 = "Zx8kQ2mNp4Rt7Yw1"\npassword = key1\napi_key: abcdef123\nAKIA' + "B2" * 8 + ' note = "hello there"'
    found = {(s["kind"], text[s["start"]:s["end"]]) for s in secrets.scan_text(text)}
    assert found == {("literal", "Zx8kQ2mNp4Rt7Yw1"), ("assign", "api_key: abcdef123"),
                     ("access", "AKIA" + "B2" * 8)}


def test_secret_patterns_need_their_length():
    assert secrets.scan_text("token = abc AKIA123 " + "a" * 23) == []


def test_redaction_joins_overlaps(spark):
    token = "0123456789abcdef" * 2
    found = secrets.find_secrets(documents(spark, [f'é token = "{token}" end', None, "clean"]), into="found")
    out = [r[0] for r in found.orderBy("doc_id").select(secrets.redact(F.col("text"), F.col("found"))).collect()]
    assert out == ['é [secret]" end', None, "clean"]


@pytest.mark.parametrize("line", [
    'password = "Tr0ub4dor&3Zx9kQ"', "dbpassword: 'correct horse battery'", '"api_key": "abcdef!x"'])
def test_redaction_masks_all_of_a_quoted_credential(spark, line):
    found = secrets.find_secrets(documents(spark, [line + ' note = "kept"']), into="found")
    out = found.select(secrets.redact(F.col("text"), F.col("found"))).first()[0]
    assert re.fullmatch(r"""["db]*\[secret\]["'] note = "kept\"""", out), out


# -- personal data -----------------------------------------------------------------------

def test_personal_patterns():
    text = "me.x@mail.example.org, 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111111111111112 +49 (30) 555-0199"
    found = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "me.x@mail.example.org"), ("ip", "10.0.0.25"), ("phone", "+49 (30) 555-0199")]
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_repeated_number_gets_its_label():
    counts = {("label", "", 0): 500, ("label", "", 4): 100, ("step", "4", 4): 90, ("step", "0", 0): 90}
    text = "call +49 30 5550199 now, or later 5550199 again, not 77"
    spans = personal_data.scan_text(text, personal_data.Potentials(counts), least_score=0.5)
    assert ("phone", "5550199", False) in {(s["kind"], text[s["start"]:s["end"]], s["base"]) for s in spans}
    assert not any(text[s["start"]:s["end"]] == "77" for s in spans)


# -- quality -----------------------------------------------------------------------------

def brute_measures(text):
    words, places = re.findall(r"[^\x20\x09-\x0D]+", text or ""), defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    inside = {j for p in places.values() if len(p) > 1 for i in p for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_measures_match_brute_force(spark):
    random.seed(3)
    texts = ODD_TEXTS + [" ".join(random.choices(["a", "b", "c#", "\n", "d|", "é"], k=60)) for _ in range(40)]
    for r in quality_rules.measure(documents(spark, texts)).collect():
        assert tuple(r[c] for c in quality_rules.MEASURES) == brute_measures(r.text)


def test_quality_agrees_with_labels(spark, sf001):
    got = quality_rules.quality_report(spark, sf001).where("not base_failed").drop("quality")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    right = got.join(labels, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


# -- near duplicates ------------------------------------------------------------------------

def shingle_set(text):
    words = (text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_text_links_match_brute_force(spark):
    random.seed(5)
    base = [[f"w{random.randrange(10_000)}" for _ in range(120)] for _ in range(6)]
    texts = list(ODD_TEXTS)
    for words in base:
        for changes in (0, 0, 1, 2, 3, 30):
            copy = list(words)
            for _ in range(changes):
                copy[random.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    want = Counter({i: 0 for i in range(len(texts))})
    for i, a in enumerate(sets):
        want[i] = sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b))
    got = near_texts.join_near_texts(documents(spark, texts)).collect()
    assert {r.doc_id: r.n_links for r in got} == dict(want)
    kept = near_texts.keep_one_of_each(documents(spark, texts))
    assert kept.count() == len({r.class_id for r in got})


def test_crowded_prefixes_stay_long_unless_a_text_needs_them(spark):
    """Made-up nodes: texts 0 to 9 share all short prefixes, 10 to 19 only the first four."""
    def text(i):
        short = [t if i < 10 or t < 4 else 1000 * i + t for t in range(near_texts.TRIES)]
        return bytes([i]), short, [-1 - 1000 * i - t for t in range(near_texts.TRIES)]
    texts = spark.createDataFrame([text(i) for i in range(20)], "node binary, short array<long>, full array<long>")
    used = {r.node[0]: [k >= 0 for k in r["keys"]] for r in near_texts.shorten(texts, needed=12, crowd=5).collect()}
    # The first four hold twenty texts and stay long; the others are all needed short.
    assert all(u == [False] * 4 + [True] * 12 for u in used.values())
    assert all(all(k >= 0 for k in r["keys"]) for r in near_texts.shorten(texts, needed=12, crowd=20).collect())


def test_shortened_prefixes_reach_the_target_recall():
    length, needed = near_texts.prefix_plan(0.8, 0.995)
    missed = (1 - 0.8 ** length) ** needed * (1 - 0.8 ** near_texts.DEPTH) ** (near_texts.TRIES - needed)
    assert missed <= 0.005 and 0 < needed <= near_texts.TRIES


def test_unrelated_texts_stay_without_ids_of_their_own(spark):
    texts = [" ".join(f"{topic}{i}" for i in range(60)) for topic in ("tea", "rail", "moss")]
    rows = [(i, t) for i in (None, 7) for t in texts[:2]] + [(None, texts[2]), (None, texts[2] + " end"), (7, "x y")]
    kept = near_texts.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.split()[0]) for r in kept) == [(0, "moss0"), (7, "rail0"), (7, "tea0"), (7, "x")]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((40, 16))
    x = np.concatenate([x, x[:20] * 3, x[:20] + 0.05 * rng.standard_normal((20, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, []), (105, [1.0])]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = ((unit @ unit.T) >= 0.95).sum(1) - 1
    got = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: r.n_links for r in got}
    assert [links[i] for i in range(len(x))] == want.tolist()
    assert all(links[i] == 0 for i in range(100, 106)) and len(got) == len(rows)


def test_rated_documents_keep_their_own_columns(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("n_words", F.lit("own"))
    rated = quality_rules.rate(docs, into="__rating")
    assert rated.columns == [*docs.columns, "__rating"]
    assert sorted(map(str, rated.drop("__rating").collect())) == sorted(map(str, docs.collect()))
    for r in rated.collect():
        assert 0 <= r["__rating"].quality <= 1 and r["__rating"].n_words == len((r.text or "").encode().split())
    assert quality_rules.rate(docs.where("false")).count() == 0


# -- mixing and packing --------------------------------------------------------------------

def test_mix_meets_targets(spark, odd_dir):
    mixed = source_mix.mix_report(spark, odd_dir)
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("w"),
                                         F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect():
        assert abs(r.t - r.w) <= 2 and r.over <= 0
    total = mixed.agg(F.sum("taken"), 1.5 * F.sum("size")).first()
    assert abs(total[0] - total[1]) <= 25


def test_better_documents_are_mixed_in_more_often(spark):
    # Made-up texts of 80 words: in every second one, symbols stand between the words.
    texts = [" ".join(f"w{i}x{j}" if j % 4 or i % 2 else "#|<>" for j in range(80)) for i in range(200)]
    docs = documents(spark, texts).withColumn("source", F.lit("one"))
    mixed = source_mix.mix(quality_rules.rate(docs), [1], quality=F.col("rating.quality"))
    taken = {r[0]: r[1] for r in mixed.groupBy(F.col("doc_id") % 2).agg(F.sum("mix.taken")).collect()}
    assert taken[0] + taken[1] == 1.5 * 200 * 80 and taken[1] >= 1.8 * taken[0]


def test_a_cut_text_keeps_its_lines(spark):
    rows = [("a  b\n\nc\td e", 5, 8), ("a b", 2, 0), ("x\ny", 2, 1), (None, 0, 0)]
    docs = spark.createDataFrame(rows, "text string, size int, taken int").select("text", F.struct("size", "taken").alias("mix"))
    assert sorted(r.text for r in source_mix.copies(docs).collect()) == ["a  b\n\nc", "a  b\n\nc\td e", "x"]


def test_mix_of_odd_rows(spark):
    out = source_mix.mix(documents(spark, ODD_TEXTS), [5, 2, 1]).collect()
    assert len(out) == len(ODD_TEXTS) and all(r.mix.taken == 0 for r in out if r.mix["size"] == 0)
    assert {r["size"] for r in out} == {-1}  # the documents' own column


@needs_tokenizer
def test_packing_round_trip(spark):
    texts = ODD_TEXTS + ["<|endoftext|> kept as the special token", "plain words " * 900]
    docs = documents(spark, texts).repartition(3)
    pieces = packing.pack(docs, TOKENIZER, length=128, window=1024).collect()
    original = Tokenizer.from_file(TOKENIZER)
    parts, places = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        parts[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        places[p.sequence_id][p.offset] = p.length
    for i, text in enumerate(texts):
        want = original.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, piece in sorted(parts[i].items()) for x in piece] == want
    for n, sequence in places.items():
        at = 0
        for offset, length in sorted(sequence.items()):
            assert offset == at
            at += length
        assert at == 128 or n == max(places)


def test_windows_hold_target_shares():
    schedule = packing.Schedule([6_000, 3_000, 1_000], [1, 1, 1], window=300)
    assert schedule.served(5).tolist() == [500, 500, 500]
    assert schedule.served(schedule.windows).tolist() == [6_000, 3_000, 1_000]


def test_sequences_hold_target_shares_in_whole_chunks():
    totals = np.array([36_000, *[4_000] * 15, 3_999, 10, 0])
    schedule = packing.Schedule(totals.tolist(), totals.tolist(), window=1024, chunk=256)
    for n in range(schedule.windows):
        served = schedule.served(n)
        assert np.abs(served - totals * min(1, n * 1024 / totals.sum())).max() <= 257
    where = np.concatenate([np.arange(position, position + count) for source, total in enumerate(totals)
                            for at in range(0, total, 700)
                            for _, count, position in schedule.place(source, at, min(700, total - at))])
    assert np.array_equal(np.sort(where), np.arange(totals.sum()))


@needs_tokenizer
def test_small_tables_are_mixed(spark):
    rows = [(i, f"s{i % 2}", "plain words " * 200) for i in range(40)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, text string"), TOKENIZER)
    mixed = pieces.groupBy("sequence_id").agg(F.countDistinct("source").alias("n")).where("n = 2").count()
    assert mixed >= pieces.agg(F.max("sequence_id")).first()[0]


# -- web pages ----------------------------------------------------------------------------------

def test_archive_round_trip(spark):
    pages = [(1, "http://a/\r\nx", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""),
             (5, "http://d", "é" * 5000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index = warc_bundles.write_bundles(df, scratch_path(spark, "bundles"), frame_bytes=500)
    rows = {r.page_id: r for r in warc_bundles.read_bundles(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert rows[5].payload.decode() == "é" * 5000 and rows[1].payload_bytes == 4
    place = index.where("page_id = 2").first()
    assert warc_bundles.read_record(place.bundle, place.frame, place.at, place.length)["payload"] == b"same"


def test_url_rules_and_links(spark):
    link = '<a href="https://bad.example.net/x">x</a>'
    pages = [(1, "https://WWW.Example.com/en/a?x", ""), (2, "http://example.com/en/", ""),
             (3, "http://x.example.com", ""), (4, None, None), (5, "mailto:me", ""),
             (6, "http://bad.example.net/es/1", ""), (7, "http://ring.example.org/1", link)]
    rules = spark.createDataFrame(url_trust.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(
        spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("example.com", "/en/", "example.com/en/", "block"), 3: ("x.example.com", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("bad.example.net", "/es/1", "net/es/", "block"),
        7: ("ring.example.org", "/1", None, "block")}  # links to nothing but a blocked host


def verdicts(spark, links):
    """Verdict per host; each host has one page with the given links, and hosts in .net are blocked."""
    pages = [(i, f"http://{host}/es/", " ".join(f'<a href="http://{to}/">x</a>' for to in targets))
             for i, (host, targets) in enumerate(links.items())]
    rules = spark.createDataFrame([("net", "/es/", "block")], "host string, path string, verdict string")
    judged = url_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    return {r.host: r.verdict for r in judged.collect()}


def test_distrust_reaches_every_linker_of_a_blocked_host(spark):
    links = {"bad.net": []} | {f"ring{i}.org": ["bad.net"] for i in range(30)}
    links |= {"behind.org": ["ring1.org"], "mostly-good.org": ["bad.net", "a.org", "b.org"]}
    got = verdicts(spark, links)
    assert {h for h, v in got.items() if v == "allow"} == {"mostly-good.org"}


def test_distrust_reaches_as_far_in_a_large_table(spark):
    chain = {"bad.net": []} | {f"hop{i}.org": [f"hop{i - 1}.org" if i > 1 else "bad.net"] for i in range(1, 6)}
    others = {f"other{i}.net": [] for i in range(3000)}
    got = verdicts(spark, chain | others)
    assert [got[f"hop{i}.org"] for i in range(1, 6)] == ["block"] * 4 + ["allow"]


# -- toxicity -----------------------------------------------------------------------------------

def brute_segments(scores, low, high):
    """The best run of all, then the same on both sides of it."""
    best = max(((sum(scores[i:j]), i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, i, j = best
    return brute_segments(scores, low, i) + [(i, j - 1, total)] + brute_segments(scores, j, high)


def test_segments_match_brute_force():
    random.seed(2)
    for _ in range(300):
        scores = [random.uniform(-5, 5) for _ in range(random.randint(0, 12))]
        got = toxicity.maximal_segments(list(range(len(scores))), scores)
        assert [x[:2] for x in got] == [x[:2] for x in brute_segments(scores, 0, len(scores))]


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    got = toxicity.toxicity_report(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.8
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.01


# -- whole pipeline, empty tables --------------------------------------------------------------

@needs_tokenizer
def test_every_stage_takes_an_empty_table(spark, sf0001):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf0001).count() == 0, name


@needs_tokenizer
def test_every_stage_takes_odd_rows(spark, sf0001):
    """NULLs in every column, repeated rows, ties, and columns named like those the operators make."""
    plain = " ".join(f"word{i}" for i in range(80))
    texts = [*ODD_TEXTS, plain, plain + " end", 'token = "0123456789abcdef"']
    rows = [(i, t, f"s{i % 2}", "en", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[-1], (None, plain, None, None, None), (None,) * 5]
    names = ["toxicity", "mix", "size", "taken", "target", "rest", "repeats", "band", "weight", "node", "first",
             "class_id", "n_links", "part", "before", "n", "ids", "secrets", "a", "b"]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, n_chars long").withColumns(
        {c: F.lit(f"own {c}") for c in names}).repartition(3)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = materialize(stage(spark, docs, sf0001))
        assert out.dtypes == docs.dtypes, name
        assert out.where(" or ".join(f"`{c}` is distinct from 'own {c}'" for c in names)).count() == 0, name
        docs, left[name] = out, out.count()
    assert left["toxicity"] == len(rows)
    # Copies of the plain text, its longer version and the repeated last row are one document each.
    assert left["similar texts"] == left["secrets"] == len(rows) - 4
    assert docs.where("text like '%0123456789abcdef%'").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert pieces.where("start = 0").count() == docs.count()


def test_masking_needs_one_python_worker_per_task(spark, sf0001):
    masked = corpus_pipeline.mask_secrets(spark, documents(spark, ["token = abcdef123", None, "clean"]), sf0001)
    assert masked._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["[secret]", None, "clean"]


def test_reports_take_empty_tables(spark):
    assert quality_rules.judge(documents(spark, ["x"]).where("false")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_trust.RULES, "host string, path string, verdict string")
    assert url_trust.judge(pages, rules).count() == 0
    index = warc_bundles.write_bundles(pages, scratch_path(spark, "bundles"))
    assert warc_bundles.read_bundles(index).count() == 0
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
