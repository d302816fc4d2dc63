import datetime as dt

from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.scd import (change_events, initial_dimension, merge_dimension, rebuild_history,
                                  update_where)

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 11, 12)
OPEN = dt.datetime(9999, 12, 31)


def _target(spark):
    src = spark.createDataFrame([("A", "Alpha", "N"), ("B", "Beta", "N"), ("C", "Gamma", "N")],
                                "code string, name string, state string")
    return initial_dimension(src, ["code"], "k", T0, "etl")


def _source(spark):
    return spark.createDataFrame([("A", "Alpha", "S"), ("B", "Bravo", "S"), ("D", "Dune", "S")],
                                 "code string, name string, state string")


def _rows(df):
    return sorted(tuple(r) for r in df.select("k", "code", "name", "state", "created_at",
                                              "updated_at").collect())


def test_type1_merge(spark):
    out = merge_dimension(_target(spark), _source(spark), ["code"], ["name"], "k", T1, "etl")
    assert _rows(out) == [(1, "A", "Alpha", "N", T0, None), (2, "B", "Bravo", "N", T0, T1),
                          (3, "C", "Gamma", "N", T0, None), (4, "D", "Dune", "S", T1, None)]
    again = merge_dimension(out, _source(spark), ["code"], ["name"], "k", T1, "etl")
    assert _rows(again) == _rows(out)


def test_stamp_only_merge(spark):
    out = merge_dimension(_target(spark), _source(spark), ["code"], ["name"], "k", T1, "etl",
                          overwrite_tracked=False)
    assert _rows(out) == [(1, "A", "Alpha", "N", T0, None), (2, "B", "Beta", "N", T0, T1),
                          (3, "C", "Gamma", "N", T0, None), (4, "D", "Dune", "S", T1, None)]


def test_type2_history(spark):
    first = spark.createDataFrame([("A", "Alpha", "N"), ("B", "Beta", "N"), ("C", "Gamma", "N")],
                                  "code string, name string, state string")
    seen = lambda rows, at: rows.withColumn("at", P.timestamp_lit(at))
    h = rebuild_history(None, seen(first, T0), ["code"], ["name"], ["state"], "at", T0, "k")
    h = rebuild_history(h, seen(_source(spark), T1), ["code"], ["name"], ["state"], "at", T1, "k")
    got = sorted(tuple(r) for r in h.select("k", "code", "name", "state", "valid_from",
                                            "valid_to").collect())
    assert got == [(1, "A", "Alpha", "N", T0, OPEN), (2, "B", "Beta", "N", T0, T1),
                   (3, "C", "Gamma", "N", T0, OPEN), (4, "B", "Bravo", "S", T1, OPEN),
                   (5, "D", "Dune", "S", T1, OPEN)]


def test_change_events_before_merge(spark):
    ev = change_events(_target(spark), _source(spark), ["code"], ["name"], "k", "demo")
    assert [tuple(r) for r in ev.collect()] == [(2, "demo", "name", "Beta", T0, None, 0.0)]


def test_null_safe_comparison(spark):
    tgt = initial_dimension(spark.createDataFrame([("A", None), ("B", "x")], "code string, name string"),
                            ["code"], "k", T0, "etl")
    src = spark.createDataFrame([("A", None), ("B", None)], "code string, name string")
    out = merge_dimension(tgt, src, ["code"], ["name"], "k", T1, "etl")
    got = sorted((r.code, r.name, r.updated_at) for r in out.collect())
    assert got == [("A", None, None), ("B", None, T1)]
    plain = merge_dimension(tgt, src, ["code"], ["name"], "k", T1, "etl", null_safe=False)
    assert sorted((r.code, r.updated_at) for r in plain.collect()) == [("A", None), ("B", None)]


def test_update_where_is_idempotent(spark):
    df = spark.createDataFrame([("Closed", True), ("Active", True)], "status string, flag boolean")
    once = update_where(df, F.col("status") == "Closed", {"flag": F.lit(False)})
    twice = update_where(once, F.col("status") == "Closed", {"flag": F.lit(False)})
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("Active", True), ("Closed", False)]


def test_change_events_match_codes_typed_differently(spark):
    number = spark.createDataFrame([(1, 1010, "old", None, None)],
                                   "k int, code int, name string, created_at timestamp_ntz, updated_at timestamp_ntz")
    text = spark.createDataFrame([("1010", "new")], "code string, name string")
    events = change_events(number, text, ["code"], ["name"], "k", "demo")
    assert [(r.surrogate_key, r.records) for r in events.collect()] == [(1, "old")]
