"""Dimensions in partitions, dimensions numbered together, restarted replays, files that grow."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellar.operators.keys import rank_groups
from cellar.operators.load_log import COMPLETED, FAILED, RunClock, read_log
from cellar.plans import gold_loads
from cellar.plans.silver import cleaned
from cellar.session import scratch_path
from cellar.sources.files import append_delivery, read_archive, read_csv_lines
from cellar.sources.warehouse import Warehouse
from conftest import assert_same_bag, duck, rows_of


def files_of(wh, table):
    root = wh.location(table).removeprefix("file:")
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_tables_are_ranked_together(spark):
    text = spark.createDataFrame([("b", "x"), ("a", None), ("b", "x"), ("a", "y")], "c string, d string")
    number = spark.createDataFrame([(30,), (4,), (None,)], "c int")
    (one, n), (two, m), (none, zero) = rank_groups([(text, ["c", "d"], "k"), (number, ["c"], "j"), (number.limit(0), ["c"], "i")])
    assert (n, m, zero) == (3, 3, 0)
    assert sorted(map(tuple, one.collect())) == [(1, "a", None), (2, "a", "y"), (3, "b", "x")]
    assert sorted(map(tuple, two.collect())) == [(1, None), (2, 4), (3, 30)] and none.count() == 0


def test_a_replay_stopped_at_any_step_loads_and_logs_each_batch_once(spark, monkeypatch):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = spark.createDataFrame(  # the third batch is late as a whole
        [(day(1).date(), day(2)), (day(2).date(), day(2)), (day(4).date(), day(5)), (day(3).date(), day(6))],
        "transactiondate date, extracted_at timestamp_ntz")
    append, replace = Warehouse.append, Warehouse.replace
    steps = 0
    for stop in range(1, 20):
        wh, calls = Warehouse.fresh(spark), []

        def stopping(write):
            def run(self, df, name, *args, **kw):
                calls.append(name)
                if len(calls) == stop:
                    raise OSError("stopped")
                return write(self, df, name, *args, **kw)
            return run

        monkeypatch.setattr(Warehouse, "append", stopping(append))
        monkeypatch.setattr(Warehouse, "replace", stopping(replace))
        try:
            gold_loads.replay_batches(wh, rows, RunClock())
            break
        except OSError:
            steps += 1
        monkeypatch.setattr(Warehouse, "append", append)
        monkeypatch.setattr(Warehouse, "replace", replace)
        assert gold_loads.replay_batches(wh, rows, RunClock()).count() == 3
        log = [(r.status, r.records_processed) for r in read_log(wh).collect()]
        assert sorted(log) == [(COMPLETED, 0), (COMPLETED, 1), (COMPLETED, 2), (FAILED, 0)]
    assert steps >= 3


def test_plan_reload_by_grain_matches_sql(spark, sf001):
    wh = Warehouse.fresh(spark)
    out = gold_loads.gold_plan_delete_load_by_grain(spark, sf001, wh)
    assert_same_bag(rows_of(out.drop("primary_sales_plan_aop_key")), duck(sf001, gold_loads.GOLD_PLAN_DELETE_LOAD_BY_GRAIN_SQL))
    assert out.agg(F.countDistinct("primary_sales_plan_aop_key"), F.max("primary_sales_plan_aop_key")).first() == (
        out.count(), out.count()) and 0 < out.count() < cleaned(spark, sf001, "sales_plan").count()


def test_lines_of_any_shape_are_rows_or_rejects(spark):
    """Made-up lines; only those with three fields are sound."""
    path = scratch_path(spark, "lines")
    lines = ["a,b,c", '1," x, ""y""",', ",,", "1,2", "", "1,2,3,4", "NULL, é ,3", "1,2", 'a"b,c,d']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    rows, broken = read_csv_lines(spark, path, ["a", "b", "c"])
    assert_same_bag([tuple(r) for r in rows.collect()], [
        ("1", ' x, "y"', None), (None, None, None), ("NULL", " é ", "3"), ('a"b', "c", "d")])
    assert sorted(r.line for r in broken.collect()) == ["", "1,2", "1,2", "1,2,3,4"]


def test_archive_grows_by_columns_and_types(spark):
    path = scratch_path(spark, "archive")
    append_delivery(spark.createDataFrame([(1, "a")], "n int, t string"), path)
    append_delivery(spark.createDataFrame([(3_000_000_000, 0.5, "b")], "n bigint, x double, t string"), path)
    append_delivery(spark.createDataFrame([(2, 1.5)], "n int, x float"), path)
    assert_same_bag([(r.n, r.t, r.x) for r in read_archive(spark, path).collect()],
                    [(1, "a", None), (3_000_000_000, "b", 0.5), (2, None, 1.5)])
    append_delivery(spark.createDataFrame([("text",)], "n string"), path)
    with pytest.raises(TypeError):
        read_archive(spark, path)
