import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.operators.load_log import RunClock, read_log, run_load
from cellar.sources.warehouse import Warehouse


def test_failed_replace_keeps_old_rows_and_logs_once(spark):
    wh = Warehouse.fresh(spark)
    clock = RunClock(stamp=dt.datetime(2024, 1, 1), user="etl")
    run_load(wh, "t", lambda: wh.replace(spark.range(5), "t"), clock)
    bad = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("id"))
    with pytest.raises(Exception):
        run_load(wh, "t", lambda: wh.replace(bad, "t"), clock)
    assert wh.read("t").count() == 5
    log = sorted((r.status, r.records_processed, r.next_run is None) for r in read_log(wh).collect())
    assert log == [("Completed", 5, False), ("Failed", 0, True)]
    # Asked to continue, the failure is logged and returned instead of raised.
    err = run_load(wh, "t", lambda: wh.replace(bad, "t"), clock, continue_on_error=True)
    assert isinstance(err, Exception)
    assert read_log(wh).where("status = 'Failed'").count() == 2


def test_replace_reading_itself_and_append_evolving(spark):
    wh = Warehouse.fresh(spark)
    wh.replace(spark.range(3), "t")
    # The new version is computed from the stored one; it lands in a new folder.
    wh.replace(wh.read("t").withColumn("id", F.col("id") + 10), "t")
    assert sorted(r.id for r in wh.read("t").collect()) == [10, 11, 12]
    wh.append_evolving(spark.range(2).withColumn("extra", F.lit("x")), "t")
    rows = sorted((r.id, r.extra) for r in wh.read("t").collect())
    assert rows == [(0, "x"), (1, "x"), (10, None), (11, None), (12, None)]


def test_partition_overwrite_touches_one_period(spark):
    wh = Warehouse.fresh(spark)
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "v int, p string")
    wh.replace(df, "t", partition_by=["p"])
    wh.overwrite_partitions(spark.createDataFrame([(9, "a")], "v int, p string"), "t")
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(3, "b"), (9, "a")]


def test_append_to_partitioned_table(spark):
    wh = Warehouse.fresh(spark)
    wh.replace(spark.createDataFrame([(1, "a")], "v int, p string"), "t", partition_by=["p"])
    wh.append(spark.createDataFrame([(2, "b"), (3, "a")], "v int, p string"), "t")
    assert wh.partition_columns("t") == ["p"]
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [(1, "a"), (2, "b"), (3, "a")]
    assert wh.read("t").where("p = 'a'").count() == 2


def test_superseded_folders_are_all_but_the_current_one(spark):
    wh = Warehouse.fresh(spark)
    assert wh.superseded_folders("t") == []
    folders = []
    for n in (1, 2, 3):
        wh.replace(spark.range(n), "t")
        folders.append(wh.location("t").rpartition("/")[2])
    assert [f.rpartition("/")[2] for f in wh.superseded_folders("t")] == folders[:2]
    assert [spark.read.parquet(f).count() for f in wh.superseded_folders("t")] == [1, 2]
    assert wh.read("t").count() == 3
