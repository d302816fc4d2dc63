import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.functions.names import ColumnNameCollision, normalize_name, rename_columns
from cellar.sources import jdbc
from cellar.sources.files import read_csv_text, replace_path, write_csv
from cellar.session import scratch_path
from conftest import  rows_of


def test_name_rules_and_collisions(spark):
    assert normalize_name(" Cluster  Head Mobile ") == "cluster__head_mobile"
    df = spark.createDataFrame([(1, 2)], "`Plan Qty` int, `plan qty` int")
    with pytest.raises(ColumnNameCollision):
        rename_columns(df, str.lower)


def test_csv_round_trip_keeps_text(spark):
    # Made-up values for the test: quotes, commas, line breaks, spaces, empty text.
    rows = [("a,b", ' "q" ', "line1\nline2", "", None, "012", "NULL")]
    df = spark.createDataFrame(rows, "A string, `B b` string, c string, d string, e string, "
                                     "f string, g string")
    path = scratch_path(spark, "csv-test")
    write_csv(df, path)
    back = read_csv_text(spark, path)
    assert back.columns == ["a", "b_b", "c", "d", "e", "f", "g"]
    # Empty text may come back as NULL; everything else is kept exactly.
    assert rows_of(back) == [("a,b", ' "q" ', "line1\nline2", None, None, "012", "NULL")]


def test_replace_path_keeps_old_copy_on_failure(spark):
    path = scratch_path(spark, "replace-test")
    replace_path(spark.range(5), path)
    replace_path(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7
    bad = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("x"))
    with pytest.raises(Exception):
        replace_path(bad, path)
    assert spark.read.parquet(path).count() == 7


def test_slices_cover_every_row_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sales_actuals.parquet")
    lo, hi = raw.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    for n in (1, 2, 7):
        bounds = jdbc.even_bounds(lo, hi, n)
        preds = jdbc.slice_predicates("extracted_at", bounds)
        parts = [raw.where(p) for p in preds]
        total = sum(p.count() for p in parts)
        assert total == raw.count()
        union = parts[0]
        for p in parts[1:]:
            union = union.unionAll(p)
        assert union.subtract(raw).count() == 0
    # Bounds outside the data still lose nothing.
    preds = jdbc.slice_predicates("extracted_at", [dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1)])
    assert sum(raw.where(p).count() for p in preds) == raw.count()
