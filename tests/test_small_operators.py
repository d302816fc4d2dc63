import datetime as dt

from pyspark.sql import functions as F

from cellar.functions.parsing import format_date
from cellar.operators.cleaning import key_first
from cellar.operators.loads import exclude_latest_grain, exclude_latest_period, first_row_value
from cellar.operators.scd import match_on_text_keys
from cellar.session import scratch_path
from cellar.sources.files import read_path


def _plan(spark):
    rows = [(1, "2024-01-01", 10), (1, "2024-02-01", 20), (3, "2024-02-01", 30),
            (2, "2999-12-31", 5)]
    return spark.createDataFrame(rows, "sku int, mon string, qty int").withColumn(
        "mon", F.to_date("mon"))


def test_exclude_latest_period_ignores_unknown_date(spark):
    got = sorted(tuple(r) for r in exclude_latest_period(_plan(spark), "mon")
                 .select("sku", "qty").collect())
    assert got == [(1, 10), (2, 5)]


def test_exclude_latest_grain_drops_first_rows_grain_only(spark):
    got = sorted(r.qty for r in exclude_latest_grain(_plan(spark), "mon", ["sku"]).collect())
    assert got == [5, 10, 30]


def test_first_row_and_format_date(spark):
    df = _plan(spark)
    assert first_row_value(df, "qty", [F.desc("qty")]) == 30
    assert first_row_value(df.where("qty < 0"), "qty", ["qty"]) is None
    assert df.select(format_date("mon")).orderBy(F.col("mon")).first()[0] == "2024-01-01"
    assert key_first(df, "qty").columns == ["qty", "sku", "mon"]


def test_match_on_text_keys(spark):
    left = spark.createDataFrame([(1010, "a"), (1020, "b")], "code int, x string")
    right = spark.createDataFrame([("1010", "c"), ("1030", "d")], "code string, y string")
    assert [tuple(r) for r in match_on_text_keys(left, right, ["code"]).collect()] == [
        ("1010", "a", "c")]


def test_read_path_any_format(spark):
    path = scratch_path(spark, "json-read")
    spark.range(3).write.json(path)
    assert read_path(spark, path, "json").count() == 3


def test_conform_schema_binds_by_position_and_checks_width(spark):
    import pytest
    from pyspark.sql import types as T
    from cellar.operators.cleaning import conform_schema
    schema = T.StructType([T.StructField("code", T.StringType()),
                           T.StructField("effective_from", T.DateType())])
    df = spark.createDataFrame([("P1", dt.date(2023, 1, 31))], "promo string, EffectiveFrom date")
    out = conform_schema(df, schema)
    assert out.columns == ["code", "effective_from"]
    assert out.first() == ("P1", dt.date(2023, 1, 31))
    with pytest.raises(ValueError):
        conform_schema(df.withColumn("extra", F.lit(1)), schema)


def test_assign_keys_gives_repeats_one_key(spark):
    from cellar.operators.keys import assign_keys
    df = spark.createDataFrame([("B", 1), ("A", 2), ("B", 3)], "code string, v int")
    got = sorted(tuple(r) for r in assign_keys(df, ["code"], "k").collect())
    assert got == [(1, "A", 2), (2, "B", 1), (2, "B", 3)]
