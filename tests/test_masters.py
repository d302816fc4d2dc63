"""Master reloads and typed extracts. All rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.operators.cleaning import DIMENSION, FACT, TableSpec, clean
from cellar.operators.load_log import RunClock
from cellar.plans.gold_loads import gold_product_create
from cellar.plans.silver import cleaned
from cellar.plans.tables import read_source
from cellar.sources.warehouse import Warehouse
from conftest import rows_of

CLOCK = RunClock(stamp=dt.datetime(2024, 1, 1), user="etl")
UNKNOWN_DAY = dt.date(2999, 12, 31)


def text_rows(spark, names, *rows):
    return spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))


def test_typed_columns_get_the_default_of_their_type(spark):
    day = dt.date(2024, 1, 31)
    df = spark.createDataFrame(
        [(None,) * 7, (1, 2, float("nan"), day, "null", dt.datetime(2024, 1, 1), day)],
        "i int, l long, d double, day date, t string, at timestamp_ntz, listed date")
    fact = clean(df, TableSpec("t", dates=("listed",)), FACT)
    assert fact.dtypes == df.dtypes
    assert rows_of(fact) == [(0, 0, 0.0, UNKNOWN_DAY, "UNK", None, UNKNOWN_DAY),
                             (1, 2, "nan", day, "null", dt.datetime(2024, 1, 1), day)]
    assert clean(df, TableSpec("t"), DIMENSION).first().i == -1


def test_product_is_created_under_its_schema(spark, sf0001):
    wh = Warehouse.fresh(spark)
    wh.replace(spark.range(3), "product")
    got = gold_product_create(spark, sf0001, wh, CLOCK)
    source = cleaned(spark, sf0001, "product_master").drop("extracted_at")
    assert sorted(map(str, rows_of(got.select(*source.columns)))) == sorted(map(str, rows_of(source)))
    assert sorted(r[0] for r in got.select("product_master_key").collect()) == list(range(1, source.count() + 1))

    products = read_source(spark, sf0001, "product_master")
    for broken in (products.withColumn("more", F.lit("x")),
                   products.withColumn("acquiredstartdate", F.lit("not a time"))):
        wh.replace(broken, "bronze_product_master")
        with pytest.raises(Exception):
            gold_product_create(spark, wh, wh, CLOCK)
        assert wh.read("product").count() == source.count()
