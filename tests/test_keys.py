from pyspark.sql import Window
from pyspark.sql import functions as F

from cellar.operators.keys import backfill_keys, number_rows, rank_keys
from cellar.plans.silver import cleaned
from conftest import assert_same_bag, rows_of


def test_distributed_numbering_matches_window(spark, sf0001):
    a = cleaned(spark, sf0001, "sales_actuals")
    window = a.select(F.row_number().over(Window.orderBy(*a.columns)).alias("k"), *a.columns)
    spread = number_rows(a.repartition(5), list(a.columns), "k")
    assert_same_bag(rows_of(window), rows_of(spread))
    stats = spread.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first()
    assert tuple(stats) == (1, a.count(), a.count())


def test_rank_and_backfill_hand_cases(spark):
    codes = spark.createDataFrame([("C",), ("A",), ("B",), ("A",)], "code string")
    assert sorted(tuple(r) for r in rank_keys(codes, ["code"], "k").collect()) == [
        (1, "A"), (2, "B"), (3, "C")]
    keyed = spark.createDataFrame([("A", 5), ("B", None), ("C", 2), ("D", None)],
                                  "code string, k int")
    got = sorted(tuple(r) for r in backfill_keys(keyed, "k", ["code"]).collect())
    assert got == [(2, "C"), (5, "A"), (6, "B"), (7, "D")]


def test_start_offset(spark):
    df = spark.createDataFrame([("b",), ("a",)], "v string")
    got = sorted(tuple(r) for r in number_rows(df, ["v"], "k", start=11).collect())
    assert got == [(11, "a"), (12, "b")]
