"""Skewed inputs: one key holding a third of all rows."""

from pyspark.sql import functions as F
from cellar.operators.topk import top_k
from conftest import rows_of


def _skewed_fact(spark, n=30_000):
    # Made-up rows for the test: a third of them belong to one customer.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("C"), (F.col("id") % 97).cast("string"))).alias("code"),
        (F.col("id") % 13).alias("qty"), F.col("id"))


def test_top_k_with_a_hot_group(spark):
    fact = _skewed_fact(spark)
    per = fact.groupBy(F.lit(1).alias("g"), "code").agg(F.sum("qty").alias("cases"))
    got = rows_of(top_k(per, ["g"], [F.desc("cases"), F.asc("code")], 3, bucket_by=["code"])
                  .select("rank", "code", "cases"))
    expected = sorted(rows_of(per.select("code", "cases")), key=lambda r: (-r[1], r[0]))[:3]
    assert sorted(got) == [(i + 1, c, v) for i, (c, v) in enumerate(expected)]
