"""Totals inside date windows per key, by prefix sums and as-of lookups.

Summing facts inside [start, end] windows by joining each window to every
matching fact row emits one pair per window and row, which explodes for a
key with many windows and many rows. Instead the facts are reduced to daily
totals, turned into running totals per key, and each window reads the
running total as of its end and as of the day before its start. Window
start and end probes are interleaved with the running totals in one sort per
key, so the work grows with days plus windows, not with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import materialize


def window_totals(daily: DataFrame, key: str, day: str, measures: list[str],
                  windows: DataFrame, w_key: str, w_start: str, w_end: str) -> DataFrame:
    """``windows`` with the sum of each measure over ``daily`` rows inside the window.

    ``daily`` holds one row per (key, day) with additive measures; ``windows``
    one row per window. A window whose end precedes its start, or with no
    rows, gets 0.
    """
    running = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select(
        F.col(key).alias("__k"), F.col(day).alias("__d"), F.lit(0).alias("__probe"),
        F.lit(None).cast("long").alias("__wid"), F.lit(None).cast("string").alias("__side"),
        *[F.sum(m).over(running).cast("long").alias(f"__c_{m}") for m in measures])
    # Window ids are generated once and materialised so both uses agree.
    wid = materialize(windows.withColumn("__wid", F.monotonically_increasing_id()))
    probes = wid.select(
        F.col(w_key).alias("__k"),
        F.explode(F.array(
            F.struct(F.col(w_end).alias("d"), F.lit("hi").alias("side")),
            F.struct(F.date_sub(F.col(w_start), 1).alias("d"), F.lit("lo").alias("side")))
        ).alias("__p"), "__wid")
    probes = probes.select("__k", F.col("__p.d").alias("__d"), F.lit(1).alias("__probe"),
                           "__wid", F.col("__p.side").alias("__side"),
                           *[F.lit(None).cast("long").alias(f"__c_{m}") for m in measures])
    both = cum.unionByName(probes)
    upto = Window.partitionBy("__k").orderBy("__d", "__probe").rowsBetween(
        Window.unboundedPreceding, 0)
    asof = both.select("__wid", "__side", "__probe", *[
        F.last(f"__c_{m}", ignorenulls=True).over(upto).alias(m) for m in measures])
    asof = asof.where(F.col("__probe") == 1)
    per_window = asof.groupBy("__wid").agg(*[
        (F.coalesce(F.sum(F.when(F.col("__side") == "hi", F.col(m))), F.lit(0))
         - F.coalesce(F.sum(F.when(F.col("__side") == "lo", F.col(m))), F.lit(0))).alias(m)
        for m in measures])
    out = wid.join(per_window, "__wid", "left")
    empty = F.col(w_end) < F.col(w_start)
    return out.select(*windows.columns, *[
        F.when(empty, F.lit(0)).otherwise(F.coalesce(F.col(m), F.lit(0))).cast("long").alias(m)
        for m in measures])
