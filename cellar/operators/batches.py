"""Nightly batches under the high-water rule, many batches per Spark pass.

A batch is every row sharing one ``extracted_at``. Batches apply in order:
a batch appends its dated rows that are strictly later than the greatest
date already loaded (the mark). The mark before a batch is therefore the
running maximum of the dated rows of all earlier batches (and of the stored
target), so the marks of any number of batches come from one small
per-batch aggregate and a running max over it; no batch needs its own job.

Replaying an applied batch appends nothing (all its dates are at or below
the mark it left), which makes resuming after a stop safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.session import materialize

BATCH = "extracted_at"


def batch_marks(rows: DataFrame, date_col: str = "transactiondate",
                start_mark=None) -> DataFrame:
    """One row per batch: ``mark_before``, and its rows by what becomes of them.

    ``rows`` are cleaned rows; dates equal to the unknown-date sentinel are
    undated. ``start_mark`` is the stored target's mark (a date or None). The
    rows are read once: all else follows from their number per batch and date.
    """
    days = materialize(rows.groupBy(BATCH, F.col(date_col).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    undated = F.col("day") == P.date_lit(P.UNKNOWN_DATE)
    newest = days.groupBy(F.col(BATCH).alias("at")).agg(F.max(F.when(~undated, F.col("day"))).alias("newest"))
    # One row per nightly batch: the running max is a small single-task window.
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.max("newest").over(before)
    if start_mark is not None:
        mark = F.greatest(mark, P.date_lit(start_mark))
    marks = newest.select("at", mark.alias("mark_before"))
    late = ~undated & (F.col("day") <= F.col("mark_before"))
    counts = days.join(F.broadcast(marks), F.col(BATCH).eqNullSafe(F.col("at"))).groupBy(BATCH, "mark_before").agg(
        F.sum("n").alias("batch_rows"),
        F.sum(F.when(undated, F.col("n")).otherwise(0)).alias("undated_rows"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("dropped_rows"))
    return counts.withColumn(
        "loaded_rows", F.col("batch_rows") - F.col("undated_rows") - F.col("dropped_rows"))


def apply_batches(rows: DataFrame, marks: DataFrame, date_col: str = "transactiondate") -> DataFrame:
    """The rows each batch appends under its mark (all dated rows when there is none)."""
    dated = rows.where(F.col(date_col) != P.date_lit(P.UNKNOWN_DATE))
    m = marks.select(BATCH, "mark_before")
    joined = dated.join(F.broadcast(m), BATCH)
    keep = F.col("mark_before").isNull() | (F.col(date_col) > F.col("mark_before"))
    return joined.where(keep).select(*rows.columns)
