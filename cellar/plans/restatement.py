"""Restate months of the stored sales fact that miss late invoice lines.

The nightly load drops lines dated on or before the newest stored day, so old
months stay short of what the source holds by now. A restated month is
replaced whole; the stored fact is partitioned by month, so no other month is
touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.load_log import RunClock, run_load
from cellar.plans import sql_text as S
from cellar.plans.gold_loads import ACTUALS_BATCH_REPLAY_SQL, FACT_TABLE, replay_batches
from cellar.plans.silver import cleaned
from cellar.session import materialize
from cellar.sources.warehouse import Warehouse

MONTH = "month"


def restate_months(warehouse: Warehouse, source: DataFrame, clock: RunClock,
                   table: str = FACT_TABLE) -> DataFrame:
    """Replace each month of which ``table`` holds fewer rows than ``source``; report them.

    Both have the same columns, among them the month that partitions the table.
    """
    def totals(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.groupBy(MONTH).agg(
            F.count(F.lit(1)).alias(f"rows_{suffix}"),
            F.sum(F.col("volumeactualcase").cast("long")).alias(f"cases_{suffix}"))

    both = totals(source, "after").join(totals(warehouse.read(table), "before"), MONTH, "left").select(
        MONTH, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                 for c in ("rows_before", "rows_after", "cases_before", "cases_after")])
    short = materialize(both.where("rows_before < rows_after"))
    rows = source.join(F.broadcast(short.select(MONTH)), MONTH, "left_semi")
    run_load(warehouse, table, lambda: warehouse.overwrite_partitions(rows, table), clock)
    return short


def late_actuals_restatement(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                             clock: RunClock | None = None) -> DataFrame:
    """Load the pending nightly batches, then restate the months that they left short."""
    warehouse, clock = warehouse or Warehouse.fresh(spark), clock or RunClock()
    rows = cleaned(spark, source_dir, "sales_actuals").withColumn(MONTH, P.first_of_month("transactiondate"))
    replay_batches(warehouse, rows, clock, partition_by=[MONTH])
    return restate_months(warehouse, rows.where(F.col("transactiondate") != P.date_lit(P.UNKNOWN_DATE)), clock)


_BY_MONTH = ("SELECT CAST(date_trunc('month', transactiondate) AS DATE) AS month, count(*) AS n, "
             "CAST(sum(volumeactualcase) AS BIGINT) AS cases")
LATE_ACTUALS_RESTATEMENT_SQL = f"""
WITH stored AS ({_BY_MONTH} FROM ({ACTUALS_BATCH_REPLAY_SQL}) GROUP BY 1),
source AS ({_BY_MONTH} FROM ({S.ACTUALS_CLEAN}) WHERE transactiondate <> DATE '2999-12-31' GROUP BY 1)
SELECT month, coalesce(stored.n, 0) AS rows_before, source.n AS rows_after,
       coalesce(stored.cases, 0) AS cases_before, source.cases AS cases_after
FROM source LEFT JOIN stored USING (month) WHERE coalesce(stored.n, 0) < source.n
"""
