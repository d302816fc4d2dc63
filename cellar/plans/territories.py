"""Sales by the territory that each customer belonged to on the day of the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.scd import VALID_FROM, VALID_TO
from cellar.plans import sql_text as S
from cellar.plans.coverage import customer_scd2_history
from cellar.plans.silver import cleaned
from cellar.sources.warehouse import Warehouse

TERRITORY = ["countrycode", "statecode"]


def sales_by_customer_territory(spark: SparkSession, source_dir: str,
                                warehouse: Warehouse | None = None) -> DataFrame:
    """Lines and cases per month, country and state of the customer's version valid on the day.

    Sales before a customer's first version take that one; customers without
    any version count under ``UNK``. The territory written on the sale is not used.
    """
    history = customer_scd2_history(spark, source_dir, warehouse)
    first = F.min(VALID_FROM).over(Window.partitionBy("customercode"))
    versions = history.select(
        F.col("customercode").alias("code"), *TERRITORY, VALID_TO,
        F.when(F.col(VALID_FROM) > first, F.col(VALID_FROM)).alias("since"))
    # One row per customer and day goes into the join, however much a customer buys.
    days = (cleaned(spark, source_dir, "sales_actuals")
            .where(F.col("transactiondate") != P.date_lit(P.UNKNOWN_DATE))
            .groupBy("customercode", "transactiondate")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("volumeactualcase").cast("long")).alias("volume"))
            .withColumn("midnight", F.col("transactiondate").cast("timestamp_ntz")))
    valid = ((F.col("customercode") == F.col("code")) & (F.col("midnight") < F.col(VALID_TO))
             & (F.col("since").isNull() | (F.col("midnight") >= F.col("since"))))
    placed = days.join(versions, valid, "left")
    return placed.groupBy(
        P.first_of_month("transactiondate").alias("month"),
        *[F.coalesce(c, F.lit(P.UNKNOWN_TEXT)).alias(c) for c in TERRITORY]).agg(
        F.sum("n").alias("invoice_lines"), F.sum("volume").alias("cases"))


SALES_BY_CUSTOMER_TERRITORY_SQL = f"""
WITH e AS (SELECT DISTINCT extracted_at, {S.text('CustomerCode')} AS code, {S.text('CustomerName')} AS name,
                  {S.text('CountryCode')} AS country, {S.text('ZoneCode')} AS zone, {S.text('StateCode')} AS state
           FROM customer_extracts),
c AS (SELECT *, lag({{'n': name, 'c': country, 'z': zone, 's': state}}) OVER w AS earlier, row_number() OVER w AS nth
      FROM e WINDOW w AS (PARTITION BY code ORDER BY extracted_at)),
v AS (SELECT code, country, state, CASE WHEN nth = 1 THEN TIMESTAMP '0001-01-01' ELSE extracted_at END AS since
      FROM c WHERE nth = 1 OR earlier <> {{'n': name, 'c': country, 'z': zone, 's': state}}),
a AS (SELECT *, CAST(transactiondate AS TIMESTAMP) AS midnight FROM ({S.ACTUALS_CLEAN})
      WHERE transactiondate <> DATE '2999-12-31')
SELECT CAST(date_trunc('month', a.transactiondate) AS DATE) AS month, coalesce(v.country, 'UNK') AS countrycode,
       coalesce(v.state, 'UNK') AS statecode, count(*) AS invoice_lines,
       CAST(sum(a.volumeactualcase) AS BIGINT) AS cases
FROM a ASOF LEFT JOIN v ON a.customercode = v.code AND a.midnight >= v.since
GROUP BY ALL
"""
