"""Sales reports over the cleaned actuals, plan and masters.

Every report aggregates before it joins: actuals are first reduced to the
report's grain (state, SKU, month and so on), and only those partial sums
meet the smaller side. Hot keys (one distributor buys a tenth of all rows)
are absorbed by map-side partial aggregation. The ``*_SQL`` constants
restate each report in DuckDB SQL for checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.topk import top_k
from cellar.operators.windows import window_totals
from cellar.plans import sql_text as S
from cellar.plans.gold_loads import ACTIVATION_MAPPING_CLEAN_SQL, activation_mapping_rows
from cellar.plans.silver import cleaned
from cellar.plans.tables import read_source

def sentinel():
    """The cleaned "unknown date" as a literal column."""
    return P.date_lit(P.UNKNOWN_DATE)


def dated_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned actuals with a known transaction date, plus their month."""
    a = cleaned(spark, source_dir, "sales_actuals")
    return (a.where(F.col("transactiondate") != sentinel())
            .withColumn("month", P.first_of_month("transactiondate")))


def sku_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product SKU with its brand: the smallest brand code listed."""
    p = cleaned(spark, source_dir, "product_master")
    return p.groupBy("skucode").agg(F.min("brandcode").alias("brandcode"))


def _with_brand(grouped: DataFrame, brands: DataFrame) -> DataFrame:
    # The brand table grows with the SKU count, not with sales; Spark broadcasts
    # it only when its measured size is under the session's threshold.
    out = grouped.join(brands, "skucode", "left")
    return out.withColumn("brandcode", F.coalesce("brandcode", F.lit(P.UNKNOWN_TEXT)))


# -- plan against actuals ------------------------------------------------------

def _actual_by_state_sku_month(spark, source_dir):
    return (dated_actuals(spark, source_dir)
            .where((F.col("skucode") != 0) & (F.col("statecode") != P.UNKNOWN_TEXT))
            .groupBy("statecode", "skucode", "month")
            .agg(F.sum("volumeactualcase").alias("actual_cases")))


def _plan_by_state_sku_month(spark, source_dir):
    plan = cleaned(spark, source_dir, "sales_plan")
    return (plan.where((F.col("mon") != sentinel()) & (F.col("skucode") != 0)
                       & (F.col("statecode") != P.UNKNOWN_TEXT))
            .groupBy("statecode", "skucode", F.col("mon").alias("month"))
            .agg(F.coalesce(F.sum("planqty"), F.lit(0.0)).alias("planned_qty")))


def plan_vs_actual_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned quantity beside shipped cases per state, SKU and month, with the variance."""
    joined = _plan_by_state_sku_month(spark, source_dir).join(
        _actual_by_state_sku_month(spark, source_dir), ["statecode", "skucode", "month"], "full")
    planned = F.coalesce("planned_qty", F.lit(0.0)).cast("double")
    actual = F.coalesce("actual_cases", F.lit(0)).cast("long")
    return joined.select("statecode", "skucode", "month", planned.alias("planned_qty"),
                         actual.alias("actual_cases"),
                         (actual - planned).alias("variance"))


PLAN_VS_ACTUAL_MONTHLY_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN}), p AS ({S.PLAN_CLEAN}),
act AS (SELECT statecode, skucode, CAST(date_trunc('month', transactiondate) AS DATE) AS month,
               sum(volumeactualcase) AS actual_cases
        FROM a WHERE transactiondate <> DATE '2999-12-31' AND skucode <> 0 AND statecode <> 'UNK'
        GROUP BY ALL),
pl AS (SELECT statecode, skucode, mon AS month, COALESCE(sum(planqty), 0) AS planned_qty
       FROM p WHERE mon <> DATE '2999-12-31' AND skucode <> 0 AND statecode <> 'UNK'
       GROUP BY ALL)
SELECT COALESCE(pl.statecode, act.statecode) AS statecode,
       COALESCE(pl.skucode, act.skucode) AS skucode,
       COALESCE(pl.month, act.month) AS month,
       CAST(COALESCE(planned_qty, 0) AS DOUBLE) AS planned_qty,
       CAST(COALESCE(actual_cases, 0) AS BIGINT) AS actual_cases,
       CAST(COALESCE(actual_cases, 0) AS DOUBLE) - CAST(COALESCE(planned_qty, 0) AS DOUBLE) AS variance
FROM pl FULL OUTER JOIN act
  ON pl.statecode = act.statecode AND pl.skucode = act.skucode AND pl.month = act.month
"""


def state_plan_attainment_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """States ranked by 2023 attainment: shipped cases over planned quantity."""
    monthly = plan_vs_actual_monthly(spark, source_dir).where(F.year("month") == 2023)
    per_state = (monthly.groupBy("statecode")
                 .agg(F.sum("planned_qty").alias("planned_qty"),
                      F.sum("actual_cases").alias("actual_cases"))
                 .where(F.col("planned_qty") > 0)
                 .withColumn("attainment", F.col("actual_cases") / F.col("planned_qty")))
    # One row per state: a single ranking task over a few dozen rows.
    w = Window.orderBy(F.desc("attainment"), F.asc("statecode"))
    return per_state.withColumn("rank", F.row_number().over(w)).select(
        "statecode", "planned_qty", F.col("actual_cases").cast("long"), "attainment", "rank")


STATE_PLAN_ATTAINMENT_RANK_SQL = f"""
WITH m AS ({PLAN_VS_ACTUAL_MONTHLY_SQL}),
s AS (SELECT statecode, sum(planned_qty) AS planned_qty, CAST(sum(actual_cases) AS BIGINT) AS actual_cases
      FROM m WHERE year(month) = 2023 GROUP BY statecode HAVING sum(planned_qty) > 0)
SELECT statecode, planned_qty, actual_cases, actual_cases / planned_qty AS attainment,
       CAST(row_number() OVER (ORDER BY actual_cases / planned_qty DESC, statecode) AS INTEGER) AS rank
FROM s
"""


def plan_latest_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, SKU and month: revision count and the latest export's quantity."""
    plan = cleaned(spark, source_dir, "sales_plan").where(
        (F.col("mon") != sentinel()) & (F.col("skucode") != 0))
    per_export = plan.groupBy("statecode", "skucode", "mon", "extracted_at").agg(
        F.sum("planqty").alias("qty"))
    return per_export.groupBy("statecode", "skucode", "mon").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.max("extracted_at").alias("latest_extracted_at"),
        F.max_by("qty", "extracted_at").cast("double").alias("planqty_latest"))


PLAN_LATEST_REVISION_SQL = f"""
WITH p AS ({S.PLAN_CLEAN}),
e AS (SELECT statecode, skucode, mon, extracted_at, sum(planqty) AS qty FROM p
      WHERE mon <> DATE '2999-12-31' AND skucode <> 0 GROUP BY ALL)
SELECT statecode, skucode, mon, CAST(count(*) AS BIGINT) AS revisions,
       max(extracted_at) AS latest_extracted_at, CAST(arg_max_null(qty, extracted_at) AS DOUBLE) AS planqty_latest
FROM e GROUP BY statecode, skucode, mon
"""


# -- volume reports -------------------------------------------------------------

def monthly_volume_by_brand_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped cases and lines per brand, state and month."""
    per_sku = dated_actuals(spark, source_dir).groupBy("skucode", "statecode", "month").agg(
        F.sum("volumeactualcase").alias("cases"), F.count(F.lit(1)).alias("lines"))
    return (_with_brand(per_sku, sku_brands(spark, source_dir))
            .groupBy("brandcode", "statecode", "month")
            .agg(F.sum("cases").cast("long").alias("cases"),
                 F.sum("lines").cast("long").alias("lines")))


_BRANDS_SQL = f"""brands AS (SELECT {S.int_('skucode', -1)} AS skucode,
                    min({S.text('brandcode')}) AS brandcode FROM product_master GROUP BY 1)"""

MONTHLY_VOLUME_BY_BRAND_STATE_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN}), {_BRANDS_SQL}
SELECT COALESCE(b.brandcode, 'UNK') AS brandcode, a.statecode,
       CAST(date_trunc('month', a.transactiondate) AS DATE) AS month,
       CAST(sum(a.volumeactualcase) AS BIGINT) AS cases, CAST(count(*) AS BIGINT) AS lines
FROM a LEFT JOIN brands b ON a.skucode = b.skucode
WHERE a.transactiondate <> DATE '2999-12-31'
GROUP BY 1, 2, 3
"""


def brand_yoy_growth(spark: SparkSession, source_dir: str, years=(2022, 2023)) -> DataFrame:
    """Cases per brand and year for ``years``, beside the year before, with growth."""
    per_sku = dated_actuals(spark, source_dir).groupBy(
        "skucode", F.year("transactiondate").alias("year")).agg(
        F.sum("volumeactualcase").alias("cases"))
    yearly = (_with_brand(per_sku, sku_brands(spark, source_dir))
              .groupBy("brandcode", "year").agg(F.sum("cases").alias("cases")))
    # Each yearly sum counts once for its own year and once as the next year's previous one.
    none, cases, prev_cases = F.lit(0).cast("long"), F.col("cases"), F.col("prev_cases")
    twice = yearly.select("brandcode", F.inline(F.array(
        F.struct(F.col("year"), cases.alias("cases"), none.alias("prev_cases")),
        F.struct((F.col("year") + 1).alias("year"), none.alias("cases"), cases.alias("prev_cases")))))
    out = twice.where(F.col("year").isin(list(years))).groupBy("brandcode", "year").agg(
        F.sum("cases").alias("cases"), F.sum("prev_cases").alias("prev_cases"))
    return out.select(
        "brandcode", F.col("year").cast("int"), "cases", "prev_cases",
        F.when(prev_cases != 0, (cases - prev_cases) / prev_cases).alias("growth"))


BRAND_YOY_GROWTH_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN}), {_BRANDS_SQL},
y AS (SELECT COALESCE(b.brandcode, 'UNK') AS brandcode, year(a.transactiondate) AS year,
             sum(a.volumeactualcase) AS cases
      FROM a LEFT JOIN brands b ON a.skucode = b.skucode
      WHERE a.transactiondate <> DATE '2999-12-31' GROUP BY 1, 2),
c AS (SELECT brandcode, year FROM y WHERE year IN (2022, 2023)
      UNION SELECT brandcode, year + 1 FROM y WHERE year + 1 IN (2022, 2023))
SELECT c.brandcode, CAST(c.year AS INTEGER) AS year, CAST(COALESCE(cur.cases, 0) AS BIGINT) AS cases,
       CAST(COALESCE(prev.cases, 0) AS BIGINT) AS prev_cases,
       CASE WHEN COALESCE(prev.cases, 0) <> 0
            THEN (COALESCE(cur.cases, 0) - prev.cases) / CAST(prev.cases AS DOUBLE) END AS growth
FROM c LEFT JOIN y cur ON c.brandcode = cur.brandcode AND c.year = cur.year
LEFT JOIN y prev ON c.brandcode = prev.brandcode AND c.year = prev.year + 1
"""


def sku_rolling_three_month_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per SKU and active month: that month's cases and the three-calendar-month total."""
    monthly = (dated_actuals(spark, source_dir).where(F.col("skucode") != 0)
               .groupBy("skucode", "month").agg(F.sum("volumeactualcase").alias("month_cases")))
    index = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("skucode").orderBy(index).rangeBetween(-2, 0)
    return monthly.select("skucode", "month", F.col("month_cases").cast("long"),
                          F.sum("month_cases").over(w).cast("long").alias("rolling_cases"))


SKU_ROLLING_THREE_MONTH_VOLUME_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN}),
m AS (SELECT skucode, CAST(date_trunc('month', transactiondate) AS DATE) AS month,
             sum(volumeactualcase) AS month_cases
      FROM a WHERE transactiondate <> DATE '2999-12-31' AND skucode <> 0 GROUP BY 1, 2)
SELECT x.skucode, x.month, CAST(x.month_cases AS BIGINT) AS month_cases,
       CAST(sum(y.month_cases) AS BIGINT) AS rolling_cases
FROM m x JOIN m y ON x.skucode = y.skucode AND y.month <= x.month
  AND y.month >= CAST(x.month - INTERVAL 2 MONTH AS DATE)
GROUP BY x.skucode, x.month, x.month_cases
"""


def returns_by_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipped and returned cases per plant, with the returned share."""
    v = F.col("volumeactualcase").cast("long")  # the smallest int has no positive counterpart
    out = dated_actuals(spark, source_dir).groupBy("plantcode", "month").agg(
        F.sum(F.when(v > 0, v).otherwise(0)).alias("shipped_cases"),
        F.sum(F.when(v < 0, -v).otherwise(0)).alias("returned_cases"),
        F.count_if(v < 0).alias("return_lines"))
    return out.select(
        "plantcode", "month", F.col("shipped_cases").cast("long"),
        F.col("returned_cases").cast("long"), F.col("return_lines").cast("long"),
        F.when(F.col("shipped_cases") != 0,
               F.col("returned_cases") / F.col("shipped_cases")).alias("return_share"))


RETURNS_BY_PLANT_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN})
SELECT plantcode, CAST(date_trunc('month', transactiondate) AS DATE) AS month,
       CAST(sum(CASE WHEN volumeactualcase > 0 THEN volumeactualcase ELSE 0 END) AS BIGINT) AS shipped_cases,
       CAST(sum(CASE WHEN volumeactualcase < 0 THEN -CAST(volumeactualcase AS BIGINT) ELSE 0 END) AS BIGINT) AS returned_cases,
       CAST(count(*) FILTER (WHERE volumeactualcase < 0) AS BIGINT) AS return_lines,
       CASE WHEN sum(CASE WHEN volumeactualcase > 0 THEN volumeactualcase ELSE 0 END) <> 0
            THEN sum(CASE WHEN volumeactualcase < 0 THEN -CAST(volumeactualcase AS BIGINT) ELSE 0 END)
                 / CAST(sum(CASE WHEN volumeactualcase > 0 THEN volumeactualcase ELSE 0 END) AS DOUBLE) END
         AS return_share
FROM a WHERE transactiondate <> DATE '2999-12-31' GROUP BY 1, 2
"""


def volume_by_channel_division(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly cases by company, channel and division, with channel/division subtotals."""
    finest = ["companycode", "quarter", "distributionchannel", "division"]
    # The subtotals are taken from the finest groups, so invoice lines are not copied for each.
    groups = dated_actuals(spark, source_dir).withColumn(
        "quarter", P.first_of_quarter("transactiondate")).groupBy(*finest).agg(
        F.sum("volumeactualcase").alias("cases"), F.count(F.lit(1)).alias("lines"))
    c, q, ch, dv = map(F.col, finest)
    out = groups.groupingSets([[c, q, ch, dv], [c, q, ch], [c, q, dv], [c, q]], c, q, ch, dv).agg(
        F.sum("cases").cast("long").alias("cases"), F.sum("lines").cast("long").alias("lines"))
    return out.select("companycode", "quarter", "distributionchannel", "division",
                      "cases", "lines")


VOLUME_BY_CHANNEL_DIVISION_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN})
SELECT companycode, CAST(date_trunc('quarter', transactiondate) AS DATE) AS quarter,
       distributionchannel, division, CAST(sum(volumeactualcase) AS BIGINT) AS cases,
       CAST(count(*) AS BIGINT) AS lines
FROM a WHERE transactiondate <> DATE '2999-12-31'
GROUP BY GROUPING SETS ((companycode, quarter, distributionchannel, division),
                        (companycode, quarter, distributionchannel),
                        (companycode, quarter, division), (companycode, quarter))
"""


# -- customers ---------------------------------------------------------------------

def _customer_month_cases(spark, source_dir, drop_unknown: bool):
    a = dated_actuals(spark, source_dir)
    if drop_unknown:
        a = a.where(F.col("customercode") != P.UNKNOWN_TEXT)
    return a.groupBy("month", "customercode").agg(
        F.sum("volumeactualcase").cast("long").alias("cases"))


def top_customers_per_month(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The five largest customers by cases in every month, ranked 1..5."""
    per = _customer_month_cases(spark, source_dir, drop_unknown=True)
    ranked = top_k(per, ["month"], [F.desc("cases"), F.asc("customercode")], k,
                   bucket_by=["customercode"])
    return ranked.select("month", F.col("rank").cast("int"), "customercode", "cases")


TOP_CUSTOMERS_PER_MONTH_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN}),
m AS (SELECT CAST(date_trunc('month', transactiondate) AS DATE) AS month, customercode,
             CAST(sum(volumeactualcase) AS BIGINT) AS cases
      FROM a WHERE transactiondate <> DATE '2999-12-31' AND customercode <> 'UNK' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY cases DESC, customercode) AS rk FROM m)
SELECT month, CAST(rk AS INTEGER) AS rank, customercode, cases FROM r WHERE rk <= 5
"""


def customer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the shares of cases taken by the largest and the ten largest customers."""
    per = _customer_month_cases(spark, source_dir, drop_unknown=False)
    totals = per.groupBy("month").agg(F.sum("cases").alias("total_cases"))
    top10 = top_k(per, ["month"], [F.desc("cases"), F.asc("customercode")], 10,
                  bucket_by=["customercode"])
    summary = top10.groupBy("month").agg(
        F.sum("cases").alias("top10_cases"),
        F.min_by("customercode", "rank").alias("top_customer"),
        F.min_by("cases", "rank").alias("top1_cases"))
    out = totals.join(summary, "month")

    def share(c):
        return F.when(F.col("total_cases") != 0, F.col(c) / F.col("total_cases"))

    return out.select("month", F.col("total_cases").cast("long"), "top_customer",
                      share("top1_cases").alias("top1_share"),
                      share("top10_cases").alias("top10_share"))


CUSTOMER_CONCENTRATION_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN}),
m AS (SELECT CAST(date_trunc('month', transactiondate) AS DATE) AS month, customercode,
             sum(volumeactualcase) AS cases
      FROM a WHERE transactiondate <> DATE '2999-12-31' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY cases DESC, customercode) AS rk FROM m)
SELECT month, CAST(sum(cases) AS BIGINT) AS total_cases,
       max(customercode) FILTER (WHERE rk = 1) AS top_customer,
       CASE WHEN sum(cases) <> 0 THEN max(cases) FILTER (WHERE rk = 1) / CAST(sum(cases) AS DOUBLE) END AS top1_share,
       CASE WHEN sum(cases) <> 0 THEN sum(cases) FILTER (WHERE rk <= 10) / CAST(sum(cases) AS DOUBLE) END AS top10_share
FROM r GROUP BY month
"""


def customer_purchase_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first and last purchase, active months, lines and cases."""
    a = dated_actuals(spark, source_dir).where(F.col("customercode") != P.UNKNOWN_TEXT)
    per_month = a.groupBy("customercode", "month").agg(
        F.min("transactiondate").alias("first_date"), F.max("transactiondate").alias("last_date"),
        F.count(F.lit(1)).alias("lines"), F.sum("volumeactualcase").alias("cases"))
    return per_month.groupBy("customercode").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("active_months"),
        F.sum("lines").cast("long").alias("lines"), F.sum("cases").cast("long").alias("cases"))


CUSTOMER_PURCHASE_SPAN_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN})
SELECT customercode, min(transactiondate) AS first_date, max(transactiondate) AS last_date,
       CAST(count(DISTINCT date_trunc('month', transactiondate)) AS BIGINT) AS active_months,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(volumeactualcase) AS BIGINT) AS cases
FROM a WHERE transactiondate <> DATE '2999-12-31' AND customercode <> 'UNK' GROUP BY 1
"""


def customer_master_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """One geography per customer code from its latest extract; codes whose latest
    rows disagree on country or state are left out."""
    cm = cleaned(spark, source_dir, "customer_master")
    latest = cm.groupBy("customercode").agg(F.max("extracted_at").alias("extracted_at"))
    rows = cm.join(latest, ["customercode", "extracted_at"])
    return (rows.groupBy("customercode")
            .agg(F.min("countrycode").alias("master_countrycode"),
                 F.max("countrycode").alias("c_hi"),
                 F.min("statecode").alias("master_statecode"), F.max("statecode").alias("s_hi"))
            .where((F.col("master_countrycode") == F.col("c_hi"))
                   & (F.col("master_statecode") == F.col("s_hi")))
            .select("customercode", "master_countrycode", "master_statecode"))


def customer_geography_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actuals lines whose country and state disagree with the customer master."""
    a = cleaned(spark, source_dir, "sales_actuals")
    reported = a.groupBy("customercode", "countrycode", "statecode").agg(
        F.count(F.lit(1)).alias("lines"))
    master = customer_master_current(spark, source_dir)
    out = reported.join(master, "customercode").where(
        (F.col("countrycode") != F.col("master_countrycode"))
        | (F.col("statecode") != F.col("master_statecode")))
    return out.select("customercode", "countrycode", "statecode", "master_countrycode",
                      "master_statecode", F.col("lines").cast("long"))


CUSTOMER_GEOGRAPHY_MISMATCH_SQL = f"""
WITH a AS ({S.ACTUALS_CLEAN}),
cm AS (SELECT {S.text('CustomerCode')} AS code, {S.text('CountryCode')} AS cc,
              {S.text('StateCode')} AS sc, extracted_at FROM customer_master),
l AS (SELECT cm.* FROM cm JOIN (SELECT code, max(extracted_at) AS m FROM cm GROUP BY code) x
      ON cm.code = x.code AND cm.extracted_at = x.m),
m AS (SELECT code, min(cc) AS mc, min(sc) AS ms FROM l GROUP BY code
      HAVING min(cc) = max(cc) AND min(sc) = max(sc))
SELECT a.customercode, a.countrycode, a.statecode, m.mc AS master_countrycode,
       m.ms AS master_statecode, CAST(count(*) AS BIGINT) AS lines
FROM a JOIN m ON a.customercode = m.code
WHERE a.countrycode <> m.mc OR a.statecode <> m.ms
GROUP BY 1, 2, 3, 4, 5
"""


def customer_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer codes held in two or more differing versions, with the names involved."""
    cm = read_source(spark, source_dir, "customer_master")
    body = [c for c in cm.columns if c != "extracted_at"]
    versions = cm.groupBy(*body).agg(F.min("extracted_at").alias("lo"),
                                     F.max("extracted_at").alias("hi"))
    out = versions.groupBy("CustomerCode").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("CustomerName")).alias("names"),
        F.min("lo").alias("first_extracted_at"), F.max("hi").alias("last_extracted_at"))
    return out.where(F.col("versions") >= 2).select(
        F.col("CustomerCode").alias("customercode"), F.col("versions").cast("long"), "names",
        "first_extracted_at", "last_extracted_at")


CUSTOMER_VERSION_CONFLICTS_SQL = """
WITH v AS (SELECT * EXCLUDE (extracted_at), min(extracted_at) AS lo, max(extracted_at) AS hi
           FROM customer_master GROUP BY ALL)
SELECT "CustomerCode" AS customercode, CAST(count(*) AS BIGINT) AS versions,
       list_sort(list_distinct(list("CustomerName") FILTER (WHERE "CustomerName" IS NOT NULL))) AS names,
       min(lo) AS first_extracted_at, max(hi) AS last_extracted_at
FROM v GROUP BY "CustomerCode" HAVING count(*) >= 2
"""


# -- products ------------------------------------------------------------------------

def product_duplicate_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs listed more than once in the product master, with states and item names."""
    p = read_source(spark, source_dir, "product_master")
    sku = F.trim(F.col("skucode"))
    out = (p.where(~P.is_missing_text("skucode"))
           .groupBy(sku.alias("skucode"))
           .agg(F.count(F.lit(1)).alias("listings"),
                F.array_sort(F.collect_set("statecode")).alias("statecodes"),
                F.array_sort(F.collect_set("itemname")).alias("itemnames")))
    return out.where(F.col("listings") >= 2).select(
        "skucode", F.col("listings").cast("long"), "statecodes", "itemnames")


PRODUCT_DUPLICATE_SKUS_SQL = """
SELECT trim(skucode) AS skucode, CAST(count(*) AS BIGINT) AS listings,
       list_sort(list_distinct(list(statecode) FILTER (WHERE statecode IS NOT NULL))) AS statecodes,
       list_sort(list_distinct(list(itemname) FILTER (WHERE itemname IS NOT NULL))) AS itemnames
FROM product_master WHERE skucode IS NOT NULL AND skucode <> 'NULL'
GROUP BY 1 HAVING count(*) >= 2
"""


# -- promotions -------------------------------------------------------------------------

def promotion_window_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases each retailer bought inside each active promotion's validity window."""
    mapping = (activation_mapping_rows(spark, source_dir)
               .where((F.col("is_active") == 1) & (F.col("effective_from") != sentinel()))
               .select("promotion_code", "retailer_code", "effective_from", "effective_to")
               .distinct())
    daily = dated_actuals(spark, source_dir).groupBy("customercode", "transactiondate").agg(
        F.count(F.lit(1)).alias("promo_lines"), F.sum("volumeactualcase").alias("promo_cases"))
    return window_totals(daily, "customercode", "transactiondate", ["promo_lines", "promo_cases"],
                         mapping, "retailer_code", "effective_from", "effective_to")


PROMOTION_WINDOW_VOLUME_SQL = f"""
WITH m AS (SELECT DISTINCT promotion_code, retailer_code, effective_from, effective_to
           FROM ({ACTIVATION_MAPPING_CLEAN_SQL})
           WHERE is_active = 1 AND effective_from <> DATE '2999-12-31'),
a AS ({S.ACTUALS_CLEAN})
SELECT m.promotion_code, m.retailer_code, m.effective_from, m.effective_to,
       CAST(count(a.customercode) AS BIGINT) AS promo_lines,
       CAST(COALESCE(sum(a.volumeactualcase), 0) AS BIGINT) AS promo_cases
FROM m LEFT JOIN a ON a.customercode = m.retailer_code
  AND a.transactiondate <> DATE '2999-12-31'
  AND a.transactiondate BETWEEN m.effective_from AND m.effective_to
GROUP BY 1, 2, 3, 4
"""


# -- plan revisions -----------------------------------------------------------------------

def plan_revision_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each plan export changed the planned quantity of a state, SKU and month.

    Per (statecode, skucode, mon) and export time: the quantity that export
    plans (sum of its non-NULL quantities, NULL if it has none), the previous
    export's quantity and the change between them (NULL for the first export
    or when either side is NULL).
    """
    plan = cleaned(spark, source_dir, "sales_plan").where(
        (F.col("mon") != sentinel()) & (F.col("skucode") != 0))
    per_export = plan.groupBy("statecode", "skucode", "mon", "extracted_at").agg(
        F.sum("planqty").cast("double").alias("planqty"))
    # Each (state, SKU, month) holds one row per export: small ordered groups.
    w = Window.partitionBy("statecode", "skucode", "mon").orderBy("extracted_at")
    prev = F.lag("planqty").over(w)
    return per_export.select(
        "statecode", "skucode", "mon", "extracted_at", "planqty",
        F.lag("extracted_at").over(w).alias("previous_extracted_at"),
        prev.alias("previous_planqty"), (F.col("planqty") - prev).alias("change"))


PLAN_REVISION_CHANGES_SQL = f"""
WITH p AS ({S.PLAN_CLEAN}),
e AS (SELECT statecode, skucode, mon, extracted_at, CAST(sum(planqty) AS DOUBLE) AS planqty FROM p
      WHERE mon <> DATE '2999-12-31' AND skucode <> 0 GROUP BY ALL)
SELECT statecode, skucode, mon, extracted_at, planqty,
       lag(extracted_at) OVER w AS previous_extracted_at,
       lag(planqty) OVER w AS previous_planqty,
       planqty - lag(planqty) OVER w AS change
FROM e WINDOW w AS (PARTITION BY statecode, skucode, mon ORDER BY extracted_at)
"""
