"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.plans import sql_text as S
from cellar.plans.silver import cleaned
from cellar.session import materialize


def baskets(sales: DataFrame) -> DataFrame:
    """(skus, baskets): each set of SKUs that customers bought on one day, and how often.

    Only shipped volumes of known customers, SKUs and days count. Equal sets are one row, so
    what follows grows with the variety of baskets. A set is never larger than the product range.
    """
    bought = sales.where((F.col("transactiondate") != P.date_lit(P.UNKNOWN_DATE)) & (F.col("skucode") != 0)
                         & (F.col("customercode") != P.UNKNOWN_TEXT) & (F.col("volumeactualcase") > 0))
    return (bought.groupBy("customercode", "transactiondate").agg(F.sort_array(F.collect_set("skucode")).alias("skus"))
            .groupBy("skus").agg(F.count(F.lit(1)).alias("baskets")))


def sku_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of SKUs that share a basket, with how much more often they do than by chance (lift)."""
    sets = materialize(baskets(cleaned(spark, source_dir, "sales_actuals")))
    total = sets.agg(F.sum("baskets")).first()[0] or 0
    single = materialize(sets.select(F.explode("skus").alias("sku"), "baskets").groupBy("sku").agg(F.sum("baskets").alias("n")))
    pairs = (sets.select(F.posexplode("skus").alias("at", "sku_a"), "skus", "baskets")
             .select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"), "baskets")
             .groupBy("sku_a", "sku_b").agg(F.sum("baskets").alias("baskets_both")))
    counted = pairs.join(single.select(F.col("sku").alias("sku_a"), F.col("n").alias("baskets_a")), "sku_a").join(
        single.select(F.col("sku").alias("sku_b"), F.col("n").alias("baskets_b")), "sku_b")
    lift = F.col("baskets_both") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return counted.select("sku_a", "sku_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


SKU_PAIRS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT customercode, transactiondate, skucode AS sku FROM ({S.ACTUALS_CLEAN})
           WHERE transactiondate <> DATE '2999-12-31' AND customercode <> 'UNK' AND skucode <> 0 AND volumeactualcase > 0),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY sku),
p AS (SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS both_
      FROM b x JOIN b y USING (customercode, transactiondate) WHERE x.sku < y.sku GROUP BY ALL)
SELECT sku_a, sku_b, both_, na.n, nb.n,
       CAST(both_ AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT customercode, transactiondate FROM b)) / (na.n * nb.n)
FROM p JOIN n na ON na.sku = sku_a JOIN n nb ON nb.sku = sku_b
"""
