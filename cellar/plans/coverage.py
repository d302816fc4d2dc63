"""Customer history over master extracts, and how well outlets are placed on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.load_log import RunClock
from cellar.operators.scd import VALID_FROM, VALID_TO
from cellar.plans import sql_text as S
from cellar.plans.histories import HistorySpec, load_snapshots
from cellar.plans.silver import cleaned
from cellar.plans.tables import read_source
from cellar.session import materialize
from cellar.sources.warehouse import Warehouse

CUSTOMER_HISTORY = "customer_history"
CUSTOMER_TRACKED = ["customername", "countrycode", "zonecode", "statecode"]


def customer_versions(raw: DataFrame) -> tuple[DataFrame, None]:
    """One row of tracked values per customer and extract; none is rejected.

    If an extract holds differing rows for one customer, the first in column order counts.
    """
    columns = {c.lower(): c for c in raw.columns}
    text = [P.text_or_unknown(columns[c]).alias(c) for c in ["customercode", *CUSTOMER_TRACKED]]
    return raw.select("extracted_at", *text).groupBy("extracted_at", "customercode").agg(
        F.min(F.struct(*CUSTOMER_TRACKED)).alias("first")).select("extracted_at", "customercode", "first.*"), None


CUSTOMERS = HistorySpec(CUSTOMER_HISTORY, "customer_master_key", ["customercode"], CUSTOMER_TRACKED, [], customer_versions)


def customer_scd2_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                          clock: RunClock | None = None) -> DataFrame:
    """Type-2 history of customers' names and geography, with one log row per extract."""
    warehouse = warehouse or Warehouse.fresh(spark)
    load_snapshots(warehouse, CUSTOMERS, read_source(spark, source_dir, "customer_extracts"), clock or RunClock())
    return warehouse.read(CUSTOMER_HISTORY).select(
        "customer_master_key", "customercode", *CUSTOMER_TRACKED, VALID_FROM, VALID_TO)


def outlet_geography_coverage(spark: SparkSession, source_dir: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Outlets per snapshot, geography key and status; outlets whose key is unknown go to a table."""
    warehouse = warehouse or Warehouse.fresh(spark)
    outlets = cleaned(spark, source_dir, "outlet_master").select(
        "extracted_at", "geo_key", "outlet_status", "outlet_code")
    keys = read_source(spark, source_dir, "geography_keys").select(
        F.col("geo_key").alias("known"), "countrycode", "statecode")
    # Repeated rows collapse before the join, which then sees one row per outlet, key and status.
    placed = materialize(outlets.distinct().join(keys, F.col("geo_key") == F.col("known"), "left"))
    unmatched = placed.where("known is null").select("extracted_at", "outlet_code", "geo_key").distinct()
    warehouse.replace(unmatched, "outlets_without_geography")
    return placed.groupBy("extracted_at", "geo_key", "outlet_status", F.col("known").isNotNull().alias("matched"),
                          "countrycode", "statecode").agg(F.count(F.lit(1)).alias("outlets")).select(
        "extracted_at", "geo_key", "outlet_status", "outlets", "matched", "countrycode", "statecode")


OUTLET_GEOGRAPHY_COVERAGE_SQL = f"""
WITH o AS (
  SELECT DISTINCT extracted_at, CAST(coalesce({S.int_('geo_key')}, -1) AS INT) AS geo_key,
    CASE WHEN outlet_status IS NULL OR outlet_status = 'NULL' THEN 'UNK' ELSE outlet_status END AS outlet_status,
    CASE WHEN outlet_code IS NULL OR outlet_code = 'NULL' THEN 'UNK' ELSE outlet_code END AS outlet_code
  FROM outlet_master)
SELECT o.extracted_at, o.geo_key, o.outlet_status, count(*) AS outlets, k.geo_key IS NOT NULL AS matched,
       k.countrycode, k.statecode
FROM o LEFT JOIN geography_keys k ON k.geo_key = o.geo_key
GROUP BY ALL
"""
