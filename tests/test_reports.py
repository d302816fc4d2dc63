import pytest
from pyspark.sql import functions as F

from cellar.plans import reports as R
from conftest import assert_matches_sql

CASES = [
    ("plan_vs_actual_monthly", R.plan_vs_actual_monthly, R.PLAN_VS_ACTUAL_MONTHLY_SQL),
    ("state_plan_attainment_rank", R.state_plan_attainment_rank, R.STATE_PLAN_ATTAINMENT_RANK_SQL),
    ("plan_latest_revision", R.plan_latest_revision, R.PLAN_LATEST_REVISION_SQL),
    ("monthly_volume_by_brand_state", R.monthly_volume_by_brand_state,
     R.MONTHLY_VOLUME_BY_BRAND_STATE_SQL),
    ("brand_yoy_growth", R.brand_yoy_growth, R.BRAND_YOY_GROWTH_SQL),
    ("sku_rolling_three_month_volume", R.sku_rolling_three_month_volume,
     R.SKU_ROLLING_THREE_MONTH_VOLUME_SQL),
    ("returns_by_plant", R.returns_by_plant, R.RETURNS_BY_PLANT_SQL),
    ("volume_by_channel_division", R.volume_by_channel_division, R.VOLUME_BY_CHANNEL_DIVISION_SQL),
    ("top_customers_per_month", R.top_customers_per_month, R.TOP_CUSTOMERS_PER_MONTH_SQL),
    ("customer_concentration", R.customer_concentration, R.CUSTOMER_CONCENTRATION_SQL),
    ("customer_purchase_span", R.customer_purchase_span, R.CUSTOMER_PURCHASE_SPAN_SQL),
    ("customer_geography_mismatch", R.customer_geography_mismatch,
     R.CUSTOMER_GEOGRAPHY_MISMATCH_SQL),
    ("customer_version_conflicts", R.customer_version_conflicts,
     R.CUSTOMER_VERSION_CONFLICTS_SQL),
    ("product_duplicate_skus", R.product_duplicate_skus, R.PRODUCT_DUPLICATE_SKUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_promotion_window_volume(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_matches_sql(R.promotion_window_volume(spark, d), d, R.PROMOTION_WINDOW_VOLUME_SQL)


def test_window_totals_hand_case(spark):
    from cellar.operators.windows import window_totals
    daily = spark.createDataFrame(
        [("A", "2023-01-01", 1, 10), ("A", "2023-01-05", 2, 20), ("A", "2023-01-09", 4, 40),
         ("B", "2023-01-05", 8, 80)], "k string, d string, n long, c long"
    ).withColumn("d", F.to_date("d"))
    windows = spark.createDataFrame(
        [("A", "2023-01-02", "2023-01-09"), ("A", "2023-01-05", "2023-01-05"),
         ("A", "2023-01-09", "2023-01-01"), ("B", "2023-01-01", "2999-12-31"),
         ("C", "2023-01-01", "2023-12-31")], "k string, s string, e string"
    ).withColumn("s", F.to_date("s")).withColumn("e", F.to_date("e"))
    got = sorted(tuple(r) for r in window_totals(daily, "k", "d", ["n", "c"], windows, "k", "s", "e")
                 .select("k", F.col("s").cast("string"), "n", "c").collect())
    assert got == [("A", "2023-01-02", 6, 60), ("A", "2023-01-05", 2, 20), ("A", "2023-01-09", 0, 0),
                   ("B", "2023-01-01", 8, 80), ("C", "2023-01-01", 0, 0)]


def test_plan_revision_changes(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_matches_sql(R.plan_revision_changes(spark, d), d, R.PLAN_REVISION_CHANGES_SQL)
