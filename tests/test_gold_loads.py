import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.operators.load_log import RunClock, read_log
from cellar.plans import gold_loads as G
from cellar.sources.warehouse import Warehouse
from conftest import assert_matches_sql, assert_same_bag, duck, rows_of

T0 = dt.datetime(2024, 1, 1)

CASES = [
    ("gold_geography_reload", G.gold_geography_reload, G.GOLD_GEOGRAPHY_RELOAD_SQL),
    ("gold_tse_reload", G.gold_tse_reload, G.GOLD_TSE_RELOAD_SQL),
    ("gold_activation_mapping_reload", G.gold_activation_mapping_reload,
     G.GOLD_ACTIVATION_MAPPING_RELOAD_SQL),
    ("gold_plan_delete_load", G.gold_plan_delete_load, G.GOLD_PLAN_DELETE_LOAD_SQL),
    ("late_arrivals_report", G.late_arrivals_report, G.LATE_ARRIVALS_REPORT_SQL),
    ("actuals_batch_replay", G.actuals_batch_replay, G.ACTUALS_BATCH_REPLAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_load_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_reload_logs_change_in_rows(spark, sf0001):
    wh = Warehouse.fresh(spark)
    first = G.gold_geography_reload(spark, sf0001, wh).count()
    G.gold_geography_reload(spark, sf0001, wh)
    log = sorted((r.status, r.records_processed, r.next_run is not None)
                 for r in read_log(wh).collect())
    assert log == [("Completed", 0, True), ("Completed", first, True)]


def test_customer_dimension_matches_sql(spark, sf001):
    out = G.gold_customer_create(spark, sf001, clock=RunClock(stamp=T0, user="etl"))
    audit = out.select("created_at", "created_by", "updated_at").distinct().collect()
    assert [tuple(r) for r in audit] == [(T0, "etl", None)]
    assert_matches_sql(out.drop("created_at", "created_by", "updated_at"), sf001,
                       G.CUSTOMER_DIMENSION_SQL)


def test_company_initial_matches_sql(spark, sf001):
    out = G.gold_company_initial_load(spark, sf001, clock=RunClock(stamp=T0))
    assert_matches_sql(out.drop("created_at", "created_by", "updated_at"), sf001,
                       G.COMPANY_INITIAL_SQL)


def test_batch_replay_resumes_without_repeating(spark, sf0001):
    wh = Warehouse.fresh(spark)
    clock = RunClock(stamp=T0)
    G.actuals_batch_replay(spark, sf0001, wh, clock, max_batches=40)
    G.actuals_batch_replay(spark, sf0001, wh, clock, max_batches=25)
    final = G.actuals_batch_replay(spark, sf0001, wh, clock)
    assert_same_bag(rows_of(final), duck(sf0001, G.ACTUALS_BATCH_REPLAY_SQL))
    again = G.actuals_batch_replay(spark, sf0001, wh, clock)
    assert again.count() == final.count()
    batches = duck(sf0001, "SELECT count(DISTINCT extracted_at) FROM sales_actuals")[0][0]
    assert read_log(wh).count() == batches
    logged = read_log(wh).agg(F.sum("records_processed")).first()[0]
    assert logged == final.count()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_load_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_customer_and_company_on_odd_rows(spark, odd_dir):
    out = G.gold_customer_create(spark, odd_dir, clock=RunClock(stamp=T0, user="etl"))
    assert_matches_sql(out.drop("created_at", "created_by", "updated_at"), odd_dir,
                       G.CUSTOMER_DIMENSION_SQL)
