"""Later corrections of the sales fact. Rows written out here are made up for the tests."""

import datetime as dt

import pytest

from cellar.operators.load_log import RunClock, read_log
from cellar.plans import restatement, territories
from cellar.plans.gold_loads import FACT_TABLE
from cellar.plans.silver import cleaned
from cellar.sources.warehouse import Warehouse
from conftest import assert_matches_sql, assert_same_bag, rows_of

CLOCK = RunClock(stamp=dt.datetime(2024, 1, 1), user="etl")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatement_completes_the_fact_once(spark, sf0001, odd_dir, scale):
    folder, wh = odd_dir if scale == "odd" else sf0001, Warehouse.fresh(spark)
    assert_matches_sql(restatement.late_actuals_restatement(spark, folder, wh, CLOCK), folder,
                       restatement.LATE_ACTUALS_RESTATEMENT_SQL)
    source = cleaned(spark, folder, "sales_actuals").where("transactiondate <> date'2999-12-31'")
    assert_same_bag(rows_of(wh.read(FACT_TABLE).select(*source.columns)), rows_of(source))
    loads = read_log(wh).count()
    assert restatement.late_actuals_restatement(spark, folder, wh, CLOCK).count() == 0
    assert read_log(wh).count() == loads + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_territories_match_sql(spark, sf0001, odd_dir, scale):
    folder = odd_dir if scale == "odd" else sf0001
    assert_matches_sql(territories.sales_by_customer_territory(spark, folder), folder,
                       territories.SALES_BY_CUSTOMER_TERRITORY_SQL)
