import datetime as dt

import pytest

from cellar.functions import parsing as P
from cellar.plans import silver
from conftest import assert_matches_sql

CASES = [
    ("silver_actuals", silver.silver_actuals, silver.SILVER_ACTUALS_SQL),
    ("silver_plan", silver.silver_plan, silver.SILVER_PLAN_SQL),
    ("silver_customer", silver.silver_customer, silver.SILVER_CUSTOMER_SQL),
    ("silver_outlet", silver.silver_outlet, silver.SILVER_OUTLET_SQL),
    ("silver_product", silver.silver_product, silver.SILVER_PRODUCT_SQL),
    ("silver_tse", silver.silver_tse, silver.SILVER_TSE_SQL),
    ("silver_plant", silver.silver_plant, silver.SILVER_PLANT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_on_odd_rows(spark, name, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the test data")
    assert_matches_sql(job(spark, odd), odd, sql)


def test_parsers_hand_cases(spark):
    rows = [(" 12 ",), ("12.7",), ("-12.7",), ("1e3",), ("NULL",), ("3000000000",), (None,),
            ("12.",), ("+5",), ("007",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(P.parse_int("v")).collect()]
    assert got == [12, 12, -12, None, None, None, None, None, None, 7]


def test_dates_and_month_labels(spark):
    df = spark.createDataFrame(
        [("31-01-2023", "Jan-23"), ("31-02-2023", "JAN 23"), ("1-2-2023", "Jan-99"),
         ("2023-01-31", "Jan-2023"), (None, "Sept-23")], "d string, m string")
    got = df.select(P.parse_day_first_date("d"), P.parse_month_label("m")).collect()
    assert [r[0] for r in got] == [dt.date(2023, 1, 31), None, None, None, None]
    assert [r[1] for r in got] == [dt.date(2023, 1, 1), dt.date(2023, 1, 1),
                                   dt.date(2099, 1, 1), dt.date(2020, 1, 1), None]


def test_flags_and_age(spark):
    df = spark.createDataFrame([(" Yes ",), ("Active",), ("0",), (None,)], "f string")
    assert [r[0] for r in df.select(P.parse_bool("f")).collect()] == [True, None, False, None]
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 11, 12)
    ages = spark.range(1).select(
        P.age_in_days(P.timestamp_lit(t0), P.timestamp_lit(t1)),
        P.age_in_days(P.timestamp_lit(t1), P.timestamp_lit(t0)),
        P.age_in_days(P.timestamp_lit(t0), P.timestamp_lit(None)),
        P.age_in_days(P.timestamp_lit(dt.datetime(2024, 1, 1, 23)),
                      P.timestamp_lit(dt.datetime(2024, 1, 2, 1)))).first()
    assert tuple(ages) == (10.0, -11.0, 0.0, 0.0)


def test_cleaning_keeps_text_case(spark):
    # Made-up rows for the test: text NULL, lower-case null and empty text.
    df = spark.createDataFrame([("NULL",), ("null",), ("",), (None,)], "companycode string")
    from cellar.operators.cleaning import TableSpec, clean
    out = [r[0] for r in clean(df, TableSpec("t")).collect()]
    assert out == ["UNK", "null", "", "UNK"]
