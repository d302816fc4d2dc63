"""Hand-written cases at the edges of parsing, storage and repeated loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.load_log import RunClock
from cellar.operators.loads import incremental_load
from cellar.plans import  reports
from cellar.sources.warehouse import Warehouse
from cellar.streaming.jobs import DAILY_TABLE, daily_volume_step
from cellar.plans.tables import read_source


@pytest.mark.parametrize("text,whole,decimal", [
    ("12", 12, 12.0), ("12\n", None, None), (" 12 ", 12, 12.0), ("1e50", None, None),
    ("2147483647", 2147483647, 2147483648.0), ("2147483648", None, 2147483648.0),
    ("-2147483648", -2147483648, -2147483648.0), (None, None, None),
])
def test_numbers_in_text(spark, text, whole, decimal):
    row = spark.createDataFrame([(text,)], "t string").select(P.parse_int("t"), P.parse_float("t")).first()
    assert tuple(row) == (whole, decimal)


def test_returns_hold_the_smallest_volume(spark, monkeypatch):
    rows = spark.createDataFrame([(7, dt.date(2023, 1, 1), -2147483648)],
                                 "plantcode int, month date, volumeactualcase int")
    monkeypatch.setattr(reports, "dated_actuals", lambda *_: rows)
    assert reports.returns_by_plant(spark, "").first().returned_cases == 2147483648


def test_loading_again_repeats_no_rejects(spark):
    wh = Warehouse.fresh(spark)
    rows = spark.createDataFrame([(1, P.UNKNOWN_DATE), (1, P.UNKNOWN_DATE), (2, dt.date(2023, 1, 1))],
                                 "id int, day date")
    for _ in range(2):
        incremental_load(wh, "facts", rows, "day", RunClock(), rejects_table="facts_rejects")
    assert (wh.read("facts").count(), wh.read("facts_rejects").count()) == (1, 2)


def test_partition_text_and_column_case_survive(spark):
    wh = Warehouse.fresh(spark)
    wh.replace(spark.createDataFrame([("a", "007")], "v string, code string"), "parts", ["code"])
    assert wh.read("parts").first().code == "007"
    wh.replace(spark.createDataFrame([(1,)], "v int"), "log")
    wh.append_evolving(spark.createDataFrame([(2,)], "V int"), "log")
    assert sorted(r.v for r in wh.read("log").collect()) == [1, 2]


def test_failed_recreate_keeps_the_table(spark):
    wh = Warehouse.fresh(spark)
    wh.replace(spark.createDataFrame([(1,)], "v int"), "t")
    broken = spark.createDataFrame([(1,)], "v int").select(F.raise_error(F.lit("made to fail")).cast("int").alias("v"))
    with pytest.raises(Exception, match="made to fail"):
        wh.recreate(broken, "t")
    assert wh.read("t").first().v == 1


def test_one_landing_instant_in_two_batches(spark, sf0001):
    """Two valid rows of one instant, a month apart, both count whichever comes first."""
    raw = read_source(spark, sf0001, "sales_actuals").limit(1)
    at = F.lit("2023-03-01 00:00:00").cast("timestamp_ntz")

    def row(day):
        return raw.withColumns({"transactiondate": F.lit(day), "volumeactualcase": F.lit("1"), "extracted_at": at})

    wh = Warehouse.fresh(spark)
    daily_volume_step(wh, row("28-02-2023"), 0)
    daily_volume_step(wh, row("01-02-2023"), 1)
    assert wh.read(DAILY_TABLE).count() == 2


def test_plain_numbers_and_dates_are_read_without_patterns(spark):
    whole = {"400175": 400175, "-3": -3, "007": 7, "-0": 0, " 5 ": 5, "12.7": 12, "+5": None, "5\n": None, "1e3": None,
             "2147483648": None, "": None}
    days = {"29-02-2020": "2020-02-29", "29-02-2021": None, "1 -02-2021": None, "01-01-2021\n": None, "01/01/2021": None}
    rows = spark.createDataFrame([(t,) for t in [*whole, *days]], "t string")
    got = {r[0]: r[1:] for r in rows.select("t", P.parse_int("t"), P.parse_day_first_date("t").cast("string")).collect()}
    assert {t: got[t][0] for t in whole} == whole and {t: got[t][1] for t in days} == days
    assert "RLIKE" not in rows.select(P.parse_day_first_date("t"))._jdf.queryExecution().analyzed().toString()
    # The pattern is only the second choice for numbers.
    plan = rows.select(P.parse_int("t"))._jdf.queryExecution().analyzed().toString()
    assert "coalesce(" in plan and plan.index("coalesce(") < plan.index("regexp_extract")
