"""Erasing customers who left: every value, every stored copy, nothing else."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.plans.erasure import (CUSTOMER_EXTRACTS, PART, EarlierVersions, PersonalTable, customers_who_left,
                                  erase_customers, store_by_customer)
from cellar.sources.warehouse import Warehouse

SALES = PersonalTable("sales", "customercode", ("customername",))
DAYS = [dt.datetime(2024, 1, d) for d in (1, 2)]
# Made-up customers: B and D are missing from the second extract.
EXTRACTS = [("A", "Ann", DAYS[0]), ("A", "Ann", DAYS[1]), ("B", "Bob", DAYS[0]), ("B", "Bob", DAYS[0]),
            ("D", None, DAYS[0]), ("b", "Bob", DAYS[1])]
SOLD = [("A", "Ann", 1), ("B", "Bob", 2), ("B", None, 3), ("B", "UNK", 4), ("b", "Bob", 5), (None, "Bob", 6), ("C", "Cy", 7)]


def stored(spark):
    wh = Warehouse.fresh(spark)
    extracts = spark.createDataFrame(EXTRACTS, "CustomerCode string, CustomerName string, extracted_at timestamp_ntz")
    store_by_customer(wh, extracts, CUSTOMER_EXTRACTS, parts=8)
    store_by_customer(wh, spark.createDataFrame(SOLD, "customercode string, customername string, n int"), SALES, parts=8)
    return wh


def test_customers_who_left_are_erased_everywhere(spark):
    wh = stored(spark)
    left = customers_who_left(wh.read("customer_extracts"))
    assert sorted(r.code for r in left.collect()) == ["B", "D"]
    specs = (SALES, CUSTOMER_EXTRACTS)
    assert [tuple(r) for r in erase_customers(wh, left, specs).collect()] == [
        ("sales", 7, 2, 1), ("customer_extracts", 6, 3, 2)]
    want = {(c, "UNK" if c == "B" else name, n) for c, name, n in SOLD}
    assert {tuple(r) for r in wh.read("sales").drop(PART).collect()} == want
    # The files below the table's folder hold what the table shows and nothing else.
    files = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/sales")
    assert {tuple(r) for r in files.select("customercode", "customername", "n").collect()} == want and files.count() == 7
    again = erase_customers(wh, customers_who_left(wh.read("customer_extracts")), specs)
    assert [r.rows_changed for r in again.collect()] == [0, 0]


def test_nothing_is_erased_beside_earlier_versions(spark):
    wh = stored(spark)
    store_by_customer(wh, wh.read("sales").drop(PART), SALES)
    with pytest.raises(EarlierVersions):
        erase_customers(wh, customers_who_left(wh.read("customer_extracts")), (SALES,))
    assert wh.read("sales").where(F.col("customername") == "Bob").count() == 3
