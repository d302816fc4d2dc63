"""Large tables are written without a sort, a second copy of their text or a needless shuffle."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cellar.plans.erasure import CUSTOMER_EXTRACTS, erase_customers, store_by_customer
from cellar.session import scratch_path
from cellar.sources.files import read_csv_lines
from cellar.sources.warehouse import Warehouse

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitions_are_written_without_a_sort(spark, monkeypatch):
    seen, save = [], DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: (seen.append(spark.conf.get(OPEN_FILES)),
                                                                        save(self, *a, **k))[1])
    before = spark.conf.get(OPEN_FILES)
    wh = Warehouse.fresh(spark)
    rows = spark.range(100).withColumn("part", F.col("id") % 7)
    wh.replace(rows, "t", partition_by=["part"])
    wh.append(rows, "t")
    assert [int(n) > 1 for n in seen] == [True, True]
    assert spark.conf.get(OPEN_FILES) == before
    assert wh.read("t").count() == 200


def test_only_broken_lines_are_kept_as_text(spark):
    path = scratch_path(spark, "lines")
    spark.createDataFrame([("a,b",), ("1,2",), ("3",), ("4,",)], "value string").write.text(path)
    rows, broken = read_csv_lines(spark, path, ["a", "b"])
    assert sorted(map(tuple, rows.collect())) == [("1", "2"), ("4", None)]
    assert [r.line for r in broken.collect()] == ["3"]
    stored = spark.read.parquet(*rows.inputFiles())
    assert stored.count() == 3 and stored.where(F.col("line").isNotNull()).count() == 1


def test_erased_rows_are_not_dealt_out_again(spark, monkeypatch):
    wh, plans, write = Warehouse.fresh(spark), [], Warehouse.overwrite_partitions
    # Made-up customers.
    rows = spark.createDataFrame([("C1", "Ann"), ("C2", "Bo")], "CustomerCode string, CustomerName string")
    store_by_customer(wh, rows, CUSTOMER_EXTRACTS)
    monkeypatch.setattr(Warehouse, "overwrite_partitions", lambda self, df, name: (
        plans.append(df._jdf.queryExecution().toString()), write(self, df, name))[1])
    erase_customers(wh, spark.createDataFrame([("C1",)], "code string"), (CUSTOMER_EXTRACTS,)).collect()
    assert len(plans) == 1 and "rebalance" not in plans[0].lower()
    assert {r.CustomerName for r in wh.read("customer_extracts").collect()} == {"UNK", "Bo"}
