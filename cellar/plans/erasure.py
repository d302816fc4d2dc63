"""Erase the personal data of customers who left from stored tables.

Names and addresses become ``UNK``; codes, volumes and all other values stay, so
reports keep their totals. The tables are stored in partitions by customer, and an
erasure rewrites only partitions in which a value changes. The new files take the
place of the old ones, so no copy with the erased values remains.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.lookups import lookup
from cellar.session import materialize
from cellar.sources.warehouse import Warehouse

ERASED = "UNK"
PART = "customer_part"


@dataclass(frozen=True)
class PersonalTable:
    table: str
    code: str                 # the column that identifies the customer
    personal: tuple[str, ...]  # text columns to erase


CUSTOMER_EXTRACTS = PersonalTable("customer_extracts", "CustomerCode", ("CustomerName",))
PERSONAL_TABLES = (
    PersonalTable("sales_actuals", "customercode", ("customername",)),
    PersonalTable("customer_master", "CustomerCode", ("CustomerName", "Address1", "Address2", "Address3", "PostCode")),
    CUSTOMER_EXTRACTS,
)


class EarlierVersions(RuntimeError):
    """Earlier versions of a table would keep the values that are to be erased."""


def store_by_customer(warehouse: Warehouse, rows: DataFrame, spec: PersonalTable, parts: int = 32) -> int:
    """Store ``rows`` as they are, in partitions by a hash of the customer code."""
    placed = rows.withColumn(PART, F.pmod(F.xxhash64(F.col(spec.code)), F.lit(parts)).cast("int"))
    return warehouse.replace(placed.hint("rebalance", F.col(PART)), spec.table, partition_by=[PART])


def customers_who_left(extracts: DataFrame) -> DataFrame:
    """Codes (column ``code``) that some customer extract holds, but not the latest one.

    Rows without a landing time belong to no extract.
    """
    landed = extracts.where(F.col("extracted_at").isNotNull())
    latest = landed.agg(F.max("extracted_at")).first()[0]
    if latest is None:
        return landed.select(F.col("CustomerCode").alias("code"))
    last_seen = landed.groupBy(F.col("CustomerCode").alias("code")).agg(F.max("extracted_at").alias("seen"))
    return last_seen.where(F.col("seen") < P.timestamp_lit(latest)).select("code")


def erase_customers(warehouse: Warehouse, left: DataFrame,
                    specs: tuple[PersonalTable, ...] = PERSONAL_TABLES) -> DataFrame:
    """Erase the customers in ``left`` (column ``code``) and return what changed, one row per table.

    Tables must have been stored by ``store_by_customer``. If one still has earlier
    versions, nothing is erased and ``EarlierVersions`` lists the folders to remove
    first. A stopped erasure can be run again; a repeated one changes no row.
    """
    old = [folder for s in specs for folder in warehouse.superseded_folders(s.table)]
    if old:
        raise EarlierVersions(f"remove these earlier versions first: {', '.join(old)}")
    # Written once, as the tables it may have been read from are about to change.
    gone = materialize(left.select("code").distinct()).withColumn("__left", F.lit(True))
    known = gone.count()
    return reduce(DataFrame.unionByName, [_erase(warehouse, s, gone, known) for s in specs])


def _erase(warehouse: Warehouse, spec: PersonalTable, gone: DataFrame, known: int) -> DataFrame:
    stored = warehouse.read(spec.table)

    def marked(rows: DataFrame) -> DataFrame:
        return lookup(rows, gone, ["code"], [spec.code], key_rows=known)

    holds_data = reduce(or_, [~F.col(c).eqNullSafe(F.lit(ERASED)) for c in spec.personal])
    changed = materialize(marked(stored.select(PART, spec.code, *spec.personal)).where(F.col("__left") & holds_data)
                          .groupBy(PART, spec.code).agg(F.count(F.lit(1)).alias("n")))
    parts = [r[0] for r in changed.select(PART).distinct().collect()]
    if parts:
        erased = marked(stored.where(F.col(PART).isin(parts))).withColumns({
            c: F.when(F.col("__left"), F.lit(ERASED)).otherwise(F.col(c)) for c in spec.personal})
        # The rows come from the partitions' own files, so a task holds few partitions without a shuffle.
        warehouse.overwrite_partitions(materialize(erased.select(*stored.columns)), spec.table)
    total = warehouse.count(spec.table)
    return changed.agg(
        F.lit(spec.table).alias("table_name"), F.lit(total).cast("long").alias("rows_total"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_changed"), F.count(F.lit(1)).alias("customers_changed"))
