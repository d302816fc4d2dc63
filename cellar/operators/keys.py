"""Surrogate keys: dense, repeatable numbering without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row to one task. Here
the rows are range-partitioned and sorted in parallel, each row is tagged
with its partition and position, and the tagged frame is materialised so the
sampled range boundaries cannot change. A one-row-per-partition count table
then gives each partition its starting offset; it is broadcast, and its size
is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.session import materialize

_PID = "__cellar_pid"
_POS = "__cellar_pos"
_START = "__cellar_start"


def number_rows(df: DataFrame, order_by: list, name: str, start: int = 1,
                dtype: str = "long") -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order_by`` order, with no gaps.

    Rows that tie on every ordering column receive consecutive numbers in an
    unspecified order, which is only observable when they differ elsewhere.
    Rows are sorted in parallel and numbered by partition offsets.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return number_rows_any_order(df.orderBy(*order_cols), name, start, dtype)


def number_rows_any_order(df: DataFrame, name: str, start: int = 1,
                          dtype: str = "long") -> DataFrame:
    """Distinct numbers start..start+N-1 following the current partition order.

    Each row is tagged with its partition and position, the tagged rows are
    materialised, and partition offsets come from a one-row-per-partition count.
    """
    tagged = (df.withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    tagged = materialize(tagged)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_START))
    key = (F.col(_START) + F.col(_POS) + F.lit(start)).cast(dtype)
    return tagged.join(F.broadcast(offsets), _PID).select(
        key.alias(name), *[F.col(f"`{c}`") for c in df.columns])


def rank_keys(df: DataFrame, natural_key: list[str], name: str,
              dtype: str = "int", with_count: bool = False):
    """One row per distinct natural key with its rank 1..N in ascending order.

    With ``with_count`` the number of keys is returned as well, as
    ``(keys, count)``, so callers need not count again.
    """
    distinct = df.select(*natural_key).distinct()
    keys = number_rows(distinct, natural_key, name, dtype=dtype)
    return (keys, keys.count()) if with_count else keys


def rank_groups(groups: list[tuple[DataFrame, list[str], str]]) -> list[tuple[DataFrame, int]]:
    """Rank the distinct natural keys of several tables, each from 1, in one parallel sort.

    ``groups`` has (table, natural key, name of the new key). Returns the key
    table and its number of rows for each. The tables share one frame in which every
    natural key has columns of its own, so key types need not agree.
    """
    parts = [df.select(*natural).distinct().select(
        F.lit(i).alias("group"), *[F.col(f"`{c}`").alias(f"{i}_{c}") for c in natural])
        for i, (df, natural, _) in enumerate(groups)]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    numbered = number_rows(together, [f"`{c}`" for c in together.columns], "n")
    firsts = {r["group"]: (r.first, r.rows) for r in numbered.groupBy("group").agg(
        F.min("n").alias("first"), F.count(F.lit(1)).alias("rows")).collect()}
    out = []
    for i, (_, natural, name) in enumerate(groups):
        first, rows = firsts.get(i, (1, 0))
        keys = numbered.where(F.col("group") == i).select(
            (F.col("n") - first + 1).cast("int").alias(name), *[F.col(f"{i}_{c}").alias(c) for c in natural])
        out.append((keys, rows))
    return out


def assign_keys(df: DataFrame, natural_key: list[str], name: str,
                dtype: str = "int") -> DataFrame:
    """Key every row of ``df`` by the rank of its natural key (repeats share a key)."""
    keys = rank_keys(df, natural_key, name, dtype)
    out = df.join(keys, natural_key, "inner")
    return out.select(name, *df.columns)


def backfill_keys(df: DataFrame, name: str, order_by: list,
                  start_after: int | None = None, dtype: str = "int") -> DataFrame:
    """Keep existing keys; give NULL keys max+1, max+2, ... in ``order_by`` order.

    ``start_after`` overrides the maximum, e.g. with the stored table's maximum.
    """
    if start_after is None:
        start_after = df.agg(F.coalesce(F.max(name), F.lit(0))).first()[0]
    keep = df.where(F.col(name).isNotNull())
    fresh = df.where(F.col(name).isNull()).drop(name)
    others = [c for c in df.columns if c != name]
    fresh = number_rows(fresh, order_by, name, start=int(start_after) + 1, dtype=dtype)
    return keep.select(name, *others).unionByName(fresh.select(name, *others))


def max_key(df: DataFrame | None, name: str) -> int:
    """Greatest stored key, 0 for a missing or empty table (a one-row aggregate)."""
    if df is None:
        return 0
    return int(df.agg(F.coalesce(F.max(name), F.lit(0))).first()[0])
