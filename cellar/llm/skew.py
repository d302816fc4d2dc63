"""Joins that stay spread out when one key has a large share of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.session import materialize

# Keys with more than this part of all rows are frequent, so there are fewer of them than this.
SHARES, PLACES = 1000, 997


def join_spread(rows: DataFrame, table: DataFrame, on: str, count: str, by: list[Column]) -> DataFrame:
    """``rows`` with the other columns of ``table``, NULL where it lacks the key.

    ``table`` has one row per key, with the number of ``rows`` that have it in the
    column ``count``, which is not returned. Its fewer than a thousand most frequent keys go to every task, and
    rows that have them, or no key at all, are dealt out by a hash of ``by`` instead.
    """
    table = materialize(table)
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) > total / SHARES
    names = [c for c in table.columns if c not in (on, count)]
    values = F.struct(F.lit(True).alias("there"), *names)
    first = rows.join(F.broadcast(table.where(frequent).select(on, values.alias("__first"))), on, "left")
    settled = F.col("__first").isNotNull() | F.col(on).isNull()
    dealt = first.withColumn("__place", F.when(settled, 1 + F.pmod(F.xxhash64(*by), F.lit(PLACES))).otherwise(0))
    rest = table.where(~frequent).select(on, F.lit(0).cast("long").alias("__place"), values.alias("__second"))
    found = F.coalesce("__first", "__second")
    return dealt.join(rest, [on, "__place"], "left").select(*rows.columns, *[found[c].alias(c) for c in names])
