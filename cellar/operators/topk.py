"""Top-k rows per group without sorting a whole group in one task.

A plain ``row_number()`` over ``partitionBy(group)`` sends every member of a
group to one task; a month with millions of customers would be ranked by a
single core. Here members are first ranked inside ``buckets`` hash buckets
per group, each keeping its own top k, and only those ``k * buckets``
candidates per group reach the final ranking. The result is exact: a row in
the overall top k is in the top k of its own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__cellar_bucket"


def top_k(df: DataFrame, group: list[str], order: list, k: int, rank_name: str = "rank",
          bucket_by: list[str] | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by ``order``)."""
    bucket_by = bucket_by or [c for c in df.columns if c not in group]
    bucketed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*bucket_by), F.lit(buckets)))
    local = Window.partitionBy(*group, _BUCKET).orderBy(*order)
    candidates = (bucketed.withColumn("__r", F.row_number().over(local))
                  .where(F.col("__r") <= k).drop("__r", _BUCKET))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_name, F.row_number().over(final))
            .where(F.col(rank_name) <= k))
