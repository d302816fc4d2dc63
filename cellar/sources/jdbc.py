"""Database extracts read in parallel slices.

A single JDBC read is one task. Slicing on a column (the landing time for
actuals) gives one task per slice. The lowest slice is open below and also
takes NULLs, and the highest is open above, so every row lands in exactly one
slice whatever the bounds. Column names are lower-cased as they land.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellar.functions.names import lowercase_columns


def sql_literal(value) -> str:
    """A portable SQL literal for a bound."""
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def slice_predicates(column: str, bounds: list, literal=sql_literal) -> list[str]:
    """WHERE clauses for len(bounds) + 1 slices split at ascending ``bounds``.

    Slice 0 is ``column < b0 OR column IS NULL``; slice i is
    ``b(i-1) <= column < b(i)``; the last is ``column >= b(last)``.
    """
    if not bounds:
        return ["1 = 1"]
    lits = [literal(b) for b in bounds]
    preds = [f"{column} < {lits[0]} OR {column} IS NULL"]
    for lo, hi in zip(lits, lits[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {lits[-1]}")
    return preds


def even_bounds(low: dt.datetime, high: dt.datetime, slices: int) -> list[dt.datetime]:
    """``slices - 1`` inner bounds spread evenly between ``low`` and ``high``."""
    step = (high - low) / slices
    return [low + step * i for i in range(1, slices)]


def read_sliced(spark: SparkSession, url: str, table: str, column: str, bounds: list,
                properties: dict, literal=sql_literal) -> DataFrame:
    """Read ``table`` in one task per slice of ``column``; names lower-cased."""
    df = spark.read.jdbc(url, table, predicates=slice_predicates(column, bounds, literal),
                         properties=properties)
    return lowercase_columns(df)


def read_parallel(spark: SparkSession, url: str, table: str, column: str, low, high,
                  slices: int, properties: dict) -> DataFrame:
    """Read with Spark's own range partitioning on ``column`` (open-ended end slices)."""
    df = spark.read.jdbc(url, table, column=column, lowerBound=low, upperBound=high,
                         numPartitions=slices, properties=properties)
    return lowercase_columns(df)
