"""Column-name rules used when landing sources."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame


class ColumnNameCollision(ValueError):
    """Two source columns map to the same landed name."""


def lowercase_name(name: str) -> str:
    """Database extracts: lower case only; inner spaces are kept."""
    return name.lower()


def normalize_name(name: str) -> str:
    """File extracts: trim, turn each single space into ``_``, lower-case.

    Runs of spaces are not collapsed, so two inner spaces give two underscores.
    """
    return name.strip().replace(" ", "_").lower()


def rename_columns(df: DataFrame, rule) -> DataFrame:
    """Apply a naming rule to every column, refusing names that collide."""
    new = [rule(c) for c in df.columns]
    dupes = sorted(n for n, k in Counter(new).items() if k > 1)
    if dupes:
        raise ColumnNameCollision(f"column names collide after renaming: {dupes}")
    return df.toDF(*new)


def lowercase_columns(df: DataFrame) -> DataFrame:
    return rename_columns(df, lowercase_name)


def normalize_columns(df: DataFrame) -> DataFrame:
    return rename_columns(df, normalize_name)


def resolve(df: DataFrame, name: str) -> str:
    """The DataFrame's own spelling of ``name``, matched ignoring case."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(f"no column {name!r} in {df.columns}")
