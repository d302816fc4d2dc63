"""Typing and null defaults for landed tables (the silver layer).

A :class:`TableSpec` says which columns convert to which type; ``clean``
turns that into a single ``select``, so Catalyst sees one projection per table
and prunes unused columns straight down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions import names as N
from cellar.functions import parsing as P

DIMENSION = "dim"
FACT = "fact"


@dataclass(frozen=True)
class Derived:
    """A column computed from a source column and added at the end.

    The source column is dropped unless ``keep_source`` is set.
    """

    source: str
    target: str
    parse: str  # "float" or "month_label"
    keep_source: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    kind: str = DIMENSION
    naming: str | None = None  # None, "lower" or "normalize"
    ints: tuple[str, ...] = ()
    bools: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    floats: tuple[str, ...] = ()
    derived: tuple[Derived, ...] = ()
    natural_key: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)


def integer_default(kind: str) -> int:
    k = kind.lower()
    if k == DIMENSION:
        return -1
    if k == FACT:
        return 0
    raise ValueError(f"table kind must be {DIMENSION!r} or {FACT!r}, got {kind!r}")


def default_for(dtype: T.DataType, kind: str):
    """The cleaned-table default for a NULL of this type, or None to keep NULL."""
    if isinstance(dtype, T.StringType):
        return P.UNKNOWN_TEXT
    if isinstance(dtype, T.IntegerType):
        return integer_default(kind)
    if isinstance(dtype, (T.LongType, T.ShortType, T.ByteType)):
        return 0
    if isinstance(dtype, T.DoubleType):
        return 0.0
    if isinstance(dtype, T.DateType):
        return P.UNKNOWN_DATE
    return None


def _fill(expr: Column, dtype: T.DataType, kind: str, override=None) -> Column:
    value = override if override is not None else default_for(dtype, kind)
    if value is None:
        return expr
    if isinstance(dtype, T.StringType):
        return P.text_or_unknown(expr) if override is None else F.when(
            P.is_missing_text(expr), F.lit(value)).otherwise(expr)
    if isinstance(dtype, T.DateType):
        return F.coalesce(expr, P.date_lit(value))
    return F.coalesce(expr, F.lit(value).cast(dtype))


def rename_for(spec: TableSpec, df: DataFrame) -> DataFrame:
    if spec.naming == "lower":
        return N.lowercase_columns(df)
    if spec.naming == "normalize":
        return N.normalize_columns(df)
    return df


def clean(df: DataFrame, spec: TableSpec, kind: str | None = None) -> DataFrame:
    """Type and default a landed table in one projection.

    Conversions follow ``spec``; every other column keeps its type, and its
    missing values get the default of that type, if it has one. An extract may
    thus arrive as text or already typed. ``kind`` overrides the spec's
    dimension/fact choice for integer defaults.
    """
    kind = (kind or spec.kind).lower()
    integer_default(kind)  # validates the kind
    df = rename_for(spec, df)
    ints = {c.lower() for c in spec.ints}
    bools = {c.lower() for c in spec.bools}
    dates = {c.lower() for c in spec.dates}
    floats = {c.lower() for c in spec.floats}
    dropped = {d.source.lower() for d in spec.derived if not d.keep_source}
    overrides = {k.lower(): v for k, v in spec.defaults.items()}
    exprs = []
    for f in df.schema.fields:
        name = f.name
        low = name.lower()
        if low in dropped:
            continue
        c = F.col(f"`{name}`")
        override = overrides.get(low)
        if low in ints:
            e = _fill(P.parse_int(c), T.IntegerType(), kind, override)
        elif low in bools:
            e = P.parse_bool(c)
        elif low in dates:
            typed = not isinstance(f.dataType, T.StringType)
            e = _fill(c.cast("date") if typed else P.parse_day_first_date(c), T.DateType(), kind, override)
        elif low in floats:
            e = P.parse_float(c)
        else:
            e = _fill(c, f.dataType, kind, override)
        exprs.append(e.alias(name))
    for d in spec.derived:
        src = F.col(f"`{d.source}`")
        if d.parse == "float":
            e = P.parse_float(src)
        elif d.parse == "month_label":
            e = F.coalesce(P.parse_month_label(src), P.date_lit(P.UNKNOWN_DATE))
        else:
            raise ValueError(f"unknown derivation {d.parse!r}")
        exprs.append(e.alias(d.target))
    return df.select(*exprs)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Impose declared names and types by position.

    Fails when the column counts differ, and, once the rows are read, when a
    value does not fit its declared type, whatever the session's cast rules.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"schema has {len(schema.fields)} columns but the data has {len(df.columns)}")
    out = []
    for src, f in zip(df.columns, schema.fields):
        value = F.col(f"`{src}`")
        fitted = value.try_cast(f.dataType)
        out.append(F.when(value.isNotNull() & fitted.isNull(), F.raise_error(F.lit(
            f"a value of {src} does not fit {f.name} {f.dataType.simpleString()}"))).otherwise(fitted).alias(f.name))
    return df.select(*out)


def key_first(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, *[c for c in df.columns if c != key])
