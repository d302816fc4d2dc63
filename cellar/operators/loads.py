"""Load strategies: full reload, period loads, high-water appends.

Each strategy maps a prepared source (and, where it needs it, the stored
target) to the write it performs, and runs through the load log. The only
values brought to the driver are single-row maxima (the latest period or the
high-water date), used as literals so that filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.load_log import RunClock, run_load
from cellar.session import materialize
from cellar.sources.warehouse import Warehouse


def latest_period(df: DataFrame, period: str):
    """Greatest period other than the unknown-date sentinel, or None."""
    known = df.where(F.col(period) != P.date_lit(P.UNKNOWN_DATE))
    return known.agg(F.max(period)).first()[0]


def truncate_load(warehouse: Warehouse, table: str, prepare: Callable[[], DataFrame], clock: RunClock,
                  continue_on_error: bool = False) -> DataFrame:
    """Replace the target with the rows that ``prepare`` returns, and read it back.

    The old rows stay readable, and the log says so, if preparing or writing fails.
    """
    run_load(warehouse, table, lambda: warehouse.replace(prepare(), table), clock, continue_on_error)
    return warehouse.read(table)


def exclude_latest_period(source: DataFrame, period: str) -> DataFrame:
    """Source rows outside its latest known period (unknown periods are kept)."""
    latest = latest_period(source, period)
    if latest is None:
        return source
    return source.where(F.col(period) != F.lit(latest))


def first_row_value(df: DataFrame, column: str, order_by: list):
    """The value of ``column`` in the first row under an explicit order (None if empty)."""
    row = df.select(column).orderBy(*order_by).limit(1).collect()
    return row[0][0] if row else None


def exclude_latest_grain(source: DataFrame, period: str, grain: list[str],
                         order_by: list | None = None) -> DataFrame:
    """Drop rows in the latest period whose grain values equal those of the first row.

    The first row is taken under ``order_by`` (default: the grain columns),
    so the result does not depend on how the data is partitioned. A row is
    kept when its period differs from the latest or any grain value differs.
    """
    latest = latest_period(source, period)
    if latest is None:
        return source
    in_latest = source.where(F.col(period) == F.lit(latest))
    order = order_by or grain
    first = in_latest.select(*grain).orderBy(*order).limit(1).collect()
    if not first:
        return source
    keep = F.col(period) != F.lit(latest)
    for g, v in zip(grain, first[0]):
        keep = keep | ~F.col(g).eqNullSafe(F.lit(v))
    return source.where(keep)


def replace_latest_period(warehouse: Warehouse, table: str, source: DataFrame, period: str,
                          clock: RunClock, grain: list[str] | None = None,
                          log_name: str | None = None):
    """Replace the source's latest period in a target partitioned by ``period``.

    Without ``grain`` the whole period partition is replaced by the source's
    rows for it. With ``grain``, only target rows of that period whose grain
    values the source plans are replaced; the period's other rows stay.
    Only that one partition is rewritten.
    """
    latest = latest_period(source, period)
    if latest is None:
        return None
    incoming = source.where(F.col(period) == F.lit(latest))

    def load():
        rows = incoming
        if grain:
            stored = warehouse.read(table).where(F.col(period) == F.lit(latest))
            planned = incoming.select(*grain).distinct()
            kept = stored.join(planned, grain, "left_anti")
            rows = materialize(kept.unionByName(incoming.select(*stored.columns)))
        return warehouse.overwrite_partitions(rows, table)

    return run_load(warehouse, table, load, clock, log_name=log_name)


def high_water_mark(target: DataFrame | None, date_col: str):
    """Greatest known date in the stored target, or None when there is none."""
    if target is None:
        return None
    return latest_period(target, date_col)


def stored_mark(warehouse: Warehouse, table: str, date_col: str):
    """Greatest known date in a stored table, or None when there is none.

    If the table is partitioned by the date, the catalog knows it, and no row is read.
    """
    if warehouse.exists(table) and warehouse.partition_columns(table) == [date_col]:
        return latest_period(warehouse.partition_values(table), date_col)
    return high_water_mark(warehouse.read_or_none(table), date_col)


def incremental_load(warehouse: Warehouse, table: str, source: DataFrame, date_col: str,
                     clock: RunClock, rejects_table: str | None = None,
                     log_name: str | None = None) -> DataFrame:
    """Append source rows dated strictly after the target's mark; set aside undated rows.

    Returns the appended rows. Rows on or before the mark are not appended
    even when new, and a rerun right after appends nothing.
    """
    mark = stored_mark(warehouse, table, date_col)
    unknown = F.col(date_col) == P.date_lit(P.UNKNOWN_DATE)
    dated = source.where(~unknown)
    appended = dated if mark is None else dated.where(F.col(date_col) > F.lit(mark))
    if rejects_table:
        warehouse.append_missing(source.where(unknown), rejects_table)
    run_load(warehouse, table, lambda: warehouse.append(appended, table), clock,
             log_name=log_name)
    return appended
