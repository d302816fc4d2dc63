"""The load log: one typed row per load attempt, success or failure.

Every loader runs through :func:`run_load`, which counts the target before,
runs the load, and appends exactly one row: ``Completed`` with the change in
row count and the next run one day later, or ``Failed`` with no next run and
a count of 0. A failure is re-raised unless the caller asks to continue.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cellar.sources.warehouse import Warehouse

LOAD_LOG_TABLE = "load_log"
COMPLETED = "Completed"
FAILED = "Failed"

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_start_datetime", T.TimestampNTZType()),
    T.StructField("load_end_datetime", T.TimestampNTZType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("next_run", T.TimestampNTZType()),
    T.StructField("records_processed", T.LongType()),
])


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class RunClock:
    """The run's fixed stamp and user, plus wall-clock readings for the log.

    ``stamp`` is the one instant written into audit columns for the whole run,
    so a rerun with the same stamp produces identical rows.
    """

    stamp: dt.datetime = field(default_factory=_utc_now)
    user: str = "etl"

    def now(self) -> dt.datetime:
        return _utc_now()


class LoadFailed(RuntimeError):
    pass


def log_row(warehouse: Warehouse, table_name: str, start: dt.datetime, end: dt.datetime,
            user: str, status: str, *records: int) -> None:
    """Append one row per number of processed records."""
    next_run = end + dt.timedelta(days=1) if status == COMPLETED else None
    rows = [(table_name, start, end, user, status, next_run, int(n)) for n in records]
    df = warehouse.spark.createDataFrame(rows, LOAD_LOG_SCHEMA)
    warehouse.append(df, LOAD_LOG_TABLE)


def run_load(warehouse: Warehouse, table_name: str, load, clock: RunClock,
             continue_on_error: bool = False, log_name: str | None = None):
    """Run ``load()`` against ``table_name`` and log the attempt.

    ``load`` performs the write and returns any value; the logged count is
    target rows after minus before (0 before a first load).
    """
    start = clock.now()
    before = warehouse.count(table_name)
    try:
        result = load()
        after = warehouse.count(table_name)
    except Exception as exc:
        log_row(warehouse, log_name or table_name, start, clock.now(), clock.user, FAILED, 0)
        exc.load_is_logged = True
        if continue_on_error:
            return exc
        raise
    log_row(warehouse, log_name or table_name, start, clock.now(), clock.user, COMPLETED,
            after - before)
    return result


def run_loads(warehouse: Warehouse, table_name: str, load, clock: RunClock) -> list[int]:
    """Run one ``load()`` that stands for several, and log one row for each count it returns.

    If it fails, one failed row is logged and the error raised.
    """
    start = clock.now()
    try:
        records = load()
    except Exception as exc:
        log_row(warehouse, table_name, start, clock.now(), clock.user, FAILED, 0)
        exc.load_is_logged = True
        raise
    log_row(warehouse, table_name, start, clock.now(), clock.user, COMPLETED, *records)
    return records


def is_logged(failure: Exception) -> bool:
    """Whether a failed load's error has its row in the load log."""
    return getattr(failure, "load_is_logged", False)


def read_log(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(LOAD_LOG_TABLE)
