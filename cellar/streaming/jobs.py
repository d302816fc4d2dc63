"""Streaming jobs over landed batches (Structured Streaming, micro-batch).

Sources are file streams of landed extracts. Progress (which files were
read) lives in the query's checkpoint. Each job's state lives in a
warehouse table that is rewritten as a new version per micro-batch and
carries the id of the last applied micro-batch, so a micro-batch replayed
after a failure is recognised and skipped: nothing is counted twice.

Within a micro-batch, rows are handled in landing-time order, one landing
instant (nightly batch) after another, so results equal those of one
micro-batch per landing instant without paying for one micro-batch each.
The per-customer running totals use Spark's own stateful aggregation, whose
state store is part of the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions import parsing as P
from cellar.operators.cleaning import clean
from cellar.plans import outlets
from cellar.plans.quality import RAW_ACTUALS_COLUMNS
from cellar.plans.tables import SALES_ACTUALS
from cellar.session import materialize
from cellar.sources.warehouse import Warehouse

BATCH_ID = "batch_id"
LANDED = "extracted_at"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of Parquet files landed under ``path`` (oldest files first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append"):
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _applied(warehouse: Warehouse, table: str, batch_id: int) -> bool:
    state = warehouse.read_or_none(table)
    if state is None:
        return False
    done = state.agg(F.max(BATCH_ID)).first()[0]
    return done is not None and batch_id <= done


# -- daily volume with a lateness watermark ---------------------------------------

DAILY_TABLE = "stream_daily_volume"


def daily_volume_step(warehouse: Warehouse, rows: DataFrame, batch_id: int,
                      lateness_days: int = 7, table: str = DAILY_TABLE) -> None:
    """Apply one micro-batch of raw actuals to the per-day totals.

    The watermark left by a landing instant is the greatest transaction date
    seen up to it minus ``lateness_days``; a row earlier than the watermark
    left by the instants before its own is dropped as late. The greatest date
    of each landing instant is stored, so an instant may arrive in several files.
    """
    if _applied(warehouse, table, batch_id):
        return
    state = warehouse.read_or_none(table)
    # The rows are read once: all else follows from their totals per landing instant and day.
    days = materialize(
        clean(rows, SALES_ACTUALS).where(F.col("transactiondate") != P.date_lit(P.UNKNOWN_DATE))
        .groupBy(LANDED, "transactiondate").agg(
            F.sum("volumeactualcase").alias("cases"), F.count(F.lit(1)).alias("lines")))
    per_instant = days.groupBy(LANDED).agg(F.max("transactiondate").alias("instant_max"))
    stored = warehouse.read_or_none(f"{table}_instants")
    if stored is not None:
        per_instant = per_instant.unionByName(stored).groupBy(LANDED).agg(
            F.max("instant_max").alias("instant_max"))
    instants = materialize(per_instant)
    warehouse.replace(instants, f"{table}_instants")
    # One row per landing instant so far: a small single-task window.
    before = Window.orderBy(LANDED).rowsBetween(Window.unboundedPreceding, -1)
    marks = instants.withColumn("seen_before", F.max("instant_max").over(before))
    kept = days.join(F.broadcast(marks.select(LANDED, "seen_before")), LANDED).where(
        F.col("seen_before").isNull()
        | (F.col("transactiondate") >= F.date_sub("seen_before", lateness_days)))
    totals = kept.groupBy("transactiondate").agg(
        F.sum("cases").cast("long").alias("cases"), F.sum("lines").cast("long").alias("lines"))
    if state is not None:
        totals = (state.select("transactiondate", "cases", "lines").unionByName(totals)
                  .groupBy("transactiondate")
                  .agg(F.sum("cases").cast("long").alias("cases"),
                       F.sum("lines").cast("long").alias("lines")))
    warehouse.replace(totals.withColumn(BATCH_ID, F.lit(batch_id).cast("long")), table)


def stream_daily_volume(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                        lateness_days: int = 7) -> DataFrame:
    """Daily cases and lines over an actuals stream, late rows beyond the watermark dropped."""
    run_available(stream, lambda df, bid: daily_volume_step(warehouse, df, bid, lateness_days),
                  checkpoint)
    return warehouse.read(DAILY_TABLE).select("transactiondate", "cases", "lines")


# -- de-duplication of re-sent rows ---------------------------------------------------

DEDUP_STATE = "stream_dedup_state"
DEDUP_OUTPUT = "stream_dedup_output"


def dedup_step(warehouse: Warehouse, rows: DataFrame, batch_id: int,
               window_hours: int = 240) -> None:
    """Emit each business record at most once per ``window_hours`` of landing time.

    A row is emitted unless the same record was last emitted at most
    ``window_hours`` before it (or at the same instant). State keeps each
    record's last emission and forgets records older than the window.

    The first and last landing decide about nearly all records. Only for those that
    keep coming for longer than the window all landings are looked at, in order.
    """
    if _applied(warehouse, DEDUP_STATE, batch_id):
        return
    window = F.expr(f"INTERVAL {window_hours} HOURS")
    record = list(RAW_ACTUALS_COLUMNS)
    state = warehouse.read_or_none(DEDUP_STATE)
    known = rows.select(*record, LANDED, F.lit(None).cast(rows.schema[LANDED].dataType).alias("last_emitted"))
    if state is not None:
        known = known.unionByName(state.select(*record, "last_emitted"), allowMissingColumns=True)
    spans = materialize(known.groupBy(*record).agg(
        F.min(LANDED).alias("first"), F.max(LANDED).alias("last"), F.max("last_emitted").alias("last_emitted")))

    def due(at, last):
        return last.isNull() | (at > last + window)

    first, last, emitted_before = F.col("first"), F.col("last"), F.col("last_emitted")
    first_due = F.coalesce(first.isNotNull() & due(first, emitted_before), F.lit(False))
    long = F.coalesce(due(last, F.when(first_due, first).otherwise(emitted_before)), F.lit(False))
    brief = spans.where(~long)
    repeated = _emissions(rows, materialize(spans.where(long)), due)  # few, and so broadcast
    out = (brief.where(first_due).select(*record, first.alias(LANDED))
           .unionByName(repeated.select(*record, F.explode("times").alias(LANDED)))
           .withColumn(BATCH_ID, F.lit(batch_id).cast("long")))
    if warehouse.exists(DEDUP_OUTPUT):
        warehouse.overwrite_partitions(out, DEDUP_OUTPUT)
    else:
        warehouse.replace(out, DEDUP_OUTPUT, partition_by=[BATCH_ID])
    kept = brief.select(*record, F.when(first_due, first).otherwise(emitted_before).alias("last_emitted")).unionByName(
        repeated.select(*record, F.coalesce(F.array_max("times"), "last_emitted").alias("last_emitted")))
    newest = spans.agg(F.max("last")).first()[0]
    if newest is not None:
        kept = kept.where(F.col("last_emitted") >= P.timestamp_lit(newest - dt.timedelta(hours=window_hours)))
    warehouse.replace(kept.withColumn(BATCH_ID, F.lit(batch_id).cast("long")), DEDUP_STATE)


def _emissions(rows: DataFrame, records: DataFrame, due) -> DataFrame:
    """``records`` with the landing ``times`` at which each is emitted, its landings taken in order."""
    record = list(RAW_ACTUALS_COLUMNS)
    wanted = records.select(*[F.col(c).alias(f"r_{c}") for c in record], "last_emitted")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"r_{c}")) for c in record])
    # A record has at most one entry per landing instant, however often it is repeated.
    landings = rows.select(*record, LANDED).join(wanted, same).groupBy(*record, "last_emitted").agg(
        F.array_sort(F.collect_set(LANDED)).alias("landings"))

    def emit(done, at):
        return F.when(due(at, done["last"]), F.struct(
            at.alias("last"), F.array_append(done["times"], at).alias("times"))).otherwise(done)

    start = F.struct(F.col("last_emitted").alias("last"), F.slice("landings", 1, 0).alias("times"))
    times = F.aggregate("landings", start, emit, lambda done: done["times"])
    return materialize(landings.select(*record, "last_emitted", times.alias("times")))


def stream_dedup(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                 window_hours: int = 240) -> DataFrame:
    """Every emitted actuals row, re-sent and repeated copies within the window dropped."""
    run_available(stream, lambda df, bid: dedup_step(warehouse, df, bid, window_hours), checkpoint)
    return warehouse.read(DEDUP_OUTPUT).select(*RAW_ACTUALS_COLUMNS, LANDED)


# -- running totals per customer -------------------------------------------------------

RUNNING_TABLE = "stream_customer_totals"


def upsert_by_key(warehouse: Warehouse, updates: DataFrame, table: str, key: list[str]) -> None:
    """Replace the rows of ``key`` values present in ``updates``; keep the others."""
    current = warehouse.read_or_none(table)
    updates = materialize(updates)  # used twice, while a micro-batch's state is updated once
    new = updates if current is None else (
        current.join(updates.select(*key), key, "left_anti").unionByName(updates))
    warehouse.replace(new, table)


def stream_customer_running_volume(stream: DataFrame, warehouse: Warehouse,
                                   checkpoint: str) -> DataFrame:
    """Running cases, lines and latest landing per customer over an actuals stream."""
    rows = clean(stream, SALES_ACTUALS)
    totals = rows.groupBy("customercode").agg(
        F.sum("volumeactualcase").cast("long").alias("cases"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.max(LANDED).alias("last_extracted_at"))
    run_available(totals, lambda df, bid: upsert_by_key(warehouse, df, RUNNING_TABLE,
                                                        ["customercode"]),
                  checkpoint, output_mode="update")
    return warehouse.read(RUNNING_TABLE)


# -- outlet history ------------------------------------------------------------------------

def stream_outlet_history(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                          clock=None) -> DataFrame:
    """Type-2 outlet history maintained from a stream of monthly snapshots."""
    from cellar.operators.load_log import RunClock
    clock = clock or RunClock()
    run_available(stream, lambda df, bid: outlets.apply_arriving(warehouse, df, clock), checkpoint)
    return warehouse.read(outlets.HISTORY_TABLE).select(*outlets.HISTORY_COLUMNS)
