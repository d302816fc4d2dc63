"""Gold loads of the warehouse's dimensions and plan, each logged.

Every job takes the landed-source folder, an optional :class:`Warehouse`
(a fresh one by default) and an optional :class:`RunClock`, performs its
write, appends to the load log and returns the new target as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.batches import BATCH, apply_batches, batch_marks
from cellar.operators.cleaning import conform_schema
from cellar.operators.keys import number_rows, number_rows_any_order
from cellar.operators.load_log import (COMPLETED, FAILED, LOAD_LOG_SCHEMA, LOAD_LOG_TABLE, RunClock, log_row,
                                       run_load)
from cellar.operators.loads import (exclude_latest_period, first_row_value, high_water_mark, latest_period,
                                    truncate_load)
from cellar.plans import sql_text as S
from cellar.plans import tables as TB
from cellar.plans.silver import SILVER_CUSTOMER_SQL, SILVER_TSE_SQL, cleaned
from cellar.session import materialize
from cellar.sources.warehouse import Warehouse


def audit_columns(df: DataFrame, clock: RunClock) -> DataFrame:
    """Creation stamp and author from the run; no update yet."""
    return df.withColumns({
        "created_at": P.timestamp_lit(clock.stamp),
        "created_by": F.lit(clock.user),
        "updated_at": P.timestamp_lit(None),
    })


def _setup(spark, warehouse, clock):
    return warehouse or Warehouse.fresh(spark), clock or RunClock()


# -- geography -----------------------------------------------------------------

GEOGRAPHY_ORDER = ["countrycode", "statecode", "zonecode", "zonename", "countryname", "statename"]


def geography_dimension(source: DataFrame) -> DataFrame:
    """Cleaned geography rows keyed 1..N in natural order; repeats keep their own keys."""
    body = source.drop("extracted_at")
    return number_rows(body, GEOGRAPHY_ORDER, "geography_master_key", dtype="int")


def gold_geography_reload(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None,
                          clock: RunClock | None = None,
                          continue_on_error: bool = False) -> DataFrame:
    """Fully reload the geography dimension with fresh keys, and log the load."""
    warehouse, clock = _setup(spark, warehouse, clock)

    return truncate_load(
        warehouse, "geography", lambda: geography_dimension(cleaned(spark, source_dir, "geography_master")),
        clock, continue_on_error)


GOLD_GEOGRAPHY_RELOAD_SQL = f"""
WITH g AS (SELECT {S.text('countrycode')} AS countrycode, {S.text('countryname')} AS countryname,
                  {S.text('zonecode')} AS zonecode, {S.text('zonename')} AS zonename,
                  {S.text('statecode')} AS statecode, {S.text('statename')} AS statename
           FROM geography_master)
SELECT CAST(row_number() OVER (ORDER BY {', '.join(GEOGRAPHY_ORDER)}) AS INTEGER) AS geography_master_key, *
FROM g
"""


# -- sales executives ----------------------------------------------------------

def gold_tse_reload(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                    clock: RunClock | None = None) -> DataFrame:
    """Fully reload the sales executive dimension, keyed in territory-code order."""
    warehouse, clock = _setup(spark, warehouse, clock)

    return truncate_load(warehouse, "sales_org_tse", lambda: number_rows(
        cleaned(spark, source_dir, "sales_org_tse"), ["tse_territory_code"], "sales_org_tse_key", dtype="int"), clock)


GOLD_TSE_RELOAD_SQL = f"""
WITH t AS ({SILVER_TSE_SQL})
SELECT CAST(row_number() OVER (ORDER BY tse_territory_code) AS INTEGER) AS sales_org_tse_key, * FROM t
"""


# -- promotion mapping ------------------------------------------------------------

ACTIVATION_ORDER = [f.name for f in TB.ACTIVATION_MAPPING_SCHEMA.fields]


def activation_mapping_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned promotion mapping bound to the declared names and types by position."""
    return conform_schema(cleaned(spark, source_dir, "activation_mapping"),
                          TB.ACTIVATION_MAPPING_SCHEMA)


def gold_activation_mapping_reload(spark: SparkSession, source_dir: str,
                                   warehouse: Warehouse | None = None,
                                   clock: RunClock | None = None) -> DataFrame:
    """Fully reload the promotion-to-retailer mapping with typed validity dates."""
    warehouse, clock = _setup(spark, warehouse, clock)

    return truncate_load(warehouse, "activation_mapping", lambda: number_rows(
        activation_mapping_rows(spark, source_dir), ACTIVATION_ORDER, "activation_mapping_key", dtype="int"), clock)


ACTIVATION_MAPPING_CLEAN_SQL = "SELECT " + S.select_list([
    (S.text("promotion_code"), "promotion_code"),
    (S.text("promotion_description"), "promotion_description"),
    (S.text("promotion_type"), "promotion_type"),
    (S.text("retailer_code"), "retailer_code"),
    (S.date_("EffectiveFrom"), "effective_from"),
    (S.date_("EffectiveTo"), "effective_to"),
    (S.text("mapping_level"), "mapping_level"),
    (S.int_("IsActive", -1), "is_active"),
]) + "\nFROM activation_mapping"

GOLD_ACTIVATION_MAPPING_RELOAD_SQL = f"""
WITH m AS ({ACTIVATION_MAPPING_CLEAN_SQL})
SELECT CAST(row_number() OVER (ORDER BY {', '.join(ACTIVATION_ORDER)}) AS INTEGER)
         AS activation_mapping_key, * FROM m
"""


# -- customer ----------------------------------------------------------------------

def current_customers(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one latest row per code, codes whose latest rows conflict).

    Identical rows are collapsed first; a code is rejected when different rows
    share its latest ``extracted_at``.
    """
    rows = source.distinct()
    w = Window.partitionBy("customercode")
    latest = (rows.withColumn("__latest", F.max("extracted_at").over(w))
              .where(F.col("extracted_at") == F.col("__latest")).drop("__latest")
              .withColumn("__versions", F.count(F.lit(1)).over(w)))
    kept = latest.where(F.col("__versions") == 1).drop("__versions")
    rejected = latest.where(F.col("__versions") > 1).drop("__versions")
    return kept, rejected


def customer_dimension(kept: DataFrame, clock: RunClock) -> DataFrame:
    body = kept.drop("extracted_at")
    keyed = number_rows(body, ["customercode"], "customer_master_key", dtype="int")
    return audit_columns(keyed, clock)


def gold_customer_create(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None,
                         clock: RunClock | None = None) -> DataFrame:
    """Create the customer dimension: one current row per code, keys and audit columns."""
    warehouse, clock = _setup(spark, warehouse, clock)

    def load():
        kept, rejected = current_customers(cleaned(spark, source_dir, "customer_master"))
        warehouse.recreate(rejected, "customer_rejects")
        return warehouse.recreate(customer_dimension(kept, clock), "customer")

    run_load(warehouse, "customer", load, clock)
    return warehouse.read("customer")


# -- product -----------------------------------------------------------------------

def gold_product_create(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                        clock: RunClock | None = None) -> DataFrame:
    """Create the product dimension anew under its declared schema, every source row with its own key.

    The cleaned columns bind to the schema by position. If their number differs
    or a value doesn't fit, the load fails and the earlier table stays.
    """
    warehouse, clock = _setup(spark, warehouse, clock)

    def load():
        rows = conform_schema(cleaned(spark, source_dir, "product_master").drop("extracted_at"), TB.PRODUCT_SCHEMA)
        keyed = number_rows_any_order(rows, "product_master_key", dtype="int")
        return warehouse.recreate(audit_columns(keyed, clock), "product")

    run_load(warehouse, "product", load, clock)
    return warehouse.read("product")


# -- company -----------------------------------------------------------------------

class ConflictingVersions(ValueError):
    pass


def first_extract(source: DataFrame) -> DataFrame:
    """Rows landed on the earliest extraction day."""
    day = F.to_date("extracted_at")
    first_day = source.agg(F.min(day)).first()[0]
    return source.where(day == F.lit(first_day))


def last_extract(source: DataFrame) -> DataFrame:
    """Rows landed on the latest extraction day."""
    day = F.to_date("extracted_at")
    last_day = source.agg(F.max(day)).first()[0]
    return source.where(day == F.lit(last_day))


def unique_by_key(rows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """(distinct rows whose key has one version, rows of keys with several)."""
    distinct = rows.distinct()
    w = Window.partitionBy(*key)
    tagged = distinct.withColumn("__versions", F.count(F.lit(1)).over(w))
    return (tagged.where(F.col("__versions") == 1).drop("__versions"),
            tagged.where(F.col("__versions") > 1).drop("__versions"))


def company_dimension(rows: DataFrame, clock: RunClock) -> DataFrame:
    """Keyed company rows with audit columns; fails when a code has two versions."""
    kept, conflicts = unique_by_key(rows, ["companycode"])
    if not conflicts.isEmpty():
        raise ConflictingVersions("a company code has two different rows in one extract")
    keyed = number_rows(kept, ["companycode"], "company_master_key", dtype="int")
    return audit_columns(keyed, clock)


def gold_company_initial_load(spark: SparkSession, source_dir: str,
                              warehouse: Warehouse | None = None,
                              clock: RunClock | None = None) -> DataFrame:
    """Load the company dimension from the first company extract."""
    warehouse, clock = _setup(spark, warehouse, clock)

    def load():
        rows = first_extract(cleaned(spark, source_dir, "company_master")).drop("extracted_at")
        return warehouse.replace(company_dimension(rows, clock), "company")

    run_load(warehouse, "company", load, clock)
    return warehouse.read("company")


# -- plan ---------------------------------------------------------------------------

PLAN_COLUMNS = ["statecode", "month", "skucode", "brandpacktype", "brandpacksize", "brandcode",
                "createdmonth", "planqty", "mon"]


def gold_plan_delete_load(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None,
                          clock: RunClock | None = None) -> DataFrame:
    """Reload the plan fact without its latest planned month, keyed 1..N."""
    warehouse, clock = _setup(spark, warehouse, clock)
    order = [F.col(c).asc_nulls_first() for c in PLAN_COLUMNS]

    def rows():
        plan = cleaned(spark, source_dir, "sales_plan").select(*PLAN_COLUMNS)
        return number_rows(exclude_latest_period(plan, "mon"), order, "primary_sales_plan_aop_key", dtype="int")

    return truncate_load(warehouse, "sales_plan", rows, clock)


GOLD_PLAN_DELETE_LOAD_SQL = f"""
WITH p AS ({S.PLAN_CLEAN}),
l AS (SELECT max(mon) AS m FROM p WHERE mon <> DATE '2999-12-31'),
r AS (SELECT {', '.join(PLAN_COLUMNS)} FROM p WHERE l.m IS NULL OR mon <> l.m)
SELECT CAST(row_number() OVER (ORDER BY {', '.join(c + ' NULLS FIRST' for c in PLAN_COLUMNS)})
            AS INTEGER) AS primary_sales_plan_aop_key, * FROM r
""".replace("FROM p WHERE l.m IS NULL", "FROM p, l WHERE l.m IS NULL")


def gold_plan_delete_load_by_grain(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                                   clock: RunClock | None = None) -> DataFrame:
    """Reload the plan fact without the latest planned month of the first exported SKU.

    Other SKUs keep that month, and the SKU keeps its other months.
    """
    warehouse, clock = _setup(spark, warehouse, clock)

    def rows():
        plan = cleaned(spark, source_dir, "sales_plan").select(*PLAN_COLUMNS, "extracted_at")
        first = first_row_value(plan, "skucode", ["extracted_at", "skucode"])
        latest = latest_period(plan, "mon")
        kept = plan if latest is None else plan.where(
            (F.col("mon") != F.lit(latest)) | ~F.col("skucode").eqNullSafe(F.lit(first)))
        return number_rows_any_order(kept.select(*PLAN_COLUMNS), "primary_sales_plan_aop_key", dtype="int")

    return truncate_load(warehouse, "sales_plan", rows, clock)


GOLD_PLAN_DELETE_LOAD_BY_GRAIN_SQL = f"""
WITH p AS ({S.PLAN_CLEAN}),
l AS (SELECT max(mon) AS m FROM p WHERE mon <> DATE '2999-12-31'),
s AS (SELECT skucode AS s FROM p ORDER BY extracted_at, skucode LIMIT 1)
SELECT {', '.join(PLAN_COLUMNS)} FROM p WHERE NOT coalesce(mon = (SELECT m FROM l), false)
   OR skucode IS DISTINCT FROM (SELECT s FROM s)
"""


# -- actuals by nightly batch ------------------------------------------------------

FACT_TABLE = "sales_actuals"
PROGRESS_TABLE = "sales_actuals_batches"


def replay_batches(warehouse: Warehouse, rows: DataFrame, clock: RunClock,
                   max_batches: int | None = None, table: str = FACT_TABLE,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Apply pending nightly batches in order under the high-water rule.

    Pending batches are those after the last recorded one. ``max_batches``
    bounds how many are applied in this call. A run may stop at any step: the
    next one takes the rows of batches that were appended but not recorded from the
    stored table, and logs what was recorded but not logged. So each batch is
    loaded once and has one completed load-log row. A failed attempt is logged as such.
    """
    start = clock.now()
    try:
        return _replay_pending(warehouse, rows, clock, start, max_batches, table, partition_by)
    except Exception:
        log_row(warehouse, table, start, clock.now(), clock.user, FAILED, 0)
        raise


def _log_recorded(warehouse: Warehouse) -> None:
    """Log the recorded batches that have no row in the load log yet."""
    recorded = warehouse.read_or_none(PROGRESS_TABLE)
    if recorded is not None:
        warehouse.append_missing(recorded.select(*LOAD_LOG_SCHEMA.names), LOAD_LOG_TABLE)


def _replay_pending(warehouse: Warehouse, rows: DataFrame, clock: RunClock, start, max_batches: int | None,
                    table: str, partition_by: list[str] | None) -> DataFrame:
    _log_recorded(warehouse)
    done = warehouse.read_or_none(PROGRESS_TABLE)
    last = done.agg(F.max(BATCH)).first()[0] if done is not None else None
    pending = rows if last is None else rows.where(F.col(BATCH) > P.timestamp_lit(last))
    if max_batches is not None:
        cutoff = (pending.select(BATCH).distinct().orderBy(BATCH).limit(max_batches)
                  .agg(F.max(BATCH)).first()[0])
        if cutoff is None:
            return warehouse.read_or_none(table)
        pending = pending.where(F.col(BATCH) <= P.timestamp_lit(cutoff))
    stored = warehouse.read_or_none(table)
    mark = high_water_mark(stored, "transactiondate")
    marks = batch_marks(pending, start_mark=mark)
    if stored is not None:  # a run that stopped before recording its batches has appended them already
        unrecorded = stored if last is None else stored.where(F.col(BATCH) > P.timestamp_lit(last))
        held = unrecorded.groupBy(BATCH).agg(F.count(F.lit(1)).alias("held"))
        marks = marks.join(F.broadcast(held), BATCH, "left").withColumn(
            "loaded_rows", F.col("loaded_rows") + F.coalesce("held", F.lit(0))).drop("held")
    marks = materialize(marks)
    if marks.isEmpty():
        return warehouse.read_or_none(table)
    appended = apply_batches(pending, marks)
    if warehouse.exists(table):
        warehouse.append(appended, table)
    else:
        warehouse.replace(appended, table, partition_by)
    end = clock.now()
    log = (marks.select(
        BATCH, F.lit(table).alias("table_name"),
        P.timestamp_lit(start).alias("load_start_datetime"),
        P.timestamp_lit(end).alias("load_end_datetime"),
        F.lit(clock.user).alias("triggered_by"),
        F.lit(COMPLETED).alias("status"),
        P.next_run_time(P.timestamp_lit(end)).alias("next_run"),
        F.col("loaded_rows").alias("records_processed")))
    warehouse.append(
        log.select(BATCH, *[F.col(f.name).cast(f.dataType) for f in LOAD_LOG_SCHEMA.fields]), PROGRESS_TABLE)
    _log_recorded(warehouse)
    return warehouse.read(table)


def actuals_batch_replay(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None,
                         clock: RunClock | None = None,
                         max_batches: int | None = None) -> DataFrame:
    """Load the actuals nightly batch by batch with the high-water rule; return the target."""
    warehouse, clock = _setup(spark, warehouse, clock)
    rows = cleaned(spark, source_dir, "sales_actuals")
    out = replay_batches(warehouse, rows, clock, max_batches)
    return out if out is not None else rows.where(F.lit(False))


_REPLAY_SQL_BODY = f"""
WITH a AS ({S.ACTUALS_CLEAN}),
b AS (SELECT extracted_at, count(*) AS batch_rows,
             count(*) FILTER (WHERE transactiondate = DATE '2999-12-31') AS undated_rows,
             max(transactiondate) FILTER (WHERE transactiondate <> DATE '2999-12-31') AS batch_max
      FROM a GROUP BY extracted_at),
m AS (SELECT *, max(batch_max) OVER (ORDER BY extracted_at
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before FROM b)"""

ACTUALS_BATCH_REPLAY_SQL = _REPLAY_SQL_BODY + """
SELECT a.* FROM a JOIN m ON a.extracted_at = m.extracted_at
WHERE a.transactiondate <> DATE '2999-12-31'
  AND (m.mark_before IS NULL OR a.transactiondate > m.mark_before)
"""


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per nightly batch, the rows the high-water load would drop as too late."""
    return batch_marks(cleaned(spark, source_dir, "sales_actuals"))


LATE_ARRIVALS_REPORT_SQL = _REPLAY_SQL_BODY + """,
d AS (SELECT a.extracted_at, count(*) AS dropped_rows FROM a JOIN m USING (extracted_at)
      WHERE a.transactiondate <> DATE '2999-12-31' AND a.transactiondate <= m.mark_before
      GROUP BY a.extracted_at)
SELECT m.extracted_at, m.mark_before, CAST(batch_rows AS BIGINT) AS batch_rows,
       CAST(undated_rows AS BIGINT) AS undated_rows,
       CAST(COALESCE(dropped_rows, 0) AS BIGINT) AS dropped_rows,
       CAST(batch_rows - undated_rows - COALESCE(dropped_rows, 0) AS BIGINT) AS loaded_rows
FROM m LEFT JOIN d USING (extracted_at)
"""


# The customer dimension without its audit columns: latest version per code,
# codes with tied differing versions left out, keyed in code order.
CUSTOMER_DIMENSION_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({SILVER_CUSTOMER_SQL})),
l AS (SELECT *, max(extracted_at) OVER (PARTITION BY customercode) AS latest FROM c),
v AS (SELECT * EXCLUDE (latest), count(*) OVER (PARTITION BY customercode) AS n
      FROM l WHERE extracted_at = latest)
SELECT CAST(row_number() OVER (ORDER BY customercode) AS INTEGER) AS customer_master_key,
       * EXCLUDE (n, extracted_at)
FROM v WHERE n = 1
"""

# The first company extract without audit columns, keyed in code order.
COMPANY_INITIAL_SQL = f"""
WITH c AS (SELECT DISTINCT {', '.join(S.text(c) + ' AS ' + c for c in (
    'companycode', 'companyname', 'salesorgcode', 'salesorgname', 'reportinghierarchycode1',
    'reportinghierarchyname1', 'reportinghierarchycode2', 'reportinghierarchyname2',
    'reportinghierarchycode3', 'reportinghierarchyname3'))}
    FROM company_master
    WHERE CAST(extracted_at AS DATE) = (SELECT min(CAST(extracted_at AS DATE)) FROM company_master))
SELECT CAST(row_number() OVER (ORDER BY companycode) AS INTEGER) AS company_master_key, * FROM c
"""
