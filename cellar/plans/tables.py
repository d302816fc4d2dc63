"""How each landed source is typed and keyed.

One :class:`TableSpec` per source of the beverage-sales warehouse. The
conversions mirror how the warehouse reads each extract: codes held as text
that are really integers, day-first dates, a planner's month label and
free-text flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellar.operators.cleaning import DIMENSION, FACT, Derived, TableSpec

SALES_ACTUALS = TableSpec(
    name="sales_actuals", kind=FACT,
    ints=("distributionchannel", "division", "skucode", "volumeactualcase"),
    dates=("transactiondate",),
)

SALES_PLAN = TableSpec(
    name="sales_plan", kind=FACT,
    ints=("skucode",),
    # The month label keeps its text and is also parsed into ``mon``.
    derived=(Derived("plan_qty", "planqty", "float"),
             Derived("month", "mon", "month_label", keep_source=True)),
)

CUSTOMER = TableSpec(
    name="customer_master", kind=DIMENSION, naming="lower",
    ints=("division", "creditdays", "postcode"),
    natural_key=("customercode",), tracked=("customername",),
)

OUTLET = TableSpec(
    name="outlet_master", kind=DIMENSION, naming="lower",
    ints=("outlet_key", "geo_key"), bools=("active_flag",),
    natural_key=("outlet_key",), tracked=("outlet_status", "owner_code", "owner_name"),
)

PRODUCT = TableSpec(
    name="product_master", kind=DIMENSION,
    ints=("skucode", "caseconfig", "conversionfactor"),
    natural_key=("skucode",),
)

PLANT = TableSpec(
    name="plant_master", kind=DIMENSION,
    ints=("companycode",),
    natural_key=("plantcode",), tracked=("plantname",),
)

COMPANY = TableSpec(
    name="company_master", kind=DIMENSION,
    natural_key=("companycode",), tracked=("salesorgcode", "salesorgname"),
)

GEOGRAPHY = TableSpec(
    name="geography_master", kind=DIMENSION,
    natural_key=("countrycode", "statecode"),
)

SALES_ORG_TSE = TableSpec(
    name="sales_org_tse", kind=DIMENSION, naming="normalize",
    ints=("tse_territory_id", "tse_code", "tse_call_norm", "active_flag"),
    dates=("tse_start_date", "tse_end_date"),
    natural_key=("tse_territory_code",),
)

ACTIVATION_MAPPING = TableSpec(
    name="activation_mapping", kind=DIMENSION,
    ints=("IsActive",), dates=("EffectiveFrom", "EffectiveTo"),
)

# Declared gold schema of the promotion mapping; it binds to the source by position.
ACTIVATION_MAPPING_SCHEMA = T.StructType([
    T.StructField("promotion_code", T.StringType()),
    T.StructField("promotion_description", T.StringType()),
    T.StructField("promotion_type", T.StringType()),
    T.StructField("retailer_code", T.StringType()),
    T.StructField("effective_from", T.DateType()),
    T.StructField("effective_to", T.DateType()),
    T.StructField("mapping_level", T.StringType()),
    T.StructField("is_active", T.IntegerType()),
])

# Declared gold schema of the product dimension between its key and its audit columns.
PRODUCT_SCHEMA = T.StructType([
    T.StructField("skucode", T.IntegerType()),
    T.StructField("itemname", T.StringType()),
    T.StructField("companycode", T.StringType()),
    T.StructField("industryname", T.StringType()),
    T.StructField("brandfamily", T.StringType()),
    T.StructField("reportingsegment", T.StringType()),
    T.StructField("brandpacksize", T.StringType()),
    T.StructField("packtypecode", T.StringType()),
    T.StructField("brandpacktype", T.StringType()),
    T.StructField("statecode", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("brandcode", T.StringType()),
    T.StructField("brandname", T.StringType()),
    T.StructField("productcategory", T.StringType()),
    T.StructField("productsegment", T.StringType()),
    T.StructField("caseconfig", T.IntegerType()),
    T.StructField("division", T.StringType()),
    T.StructField("conversionfactor", T.IntegerType()),
    T.StructField("acquiredstartdate", T.TimestampNTZType()),
    T.StructField("acquiredenddate", T.TimestampNTZType()),
    T.StructField("disposedstartdate", T.TimestampNTZType()),
    T.StructField("disposedenddate", T.TimestampNTZType()),
    T.StructField("innovationflag", T.StringType()),
    T.StructField("flavour", T.StringType()),
    T.StructField("subflavour", T.StringType()),
])

# The nine sources extracted from the sales database (the sales executive
# table arrives as a hand-made file instead).
DATABASE_SOURCES = (
    "sales_actuals", "sales_plan", "customer_master", "outlet_master", "product_master",
    "plant_master", "company_master", "geography_master", "activation_mapping",
)
FILE_SOURCES = ("sales_org_tse",)

SPECS = {s.name: s for s in (
    SALES_ACTUALS, SALES_PLAN, CUSTOMER, OUTLET, PRODUCT, PLANT, COMPANY, GEOGRAPHY,
    SALES_ORG_TSE, ACTIVATION_MAPPING)}


def read_source(spark: SparkSession, source, name: str) -> DataFrame:
    """A landed source table.

    ``source`` is either a folder holding ``<name>.parquet`` extracts or a
    warehouse whose bronze layer holds the landed snapshot of ``name``.
    """
    if hasattr(source, "read_bronze"):
        return source.read_bronze(name)
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
