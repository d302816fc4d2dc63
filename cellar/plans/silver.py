"""Silver layer: each landed source typed and null-defaulted, never stored.

Each job reads one landed table and returns it cleaned by its
:class:`~cellar.operators.cleaning.TableSpec`: one row per input row,
repeats and conflicting versions kept, so later steps decide what to do with
them. The ``*_SQL`` constants restate each result in DuckDB SQL for checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators.cleaning import clean
from cellar.plans import sql_text as S
from cellar.plans import tables as TB


def cleaned(spark: SparkSession, source_dir: str, name: str, kind: str | None = None) -> DataFrame:
    """The named source read from ``source_dir`` and cleaned by its spec."""
    return clean(TB.read_source(spark, source_dir, name), TB.SPECS[name], kind)


def silver_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales actuals with integer codes and volume and a parsed transaction date."""
    return cleaned(spark, source_dir, "sales_actuals")


def silver_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales plan with integer SKU, float quantity and the month label parsed to ``mon``."""
    return cleaned(spark, source_dir, "sales_plan")


def silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer master, lower-case names, integer division, credit days and post code."""
    return cleaned(spark, source_dir, "customer_master")


def silver_outlet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlet snapshots with integer outlet and geography keys and a boolean flag."""
    return cleaned(spark, source_dir, "outlet_master")


def silver_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product master with integer SKU, case configuration and conversion factor."""
    return cleaned(spark, source_dir, "product_master")


def silver_tse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales executives with normalised names, integer ids and day-first dates."""
    return cleaned(spark, source_dir, "sales_org_tse")


def silver_plant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plant extracts with an integer company code."""
    return cleaned(spark, source_dir, "plant_master")


CUSTOMER_COLUMNS = (
    "CustomerCode", "CustomerName", "Address1", "Address2", "Address3", "CountryCode",
    "CountryName", "ZoneCode", "ZoneName", "StateCode", "StateName", "SaleDistrict", "PostCode",
    "IsActive", "RTM", "ProfitCentreCode", "ProfitCentreName", "CostCentreCode",
    "CostCentreName", "CreditDays", "Division", "MarketType", "CustomerLevel1", "CustomerLevel2",
    "CustomerLevel3", "Ref_Cluster", "SalesGroupCode", "SalesGroup", "SaleOffice",
    "SaleOfficeCode", "LocalGroupCode", "LocalGroupName",
)
OUTLET_COLUMNS = (
    "OUTLET_KEY", "outlet_code", "outlet_name", "geo_key", "street", "city", "geo_longitude",
    "geo_latitude", "outlet_status", "owner_code", "owner_name", "distrubutor_code",
    "market_type", "hub", "channel", "micro_channel", "group_outlet_code", "outlet_tier",
    "is_active", "business_unit", "sales_representative_code", "sales_territory",
    "contact_name", "contact_email", "license_type", "ACTIVE_FLAG", "dw_created_date",
    "dw_updated_date", "dw_created_by", "dw_updated_by", "territory_code", "outlet_segment",
    "outlet_start_date", "outlet_end_date", "extracted_at",
)
OUTLET_PASS_THROUGH = ("geo_longitude", "geo_latitude", "dw_created_date", "dw_updated_date",
                       "outlet_start_date", "outlet_end_date", "extracted_at")
PRODUCT_COLUMNS = (
    "skucode", "itemname", "companycode", "industryname", "brandfamily", "reportingsegment",
    "brandpacksize", "packtypecode", "brandpacktype", "statecode", "state", "brandcode",
    "brandname", "productcategory", "productsegment", "caseconfig", "division",
    "conversionfactor", "acquiredstartdate", "acquiredenddate", "disposedstartdate",
    "disposedenddate", "innovationflag", "flavour", "subflavour", "extracted_at",
)
TSE_COLUMNS = (
    "tse_territory_name", "tse_territory_code", "tse_territory_id", "tse", "tse_code",
    "tse_sfa_code", "tse_email", "tse_mobile", "tse_call_norm", "state", "state_code",
    "district", "district_code", "active_flag", "tse_start_date", "tse_end_date", "tl_code",
)


def _dimension_sql(columns, table, ints=(), dates=(), bools=(), passing=(), lower=False):
    items = []
    for c in columns:
        out = c.lower() if lower else c
        if c.lower() in ints:
            items.append((S.int_(c, -1), out))
        elif c.lower() in dates:
            items.append((S.date_(c), out))
        elif c.lower() in bools:
            items.append((S.bool_(c), out))
        elif c in passing or c == "extracted_at":
            items.append((S.q(c), out))
        else:
            items.append((S.text(c), out))
    return "SELECT " + S.select_list(items) + f"\nFROM {table}"


SILVER_ACTUALS_SQL = S.ACTUALS_CLEAN
SILVER_PLAN_SQL = S.PLAN_CLEAN
SILVER_CUSTOMER_SQL = _dimension_sql(CUSTOMER_COLUMNS + ("extracted_at",), "customer_master",
                                     ints=("division", "creditdays", "postcode"), lower=True)
SILVER_OUTLET_SQL = _dimension_sql(OUTLET_COLUMNS, "outlet_master", ints=("outlet_key", "geo_key"),
                                   bools=("active_flag",), passing=OUTLET_PASS_THROUGH, lower=True)
SILVER_PRODUCT_SQL = _dimension_sql(
    PRODUCT_COLUMNS, "product_master", ints=("skucode", "caseconfig", "conversionfactor"),
    passing=("acquiredstartdate", "acquiredenddate", "disposedstartdate", "disposedenddate"))
SILVER_TSE_SQL = _dimension_sql(
    TSE_COLUMNS, "sales_org_tse",
    ints=("tse_territory_id", "tse_code", "tse_call_norm", "active_flag"),
    dates=("tse_start_date", "tse_end_date"))
SILVER_PLANT_SQL = _dimension_sql(
    ("plantcode", "plantname", "companycode", "statecode", "statename", "extracted_at"),
    "plant_master", ints=("companycode",))
