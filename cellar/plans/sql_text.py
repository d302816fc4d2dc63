"""DuckDB expressions that restate the cleaning rules, for independent checks.

The DuckDB SQL beside each job is built from these fragments so that a
rule (for example "an integer is an optional minus, digits and an optional
fraction") is written once for the checks as well.
"""

from __future__ import annotations

INTEGER_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def q(name: str) -> str:
    return '"' + name + '"'


def int_(col: str, default: int | None = None) -> str:
    c = f"trim(CAST({q(col)} AS VARCHAR))"
    e = (f"(CASE WHEN regexp_matches({c}, '{INTEGER_TEXT}') "
         f"THEN TRY_CAST(regexp_extract({c}, '^(-?[0-9]+)', 1) AS INTEGER) END)")
    return e if default is None else f"COALESCE({e}, {default})"


def float_(col: str) -> str:
    c = f"trim({q(col)})"
    return f"(CASE WHEN regexp_matches({c}, '{DECIMAL_TEXT}') THEN TRY_CAST({c} AS FLOAT) END)"


def date_(col: str, default: str | None = "2999-12-31") -> str:
    c = q(col)
    e = (f"(CASE WHEN regexp_matches({c}, '{DATE_TEXT}') "
         f"THEN CAST(TRY_STRPTIME({c}, '%d-%m-%Y') AS DATE) END)")
    return e if default is None else f"COALESCE({e}, DATE '{default}')"


def month_(col: str) -> str:
    c = q(col)
    m = f"lower(substr({c}, 1, 3))"
    y = f"substr({c}, 5, 2)"
    return (f"COALESCE(CASE WHEN list_position({MONTHS}, {m}) IS NOT NULL "
            f"AND regexp_matches({y}, '^[0-9]{{2}}$') "
            f"THEN make_date(2000 + CAST({y} AS INTEGER), CAST(list_position({MONTHS}, {m}) AS INTEGER), 1) END, "
            f"DATE '2999-12-31')")


def bool_(col: str) -> str:
    c = f"lower(trim({q(col)}))"
    return (f"(CASE WHEN {c} IN ('true','t','yes','y','1') THEN true "
            f"WHEN {c} IN ('false','f','no','n','0') THEN false END)")


def text(col: str) -> str:
    c = q(col)
    return f"(CASE WHEN {c} IS NULL OR {c} = 'NULL' THEN 'UNK' ELSE {c} END)"


def select_list(columns: list[tuple[str, str]]) -> str:
    """``expr AS name`` items joined for a SELECT list."""
    return ",\n  ".join(f"{e} AS {q(n)}" for e, n in columns)


# Cleaned sales actuals, as a reusable sub-select.
ACTUALS_CLEAN = "SELECT " + select_list([
    (text("companycode"), "companycode"),
    (text("salesorgcode"), "salesorgcode"),
    (int_("distributionchannel", 0), "distributionchannel"),
    (int_("division", 0), "division"),
    (text("customercode"), "customercode"),
    (text("customername"), "customername"),
    (text("countrycode"), "countrycode"),
    (text("zonecode"), "zonecode"),
    (text("statecode"), "statecode"),
    (int_("skucode", 0), "skucode"),
    (text("plantcode"), "plantcode"),
    (date_("transactiondate"), "transactiondate"),
    (int_("volumeactualcase", 0), "volumeactualcase"),
    ('"extracted_at"', "extracted_at"),
]) + "\nFROM sales_actuals"

# Cleaned sales plan, as a reusable sub-select.
PLAN_CLEAN = "SELECT " + select_list([
    (text("statecode"), "statecode"),
    (text("month"), "month"),
    (int_("skucode", 0), "skucode"),
    (text("brandpacktype"), "brandpacktype"),
    (text("brandpacksize"), "brandpacksize"),
    (text("brandcode"), "brandcode"),
    (text("createdmonth"), "createdmonth"),
    ('"extracted_at"', "extracted_at"),
    (float_("plan_qty"), "planqty"),
    (month_("month"), "mon"),
]) + "\nFROM sales_plan"
