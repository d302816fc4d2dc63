import datetime as dt

import duckdb

from cellar.plans import coverage
from conftest import assert_same_bag, rows_of


def replay(folder):
    """Versions by walking the extracts row by row."""
    rows = duckdb.execute(f"SELECT * FROM (SELECT DISTINCT extracted_at, CustomerCode, CustomerName, CountryCode, "
                          f"ZoneCode, StateCode FROM '{folder}/customer_extracts.parquet') ORDER BY 1, 2").fetchall()
    current, versions = {}, []
    for at, code, *values in rows:
        values = ["UNK" if v in (None, "NULL") else v for v in values]
        if code not in current or current[code][2:6] != values:
            if code in current:
                current[code][7] = at
            current[code] = [len(versions) + 1, code, *values, at, dt.datetime(9999, 12, 31)]
            versions.append(current[code])
    return versions


def test_customer_history_matches_a_replay(spark, sf0001):
    assert_same_bag(rows_of(coverage.customer_scd2_history(spark, sf0001)), replay(sf0001))


def test_outlet_coverage_matches_sql(spark, sf0001):
    con = duckdb.connect()
    for t in ("outlet_master", "geography_keys"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf0001}/{t}.parquet'")
    assert_same_bag(rows_of(coverage.outlet_geography_coverage(spark, sf0001)),
                    con.execute(coverage.OUTLET_GEOGRAPHY_COVERAGE_SQL).fetchall())
