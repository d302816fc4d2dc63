"""Physical-plan properties that matter at scale."""

import pytest
from cellar.plans import  reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    df = reports.returns_by_plant(spark, sf0001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "customername" not in line and "zonecode" not in line
        assert "plantcode" in line and "volumeactualcase" in line


@pytest.mark.parametrize("job", [reports.brand_yoy_growth, reports.volume_by_channel_division])
def test_actuals_are_scanned_once(spark, sf0001, job):
    scans = [line for line in _plan(job(spark, sf0001)).splitlines()
             if "FileScan parquet" in line and "sales_actuals" in line]
    assert len(scans) == 1
