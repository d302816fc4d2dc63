"""Nearest open outlets and products bought together. Rows written out here are made up for the tests."""

import math
import random

import pytest

from cellar.plans import baskets, redirection
from conftest import assert_matches_sql, assert_same_bag, rows_of

JOBS = {
    "nearest_open_outlet": (redirection.nearest_open_outlet, redirection.NEAREST_OPEN_OUTLET_SQL),
    "sku_pairs_bought_together": (baskets.sku_pairs_bought_together, baskets.SKU_PAIRS_BOUGHT_TOGETHER_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, sf001, odd_dir, name, scale):
    folder, (job, sql) = odd_dir if scale == "odd" else sf001, JOBS[name]
    assert_matches_sql(job(spark, folder), folder, sql)


def _km(a, b):
    """Angle between two unit vectors, by the length of their difference."""
    ends = [[math.cos(math.radians(lat)) * math.cos(math.radians(lon)),
             math.cos(math.radians(lat)) * math.sin(math.radians(lon)), math.sin(math.radians(lat))] for lat, lon in (a, b)]
    return 2 * 6371 * math.asin(min(1, math.dist(*ends) / 2))


def test_nearest_places_equal_brute_force(spark):
    rng = random.Random(5)
    town = [(48 + rng.random() / 1000, 2 + rng.random() / 1000) for _ in range(600)]  # far more than one cell's few
    world = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    targets = [(f"t{i:03}", lat, lon) for i, (lat, lon) in enumerate(town + world + [(90.0, 0.0), (0.0, 179.9)])]
    origins = [(48.0005, 2.0005), (48.01, 2.0), (89.0, -120.0), (0.0, -179.9), (-90.0, 0.0), (0.0, 0.0)] + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    got = redirection.nearest_places(spark.createDataFrame(origins, "lat double, lon double"),
                                     spark.createDataFrame(targets, "code string, lat double, lon double"))
    want = []
    for place in origins:
        km, code = min((_km(place, t[1:]), t[0]) for t in targets)
        want.append((*place, code, km))
    assert_same_bag(rows_of(got), want)


def _outlets(spark, rows):
    return spark.createDataFrame(
        [(code, status, lat, lon, "2024-01-01") for code, status, lat, lon in rows],
        "outlet_code string, outlet_status string, geo_latitude float, geo_longitude float, extracted_at string").selectExpr(
        "* except (extracted_at)", "cast(extracted_at as timestamp_ntz) as extracted_at")


def _nearest(spark, tmp_path, rows):
    _outlets(spark, rows).write.parquet(str(tmp_path / "outlet_master.parquet"))
    return {r[0]: r[1:] for r in rows_of(redirection.nearest_open_outlet(spark, str(tmp_path)))}


def test_ties_repeats_and_unusable_places(spark, tmp_path):
    got = _nearest(spark, tmp_path, [
        ("edge", "Closed", 10.0, -180.0), ("b", "Active", 10.0, 180.0), ("a", "Active", 10.0, 180.0), ("a", "Active", 10.0, 180.0),
        ("two", "Active", 10.0, -180.0), ("two", "Active", 11.0, -180.0), ("Z", "Active", float("nan"), 0.0),
        ("pole", "Closed", 90.0, 77.0), ("top", "Active", 90.0, -5.0),
        ("lost", "Closed", None, 5.0), ("off", "Closed", 91.0, 5.0), ("idle", "Suspended", 1.0, 1.0)])
    assert got == {"edge": ("a", 0.0), "pole": ("top", 0.0), "lost": (None, None), "off": (None, None)}


def test_nowhere_to_go(spark, tmp_path):
    assert _nearest(spark, tmp_path, [("x", "Closed", 1.0, 1.0)]) == {"x": (None, None)}
    (tmp_path / "none").mkdir()
    assert _nearest(spark, tmp_path / "none", []) == {}
