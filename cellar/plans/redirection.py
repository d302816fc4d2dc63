"""Where the buyers and deliveries of closed outlets can go.

The nearest open outlet is found by narrowing down cells of a grid, not by
comparing every closed outlet with every open one. Places are points on the unit
sphere, so neither the poles nor the date line need rules of their own. Each step
cuts the cells that are still in question into smaller ones, and drops those that
are farther away than an outlet already seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.plans.tables import read_source
from cellar.session import materialize

EARTH_RADIUS_KM = 6371
OPEN, CLOSED = "Active", "Closed"
# Each step halves the cells of the unit cube this many times, until they are about six metres wide.
HALVINGS, FINEST = 2, 20
# Cells with up to this many open places are searched place by place.
FEW = 64
# Cells of the first steps go to every task: a sphere crosses fewer than 25,000 cells of a cube cut 2^6 times.
BROADCAST_HALVINGS = 6
# Added to distances that only rule cells out, so that rounding never drops the nearest place.
SLACK = 1e-9


def current_outlets(outlets: DataFrame) -> DataFrame:
    """(outlet_code, outlet_status, lat, lon) of the newest snapshot.

    Repeated rows count once, and codes with differing rows are left out.
    Unusable coordinates become NULL; places with two longitudes get one.
    """
    newest = outlets.agg(F.max("extracted_at")).first()[0]
    rows = outlets.where(F.col("extracted_at") == P.timestamp_lit(newest)).distinct()
    lat, lon = (F.col(c).cast("double") for c in ("geo_latitude", "geo_longitude"))
    usable = lat.between(-90, 90) & lon.between(-180, 180)
    one_lon = F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    # Adding zero turns minus zero into zero, which joins with it.
    placed = rows.select("outlet_code", "outlet_status", F.when(usable, lat + 0.0).alias("lat"),
                         F.when(usable, one_lon + 0.0).alias("lon"))
    return placed.groupBy("outlet_code").agg(
        F.count(F.lit(1)).alias("versions"), *[F.first(c).alias(c) for c in placed.columns[1:]]).where(
        "versions = 1").drop("versions")


def distance_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance by the haversine formula; the same in both directions."""
    turn = F.abs(lon - to_lon)
    half = lambda degrees: F.pow(F.sin(F.radians(degrees) / 2), F.lit(2))
    h = half(F.abs(lat - to_lat)) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half(F.least(turn, 360 - turn))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _on_sphere(places: DataFrame) -> DataFrame:
    """``places`` with x, y and z from 0 to 1, on a sphere in the middle of the unit cube."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return places.withColumns({name: (1 + value) / 2 for name, value in axes.items()})


def _cell(halvings: int) -> list[Column]:
    """Number of the cell along each axis after so many halvings."""
    return [F.least(F.floor(F.col(a) * 2 ** halvings), F.lit(2 ** halvings - 1)).alias(f"c{a}") for a in "xyz"]


def _apart(differences: list[Column]) -> Column:
    return F.sqrt(sum((d * d for d in differences[1:]), differences[0] * differences[0]))


def nearest_places(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """(lat, lon, nearest, km): for each place of ``origins`` the code of the nearest target.

    ``origins`` has distinct lat and lon; ``targets`` has code, lat and lon. Equal
    distances go to the smallest code. Without targets there are no rows.
    """
    targets = materialize(_on_sphere(targets.groupBy("lat", "lon").agg(F.min("code").alias("code"))))
    near = _on_sphere(origins).select("lat", "lon", "x", "y", "z", *[F.floor(F.col(a) / 2).alias(f"c{a}") for a in "xyz"])
    cell, place = ["cx", "cy", "cz"], Window.partitionBy("lat", "lon")
    for halvings in range(HALVINGS, FINEST + 1, HALVINGS):
        width = 2.0 ** -halvings
        cells = targets.groupBy(*_cell(halvings)).agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("x", "y", "z")).alias("seen")).select(
            *[F.shiftright(c, HALVINGS).alias(c) for c in cell],
            F.struct(*cell).alias("inner"), "n", "seen")
        if halvings <= BROADCAST_HALVINGS:
            cells = F.broadcast(cells)
        gaps = [F.greatest(F.lit(0.0), F.col(f"inner.c{a}") * width - F.col(a), F.col(a) - (F.col(f"inner.c{a}") + 1) * width)
                for a in "xyz"]
        reach = F.min(_apart([F.col(a) - F.col(f"seen.{a}") for a in "xyz"])).over(place)
        near = materialize(near.drop("n").join(cells, cell).withColumn("reach", reach).where(_apart(gaps) <= F.col("reach") + SLACK)
                           .select("lat", "lon", "x", "y", "z", "inner.*", "n"))
        if (near.agg(F.max("n")).first()[0] or 0) <= FEW:
            break
    to = targets.select("code", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *_cell(halvings))
    km = distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
    return near.join(to, cell).groupBy("lat", "lon").agg(F.min(F.struct(km.alias("km"), "code")).alias("best")).select(
        "lat", "lon", F.col("best.code").alias("nearest"), "best.km")


def nearest_open_outlet(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every closed outlet the nearest open one and the distance to it.

    Both are NULL for a closed outlet without usable coordinates, or if no outlet is open.
    """
    outlets = materialize(current_outlets(read_source(spark, source_dir, "outlet_master")))
    closed = outlets.where(F.col("outlet_status") == CLOSED)
    known = F.col("lat").isNotNull()
    found = nearest_places(closed.where(known).select("lat", "lon").distinct(), outlets.where(
        known & (F.col("outlet_status") == OPEN)).select(F.col("outlet_code").alias("code"), "lat", "lon"))
    return closed.join(found, ["lat", "lon"], "left").select(
        "outlet_code", F.col("nearest").alias("nearest_outlet_code"), F.col("km").alias("distance_km"))


NEAREST_OPEN_OUTLET_SQL = """
WITH latest AS (SELECT DISTINCT * FROM outlet_master WHERE extracted_at = (SELECT max(extracted_at) FROM outlet_master)),
o AS (SELECT *, CAST(geo_latitude AS DOUBLE) AS lat, CAST(geo_longitude AS DOUBLE) AS lon,
             coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS usable
      FROM latest QUALIFY count(*) OVER (PARTITION BY outlet_code) = 1),
pairs AS (SELECT c.outlet_code, t.outlet_code AS nearest, 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(abs(c.lat - t.lat)) / 2), 2) + cos(radians(c.lat)) * cos(radians(t.lat))
            * pow(sin(radians(least(abs(c.lon - t.lon), 360 - abs(c.lon - t.lon))) / 2), 2)))) AS km
          FROM o c JOIN o t ON c.usable AND t.usable
          WHERE c.outlet_status = 'Closed' AND t.outlet_status = 'Active'),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY outlet_code ORDER BY km, nearest) = 1)
SELECT o.outlet_code, best.nearest, best.km FROM o LEFT JOIN best USING (outlet_code) WHERE o.outlet_status = 'Closed'
"""
