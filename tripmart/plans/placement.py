"""Placement of stands and trip ends: parishes, nearby stands and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import EARTH_RADIUS_M, Rules
from tripmart.functions.geo import haversine_m, point_ok
from tripmart.functions.timecols import hour_ts
from tripmart.plans.base import Warehouse
from tripmart.sources.tables import read_table


def stands_in_zones(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Each stand strictly inside a district zone, with the lowest such zone and its names."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.stands_in_zones.select("stand_id", "zone_id", "parish", "municipality")


def trip_endpoints(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """A pickup row and a drop-off row per kept trip, both filed under the pickup hour."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.endpoints.select(
        "trip_id", "side", "license", hour_ts("pickup_local_s").alias("hour_ts"), "point",
        "duration", "distance_whole",
    )


def endpoint_stands(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Nearest district stand strictly within the radius of each kept trip end."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.endpoints.select(
        "trip_id", "side", F.col("n_in_range").cast("int").alias("n_in_range"),
        "stand_id", "stand_distance_m",
    )


def endpoint_zones(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Lowest district zone strictly containing each kept trip end (null on borders)."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.endpoints.select("trip_id", "side", "zone_id")


def endpoint_locations(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Location of each kept trip end: nearby stand, else containing parish, else outside."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.endpoints.select("trip_id", "side", "location_id", "kind")


def border_endpoints(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trip ends on an inner border of the district, with the location they resolve to."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.endpoints.where(F.col("on_border")).select("trip_id", "side", "location_id")


def nearby_stand_pairs(spark: SparkSession, base_dir: str, radius_m: float = 100.0) -> DataFrame:
    """Pairs of stands closer than twice the radius, so their catchments overlap.

    Each stand is placed on the unit sphere and keyed to a 3-D grid cell whose
    side is the chord of the pair distance; a close pair always lies in the same
    or neighbouring cells, at any latitude. Stands meet only the stands of the
    27 cells around them: an equi-join on cells, never a cross join.
    """
    stands = read_table(spark, base_dir, "stands").where(point_ok("location"))
    limit_m = 2.0 * radius_m
    side = limit_m / EARTH_RADIUS_M
    lat = F.radians("location.lat")
    lon = F.radians("location.lon")
    unit = {"ux": F.cos(lat) * F.cos(lon), "uy": F.cos(lat) * F.sin(lon), "uz": F.sin(lat)}
    keyed = stands.select(
        "stand_id", "location",
        *[F.floor(v / F.lit(side)).cast("long").alias("g" + k[1]) for k, v in unit.items()],
    )
    offsets = F.explode(F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
    ])).alias("o")
    probe = keyed.select(
        F.col("stand_id").alias("stand_a"), F.col("location").alias("loc_a"),
        "gx", "gy", "gz", offsets,
    ).select(
        "stand_a", "loc_a",
        (F.col("gx") + F.col("o.dx")).alias("gx"), (F.col("gy") + F.col("o.dy")).alias("gy"),
        (F.col("gz") + F.col("o.dz")).alias("gz"),
    )
    other = keyed.select(F.col("stand_id").alias("stand_b"), F.col("location").alias("loc_b"),
                         "gx", "gy", "gz")
    pairs = probe.join(other, ["gx", "gy", "gz"]).where(F.col("stand_a") < F.col("stand_b"))
    pairs = pairs.withColumn("distance_m", haversine_m("loc_a", "loc_b"))
    return pairs.where(F.col("distance_m") < F.lit(limit_m)).select(
        "stand_a", "stand_b", "distance_m"
    )
