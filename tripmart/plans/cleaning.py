"""Cleaning: trip measures, the district geofence, kept trips and the quarantine.

A trip fails the first rule that applies: ``null_field`` (license, a time, a
point or a coordinate missing), ``outside`` (neither end strictly inside the
union of the district's parishes), ``too_short`` (under the minimum duration),
``too_slow`` (under the minimum straight-line speed) and ``out_of_range``
(pickup hour outside the time dimension). The inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.plans.base import Warehouse, distinct_trips, with_measures
from tripmart.sources.tables import read_table

TRIP_COLUMNS = ["trip_id", "license", "initial_ts", "final_ts", "initial_point", "final_point"]

# DuckDB SQL over the raw trips that states what trip_measures returns; copies
# of a trip are equal, so any one of them gives the trip's measures.
TRIP_MEASURES_SQL = """
WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
m AS (
  SELECT trip_id, final_ts - initial_ts AS duration,
         CASE WHEN initial_point.lon IS NOT NULL AND initial_point.lat IS NOT NULL
               AND final_point.lon IS NOT NULL AND final_point.lat IS NOT NULL
         THEN 2 * 6371008.7714 * asin(sqrt(
                pow(sin(radians(final_point.lat - initial_point.lat) / 2), 2)
                + cos(radians(initial_point.lat)) * cos(radians(final_point.lat))
                  * pow(sin(radians(final_point.lon - initial_point.lon) / 2), 2)))
         END AS distance_m
  FROM t)
SELECT trip_id, duration, distance_m, CAST(floor(distance_m) AS BIGINT) AS distance_whole,
       CASE WHEN duration > 0 THEN (distance_m / 1000) / (duration / 3600.0) END AS speed_kmh
FROM m
"""


def district_zones(spark: SparkSession, base_dir: str, district: str = "PORTO") -> DataFrame:
    """Zone rows of one district (exact, case-sensitive match), every column unchanged."""
    zones = read_table(spark, base_dir, "zones")
    return zones.where(F.col("district") == F.lit(district))


def trip_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration, great-circle distance, whole metres and km/h for each distinct trip."""
    trips = distinct_trips(read_table(spark, base_dir, "trips"))
    return with_measures(trips).select(
        "trip_id", "duration", "distance_m", "distance_whole", "speed_kmh"
    )


def geofence_trips(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Whether each trip's pickup and drop-off lie in the district, and whether it passes."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.located.select(
        "trip_id",
        F.col("i_in_area").alias("pickup_in"),
        F.col("f_in_area").alias("dropoff_in"),
        (F.col("i_in_area") | F.col("f_in_area")).alias("passes"),
    )


def clean_trips(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips: their input columns plus duration and distance_m."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.clean.select(*TRIP_COLUMNS, "duration", "distance_m")


def trip_rejects(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Rejected trips with the first cleaning rule each one fails."""
    wh = Warehouse.open(spark, base_dir, rules)
    return wh.rejects.select("trip_id", "reason")
