"""Dimensions of the star: time, taxi, stand and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.functions import timecols as tc
from tripmart.plans.base import Warehouse, distinct_trips
from tripmart.sources.tables import read_table

# DuckDB SQL over the raw stands stating the stand dimension.
DIM_STAND_SQL = "SELECT stand_id, name FROM stands"

# DuckDB SQL stating the hourly time dimension of the default span.
DIM_TIME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY h) AS BIGINT) AS time_id, h AS hour_ts
FROM generate_series(TIMESTAMP '2015-01-01 00:00:00', TIMESTAMP '2015-09-24 00:00:00',
                     INTERVAL 1 HOUR) AS t(h)
"""


def dim_time(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Every hour from the first to the last hour of the span, numbered from 1."""
    return Warehouse.open(spark, base_dir, rules).dim_time


def dim_taxi(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Licenses of kept trips, keyed 1, 2, ... in ascending license order."""
    return Warehouse.open(spark, base_dir, rules).dim_taxi


def dim_stand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id and name of every stand, names exactly as stored."""
    return read_table(spark, base_dir, "stands").select("stand_id", "name")


def dim_location(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """OUTSIDE as location 1, then district parishes, then the stands inside them."""
    return Warehouse.open(spark, base_dir, rules).dim_location


def pickup_hours_local(spark: SparkSession, base_dir: str, tz: str = "Europe/Lisbon",
                       rules: Rules = Rules()) -> DataFrame:
    """Each trip's pickup as a local wall-clock hour, weekday, hour and time key in ``tz``."""
    trips = distinct_trips(read_table(spark, base_dir, "trips")).where(
        F.col("initial_ts").isNotNull()
    )
    local = trips.select("trip_id", tc.local_seconds("initial_ts", tz).alias("_s"))
    hour = tc.hour_start("_s")
    return local.select(
        "trip_id",
        tc.ntz(hour).alias("local_hour_ts"),
        tc.dow("_s").alias("dow"),
        tc.hour_of_day("_s").alias("hour"),
        tc.time_id(hour, rules.span_start, rules.span_end).alias("time_id"),
    )
