"""Declared schemas of the input tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

# polygons -> rings (shell first, then holes) -> vertices (last equals first)
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

GRID_POINT = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

TRIP_FIELDS = [
    T.StructField("trip_id", T.LongType()),
    T.StructField("license", T.LongType()),
    T.StructField("initial_ts", T.LongType()),
    T.StructField("final_ts", T.LongType()),
    T.StructField("initial_point", POINT),
    T.StructField("final_point", POINT),
]

TRIPS = T.StructType(TRIP_FIELDS)

TRIP_BATCHES = T.StructType([T.StructField("batch_id", T.LongType())] + TRIP_FIELDS)

STANDS = T.StructType([
    T.StructField("stand_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", POINT),
])

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("district", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("parish", T.StringType()),
    T.StructField("geom", MULTIPOLYGON),
])

PARISH_SHAPES = T.StructType([
    T.StructField("shape_id", T.LongType()),
    T.StructField("distrito", T.BinaryType()),
    T.StructField("concelho", T.BinaryType()),
    T.StructField("freguesia", T.BinaryType()),
    T.StructField("geom", T.ArrayType(T.ArrayType(T.ArrayType(GRID_POINT)))),
])

INPUT_SCHEMAS = {
    "trips": TRIPS,
    "trip_batches": TRIP_BATCHES,
    "stands": STANDS,
    "zones": ZONES,
    "parish_shapes": PARISH_SHAPES,
}

FACT_MEASURES = [
    "n_services_initial", "sum_duration_initial", "sum_distance_initial",
    "n_services_final", "sum_duration_final", "sum_distance_final",
]
