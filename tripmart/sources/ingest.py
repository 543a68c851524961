"""Loading the raw inputs into typed tables.

Each loader reads with the declared schema, adds the checks a data team
wants to see at load time, writes the typed table into a folder that does not
exist yet (an earlier load is never replaced) and returns the table as
written. The inputs are only read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.geo import point_ok
from tripmart.functions.projection import PORTUGUESE_GRID_DATUM73, TransverseMercator, grid_to_wgs84
from tripmart.plans.base import distinct_trips
from tripmart.session import new_attempt, newest_attempt, scratch_path
from tripmart.sources.tables import read_table


def _write(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a new version of a table under ``out_dir``; the newest complete one is the table."""
    df.write.parquet(new_attempt(os.path.join(out_dir, name)))
    return df.sparkSession.read.parquet(newest_attempt(df.sparkSession, os.path.join(out_dir, name)))


def typed_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id, input columns unchanged, and ``valid`` when nothing is missing."""
    one = distinct_trips(trips)
    valid = (
        F.col("license").isNotNull() & F.col("initial_ts").isNotNull()
        & F.col("final_ts").isNotNull() & point_ok("initial_point") & point_ok("final_point")
    )
    return one.withColumn("valid", valid)


def typed_stands(stands: DataFrame) -> DataFrame:
    """Stands unchanged (names exactly as delivered) with ``has_location``."""
    return stands.withColumn("has_location", point_ok("location"))


def typed_zones(zones: DataFrame) -> DataFrame:
    """Zones unchanged with structure counts and whether every ring is closed."""
    rings = F.flatten(F.col("geom"))
    return zones.withColumns({
        "n_polygons": F.size("geom").cast("int"),
        "n_rings": F.size(rings).cast("int"),
        "n_vertices": F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)).cast("int"),
        "closed": F.coalesce(F.forall(rings, lambda r: (F.size(r) >= 4) & (
            F.element_at(r, 1)["lon"] == F.element_at(r, -1)["lon"]) & (
            F.element_at(r, 1)["lat"] == F.element_at(r, -1)["lat"])), F.lit(False)),
    })


def decoded_shapes(shapes: DataFrame, grid: TransverseMercator = PORTUGUESE_GRID_DATUM73) -> DataFrame:
    """Delivered boundary rows in the zones layout: Latin-1 names decoded, vertices in WGS 84.

    Vertices are exploded with their positions, converted as columns, and
    regrouped in their original polygon, ring and vertex order.
    """
    named = shapes.select(
        "shape_id",
        F.decode("distrito", "ISO-8859-1").alias("district"),
        F.decode("concelho", "ISO-8859-1").alias("municipality"),
        F.decode("freguesia", "ISO-8859-1").alias("parish"),
        "geom",
    )
    v = (
        named.select("shape_id", F.posexplode("geom").alias("pi", "poly"))
        .select("shape_id", "pi", F.posexplode("poly").alias("ri", "ring"))
        .select("shape_id", "pi", "ri", F.posexplode("ring").alias("vi", "v"))
        .select("shape_id", "pi", "ri", "vi", F.col("v.x").alias("x"), F.col("v.y").alias("y"))
    )
    v = grid_to_wgs84(v, "x", "y", grid)
    rings = v.groupBy("shape_id", "pi", "ri").agg(
        F.array_sort(F.collect_list(F.struct("vi", F.struct("lon", "lat").alias("p")))).alias("vs"))
    rings = rings.select("shape_id", "pi", "ri", F.transform("vs", lambda s: s["p"]).alias("ring"))
    polys = rings.groupBy("shape_id", "pi").agg(
        F.array_sort(F.collect_list(F.struct("ri", "ring"))).alias("rs"))
    polys = polys.select("shape_id", "pi", F.transform("rs", lambda s: s["ring"]).alias("poly"))
    geoms = polys.groupBy("shape_id").agg(
        F.array_sort(F.collect_list(F.struct("pi", "poly"))).alias("ps"))
    geoms = geoms.select("shape_id", F.transform("ps", lambda s: s["poly"]).alias("geom"))
    out = named.drop("geom").join(geoms, "shape_id", "left")
    # a shape without any vertex keeps its (empty) structure
    return out.select("shape_id", "district", "municipality", "parish",
                      F.coalesce("geom", F.array().cast(
                          "array<array<array<struct<lon:double,lat:double>>>>")).alias("geom"))


def ingest_trips(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw trips into the typed trips table (one row per trip, ``valid`` flag)."""
    out = out_dir or scratch_path(spark, "load")
    return _write(typed_trips(read_table(spark, base_dir, "trips")), out, "trips")


def ingest_stands(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load stands into the typed stands table, names and positions exactly as delivered."""
    out = out_dir or scratch_path(spark, "load")
    return _write(typed_stands(read_table(spark, base_dir, "stands")), out, "stands")


def ingest_zones(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load parish boundaries into the typed zones table with structure checks."""
    out = out_dir or scratch_path(spark, "load")
    return _write(typed_zones(read_table(spark, base_dir, "zones")), out, "zones")


def ingest_parish_shapes(spark: SparkSession, base_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Load delivered boundary rows: decode Latin-1 names and reproject to WGS 84."""
    out = out_dir or scratch_path(spark, "load")
    return _write(decoded_shapes(read_table(spark, base_dir, "parish_shapes")), out,
                  "parish_shapes")


def load_all_inputs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load trips, stands, zones and delivered shapes into typed tables; report their sizes."""
    out = out_dir or scratch_path(spark, "load")
    tables = {
        "trips": ingest_trips(spark, base_dir, out),
        "stands": ingest_stands(spark, base_dir, out),
        "zones": ingest_zones(spark, base_dir, out),
        "parish_shapes": ingest_parish_shapes(spark, base_dir, out),
    }
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
