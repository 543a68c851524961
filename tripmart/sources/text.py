"""Load trips and boundaries delivered as text, one record a line.

Every line ends up in one of two tables: readable records in the layout of the
Parquet inputs, so that every job can use them, and whole broken lines in a
quarantine table. No line is dropped or half read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import INPUT_SCHEMAS
from tripmart.session import new_attempt, newest_attempt, scratch_path

NUMBER = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
TRIP_LINE = rf"^[-+]?\d+(,({NUMBER})?){{7}}$"
TRIP_FIELDS = ("trip_id bigint, license bigint, initial_ts bigint, final_ts bigint, initial_lon double, "
               "initial_lat double, final_lon double, final_lat double, broken string")
# The geometry stays text at first: a polygon's coordinates are nested less deeply than a multipolygon's.
FEATURE = ("type string, properties struct<zone_id: bigint, district: string, municipality: string, parish: string>, "
           "geometry struct<type: string, coordinates: string>, broken string")
RINGS = "array<array<array<double>>>"


def parse_trips(lines: DataFrame) -> DataFrame:
    """The columns of trips, and ``bad_line``, for each comma-separated line of ``lines(value)``.

    A line has eight fields without quotes: trip_id, license, both times, then
    longitude and latitude of both ends. Empty fields are null, and a point
    without either coordinate is null. A line without a trip_id, with another
    number of fields or with anything but numbers in them is broken.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"}
    rows = lines.withColumn("r", F.from_csv("value", TRIP_FIELDS, options))

    def point(end: str) -> Column:
        lon, lat = F.col(f"r.{end}_lon"), F.col(f"r.{end}_lat")
        return F.when(lon.isNotNull() | lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))

    columns = {c: F.col(f"r.{c}") for c in ("trip_id", "license", "initial_ts", "final_ts")}
    columns |= {f"{end}_point": point(end) for end in ("initial", "final")}
    good = F.col("value").rlike(TRIP_LINE) & F.col("r.broken").isNull() & F.col("r.trip_id").isNotNull()
    return _settled(rows, columns, good, "trips")


def parse_zones(lines: DataFrame) -> DataFrame:
    """The columns of zones, and ``bad_line``, for each GeoJSON Feature in ``lines(value)``.

    A single polygon becomes a multipolygon. A line that isn't a whole Feature
    with a zone_id and a Polygon or MultiPolygon is broken.
    """
    rows = lines.withColumn("r", F.from_json("value", FEATURE, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"}))
    kind, text = F.col("r.geometry.type"), F.col("r.geometry.coordinates")
    polygons = (F.when(kind == "Polygon", F.array(F.from_json(text, RINGS)))
                .when(kind == "MultiPolygon", F.from_json(text, f"array<{RINGS}>")))
    rows = rows.withColumn("polygons", F.when(~F.exists(polygons, lambda p: p.isNull()), polygons))
    geom = F.transform("polygons", lambda polygon: F.transform(polygon, lambda ring: F.transform(
        ring, lambda v: F.struct(F.get(v, 0).alias("lon"), F.get(v, 1).alias("lat")))))
    columns = {c: F.col(f"r.properties.{c}") for c in ("zone_id", "district", "municipality", "parish")} | {"geom": geom}
    good = (F.col("r.broken").isNull() & (F.col("r.type") == "Feature") & F.col("r.properties.zone_id").isNotNull()
            & F.col("polygons").isNotNull())
    return _settled(rows, columns, good, "zones")


def _settled(rows: DataFrame, columns: dict[str, Column], good: Column, table: str) -> DataFrame:
    """Each row in the table's layout with its line set aside, or the line alone."""
    good = F.coalesce(good, F.lit(False))
    types = {f.name: f.dataType for f in INPUT_SCHEMAS[table]}
    return rows.select(*[F.when(good, columns[c]).cast(types[c]).alias(c) for c in types],
                       F.when(~good, F.col("value")).alias("bad_line"))


def _load(spark: SparkSession, parsed: DataFrame, table: str, out_dir: str | None) -> DataFrame:
    """Write readable records and broken lines to a table each, and return both as written."""
    out = out_dir or scratch_path(spark, "load")
    parts = {table: parsed.where("bad_line IS NULL").drop("bad_line"),
             f"{table}_bad_lines": parsed.where("bad_line IS NOT NULL").select("bad_line")}
    written = []
    for name, rows in parts.items():
        rows.write.parquet(new_attempt(os.path.join(out, name)))
        written.append(spark.read.schema(rows.schema).parquet(newest_attempt(spark, os.path.join(out, name))))
    return written[0].unionByName(written[1], allowMissingColumns=True)


def load_trips_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load comma-separated trip lines: readable ones into ``trips``, the others into ``trips_bad_lines``."""
    return _load(spark, parse_trips(spark.read.text(path)), "trips", out_dir)


def load_zones_geojson(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load one GeoJSON Feature a line: whole ones into ``zones``, the others into ``zones_bad_lines``."""
    return _load(spark, parse_zones(spark.read.text(path)), "zones", out_dir)
