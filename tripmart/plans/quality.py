"""Data-quality views of the raw feeds and an audit of the stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.functions import timecols as tc
from tripmart.plans.base import Warehouse
from tripmart.sources.tables import read_table

_POINT_FIELDS = ("initial_point", "final_point")

# DuckDB SQL over the raw trips stating which trip ids repeat and whether
# their copies agree (IS NOT DISTINCT FROM compares nulls as equal).
REPEATED_TRIPS_SQL = """
WITH g AS (SELECT trip_id, count(*) AS n_copies FROM trips GROUP BY trip_id HAVING count(*) > 1),
d AS (
  SELECT trip_id, count(*) AS n_distinct FROM (
    SELECT DISTINCT trip_id, license, initial_ts, final_ts,
           initial_point.lon AS ilon, initial_point.lat AS ilat, initial_point IS NULL AS inull,
           final_point.lon AS flon, final_point.lat AS flat, final_point IS NULL AS fnull
    FROM trips WHERE trip_id IN (SELECT trip_id FROM g))
  GROUP BY trip_id)
SELECT g.trip_id, g.n_copies, d.n_distinct = 1 AS identical FROM g JOIN d USING (trip_id)
"""

# DuckDB SQL over the raw feeds counting records and missing values per column.
NULL_PROFILE_SQL = """
WITH feeds AS (
  SELECT 'trips' AS table_name, trip_id, license, initial_ts, final_ts, initial_point,
         final_point, NULL::BIGINT AS batch_id FROM trips
  UNION ALL
  SELECT 'trip_batches', trip_id, license, initial_ts, final_ts, initial_point, final_point,
         batch_id FROM trip_batches),
cells AS (
  SELECT table_name, c.column_name, c.is_null FROM feeds,
  LATERAL (VALUES
    ('trip_id', trip_id IS NULL), ('license', license IS NULL),
    ('initial_ts', initial_ts IS NULL), ('final_ts', final_ts IS NULL),
    ('initial_point', initial_point IS NULL),
    ('initial_point.lon', initial_point IS NULL OR initial_point.lon IS NULL),
    ('initial_point.lat', initial_point IS NULL OR initial_point.lat IS NULL),
    ('final_point', final_point IS NULL),
    ('final_point.lon', final_point IS NULL OR final_point.lon IS NULL),
    ('final_point.lat', final_point IS NULL OR final_point.lat IS NULL),
    ('batch_id', batch_id IS NULL)) AS c(column_name, is_null)
  WHERE table_name = 'trip_batches' OR c.column_name <> 'batch_id')
SELECT table_name, column_name, count(*) AS n_rows,
       CAST(sum(CASE WHEN is_null THEN 1 ELSE 0 END) AS BIGINT) AS n_null
FROM cells GROUP BY table_name, column_name
"""


def _null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One aggregate pass counting records and nulls per column, unpivoted to rows."""
    def is_null(name: str):
        if "." in name:
            parent = name.split(".")[0]
            return F.col(parent).isNull() | F.col(name).isNull()
        return F.col(name).isNull()

    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.when(is_null(c), 1).otherwise(0)).alias(f"_n{i}") for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null"))
        for i, c in enumerate(columns)
    ])).alias("c")
    return row.select(F.lit(table).alias("table_name"), "_rows", cells).select(
        "table_name", "c.column_name", F.col("_rows").cast("long").alias("n_rows"),
        F.coalesce(F.col("c.n_null"), F.lit(0)).cast("long").alias("n_null"),
    )


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the raw trip feeds, re-sent copies included."""
    cols = ["trip_id", "license", "initial_ts", "final_ts"]
    for p in _POINT_FIELDS:
        cols += [p, f"{p}.lon", f"{p}.lat"]
    trips = _null_counts(read_table(spark, base_dir, "trips"), "trips", cols)
    batches = _null_counts(read_table(spark, base_dir, "trip_batches"), "trip_batches",
                           cols + ["batch_id"])
    return trips.unionByName(batches)


def repeated_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip ids delivered more than once, and whether all copies are equal.

    Copies are equal when each of their fields has one value, or is null in
    all of them. Fields are compared one by one, so the copies are combined
    before the shuffle and never sorted.
    """
    trips = read_table(spark, base_dir, "trips")
    fields = ["license", "initial_ts", "final_ts", *[f"{p}.{c}" for p in _POINT_FIELDS for c in ("lon", "lat")],
              *_POINT_FIELDS]
    checks = []
    for i, name in enumerate(fields):
        value = F.col(name).isNotNull().cast("int") if name in _POINT_FIELDS else F.col(name)
        checks += [F.min(value).alias(f"_lo{i}"), F.max(value).alias(f"_hi{i}"), F.count(value).alias(f"_n{i}")]
    g = trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n_copies"), *checks)
    same = F.lit(True)
    for i in range(len(fields)):
        same = same & F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}")) & F.col(f"_n{i}").isin(
            F.lit(0), F.col("n_copies"))
    return g.where(F.col("n_copies") > 1).select(
        "trip_id", F.col("n_copies").cast("long"), same.alias("identical"))


def reject_reason_by_month(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Rejected trips per UTC pickup month and reason (null month when the time is missing)."""
    rejects = Warehouse.open(spark, base_dir, rules).rejects
    return rejects.groupBy(tc.month_start("initial_ts").alias("month_start"), "reason").agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"))


def audit_keys(facts: DataFrame, dim_time: DataFrame, dim_location: DataFrame,
               dim_taxi: DataFrame) -> DataFrame:
    """Duplicate fact keys and fact keys missing from their dimension, one row per problem."""
    keys = ["time_id", "location_id", "taxi_id"]
    dup = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
        F.lit("duplicate_key").alias("kind"), *keys, F.col("n").cast("long"))
    out = dup
    for key, dim, kind in (("time_id", dim_time, "orphan_time"),
                           ("location_id", dim_location, "orphan_location"),
                           ("taxi_id", dim_taxi, "orphan_taxi")):
        per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = per_key.join(dim.select(key), key, "left_anti")
        out = out.unionByName(missing.select(
            F.lit(kind).alias("kind"),
            *[(F.col(k) if k == key else F.lit(None).cast("bigint")).alias(k) for k in keys],
            F.col("n").cast("long")))
    return out
