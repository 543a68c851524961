"""Structured Streaming over the arriving trip feed.

One stream reads trip records with the declared schema and drops re-sent
copies with streaming deduplication on trip_id. The dedup state has no
watermark, because a copy may arrive arbitrarily late; it lives in the state
store, partitioned by trip_id (use the RocksDB provider for large feeds).

Each micro-batch then goes through the same cleaning and placement as the
batch build, and every output is written as that batch's own slice,
``<output>/batch=<id>/attempt=<try>``. A replayed batch whose slice is already
committed writes nothing; a try cut off mid-write stays uncommitted and is
never read. Spark's checkpoint (offsets plus dedup state) makes a restarted
query continue where it stopped, so nothing is counted twice or lost, and no
stored file is removed or replaced. Aggregated outputs are stored as per-batch partial
sums; reading them sums the slices, so a late trip simply adds to its own
hour, day or window.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.functions import timecols as tc
from tripmart.plans.base import Warehouse
from tripmart.schemas import FACT_MEASURES, TRIPS
from tripmart.session import (committed_attempt, list_dirs, new_attempt, read_parquet_folders,
                              scratch_path)
from tripmart.sources.tables import table_path

Output = Callable[[Warehouse], DataFrame]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a glob matching exactly one file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def run_trip_stream(wh: Warehouse, source: str, out_dir: str, outputs: dict[str, Output],
                    checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Consume every trip record available at ``source`` and write ``outputs`` per batch.

    Runs with the available-now trigger and returns when the source is drained;
    run it again later (same ``checkpoint``) to pick up newer files.
    """
    spark = wh.spark
    reader = spark.readStream.schema(TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trips = reader.parquet(stream_path(spark, source)).dropDuplicates(["trip_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = wh.with_trips(batch)
        part.__dict__["trips"] = batch
        for name, make in outputs.items():
            slice_dir = os.path.join(out_dir, name, f"batch={batch_id}")
            if committed_attempt(spark, slice_dir) is None:
                make(part).write.parquet(new_attempt(slice_dir))

    query = (
        trips.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint or os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_output(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    """The committed slice of every batch of one output (empty with ``schema`` before any)."""
    path = os.path.join(out_dir, name)
    slices = [committed_attempt(spark, os.path.join(path, b)) for b in list_dirs(spark, path, "batch=")]
    return read_parquet_folders(spark, [s for s in slices if s], schema)


# ---------------------------------------------------------------- outputs per micro-batch

def kept_output(wh: Warehouse) -> DataFrame:
    return wh.clean.select("trip_id", "license", "initial_ts", "final_ts", "initial_point",
                           "final_point", "duration", "distance_m")


def quarantine_output(wh: Warehouse) -> DataFrame:
    return wh.rejects.select("trip_id", "reason")


def hour_counts_output(wh: Warehouse) -> DataFrame:
    return wh.clean.groupBy(tc.hour_ts("pickup_local_s").alias("hour_ts")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"))


def stand_arrivals_output(wh: Warehouse, window_s: int = 900) -> DataFrame:
    drops = wh.endpoints.where((F.col("side") == "final") & (F.col("kind") == "stand"))
    return drops.groupBy(
        "stand_id", tc.ntz(tc.floor_to(tc.local_seconds("final_ts", wh.rules.tz), window_s))
        .alias("window_start"),
    ).agg(F.count(F.lit(1)).cast("long").alias("n_dropoffs"))


def taxi_daily_output(wh: Warehouse) -> DataFrame:
    return wh.clean.groupBy("license", tc.date_of("pickup_local_s").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.sum("duration").cast("long").alias("busy_seconds"))


def facts_output(wh: Warehouse) -> DataFrame:
    return wh.facts_by_license


# ---------------------------------------------------------------- queries

def _run(spark: SparkSession, base_dir: str, outputs: dict[str, Output], out_dir: str | None,
         rules: Rules) -> str:
    out = out_dir or scratch_path(spark, "stream")
    wh = Warehouse.open(spark, base_dir, rules)
    run_trip_stream(wh, table_path(base_dir, "trips"), out, outputs)
    return out


def stream_trip_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           rules: Rules = Rules()) -> DataFrame:
    """Clean arriving trips into a kept output and a quarantine output; one row per trip."""
    out = _run(spark, base_dir, {"kept": kept_output, "quarantine": quarantine_output}, out_dir,
               rules)
    kept = read_output(spark, out, "kept", "trip_id bigint").select(
        "trip_id", F.lit(None).cast("string").alias("reason"))
    rejected = read_output(spark, out, "quarantine", "trip_id bigint, reason string")
    return kept.unionByName(rejected)


def stream_trips_by_hour(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         rules: Rules = Rules()) -> DataFrame:
    """Kept trips per UTC pickup hour, kept current as trips arrive."""
    out = _run(spark, base_dir, {"by_hour": hour_counts_output}, out_dir, rules)
    d = read_output(spark, out, "by_hour", "hour_ts timestamp_ntz, n_trips bigint")
    return d.groupBy("hour_ts").agg(F.sum("n_trips").cast("long").alias("n_trips"))


def stream_stand_arrivals(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          rules: Rules = Rules()) -> DataFrame:
    """Drop-offs at each district stand in fifteen-minute windows of drop-off time."""
    out = _run(spark, base_dir, {"arrivals": stand_arrivals_output}, out_dir, rules)
    d = read_output(spark, out, "arrivals",
                    "stand_id bigint, window_start timestamp_ntz, n_dropoffs bigint")
    return d.groupBy("stand_id", "window_start").agg(
        F.sum("n_dropoffs").cast("long").alias("n_dropoffs"))


def stream_taxi_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      rules: Rules = Rules()) -> DataFrame:
    """Each taxi's trips and busy seconds per pickup date, kept current as trips arrive."""
    out = _run(spark, base_dir, {"taxi_daily": taxi_daily_output}, out_dir, rules)
    d = read_output(spark, out, "taxi_daily",
                    "license bigint, day date, n_trips bigint, busy_seconds bigint")
    return d.groupBy("license", "day").agg(
        F.sum("n_trips").cast("long").alias("n_trips"),
        F.sum("busy_seconds").cast("long").alias("busy_seconds"))


def stream_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 rules: Rules = Rules()) -> DataFrame:
    """The fact table (keyed by license) maintained from the arriving feed."""
    out = _run(spark, base_dir, {"facts": facts_output}, out_dir, rules)
    schema = "time_id bigint, location_id bigint, license bigint, " + ", ".join(
        f"{c} bigint" for c in FACT_MEASURES)
    d = read_output(spark, out, "facts", schema)
    return d.groupBy("time_id", "location_id", "license").agg(
        *[F.sum(c).cast("long").alias(c) for c in FACT_MEASURES])
