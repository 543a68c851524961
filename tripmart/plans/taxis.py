"""Per-taxi activity: days, monthly ranks, consecutive trips and shifts.

One license can hold a large share of all trips, so ordered per-taxi logic
never puts a whole taxi in one task. Trips are windowed per (license, hour
bucket) instead, and whatever must cross bucket borders (the next trip after a
bucket's last, the latest drop-off so far, the shift count so far) is computed
on a per-bucket summary that has one row per busy taxi-hour, then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.functions import timecols as tc
from tripmart.functions.geo import haversine_m
from tripmart.llm.store import stored
from tripmart.plans.base import Warehouse

BUCKET_S = 3600
SHIFT_BREAK_S = 14_400


def _bucketed(clean: DataFrame, bucket_s: int, *columns: str) -> DataFrame:
    """Trips with their bucket, stored: they are read several times but cleaned and placed only once."""
    return stored(clean.select("license", "trip_id", "initial_ts", "final_ts", *columns).withColumn(
        "b", F.floor(F.col("initial_ts") / F.lit(bucket_s)).cast("long")), "taxi-trips")


def next_trips(clean: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Each kept trip with the same taxi's next trip in (initial_ts, trip_id) order."""
    t = _bucketed(clean, bucket_s, "initial_point", "final_point")
    nxt = F.struct(F.col("initial_ts").alias("ts"), F.col("trip_id").alias("id"),
                   F.col("initial_point").alias("pt"))
    w_in = Window.partitionBy("license", "b").orderBy("initial_ts", "trip_id")
    t = t.withColumn("nxt", F.lead(nxt, 1).over(w_in))
    firsts = t.groupBy("license", "b").agg(F.min(nxt).alias("first"))
    w_b = Window.partitionBy("license").orderBy("b")
    carry = firsts.select("license", "b", F.lead("first", 1).over(w_b).alias("next_first"))
    t = t.join(carry, ["license", "b"]).withColumn("nx", F.coalesce("nxt", "next_first"))
    t = t.where(F.col("nx").isNotNull())
    return t.select(
        "license", "trip_id",
        F.col("nx.id").alias("next_trip_id"),
        (F.col("nx.ts") - F.col("final_ts")).alias("gap_seconds"),
        haversine_m("final_point", "nx.pt").alias("deadhead_m"),
    )


def shifts(clean: DataFrame, break_s: int = SHIFT_BREAK_S, bucket_s: int = BUCKET_S) -> DataFrame:
    """Working shifts: a trip starting more than ``break_s`` after the latest drop-off
    of the current shift starts a new one; exactly the break continues the shift.

    Kept trips last at least a minute, so the latest drop-off of the current
    shift is also the latest drop-off of all earlier trips of the taxi.
    """
    t = _bucketed(clean, bucket_s, "duration")
    w_in = Window.partitionBy("license", "b").orderBy("initial_ts", "trip_id")
    before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    w_b = Window.partitionBy("license").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    # latest drop-off of all earlier buckets
    latest = t.groupBy("license", "b").agg(F.max("final_ts").alias("bmax"))
    latest = latest.select("license", "b", F.max("bmax").over(w_b).alias("carry"))
    t = t.join(latest, ["license", "b"])
    prev = F.greatest(F.col("carry"), F.max("final_ts").over(before))
    t = t.withColumn(
        "new_shift",
        F.when(prev.isNull() | (F.col("initial_ts") > prev + F.lit(break_s)), 1).otherwise(0),
    )
    # shifts started in earlier buckets, then running count inside the bucket
    started = t.groupBy("license", "b").agg(F.sum("new_shift").alias("bn"))
    started = started.select(
        "license", "b", F.coalesce(F.sum("bn").over(w_b), F.lit(0)).alias("offset"))
    t = t.join(started, ["license", "b"])
    t = t.withColumn("shift_no", F.col("offset") + F.sum("new_shift").over(
        w_in.rowsBetween(Window.unboundedPreceding, 0)))
    return t.groupBy("license", "shift_no").agg(
        F.min("initial_ts").alias("shift_start"),
        F.max("final_ts").alias("shift_end"),
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("duration").cast("long").alias("busy_seconds"),
    ).select("license", "shift_start", "shift_end", F.col("n_trips").cast("long"), "busy_seconds")


def taxi_daily_activity(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Each taxi's working day: trips, busy seconds, whole metres, first pickup, last drop-off."""
    clean = Warehouse.open(spark, base_dir, rules).clean
    return clean.groupBy("license", tc.date_of("pickup_local_s").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.sum("duration").cast("long").alias("busy_seconds"),
        F.sum("distance_whole").cast("long").alias("sum_distance"),
        F.min("initial_ts").alias("first_pickup_ts"),
        F.max("final_ts").alias("last_dropoff_ts"),
    )


def taxi_monthly_rank(spark: SparkSession, base_dir: str, k: int = 10,
                      rules: Rules = Rules()) -> DataFrame:
    """The k busiest taxis of each pickup month, ties broken by license."""
    clean = Warehouse.open(spark, base_dir, rules).clean
    counts = clean.groupBy(tc.month_start("pickup_local_s").alias("month_start"), "license").agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"))
    w = Window.partitionBy("month_start").orderBy(F.desc("n_trips"), "license")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month_start", "rank", "license", "n_trips")


def taxi_next_trip(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Each kept trip paired with the taxi's next trip: idle gap and empty distance."""
    return next_trips(Warehouse.open(spark, base_dir, rules).clean)


def taxi_shifts(spark: SparkSession, base_dir: str, break_s: int = SHIFT_BREAK_S,
                rules: Rules = Rules()) -> DataFrame:
    """Each taxi's kept trips split into shifts separated by breaks longer than ``break_s``."""
    return shifts(Warehouse.open(spark, base_dir, rules).clean, break_s)


def taxi_utilisation(spark: SparkSession, base_dir: str, break_s: int = SHIFT_BREAK_S,
                     rules: Rules = Rules()) -> DataFrame:
    """Share of shift time spent carrying passengers, per taxi and month of shift start."""
    s = shifts(Warehouse.open(spark, base_dir, rules).clean, break_s)
    out = s.groupBy("license", tc.month_start("shift_start").alias("month_start")).agg(
        F.count(F.lit(1)).cast("long").alias("n_shifts"),
        F.sum(F.col("shift_end") - F.col("shift_start")).cast("long").alias("shift_seconds"),
        F.sum("busy_seconds").cast("long").alias("busy_seconds"),
    )
    return out.withColumn(
        "utilisation",
        F.when(F.col("shift_seconds") != 0, F.col("busy_seconds") / F.col("shift_seconds")),
    )
