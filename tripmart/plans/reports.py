"""Calendar and speed reports over kept trips.

Each report is written once against a *pickups* table with columns
``_s`` (pickup wall-clock seconds, or the start of the pickup hour), ``n``
(trips), ``dur`` (seconds) and ``dist`` (whole metres). It comes from the stored
facts joined to the time dimension: facts are sums over trips filed under their
pickup hour, so a report gives the same figures as over the trips themselves,
and no report places trips that an earlier one has placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import HOLIDAYS, TOP_PARISHES, WEEKDAY_LABELS, Rules
from tripmart.functions import timecols as tc
from tripmart.plans.base import Warehouse
from tripmart.session import broadcast_if_small


# DuckDB SQL stating five reports over a view ``clean_trips`` of the kept
# trips (the clean_trips job's output). UTC calendar fields come from epoch
# arithmetic: day number = initial_ts div 86400, and 1970-01-01 was a Thursday.
TRIPS_BY_HOUR_SQL = """
SELECT CAST((initial_ts % 86400) // 3600 AS INTEGER) AS hour, count(*) AS n_services
FROM clean_trips GROUP BY 1
"""

TRIPS_BY_WEEKDAY_SQL = """
SELECT dow, count(*) AS n_services,
       ['Domingo', 'Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado'][dow + 1] AS label
FROM (SELECT CAST((initial_ts // 86400 + 4) % 7 AS INTEGER) AS dow FROM clean_trips)
GROUP BY dow
"""

HOLIDAY_TRIPS_SQL = """
WITH h(position, day, month) AS (
  VALUES (1, 1, 1), (2, 3, 4), (3, 5, 4), (4, 25, 4), (5, 1, 5), (6, 4, 6), (7, 10, 6), (8, 15, 8)),
d AS (SELECT DATE '1970-01-01' + CAST(initial_ts // 86400 AS INTEGER) AS pickup_date FROM clean_trips)
SELECT h.position, h.day, h.month, count(d.pickup_date) AS n_services
FROM h LEFT JOIN d ON day(d.pickup_date) = h.day AND month(d.pickup_date) = h.month
GROUP BY h.position, h.day, h.month
"""

SPEED_BY_HOUR_SQL = """
SELECT CAST(sum(CAST(floor(distance_m) AS BIGINT)) // sum(duration) AS BIGINT) AS avg_velocity,
       CAST((initial_ts % 86400) // 3600 AS INTEGER) AS hour
FROM clean_trips GROUP BY 2
"""

TRIPS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(initial_ts // 86400 AS INTEGER)) AS DATE)
         AS month_start,
       count(*) AS n_services, sum(duration) AS sum_duration,
       sum(CAST(floor(distance_m) AS BIGINT)) AS sum_distance
FROM clean_trips GROUP BY 1
"""


# ---------------------------------------------------------------- pickup sources

def pickups_from_facts(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """One pickups row per fact row with pickups, through the time dimension."""
    hours = broadcast_if_small(dim_time.select(
        "time_id", F.timestamp_diff("SECOND", F.expr(tc.EPOCH_NTZ), F.col("hour_ts")).alias("_s")
    ))
    return facts.where(F.col("n_services_initial") > 0).join(hours, "time_id").select(
        "_s", F.col("n_services_initial").alias("n"),
        F.col("sum_duration_initial").alias("dur"), F.col("sum_distance_initial").alias("dist"),
    )


def _pickups(spark: SparkSession, base_dir: str, rules: Rules) -> DataFrame:
    wh = Warehouse.open(spark, base_dir, rules)
    return pickups_from_facts(wh.stored_sums, wh.dim_time)


# ---------------------------------------------------------------- reports on pickups

def weekday_counts(p: DataFrame, labels=WEEKDAY_LABELS) -> DataFrame:
    """Trips by weekday (Sunday = 0), labelled by looking the weekday up."""
    counts = p.groupBy(tc.dow("_s").alias("dow")).agg(F.sum("n").cast("long").alias("n_services"))
    names = F.array(*[F.lit(x) for x in labels])
    return counts.select("dow", "n_services", F.element_at(names, F.col("dow") + 1).alias("label")).orderBy("dow")


def holiday_counts(p: DataFrame, holidays=HOLIDAYS) -> DataFrame:
    """Trips on each listed (day, month), in list order; 0 for a holiday without trips."""
    spark = p.sparkSession
    listed = spark.createDataFrame(
        [(i + 1, d, m) for i, (d, m) in enumerate(holidays)], "position int, day int, month int"
    )
    date = tc.date_of("_s")
    per_day = p.groupBy(
        F.dayofmonth(date).alias("day"), F.month(date).alias("month")
    ).agg(F.sum("n").alias("n_services"))
    return listed.join(per_day, ["day", "month"], "left").select(
        "position", "day", "month",
        F.coalesce(F.col("n_services"), F.lit(0)).cast("long").alias("n_services"),
    )


def holiday_mean_of(holiday_rows: DataFrame) -> DataFrame:
    """Arithmetic mean of the holiday counts, holidays without trips counted as 0."""
    return holiday_rows.agg(F.avg(F.col("n_services").cast("double")).alias("mean_services"))


def hour_counts(p: DataFrame) -> DataFrame:
    """Trips by hour of day of pickup."""
    return p.groupBy(tc.hour_of_day("_s").alias("hour")).agg(
        F.sum("n").cast("long").alias("n_services")
    ).orderBy("hour")


def hour_speeds(p: DataFrame) -> DataFrame:
    """Whole m/s by pickup hour as a ratio of sums, slowest hours first."""
    s = p.groupBy(tc.hour_of_day("_s").alias("hour")).agg(
        F.expr("sum(dist) div sum(dur)").cast("long").alias("avg_velocity")
    )
    return s.select("avg_velocity", "hour").orderBy("avg_velocity", "hour")


def top_parish_names(ends_per_location: DataFrame, dim_location: DataFrame,
                     k: int = TOP_PARISHES) -> DataFrame:
    """The k parish names with most trip ends (namesakes merged, OUTSIDE included)."""
    by_name = ends_per_location.join(broadcast_if_small(dim_location.select("location_id", "parish")),
                                     "location_id").groupBy("parish").agg(
        F.sum("n").cast("long").alias("n_services"))
    top = by_name.orderBy(F.desc("n_services"), F.asc("parish")).limit(k)
    w = Window.orderBy(F.desc("n_services"), F.asc("parish"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "parish", "n_services")


# ---------------------------------------------------------------- queries

def trips_by_weekday(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips by weekday of pickup with Portuguese day names; no zero rows."""
    return weekday_counts(_pickups(spark, base_dir, rules))


def holiday_trips(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips on each of the listed holidays, in list order."""
    return holiday_counts(_pickups(spark, base_dir, rules), rules.holidays)


def holiday_mean(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Mean number of kept trips over the listed holidays."""
    return holiday_mean_of(holiday_counts(_pickups(spark, base_dir, rules), rules.holidays))


def trips_by_hour(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips by hour of day of pickup; hours without trips have no row."""
    return hour_counts(_pickups(spark, base_dir, rules))


def speed_by_hour(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Straight-line speed by pickup hour in whole m/s, slowest first."""
    return hour_speeds(_pickups(spark, base_dir, rules))


def top_parishes(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """The five parish names with most pickups plus drop-offs, OUTSIDE included."""
    wh = Warehouse.open(spark, base_dir, rules)
    per_loc = wh.stored_sums.groupBy("location_id").agg(
        (F.sum("n_services_initial") + F.sum("n_services_final")).alias("n"))
    return top_parish_names(per_loc, wh.dim_location)


def trips_by_weekday_hour(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips by weekday and hour of day of pickup."""
    p = _pickups(spark, base_dir, rules)
    return p.groupBy(tc.dow("_s").alias("dow"), tc.hour_of_day("_s").alias("hour")).agg(
        F.sum("n").cast("long").alias("n_services"))


def trips_by_month(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Per pickup month: kept trips, their total seconds and total whole metres."""
    p = _pickups(spark, base_dir, rules)
    return p.groupBy(tc.month_start("_s").alias("month_start")).agg(
        F.sum("n").cast("long").alias("n_services"),
        F.sum("dur").cast("long").alias("sum_duration"),
        F.sum("dist").cast("long").alias("sum_distance"),
    )


def trips_by_day(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips per calendar date of pickup."""
    p = _pickups(spark, base_dir, rules)
    return p.groupBy(tc.date_of("_s").alias("day")).agg(F.sum("n").cast("long").alias("n_services"))


def holiday_vs_other_days(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Average daily pickups on listed holidays against the other dates of the span."""
    wh = Warehouse.open(spark, base_dir, rules)
    listed = F.array(*[F.struct(F.lit(d).alias("d"), F.lit(m).alias("m")) for d, m in rules.holidays])

    def kind(date):
        return F.when(
            F.array_contains(listed, F.struct(F.dayofmonth(date).alias("d"), F.month(date).alias("m"))),
            F.lit("holiday"),
        ).otherwise(F.lit("other"))

    days = wh.dim_time.select(F.to_date("hour_ts").alias("day")).distinct()
    days = days.groupBy(kind(F.col("day")).alias("kind")).agg(F.count(F.lit(1)).alias("n_days"))
    p = pickups_from_facts(wh.stored_sums, wh.dim_time)
    trips = p.groupBy(kind(tc.date_of("_s")).alias("kind")).agg(F.sum("n").alias("n_services"))
    out = days.join(trips, "kind", "left").select(
        "kind", F.col("n_days").cast("long").alias("n_days"),
        F.coalesce("n_services", F.lit(0)).cast("long").alias("n_services"),
    )
    return out.withColumn("mean_per_day", F.col("n_services") / F.col("n_days"))


def speed_by_weekday_hour(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Whole m/s by pickup weekday and hour, as a ratio of sums."""
    p = _pickups(spark, base_dir, rules)
    return p.groupBy(tc.dow("_s").alias("dow"), tc.hour_of_day("_s").alias("hour")).agg(
        F.expr("sum(dist) div sum(dur)").cast("long").alias("avg_velocity"))


def weekly_change(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips per Monday-based week and the relative change from the week before."""
    p = _pickups(spark, base_dir, rules)
    weeks = p.groupBy(tc.week_start("_s").alias("week_start")).agg(
        F.sum("n").cast("long").alias("n_services"))
    prev = weeks.select(F.date_add("week_start", 7).alias("week_start"),
                        F.col("n_services").alias("prev_services"))
    out = weeks.join(prev, "week_start", "left")
    return out.withColumn(
        "change",
        (F.col("n_services") - F.col("prev_services")).cast("double") / F.col("prev_services"),
    )


def duration_quantiles_by_hour(spark: SparkSession, base_dir: str,
                               rules: Rules = Rules()) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile durations by pickup hour.

    Durations are first counted per (hour, duration), so the running counts are
    taken over a histogram, not over the trips; each hour's histogram is as long
    as its number of distinct durations.
    """
    clean = Warehouse.open(spark, base_dir, rules).clean
    hist = clean.groupBy(tc.hour_of_day("pickup_local_s").alias("hour"), "duration").agg(
        F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("hour").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumns({
        "cum": F.sum("c").over(w),
        "n_trips": F.sum("c").over(Window.partitionBy("hour")),
    })
    aggs = [F.first("n_trips").alias("n_trips")]
    for name, num, den in (("p50", 50, 100), ("p90", 90, 100), ("p99", 99, 100)):
        # nearest rank: ceil(q * n) in exact integer arithmetic
        need = F.expr(f"(n_trips * {num} + {den - 1}) div {den}")
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col("duration"))).cast("long").alias(name))
    return hist.groupBy("hour").agg(*aggs).select(
        "hour", F.col("n_trips").cast("long").alias("n_trips"), "p50", "p90", "p99")
