"""Where trips start and end: parish activity, origin-destination flows, stand use.

Trip ends are first counted per location id (a small table), and only then
joined to the location dimension for names, so no per-trip row is joined or
shuffled for naming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import OUTSIDE, Rules
from tripmart.functions import timecols as tc
from tripmart.plans.base import Warehouse
from tripmart.session import broadcast_if_small, materialize


def _names(wh: Warehouse, prefix: str = "") -> DataFrame:
    return broadcast_if_small(wh.dim_location.select(
        F.col("location_id").alias(f"{prefix}location_id"),
        F.col("municipality").alias(f"{prefix}municipality"),
        F.col("parish").alias(f"{prefix}parish"),
    ))


def _ends_per_location(wh: Warehouse) -> DataFrame:
    return wh.stored_sums.groupBy("location_id").agg(
        F.sum("n_services_initial").alias("n_pickups"), F.sum("n_services_final").alias("n_dropoffs"))


def parish_activity(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Pickups and drop-offs per (municipality, parish), namesakes apart, zeros kept."""
    wh = Warehouse.open(spark, base_dir, rules)
    per_pair = _ends_per_location(wh).join(_names(wh), "location_id").groupBy(
        "municipality", "parish").agg(F.sum("n_pickups").alias("n_pickups"),
                                      F.sum("n_dropoffs").alias("n_dropoffs"))
    pairs = wh.dim_location.select("municipality", "parish").distinct()
    out = pairs.join(per_pair, ["municipality", "parish"], "left").select(
        "municipality", "parish",
        F.coalesce("n_pickups", F.lit(0)).cast("long").alias("n_pickups"),
        F.coalesce("n_dropoffs", F.lit(0)).cast("long").alias("n_dropoffs"),
    )
    return out.withColumn("n_services", F.col("n_pickups") + F.col("n_dropoffs"))


def municipality_rollup(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Trip ends rolled up from parish to municipality to a grand total."""
    wh = Warehouse.open(spark, base_dir, rules)
    per_loc = _ends_per_location(wh).select("location_id", (F.col("n_pickups") + F.col("n_dropoffs")).alias("n"))
    named = per_loc.join(_names(wh), "location_id")
    rolled = named.rollup("municipality", "parish").agg(
        F.sum("n").cast("long").alias("n_services"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, F.lit("parish"))
             .when(F.col("_g") == 1, F.lit("municipality")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "municipality", "parish", "n_services")


def stand_pickups(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Use of each district stand: pickups, drop-offs and mean pickup distance to the stand."""
    wh = Warehouse.open(spark, base_dir, rules)
    at_stand = wh.endpoints.where(F.col("kind") == "stand")
    pick = F.col("side") == "initial"
    use = at_stand.groupBy("location_id").agg(
        F.sum(F.when(pick, 1).otherwise(0)).alias("n_pickups"),
        F.sum(F.when(pick, 0).otherwise(1)).alias("n_dropoffs"),
        F.avg(F.when(pick, F.col("stand_distance_m"))).alias("mean_pickup_distance_m"),
    )
    stands = wh.dim_location.where(F.col("stand_id").isNotNull()).join(
        wh.stands.select("stand_id", "name"), "stand_id")
    out = stands.join(use, "location_id", "left")
    return out.select(
        "stand_id", "name",
        F.coalesce("n_pickups", F.lit(0)).cast("long").alias("n_pickups"),
        F.coalesce("n_dropoffs", F.lit(0)).cast("long").alias("n_dropoffs"),
        "mean_pickup_distance_m",
    )


def location_kind_share(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Per pickup month, the share of trip ends at a stand, in a parish or outside."""
    wh = Warehouse.open(spark, base_dir, rules)
    counts = wh.endpoints.groupBy(tc.month_start("pickup_local_s").alias("month_start"), "kind").agg(
        F.count(F.lit(1)).alias("n_endpoints"))
    total = F.sum("n_endpoints").over(Window.partitionBy("month_start"))
    return counts.select("month_start", "kind", F.col("n_endpoints").cast("long"),
                         (F.col("n_endpoints") / total).alias("share"))


def location_hour_profile(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Pickups and drop-offs of every location by hour of day of the pickup."""
    wh = Warehouse.open(spark, base_dir, rules)
    pick = F.col("side") == "initial"
    return wh.endpoints.groupBy(
        "location_id", tc.hour_of_day("pickup_local_s").alias("hour")).agg(
        F.sum(F.when(pick, 1).otherwise(0)).cast("long").alias("n_pickups"),
        F.sum(F.when(pick, 0).otherwise(1)).cast("long").alias("n_dropoffs"),
    )


def od_counts(wh: Warehouse) -> DataFrame:
    """Kept trips per (origin, destination) location pair, then named by parish."""
    t = wh.with_locations(wh.clean)
    pairs = t.groupBy("i_location_id", "f_location_id").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("duration").alias("sum_duration"),
        F.sum("distance_whole").alias("sum_distance"))
    named = pairs.join(_names(wh, "i_"), "i_location_id").join(_names(wh, "f_"), "f_location_id")
    return named.groupBy(
        F.col("i_municipality").alias("origin_municipality"), F.col("i_parish").alias("origin_parish"),
        F.col("f_municipality").alias("dest_municipality"), F.col("f_parish").alias("dest_parish"),
    ).agg(
        F.sum("n_trips").cast("long").alias("n_trips"),
        F.sum("sum_duration").cast("long").alias("sum_duration"),
        F.sum("sum_distance").cast("long").alias("sum_distance"),
    )


def od_parish_matrix(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips, seconds and whole metres between each origin and destination parish."""
    return od_counts(Warehouse.open(spark, base_dir, rules))


def od_top_pairs(spark: SparkSession, base_dir: str, k: int = 20,
                 rules: Rules = Rules()) -> DataFrame:
    """The k busiest origin-destination parish pairs with both ends inside the district."""
    od = od_counts(Warehouse.open(spark, base_dir, rules))
    inside = od.where(
        ~((F.col("origin_municipality") == OUTSIDE) & (F.col("origin_parish") == OUTSIDE))
        & ~((F.col("dest_municipality") == OUTSIDE) & (F.col("dest_parish") == OUTSIDE))
    )
    order = [F.desc("n_trips"), "origin_municipality", "origin_parish",
             "dest_municipality", "dest_parish"]
    top = inside.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "origin_municipality", "origin_parish", "dest_municipality", "dest_parish", "n_trips",
    )


def cross_municipality_trips(spark: SparkSession, base_dir: str,
                             rules: Rules = Rules()) -> DataFrame:
    """For each pickup municipality, kept trips and the share ending in another municipality."""
    od = od_counts(Warehouse.open(spark, base_dir, rules))
    out = od.groupBy(F.col("origin_municipality").alias("municipality")).agg(
        F.sum("n_trips").cast("long").alias("n_trips"),
        F.sum(F.when(F.col("dest_municipality") != F.col("origin_municipality"), F.col("n_trips"))
              .otherwise(0)).cast("long").alias("n_cross"),
    )
    return out.withColumn("share", F.col("n_cross") / F.col("n_trips"))


def busiest_hours_per_parish(spark: SparkSession, base_dir: str, k: int = 3,
                             rules: Rules = Rules()) -> DataFrame:
    """The k busiest pickup hours of day of each district parish."""
    wh = Warehouse.open(spark, base_dir, rules)
    pickups = wh.endpoints.where(F.col("side") == "initial")
    per = pickups.groupBy("location_id", tc.hour_of_day("pickup_local_s").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    named = per.join(_names(wh), "location_id").where(
        ~((F.col("municipality") == OUTSIDE) & (F.col("parish") == OUTSIDE)))
    counts = named.groupBy("municipality", "parish", "hour").agg(
        F.sum("n").cast("long").alias("n_pickups"))
    w = Window.partitionBy("municipality", "parish").orderBy(F.desc("n_pickups"), "hour")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "municipality", "parish", "rank", "hour", "n_pickups")


def od_hourly_profile(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Kept trips between parishes by UTC pickup hour of day, with the trips going the other way."""
    wh = Warehouse.open(spark, base_dir, rules)
    # both directions read the counts, so the trips are placed for them only once
    counts = materialize(wh.with_locations(wh.clean).groupBy(
        "i_location_id", "f_location_id", tc.hour_of_day("initial_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")))
    named = counts.join(_names(wh, "i_"), "i_location_id").join(_names(wh, "f_"), "f_location_id")
    pair = ["origin_municipality", "origin_parish", "dest_municipality", "dest_parish"]
    there = named.select(F.col("i_municipality").alias(pair[0]), F.col("i_parish").alias(pair[1]),
                         F.col("f_municipality").alias(pair[2]), F.col("f_parish").alias(pair[3]), "hour",
                         F.col("n").alias("n_trips"), F.lit(0).cast("long").alias("n_reverse"))
    back = there.select(*[F.col(a).alias(b) for a, b in zip(pair[2:] + pair[:2], pair)], "hour",
                        F.lit(0).cast("long").alias("n_trips"), F.col("n_trips").alias("n_reverse"))
    return (there.unionByName(back).groupBy(*pair, "hour")
            .agg(F.sum("n_trips").alias("n_trips"), F.sum("n_reverse").alias("n_reverse")).where("n_trips > 0"))


def stand_demand_gap(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Pickups against drop-offs of each stand by UTC hour of day, each in its own hour."""
    wh = Warehouse.open(spark, base_dir, rules)
    # one pass over the trips, each giving a row for either end
    ends = wh.with_locations(wh.clean).select(F.inline(F.array(*[
        F.struct(F.col(f"{side}_location_id").alias("location_id"), tc.hour_of_day(ts).alias("hour"),
                 F.lit(end).alias("end"))
        for side, ts, end in (("i", "initial_ts", "pickup"), ("f", "final_ts", "dropoff"))])))
    used = ends.groupBy("location_id", "hour").agg(
        F.count_if(F.col("end") == "pickup").alias("n_pickups"),
        F.count_if(F.col("end") == "dropoff").alias("n_dropoffs"))
    stands = wh.dim_location.where(F.col("stand_id").isNotNull()).select(
        "location_id", "stand_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    out = stands.join(used, ["location_id", "hour"], "left").select(
        "stand_id", "hour", F.coalesce("n_pickups", F.lit(0)).alias("n_pickups"),
        F.coalesce("n_dropoffs", F.lit(0)).alias("n_dropoffs"))
    so_far = Window.partitionBy("stand_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (out.withColumn("gap", F.col("n_dropoffs") - F.col("n_pickups"))
            .withColumn("running_gap", F.sum("gap").over(so_far)))
