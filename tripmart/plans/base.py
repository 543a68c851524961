"""The warehouse's shared derived tables, built lazily from the inputs.

``Warehouse`` holds the three inputs (trips, stands, zones) and the rules, and
derives everything the queries share, each as one lazy DataFrame:

* ``trips``: one row per distinct trip_id (re-sent copies collapse).
* ``located``: every trip with its measures, both ends placed through the
  grid index, its pickup hour key and its reject reason (null when kept).
* ``clean`` / ``rejects``: the kept trips and the quarantine.
* ``dim_location``, ``dim_taxi``, ``dim_time``: the dimensions.
* ``endpoints``: two rows per kept trip, each resolved to a location.
* ``facts``: the star's fact table.

Trips cross the network once to collapse copies, once (pre-aggregated) to be
summed into facts, and never for placement: the grid index is broadcast. The
sums are stored under a name that follows from the input files and the rules,
so each report on the same inputs reads them instead of placing trips again.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import OUTSIDE, OUTSIDE_LOCATION_ID, Rules
from tripmart.functions import timecols as tc
from tripmart.functions.geo import haversine_m, point_ok
from tripmart.operators.keys import assign_keys
from tripmart.operators.spatial import GridIndex, build_index
from tripmart.session import (broadcast_if_small, committed_attempt, input_files, materialize, new_attempt,
                              shared_folder)
from tripmart.sources.tables import read_table, table_path

_OPEN: dict = {}
# Number of the stored sums' layout and meaning; a new one leaves older stores unused.
STORED_SUMS = 1

_POINTS = ("initial_point", "final_point")


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id; re-sent copies are identical, so any copy stands for the trip.

    The point structs are taken apart into fixed-width columns (a null flag and
    the two coordinates) around the de-duplication, so Spark can combine copies
    with a hash aggregate, map side first, instead of sorting the whole feed.
    """
    points = [c for c in _POINTS if c in trips.columns]
    flat = trips.select(*[
        c for c in trips.columns if c not in points
    ], *[x for c in points for x in (
        F.col(c).isNull().alias(f"_{c}_null"),
        F.col(f"{c}.lon").alias(f"_{c}_lon"),
        F.col(f"{c}.lat").alias(f"_{c}_lat"),
    )])
    one = flat.dropDuplicates(["trip_id"])
    rebuilt = {
        c: F.when(~F.col(f"_{c}_null"), F.struct(F.col(f"_{c}_lon").alias("lon"),
                                                  F.col(f"_{c}_lat").alias("lat")))
        for c in points
    }
    return one.select(*[rebuilt.get(c, F.col(c)).alias(c) for c in trips.columns])


def with_measures(trips: DataFrame) -> DataFrame:
    """Add duration (s), distance_m (great-circle), distance_whole and speed_kmh."""
    duration = F.col("final_ts") - F.col("initial_ts")
    distance = F.when(
        point_ok("initial_point") & point_ok("final_point"),
        haversine_m("initial_point", "final_point"),
    )
    out = trips.withColumns({"duration": duration, "distance_m": distance})
    return out.withColumns({
        "distance_whole": F.floor("distance_m").cast("long"),
        "speed_kmh": F.when(
            F.col("duration") > 0,
            (F.col("distance_m") / F.lit(1000.0)) / (F.col("duration") / F.lit(3600.0)),
        ),
    })


class Warehouse:
    """Inputs, rules and the derived tables the queries share."""

    def __init__(self, spark: SparkSession, trips: DataFrame, stands: DataFrame,
                 zones: DataFrame, rules: Rules = Rules()):
        self.spark = spark
        self.raw_trips = trips
        self.stands = stands
        self.zones = zones
        self.rules = rules
        self.store_name: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str, rules: Rules = Rules(),
             trips: DataFrame | None = None) -> "Warehouse":
        """Warehouse over the input tables under ``base_dir``.

        Warehouses over the same folder and rules are reused within a Spark
        application, so the spatial index is built once, for as long as the
        input files stay as they are.
        """
        if trips is not None:
            return cls(spark, trips, read_table(spark, base_dir, "stands"),
                       read_table(spark, base_dir, "zones"), rules)
        key = (spark.sparkContext.applicationId, base_dir, rules)
        files = input_files(spark, [table_path(base_dir, t) for t in ("trips", "stands", "zones")])
        known, wh = _OPEN.get(key, (None, None))
        if known != files:
            wh = cls(spark, read_table(spark, base_dir, "trips"),
                     read_table(spark, base_dir, "stands"),
                     read_table(spark, base_dir, "zones"), rules)
            wh.store_name = hashlib.sha256(repr((STORED_SUMS, files, rules)).encode()).hexdigest()
            _OPEN[key] = (files, wh)
        return wh

    def with_trips(self, trips: DataFrame, rules: Rules | None = None) -> "Warehouse":
        """The same boundaries and stands over other trips (or other rules)."""
        wh = Warehouse(self.spark, trips, self.stands, self.zones, rules or self.rules)
        if rules is None or (rules.district, rules.cell_deg, rules.stand_radius_m) == (
                self.rules.district, self.rules.cell_deg, self.rules.stand_radius_m):
            # placement depends only on these rules, so the built index carries over
            for name in ("zone_index", "stands_in_zones", "dim_location", "index"):
                if name in self.__dict__:
                    wh.__dict__[name] = self.__dict__[name]
        return wh

    # ------------------------------------------------------------------ places

    @cached_property
    def district_zones(self) -> DataFrame:
        """Zone rows whose district equals the rules' district exactly."""
        return self.zones.where(F.col("district") == F.lit(self.rules.district))

    @cached_property
    def zone_index(self) -> GridIndex:
        """Grid index of the district zones alone (used to place stands)."""
        return build_index(self.district_zones, None, self.rules.cell_deg,
                           self.rules.stand_radius_m)

    @cached_property
    def stands_in_zones(self) -> DataFrame:
        """Stands strictly inside a district zone, with the lowest such zone's names."""
        located = self.zone_index.lookup(self.stands, "location", "s_")
        names = broadcast_if_small(
            self.district_zones.select(F.col("zone_id").alias("s_zone_id"), "parish", "municipality")
        )
        return (
            located.where(F.col("s_zone_id").isNotNull())
            .join(names, "s_zone_id")
            .select("stand_id", F.col("s_zone_id").alias("zone_id"), "parish", "municipality",
                    "location")
        )

    @cached_property
    def dim_location(self) -> DataFrame:
        """Location dimension: OUTSIDE (1), district parishes, then stands inside them."""
        outside = self.spark.createDataFrame(
            [(0, None, None, None, OUTSIDE, OUTSIDE, None)],
            "_kind int, _k1 string, _k2 string, _k3 bigint, parish string, "
            "municipality string, stand_id bigint",
        )
        parishes = self.district_zones.select("municipality", "parish").distinct().select(
            F.lit(1).alias("_kind"), F.col("municipality").alias("_k1"),
            F.col("parish").alias("_k2"), F.lit(None).cast("bigint").alias("_k3"),
            "parish", "municipality", F.lit(None).cast("bigint").alias("stand_id"),
        )
        stands = self.stands_in_zones.select(
            F.lit(2).alias("_kind"), F.lit(None).cast("string").alias("_k1"),
            F.lit(None).cast("string").alias("_k2"), F.col("stand_id").alias("_k3"),
            "parish", "municipality", "stand_id",
        )
        rows = outside.unionByName(parishes).unionByName(stands)
        keyed = assign_keys(rows, ["_kind", "_k1", "_k2", "_k3"], "location_id", start=1)
        return keyed.select("location_id", "parish", "municipality", "stand_id")

    @cached_property
    def index(self) -> GridIndex:
        """Grid index of district zones plus the candidate stands (those in dim_location)."""
        candidates = self.dim_location.where(F.col("stand_id").isNotNull()).join(
            self.stands.select("stand_id", "location"), "stand_id"
        ).select("stand_id", "location")
        return build_index(self.district_zones, candidates, self.rules.cell_deg,
                           self.rules.stand_radius_m, base=self.zone_index)

    # ------------------------------------------------------------------ trips

    @cached_property
    def trips(self) -> DataFrame:
        """Distinct trips of the input."""
        return distinct_trips(self.raw_trips)

    def locate_trips(self, trips: DataFrame) -> DataFrame:
        """Measures, placement of both ends, pickup hour key and reject reason per trip."""
        r = self.rules
        t = with_measures(trips)
        t = self.index.lookup(t, "initial_point", "i_")
        t = self.index.lookup(t, "final_point", "f_")
        local = tc.local_seconds("initial_ts", r.tz)
        t = t.withColumn("pickup_local_s", local)
        t = t.withColumn("time_id", tc.time_id(tc.hour_start("pickup_local_s"),
                                               r.span_start, r.span_end))
        null_field = (
            F.col("license").isNull() | F.col("initial_ts").isNull() | F.col("final_ts").isNull()
            | ~point_ok("initial_point") | ~point_ok("final_point")
        )
        speed = (F.col("distance_m") / F.lit(1000.0)) / (F.col("duration") / F.lit(3600.0))
        reason = (
            F.when(null_field, F.lit("null_field"))
            .when(~(F.col("i_in_area") | F.col("f_in_area")), F.lit("outside"))
            .when(F.col("duration") < F.lit(r.min_duration_s), F.lit("too_short"))
            .when(speed < F.lit(float(r.min_speed_kmh)), F.lit("too_slow"))
            .when(F.col("time_id").isNull(), F.lit("out_of_range"))
        )
        return t.withColumn("reason", reason)

    @cached_property
    def located(self) -> DataFrame:
        return self.locate_trips(self.trips)

    @cached_property
    def clean(self) -> DataFrame:
        """Kept trips with their measures and placement columns."""
        return self.located.where(F.col("reason").isNull())

    @cached_property
    def rejects(self) -> DataFrame:
        """Rejected trips with the first rule they fail."""
        return self.located.where(F.col("reason").isNotNull())

    # ------------------------------------------------------------------ dimensions

    @cached_property
    def dim_taxi(self) -> DataFrame:
        """One row per license of a kept trip, numbered from 1 in license order."""
        # every kept trip is in the facts, so their licenses serve where they are at hand
        licenses = self.__dict__.get("stored_sums", self.clean).select("license").distinct()
        return assign_keys(licenses, ["license"], "taxi_id").select("taxi_id", "license")

    @cached_property
    def dim_time(self) -> DataFrame:
        """Hourly dimension: every hour of the span, numbered from 1."""
        start, end = tc.wall_epoch(self.rules.span_start), tc.wall_epoch(self.rules.span_end)
        n = (end - start) // 3600
        hours = self.spark.range(0, n + 1)
        return hours.select(
            (F.col("id") + 1).alias("time_id"),
            tc.ntz(F.lit(start) + F.col("id") * 3600).alias("hour_ts"),
        )

    # ------------------------------------------------------------------ endpoints and facts

    def with_locations(self, clean: DataFrame) -> DataFrame:
        """Add ``i_``/``f_`` ``location_id`` and ``kind`` for both ends of each trip.

        A stand in range wins and gives its own location (and parish); else the
        containing zone's parish location; else OUTSIDE. Both lookups are small
        broadcast tables, so trips are not shuffled.
        """
        t = clean
        for p in ("i_", "f_"):
            t = t.join(
                self.stand_locations.withColumnRenamed("stand_id", f"{p}stand_id")
                .withColumnRenamed("stand_location_id", f"{p}sloc"),
                f"{p}stand_id", "left",
            ).join(
                self.zone_locations.withColumnRenamed("zone_id", f"{p}zone_id")
                .withColumnRenamed("zone_location_id", f"{p}zloc"),
                f"{p}zone_id", "left",
            )
            kind = (
                F.when(F.col(f"{p}stand_id").isNotNull(), F.lit("stand"))
                .when(F.col(f"{p}zone_id").isNotNull(), F.lit("parish"))
                .otherwise(F.lit("outside"))
            )
            loc = F.coalesce(f"{p}sloc", f"{p}zloc", F.lit(OUTSIDE_LOCATION_ID)).cast("long")
            t = t.withColumns({f"{p}location_id": loc, f"{p}kind": kind}).drop(f"{p}sloc", f"{p}zloc")
        return t

    def endpoints_of(self, clean: DataFrame) -> DataFrame:
        """Two rows per kept trip, side 'initial' and 'final', each with its location."""
        fields = ["zone_id", "stand_id", "stand_distance_m", "n_in_range", "on_border",
                  "location_id", "kind"]

        def end(side, p, point):
            return F.struct(F.lit(side).alias("side"), F.col(point).alias("point"),
                            *[F.col(p + f).alias(f) for f in fields])

        t = self.with_locations(clean)
        side = F.explode(F.array(end("initial", "i_", "initial_point"),
                                 end("final", "f_", "final_point"))).alias("e")
        return t.select(
            "trip_id", "license", "initial_ts", "final_ts", "pickup_local_s", "time_id",
            "duration", "distance_m", "distance_whole", side,
        ).select("*", "e.*").drop("e")

    @cached_property
    def stand_locations(self) -> DataFrame:
        return broadcast_if_small(
            self.dim_location.where(F.col("stand_id").isNotNull())
            .select("stand_id", F.col("location_id").alias("stand_location_id"))
        )

    @cached_property
    def zone_locations(self) -> DataFrame:
        parishes = self.dim_location.where(
            F.col("stand_id").isNull() & (F.col("location_id") != OUTSIDE_LOCATION_ID)
        ).select("municipality", "parish", F.col("location_id").alias("zone_location_id"))
        return broadcast_if_small(
            self.district_zones.select("zone_id", "municipality", "parish")
            .join(parishes, ["municipality", "parish"]).select("zone_id", "zone_location_id")
        )

    @cached_property
    def endpoints(self) -> DataFrame:
        return self.endpoints_of(self.clean)

    def facts_by_license_of(self, endpoints: DataFrame) -> DataFrame:
        """Fact measures per (time_id, location_id, license); the unused side is 0."""
        pick = F.col("side") == "initial"
        drop = F.col("side") == "final"
        zero = F.lit(0).cast("long")

        def on(cond, value):
            return F.sum(F.when(cond, value).otherwise(zero)).cast("long")

        return endpoints.groupBy("time_id", "location_id", "license").agg(
            on(pick, F.lit(1).cast("long")).alias("n_services_initial"),
            on(pick, F.col("duration")).alias("sum_duration_initial"),
            on(pick, F.col("distance_whole")).alias("sum_distance_initial"),
            on(drop, F.lit(1).cast("long")).alias("n_services_final"),
            on(drop, F.col("duration")).alias("sum_duration_final"),
            on(drop, F.col("distance_whole")).alias("sum_distance_final"),
        )

    @cached_property
    def facts_by_license(self) -> DataFrame:
        return self.facts_by_license_of(self.endpoints)

    @cached_property
    def stored_sums(self) -> DataFrame:
        """``facts_by_license``, placed and summed once and read from the shared folder after that."""
        if self.store_name is None:
            return materialize(self.facts_by_license)
        folder = f"{shared_folder(self.spark)}/tripmart-facts-{self.store_name}"
        path = committed_attempt(self.spark, folder)
        if path is None:
            path = new_attempt(folder)
            self.facts_by_license.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table keyed by (time_id, location_id, taxi_id)."""
        sums = self.stored_sums
        return sums.join(broadcast_if_small(self.dim_taxi), "license").select(
            "time_id", "location_id", "taxi_id",
            "n_services_initial", "sum_duration_initial", "sum_distance_initial",
            "n_services_final", "sum_duration_final", "sum_distance_final",
        )
