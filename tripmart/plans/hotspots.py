"""Where and when taxis wait longest between trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.functions import timecols as tc
from tripmart.llm.store import stored
from tripmart.plans.base import Warehouse
from tripmart.plans.taxis import BUCKET_S, SHIFT_BREAK_S
from tripmart.session import broadcast_if_small, materialize

CELLS_PER_DEGREE = 128
# Standard errors by which the waits around a cell must exceed the hour's mean.
HOTSPOT_Z = 5.0


def waits(trips: DataFrame, longest_s: int = SHIFT_BREAK_S, bucket_s: int = BUCKET_S) -> DataFrame:
    """``point, from_s, wait``: each wait of a taxi, and the drop-off at which it begins.

    A taxi waits from the latest drop-off of its trips so far to its next
    pickup. Overlaps and breaks beyond ``longest_s`` are no waits. Trips are
    ordered within hours of a taxi; what earlier hours hand on is one row each.
    """
    # read twice below, so stored: the trips are cleaned and placed only once
    t = stored(trips.select("license", "trip_id", "initial_ts", F.floor(F.col("initial_ts") / bucket_s).alias("bucket"), F.struct(
        F.col("final_ts").alias("from_s"), "trip_id", F.col("final_point").alias("point")).alias("end")), "taxi-waits")
    before = Window.partitionBy("license", "bucket").orderBy("initial_ts", "trip_id").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("license").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (t.groupBy("license", "bucket").agg(F.max("end").alias("last"))
                 .select("license", "bucket", F.max("last").over(earlier).alias("handed_on")))
    last = F.greatest("handed_on", F.max("end").over(before))
    return (t.join(handed_on, ["license", "bucket"]).withColumn("last", last).where("last IS NOT NULL")
            .select("last.point", "last.from_s", (F.col("initial_ts") - F.col("last.from_s")).alias("wait"))
            .where(F.col("wait").between(0, longest_s)))


def hotspots(waited: DataFrame, least_z: float = HOTSPOT_Z) -> DataFrame:
    """Cells and hours of day of ``waits`` rows, scored by a local statistic (Getis and Ord's G*).

    The mean wait in the 3 x 3 cells around a cell is compared with that of all
    waits of the hour, in standard errors of a draw without replacement. The
    score is null where all waits of the hour are equal or lie in those cells.
    """
    cell = {axis: F.floor(F.col(f"point.{end}") * CELLS_PER_DEGREE).alias(f"cell_{axis}")
            for axis, end in (("x", "lon"), ("y", "lat"))}
    keys = ["cell_x", "cell_y", "hour"]
    cells = materialize(waited.select(*cell.values(), tc.hour_of_day("from_s").alias("hour"), "wait").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_waits"), F.sum("wait").alias("total"), F.sum(F.col("wait") * F.col("wait")).alias("squares")))
    around = cells.select("hour", "n_waits", "total", "cell_x", "cell_y")
    for axis in ("cell_x", "cell_y"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    around = around.groupBy(*keys).agg(F.sum("n_waits").alias("n"), F.sum("total").alias("near"))
    hours = cells.groupBy("hour").agg(F.sum("n_waits").alias("all"), F.sum("total").alias("sum"), F.sum("squares").alias("squares"))
    # whole numbers, so that equal waits have a spread of exactly 0
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("all", "sum", "squares")}
    spread = F.sqrt((exact["all"] * exact["squares"] - exact["sum"] * exact["sum"]).cast("double")) / F.col("all")
    hours = hours.select("hour", "all", (F.col("sum") / F.col("all")).alias("mean"), spread.alias("spread"))
    error = F.col("spread") * F.sqrt(F.try_divide(F.col("all") - F.col("n"), F.col("n") * (F.col("all") - 1)))
    z = F.try_divide(F.col("near") / F.col("n") - F.col("mean"), error)
    return (cells.join(around, keys).join(broadcast_if_small(hours), "hour")
            .select(*keys, "n_waits", (F.col("total") / F.col("n_waits")).alias("mean_wait"), z.alias("z"))
            .withColumn("hotspot", F.coalesce(F.col("z") >= least_z, F.lit(False))))


def taxi_idle_hotspots(spark: SparkSession, base_dir: str, least_z: float = HOTSPOT_Z,
                       rules: Rules = Rules()) -> DataFrame:
    """Cells in which taxis wait much longer for their next trip than elsewhere at that hour of day."""
    return hotspots(waits(Warehouse.open(spark, base_dir, rules).clean), least_z)
