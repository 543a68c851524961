"""Jobs that size the fleet: how many taxis are occupied at once, and which trips could have shared one."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import EARTH_RADIUS_M, Rules
from tripmart.functions import timecols as tc
from tripmart.llm.store import stored
from tripmart.plans.base import Warehouse
from tripmart.session import broadcast_if_small

# Two trips could share a taxi when they start at most so far apart in time ...
SHARE_SECONDS = 600
# ... and both start and end at most so far apart in place.
SHARE_METRES = 1000.0
# Side of a cell in the search for such trips, as a multiple of the distance limit, and how long a cell lasts, as a
# multiple of the time limit. Large cells send few trips to more than one.
CELL_LIMITS = 8
CELL_TIMES = 36
# Trips of one cell that a task compares with the trips around it; busier cells are split.
CELL_TRIPS = 50_000
# What names a cell: its time, and its column and row at both ends.
CELL = ("time", "x0", "y0", "x1", "y1")
# Pairs of trips compared at once.
PAIRS = 1_000_000


def occupied_spans(trips: DataFrame) -> DataFrame:
    """``license, hour_s, from_s, to_s``: when each taxi is occupied, cut at full hours.

    Overlapping and touching trips of one taxi join. Cutting first keeps what is
    sorted together down to one taxi's trips in one hour.
    """
    hours = F.sequence(tc.hour_start("initial_ts"), tc.hour_start(F.col("final_ts") - 1), F.lit(3600).cast("long"))
    cut = (trips.where("final_ts > initial_ts").select("license", "initial_ts", "final_ts", F.explode(hours).alias("hour_s"))
           .select("license", "hour_s", F.greatest("initial_ts", "hour_s").alias("from_s"),
                   F.least("final_ts", F.col("hour_s") + 3600).alias("to_s")))
    order = Window.partitionBy("license", "hour_s").orderBy("from_s", "to_s")
    last = F.max("to_s").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(last >= F.col("from_s"), 0).otherwise(1)
    return (cut.withColumn("starts", starts).withColumn("span", F.sum("starts").over(order))
            .groupBy("license", "hour_s", "span").agg(F.min("from_s").alias("from_s"), F.max("to_s").alias("to_s"))
            .drop("span"))


def occupancy_by_hour(trips: DataFrame) -> DataFrame:
    """``hour_ts, occupied_seconds, peak_taxis`` for every hour in which a taxi of ``trips`` is occupied.

    A taxi occupied since an earlier hour enters each hour at its start, so an
    hour's peak follows from its own changes: at most one row per second.
    """
    def change(second: str, taxis: int) -> Column:
        return F.struct(F.col(second).alias("second"), F.lit(taxis).cast("long").alias("taxis"))

    spans = occupied_spans(trips).select("hour_s", (F.col("to_s") - F.col("from_s")).alias("seconds"), F.inline(
        F.array(change("from_s", 1), change("to_s", -1))))
    changes = spans.groupBy("hour_s", "second").agg(
        F.sum("taxis").alias("taxis"), F.sum(F.when(F.col("taxis") > 0, F.col("seconds")).otherwise(0)).alias("seconds"))
    now = F.sum("taxis").over(Window.partitionBy("hour_s").orderBy("second"))
    return (changes.withColumn("now", now).groupBy("hour_s")
            .agg(F.sum("seconds").cast("long").alias("occupied_seconds"), F.max("now").cast("long").alias("peak_taxis"))
            .select(tc.ntz("hour_s").alias("hour_ts"), "occupied_seconds", "peak_taxis"))


def fleet_occupancy(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Per UTC hour, the seconds taxis carried passengers and the most taxis occupied at once."""
    return occupancy_by_hour(Warehouse.open(spark, base_dir, rules).clean.select("license", "initial_ts", "final_ts"))


def _cells(value: Column, reach: Column, side: float, around: int | None = None) -> Column:
    """Cells within reach of a value; around the globe where ``around`` gives their number."""
    cells = F.sequence(F.floor((value - reach) / side), F.floor((value + reach) / side))
    return cells if around is None else F.array_distinct(F.transform(cells, lambda c: F.pmod(c, F.lit(around))))


def _partners_in_order(max_seconds: int, max_metres: float):
    """Counter of partners for trips that arrive sorted by cell, part and start time."""
    names = [*CELL, "part", "initial_ts", "trip_id", "own", "lon0", "lat0", "lon1", "lat1"]
    reach = math.sin(min(max_metres / (2 * EARTH_RADIUS_M), math.pi / 2)) ** 2 * (1 + 1e-9) + 1e-18

    def far(rows: dict, a: np.ndarray, b: np.ndarray, end: int) -> np.ndarray:
        """Haversine term of the trips' distance at one end."""
        lat, lon = np.radians(rows[f"lat{end}"]), np.radians(rows[f"lon{end}"])
        cos = np.cos(lat)
        return np.sin((lat[b] - lat[a]) / 2) ** 2 + cos[a] * cos[b] * np.sin((lon[b] - lon[a]) / 2) ** 2

    def count(rows: dict, first: int, last: int) -> pa.RecordBatch:
        """Partners among ``rows`` of the own trips from ``first`` up to ``last``."""
        ts = rows["initial_ts"]
        new = np.append(0, np.any([np.diff(rows[c]) != 0 for c in (*CELL, "part")], axis=0))
        place = np.cumsum(new) * (np.ptp(ts) + max_seconds + 1) + (ts - ts.min())
        own = first + np.flatnonzero(rows["own"][first:last])
        low = np.searchsorted(place, place[own] - max_seconds, "left")
        size = np.searchsorted(place, place[own] + max_seconds, "right") - low
        ends, found = np.cumsum(size), np.zeros(len(own), "int64")
        start = 0
        while start < len(own):
            done = ends[start] - size[start]
            stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
            n = size[start:stop]
            who = np.repeat(np.arange(start, stop), n)
            b = np.arange(len(who)) + np.repeat(low[start:stop] - (np.cumsum(n) - n), n)
            a = own[who]
            close = np.abs(rows["lat0"][a] - rows["lat0"][b]) <= math.degrees(max_metres / EARTH_RADIUS_M) * 1.001
            close &= rows["trip_id"][a] != rows["trip_id"][b]
            who, a, b = who[close], a[close], b[close]
            for end in (0, 1):
                term = far(rows, a, b, end)
                near = term <= reach
                who, a, b, term = who[near], a[near], b[near], term[near]
                near = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(term, 1.0))) <= max_metres
                who, a, b = who[near], a[near], b[near]
            found += np.bincount(who, minlength=len(own))
            start = stop
        some = found > 0
        return pa.RecordBatch.from_arrays([pa.array(rows["trip_id"][own][some]), pa.array(found[some])],
                                          names=["trip_id", "n_partners"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counted = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in names}
            if held is not None:
                rows = {c: np.concatenate([held[c], rows[c]]) for c in names}
            # trips that later rows may still join wait, and keep the trips within their reach
            ts = rows["initial_ts"]
            same = np.all([rows[c] == rows[c][-1] for c in (*CELL, "part")], axis=0)
            waiting = int(np.argmax(same & (ts >= ts[-1] - max_seconds)))
            kept = int(np.argmax(same & (ts >= ts[waiting] - max_seconds)))
            if waiting > counted:
                yield count(rows, counted, waiting)
            held, counted = {c: v[kept:] for c, v in rows.items()}, max(waiting, counted) - kept
        if held is not None:
            yield count(held, counted, len(held["part"]))

    return run


def trips_in_cells(trips: DataFrame, max_seconds: int, max_metres: float, cell_trips: int = CELL_TRIPS) -> DataFrame:
    """A row for each trip and each cell within its reach; ``own`` marks the one cell and part it is counted in.

    A cell with more than ``cell_trips`` trips is split: its own trips are dealt
    out, and all go to every part.
    """
    # a little wider than the limit, so that rounding loses no partner
    degrees = math.degrees(max_metres / EARTH_RADIUS_M) * 1.001 + 1e-9
    around = max(1, int(360 / (CELL_LIMITS * degrees)))
    side = 360 / around
    times = max(1, CELL_TIMES * max_seconds)
    ends = {f"{axis}{i}": F.col(f"{end}_point.{axis}") for i, end in enumerate(("initial", "final")) for axis in ("lon", "lat")}
    trips = stored(trips.select("trip_id", "initial_ts", *[v.alias(k) for k, v in ends.items()]).dropna(), "shared-trips")
    home = [F.floor(F.col("initial_ts") / times)]
    sent = trips.withColumn("time", F.explode(_cells(F.col("initial_ts"), F.lit(max_seconds), times)))
    for i in (0, 1):
        lon, lat = F.col(f"lon{i}"), F.col(f"lat{i}")
        # meridians draw together towards the poles
        wide = F.least(F.lit(180.0), degrees / F.cos(F.radians(F.least(F.abs(lat) + degrees, F.lit(89.9)))))
        home += [F.pmod(F.floor(lon / side), F.lit(around)), F.floor(lat / side)]
        sent = (sent.withColumn(f"x{i}", F.explode(_cells(lon, wide, side, around)))
                .withColumn(f"y{i}", F.explode(_cells(lat, F.lit(degrees), side))))
    home = F.struct(*[h.alias(c) for h, c in zip(home, CELL)])
    busy = broadcast_if_small(trips.groupBy(home.alias("at")).count().where(F.col("count") > cell_trips).select(
        "at.*", F.ceil(F.col("count") / cell_trips).alias("parts")))
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = (sent.withColumn("home", F.struct(*CELL) == home).join(busy, [*CELL], "left")
             .withColumn("mine", F.pmod(F.xxhash64("trip_id"), parts))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    return dealt.select(*CELL, "part", "initial_ts", "trip_id", (F.col("home") & (F.col("mine") == F.col("part"))).alias("own"), *ends)


def count_partners(trips: DataFrame, max_seconds: int = SHARE_SECONDS, max_metres: float = SHARE_METRES,
                   cell_trips: int = CELL_TRIPS) -> DataFrame:
    """``trip_id, n_partners``: how many other trips start and end close by at about the same time.

    Trips, one row each, meet in cells of start time, start place and end place.
    Each trip has a cell of its own and is sent to every other within its reach, so it
    finds all its partners in its own cell. There trips are sorted by start time
    and compared with those just before and after, so a task holds only these.
    Pairs are only counted, never stored.
    """
    return (trips_in_cells(trips, max_seconds, max_metres, cell_trips)
            .repartition(*CELL, "part").sortWithinPartitions(*CELL, "part", "initial_ts")
            .mapInArrow(_partners_in_order(max_seconds, max_metres), "trip_id long, n_partners long"))


def shareable_trips(spark: SparkSession, base_dir: str, max_seconds: int = SHARE_SECONDS,
                    max_metres: float = SHARE_METRES, rules: Rules = Rules()) -> DataFrame:
    """Kept trips that could have shared a taxi with others, and with how many."""
    return count_partners(Warehouse.open(spark, base_dir, rules).clean, max_seconds, max_metres)
