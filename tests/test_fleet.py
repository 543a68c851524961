"""Occupancy and shareable trips against brute force, on trips made up for the tests and on the trip table."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

from brute_geo import haversine_m
from tripmart.plans import fleet
from tripmart.plans.base import Warehouse

TRIPS = ("trip_id long, license long, initial_ts long, final_ts long, "
         "initial_point struct<lon:double,lat:double>, final_point struct<lon:double,lat:double>")


def occupancy(trips: list[tuple]) -> dict:
    seconds = defaultdict(set)
    for _, taxi, start, end, *_ in trips:
        for s in range(start, end):
            seconds[s].add(taxi)
    total, peak = Counter(), Counter()
    for s, taxis in seconds.items():
        hour = datetime.datetime.fromtimestamp(s // 3600 * 3600, datetime.timezone.utc).replace(tzinfo=None)
        total[hour] += len(taxis)
        peak[hour] = max(peak[hour], len(taxis))
    return {h: (total[h], peak[h]) for h in total}


def partners(trips: list[tuple], seconds: int, metres: float) -> dict:
    found = Counter()
    for a in trips:
        for b in trips:
            if a[0] < b[0] and abs(a[2] - b[2]) <= seconds and all(
                    haversine_m(*a[k], *b[k]) <= metres for k in (4, 5)):
                found.update([a[0], b[0]])
    return dict(found)


def test_occupancy_matches_counting_seconds(spark):
    rng = random.Random(2)
    trips = []
    for i in range(300):
        start = 1_420_070_400 + rng.randrange(6 * 3600)
        trips.append((i, rng.choice([1, 1, 1, 2, 3, 4]), start, start + rng.choice([60, 400, 3600, 9000]), None, None))
    # trips that touch, start on the hour, last exactly an hour, and are equal but for their id
    trips += [(900, 9, 1_420_070_400, 1_420_074_000, None, None), (901, 9, 1_420_074_000, 1_420_074_060, None, None),
              (902, 9, 1_420_074_000, 1_420_074_060, None, None)]
    got = fleet.occupancy_by_hour(spark.createDataFrame(trips, TRIPS)).collect()
    assert {r.hour_ts: (r.occupied_seconds, r.peak_taxis) for r in got} == occupancy(trips) and len(got) > 6


def test_partners_match_comparing_all_pairs(spark):
    rng = random.Random(3)

    def near(lon: float, lat: float) -> tuple:
        return lon + rng.uniform(-0.02, 0.02), lat + rng.uniform(-0.02, 0.02)

    trips = [(i, 1, 5000 + rng.randrange(4000), 9999, near(-8.6, 41.1), near(-8.5, 41.2)) for i in range(500)]
    # one place where many trips start together, points on both sides of the date line, and a far northern one
    trips += [(1000 + i, 1, 86_400 + i % 7 * 100, 9999, (-8.6, 41.1), (-8.6, 41.2)) for i in range(120)]
    trips += [(2000 + i, 1, 7, 9999, (179.999 - 359.998 * (i % 2), 41.0), (10.0, 89.0)) for i in range(4)]
    frame = spark.createDataFrame(trips, TRIPS)
    for cell_trips in (fleet.CELL_TRIPS, 20):
        got = {r.trip_id: r.n_partners for r in fleet.count_partners(frame, cell_trips=cell_trips).collect()}
        assert got == partners(trips, 600, 1000.0) and len(got) > 500
    # exactly the time limit counts
    pair = spark.createDataFrame([(1, 1, 0, 99, (0.0, 0.0), (0.0, 0.0)), (2, 1, 600, 999, (0.0, 0.0), (0.0, 0.0))], TRIPS)
    assert fleet.count_partners(pair).count() == 2 and fleet.count_partners(pair, max_seconds=599).count() == 0


def test_few_trips_are_sent_to_several_cells(spark):
    rng = random.Random(4)
    trips = [(i, 1, rng.randrange(10**6), 0, *[(rng.uniform(-9, -8), rng.uniform(41, 42)) for _ in range(2)]) for i in range(3000)]
    sent = fleet.trips_in_cells(spark.createDataFrame(trips, TRIPS), 600, 1000.0)
    assert sent.where("own").count() == 3000 and sent.count() < 4 * 3000


def test_whole_trip_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    kept = [tuple(r) for r in Warehouse.open(spark, base).clean.select(
        "trip_id", "license", "initial_ts", "final_ts", "initial_point", "final_point").collect()]
    hours = {r.hour_ts: (r.occupied_seconds, r.peak_taxis) for r in fleet.fleet_occupancy(spark, base).collect()}
    assert hours == occupancy(kept)
    assert {r.trip_id: r.n_partners for r in fleet.shareable_trips(spark, base).collect()} == partners(kept, 600, 1000.0)
