"""Waits between trips and their hotspots, on trips made up for the tests, against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from tripmart.plans import hotspots
from tripmart.plans.base import Warehouse

TRIPS = "trip_id long, license long, initial_ts long, final_ts long, final_point struct<lon:double,lat:double>"


def brute(trips: list[tuple]) -> dict:
    cells, last = defaultdict(list), {}
    for i, taxi, start, end, point in sorted(trips, key=lambda t: (t[2], t[0])):
        if taxi in last and 0 <= start - last[taxi][0] <= 14_400:
            at, _, (lon, lat) = last[taxi]
            cells[math.floor(128 * lon), math.floor(128 * lat), at // 3600 % 24].append(start - at)
        last[taxi] = max(last.get(taxi, (end, i, point)), (end, i, point))
    out = {}
    for (x, y, h), own in cells.items():
        every = [w for (_, _, k), ws in cells.items() if k == h for w in ws]
        near = [w for (a, b, k), ws in cells.items() if k == h and abs(a - x) < 2 and abs(b - y) < 2 for w in ws]
        total, n, mean = len(every), len(near), sum(every) / len(every)
        spread = math.sqrt(sum((w - mean) ** 2 for w in every) / total)
        error = 0 if total == n or len(set(every)) == 1 else spread * math.sqrt((total - n) / (n * (total - 1)))
        out[x, y, h] = (len(own), sum(own) / len(own), (sum(near) / n - mean) / error if error else None)
    return out


def check(frame, trips: list[tuple]) -> list:
    rows, want = hotspots.hotspots(hotspots.waits(frame)).collect(), brute(trips)
    assert {(r.cell_x, r.cell_y, r.hour) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        n, mean, z = want[r.cell_x, r.cell_y, r.hour]
        assert r.n_waits == n and r.mean_wait == pytest.approx(mean)
        assert r.z is None if z is None else r.z == pytest.approx(z, abs=1e-9)
        assert r.hotspot == (z is not None and z >= 5)
    return rows


@pytest.mark.parametrize("planted", [False, True])
def test_planted_hotspot_is_found(spark, planted):
    rng, trips, busy = random.Random(6), [], (-8.6, 41.15)
    for taxi in range(60):
        now = 1_420_070_400 + rng.randrange(9000)
        for k in range(40):
            end = now + rng.randrange(60, 2000)
            slow = planted and rng.random() < 0.1
            point = busy if slow else (rng.uniform(-8.7, -8.5), rng.uniform(41.1, 41.3))
            trips.append((taxi * 100 + k, taxi % 50, now, end, point))
            now = end + (rng.randrange(8000, 14_500) if slow else rng.randrange(-100, 3000))
    found = [r for r in check(spark.createDataFrame(trips, TRIPS), trips) if r.hotspot]
    assert bool(found) == planted
    assert all(abs(r.cell_x - math.floor(128 * busy[0])) < 2 for r in found)


def test_whole_trip_table(spark, data_root):
    clean = Warehouse.open(spark, f"{data_root}/sf0.001").clean
    trips = [tuple(r) for r in clean.select("trip_id", "license", "initial_ts", "final_ts", "final_point").collect()]
    check(clean, trips)
