"""The grid index and the district dissolve against brute-force placement.

The zones are made up for the test: two squares sharing a border, a row with
a hole, a small row lying inside another row, and an island.
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from brute_geo import grid, nearest_stand, place
from tripmart.operators.spatial import build_index

X0, Y0, S = -8.6, 41.1, 0.01


def pt(x, y):
    return (X0 + S * x, Y0 + S * y)


def square(x0, y0, x1, y1):
    return [pt(x0, y0), pt(x1, y0), pt(x1, y1), pt(x0, y1), pt(x0, y0)]


ZONES = [
    (1, [[square(0, 0, 1, 1)]]),
    (2, [[square(1, 0, 2, 1)]]),
    # neighbours share border vertices, so the row above both squares carries (1, 1)
    (3, [[[pt(0, 1), pt(1, 1), pt(2, 1), pt(2, 2), pt(0, 2), pt(0, 1)],
          list(reversed(square(0.5, 1.3, 1.5, 1.7)))]]),
    (4, [[square(0.2, 0.2, 0.4, 0.4)]]),
    (5, [[square(3, 3, 4, 4)]]),
]
STANDS = [(10, *pt(0.5, 0.5)), (11, *pt(0.5005, 0.5)), (12, *pt(1.0, 1.0)), (13, *pt(3.5, 3.5))]
GEOM = "array<array<array<struct<lon:double,lat:double>>>>"


def zones_df(spark):
    rows = [(zid, "D", "M", f"P{zid}", [[[{"lon": x, "lat": y} for x, y in r] for r in poly]
                                         for poly in geom]) for zid, geom in ZONES]
    return spark.createDataFrame(
        rows, f"zone_id bigint, district string, municipality string, parish string, geom {GEOM}")


def probe_points():
    pts = [pt(x, y) for x in [0, 0.25, 0.2, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 0.3]
           for y in [0, 0.2, 0.3, 0.5, 1, 1.3, 1.5, 1.7, 2, 3.5]]
    pts += [pt(float(x), float(y)) for x, y in grid(400, -0.2, 4.2)]
    return pts


def points_df(spark, pts):
    rows = [(i, {"lon": x, "lat": y}) for i, (x, y) in enumerate(pts)]
    rows.append((len(rows), None))
    rows.append((len(rows), {"lon": None, "lat": Y0}))
    return spark.createDataFrame(rows, "pid bigint, p struct<lon:double,lat:double>")


@pytest.mark.parametrize("cell_deg", [0.003, 0.02])
def test_index_matches_brute_force(spark, cell_deg):
    stands = spark.createDataFrame(
        [(s, f"S{s}", {"lon": x, "lat": y}) for s, x, y in STANDS],
        "stand_id bigint, name string, location struct<lon:double,lat:double>")
    index = build_index(zones_df(spark), stands, cell_deg, 100.0)
    pts = probe_points()
    got = {r["pid"]: r for r in index.lookup(points_df(spark, pts), "p", "q_").collect()}
    for i, (x, y) in enumerate(pts):
        zid, in_area = place(ZONES, x, y)
        r = got[i]
        assert r["q_zone_id"] == zid, (i, x, y)
        assert r["q_in_area"] == in_area, (i, x, y)
        near = nearest_stand(STANDS, x, y, 100.0)
        assert r["q_stand_id"] == (near[0] if near else None), (i, x, y)
    missing = [got[len(pts)], got[len(pts) + 1]]
    assert all(r["q_in_area"] is None and r["q_stand_id"] is None for r in missing)


def test_cells_hold_few_edges(spark, data_root):
    zones = spark.read.parquet(f"{data_root}/sf0.001/zones.parquet").where("district = 'PORTO'")
    cells = build_index(zones, None, 0.01, 100.0).cells
    edges = "aggregate(zones, 0, (n, z) -> n + size(z.edges))"
    assert cells.agg(F.expr(f"avg({edges})")).first()[0] < 5


def test_a_filter_does_not_place_points_again(spark, capsys):
    stands = spark.createDataFrame(
        [(s, {"lon": x, "lat": y}) for s, x, y in STANDS], "stand_id bigint, location struct<lon:double,lat:double>")
    index = build_index(zones_df(spark), stands, 0.02, 100.0)
    near = index.lookup(points_df(spark, probe_points()), "p", "q_").where("q_stand_id IS NOT NULL")
    near.select("pid", "q_stand_id").explain()
    assert capsys.readouterr().out.count("ASIN(") == 1


def test_a_busy_cell_is_split_without_broadcast(spark):
    pts = probe_points() + [pt(0.5 + i * 1e-6, 0.5) for i in range(1000)]
    points = points_df(spark, pts)
    small = build_index(zones_df(spark), None, 0.02, 0.0)
    large = replace(small, broadcast=False, cell_points=50)
    want = {tuple(r) for r in small.lookup(points, "p", "q_").collect()}
    placed = large.lookup(points, "p", "q_")
    assert {tuple(r) for r in placed.collect()} == want and placed.count() == len(want)
    # two thirds of the points share a cell, yet no task places most of them
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = large.lookup(points, "p", "q_").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert max(r["count"] for r in tasks) < 0.4 * len(want)
