"""Brute-force placement of points among polygons, for checking the grid index."""

from __future__ import annotations

import math

import numpy as np

EARTH_RADIUS_M = 6371008.7714


def edges_of(zones: list[tuple[int, list]]) -> list[tuple[int, float, float, float, float]]:
    out = []
    for zid, geom in zones:
        for poly in geom:
            for ring in poly:
                for a, b in zip(ring, ring[1:]):
                    if a != b:
                        out.append((zid, a[0], a[1], b[0], b[1]))
    return out


def _on(e, px, py) -> bool:
    _, ax, ay, bx, by = e
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return (cross == 0 and min(ax, bx) <= px <= max(ax, bx)
            and min(ay, by) <= py <= max(ay, by))


def _crosses(e, px, py) -> bool:
    _, ax, ay, bx, by = e
    return ((ay > py) != (by > py)) and px < ax + (py - ay) * (bx - ax) / (by - ay)


def place(zones, px: float, py: float) -> tuple[int | None, bool]:
    """(lowest zone strictly containing the point, strictly inside the union)."""
    edges = edges_of(zones)
    count: dict = {}
    for e in edges:
        k = tuple(sorted([(e[1], e[2]), (e[3], e[4])]))
        count[k] = count.get(k, 0) + 1
    inside, on_any = [], False
    for zid, _ in zones:
        mine = [e for e in edges if e[0] == zid]
        if any(_on(e, px, py) for e in mine):
            on_any = True
            continue
        if sum(_crosses(e, px, py) for e in mine) % 2 == 1:
            inside.append(zid)
    on_outer = any(_on(e, px, py) for e in edges
                   if count[tuple(sorted([(e[1], e[2]), (e[3], e[4])]))] == 1)
    z = min(inside) if inside else None
    return z, z is not None or (on_any and not on_outer)


def haversine_m(lon1, lat1, lon2, lat2) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def nearest_stand(stands, px, py, radius_m):
    """(stand_id, distance) of the nearest stand strictly within radius, ties to lowest id."""
    best = None
    for sid, lon, lat in stands:
        d = haversine_m(px, py, lon, lat)
        if d < radius_m and (best is None or (d, sid) < (best[1], best[0])):
            best = (sid, d)
    return best


def grid(n: int, lo: float, hi: float, seed: int = 7) -> np.ndarray:
    return np.random.default_rng(seed).uniform(lo, hi, size=(n, 2))
