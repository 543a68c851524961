"""Grid-to-WGS 84 conversion: a forward projection written here, then the library's inverse.

The forward path is WGS 84 degrees -> geocentric -> the grid's datum (the
translation reversed) -> geodetic on the grid's ellipsoid -> transverse
Mercator (Snyder's forward series). Converting back must land within 1 cm.
"""

from __future__ import annotations

import math

import numpy as np

from tripmart.functions.projection import PORTUGUESE_GRID_DATUM73, WGS84, grid_to_wgs84


def _to_geocentric(lat, lon, a, e2):
    n = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    return (n * math.cos(lat) * math.cos(lon), n * math.cos(lat) * math.sin(lon),
            n * (1 - e2) * math.sin(lat))


def _to_geodetic(x, y, z, a, e2):
    p = math.hypot(x, y)
    lat = math.atan2(z, p * (1 - e2))
    for _ in range(10):
        n = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
        lat = math.atan2(z + e2 * n * math.sin(lat), p)
    return lat, math.atan2(y, x)


def _arc(phi, a, e2):
    e4, e6 = e2 * e2, e2 ** 3
    return a * ((1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
                - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * math.sin(2 * phi)
                + (15 * e4 / 256 + 45 * e6 / 1024) * math.sin(4 * phi)
                - (35 * e6 / 3072) * math.sin(6 * phi))


def forward(lon_deg, lat_deg, g=PORTUGUESE_GRID_DATUM73):
    x, y, z = _to_geocentric(math.radians(lat_deg), math.radians(lon_deg), WGS84.a, WGS84.e2)
    dx, dy, dz = g.to_wgs84
    a, e2 = g.ellipsoid.a, g.ellipsoid.e2
    phi, lam = _to_geodetic(x - dx, y - dy, z - dz, a, e2)
    ep2 = e2 / (1 - e2)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t, c = math.tan(phi) ** 2, ep2 * math.cos(phi) ** 2
    aa = (lam - math.radians(g.lon0_deg)) * math.cos(phi)
    m, m0 = _arc(phi, a, e2), _arc(math.radians(g.lat0_deg), a, e2)
    east = g.false_easting + g.k0 * n * (aa + (1 - t + c) * aa ** 3 / 6
                                         + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa ** 5 / 120)
    north = g.false_northing + g.k0 * (m - m0 + n * math.tan(phi) * (
        aa ** 2 / 2 + (5 - t + 9 * c + 4 * c * c) * aa ** 4 / 24
        + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa ** 6 / 720))
    return east, north


def test_round_trip_within_a_centimetre(spark):
    rng = np.random.default_rng(11)
    pts = [(float(lon), float(lat)) for lon, lat in
           zip(rng.uniform(-9.0, -7.0, 300), rng.uniform(40.3, 42.2, 300))]
    pts += [(-8.611, 41.149), (-8.1319, 39.6667)]   # a city centre and the grid origin
    rows = [(i, *forward(lon, lat)) for i, (lon, lat) in enumerate(pts)]
    df = spark.createDataFrame(rows, "i long, x double, y double")
    got = {r["i"]: (r["lon"], r["lat"]) for r in grid_to_wgs84(df, "x", "y", PORTUGUESE_GRID_DATUM73).collect()}
    m_per_deg = 111_320.0
    for i, (lon, lat) in enumerate(pts):
        glon, glat = got[i]
        err = math.hypot((glon - lon) * m_per_deg * math.cos(math.radians(lat)), (glat - lat) * m_per_deg)
        assert err < 0.01, (i, lon, lat, glon, glat, err)
