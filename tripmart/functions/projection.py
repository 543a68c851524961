"""Inverse transverse Mercator and a geocentric datum shift, as column arithmetic.

Grid coordinates (metres) on one ellipsoid are turned into geodetic latitude
and longitude, moved to another datum with a three-parameter geocentric
translation, and returned as WGS 84 degrees. The series are the standard
ones for the transverse Mercator projection (Snyder, *Map Projections: A
Working Manual*, USGS 1987), accurate to well under a millimetre within a few
degrees of the central meridian.

Every step adds ordinary columns, so Catalyst evaluates each intermediate
once per vertex; no Python runs per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ellipsoid:
    a: float
    inv_f: float

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return f * (2.0 - f)


INTERNATIONAL_1924 = Ellipsoid(6378388.0, 297.0)
WGS84 = Ellipsoid(6378137.0, 298.257223563)


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator grid: origin, scale, false origin and ellipsoid."""

    lat0_deg: float
    lon0_deg: float
    k0: float
    false_easting: float
    false_northing: float
    ellipsoid: Ellipsoid
    # geocentric translation (dx, dy, dz) in metres from this datum to WGS 84
    to_wgs84: tuple = (0.0, 0.0, 0.0)


def _dms(deg: float, minutes: float, seconds: float) -> float:
    sign = -1.0 if deg < 0 else 1.0
    return sign * (abs(deg) + minutes / 60.0 + seconds / 3600.0)


# EPSG:27493, Datum 73 / Modified Portuguese Grid
PORTUGUESE_GRID_DATUM73 = TransverseMercator(
    lat0_deg=_dms(39, 40, 0.0),
    lon0_deg=_dms(-8, 7, 54.862),
    k0=1.0,
    false_easting=180.598,
    false_northing=-86.99,
    ellipsoid=INTERNATIONAL_1924,
    to_wgs84=(-223.237, 110.193, 36.649),
)


def _meridian_arc(phi: float, e: Ellipsoid) -> float:
    e2 = e.e2
    e4, e6 = e2 * e2, e2 * e2 * e2
    return e.a * (
        (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * phi
        - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * math.sin(2 * phi)
        + (15 * e4 / 256 + 45 * e6 / 1024) * math.sin(4 * phi)
        - (35 * e6 / 3072) * math.sin(6 * phi)
    )


def grid_to_wgs84(df: DataFrame, x: str, y: str, grid: TransverseMercator,
                  lon_out: str = "lon", lat_out: str = "lat", iterations: int = 6) -> DataFrame:
    """Add ``lon_out`` and ``lat_out`` (WGS 84 degrees) for grid columns ``x`` and ``y``."""
    el = grid.ellipsoid
    a, e2 = el.a, el.e2
    ep2 = e2 / (1 - e2)
    e4, e6 = e2 * e2, e2 * e2 * e2
    phi0 = math.radians(grid.lat0_deg)
    lam0 = math.radians(grid.lon0_deg)
    m0 = _meridian_arc(phi0, el)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    mu_div = a * (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256)

    tmp = [f"_p{i}" for i in range(16)]
    mu = (F.lit(m0) + (F.col(y) - grid.false_northing) / grid.k0) / mu_div
    df = df.withColumn(tmp[0], mu)
    mu = F.col(tmp[0])
    phi1 = (
        mu
        + (3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu)
        + (21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
        + (151 * e1 ** 3 / 96) * F.sin(6 * mu)
        + (1097 * e1 ** 4 / 512) * F.sin(8 * mu)
    )
    df = df.withColumn(tmp[1], phi1)
    phi1 = F.col(tmp[1])
    sin1, cos1, tan1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    df = df.withColumns({
        tmp[2]: F.lit(ep2) * cos1 * cos1,                                   # C1
        tmp[3]: tan1 * tan1,                                                # T1
        tmp[4]: F.lit(a) / F.sqrt(1 - F.lit(e2) * sin1 * sin1),             # N1
        tmp[5]: F.lit(a * (1 - e2)) / F.pow(1 - F.lit(e2) * sin1 * sin1, 1.5),  # R1
    })
    c1, t1, n1, r1 = (F.col(tmp[i]) for i in (2, 3, 4, 5))
    df = df.withColumn(tmp[6], (F.col(x) - grid.false_easting) / (n1 * grid.k0))
    d = F.col(tmp[6])
    phi = phi1 - (n1 * F.tan(phi1) / r1) * (
        d * d / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * F.pow(d, 4) / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * F.pow(d, 6) / 720
    )
    lam = F.lit(lam0) + (
        d
        - (1 + 2 * t1 + c1) * F.pow(d, 3) / 6
        + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * F.pow(d, 5) / 120
    ) / F.cos(phi1)
    df = df.withColumns({tmp[7]: phi, tmp[8]: lam})
    phi, lam = F.col(tmp[7]), F.col(tmp[8])

    # geodetic -> geocentric on the grid's datum, then translate to WGS 84
    dx, dy, dz = grid.to_wgs84
    df = df.withColumn(tmp[9], F.lit(a) / F.sqrt(1 - F.lit(e2) * F.sin(phi) * F.sin(phi)))
    n = F.col(tmp[9])
    df = df.withColumns({
        tmp[10]: n * F.cos(phi) * F.cos(lam) + dx,
        tmp[11]: n * F.cos(phi) * F.sin(lam) + dy,
        tmp[12]: n * (1 - e2) * F.sin(phi) + dz,
    })
    gx, gy, gz = F.col(tmp[10]), F.col(tmp[11]), F.col(tmp[12])

    # geocentric -> geodetic on WGS 84 by fixed-point iteration on latitude
    wa, we2 = WGS84.a, WGS84.e2
    df = df.withColumn(tmp[13], F.sqrt(gx * gx + gy * gy))
    p = F.col(tmp[13])
    df = df.withColumn(tmp[14], F.atan2(gz, p * (1 - we2)))
    for _ in range(iterations):
        lat = F.col(tmp[14])
        nn = F.lit(wa) / F.sqrt(1 - F.lit(we2) * F.sin(lat) * F.sin(lat))
        df = df.withColumn(tmp[14], F.atan2(gz + F.lit(we2) * nn * F.sin(lat), p))
    df = df.withColumns({
        lon_out: F.degrees(F.atan2(gy, gx)),
        lat_out: F.degrees(F.col(tmp[14])),
    })
    return df.drop(*[t for t in tmp if t in df.columns])
