"""Column expressions for points: validity, great-circle distance, grid cells.

Points are ``struct<lon double, lat double>`` in degrees. Everything here is a
native Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.config import EARTH_RADIUS_M


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_ok(p) -> Column:
    """True when the point and both of its coordinates are present."""
    p = _col(p)
    return p.isNotNull() & p["lon"].isNotNull() & p["lat"].isNotNull()


def haversine_m(p, q, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points on a sphere.

    Null when either point or coordinate is null. The haversine term is
    clamped to 1 so rounding can never make ``asin`` return NaN.
    """
    p, q = _col(p), _col(q)
    lat1, lat2 = F.radians(p["lat"]), F.radians(q["lat"])
    dlat = lat2 - lat1
    dlon = F.radians(q["lon"]) - F.radians(p["lon"])
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def haversine_sql(p: str, q: str, radius_m: float = EARTH_RADIUS_M) -> str:
    """The same distance as a SQL expression over two point expressions.

    Used inside higher-order functions, where lambda variables are only
    reachable from SQL text.
    """
    a = (
        f"pow(sin((radians({q}.lat) - radians({p}.lat)) / 2), 2) + "
        f"cos(radians({p}.lat)) * cos(radians({q}.lat)) * "
        f"pow(sin((radians({q}.lon) - radians({p}.lon)) / 2), 2)"
    )
    return f"({2.0 * radius_m!r} * asin(sqrt(least(cast(1.0 as double), {a}))))"


def cell_of(coord, cell_deg: float) -> Column:
    """Grid cell index of a coordinate: floor(coord / cell_deg) as a long."""
    return F.floor(_col(coord) / F.lit(cell_deg)).cast("long")
