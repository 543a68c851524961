"""Grid index for point-in-parish and point-near-stand lookups.

Trip ends are the big side; parish boundaries and stands are small, fixed
tables. The boundaries are cut into square grid cells once, and every trip end
finds its cell with a single equi-join (a broadcast hash join when the index is
small enough, a shuffle join otherwise). Each cell row carries short arrays:

* ``zones``: the zones whose bounding box covers the cell. A zone that covers
  the whole cell has ``full`` set and no edges; a zone whose boundary passes
  near the cell keeps only the edges in the cell's latitude band that reach
  east of the cell's west side, which is all an eastward ray can cross.
* ``outer``: boundary edges of the district that no two zones share, near the
  cell. A point on a zone boundary but on no such edge lies on an inner border.
* ``stands``: candidate stands whose radius reaches into the cell.

Exact tests then run as native higher-order functions over those arrays:
even-odd ray crossing for containment, an exact cross product for points on an
edge (boundaries are not inside), and the great-circle distance for stands.
No Python runs per trip, and the join adds no rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.config import BROADCAST_MAX_ROWS, EARTH_RADIUS_M
from tripmart.functions.geo import cell_of, haversine_sql
from tripmart.operators.skew import split_busy

# Relative widening of cells, so that rounding at a cell border can only add
# candidate edges, never lose one.
_EPS_FRACTION = 1e-6

# Most cells an index may get by halving the given cell side, and how often it is halved. Small cells leave
# few points near a border, and few edges to test for them.
FINE_CELLS = 200_000
HALVINGS = 3

# Points of one cell that one task places when the index is not broadcast.
CELL_POINTS = 1_000_000

_EMPTY_ZONES = (
    "cast(array() as array<struct<zone_id:bigint,full:boolean,"
    "edges:array<struct<ax:double,ay:double,bx:double,by:double>>>>)"
)
_EMPTY_EDGES = "cast(array() as array<struct<ax:double,ay:double,bx:double,by:double>>)"
_EMPTY_STANDS = "cast(array() as array<struct<stand_id:bigint,location:struct<lon:double,lat:double>>>)"


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row per boundary edge: zone_id, ax, ay, bx, by (x = lon, y = lat).

    Rings are closed implicitly and zero-length edges (such as a repeated
    closing vertex) are dropped; neither changes containment.
    """
    rings = (
        zones.select("zone_id", F.explode("geom").alias("poly"))
        .select("zone_id", F.explode("poly").alias("ring"))
        .where(F.size("ring") >= 2)
    )
    edges = rings.select(
        "zone_id",
        F.explode(F.expr(
            "transform(sequence(0, size(ring) - 1), "
            "i -> struct(ring[i].lon as ax, ring[i].lat as ay, "
            "ring[(i + 1) % size(ring)].lon as bx, ring[(i + 1) % size(ring)].lat as by))"
        )).alias("e"),
    ).select("zone_id", "e.*")
    return edges.where(
        ~((F.col("ax") == F.col("bx")) & (F.col("ay") == F.col("by")))
        & F.col("ax").isNotNull() & F.col("ay").isNotNull()
        & F.col("bx").isNotNull() & F.col("by").isNotNull()
    )


def crossings(edges: str, px: str, py: str) -> str:
    """SQL: number of edges crossed by the eastward ray from (px, py)."""
    return (
        f"size(filter({edges}, e -> ((e.ay > {py}) != (e.by > {py})) and "
        f"({px} < e.ax + ({py} - e.ay) * (e.bx - e.ax) / (e.by - e.ay))))"
    )


def _on_edge(edges: str, px: str, py: str) -> str:
    """SQL: true when (px, py) lies exactly on one of the edges."""
    return (
        f"exists({edges}, e -> {py} >= least(e.ay, e.by) and {py} <= greatest(e.ay, e.by) "
        f"and {px} >= least(e.ax, e.bx) and {px} <= greatest(e.ax, e.bx) "
        f"and (e.bx - e.ax) * ({py} - e.ay) - (e.by - e.ay) * ({px} - e.ax) = 0)"
    )


def zone_cells(zones: DataFrame, cell_deg: float) -> DataFrame:
    """Cells covered by each zone: (cx, cy, zones array), one row per cell."""
    eps = cell_deg * _EPS_FRACTION
    s = F.lit(cell_deg)
    edges = zone_edges(zones)
    lo_y = F.least("ay", "by")
    hi_y = F.greatest("ay", "by")
    banded = edges.withColumn(
        "cy", F.explode(F.sequence(cell_of(lo_y - eps, cell_deg), cell_of(hi_y + eps, cell_deg)))
    )
    bands = banded.groupBy("zone_id", "cy").agg(
        F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("band")
    )
    bbox = edges.groupBy("zone_id").agg(
        cell_of(F.min(F.least("ax", "bx")) - eps, cell_deg).alias("cx0"),
        cell_of(F.max(F.greatest("ax", "bx")) + eps, cell_deg).alias("cx1"),
    )
    cells = bands.join(bbox, "zone_id").withColumn("cx", F.explode(F.sequence("cx0", "cx1")))
    cells = cells.withColumns({
        "x0": F.col("cx") * s - eps,
        "x1": (F.col("cx") + 1) * s + eps,
        "y0": F.col("cy") * s - eps,
        "y1": (F.col("cy") + 1) * s + eps,
    })
    cells = cells.withColumn("edges", F.expr("filter(band, e -> greatest(e.ax, e.bx) >= x0)"))
    cells = cells.withColumn("mixed", F.expr(
        "exists(edges, e -> least(e.ax, e.bx) <= x1 and greatest(e.ax, e.bx) >= x0 "
        "and least(e.ay, e.by) <= y1 and greatest(e.ay, e.by) >= y0)"
    ))
    center_inside = F.expr(
        crossings("edges", "((x0 + x1) / 2)", "((y0 + y1) / 2)") + " % 2 = 1"
    )
    cells = cells.where(F.col("mixed") | center_inside)
    entry = F.struct(
        F.col("zone_id"),
        (~F.col("mixed")).alias("full"),
        F.when(F.col("mixed"), F.col("edges")).otherwise(F.expr(_EMPTY_EDGES)).alias("edges"),
    )
    return cells.groupBy("cx", "cy").agg(F.collect_list(entry).alias("zones"))


def outer_edges(zones: DataFrame) -> DataFrame:
    """Edges of the zones' union boundary: edges that no two zone rings share.

    Neighbouring zones share border vertices exactly, so a shared border is
    made of identical edges, in either direction.
    """
    e = zone_edges(zones)
    a = F.struct(F.col("ax").alias("x"), F.col("ay").alias("y"))
    b = F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))
    keyed = e.select(F.least(a, b).alias("p"), F.greatest(a, b).alias("q"))
    counted = keyed.groupBy("p", "q").count()
    return counted.where(F.col("count") == 1).select(
        F.col("p.x").alias("ax"), F.col("p.y").alias("ay"),
        F.col("q.x").alias("bx"), F.col("q.y").alias("by"),
    )


def outer_edge_cells(zones: DataFrame, cell_deg: float) -> DataFrame:
    """Outer boundary edges near each cell: (cx, cy, outer array)."""
    eps = cell_deg * _EPS_FRACTION
    e = outer_edges(zones)
    e = e.withColumn(
        "cx", F.explode(F.sequence(cell_of(F.least("ax", "bx") - eps, cell_deg),
                                   cell_of(F.greatest("ax", "bx") + eps, cell_deg)))
    ).withColumn(
        "cy", F.explode(F.sequence(cell_of(F.least("ay", "by") - eps, cell_deg),
                                   cell_of(F.greatest("ay", "by") + eps, cell_deg)))
    )
    return e.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("outer")
    )


def stand_cells(stands: DataFrame, cell_deg: float, radius_m: float,
                earth_radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """Cells that each stand's radius reaches: (cx, cy, stands array).

    The reach is widened by 1% and by 1 / cos(latitude) in longitude, so every
    point strictly within the radius finds the stand among its cell's candidates.
    """
    eps = cell_deg * _EPS_FRACTION
    dlat = math.degrees(radius_m / earth_radius_m) * 1.01 + eps
    lat = F.col("location.lat")
    lon = F.col("location.lon")
    dlon = F.lit(dlat) / F.cos(F.radians(F.least(F.abs(lat) + dlat, F.lit(89.0))))
    s = stands.where(F.col("location.lon").isNotNull() & F.col("location.lat").isNotNull())
    s = s.withColumn(
        "cx", F.explode(F.sequence(cell_of(lon - dlon, cell_deg), cell_of(lon + dlon, cell_deg)))
    ).withColumn(
        "cy", F.explode(F.sequence(cell_of(lat - dlat, cell_deg), cell_of(lat + dlat, cell_deg)))
    )
    return s.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("stand_id", "location")).alias("stands")
    )


@dataclass
class GridIndex:
    """A cell table plus how to join it: (cx, cy, zones, outer, stands).

    An index too large to broadcast is joined with a shuffle, in which cells
    with more than ``cell_points`` points are split over several tasks.
    """

    cells: DataFrame
    cell_deg: float
    radius_m: float
    broadcast: bool
    cell_points: int = CELL_POINTS

    def lookup(self, df: DataFrame, point: str, prefix: str) -> DataFrame:
        """Add placement columns for ``point`` to ``df``, named ``prefix`` + field.

        Columns: ``in_area`` (strictly inside the union of the indexed zones,
        null for a missing point), ``zone_id`` (lowest zone strictly containing
        the point), ``on_border`` (on an inner border, in the union but in no
        zone), ``n_in_range``, ``stand_id`` and ``stand_distance_m`` (nearest
        stand strictly within the radius, ties to the lowest id).
        """
        # most cells lie inside one zone and away from stands; nulls let their points skip the exact tests
        cells = self.cells.select(
            F.col("cx").alias("_cx"), F.col("cy").alias("_cy"),
            F.expr("array_min(transform(filter(zones, z -> z.full), z -> z.zone_id))").alias("_whole"),
            F.expr("if(exists(zones, z -> not z.full), filter(zones, z -> not z.full), null)").alias("zones"),
            "outer", F.expr("if(size(stands) > 0, stands, null)").alias("stands"),
        )
        pt = F.col(point)
        keyed = df.withColumns({
            "_pt": pt,
            "_cx": cell_of(pt["lon"], self.cell_deg),
            "_cy": cell_of(pt["lat"], self.cell_deg),
        })
        keys = ["_cx", "_cy"]
        if self.broadcast:
            j = keyed.join(F.broadcast(cells), keys, "left")
        else:
            keyed, cells = split_busy(keyed, cells, keys, self.cell_points)
            j = keyed.join(cells, [*keys, "_part"], "left").drop("_part")
        px, py = "_px", "_py"
        # only edges that reach the point's latitude can hold it or be crossed
        level = f"not (e.ay > {py} and e.by > {py}) and not (e.ay < {py} and e.by < {py})"
        j = j.withColumns({"_px": F.col("_pt.lon"), "_py": F.col("_pt.lat")}).withColumn("zones", F.expr(
            f"transform(zones, z -> struct(z.zone_id, filter(z.edges, e -> {level}) as edges))"))
        z_on_edge = _on_edge("z.edges", px, py)
        contained = f"{crossings('z.edges', px, py)} % 2 = 1 and not {z_on_edge}"
        zone_id = F.when(F.col("zones").isNull(), F.col("_whole")).otherwise(F.least("_whole", F.expr(
            f"array_min(transform(filter(zones, z -> {contained}), z -> z.zone_id))")))
        on_inner_edge = F.col("zones").isNotNull() & F.expr(
            f"exists(zones, z -> {z_on_edge}) and not {_on_edge('outer', px, py)}")
        dist = haversine_sql("_pt", "s.location")
        in_range = F.when(F.col("stands").isNotNull(), F.expr(
            f"filter(transform(stands, s -> struct({dist} as d, s.stand_id as id)), "
            f"x -> x.d < {float(self.radius_m)!r})"))
        valid = pt.isNotNull() & pt["lon"].isNotNull() & pt["lat"].isNotNull()
        # a row of its own, so that a later filter on these columns does not run the tests a second time
        j = j.select("*", F.inline(F.array(F.struct(
            zone_id.alias("_zid"), on_inner_edge.alias("_onb"), in_range.alias("_inr")))))
        best = F.array_min("_inr")
        out = j.withColumns({
            f"{prefix}zone_id": F.when(valid, F.col("_zid")),
            f"{prefix}on_border": F.when(valid, F.col("_zid").isNull() & F.col("_onb")),
            f"{prefix}in_area": F.when(valid, F.col("_zid").isNotNull() | F.col("_onb")),
            f"{prefix}n_in_range": F.when(valid & F.col("_inr").isNotNull(), F.size("_inr")).otherwise(F.lit(0)),
            f"{prefix}stand_id": F.when(valid, best["id"]),
            f"{prefix}stand_distance_m": F.when(valid, best["d"]),
        })
        return out.drop("_pt", "_px", "_py", "_cx", "_cy", "_whole", "zones", "outer", "stands",
                        "_zid", "_onb", "_inr")


def fine_side(zones: DataFrame, cell_deg: float, radius_m: float) -> float:
    """``cell_deg``, halved while the zones' bounding boxes hold few enough cells and a cell is wider than the radius."""
    edges = zone_edges(zones)
    boxes = edges.groupBy("zone_id").agg(*[
        (F.max(F.greatest(a, b)) - F.min(F.least(a, b))).alias(a) for a, b in (("ax", "bx"), ("ay", "by"))])
    area = boxes.agg(F.sum(F.col("ax") * F.col("ay"))).first()[0] or 0.0
    for _ in range(HALVINGS):
        half = cell_deg / 2
        if area / half ** 2 > FINE_CELLS or half < math.degrees(radius_m / EARTH_RADIUS_M):
            break
        cell_deg = half
    return cell_deg


def build_index(zones: DataFrame, stands: DataFrame | None, cell_deg: float,
                radius_m: float, max_broadcast_rows: int = BROADCAST_MAX_ROWS,
                base: GridIndex | None = None) -> GridIndex:
    """Build the cell table for ``zones`` (and candidate ``stands``) and cache it.

    Cells are at most ``cell_deg`` wide, and smaller where that keeps the table small.
    ``base``, an index of the same zones without stands, is reused instead of
    cutting the boundaries again. The table grows with the boundary and stand
    tables, not with trips. Its size is measured (cells plus array elements)
    before it is marked for broadcast; a larger index is joined with a shuffle.
    """
    cell_deg = fine_side(zones, cell_deg, radius_m) if base is None else base.cell_deg
    if base is not None:
        cells = base.cells.select("cx", "cy", "zones", "outer")
    else:
        cells = zone_cells(zones, cell_deg).join(
            outer_edge_cells(zones, cell_deg), ["cx", "cy"], "full_outer")
    if stands is not None:
        cells = cells.join(stand_cells(stands, cell_deg, radius_m), ["cx", "cy"], "full_outer")
    else:
        cells = cells.withColumn("stands", F.expr(_EMPTY_STANDS))
    cells = cells.select(
        "cx", "cy",
        F.coalesce("zones", F.expr(_EMPTY_ZONES)).alias("zones"),
        F.coalesce("outer", F.expr(_EMPTY_EDGES)).alias("outer"),
        F.coalesce("stands", F.expr(_EMPTY_STANDS)).alias("stands"),
    ).persist()
    size = cells.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.expr("size(outer) + size(stands) + "
                     "aggregate(zones, 0, (acc, z) -> acc + 1 + size(z.edges))")).alias("elems"),
    ).first()
    weight = (size["rows"] or 0) + (size["elems"] or 0)
    return GridIndex(cells, cell_deg, radius_m, weight <= max_broadcast_rows)
