"""Graph views of the district: bordering parishes and the trip flow network.

Both graphs are built from data with DataFrame joins and aggregations, and
iterated as DataFrames whose lineage is cut by checkpoints:

* ``zone_components`` groups zone rows that share a boundary segment into
  connected regions, by min-label propagation with pointer jumping;
* ``flow_rank`` ranks the parishes of the origin-destination matrix by the
  stationary distribution of a damped random walk (power iteration).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.plans.activity import od_counts
from tripmart.plans.base import Warehouse
from tripmart.session import materialize
from tripmart.sources.tables import read_table

DAMPING = 0.85


def shared_segments(zones: DataFrame) -> DataFrame:
    """Adjacency edges (src, dst) between zone rows sharing a boundary segment.

    Each segment is keyed by its two end vertices in either order. The rows
    sharing one segment are linked to the smallest of them (a star, not every
    pair), which keeps the same connected components.
    """
    rings = zones.select("zone_id", F.explode(F.flatten("geom")).alias("ring"))
    segs = rings.select("zone_id", F.explode(F.expr(
        "transform(sequence(0, size(ring) - 2), i -> struct(ring[i] as a, ring[i + 1] as b))"
    )).alias("s")).where(~(F.col("s.a") == F.col("s.b")))
    keyed = segs.select("zone_id", F.least("s.a", "s.b").alias("p"), F.greatest("s.a", "s.b").alias("q"))
    groups = keyed.groupBy("p", "q").agg(F.collect_set("zone_id").alias("zs")).where(F.size("zs") > 1)
    star = groups.select(F.array_min("zs").alias("hub"), F.explode("zs").alias("z")).where(
        F.col("hub") != F.col("z")).distinct()
    return star.select(F.col("hub").alias("src"), F.col("z").alias("dst")).unionByName(
        star.select(F.col("z").alias("src"), F.col("hub").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """component_id (smallest node id) per node, for ``nodes(id)`` and ``edges(src, dst)``.

    Each round a node takes the smallest label among itself, its neighbours and
    the node its label names (pointer jumping), so long chains collapse quickly.
    Labels only decrease, and the loop stops when a round changes none.
    """
    labels = materialize(nodes.select("id", F.col("id").alias("label")))
    for _ in range(max_rounds):
        from_nb = edges.join(labels.withColumnRenamed("id", "src"), "src").groupBy(
            F.col("dst").alias("id")).agg(F.min("label").alias("nb"))
        hop = labels.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        new = labels.join(from_nb, "id", "left").join(hop, "label", "left").select(
            "id", F.least("label", F.coalesce("nb", "label"), F.coalesce("jump", "label")).alias("label"))
        new = materialize(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select("id", F.col("label").alias("component_id"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def zone_components(zones: DataFrame) -> DataFrame:
    """zone_id and component_id (smallest zone_id of its bordering region) per zone row."""
    nodes = zones.select(F.col("zone_id").alias("id"))
    cc = connected_components(nodes, shared_segments(zones))
    return cc.select(F.col("id").alias("zone_id"), "component_id")


def zone_adjacency_components(spark: SparkSession, base_dir: str,
                              rules: Rules = Rules()) -> DataFrame:
    """Regions of the district's zone rows that touch along a shared border segment."""
    zones = read_table(spark, base_dir, "zones").where(F.col("district") == F.lit(rules.district))
    return zone_components(zones)


def flow_rank(od: DataFrame, damping: float = DAMPING, tolerance: float = 1e-11,
              checkpoint_every: int = 5) -> DataFrame:
    """Stationary distribution of a damped walk over weighted directed edges.

    ``od`` has columns (src, dst, w). With probability ``damping`` the walk
    follows an out-edge in proportion to its weight, otherwise (and always
    from a node without out-edges) it jumps to a uniformly chosen node. The
    iteration r <- (1 - d)/N + d * P'r, with P' the walk's matrix with empty
    rows for nodes without out-edges, converges at rate d; r normalised to sum
    1 is that distribution. The number of rounds follows from ``damping`` and
    ``tolerance``. A checkpoint every few rounds keeps each job's plan shallow.
    """
    nodes = od.select(F.col("src").alias("node")).union(od.select(F.col("dst").alias("node"))).distinct()
    nodes = materialize(nodes)
    n = nodes.count()
    out_w = od.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = materialize(od.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    base = (1.0 - damping) / n
    r = nodes.select("node", F.lit(1.0 / n).alias("r"))
    rounds = math.ceil(math.log(tolerance) / math.log(damping)) if damping > 0 else 1
    for i in range(rounds):
        inflow = edges.join(r.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("r")).alias("inflow"))
        r = nodes.join(inflow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("r"))
        if (i + 1) % checkpoint_every == 0:
            r = materialize(r)
    total = r.agg(F.sum("r")).first()[0]
    return r.select("node", (F.col("r") / F.lit(total)).alias("rank"))


def parish_flow_rank(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Parishes (the outside area too) ranked by importance in the flow of kept trips."""
    # the walk reads the counts many times; the trips are placed for them only once
    od = materialize(od_counts(Warehouse.open(spark, base_dir, rules)))
    edges = od.select(
        F.struct(F.col("origin_municipality").alias("municipality"),
                 F.col("origin_parish").alias("parish")).alias("src"),
        F.struct(F.col("dest_municipality").alias("municipality"),
                 F.col("dest_parish").alias("parish")).alias("dst"),
        F.col("n_trips").cast("double").alias("w"),
    )
    ranks = flow_rank(edges)
    return ranks.select("node.municipality", "node.parish", "rank")
