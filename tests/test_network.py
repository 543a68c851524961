"""Bordering-zone components and flow rank against brute force.

Zones and edges here are made up for the test.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripmart.plans.network import flow_rank, zone_components

GEOM = "array<array<array<struct<lon:double,lat:double>>>>"


def ring(*pts):
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


def sq(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


ZONES = [
    (7, [[sq(0, 0, 1, 1)]]),
    (3, [[sq(1, 0, 2, 1)]]),             # shares the segment x=1 with 7
    (9, [[ring((2, 1), (3, 1), (3, 2), (2, 2), (2, 1))]]),  # touches 3 at one point only
    (4, [[sq(3, 2, 4, 3)]]),             # touches 9 at a point only
    (5, [[sq(3, 1, 4, 2)]]),             # shares x=3 with 9 and y=2 with 4
    (8, [[sq(10, 10, 11, 11)], [sq(0, 1, 1, 2)]]),  # second polygon borders 7 on y=1
    (6, [[ring((1, 0), (2, 0), (2, 1), (1, 1), (1, 0))]]),  # same square as 3, reversed start
    (2, [[sq(20, 20, 21, 21)]]),         # alone
]


def brute_components():
    segs = {}
    for zid, geom in ZONES:
        for poly in geom:
            for r in poly:
                for a, b in zip(r, r[1:]):
                    k = tuple(sorted([(a["lon"], a["lat"]), (b["lon"], b["lat"])]))
                    segs.setdefault(k, set()).add(zid)
    parent = {z: z for z, _ in ZONES}

    def find(z):
        while parent[z] != z:
            z = parent[z]
        return z

    for zs in segs.values():
        zs = sorted(zs)
        for z in zs[1:]:
            a, b = find(zs[0]), find(z)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for z, _ in ZONES:
        groups.setdefault(find(z), []).append(z)
    return {z: min(g) for g in groups.values() for z in g}


def test_components_match_union_find(spark):
    df = spark.createDataFrame([(z, g) for z, g in ZONES], f"zone_id bigint, geom {GEOM}")
    got = {r["zone_id"]: r["component_id"] for r in zone_components(df).collect()}
    assert got == brute_components()


def test_flow_rank_matches_the_eigenvector(spark):
    edges = [("a", "b", 3.0), ("b", "a", 1.0), ("b", "c", 1.0), ("c", "c", 2.0),
             ("c", "a", 1.0), ("a", "d", 1.0), ("e", "a", 5.0)]  # d has no out-edges
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r["node"]: r["rank"] for r in flow_rank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    W = np.zeros((n, n))
    for s, d, w in edges:
        W[ix[s], ix[d]] += w
    P = np.array([W[i] / W[i].sum() if W[i].sum() > 0 else np.full(n, 1.0 / n) for i in range(n)])
    G = 0.85 * P + 0.15 / n
    vals, vecs = np.linalg.eig(G.T)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    assert abs(sum(got.values()) - 1.0) < 1e-12
    for node in nodes:
        assert abs(got[node] - v[ix[node]]) < 1e-9
