"""Typed loaders over the odd tables: names, locations and reprojected shapes."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tripmart.sources import ingest
from tripmart.sources.tables import read_table


def test_stands_keep_names_and_flag_locations(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = pd.read_parquet(os.path.join(base, "stands.parquet"))
    got = ingest.typed_stands(read_table(spark, base, "stands")).toPandas()
    assert sorted(got.name) == sorted(raw.name)
    for _, r in got.iterrows():
        loc = r["location"]
        want = loc is not None and loc["lon"] is not None and loc["lat"] is not None
        assert r["has_location"] == want


def test_trips_load_one_row_per_trip(spark, data_root):
    base = os.path.join(data_root, "odd")
    t = ingest.typed_trips(read_table(spark, base, "trips"))
    n_ids = read_table(spark, base, "trips").select("trip_id").distinct().count()
    assert t.count() == n_ids == t.select("trip_id").distinct().count()
    bad = t.where(F.col("valid") & (F.col("license").isNull() | F.col("initial_point.lon").isNull()))
    assert bad.count() == 0


def test_shapes_decode_latin1_and_land_in_the_north(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = pd.read_parquet(os.path.join(base, "parish_shapes.parquet"))
    got = ingest.decoded_shapes(read_table(spark, base, "parish_shapes")).toPandas()
    names = {r.shape_id: r.freguesia.decode("latin-1") for r in raw.itertuples()}
    assert {r.shape_id: r.parish for r in got.itertuples()} == names
    for geom in got.geom:
        for poly in geom:
            for ring in poly:
                for v in ring:
                    assert 40.0 < v["lat"] < 42.5 and -9.5 < v["lon"] < -6.0
