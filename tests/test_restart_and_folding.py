"""A stopped build resumes to the uninterrupted result; batches fold like one build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.plans import incremental
from tripmart.plans.base import Warehouse
from tripmart.schemas import FACT_MEASURES
from tripmart.sources.tables import read_table

KEYS = ["time_id", "location_id"]


def differing_rows(a, b, keys):
    j = a.alias("a").join(b.alias("b"), keys, "full_outer")
    cond = None
    for c in FACT_MEASURES:
        x = ~F.col("a." + c).eqNullSafe(F.col("b." + c))
        cond = x if cond is None else (cond | x)
    return j.where(cond).count()


def test_folding_batches_equals_one_build(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    store = incremental.fold_all(spark, base, str(tmp_path / "fold"))
    trips = read_table(spark, base, "trips")
    later = read_table(spark, base, "trip_batches").drop("batch_id")
    once = Warehouse.open(spark, base).with_trips(trips.unionByName(later)).facts_by_license
    assert differing_rows(store.facts(), once, KEYS + ["license"]) == 0
    taxis = store.taxis().orderBy("taxi_id").collect()
    assert [r["taxi_id"] for r in taxis] == list(range(1, len(taxis) + 1))
