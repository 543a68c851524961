"""Changed inputs, batches out of order, and loops that must end at a result or an error."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.plans import base as warehouse
from tripmart.plans import reports
from tripmart.plans.activity import od_hourly_profile, od_parish_matrix, stand_demand_gap, stand_pickups
from tripmart.plans.approx import approx_distinct_taxis_by_hour
from tripmart.plans.base import Warehouse
from tripmart.plans.incremental import FactStore
from tripmart.sources.tables import read_table
from tripmart.functions import timecols as tc


def test_new_trip_files_are_seen_in_the_same_session(spark, data_root, tmp_path):
    base = tmp_path / "in"
    base.mkdir()
    for name in ("stands", "zones"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), base)
    trips = read_table(spark, os.path.join(data_root, "sf0.001"), "trips")
    trips.filter("trip_id % 2 = 0").write.parquet(str(base / "trips.parquet"))
    before = reports.trips_by_hour(spark, str(base)).agg(F.sum("n_services")).first()[0]
    trips.filter("trip_id % 2 = 1").write.mode("append").parquet(str(base / "trips.parquet"))
    after = reports.trips_by_hour(spark, str(base)).agg(F.sum("n_services")).first()[0]
    whole = reports.trips_by_hour(spark, os.path.join(data_root, "sf0.001")).agg(F.sum("n_services")).first()[0]
    assert before < after == whole


def test_a_second_report_places_no_trip(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    first = reports.trips_by_hour(spark, base).collect()
    monkeypatch.setattr(warehouse, "_OPEN", {})  # as in a new process

    def locate_trips(*args):
        raise AssertionError("trips are placed again")

    monkeypatch.setattr(Warehouse, "locate_trips", locate_trips)
    assert reports.trips_by_hour(spark, base).collect() == first
    assert reports.top_parishes(spark, base).count() == 5 and reports.trips_by_weekday(spark, base).count() == 7


def test_a_late_batch_is_not_lost(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    batches = read_table(spark, base, "trip_batches")
    totals = []
    for order in ((102, 103), (103, 102)):
        store = FactStore(Warehouse.open(spark, base), str(tmp_path / str(order[0])))
        for b in order:
            store.fold(b, batches.filter(F.col("batch_id") == b).drop("batch_id"))
        assert store.applied() == {102, 103}
        totals.append(store.facts().agg(F.sum("n_services_initial"), F.sum("sum_distance_final")).first())
    assert totals[0] == totals[1]


def test_distinct_taxis_are_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = Warehouse.open(spark, base, Rules()).clean.groupBy(
        tc.hour_ts("pickup_local_s").alias("hour_ts")).agg(F.countDistinct("license").alias("n"))
    both = approx_distinct_taxis_by_hour(spark, base).join(exact, "hour_ts")
    assert both.filter("abs(approx_taxis - n) > 0.05 * n").count() == 0


def test_hourly_profiles_add_up_to_the_totals(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    pair = ["origin_municipality", "origin_parish", "dest_municipality", "dest_parish"]
    hourly = od_hourly_profile(spark, base)
    summed = hourly.groupBy(*pair).agg(F.sum("n_trips").alias("n_trips"))
    assert summed.exceptAll(od_parish_matrix(spark, base).select(*pair, "n_trips")).isEmpty()
    assert hourly.agg(F.sum("n_trips") - F.sum("n_reverse")).first()[0] >= 0
    gap = stand_demand_gap(spark, base).groupBy("stand_id").agg(
        F.sum("n_pickups").alias("n_pickups"), F.sum("n_dropoffs").alias("n_dropoffs"))
    assert gap.exceptAll(stand_pickups(spark, base).select("stand_id", "n_pickups", "n_dropoffs")).isEmpty()
