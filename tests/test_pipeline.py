"""Laws of the batch build over the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.plans import cleaning, dimensions, facts, reports
from tripmart.schemas import FACT_MEASURES


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_kept_and_rejected_partition_the_trips(spark, odd):
    trips = spark.read.parquet(os.path.join(odd, "trips.parquet")).select("trip_id").distinct()
    kept = cleaning.clean_trips(spark, odd).select("trip_id")
    rejected = cleaning.trip_rejects(spark, odd)
    assert kept.count() == kept.distinct().count()
    assert rejected.select("trip_id").distinct().count() == rejected.count()
    assert kept.join(rejected, "trip_id").count() == 0
    assert kept.count() + rejected.count() == trips.count()
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_field", "outside", "too_short", "too_slow", "out_of_range"}


def test_facts_sum_back_to_kept_trips(spark, odd):
    kept = cleaning.clean_trips(spark, odd)
    n, dur = kept.agg(F.count(F.lit(1)), F.sum("duration")).first()
    f = facts.facts(spark, odd)
    sums = f.agg(*[F.sum(c).alias(c) for c in FACT_MEASURES]).first()
    assert sums["n_services_initial"] == n == sums["n_services_final"]
    assert sums["sum_duration_initial"] == dur == sums["sum_duration_final"]
    keys = ["time_id", "location_id", "taxi_id"]
    assert f.groupBy(*keys).count().where("count > 1").count() == 0


def test_taxi_keys_follow_license_order(spark, odd):
    taxis = dimensions.dim_taxi(spark, odd).orderBy("taxi_id").collect()
    licenses = sorted(r["license"] for r in
                      cleaning.clean_trips(spark, odd).select("license").distinct().collect())
    assert [r["taxi_id"] for r in taxis] == list(range(1, len(taxis) + 1))
    assert [r["license"] for r in taxis] == licenses


def test_hour_report_counts_every_kept_trip(spark, odd):
    by_hour = reports.trips_by_hour(spark, odd).collect()
    assert sum(r["n_services"] for r in by_hour) == cleaning.clean_trips(spark, odd).count()
    assert all(0 <= r["hour"] <= 23 for r in by_hour)
