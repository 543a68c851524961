"""The fact table and its two halves.

Grain: pickup hour x location x taxi. Both ends of a trip are filed under the
trip's pickup hour; each side carries the whole trip's duration and whole
metres, and the side a trip does not touch is 0.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.plans.base import Warehouse


def facts(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Pickups and drop-offs with durations and distances per pickup hour, location and taxi."""
    return Warehouse.open(spark, base_dir, rules).facts


def pickup_facts(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """The pickup half of the facts: rows with at least one pickup."""
    f = Warehouse.open(spark, base_dir, rules).facts
    return f.where(F.col("n_services_initial") > 0).select(
        "time_id", "location_id", "taxi_id",
        "n_services_initial", "sum_duration_initial", "sum_distance_initial",
    )


def dropoff_facts(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """The drop-off half of the facts (still filed under the pickup hour)."""
    f = Warehouse.open(spark, base_dir, rules).facts
    return f.where(F.col("n_services_final") > 0).select(
        "time_id", "location_id", "taxi_id",
        "n_services_final", "sum_duration_final", "sum_distance_final",
    )


def facts_local(spark: SparkSession, base_dir: str, tz: str = "Europe/Lisbon",
                rules: Rules = Rules()) -> DataFrame:
    """Facts whose pickup hours (and time span) are wall-clock hours in ``tz``.

    The time-span rule, the time key and the taxi dimension all follow the
    local hour; the placement index is shared with the UTC build.
    """
    base = Warehouse.open(spark, base_dir, rules)
    local = base.with_trips(base.raw_trips, replace(rules, tz=tz))
    return local.facts


def facts_lisbon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with pickup hours in Porto's local time (Europe/Lisbon, with daylight saving)."""
    return facts_local(spark, base_dir, "Europe/Lisbon")
