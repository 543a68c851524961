"""Folding later trip batches into stored facts.

The stored state under one folder, where every write goes to a new
``attempt=<id>`` folder and nothing stored is ever removed or replaced:

* ``facts/v=<batch>/attempt=<id>/pickup_month=<m>``: fact rows keyed by
  license; a batch writes new versions of only the months it touches.
* ``manifest/v=<fold>/attempt=<id>``, numbered in the order of folding: the folder holding each month's facts,
  and which batches are applied. The newest committed manifest is the current
  state, so a batch takes effect only when its manifest is committed.
* ``ledger/batch=<b>/attempt=<id>``: trip ids each applied batch brought. A
  re-sent trip is found there whatever its other values are.
* ``dim_taxi/first_batch=<b>/attempt=<id>``: taxi keys of licenses first seen
  in batch b.

Replaying an applied batch is skipped, and a batch cut off before its
manifest is redone from its committed steps, so a rerun never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.functions import timecols as tc
from tripmart.operators.keys import assign_keys
from tripmart.plans.base import Warehouse
from tripmart.schemas import FACT_MEASURES
from tripmart.session import (broadcast_if_small, committed_attempt, list_dirs, materialize, new_attempt,
                              read_parquet_folders, scratch_path)
from tripmart.sources.tables import read_table

FACT_KEYS_BY_LICENSE = ["time_id", "location_id", "license"]


def first_deliveries(batches: DataFrame) -> DataFrame:
    """Each trip_id once, from the earliest batch that carries it."""
    w = Window.partitionBy("trip_id")
    first = batches.withColumn("_first", F.min("batch_id").over(w))
    return first.where(F.col("batch_id") == F.col("_first")).drop("_first").dropDuplicates(["trip_id"])


def batch_months_touched(spark: SparkSession, base_dir: str, rules: Rules = Rules()) -> DataFrame:
    """Per batch, the pickup months of its new kept trips and how many there are."""
    batches = read_table(spark, base_dir, "trip_batches")
    wh = Warehouse.open(spark, base_dir, rules).with_trips(first_deliveries(batches))
    kept = wh.clean
    return kept.groupBy("batch_id", tc.month_start("pickup_local_s").alias("month_start")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"))


def without_seen(trips: DataFrame, seen: DataFrame) -> DataFrame:
    """``trips`` whose trip_id is not in ``seen``; of the long list, only ids that ``trips`` has too are shuffled."""
    again = seen.select("trip_id").join(broadcast_if_small(trips.select("trip_id")), "trip_id", "left_semi")
    return trips.join(again, "trip_id", "left_anti")


def _month(col_s: str):
    return F.date_format(tc.month_start(col_s), "yyyy-MM")


class FactStore:
    """Facts by license, folded batch by batch under ``root``."""

    def __init__(self, wh: Warehouse, root: str):
        self.wh = wh
        self.spark = wh.spark
        self.root = root

    def _path(self, *parts) -> str:
        return os.path.join(self.root, *[str(p) for p in parts])

    def manifest(self) -> DataFrame | None:
        """Current manifest rows (pickup_month, version, path, applied), or None before the first fold."""
        done = self._newest_manifest()[1]
        return None if done is None else self.spark.read.parquet(done)

    def _newest_manifest(self) -> tuple[int, str | None]:
        """Number and folder of the last committed fold, or (-1, None)."""
        for number in sorted((int(n[2:]) for n in list_dirs(self.spark, self._path("manifest"), "v=")), reverse=True):
            done = committed_attempt(self.spark, self._path("manifest", f"v={number}"))
            if done:
                return number, done
        return -1, None

    def applied(self) -> set[int]:
        m = self.manifest()
        if m is None:
            return set()
        return {r["batch"] for r in m.select(F.explode("applied").alias("batch")).distinct().collect()}

    def facts(self) -> DataFrame:
        """The current facts: for every month, the folder the manifest names."""
        schema = "time_id bigint, location_id bigint, license bigint, " + ", ".join(
            f"{c} bigint" for c in FACT_MEASURES)
        m = self.manifest()
        paths = [] if m is None else [r["path"] for r in m.collect()]
        return read_parquet_folders(self.spark, paths, schema)

    def taxis(self) -> DataFrame | None:
        """Taxi keys with the batch that first brought each license, or None before any."""
        parts = []
        for name in list_dirs(self.spark, self._path("dim_taxi"), "first_batch="):
            done = committed_attempt(self.spark, self._path("dim_taxi", name))
            if done:
                parts.append(self.spark.read.parquet(done).withColumn(
                    "first_batch", F.lit(int(name.split("=")[1])).cast("long")))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _step(self, step_dir: str, write) -> str:
        """Output of a step: its committed attempt, or a new one written now."""
        done = committed_attempt(self.spark, step_dir)
        if done:
            return done
        path = new_attempt(step_dir)
        write(path)
        return path

    def fold(self, batch_id: int, trips: DataFrame) -> None:
        """Add one batch of trip rows; months it touches get a new version."""
        applied = self.applied()
        if batch_id in applied:
            return
        wh = self.wh.with_trips(trips)
        one = wh.trips
        old = self.manifest()
        seen = [p for p in (committed_attempt(self.spark, self._path("ledger", f"batch={b}"))
                            for b in sorted(applied)) if p]
        if seen:
            one = without_seen(one, read_parquet_folders(self.spark, seen, "trip_id bigint"))
        one = materialize(one)
        wh.__dict__["trips"] = one
        kept = wh.clean.withColumn("pickup_month", _month("pickup_local_s"))
        kept = kept.persist()

        # taxi keys for licenses first seen in this batch
        def write_taxis(path):
            new_lic = kept.select("license").distinct()
            taxis = self.taxis()
            start = 1
            if taxis is not None:
                start = (taxis.agg(F.max("taxi_id")).first()[0] or 0) + 1
                new_lic = new_lic.join(taxis.select("license"), "license", "left_anti")
            assign_keys(new_lic, ["license"], "taxi_id", start=start).select(
                "taxi_id", "license").write.parquet(path)

        self._step(self._path("dim_taxi", f"first_batch={batch_id}"), write_taxis)
        # new versions of the touched months
        delta = wh.facts_by_license_of(wh.endpoints_of(kept.drop("pickup_month"))).withColumn(
            "pickup_month", _month(F.lit(tc.wall_epoch(wh.rules.span_start))
                                   + (F.col("time_id") - 1) * 3600))
        months = [r["pickup_month"] for r in kept.select("pickup_month").distinct().collect()]
        old_rows = [] if old is None else old.collect()
        olds = [r for r in old_rows if r["pickup_month"] in months]
        if olds:
            prev = read_parquet_folders(self.spark, [r["path"] for r in olds])
            # the month follows from the time key, as on the delta side
            prev = prev.withColumn("pickup_month", _month(
                F.lit(tc.wall_epoch(wh.rules.span_start)) + (F.col("time_id") - 1) * 3600))
            delta = delta.unionByName(prev)
        merged = delta.groupBy(*FACT_KEYS_BY_LICENSE, "pickup_month").agg(
            *[F.sum(c).cast("long").alias(c) for c in FACT_MEASURES])
        rows = [(r["pickup_month"], r["version"], r["path"])
                for r in old_rows if r["pickup_month"] not in months]
        if months:
            facts_path = new_attempt(self._path("facts", f"v={batch_id}"))
            merged.write.partitionBy("pickup_month").parquet(facts_path)
            rows += [(m, batch_id, f"{facts_path}/pickup_month={m}") for m in months]
        self._step(self._path("ledger", f"batch={batch_id}"),
                   lambda path: one.select("trip_id").write.parquet(path))
        # publish the new manifest last: until then the old state stays current
        done = sorted(applied | {batch_id})
        self.spark.createDataFrame(
            [(m, v, path, done) for m, v, path in rows],
            "pickup_month string, version bigint, path string, applied array<bigint>",
        ).coalesce(1).write.parquet(new_attempt(
            self._path("manifest", f"v={self._newest_manifest()[0] + 1}")))
        kept.unpersist()


def fold_all(spark: SparkSession, base_dir: str, out_dir: str, rules: Rules = Rules()) -> FactStore:
    """Facts of ``trips`` as batch 0, then every ``trip_batches`` batch in batch_id order."""
    wh = Warehouse.open(spark, base_dir, rules)
    store = FactStore(wh, out_dir)
    store.fold(0, wh.raw_trips)
    batches = read_table(spark, base_dir, "trip_batches")
    ids = [r["batch_id"] for r in batches.select("batch_id").distinct().orderBy("batch_id").collect()
           if r["batch_id"] is not None]
    for b in ids:
        store.fold(b, batches.where(F.col("batch_id") == b).drop("batch_id"))
    return store


def facts_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      rules: Rules = Rules()) -> DataFrame:
    """Facts by license after folding every later batch into the facts of ``trips``."""
    store = fold_all(spark, base_dir, out_dir or scratch_path(spark, "fold"), rules)
    return store.facts()


def dim_taxi_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         rules: Rules = Rules()) -> DataFrame:
    """Taxi keys extended batch by batch: existing keys kept, new taxis appended."""
    store = fold_all(spark, base_dir, out_dir or scratch_path(spark, "fold"), rules)
    taxis = store.taxis()
    if taxis is None:
        return spark.createDataFrame([], "taxi_id bigint, license bigint, first_batch bigint")
    return taxis.select("taxi_id", "license", F.col("first_batch").cast("long"))
