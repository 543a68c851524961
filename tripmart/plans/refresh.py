"""Bring a stored warehouse up to date with later trip batches, in place.

A batch changes several stored tables: the facts of the months it touches, the
taxi dimension and the rejected trips. Each is written to a new folder first;
one published list of folders then replaces the old one, together with the
batch's line in the refresh log and the ids of its trips. So readers see a
batch whole or not at all, a run stopped anywhere is simply started again, and
no batch is applied twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.operators.keys import assign_keys
from tripmart.plans.base import Warehouse
from tripmart.plans.incremental import first_deliveries, without_seen
from tripmart.plans.storage import (FACT_KEYS, FACT_SCHEMA, current_parts, month_of_time_id, publish, read_warehouse,
                                    write_warehouse)
from tripmart.schemas import FACT_MEASURES
from tripmart.session import broadcast_if_small, materialize, new_attempt, read_parquet_folders, scratch_path
from tripmart.sources.tables import read_table

# Stored besides the warehouse's own tables, one folder for each batch.
LOG, SEEN = "refresh_log", "batch_trip_ids"
LOG_SCHEMA = ("batch_id bigint, n_rows bigint, n_repeats bigint, n_rejected bigint, n_kept bigint, "
              "new_taxis bigint, facts_added bigint, facts_changed bigint")


def _folders(parts: list[tuple[str, str, str]], table: str) -> list[str]:
    return [path for name, _, path in parts if name == table]


def refresh(wh: Warehouse, out_dir: str, batches: DataFrame) -> DataFrame:
    """Apply every batch of ``batches`` that the warehouse in ``out_dir`` lacks; returns the refresh log.

    ``wh`` holds the trips that the warehouse was built from; without a stored
    warehouse it is built first. Batches are applied in ascending batch_id. A
    trip counts where its id comes first, in the warehouse's own trips or the
    earliest batch; later rows with that id are repeats, also if they differ.
    """
    spark = wh.spark
    if not current_parts(spark, out_dir):
        write_warehouse(wh, out_dir)
    parts = current_parts(spark, out_dir)
    applied = [int(part) for name, part, _ in parts if name == LOG]
    waiting = batches.where(F.col("batch_id").isNotNull() & ~F.col("batch_id").isin(applied))
    sizes = {r["batch_id"]: r["count"] for r in waiting.groupBy("batch_id").count().collect()}
    if sizes:
        seen = wh.raw_trips.select("trip_id")
        if applied:
            seen = seen.unionByName(read_parquet_folders(spark, _folders(parts, SEEN), "trip_id bigint"))
        fresh = wh.with_trips(waiting)
        # the stored location keys stay as they are
        fresh.__dict__.update(trips=materialize(without_seen(first_deliveries(waiting), seen)),
                              dim_location=read_warehouse(spark, out_dir)["dim_location"])
        placed = materialize(fresh.located)
        for batch_id in sorted(sizes):
            _apply(fresh, out_dir, batch_id, sizes[batch_id], placed.where(F.col("batch_id") == batch_id).drop("batch_id"))
    return read_parquet_folders(spark, _folders(current_parts(spark, out_dir), LOG), LOG_SCHEMA)


def _apply(wh: Warehouse, out_dir: str, batch_id: int, n_rows: int, placed: DataFrame) -> None:
    """Write what one batch changes, then publish all of it at once."""
    spark, parts = wh.spark, current_parts(wh.spark, out_dir)
    folder = new_attempt(os.path.join(out_dir, "batches", f"batch={batch_id}"))
    added = {name: os.path.join(folder, name) for name in ("dim_taxi", "trip_rejects", "facts", SEEN, LOG)}
    kept, rejected = placed.where("reason IS NULL"), placed.where("reason IS NOT NULL")
    placed.select("trip_id").write.parquet(added[SEEN])
    rejected.select("trip_id", "reason").write.parquet(added["trip_rejects"])

    taxis = read_parquet_folders(spark, _folders(parts, "dim_taxi"))
    unknown = kept.select("license").distinct().join(taxis, "license", "left_anti")
    last = taxis.agg(F.max("taxi_id")).first()[0] or 0
    assign_keys(unknown, ["license"], "taxi_id", start=last + 1).select("taxi_id", "license").write.parquet(added["dim_taxi"])
    new_taxis = spark.read.parquet(added["dim_taxi"])
    taxis = broadcast_if_small(taxis.unionByName(new_taxis))

    delta = materialize(wh.facts_by_license_of(wh.endpoints_of(kept)).join(taxis, "license")
                        .select(*FACT_KEYS, *FACT_MEASURES, month_of_time_id(wh.rules).alias("pickup_month")))
    months = {r["pickup_month"] for r in delta.select("pickup_month").distinct().collect()}
    stored = [(name, part, path) for name, part, path in parts if name == "facts" and part in months]
    old = read_parquet_folders(spark, [path for *_, path in stored], FACT_SCHEMA)
    changed = old.join(broadcast_if_small(delta.select(*FACT_KEYS)), FACT_KEYS, "left_semi").count()
    merged = old.withColumn("pickup_month", month_of_time_id(wh.rules)).unionByName(delta)
    if months:
        (merged.groupBy(*FACT_KEYS, "pickup_month").agg(*[F.sum(c).cast("long").alias(c) for c in FACT_MEASURES])
         .write.partitionBy("pickup_month").parquet(added["facts"]))

    n_kept, n_rejected = kept.count(), rejected.count()
    line = (batch_id, n_rows, n_rows - n_kept - n_rejected, n_rejected, n_kept, new_taxis.count(),
            delta.count() - changed, changed)
    spark.createDataFrame([line], LOG_SCHEMA).coalesce(1).write.parquet(added[LOG])
    publish(spark, out_dir, [p for p in parts if p not in stored]
            + [("facts", m, os.path.join(added["facts"], f"pickup_month={m}")) for m in sorted(months)]
            + [(name, str(batch_id), added[name]) for name in added if name != "facts"])


def warehouse_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      rules: Rules = Rules()) -> DataFrame:
    """Apply the waiting trip batches to the stored warehouse; what each batch changed."""
    return refresh(Warehouse.open(spark, base_dir, rules), out_dir or scratch_path(spark, "warehouse"),
                   read_table(spark, base_dir, "trip_batches"))
