"""Streaming outputs equal the batch results over the same trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripmart.plans import cleaning, taxis
from tripmart.streaming import feeds


def test_stream_quarantine_matches_cleaning(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    q = feeds.stream_trip_quarantine(spark, base, str(tmp_path / "q"))
    batch = cleaning.clean_trips(spark, base).select("trip_id", F.lit(None).cast("string").alias("reason")) \
        .unionByName(cleaning.trip_rejects(spark, base))
    assert q.count() == batch.count()
    assert q.exceptAll(batch).count() == 0


def test_stream_taxi_daily_matches_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    s = feeds.stream_taxi_daily(spark, base, str(tmp_path / "t"))
    b = taxis.taxi_daily_activity(spark, base).select("license", "day", "n_trips", "busy_seconds")
    assert s.subtract(b).count() == 0 and b.subtract(s).count() == 0


def test_stream_resumes_after_a_restart(spark, data_root, tmp_path):
    import pyarrow.parquet as pq

    from tripmart.plans.base import Warehouse

    base = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(base, "trips.parquet"))
    n = table.num_rows
    chunks = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    # re-sent copies of early trips, made up for the test, arriving after the restart
    resent = table.slice(0, min(20, n))
    src = tmp_path / "arriving"
    src.mkdir()
    out = str(tmp_path / "out")
    wh = Warehouse.open(spark, base)
    outputs = {"kept": feeds.kept_output, "quarantine": feeds.quarantine_output}
    for i in (0, 1):
        pq.write_table(chunks[i], src / f"part-{i}.parquet")
    feeds.run_trip_stream(wh, str(src), out, outputs, max_files_per_trigger=1)
    pq.write_table(chunks[2], src / "part-2.parquet")
    pq.write_table(resent, src / "part-3.parquet")
    feeds.run_trip_stream(wh, str(src), out, outputs, max_files_per_trigger=1)
    kept = feeds.read_output(spark, out, "kept", "trip_id bigint").select(
        "trip_id", F.lit(None).cast("string").alias("reason"))
    rejected = feeds.read_output(spark, out, "quarantine", "trip_id bigint, reason string")
    got = kept.unionByName(rejected)
    want = cleaning.clean_trips(spark, base).select(
        "trip_id", F.lit(None).cast("string").alias("reason")).unionByName(
        cleaning.trip_rejects(spark, base))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
