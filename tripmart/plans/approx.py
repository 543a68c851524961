"""Approximate aggregates: heavy-hitter parishes, distinct taxis, duration quantiles.

These trade exactness for bounded memory per group: the sketches merge
partial states computed next to the data, so only sketch states are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import Rules
from tripmart.functions import timecols as tc
from tripmart.plans.base import Warehouse


def count_min_estimates(values: DataFrame, col: str, candidates: DataFrame,
                        eps: float = 5e-4, delta: float = 1e-4, seed: int = 7) -> DataFrame:
    """Count-Min sketch of ``values[col]``, each counted ``n`` times, queried for every candidate value.

    The sketch is ``depth`` rows of ``width`` counters (width = e / eps, depth =
    ln 1 / delta); building it is a sum per (row, bucket), pre-aggregated before
    the shuffle, so its size is fixed by ``eps`` and ``delta``, not by the data.
    An estimate never undercounts and overcounts by at most eps x total with
    probability 1 - delta. Returns (value, estimate, total).
    """
    width = int(math.ceil(math.e / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("r")

    def bucket(c):
        return F.pmod(F.xxhash64(c, F.col("r") + F.lit(seed)), F.lit(width))

    v = values.select(F.col(col).alias("_v"), "n").select("_v", "n", rows)
    sketch = v.groupBy("r", bucket("_v").alias("bucket")).agg(F.sum("n").alias("c"))
    # every row of counters sums to the number of values
    totals = sketch.groupBy("r").agg(F.sum("c").alias("total"))
    probes = candidates.select(F.col(col).alias("_v")).distinct().select("_v", rows)
    probes = probes.withColumn("bucket", bucket("_v")).join(totals, "r")
    est = probes.join(sketch, ["r", "bucket"], "left").groupBy("_v").agg(
        F.min(F.coalesce("c", F.lit(0))).alias("estimate"), F.max("total").alias("total"))
    return est.withColumnRenamed("_v", col)


def approx_top_parishes(spark: SparkSession, base_dir: str, support: float = 0.015,
                        rules: Rules = Rules()) -> DataFrame:
    """Parish names holding at least ``support`` of all trip ends, with sketch counts.

    Candidates are the parish names of the location dimension (every name an
    end can take). With eps = 5e-4 a name is listed only if its true share is
    at least ``support`` - eps, and every name above ``support`` is listed.
    """
    wh = Warehouse.open(spark, base_dir, rules)
    names = wh.dim_location.select("location_id", "parish")
    ends = (wh.stored_sums.select("location_id", (F.col("n_services_initial") + F.col("n_services_final")).alias("n"))
            .join(names, "location_id").select("parish", "n"))
    est = count_min_estimates(ends, "parish", wh.dim_location.select("parish"))
    return est.where(F.col("estimate") >= F.lit(support) * F.col("total")).select(
        "parish", F.col("estimate").cast("double").alias("n_services_est"))


def approx_distinct_taxis_by_hour(spark: SparkSession, base_dir: str, lg_k: int = 14,
                                  rules: Rules = Rules()) -> DataFrame:
    """HyperLogLog estimate (2**lg_k registers) of distinct taxis picking up in each pickup hour."""
    clean = Warehouse.open(spark, base_dir, rules).clean
    return clean.groupBy(tc.hour_ts("pickup_local_s").alias("hour_ts")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("license", F.lit(lg_k))).cast("double").alias("approx_taxis"))


def approx_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000,
                              rules: Rules = Rules()) -> DataFrame:
    """Median, 90th and 99th percentile durations by pickup hour within a 1/accuracy rank error."""
    clean = Warehouse.open(spark, base_dir, rules).clean
    q = clean.groupBy(tc.hour_of_day("pickup_local_s").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("n_trips"),
        F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("hour", "n_trips", *[F.col("q")[i].cast("double").alias(n)
                                        for i, n in enumerate(("p50", "p90", "p99"))])
