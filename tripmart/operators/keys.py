"""Surrogate keys numbered in a natural-key order, without a single-task window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the natural key and sorted within partitions, each
partition's size is counted (one small row per partition reaches the driver),
and a row's key is its partition's offset plus its position in the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import materialize


def assign_keys(df: DataFrame, order_cols: list[str], key: str, start: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering the rows of ``df`` from ``start`` in ``order_cols`` order.

    ``order_cols`` should be unique per row so the numbering is repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # the position inside a partition is the low 33 bits of the monotonic id
    ranged = ranged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    ranged = materialize(ranged)
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], start
    for part, cnt in counts:
        offsets.append((part, running))
        running += cnt
    schema = "_part int, _offset long"
    off = spark.createDataFrame(offsets, schema) if offsets else spark.createDataFrame([], schema)
    out = ranged.join(F.broadcast(off), "_part").withColumn(key, F.col("_offset") + F.col("_pos"))
    return out.drop("_part", "_pos", "_offset")
