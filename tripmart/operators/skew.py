"""Split the busy groups of an equi-join, so that no task has to take one whole."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import broadcast_if_small

# Parts that rows without a key are dealt out over.
KEYLESS_PARTS = 1024


def split_busy(rows: DataFrame, others: DataFrame, keys: list[str], max_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``keys`` with a further key ``_part``, for an inner or a left join.

    Where more than ``max_rows`` of ``rows`` share their keys, they are dealt out
    over several parts, by a hash of the whole row, and the rows of ``others``
    with these keys go to each part. So each pair still meets exactly once. Rows
    without a key meet nothing and are dealt out freely.
    """
    busy = broadcast_if_small(rows.groupBy(*keys).count().where(F.col("count") > max_rows)
                              .select(*keys, F.ceil(F.col("count") / max_rows).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    missing = reduce(or_, [F.col(k).isNull() for k in keys])
    dealt = rows.join(busy, keys, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*rows.columns), F.when(missing, KEYLESS_PARTS).otherwise(parts)))
    copied = others.join(busy, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.drop("_parts"), copied.drop("_parts")
