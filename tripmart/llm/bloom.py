"""A blocked Bloom filter kept as a small table, used to keep rows out of a shuffle.

The filter is a relation of 256-bit blocks (four 64-bit words). Its number of
blocks follows the number of keys up to ``max_blocks``, so what is broadcast
is bounded: beyond that more rows pass as possible hits, and the exact join
that always follows removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.store import free_prefix, stored

MAX_BLOCKS = 1 << 18
KEYS_PER_BLOCK = 16


def _bit(hashed: str, i: int) -> Column:
    return F.expr(f"shiftleft(1L, cast(shiftrightunsigned({hashed}, {40 + 6 * i}) & 63 as int))")


def blocks(keys: DataFrame, on: str, max_blocks: int = MAX_BLOCKS, prefix: str = "_") -> tuple[DataFrame, int]:
    """The filter's blocks over the values of ``keys[on]`` (null is a value too), and their number.

    The table's columns are ``block`` and ``w0`` to ``w3``, each after ``prefix``.
    """
    wanted = max(1, -(-keys.count() // KEYS_PER_BLOCK))
    n = min(max_blocks, 1 << (wanted - 1).bit_length())
    hashed = keys.select(F.xxhash64(F.col(on)).alias("hashed"))
    return (hashed.groupBy((F.col("hashed").bitwiseAND(n - 1)).alias(f"{prefix}block"))
            .agg(*[F.bit_or(_bit("hashed", i)).alias(f"{prefix}w{i}") for i in range(4)])), n


def split(df: DataFrame, on: str, keys: DataFrame, keys_on: str,
          max_blocks: int = MAX_BLOCKS) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``on`` may be among the keys, and rows where it surely is not."""
    own = free_prefix(df, "_probe_")
    table, n = blocks(keys, keys_on, max_blocks, own)
    probed = (df.withColumn(f"{own}hash", F.xxhash64(F.col(on)))
              .withColumn(f"{own}block", F.col(f"{own}hash").bitwiseAND(n - 1))
              .join(F.broadcast(table), f"{own}block", "left"))
    hit = F.lit(True)
    for i in range(4):
        hit = hit & (F.col(f"{own}w{i}").bitwiseAND(_bit(f"{own}hash", i)) != 0)
    probed = probed.withColumn(f"{own}hit", F.coalesce(hit, F.lit(False)))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return probed.filter(F.col(f"{own}hit")).select(columns), probed.filter(~F.col(f"{own}hit")).select(columns)


def _listed(df: DataFrame, on: str, keys: DataFrame, keys_on: str) -> tuple[DataFrame, Column]:
    """The keys under a name that ``df`` doesn't use, and the condition that joins them to it."""
    name = free_prefix(df, "_key")
    return keys.select(F.col(keys_on).alias(name)), F.col(on).eqNullSafe(F.col(name))


def keep_listed(df: DataFrame, on: str, keys: DataFrame, keys_on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` is among the keys.

    Only the column ``on`` of possible hits is shuffled: it shows the few values
    that are no keys after all, and Spark broadcasts those to drop their rows.
    """
    maybe, _ = split(df, on, keys, keys_on)
    values = maybe.select(on).distinct()
    wrong = stored(values.join(*_listed(values, on, keys, keys_on), "left_anti"), "no_keys")
    return maybe.join(*_listed(maybe, on, wrong, on), "left_anti")


def drop_listed(df: DataFrame, on: str, keys: DataFrame, keys_on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` is not among the keys; only possible hits are shuffled."""
    maybe, free = split(df, on, keys, keys_on)
    return free.unionByName(maybe.join(*_listed(df, on, keys, keys_on), "left_anti"))
