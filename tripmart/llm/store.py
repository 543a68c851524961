"""Intermediate tables of the corpus jobs, written once to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder every executor can reach, and read it back.

    Later steps then see exactly these rows, also after executors are lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame, prefix: str) -> str:
    """``prefix``, lengthened until none of the columns of ``df`` starts with it."""
    names = [c.lower() for c in df.columns]
    while any(c.startswith(prefix) for c in names):
        prefix += "_"
    return prefix


def with_row_keys(df: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``df`` stored with one more column that is different in every row, and that column's name.

    Keys are in the order of ``id_col``, null last, so the smallest key of some
    rows belongs to their smallest id. Ids may be missing or repeated.
    """
    name = free_prefix(df, "_row")
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                   F.monotonically_increasing_id().alias("place"))
    return stored(df.withColumn(name, key), "rows"), name
