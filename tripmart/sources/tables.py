"""Readers for the input tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import INPUT_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of an input table under ``base_dir`` (``name.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; no schema inference.

    Columns the files lack come back as nulls, and extra columns are ignored.
    """
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(base_dir, name))
