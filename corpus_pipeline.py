"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept; its result is
written as Parquet and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.encoding import tokenizer_path
from tripmart.llm.exact_dedup import drop_exact_copies
from tripmart.llm.jaccard_join import drop_near_copies
from tripmart.llm.packing import TOKENIZER, pack
from tripmart.llm.perplexity import keep_good
from tripmart.llm.store import stored


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted, labelled ones."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return pack(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("quality classifier", good_text),
    ("exact de-duplication", exact_copies_removed),
    ("near-duplicate removal", near_copies_removed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
