"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``: the smallest node it reaches.

    Each round a node takes the smallest label among its neighbours', its own
    and that of the node its label names, so chains halve. Labels only fall,
    and the loop ends when none changed.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
                    .withColumn("changed", F.lit(True)), "labels")
    while not labels.filter("changed").isEmpty():
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        new = F.least("label", F.coalesce("near", "label"), F.coalesce("jump", "label"))
        labels = stored(labels.drop("changed").join(near, "node", "left").join(jump, "label", "left")
                        .select("node", new.alias("label"), (new != F.col("label")).alias("changed")), "labels")
    return labels.select("node", "label")
