"""Mine hard negatives: rows of another label that look nearly as close to an anchor as its positives.

Components are scaled to whole numbers, so scores are exact. Scoring follows
the method of the Four Russians: for each anchor and each group of eight
dimensions, a table holds the sums of all 256 subsets of the anchor's eight
components. A candidate's components are cut into bit planes, eight dimensions
to a byte; each byte picks one sum, and the planes' sums are shifted and added
to the whole inner product.

Anchors and candidates are dealt into blocks of bounded size, and each pair of
blocks is one group: no task, and never the driver, holds all anchors or all
candidates. A first pass ranks the positives, a second one the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.store import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative's score is at least this share of the positive's, in percent, and at most equal to it.
LEAST_PERCENT = 80
ANCHOR_BLOCK = 4096
CANDIDATE_BLOCK = 8192
# Anchors whose tables are held at once.
TOGETHER = 64
# Scaled components stay below this, so that sums of products fit into 64 bits.
LARGEST = 1 << 25


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight components: ``(groups, 256, anchors)`` for ``(anchors, 8 * groups)``."""
    parts = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    out = np.zeros((parts.shape[0], 256, len(anchors)), np.int64)
    for bit in range(8):
        # every subset of the bits so far, with and without this one
        out[:, 1 << bit:2 << bit] = out[:, :1 << bit] + parts[:, bit, None]
    return out


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The two's complement bits of ``(rows, 8 * groups)`` integers as bytes ``(planes, rows, groups)``, lowest first."""
    return np.stack([np.packbits((values >> p & 1).astype(np.uint8), axis=1, bitorder="little")
                     for p in range(planes)])


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products ``(rows, anchors)`` by table look-ups, from the highest plane, which counts as negative, down."""
    total = np.zeros((planes.shape[1], tables.shape[2]), np.int64)
    for at, plane in enumerate(planes[::-1]):
        found = np.zeros_like(total)
        for table, index in zip(tables, plane.T):
            found += table[index]
        total = -found if at == 0 else (total << 1) + found
    return total


def best(score: np.ndarray, ids: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` allowed rows, higher scores first, then smaller ids."""
    at = np.flatnonzero(allowed)
    if len(at) > n:
        least = np.partition(score[at], len(at) - n)[len(at) - n]
        at = at[score[at] >= least]
    return at[np.lexsort((ids[at], -score[at]))][:n]


def _pack(planes: int, width: int):
    """Each candidate's bit planes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = bit_planes(_matrix(batch.column("vector"), width), planes).transpose(1, 0, 2)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array([row.tobytes() for row in packed], pa.binary())],
                    names=[*batch.schema.names[:-1], "packed"])
    return run


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _rank(planes: int, width: int, positives: int, negatives: int, least_percent: int):
    """Within one pair of blocks, each anchor's best positives, or the best negatives of each of its positives."""

    def run(table: pa.Table) -> pa.Table:
        is_anchor = table["packed"].is_null()
        anchors, rows = table.filter(is_anchor), table.filter(pa.compute.invert(is_anchor))
        out = []
        if len(anchors) and len(rows):
            packed = np.frombuffer(b"".join(rows["packed"].to_pylist()), np.uint8)
            packed = np.ascontiguousarray(packed.reshape(len(rows), planes, width // 8).transpose(1, 0, 2))
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            values = _matrix(anchors["vector"], width)
            wanted = anchors["wanted"].to_pylist()
            names, own = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            for first in range(0, len(anchors), TOGETHER):
                found = scores(subset_sums(values[first:first + TOGETHER]), packed).T
                for a, score in enumerate(found, first):
                    if wanted[a] is None:
                        at = best(score, ids, (labels == own[a]) & (ids != names[a]), positives)
                        out.append((names[a], None, ids[at], score[at]))
                        continue
                    for limit in set(wanted[a]):
                        fits = ((labels != own[a]) & (100 * score <= 100 * limit)
                                & (100 * score >= least_percent * limit))
                        at = best(score, ids, fits, negatives)
                        out.append((names[a], limit, ids[at], score[at]))
        n = [len(o[2]) for o in out]
        return pa.table({
            "anchor_id": pa.array(np.repeat([o[0] for o in out], n), pa.int64()),
            "positive_score": pa.array([o[1] for o, k in zip(out, n) for _ in range(k)], pa.int64()),
            "vec_id": pa.array(np.concatenate([o[2] for o in out]) if out else [], pa.int64()),
            "score": pa.array(np.concatenate([o[3] for o in out]) if out else [], pa.int64())})
    return run


def scaled(vector: Column, scale: int) -> Column:
    """Whole-number components; null for a vector that takes no part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, scale: int = SCALE, anchor_block: int = ANCHOR_BLOCK,
                        candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """Hard negatives for each anchor and positive of ``vectors(vec_id, embedding, label)``.

    Components become ``floor(scale * x)``, and a row's score is its inner
    product with the anchor. An anchor's positives are the first ``positives``
    other rows of its label; the negatives of each are the first ``negatives``
    rows of other labels that score at most as high as the positive and at least
    ``least_percent`` % of it. Higher scores come first, then smaller ids.

    Rows with a null id, label, vector or component, or one that is not finite
    or reaches ``LARGEST`` when scaled, take no part. Shorter vectors count as
    if they ended in zeros. Rows of one id are one row, the first by label and
    components. No rows for no rows. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.
    """
    rows = stored(vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL")
                  .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          scaled(F.col("embedding"), scale).alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                  .filter("vector IS NOT NULL").groupBy("vec_id")
                  .agg(F.min_by(F.struct("label", "vector", "is_anchor"), F.struct("label", "vector")).alias("row"))
                  .select("vec_id", "row.*"), "vectors")
    n, anchors, width, largest = rows.agg(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector")),
        F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width, planes = 8 * max(1, -(-(width or 0) // 8)), int(largest or 0).bit_length() + 1
    anchor_blocks, row_blocks = max(1, -(-anchors // anchor_block)), max(1, -(-n // candidate_block))
    draw = F.xxhash64("vec_id")
    packed = stored(rows.select("vec_id", "label", F.pmod(draw, F.lit(row_blocks)).alias("row_block"), "vector")
                    .mapInArrow(_pack(planes, width), "vec_id long, label long, row_block long, packed binary"), "packed")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    candidates = packed.withColumn("anchor_block", every(anchor_blocks)).select(
        "anchor_block", "row_block", "vec_id", "label", "packed",
        F.lit(None).cast("array<long>").alias("vector"), F.lit(None).cast("array<long>").alias("wanted"))

    def ranked(chosen: DataFrame) -> DataFrame:
        """Rank all candidates for ``chosen(vec_id, label, vector, wanted)``, block by block."""
        asked = (chosen.withColumn("anchor_block", F.pmod(draw, F.lit(anchor_blocks)))
                 .withColumn("row_block", every(row_blocks)).withColumn("packed", F.lit(None).cast("binary")))
        return candidates.unionByName(asked).groupBy("anchor_block", "row_block").applyInArrow(
            _rank(planes, width, positives, negatives, least_percent),
            "anchor_id long, positive_score long, vec_id long, score long")

    def first(found: DataFrame, keys: list[str], n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    chosen = rows.filter("is_anchor").select("vec_id", "label", "vector")
    near = stored(first(ranked(chosen.withColumn("wanted", F.lit(None).cast("array<long>"))), ["anchor_id"], positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "positives")
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("wanted"))
    far = first(ranked(chosen.join(limits, "vec_id")), ["anchor_id", "positive_score"], negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
