"""Find near-duplicate embeddings by NN-descent on a neighbour graph.

Random orders in which similar vectors tend to stand close give every vector a
first short list of neighbours. The lists are then refined with the neighbours
of neighbours until they hardly change; a list full of near-duplicates is
enlarged. Pairs above the threshold connect groups, in which each member's
links are counted block by block. A sample of vectors compared with all others
audits the recall, and more orders are added while it is too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.store import stored

COSINE = 0.93
# Pairs from here on stay in the lists, as ways to nearer ones.
WORTH_FOLLOWING = 0.8
ORDERS = 8
WINDOW = 32
LIST_SIZE = 8
LIST_ROUNDS = 4
BLOCK = 1024
AUDITED = 256
RECALL = 0.98
MAX_ATTEMPTS = 12


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _spread(seed: int, orders: int, bits: int):
    """A vector's place in each random order: the signs of some projections, then another projection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            for w in np.unique(width):
                part = batch.filter(pa.array(width == w))
                vectors = _matrix(part.column("vector"))
                for order in range(orders):
                    planes = np.random.default_rng((seed, order, int(w))).standard_normal((int(w), bits + 1))
                    side = vectors @ planes
                    code = ((side[:, :bits] > 0) << np.arange(bits)).sum(axis=1).astype(np.int64)
                    n = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(n, order, np.int32)), pa.array(code), pa.array(side[:, bits])],
                        names=[*part.schema.names, "order", "code", "place"])
    return run


def _compare_in_order(window: int, least: float, list_size: int):
    """Compare each vector with the ones shortly before it in a sorted partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.RecordBatch | None = None
        for batch in batches:
            both = batch if last is None else pa.concat_batches([last, batch])
            fresh = 0 if last is None else len(last)
            last = both.slice(max(0, len(both) - window))
            width, ids = both.column("width").to_numpy(), both.column("id").to_numpy()
            place = [both.column(c).to_numpy(zero_copy_only=False) for c in ("order", "label")]
            found = []
            for w in np.unique(width):
                at = np.flatnonzero(width == w)
                vectors = _matrix(both.column("vector").take(pa.array(at)))
                for back in range(1, min(window, len(at) - 1) + 1):
                    i, j = at[back:], at[:-back]
                    near = np.einsum("ij,ij->i", vectors[back:], vectors[:-back])
                    ok = (near >= least) & (i >= fresh) & np.logical_and.reduce([p[i] == p[j] for p in place])
                    found.append((ids[i[ok]], ids[j[ok]], near[ok]))
            if found:
                a, b, near = (np.concatenate(x) for x in zip(*found))
                left, right = np.append(a, b), np.append(b, a)
                near = np.append(near, near)
                order = np.lexsort((-near, left))
                left, right, near = left[order], right[order], near[order]
                start = np.flatnonzero(np.append(True, left[1:] != left[:-1])[:len(left)])
                rank = np.arange(len(left)) - np.repeat(start, np.diff(np.append(start, len(left))))
                best = rank < list_size
                yield pa.RecordBatch.from_arrays([pa.array(left[best]), pa.array(right[best]), pa.array(near[best])],
                                                 names=["a", "b", "cosine"])
    return run


def _cosines(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("width").to_numpy()
            for w in np.unique(width):
                part = batch.filter(pa.array(width == w))
                near = np.einsum("ij,ij->i", _matrix(part.column("x")), _matrix(part.column("y")))
                ok = pa.array(near >= least)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a").filter(ok), part.column("b").filter(ok), pa.array(near).filter(ok)],
                    names=["a", "b", "cosine"])
    return run


def _count_links(least: float):
    """Links of each member of one block of a group with another block (or within its own)."""

    def run(table: pa.Table) -> pa.Table:
        ids, side = table["id"].to_numpy(), table["side"].to_numpy()
        vectors = _matrix(table["vector"])
        first, second = np.flatnonzero(side < 2), np.flatnonzero(side != 1)
        linked = vectors[first] @ vectors[second].T >= least
        if (side == 0).all():
            np.fill_diagonal(linked, False)
            return pa.table({"id": ids, "n": linked.sum(axis=1)})
        return pa.table({"id": np.append(ids[first], ids[second]),
                         "n": np.append(linked.sum(axis=1), linked.sum(axis=0))})
    return run


def _audit(sample, least: float):
    """How many of a batch's vectors each audited vector links with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sample.value
        for batch in batches:
            ids, label, width = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "width"))
            for w in np.unique(width):
                at = np.flatnonzero(width == w)
                own = queries.filter(pa.array(queries.column("width").to_numpy() == w))
                if not len(own):
                    continue
                linked = _matrix(own.column("vector")) @ _matrix(batch.column("vector").take(pa.array(at))).T >= least
                linked &= own.column("label").to_numpy(zero_copy_only=False)[:, None] == label[at]
                linked &= own.column("id").to_numpy()[:, None] != ids[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.column("id").to_numpy()), pa.array(linked.sum(axis=1))], names=["id", "n"])
    return run


def _improve(lists: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Add to each list the near ones among its neighbours' neighbours."""
    onward = lists.select(F.col("a").alias("b"), F.col("b").alias("c"))
    pairs = (lists.select("a", "b").join(onward, "b").filter("a < c").select("a", F.col("c").alias("b")).distinct()
             .join(lists.select("a", "b"), ["a", "b"], "left_anti"))
    x = vectors.select(F.col("id").alias("a"), "width", F.col("vector").alias("x"))
    y = vectors.select(F.col("id").alias("b"), F.col("vector").alias("y"))
    found = pairs.join(x, "a").join(y, "b").mapInArrow(_cosines(least), "a long, b long, cosine double")
    return found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))


def _shorten(lists: DataFrame, size: int, threshold: float) -> DataFrame:
    """The nearest ``size`` entries of each list; a list full of near-duplicates keeps twice as many."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return (lists.dropDuplicates(["a", "b"]).withColumn("rank", rank)
            .filter((F.col("rank") <= size) | ((F.col("rank") <= 2 * size) & (F.col("cosine") >= threshold)))
            .drop("rank"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = COSINE) -> DataFrame:
    """One row per vector: its links, its group and whether it is the one that stays.

    Vectors link when their labels are equal and not null, they have the same
    length and their cosine is at least ``threshold``. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing.
    ``component_id`` is the smallest id reached by links; ``kept`` marks that
    vector. Rows are told apart by their place, so repeated ids and null ids are
    counted each. Returns ``vec_id, n_links, component_id, kept``.
    """
    spark = vectors.sparkSession
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
              & F.exists("vector", lambda v: v != 0))
    rows = stored(vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
                                 F.col(vector_col).alias("vector"))
                  .select(F.monotonically_increasing_id().alias("id"), "*", F.size("vector").alias("width"),
                          F.coalesce(usable, F.lit(False)).alias("usable")), "vectors")
    usable_rows = rows.filter("usable").select("id", "label", "width", "vector")
    total, largest = usable_rows.groupBy("label").count().agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    bits = max(1, int(largest // WINDOW).bit_length())
    sample = spark.sparkContext.broadcast(
        usable_rows.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toArrow().combine_chunks())
    true = usable_rows.mapInArrow(_audit(sample, threshold), "id long, n long").groupBy("id").agg(
        F.sum("n").alias("true"))
    true = stored(true, "audit")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in usable_rows.schema)
    lists = spark.createDataFrame([], "a long, b long, cosine double")
    for attempt in range(MAX_ATTEMPTS):
        spread = usable_rows.mapInArrow(_spread(attempt, ORDERS, bits), f"{fields}, order int, code long, place double")
        first = (spread.repartitionByRange("order", "label", "code", "place")
                 .sortWithinPartitions("order", "label", "code", "place")
                 .mapInArrow(_compare_in_order(WINDOW, WORTH_FOLLOWING, LIST_SIZE), "a long, b long, cosine double"))
        size = LIST_SIZE
        lists = stored(_shorten(lists.unionByName(first), size, threshold), "lists")
        links = lists.filter(F.col("cosine") >= threshold)
        for _ in range(LIST_ROUNDS):
            found = stored(_improve(lists, usable_rows, WORTH_FOLLOWING), "found")
            links = links.unionByName(found.filter(F.col("cosine") >= threshold))
            better = stored(_shorten(lists.unionByName(found), size, threshold), "lists")
            changed = better.join(lists, ["a", "b"], "left_anti").count()
            lists = better
            if changed <= 0.001 * total:
                break
        groups = stored(components(links.select("a", "b")), "groups")
        cuts = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("cuts"))
        cells = (groups.join(cuts, "label").withColumn("block", F.pmod(F.xxhash64("node"), F.col("cuts")))
                 .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
                 .select("label", F.col("node").alias("id"), F.least("block", "with").alias("row"),
                         F.greatest("block", "with").alias("col"),
                         F.when(F.col("block") == F.col("with"), 0).when(F.col("block") < F.col("with"), 1)
                         .otherwise(2).alias("side"))
                 .join(usable_rows.select("id", "vector"), "id"))
        counts = stored(cells.groupBy("label", "row", "col").applyInArrow(_count_links(threshold), "id long, n long")
                        .groupBy("id").agg(F.sum("n").alias("n_links")), "links")
        found, expected = true.join(counts, "id", "left").agg(
            F.coalesce(F.sum("n_links"), F.lit(0)), F.coalesce(F.sum("true"), F.lit(0))).first()
        if found >= RECALL * expected:
            break
    else:
        raise RuntimeError(f"only {found} of {expected} audited links were found")
    grouped = groups.withColumnRenamed("node", "id").join(counts, "id")
    named = rows.select("id", "vec_id").join(grouped, "id", "left")
    smallest = (named.filter("label IS NOT NULL").groupBy("label").agg(F.min("vec_id").alias("component_id")))
    return named.join(smallest, "label", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate embeddings that carry the same label."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
