"""Similarity join of documents on their word shingles, through parity sketches.

A document's shingles are dealt over the parts of its size band and each part
is XORed to one value. A shingle that only one of two documents has changes at
most one part, so two sets that differ in ``d`` shingles agree in all but
``d`` parts: the number of differing parts is a lower bound of the symmetric
difference. A document therefore needs to send only its ``d + 1`` rarest part
values for any similar one to share a value with it (pigeonhole). Documents
that meet are verified on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bloom import drop_listed, keep_listed
from tripmart.llm.components import components
from tripmart.llm.store import stored, with_row_keys
from tripmart.llm.words import Slice, hash_spans, lower_ascii, mix, run_hashes, slices, word_spans

WIDTH = 5
SIMILARITY_PERCENT = 75
# Shingles ranked by how many documents hold them; the others count as rare.
COMMON_SHINGLES = 1 << 17
OWNER_DOCS = 1 << 12
MIN_OWNERS = 64
# Part values a task collects before it sends them.
KEYS_TOGETHER = 1 << 20
# Sets below this size share one band in which each shingle is a part of its own.
SMALL_SET = 64
# Members of a group that one task compares by their sketches; larger groups are cut into blocks.
CELL_SETS = 2048
# Candidates that a set first proposes in each such block, nearest sketches first, and how fast that number grows.
PROPOSED = 2
MORE_PROPOSED = 16


def shingle_sets(s: Slice, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row of a slice (sorted within the row), and their numbers."""
    start, end, counts = word_spans(s)
    values, runs = run_hashes(hash_spans(lower_ascii(s.data), start, end), counts, width)
    row = np.repeat(np.arange(s.n), runs)
    for stop, n in zip(np.cumsum(runs), runs):
        values[stop - n:stop].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.bincount(row[new], minlength=s.n)


def set_ids(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit id per set; rows with equal sets get equal ids."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def most_differences(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles in which a set of each size can differ from a similar one."""
    return (100 - percent) * (sizes + sizes * 100 // percent) // (100 + percent)


def order_in_rows(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The order that sorts ``values`` within each row of ``counts`` values; faster than one sort by row and value."""
    order = np.empty(len(values), np.int64)
    for stop, n in zip(np.cumsum(counts), counts):
        order[stop - n:stop] = np.argsort(values[stop - n:stop]) + (stop - n)
    return order


def sketch_keys(values: np.ndarray, sizes: np.ndarray, common: np.ndarray, rank: np.ndarray,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The part values that each set must send, and the row of each.

    ``common`` holds the sorted hashes of frequent shingles and ``rank`` their
    document counts: values made only of those are sent last.
    """
    small = sizes < SMALL_SET
    band = np.where(small, 0, np.log2(np.maximum(sizes, 1)).astype(np.int64) // 2)
    upper = np.where(small, SMALL_SET, 4 ** (band + 1))
    reaches = sizes * 100 // percent >= upper
    begin = np.cumsum(sizes) - sizes
    keep = most_differences(sizes, percent) + 1
    keys, rows = [], []
    for step, chosen in ((0, sizes > 0), (1, (sizes > 0) & reaches)):
        picked = np.flatnonzero(chosen)
        if not len(picked):
            continue
        n = sizes[picked]
        row = np.repeat(picked, n)
        v = values[np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + begin[row]]
        b = np.where(small[picked] & (step == 1), 3, band[picked] + step)
        parts = np.where(b == 0, 2**40, 4 ** (b + 1)).astype(np.uint64)
        part = (v >> np.uint64(17)) % np.repeat(parts, n)
        if len(common):
            at = np.minimum(np.searchsorted(common, v), len(common) - 1)
            seen = np.where(common[at] == v, rank[at], 0)
        else:
            seen = np.zeros(len(v), np.int64)
        order = order_in_rows(part, n)
        v, part, seen = v[order], part[order], seen[order]
        first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (row[1:] != row[:-1])))
        place = np.repeat(b, n)[first].astype(np.uint64)
        key = mix(np.bitwise_xor.reduceat(v, first) + part[first] * np.uint64(0x9E3779B97F4A7C15) + place)
        seen, row = np.minimum.reduceat(seen, first), row[first]
        order = order_in_rows(key, np.bincount(row, minlength=len(sizes))[picked])
        ranked = np.flatnonzero(np.isin(row, row[seen > 0]))
        order[ranked] = order[ranked][np.lexsort((seen[order[ranked]], row[ranked]))]
        key = key[order]
        start = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        place = np.arange(len(row)) - np.repeat(start, np.diff(np.append(start, len(row))))
        sent = place < keep[row]
        keys.append(key[sent])
        rows.append(row[sent])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(rows)


def parity_sketch(values: np.ndarray) -> bytes:
    """A bit per hash value modulo the sketch's length, flipped by each shingle; about 4 bits a shingle."""
    bits = 64 << max(0, (len(values) // 16).bit_length())
    odd = np.bincount((values >> np.uint64(9) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _describe(width: int):
    """Per document its set's size, id and parity sketch; once per slice, shingles that several sets hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column(1)):
                value, size = shingle_sets(s, width)
                set_id = set_ids(value, size)
                sketches = [parity_sketch(value[e - k:e]) for e, k in zip(np.cumsum(size), size)]
                once = np.zeros(s.n, bool)
                once[np.unique(set_id, return_index=True)[1]] = True
                found, times = np.unique(value[np.repeat(once, size)], return_counts=True)
                often = times > 2
                common = pa.StructArray.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(times[often])], names=["shingle", "n"])
                lists = np.full(s.n + 1, len(common), np.int32)
                lists[0] = 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(s.first, s.n), pa.array(size.astype(np.int64)), pa.array(set_id),
                     pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(lists), common)],
                    names=["doc_id", "n_shingles", "set_id", "sketch", "common"])
    return run


def _send(width: int, percent: int, owners: int, common: np.ndarray, rank: np.ndarray):
    """For each owner of part values, the values of some distinct sets with the sets' ids and sizes."""

    def by_owner(keys: list, ids: list, sizes: list) -> pa.RecordBatch:
        key, set_id, size = np.concatenate(keys), np.concatenate(ids), np.concatenate(sizes)
        owner = (key >> np.uint64(32)) % np.uint64(owners)
        order = np.argsort(owner, kind="stable")
        groups, first = np.unique(owner[order], return_index=True)
        pieces = [order[a:b] for a, b in zip(first, np.append(first[1:], len(order)))]
        return pa.RecordBatch.from_arrays([
            pa.array(groups.astype(np.int64)),
            pa.array([key[p].astype(np.uint32).tobytes() for p in pieces], pa.binary()),
            pa.array([set_id[p].tobytes() for p in pieces], pa.binary()),
            pa.array([size[p].tobytes() for p in pieces], pa.binary()),
        ], names=["owner", "keys", "ids", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, sizes, seen = [], [], [], np.zeros(0, np.int64)
        for batch in batches:
            for s in slices(batch.column(0)):
                v, n = shingle_sets(s, width)
                set_id = set_ids(v, n)
                new = np.zeros(len(n), bool)
                new[np.unique(set_id, return_index=True)[1]] = True
                new &= ~np.isin(set_id, seen) & (n > 0)
                seen = np.append(seen, set_id[new])
                v, n, set_id = v[np.repeat(new, n)], n[new], set_id[new]
                key, row = sketch_keys(v, n, common, rank, percent)
                keys.append(key)
                ids.append(set_id[row])
                sizes.append(n[row].astype(np.uint32))
                if sum(map(len, keys)) >= KEYS_TOGETHER:
                    yield by_owner(keys, ids, sizes)
                    keys, ids, sizes, seen = [], [], [], np.zeros(0, np.int64)
        if keys:
            yield by_owner(keys, ids, sizes)
    return run


def _meet(table: pa.Table) -> pa.Table:
    """Sets that share a part value, each distinct group of them once."""
    key, ids, size = (np.concatenate([np.frombuffer(x.as_py(), t) for x in table[c]])
                      for c, t in (("keys", np.uint32), ("ids", np.int64), ("sizes", np.uint32)))
    order = np.lexsort((ids, key))
    key, ids, size = key[order], ids[order], size[order]
    new = np.append(True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1]))[:len(key)]
    key, ids, size = key[new], ids[new], size[new]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    length = np.diff(np.append(start, len(key)))
    start, length = start[length > 1], length[length > 1]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ids.view(np.uint64)))])
    _, once = np.unique(total[start + length] - total[start], return_index=True)
    start, length = start[once], length[once]
    at = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    lists = pa.array(np.append(0, np.cumsum(length)).astype(np.int32))
    return pa.table({"ids": pa.ListArray.from_arrays(lists, pa.array(ids[at])),
                     "sizes": pa.ListArray.from_arrays(lists, pa.array(size[at].astype(np.int64)))})


def _sets_of(width: int):
    """The distinct shingle hashes of each text as bytes, under the set's id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column(0)):
                v, n = shingle_sets(s, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(v, n)), pa.array([v[e - k:e].tobytes() for e, k in zip(np.cumsum(n), n)],
                                                       pa.binary())], names=["set_id", "shingles"])
    return run


def _may_link(percent: int):
    """Pairs that their sketches do not rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(batch.num_rows, bool)
            both = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()) * (100 - percent)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                x, y = sorted((np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), key=len)
                while len(y) > len(x):
                    y = y[:len(y) // 2] ^ y[len(y) // 2:]
                near[i] = int(np.bitwise_count(x ^ y).sum()) * (100 + percent) <= both[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(pa.array(near)), batch.column("b").filter(pa.array(near))],
                names=["a", "b"])
    return run


def _near_sketches(percent: int, most: int):
    """Unconnected members of one group whose sketches allow them to be similar.

    Each member proposes the ``most`` nearest ones; ``more`` tells whether that left pairs out.
    Sketches of twice the length are folded, so any two sets of similar size can be compared.
    """

    def run(table: pa.Table) -> pa.Table:
        ids, size, label, side = (table[c].to_numpy() for c in ("id", "size", "label", "side"))
        sketches = table["sketch"].to_pylist()
        length = np.array([len(x) for x in sketches])
        bound = size * (100 - percent)
        found = [np.zeros((0, 3), np.int64)]
        for n in np.unique(length):
            low, high = np.flatnonzero(length == n), np.flatnonzero(length == 2 * n)
            bits = [np.frombuffer(b"".join(sketches[i] for i in part), np.uint64)
                    for part in (low, high)]
            short, long = bits[0].reshape(len(low), n // 8), bits[1].reshape(len(high), 2, n // 8)
            other, sketch = np.append(low, high), np.concatenate([short, long[:, 0] ^ long[:, 1]])
            step = max(1, (1 << 21) // sketch.size)
            words = np.ascontiguousarray(sketch.T)
            for at in range(0, len(low), step):
                i = low[at:at + step]
                apart = np.zeros((len(i), len(other)), np.int64)
                for mine, theirs in zip(short[at:at + step].T, words):
                    apart += np.bitwise_count(mine[:, None] ^ theirs)
                x, y = np.nonzero(apart * (100 + percent) <= bound[i][:, None] + bound[other])
                a, b = i[x], other[y]
                ok = (label[a] != label[b]) & ((side[a] != side[b]) | (side[a] == 0))
                ok &= np.minimum(size[a], size[b]) * 100 >= np.maximum(size[a], size[b]) * percent
                found.append(np.stack([np.minimum(a, b)[ok], np.maximum(a, b)[ok], apart[x, y][ok]], axis=1))
        a, b, apart = np.concatenate(found).T
        once = np.unique(a * len(ids) + b, return_index=True)[1]
        a, b, apart = a[once], b[once], apart[once]
        one, pair = np.append(a, b), np.tile(np.arange(len(a)), 2)
        order = np.lexsort((pair, apart[pair], one))
        first = np.searchsorted(one[order], one[order])
        chosen = np.unique(pair[order[np.arange(len(order)) - first < most]])
        return pa.table({"a": ids[a[chosen]], "b": ids[b[chosen]],
                         "more": np.full(len(chosen), len(chosen) < len(a))})
    return run


def _verify(percent: int):
    """Pairs whose sets are similar, by the exact sizes of intersection and union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                linked[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(pa.array(linked)), batch.column("b").filter(pa.array(linked))],
                names=["a", "b"])
    return run


def linked_sets(docs: DataFrame, info: DataFrame, width: int, percent: int) -> DataFrame:
    """``(node, label)``: for each set with a similar one, the smallest set id it reaches by links.

    Each set is first compared with at most two others, the smallest and the
    largest of the first members of its groups, which connects most copies
    however many groups they share. Members that are connected need no
    comparison; all others of a group are compared by their sketches, and the
    nearest that those cannot rule out are verified on the whole sets. This is
    repeated with more candidates for each set until none was left out. So no
    link between components is lost, and no group is expanded into all its pairs.
    """
    common = (info.select(F.inline("common")).groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow().to_pandas())
    shingle = common["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    owners = max(MIN_OWNERS, -(-info.count() // OWNER_DOCS))
    sent = docs.select("text").mapInArrow(
        _send(width, percent, owners, shingle[order], common["n"].to_numpy(np.int64)[order]),
        "owner long, keys binary, ids binary, sizes binary")
    groups = stored(sent.groupBy("owner").applyInArrow(_meet, "ids array<long>, sizes array<long>")
                    .withColumn("group", F.xxhash64("ids")).dropDuplicates(["group"]), "groups")
    members = groups.select("group", F.col("ids")[0].alias("hub"), F.col("sizes")[0].alias("hub_size"),
                            F.inline(F.arrays_zip("ids", "sizes"))).withColumnsRenamed({"ids": "id", "sizes": "size"})
    met = members.select(F.col("id").alias("set_id")).distinct()
    sketches = stored(info.select("set_id", "sketch").join(met, "set_id", "left_semi")
                      .groupBy("set_id").agg(F.first("sketch").alias("sketch")), "sketches")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar; only documents in a pair are read again."""
        pairs = stored(pairs.distinct(), "pairs")
        named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        source = stored(info.select("set_id", "doc_id").join(named, "set_id", "left_semi")
                        .groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "sources")
        sets = stored(keep_listed(docs, "doc_id", source, "doc_id").select("text")
                      .mapInArrow(_sets_of(width), "set_id long, shingles binary"), "sets")
        x = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
        y = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
        return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")
                      .mapInArrow(_verify(percent), "a long, b long").distinct(), "links")

    fits = F.least("size", "hub_size") * 100 >= F.greatest("size", "hub_size") * percent
    hub = F.struct("hub", "hub_size")
    stars = (members.filter((F.col("id") != F.col("hub")) & fits)
             .groupBy("id", "size").agg(F.array_distinct(F.array(F.min(hub), F.max(hub))).alias("hubs"))
             .select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.inline("hubs"))
             .withColumnsRenamed({"hub": "a", "hub_size": "size_a"})
             .join(sketches.select(F.col("set_id").alias("a"), F.col("sketch").alias("x")), "a")
             .join(sketches.select(F.col("set_id").alias("b"), F.col("sketch").alias("y")), "b")
             .mapInArrow(_may_link(percent), "a long, b long"))
    links = verified(stars)
    # groups with the same first member overlap widely, so they are compared as one
    open_members = members.select(F.col("hub").alias("group"), "id", "size").distinct()
    block = F.pmod(F.xxhash64("id"), F.col("cuts"))
    most, more = PROPOSED, True
    while more:
        labelled = stored(open_members.join(components(links).withColumnRenamed("node", "id"), "id", "left")
                          .withColumn("label", F.coalesce("label", "id")), "members")
        open_groups = (labelled.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                                     F.count(F.lit(1)).alias("n"))
                       .filter("low <> high").select("group", F.ceil(F.col("n") / CELL_SETS).alias("cuts")))
        cells = (labelled.join(open_groups, "group").withColumn("block", block)
                 .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
                 .select("group", "id", "size", "label", F.least("block", "with").alias("row"),
                         F.greatest("block", "with").alias("col"),
                         F.when(F.col("block") == F.col("with"), 0).when(F.col("block") < F.col("with"), 1)
                         .otherwise(2).alias("side"))
                 .join(sketches.withColumnRenamed("set_id", "id"), "id"))
        near = stored(cells.groupBy("group", "row", "col").applyInArrow(
            _near_sketches(percent, most), "a long, b long, more boolean"), "near")
        links = links.unionByName(verified(near.select("a", "b")))
        # groups in which every candidate was verified are settled
        unsettled = near.filter("more").select(F.explode(F.array("a", "b")).alias("id")).distinct()
        more = not unsettled.isEmpty()
        most *= MORE_PROPOSED
        if more:
            groups_left = labelled.join(unsettled, "id", "left_semi").select("group").distinct()
            open_members = labelled.join(groups_left, "group", "left_semi").select("group", "id", "size")
    return components(links)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: the size of its shingle set and its group of similar documents.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; shingles are runs of ``width`` words, or the whole sequence of
    a shorter text. Documents link when their sets' intersection is at least
    ``percent`` % of their union; ``component_id`` is the smallest id reached by
    links. Null and blank texts have no shingles and link with nothing. Rows
    with one id are taken each by its own text; a null id takes part but never
    names a group that has another id. Other columns are ignored. Returns
    ``doc_id, n_shingles, component_id``; no rows for no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    info = stored(docs.mapInArrow(_describe(width), f"doc_id {id_type}, n_shingles long, set_id long, "
                                  "sketch binary, common array<struct<shingle: long, n: long>>"), "sets")
    linked = linked_sets(docs, info, width, percent)
    full = info.filter("n_shingles > 0").select("doc_id", "n_shingles", "set_id")
    first = full.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    grouped = (first.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
               .filter("n > 1 OR label IS NOT NULL").withColumn("label", F.coalesce("label", "set_id")))
    named = grouped.join(grouped.groupBy("label").agg(F.min("first_id").alias("component_id")), "label")
    found = full.join(named.select("set_id", F.col("component_id").alias("found")), "set_id", "left")
    return (found.select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .unionByName(info.filter("n_shingles = 0")
                         .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of similar ones, all columns unchanged.

    Each row is judged by its own text, also where ids are missing or shared.
    """
    rows, key = with_row_keys(docs, id_col)
    groups = stored(near_duplicates(rows, key, text_col), "near")
    return drop_listed(rows, key, groups.filter("NOT doc_id <=> component_id"), "doc_id").drop(key)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group every document with the documents that share at least 75% of its five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
