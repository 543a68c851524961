"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it
has at most as many entries as a sequence has tokens. Its configuration linear
program (which combinations of lengths fill sequences, and how often) is solved
by multiplicative weights, priced by a knapsack over the sequence length; the
solution is rounded down and the rest placed by best fit, longest first. The
pieces then find their places by their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.encoding import encoder, tokenizer_path
from tripmart.llm.store import stored
from tripmart.llm.words import slices

SEQUENCE = 4096
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ROUNDS = 60
# Pieces of one length are ranked in shares of about this many.
RANKED_TOGETHER = 100_000
MIN_SHARES = 64


def _knapsack(lengths: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest total price that fits each capacity, and a length (by index, or -1) that attains it."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for c in range(1, capacity + 1):
        n = fitting[c]
        if n:
            value = best[c - lengths[:n]] + price[:n]
            i = int(value.argmax())
            best[c], pick[c] = value[i], i
    return best, pick


def solve_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                         rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], float]]:
    """Combinations of lengths that fill sequences, and how often to use each (fractions allowed).

    Each round prices the lengths, finds for every length still in demand the
    most valuable sequence that holds it, and uses part of the demand on it. A
    length's price starts at its share of a sequence and falls by a factor for
    each part of its demand that is met ahead of the others'.
    """
    rest = counts.astype(float)
    price = lengths / capacity
    found: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        active = np.flatnonzero(rest > 1e-9)
        if not len(active):
            break
        own = lengths[active]
        _, pick = _knapsack(own, price[active], capacity)
        for i in range(len(active) - 1, -1, -1):
            parts, left = [i], capacity - int(own[i])
            while left > 0 and pick[left] >= 0:
                parts.append(int(pick[left]))
                left -= int(own[parts[-1]])
            kinds, times = np.unique(parts, return_counts=True)
            kinds = active[kinds]
            amount = float((rest[kinds] / times).min())
            if amount <= 0:
                continue
            rest[kinds] = np.maximum(rest[kinds] - amount * times, 0)
            key = tuple(np.repeat(kinds, times).tolist()[::-1])
            found[key] = found.get(key, 0.0) + amount
        met = 1 - rest / counts
        price = lengths / capacity * np.exp(-0.05 * (met - met.mean()))
    return list(found.items())


def fill_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Sequences as lists of length indices, and how many are filled alike; every piece has one place."""
    rest = counts.astype(np.int64).copy()
    filled: list[tuple[list[int], int]] = []
    for parts, amount in sorted(solve_configurations(lengths, counts, capacity), key=lambda x: (-x[1], x[0])):
        kinds, times = np.unique(parts, return_counts=True)
        copies = min(int(amount + 1e-6), int((rest[kinds] // times).min()))
        if copies:
            rest[kinds] -= copies * times
            filled.append((list(parts), copies))
    rooms: dict[int, list[tuple[list[int], int]]] = {}
    sizes: list[int] = []

    def put(room: int, parts: list[int], copies: int) -> None:
        if room not in rooms:
            rooms[room] = []
            insort(sizes, room)
        rooms[room].append((parts, copies))

    for i in range(len(lengths) - 1, -1, -1):
        length, n = int(lengths[i]), int(rest[i])
        while n:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                room = sizes[at]
                parts, copies = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], sizes[at]
            else:
                room, parts, copies = capacity, [], n
            each = min(n, room // length)
            used = min(copies, n // each)
            put(room - each * length, parts + [i] * each, used)
            if used < copies and parts:
                put(room, parts, copies - used)
            n -= used * each
    return filled + [x for group in rooms.values() for x in group]


def _places(lengths: np.ndarray, filled: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """For runs of equally long pieces, by rank: the first one's sequence, and the offset there."""
    used = np.zeros(len(lengths), np.int64)
    rows, sequence = [], 0
    for parts, copies in filled:
        offset = 0
        for i in parts:
            rows.append((int(lengths[i]) << 44 | int(used[i]), sequence, offset))
            used[i] += copies
            offset += int(lengths[i])
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def _cut(path: str, end_id: int, capacity: int):
    """Tokenise and cut into pieces of at most ``capacity`` tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path)
        for batch in batches:
            for s in slices(batch.column(1)):
                ids, counts = tokenizer.encode(s, end_id)
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(s.n), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[row] - start, capacity)
                at = (np.cumsum(counts) - counts)[row] + start
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + s.first)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def pack(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its ids by the tokenizer file at ``path`` and then ``end_id``,
    so a null or empty text is one token. Only documents longer than a sequence
    are cut. One row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``; pieces fill a sequence without gaps from offset 0.
    Repeated rows are packed each; a null id is kept as it is; other columns
    are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(docs.mapInArrow(_cut(path, end_id, capacity), f"doc_id {kind}, piece int, start long, "
                                    "length long, ids_crc32 long"), "pieces")
    histogram = pieces.groupBy("length").count().orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    first, sequence, offset = _places(lengths, fill_sequences(lengths, counts, capacity))

    shares = max(MIN_SHARES, int(counts.sum()) // RANKED_TOGETHER)
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    base = dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("rank", F.row_number().over(within)).join(base, ["length", "share"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("rank") - 1)
                      .alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch.column("length").to_numpy() << 44) | batch.column("rank").to_numpy()
            at = np.searchsorted(first, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + key - first[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                             "sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path(TOKENIZER))
