"""Exact de-duplication through an exchange of Golomb-coded fingerprints.

Every chunk of documents sends each fingerprint owner one sorted, Rice-coded
list of short fingerprints and gets back a bitmap of those seen more than once.
Only the documents marked there are shuffled with their text, and equal texts
are told apart by their bytes, never by a fingerprint alone.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.bloom import drop_listed, keep_listed
from tripmart.llm.store import stored, with_row_keys

SPACES = b" \t\n\x0b\x0c\r"
OWNER_DOCS = 1 << 18
MIN_OWNERS = 64
SPARE_BITS = 10


def rice_encode(values: np.ndarray, k: int) -> bytes:
    """Sorted non-negative integers as Golomb-Rice codes of their differences.

    The unary quotients come first, then the ``k``-bit remainders.
    """
    delta = np.diff(values.astype(np.int64), prepend=0)
    quotient = delta >> k
    unary = np.ones(int(quotient.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotient + 1) - 1] = 0
    rest = (delta[:, None] >> np.arange(k)[None, :] & 1).astype(np.uint8)
    return np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def rice_decode(code: bytes, n: int, k: int) -> np.ndarray:
    """The sorted integers that :func:`rice_encode` wrote."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    stops = np.flatnonzero(bits == 0)[:n]
    quotient = np.diff(stops, prepend=-1) - 1
    tail = bits[stops[-1] + 1:][:n * k].reshape(n, k).astype(np.int64) if n else np.zeros((0, k), np.int64)
    return np.cumsum((quotient << k) + (tail << np.arange(k)[None, :]).sum(axis=1))


def _rice_parameter(values: np.ndarray) -> int:
    return max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the equal text that stays, and how many are equal.

    Texts are equal when identical after deleting ASCII white space; null
    counts as empty, so all empty texts are one group. The longest original
    text stays, then the smallest id (a null id last). Rows repeated in full
    get the same answer each. Other columns of ``docs`` are ignored. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``; no rows for no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType
    n_docs = max(1, docs.count())
    bits = min(62, n_docs.bit_length() + SPARE_BITS)
    owners = max(MIN_OWNERS, -(-n_docs // OWNER_DOCS))
    member = T.StructType([T.StructField("doc_id", id_type), T.StructField("digest", T.BinaryType()),
                           T.StructField("length", T.LongType())])
    chunk_schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("owner", T.LongType()),
        T.StructField("k", T.LongType()), T.StructField("n", T.LongType()),
        T.StructField("codes", T.BinaryType()), T.StructField("members", T.ArrayType(member))])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, lengths = [], []
            for text in batch.column(1):
                t = text.as_py() or ""
                digests.append(hashlib.sha256(t.encode().translate(None, SPACES)).digest())
                lengths.append(len(t))
            if not digests:
                continue
            prints = np.frombuffer(b"".join(d[:8] for d in digests), ">u8")
            owner = (prints % np.uint64(owners)).astype(np.int64)
            value = (prints // np.uint64(owners) & np.uint64(2**bits - 1)).astype(np.int64)
            order = np.lexsort((value, owner))
            groups, first = np.unique(owner[order], return_index=True)
            ends = np.append(first[1:], len(order))
            columns = pa.StructArray.from_arrays(
                [batch.column(0).take(pa.array(order)), pa.array([digests[i] for i in order], pa.binary()),
                 pa.array(np.array(lengths, np.int64)[order])], names=["doc_id", "digest", "length"])
            parts = [value[order[a:b]] for a, b in zip(first, ends)]
            ks = [_rice_parameter(p) for p in parts]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(groups), secrets.randbits(63), np.int64)), pa.array(groups),
                pa.array(ks, pa.int64()), pa.array(ends - first),
                pa.array([rice_encode(p, k) for p, k in zip(parts, ks)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), columns),
            ], names=["chunk", "owner", "k", "n", "codes", "members"])

    def answer(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_numpy()
        values = np.concatenate([rice_decode(c.as_py(), n, k) for c, n, k in
                                 zip(table["codes"], sizes, table["k"].to_numpy())])
        order = np.argsort(values, kind="stable")
        same = np.diff(values[order]) == 0
        twice = np.zeros(len(values), bool)
        twice[order] = np.append(same, False) | np.insert(same, 0, False)
        ends = np.cumsum(sizes)
        maps = [np.packbits(twice[e - n:e]).tobytes() for e, n in zip(ends, sizes)]
        return pa.table({"chunk": table["chunk"], "owner": table["owner"], "bitmap": pa.array(maps, pa.binary())})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            members = batch.column("members")
            flat = members.flatten()
            marks = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8))[:len(m)].astype(bool)
                     for b, m in zip(batch.column("bitmap"), members)]
            doc_id, digest, length = flat.flatten()
            yield pa.RecordBatch.from_arrays([doc_id, digest, length, pa.array(np.concatenate(marks))],
                                             names=["doc_id", "digest", "length", "suspect"])

    chunks = stored(docs.mapInArrow(fingerprint, chunk_schema), "fingerprints")
    answers = (chunks.select("chunk", "owner", "k", "n", "codes").groupBy("owner")
               .applyInArrow(answer, "chunk long, owner long, bitmap binary"))
    rows = stored(chunks.select("chunk", "owner", "members").join(answers, ["chunk", "owner"])
                  .mapInArrow(unpack, T.StructType([*member.fields, T.StructField("suspect", T.BooleanType())])),
                  "suspects")

    suspects = rows.filter("suspect")
    normal = F.translate(F.coalesce("text", F.lit("")), SPACES.decode(), "")
    same_text = (keep_listed(docs, "doc_id", suspects.select("doc_id"), "doc_id")
                 .select("doc_id", normal.alias("normal"),
                         F.length(F.coalesce("text", F.lit(""))).cast("long").alias("length"))
                 .groupBy(F.unhex(F.sha2("normal", 256)).alias("digest"), "normal", "length")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")))
    best = F.min(F.struct((-F.col("length")).alias("rank"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = (same_text.groupBy("digest")
              .agg(F.sum("n").alias("group_size"), best.alias("best"),
                   (F.min("normal") == F.max("normal")).alias("equal"))
              .select("digest", F.col("best.doc_id").alias("keep_id"),
                      F.when(F.col("equal"), F.col("group_size"))
                      .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
                      .alias("group_size")))
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    single = rows.filter("NOT suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), sha)
    return single.unionByName(suspects.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), sha))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns unchanged.

    Each row is judged by its own text, also where ids are missing or shared.
    """
    rows, key = with_row_keys(docs, id_col)
    verdict = stored(exact_duplicates(rows, key, text_col), "copies")
    return drop_listed(rows, key, verdict.filter("NOT kept"), "doc_id").drop(key)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group every document with its exact copies and name the one that stays."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
