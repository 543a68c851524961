"""Token-id files: a corpus as range-coded blocks of ids, in document order.

A file is a Parquet file of segments. A segment holds some consecutive
documents: their ids, their token counts, and the documents' ids one after the
other, cut into blocks of equal length that are coded and checksummed each on
its own (the last one is filled up with zeros). Spark's writer commits the
files, so a lost executor leaves no half-written one behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.encoding import encoder, tokenizer_path
from tripmart.llm.range_coder import BLOCK, decode_blocks, encode_blocks
from tripmart.llm.words import slices
from tripmart.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
# Ids collected before a segment is closed; a longer document has a segment of its own.
SEGMENT_IDS = 1 << 22


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(path)
        vocabulary = tokenizer.tokenizer.get_vocab_size()
        file_no = TaskContext.get().partitionId()
        docs, sizes, ids, number, waiting = [], [], [], 0, 0

        def segment() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            blocks = encode_blocks(np.append(flat, np.zeros(-len(flat) % BLOCK, flat.dtype)).reshape(-1, BLOCK),
                                   vocabulary)
            names = pa.concat_arrays(docs)
            ends = pa.array([0, len(names)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array([file_no], pa.int32()), pa.array([number], pa.int32()), pa.array([len(flat)], pa.int64()),
                pa.array([vocabulary], pa.int32()), pa.ListArray.from_arrays(ends, names),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sizes))), pa.array([blocks], pa.list_(pa.binary())),
            ], names=["file", "segment", "n_ids", "vocabulary", "doc_ids", "n_tokens", "blocks"])

        for batch in batches:
            for s in slices(batch.column(1)):
                flat, counts = tokenizer.encode(s, end_id)
                docs.append(batch.column(0).slice(s.first, s.n))
                sizes.append(counts)
                ids.append(flat)
                waiting += len(flat)
                if waiting >= SEGMENT_IDS:
                    yield segment()
                    docs, sizes, ids, number, waiting = [], [], [], number + 1, 0
        if docs:
            yield segment()
    return run


def write_token_files(docs: DataFrame, folder: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Write every document's token ids to files in ``folder``, in ascending id order.

    A document is its ids by the tokenizer file at ``path`` and then ``end_id``;
    a null text is empty, a null id comes first, repeated rows are written each,
    and no rows give a folder without segments.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(path, end_id), f"file int, segment int, n_ids long, vocabulary int, doc_ids array<{kind}>, "
                 "n_tokens array<long>, blocks array<binary>")
     .write.parquet(folder))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            blocks = row.column("blocks")[0].as_py()
            ids = decode_blocks(blocks, BLOCK, row.column("vocabulary")[0].as_py()).ravel()
            sizes = row.column("n_tokens").flatten().to_numpy()
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([
                pa.repeat(row.column("file")[0], len(sizes)), pa.repeat(row.column("segment")[0], len(sizes)),
                row.column("doc_ids").flatten(), pa.array(ends - sizes), pa.array(sizes),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids[:ends[-1]].view(np.int32))),
            ], names=["file", "segment", "doc_id", "at", "n_tokens", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _decode(batches):
        ids = batch.column("ids")
        ends = ids.offsets.to_numpy()
        raw = memoryview(ids.values.to_numpy().astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(crc, pa.int64())],
                                         names=[*batch.schema.names[:5], "ids_crc32"])


def _with_start(read: DataFrame, segments: DataFrame) -> DataFrame:
    """Replace a document's place in its segment by its place in the whole corpus.

    Only one small row for each segment (millions of ids) is ordered.
    """
    before = Window.orderBy("file", "segment").rowsBetween(Window.unboundedPreceding, -1)
    base = segments.select("file", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return (read.join(base, ["file", "segment"]).withColumn("start", F.col("base") + F.col("at"))
            .drop("file", "segment", "base", "at"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids, start`` of every document in the files; checksums are verified."""
    segments = spark.read.parquet(folder)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    return _with_start(segments.mapInArrow(
        _decode, f"file int, segment int, doc_id {kind}, at long, n_tokens long, ids array<int>"), segments)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, without passing the ids on."""
    segments = spark.read.parquet(folder)
    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    read = segments.mapInArrow(
        _digest, f"file int, segment int, doc_id {kind}, at long, n_tokens long, ids_crc32 long")
    return _with_start(read, segments).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and describe what each file holds."""
    folder = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer_path(TOKENIZER))
    return token_digests(spark, folder)
