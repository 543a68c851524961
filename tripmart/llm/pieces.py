"""SentencePiece encoding and decoding with a relational lattice.

A text is cut where no piece can reach across: before a run of spaces and before
every line break. For each distinct word of the corpus the substrings up to the
longest piece's length are exploded and joined to the piece table; the matches
are the edges of the word's lattice. The model is a byte-pair one, so its scores
are the ranks of merges: starting from single characters, the best-ranked edge
that joins two neighbouring parts is taken until none is left. Documents then
look their words up. Words seen too rarely for the bounded lexicon, and very
long ones, get the same merges where they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.encoding import tokenizer_path
from tripmart.llm.store import stored
from tripmart.llm.words import Slice, hash_spans, slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Words that every task holds with their pieces; rarer ones are segmented in place.
LEXICON_WORDS = 1 << 22
LONGEST_WORD = 64


def merge(size: int, score: Callable[[tuple[int, int]], float | None]) -> list[tuple[int, int]]:
    """Spans of ``size`` characters that are left after all merges of neighbouring ones.

    ``score`` gives the score of the piece on a span, or None. The merge with the
    highest score comes first, of equal ones the leftmost.
    """
    stop, before = list(range(1, size + 1)), list(range(-1, size))
    ways = [(-rank, i, i + 1, i + 2) for i in range(size - 1) if (rank := score((i, i + 2))) is not None]
    heapify(ways)
    while ways:
        _, start, middle, end = heappop(ways)
        if stop[start] != middle or stop[middle] != end:
            continue
        stop[start], stop[middle] = end, 0
        if end < size:
            before[end] = start
            if (rank := score((start, stop[end]))) is not None:
                heappush(ways, (-rank, start, end, stop[end]))
        if start and (rank := score((before[start], end))) is not None:
            heappush(ways, (-rank, before[start], start, end))
    return [(start, end) for start, end in enumerate(stop) if end]


@dataclass
class Pieces:
    """The piece table of a model: normal pieces with their scores, and the ids of single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    text: list[bytes]

    @classmethod
    def load(cls, path: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, scores, byte_ids, text = {}, {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                text.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                text.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                text.append(piece.replace(SPACE, " ").encode())
        return cls(ids, scores, byte_ids, text)

    @property
    def longest(self) -> int:
        return max(map(len, self.ids))

    def segment(self, word: str) -> list[int]:
        """Ids of one word after the model's merges."""
        word = word.replace(" ", SPACE)
        return self.spell(word, merge(len(word), lambda span: self.scores.get(word[span[0]:span[1]])))

    def spell(self, word: str, spans: list[tuple[int, int]]) -> list[int]:
        """Ids of the spans of ``word``; a character without a piece gives its bytes."""
        out = []
        for start, end in spans:
            piece = self.ids.get(word[start:end])
            out += [self.byte_ids[b] for b in word[start:end].encode()] if piece is None else [piece]
        return out


def _words(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of a slice's words, each from a run of spaces or a line break to the next, and the words per row."""
    space = s.data == 0x20
    # the space mark itself may stand in a text, and then belongs to the run
    mark = np.zeros(len(s.data), bool)
    mark[2:] = (s.data[:-2] == 0xE2) & (s.data[1:-1] == 0x96) & (s.data[2:] == 0x81)
    cut = np.zeros(len(s.data) + 1, bool)
    cut[:-1] = space | (s.data == 0x0A)
    cut[1:-1] &= ~(space[1:] & (space | mark)[:-1])
    cut[s.borders] = True
    at = np.flatnonzero(cut)
    return at[:-1], at[1:], np.diff(np.searchsorted(at[:-1], s.borders))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in slices(batch.column(0)):
            start, end, _ = _words(s)
            _, first, n = np.unique(hash_spans(s.data, start, end), return_index=True, return_counts=True)
            raw = s.data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n)], names=["word", "n"])


def _merge_edges(pieces: Pieces):
    """Apply the merges of each word's lattice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = batch.column("edges")
            start, end, score = (x.to_pylist() for x in edges.flatten().flatten())
            ends, first, ids = np.cumsum(edges.value_lengths().to_numpy()).tolist(), 0, []
            for word, last in zip(batch.column("word").to_pylist(), ends):
                lattice = dict(zip(zip(start[first:last], end[first:last]), score[first:last]))
                ids.append(pieces.spell(word.replace(" ", SPACE), merge(len(word), lattice.get)))
                first = last
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.list_(pa.int32()))],
                                             names=["word", "ids"])
    return run


def segment_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``(word, ids)`` for every row of ``words(word)``; words must be distinct and not empty."""
    spark = words.sparkSession
    table = F.broadcast(spark.createDataFrame(pa.table({
        "piece": list(pieces.scores), "score": pa.array(pieces.scores.values(), pa.float64())})))
    size = F.length("plain")
    edge = F.struct((F.col("start") - 1).alias("start"), (F.col("start") + F.col("n") - 1).alias("end"), "score")
    edges = (words.withColumn("plain", F.translate("word", " ", SPACE))
             .select("word", "plain", F.explode(F.sequence(F.lit(1), size)).alias("start"))
             .select("word", "plain", "start", F.explode(F.sequence(
                 F.lit(1), F.least(F.lit(pieces.longest), size - F.col("start") + 1))).alias("n"))
             .select("word", "start", "n", F.substring("plain", F.col("start"), F.col("n")).alias("piece"))
             .join(table, "piece", "left").filter("score IS NOT NULL OR n = 1")
             .select("word", F.when(F.col("score").isNotNull() & (F.col("n") > 1), edge).alias("edge")))
    return (edges.groupBy("word").agg(F.collect_list("edge").alias("edges"))
            .mapInArrow(_merge_edges(pieces), "word string, ids array<int>"))


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known, begin, size, flat = shared.value
        for batch in batches:
            for s in slices(batch.column(1)):
                start, end, counts = _words(s)
                hashes, first, which = np.unique(
                    hash_spans(s.data, start, end), return_index=True, return_inverse=True)
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                missing = np.flatnonzero(known[at] != hashes) if len(known) else np.arange(len(hashes))
                raw = s.data.tobytes()
                rare = [pieces.segment(raw[start[i]:end[i]].decode()) for i in first[missing]]
                n = size[at] if len(known) else np.zeros(len(hashes), np.int64)
                a = begin[at] if len(known) else np.zeros(len(hashes), np.int64)
                n[missing] = [len(x) for x in rare]
                a[missing] = len(flat) + np.cumsum(n[missing]) - n[missing]
                extra = np.fromiter((i for x in rare for i in x), np.int32)
                n, a = n[which], a[which]
                total = np.cumsum(n)
                place = np.arange(int(n.sum())) + np.repeat(a - (total - n), n)
                held = place < len(flat)
                ids = np.empty(len(place), np.int32)
                ids[held], ids[~held] = flat[place[held]], extra[place[~held] - len(flat)]
                ends = np.append(0, total)[np.append(0, np.cumsum(counts))]
                part = batch.slice(s.first, s.n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                    names=["doc_id", "n_pieces", "ids"])
    return run


def encode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
           lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id, n_pieces, ids``: every document as pieces of the byte-pair SentencePiece model at ``path``.

    The ids are those of the model's own encoder. A text gets a space before it, as that encoder gives it. Null and
    empty texts have no pieces. Characters without a piece become their bytes,
    so decoding always restores the text. Repeated rows are encoded each; other
    columns are ignored.
    """
    spark = docs.sparkSession
    pieces = Pieces.load(path)
    text = F.when(F.col(text_col) != "", F.concat(F.lit(" "), F.col(text_col)))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    words = stored(docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word")
                   .agg(F.sum("n").alias("n")).filter(F.length("word") <= LONGEST_WORD).filter("n > 1"), "words")
    held, least = 0, 1
    for n, count in words.groupBy(F.least("n", F.lit(1 << 16)).alias("n")).count().orderBy(F.desc("n")).collect():
        held += count
        if held > lexicon_words:
            least = n
            break
    lexicon = segment_words(words.filter(F.col("n") > least).select("word"), pieces).toArrow()
    listed = lexicon["word"].combine_chunks()
    hashes = [np.zeros(0, np.uint64)]
    for s in slices(listed):
        hashes.append(hash_spans(s.data, s.borders[:-1], s.borders[1:]))
    ids = lexicon["ids"].combine_chunks()
    size = np.diff(ids.offsets.to_numpy()).astype(np.int64)
    flat = ids.flatten().to_numpy().astype(np.int32)
    known = np.concatenate(hashes)
    begin = np.cumsum(size) - size
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast((pieces, known[order], begin[order], size[order], flat))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_encode(shared), f"doc_id {kind}, n_pieces long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; no ids give an empty text."""
    text = Pieces.load(path).text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join([text[i] for i in ids.as_py() or []])[1:].decode(errors="replace")
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model."""
    return encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path(MODEL))
