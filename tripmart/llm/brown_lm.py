"""Score texts with a class-based bigram language model (Brown clusters).

Words are assigned to classes by exchange clustering: a word moves to the class
that raises the likelihood of the class bigrams most. The most frequent words
move one after another, several times; then every other word of the training
text joins the class whose neighbours are most like its own. A word's probability is that of its
class after the class before it, times its share of its class. Words that the
training text lacks have no class, and their share of all words as probability.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.store import stored
from tripmart.llm.words import Slice, hash_spans, lower_ascii, slices, word_spans

# Words that shape the classes before all others join them, and the number of classes.
CLUSTERED_WORDS = 4096
CLASSES = 48
EXCHANGES = 5
# Words whose counts and classes every task holds; those of all others are joined.
HELD_COUNTS = 1 << 18
ADDED = 0.1
# Weight of a class's overall share against the bigram counts, in tokens.
SMOOTHING = 20.0

_END = np.uint64(1)
_KINDS = 33
_END_KIND = _KINDS - 1
# Last bytes in 32 kinds: letters a to z, digits, four kinds of marks and other characters.
_KIND = np.full(256, 31)
_KIND[97:123] = np.arange(26)
_KIND[48:58] = 26
for _i, _marks in enumerate((b".", b",", b"!?;:", b"\"')]}>%$*&#|-"), 27):
    _KIND[list(_marks)] = _i


def _tokens(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and last-byte kind of every word, an end token after each row, and the tokens per row."""
    start, end, counts = word_spans(s)
    data = lower_ascii(s.data)
    stops = np.cumsum(counts)
    return (np.insert(hash_spans(data, start, end), stops, _END),
            np.insert(_KIND[data[end - 1]] if len(end) else np.zeros(0, np.int64), stops, _END_KIND), counts + 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_tokens(s)[0] for s in slices(batch.column(0))]
        if parts:
            word, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def _units(words: np.ndarray, kinds: np.ndarray, clustered: np.ndarray) -> np.ndarray:
    """Clustered words by number, then the kinds of all other tokens."""
    at = _find(clustered, words)
    return np.where(at >= 0, at, len(clustered) + kinds)


def _before(units: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """The token before each token; a text starts after an end."""
    previous = np.roll(units, 1)
    previous[np.cumsum(counts) - counts] = end
    return previous


def _count_pairs(clustered: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(clustered) + _KINDS
        for batch in batches:
            pairs = []
            for s in slices(batch.column(0)):
                words, kinds, counts = _tokens(s)
                units = _units(words, kinds, clustered)
                pairs.append(_before(units, counts, size - 1) * size + units)
            if pairs:
                pair, n = np.unique(np.concatenate(pairs), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((pair // size).astype(np.int32)), pa.array((pair % size).astype(np.int32)), pa.array(n)],
                    names=["a", "b", "n"])
    return run


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def _likelihood(table: np.ndarray) -> float:
    return float(_xlogx(table).sum() - _xlogx(table.sum(axis=0)).sum() - _xlogx(table.sum(axis=1)).sum())


def _move_words(after: np.ndarray, before: np.ndarray, classes: np.ndarray, n_words: int, n_free: int) -> np.ndarray:
    """One pass of exchanges, most frequent words first.

    ``after[w, c]`` and ``before[w, c]`` count the tokens of class c after and
    before word w; the class table is kept current as words move.
    """
    classes = classes.copy()
    table = np.zeros((after.shape[1],) * 2)
    np.add.at(table, classes, after)
    for w in np.argsort(-after[:n_words].sum(axis=1), kind="stable"):
        row, column, old = after[w], before[w], classes[w]
        table[old] = np.maximum(table[old] - row, 0)
        table[:, old] = np.maximum(table[:, old] - column, 0)
        rows, columns = table[:n_free], table[:, :n_free].T
        gain = (_xlogx(rows + row) - _xlogx(rows) + _xlogx(columns + column) - _xlogx(columns)).sum(axis=1)
        for side, own in ((rows.sum(axis=1), row.sum()), (columns.sum(axis=1), column.sum())):
            gain -= _xlogx(side + own) - _xlogx(side)
        classes[w] = new = int(gain.argmax())
        table[new] += row
        table[:, new] += column
    return classes


def cluster(pairs: DataFrame, n_words: int, n_classes: int = CLASSES,
            exchanges: int = EXCHANGES) -> tuple[np.ndarray, np.ndarray]:
    """Class of every unit, and the class bigram counts, from unit bigrams ``pairs(a, b, n)``.

    Each exchange pass sums the bigrams by word and neighbouring class with
    Spark; what returns is bounded by the number of clustered words and classes.
    """
    spark = pairs.sparkSession
    size = n_words + _KINDS
    classes = np.concatenate([np.arange(n_words) % n_classes, n_classes + np.arange(_KINDS)])
    best: tuple[float, np.ndarray, np.ndarray] | None = None
    for step in range(exchanges + 1):
        names = F.broadcast(spark.createDataFrame(
            pa.table({"unit": pa.array(np.arange(size, dtype=np.int32)), "class": pa.array(classes.astype(np.int32))})))
        sums = []
        for word, neighbour in (("a", "b"), ("b", "a")):
            found = (pairs.join(names.withColumnRenamed("unit", neighbour), neighbour)
                     .groupBy(word, "class").agg(F.sum("n").alias("n")).toArrow().to_pandas())
            matrix = np.zeros((size, n_classes + _KINDS))
            matrix[found[word], found["class"]] = found["n"]
            sums.append(matrix)
        table = np.zeros((n_classes + _KINDS,) * 2)
        np.add.at(table, classes, sums[0])
        if best is None or _likelihood(table) > best[0]:
            best = (_likelihood(table), classes, table)
        if step < exchanges:
            classes = _move_words(*sums, classes, n_words, n_classes)
    return best[1], best[2]


def _count_neighbours(clustered: np.ndarray, classes: np.ndarray, width: int):
    """Classes after (from 0) and before (from ``width``) every word that is not clustered yet.

    One row per batch and word: ``around`` lists each class and how often it
    stands there, as one number (times * 2 * ``width`` + class).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column(0)):
                words, kinds, counts = _tokens(s)
                found = classes[_units(words, kinds, clustered)]
                free = np.flatnonzero((_find(clustered, words) < 0) & (words != _END))
                before = _before(found, counts, width - 1)
                word, at = np.unique(words[free], return_inverse=True)
                near = np.concatenate([found[free + 1], width + before[free]])
                pair, n = np.unique(np.tile(at, 2) * 2 * width + near, return_counts=True)
                ends = np.searchsorted(pair, np.arange(len(word) + 1) * 2 * width)
                around = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(n * 2 * width + pair % (2 * width)))
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), around], names=["word", "around"])
    return run


def _join_classes(table: np.ndarray, n_free: int):
    """The class that makes the classes around each word most likely, given the class bigrams ``table``.

    Words are judged apart from each other, so a class nearly without words gets
    no credit for being free: its neighbours are expected as in all text.
    """
    width, total = len(table), max(table.sum(), 1)
    chances = []
    for side in (table, table.T):
        expected = SMOOTHING * np.maximum(side.sum(axis=0), ADDED) / total
        chances.append(np.log((side[:n_free] + expected) / (side[:n_free].sum(axis=1, keepdims=True) + SMOOTHING)).T)
    chances = np.concatenate(chances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                lists = part.column(1)
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                n, near = np.divmod(lists.flatten().to_numpy(), 2 * width)
                fit = np.add.reduceat(chances[near] * n[:, None], np.flatnonzero(np.diff(row, prepend=-1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.bincount(row, n * (near < width)).astype(np.int64)),
                     pa.array(fit.argmax(axis=1).astype(np.int32))], names=["word", "n", "class"])
    return run


def _class_pairs(words: np.ndarray, counts: np.ndarray, held: np.ndarray,
                 classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Class bigram of each token and the one before it, or -1 where a class is not held, and what is left to join.

    The rest has one row per unknown word: ``word``, the unknown word before it
    as ``other``, or the known class before it (``near`` from 0) or after it
    (``near`` from the number of classes); ``at`` is the token's place.
    """
    width = CLASSES + 1
    place = _find(held, words)
    found = np.where(place >= 0, classes[place], -1) if len(held) else place
    previous = np.roll(np.arange(len(words)), 1)
    first = np.cumsum(counts) - counts
    previous[first] = first + counts - 1  # a text starts after an end, as the one that closes it
    before = found[previous]
    pair = np.where((found >= 0) & (before >= 0), before * width + found, -1)
    own, next_only = np.flatnonzero(found < 0), np.flatnonzero((found >= 0) & (before < 0))
    at = np.concatenate([own, next_only])
    word = np.concatenate([words[own], words[previous[next_only]]]).view(np.int64)
    other = np.concatenate([words[previous[own]], np.zeros(len(next_only), np.uint64)]).view(np.int64)
    lone = np.concatenate([before[own] >= 0, np.ones(len(next_only), bool)])
    near = np.concatenate([before[own], width + found[next_only]]).astype(np.int32)
    return pair, at, pa.StructArray.from_arrays(
        [pa.array(word), pa.array(other, mask=lone), pa.array(near, mask=~lone)], names=["word", "other", "near"])


def _with_pairs(rest: DataFrame, known: DataFrame) -> DataFrame:
    """``rest(word, other, near)`` with the class bigram as ``pair`` (null for unseen words) and the word's ``n``."""
    width = CLASSES + 1
    found = rest.join(known, "word", "left")
    one = found.filter("other IS NULL").withColumn("pair", F.when(
        F.col("near") < width, F.col("near") * width + F.col("class")).otherwise(
        F.col("class") * width + F.col("near") - width))
    both = found.filter("other IS NOT NULL").join(
        known.select(F.col("word").alias("other"), F.col("class").alias("before")), "other", "left")
    both = both.withColumn("pair", F.col("before") * width + F.col("class")).drop("before")
    return one.unionByName(both).drop("class", "other")


def _count_class_pairs(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, classes = shared.value
        for batch in batches:
            for s in slices(batch.column(0)):
                words, _, counts = _tokens(s)
                pair, _, rest = _class_pairs(words, counts, held, classes)
                pair, n = np.unique(pair[pair >= 0], return_counts=True)
                empty = pa.nulls(len(pair), pa.int64())
                columns = [pa.concat_arrays([empty, rest.field(0)]), pa.concat_arrays([empty, rest.field(1)]),
                           pa.concat_arrays([pa.array(pair.astype(np.int32)), rest.field(2)]),
                           pa.array(np.append(n, np.ones(len(rest), np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "other", "near", "times"])
    return run


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, classes, log_held, bonus = shared.value
        for batch in batches:
            for s in slices(batch.column(2)):
                words, _, counts = _tokens(s)
                row = np.repeat(np.arange(s.n), counts)
                pair, at, rest = _class_pairs(words, counts, held, classes)
                extra = np.where(pair >= 0, bonus[pair], 0.0)
                place = _find(held, words)
                known = place >= 0
                order = np.argsort(row[at], kind="stable")
                lists = pa.array(np.append(0, np.cumsum(np.bincount(row[at], minlength=s.n))), pa.int32())
                part = batch.slice(s.first, s.n)
                yield pa.RecordBatch.from_arrays([
                    pa.array(secrets.randbits(62) + np.arange(s.n, dtype=np.int64)), part.column(0), part.column(1),
                    pa.array(counts), pa.array(np.bincount(row[known], minlength=s.n)),
                    pa.array(np.bincount(row[known], log_held[place[known]], minlength=s.n)),
                    pa.array(np.bincount(row, extra, minlength=s.n)),
                    pa.ListArray.from_arrays(lists, rest.take(pa.array(order))),
                ], names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "extra", "rest"])
    return run


def word_classes(training: DataFrame, counts: DataFrame) -> DataFrame:
    """``word, n, class`` of every word in ``training(text)``, whose ``counts(word, n)`` are given."""
    spark = training.sparkSession
    top = (counts.filter(F.col("word") != int(_END)).orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS)
           .toArrow().to_pandas())
    top = top.iloc[np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))]
    clustered = top["word"].to_numpy(np.int64).view(np.uint64)
    pairs = stored(training.mapInArrow(_count_pairs(clustered), "a int, b int, n long")
                   .groupBy("a", "b").agg(F.sum("n").alias("n")), "pairs")
    classes, table = cluster(pairs, len(clustered))
    first = spark.createDataFrame(pa.table({
        "word": pa.array(clustered.view(np.int64)), "n": pa.array(top["n"].to_numpy(np.int64)),
        "class": pa.array(classes[:len(clustered)].astype(np.int32))}))
    end = counts.filter(F.col("word") == int(_END)).select("word", "n", F.lit(CLASSES).alias("class"))
    others = (training.mapInArrow(_count_neighbours(clustered, classes, len(table)), "word long, around array<long>")
              .repartition("word").groupBy("word").agg(F.flatten(F.collect_list("around")).alias("around"))
              .mapInArrow(_join_classes(table, CLASSES), "word long, n long, class int"))
    return stored(first.unionByName(end).unionByName(others), "classes")


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    held_counts: int = HELD_COUNTS) -> DataFrame:
    """log10 probability of every document under a unigram model and under the class model.

    Words are runs of characters other than ASCII white space with A-Z
    lower-cased; each text is closed by an end token. Both models learn from the
    documents whose id, as text, has a CRC-32 that 10 does not divide; a null id
    counts among those. Null and blank texts are one end token. Repeated rows
    count and are scored each; other columns are ignored. Every task holds the
    ``held_counts`` most frequent words; that number changes no score. Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 10 == 0, F.lit(False))
    docs = docs.select(F.col(id_col).alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    training = docs.filter("NOT held_out").select("text")
    counts = stored(training.mapInArrow(_count_words, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    norm = total + ADDED * (types + 1)
    known = word_classes(training, counts)
    top = known.orderBy(F.desc("n"), "word").limit(held_counts).toArrow().to_pandas()
    top = top.iloc[np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))]
    held, held_classes = top["word"].to_numpy(np.int64).view(np.uint64), top["class"].to_numpy(np.int64)

    width = CLASSES + 1
    found = stored(training.mapInArrow(_count_class_pairs(spark.sparkContext.broadcast((held, held_classes))),
                                       "word long, other long, near int, times long"), "class_pairs")
    found = found.filter("word IS NULL").select(F.col("near").alias("pair"), "times").unionByName(
        _with_pairs(found.filter("word IS NOT NULL"), known).select("pair", "times"))
    table, mass = np.zeros(width * width), np.zeros(width)
    for pair, times in found.groupBy("pair").agg(F.sum("times")).collect():
        table[pair] = times
    for own, n, words in known.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        mass[own] = n + ADDED * words
    table, share = table.reshape(width, width), np.maximum(mass, ADDED) / norm
    # words never seen keep their share, whatever stands before them
    seen_share = 1 - ADDED / norm
    follows = (table + SMOOTHING * share / share.sum()) / (table.sum(axis=1, keepdims=True) + SMOOTHING)
    bonus = np.log10(np.maximum(follows * seen_share / share, 1e-300)).ravel()
    shared = spark.sparkContext.broadcast(
        (held, held_classes, np.log10((top["n"].to_numpy(np.float64) + ADDED) / norm), bonus))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.mapInArrow(_score(shared), f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
                                    "base double, extra double, rest array<struct<word: long, other: long, near: int>>"),
                    "scored")
    bonuses = spark.createDataFrame(pa.table({"pair": pa.array(np.arange(width * width, dtype=np.int32)),
                                              "bonus": pa.array(bonus)}))
    seen, itself = F.coalesce("n", F.lit(0)), F.coalesce(F.col("near") < width, F.lit(True))
    rest = (_with_pairs(scored.select("row", F.inline("rest")), known).join(F.broadcast(bonuses), "pair", "left")
            .groupBy("row").agg(F.count_if(itself & (seen > 0)).alias("more_known"),
                                F.sum(F.when(itself, F.log10((seen + ADDED) / norm)).otherwise(0.0)).alias("more_base"),
                                F.sum(F.coalesce("bonus", F.lit(0.0))).alias("more_extra")))
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("extra") + F.coalesce("more_extra", F.lit(0.0))).alias("score"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with models learnt from nine tenths of them."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
