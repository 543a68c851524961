"""Audit how the wording of each source differs from its language and from the language's other sources.

Every language keeps the terms that enough of its documents hold. A source's
divergence on a term compares the term's smoothed share in the source with its
share elsewhere; all arithmetic is on whole numbers.

The most telling terms are found by ranking count cells: terms with the same
count in the source and in the language diverge equally, so the divergence is
computed once per pair of counts, the cells are ranked by how many terms stand
before them, and only the terms of cells that reach the report are listed.
Sources are compared with each other block by block of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.store import stored
from tripmart.llm.words import Slice, hash_spans, lower_ascii, mix, slices, word_spans

MIN_DOCS = 3
TOP_TERMS = 200
# Text that a task counts before it hands its counts on.
COUNTED_BYTES = 4 << 20
# Counts that one task compares between all sources of a language.
BLOCK_ROWS = 1 << 18
# Shares held at once while sources are compared.
SLICE_SHARES = 1 << 18

# A term is a run of ASCII letters, lower-cased, and of characters beyond ASCII; all other bytes part terms.
_TERM = lower_ascii(np.arange(256, dtype=np.uint8))
_TERM[:65] = _TERM[91:97] = _TERM[123:128] = 0x20


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, slice by slice."""
    for batch in batches:
        lang, source = (batch.column(c) for c in (0, 1))
        for s in slices(batch.column(2), COUNTED_BYTES):
            pair = pa.StructArray.from_arrays([lang.slice(s.first, s.n), source.slice(s.first, s.n)], names=["l", "s"])
            names = pa.compute.binary_join_element_wise(*(pa.compute.cast(f, pa.string()) for f in pair.flatten()), "\0")
            group = names.dictionary_encode().indices.to_numpy()
            text = Slice(s.first, _TERM[s.data], s.borders)
            start, end, counts = word_spans(text)
            word, row = hash_spans(text.data, start, end), np.repeat(np.arange(s.n, dtype=np.uint64), counts)
            # first each document's own terms, then those of all documents of a source
            _, at, n = np.unique(mix(word + mix(row)), return_index=True, return_counts=True)
            own = mix(word[at] + mix(group[row[at].astype(np.int64)].astype(np.uint64)))
            _, first, which = np.unique(own, return_index=True, return_inverse=True)
            at = at[first]
            size = end[at] - start[at]
            border = np.append(0, np.cumsum(size))
            letters = text.data[np.arange(border[-1]) + np.repeat(start[at] - border[:-1], size)]
            terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(border), pa.py_buffer(letters))
            place = pa.array(row[at].astype(np.int64) + s.first)
            yield pa.RecordBatch.from_arrays(
                [lang.take(place), source.take(place), terms.cast(pa.string()),
                 pa.array(np.bincount(which, n, len(at)).astype(np.int64)), pa.array(np.bincount(which, minlength=len(at)))],
                names=["lang", "source", "term", "n", "docs"])


def _compare_sources(table: pa.Table) -> pa.Table:
    """Divergence of each source from each other one, summed over the terms of a block.

    Rows without a term hold the share of terms that a source lacks.
    """
    source, term = (table[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    names, who, what = source.dictionary, source.indices.to_numpy(), term.indices
    share, base = table["share"].to_numpy(), what.is_null().to_numpy(zero_copy_only=False)
    missing = np.zeros(len(names), np.int64)
    missing[who[base]] = share[base]
    who, what, share = who[~base], what.drop_null().to_numpy(), share[~base]
    order = np.argsort(what, kind="stable")
    who, what, share = who[order], what[order], share[order]
    total = np.zeros((len(names), len(names)), np.int64)
    step = max(1, SLICE_SHARES // len(names))
    for low in range(0, len(term.dictionary), step):
        a, b = np.searchsorted(what, [low, low + step])
        held = np.repeat(missing[:, None], min(step, len(term.dictionary) - low), axis=1)
        held[who[a:b], what[a:b] - low] = share[a:b]
        for one in range(len(names)):
            total[one] += ((held[one] - held) ** 2 // held).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": total[one, other]})


def _share(count: str, total: str) -> Column:
    """``1 + floor(1000000000 * (count + 1) / (total + terms))``, in decimals that can't overflow."""
    return F.expr(f"1L + (cast({count} + 1 as decimal(19,0)) * 1000000000BD) div cast({total} + terms as decimal(20,0))")


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs(text, lang, source)``.

    Part ``pair`` ranks all other sources of the language by how far the source
    diverges from them over all kept terms; part ``term`` ranks the ``top_terms``
    terms that the source uses more than its language does. A term is kept if at
    least ``min_docs`` documents of the language hold it. With ``p`` the source's
    share and ``q`` the other's, a term diverges by ``(p - q)^2 / q``, rounded
    down. Equal values rank in the items' UTF-8 order.

    Null texts, languages and sources count as empty. Repeated rows count each.
    A source without terms has pairs but no terms; the only source of a language
    without terms has no row. No rows for no rows. Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .filter(F.col("docs") >= min_docs).drop("docs"))
    counts = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("rows"))
    groups = stored(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0), "groups")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(counts, groups).withColumn("rank", F.row_number().over(order))
    parts = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.col("rank").cast("int").alias("rank"))
             for part, df in (("pair", pairs), ("term", _top_terms(counts, groups, top_terms)))]
    return parts[0].unionByName(parts[1])


def _top_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms a source uses more than its language does, found through cells of equal counts."""
    keys = ["lang", "source"]
    cells = (counts.groupBy(*keys, "n", "lang_n").agg(F.count(F.lit(1)).alias("size")).join(groups, keys)
             .select(*keys, "n", "lang_n", "size", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
             .filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")))
    cells = stored(cells.drop("p", "q"), "cells")
    # several cells may diverge equally; their terms are ranked together
    before = F.sum("size").over(Window.partitionBy(*keys).orderBy(F.desc("value"))) - F.col("size")
    reached = (cells.groupBy(*keys, "value").agg(F.sum("size").alias("size"))
               .withColumn("before", before).filter(F.col("before") < top).drop("size"))
    chosen = cells.drop("size").join(reached, [*keys, "value"])
    place = F.row_number().over(Window.partitionBy(*keys, "value").orderBy("term"))
    return (counts.join(chosen, [*keys, "n", "lang_n"]).withColumn("place", place).filter(F.col("place") <= top)
            .withColumn("rank", F.col("before") + F.col("place")).filter(F.col("rank") <= top)
            .withColumnRenamed("term", "item"))


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Each source's divergence from each other source of its language."""
    blocks = groups.groupBy("lang").agg(F.ceil(F.sum("rows") / BLOCK_ROWS).alias("blocks"))
    named = groups.select("lang", "source", "total", "terms").join(blocks, "lang").filter("blocks > 0")
    held = counts.join(named, ["lang", "source"]).select(
        "lang", "source", "term", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), _share("n", "total").alias("share"))
    lacked = named.select("lang", "source", F.lit(None).cast("string").alias("term"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                          _share("0L", "total").alias("share"))
    sums = (held.unionByName(lacked).groupBy("lang", "block")
            .applyInArrow(_compare_sources, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("found")))
    # every pair is a row of the result, also in languages that keep no term
    every = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .filter("source <> item"))
    return every.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("found", F.lit(0)))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the sources of all documents."""
    return audit_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))


# The same audit for DuckDB, term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
found AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(*) AS terms, sum(n) AS total FROM kept GROUP BY ALL),
counts AS (SELECT lang, source, term, count(*) AS n FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
    SELECT lang, source, coalesce(sum(n), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 1) // (g.total + terms) AS p,
           1 + 1000000000::HUGEINT * (k.n + 1) // (langs.total + terms) AS q
    FROM groups g JOIN kept k USING (lang) JOIN langs USING (lang) LEFT JOIN counts c USING (lang, source, term)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL),
terms AS (SELECT lang, source, term AS item, (p - q) * (p - q) // q AS value FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM (SELECT *, 'pair' AS part FROM pairs UNION ALL BY NAME SELECT *, 'term' AS part FROM terms)
QUALIFY part = 'pair' OR rank <= 200
"""
