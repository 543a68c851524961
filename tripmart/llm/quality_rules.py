"""Quality rules: counts that betray junk, and how much a document reads like trusted text.

Words and pairs of neighbouring words are hashed into a fixed number of
buckets. Two multinomials over the buckets, one of trusted documents and one of
the whole corpus, give every n-gram a log-likelihood ratio; a document's score
is the mean ratio of its n-grams. One limit, a low quantile of the trusted
documents' own scores, decides about every document. Ratios are whole
millionths, so sums are exact and equal texts always get equal verdicts.

Everything here is a DataFrame expression. N-grams are exploded only to be
summed by bucket or by document within their own task, so what is shuffled is
one row per bucket or document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.store import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
# Largest share of a document's words, in percent, that may stand in repeated three-word windows.
MAX_REPEATED_PERCENT = 50

# Trusted documents that the target multinomial is fitted on.
TRAINING_DOCS = 20_000
# Buckets that n-grams are hashed into; they bound the size of both multinomials.
BUCKETS = 1 << 14
# Ratios and scores are whole numbers of this fraction of a natural logarithm.
UNIT = 1_000_000
# The limit is this quantile of the trusted documents' scores, less a margin in natural logarithm per n-gram.
QUANTILE = 0.01
MARGIN = 0.05


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``words``: the runs of characters of ``text`` other than ASCII white space; none for null."""
    return docs.withColumn("words", F.array_remove(F.split(F.coalesce("text", F.lit("")), f"{SPACE}+"), ""))


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the fixed rules use; ``docs`` comes from :func:`with_words`."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE[1:]}"))
    windows = F.slice(F.transform("words", lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2))), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    docs = docs.withColumns({"lines": lines, "windows": windows})
    return _with_repeated_words(docs).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, f"{SYMBOLS}+", ""))).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    }).drop("lines", "windows")


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words covered by three-word windows that occur at least twice.

    Sorting the hashed ``windows`` with their places brings equal ones together;
    the places of those, sorted again, each cover three words less what the one
    before covers too. Texts without a repeated window skip the sorting.
    """
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))

    def twice(x: Column, i: Column) -> Column:
        before, after = F.get("placed", i - 1)["h"], F.get("placed", i + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    docs = docs.withColumn("places", F.sort_array(F.transform(F.filter("placed", twice), lambda x: x["i"])))
    covered = F.aggregate(
        "places", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda acc, i: F.struct(i.alias("last"), (acc["words"] + F.least(i - acc["last"], F.lit(3))).alias("words")))
    return (docs.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0)).cast("long"))
            .drop("placed", "places"))


def _bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def _pairs(kept: list[str]) -> list[Column]:
    """The columns ``kept`` and one row per word, with the word after it; a row without words gives one of nulls."""
    following = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    return [*map(F.col, kept), F.inline_outer(F.arrays_zip(F.col("words").alias("word"), following.alias("next")))]


def bucket_ratios(docs: DataFrame, training: DataFrame) -> list[int]:
    """Log-likelihood ratio of each bucket, in millionths: trusted text against all of ``docs``.

    ``training(doc_id)`` is a bounded sample of the trusted documents. Each
    bucket counts once more than found, so none is impossible.
    """
    named = docs.join(F.broadcast(training.withColumn("trusted", F.lit(1))), "doc_id", "left")
    # the last word of a text is followed by an empty one
    grams = (with_words(named).select(_pairs(["trusted"])).filter("word IS NOT NULL")
             .select("trusted", F.explode(F.array(_bucket(F.col("word")), _bucket(
                 F.col("word"), F.coalesce("next", F.lit(""))))).alias("bucket")))
    counts = {r.bucket: (r.target, r.raw) for r in grams.groupBy("bucket").agg(
        F.count("trusted").alias("target"), F.count(F.lit(1)).alias("raw")).collect()}
    target, raw = (sum(c[k] for c in counts.values()) + BUCKETS for k in (0, 1))
    if target == BUCKETS:
        return [0] * BUCKETS
    found = [counts.get(b, (0, 0)) for b in range(BUCKETS)]
    return [round(UNIT * math.log((t + 1) / target * raw / (r + 1))) for t, r in found]


def score_documents(docs: DataFrame, ratios: list[int]) -> DataFrame:
    """Every row's counts and its mean n-gram ratio in millionths (0 without words)."""
    weights = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<int>")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = with_counts(with_words(docs)).withColumn("row", F.monotonically_increasing_id())
    ratio = (F.get(weights, _bucket(F.col("word")))
             + F.get(weights, _bucket(F.col("word"), F.coalesce("next", F.lit("")))))
    return (rows.select(_pairs(["row", "doc_id", *counts]))
            .groupBy("row").agg(*[F.first(c).alias(c) for c in ("doc_id", *counts)],
                                F.sum(F.when(F.col("word").isNotNull(), ratio).otherwise(0)).alias("total"))
            .select("doc_id", *counts, F.floor(F.col("total") / F.greatest(2 * F.col("n_words"), F.lit(1))).alias("score")))


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    training_docs: int = TRAINING_DOCS, quantile: float = QUANTILE,
                    margin: float = MARGIN) -> DataFrame:
    """Counts, score and verdict of every document.

    A document fails the fixed rules with fewer than 50 words, or when more than
    half of its words stand in repeated three-word windows. Of the others, those
    go whose score lies more than ``margin`` below the given quantile of the
    trusted documents. ``labels(doc_id, quality, toxic)`` names the trusted ones:
    quality 1 and not toxic. At most ``training_docs`` of them, one half, train
    the target multinomial; all others set the limit. Without trusted documents
    the fixed rules alone decide.

    One row per row of ``docs``, repeated ones and null ids too; a null text has
    no words. Other columns of ``docs`` are ignored. Returns ``doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    score``, where score is the mean log-likelihood ratio per n-gram.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    trusted = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    draw = F.xxhash64("doc_id")
    training = stored(trusted.filter(draw % 2 == 0).orderBy(draw, "doc_id").limit(training_docs), "training")
    scored = stored(score_documents(docs, bucket_ratios(docs, training)), "scores")
    rest = scored.join(trusted, "doc_id", "left_semi").join(F.broadcast(training), "doc_id", "left_anti")
    # whole thousandths keep the exact quantile's table of values short
    low = rest.agg(F.percentile(F.floor(F.col("score") * 1000 / UNIT), quantile)).first()[0]
    limit = F.lit(None if low is None else low / 1000 - margin).cast("double")
    score = F.col("score") / UNIT
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.coalesce(score >= limit, F.lit(True))).alias("kept"), score.alias("score"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to every document, with the labelled ones as trusted text."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/labels.parquet"))
