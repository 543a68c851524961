"""Quality rules, hard negatives and the source audit on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import hard_negatives, quality_rules, source_terms


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: nulls, blanks, repeated passages and lines, symbols, a long text, a repeated row."""
    rng = random.Random(3)
    vocabulary = ["Ré", "the", "THE", "and", "漢字", *("".join(rng.choices("abcdeé", k=4)) for _ in range(150))]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    texts = [None, "", " \n\t ", "one", "one two", "a b c a b c", "x " * 90, prose(60) + "\n" + prose(9), prose(20_000)]
    for _ in range(40):
        line = prose(12)
        texts.append(f"{line}\n{prose(40)}\n \n{line}\r\n{line}\n#{prose(5)}*|")
    out = [(i, t, (None, "en", "de")[i % 3], ("s1", "s2", None, "")[i % 4], 7) for i, t in enumerate(texts)]
    return [*out, out[12], (900, "", "xx", "s1", 7), (901, None, "xx", "s2", 7), (None, prose(80), "en", "s9", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, word int").repartition(4)


def counted(text: str | None) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_rule_counts_match_brute_force(spark, docs, rows):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(9, 40)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        got = quality_rules.judge_documents(docs, known).collect()
        assert (sorted((r.doc_id or -1, *tuple(r)[1:7]) for r in got)
                == sorted((i or -1, *counted(t)) for i, t, *_ in rows))
        assert not any(r.kept and r.base_failed for r in got)
    assert all(r.kept != r.base_failed for r in got)
    assert quality_rules.judge_documents(docs.limit(0), labels).count() == 0


def test_text_unlike_the_trusted_is_rejected(spark):
    rng = random.Random(8)

    def prose(letters: str) -> str:
        return " ".join("".join(rng.choices(letters, k=3)) for _ in range(120))

    good, bad = [prose("abcd") for _ in range(300)], [prose("vwxyz") for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    first, again = ({r.doc_id: r.kept for r in quality_rules.judge_documents(docs.repartition(n), labels).collect()}
                    for n in (3, 7))
    assert first == again and not any(first[i] for i in range(300, 320)) and sum(first.values()) >= 295


def test_table_lookups_give_inner_products():
    rng = np.random.default_rng(1)
    for top in (1, 300, 1 << 24):
        anchors, rows = rng.integers(-top, top, (5, 24)), rng.integers(-top, top, (70, 24))
        planes = hard_negatives.bit_planes(rows, int(top).bit_length() + 1)
        assert (hard_negatives.scores(hard_negatives.subset_sums(anchors), planes) == rows @ anchors.T).all()


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((4, 12))
    rows = [(i, (centre[i % 4] + rng.standard_normal(12)).round(1 + i % 2).tolist(), i % 3) for i in range(400)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(0, 60, 3)]  # equal vectors under another label
    odd = [(2000, None, 1), (2100, [], 1), (2200, [None] * 12, 1), (2300, [float("nan")] * 12, 0), (None, rows[0][1], 1),
           (2400, [float("inf")] * 12, 1), (2500, rows[0][1], None), (2600, [1.0, 2.0], 2), (2700, rows[1][1], 50)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("vector", F.lit(1))
    used = rows + [odd[1], odd[7], odd[8]]
    values = {i: np.pad(np.floor(256 * np.array(v)), (0, 12 - len(v))).astype(int) for i, v, _ in used}
    label = {i: k for i, _, k in used}
    want = []
    for a in (i for i in values if i % 20 == 0):
        order = sorted((-int(values[a] @ v), i) for i, v in values.items() if i != a)
        for p, i in [(-s, i) for s, i in order if label[i] == label[a]][:5]:
            near = [(-s, j) for s, j in order if label[j] != label[a] and 80 * p <= -100 * s <= 100 * p]
            want += [(a, i, k + 1, j, p, s) for k, (s, j) in enumerate(near[:5])]
    for blocks in ({}, {"anchor_block": 7, "candidate_block": 50}):
        got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0, **blocks).collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_source_audit_matches_sql(docs, monkeypatch):
    documents = docs.toPandas()
    with duckdb.connect() as con:
        con.register("documents", documents)
        want = sorted(con.execute(source_terms.SOURCE_DIVERGENCE_SQL).fetchall())
    assert len(want) > 400
    assert sorted(map(tuple, source_terms.audit_sources(docs).collect())) == want
    monkeypatch.setattr(source_terms, "BLOCK_ROWS", 50)
    assert sorted(map(tuple, source_terms.audit_sources(docs).collect())) == want
    assert source_terms.audit_sources(docs.limit(0)).count() == 0
