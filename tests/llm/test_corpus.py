"""Corpus operators on small rows made up for the tests, against brute-force versions and round trips."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripmart.llm import brown_lm, exact_dedup, jaccard_join, license_scan, neighbours, packing, pieces
from tripmart.llm import range_coder, token_files, url_filter
from tripmart.llm.encoding import Encoder, tokenizer_path
from tripmart.llm.words import slices

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: nulls, blanks, short and long texts, exact and near copies, a repeated row."""
    rng = random.Random(5)
    vocabulary = ["Ré", "the", "and", "of", *("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400))]
    texts = [None, "", "  \n", "one", "one two", "One\ttwo", "漢字\u3000かな 漢字", "x" * 50_000,
             "a <|endoftext|>b"]
    base = [rng.choices(vocabulary, k=n) for n in (12, 40, 90, 300, 2000) for _ in range(6)]
    for b in base:
        texts.append(" ".join(b))
        for changes in (0, 1, 2, len(b) // 40, len(b) // 15):
            c = list(b)
            for _ in range(changes):
                c[rng.randrange(len(c))] = rng.choice(vocabulary)
            texts.append((" " if changes else "\n").join(c))
    out = [(i * 3, t, "de" if i % 2 else None, "extra") for i, t in enumerate(texts)]
    return out + [out[9]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label string").repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_exact_copies_match_brute_force(docs, no_docs, rows):
    groups: dict[str, list] = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = sorted((i, min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert exact_dedup.drop_exact_copies(docs).count() == len(groups)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_rice_codes_round_trip():
    rng = np.random.default_rng(1)
    for n, top, k in ((1, 5, 0), (50, 9, 3), (1000, 2**40, 30)):
        values = np.sort(rng.integers(0, top, n))
        assert (exact_dedup.rice_decode(exact_dedup.rice_encode(values, k), n, k) == values).all()


def test_similar_documents_match_brute_force(docs, no_docs, rows):
    sets = []
    for i, t, *_ in rows:
        w = words(t)
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b in range(a):
            y = sets[b][1]
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min(sets[k][0] for k in range(len(sets)) if group[k] == g) for g in set(group)}
    want = sorted((i, len(s), first[g]) for (i, s), g in zip(sets, group))
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect())) == want
    assert jaccard_join.near_duplicates(no_docs).count() == 0


def test_packing_places_every_token_once(docs, no_docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(packing.TOKENIZER))
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}
    out = packing.pack(docs, tokenizer_path(packing.TOKENIZER), capacity=256).toPandas()
    for r in out.itertuples():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.length == len(part) and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
    out = out.sort_values(["sequence_id", "offset"])
    filled = out.groupby("sequence_id").length
    assert (filled.cumsum() - out.length == out.offset).all() and filled.sum().max() <= 256
    assert out.length.sum() == sum(len(ids[i]) for i, *_ in rows)
    assert filled.ngroups <= 1.03 * out.length.sum() / 256 + 1
    assert packing.pack(no_docs, tokenizer_path(packing.TOKENIZER)).count() == 0


def test_pieces_of_texts_encode_like_whole_texts():
    rng = random.Random(3)
    odd = ["a", "b", "É", " ", " ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "'s", "1", "!", "\u0085", "漢", "\r\n",
           "\x1c", "<|endoftext|>", "\u0301", "İ"]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(3000)]
    for name in (packing.TOKENIZER, token_files.TOKENIZER):
        encoder, got = Encoder(tokenizer_path(name)), []
        for s in slices(pa.array(texts)):
            ids, counts = encoder.encode(s, 0)
            got += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        own = Tokenizer.from_file(tokenizer_path(name))
        assert got == [own.encode(t, add_special_tokens=False).ids + [0] for t in texts]


def test_range_coder_round_trips_and_checks():
    rng = np.random.default_rng(2)
    ids = np.concatenate([rng.integers(0, 50257, (3, 4096)), np.full((1, 4096), 7), rng.zipf(1.5, (2, 4096)) % 50257])
    blocks = range_coder.encode_blocks(ids, 50257)
    assert (range_coder.decode_blocks(blocks, 4096, 50257) == ids).all() and len(blocks[3]) < 200
    damaged = bytes([blocks[0][0] ^ 1]) + blocks[0][1:]  # corrupted on purpose
    with pytest.raises(ValueError):
        range_coder.decode_blocks([damaged], 4096, 50257)


def test_token_files_hold_the_documents_in_order(spark, docs, rows, tmp_path):
    path = tokenizer_path(token_files.TOKENIZER)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    for r, (i, t, *_) in zip(got, sorted(rows, key=lambda x: x[0]), strict=True):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (i, start, len(ids), ids)
        start += len(ids)


def test_pieces_decode_to_the_same_text(spark, docs, rows):
    path = tokenizer_path(pieces.MODEL)
    for held in (pieces.LEXICON_WORDS, 5):
        back = pieces.decode(pieces.encode(docs, path, lexicon_words=held), path).collect()
        assert sorted((r.doc_id, r.text) for r in back) == sorted((i, t or "") for i, t, *_ in rows)
    model = pieces.Pieces.load(path)
    some = [" the", " reading", "\nabc", " é漢字x", " ", "a", " \U0001f98f!", " committee", "   x"]
    for r in pieces.segment_words(spark.createDataFrame([(w,) for w in some], "word string"), model).collect():
        assert r.ids == model.segment(r.word)


def test_pieces_are_those_of_the_model(spark):
    path, rng = tokenizer_path(pieces.MODEL), random.Random(6)
    parts = ["committee", "the", "international", "Über", "été", " ", " ", "  ", "\n", "\t", "12", "漢字", "▁", "\U0001f98f",
             ".", "tion", "x" * 70, "\u3000", "<s>", "<0x0A>"]
    texts = ["The committee", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(500))]
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    want = {r.doc_id: own.encode(r.text) for r in texts.collect()}
    for held in (pieces.LEXICON_WORDS, 5):
        assert {r.doc_id: r.ids for r in pieces.encode(texts, path, lexicon_words=held).collect()} == want


def test_language_model_scores(docs, no_docs, rows):
    tokens = [(i, words(t) + [None]) for i, t, *_ in rows]
    seen = Counter(w for i, ws in tokens if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total, norm = sum(seen.values()), sum(seen.values()) + 0.1 * (len(seen) + 1)
    want = sorted((i, len(ws), sum(seen[w] > 0 for w in ws), total, sum(math.log10((seen[w] + 0.1) / norm) for w in ws))
                  for i, ws in tokens)
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
                 for r in brown_lm.score_documents(docs).collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want])
    assert brown_lm.score_documents(no_docs).count() == 0


def test_rare_words_have_classes_of_their_own(spark):
    # made-up texts: q words and z words take turns, half of them are rare, and all end alike
    rng = random.Random(4)
    lines = [[f"{'qz'[k % 2]}{rng.choice([rng.randrange(50), rng.randrange(100, 10**6)])}a" for k in range(40)]
             for _ in range(1500)]
    rare = [[w for line in lines[:20] for w in line if w[0] == side and len(w) > 4][:150] for side in "qz"]
    turns = [w for pair in zip(*rare) for w in pair]
    good, bad = [i for i in range(10**6, 10**6 + 100) if zlib.crc32(str(i).encode()) % 10 == 0][:2]  # not learnt from
    docs = spark.createDataFrame([*enumerate(map(" ".join, lines)), (good, " ".join(turns)), (bad, " ".join(sorted(turns)))],
                                 "doc_id long, text string")
    scores = [{r.doc_id: (r.n_known, r.base_score, r.score) for r in brown_lm.score_documents(docs, held_counts=held).collect()}
              for held in (brown_lm.HELD_COUNTS, 50)]
    assert all(np.allclose(scores[0][i], scores[1][i]) for i in scores[0])
    assert scores[0][good][2] > scores[0][bad][2] + 20


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((30, 16))
    vectors = [(i, (centre[i % 30] + rng.standard_normal(16) * 0.12 * (i % 4)).tolist(), i % 3) for i in range(240)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, centre[0].tolist(), None),
           (904, [], 1), (905, [None] * 16, 1)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    x = np.array([v[1] for v in vectors])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([v[2] for v in vectors])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    got = {r.vec_id: r for r in neighbours.near_duplicate_vectors(df).collect()}
    assert [got[i].n_links for i in range(240)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].component_id <= int(np.flatnonzero(linked[i])[0]) for i in range(240))
    assert all(got[v[0]].n_links == 0 and got[v[0]].kept for v in odd)
    assert neighbours.near_duplicate_vectors(df.limit(0)).count() == 0


def test_license_statements():
    assert license_scan.scan_text("CC BY cc-by. All rights, reserved")[:5] == (7, 3, 0, 4, "cc-by,reserved")
    assert license_scan.evaluate("(MIT OR GPL-2.0+) AND Apache-2.0") == ({"mit", "gpl", "apache"}, 0.15)
    assert license_scan.evaluate("GPL-2.0 WITH Classpath-exception-2.0")[1] == 0.35
    assert license_scan.evaluate(") AND (") == (set(), None)
    assert license_scan.scan_text("# SPDX-License-Identifier: MIT OR GPL-3.0-only\nx")[5:] == ("gpl,mit", 0.1)
    assert license_scan.scan_text("") == (0, 0, None, None, "", "", 0.0)


def test_urls(spark):
    urls = ["https://A.example.ORG/es/1", "http://example.org/en/12?q", "x://org", "http://com/fr/a#b", None, "no scheme",
            "https://bad.example.net/a/?utm_source=x", "http://bad.example.net/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame([("http://bad.example.net/a",), (None,)], "url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/", "block"),
                   1: ("example.org", "/en/12", "example.org/en/1", "block"), 2: ("org", "", None, "allow"),
                   3: ("com", "/fr/a", "com/fr/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("bad.example.net", "/a/", None, "block"), 7: ("bad.example.net", "/b", None, "allow")}


def test_copies_without_ids_take_no_other_text_along(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    near = texts[0] + " more"
    docs = spark.createDataFrame([(1, texts[0]), (None, texts[0]), (None, texts[1]), (2, texts[2]), (2, texts[3]),
                                  (3, texts[3]), (None, texts[1])], "doc_id long, text string")
    got = exact_dedup.drop_exact_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, texts[1]), (1, texts[0]), (2, texts[2]), (2, texts[3])]
    docs = spark.createDataFrame([(1, texts[0]), (None, near), (None, texts[1]), (5, texts[2]), (5, near)], docs.schema)
    got = jaccard_join.drop_near_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, texts[1]), (1, texts[0]), (5, texts[2])]


def test_many_changed_copies_of_one_text_match_brute_force(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(9999)}" for _ in range(200)]
    texts = []
    for _ in range(300):  # up to seven words of one made-up text are replaced, so only some copies link
        c = list(base)
        for _ in range(rng.choice([1, 2, 4, 5, 6, 7])):
            c[rng.randrange(200)] = f"x{rng.randrange(10**9)}"
        texts.append(c)
    sets = [{tuple(c[k:k + 5]) for k in range(196)} for c in texts]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if group[a] != group[b] and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs.repartition(8)).collect()}
    assert [got[i] for i in range(len(texts))] == group
