"""Find licence statements in texts: notice phrases, and identifier tags with their expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases whose places are reported, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices that add a label.
NOTICES = {"apache license": "apache", "mit license": "mit", "bsd license": "bsd", "cc by nc": "cc-by-nc",
           "cc by sa": "cc-by-sa", "cc0": "cc0", "lesser general public license": "lgpl",
           "affero general public license": "agpl", "mozilla public license": "mpl", "public domain": "public-domain"}
# How strongly each licence limits reuse, from 0 (free) to 1 (none allowed).
LIMITS = {"public-domain": 0.0, "cc0": 0.0, "mit": 0.1, "bsd": 0.1, "apache": 0.15, "cc-by": 0.2, "mpl": 0.4,
          "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.8, "reserved": 1.0}
UNKNOWN_LIMIT = 0.9
TAG = b"spdx-license-identifier:"
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}
# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def family(identifier: str) -> str:
    """The label of a licence identifier: ``Apache-2.0`` is ``apache``; an unknown one is itself in lower case."""
    name = identifier.lower().rstrip("+")
    fitting = [label for label in LIMITS if name == label or name.startswith(f"{label}-")]
    return max(fitting, key=len, default=name)


def to_postfix(expression: str) -> list[str]:
    """A licence expression in postfix order (shunting-yard); reading stops at the first misplaced token.

    ``with`` binds more strongly than ``and``, and ``and`` than ``or``.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and word not in _STRENGTH and token != ")":
            out.append(token)
            operand = False
        elif not operand and word in _STRENGTH:
            while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            break
    if operand and waiting and waiting[-1] in _STRENGTH:
        waiting.pop()
    return out + [w for w in reversed(waiting) if w != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels that an expression names, and its limit: ``or`` lets the reader choose the freer
    side, ``and`` binds to both, and an exception after ``with`` halves a licence's limit."""
    stack: list[tuple[set[str], float]] = []
    for token in to_postfix(expression):
        if token in _STRENGTH and len(stack) > 1:
            (more, right), (labels, left) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((labels, left / 2))
            else:
                stack.append((labels | more, min(left, right) if token == "or" else max(left, right)))
        elif token not in _STRENGTH:
            label = family(token)
            stack.append(({label}, LIMITS.get(label, UNKNOWN_LIMIT)))
    return stack[-1] if stack else (set(), None)


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **BASE_PHRASES}.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, base phrase places, their first and last start, base labels, all labels and the limit."""
    raw = text.encode()
    words = raw.translate(_WORD_BYTES).split()
    plain = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, at, word = [], set(), set(), 0, 0
    limit = 0.0
    for end, (phrase, label) in _automaton().iter(plain):
        labels.add(label)
        limit = max(limit, LIMITS[label])
        if phrase in BASE_PHRASES:
            start = end - len(phrase) - 1
            if start >= at:
                word += plain.count(" ", at, start)
            else:
                word -= plain.count(" ", start, at)
            at = start
            places.append(word)
            base.add(label)
    lower = raw.lower()
    tag = lower.find(TAG)
    while tag >= 0:
        line = raw[tag + len(TAG):].split(b"\n", 1)[0].decode(errors="replace")
        named, bound = evaluate(line)
        labels |= named
        limit = max(limit, bound or 0.0)
        tag = lower.find(TAG, tag + 1)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), limit)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in batches:
        found = [scan_text(t.as_py() or "") for t in batch.column(1)]
        columns = zip(*found) if found else [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(list(c), t) for c, t in zip(columns, types)]], names=names)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements of every document, and how strongly they limit reuse (``score``, 0 to 1).

    An Aho-Corasick automaton finds the phrases among a text's words; identifier
    tags are followed by an expression of licences with and, or and with. A null
    text is empty; a text without statements has empty label lists and score 0.
    One row per row, repeated ones too; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
                           "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan every document for licence statements."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
