"""Encode many texts with a BPE tokenizer, running the tokenizer once per distinct word.

A text is cut before each run of white space. Both pre-tokenizers used here
(byte-level and word-end BPE) never join what stands on two sides of such a
cut, so the ids of the pieces, put together, are the ids of the whole text.
"""

from __future__ import annotations

import os

import numpy as np

from tripmart.llm.words import SPACE, Slice, hash_spans

# Pieces remembered by one Python worker.
CACHED_PIECES = 1 << 20
ENCODED_TOGETHER = 4096
# Second-last bytes of every white-space character beyond ASCII in UTF-8. A cut after one would
# split a run of white space; other characters with such a byte only make a piece longer.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0x80, 0x81, 0x9A]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Ids of whole texts by the tokenizer file at ``path``, with no special tokens added.

    A special token that stands in a text gets its own id, as the tokenizer itself gives it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _pieces(self, s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = s.data
        space = SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[2:-1] &= ~((data[1:-1] >= 0x80) & _WIDE_SPACE[data[:-2]])
        cut[s.borders] = True
        at = np.flatnonzero(cut)
        start, end = at[:-1], at[1:]
        return start, end, np.diff(np.searchsorted(start, s.borders))

    def _learn(self, s: Slice, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        if len(self.known) > CACHED_PIECES:
            self._forget()
        raw = s.data.tobytes()
        sizes, parts = [], []
        for at in range(0, len(start), ENCODED_TOGETHER):
            spans = zip(start[at:at + ENCODED_TOGETHER].tolist(), end[at:at + ENCODED_TOGETHER].tolist())
            ids = [e.ids for e in self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans],
                                                                   add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            parts.append(np.fromiter((i for x in ids for i in x), np.uint32, int(sizes[-1].sum())))
        size, flat = np.concatenate(sizes), np.concatenate(parts)
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, flat])
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.begin = np.insert(self.begin, place, begin)
        self.size = np.insert(self.size, place, size)

    def encode(self, s: Slice, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice's rows, each closed by ``end_id``, and the number of ids of each row."""
        start, end, counts = self._pieces(s)
        hashes, first, which = np.unique(hash_spans(s.data, start, end), return_index=True, return_inverse=True)
        if len(hashes):
            for _ in range(2):
                at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
                missing = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
                if not missing.any():
                    break
                if len(self.known) > CACHED_PIECES:
                    self._forget()
                    missing[:] = True
                self._learn(s, hashes[missing], start[first[missing]], end[first[missing]])
            begin, size = self.begin[at][which], self.size[at][which]
        else:
            begin = size = np.zeros(0, np.int64)
        total = np.cumsum(size)
        ids = self.ids[np.arange(int(size.sum())) + np.repeat(begin - (total - size), size)]
        ends = np.append(0, total)[np.cumsum(counts)]
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This Python worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
