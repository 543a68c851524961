"""An adaptive context-mixing range coder for token ids, working on many blocks at once.

Every block starts from the same fresh state, so each can be decoded alone and
all blocks of a call advance together, one id per step, as NumPy lanes. An id
is coded as the one that last followed the two ids before it (order 2), as the
one that last followed the id before it (order 1), or by adaptive id-range
frequencies (order 0). How much of the coding interval the two predictions get
follows their record of hits so far.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
_SLOTS = 1024
_RANGES = 160
_SCALE_BITS = 12
_RENEW = 512
_LOW48 = np.uint64((1 << 48) - 1)
_U = np.uint64


class _Model:
    """Predictions of all lanes for their next id; encoder and decoder update it alike."""

    def __init__(self, lanes: int, vocabulary: int):
        edges = np.unique(np.round(np.geomspace(1, vocabulary + 1, _RANGES + 1)).astype(np.int64)) - 1
        self.first, self.width = edges[:-1], np.diff(edges)
        self.range_of = np.repeat(np.arange(len(self.width)), self.width)
        self.lane = np.arange(lanes)
        # Per context, the id that last followed it, times 4, plus how often in a row it was right (3 at most).
        self.seen = [np.zeros(lanes * _SLOTS, np.int32) for _ in range(2)]
        self.tries = [np.tile(np.array([[32, 1], [20, 10], [16, 20], [8, 24]], np.int64), (lanes, 1)) for _ in range(2)]
        self.counts = np.ones((lanes, len(self.width)), np.int64)
        self.past = [np.zeros((_RENEW, lanes), np.int8) for _ in range(2)]
        self.literals: list[np.ndarray] = []
        self.base, self.corner = self.lane * _SLOTS, self.lane * 4
        self.before = [np.zeros(lanes, np.int64) for _ in range(2)]
        self.steps = 0
        self._renew()

    def _renew(self) -> None:
        """Recompute the shares of predictions and of id ranges from what was seen so far."""
        lanes, n = self.counts.shape
        if self.steps:
            for tries, past in zip(self.tries, self.past):
                tries += np.bincount((past + self.lane * 8).ravel(), minlength=lanes * 8).reshape(-1, 2)
            drawn = np.concatenate(self.literals)
            self.counts += 24 * np.bincount(drawn, minlength=lanes * n).reshape(lanes, n)
            self.literals = []
        self.rate2, self.rate1 = ((64 + 65000 * t[:, 1] // t.sum(axis=1)) for t in self.tries)
        self.freq = 1 + self.counts * ((1 << _SCALE_BITS) - n) // self.counts.sum(axis=1, keepdims=True)
        self.freq[self.lane, self.freq.argmax(axis=1)] += (1 << _SCALE_BITS) - self.freq.sum(axis=1)
        self.cum = np.cumsum(self.freq, axis=1) - self.freq
        self.slots = np.repeat(np.tile(np.arange(n, dtype=np.int16), lanes), self.freq.ravel())

    def predict(self) -> None:
        """Set the two predicted ids and their shares of 2**16."""
        one, two = self.before
        self.at = (self.base + ((two * 40503 + one * 30011 >> 3) & (_SLOTS - 1)),
                   self.base + ((one * 40503 >> 2) & (_SLOTS - 1)))
        found = [seen.take(at) for seen, at in zip(self.seen, self.at)]
        self.trust = [x & 3 for x in found]
        self.guess = [x >> 2 for x in found]
        self.share2 = self.rate2.take(self.corner + self.trust[0])
        self.share1 = ((65536 - self.share2) * self.rate1.take(self.corner + self.trust[1]) >> 16) * (
            self.guess[0] != self.guess[1])

    def update(self, ids: np.ndarray, who: np.ndarray, kind: np.ndarray) -> None:
        """Take in the ids; lanes ``who`` had a literal of range ``kind``."""
        for i in (0, 1):
            hit = self.guess[i] == ids
            self.past[i][self.steps % _RENEW] = self.trust[i] * 2 + hit
            self.seen[i][self.at[i]] = ids << 2 | np.minimum(self.trust[i] + 1, 3) * hit
        self.literals.append(who * self.counts.shape[1] + kind)
        self.before = [ids, self.before[0]]
        self.steps += 1
        if self.steps % _RENEW == 0:
            self._renew()


def encode_blocks(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """Code each row of ``ids`` (blocks x ids) on its own; a CRC-32 of its ids stands first."""
    lanes, length = ids.shape
    model = _Model(lanes, vocabulary)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    out = np.zeros((lanes, length * 3 + 8), ">u2")
    at = np.zeros(lanes, np.int64)
    columns = np.ascontiguousarray(ids.T.astype(np.int64))
    for now in columns:
        model.predict()
        two, one = now == model.guess[0], now == model.guess[1]
        literal = ~(two | one)
        one &= ~two
        begin = np.where(two, 0, np.where(one, model.share2, model.share2 + model.share1))
        size = np.where(two, model.share2, np.where(one, model.share1, 65536 - model.share2 - model.share1))
        unit = span >> _U(16)
        low += unit * begin.astype(_U)
        span = unit * size.astype(_U)
        who = hidden = np.flatnonzero(literal)
        kind = model.range_of[now[who]]
        unit = span[who] >> _U(_SCALE_BITS)
        inner = (unit * model.freq.ravel().take(who * model.freq.shape[1] + kind).astype(_U)) // model.width[kind].astype(_U)
        low[who] += unit * model.cum.ravel().take(who * model.cum.shape[1] + kind).astype(_U) + inner * (now[who] - model.first[kind]).astype(_U)
        span[who] = inner
        who = np.flatnonzero(span <= _LOW48)
        while len(who):
            a, b = low[who], span[who]
            b = np.where((a ^ (a + b)) >> _U(48) != 0, (~a + _U(1)) & _LOW48, b)
            out[who, at[who]] = a >> _U(48)
            at[who] += 1
            low[who], span[who] = a << _U(16), b << _U(16)
            who = who[span[who] <= _LOW48]
        model.update(now, hidden, kind)
    for shift in (48, 32, 16, 0):
        out[np.arange(lanes), at] = (low >> _U(shift)) & _U(0xFFFF)
        at += 1
    return [zlib.crc32(row.astype("<u4").tobytes()).to_bytes(4, "little") + code[:n].tobytes()
            for row, code, n in zip(ids, out, at)]


def decode_blocks(blocks: list[bytes], length: int, vocabulary: int) -> np.ndarray:
    """The ids that :func:`encode_blocks` coded; raises if a block's checksum differs."""
    lanes = len(blocks)
    model = _Model(lanes, vocabulary)
    size = max(map(len, blocks)) // 2 + 8
    code = np.zeros((lanes, size), ">u2")
    for row, block in zip(code, blocks):
        row[:(len(block) - 4) // 2] = np.frombuffer(block, ">u2", offset=4)
    code = code.astype(_U)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    value = code[:, 0] << _U(48) | code[:, 1] << _U(32) | code[:, 2] << _U(16) | code[:, 3]
    at = np.full(lanes, 4)
    out = np.zeros((length, lanes), np.int64)
    for now in out:
        model.predict()
        unit = span >> _U(16)
        point = np.minimum((value - low) // unit, _U(65535)).astype(np.int64)
        two = point < model.share2
        literal = point >= model.share2 + model.share1
        begin = np.where(two, 0, np.where(literal, model.share2 + model.share1, model.share2))
        size = np.where(two, model.share2, np.where(literal, 65536 - model.share2 - model.share1, model.share1))
        low += unit * begin.astype(_U)
        span = unit * size.astype(_U)
        now[:] = np.where(two, model.guess[0], model.guess[1])
        who = hidden = np.flatnonzero(literal)
        unit = span[who] >> _U(_SCALE_BITS)
        rest = value[who] - low[who]
        point = np.minimum(rest // unit, _U((1 << _SCALE_BITS) - 1)).astype(np.int64)
        kind = model.slots[(who << _SCALE_BITS) + point].astype(np.int64)
        inner = (unit * model.freq.ravel().take(who * model.freq.shape[1] + kind).astype(_U)) // model.width[kind].astype(_U)
        base = unit * model.cum.ravel().take(who * model.cum.shape[1] + kind).astype(_U)
        step = np.minimum((rest - base) // inner, (model.width[kind] - 1).astype(_U))
        low[who] += base + inner * step
        span[who] = inner
        now[who] = model.first[kind] + step.astype(np.int64)
        who = np.flatnonzero(span <= _LOW48)
        while len(who):
            a, b = low[who], span[who]
            b = np.where((a ^ (a + b)) >> _U(48) != 0, (~a + _U(1)) & _LOW48, b)
            value[who] = value[who] << _U(16) | code[who, at[who]]
            at[who] += 1
            low[who], span[who] = a << _U(16), b << _U(16)
            who = who[span[who] <= _LOW48]
        model.update(now.copy(), hidden, kind)
    ids = out.T.astype(np.uint32)
    for row, block in zip(ids, blocks):
        if zlib.crc32(row.astype("<u4").tobytes()) != int.from_bytes(block[:4], "little"):
            raise ValueError("a block of token ids does not match its checksum")
    return ids
