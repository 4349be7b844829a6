"""Adaptive context-mixing range coder for token ids.

Every block of ids is coded on its own: models start afresh, a checksum covers
the ids, and any block can be read without the others. Many blocks are coded
side by side, one array element per block, so each step costs a few array
operations however many blocks there are.

An id's probability mixes three predictions: the id last seen after the two
ids before it (order 2), the id last seen after the one before it (order 1),
and adaptive frequencies of all ids (order 0). How much weight the first two
get follows from how often predictions of the same confidence came true
earlier in the block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDS"
_HEADER = struct.Struct("<4sIII")  # magic, vocabulary size, ids, crc32 of the ids

_CLASS_BITS = 10       # order-0 frequencies are kept for up to 1024 runs of neighbouring ids
_ORDER1_BITS, _ORDER2_BITS = 10, 11   # remembered contexts per block
_REFRESH = 256         # steps between updates of the order-0 distribution
_TOP_CONFIDENCE = 15
_WORD = np.uint64(32)


class _Mixer:
    """The adaptive models of ``lanes`` blocks that are coded side by side."""

    def __init__(self, lanes: int, vocabulary: int):
        self.shift = max(0, (vocabulary - 1).bit_length() - _CLASS_BITS)
        self.classes = -(-vocabulary // (1 << self.shift))
        self.base_bits = _CLASS_BITS + self.shift + 2
        self.total_bits = self.base_bits + 6
        self.total = 1 << self.total_bits
        lane = np.arange(lanes)
        self.row, self.count_row = lane * (self.classes + 1), lane * self.classes
        self.lane1, self.lane2 = lane << _ORDER1_BITS, lane << _ORDER2_BITS
        self.lane_trust, self.lane_key = lane * 16, lane << self.base_bits + 1
        self.order1 = np.zeros(lanes << _ORDER1_BITS, np.int32)
        self.order2 = np.zeros(lanes << _ORDER2_BITS, np.int32)
        self.trust1 = np.full(lanes * 16, 1 << 14, np.int64)
        self.trust2 = np.full(lanes * 16, 1 << 14, np.int64)
        # Merge order makes small ids frequent, so they start with more weight.
        self.counts = np.zeros((lanes, self.classes), np.int32)
        self.counts += 1 + (1 << _CLASS_BITS) // (np.arange(self.classes, dtype=np.int32) + 16)
        self.below = np.zeros((lanes, self.classes + 1), np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.step = 0

    def predict(self) -> None:
        """Sets the predictions and weights for the next id of every block.

        The order-2 prediction takes the first ``weight2`` of ``total``, the
        order-1 prediction what follows up to ``used``, and the order-0
        distribution the rest, ``weight0`` times its own size.
        """
        if self.step % _REFRESH == 0:
            sums = np.cumsum(self.counts, axis=1, dtype=np.int64)
            spread = (1 << self.base_bits) - (self.classes << self.shift)
            self.below[:, 1:] = sums * spread // sums[:, -1:]
            self.below[:, 1:] += np.arange(1, self.classes + 1) << self.shift
            self.below += self.lane_key[:, None]  # one sorted array for all blocks
            self.below[:, 0] = self.lane_key
        self.step += 1
        key = self.last * 40503
        self.at1 = (key >> 4 & (1 << _ORDER1_BITS) - 1) + self.lane1
        self.at2 = (key + self.before * 2654435 >> 5 & (1 << _ORDER2_BITS) - 1) + self.lane2
        self.seen1, self.seen2 = self.order1[self.at1], self.order2[self.at2]
        self.guess1, self.guess2 = self.seen1 >> 4, self.seen2 >> 4
        self.trust_at1 = self.lane_trust + (self.seen1 & 15)
        self.trust_at2 = self.lane_trust + (self.seen2 & 15)
        self.rate1, self.rate2 = self.trust1[self.trust_at1], self.trust2[self.trust_at2]
        free = self.total - (1 << self.base_bits)
        self.weight2 = self.rate2 * free >> 16
        weight1 = self.rate1 * (free - self.weight2) >> 16
        weight1 *= self.guess1 != self.guess2
        rest = self.total - self.weight2 - weight1
        self.weight0 = rest >> self.base_bits
        self.used = self.total - (self.weight0 << self.base_bits)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the probability of each id begins, and its size."""
        hit2 = ids == self.guess2
        begin = np.where(hit2, 0, self.weight2)
        size = np.where(hit2, self.weight2, self.used - self.weight2)
        other = np.flatnonzero(~hit2 & (ids != self.guess1))
        if len(other):
            wanted = ids[other]
            at = self.row[other] + (wanted >> self.shift)
            below = self.below.reshape(-1)
            first = below[at]
            mass = below[at + 1] - first
            inside = wanted & (1 << self.shift) - 1
            low = inside * mass >> self.shift
            self._place(other, begin, size, first - self.lane_key[other] + low,
                        ((inside + 1) * mass >> self.shift) - low)
            self.counts.reshape(-1)[self.count_row[other] + (wanted >> self.shift)] += 24
        return begin, size

    def find(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The id whose interval holds each point, where that begins, its size."""
        hit2 = point < self.weight2
        begin = np.where(hit2, 0, self.weight2)
        size = np.where(hit2, self.weight2, self.used - self.weight2)
        ids = np.where(hit2, self.guess2, self.guess1).astype(np.int64)
        other = np.flatnonzero(point >= self.used)
        if len(other):
            sought = (point[other] - self.used[other]) // self.weight0[other]
            sought += self.lane_key[other]
            below = self.below.reshape(-1)
            at = np.searchsorted(below, sought, side="right") - 1
            first = below[at]
            mass = below[at + 1] - first
            # the largest inside with inside * mass >> shift <= sought - first
            inside = (((sought - first + 1) << self.shift) - 1) // mass
            low = inside * mass >> self.shift
            self._place(other, begin, size, first - self.lane_key[other] + low,
                        ((inside + 1) * mass >> self.shift) - low)
            group = at - self.row[other]
            self.counts.reshape(-1)[self.count_row[other] + group] += 24
            ids[other] = (group << self.shift) + inside
        return ids, begin, size

    def _place(self, other, begin, size, low, mass) -> None:
        weight = self.weight0[other]
        begin[other] = self.used[other] + low * weight
        size[other] = mass * weight

    def learn(self, ids: np.ndarray) -> None:
        hit1, hit2 = self.guess1 == ids, self.guess2 == ids
        self.trust2[self.trust_at2] = self.rate2 + ((hit2 * 65000 + 300 - self.rate2) >> 4)
        self.trust1[self.trust_at1] = self.rate1 + ((hit1 * 65000 + 300 - self.rate1) >> 4) * ~hit2
        fresh = ids << 4
        self.order1[self.at1] = np.where(
            hit1, self.seen1 + ((self.seen1 & 15) < _TOP_CONFIDENCE), fresh)
        self.order2[self.at2] = np.where(
            hit2, self.seen2 + ((self.seen2 & 15) < _TOP_CONFIDENCE), fresh)
        self.before, self.last = self.last, ids


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_blocks(blocks: list[np.ndarray], vocabulary: int) -> list[bytes]:
    """Codes each array of ids, all below ``vocabulary``, as a block of bytes."""
    if not blocks:
        return []
    lanes, steps = len(blocks), max(map(len, blocks))
    ids = np.zeros((steps, lanes), np.int64)
    for lane, block in enumerate(blocks):
        ids[:len(block), lane] = block
    mixer = _Mixer(lanes, vocabulary)
    total_bits = np.uint64(mixer.total_bits)
    words = np.zeros((lanes, steps + 3), np.uint32)
    flat, start = words.reshape(-1), np.arange(lanes) * (steps + 3)
    used, sizes = start.copy(), np.zeros(lanes, np.int64)
    low = np.zeros(lanes, np.uint64)
    span = np.full(lanes, (1 << 64) - 1, np.uint64)
    ends = {}
    for lane, block in enumerate(blocks):
        ends.setdefault(len(block), []).append(lane)

    def close(step: int) -> None:
        """Lanes whose block ends here: two more words settle its last ids."""
        for lane in ends.get(step, ()):
            sizes[lane] = used[lane] - start[lane] + 2
            tails[lane] = low[lane]

    tails = np.zeros(lanes, np.uint64)
    done = np.zeros(lanes, bool)
    close(0)
    for step in range(steps):
        now = ids[step]
        mixer.predict()
        begin, size = mixer.interval(now)
        mixer.learn(now)
        unit = span >> total_bits
        moved = low + unit * begin.view(np.uint64)
        for lane in np.flatnonzero(moved < low):  # a carry runs into the words before
            if done[lane]:
                continue
            at = used[lane] - 1
            while flat[at] == 0xFFFFFFFF:
                flat[at] = 0
                at -= 1
            flat[at] += 1
        low, span = moved, unit * size.view(np.uint64)
        small = span < np.uint64(1 << 32)
        flat[used] = low >> _WORD
        used += small & ~done
        slide = small * _WORD
        low, span = low << slide, span << slide
        if step + 1 in ends:
            close(step + 1)
            done[ends[step + 1]] = True
    coded = []
    for lane, block in enumerate(blocks):
        body = words[lane, :sizes[lane]].copy()
        if len(body):
            body[-2:] = int(tails[lane]) >> 32, int(tails[lane]) & 0xFFFFFFFF
        head = _HEADER.pack(MAGIC, vocabulary, len(block), _checksum(block))
        coded.append(head + (body.astype("<u4").tobytes() if len(block) else b""))
    return coded


def decode_blocks(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; raises ValueError where a block is damaged."""
    if not coded:
        return []
    heads = [_HEADER.unpack_from(block) if len(block) >= _HEADER.size else (b"", 0, 0, 0)
             for block in coded]
    if any(head[0] != MAGIC for head in heads) or len({head[1] for head in heads}) > 1:
        raise ValueError("not blocks of token ids of one vocabulary")
    lanes, steps = len(coded), max(head[2] for head in heads)
    longest = max(map(len, coded)) // 4 + 2
    words = np.zeros((lanes, longest), np.uint64)
    for lane, block in enumerate(coded):
        body = np.frombuffer(block, "<u4", offset=_HEADER.size,
                             count=(len(block) - _HEADER.size) // 4)
        words[lane, :len(body)] = body
    flat, next_word = words.reshape(-1), np.arange(lanes) * longest + 2
    limit = np.arange(lanes) * longest + longest - 1
    mixer = _Mixer(lanes, heads[0][1])
    total_bits = np.uint64(mixer.total_bits)
    value = words[:, 0] << _WORD | words[:, 1]
    span = np.full(lanes, (1 << 64) - 1, np.uint64)
    ids = np.zeros((steps, lanes), np.uint32)
    most = np.uint64((1 << mixer.total_bits) - 1)
    for step in range(steps):
        mixer.predict()
        unit = np.maximum(span >> total_bits, np.uint64(1))
        now, begin, size = mixer.find(np.minimum(value // unit, most).view(np.int64))
        mixer.learn(now)
        ids[step] = now
        value = value - unit * begin.view(np.uint64)
        span = unit * size.view(np.uint64)
        small = span < np.uint64(1 << 32)
        slide = small * _WORD
        value = value << slide | flat[next_word] * small
        span = span << slide
        next_word = np.minimum(next_word + small, limit)
    found = []
    for lane, (_, _, count, checksum) in enumerate(heads):
        block = ids[:count, lane].copy()
        if _checksum(block) != checksum:
            raise ValueError("a block of token ids fails its checksum")
        found.append(block)
    return found
