"""Adaptive range coder for token ids.

Ids are cut into blocks that start afresh, so each can be read alone. For every id
three models are mixed into one distribution: the id that last followed the same
two ids (order 2), the one that last followed the same id (order 1), and how often
each range of ids occurred in the block (order 0), counted in two levels of 16. The first two get as large a
share as they have lately been right. A carry-less range coder turns the id's part
of that distribution into bits.

All blocks of a call advance together, one id a step, as array operations.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
#: Ids must be below this. Order 0 counts ranges of 256 ids, 16 to a group.
MAX_ID = 1 << 16
_GAIN = 3
_TABLE = 4096
#: Weight shared out among the models, and how fast their success is forgotten (as a shift).
_WEIGHT, _MEMORY = 256, 4
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
_16, _48 = np.uint64(16), np.uint64(48)


#: What an id of each of 16 parts adds to the counts below each edge.
_ABOVE = _GAIN * (np.arange(17) > np.arange(16)[:, None]).astype(np.int32)


class _Mixer:
    """The adaptive distribution of the next id in each block."""

    def __init__(self, blocks: int):
        self.groups = np.tile(np.arange(0, 257, 16, dtype=np.int32), (blocks, 1))
        self.ranges = np.tile(np.arange(17, dtype=np.int32), (16 * blocks, 1))
        self.follows = np.zeros((2, blocks * _TABLE), np.uint16)
        self.success = np.zeros((2, blocks), np.int64)
        self.last = np.zeros((2, blocks), np.int64)
        self.shorten(blocks)

    def shorten(self, blocks: int) -> None:
        """Go on with the first `blocks` blocks."""
        self.groups, self.success, self.last = self.groups[:blocks], self.success[:, :blocks], self.last[:, :blocks]
        self.ranges = self.ranges[: 16 * blocks]
        self.at = np.arange(blocks)
        self.group_at, self.range_at, self.slot_at = self.at * 17, self.at * 272, self.at * _TABLE
        self.all_groups, self.all_ranges = self.groups.reshape(-1), self.ranges.reshape(-1)

    def predict(self) -> None:
        mixed = self.last[0] * 0x9E5
        self.slots = self.slot_at + (mixed & (_TABLE - 1)), self.slot_at + ((mixed + self.last[1] * 0x3B1 + 1) & (_TABLE - 1))
        self.guess = self.follows[0].take(self.slots[0]).astype(np.int64), self.follows[1].take(self.slots[1]).astype(np.int64)
        self.share = self.success * (_WEIGHT // 2 - 8) >> 12
        self.rest = _WEIGHT - self.share[0] - self.share[1]
        self.size = self.groups[:, -1].astype(np.int64) << 8  # of order 0
        self.own = self.size * self.share
        self.total = self.size * _WEIGHT

    def plain(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of order 0."""
        high = ids >> 8
        group = high >> 4
        place = self.range_at + high + group
        below = self.all_ranges.take(place)
        count = (self.all_ranges.take(place + 1) - below).astype(np.int64)
        base = (self.all_groups.take(self.group_at + group) + below).astype(np.int64)
        return self.rest * ((base << 8) + (ids & 255) * count), self.rest * count

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of `total`."""
        start, size = self.plain(ids)
        for guess, own in zip(self.guess, self.own):
            start += own * (guess < ids)
            size += own * (guess == ids)
        return start, size

    def find(self, target: np.ndarray) -> np.ndarray:
        """The id whose part of `total` holds `target`."""
        swap = self.guess[0] > self.guess[1]
        low, high = np.where(swap, self.guess[::-1], self.guess)
        first = np.where(swap, self.own[1], self.own[0])
        # Up to the start of a guess all is order 0; behind its own part, order 0 goes on.
        start, size = self.plain(low)
        at_low, past = (target >= start) & (target < start + size + first), target >= start + size + first
        rest = target - first * past
        second = self.own[0] + self.own[1] - first
        start, size = self.plain(high)
        at_high, past = (rest >= start) & (rest < start + size + second), rest >= start + size + second
        rest = (rest - second * past) // self.rest
        unit = (rest >> 8).astype(np.int32)
        group = np.count_nonzero(self.groups[:, 1:16] <= unit[:, None], axis=1)
        below = self.all_groups.take(self.group_at + group)
        own = self.ranges.take(self.at * 16 + group, axis=0)
        part = np.count_nonzero(own[:, 1:16] <= (unit - below)[:, None], axis=1)
        below += own[self.at, part]
        count = np.maximum(1, own[self.at, part + 1] - own[self.at, part])
        inside = (rest - (below.astype(np.int64) << 8)) // count
        plain = (group << 12) + (part << 8) + np.clip(inside, 0, 255)
        return np.where(at_low, low, np.where(at_high, high, plain))

    def learn(self, ids: np.ndarray) -> None:
        for k in range(2):
            self.success[k] += ((self.guess[k] == ids) * 4096 - self.success[k]) >> _MEMORY
            self.follows[k][self.slots[k]] = ids
        group = ids >> 12
        self.groups += _ABOVE.take(group, axis=0)
        rows = self.at * 16 + group
        self.ranges[rows] = self.ranges.take(rows, axis=0) + _ABOVE.take((ids >> 8) & 15, axis=0)
        self.last[1], self.last[0] = self.last[0], ids


def _settled(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks whose top 16 bits can move out, and their range, narrowed if it straddles a carry."""
    same = (low ^ (low + size)) < _TOP
    narrow = ~same & (size < _BOTTOM)
    return same | narrow, np.where(narrow, (~low + np.uint64(1)) & (_BOTTOM - np.uint64(1)), size)


def encode_ids(ids: np.ndarray) -> list[bytes]:
    """Blocks of BLOCK ids, the last one shorter. Each starts with its number of ids and their CRC-32."""
    ids = np.asarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < MAX_ID:
        raise ValueError(f"ids must be from 0 to {MAX_ID - 1}")
    blocks = -(-len(ids) // BLOCK)
    full = np.zeros(blocks * BLOCK, np.int64)
    full[: len(ids)] = ids
    steps = np.ascontiguousarray(full.reshape(blocks, BLOCK).T)
    tail = len(ids) - (blocks - 1) * BLOCK
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    out, used = np.zeros((blocks, 2 * BLOCK + 8), ">u2"), np.zeros(blocks, np.int64)
    mixer = _Mixer(blocks)
    for t, now in enumerate(steps):
        if t == tail:  # only the last block is short
            mixer.shorten(blocks - 1)
        n = len(mixer.at)
        if not n:
            break
        mixer.predict()
        start, width = mixer.interval(now[:n])
        unit = size[:n] // mixer.total.astype(np.uint64)
        low[:n] += unit * start.astype(np.uint64)
        size[:n] = unit * width.astype(np.uint64)
        mixer.learn(now[:n])
        while True:
            ready, size[:n] = _settled(low[:n], size[:n])
            at = np.flatnonzero(ready)
            if not len(at):
                break
            out[at, used[at]] = low[at] >> _48
            used[at] += 1
            low[at] <<= _16
            size[at] <<= _16
    for k in range(4):
        out[np.arange(blocks), used + k] = (low >> np.uint64(48 - 16 * k)) & np.uint64(0xFFFF)
    cuts = [ids[b * BLOCK : (b + 1) * BLOCK].astype("<u4").tobytes() for b in range(blocks)]
    return [len(c).to_bytes(4, "little") + zlib.crc32(c).to_bytes(4, "little") + out[b, : used[b] + 4].tobytes() for b, c in enumerate(cuts)]


def decode_ids(blocks: list[bytes]) -> np.ndarray:
    """Ids of `blocks`, one after another. Raises ValueError if one fails its checksum."""
    if not blocks:
        return np.zeros(0, np.int64)
    lengths = np.array([int.from_bytes(b[:4], "little") // 4 for b in blocks])
    order = np.argsort(-lengths, kind="stable")
    longest = max(map(len, blocks))
    data = np.zeros((len(blocks), longest // 2), np.uint64)
    for row, b in enumerate(order):
        words = np.frombuffer(blocks[b], ">u2", offset=8)
        data[row, : len(words)] = words
    code = data[:, 0] << _48 | data[:, 1] << np.uint64(32) | data[:, 2] << _16 | data[:, 3]
    used = np.full(len(blocks), 4)
    low, size = np.zeros(len(blocks), np.uint64), np.full(len(blocks), 2**64 - 1, np.uint64)
    ids = np.zeros((lengths.max(), len(blocks)), np.int64)
    live = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
    mixer = _Mixer(len(blocks))
    for t, n in enumerate(live):
        if n < len(mixer.at):
            mixer.shorten(n)
        mixer.predict()
        unit = size[:n] // mixer.total.astype(np.uint64)
        target = np.minimum((code[:n] - low[:n]) // unit, mixer.total.astype(np.uint64) - np.uint64(1)).astype(np.int64)
        now = ids[t, :n] = mixer.find(target)
        start, width = mixer.interval(now)
        low[:n] += unit * start.astype(np.uint64)
        size[:n] = unit * width.astype(np.uint64)
        mixer.learn(now)
        while True:
            ready, size[:n] = _settled(low[:n], size[:n])
            at = np.flatnonzero(ready)
            if not len(at):
                break
            code[at] = code[at] << _16 | data[at, np.minimum(used[at], data.shape[1] - 1)]
            used[at] += 1
            low[at] <<= _16
            size[at] <<= _16
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    found = [ids[:n, row] for n, row in zip(lengths, back)]
    for block, own in zip(blocks, found):
        if zlib.crc32(own.astype("<u4").tobytes()) != int.from_bytes(block[4:8], "little"):
            raise ValueError("a block of ids fails its checksum")
    return np.concatenate(found)
