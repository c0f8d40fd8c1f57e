"""Canonical, length-limited Huffman codes for token ids, packed and read with numpy.

Ids are coded in runs, each starting on a whole byte.  Within a run the bit
offset of every ``STRIDE``-th id is kept, so a decoder can start at any of
these checkpoints; it reads all of them in step, one id each at a time.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
STRIDE = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code (0 for ids that don't occur): the shortest total with no code over ``max_bits``.

    Package-merge: at each bit level the cheapest items and pairs of the level
    below are merged; how often an item is among those taken is its length.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    items = counts[order].astype(np.float64)
    level, is_item = items, []
    for _ in range(max_bits):
        is_item.append(np.ones(len(items), bool))
        if len(is_item) > 1:
            pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
            both = np.concatenate([items, pairs])
            by_weight = np.argsort(both, kind="stable")
            level, is_item[-1] = both[by_weight], by_weight < len(items)
    taken = 2 * len(items) - 2
    for flags in reversed(is_item):
        own = int(flags[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; the lengths alone define them."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        steps = np.uint64(1) << (top - lengths[order].astype(np.int64)).astype(np.uint64)
        starts = np.cumsum(steps) - steps
        codes[order] = starts >> (top - lengths[order].astype(np.int64)).astype(np.uint64)
    return codes


class HuffmanCode:
    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.codes = canonical_codes(lengths)
        self.top = int(self.lengths.max(initial=1))
        # The id and length of the code that each window of ``top`` bits starts with.
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        width = 1 << (self.top - self.lengths[order])
        self.window_id = np.zeros(1 << self.top, np.uint32)
        self.window_bits = np.ones(1 << self.top, np.int64)
        self.window_id[: width.sum()] = np.repeat(order, width)
        self.window_bits[: width.sum()] = np.repeat(self.lengths[order], width)

    def encode(self, runs: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """For each run of ids its bits and its checkpoints (packed unsigned 32-bit offsets)."""
        sizes = np.array([len(r) for r in runs])
        ids = np.concatenate([*runs, np.zeros(0, np.uint32)]).astype(np.int64)
        bits = self.lengths[ids]
        before = np.concatenate([[0], np.cumsum(bits)])
        ends = np.cumsum(sizes)
        run_bits = before[ends] - before[ends - sizes]
        run_bytes = (run_bits + 7) // 8
        at = np.cumsum(run_bytes) - run_bytes
        offset = before[:-1] + np.repeat(8 * at - before[ends - sizes], sizes)
        packed = self._pack(self.codes[ids], bits, offset, int(run_bytes.sum()))
        made = []
        for start, size, first, length in zip(ends - sizes, sizes, at, run_bytes):
            marks = offset[start : start + size : STRIDE] - 8 * first
            made.append((packed[first : first + length], marks.astype("<u4").tobytes()))
        return made

    def _pack(self, codes: np.ndarray, bits: np.ndarray, offset: np.ndarray, n_bytes: int) -> bytes:
        words = np.zeros(n_bytes // 8 + 2, np.uint64)
        if len(codes):
            word, free = offset >> 6, 64 - (offset & 63) - bits
            over = free < 0
            value = np.where(over, codes >> np.maximum(-free, 0).astype(np.uint64), codes << np.maximum(free, 0).astype(np.uint64))
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(value, first)
            # At most one code reaches over the end of a word.
            words[word[over] + 1] |= codes[over] << (64 + free[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[:n_bytes]

    def decode(self, runs: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
        """The ids of runs given as (number of ids, bits, checkpoints)."""
        data = np.frombuffer(b"".join([r[1] for r in runs]) + bytes(4), np.uint8).astype(np.uint32)
        four = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        position, left, at = [], [], 0
        for size, payload, marks in runs:
            position.append(np.frombuffer(marks, "<u4").astype(np.int64) + 8 * at)
            left.append(np.minimum(STRIDE, size - STRIDE * np.arange(len(position[-1]))))
            at += len(payload)
        position, left = np.concatenate([*position, np.zeros(0, np.int64)]), np.concatenate([*left, np.zeros(0, np.int64)])
        # Segments with most ids first: those still running are always a prefix.
        order = np.argsort(-left, kind="stable")
        running = np.searchsorted(-left[order], -np.arange(STRIDE), side="left")
        ids = np.zeros((len(order), STRIDE), np.uint32)
        position, mask = position[order], (1 << self.top) - 1
        for step, n in enumerate(running):
            if not n:
                break
            here = position[:n]
            window = four[here >> 3] >> (32 - self.top - (here & 7)).astype(np.uint32) & mask
            ids[:n, step] = self.window_id[window]
            here += self.window_bits[window]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        flat = ids[back][np.arange(STRIDE) < left[:, None]]
        return np.split(flat, np.cumsum([r[0] for r in runs])[:-1]) if runs else []
