"""Canonical length-limited Huffman codes over whole numbers, in NumPy.

A code is known from its lengths alone: codes of equal length follow each other
in the order of their symbols.  A decoder reads ``max_bits`` bits, looks them up in
one table and moves on by the length found there.  Bit offsets of every
``LANE``-th symbol are kept beside the bits, so all lanes of a block are decoded
side by side, one table lookup for all of them at a time.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
LANE = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The lengths (uint8, 0 for symbols never counted) of an optimal prefix code
    with no code longer than ``max_bits``, by package merging: on each level pairs
    of the cheapest items become packages that compete with single symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, items = [], weights
    for _ in range(max_bits):
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used))            # which places of this level hold single symbols
        items = items[order]
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([weights, pairs])
    taken = 2 * len(used) - 2
    for single in reversed(levels):
        symbols = int(single[:taken].sum())
        lengths[used[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Code:
    """Encoder and decoder for the code with these lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(int(lengths.max(initial=1)), 1)
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        width = 1 << (self.bits - self.lengths[symbols])
        first = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = first >> (self.bits - self.lengths[symbols])
        #: For each run of ``bits`` bits: the symbol it begins with and that code's length.
        self.table = np.zeros(1 << self.bits, np.int64)
        self.table[:width.sum()] = np.repeat(symbols << 8 | self.lengths[symbols], width)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bits as big-endian 32-bit words, bit offset of every LANE-th symbol)."""
        length = self.lengths[symbols]
        end = np.cumsum(length)
        start = end - length
        word = start >> 5
        shifted = self.codes[symbols] << (64 - (start & 31) - length).astype(np.uint64)
        size = int(end[-1] + 31 >> 5) + 1 if len(end) else 0
        # Codes never overlap, so adding them up is the same as joining their bits.
        words = (np.bincount(word, shifted >> np.uint64(32), size)
                 + np.bincount(word + 1, shifted & np.uint64(0xFFFFFFFF), size)[:size])
        return words[:max(size - 1, 0)].astype(">u4"), start[::LANE].astype("<u4")

    def decode(self, words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` symbols (uint32) of a block that :meth:`encode` wrote."""
        spare = np.zeros(LANE * self.bits // 32 + 3, np.uint64)     # the last lane reads on past its end
        words = np.concatenate([words.astype(np.uint64), spare])
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, found = offsets.astype(np.int64), np.empty((LANE, len(offsets)), np.int64)
        rest = np.uint64(64 - self.bits)
        for step in range(LANE):
            run = pairs[at >> 5] << (at & 31).astype(np.uint64) >> rest
            found[step] = self.table[run.astype(np.int64)]
            at += found[step] & 255
        return (found.T.reshape(-1)[:count] >> 8).astype("<u4")
