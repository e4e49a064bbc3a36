"""A compressed full-text index of word sequences, searched from right to left.

Suffixes of all sequences are put in order, and the words in front of them are kept
in a wavelet tree of packed bits.  Extending a pattern by one word to the left is two
rank queries per bit of the word's number, whatever the size of the index.  Searches
run for many patterns at once.
"""

from __future__ import annotations

import numpy as np


class PackedBits:
    """Bits, 64 to a number, with the count of ones before each number."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, dtype=bool))
        self.packed = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.cumsum(np.append(0, np.bitwise_count(self.packed[:-1])), dtype=np.int64)
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Count of ones before each place."""
        cell = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[cell] + np.bitwise_count(self.packed[cell] & below)


class WaveletTree:
    """Symbols by their bits, highest first; each level keeps the order of the one above."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, PackedBits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the prefix that ends at each place arrives on the symbol's way down."""
        for bit, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> bit & 1, bits.zeros + ones, at - ones)
        return at


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length."""
    n, reach = len(ranks), 1
    while True:
        keys = ranks * (n + 2)
        keys[:-reach] += ranks[reach:] + 1
        order = np.argsort(keys)
        ranked = keys[order]
        ranks = np.empty(n, dtype=np.int64)
        ranks[order] = np.append(0, np.cumsum(ranked[1:] != ranked[:-1]))
        if ranks[order[-1]] == n - 1:
            return order
        reach *= 2


class FMIndex:
    """Index of sequences ``codes[bounds[i]:bounds[i + 1]]`` that belong to ``owners``."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, owners: np.ndarray):
        _, symbols = np.unique(codes, return_inverse=True)
        # Every sequence has its own end, so no order reaches into the next one.
        self.text = np.insert(symbols + 1, bounds[1:], 0)
        ends = np.flatnonzero(self.text == 0)
        ranks = self.text + len(ends) - 1
        ranks[ends] = np.arange(len(ends))
        order = suffix_order(ranks)
        self.tree = WaveletTree(self.text[order - 1])
        every = np.arange(self.text.max() + 1)
        self.shift = np.searchsorted(self.text[order], every) - self.tree.descend(every, 0 * every)
        self.owners = np.repeat(owners, np.diff(bounds) + 1)
        self.owner_of_row = np.append(self.owners[order], np.iinfo(np.int64).max)
        self.starts = bounds[:-1] + np.arange(len(owners))

    def matching_statistics(self, last: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Longest stretch up to each place ``last`` of the text that occurs twice.

        Lengths stop at ``limit``.  For places that reach it, the second result is the
        smallest owner of such a stretch; for others it is the place's own owner.
        """
        found, owner = np.zeros(len(last), dtype=np.int64), self.owners[last]
        open_, low = np.arange(len(last)), np.zeros(len(last), dtype=np.int64)
        high = low + len(self.text)
        for length in range(1, limit + 1):
            symbol = self.text[last[open_] - length + 1]
            low = self.tree.descend(symbol, low) + self.shift[symbol]
            high = self.tree.descend(symbol, high) + self.shift[symbol]
            again = high - low > 1
            open_, low, high = open_[again], low[again], high[again]
            found[open_] = length
        if len(open_):
            # Rows of different stretches of one length never overlap.
            low, first, stretch = np.unique(low, return_index=True, return_inverse=True)
            rows = np.column_stack([low, high[first]]).ravel()
            owner[open_] = np.minimum.reduceat(self.owner_of_row, rows)[::2][stretch]
        return found, owner
