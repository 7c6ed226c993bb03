"""A compressed full-text index over word numbers that answers many searches at once.

The text's Burrows-Wheeler transform lies in a wavelet matrix: one packed bit vector for
each bit of a word number. Backward search extends matches to the left, one word at a time.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with the number of ones before each group of 64."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.groups = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.groups), dtype=np.int32)[:-1]]).astype(np.int32)

    def ones(self, upto: np.ndarray) -> np.ndarray:
        """How many of the first ``upto`` bits are set."""
        group = upto >> 6
        below = (np.uint64(1) << (upto & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[group] + np.bitwise_count(self.groups[group] & below)


class WaveletMatrix:
    def __init__(self, values: np.ndarray, size: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (values >> bit & 1).astype(np.uint8)
            self.levels.append((bit, BitVector(bits), len(bits) - int(bits.sum())))
            values = np.concatenate([values[bits == 0], values[bits == 1]])
        self.starts = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, vector, zeros in self.levels:
            ones = vector.ones(at)
            at = np.where(value >> bit & 1, zeros + ones, at - ones)
        return at

    def count(self, value: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each ``value`` occurs among the first ``upto`` entries."""
        return self._descend(value, upto) - self.starts[value]


class MatchIndex:
    """Finds which passages of ``width`` words of an indexed text occur where.

    ``text`` holds numbers below ``size``, with 0 between its pieces. Suffixes are ordered by
    their first 16 words, which is enough for searches of up to 15.
    """

    def __init__(self, text: np.ndarray, size: int, width: int) -> None:
        if not 2 <= width <= 15:
            raise ValueError("width must be from 2 to 15")
        self.width, n = width, len(text)
        ranks, order = {1: text.astype(np.int64)}, None
        for length in (1, 2, 4, 8):
            rank = ranks[length]
            code = rank * (int(rank.max()) + 2)
            code[:max(n - length, 0)] += rank[length:] + 1
            order = np.argsort(code, kind="stable")
            sorted_code = code[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(0, sorted_code[1:] != sorted_code[:-1]))
            ranks[2 * length] = rank
        self.order = order
        self.first = np.append(0, np.cumsum(np.bincount(text, minlength=size)))
        self.transform = WaveletMatrix(text[order - 1], size)
        self.shorter = self._groups(ranks, width - 1)
        self.whole = self._groups(ranks, width)

    def _groups(self, ranks: dict[int, np.ndarray], length: int) -> np.ndarray:
        """Where, in order, groups of suffixes with the same first ``length`` words begin; then the end."""
        n, new, at = len(self.order), np.zeros(len(self.order), bool), 0
        new[0] = True
        for part in (8, 4, 2, 1):
            if length & part:
                rank = np.append(ranks[part], np.full(at + 1, -1))[np.minimum(self.order + at, n)]
                new[1:] |= rank[1:] != rank[:-1]
                at += part
        return np.append(np.flatnonzero(new), n)

    def least(self, values: np.ndarray) -> np.ndarray:
        """For each group of equal passages, the least of ``values`` over the places where they start."""
        return np.minimum.reduceat(values[self.order], self.whole[:-1])

    def search(self, text: np.ndarray, ends: np.ndarray, lengths: np.ndarray):
        """Stream pieces of ``text`` backwards; yields (pieces, offset in the piece, group) for each match.

        Keeps, for every piece, the interval of suffixes that start with its last words read,
        ``width`` of them at most. A piece with a word sequence unknown to the index starts anew.
        """
        n = len(self.order)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), n)
        matched = np.zeros(len(ends), np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            at = np.flatnonzero(lengths >= step)
            symbol = text[ends[at] - step]
            full = at[matched[at] == self.width]
            group = np.searchsorted(self.shorter, low[full], "right") - 1
            low[full], high[full], matched[full] = self.shorter[group], self.shorter[group + 1], self.width - 1
            low[at] = self.first[symbol] + self.transform.count(symbol, low[at])
            high[at] = self.first[symbol] + self.transform.count(symbol, high[at])
            matched[at] += 1
            lost = at[low[at] >= high[at]]
            low[lost], high[lost], matched[lost] = 0, n, 0
            found = at[matched[at] == self.width]
            yield found, lengths[found] - step, np.searchsorted(self.whole, low[found], "right") - 1
