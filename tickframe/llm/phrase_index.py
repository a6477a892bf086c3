"""A full-text index over integer sequences: suffix order, wavelet ranks,
backward search for phrases and sampled positions to locate them."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``text``, where 0 separates pieces and ends the
    text. Separators count as different from each other, in text order, so no
    comparison runs past a piece. Each pass doubles the sorted prefix and only
    sorts again what is still tied."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    symbols = text[order]
    slots = np.arange(n)
    new_group = np.ones(n, bool)
    new_group[1:] = (symbols[1:] != symbols[:-1]) | (symbols[1:] == 0)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new_group, slots, 0))
    depth = 1
    while True:
        tied = ~new_group
        tied[:-1] |= ~new_group[1:]
        slots = slots[tied]
        if not len(slots):
            return order
        suffixes = order[slots]
        pairs = rank[suffixes] << 32 | rank[suffixes + depth]
        by_pair = np.argsort(pairs)
        suffixes, pairs = suffixes[by_pair], pairs[by_pair]
        order[slots] = suffixes
        new_group = np.ones(len(slots), bool)
        new_group[1:] = pairs[1:] != pairs[:-1]
        rank[suffixes] = np.maximum.accumulate(np.where(new_group, slots, 0))
        depth *= 2


class WaveletRanks:
    """How often a symbol occurs before a position, one bit level at a time."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels, self.bits = [], bits
        for level in range(bits - 1, -1, -1):
            ones = (sequence >> level & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            raw = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(raw)] = raw
            counts = np.bitwise_count(packed).astype(np.int64)
            self.levels.append((packed, np.cumsum(counts) - counts, len(ones) - int(counts.sum())))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        self.first = self._descend(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    @staticmethod
    def _ones_before(packed, counts, at):
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def _descend(self, symbols, at):
        for level, (packed, counts, zeros) in zip(range(self.bits - 1, -1, -1), self.levels):
            ones = self._ones_before(packed, counts, at)
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before each position."""
        return self._descend(symbols, at) - self.first[symbols]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and its occurrences before it."""
        symbols = np.zeros(len(at), np.int64)
        for packed, counts, zeros in self.levels:
            one = (packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self._ones_before(packed, counts, at)
            at = np.where(one, zeros + ones, at - ones)
            symbols = symbols << 1 | one
        return symbols, at - self.first[symbols]


class PhraseIndex:
    """Find phrases of symbols 1..``symbols`` in ``text`` (0 separates pieces
    and ends it). Every ``sampling``-th suffix position is kept, and the start
    of every piece, so locating an occurrence never walks across a separator."""

    def __init__(self, text: np.ndarray, symbols: int, sampling: int = 16):
        order = suffix_order(text)
        self.ranks = WaveletRanks(text[order - 1].astype(np.int64), max(1, symbols.bit_length()))
        counts = np.bincount(text, minlength=symbols + 2)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        piece_start = np.ones(len(text), bool)
        piece_start[1:] = text[:-1] == 0
        kept = piece_start[order] | (order % sampling == 0)
        self.kept = WaveletRanks(kept.astype(np.int64), 1)
        self.is_kept = kept
        self.positions = order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase. ``phrases`` has one
        row each, aligned to the right."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.before[-1])
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > step) & (high > low))
            symbols = phrases[live, phrases.shape[1] - 1 - step]
            for bound in (low, high):
                bound[live] = self.before[symbols] + self.ranks.rank(symbols, bound[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the nearest kept one."""
        found = np.zeros(len(rows), np.int64)
        at, pending, steps = rows.copy(), np.arange(len(rows)), 0
        while len(pending):
            done = self.is_kept[at]
            found[pending[done]] = self.positions[self.kept.rank(np.ones(int(done.sum()), np.int64), at[done])] + steps
            at, pending = at[~done], pending[~done]
            symbols, before = self.ranks.read(at)
            at = self.before[symbols] + before
            steps += 1
        return found
