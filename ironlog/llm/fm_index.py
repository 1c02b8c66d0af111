"""Full-text index over a sequence of numbers: counts and finds phrases without scanning."""

from __future__ import annotations

import numpy as np

# Every how many-th position is stored; the others are found by stepping back to one.
SAMPLED = 8


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order (prefix doubling).

    Zeros are breaks: each differs from all others and they sort by position, so nothing
    is compared beyond a break and long copies cost no more rounds than their length asks."""
    n = len(seq)
    breaks = seq == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, seq.astype(np.int64) + breaks.sum())
    order = np.argsort(rank, kind="stable")
    step = 1
    while True:
        ordered = rank[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        if new.all():
            return order
        dense = np.empty(n, dtype=np.int64)
        dense[order] = np.cumsum(new)
        after = np.zeros(n, dtype=np.int64)
        after[:n - step] = dense[step:]
        rank = dense * (n + 1) + after
        order = np.argsort(rank, kind="stable")
        step *= 2


class WaveletTree:
    """Occurrences of a symbol before a place, in one step per bit of the symbols."""

    def __init__(self, seq: np.ndarray):
        self.bits = max(1, int(seq.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            one = (seq >> bit & 1).astype(bool)
            self.ones.append(np.r_[0, np.cumsum(one)].astype(np.int32))
            self.zeros.append(len(seq) - int(one.sum()))
            seq = np.r_[seq[~one], seq[one]]

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for level, bit in enumerate(reversed(range(self.bits))):
            ones, one = self.ones[level], symbol >> bit & 1 == 1
            start = np.where(one, self.zeros[level] + ones[start], start - ones[start])
            place = np.where(one, self.zeros[level] + ones[place], place - ones[place])
        return place - start

    def symbols(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """The different symbols between each two places: the number of the range, the symbol,
        and how often it occurs before either end."""
        at, symbol = np.arange(len(low)), np.zeros(len(low), dtype=np.int64)
        start = np.zeros_like(low)
        for ones, zeros in zip(self.ones, self.zeros):
            ends = np.stack([start, low, high])
            ends = np.hstack([ends - ones[ends], zeros + ones[ends]])
            held = np.flatnonzero(ends[1] < ends[2])
            start, low, high = ends[:, held]
            at = np.r_[at, at][held]
            symbol = np.r_[symbol << 1, symbol << 1 | 1][held]
        return at, symbol, low - start, high - start


class FMIndex:
    """Index over positive numbers; zeros are breaks that no phrase crosses."""

    def __init__(self, seq: np.ndarray):
        seq = np.r_[seq, 0].astype(np.int64)
        order = suffix_order(seq)
        before = seq[order - 1]
        self.n, self.before, self.tree = len(seq), before, WaveletTree(before)
        self.smaller = np.r_[0, np.cumsum(np.bincount(seq))]
        # Positions after a break are stored too, so stepping back never crosses one.
        stored = (order % SAMPLED == 0) | (before == 0)
        self.place = np.where(stored, order, -1)

    def back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts with ``symbol`` and goes on as each row does."""
        return self.smaller[symbol] + self.tree.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of rows whose suffixes start with each phrase.

        ``phrases`` has one per row, filled up with zeros in front."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.n, dtype=np.int64)
        live = np.arange(len(phrases))
        for column in reversed(phrases.T):
            symbol = column[live]
            live = live[symbol > 0]
            symbol = column[live]
            known = symbol < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = self.back(symbol, low[live]), self.back(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position that each row's suffix starts at."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        walking = np.flatnonzero(self.place[rows] < 0)
        while len(walking):
            rows[walking] = self.back(self.before[rows[walking]], rows[walking])
            steps[walking] += 1
            walking = walking[self.place[rows[walking]] < 0]
        return self.place[rows] + steps
