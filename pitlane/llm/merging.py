"""Byte-pair merging of many sequences at once, as numpy arrays.

All sequences lie in one ragged array of symbols.  In every round each
sequence applies its own lowest-rank pair wherever it occurs (from the left
where occurrences overlap), so the number of numpy calls depends on the most
merges that one sequence needs, not on the number of sequences.
"""

from __future__ import annotations

import numpy as np

_NONE = np.int32(2**31 - 1)


class PairTable:
    """Ranks and results of symbol pairs, looked up by binary search."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, rank: np.ndarray):
        keys = self._keys(left, right)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(2**62))
        self.merged = np.append(merged[order], 0).astype(np.int32)
        self.rank = np.append(rank[order], _NONE).astype(np.int32)

    @staticmethod
    def _keys(left, right):
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair, or of the last, empty entry."""
        keys = self._keys(left, right)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, at, len(self.keys) - 1).astype(np.int32)


def merge_pairs(symbols: np.ndarray, sizes: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence until none of its pairs is in the table.

    Args:
        symbols: All sequences' symbols in a row; negative ones never merge.
        sizes: Symbols of each sequence.
    Returns:
        The surviving symbols in a row and their number in each sequence.
    """
    n = len(sizes)
    row = np.repeat(np.arange(n), sizes)
    symbols = symbols.astype(np.int32)
    pair = np.full(len(symbols), len(table.keys) - 1, np.int32)
    joined = np.flatnonzero(row[1:] == row[:-1])
    pair[joined] = table.find(symbols[joined], symbols[joined + 1])
    done_symbols, done_rows = [], []
    while len(symbols):
        first = np.flatnonzero(np.diff(row, prepend=-1))
        size = np.diff(first, append=len(row))
        rank = table.rank[pair]
        least = np.minimum.reduceat(rank, first)
        open_ = np.repeat(least < _NONE, size)
        if not open_.all():
            done_symbols.append(symbols[~open_])
            done_rows.append(row[~open_])
            symbols, row, pair, rank = symbols[open_], row[open_], pair[open_], rank[open_]
            size, least = size[least < _NONE], least[least < _NONE]
            if not len(symbols):
                break
        hit = np.flatnonzero(rank == np.repeat(least, size))
        # Of occurrences that overlap (as in a run of one symbol), every second one counts.
        begins = np.diff(hit, prepend=-2) != 1
        place = np.arange(len(hit))
        hit = hit[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
        symbols[hit] = table.merged[pair[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        now = hit - np.arange(len(hit))
        symbols, row, pair = symbols[keep], row[keep], pair[keep]
        changed = np.concatenate((now, now[now > 0] - 1))
        inner = changed[changed < len(row) - 1]
        pair[changed] = len(table.keys) - 1
        inner = inner[row[inner] == row[inner + 1]]
        pair[inner] = table.find(symbols[inner], symbols[inner + 1])
    if not done_rows:
        return np.zeros(0, np.int32), np.zeros(n, np.int64)
    rows = np.concatenate(done_rows)
    order = np.argsort(rows, kind="stable")
    return np.concatenate(done_symbols)[order], np.bincount(rows, minlength=n)
