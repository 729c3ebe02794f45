"""Suffix arrays by induced sorting, on queues that move to disk when they grow."""

from __future__ import annotations

import tempfile

import numpy as np


class _Queues:
    """One first-in, first-out queue of text places for each symbol.

    What exceeds ``memory`` entries is appended to an unnamed temporary file,
    which vanishes when the queues do.
    """

    def __init__(self, symbols: int, memory: int):
        self.chunks: list[list] = [[] for _ in range(symbols)]
        self.memory, self.held, self.file = memory, 0, None

    def push(self, symbols: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        symbols, places = symbols[order], places[order]
        cuts = np.flatnonzero(np.diff(symbols, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            self.chunks[symbols[a]].append(places[a:b])
        self.held += len(places)
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for queue in self.chunks:
            for i, chunk in enumerate(queue):
                if isinstance(chunk, np.ndarray):
                    queue[i] = (self.file.tell(), len(chunk))
                    self.file.write(chunk.astype(np.int64).tobytes())
        self.held = 0

    def pop(self, symbol: int) -> np.ndarray:
        """Everything that was pushed for a symbol since the last call."""
        out = []
        for chunk in self.chunks[symbol]:
            if isinstance(chunk, tuple):
                self.file.seek(chunk[0])
                chunk = np.frombuffer(self.file.read(8 * chunk[1]), np.int64)
            else:
                self.held -= len(chunk)
            out.append(chunk)
        self.chunks[symbol] = []
        return np.concatenate(out) if out else np.zeros(0, np.int64)


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight symbols from each place on as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    out = np.zeros(len(text) + 1, np.uint64)
    for k in range(8):
        out[:-1] = (out[:-1] << np.uint64(8)) | padded[k : k + len(text)]
    return out


def _ranked(places: np.ndarray, packed: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the first ``depth`` symbols there; only ties are looked at further."""
    end = len(packed) - 1
    order = np.argsort(packed[places], kind="stable")
    places = places[order]
    key = packed[places]
    group = np.cumsum(np.concatenate(([False], key[1:] != key[:-1])))
    for at in range(8, depth, 8):
        tied = np.concatenate(([False], group[1:] == group[:-1]))
        tied |= np.append(tied[1:], False)
        open_ = np.flatnonzero(tied)
        if not len(open_):
            break
        key = packed[np.minimum(places[open_] + at, end)]
        own = np.lexsort((key, group[open_]))
        places[open_] = places[open_[own]]
        key, old = key[own], group[open_]
        # Ties that end here get numbers of their own between those of their neighbours.
        new = np.zeros(len(places), np.int64)
        new[open_[1:]] = (old[1:] == old[:-1]) & (key[1:] != key[:-1])
        group = np.cumsum(np.concatenate(([0], np.diff(group) > 0)) | new)
    return places


def suffix_order(text: np.ndarray, depth: int, memory: int = 1 << 26) -> np.ndarray:
    """All suffixes of a text, in the order of their first ``depth`` symbols.

    A suffix is of type S if it is smaller than the next one, else of type L.
    Only S suffixes after an L suffix are compared, eight symbols at a time.
    From them the order of all L suffixes is induced (each symbol's suffixes
    in turn put the suffixes before them into the queue of their own first
    symbol), and from these, from the largest symbol down, that of all S suffixes.

    Args:
        text: Unsigned bytes.
        memory: Queue entries that are held in memory.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    turns = np.flatnonzero(text[1:] != text[:-1])
    next_turn = np.searchsorted(turns, np.arange(n))
    rises = np.append(text[turns + 1] > text[turns], False)
    small = rises[next_turn]
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds = _ranked(seeds, _words_at(text), depth)
    symbols = int(text.max()) + 1
    starts = np.searchsorted(text[seeds], np.arange(symbols + 1))

    def induce(order, own, wanted: bool) -> list[np.ndarray]:
        """Queue the suffix before each suffix if it is of the wanted type; ``own`` gives a symbol's known suffixes."""
        queues, out = _Queues(symbols, memory), [np.zeros(0, np.int64)] * symbols

        def push(places: np.ndarray) -> None:
            before = places[places > 0] - 1
            before = before[small[before] == wanted]
            queues.push(text[before].astype(np.int64), before)

        if not wanted:
            queues.push(text[-1:].astype(np.int64), np.array([n - 1]))
        for symbol in order:
            found = []
            # Runs of one symbol put suffixes into the queue that is being read.
            while len(places := queues.pop(symbol)):
                found.append(places)
                push(places)
            push(own(symbol))
            out[symbol] = np.concatenate(found) if found else out[symbol]
        return out

    large = induce(range(symbols), lambda c: seeds[starts[c] : starts[c + 1]], False)
    less = induce(range(symbols - 1, -1, -1), lambda c: large[c][::-1], True)
    return np.concatenate([x for c in range(symbols) for x in (large[c], less[c][::-1])])


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares at least ``length`` (8 or more) symbols with the one before it in order."""
    packed = _words_at(text)
    at = np.flatnonzero(np.maximum(order[1:], order[:-1]) + length <= len(text)) + 1
    for k in [*range(0, length - 8, 8), length - 8]:
        at = at[packed[order[at] + k] == packed[order[at - 1] + k]]
    out = np.zeros(len(order), bool)
    out[at] = True
    return out
