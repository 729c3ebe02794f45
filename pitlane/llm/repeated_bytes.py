"""Removal of byte strings that occur earlier in the corpus, by induced suffix sorting.

Of every window of ``window`` bytes the least hash of its k-grams is its
anchor.  Equal windows have equal anchors, so only windows whose anchor occurs
again can be repeats.  Those with one anchor in common form a piece of text;
all pieces of an anchor meet in one shard, whose suffixes are sorted.
Neighbours that share a whole window are repeats of each other.  An anchor of
very many blocks would fill its shard with text, so its windows are dealt out
one by one and compared by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm import blocks
from pitlane.llm.ragged import gather, span_hashes, text_bytes
from pitlane.llm.suffix_order import common_prefixes, suffix_order

GRAM = 32
# Anchors of more blocks than this have their windows dealt out one by one.
MOST_BLOCKS = 64


def _running_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


class _Pieces:
    """Runs of windows of a block's texts that have the same anchor."""

    def __init__(self, texts: pa.Array, window: int):
        self.data, self.starts = text_bytes(texts)
        self.window = window
        n = len(self.data)
        self.first = self.last = self.anchor = np.zeros(0, np.int64)
        self.keys = np.zeros(0, np.uint64)
        if n < window:
            return
        begin = np.arange(n - GRAM + 1)
        grams = span_hashes(self.data, begin, begin + GRAM)
        # Hash first, then place: the leftmost of equal grams is the anchor.
        bits = np.uint64(int(n).bit_length())
        least = _running_least((grams >> bits << bits) | begin.astype(np.uint64), window - GRAM + 1)
        place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        ends = np.zeros(n + 1, np.int32)
        ends[self.starts[1:-1]] = 1
        crossed = np.cumsum(ends)
        inside = np.flatnonzero(crossed[: n - window + 1] == crossed[window - 1 : n])
        cut = np.flatnonzero((np.diff(place[inside], prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
        self.first = inside[cut]
        self.last = inside[np.append(cut[1:], len(inside)) - 1] + 1 if len(cut) else self.first
        self.anchor = place[self.first]
        self.keys = grams[self.anchor]

    def same(self) -> np.ndarray:
        """Hashes by which whole pieces are known."""
        return span_hashes(self.data, self.first, self.last + self.window - 1, 2 * self.window) + (self.anchor - self.first).astype(np.uint64)


    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of some pieces."""
        begin = gather(self.first[which], (self.last - self.first)[which])
        return begin, span_hashes(self.data, begin, begin + self.window, 2 * self.window)


def _again(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Whether several blocks have an anchor, and whether very many have it."""
    _, code, n = np.unique(keys, return_inverse=True, return_counts=True)
    return np.stack((n[code] > 1, n[code] > MOST_BLOCKS), 1)


def _shard_repeats(text: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """For all windows of all pieces, in order, whether the same bytes occur earlier in the shard."""
    n = len(sizes)
    windows = sizes - window + 1
    flags = np.zeros(windows.sum(), bool)
    begin, at = np.cumsum(sizes) - sizes, np.cumsum(windows) - windows
    # Of equal pieces only the first is sorted: all windows of the others are repeats.
    known = span_hashes(text, begin, begin + sizes, 256)
    new = blocks.first_of_each(known)
    flags[gather(at[~new], windows[~new])] = True
    begin, sizes, at, windows = begin[new], sizes[new], at[new], windows[new]
    if n < 2 or len(sizes) < 2:
        return flags
    # One zero byte ends each piece; no text in UTF-8 needs the byte 255, so all others move up by one.
    joined = np.zeros(sizes.sum() + len(sizes), np.uint8)
    place = np.cumsum(sizes + 1) - sizes - 1
    joined[gather(place, sizes)] = text[gather(begin, sizes)] + 1
    order = suffix_order(joined, window)
    valid = np.full(len(joined), -1)
    valid[gather(place, windows)] = gather(at, windows)
    same = common_prefixes(joined, order, window) & (valid[order] >= 0)
    run = np.cumsum(~same)
    earliest = np.full(run[-1] + 1, len(joined))
    np.minimum.at(earliest, run, order)
    repeated = order[(order != earliest[run]) & (valid[order] >= 0)]
    flags[valid[repeated]] = True
    return flags


def remove_repeated_bytes(documents: DataFrame, *, window: int = 100, shard_anchors: int = 250_000, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes that also begins earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same one; strings never cross documents and are judged in the texts as
    they were.  Equal pieces are sent once by each block, so text that a third
    of all documents share adds one piece for each block to its shard.  Windows
    around such text are known by 64 bits: among n different ones at most about
    n * n / 2**65 are wrongly taken for a repeat.

    NULL and empty texts have no bytes.  Documents with a NULL id count as the
    last ones, and of rows with the same id the first in order of text comes
    first.  Other columns are left out.

    Returns:
        The id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``
        (the remaining bytes; a character may be cut).
    """
    rows = blocks.in_blocks(documents, id_column, text_column)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About two anchors for each width of a window's k-grams.
    shards = max(1, -(-2 * total // ((window - GRAM + 2) * shard_anchors)))

    def pieces(table: pa.Table) -> tuple[_Pieces, np.ndarray]:
        own = _Pieces(blocks.column(table, "text"), window)
        return own, (own.keys % np.uint64(shards)).astype(np.int64)

    def ask_anchors(table: pa.Table) -> pa.Table:
        own, shard = pieces(blocks.ordered(table))
        new = blocks.first_of_each(own.keys)
        return blocks.questions(table.column("block")[0].as_py(), shard[new], own.keys[new])

    def candidates(table: pa.Table, answers: pa.Table) -> tuple[_Pieces, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The block's pieces, which to sort, which to deal out by window, which are copies within the block, and their shards."""
        own, shard = pieces(table)
        new = blocks.first_of_each(own.keys)
        elsewhere, common = np.zeros((2, len(new)), bool)
        elsewhere[new], common[new] = blocks.flagged(answers, shard[new], 2).T
        _, code = np.unique(own.keys, return_inverse=True)
        open_ = (np.bincount(code, minlength=1)[code] > 1) | (np.bincount(code, elsewhere, minlength=1)[code] > 0) if len(code) else new
        common = np.bincount(code, common, minlength=1)[code] > 0 if len(code) else common
        copy = ~blocks.first_of_each(own.same())
        return own, open_ & ~common & ~copy, common & ~copy, copy, shard

    def window_groups(hashes: np.ndarray) -> np.ndarray:
        """Groups of single windows, numbered after the shards."""
        return shards + (hashes % np.uint64(shards)).astype(np.int64)

    def ask_pieces(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table([[], [], [], []], schema=pa.schema(sent))
        block = table.column("block")[0].as_py()
        own, asked, common, _, shard = candidates(blocks.ordered(table), answers)
        which = np.flatnonzero(asked)
        which = which[np.argsort(shard[which], kind="stable")]
        size = own.last[which] - own.first[which] + window - 1
        cuts = np.flatnonzero(np.diff(shard[which], prepend=-1, append=-1))
        texts = [own.data[gather(own.first[which[a:b]], size[a:b])].tobytes() for a, b in zip(cuts, cuts[1:])]
        sizes = [size[a:b].astype(np.uint16).tobytes() for a, b in zip(cuts, cuts[1:])]
        pieces_sent = pa.table([pa.array(shard[which[cuts[:-1]]]), pa.array(np.full(len(texts), block)), pa.array(sizes, pa.binary()),
                                pa.array(texts, pa.binary())], schema=pa.schema(sent))
        hashes = np.unique(own.windows(common)[1])
        single = blocks.questions(block, window_groups(hashes), hashes)
        none = pa.nulls(single.num_rows, pa.binary())
        return pa.concat_tables([pieces_sent, pa.table([single["group"], single["block"], none, single["keys"]], schema=pa.schema(sent))])

    sent = [("group", pa.int64()), ("block", pa.int64()), ("sizes", pa.binary()), ("texts", pa.binary())]

    def sort_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        if table.column("group")[0].as_py() >= shards:
            hashes = [np.frombuffer(t.as_buffer(), np.uint64) for t in blocks.column(table, "texts")]
            flags = ~blocks.first_of_each(np.concatenate(hashes))
            parts = [np.packbits(f).tobytes() for f in np.split(flags, np.cumsum([len(h) for h in hashes])[:-1])]
            return pa.table([table.column("block"), table.column("group"), pa.array(parts, pa.binary())], ["block", "group", "flags"])
        sizes = [np.frombuffer(s.as_buffer(), np.uint16).astype(np.int64) for s in blocks.column(table, "sizes")]
        text = np.concatenate([np.frombuffer(t.as_buffer(), np.uint8) for t in blocks.column(table, "texts")])
        flags = _shard_repeats(text, np.concatenate(sizes), window)
        ends = np.cumsum([(s - window + 1).sum() for s in sizes])
        parts = [np.packbits(f).tobytes() for f in np.split(flags, ends[:-1])]
        return pa.table([table.column("block"), table.column("group"), pa.array(parts, pa.binary())], ["block", "group", "flags"])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = blocks.ordered(table)
        kinds = blocks.column(answers, "kind").to_numpy(zero_copy_only=False)
        own, asked, common, copy, shard = candidates(table, answers.filter(pa.array(kinds == 0)))
        second = answers.filter(pa.array(kinds == 1))
        which = np.flatnonzero(asked)
        windows = own.last[which] - own.first[which]
        repeated = blocks.flagged(second, np.repeat(shard[which], windows))
        single, hashes = own.windows(common)
        known, code = np.unique(hashes, return_inverse=True)
        earlier = blocks.flagged(second, window_groups(known))[code] | ~blocks.first_of_each(hashes)
        begin = np.concatenate((gather(own.first[which], windows)[repeated], single[earlier], gather(own.first[copy], (own.last - own.first)[copy])))
        gone = blocks.covered(begin, window, len(own.data))
        edges = np.diff(np.concatenate(([0], gone.astype(np.int8)))) > 0
        edges[own.starts[:-1][own.starts[:-1] < len(gone)]] |= gone[own.starts[:-1][own.starts[:-1] < len(gone)]]

        def total(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags)))[own.starts])

        kept = own.data[~gone].tobytes()
        cuts = np.concatenate(([0], np.cumsum(~gone)))[own.starts]
        return pa.table([blocks.column(table, "id"), pa.array(np.diff(own.starts)), pa.array(total(gone)), pa.array(total(edges)),
                         pa.array([kept[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    anchors = blocks.judged(rows.groupBy("block").applyInArrow(ask_anchors, blocks.QUESTIONS), _again, np.uint64)
    asked = rows.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(ask_pieces, "group long, block long, sizes binary, texts binary")
    repeats = asked.groupBy("group").applyInArrow(sort_shard, blocks.ANSWERS)
    answers = anchors.withColumn("kind", F.lit(0)).union(repeats.withColumn("kind", F.lit(1)))
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
