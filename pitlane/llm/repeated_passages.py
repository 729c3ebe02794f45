"""Removal of word passages that occur earlier in the corpus, by hashes of prefix-partitioned windows.

Every word of the corpus begins a suffix.  Suffixes are split by a prefix of
variable length: a first word that begins too many suffixes is extended by the
next word, and so on, until each group fits into a task's memory.  In a group
the hashes of whole passages are compared, and of the suffixes with equal
hashes all but the first begin a passage that occurred before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm import blocks
from pitlane.llm.ragged import gather, slices, span_hashes, text_bytes, words

# The longest prefix that tells groups apart.
MOST_PREFIX = 6


class _Suffixes:
    """The suffixes of a block that are long enough to begin a passage."""

    def __init__(self, texts: pa.Array, window: int):
        self.data, self.starts = text_bytes(texts)
        self.first, self.last, self.offsets = words(self.data, self.starts)
        self.words = span_hashes(self.data, self.first, self.last)
        self.begin = gather(self.offsets[:-1], np.maximum(0, np.diff(self.offsets) - window + 1))
        self.window = window

    def labels(self) -> np.ndarray:
        """One hash over each whole passage, so that passages with a shared part differ in all 64 bits."""
        return span_hashes(self.words, self.begin, self.begin + self.window)

    def groups(self, crowded: list[np.ndarray], count: int) -> np.ndarray:
        """Group of every suffix: its shortest prefix that is not crowded, spread over ``count`` groups."""
        prefix = span_hashes(self.words, self.begin, self.begin + 1)
        for depth, known in enumerate(crowded, 2):
            more = np.flatnonzero(np.isin(prefix, known))
            prefix[more] = span_hashes(self.words, self.begin[more], self.begin[more] + depth)
        return (prefix % np.uint64(count)).astype(np.int64)


def _crowded_prefixes(rows: DataFrame, window: int, group_size: int) -> tuple[list[np.ndarray], int]:
    """Prefixes of each length that begin more than ``group_size`` suffixes, and the number of suffixes.

    Only prefixes that are frequent in some batch are counted, so there are few of them.
    """

    def count(batches):
        for batch in slices(batches, 0, 4 << 20):
            own = _Suffixes(batch.column(0), window)
            begin, total = own.begin, len(own.begin)
            depths, prefixes, counts = [0], [np.zeros(1, np.int64)], [np.array([total])]
            for depth in range(1, min(MOST_PREFIX, window // 2)):
                prefix, code, n = np.unique(span_hashes(own.words, begin, begin + depth), return_inverse=True, return_counts=True)
                often = n * 200 >= total
                if not often.any():
                    break
                depths += [depth] * often.sum()
                prefixes.append(prefix[often].astype(np.int64)), counts.append(n[often])
                begin = begin[often[code]]
            yield pa.RecordBatch.from_arrays([pa.array(depths, pa.int32()), pa.array(np.concatenate(prefixes)), pa.array(np.concatenate(counts))],
                                             ["depth", "prefix", "n"])

    counted = rows.select("text").mapInArrow(count, "depth int, prefix long, n long").groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
    found = counted.where((F.col("n") > group_size) | (F.col("depth") == 0)).toPandas()
    crowded = [found.prefix[found.depth == d].to_numpy().astype(np.uint64) for d in range(1, int(found.depth.max() or 0) + 1)] if len(found) else []
    return crowded, int(found.n[found.depth == 0].sum())


def _repeated(labels: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Suffixes whose passage begins another suffix before them."""
    return ~blocks.first_of_each(labels)


def remove_repeated_passages(documents: DataFrame, *, window: int = 20, group_size: int = 1_000_000, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of ``window`` words that also begins earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same one; passages are judged in the texts as they were.  Within a block of
    documents a repeat is sent once, so a passage that a third of all
    documents share adds one hash for each block to its group.

    A suffix is known by 64 bits of its passage: among n different passages,
    whether or not they share words, at most about n * n / 2**65 are wrongly
    taken for a repeat.

    NULL and empty texts have no words.  Documents with a NULL id count as the
    last ones, and of rows with the same id the first in order of text comes
    first.  Other columns are left out.

    Returns:
        The id, ``n_words``, ``n_removed`` and ``text`` (the kept words, joined by single spaces).
    """
    rows = blocks.in_blocks(documents, id_column, text_column)
    crowded, total = _crowded_prefixes(rows, window, group_size)
    count = max(1, -(-total // group_size))

    def ask(table: pa.Table) -> pa.Table:
        own = _Suffixes(blocks.column(blocks.ordered(table), "text"), window)
        labels = own.labels()
        new = blocks.first_of_each(labels)
        return blocks.questions(table.column("block")[0].as_py(), own.groups(crowded, count)[new], labels[new])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = blocks.ordered(table)
        own = _Suffixes(blocks.column(table, "text"), window)
        new = blocks.first_of_each(own.labels())
        repeated = ~new
        repeated[new] = blocks.flagged(answers, own.groups(crowded, count)[new])
        gone = blocks.covered(own.begin[repeated], window, len(own.words))
        # Kept words, each with one space after it.
        first, size = own.first[~gone], own.last[~gone] - own.first[~gone] + 1
        ends = np.cumsum(size)
        flat = np.append(own.data, np.uint8(32))[gather(first, size)]
        flat[ends - 1] = 32
        kept = np.concatenate(([0], np.cumsum(~gone)))[own.offsets]
        cuts = np.concatenate(([0], ends))[kept]
        raw = flat.tobytes()
        texts = [raw[a : max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]
        n = np.diff(own.offsets)
        return pa.table([blocks.column(table, "id"), pa.array(n), pa.array(n - np.diff(kept)), pa.array(texts, pa.binary()).cast(pa.string())],
                        ["id", "n_words", "n_removed", "text"])

    asked = rows.groupBy("block").applyInArrow(ask, blocks.QUESTIONS)
    answers = blocks.judged(asked, _repeated, np.uint64)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        remove, "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_column)
