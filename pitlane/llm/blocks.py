"""Documents in blocks of neighbouring ids, whose parts are judged elsewhere.

To find what repeats across a corpus, every block sends short keys of its
parts to groups in which equal keys meet, and receives one bit for each.  The
keys of a block are computed again when the answer is applied, so neither
positions nor document ids travel.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_DOCUMENTS = 256


def _first_ids(batches):
    """Of ascending ids and their numbers of rows, those that begin a block; NULL and ids with many rows do not share one."""
    held = 0
    alone = True
    for batch in batches:
        begins = []
        for key, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            many = key is None or n > BLOCK_DOCUMENTS
            begins.append(alone or many or held + n > BLOCK_DOCUMENTS)
            held = n if begins[-1] else held + n
            alone = many
        yield batch.filter(pa.array(begins, pa.bool_()))


def _first_texts(batches):
    """Of rows in order of id and text, the shortest heads of texts that part the rows of one id into blocks."""
    last, before, held = None, "", 0
    for batch in batches:
        ids, heads = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            if key != last or not held:
                last, held = key, 0
            elif held >= BLOCK_DOCUMENTS and text != before:
                ids.append(key)
                heads.append(text[: len(os.path.commonprefix((before, text))) + 1])
                held = 0
            before, held = text, held + 1
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(heads, pa.string())], ["id", "head"])


def in_blocks(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns ``id``, ``text`` and ``block``: blocks ascend with the ids, and NULL ids come last.

    Blocks hold about ``BLOCK_DOCUMENTS`` rows however the ids are spread.  Many
    rows with one id or without any are parted in order of their texts; only
    exact copies of a row always share a block.  One id and a few heads of
    texts for each block go to the driver.
    """
    rows = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].cast("string").alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    found = counted.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(_first_ids, "id long, n long").toArrow()
    starts = found.filter(pc.is_valid(found.column("id"))).sort_by("id").column("id").to_numpy()
    heads: dict[int | None, list[str]] = {}
    if pc.any(pc.greater(found.column("n"), BLOCK_DOCUMENTS)).as_py():
        many = counted.where(F.col("n") > BLOCK_DOCUMENTS).select(F.col("id").alias("many"))
        text = rows.join(F.broadcast(many), F.col("id").eqNullSafe(F.col("many")), "left_semi").select("id", F.coalesce("text", F.lit("")).alias("text"))
        # Heads of texts are enough to deal them out, and keep the sample for it small.
        dealt = text.repartitionByRange(parts, "id", F.substring("text", 1, 64)).sortWithinPartitions("id", "text")
        for row in dealt.mapInArrow(_first_texts, "id long, head string").toArrow().to_pylist():
            heads.setdefault(row["id"], []).append(row["head"])
        for own in heads.values():
            own.sort()
    # Each id that begins a block moves the later ones up by the blocks that its rows are parted into.
    more = np.array([len(heads.get(i, ())) for i in starts.tolist()], np.int64)
    numbers = np.arange(len(starts) + 1) + np.concatenate(([0], np.cumsum(more)))

    def place(batches):
        for batch in batches:
            ids = batch.column(0)
            at = np.searchsorted(starts, ids.fill_null(0).to_numpy(zero_copy_only=False), "right") - 1
            missing = ids.is_null().to_numpy(zero_copy_only=False)
            at[missing] = len(starts)
            block = numbers[at]
            if heads:
                parted = np.append(more > 0, None in heads)[at]
                for k in np.flatnonzero(parted):
                    block[k] += bisect_right(heads[ids[k].as_py()], batch.column(1)[k].as_py() or "")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block, pa.int64())], ["id", "text", "block"])

    return rows.mapInArrow(place, "id long, text string, block long")


def ordered(table: pa.Table) -> pa.Table:
    """A block's documents by id; the order of repeated ids is that of their texts."""
    return table.sort_by([("id", "ascending"), ("text", "ascending")])


def column(table: pa.Table, name: str) -> pa.Array:
    """One whole column as a single array."""
    found = table.column(name).combine_chunks()
    return found if isinstance(found, pa.Array) else pa.concat_arrays(found.chunks)


def questions(block: int, groups: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row for every group that the block has keys for, with the keys in their order."""
    order = np.argsort(groups, kind="stable")
    cuts = np.flatnonzero(np.concatenate(([True], np.diff(groups[order]) != 0, [True]))) if len(order) else np.zeros(1, np.int64)
    sent = [keys[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
    own = groups[order[cuts[:-1]]]
    return pa.table([pa.array(own, pa.int64()), pa.array(np.full(len(own), block), pa.int64()), pa.array(sent, pa.binary())], ["group", "block", "keys"])


QUESTIONS = "group long, block long, keys binary"
ANSWERS = "block long, group long, flags binary"


def judged(asked: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray], dtype) -> DataFrame:
    """Apply ``judge`` to the keys of every group, those of earlier blocks first.

    ``judge`` takes the keys and their blocks and gives one flag, or a row of flags, for each; blocks without a raised flag get no answer.
    """

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        sent = [np.frombuffer(k.as_buffer(), dtype) for k in column(table, "keys")]
        sizes = np.array([len(s) for s in sent])
        blocks = column(table, "block").to_numpy()
        flags = judge(np.concatenate(sent), np.repeat(blocks, sizes))
        ends = np.cumsum(sizes)
        parts = [flags[e - n : e] for n, e in zip(sizes, ends)]
        some = np.array([p.any() for p in parts])
        packed = [np.packbits(p).tobytes() for p, s in zip(parts, some) if s]
        group = table.column("group")[0].as_py()
        return pa.table([pa.array(blocks[some]), pa.array(np.full(len(packed), group), pa.int64()), pa.array(packed, pa.binary())], ["block", "group", "flags"])

    return asked.groupBy("group").applyInArrow(answer, ANSWERS)


def flagged(answers: pa.Table, groups: np.ndarray, width: int = 1) -> np.ndarray:
    """The answers to a block's questions, in the order of its keys; rows of ``width`` flags if there are several."""
    out = np.zeros((len(groups), width), bool)
    order = np.argsort(groups, kind="stable")
    of = groups[order]
    for group, flags in zip(answers.column("group").to_pylist(), answers.column("flags").to_pylist()):
        a, b = np.searchsorted(of, [group, group + 1])
        out[order[a:b]] = np.unpackbits(np.frombuffer(flags, np.uint8), count=(b - a) * width).reshape(-1, width)
    return out if width > 1 else out[:, 0]


def first_of_each(keys: np.ndarray) -> np.ndarray:
    """Whether a key occurs for the first time."""
    out = np.zeros(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = True
    return out


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Whether each place lies in one of the windows that begin at ``starts``."""
    change = np.zeros(length + width + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:length]) > 0
