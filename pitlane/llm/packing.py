"""Packing of tokenized documents into sequences of a fixed length.

Which documents share a sequence depends only on their lengths, and there are
no more lengths than tokens in a sequence.  So Spark counts the pieces of each
length, a plan is made for these counts, and every piece then finds its
sequence by its rank among the pieces of its length.  No task and no driver
ever sees all pieces.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.encoding import encoder
from pitlane.llm.ragged import slices
from pitlane.session import work_dir

# Ranks within a length are taken in so many parts, so that a very common length is no single task's work.
RANK_PARTS = 64


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that go together, and how many sequences are filled in that way.

    First come sets that dominate every other set with the same longest piece
    (Martello and Toth): a piece with its exact complement, a piece that
    leaves room for no other, and a piece with the longest one that fits when
    no two fit.  Each such set is fixed for as many pieces as there are, and
    what remains is a smaller instance, packed best fit from the longest down.
    """
    left = {n: c for n, c in counts.items() if c}
    fixed = []

    def take(lengths: tuple[int, ...], times: int) -> None:
        fixed.append((lengths, times))
        for n in lengths:
            left[n] -= times
            if not left[n]:
                del left[n]

    changed = True
    while changed:
        changed = False
        for longest in sorted(left, reverse=True):
            while left.get(longest):
                room = capacity - longest
                order = sorted(left)
                # Shortest other pieces: the same length counts twice only if two are left.
                others = [n for m in order[:3] for n in [m] * min(3, left[m])]
                if longest in others:
                    others.remove(longest)
                if room in left and (room != longest or left[longest] > 1):
                    take((longest, room), left[longest] // 2 if room == longest else min(left[longest], left[room]))
                elif not others or others[0] > room:
                    take((longest,), left[longest])
                elif len(others) < 2 or others[0] + others[1] > room:
                    fits = [n for n in order if n <= room and (n != longest or left[n] > 1)]
                    k = fits[-1]
                    take((longest, k), left[longest] // 2 if k == longest else min(left[longest], left[k]))
                else:
                    break
                changed = True
    return fixed + _best_fit(left, capacity)


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, decreasing: like sequences are filled together."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(room: int, lengths: tuple[int, ...], times: int) -> None:
        if room not in open_:
            insort(rooms, room)
            open_[room] = []
        open_[room].append((lengths, times))

    for n in sorted(left, reverse=True):
        count = left[n]
        while count:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                room, lengths, times = capacity, (), count
            else:
                room = rooms[at]
                lengths, times = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            each = min(room // n, count)
            filled = min(times, count // each)
            put(room - n * each, lengths + (n,) * each, filled)
            if lengths and times > filled:
                put(room, lengths, times - filled)
            count -= filled * each
    return [group for groups in open_.values() for group in groups]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For every length, which ranks lie in which sequences, and at which place."""
    rows, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rank = used.get(n, 0)
            rows.append((n, rank, sequence - rank, offset))
            used[n] = rank + times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "shift", "offset"]).sort_values(["length", "rank"])


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, *,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and cut only what is longer than a sequence.

    Of a longer document all pieces but the first have exactly ``capacity`` tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        own = encoder(spec.value)
        for batch in slices(batches, 1, 2 << 20):
            ids, sizes = own.encode(batch.column(1))
            ends = np.cumsum(sizes)
            row, piece, start, length, crc, raw = [], [], [], [], [], []
            for k, (a, b) in enumerate(zip(ends - sizes, ends)):
                tokens = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                head = len(tokens) % capacity if len(tokens) > capacity else len(tokens)
                cuts = [0, *range(head or capacity, len(tokens), capacity), len(tokens)]
                for i, (x, y) in enumerate(zip(cuts, cuts[1:])):
                    part = tokens[x:y].tobytes()
                    row.append(k), piece.append(i), start.append(x), length.append(y - x)
                    crc.append(zlib.crc32(part)), raw.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(raw, pa.binary())],
                ["id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, *,
                   with_ids: bool = True,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    The tokenized pieces are written once to the shared work folder; the plan
    holds a few entries for each of at most ``capacity`` lengths.

    A NULL text counts as empty and still has its end token.  Repeated rows
    and NULL ids are packed like any others; other columns are left out.  An
    empty table gives an empty result.

    Returns:
        One row per piece: the id, ``piece`` (from 0), ``start`` (tokens of the
        document before it), ``length``, ``ids_crc32``, ``ids`` (little-endian
        unsigned 32-bit; left out without ``with_ids``), ``sequence_id`` and ``offset`` (place in the sequence).
    """
    spark = documents.sparkSession
    path = f"{work_dir(spark)}/pieces-{uuid.uuid4().hex}"
    pieces = tokenized_pieces(documents, tokenizer_file, capacity, end_id, id_column=id_column, text_column=text_column)
    (pieces if with_ids else pieces.drop("ids")).write.parquet(path)
    pieces = spark.read.parquet(path)
    part = F.pmod(F.xxhash64("id", "piece"), F.lit(RANK_PARTS)).cast("int")
    sizes = pieces.groupBy("length", part.alias("part")).agg(F.count("*").alias("n"))
    # At most RANK_PARTS rows for each length.
    sizes = sizes.toPandas().sort_values(["length", "part"])
    sizes["before"] = sizes.groupby("length").n.cumsum() - sizes.n
    slots = _slots(plan_sequences(sizes.groupby("length").n.sum().to_dict(), capacity))
    before = np.zeros((capacity + 1, RANK_PARTS), np.int64)
    before[sizes.length, sizes.part] = sizes.before
    bounded = spark.sparkContext.broadcast((before, *(slots[c].to_numpy() for c in slots)))

    def place(batches):
        before, length, rank, shift, offset = bounded.value
        keys = (length.astype(np.int64) << 44) | rank
        for batch in batches:
            n, part, own = (batch.column(c).to_numpy() for c in ("length", "part", "rank"))
            own = own + before[n, part]
            at = np.searchsorted(keys, (n << 44) | own, "right") - 1
            batch = batch.append_column("sequence_id", pa.array(own + shift[at]))
            batch = batch.append_column("offset", pa.array(offset[at]))
            yield batch.select(list(placed))

    order = Window.partitionBy("length", "part").orderBy("id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("part", part).withColumn("rank", F.row_number().over(order).cast("long") - 1)
    placed = {f.name: f.dataType.simpleString() for f in pieces.schema} | {"sequence_id": "long", "offset": "long"}

    schema = ", ".join(f"{c} {t}" for c, t in placed.items())
    return ranked.mapInArrow(place, schema).withColumnRenamed("id", id_column)
