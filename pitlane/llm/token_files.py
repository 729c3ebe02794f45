"""Files of token ids in the fewest bits, with random access.

A file holds the ids of consecutive documents.  Every id takes the same number
of bits (the least that the vocabulary needs), lowest bits first, in blocks of
``BLOCK_IDS`` ids.  Eight ids fill a whole number of bytes, so a block unpacks
with a few numpy operations, and a reader finds any id by arithmetic.

Layout, all numbers little-endian: the magic ``TOKBITS1``, then unsigned
64-bit bits per id, ids, documents and blocks; the bytes at which the blocks
begin (unsigned 64-bit); the first id of every document and the total
(unsigned 64-bit); the blocks.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.encoding import encoder
from pitlane.llm.ragged import slices
from pitlane.session import work_dir

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each; the last group of eight is filled with zeros."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = lanes[:, k] << np.uint64(shift)
        for i in range(-(-(shift + bits) // 8)):
            out[:, byte + i] |= (value >> np.uint64(8 * i)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data, as unsigned 32-bit numbers."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(packed), 8), np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for i in range(-(-(shift + bits) // 8)):
            value |= packed[:, byte + i].astype(np.uint64) << np.uint64(8 * i)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


class TokenFile:
    """Reads documents, or any range of ids, from one file."""

    def __init__(self, path: str):
        where, name = fs.FileSystem.from_uri(path)
        self.file = where.open_input_file(name)
        if self.file.read(8) != MAGIC:
            raise ValueError(f"{path} is no token file")
        self.bits, self.n_ids, self.n_documents, blocks = np.frombuffer(self.file.read(32), "<u8").tolist()
        self.blocks = np.frombuffer(self.file.read(8 * blocks), "<u8").astype(np.int64)
        self.starts = np.frombuffer(self.file.read(8 * (self.n_documents + 1)), "<u8").astype(np.int64)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from ``first`` to before ``last``, reading only the blocks that hold them."""
        if last <= first:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK_IDS, (last - 1) // BLOCK_IDS
        count = min(self.n_ids, (b + 1) * BLOCK_IDS) - a * BLOCK_IDS
        size = int(self.blocks[b] - self.blocks[a]) + -(-min(BLOCK_IDS, self.n_ids - b * BLOCK_IDS) // 8) * self.bits
        data = self.file.read_at(size, int(self.blocks[a]))
        return unpack_bits(data, self.bits, count)[first - a * BLOCK_IDS : last - a * BLOCK_IDS]

    def document(self, k: int) -> np.ndarray:
        return self.ids(int(self.starts[k]), int(self.starts[k + 1]))


def _write(path: str, chunks: list[bytes], starts: np.ndarray, n_ids: int, bits: int) -> None:
    """Write under a name of this attempt, then move into place, so that a retried task leaves one whole file."""
    where, name = fs.FileSystem.from_uri(path)
    sizes = np.array([len(c) for c in chunks], np.int64)
    head = 40 + 8 * len(chunks) + 8 * len(starts)
    own = f"{name}.{uuid.uuid4().hex}"
    with where.open_output_stream(own) as out:
        out.write(MAGIC + np.array([bits, n_ids, len(starts) - 1, len(chunks)], "<u8").tobytes())
        out.write((head + np.cumsum(sizes) - sizes).astype("<u8").tobytes() + starts.astype("<u8").tobytes())
        for chunk in chunks:
            out.write(chunk)
    where.move(own, name)


def _with_scheme(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int, *, file_ids: int = 1 << 25,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write all ids in ascending order of document id.

    Texts are ranged by id once; each task then encodes its range and writes
    files of about ``file_ids`` ids.  ``folder`` must be storage that every
    executor can write to.

    A NULL text is empty and has its end token only.  Documents with a NULL id
    come first; repeated rows are written as often as they occur.  An empty
    table writes no file.

    Returns:
        One row per file: ``part`` and ``file`` (their order is that of the
        documents), ``path``, ``n_ids``, ``start`` (ids in all files before it)
        and the document ids as ``ids``.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = spark.sparkContext.broadcast(spec)
    folder = _with_scheme(folder)

    def write(batches):
        own = encoder(shared.value)
        bits = max(1, (own.tokenizer.get_vocab_size() - 1).bit_length())
        part, number = TaskContext.get().partitionId(), 0
        chunks, rest, names, sizes, total = [], np.zeros(0, np.uint32), [], [], 0

        def finish():
            starts = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
            path = f"{folder}/ids-{part:06d}-{number:06d}.bin"
            _write(path, [*chunks, pack_bits(rest, bits)] if len(rest) else chunks, starts, total, bits)
            keys = pa.chunked_array(names).combine_chunks()
            keys = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([path]), pa.array([total], pa.int64()), keys],
                ["part", "file", "path", "n_ids", "ids"])

        for batch in slices(batches, 1, 4 << 20):
            ids, counts = own.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end_id))
            names.append(batch.column(0)), sizes.append(counts + 1)
            total += len(ids)
            rest = np.concatenate((rest, ids))
            whole = len(rest) - len(rest) % BLOCK_IDS
            chunks += [pack_bits(rest[i : i + BLOCK_IDS], bits) for i in range(0, whole, BLOCK_IDS)]
            rest = rest[whole:]
            if total >= file_ids:
                yield finish()
                number += 1
                chunks, rest, names, sizes, total = [], np.zeros(0, np.uint32), [], [], 0
        if names:
            yield finish()

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop)
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    written = ordered.mapInArrow(write, f"part int, file int, path string, n_ids long, ids array<{kind}>")
    written.write.parquet(f"{folder}/index")
    # A few rows: one for each file.
    before = F.sum("n_ids").over(Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1))
    files = spark.read.parquet(f"{folder}/index")
    starts = files.select("part", "file", F.coalesce(before, F.lit(0)).alias("start"))
    return files.join(starts, ["part", "file"])


def read_token_files(files: DataFrame, value, value_type: str, id_column: str = "doc_id") -> DataFrame:
    """Apply ``value`` to the ids of every document of the listed files.

    Returns:
        One row per document: its id, ``start`` (ids of all documents before
        it), ``n_tokens`` and ``value`` (of type ``value_type``).
    """
    kind = files.schema["ids"].dataType.elementType.simpleString()

    def read(batches):
        for batch in batches:
            for path, start, names in zip(*(batch.column(c) for c in ("path", "start", "ids"))):
                source, names = TokenFile(path.as_py()), names.values
                for a in range(0, source.n_documents, 1000):
                    b = min(a + 1000, source.n_documents)
                    bounds = source.starts[a : b + 1]
                    ids = source.ids(int(bounds[0]), int(bounds[-1]))
                    values = [value(ids[x:y]) for x, y in zip(bounds - bounds[0], bounds[1:] - bounds[0])]
                    yield pa.RecordBatch.from_arrays(
                        [names.slice(a, b - a), pa.array(bounds[:-1] + start.as_py()), pa.array(np.diff(bounds)), pa.array(values)],
                        ["id", "start", "n_tokens", "value"])

    # One file is the unit of work.
    read_all = files.select("path", "start", "ids").repartition(max(1, files.count()), "path").mapInArrow(
        read, f"id {kind}, start long, n_tokens long, value {value_type}")
    return read_all.withColumnRenamed("id", id_column)


def new_folder(spark) -> str:
    """An unused folder for token files in the shared work folder."""
    return f"{work_dir(spark)}/token-files-{uuid.uuid4().hex}"
