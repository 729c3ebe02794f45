"""Token counts of whole texts under a SentencePiece byte-pair model."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitlane.llm.merging import PairTable, merge_pairs
from pitlane.llm.ragged import gather, slices, span_hashes, text_bytes

_SPACE = "▁"


class PieceCounter:
    """Counts the pieces of texts by merging the distinct words of a batch at once.

    No piece of such a model holds a space after another character, so a text
    may be cut before every run of spaces, and also between characters that
    stand side by side in no piece.  Characters outside the vocabulary count
    one piece for each of their UTF-8 bytes.
    """

    def __init__(self, model: bytes, most_known: int = 1_000_000):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        pieces = {sp.id_to_piece(i): i for i in ids}
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("pieces with a space after another character are not supported")
        best = sorted((p for p in pieces if len(p) > 1), key=lambda p: -sp.get_score(pieces[p]))
        pairs = [(pieces[p[:k]], pieces[p[k:]], pieces[p], rank) for rank, p in enumerate(best)
                 for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        self.table = PairTable(*np.array(pairs, np.int64).T)
        single = sorted((ord(p), i) for p, i in pieces.items() if len(p) == 1)
        self.codes, self.symbols = np.array([*single, (2**31, 0)], np.int64).T
        together = {(ord(a) << 32) | ord(b) for p in best for a, b in zip(p, p[1:])}
        self.together = np.array([*sorted(together), 2**62], np.int64)
        self.most_known = most_known
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.full(1, 2**64 - 1, np.uint64)
        self.counts = np.zeros(1, np.int64)

    def _count_words(self, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        codes = np.frombuffer(flat.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[codes == 32] = ord(_SPACE)
        chars = np.add.reduceat(((flat & 0xC0) != 0x80).astype(np.int64), np.cumsum(sizes) - sizes)
        at = np.searchsorted(self.codes, codes)
        width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        symbols = np.where(self.codes[at] == codes, self.symbols[at], -width)
        word = np.repeat(np.arange(len(sizes)), chars)
        near = (codes[:-1] << 32) | codes[1:]
        apart = self.together[np.searchsorted(self.together, near)] != near
        begins = np.flatnonzero(np.concatenate(([True], apart | (word[1:] != word[:-1]))))
        merged, counts = merge_pairs(symbols, np.diff(begins, append=len(codes)), self.table)
        owner = np.repeat(word[begins], counts)
        return np.bincount(owner, np.where(merged < 0, -merged, 1), minlength=len(sizes)).astype(np.int64)

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of pieces of each text; NULL and empty texts have none."""
        texts = pc.replace_substring(column.fill_null(""), _SPACE, " ")
        filled = pc.greater(pc.binary_length(texts), 0)
        # The model puts a space before every text.
        texts = pc.if_else(filled, pc.binary_join_element_wise(pa.scalar(" "), texts, ""), texts)
        data, starts = text_bytes(texts)
        if not len(data):
            return np.zeros(len(column), np.int64)
        space = data == 32
        begin = np.concatenate((space & np.concatenate(([True], ~space[:-1])), [True]))
        begin[starts] = True
        edges = np.flatnonzero(begin)
        first, last = edges[:-1], edges[1:]
        hashes, index, code = np.unique(span_hashes(data, first, last), return_index=True, return_inverse=True)
        if len(self.hashes) > self.most_known:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = self.hashes[at] != hashes
        if new.any():
            a, b = first[index[new]], last[index[new]]
            counts = self._count_words(data[gather(a, b - a)], b - a)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.counts = np.insert(self.counts, at[new], counts)
            at = np.searchsorted(self.hashes, hashes)
        total = np.concatenate(([0], np.cumsum(self.counts[at][code])))
        return np.diff(total[np.searchsorted(first, starts)])


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    Each executor merges the distinct words of its batches with numpy; nothing
    is shuffled.  The model file is read once where the job is planned and
    travels with the tasks.

    A NULL or empty text has 0 bytes and 0 tokens.  Repeated rows and NULL ids
    are kept as they are; other columns are left out.

    Returns:
        The id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())

    def count(batches):
        counter = _counter(model.value)
        for batch in slices(batches, 1, 4 << 20):
            tokens = counter.count(batch.column(1))
            sizes = np.diff(text_bytes(batch.column(1))[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                                             ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)
