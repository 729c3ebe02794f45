"""Token ids of whole texts for byte-pair tokenizer files, each distinct word encoded once.

A byte-pair tokenizer treats the words of a text independently.  The texts of
a batch are cut where the tokenizer would cut them anyway, and only distinct
words are encoded: Latin letters with punctuation by merging all of them at
once (see ``merging``), anything else by the ``tokenizers`` library.  Texts in
which such cuts might change the result (rare white space, special strings)
go to the library whole.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pitlane.llm.merging import PairTable, merge_pairs
from pitlane.llm.ragged import gather, span_hashes, text_bytes, words

_RARE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
# Characters below this code point are classified here; words with others go to the library.
_LATIN = 0x250
_SPACE, _LETTER, _MARK, _OTHER = range(4)


def _latin_classes() -> np.ndarray:
    """Class of each Latin character; apostrophes (contractions), digits and odd letters are ``_OTHER``."""
    out = np.full(_LATIN + 1, _OTHER, np.uint8)
    for i in range(_LATIN):
        c = chr(i)
        if unicodedata.category(c)[0] == "L" and len(c.lower()) == 1 and c.lower() < chr(_LATIN):
            out[i] = _LETTER
        elif 32 < i < 127 and not c.isdigit() and c != "'":
            out[i] = _MARK
    out[32] = _SPACE
    return out


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class TextEncoder:
    """Encodes columns of texts with a tokenizer file's content, without added special tokens."""

    def __init__(self, tokenizer_json: str, most_known: int = 1_000_000):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
        kinds = [splitter.get("type"), *(p["type"] for p in splitter.get("pretokenizers", []))]
        # Either white space is dropped and letters are lowered, or a space belongs to the word after it.
        self.lowers = kinds == ["Sequence", "Split", "ByteLevel"] and model["end_of_word_suffix"] == "</w>"
        self.spaced = kinds == ["ByteLevel"] and not splitter["add_prefix_space"] and spec["normalizer"] is None
        if not self.lowers and not self.spaced:
            raise ValueError("only byte-level byte-pair tokenizers of the two known kinds are supported")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab[c] for c in _byte_symbols()], np.int32)
        self.final = np.array([vocab[c + suffix] for c in _byte_symbols()], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = PairTable(
            np.array([vocab[a] for a, _ in merges]), np.array([vocab[b] for _, b in merges]),
            np.array([vocab[a + b] for a, b in merges]), np.arange(len(merges)),
        )
        self.classes = _latin_classes()
        self.most_known = most_known
        self._forget()

    def _forget(self) -> None:
        # Words met so far: their hashes in ascending order, and where their ids lie.
        self.hashes = np.full(1, 2**64 - 1, np.uint64)
        self.begins, self.sizes = np.zeros((2, 1), np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _units(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the parts of the texts that are encoded independently."""
        first, last, offsets = words(data, starts)
        if self.lowers:
            return first, last
        # White space before a word: its last character alone, or with the word if it is a space.
        opens = np.zeros(len(data) + 1, bool)
        opens[starts] = True
        led = ~opens[first]
        joins = led & (data[first - 1] == 32) if len(first) else led
        alone = first[led & ~joins] - 1
        begin = first - joins
        # What lies between parts of one text is a part of white space.
        for cut in (begin, last, alone, alone + 1):
            opens[cut] = True
        edges = np.flatnonzero(opens)
        return edges[:-1], edges[1:]

    def _distinct(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given distinct parts, and how many each has."""
        size = last - first
        flat = data[gather(first, size)]
        text = flat.tobytes().decode()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        chars = np.add.reduceat((flat & 0xC0) != 0x80, np.cumsum(size) - size) if len(size) else size
        kind = self.classes[np.minimum(codes, _LATIN)]
        begin = np.cumsum(chars) - chars
        body = kind.copy()
        if self.spaced:
            body[begin[chars > 1]] = np.where(kind[begin[chars > 1]] == _SPACE, _MARK, kind[begin[chars > 1]])
        simple = np.maximum.reduceat(np.where(body == _SPACE, _OTHER, body), begin) < _OTHER if len(size) else np.zeros(0, bool)
        sizes = np.zeros(len(size), np.int64)
        parts = [text[b : b + c] for b, c in zip(begin[~simple], chars[~simple])]
        others = self._library(parts)
        sizes[~simple] = [len(x) for x in others]
        # Pre-tokens are runs of letters or of marks; a leading space belongs to the first.
        chosen = np.repeat(simple, chars)
        kind, codes = kind[chosen], codes[chosen]
        if self.lowers:
            codes = np.frombuffer(codes.tobytes().decode("utf-32-le").lower().encode("utf-32-le"), np.uint32)
        head = np.zeros(len(codes), bool)
        own = chars[simple]
        head[np.cumsum(own) - own] = True
        cut = head.copy()
        cut[1:] |= (kind[1:] != kind[:-1]) & (kind[:-1] != _SPACE)
        wide = 1 + (codes >= 0x80)
        raw = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        begins = np.flatnonzero(cut)
        length = np.add.reduceat(wide, begins) if len(begins) else np.zeros(0, np.int64)
        symbols = self.inner[raw]
        ends = np.cumsum(length) - 1
        symbols[ends] = self.final[raw[ends]]
        merged, counts = merge_pairs(symbols, length, self.table)
        unit = np.cumsum(head)[begins] - 1 if len(begins) else begins
        sizes[simple] = np.bincount(unit, counts, minlength=len(own)).astype(np.int64)
        ids = np.zeros(sizes.sum(), np.uint32)
        of_simple = np.repeat(simple, sizes)
        ids[of_simple] = merged
        ids[~of_simple] = np.concatenate([*others, np.zeros(0, np.uint32)])
        return ids, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts in a row, and the number of ids of each text (NULL has none)."""
        data, starts = text_bytes(column)
        raw = data.tobytes()
        if any(s in raw for s in self.special) or (self.spaced and _RARE_SPACE.search(raw)):
            texts = [raw[a:b] for a, b in zip(starts, starts[1:])]
            odd = np.array([any(s in t for s in self.special) or bool(self.spaced and _RARE_SPACE.search(t)) for t in texts])
            if odd.any():
                return self._mixed(column, texts, odd)
        first, last = self._units(data, starts)
        hashes, index, code = np.unique(span_hashes(data, first, last), return_index=True, return_inverse=True)
        if len(self.hashes) > self.most_known:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = self.hashes[at] != hashes
        if new.any():
            ids, sizes = self._distinct(data, first[index[new]], last[index[new]])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.ids = np.concatenate((self.ids, ids))
            at = np.searchsorted(self.hashes, hashes)
        at = at[code]
        own = self.sizes[at]
        flat = self.ids[gather(self.begins[at], own)]
        ends = np.concatenate(([0], np.cumsum(own)))[np.searchsorted(first, starts)]
        return flat, np.diff(ends)

    def _mixed(self, column: pa.Array, texts: list[bytes], odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = self._library([t.decode() for t, o in zip(texts, odd) if o])
        rest, counts = self.encode(column.filter(pa.array(~odd)))
        sizes = np.zeros(len(odd), np.int64)
        sizes[odd], sizes[~odd] = [len(x) for x in whole], counts
        ids = np.zeros(sizes.sum(), np.uint32)
        of_odd = np.repeat(odd, sizes)
        ids[of_odd], ids[~of_odd] = np.concatenate(whole), rest
        return ids, sizes


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this worker process, which keeps its known words from task to task."""
    return TextEncoder(tokenizer_json)
