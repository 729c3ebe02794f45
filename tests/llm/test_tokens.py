"""Token counts, token files and packed sequences against the tokenizer libraries."""

import zlib

import numpy as np
import pyarrow as pa
from rows import in_order, same, texts

from pitlane.llm import packing, token_counts, token_files
from pitlane.llm.encoding import TextEncoder


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_equals_library(tokenizer):
    from tokenizers import Tokenizer

    odd = ["a  b\n\n c   d", "x  <|endoftext|>  y", " İΣ ſ é ̸x", "\x1c a\x1cb", "I'll 12 3.5  ", "!!!!!! ......", "\n  \n b", "a\xa0 b", "´a ªb ²"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(tokenizer(name))
        with open(tokenizer(name), encoding="utf-8") as f:
            own = TextEncoder(f.read(), most_known=50)
        for batch in [odd, texts(), *([t] for t in odd)]:
            ids, sizes = own.encode(pa.array(batch, pa.string()))
            want = [e.ids for e in library.encode_batch([t or "" for t in batch], add_special_tokens=False)]
            assert sizes.tolist() == list(map(len, want))
            assert ids.tolist() == [i for w in want for i in w]


def test_token_counts(documents, tokenizer):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    want = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 50) for i, t in in_order(documents)]
    same(token_counts.count_tokens(documents, tokenizer("piece_bpe_32k.model"), 50).collect(), want)


def test_token_files_round_trip(documents, tokenizer, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    # Many small files, so that documents follow each other across files.
    files = token_files.write_token_files(documents, tokenizer("word_bpe_49k.json"), f"{scratch}/files", 2, file_ids=3000)
    found = sorted(token_files.read_token_files(files, lambda ids: zlib.crc32(ids.tobytes()), "long").collect(), key=lambda r: r.start)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for _, t in in_order(documents)]
    assert sum(r.n_tokens for r in found) == sum(map(len, ids))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    same([(r.doc_id, r.value) for r in found], [(i, crc(x)) for (i, _), x in zip(in_order(documents), ids)])


def test_bit_packing_and_random_access(tmp_path):
    rng = np.random.default_rng(0)
    for bits in (1, 7, 8, 16, 17, 31):
        ids = rng.integers(0, 1 << bits, 1003, dtype=np.uint32)
        assert (token_files.unpack_bits(token_files.pack_bits(ids, bits), bits, len(ids)) == ids).all()
    ids = rng.integers(0, 1 << 17, 3 * token_files.BLOCK_IDS // 2, dtype=np.uint32)
    blocks = [token_files.pack_bits(ids[i : i + token_files.BLOCK_IDS], 17) for i in range(0, len(ids), token_files.BLOCK_IDS)]
    token_files._write(f"file://{tmp_path}/a.bin", blocks, np.array([0, 10, 70_000, len(ids)]), len(ids), 17)
    file = token_files.TokenFile(f"file://{tmp_path}/a.bin")
    assert (file.document(1) == ids[10:70_000]).all()
    assert (file.ids(65_530, 65_540) == ids[65_530:65_540]).all()


def test_packing(documents, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack_documents(documents, tokenizer("byte_bpe_50k.json"), 128).collect()
    want = []
    for i, text in in_order(documents):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        head = len(ids) % 128 if len(ids) > 128 else len(ids)
        cuts = [0, *range(head or 128, len(ids), 128), len(ids)]
        want += [(i, k, a, b - a, crc(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    same([r[:5] for r in rows], want)
    places = {}
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 128
    assert len(places) <= 1.02 * sum(r.length for r in rows) / 128 + 1


def test_plans_use_every_piece_and_few_sequences():
    from itertools import combinations

    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.integers(1, 13, rng.integers(1, 8)).tolist()
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = packing.plan_sequences(counts, 12)
        used = [n for group, times in plan for n in group * times]
        assert sorted(used) == sorted(lengths) and all(sum(group) <= 12 for group, _ in plan)

        def fewest(left):
            if not left:
                return 0
            head, rest = left[0], left[1:]
            return 1 + min(fewest([x for i, x in enumerate(rest) if i not in pick]) for k in range(len(rest) + 1)
                           for pick in combinations(range(len(rest)), k) if head + sum(rest[i] for i in pick) <= 12)

        assert sum(times for _, times in plan) <= fewest(sorted(lengths, reverse=True)) + 1
