"""Phrase collocations against plain counting of all phrases."""

import random
import re
from collections import Counter

from rows import same

from pitlane.llm import collocations as module
from pitlane.llm.collocations import collocations

SCHEMA = "text string, lang string, n long, phrase string, size int, next string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_count, top):
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = {}
    for (lang, *p), a in counts.items():
        if len(p) < 2 or a < min_count:
            continue
        longer = (n for (of, *q), n in counts.items() if of == lang and len(q) > len(p) and n >= min_count
                  and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)))
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = [(2_000_000 * a // (counts[lang, *p[:k]] + counts[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]]))
    return [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
            for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]


def made_up_texts():
    rng = random.Random(8)
    phrases = ["of the", "New York City", "a b a b a", "état de la", "not  only\tbut also", "x", "y", "z", "<|w|>", "\x0b", "ÄRGER über"]
    texts = ["".join(rng.choice(phrases) + rng.choice((*" " * 12, "\t", ". ", ",", "\n", "?!")) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    rows = [(t, rng.choice(("en", "fr", None, ""))) for t in texts]
    return rows + [(None, "en"), ("", "de"), (" .,", "es"), ("once", "de"), ("same same " * 2000, "en")] + rows[:5]


def frame(spark):
    return spark.createDataFrame([(*r, 1, "x", 2, "y") for r in made_up_texts()], SCHEMA).repartition(3)


def test_collocations(spark):
    want = brute_force(made_up_texts(), 5, 50)
    assert len(want) > 120
    same(collocations(frame(spark), min_count=5, top=50).collect(), want)


def test_small_slices_and_a_full_bitmap_change_nothing(spark, monkeypatch):
    want = brute_force(made_up_texts(), 5, 50)
    monkeypatch.setattr(module, "SLICE_BYTES", 300)
    same(collocations(frame(spark), min_count=5, top=50, filter_bits=3).collect(), want)


def test_no_phrases(spark):
    assert collocations(frame(spark).limit(0)).collect() == []
    assert collocations(spark.createDataFrame([("one", "en")], "text string, lang string")).collect() == []
