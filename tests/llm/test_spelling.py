"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest
from rows import same

from pitlane.llm.spelling import near_words, spelling_variants


def near(a, b):
    """One replaced, missing or extra letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, ratio=2):
    forms, out = {}, []
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if w != word and near(word, w))
        best = others[0] if others and -others[0][0] >= ratio * n else None
        forms[word] = best[1] if best else None
        out.append((word, n, len(others), best))
    roots = {}
    for word in forms:
        roots[word] = word
        while forms[roots[word]]:
            roots[word] = forms[roots[word]]
    return [(w, best[1] if best else None, roots[w], n, count, -best[0] if best else None) for w, n, count, best in out]


def misspelled_words():
    """Made-up words of few letters, with runs of one letter, and counts that give long chains of forms."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(300)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    chain = ["zzzzzzzz"[:k] + "yyyyyyyy"[k:] for k in range(9)]
    return [w for w in words for _ in range(rng.choice((1, 2, 3, 5, 9, 20)))] + [w for k, w in enumerate(chain) for _ in range(3 << k)]


def test_variants(spark):
    rng = random.Random(12)
    words = misspelled_words()
    rng.shuffle(words)
    texts = [rng.choice((" ", "-", "1", "\n")).join(w.upper() if i % 7 == 0 and w.isascii() else w for w in words[i : i + 50]) for i in range(0, len(words), 50)]
    frame = spark.createDataFrame([(t, 1, "x", "y") for t in [*texts, "", None, "12 34", " -"]], "text string, n long, word string, key string")
    counts = Counter(w for w in words if len(w) >= 5)
    want = brute_force({w: n for w, n in counts.items() if n >= 3})
    assert max(Counter(r[2] for r in want).values()) >= 9
    assert [r for r in want if r[0] == "yyyyyyyy"][0][2] == "zzzzzzzz"
    same(spelling_variants(frame).collect(), want)


def test_whole_alphabet_and_other_letters(spark):
    words = spark.createDataFrame([(f"stem{chr(c)}end", c) for c in range(0xE0, 0xF6)] + [("stemend", 1000), ("other", 5)], "word string, n long")
    got = {r.word: (r.n_near, r.best and r.best.word) for r in near_words(words).collect()}
    assert got.pop("other") == (0, None)
    assert got.pop("stemend") == (22, "stemõend")
    assert set(got.values()) == {(22, "stemend")}


def test_no_words(spark):
    frame = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling_variants(frame).collect() == []
    assert spelling_variants(frame.limit(0)).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(frame, ratio=1)
