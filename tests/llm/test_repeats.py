"""Repeated passages and byte strings, near duplicates and contamination against brute-force versions."""

import re
from collections import Counter

import numpy as np
from rows import WORD, in_order, same

from pitlane.llm import blocks, repeated_bytes
from pitlane.llm.contamination import find_contamination
from pitlane.llm.near_duplicates import near_duplicate_classes
from pitlane.llm.repeated_bytes import remove_repeated_bytes
from pitlane.llm.repeated_passages import remove_repeated_passages
from pitlane.llm.suffix_order import common_prefixes, suffix_order


def without_earlier(items, width, seen):
    """Which items of one document lie in a window that was seen before."""
    gone = [False] * len(items)
    for k in range(len(items) - width + 1):
        window = items[k : k + width]
        if window in seen:
            gone[k : k + width] = [True] * width
        seen.add(window)
    return gone


def test_repeated_passages(documents):
    seen, want = set(), []
    for i, text in in_order(documents):
        words = tuple(WORD.findall(text or ""))
        gone = without_earlier(words, 20, seen)
        want.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    assert sum(w[2] for w in want) > 500
    same(remove_repeated_passages(documents).collect(), want)
    same(remove_repeated_passages(documents, group_size=300).collect(), want)


def test_passages_with_a_shared_half_stay_apart(spark):
    # Every passage has "a" as one half, so 32 bits for the other one would confuse about twenty of them.
    text = " ".join(f"a {i}" for i in range(300_000))
    left = remove_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"), window=2)
    assert left.select("n_words", "n_removed").first() == (600_000, 0)


def test_blocks_stay_small_however_ids_are_spread(spark):
    rows = [(i, f"text {i}") for i in range(3000)] + [(10**12 + i, "far away") for i in range(5)] + [(-(2**63), "first")]
    rows += [(1500, f"same id {i % 900}") for i in range(1800)] + [(None, f"no id {i}") for i in range(1500)] + [(None, None)]
    placed = blocks.in_blocks(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "doc_id", "text").collect()
    assert len(placed) == len(rows)
    assert max(Counter(r.block for r in placed).values()) <= 2 * blocks.BLOCK_DOCUMENTS
    placed.sort(key=lambda r: (r.id is None, r.id or 0, r.text or ""))
    order = [r.block for r in placed]
    assert order == sorted(order)
    assert len({(r.id, r.text, r.block) for r in placed}) == len({(r.id, r.text) for r in placed})


def test_repeated_bytes(documents):
    seen, want = set(), []
    for i, text in in_order(documents):
        raw = (text or "").encode()
        gone = without_earlier(raw, 100, seen)
        runs = sum(g and not b for g, b in zip(gone, [False, *gone]))
        want.append((i, len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g)))
    assert sum(w[2] for w in want) > 5000
    got = remove_repeated_bytes(documents).collect()
    same([(*r[:4], bytes(r[4])) for r in got], want)
    same([r[:4] for r in remove_repeated_bytes(documents, shard_anchors=50).collect()], [w[:4] for w in want])


def test_a_common_passage_does_not_fill_one_shard(spark, monkeypatch):
    rng = np.random.default_rng(3)
    passage = "".join(rng.choice(list("abcdefgh "), 150))
    sides = ["".join(rng.choice(list("klmnopqrst"), 160)) for _ in range(18_000)]
    seen, want = set(), []
    for i, side in enumerate(sides):
        heads, tails = [("head", side[80 - k : 80]) for k in range(80)], [("tail", side[80 : 80 + k]) for k in range(80)]
        more = [max((k for k in range(1, 12) if own[k] in seen), default=0) for own in (heads, tails)]
        want.append((i, 310, 150 + sum(more) if i else 0, int(i > 0)))
        seen.update(heads[:12] + tails[:12])
    sort = repeated_bytes._shard_repeats

    def bounded(text, sizes, window):
        assert len(text) < 500_000
        return sort(text, sizes, window)

    monkeypatch.setattr(repeated_bytes, "_shard_repeats", bounded)
    frame = spark.createDataFrame([(i, s[:80] + passage + s[80:]) for i, s in enumerate(sides)], "doc_id long, text string")
    same([r[:4] for r in remove_repeated_bytes(frame).collect()], want)


def test_suffix_order():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 5, 50, 300):
        for symbols in (2, 3, 200):
            for memory in (1 << 20, 7):
                text = rng.integers(0, symbols, n).astype(np.uint8)
                text[n // 2 : 2 * (n // 2)] = text[: n // 2]
                raw, order = text.tobytes(), suffix_order(text, 400, memory)
                assert order.tolist() == sorted(range(n), key=lambda i: raw[i:])
                heads = [raw[i : i + 9] for i in order]
                assert common_prefixes(text, order, 9).tolist() == [k > 0 and len(h) == 9 and h == heads[k - 1] for k, h in enumerate(heads)]


def test_near_duplicates(documents):
    rows = in_order(documents)
    sets = []
    for _, text in rows:
        words = WORD.findall(text or "")
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    alike = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    want = []
    for i, (key, _) in enumerate(rows):
        group, open_ = {i}, [i]
        while open_:
            new = set(alike[open_.pop()]) - group
            group |= new
            open_ += new
        want.append((key, min((rows[j][0] for j in group if rows[j][0] is not None), default=None), len(alike[i])))
    assert max(w[2] for w in want) > 1
    same(near_duplicate_classes(documents).collect(), want)
    # Blocks of two cut even small groups apart.
    same(near_duplicate_classes(documents, block=2).collect(), want)


def test_large_groups_meet_block_by_block(spark):
    # Each text differs from the next in one word, so that only neighbours are alike.
    rng = np.random.default_rng(8)
    words, rows = [f"w{i}" for i in range(120)], []
    for i in range(150):
        rows.append((i, " ".join(words)))
        words[int(rng.integers(0, 120))] = f"n{i}"
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for _, t in rows]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    found = {r.doc_id: r for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), block=8).collect()}
    assert [found[i].n_links for i in range(150)] == links
    assert {r.class_id for r in found.values()} == {0}


def test_contamination(documents, spark):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = in_order(documents)
    items = [(1, " ".join(rows[5][1].split()[3:18])), (1, "a b"), (2, "one"), (3, None), (None, "line OF text"), (5, "zz " * 12), (6, ""), (7, "a " * 15)]
    windows = {}
    for item, text in items:
        words = pattern.findall((text or "").lower())
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    want = []
    for key, text in rows:
        words = pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, found = set(), set()
        for size in set(map(len, windows)):
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        want.append((key, len(words), len(hit), sorted(str(x) for x in found if x is not None), bool(hit)))
    assert Counter(w[4] for w in want)[True] > 3
    same(find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect(), want)
