"""Chat formatting: every conversation can be read back from its text."""

import hashlib
import itertools
import random

from rows import same

from pitlane.llm.chat_format import conversation_digests, format_conversations, formatted_text, read_turns, trained_text

SCHEMA = "conv_id long, turn long, role string, text string, turns string, segments long, cuts long"
# Made-up texts that hold the template's own markers, or parts that only meet a marker at the border.
HOSTILE = ["<|end|>\n", "<|next|>", "<|start|>user\nhi", "a<", "|>b", "\\", "<\\|end|>\n", "\\\\<|", "\n", "", None, "😀<|end|>", "x" * 50_000]
ROLES = ["user", "assistant", "assistant", "system", None, "odd <|role|>\n é"]


def rows():
    rng = random.Random(3)
    out = [(c, t, rng.choice(ROLES), rng.choice(HOSTILE), "x", 1, 2) for c in range(60) for t in range(rng.randint(1, 12))]
    out += [(1, None, "user", "no number", "x", 1, 2), (None, 3, "user", "no id", "x", 1, 2), (None, 1, "assistant", "first", "x", 1, 2)]
    out += [(100, t, "user" if t % 2 else "assistant", f"turn {t}", "x", 1, 2) for t in range(5000)]
    return out + out[:3]


def expected():
    def key(r):
        return r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""

    by_id = {}
    for r in rows():
        by_id.setdefault(r[0], []).append(r)
    return {c: [(r[2] or "", r[3] or "") for r in sorted(rs, key=key)] for c, rs in by_id.items()}


def test_read_back(spark):
    formatted = format_conversations(spark.createDataFrame(rows(), SCHEMA).repartition(5))
    got = formatted.select("conv_id", read_turns(formatted_text(formatted.segments)).alias("turns"),
                           formatted_text(formatted.segments).alias("formatted"), trained_text(formatted.segments).alias("trained"))
    want = expected()
    seen = 0
    for r in got.collect():
        turns = want[r.conv_id]
        assert [tuple(t) for t in r.turns] == turns
        assert r.trained == "".join(t for role, t in turns if role == "assistant")
        # Adjacent turns of one role share a header.
        assert r.formatted.count("<|start|>") == sum(1 for _ in itertools.groupby(turns, key=lambda t: t[0]))
        seen += 1
    assert seen == len(want)


def test_digests(spark):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = conversation_digests(format_conversations(spark.createDataFrame(rows(), SCHEMA))).drop("formatted_chars").collect()
    same(got, [(c, len(ts), digest("".join(f"{r}\n{t}\n" for r, t in ts)), sum(len(t) for r, t in ts if r == "assistant"),
                digest("".join(t for r, t in ts if r == "assistant"))) for c, ts in expected().items()])


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
