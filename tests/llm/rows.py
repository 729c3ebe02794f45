"""Small made-up documents with every odd case, and word patterns shared by the tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, id string, block long, n_words long, spans string, row_key long, `key` long"


def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 90))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=25))
    near = prose[0].split()
    return [
        *prose, prose[3], prose[3], " ".join([*near[:-1], "changed"]), " ".join([*near[:-2], "other", "end"]),
        *(f"{p} {passage} {q}" for p, q in zip(prose[5:12], prose[12:19])),
        "", None, " ", "\n\n", "one", "a b c d", "a " * 300, "x" * 5000, ("line of text\n") * 30, "日本語 テキスト 　x",
        # Personal data, all made up.
        "mail ann.bee@mail.example.com or +1 (555) 010-4477 from 10.20.30.40, card 4111 1111 1111 1111", "999.1.1.1 a@b 1.2.3",
        "don't  stop\t<|endoftext|> now ▁x \x01 €", " ".join(rng.choices(vocabulary, k=20_000)),
    ]


def documents(spark):
    """The texts with ids out of order, repeated rows, repeated and missing ids, and columns that clash with inner names."""
    rows = [(7 * i % 101, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts())]
    rows += [rows[1], rows[1], (rows[2][0], "another text of a repeated id", "en"), (None, texts()[4], "en"), (None, None, None)]
    return spark.createDataFrame([(*r, "x", 1, 2, "y", 3, 4) for r in rows], SCHEMA).repartition(3)


def in_order(df):
    """(doc_id, text) in the order in which documents count as earlier."""
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, (r[1] or "").encode()))


def same(got, want):
    def key(row):
        return tuple((x is not None, str(x)) for x in row)

    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, want), key=key)
