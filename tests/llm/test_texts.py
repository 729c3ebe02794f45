"""Personal data, main text and quality measures, and the pipeline."""

import re
import time

import numpy as np
from rows import  in_order, same

import corpus_pipeline
from pitlane.llm import  personal_data
from pitlane.llm.boosting import BoostedTrees
from pitlane.llm.main_text import extract_main_text, main_text


def plain_spans(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
    ]
    return [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text or "") if ok(m[0], re.sub(r"\D", "", m[0]))]


def test_strict_spans():
    # All made up.
    odd = ["a@b.c@d.e.f x@y", "..a@b.c.", "1.2.3.4.5.6.7.8 0001.2.3.255 256.1.1.1", "4111 1111-1111 1111 41111111111111111111",
           "+1 (555) 555-1234+49 30 1234567", "@a.b a@@b.c a@b..c", "++1 23 456789 0.", "", "1" * 30_000, "a." * 20_000 + "@"]
    for text in odd:
        found = [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.strict_spans(text)]
        assert found == (plain_spans(text) if len(text) < 1000 else [])


def test_personal_data_and_redaction(spark):
    # Made-up people, numbers and addresses; half of the numbers have a wrong check digit.
    rng = np.random.default_rng(2)
    rows = [(i, f"ask p{i}@mail.example.org or +1 (555) 010-{1000 + i} about {rng.integers(10**15, 10**16)} in 2024", "en") for i in range(400)]
    frame = spark.createDataFrame([*rows, (None, None, None), (1, "version 2.0 of 2024-2025, page 17", "en")], "doc_id long, text string, lang string")
    model = personal_data.fit_span_model(frame)
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame, model).collect() if r.spans}
    texts = {i: t for i, t, _ in rows}
    cards = sum(any(s.kind == "card" for s in spans) for spans in found.values())
    assert cards >= 380
    for i, spans in found.items():
        assert [(s.kind, s.start, s.end) for s in spans if s.strict] == plain_spans(texts[i])
    clean = {r.doc_id: r.text for r in personal_data.redact(frame.where("lang = 'en'"), model).collect() if "version" in r.text}
    assert clean == {1: "version 2.0 of 2024-2025, page 17"}
    assert not [r for r in personal_data.redact(frame, model).collect() if r.text and "@" in r.text]


def test_loose_formats_are_found_however_common_they_are(spark):
    # Made-up people, numbers and addresses.
    rng = np.random.default_rng(5)
    usual = [f"write to p{i}@mail{i % 7}.example.org or call +49 30 {rng.integers(10**6, 10**7)} soon" for i in range(300)]
    loose = [f"write to q{i} (at) host{i % 9} (dot) org if you can" for i in range(600)]
    phones = [f"you can call 0049 30 {rng.integers(10**6, 10**7)} at noon" for _ in range(300)]
    plain = [f"from {rng.integers(1, 28)}.{rng.integers(10, 12)}.20{rng.integers(10, 30)} to 2031-10-{rng.integers(10, 28)}, {i} @ 12.50, years 1998-2004" for i in range(300)]
    frame = spark.createDataFrame(list(enumerate(usual + loose + phones + plain)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans if not s.strict] for r in personal_data.find_personal_data(frame).collect()}
    assert sum(found[i] == ["email"] for i in range(300, 900)) >= 540
    assert sum(found[i] == ["phone"] for i in range(900, 1200)) >= 270
    assert sum(bool(found[i]) for i in range(1200, 1500)) <= 15


def test_boosted_trees_on_held_out_rows():
    rng = np.random.default_rng(4)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    trees = BoostedTrees().fit(x[:1500], y[:1500])
    assert ((trees.score(x[1500:]) > 0) == y[1500:]).mean() > 0.95


def test_main_text(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <main><article><header><h1>The  title</h1></header><p>First &amp; <b>bo</b>ld text, long enough to read.<p>Second&nbsp;part<br>after a break.
      <script>var t="</p>";</script><div class="ad-slot">Buy</div><form><input>Name</form><p>1 &lt; 2</p></article></main>
      <section id="comments"><p>A reader writes a rather long comment about all of this, much longer than the text.</p></section>
      <aside>More</aside><footer>&copy; x</footer></body></html>"""
    want = "The title First & bold text, long enough to read. Second part after a break. 1 < 2"
    assert main_text(page) == want
    assert [main_text(x) for x in (None, "", "<p>", "<nav>a</nav>", "plain", "<a <a <a", "<p>a</b></i>b")] == ["", "", "", "", "plain", "<a <a <a", "ab"]
    assert main_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "u", page, "x"), (None, None, None, "x"), (1, "u", page, "x")], "page_id long, url string, html string, text string")
    same(extract_main_text(pages).collect(), [(1, "u", want, len(want)), (None, None, "", 0), (1, "u", want, len(want))])


def test_link_rich_blocks_of_an_article_stay():
    prose = "<p>" + "A sentence of the article that is long enough to read. " * 5 + "</p>"
    links = '<ul><li><a href="/a">First source</a><li><a href="/b">Second source</a></ul><div><a href="/c">A paragraph of links</a></div>'
    table = '<table><tr><td><a href="/d">Ann</a><td><a href="/e">Bee</a></table>'
    menu = '<ul><li><a href="/f">Home</a><li><a href="/g">Shop</a></ul>'
    want = " ".join(["A sentence of the article that is long enough to read."] * 5) + " First source Second source A paragraph of links Ann Bee"
    for page in (f"<article>{prose}{links}{table}</article>", f"<div>{prose}{links}{table}</div>"):
        assert main_text(f"<body>{menu}{page}{menu}</body>") == want
        assert main_text(f"<body>{menu}<main>{menu}{page}</main></body>").endswith(want)
    assert main_text(f"<body><main>{menu}<article>{prose}{links}{table}</article>{menu}</main></body>") == want


def test_ordinary_styling_and_names_keep_the_article():
    prose = "A sentence of the article that is long enough to read. " * 5
    blocks = ['<div style="overflow:hidden">{}</div>', '<p title="the hidden truth">{}</p>', '<p data-class="nav">{}</p>', '<p><a href="/page?id=menu">{}</a></p>',
              *(f'<div class="{name}">{{}}</div>' for name in ("related-work", "notice-of-meeting", "discussion", "share-price", "article-header"))]
    for block in blocks:
        page = f"<body><nav>Menu</nav><article><p>{prose}</p>{block.format('More of it.')}<p>{prose}</p></article><footer>End</footer></body>"
        assert main_text(page) == f"{prose}More of it. {prose}".strip()
    assert main_text(f'<body><article style="overflow:hidden"><p>{prose}</p></article></body>') == prose.strip()
    for name in ("ad", "ad-slot-3", "shareButtons", "cookie-notice", "comments", "related"):
        assert main_text(f'<article><p>{prose}</p><div class="x {name}">Not this</div></article>') == prose.strip()
    assert main_text(f"<article><p>{prose}</p><p hidden>Not this</p></article>") == prose.strip()


def test_many_unclosed_tags_take_linear_time():
    for part in ("<div>a", "<b></i>", "<span><h1>", "<li><p><b>", "<td>x", '<a "'):
        start = time.process_time()
        main_text(part * 100_000)
        assert time.process_time() - start < 20


def test_pipeline_stages(documents, spark, scratch):
    spark.createDataFrame([(1, " ".join(in_order(documents)[5][1].split()[3:18]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage{number}")
        before, docs = docs.columns, spark.read.parquet(f"{scratch}/stage{number}")
        left.append(docs.count())
        assert docs.columns == before or number == len(corpus_pipeline.STAGES) - 1
    assert left[0] > left[1] > left[2] > left[3] == left[4] > 0
    assert corpus_pipeline.run(spark, scratch).count() == left[5]
