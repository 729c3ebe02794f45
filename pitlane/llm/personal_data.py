"""Personal data in texts: strict patterns, and further spans chosen by boosted trees.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers, and these spans always count.  Generators with high recall then
propose anything of a similar look (other separators, a missing plus sign,
numbers with a wrong check digit, written-out "at" and "dot"), and boosted
trees judge each proposal by its format and its surroundings.  They learn from
the corpus itself: spans that a strict pattern confirms are the positive
examples, as they stand and rewritten into the looser formats.  Dates, year
ranges, decimals and prices, put into other places of the same texts, are the
negative ones.  Proposals that no pattern confirms may be personal data or not,
so nothing is learned from them, however many there are.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A number starts at the first digit of a run, which also keeps the search linear.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?: ?[(\[{] ?(?:at|AT) ?[)\]}] ?| ?@ ?)[\w-]{1,63}(?:(?: ?[(\[{] ?(?:dot|DOT) ?[)\]}] ?|\.)[\w-]{1,63}){1,8}")
_NUMBER = re.compile(r"(?<![\w.,])[+(]?[0-9](?:[ ().\-/]{0,3}[0-9]){7,24}(?!\w)")
_CONTEXT = re.compile(r"(?:tel|fon|phone|call|mobile|mobil|fax|card|karte|visa|carte|tarjeta|mail|correo|contact|kontakt|ip|host|server)\W*\Z", re.I)


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """All (kind, start, end) of the strict patterns, by kind and start; matches that fail a check are dropped."""
    out = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                out.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def _proposals(text: str) -> list[tuple[int, int, int]]:
    out = [(0, *m.span()) for m in _AT.finditer(text)] if "@" in text or "at" in text or "AT" in text else []
    for m in _NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0]))
        groups = re.findall(r"[0-9]+", m[0])
        if len(groups) == 4 and digits <= 12 and max(map(len, groups)) <= 3:
            out.append((1, *m.span()))
        if 14 <= digits <= 19:
            out.append((2, *m.span()))
        if 8 <= digits <= 15:
            out.append((3, *m.span()))
    return out


def _looser_forms(kind: int, span: str) -> list[str]:
    """A strict span as people write it who keep to no format."""
    if kind == 0:
        name, _, host = span.partition("@")
        return [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} (at) {host}", f"{name} @ {host}"]
    if kind == 1:
        return [span.replace(".", " . "), span.replace(".", "-")]
    digits = re.sub("[^0-9]", "", span)
    if kind == 2:
        fours = re.findall("[0-9]{1,4}", digits)
        mistyped = span[:-1] + str((int(span[-1]) + 1) % 10)
        return [".".join(fours), "/".join(fours), " - ".join(fours), mistyped]
    area, own = digits[2:5], digits[5:]
    return [span[1:], f"00{span[1:]}", f"0{area}/{own}", f"({area}) {own[:3]}-{own[3:]}"]


def _ordinary_numbers(seed: int) -> list[str]:
    """Dates, year ranges, decimals and prices that look a little like personal data."""
    d = f"{seed:010d}"
    year, month, day = f"20{d[:2]}", f"0{1 + int(d[2]) % 9}", f"1{d[3]}"
    return [f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"19{d[4:6]}-{year}", f"{year}-{month}-{day} 1{d[4]}",
            f"{d[0]}.{d[1:]}", f"{d[:4]}.{d[4:8]}", f"{d[0]} @ {d[1:3]}.{d[3:5]}"]


def _examples(text: str) -> list[tuple[list[float], bool, bool, int]]:
    """Features, label, whether it is held out, and a key of every example that a text gives."""
    out = []
    strict = strict_spans(text)
    whole = zlib.crc32(text.encode()) if strict else 0
    for kind, start, end in strict:
        span = text[start:end]
        seed = zlib.crc32(span.encode())
        elsewhere = text.find(" ", seed % len(text)) + 1
        forms = [(start, end, form, True) for form in (span, *_looser_forms(kind, span))]
        forms += [(elsewhere, elsewhere, f"{form} ", False) for form in _ordinary_numbers(seed)]
        for number, (a, b, form, personal) in enumerate(forms):
            before = text[max(0, a - 20) : a]
            near = before + form + text[b : b + 1]
            for own in _proposals(near):
                if own[1] < len(before) + len(form) and len(before) < own[2] and (own[0] == kind or not personal):
                    # All forms of a span are held out together.
                    out.append((_features(near, *own), personal, seed % 4 == 0, whole << 31 ^ start << 6 ^ number << 2 ^ own[0]))
    return out


def _features(text: str, kind: int, start: int, end: int) -> list[float]:
    span = text[start:end]
    numbers = re.findall(r"[0-9]+", span)
    groups = [len(n) for n in numbers] or [0]
    years = sum(len(n) == 4 and n[:2] in ("19", "20") for n in numbers)
    before = text[max(0, start - 20) : start]
    return [kind, end - start, sum(groups), len(groups), max(groups), min(groups), span.count(" "), span.count("."), span.count("-"),
            span.count("("), sum(map(str.isalpha, span)), start == 0 or text[start - 1].isspace(), end == len(text) or not text[end].isalnum(),
            bool(_CONTEXT.search(before)), sum(map(str.isdigit, before)), span.count("/"), groups[0], years]


@dataclass(frozen=True)
class SpanModel:
    """Trees, and for each kind the least score of an accepted proposal."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def spans(self, text: str) -> list[tuple[int, int, int, bool]]:
        """All (kind, start, end, strict) of a text, by kind and start."""
        strict = strict_spans(text)
        out = [(*s, True) for s in strict]
        more = [p for p in _proposals(text) if not any(p[1] < e and s < p[2] for _, s, e in strict)]
        if more:
            scores = self.trees.score(np.array([_features(text, *p) for p in more], float))
            taken: list[tuple[int, int, int]] = []
            # Of proposals that overlap the best one stays.
            for score, (kind, start, end) in sorted(zip(scores, more), reverse=True):
                if score >= self.thresholds[kind] and not any(start < e and s < end for _, s, e in taken):
                    taken.append((kind, start, end))
            out = sorted(out + [(*t, False) for t in taken])
        return out


def fit_span_model(documents: DataFrame, *, examples: int = 20_000, recall: float = 0.99, text_column: str = "text") -> SpanModel:
    """Train on at most ``examples`` examples, drawn evenly by hash from the whole table.

    A quarter of the confirmed spans is held out to set each kind's threshold:
    the score that ``recall`` of their forms reach, but no less than even odds.
    A kind with fewer than 20 such forms takes the threshold of all kinds
    together.  With fewer than 20 in all there is nothing to learn from, and the
    model finds strict spans only.
    """

    def propose(batches):
        for batch in batches:
            found = [e for value in batch.column(0) for e in _examples(value.as_py())]
            x, y, held, key = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.bool_()), pa.array(held, pa.bool_()), pa.array(key, pa.int64())],
                                             ["x", "y", "held", "key"])

    texts = documents.select(documents[text_column].cast("string").alias("text")).where("text rlike '[0-9@]'")
    # One example for each of so many hash values; tasks reduce theirs before anything is sent.
    order = F.xxhash64("key")
    drawn = F.min(F.struct(order.alias("order"), "x", "y", "held")).alias("e")
    found = texts.mapInArrow(propose, "x array<double>, y boolean, held boolean, key long").groupBy(F.pmod(order, F.lit(examples))).agg(drawn).select("e.*")
    found = found.orderBy("order", "x").toPandas()
    x, y, held = np.array(found.x.tolist(), float), found.y.to_numpy(bool), found.held.to_numpy(bool)
    if (y & held).sum() < 20:
        return SpanModel(BoostedTrees(), (np.inf,) * len(KINDS))
    trees = BoostedTrees().fit(x[~held], y[~held].astype(float))
    scores, kinds = trees.score(x[y & held]), x[y & held, 0]
    own = [scores[kinds == k] for k in range(len(KINDS))]
    return SpanModel(trees, tuple(max(0.0, float(np.quantile(s if len(s) >= 20 else scores, 1 - recall))) for s in own))


def find_personal_data(documents: DataFrame, model: SpanModel | None = None, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the personal data of every whole text.

    Two passes over the texts, one to train (unless a model is given) and one
    to search; only the bounded training sample leaves the tasks.

    A NULL or empty text has no spans.  Repeated rows and NULL ids are kept;
    other columns are left out.

    Returns:
        The id and ``spans``, an array of (kind, start, end, strict) by kind and
        start; places count code points, and ends are exclusive.
    """
    model = model or fit_span_model(documents, text_column=text_column)

    def find(batches):
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": s, "end": e, "strict": b} for k, s, e, b in model.spans(v.as_py() or "")] for v in batch.column(1)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<kind string, start long, `end` long, strict boolean>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_column)


def redact(documents: DataFrame, model: SpanModel | None = None, *, text_column: str = "text") -> DataFrame:
    """Replace personal data by its kind in brackets; all rows and columns stay, NULL texts too."""
    model = model or fit_span_model(documents, text_column=text_column)

    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            if text is None:
                return None
            out, at = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e, _ in model.spans(text)):
                if end > at:
                    out += [text[at:start], f"[{KINDS[kind].upper()}]"] if start >= at else []
                    at = end
            return "".join([*out, text[at:]])

        return texts.map(one)

    return documents.withColumn(text_column, clean(documents[text_column].cast("string")))
