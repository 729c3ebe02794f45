"""Benchmark passages in training documents, found by winnowing.

Of every window of consecutive words the least hash of its k-grams is kept.
Two texts that share a window share that hash, so a join of the distinct
hashes of documents and benchmark items finds every candidate.  Each shared
hash is then extended to the windows it stands for, which are compared word by
word.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.skew import spread_join

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it in a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; NULL has none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lowered, _BETWEEN_WORDS), lambda w: w != "")


def _spans(words: Column, size: int, value: Callable[[Column], Column]) -> Column:
    """``value`` of the start of every run of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), value)


def _fingerprints(words: Column, window: int, gram: int) -> Column:
    """The least k-gram hash of every window, in order."""
    hashes = _spans(words, gram, lambda i: F.xxhash64(F.slice(words, i, gram)))
    return _let(hashes, lambda h: _spans(h, window - gram + 1, lambda i: F.array_min(F.slice(h, i, window - gram + 1))))


def _windows(words: Column, window: int, gram: int, short: list[int]) -> Column:
    """All windows as (fingerprint, start, size); each of a short item's size has its own hash."""
    found = _let(_fingerprints(words, window, gram), lambda f: F.transform(
        f, lambda h, i: F.struct(h.alias("fingerprint"), (i + 1).alias("start"), F.lit(window).alias("size"))))
    return F.concat(found, *(_short_windows(words, n) for n in short))


def _short_windows(words: Column, size: int) -> Column:
    return _spans(words, size, lambda i: F.struct(
        F.xxhash64(F.slice(words, i, size)).alias("fingerprint"), i.alias("start"), F.lit(size).alias("size")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, window: int = 10, gram: int = 5, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find the words of every document that lie in a window of a benchmark item.

    An item of fewer than ``window`` words is one window.  Documents are first
    reduced to distinct fingerprints; equal texts are examined once.

    NULL and empty texts have no words and match nothing.  Repeated documents
    and NULL document ids are kept.  Items with a NULL id mark words but are not
    listed.  With no items nothing is contaminated.

    Returns:
        The id, ``n_words``, ``n_hit`` (words in matching windows), ``items``
        (ids of the matching items as strings, sorted) and ``contaminated``.
    """
    items = benchmark.select(benchmark[item_column].cast("string").alias("item"), _words(benchmark[item_text_column]).alias("words"))
    # At most window - 1 sizes.
    short = sorted(r[0] for r in items.where(F.size("words").between(1, window - 1)).select(F.size("words")).distinct().collect())
    own = F.when(F.size("words") >= window, _windows(F.col("words"), window, gram, []))
    for n in short:
        own = own.when(F.size("words") == n, _short_windows(F.col("words"), n))
    passages = items.select("item", "words", F.explode(own).alias("w")).select(
        "item", "w.fingerprint", F.array_join(F.expr("slice(words, w.start, w.size)"), " ").alias("passage")).distinct()

    text = documents[text_column].cast("string")
    key = [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2")]
    texts = documents.select(documents[id_column].alias("id"), *key, text.alias("text")).where("text is not null")
    marks = _let(_words(F.col("text")), lambda w: F.array_distinct(F.concat(
        _fingerprints(w, window, gram), *(_spans(w, n, _hash_of(w, n)) for n in short))))
    shared = texts.select("key1", "key2", F.explode(marks).alias("fingerprint")).join(
        passages.select("fingerprint").distinct(), "fingerprint").groupBy("key1", "key2").agg(F.collect_set("fingerprint").alias("shared"))
    # Only texts with a shared fingerprint are compared, one copy of each.
    suspects = spread_join(texts, shared, ["key1", "key2"], "id").where("shared is not null").groupBy("key1", "key2").agg(F.max("text").alias("text"), F.max("shared").alias("shared"))
    candidates = _let(_words(F.col("text")), lambda w: F.transform(
        F.filter(_windows(w, window, gram, short), lambda x: F.array_contains(F.col("shared"), x["fingerprint"])),
        lambda x: F.struct(x["start"].alias("start"), x["size"].alias("size"), F.array_join(F.slice(w, x["start"], x["size"]), " ").alias("passage"))))
    hits = suspects.select("key1", "key2", F.explode(candidates).alias("w")).select("key1", "key2", "w.*").join(
        passages.select("item", "passage").distinct(), "passage")
    covered = hits.select("key1", "key2", "start", "size").distinct().select(
        "key1", "key2", F.explode(F.expr("sequence(start, start + size - 1)")).alias("word")).distinct().groupBy("key1", "key2").agg(F.count("*").alias("n_hit"))
    matched = hits.select("key1", "key2", "item").distinct().groupBy("key1", "key2").agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = covered.join(matched, ["key1", "key2"])

    rows = documents.select(documents[id_column].alias("id"), *key, F.size(_words(text)).cast("long").alias("n_words"))
    return spread_join(rows, found, ["key1", "key2"], "id").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def _hash_of(words: Column, size: int) -> Callable[[Column], Column]:
    return lambda i: F.xxhash64(F.slice(words, i, size))
