"""Phrases whose words occur together far more often than apart, mined with stripes.

A stripe is the counter of the words that follow one prefix.  Tasks build the
stripes of their texts and send each as one row; stripes of the same prefix are
then merged element by element.  The prefix without words holds the counts of
single words, so the merged stripes answer every question about a phrase: how
often it and its parts occur, and how often its most common extension does.

Most longer phrases are too rare to matter.  Stripes of two and more words are
therefore built in a second pass, only where each pair of neighbouring words
is frequent.  A bitmap of fixed size tells that: it knows every frequent pair,
and a rare pair that it takes for frequent is merely counted and then dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.ragged import slices, span_hashes, text_bytes
from pitlane.llm.skew import spread_join
from pitlane.session import work_dir

SLICE_BYTES = 8 << 20
# Stripes are split by their next words, so that no common prefix fills a task; the one of single words holds every word.
SPLITS, WORD_SPLITS = 16, 4096
STRIPES = "lang string, size int, prefix string, split int, next array<string>, n array<long>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK, _BORDER = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[9, 32]] = True
_BORDER[[*b".,;:!?", *range(10, 14)]] = True


class Words:
    """The words of some texts: numbers of distinct (language, word) pairs, in order, and the piece that each word lies in."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, starts = text_bytes(texts)
        data = _LOWER[data]
        border = _BORDER[data]
        solid = ~(_BLANK[data] | border)
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        edge = starts[:-1][starts[:-1] < len(data)]
        begins[edge] = solid[edge]
        first = np.flatnonzero(begins)
        # Word bytes alone, one word after the other.
        packed = data[solid]
        offsets = np.append(np.cumsum(solid, dtype=np.int64)[first] - 1, len(packed))
        row = np.searchsorted(starts, first, "right") - 1
        self.piece = np.cumsum(border, dtype=np.int64)[first] + row
        found = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]).dictionary_encode()
        lang, many = langs.dictionary_encode(), max(1, len(found.dictionary))
        distinct, self.ids = np.unique(lang.indices.to_numpy().astype(np.int64)[row] * many + found.indices.to_numpy(), return_inverse=True)
        self.lang, word = np.divmod(distinct, many)
        self.langs, self.words = lang.dictionary.take(pa.array(self.lang)), found.dictionary.take(pa.array(word))
        self.hashes = word_hashes(self.words)


def word_hashes(words: pa.Array) -> np.ndarray:
    data, starts = text_bytes(words)
    return span_hashes(data, starts[:-1], starts[1:])


def pair_places(left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """The bit of a bitmap of ``2**bits`` that stands for a pair of words."""
    return ((left * np.uint64(0x9E3779B97F4A7C15) ^ right) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)


def stripes(found: Words, size: int, at: np.ndarray) -> pa.RecordBatch:
    """The stripes of the phrases of ``size`` words that begin at ``at``: one row for each prefix and split."""
    many = max(1, len(found.words))
    prefix = found.ids[at] if size > 1 else found.lang[found.ids[at]]
    for k in range(1, size - 1):
        prefix = np.unique(prefix * many + found.ids[at + k], return_inverse=True)[1]
    splits = np.uint64(SPLITS if size > 1 else WORD_SPLITS)
    last = found.ids[at + size - 1]
    split = (found.hashes % splits).astype(np.int64)
    keys, sample, n = np.unique((prefix * int(splits) + split[last]) * many + last, return_index=True, return_counts=True)
    own = keys // many
    cuts = np.flatnonzero(np.diff(own, prepend=-1))
    offsets = pa.array(np.append(cuts, len(keys)), pa.int32())
    begin = at[sample[cuts]]
    parts = [found.words.take(pa.array(found.ids[begin + k])) for k in range(size - 1)]
    text = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if parts else pa.array([""] * len(cuts))
    return pa.RecordBatch.from_arrays([
        found.langs.take(pa.array(found.ids[begin])), pa.array(np.full(len(cuts), size), pa.int32()), text.cast(pa.string()),
        pa.array(own[cuts] % int(splits), pa.int32()),
        pa.ListArray.from_arrays(offsets, found.words.take(pa.array(keys % many)).cast(pa.string())),
        pa.ListArray.from_arrays(offsets, pa.array(n, pa.int64()))], names=["lang", "size", "prefix", "split", "next", "n"])


def totals(found: Words) -> pa.RecordBatch:
    """The number of words of each language, as the count of the phrase without words."""
    lang, sample, n = np.unique(found.lang[found.ids], return_index=True, return_counts=True)
    none, entry = np.zeros(len(lang), np.int32), pa.array(np.arange(len(lang) + 1), pa.int32())
    return pa.RecordBatch.from_arrays([
        found.langs.take(pa.array(found.ids[sample])), pa.array(none), pa.array([""] * len(lang), pa.string()), pa.array(none),
        pa.ListArray.from_arrays(entry, pa.array([""] * len(lang), pa.string())), pa.ListArray.from_arrays(entry, pa.array(n, pa.int64()))],
        names=["lang", "size", "prefix", "split", "next", "n"])


def short_stripes(batches) -> Iterator[pa.RecordBatch]:
    """The number of words, and the stripes of single words and of pairs."""
    for part in slices(batches, 1, SLICE_BYTES):
        found = Words(part.column(1), part.column(0))
        yield totals(found)
        yield stripes(found, 1, np.arange(len(found.ids)))
        yield stripes(found, 2, np.flatnonzero(found.piece[:-1] == found.piece[1:]))


def long_stripes(batches, frequent: np.ndarray, bits: int, max_words: int) -> Iterator[pa.RecordBatch]:
    """The stripes of longer phrases in which every two neighbouring words may be a frequent pair."""
    for part in slices(batches, 1, SLICE_BYTES):
        found = Words(part.column(1), part.column(0))
        hashes = found.hashes[found.ids]
        place = pair_places(hashes[:-1], hashes[1:], bits)
        pair = (found.piece[:-1] == found.piece[1:]) & (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        linked = pair
        for size in range(3, max_words + 1):
            linked = linked[:-1] & pair[size - 2 :]
            yield stripes(found, size, np.flatnonzero(linked))


def merged(sent: DataFrame, min_count: int) -> DataFrame:
    """Merge stripes of one prefix element by element: each phrase of at least ``min_count`` occurrences as ``n``.

    The splits of a stripe meet as they are; they are taken apart where they are added up.
    """
    stripe = ["lang", "size", "prefix", "split"]
    entries = sent.repartition(*stripe).select(*stripe, F.inline(F.arrays_zip("next", "n")))
    phrase = F.when(F.col("size") < 2, F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return (entries.groupBy(*stripe, "next").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))
            .select("lang", "size", phrase.alias("phrase"), "prefix", "next", "n"))


def frequent_pairs(pairs: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` bits, in bytes, with a bit set for every pair of words in ``prefix`` and ``next``."""

    def places(batches):
        for batch in batches:
            place = pair_places(word_hashes(batch.column(0)), word_hashes(batch.column(1)), bits)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64))], ["place"])

    page = 1 << 15
    found = pairs.select("prefix", "next").mapInArrow(places, "place long").groupBy(F.floor(F.col("place") / page).alias("page")).agg(
        F.bitmap_construct_agg(F.col("place") % page).alias("bits"))
    out = np.zeros((max(1, (1 << bits) // page), page // 8), np.uint8)
    for row in found.toLocalIterator():
        out[row.page] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def _exact(column: str) -> Column:
    """A count that can be multiplied without leaving its type."""
    return F.col(column).cast("decimal(20,0)")


def scored(phrases: DataFrame) -> DataFrame:
    """Cut each phrase where its parts are loosest: ``l`` and ``r`` count the two parts, ``score`` how firmly they hold together."""
    cuts = phrases.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("at"))
    parts = cuts.select("*", F.expr("substring_index(phrase, ' ', at) as left"), F.expr("substring_index(phrase, ' ', at - size) as right"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = spread_join(parts, phrases.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side], "phrase")
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    best = F.min(F.struct(score.alias("score"), "at", "l", "r")).alias("cut")
    return parts.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def extensions(phrases: DataFrame) -> DataFrame:
    """How often the most common phrase with one more word before or after a phrase occurs, as ``longer``."""
    inner = F.array("prefix", F.expr("substring_index(phrase, ' ', 1 - size)"))
    return phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", max_words: int = 4, min_count: int = 30,
                 subsumed: int = 80, top: int = 2000, filter_bits: int = 27) -> DataFrame:
    """The firmest phrases of every language.

    A phrase has two to ``max_words`` words of one piece of text, without punctuation or
    line ends between them, and occurs at least ``min_count`` times.  Its score is two
    million times its count over the sum of its parts' counts, at the cut where that is
    least.  Phrases that lie inside a longer one in at least ``subsumed`` percent of
    cases are left out.  A missing language is ``und``; missing and empty texts have no
    words, repeated rows count each time, and a corpus without words gives no rows.

    Args:
        filter_bits: The bitmap of frequent pairs has two to the power of this many bits, whatever the size
            of the corpus, and is sent to every task.  Too few bits cost time, not results.
    Returns:
        ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its parts), ``n`` (words of the language) and ``score``.
    """
    spark = documents.sparkSession
    folder = f"{work_dir(spark)}/collocations-{uuid.uuid4().hex}"
    texts = documents.select(F.coalesce(documents[lang_column].cast("string"), F.lit("und")).alias("lang"), documents[text_column].alias("text"))
    merged(texts.mapInArrow(short_stripes, STRIPES), min_count).write.parquet(f"{folder}/short")
    short = spark.read.parquet(f"{folder}/short")
    frequent = frequent_pairs(short.where("size = 2"), filter_bits)
    merged(texts.mapInArrow(lambda batches: long_stripes(batches, frequent, filter_bits, max_words), STRIPES), min_count).write.parquet(f"{folder}/long")
    phrases = short.unionByName(spark.read.parquet(f"{folder}/long"))
    alone = spread_join(scored(phrases), extensions(phrases), ["lang", "phrase"], "phrase").where(
        F.col("longer").isNull() | (100 * _exact("longer") < subsumed * _exact("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(short.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
