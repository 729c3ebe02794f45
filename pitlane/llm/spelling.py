"""Spelling variants: each word with the common word that it is most likely a variant of.

Two words are near if one replaced, missing or extra letter tells them apart.
Such pairs are found with permuterm rotations.  A mark ends each word, and the
word is turned so that every letter comes last once::

    "colour"  ->  "ur colo", "r colou", ...

All words that agree in everything but the last letter of a rotation differ
by a replacement; a word whose whole rotation is the common part lacks that
letter.  So near words share a key, the rotation without its last letter, and
a key has at most one word for each letter of the alphabet and one without.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.skew import spread_join
from pitlane.session import work_dir

LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(documents: DataFrame, text_column: str = "text", letters: str = LETTERS) -> DataFrame:
    """How often each run of ``letters`` occurs in the texts, with A to Z in lower case: ``word`` and ``n``.

    A missing text has no words.
    """
    lower = F.translate(documents[text_column], _UPPER, _LOWER)
    return (documents.select(F.explode(F.split(lower, f"[^{letters}]+")).alias("word")).where("word != ''")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def rotation_keys(words: DataFrame) -> DataFrame:
    """The keys of every word: whole rotations, and rotations that skip their last letter.

    ``skips`` tells the two apart.  Any letter of a run such as "tt" may be the skipped
    one; ``first`` is only set for the first, so that words are not counted as near twice.
    """
    at = F.col("at")
    letter = F.substring("word", at, F.lit(1))
    whole = F.concat(F.substring("word", at + 1, F.length("word")), F.lit(" "), F.substring("word", F.lit(1), at))
    keys = F.array(
        F.struct(whole.alias("key"), F.lit(False).alias("skips"), F.lit(False).alias("first")),
        F.struct(F.when(at > 0, F.substring(whole, F.lit(1), F.length("word"))).alias("key"), F.lit(True).alias("skips"),
                 ((at == 1) | (letter != F.substring("word", at - 1, F.lit(1)))).alias("first")))
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    return turned.select("word", "n", F.inline(keys)).where("key is not null")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, the number of near words ``n_near``, and the most frequent of them as ``best``.

    Of equally frequent words the first in code-point order is the best.  ``words`` has one row for each word.
    """
    group = Window.partitionBy("key")
    by_count = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    other = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    met = rotation_keys(words).select(
        "word", "n", "skips", "first",
        F.first(other).over(by_count).alias("top"), F.nth_value(other, 2).over(by_count).alias("second"),
        F.count_if("skips").over(group).alias("n_skips"), F.count_if("first").over(group).alias("n_first"),
        F.count_if(~F.col("skips")).over(group).alias("n_whole"))
    # Without a skipped letter, only words with one more letter are near.
    near = F.when(F.col("skips"), F.col("n_skips") - 1 + F.when(F.col("first"), F.col("n_whole")).otherwise(0)).otherwise(F.col("n_first"))
    best = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    return (met.select("word", "n", near.alias("near"), best.alias("best"))
            .groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def spelling_variants(documents: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2,
                      letters: str = LETTERS) -> DataFrame:
    """Group the spelling variants of a corpus under their common forms.

    A word's form is its most frequent near word, if that occurs at least ``ratio``
    times as often; its root is where the chain of forms ends.  Missing and empty
    texts add no words, repeated rows count each time, and a corpus without words
    gives no rows.  Other columns are ignored.

    Returns:
        ``word``, ``form`` (NULL if none), ``root`` (the word itself if it has no form), ``n``, ``n_near``
        and ``form_n``, for words of at least ``min_length`` letters and ``min_count`` occurrences.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or chains of forms might not end")
    spark = documents.sparkSession
    folder = f"{work_dir(spark)}/spelling-{uuid.uuid4().hex}"
    counted = word_counts(documents, text_column, letters).where((F.col("n") >= min_count) & (F.length("word") >= min_length))
    counted.write.parquet(f"{folder}/words")
    has_form = -F.col("best.less") >= ratio * F.col("n")
    near_words(spark.read.parquet(f"{folder}/words")).select(
        "word", "n", "n_near", F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Every form at least doubles the count, which bounds the chains; each step doubles the links that are followed.
    most = forms.agg(F.max("n")).first()[0] or 0
    for step in range((most // min_count).bit_length().bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        spread_join(roots, further, ["root"], "word").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/roots-{step}")
        roots = spark.read.parquet(f"{folder}/roots-{step}")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
