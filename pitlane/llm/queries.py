"""Corpus jobs over a folder of Parquet tables: each takes a session and the folder.

The tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import collocations, contamination, main_text, near_duplicates, packing, personal_data, repeated_bytes, repeated_passages, token_counts, token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), 2048, with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _crc32(ids) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token files and report each document as read back from them."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"),
                                          token_files.new_folder(spark), end_id=2)
    return token_files.read_token_files(files, _crc32, "long").withColumnRenamed("value", "ids_crc32")


def token_counts_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), 4096)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: strict matches of each kind, their digest, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(k) for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined("spans").alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many documents are like it."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    left = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    left = repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of every language."""
    return collocations.collocations(_table(spark, folder, "documents"))
