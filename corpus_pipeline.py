"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes a session, the documents that its predecessor kept and the
folder of the source tables, and returns a DataFrame that is written as
Parquet before the next stage reads it.  All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.contamination import find_contamination
from pitlane.llm.near_duplicates import near_duplicate_classes
from pitlane.llm.packing import pack_documents
from pitlane.llm.personal_data import redact
from pitlane.llm.quality import judge_quality
from pitlane.session import work_dir


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their whole content, under an unused name.

    Ids may be missing or repeated; rows with equal keys are equal and get the same verdict.
    """
    name = "row_key"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, F.xxhash64(*docs.columns)), name


def _only(docs: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select(key).distinct(), key, "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what passes the quality rules and its language's perplexity band."""
    keyed, key = _keyed(docs)
    return _only(keyed, key, judge_quality(keyed, id_column=key).where("kept")).drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    keyed, key = _keyed(docs)
    classes = near_duplicate_classes(keyed, id_column=key)
    return _only(keyed, key, classes.where(F.col(key) == F.col("class_id"))).dropDuplicates([key]).drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed, key = _keyed(docs)
    found = find_contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=key)
    return _only(keyed, key, found.where("not contaminated")).drop(key)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2048)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; their results stay in the shared work folder."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
