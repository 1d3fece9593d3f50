"""A training corpus from raw documents, stage by stage.

Each stage takes the documents its predecessor kept and is stored as Parquet
before the next one starts, so a stopped run loses one stage at most. All but
the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, lines, packing, quality, simhash
from starmart.llm.tables import read_table, sent_if_small, stored


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own, and its name: a ``doc_id`` can be null or repeated."""
    key = "_row"
    while key in docs.columns:
        key = f"_{key}"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "pipeline"), key


def _without(rows: DataFrame, key: str, found: DataFrame) -> DataFrame:
    """The keyed documents whose ``key`` is not among the ids ``found``, without their keys."""
    gone = stored(found.select(F.col("id").alias(key)), "pipeline")
    return rows.join(sent_if_small(gone, 40), key, "left_anti").drop(key)


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or break a rule learned from the labels."""
    rows, key = _keyed(docs)
    labels = rows.select(key, "doc_id").join(read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    return _without(rows, key, quality.quality(rows, labels.select(key, "quality"), key=key).where("NOT kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus, but for a few edits; every document stays."""
    rows, key = _keyed(docs)
    return lines.without_repeated_lines(rows, key=key).drop(key)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first in stored order."""
    rows, key = _keyed(docs)
    return _without(rows, key, simhash.near_duplicates(rows, shingle=4, key=key).where("id != component"))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows, key = _keyed(docs)
    found = decontamination.contamination(rows, read_table(spark, folder, "benchmark"), key=key)
    return _without(rows, key, found.where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences: one row per piece of a document, with its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, vocabulary, end_id=2).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
