"""Queries over a folder of text tables: documents, labels, benchmark, pages and embeddings.

Each applies one operator to its whole table. Tokenizer files come from the
folder that TOKENIZER_DIR names unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (collocations, decontamination, licences, lines, negatives, overlap, packing, quality, repeats, sharding,
                          simhash, tokens, warc)
from starmart.llm.tables import read_table
from starmart.session import work_folder

MOST_TOKENS = 4096
SHARDS = 24


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and whether the learned quality rules keep them."""
    rated = quality.quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return rated.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "rule")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents with its class of equal and nearly equal lines."""
    return lines.line_classes(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, and which items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds MOST_TOKENS."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (tokens.token_counts(read_table(spark, folder, "documents"), model_file).withColumnRenamed("id", "doc_id")
            .withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences of 4,096 ids, by checksum; each document ends with id 2."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file, end_id=2)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", packing.ids_crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document's four-word shingles and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4).toDF(
        "doc_id", "fingerprint", "component_id")


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write whole documents to shards along a Hilbert curve over source, language and size, and list what they hold."""
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("bigint")
    docs = read_table(spark, folder, "documents").withColumn("size", size)
    placed = sharding.hilbert_shards(docs, ["source", "lang", "size"], SHARDS)
    path = work_folder(spark, "shards")
    sharding.write_shards(placed, path)
    written = spark.read.schema(placed.schema).parquet(path)
    return written.select("doc_id", size.alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "hilbert")


def licence_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the documents that state a licence."""
    return licences.licence_scan(read_table(spark, folder, "documents"), licences.statements(spark)).withColumnRenamed(
        "id", "doc_id")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list the records read back from them."""
    path = work_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("page").alias("page_id"), F.col("payload_bytes").cast("bigint").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), "refers_to", "url", "intact")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when all byte strings that repeat in the corpus are removed."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + (s["end"] - s["begin"]))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links between those that share 85 % of their four-word shingles."""
    return overlap.overlap_groups(read_table(spark, folder, "documents"), words=4, percent=85).toDF(
        "doc_id", "n_shingles", "component_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh label is shifted by one, as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").withColumn("label", label)
    return negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0).toDF(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
