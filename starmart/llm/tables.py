"""Helpers the text operators share: reading tables, stored intermediates, checked broadcasts.

Words are runs of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import stored

SPACES = r"[\x20\x09-\x0D]+"
BROADCAST_BYTES = 64 << 20  # most that a join side may take in memory to be sent to every executor


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sent_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored side for broadcast when its counted rows fit ``limit``; otherwise the join shuffles."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, upper.lower())))
