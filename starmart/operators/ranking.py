"""Distributed numbering of sorted rows.

A global ``row_number()`` window without a partition runs in a single task,
and a window partitioned by a few hot values (a year, a dimension name)
gathers each value's rows into one task. These helpers number rows after a
distributed range sort instead: the sorted partitions are checkpointed with
their row ids, and positions follow from per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.integrity import with_surrogate_key


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1.. in the given sort order (rows come back in that order)."""
    numbered = with_surrogate_key(df.orderBy(*order), name)
    return numbered.withColumn(name, F.col(name).cast("int"))


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Add ``name`` = 1.. within each group, in the given order, with no gaps.

    Rows are numbered once over a distributed sort by (groups, order); each
    group's rank is its global position minus the group's first position. The
    per-group first positions form a table with one row per group.
    """
    numbered = with_surrogate_key(df.orderBy(*[F.col(g).asc_nulls_first() for g in groups], *order), "_gpos")
    firsts = numbered.groupBy(*groups).agg(F.min("_gpos").alias("_first"))
    firsts = firsts.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_first")
    on = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups]
    joined = numbered.join(firsts, on, "inner")
    out = joined.select(*df.columns, (F.col("_gpos") - F.col("_first") + 1).cast("int").alias(name))
    return out
