"""Key integrity: orphan keys, placeholder members, dense surrogate keys and checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def missing_members(fact: DataFrame, fk: str, dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``fact[fk]`` that ``dim[key]`` lacks, in column ``fk``.

    The fact side is reduced to its distinct keys first (a partial aggregate on
    each task), so a hot key costs one row per task, not one per line.
    """
    keys = fact.select(fk).where(F.col(fk).isNotNull()).distinct()
    members = dim.select(F.col(key).alias(fk)).where(F.col(fk).isNotNull())
    return keys.join(members, fk, "left_anti")


def key_counts(lines: DataFrame, fact: str, columns: Mapping[str, Column], loaded: Column | None = None) -> DataFrame:
    """(fact, column, key, lines, loaded): the non-NULL keys of several columns, counted in one pass over the lines.

    Each task sums its lines per key before the shuffle, so a hot key costs one
    row per task. ``loaded`` tells which lines count as loaded (default: all).
    """
    keys = F.array(*[F.struct(F.lit(name).alias("column"), c.cast("bigint").alias("key")) for name, c in columns.items()])
    kept = F.lit(True) if loaded is None else loaded
    return (lines.select(F.inline(keys), kept.alias("_loaded")).where(F.col("key").isNotNull())
            .groupBy(F.lit(fact).alias("fact"), "column", "key")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("_loaded").alias("loaded")))


def keys_without_member(keys: DataFrame, bindings: Mapping[tuple[str, str], str],
                        members: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of ``key_counts`` whose key the bound dimension lacks, with that ``dimension``.

    ``bindings`` maps (fact, column) to a dimension, ``members`` a dimension to
    its keys in one column. All columns are matched in a single join.
    """
    bound = F.create_map(*[F.lit(x) for (fact, column), dim in bindings.items() for x in (f"{fact}.{column}", dim)])
    named = keys.withColumn("dimension", bound[F.concat_ws(".", "fact", "column")]).where(F.col("dimension").isNotNull())
    known = reduce(DataFrame.unionByName, [m.select(F.lit(dim).alias("dimension"), F.col(m.columns[0]).cast("bigint").alias("key"))
                                           for dim, m in members.items()])
    return named.join(known, ["dimension", "key"], "left_anti")


def placeholder_members(missing_keys: DataFrame, fk: str, key: str,
                        label: str = "Unknown") -> DataFrame:
    """One inferred dimension row per unknown key: ('Unknown', 'Unknown', 'ID_<key>', 'Unknown')."""
    return missing_keys.select(
        F.col(fk).cast("bigint").alias(key),
        F.lit(label).alias("Company"),
        F.lit(label).alias("FirstName"),
        F.concat(F.lit("ID_"), F.col(fk).cast("string")).alias("LastName"),
        F.lit(label).alias("JobTitle"))


def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Number the rows 1..n in an open order, densely and without gaps.

    Row ids are drawn once while the rows are stored in the shared folder,
    which fixes them even if tasks are retried or executors lost.
    The id's high bits name the partition and its low bits the position, so
    the offsets come from a per-partition count (one row per partition,
    broadcast by construction) and no task ever sees more than its own
    partition: there is no global sort and no single-task window over rows.
    """
    stable = stored(df.withColumn("_rid", F.monotonically_increasing_id()), "numbered")
    tagged = stable.select("*", F.shiftright("_rid", _POSITION_BITS).alias("_part"),
                           (F.col("_rid").bitwiseAND((1 << _POSITION_BITS) - 1)).alias("_pos"))
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    keyed = tagged.join(F.broadcast(starts), "_part")
    cols = [c for c in df.columns]
    return keyed.select((F.col("_start") + F.col("_pos") + 1).cast("bigint").alias(name), *cols)
