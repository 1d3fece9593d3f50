"""Sharding along a Hilbert curve over several metadata dimensions.

Each dimension is quantised to cells that hold about equally many rows. Rows
sorted by the curve's index are cut into runs of equal length, so each shard
covers a compact box of the metadata space and readers that filter on any of
the dimensions skip most files by their column statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tables import stored

BITS = 5  # cells per dimension: 2 ** BITS
VALUES = 10_000  # different texts of a dimension that its cells are chosen from


def curve_table(dims: int) -> list[int]:
    """Steps of the curve: entry ``state * 2**dims + corner`` is ``next_state * 2**dims + order``.

    A state is the entry corner and main axis of the current cell. Corners are
    visited in Gray-code order, turned so that each cell begins beside the end
    of the one before.
    """
    size = 1 << dims

    def turn(value: int, by: int) -> int:
        by %= dims
        return ((value << by) | (value >> (dims - by))) & (size - 1)

    def axis(order: int) -> int:
        if order == 0:
            return 0
        odd = order if order & 1 else order - 1
        return ((odd + 1) & -(odd + 1)).bit_length() - 1

    order_of = {order ^ (order >> 1): order for order in range(size)}
    steps = []
    for state in range(size * dims):
        entry, main = divmod(state, dims)
        for corner in range(size):
            order = order_of[turn(corner ^ entry, -(main + 1))]
            first = 2 * ((order - 1) // 2) if order else 0
            next_entry = entry ^ turn(first ^ (first >> 1), main + 1)
            next_main = (main + axis(order) % dims + 1) % dims
            steps.append((next_entry * dims + next_main) * size + order)
    return steps


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of integer cells in 0 .. 2**bits - 1."""
    dims = len(cells)
    size = 1 << dims
    steps = F.array(*[F.lit(x) for x in curve_table(dims)])
    corners = F.array(*[
        sum(((F.shiftright(c, level).bitwiseAND(1)) * (1 << k) for k, c in enumerate(cells)), F.lit(0)).cast("int")
        for level in range(bits - 1, -1, -1)])
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).alias("state"))

    def step(acc: Column, corner: Column) -> Column:
        to = F.get(steps, acc["state"] * size + corner)
        return F.struct((acc["at"] * size + to % size).alias("at"), (to / size).cast("int").alias("state"))

    return F.aggregate(corners, start, step, lambda acc: acc["at"])


def _text_cuts(df: DataFrame, name: str, cells: int) -> list[str]:
    """Values behind which a new cell begins: each value has its own cell while they suffice.

    Otherwise cells hold about equally many rows, judged by the most frequent values.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    values = sorted(tuple(r) for r in counts.orderBy(F.desc("n"), F.xxhash64("value")).limit(VALUES).collect())
    if len(values) <= cells:
        return [value for value, _ in values[:-1]]
    total, seen, cuts = sum(n for _, n in values), 0, []
    for value, n in values[:-1]:
        if (seen + n) * cells // total > seen * cells // total:
            cuts.append(value)
        seen += n
    return cuts


def _cells(df: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """The cell of each dimension, by the number of cuts below its value; 0 for null.

    Few different values are spread over all cells, so that the curve keeps them apart.
    """
    texts = [d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)]
    numbers = [d for d in dimensions if d not in texts]
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = {d: _text_cuts(df, d, 1 << bits) for d in texts}
    if numbers:
        found = df.agg(*[F.percentile_approx(F.col(d).cast("double"), share, 10_000) for d in numbers]).first()
        cuts |= {d: sorted(set(c or [])) for d, c in zip(numbers, found)}

    def cell(name: str) -> Column:
        kind = "string" if name in texts else "double"
        edges = F.array(*[F.lit(c) for c in cuts[name]]).cast(f"array<{kind}>")
        below = F.size(F.filter(edges, lambda cut: cut < F.col(name).cast(kind)))
        return F.floor(below * (1 << bits) / (len(cuts[name]) + 1)).cast("int")

    return [F.when(F.col(d).isNull(), 0).otherwise(cell(d)) for d in dimensions]


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], shards: int, bits: int = BITS) -> DataFrame:
    """Add ``hilbert``, ``shard`` (0 .. shards - 1) and ``slot`` (0 .. in each shard) to the rows.

    Row counts of any two shards differ by one at most. Null dimensions fall
    into the first cell; rows in one cell are ordered by their dimensions and
    a hash of all columns, so equal rows are interchangeable. Every row is
    carried through whole, whatever its id; a column of the input that has one
    of the three names comes back as ``given_<name>``. An empty table gives no rows.
    """
    placed = df.select(F.struct(*df.columns).alias("row"), hilbert_index(_cells(df, dimensions, bits), bits).alias("hilbert"))
    order = ["hilbert", *[F.col("row")[d] for d in dimensions], F.xxhash64("row")]
    # the number's high bits name the sorted part, its low bits the place in it
    ordered = stored(placed.orderBy(*order).withColumn("number", F.monotonically_increasing_id()), "shards")
    part = F.shiftright("number", 33)
    counts = sorted(tuple(r) for r in ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1))).collect())
    starts = list(accumulate((n for _, n in counts), initial=0))
    total = max(starts[-1], 1)
    begins = df.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], "part long, begin long")
    numbered = (ordered.join(F.broadcast(begins), part == F.col("part"))
                .withColumn("position", F.col("begin") + F.col("number").bitwiseAND((1 << 33) - 1))
                .withColumn("shard", F.expr(f"(position * {shards}) div {total}").cast("int")))
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    given = [F.col("row")[c].alias(f"given_{c}" if c in ("hilbert", "shard", "slot") else c) for c in df.columns]
    return numbered.select(*given, "hilbert", "shard", (F.col("position") - first).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write whole rows with their ``shard`` and ``slot`` to the new folder ``path``, one folder per shard."""
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
