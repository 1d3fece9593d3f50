"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Vectors are kept by dimension in blocks of rows. An anchor reads a block's
dimensions in the order of its own largest components and adds up partial
scores. What the dimensions still unread can add lies between bounds that
follow from each dimension's least and largest value in the block. Rows whose
bounds rule them out leave the candidates, until all dimensions are read and
the scores of the rest are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

ROWS = 16_384  # rows in a block, of anchors too
STEP = 8  # dimensions read between two looks at the bounds


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; whole scores must fit 64 bits."""
    out = np.floor(vectors.astype(np.float64) * scale)
    if out.size and np.abs(out).max() ** 2 * out.shape[1] >= 2.0 ** 63:
        raise ValueError("vector components are too large for exact scores")
    return out.astype(np.int64)


def _blocks(rows: DataFrame, scale: int) -> DataFrame:
    """Rows ``id, label, vector, limits`` in blocks: ids ascending, ``data`` holding one dimension after the other."""
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks().sort_by("id")
        lengths = {len(v) for v in table["vector"]}
        if len(lengths) > 1:
            raise ValueError(f"vectors of different lengths: {sorted(lengths)[:5]}")
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        columns = [pa.array([table[c].to_pylist()]) for c in ("id", "label", "limits")]
        kind = [pa.list_(table.schema.field(c).type) for c in ("id", "label", "limits")]
        return pa.RecordBatch.from_arrays([*[c.cast(k) for c, k in zip(columns, kind)],
                                           pa.array([_whole(vectors, scale).T.tobytes()])], ["ids", "labels", "limits", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain(batches, [None]):
            if held and (batch is None or sum(map(len, held)) + len(batch) > ROWS):
                yield block(held)
                held = []
            if batch is not None:
                held += [batch.slice(k, ROWS) for k in range(0, len(batch), ROWS)]

    return rows.select("id", "label", "vector", "limits").mapInArrow(
        run, f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, limits array<{kinds['limits']}>, data binary")


class Block:
    """The vectors of a block by dimension, with the bounds of each dimension."""

    def __init__(self, data: bytes, rows: int):
        values = np.frombuffer(data, np.int64).reshape(-1, rows)
        self.low, self.high = values.min(axis=1), values.max(axis=1)
        most = max(-int(self.low.min(initial=0)), int(self.high.max(initial=0)))
        # products of doubles are faster, and exact up to 53 bits
        self.values = values.astype(np.float64) if most ** 2 * len(values) < 1 << 53 else values

    def scores(self, anchor: np.ndarray, rows: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``keep`` never rules out by its (least, largest) scores, with exact scores."""
        anchor = anchor.astype(self.values.dtype)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        least, most = (np.r_[np.cumsum(e[::-1])[::-1], 0] for e in (ends.min(axis=0), ends.max(axis=0)))
        total = np.zeros(len(rows), self.values.dtype)
        for k in range(0, len(order), STEP):
            read = order[k:k + STEP]
            total += anchor[read] @ self.values[np.ix_(read, rows)]
            rest = min(k + STEP, len(order))
            stay = keep(total + least[rest], total + most[rest])
            if not stay.all():
                rows, total = rows[stay], total[stay]
        return rows, total.astype(np.int64)


def _first(rows: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest scores; of equal ones the first rows, which have the smallest ids."""
    return np.lexsort((rows, -scores))[:count]


def _positives(block: Block, ids, labels, anchor, count: int) -> Iterator[tuple]:
    name, label, vector, _ = anchor

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= (np.partition(least, -count)[-count] if len(least) > count else least.min(initial=0))

    rows, scores = block.scores(vector, np.flatnonzero((labels == label) & (ids != name)), keep)
    for k in _first(rows, scores, count):
        yield ids[rows[k]], int(scores[k]), None


def _negatives(block: Block, ids, labels, anchor, count: int, low: int, high: int) -> Iterator[tuple]:
    _, label, vector, limits = anchor
    windows = [(-(-low * s // 100), high * s // 100, s) for s in set(limits)]
    windows = [w for w in windows if w[0] <= w[1]]
    if not windows:
        return
    floor, top = min(w[0] for w in windows), max(w[1] for w in windows)
    rows, scores = block.scores(vector, np.flatnonzero(labels != label), lambda least, most: (most >= floor) & (least <= top))
    for lowest, highest, limit in windows:
        inside = np.flatnonzero((scores >= lowest) & (scores <= highest))
        for k in inside[_first(rows[inside], scores[inside], count)]:
            yield ids[rows[k]], int(scores[k]), limit


def _scan(blocks: DataFrame, anchors: DataFrame, search, *options) -> DataFrame:
    """Every block of anchors against every block of rows: ``anchor, other, score, limit`` of what ``search`` finds.

    The blocks of rows are dealt over parts and every part gets its own copy of the anchors. The copies are
    shuffled, never broadcast: their files look small, but all copies together would have to fit the driver.
    """
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    spread = max(1, min(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count()))
    left = blocks.select("ids", "labels", "data", F.pmod(F.xxhash64("name"), F.lit(spread)).alias("part"))
    right = anchors.select(F.explode(F.lit(list(range(spread))).cast("array<bigint>")).alias("part"),
                           F.struct("ids", "labels", "limits", "data").alias("anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, held = np.array(row["ids"]), np.array(row["labels"]), row["anchors"]
                block = Block(row["data"], len(ids))
                vectors = np.frombuffer(held["data"], np.int64).reshape(-1, len(held["ids"])).T
                found = [(anchor[0], *hit) for anchor in zip(held["ids"], held["labels"], vectors, held["limits"])
                         for hit in search(block, ids, labels, anchor, *options)]
                if found:
                    a, other, score, limit = zip(*found)
                    like = batch.schema.field("ids").type.value_type
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a, like), pa.array(np.array(other), like), pa.array(score, pa.int64()), pa.array(limit, pa.int64())],
                        ["anchor", "other", "score", "limit"])

    return left.join(right.hint("merge"), "part").select("ids", "labels", "data", "anchors").mapInArrow(
        run, f"anchor {kind}, other {kind}, score bigint, limit bigint")


def _ranked(found: DataFrame, count: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest fitting rows of other labels.

    Scores are inner products of the components times ``scale``, rounded down
    to whole numbers. Larger scores come first, then smaller ids. A negative
    fits a positive when its score lies between ``low`` and ``high`` percent of
    the positive's. Columns: ``anchor``, ``positive``, ``rank`` (from 1),
    ``negative`` and the scores ``positive_score`` and ``negative_score``.

    ``is_anchor`` is a condition on the given columns. Rows with a null id,
    label or vector, or with a component that is null or not finite, take no
    part. Anchors without positives, and positives without fitting negatives,
    have no rows, nor has an empty table. Other columns are ignored. Ids must
    be unique. Vectors of different lengths, or too large for exact 64-bit
    scores, are an error.
    """
    infinite = F.lit(float("inf"))
    clean = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    rows = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & clean).select(
        F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    none = F.lit(None).cast("array<bigint>").alias("limits")

    def blocks(part: DataFrame) -> DataFrame:
        return stored(_blocks(part, scale).withColumn("name", F.monotonically_increasing_id()), "negatives")

    anchors = stored(rows.where("is_anchor"), "negatives")
    tasks = -(-anchors.count() // ROWS) or 1
    every = blocks(rows.select("id", "label", "vector", none))
    asked = blocks(anchors.select("id", "label", "vector", none).repartition(tasks))
    near = stored(_ranked(_scan(every, asked, _positives, positives), positives, "anchor")
                  .select("anchor", F.col("other").alias("positive"), F.col("score").alias("limit")), "negatives")
    limits = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("limit").alias("limits"))
    asked = blocks(anchors.join(limits, "id").select("id", "label", "vector", "limits").repartition(tasks))
    far = _ranked(_scan(every, asked, _negatives, negatives, low, high), negatives, "anchor", "limit")
    return near.join(far, ["anchor", "limit"]).select(
        "anchor", "positive", "rank", F.col("other").alias("negative"), F.col("limit").alias("positive_score"),
        F.col("score").alias("negative_score"))
