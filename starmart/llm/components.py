"""Connected components of a link table by alternating star contractions.

Each round points every node at the smallest neighbour it knows, first from
the larger side and then from the smaller; the links shrink to one star per
component. All rounds are joins and aggregates, so links never leave Spark.
Many links are dealt out to all tasks; dealing out a few would take longer
than the round itself. Where many links only close loops, ``without_loops``
drops them before the first round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored

FEW = 100_000  # links that one task handles without a shuffle
HELD = 500_000  # links that a task turns into stars at a time


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Components of the links in the first two columns (one comparable type).

    Returns ``node`` and ``component``, the smallest node reachable from it.
    Nodes that are their own component do not appear; nulls and self-links are ignored.
    """
    a, b = links.columns[:2]
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))), job)
    before = None
    while (now := _signature(links)) != before:
        before = now
        if now[0] <= FEW:
            links = links.coalesce(1)
        links = stored(_small_star(_large_star(links)), job)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def without_loops(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: a task links each node of a group that it finds to the smallest.

    ``links`` is a stored table of two columns of one simple type; nulls are ignored.
    """
    a, b = links.columns[:2]
    tasks = -(-links.count() // HELD)
    links = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    return links.coalesce(max(tasks, 1)).mapInPandas(_star_batches, links.schema)


def _star_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= HELD:
            yield _star_links(pd.concat(held))
            held, rows = [], 0
    if rows:
        yield _star_links(pd.concat(held))


def _star_links(links: pd.DataFrame) -> pd.DataFrame:
    """One link from every other node of each group to the smallest of them."""
    codes, nodes = pd.factorize(pd.concat([links["u"], links["v"]], ignore_index=True), sort=True)
    u, v = codes[:len(links)], codes[len(links):]
    first = np.arange(len(nodes))
    while len(u):
        np.minimum.at(first, np.maximum(u, v), np.minimum(u, v))
        while (first[first] != first).any():
            first = first[first]
        u, v = first[u], first[v]
        u, v = u[u != v], v[u != v]
    ends = np.flatnonzero(first != np.arange(len(nodes)))
    return pd.DataFrame({"u": nodes[ends], "v": nodes[first[ends]]})


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u != v").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    ends = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
    return links.join(least, "u").select(F.inline(ends)).where("u != v").distinct()
