"""Near-duplicate documents by SimHash fingerprints that meet at anchor points.

A fingerprint has one bit per hash bit, set where over half of a document's
word shingles have it set. Two fingerprints within four bits share a half
(32 bits) in which they differ by two bits at most. The code words of a
perfect covering code over 31 bits of that half are the anchors: every point
lies within one bit of exactly one. A point between the two is within one
bit of each, so both lie within the covering radius plus half the half's
threshold of that point's anchor. Each fingerprint is therefore copied to the
16 anchors within two bits and compared only with what meets it there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components, without_loops
from starmart.llm.tables import stored

SEED = 42
MAX_BITS = 4
BUCKET = 20_000  # fingerprints at one anchor that one task compares; more are split into pairs of blocks
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased word shingles (repeats included); 0 for a text without words."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    digest = xxhash.xxh64_intdigest
    if len(gaps) < shingle:
        return digest(joined, SEED)
    starts = [0, *(gaps[: len(gaps) - shingle + 1] + 1).tolist()]
    ends = [*gaps[shingle - 1:].tolist(), len(joined)]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    out = 0
    for k in range(8):
        ones = np.bincount(columns[:, k], minlength=256) @ _BITS_OF_BYTE
        out |= int(((2 * ones > len(hashes)) << np.arange(8)).sum()) << (8 * k)
    return out


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and signed 64-bit ``print`` of every row."""

    @F.pandas_udf("bigint")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(key).alias("id"), prints(F.col(text)).alias("print"))


def anchors(half: Column) -> Column:
    """Anchors within two bits of a 31-bit value: code words of the perfect single-error code."""
    fault = sum((F.bit_count(half.bitwiseAND(sum(1 << (p - 1) for p in range(1, 32) if p >> b & 1))) % 2 * (1 << b)
                 for b in range(5)), F.lit(0)).cast("int")
    masks = F.array(*[F.lit(m).cast("bigint") for m in (0, *(1 << b for b in range(31)))])
    pairs = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda p: p < p.bitwiseXOR(fault))
    return F.when(fault == 0, F.array(half)).otherwise(
        F.transform(pairs, lambda p: half.bitwiseXOR(F.get(masks, p)).bitwiseXOR(F.get(masks, p.bitwiseXOR(fault)))))


def _trees(prints: np.ndarray, ids: np.ndarray, bits: int, out: list) -> None:
    """Links that span each group of prints within ``bits`` of one another, one fewer than its members."""
    rest = np.arange(len(prints))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= bits
            if near.any():
                found = rest[near]
                out.append((np.full(len(found), ids[at]), ids[found]))
                reached.extend(found.tolist())
                rest = rest[~near]


def _link_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each bucket of rows that arrive sorted by bucket."""
    held = None
    for batch in chain((b for b in batches if len(b)), [None]):
        if batch is None:
            done, held = held, None
        else:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            bucket = held["bucket"].to_numpy()
            end = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
            done, held = held.iloc[:end], held.iloc[end:]
        if done is None or not len(done):
            continue
        bucket, ids = done["bucket"].to_numpy(), done["id"].to_numpy()
        prints = done["print"].to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
        starts, sizes = edges[:-1], np.diff(edges)
        twos = starts[sizes == 2]
        close = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= MAX_BITS]
        out = [(ids[close], ids[close + 1])]
        for a, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            _trees(prints[a:a + n], ids[a:a + n], MAX_BITS, out)
        yield pd.DataFrame({"a": np.concatenate([x for x, _ in out]), "b": np.concatenate([y for _, y in out])})


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ids that connect all ``print`` values within MAX_BITS of one another.

    ``prints`` has one row per distinct print with its smallest id. The pairs
    span each group of close prints instead of listing all its pairs.
    """
    low = F.col("print").bitwiseAND((1 << 31) - 1)
    high = F.shiftrightunsigned("print", 32).bitwiseAND((1 << 31) - 1)
    spread = prints.select("id", "print", F.explode(F.concat(
        anchors(low), F.transform(anchors(high), lambda x: x + F.lit(1 << 31)))).alias("anchor"))
    met = (spread.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).where("n > 1")
           .withColumn("blocks", F.ceil(F.col("n") / BUCKET).cast("int"))
           .withColumn("block", F.pmod(F.hash("print"), "blocks")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other), F.greatest("block", other)))
    buckets = (met.select("id", "print", "anchor", F.explode(pairs).alias("pair"))
               .select("id", "print", F.xxhash64("anchor", "pair").alias("bucket")))
    kind = prints.schema["id"].dataType.simpleString()
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(_link_buckets, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``print`` (hexadecimal) and ``component`` of every row.

    Documents are linked when their fingerprints differ by MAX_BITS or fewer;
    the component is the smallest id reachable over such links. Null, empty
    and blank texts have fingerprint zero and are linked like any other. Rows
    that repeat an id count as one document; equal texts always share a
    component. Other columns are ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle, key, text), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")), "simhash")
    found = stored(links(distinct), "simhash")  # close prints meet at several anchors, so many links close loops
    parts = connected_components(without_loops(found), "simhash")
    named = distinct.join(parts, distinct["id"] == parts["node"], "left").select(
        F.col("print").alias("of"), F.coalesce("component", "id").alias("component"))
    return prints.join(named, F.col("print") == F.col("of")).select(
        "id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("print"), "component")
