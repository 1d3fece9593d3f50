"""Removal of long byte strings that occur more than once in a corpus.

Texts are compared as suffixes from sampled positions. Of every LENGTH-byte
string one position is sampled by its content alone (the smallest hash of the
SHORT-byte strings in it), so equal strings have it at the same place.
Sampled positions are first ranked by their next SHORT bytes; those with a
rank of their own are done. The others are ranked again by all the bytes that
a LENGTH-byte string through them can reach. Where that rank is shared too,
everything around the position repeats. Only at the ends of repeated
stretches are the strings in between compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tables import sent_if_small, stored

LENGTH = 200
SHORT = 100
REACH = LENGTH - SHORT  # bytes before and after the SHORT ones that a string through a position can hold
GATHERED = 20_000  # surroundings of one SHORT string that a task compares in memory; more are compared by shuffle
_CHUNK = 1 << 20  # bytes of a text that are hashed at a time
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _list_of(**fields: T.DataType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, t) for n, t in fields.items()]))


_LONGS = T.ArrayType(T.LongType())


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, np.uint64))])


_UP = _powers(_BASE, _CHUNK + 4 * LENGTH)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 4 * LENGTH)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _UP[:len(data)])])


def _hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    h = (sums[end] - sums[begin]) * _DOWN[begin]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``width`` values, by windows of doubling size."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def sampled(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions of a text, with the hashes of their SHORT bytes and of their surroundings."""
    data, found = np.frombuffer(text, np.uint8), []
    n, width = len(data), REACH + 1
    for core in range(0, n if n >= LENGTH else 0, _CHUNK):
        begin, end = max(0, core - LENGTH), min(n, core + _CHUNK + 2 * LENGTH)
        if end - begin < LENGTH:
            continue
        sums = _sums(data[begin:end])
        places = np.arange(end - begin - SHORT + 1)
        short = _hash(sums, places, places + SHORT)
        edge = np.zeros(width - 1, np.uint64)
        least = np.concatenate([edge, _sliding(short, width, np.minimum), edge])
        at = np.flatnonzero(_sliding(least, width, np.maximum) == short)
        at = at[(at + begin >= core) & (at + begin < core + _CHUNK)]
        left, right = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, end - begin)
        around = _hash(sums, left, right) + (at - left).astype(np.uint64) * np.uint64(0x94D049BB133111EB)
        found.append((at + begin, short[at], around))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


@F.pandas_udf(_LONGS)
def _short_ranks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([sampled(t.encode())[1].view(np.int64) for t in texts], dtype=object)


@F.pandas_udf(T.StructType([T.StructField(n, _LONGS) for n in ("at", "short", "around")]))
def _places(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        found = [sampled(t.encode()) for t in texts]
        yield pd.DataFrame({"at": [a for a, _, _ in found], "short": [s.view(np.int64) for _, s, _ in found],
                            "around": [x.view(np.int64) for _, _, x in found]})


def _strings(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All LENGTH-byte strings in the surroundings: row number, place relative to the position, and hash."""
    number, place, hashes = [], [], []
    step = _CHUNK // (2 * LENGTH)
    for k in range(0, len(rows), step):
        part = rows.iloc[k:k + step]
        sizes = part["bytes"].str.len().to_numpy()
        begins = np.cumsum(sizes) - sizes
        sums = _sums(np.frombuffer(b"".join(part["bytes"]), np.uint8))
        counts = np.maximum(sizes - LENGTH + 1, 0)
        of = np.repeat(np.arange(len(part)), counts)
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        start = begins[of] + inner
        number.append(of + k)
        place.append(inner - part["before"].to_numpy()[of])
        hashes.append(_hash(sums, start, start + LENGTH))
    return np.concatenate(number), np.concatenate(place), np.concatenate(hashes)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches around positions that arrive sorted by ``short``."""
    held = None
    for batch in chain((b for b in batches if len(b)), [None]):
        if batch is None:
            done, held = held, None
        else:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            group = held["short"].to_numpy()
            end = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
            done, held = held.iloc[:end], held.iloc[end:]
        if done is None or not len(done):
            continue
        number, place, hashes = _strings(done)
        group = done["short"].to_numpy().view(np.uint64)
        key = hashes ^ (group[number] + place.astype(np.uint64)) * np.uint64(_BASE)
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        twice = count[which] > 1
        found = pd.DataFrame({"row": number[twice], "place": place[twice]}).groupby("row")["place"].agg(["min", "max"])
        rows = done.iloc[found.index]
        yield pd.DataFrame({"id": rows["id"].to_numpy(), "text_hash": rows["text_hash"].to_numpy(),
                            "begin": rows["at"].to_numpy() + found["min"].to_numpy(),
                            "end": rows["at"].to_numpy() + found["max"].to_numpy() + LENGTH})


@F.pandas_udf(_list_of(place=T.LongType(), string=T.LongType()))
def _all_strings(data: pd.Series, before: pd.Series) -> pd.Series:
    number, place, hashes = _strings(pd.DataFrame({"bytes": data, "before": before}))
    pairs = [[] for _ in range(len(data))]
    for k, p, h in zip(number.tolist(), place.tolist(), hashes.view(np.int64).tolist()):
        pairs[k].append({"place": p, "string": h})
    return pd.Series(pairs, dtype=object)


@F.pandas_udf(_list_of(begin=T.LongType(), end=T.LongType()))
def _merged(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Overlapping and touching stretches as one."""
    for lists in batches:
        out = []
        for spans in lists:
            merged: list[dict] = []
            for begin, end in sorted((s["begin"], s["end"]) for s in spans):
                if merged and begin <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"begin": begin, "end": end})
            out.append(merged)
        yield pd.Series(out, dtype=object)


def repeated_spans(docs: DataFrame, gathered: int = GATHERED) -> DataFrame:
    """Repeated stretches of texts with columns ``id`` (never null), ``text_hash`` and ``text``: ``spans`` by id and hash."""
    texts = docs.where(F.octet_length("text") >= LENGTH)
    again = stored(texts.select(F.explode(_short_ranks("text")).alias("short")).groupBy("short")
                   .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("short"), "repeats")
    places = (texts.select("id", "text_hash", _places("text").alias("p"))
              .select("id", "text_hash", F.explode(F.arrays_zip("p.at", "p.short", "p.around")).alias("p"))
              .select("id", "text_hash", "p.at", "p.short", "p.around"))
    places = stored(places.join(sent_if_small(again, 24), "short"), "repeats")
    # one row per different surrounding, however often it occurs
    kinds = stored(places.groupBy("short", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "text_hash", "at")).alias("first")), "repeats")
    torn = kinds.groupBy("short").agg(F.min("n").alias("least"), F.count(F.lit(1)).alias("kinds")).where("least = 1")
    inside = (places.join(kinds.where("n > 1").select("short", "around"), ["short", "around"])
              .select("id", "text_hash", (F.col("at") - REACH).alias("begin"), (F.col("at") + LENGTH).alias("end")))
    spans = inside.unionByName(_ends(texts, kinds.join(torn, "short").select("first.*", "short", "kinds"), gathered))
    return stored(spans.groupBy("id", "text_hash").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
                  .select("id", "text_hash", _merged("spans").alias("spans")), "repeats")


def _ends(texts: DataFrame, ranked: DataFrame, gathered: int) -> DataFrame:
    """Repeated stretches around one position for each different surrounding of a repeated SHORT string."""
    wanted = stored(ranked.groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("at", "short", "kinds")).alias("places")), "repeats")
    data = F.encode("text", "UTF-8")
    before = F.least(F.col("p.at"), F.lit(REACH)).cast("int")
    around = stored(
        texts.join(sent_if_small(wanted, 200), ["id", "text_hash"])
        .select("id", "text_hash", data.alias("data"), F.explode("places").alias("p"))
        .select("id", "text_hash", "p.at", "p.short", "p.kinds", before.alias("before"),
                F.substring("data", (F.col("p.at") - before + 1).cast("int"), before + LENGTH).alias("bytes")), "repeats")
    kind = texts.schema["id"].dataType.simpleString()
    few = (around.where(F.col("kinds") <= gathered).repartition("short").sortWithinPartitions("short")
           .mapInPandas(_compare, f"id {kind}, text_hash bigint, begin bigint, end bigint"))
    strings = (around.where(F.col("kinds") > gathered)
               .select("id", "text_hash", "at", "short", F.explode(_all_strings("bytes", "before")).alias("s"))
               .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("short", "s.place", "s.string"))).where("n > 1")
               .groupBy("id", "text_hash", "at", "short").agg(F.min("s.place").alias("low"), F.max("s.place").alias("high"))
               .select("id", "text_hash", (F.col("at") + F.col("low")).alias("begin"),
                       (F.col("at") + F.col("high") + LENGTH).alias("end")))
    return few.unionByName(strings)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", gathered: int = GATHERED) -> DataFrame:
    """``id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of every row.

    A byte goes if a LENGTH-byte string over it starts anywhere else too, in
    another row or in the same one. All copies go, the first as well. Null
    texts are empty; texts under LENGTH bytes lose nothing. Every row counts,
    repeated ids too. Other columns are ignored; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # ids are compared by hash, which a null has too
    docs = docs.select(F.col(key).alias("id"), F.xxhash64(key).alias("id_hash"), body.alias("text"),
                       F.xxhash64(body).alias("text_hash"))
    spans = repeated_spans(docs.select(F.col("id_hash").alias("id"), "text_hash", "text"), gathered)
    found = docs.join(
        sent_if_small(spans.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "spans"), 120),
        (F.col("id_hash") == F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    size = F.octet_length("text")
    clipped = F.transform(F.coalesce("spans", F.array().cast("array<struct<begin: bigint, end: bigint>>")),
                          lambda s: F.struct(F.greatest(s["begin"], F.lit(0)).cast("int").alias("begin"),
                                             F.least(s["end"], F.col("n_bytes")).cast("int").alias("end")))
    cut = found.select("id", size.cast("bigint").alias("n_bytes"), F.encode("text", "UTF-8").alias("data"), "spans")
    cut = cut.withColumn("spans", clipped)
    stretches = F.transform("spans", lambda s, k: F.struct(
        F.coalesce(F.get("spans", k - 1)["end"], F.lit(0)).alias("from"), s["begin"].alias("to")))
    last = F.coalesce(F.get("spans", F.size("spans") - 1)["end"], F.lit(0))
    head = F.aggregate(stretches, F.lit(b""), lambda kept, s: F.concat(
        kept, F.substring(F.col("data"), s["from"] + 1, s["to"] - s["from"])))
    return cut.select("id", "n_bytes", "spans", F.concat(
        head, F.substring(F.col("data"), last + 1, F.col("n_bytes").cast("int"))).alias("kept"))
