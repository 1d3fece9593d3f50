"""Phrases whose words occur together more often than their parts suggest.

Words are ranked by frequency, and a pair of ranks is an address in a large
square. The square is cut into tiles: where a tile is full of pairs, they are
counted at their addresses in a dense array; pairs in sparse tiles are sorted
and counted in runs. Frequent pairs are ranked in turn and paired with the
word that follows them, which gives phrases of three words, and so on.
Tasks only send sums per pair, so frequent words cost no more than rare ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

RANKED = 1 << 18  # words, and phrases of each length, that get a rank; all others are named by a hash
TILE = 256  # ranks along the side of a tile
HELD = 1 << 20  # pairs that a task counts at a time
TEXTS = 1000  # texts whose pairs are listed at a time
KEPT_WORDS = 1 << 18  # different words that a task counts before it sends their sums
BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
_HASHED = 1 << 62  # hashed names lie above all ranks and all pairs of ranks


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a BREAK wherever a piece of it ends."""
    return (text or "").encode().lower().translate(_BREAKS).replace(BREAK, b" . ").split()


def _word_name(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang)) >> 2 | _HASHED


def pair_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number per pair: exact for two ranks, otherwise a hash."""
    a, b = first.astype(np.uint64), second.astype(np.uint64)
    mixed = (a ^ a >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + b * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    hashed = (mixed >> np.uint64(2) | np.uint64(_HASHED)).view(np.int64)
    return np.where((first <= RANKED) & (second <= RANKED), first << 31 | second, hashed)


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs with their counts: full tiles by address, all else in sorted runs."""
    ranked = (first <= RANKED) & (second <= RANKED)
    a, b = first[ranked], second[ranked]
    side = RANKED // TILE + 1
    tile = a // TILE * side + b // TILE
    full = np.bincount(tile, minlength=side * side) >= TILE * TILE // 4
    place = np.cumsum(full) - 1
    dense = full[tile]
    address = (place[tile[dense]] * TILE + a[dense] % TILE) * TILE + b[dense] % TILE
    counts = np.bincount(address)
    found = np.flatnonzero(counts)
    at = np.flatnonzero(full)[found // (TILE * TILE)]
    out = [(at // side * TILE + found // TILE % TILE, at % side * TILE + found % TILE, counts[found])]
    runs, sizes = np.unique(a[~dense] << 31 | b[~dense], return_counts=True)
    out.append((runs >> 31, runs & (1 << 31) - 1, sizes))
    if not ranked.all():
        a, b = first[~ranked], second[~ranked]
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        out.append((a[starts], b[starts], np.diff(np.r_[starts, len(a)])))
    return tuple(np.concatenate(c) for c in zip(*out))


class _Ranks:
    """Finds the rank of a pair; ``whole`` says that every frequent pair has one."""

    def __init__(self, first: np.ndarray, second: np.ndarray, whole: bool):
        names = pair_names(first, second)
        order = np.argsort(names)
        self.names, self.ranks, self.whole = names[order], order + 1, whole

    def find(self, first: np.ndarray, second: np.ndarray, frequent: bool = False) -> np.ndarray:
        """The pairs' ranks; the name of a pair that may be frequent without a rank, and 0 for others."""
        out = np.zeros(len(first), np.int64)
        valid = np.flatnonzero((first != 0) & (second != 0))
        if len(valid) and len(self.names):
            names = pair_names(first[valid], second[valid])
            at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
            out[valid] = np.where(self.names[at] == names, self.ranks[at], 0 if self.whole and not frequent else names)
        return out


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in each ``lang``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in chain(batches, [None]):
            if batch is not None:
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    counts.setdefault(lang, Counter()).update(words_and_breaks(text.as_py()))
            if batch is None or sum(map(len, counts.values())) > KEPT_WORDS:
                rows = [(lang, w.decode(), n) for lang, c in counts.items() for w, n in c.items() if w != BREAK]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in
                                                  enumerate((pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])
                counts = {}

    return docs.mapInArrow(run, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _numbered(docs: DataFrame, ranks: dict[str, dict[bytes, int]], whole: bool) -> DataFrame:
    """Each text as its words' ranks, ``ids``; 0 stands for a break or a rare word."""
    known = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Names(dict):
            def __init__(self, lang: str):
                super().__init__(known.value.get(lang, {}))
                self.lang = lang

            def __missing__(self, word: bytes) -> int:
                return 0 if whole or word == BREAK else _word_name(self.lang, word)

        names: dict[str, Names] = {}
        for batch in batches:
            parts = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words_and_breaks(text.as_py()) + [BREAK]
                get = (names.get(lang) or names.setdefault(lang, Names(lang))).__getitem__
                ids = np.fromiter(map(get, found), np.int64, len(found))
                parts.append(ids[(ids != 0) | np.r_[False, ids[:-1] != 0]])  # one 0 in a row is enough
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.concatenate(parts) if parts else [], pa.int64()))], ["ids"])

    return docs.mapInArrow(run, "ids array<bigint>")


def _pair_counts(texts: DataFrame, levels: list[_Ranks]) -> DataFrame:
    """How often each frequent phrase of ``len(levels) + 1`` words, ``first``, has each word, ``second``, behind it."""
    known = texts.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        slices = (batch.slice(k, TEXTS) for batch in batches for k in range(0, len(batch), TEXTS))
        for batch in chain(slices, [None]):
            if batch is not None:
                words = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                phrases = words
                for k, ranks in enumerate(known.value, 1):
                    phrases = ranks.find(phrases[:len(words) - k], words[k:])
                after = words[len(known.value) + 1:]
                phrases = phrases[:len(after)]
                both = (phrases != 0) & (after != 0)
                held.append((phrases[both], after[both]))
                size += len(held[-1][0])
            if size and (batch is None or size >= HELD):
                counted = count_pairs(*[np.concatenate(c) for c in zip(*held)])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in counted], ["first", "second", "n"])
                held, size = [], 0

    counts = texts.mapInArrow(run, "first bigint, second bigint, n bigint")
    return counts.groupBy("first", "second").agg(F.sum("n").alias("n"))


def _phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases found ``least`` times (``lang``, ``phrase``, ``size``, ``n``) and the number of words per ``lang``."""
    spark = docs.sparkSession
    counts = stored(_word_counts(docs), "collocations")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counts.where(F.col("n") >= least)
    top = words.orderBy(F.desc("n"), "lang", "word").limit(RANKED).select("lang", "word").toPandas()
    whole = len(top) < RANKED
    ranks: dict[str, dict[bytes, int]] = {}
    for rank, (lang, word) in enumerate(zip(top["lang"], top["word"]), 1):
        ranks.setdefault(lang, {})[word.encode()] = rank

    @F.udf("bigint")
    def word_id(lang, word):
        return known.value.get(lang, {}).get(word.encode()) or _word_name(lang, word.encode())

    known = spark.sparkContext.broadcast(ranks)
    words = stored(words.select("lang", F.col("word").alias("phrase"), "n", word_id("lang", "word").alias("id")), "collocations")
    texts = stored(_numbered(docs, ranks, whole), "collocations")

    def pair_id(ranks: _Ranks):
        known = spark.sparkContext.broadcast(ranks)

        @F.pandas_udf("bigint")
        def find(first: pd.Series, second: pd.Series) -> pd.Series:
            return pd.Series(known.value.find(first.to_numpy(), second.to_numpy(), frequent=True))

        return find

    found, levels, units = [words.withColumn("size", F.lit(1))], [], words
    for size in range(2, longest + 1):
        pairs = stored(_pair_counts(texts, levels).where(F.col("n") >= least), "collocations")
        top = pairs.orderBy(F.desc("n"), "first", "second").limit(RANKED).select("first", "second").toPandas()
        if not len(top):
            break
        levels.append(_Ranks(top["first"].to_numpy(), top["second"].to_numpy(), len(top) < RANKED))
        units = stored(pairs.join(units.select(F.col("id").alias("first"), "lang", "phrase"), "first")
                       .join(words.select(F.col("id").alias("second"), F.col("phrase").alias("word")), "second")
                       .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n",
                               pair_id(levels[-1])("first", "second").alias("id")), "collocations")
        found.append(units.withColumn("size", F.lit(size)))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.drop("id"), totals


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much their words belong together.

    A phrase has 2 to ``longest`` words without a break (``.,;:!?`` or a line
    end) between them and occurs ``least`` times or more. Cut in two after some
    word, its score is 1,000 x its count x all words / (count of the first part
    x count of the rest), rounded down; the cut with the lowest score counts,
    the earliest of equal ones. A phrase that only occurs inside a longer one
    is left out. Columns: ``lang``, ``rank``, ``phrase``, counts ``a``, ``l``,
    ``r`` and ``n`` (of the phrase, its parts and all words) and ``score``.

    Null languages are ``und``; null texts are empty. Repeated rows count each
    time. Other columns are ignored; an empty table gives no rows. Counts are
    sums over all texts. Phrases beyond the RANKED most frequent ones of their
    length are told apart by 62-bit hashes.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    every, totals = _phrases(docs, longest, least)
    every = stored(every, "collocations")
    long = every.where("size > 1").withColumn("words", F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda first: _part(first, k))))
    hidden = (long.where("size > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    open_ = long.join(hidden, ["lang", "phrase"], "left").where("inside IS NULL OR inside < n")
    cuts = open_.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"),
                        _part(1, F.col("k")).alias("head"), _part(F.col("k") + 1, F.col("size")).alias("tail"))
    counts = every.select("lang", "phrase", "n")
    cuts = (cuts.join(counts.toDF("lang", "head", "l"), ["lang", "head"]).join(counts.toDF("lang", "tail", "r"), ["lang", "tail"])
            .join(totals.withColumnRenamed("total", "n"), "lang"))
    wide = {c: f"CAST({c} AS DECIMAL(19, 0))" for c in "anlr"}
    score = F.expr(f"(1000 * ({wide['a']} * {wide['n']})) DIV ({wide['l']} * {wide['r']})")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
