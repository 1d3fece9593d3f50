"""Documents that share most of their word n-grams, joined by vertical partitioning.

The hash values of the n-grams give them one global order, which is cut into
FRAGMENTS equal ranges. Every set of n-grams is cut at the same places, so two
sets overlap by the sum of what their parts overlap in each range; ranges are
counted on their own and added up per pair.

Few pairs are counted. A set with more n-grams of its own than the threshold
allows has no partner, which the first few ranges mostly show already. What
is left meets at its rarest n-grams. Where many sets meet, a few of them are
compared with all others first; whatever they tie together needs no further
comparison, so large groups of near copies cost about as much as their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import BROADCAST_BYTES, sent_if_small, stored

FRAGMENTS = 8
FIRST_LOOK = 2  # ranges that a set is judged by before all of it is read
HUBS = 2  # sets at an n-gram that are compared with all others there in the first round
GROWTH = 16  # how many times more of them, and of the pairs between two groups, each later round takes
BLOCK = 20_000  # sets at one n-gram that one task compares with the hubs
PAIR_BYTES = 2_000  # memory that a pair takes with the rarest n-grams of one set
MOST_SENT = 1_000_000  # n-grams found in over a millionth of all places are fewer than this
_ODD = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: str | None, words: int) -> np.ndarray:
    """Ascending distinct 64-bit hashes of the lower-cased word n-grams; fewer words make one n-gram."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    words = min(words, len(found))
    count = len(found) - words + 1
    out = np.full(count, words, np.uint64)
    for k in range(words):
        out = (out ^ hashes[k:k + count]) * _ODD
        out ^= out >> np.uint64(32)
    return np.unique(out.view(np.int64))


def _cuts(grams: np.ndarray) -> np.ndarray:
    """Where the ranges of the global order begin and end in ascending n-grams."""
    width = 2 ** 64 // FRAGMENTS
    return np.searchsorted(grams, [k * width - 2 ** 63 for k in range(1, FRAGMENTS)]).tolist()


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else [], pa.int64()))


def _named(docs: DataFrame, words: int) -> DataFrame:
    """``id``, size ``n`` and ``name`` (a hash) of each set, and its n-grams in the first few ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngrams(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_name(s) for s in sets], pa.int64()), _lists([s[:_cuts(s)[FIRST_LOOK - 1]] for s in sets])],
                ["id", "n", "name", "first"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, name bigint, first array<bigint>")


def _name(grams: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64))


def _parities(grams: np.ndarray) -> np.ndarray:
    """256 bits that tell whether an odd number of n-grams falls to each: every n-gram that two sets do not share changes one."""
    return np.packbits(np.bincount(grams & 255, minlength=256).astype(np.uint8) & 1).view(np.int64)


def _fragments(docs: DataFrame, words: int) -> DataFrame:
    """One row per set and range that holds some of it: ``name``, ``n``, ``fragment``, its ``grams`` there and ``parities``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, places, parts, parities = [], [], [], [], []
            for text in batch.column(0):
                grams = ngrams(text.as_py(), words)
                for k, part in enumerate(np.split(grams, _cuts(grams))):
                    if len(part):
                        parts.append(part)
                        places.append(k)
                names += [_name(grams)] * (len(parts) - len(names))
                sizes += [len(grams)] * (len(parts) - len(sizes))
                parities += [_parities(grams)] * (len(parts) - len(parities))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(places, pa.int32()), _lists(parts), _lists(parities)],
                                             ["name", "n", "fragment", "grams", "parities"])

    return docs.mapInArrow(run, "name bigint, n bigint, fragment int, grams array<bigint>, parities array<bigint>")


def _partnered(named: DataFrame, percent: int) -> DataFrame:
    """The different sets that can have a partner, by ``name``, each with the ``id`` of a document."""
    seen = named.select("name", F.explode("first").alias("gram")).groupBy("gram").agg(
        F.min("name").alias("name"), F.max("name").alias("other"))
    own = seen.where("name = other").groupBy("name").agg(F.count(F.lit(1)).alias("own"))
    sets = named.where("n > 0").groupBy("name").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    return (sets.join(own, "name", "left").where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n"))
            .select("name", "id"))


def _keys(parts: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of each set, one of which every partner shares.

    Columns: ``name``, ``n``, ``gram``, ``sets`` that hold it, its ``place`` in
    the set when rare n-grams come first, and the set's ``parities``.
    """
    grams = parts.select("name", "n", F.explode("grams").alias("gram"))
    counts = stored(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "overlap")
    total = parts.agg(F.sum(F.size("grams"))).first()[0] or 0
    hot = F.col("sets") * MOST_SENT > total
    marked = grams.join(F.broadcast(counts.where(hot)), "gram", "left")
    shared = marked.where("sets IS NOT NULL").select("name", "n", "gram", "sets").unionByName(
        marked.where("sets IS NULL").drop("sets").join(counts.where(~hot), "gram").select("name", "n", "gram", "sets"))
    listed = shared.groupBy("name").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("sets", "gram"))).alias("all"))
    own = F.col("n") - F.size("all")
    wanted = (F.floor((100 - percent) * F.col("n") / 100) + 1 - own).cast("int")
    parities = parts.groupBy("name").agg(F.first("parities").alias("parities"))
    return (listed.where(wanted > 0).join(parities, "name")
            .select("name", "n", "parities", own.alias("own"), F.posexplode(F.slice("all", F.lit(1), wanted)))
            .select("name", "n", "parities", "col.gram", "col.sets", (F.col("own") + F.col("pos")).alias("place")))


def _pairs(keys: DataFrame, groups: DataFrame | None, least: int, most: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets that meet at an n-gram and may overlap enough.

    ``a`` is one of the sets whose names give them a share between ``least`` and
    ``most`` there. Sets of one group are not paired again. ``met`` counts the
    n-grams at which a pair meets.
    """
    keys = _grouped(keys, groups, "name", "group")
    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    share = F.col("sets") * (F.col("name") / 2.0 ** 64 + 0.5)
    hubs = keys.where((share >= least) & (share < most)).select(
        "gram", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("name").alias("a"),
        F.col("n").alias("n_a"), F.col("place").alias("place_a"), F.col("group").alias("group_a"),
        F.col("parities").alias("parities_a"))
    others = keys.select("gram", F.pmod(F.hash("name"), blocks).alias("block"), F.col("name").alias("b"),
                         F.col("n").alias("n_b"), F.col("place").alias("place_b"), F.col("group").alias("group_b"), "parities")
    apart = sum((F.bit_count(F.col("parities")[k].bitwiseXOR(F.col("parities_a")[k])) for k in range(4)), F.lit(0))
    met = hubs.join(others, ["gram", "block"]).where(
        (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b"))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & _enough((F.col("n_a") + F.col("n_b") - apart) / 2, percent))
    # nothing before the first n-gram that both have is shared
    first = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"),
                                      F.min("place_a").alias("place_a"), F.min("place_b").alias("place_b"))
    rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return first.where(_enough(rest, percent)).select("a", "b", "n_a", "n_b", "met")


def _grouped(rows: DataFrame, groups: DataFrame | None, name: str, group: str) -> DataFrame:
    """Add the group of the set in column ``name``; a set without links is its own group."""
    if groups is None:
        return rows.withColumn(group, F.col(name))
    return rows.join(groups.toDF(name, group), name, "left").withColumn(group, F.coalesce(group, name))


def _enough(common, percent: int):
    return 100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)


def _rarest(keys: DataFrame) -> DataFrame:
    """The rarest n-grams of each set as an array, and the last of them in the order of rarity."""
    return keys.groupBy("name").agg(F.collect_list("gram").alias("rare"), F.max(F.struct("sets", "gram")).alias("last"))


def _hopeful(pairs: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """The pairs whose rarest n-grams do not differ too much already.

    Take the set whose rarest n-grams end first in the global order: those that
    the other set has too are among the other's rarest.
    """
    few = pairs.count() * PAIR_BYTES <= BROADCAST_BYTES
    one = (F.broadcast(pairs) if few else pairs).join(lists.toDF("a", "rare_a", "last_a"), "a")
    both = ((F.broadcast(one) if few else one).join(lists.toDF("b", "rare_b", "last_b"), "b")
            .withColumn("n", F.when(F.col("last_a") <= F.col("last_b"), F.col("n_a")).otherwise(F.col("n_b"))))
    missing = F.floor((100 - percent) * F.col("n") / 100) + 1 - F.size(F.array_intersect("rare_a", "rare_b"))
    return both.where(_enough(F.col("n") - missing, percent)).select("a", "b", "n_a", "n_b")


def _linked(pairs: DataFrame, lists: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs that overlap enough: overlaps are counted in each range and summed."""
    pairs = stored(_hopeful(pairs, lists, percent), "overlap")
    # a pair takes 8 bytes for each n-gram of one set, and as much as 20 of them for each range
    grams = pairs.agg(F.sum(F.col("n_a") + 20 * FRAGMENTS)).first()[0] or 0
    few = 8 * grams <= BROADCAST_BYTES
    one = (F.broadcast(pairs) if few else pairs).join(
        parts.select(F.col("name").alias("a"), "fragment", F.col("grams").alias("grams_a")), "a")
    both = (F.broadcast(one) if few else one).join(parts.select(F.col("name").alias("b"), "fragment", "grams"), ["b", "fragment"])
    partial = both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams")).alias("common"))
    return (partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
            .where(_enough(F.col("common"), percent)).select("a", "b"))


def overlap_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``id``, ``n`` (distinct n-grams) and ``component`` of every row.

    Two documents are linked when their common n-grams are at least ``percent``
    of all n-grams of either; the component is the smallest id reachable over
    links. A document of fewer words than an n-gram has is one n-gram. Null and
    blank texts have none and are linked with nothing. Documents with equal
    sets are one class, compared once. Rows with a null id are linked too, but
    give no component its id. Other columns are ignored; an empty table gives
    no rows. Sets are named by 64-bit hashes: among a billion different sets,
    the chance that any two share a name is 3 %.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    named = stored(_named(docs, words), "overlap")
    chosen = stored(_partnered(named, percent), "overlap")
    texts = docs.join(sent_if_small(chosen.select(F.col("id").alias("chosen")), 40),
                      F.col("id").eqNullSafe(F.col("chosen")), "left_semi").select("text")
    parts = stored(_fragments(texts, words).dropDuplicates(["name", "fragment"]), "overlap")
    keys = stored(_keys(parts, percent), "overlap")
    lists = stored(_rarest(keys), "overlap")
    largest = keys.agg(F.max("sets")).first()[0] or 0
    links, groups, least, most = [], None, 0, HUBS
    while least < largest:
        pairs = stored(_pairs(keys, groups, least, most, percent), "overlap")
        # one link between two groups makes all other pairs between them needless, so the likeliest are tried first
        order, take = ["b"], 1
        while not pairs.isEmpty():
            ranked = pairs.withColumn("turn", F.row_number().over(Window.partitionBy(*order).orderBy(F.desc("met"), "a", "b")))
            ranked = stored(ranked, "overlap")
            links.append(stored(_linked(ranked.where(F.col("turn") <= take), lists, parts, percent), "overlap"))
            groups = connected_components(reduce(DataFrame.union, links), "overlap")
            rest = ranked.where(F.col("turn") > take).select("a", "b", "n_a", "n_b", "met")
            rest = _grouped(_grouped(rest, groups, "a", "group_a"), groups, "b", "group_b")
            pairs = stored(rest.where("group_a != group_b"), "overlap")
            order, take = ["group_a", "group_b"], take * GROWTH
        least, most = most, most * GROWTH
    return _components(named, groups)


def _components(named: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Each document with the smallest id of its group of sets."""
    sets = named.where("n > 0").groupBy("name").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    if groups is None:
        sets = sets.where("copies > 1").select(F.col("name").alias("of"), F.col("id").alias("component"))
    else:
        grouped = sets.join(groups.toDF("name", "group"), "name", "left").withColumn("linked", F.col("group").isNotNull())
        least = grouped.where("linked").select("group", "id").unionByName(
            sets.join(groups.select(F.col("component").alias("name")).distinct(), "name").select(F.col("name").alias("group"), "id"))
        least = least.groupBy("group").agg(F.min("id").alias("least"))
        sets = (grouped.withColumn("group", F.coalesce("group", "name")).join(least, "group", "left")
                .where("copies > 1 OR least IS NOT NULL")
                .select(F.col("name").alias("of"), F.coalesce("least", "id").alias("component")))
    return (named.join(sets, (F.col("name") == F.col("of")) & (F.col("n") > 0), "left")
            .select("id", "n", F.coalesce("component", "id").alias("component")))
