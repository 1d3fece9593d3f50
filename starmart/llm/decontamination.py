"""Benchmark decontamination by winnowed word fingerprints.

From every stretch of WINDOW words, texts and benchmark items keep the
smallest hash of its GRAM-word runs. A shared stretch keeps the same one on
both sides, so joining the kept hashes finds every shared stretch. Hits are
then extended word by word and count only if WINDOW words in a row are equal.
Items shorter than a window are looked up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import lower_ascii, sent_if_small, stored

WINDOW = 10
GRAM = 5
_REACH = WINDOW - GRAM  # words to each side of a run that a window with it can hold
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _NOT_WORD), "")


def _runs(hashes: Column, size: int) -> Column:
    """One hash per run of ``size`` words."""
    return F.when(F.size(hashes) < size, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)])))


def _kept(runs: Column) -> Column:
    """The smallest hash of each window."""
    n = WINDOW - GRAM + 1
    return F.when(F.size(runs) < n, F.array().cast("array<bigint>")).otherwise(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(runs) - n), lambda i: F.array_min(F.slice(runs, i + 1, n)))))


def _around(words: Column, at: Column) -> Column:
    """The words that windows with the run at ``at`` can hold; null beyond the text."""
    return F.transform(F.sequence(at - _REACH, at + (WINDOW - 1)), lambda i: F.when(i >= 0, F.get(words, i)))


def _hashed(df: DataFrame) -> DataFrame:
    hashed = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("runs", _runs(F.col("hashes"), GRAM))


def _equal_words(step: int) -> Column:
    """Equal words next to the run, in one direction, up to the first difference."""
    at = range(_REACH - 1, -1, -1) if step < 0 else range(_REACH + GRAM, 2 * _REACH + GRAM)
    total, so_far = F.lit(0), F.lit(True)
    for k in at:
        so_far = so_far & F.coalesce(F.get("around", F.lit(k)) == F.get("item_around", F.lit(k)), F.lit(False))
        total = total + so_far.cast("int")
    return total


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per id: ``n_words``, ``n_hit`` words inside shared windows, and ``items``, the sorted ids of their items.

    A window is WINDOW words in a row of an item, or a whole shorter item.
    Null texts have no words and items without words or id match nothing. Rows
    that share an id (null included) count as one document: sums and the union
    of items. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(key).alias("id"), plain_words(F.col(text)).alias("words"))
    items = stored(benchmark.where(F.col(item_key).isNotNull())
                   .select(F.col(item_key).cast("string").alias("item"), plain_words(F.col(item_text)).alias("words"))
                   .where(F.size("words") > 0), "benchmark")
    hits = _long_hits(docs, items.where(F.size("words") >= WINDOW))
    for size in sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()):
        hits = hits.unionByName(_short_hits(docs, items.where(F.size("words") == size), size))
    hits = stored(hits, "benchmark")
    covered = (hits.select("id", "row", F.explode(F.sequence("start", F.col("end") - 1)).alias("at")).distinct()
               .groupBy("id").agg(F.count(F.lit(1)).alias("n_hit")))
    found = (hits.select("id", F.explode("items").alias("item")).distinct()
             .groupBy("id").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return _totals(docs, covered, found)


def _totals(docs: DataFrame, covered: DataFrame, found: DataFrame) -> DataFrame:
    """Word counts of all ids with what was found in them."""
    parts = (docs.select("id", F.size("words").cast("bigint").alias("n_words"))
             .unionByName(covered, allowMissingColumns=True).unionByName(found, allowMissingColumns=True))
    return parts.groupBy("id").agg(
        F.sum("n_words").alias("n_words"), F.coalesce(F.max("n_hit"), F.lit(0)).alias("n_hit"),
        F.coalesce(F.max("items"), F.array().cast("array<string>")).alias("items"))


def _long_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Shared windows of WINDOW words: ``id``, ``row``, first and behind-last word, and items."""
    known = _hashed(items)
    places = F.filter(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))),
                      lambda p: F.array_contains("kept", p["run"]))
    known = stored(
        known.withColumn("kept", _kept(F.col("runs"))).select("item", "words", F.explode(places).alias("p"))
        .select("item", F.col("p.run").alias("run"), _around(F.col("words"), F.col("p.at")).alias("item_around"))
        .groupBy("run", "item_around").agg(F.collect_set("item").alias("items")), "benchmark")
    runs = stored(known.select("run").distinct(), "benchmark")
    hashed = _hashed(docs)
    shared = (hashed.select("id", F.explode(_kept(F.col("runs"))).alias("run"))
              .join(sent_if_small(runs, 40), "run").groupBy("id").agg(F.collect_set("run").alias("shared")))
    shared = stored(shared, "benchmark")
    places = F.filter(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))),
                      lambda p: F.array_contains("shared", p["run"]))
    shared = shared.withColumnRenamed("id", "_id")
    near = (_hashed(docs.join(sent_if_small(shared, 200), F.col("id").eqNullSafe(F.col("_id"))))
            .select("id", F.xxhash64("words").alias("row"), "words", F.explode(places).alias("p"))
            .select("id", "row", F.col("p.run").alias("run"), F.col("p.at").alias("at"),
                    _around(F.col("words"), F.col("p.at")).alias("around")))
    same = F.slice("around", _REACH + 1, GRAM) == F.slice("item_around", _REACH + 1, GRAM)
    return (near.join(sent_if_small(known, 1000), "run").where(same)
            .select("id", "row", "items", (F.col("at") - _equal_words(-1)).alias("start"),
                    (F.col("at") + GRAM + _equal_words(1)).alias("end"))
            .where(F.col("end") - F.col("start") >= WINDOW))


def _short_hits(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Whole items of ``size`` words wherever they occur."""
    known = stored(items.groupBy(F.col("words").alias("item_words")).agg(F.collect_set("item").alias("items"))
                   .withColumn("run", _runs(F.transform("item_words", lambda w: F.xxhash64(w)), size)[0]), "benchmark")
    runs = _runs(F.col("hashes"), size)
    places = (docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
              .select("id", F.xxhash64("words").alias("row"), "words", F.posexplode(runs).alias("start", "run")))
    return (places.join(sent_if_small(known, 1000), "run")
            .where(F.slice("words", F.col("start") + 1, size) == F.col("item_words"))
            .select("id", "row", "items", "start", (F.col("start") + size).alias("end")))
