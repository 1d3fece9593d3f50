"""Line deduplication: lines that equal an earlier line but for a few edits.

If two lines differ by at most EDITS edits, at least one of EDITS + 1 equal
segments of the shorter one occurs unchanged in the longer one, close to its
own place. Every line is therefore indexed under its segments and under the
few substrings that could match a segment of a line as long or slightly
shorter. Lines that meet under a key and have similar letter counts are
compared by edit distance over a band of diagonals kept as bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import sent_if_small, stored

EDITS = 2
MIN_CHARS = 20  # shorter lines only repeat equal ones: two edits would change what they say
_LETTERS = ("abcdefghijklmnop", "qrstuvwxyz .,-01")  # counted in four bits each, sixteen to a number


def _keys(line: Column, size: Column) -> Column:
    """Hashes of the substrings under which a line of ``size`` characters is indexed and looked up.

    ``own`` marks the line's own segments; the others look up segments of
    lines as long or shorter, moved by as many characters as edits allow.
    """
    parts, keys = EDITS + 1, []
    for shorter in range(EDITS + 1):
        other = size - shorter
        short = F.floor(other / parts).cast("int")
        longer_from = parts - other % parts  # the last segments take what doesn't divide evenly
        for k in range(parts):
            begin = short * k + F.greatest(F.lit(0), F.lit(k) - longer_from) + 1
            length = short + (F.lit(k) >= longer_from).cast("int")
            for shift in range(max(-k, shorter - (EDITS - k)), min(k, shorter + (EDITS - k)) + 1):
                keys.append(F.struct(F.xxhash64(F.lit(k), other, F.substr(line, begin + shift, length)).alias("key"),
                                     F.lit(shorter == shift == 0).alias("own")))
    return F.array(*keys)


def _counts(line: Column, letters: str) -> Column:
    """How often each of the letters occurs, modulo eight, in four bits each.

    The codes of two counts differ in as many bits as the counts are apart.
    """
    packed = F.lit(0).cast("bigint")
    for k, letter in enumerate(letters):
        count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))
        code = F.shiftright(F.call_function("shiftleft", F.lit(15), count % 8), 4).bitwiseAND(15)
        packed = packed.bitwiseOR(F.shiftleft(code.cast("bigint"), 4 * k))
    return packed


def _parts_missing(a: Column, b: Column, edits: int, parts: int = 8) -> Column:
    """How many of the equal parts of ``a`` do not occur in ``b`` near their own place: one per edit at most."""
    size = F.floor(F.char_length(a) / parts).cast("int")
    missing = F.lit(0)
    for k in range(parts):
        near = F.substr(b, F.greatest(F.lit(1), size * k + 1 - edits), size + 2 * edits)
        missing = missing + (~F.contains(near, F.substr(a, size * k + 1, size))).cast("int")
    return missing


def within_edits(a: Column, b: Column, edits: int = EDITS) -> Column:
    """Whether two texts are at most ``edits`` insertions, deletions and replacements apart.

    For each number of edits so far, the bits of an integer say on which of the
    2 * edits + 1 diagonals around the main one the texts agree up to here. All
    diagonals move on together with each character of ``b``.
    """
    width = 2 * edits + 1
    band, start, reach = (1 << width) - 1, [], 0
    for _ in range(edits + 1):
        reach = (reach | reach << 1 | 1 << edits) & band
        start.append(F.lit(reach).alias(f"r{len(start)}"))

    def same(first: Column, char: Column, at: Column) -> Column:
        """The diagonals on which the next characters agree."""
        return sum((F.when(F.get(first, at + k) == char, 1 << k).otherwise(0) for k in range(width)), F.lit(0))

    def move(state: Column, agree: Column) -> Column:
        now = [state["r0"].bitwiseAND(agree)]
        for k in range(1, edits + 1):
            before = state[f"r{k - 1}"]
            now.append(state[f"r{k}"].bitwiseAND(agree).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                       .bitwiseOR(F.shiftleft(now[-1], 1)).bitwiseAND(band))
        return F.struct(*[c.alias(f"r{k}") for k, c in enumerate(now)])

    end = F.char_length(a) - F.char_length(b) + edits
    hit = F.get(F.array(*[F.lit(1 << k) for k in range(width)]), end)
    # a holds one empty character per diagonal before its first, so that places never turn negative
    padded = F.concat(F.array_repeat(F.lit(""), edits), F.split(a, ""))
    agreed = F.transform(F.array(padded), lambda first: F.transform(
        F.split(b, ""), lambda char, at: same(first, char, at)))[0]
    last = F.aggregate(agreed, F.struct(*start), move)
    return (F.when(~end.between(0, 2 * edits), False).when(a == b, True)
            .when(_parts_missing(a, b, edits) > edits, False).otherwise(last[f"r{edits}"].bitwiseAND(hit) != 0))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines that hold a word, with two hashes, ``h`` and ``h2``, that name them."""
    return (docs.select(F.col(key).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .select("id", "line_no", "line", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("h2")))


def _links(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Pairs of different lines of at least MIN_CHARS characters within EDITS edits, each named by its hashes."""
    lines = _lines(docs, key, text).where(F.char_length("line") >= MIN_CHARS)
    keyed = stored(lines.select("h", F.inline(_keys(F.col("line"), F.char_length("line")))), "lines")
    # the least and largest hash tell whether different lines meet, however often each of them is repeated
    shared = stored(keyed.groupBy("key").agg(F.min("h").alias("least"), F.max("h").alias("most"), F.max("own").alias("owned"))
                    .where("owned AND least != most").select("key"), "lines")
    met = stored(keyed.join(sent_if_small(shared, 40), "key").distinct(), "lines")
    wanted = stored(met.select("h").distinct(), "lines")
    texts = stored(lines.join(sent_if_small(wanted, 40), "h").groupBy("h", "h2").agg(F.first("line").alias("line")), "lines")
    counts = texts.select("h", *[_counts(F.col("line"), x).alias(f"c{k}") for k, x in enumerate(_LETTERS)])
    met = stored(met.join(counts, "h"), "lines")
    other = met.toDF("g", "key", "looked_up", "d0", "d1")
    apart = F.bit_count(F.col("c0").bitwiseXOR(F.col("d0"))) + F.bit_count(F.col("c1").bitwiseXOR(F.col("d1")))
    # each edit changes two of the counts by one at most
    pairs = stored(met.where("own").join(other, "key").where((F.col("h") != F.col("g")) & (apart <= 2 * EDITS))
                   .select(F.least("h", "g").alias("h"), F.greatest("h", "g").alias("g")).distinct(), "lines")
    one = pairs.join(texts, "h").select("g", F.struct("h", "h2").alias("a"), F.col("line").alias("line_a"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but long to compare
    both = stored(one.join(texts.withColumnRenamed("h", "g"), "g").repartition(tasks), "lines")
    return stored(both.where(within_edits(F.col("line_a"), F.col("line")))
                  .select("a", F.struct(F.col("g").alias("h"), "h2").alias("b")), "lines")


def line_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line that holds a word, with its class of equal and nearly equal lines.

    Columns: ``id`` and ``line_no`` (from 0); ``first_id`` and ``first_line``,
    the earliest line of the class in order of id and number; ``links``, the
    number of different lines within EDITS edits of this one; ``repeats``,
    whether an earlier line of the class exists. Lines under MIN_CHARS
    characters are only classed with equal ones. Null texts have no lines.
    Rows that repeat an id and text share their lines' numbers and both keep
    them. Other columns are ignored; an empty table gives no rows.
    """
    places = stored(_lines(docs, key, text).drop("line"), "lines")
    firsts = stored(places.groupBy("h", "h2").agg(F.min(F.struct("id", "line_no")).alias("first")), "lines")
    links = _links(docs, key, text)
    named = firsts.select(F.struct("h", "h2").alias("name"), "first")
    ends = (links.join(named.toDF("a", "first_a"), "a").join(named.toDF("b", "first_b"), "b")
            .select("first_a", "first_b"))
    ends = stored(ends, "lines")
    degree = (ends.select(F.col("first_a").alias("first")).union(ends.select("first_b"))
              .groupBy("first").agg(F.count(F.lit(1)).alias("links")))
    parts = connected_components(ends, "lines").select(F.col("node").alias("first"), "component")
    classes = (firsts.join(degree.join(parts, "first", "left"), "first", "left")
               .select("h", "h2", F.coalesce("component", "first").alias("class"),
                       F.coalesce("links", F.lit(0)).alias("links")))
    return (places.join(classes, ["h", "h2"])
            .select("id", "line_no", F.col("class.id").alias("first_id"), F.col("class.line_no").alias("first_line"), "links")
            .withColumn("repeats", ~(F.col("id").eqNullSafe(F.col("first_id")) & (F.col("line_no") == F.col("first_line")))))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that repeat an earlier line; all rows and columns stay."""
    gone = stored(line_classes(docs, key, text).where("repeats").groupBy(F.col("id").alias("_id"))
                  .agg(F.collect_set("line_no").alias("_gone")), "lines")
    rows = docs.select(F.struct(*docs.columns).alias("_row"))  # its columns may have any names
    joined = rows.join(sent_if_small(gone, 400), F.col("_row")[key] == F.col("_id"), "left")
    old = F.col("_row")[text]
    rest = F.array_join(F.filter(F.split(old, "\n"), lambda line, k: ~F.array_contains("_gone", k)), "\n")
    new = F.col("_row").withField(text, F.when(F.col("_gone").isNull(), old).otherwise(rest))
    return joined.select(new.alias("_row")).select("_row.*")
