"""Quality rules: statistics of texts and a decision list learned from labelled ones.

The list is learned by sequential covering. A rule grows by the threshold
condition that best separates the labelled rows it still covers, is pruned on
rows held back from growing, and takes what it covers away before the next
rule starts. Each step is one aggregate over the labelled rows: counts per
statistic and cell. The outcome is an ordered CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import SPACES, stored, words_of

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated three-word windows
CELLS = 32  # thresholds tried per statistic and direction
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9  # of a rejecting rule, on rows held back from growing it

#: What rules look at: a count, and the count that it is divided by.
STATISTICS = {
    "symbols": ("n_symbols", "n_words"),
    "length": ("word_chars", "n_words"),
    "repeated": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "n_words"),
    "digits": ("n_digits", "word_chars"),
    "words": ("n_words", None),
}


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold`` (above) or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _count(text: Column, other_than: str) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{other_than}]+", "")).cast("bigint")


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per row: words, their characters, symbols, capitals, marks, digits, repeated lines and words.

    Null texts have no words. Rows that repeat an id are counted one by one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
    rows = docs.select(F.col(key).alias("id"), body.alias("text"), words_of(F.col(text)).alias("words"),
                       lines.alias("lines"))
    hashed = rows.select(
        "id", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.regexp_replace("text", SPACES, "")).cast("bigint").alias("word_chars"),
        _count(F.col("text"), "#*$%&|<>").alias("n_symbols"),
        _count(F.col("text"), r"\p{Lu}").alias("n_capitals"), _count(F.col("text"), "!?").alias("n_marks"),
        _count(F.col("text"), "0-9").alias("n_digits"), F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.size("hashes") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size("hashes") - 3),
        lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1), F.get("hashes", i + 2))))
    windowed = hashed.withColumn("windows", windows).drop("hashes")
    # windows sorted by hash; those equal to a neighbour repeat
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    sorted_ = windowed.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")
    twice = F.filter("placed", lambda p, k: (p["w"] == F.get("placed", k - 1)["w"])
                     | (p["w"] == F.get("placed", k + 1)["w"]))
    found = sorted_.withColumn("at", F.sort_array(F.transform(twice, lambda p: p["i"]))).drop("placed")
    covered = F.aggregate(F.transform("at", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - i, F.lit(3)))),
                          F.lit(0), lambda total, n: total + n)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("at")


def base_failed() -> Column:
    """Too short, or mostly repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))


def with_ratios(counts: DataFrame) -> DataFrame:
    """The counts with the STATISTICS that rules look at; those of texts without words are 0."""
    def ratio(count: str, whole: str | None) -> Column:
        value = F.col(count) / F.col(whole) if whole else F.col(count).cast("double")
        return F.coalesce(F.when(F.col("n_words") > 0, value), F.lit(0.0))

    return counts.select("*", *[ratio(*of).alias(f"r_{name}") for name, of in STATISTICS.items()])


def _all(rule: Rule) -> Column:
    return reduce(and_, [c.column() for c in rule])


def _cell(value: str, cuts: list[float]) -> Column:
    """Number of cuts below the value."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut < F.col(value)))


def learn_rules(labelled: DataFrame, bad: str) -> list[Rule]:
    """Ordered rules that reject, from rows with the ``r_`` statistics and a boolean column ``bad``.

    All labelled rows count; rows without a label don't. Two thirds grow
    rules, the rest prune them and decide when to stop. Without rows of both
    kinds there are no rules.
    """
    names = [f"r_{name}" for name in STATISTICS]
    rows = labelled.where(F.col(bad).isNotNull()).select(
        *names, F.col(bad).cast("int").alias("bad"), (F.pmod(F.xxhash64(*names), F.lit(3)) > 0).alias("grows"))
    share = [k / CELLS for k in range(1, CELLS)]
    kinds = rows.groupBy("bad").agg(*[F.percentile_approx(n, share, 1000).alias(n) for n in names]).collect()
    if len(kinds) < 2:
        return []
    cuts = {n: sorted({float(c) for kind in kinds for c in kind[n]}) for n in names}
    left = stored(rows.select("*", F.array(*[
        F.struct(F.lit(n).alias("statistic"), _cell(n, cuts[n]).alias("cell")) for n in names]).alias("cells")), "quality")
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and (rule := _next_rule(left, cuts)):
        rules.append(rule)
        left = left.where(~_all(rule))
    return rules


def _next_rule(left: DataFrame, cuts: dict[str, list[float]]) -> Rule | None:
    """Grow a rule on the growing rows, then keep the beginning of it that does best on the others."""
    covered, rule = left.where("grows"), ()
    while len(rule) < MAX_CONDITIONS and (condition := _best_condition(covered, cuts)):
        rule += (condition,)
        covered = covered.where(condition.column())
    if not rule:
        return None
    hits = left.where("NOT grows").agg(*[
        F.coalesce(F.sum(F.when(_all(rule[:k]) & (F.col("bad") == kind), 1)), F.lit(0))
        for k in range(1, len(rule) + 1) for kind in (1, 0)]).first()
    scores = [(hits[2 * k] / max(1, hits[2 * k] + hits[2 * k + 1]), -k) for k in range(len(rule))]
    precision, k = max(scores)
    return rule[:1 - k] if precision >= MIN_PRECISION else None


def _best_condition(covered: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the highest gain in information about bad rows; None if none gains."""
    counts = (covered.select("bad", F.explode("cells").alias("c")).groupBy("c.statistic", "c.cell")
              .agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect())
    best, found = 0.0, None
    for name, edges in cuts.items():
        cells = [[0, 0] for _ in range(len(edges) + 1)]
        for row in counts:
            if row["statistic"] == name:
                cells[row["cell"]] = [row["bad"], row["n"]]
        all_bad, all_n = (sum(c[k] for c in cells) for k in range(2))
        below_bad = below_n = 0
        for k, edge in enumerate(edges):
            below_bad, below_n = below_bad + cells[k][0], below_n + cells[k][1]
            for above, hit, n in ((False, below_bad, below_n), (True, all_bad - below_bad, all_n - below_n)):
                if hit and n < all_n:
                    gain = hit * (math.log2(hit / n) - math.log2(all_bad / all_n))
                    if gain > best:
                        best, found = gain, Condition(name, above, edge)
    return found


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a row; 0 for rows that no rule rejects."""
    if not rules:
        return F.lit(0)
    out = F.when(_all(rules[0]), 1)
    for k, rule in enumerate(rules[1:], 2):
        out = out.when(_all(rule), k)
    return out.otherwise(0)


def quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
            label: str = "quality") -> DataFrame:
    """Statistics and verdict of every row: ``id``, the counts, ``base_failed``, ``rule`` and ``kept``.

    Rules are learned from all rows of ``docs`` that ``labels`` calls good (1)
    or bad (0). Null, empty and blank texts fail the base checks. Rows that
    repeat an id are judged one by one. Other columns are ignored; an empty
    table gives no rows.
    """
    counts = stored(text_statistics(docs, key, text), "quality")
    rated = with_ratios(counts)
    marks = labels.select(F.col(key).alias("id"), (F.col(label) == 0).alias("bad"))
    rules = learn_rules(rated.where(~base_failed()).join(marks, "id"), "bad")
    return (rated.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))
