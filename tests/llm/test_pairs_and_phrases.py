"""Overlap groups, collocations and hard negatives against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from starmart.llm import collocations, components, negatives, overlap

SPACE = r"[^\x20\x09-\x0D]+"


def near_copies(seed: int, copies: int, words: int, changed: int) -> list[str]:
    """Made-up copies of one text, each with a few words of its own."""
    rng = random.Random(seed)
    base = [f"w{seed}x{k}" for k in range(words)]
    out = []
    for _ in range(copies):
        text = list(base)
        for k in rng.sample(range(words), changed):
            text[k] = f"own{rng.random()}"
        out.append(" ".join(text))
    return out


def groups(rows: list[tuple], words: int, percent: int) -> dict:
    """The smallest id reachable over links, by comparing all pairs."""
    sets = []
    for _, text in rows:
        found = re.findall(SPACE, (text or "").lower())
        size = min(words, len(found))
        sets.append({tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    return Counter((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))


@pytest.mark.parametrize("hubs", [1, 2])
def test_overlap_groups(spark, monkeypatch, hubs):
    monkeypatch.setattr(overlap, "HUBS", hubs)
    monkeypatch.setattr(overlap, "GROWTH", 3)
    texts = [None, "", " \t", "One two", "one  TWO", "two one", *near_copies(1, 30, 60, 1), *near_copies(2, 12, 90, 2), "x " * 9, "x " * 30,
             *near_copies(3, 1, 40, 0) * 5]
    rows = [(k, t) for k, t in enumerate(texts)] + [(None, texts[-1]), (3, texts[3])]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, name string").repartition(3)
    found = Counter(map(tuple, overlap.overlap_groups(docs, words=4, percent=85).collect()))
    assert found == groups(rows, 4, 85)
    assert overlap.overlap_groups(docs.where("false")).count() == 0


def phrases(rows: list[tuple], longest: int, least: int, top: int) -> set[tuple]:
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        found = {p: n for p, n in found.items() if n >= least}
        ranked = []
        for p, a in found.items():
            inside = any(p == q[k:k + len(p)] and n >= a for q, n in found.items() if len(q) > len(p) for k in range(len(q)))
            if len(p) > 1 and not inside:
                cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize("ranked", [1 << 18, 3])
def test_collocations(spark, monkeypatch, ranked):
    monkeypatch.setattr(collocations, "RANKED", ranked)
    choose = random.Random(7)
    texts = [" ".join(choose.choices(["a", "B", "é", "c,", "new york", "in spite of it", "d.", "e\n"], k=80)) for _ in range(30)]
    rows = [(("en", "de", None)[k % 3], t) for k, t in enumerate(texts)] + [("en", None), (None, " ")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    found = {tuple(r) for r in collocations.collocations(docs, least=12, top=9).collect()}
    assert found == phrases(rows, 5, 12, 9) and found
    assert collocations.collocations(docs.where("false")).count() == 0


def test_full_tiles_and_sorted_runs_count_alike():
    rng = np.random.default_rng(1)
    first = np.r_[rng.integers(1, 40, 60_000), rng.integers(1, 200_000, 3_000), [1 << 62] * 3]
    second = np.r_[rng.integers(1, 40, 60_000), rng.integers(1, 200_000, 3_000), [5, 5, 1 << 61]]
    got = Counter({(a, b): n for a, b, n in zip(*(c.tolist() for c in collocations.count_pairs(first, second)))})
    assert got == Counter(zip(first.tolist(), second.tolist()))


def test_hard_negatives(spark):
    rng = np.random.default_rng(3)
    rows = [(k, (rng.normal(size=20) / 4 + (k % 2)).tolist(), k % 3) for k in range(200)]
    rows += [(k, rows[5][1], k % 3) for k in range(200, 230)]  # ties
    odd = [(300, None, 1), (301, [None] * 20, 1), (302, [math.nan] * 20, 1), (303, [math.inf] * 20, 1), (304, rows[0][1], None), (None, rows[0][1], 1)]
    data = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, score int").repartition(3)
    whole = {k: [math.floor(256 * x) for x in v] for k, v, _ in rows}
    label = {k: n for k, _, n in rows}
    want = set()
    for a in range(0, 230, 10):
        order = sorted(((-sum(x * y for x, y in zip(whole[a], whole[k])), k) for k in whole if k != a))
        for s, p in [x for x in order if label[x[1]] == label[a]][:5]:
            fit = [(n, k) for n, k in order if label[k] != label[a] and 80 * -s <= 100 * -n <= 100 * -s][:5]
            want |= {(a, p, rank, k, -s, -n) for rank, (n, k) in enumerate(fit, 1)}
    found = {tuple(r) for r in negatives.hard_negatives(data, data["vec_id"] % 10 == 0).collect()}
    assert found == want and found
    assert negatives.hard_negatives(data.where("false"), data["vec_id"] % 10 == 0).count() == 0


def test_copies_of_the_anchors_are_never_broadcast(spark, capsys):
    rows = spark.createDataFrame([(k, [k / 10, 1.0], k % 2) for k in range(20)], "id long, vector array<double>, label int")
    blocks = negatives._blocks(rows.withColumn("limits", F.lit(None).cast("array<bigint>")), 256).withColumn("name", F.lit(1).cast("bigint"))
    blocks = negatives.stored(blocks, "negatives")
    negatives._scan(blocks, blocks, negatives._positives, 5).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_few_links_are_followed_without_a_shuffle(spark, capsys):
    links = spark.range(1, 50).selectExpr("id AS u", "id - 1 AS v").coalesce(1)
    components._small_star(components._large_star(links)).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("held", [10, 500_000])
def test_links_that_close_loops_are_dropped(spark, monkeypatch, held):
    monkeypatch.setattr(components, "HELD", held)
    pairs = [(a, b) for k in (0, 100) for a in range(k, k + 20) for b in range(k, a)]  # made-up groups in which all are linked
    links = spark.createDataFrame(pairs, "u long, v long")
    fewer = components.without_loops(links)
    assert fewer.count() == 38 if held > len(pairs) else fewer.count() < len(pairs)
    assert {tuple(r) for r in components.connected_components(fewer).collect()} == {
        (a, k) for k in (0, 100) for a in range(k + 1, k + 20)}
