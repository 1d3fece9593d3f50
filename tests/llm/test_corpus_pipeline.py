"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(seed: int) -> str:
    """Made-up text without repeats."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(120))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(99)[:200])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, folder, stage, rows):
    out = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert out.columns == ["doc_id", "text"]
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_one_row_of_equal_ones_stays(spark, folder):
    a, b = prose(1), prose(2)
    assert kept(spark, folder, corpus_pipeline.near_dedup, [(1, a), (1, a), (None, b), (None, b)]) == sorted(
        [(1, a), (None, b)], key=str)


def test_lines_are_cut_from_the_row_that_repeats_them(spark, folder):
    a, b = prose(1), prose(2)
    assert kept(spark, folder, corpus_pipeline.line_dedup, [(1, a), (1, a), (1, b)]) == [(1, ""), (1, a), (1, b)]


def test_bad_rows_go_without_others_of_their_id(spark, folder):
    good, leaked = prose(3), prose(99)
    assert kept(spark, folder, corpus_pipeline.quality_rules, [(1, good), (1, "short"), (None, "short")]) == [(1, good)]
    assert kept(spark, folder, corpus_pipeline.decontaminate, [(1, good), (1, leaked), (None, leaked)]) == [(1, good)]


def test_all_stages_keep_clean_documents_and_their_columns(spark, folder):
    good, leaked = [prose(k) for k in range(10, 16)], prose(99)
    rows = [(k, t, k) for k, t in enumerate([*good, good[0], leaked, "short", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long")
    docs.write.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "_row"]
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in docs.collect()}
    assert {r["doc_id"] for r in packed} >= {1, 2, 3, 4, 5} and not {7, 8, 9} & {r["doc_id"] for r in packed}
    assert all(len(r["ids"]) == r["length"] for r in packed)
