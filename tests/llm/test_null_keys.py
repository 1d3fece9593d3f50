"""Rows without a key count like any other."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.llm import decontamination, repeats, warc


def test_passages_shared_with_a_row_without_id_are_removed(spark):
    passage = " ".join(f"p{k}" for k in range(80))
    rows = [(None, f"{passage} and one end"), (7, f"another start {passage}"), (8, "q" * 10)]
    out = {r["id"]: bytes(r["kept"]) for r in repeats.without_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {None: b" and one end", 7: b"another start ", 8: b"q" * 10}


def test_long_benchmark_passages_in_rows_without_id_count(spark):
    words = " ".join(f"w{k}" for k in range(12))
    docs = spark.createDataFrame([(None, f"x {words} y"), (2, "nothing")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, words)], "item_id long, text string")
    out = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(docs, bench).collect()}
    assert out == {None: (14, 12, ["1"]), 2: (1, 0, [])}


def test_pages_without_key_are_archived(spark, tmp_path):
    pages = [(None, "u0", "same"), (5, "u1", "same"), (None, "u2", "alone"), (None, "u3", "twice"), (None, "u4", "twice")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archives")
    out = {r["url"]: (r["page"], r["type"], r["refers_to"], r["payload_bytes"])
           for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert out == {"u0": (None, "revisit", 5, 4), "u1": (5, "response", None, 4), "u2": (None, "response", None, 5),
                   "u3": (None, "response", None, 5), "u4": (None, "response", None, 5)}
    heads = spark.read.option("lineSep", "\r\n").text(f"{tmp_path}/archives").where(F.col("value").startswith("WARC-Record-ID"))
    assert heads.distinct().count() == len(pages)
