"""Shards hold every document whole, and sources apart."""

from __future__ import annotations

import zlib
from collections import Counter

from starmart.llm import queries, sharding


def test_shards_hold_whole_documents(spark, tmp_path):
    rows = [(None, "a", "en", "x"), (None, "b", "en", "x"), (3, "c", "de", "y"), (3, "c", "de", "y"), (4, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = Counter((r["doc_id"], r["text_crc32"]) for r in queries.curve_shards(spark, str(tmp_path)).collect())
    assert found == Counter((k, zlib.crc32((t or "").encode())) for k, t, _, _ in rows)
    sharding.write_shards(sharding.hilbert_shards(docs, ["source", "lang"], 2), f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").select(docs.columns).collect()
    assert Counter(map(tuple, written)) == Counter(rows)


def test_sources_with_a_common_beginning_have_their_own_cells(spark):
    docs = spark.createDataFrame([(k, f"common-crawl-{2021 + k % 3}") for k in range(30)], "doc_id long, source string")
    placed = sharding.hilbert_shards(docs, ["source", "doc_id"], 3).collect()
    assert len({(r["shard"], r["source"]) for r in placed}) < 9
    cells = docs.select("source", sharding._cells(docs, ["source"], 5)[0].alias("cell")).distinct().collect()
    assert sorted(r["cell"] for r in cells) == [0, 10, 21]


def test_columns_with_the_names_of_the_result_are_kept(spark, tmp_path):
    docs = spark.createDataFrame([(k, -k, "s") for k in range(6)], "slot long, shard long, source string")
    placed = sharding.hilbert_shards(docs, ["source", "slot"], 2)
    sharding.write_shards(placed, f"{tmp_path}/named")
    rows = spark.read.parquet(f"{tmp_path}/named").collect()
    assert sorted((r["given_slot"], r["given_shard"]) for r in rows) == [(k, -k) for k in range(6)]
    assert {r["shard"] for r in rows} == {0, 1}
