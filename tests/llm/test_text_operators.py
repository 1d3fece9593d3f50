"""Text operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import (decontamination, licences, lines, packing, quality, repeats, sharding, simhash, tokens, warc)

SPACE = r"[^\x20\x09-\x0D]+"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, size: int) -> str:
    choose = random.Random(seed).choice
    return "".join(choose(["ab", "cde", "f", "é", "gh", " ", " ", "\n", "A", "! "]) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, short, repeated, overlapping and long ones."""
    passage = prose(1, 300)
    return [None, "", " \n ", "one", passage, passage, prose(2, 90) + passage[40:] + prose(3, 70),
            "x" * 450, "ab " * 200, prose(4, 9000), passage[:120], "Released under the MIT License.\n" + prose(5, 200),
            *[prose(k, 150) for k in range(10, 25)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids and columns whose names operators might use themselves."""
    rows = [(k, t, "a", 1, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int, words string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_quality_statistics(docs, texts, none):
    got = {r["id"]: r for r in quality.text_statistics(docs).collect()}
    for k, text in enumerate(texts):
        words = re.findall(SPACE, text or "")
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(3)}
        full = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"], got[k]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(full) - len(set(full)))
    assert quality.text_statistics(none).count() == 0


def test_learned_rules_hold_on_other_rows(spark):
    """Shouted texts are labelled bad; the rules learned from half of the rows find them in the other half."""
    rows = [(k, " ".join(f"{'WORD' if k % 4 == 0 else 'word'}{k * j % 97}" for j in range(60))) for k in range(400)]
    marks = [(k, int(k % 4 != 0)) for k in range(0, 200)]
    out = quality.quality(spark.createDataFrame(rows, "doc_id long, text string"),
                          spark.createDataFrame(marks, "doc_id long, quality int")).collect()
    assert sum(r["kept"] == (r["id"] % 4 != 0) for r in out if r["id"] >= 200) >= 195


def test_rules_without_labels_keep_what_passes_the_base_checks(spark, docs):
    out = quality.quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert all(r["kept"] != r["base_failed"] for r in out)


def test_line_classes(spark, none):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcé ") for _ in range(24 + k)) for k in range(12)]
    pool = base + [b[:k] + "z" + b[k + 1:] for b in base for k in (3, 11)] + [b[:9] + b[12:] for b in base] + base[:4]
    docs = spark.createDataFrame([(k, "\n".join(pool[2 * k:2 * k + 2])) for k in range(len(pool) // 2)],
                                 "doc_id long, text string")
    got = {(r["id"], r["line_no"]): r for r in lines.line_classes(docs).collect()}
    flat = {(k // 2, k % 2): x for k, x in enumerate(pool)}
    pairs = spark.createDataFrame([(a, b) for a in set(pool) for b in set(pool) if a != b], "a string, b string").where(
        F.levenshtein("a", "b") <= lines.EDITS).collect()
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
    for at, line in flat.items():
        group, todo = {line}, [line]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        first = min(k for k, x in flat.items() if x in group)
        row = got[at]
        assert (row["first_id"], row["first_line"], row["links"], row["repeats"]) == (*first, len(near[line]), at != first)
    assert lines.line_classes(none).count() == 0


def test_repeated_lines_go_and_documents_stay(spark):
    long = "a line that is long enough to count"
    docs = spark.createDataFrame([(1, f"{long}\nshort", "x"), (2, f"short\n{long}!", "y"), (3, None, None)],
                                 "doc_id long, text string, _gone string")
    out = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()}
    assert out == {1: f"{long}\nshort", 2: "", 3: None}


def test_short_lines_repeat_equal_ones_only(spark):
    docs = spark.createDataFrame([(1, "Share\n\nShare!"), (2, "\nShare\n ")], "doc_id long, text string")
    out = {(r["id"], r["line_no"]): (r["first_id"], r["first_line"], r["links"], r["repeats"])
           for r in lines.line_classes(docs).collect()}
    assert out == {(1, 0): (1, 0, 0, False), (1, 2): (1, 2, 0, False), (2, 1): (1, 0, 0, True)}


def test_contamination(spark, none):
    words = [f"w{k}" for k in range(40)]
    items = [(1, " ".join(words[:25])), (2, "Tiny item"), (3, None), (4, "..."), (5, " ".join(words[5:17]))]
    rows = [(1, "x " + " ".join(words[3:15]).upper() + " y"), (2, " ".join(words[:9])), (3, "a tiny, ITEM"), (4, None),
            (5, " ".join(words[:25] * 2)), (6, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert out == {1: (14, 12, ["1", "5"]), 2: (9, 0, []), 3: (3, 2, ["2"]), 4: (0, 0, []), 5: (50, 50, ["1", "5"]),
                   6: (0, 0, [])}
    assert decontamination.contamination(none, bench).count() == 0


@pytest.mark.parametrize("gathered", [repeats.GATHERED, 1])
def test_repeated_strings(docs, texts, none, gathered):
    data, size = [(t or "").encode() for t in texts], repeats.LENGTH
    seen = Counter(b[k:k + size] for b in data for k in range(len(b) - size + 1))
    got = {r["id"]: bytes(r["kept"]) for r in repeats.without_repeats(docs, gathered=gathered).collect()}
    for k, b in enumerate(data):
        gone = {i + j for i in range(len(b) - size + 1) if seen[b[i:i + size]] > 1 for j in range(size)}
        assert got[k] == bytes(x for i, x in enumerate(b) if i not in gone)
    assert repeats.without_repeats(none).count() == 0


def test_token_counts(docs, texts, none):
    model = vocabulary("piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=model).encode
    got = {r["id"]: r["n_tokens"] for r in tokens.token_counts(docs, model, common=50).collect()}
    assert got == {k: len(encode(t or "")) for k, t in enumerate(texts)}
    assert tokens.token_counts(none, model).count() == 0


def test_packing_keeps_every_id(docs, texts, none):
    file = vocabulary("word_bpe_49k.json")
    encode = Tokenizer.from_file(file).encode
    pieces, sizes = defaultdict(list), Counter()
    for r in packing.pack(docs, file, end_id=2).collect():
        pieces[r["id"]].append((r["start"], r["length"], r["doc_tokens"]))
        assert r["offset"] + r["length"] <= packing.LENGTH
        sizes[r["sequence_id"]] += r["length"]
    for k, text in enumerate(texts):
        total, at = len(encode(text or "", add_special_tokens=False).ids) + 1, 0
        for start, length, whole in sorted(pieces[k]):
            assert (start, whole) == (at, total)
            at += length
        assert at == total
    assert sum(map(packing.padding, sizes.values())) < 0.05 * sum(sizes.values())
    assert packing.pack(none, file, end_id=2).count() == 0


def test_packed_sequences_hold_the_ids_of_the_texts(docs, texts):
    file = vocabulary("word_bpe_49k.json")
    encode = Tokenizer.from_file(file).encode
    packed = packing.pack(docs, file, end_id=2).withColumn("crc", packing.ids_crc32("ids")).collect()
    for k, text in enumerate(texts):
        pieces = sorted((r["start"], r["ids"]) for r in packed if r["id"] == k)
        assert [i for _, ids in pieces for i in ids] == [*encode(text or "", add_special_tokens=False).ids, 2]
    assert all(r["crc"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in packed)


def test_words_are_encoded_in_bulk(monkeypatch):
    """Made-up texts with separators, contractions, special strings and other scripts, in several stretches."""
    monkeypatch.setattr(packing, "STRETCH", 40)
    monkeypatch.setattr(packing, "KEPT_PARTS", 3)
    texts = ["It's we'LL 2027, naïve CAFÉ!!", "a\u00a0b\u2003c\x85d", "x\x1cy z", "end<|endoftext|>end", "e\u0301 ß ÿ× 漢字 word", "", None,
             "  two  spaces ", "don't.stop?now " * 9, "I'd've 'twas '' it's", "<|ENDOFTEXT|> ½ x²"]
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    whole = encoder.tokenizer.encode
    wanted = [whole(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))] == wanted
    assert list(encoder.encode(pa.array([], pa.string()))) == []
    assert len(encoder.parts.young) <= 3 and len(encoder.parts.old) <= 3


def test_simhash_groups(docs, texts, none):
    def slow(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [slow(t) for t in texts]
    got = {r["id"]: r for r in simhash.near_duplicates(docs, 4).collect()}
    for k, value in enumerate(prints):
        group, todo = {k}, [k]
        while todo:
            at = todo.pop()
            new = {j for j, p in enumerate(prints) if (p ^ prints[at]).bit_count() <= 4} - group
            group |= new
            todo += new
        assert (got[k]["print"], got[k]["component"]) == (f"{value:016x}", min(group))
    assert simhash.near_duplicates(none, 4).count() == 0


def test_anchors_join_all_close_prints(spark, monkeypatch):
    """Random prints with up to four flipped bits are always linked, in split buckets too."""
    monkeypatch.setattr(simhash, "BUCKET", 2)
    rng = random.Random(1)
    rows = []
    for k in range(150):
        value = rng.getrandbits(64)
        other = value
        for bit in rng.sample(range(64), rng.randrange(1, 5)):
            other ^= 1 << bit
        rows += [(2 * k, value), (2 * k + 1, other)]
    rows = [(k, v - (1 << 64) if v >> 63 else v) for k, v in rows]
    found = {frozenset(r) for r in simhash.links(spark.createDataFrame(rows, "id long, print long")).collect()}
    assert found == {frozenset((2 * k, 2 * k + 1)) for k in range(150)}


def test_curve_shards(docs, none):
    out = sharding.hilbert_shards(docs.select("doc_id", "n_words", "id"), ["doc_id", "id", "n_words"], 5).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(out) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.hilbert_shards(none.select("doc_id", "id"), ["doc_id", "id"], 5).count() == 0


def test_curve_steps_to_neighbours(spark):
    cells = spark.range(512).select(*[(F.shiftright("id", 3 * k).bitwiseAND(7)).cast("int").alias(f"c{k}") for k in range(3)])
    path = [r[1:] for r in sorted(tuple(r) for r in cells.select(
        sharding.hilbert_index([F.col("c0"), F.col("c1"), F.col("c2")], 3), "*").collect())]
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def test_licences(spark, docs):
    found = licences.licence_scan(docs, licences.statements(spark)).collect()
    assert [(r["id"], r["line_no"], r["licence"], r["dice"]) for r in found] == [(11, 0, "MIT", 1.0)]


def test_archives_with_records_inside_pages(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc"
    pages = [None, "", "a", "a", f"x\r\n\r\n{fake}\r\n\r\nmore é", "WARC/1.1\r\nWARC/1.1\r\n", "end\r\n\r\n", "é" * 3000,
             f"x\r\n\r\n{fake}\r\n\r\nmore é"]
    warc.write_archives(spark.createDataFrame([(k, f"http://é/{k}\n", h) for k, h in enumerate(pages)],
                                              "page_id long, url string, html string").coalesce(2), f"{tmp_path}/archives")
    last = {(h or ""): k for k, h in enumerate(pages)}
    out = {r["page"]: r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert len(out) == len(pages)
    for k, html in enumerate(pages):
        data, first = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (out[k]["payload_bytes"], out[k]["payload_digest"], out[k]["type"], out[k]["refers_to"]) == (
            len(data), digest, *(("response", None) if first == k else ("revisit", first)))
        assert out[k]["intact"] is not False
