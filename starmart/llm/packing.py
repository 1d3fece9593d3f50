"""Packing documents into training sequences of a fixed length.

The ids of a task's documents form one stream in their stored order. Dynamic
programming picks where to cut it: at document ends for free, at sentence
ends for a small penalty, elsewhere only where a sentence leaves no choice.
It minimises padding plus penalties. The best cut before a position is the
front of a monotone queue, so each candidate enters and leaves once.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

LENGTH = 4096
SENTENCE_CUT = 8  # penalty of a cut at a sentence end inside a document, in padded tokens
FORCED_CUT = 256  # penalty of a cut inside a sentence
BLOCK = 64 * LENGTH  # ids that one run of the dynamic program looks at
STRETCH = 4 << 20  # bytes of text whose different words are looked up together
KEPT_PARTS = 180_000  # encoded parts of words, and words of other scripts, in each of the two generations that a worker keeps
KEPT_CHARS = 64  # longer parts are not kept
SPACING = 16  # least ids between sentence ends that are offered as cuts
_PLAIN = "^[!-~À-ÖØ-öø-ÿ]+$"
_CONTROL = "[\x1c-\x1f]"


class Known:
    """Values by text, made by ``make`` when first asked for: those in use stay, in bounded memory.

    New texts join the young generation. When that is full it becomes the old
    one, and what was old and not asked for since is forgotten.
    """

    def __init__(self, make, most: int):
        self.make, self.most = make, most
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def find(self, text: str) -> bytes:
        young = self.young
        value = young.get(text) or self.old.get(text) or self.make(text)
        if len(text) <= KEPT_CHARS:
            if len(young) >= self.most:
                self.old, self.young = young, {}
            self.young[text] = value
        return value


class WordEncoder:
    """Ids of whole texts for a tokenizer that drops white space and lower-cases.

    Arrow splits texts into words and those into the tokenizer's parts, and
    numbers the different ones, so that each part is looked up once in a
    stretch of texts. Parts of ASCII and accented Latin words go straight to
    the vocabulary's merges; all other words, and texts with separators that
    only some libraries take for white space, go through the whole tokenizer.
    Ids are little-endian 32-bit numbers.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # texts that the tokenizer takes whole
        self.added = "|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or "[^\\x00-\\x{10FFFF}]"
        self.letters = _byte_letters()
        self.parts, self.others = Known(self._part, KEPT_PARTS), Known(self._whole, KEPT_PARTS)
        vocabulary = self.tokenizer.get_vocab()
        self.stops = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a sentence
        self.stops[[i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin1").translate(self.letters)
        return array("I", [t.id for t in self.merge(letters)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; null texts have none."""
        texts = pc.fill_null(texts, "")
        stretch = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // STRETCH
        cuts = [0, *(np.flatnonzero(np.diff(stretch)) + 1).tolist(), len(texts)]
        for begin, end in zip(cuts, cuts[1:]):
            yield from self._stretch(texts[begin:end])

    def _stretch(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.utf8_split_whitespace(texts)
        numbered = words.values.dictionary_encode()
        ids = self._words(numbered.dictionary).take(numbered.indices)
        data, places = ids.values.to_numpy().tobytes(), _inner(ids, words)
        whole = pc.match_substring_regex(texts, _CONTROL).to_numpy(zero_copy_only=False)
        for k, (begin, end) in enumerate(zip(places[:-1].tolist(), places[1:].tolist())):
            yield self._whole(texts[k].as_py()) if whole[k] else data[4 * begin:4 * end]

    def _words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        plain = pc.and_not(pc.match_substring_regex(words, _PLAIN), pc.match_substring_regex(words, self.added))
        spaced = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), self.split, "\\0 ")
        parts = pc.split_pattern(spaced, " ")
        numbered = parts.values.dictionary_encode()
        get, find = self.parts.young.get, self.parts.find
        ids = _lists([get(part) or find(part) if part else b"" for part in numbered.dictionary.to_pylist()]).take(numbered.indices)
        others = _lists([self.others.find(word) if word else b"" for word in words.filter(pc.invert(plain)).to_pylist()])
        both = pa.concat_arrays([pa.ListArray.from_arrays(pa.array(_inner(ids, parts), pa.int32()), ids.values), others])
        mask = plain.to_numpy(zero_copy_only=False)
        order = np.where(mask, np.cumsum(mask) - 1, mask.sum() + np.cumsum(~mask) - 1)
        return both.take(pa.array(order))

    def sentences(self, ids: bytes) -> np.ndarray:
        """Offsets behind the ids that end a sentence."""
        return np.flatnonzero(self.stops[np.frombuffer(ids, "<u4")]) + 1


def _lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4")))


def _inner(ids: pa.ListArray, groups: pa.ListArray) -> np.ndarray:
    """Where each group of lists begins and ends in the values of the lists."""
    return ids.offsets.to_numpy()[groups.offsets.to_numpy()].astype(np.int64)


def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + k for k, b in enumerate(rest)}


def padding(size: int) -> int:
    """Padding of a sequence: none at a power of two, else up to LENGTH."""
    return 0 if size & (size - 1) == 0 else LENGTH - size


def cuts(places: list[int], penalties: list[int]) -> list[int]:
    """Cheapest ends of sequences over ascending candidate places; the last place is always an end.

    Neighbouring places lie at most LENGTH apart. The cost of a sequence is its
    padding, the penalty of its end, and one.
    """
    exact = _powers_apart(places)
    at, best, back = [0], [0], [0]
    queue: deque[int] = deque([0])  # candidates with rising best + place
    for place, penalty in zip(places, penalties):
        while at[queue[0]] < place - LENGTH:
            queue.popleft()
        start = queue[0]
        cost = best[start] + LENGTH - place + at[start]
        for k in exact.get(len(at), ()):
            if best[k] < cost:
                cost, start = best[k], k
        cost += penalty + 1
        k = len(at)
        at.append(place)
        best.append(cost)
        back.append(start)
        while queue and best[queue[-1]] + at[queue[-1]] >= cost + place:
            queue.pop()
        queue.append(k)
    ends, k = [], len(at) - 1
    while k:
        ends.append(at[k])
        k = back[k]
    return ends[::-1]


def _powers_apart(places: list[int]) -> dict[int, list[int]]:
    """For each place by its number, from 1, the numbers of those that lie a power of two before it; 0 is the start."""
    at, found = np.array([0, *places]), {}
    for size in [1 << k for k in range(9, LENGTH.bit_length())]:
        before = np.searchsorted(at, at - size)
        for k in np.flatnonzero(at[before] == at - size).tolist():
            found.setdefault(k, []).append(int(before[k]))
    return found


def tail_cuts(start: int, end: int) -> list[int]:
    """Ends that split what is left of a stream into powers of two, largest first: no padding."""
    ends = []
    while start < end:
        start += 1 << min((end - start).bit_length() - 1, LENGTH.bit_length() - 1)
        ends.append(start)
    return ends


class Packer:
    """Cuts a stream of documents into sequences and lists the pieces of documents in them."""

    def __init__(self, sequence: int):
        self.sequence = sequence  # number of the next sequence
        self.docs: deque[tuple] = deque()  # id, ids as bytes, first position, number of ids
        self.places: list[int] = []
        self.penalties: list[int] = []
        self.start = self.end = 0  # the part of the stream that is not yet cut

    def add(self, doc, ids: bytes, sentences: np.ndarray) -> list[tuple]:
        size = len(ids) // 4
        # of the sentence ends in each stretch of SPACING ids, the first is enough
        stretch = np.append(-1, sentences // SPACING)
        inner = sentences[stretch[1:] > stretch[:-1]]
        ends = np.append(inner[inner < size - 1], size)
        before = np.append(0, ends)
        wide = np.flatnonzero(ends - before[:-1] > LENGTH // 2)
        penalties = np.full(len(ends), SENTENCE_CUT)
        penalties[-1] = 0
        if len(wide):
            forced = np.concatenate([np.arange(before[k] + LENGTH // 8, ends[k], LENGTH // 8) for k in wide])
            ends, penalties = np.append(ends, forced), np.append(penalties, np.full(len(forced), FORCED_CUT))
            order = np.argsort(ends, kind="stable")
            ends, penalties = ends[order], penalties[order]
        self.places += (ends + self.end).tolist()
        self.penalties += penalties.tolist()
        self.docs.append((doc, ids, self.end, size))
        self.end += size
        return self.cut() if self.end - self.start >= BLOCK else []

    def cut(self, last: bool = False) -> list[tuple]:
        """Pieces of the sequences that are settled; later documents can still change the last few."""
        if self.end == self.start:
            return []
        ends = [self.start + e for e in cuts([p - self.start for p in self.places], self.penalties)]
        if last:
            tail = ends[-2] if len(ends) > 1 else self.start
            ends = ends[:-1] + tail_cuts(tail, self.end)
        else:
            ends = [e for e in ends if e <= self.end - 4 * LENGTH]
        pieces = []
        for end in ends:
            offset = 0
            while self.start < end:
                doc, ids, first, size = self.docs[0]
                stop = min(end, first + size)
                a, b = self.start - first, stop - first
                pieces.append((doc, a, b - a, ids[4 * a:4 * b], size, self.sequence, offset))
                offset += b - a
                self.start = stop
                if stop == first + size:
                    self.docs.popleft()
            self.sequence += 1
        left = next((k for k, p in enumerate(self.places) if p > self.start), len(self.places))
        self.places, self.penalties = self.places[left:], self.penalties[left:]
        return pieces


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most LENGTH ids.

    Columns: the document's ``id``, ``start`` and ``length`` of the piece in
    the document's ids, the piece's ``ids`` themselves, ``doc_tokens`` with the
    end id, ``sequence_id``, and ``offset`` in the sequence. The ids of a
    sequence's pieces in order of ``offset`` are the sequence. Null and blank texts are the end id alone. Every row is packed,
    repeated ids too. Each task packs its own rows in order and ends its
    stream with sequences of a power of two. Other columns are ignored; an
    empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    kind = docs.schema[key].dataType.simpleString()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        packer = Packer(TaskContext.get().partitionId() << 40)
        ending = np.array([end_id], "<u4").tobytes()

        def batch(pieces: list[tuple], like: pa.DataType) -> pa.RecordBatch:
            docs, starts, lengths, ids, *rest = zip(*pieces)
            ends = np.cumsum([0, *lengths]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            return pa.RecordBatch.from_arrays(
                [pa.array(docs, like), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), lists,
                 *[pa.array(c, pa.int64()) for c in rest]], names)

        like = None
        for rows in batches:
            like = rows.column(0).type
            for doc, ids in zip(rows.column(0), encoder.encode(rows.column(1))):
                if pieces := packer.add(doc.as_py(), ids + ending, encoder.sentences(ids)):
                    yield batch(pieces, like)
        if pieces := packer.cut(last=True):
            yield batch(pieces, like)

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, ", ".join([f"id {kind}", *[f"`{n}` {'array<int>' if n == 'ids' else 'bigint'}" for n in names[1:]]]))


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian 32-bit numbers."""
    data, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder: its words stay known from one task to the next."""
    found = _ENCODERS.get(hash(definition))
    if found is None:
        _ENCODERS.clear()
        found = _ENCODERS[hash(definition)] = WordEncoder(definition)
    return found
