"""Token counts of documents from piece counts of their distinct pre-tokens.

A pre-token is a stretch of text that no piece of the vocabulary can cross:
pieces never hold a space after another character, nor a line break. Each
distinct pre-token is encoded once for the whole corpus. Documents are never
encoded; their counts are sums over their pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored

COMMON = 500_000  # most pre-tokens sent to every executor; all others are joined by shuffle
COMMON_BYTES = 64  # longest of them
_CUT = "\\n|(?<=[^ ▁])(?=[ ▁])"


def pretokens(text: Column) -> Column:
    """Pre-tokens of a text; those that begin a line (but not the text) have no leading space."""
    return F.array_remove(F.split(F.concat(F.lit(" "), text), _CUT), "")


def piece_counter(model: bytes):
    """A function from pre-tokens to their numbers of pieces."""

    @F.pandas_udf("int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for parts in batches:
            # the encoder puts a space before each text; a line break in front keeps that space apart
            spaced = parts.str[0].isin([" ", "▁"])
            whole = parts.where(~spaced, parts.str[1:]).where(spaced, "\n" + parts)
            sizes = pd.Series([len(x) for x in encoder.encode(whole.tolist(), num_threads=1)], parts.index)
            # a lone space: the encoder returns nothing for an empty text
            yield (sizes - 2 * ~spaced).mask(parts.str.len().eq(1) & spaced, 1).astype("int32")

    return count


def _common_level(pieces: DataFrame, most: int) -> int:
    """Smallest use level that at most ``most`` pre-tokens reach, from at most 512 counts."""
    levels = pieces.where(F.octet_length("part") <= COMMON_BYTES).groupBy("level").count().collect()
    least, total = 512, 0
    for level, n in sorted(map(tuple, levels), reverse=True):
        total += n
        if total > most:
            break
        least = level
    return least


def token_counts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                 common: int = COMMON) -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` of every id, for a SentencePiece model with byte fallback.

    The most frequent pre-tokens, a bounded number, meet the texts in memory;
    the long tail is joined to its frequencies per document by shuffle. Null
    and empty texts have no tokens. Rows that share an id (null included)
    count as one document: their sums. Other columns are ignored; an empty
    table gives no rows.
    """
    with open(model_file, "rb") as f:
        count = piece_counter(f.read())
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = docs.where("text != ''").select("id", F.explode(pretokens(F.col("text"))).alias("part"))
    breaks = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit("")))
    uses = parts.groupBy("part").agg(F.floor(F.log2(F.count(F.lit(1))) * 8).cast("int").alias("level"))
    pieces = stored(uses.select("part", "level", count("part").alias("pieces")), "tokens")
    is_common = (F.col("level") >= _common_level(pieces, common)) & (F.octet_length("part") <= COMMON_BYTES)
    often = F.broadcast(pieces.where(is_common).select("part", "pieces"))
    seldom = pieces.where(~is_common).select("part", "pieces")
    rare = (parts.join(often, "part", "left_anti").repartition("part").groupBy("part", "id").count()
            .join(seldom, "part").select("id", (F.col("count") * F.col("pieces")).alias("n")))
    return (docs.select("id", F.octet_length("text").cast("bigint").alias("bytes"), breaks.cast("bigint").alias("n"))
            .unionByName(parts.join(often, "part").select("id", F.col("pieces").cast("bigint").alias("n")),
                         allowMissingColumns=True)
            .unionByName(rare, allowMissingColumns=True)
            .groupBy("id").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("n_bytes"), F.sum("n").alias("n_tokens")))
