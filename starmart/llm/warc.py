"""WARC archives of web pages: writing with revisit records, and reading back in parallel.

Archives are written by Spark's text writer, one file per task, so failed
tasks leave nothing behind. A reader that starts inside a file cannot tell a
record from a page that contains one. So every place that looks like a record
is read as a link from its offset to the offset behind its stated length, and
only what can be reached from the file's start is a record. Links that simply
follow one another are first merged into runs; pointer jumping follows the
few that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import sent_if_small, stored

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
_ID = "urn:page:"
_GAP = len(END + MAGIC)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 digits, without a prefix."""
    digest = F.sha1(F.encode(payload, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digest, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, date: str, body: Column, *fields: Column) -> Column:
    """A record without its magic's line and closing breaks."""
    head = F.concat(F.lit(f"WARC-Type: {kind}\r\nWARC-Record-ID: <{_ID}"), F.col("name"),
                    F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit(f"\r\nWARC-Date: {date}\r\n"), *fields,
                    F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
                    F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "))
    return F.concat(head, F.octet_length(body).cast("string"), F.lit(END), body)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", min_payload: int = 0) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_payload`` bytes, the one
    with the largest key is a response and the others are revisits of it,
    without payload. A null payload is empty, a null URL too; line breaks in
    URLs become spaces. Pages without a key get a record id of their own that
    reads back as null, and no revisit refers to them. Rows that repeat a key
    and payload are written each.
    """
    rows = pages.select(
        F.col(key).alias("page"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    shared = stored(rows.where(F.octet_length("payload") >= min_payload).groupBy("digest")
                    .agg(F.max("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "warc")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    unnamed = F.concat(F.lit("unnamed-"), F.monotonically_increasing_id().cast("string"))
    joined = (rows.join(sent_if_small(shared, 120), "digest", "left")
              .withColumn("name", F.coalesce(F.col("page").cast("string"), unnamed)))
    response = _record("response", date, F.concat(http, F.col("payload")))
    revisit = _record(
        "revisit", date, http,
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <" + _ID),
        F.col("first").cast("string"), F.lit(">\r\n"))
    (joined.select(F.concat(F.lit(MAGIC), F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page")), revisit).otherwise(response)))
     .write.option("lineSep", END).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``.

    Columns: ``page``, ``url``, ``type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``intact``: the stored bytes
    have the stated digest (null for revisits, which store none).
    """
    pieces = (spark.read.option("lineSep", END + MAGIC).text(path)
              .select("value", F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")))
    places = stored(_parsed(pieces).drop("value"), "warc")
    records = stored(_reachable(places), "warc")
    whole = records.where("is_record AND complete")
    parts = records.withColumn("broken", F.max(F.col("is_record") & ~F.col("complete")).over(
        Window.partitionBy("file", "record"))).where("broken").select("file", "block", "row", "at", "record")
    parts = stored(parts, "warc")
    # the payload of a broken record holds a magic line: its pieces are put together again
    mended = (pieces.join(sent_if_small(parts, 300), ["file", "block", "row"]).groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("all"))
              .select(F.array_join(F.col("all.value"), END + MAGIC).alias("value")))
    columns = ["page", "url", "type", "refers_to", "payload_bytes", "payload_digest", "intact"]
    return whole.select(columns).unionByName(_parsed(mended).select(columns))


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields of pieces, and what their payloads come to if the pieces hold them whole."""
    def field(name: str) -> Column:
        return F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r]*)", 1)

    split = pieces.withColumn("head", F.substring_index("value", END, 1))
    split = split.withColumn("rest", F.substr("value", F.char_length("head") + len(END) + 1))
    stated = split.select("*", F.octet_length("value").alias("bytes"), F.octet_length("head").alias("head_bytes"),
                          field("Content-Length").try_cast("bigint").alias("stated"), field("WARC-Type").alias("type"),
                          F.regexp_extract(field("WARC-Record-ID"), f"<{_ID}(.*)>", 1).try_cast("bigint").alias("page"),
                          F.regexp_extract(field("WARC-Refers-To"), f"<{_ID}(.*)>", 1).try_cast("bigint").alias("refers_to"),
                          field("WARC-Target-URI").alias("url"),
                          F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"))
    spare = F.octet_length("rest") - F.col("stated")  # the last record of a file keeps its closing breaks
    block = F.when(spare == len(END), F.substr("rest", F.lit(1), F.char_length("rest") - len(END))).otherwise(F.col("rest"))
    blocks = stated.select("*", F.coalesce(spare.isin(0, len(END)), F.lit(False)).alias("complete"), block.alias("block_"))
    http = F.substring_index("block_", END, 1)
    payload = F.substr("block_", F.char_length(http) + len(END) + 1)
    length = F.regexp_extract(http, r"Content-Length: (\d+)", 1).try_cast("bigint")
    return blocks.select("*", F.when(F.col("type") == "revisit", length).otherwise(F.octet_length(payload))
                         .alias("payload_bytes"),
                         F.when(F.col("type") != "revisit", base32_sha1(payload) == F.col("payload_digest")).alias("intact")
                         ).drop("head", "rest", "block_")


def _reachable(places: DataFrame) -> DataFrame:
    """The places with their offset ``at``, ``is_record``, and ``record``, the number of the record they lie in."""
    order = Window.partitionBy("file").orderBy("block", "row")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    text_at = F.coalesce(F.sum(F.col("bytes") + _GAP).over(before), F.lit(0))
    linked = (places.withColumn("text_at", text_at)
              .withColumn("at", F.greatest(F.col("text_at") - len(MAGIC), F.lit(0)))
              .withColumn("next", F.col("text_at") + F.col("head_bytes") + F.col("stated") + 2 * len(END))
              .withColumn("follows", F.coalesce(F.lag("next").over(order) == F.col("at"), F.lit(False)))
              .withColumn("leads", F.coalesce(F.lead("at").over(order) == F.col("next"), F.lit(False))))
    linked = stored(linked, "warc")
    targets = linked.where("NOT leads AND next IS NOT NULL").select("file", F.col("next").alias("at"),
                                                                    F.lit(True).alias("target")).distinct()
    runs = (linked.join(targets, ["file", "at"], "left")
            .withColumn("run", F.sum((~F.col("follows") | F.coalesce("target", F.lit(False))).cast("int")).over(order)))
    runs = stored(runs, "warc")
    jumps = runs.groupBy("file", "run").agg(F.min("at").alias("at"), F.max_by("next", "at").alias("next"))
    reached = _followed(stored(jumps, "warc")).select("file", "run", F.lit(True).alias("is_record"))
    return (runs.join(reached, ["file", "run"], "left").withColumn("is_record", F.coalesce("is_record", F.lit(False)))
            .withColumn("record", F.sum(F.col("is_record").cast("bigint")).over(order)))


def _followed(runs: DataFrame) -> DataFrame:
    """Runs that can be reached from the start of their file; each round doubles the length of the jumps."""
    reached, jumps, count = runs.where("at = 0"), runs.select("file", "at", "next"), -1
    while (now := reached.count()) != count:
        count = now
        further = reached.select("file", "at").join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = stored(reached.union(runs.join(further, ["file", "at"], "left_semi").select(runs.columns)).distinct(),
                         "warc")
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("after").alias("next")), "warc")
    return reached
