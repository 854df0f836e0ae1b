"""WARC archives: write pages with one copy of every payload, read archives
back, and resolve revisit records to the responses that they repeat."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm.tables import stored
from topiclens.session import spread

# Payloads of fewer bytes are written again each time; a revisit record would be no smaller.
LEAST_BYTES = 100
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:topiclens:page:"


def _digest(payload: Column) -> Column:
    return F.sha2(payload.cast("binary"), 256)


def _opening(archive: str) -> str:
    """First two lines of every record. The archive's random id makes them a
    separator that no payload holds."""
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def first_pages(pages: DataFrame) -> DataFrame:
    """``digest`` and smallest ``page_id`` of each payload that several of
    ``pages(page_id, html)`` share. Only digests are shuffled, summed up first."""
    payload = F.coalesce("html", F.lit(""))
    long = pages.where(F.octet_length(payload) >= LEAST_BYTES).select("page_id", _digest(payload).alias("digest"))
    shared = long.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
    return stored(shared.where("copies > 1").drop("copies"), "warc-originals")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a WARC record for each of ``pages(page_id, url, html)`` to gzip
    files in the new folder ``path``.

    Of pages with equal payloads the one with the smallest page_id becomes a
    response, the others revisits that refer to it. Null html is an empty
    payload, a null url leaves its header out. Rows that repeat a page_id and
    its payload are all responses or all revisits.
    """
    originals = first_pages(pages).withColumnRenamed("digest", "shared_digest")
    page = spread(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")))
    page = page.withColumn("digest", _digest(F.col("payload")))
    page = page.join(originals, F.col("digest") == F.col("shared_digest"), "left")
    revisit = F.col("shared_digest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\n"),
        F.lit("Content-Length: "), F.octet_length("payload").cast("string"), F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    # Line ends and blanks cannot stand in a header.
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit(_opening(str(uuid.uuid4()))),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", uri), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(
            header("WARC-Profile", F.lit(PROFILE)),
            header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("original").cast("string"), F.lit(">"))),
        )).otherwise(""),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"),
    )
    # Two line ends close a record: the text writer adds them.
    written = page.withColumn("block", block).select(record.alias("value"))
    written.write.option("lineSep", END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive of :func:`write_archive`: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``digest`` (as the header has it) and
    ``payload``, null in revisits. An archive without records gives no rows."""
    first = spark.read.option("lineSep", "\r\n").text(path).where("value like 'WARC-Warcinfo-ID: <urn:uuid:%'").first()
    archive = first.value.partition("uuid:")[2].rstrip(">") if first else "none"
    pieces = spark.read.option("lineSep", _opening(archive)).text(path).where("value <> ''")
    head = F.substring_index("value", END, 1)
    parts = pieces.select(head.alias("head"), F.expr("substr(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)").alias("block"))

    def header(name: str, pattern: str = "([^\r]*)") -> Column:
        return F.regexp_extract("head", f"(?:^|\n){name}: {pattern}", 1)

    number = lambda name: header(name, f"<{RECORD_ID}([0-9-]*)>").try_cast("bigint")
    body = F.expr("substr(block, length(substring_index(block, '\\r\\n\\r\\n', 1)) + 5)")
    payload = F.expr("substr(body, 1, length(body) - 4)")  # without the two line ends that close the record
    return parts.withColumn("body", body).select(
        number("WARC-Record-ID").alias("page_id"),
        F.nullif(header("WARC-Target-URI"), F.lit("")).alias("url"),
        header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        header("WARC-Payload-Digest", "sha256:([0-9a-f]*)").alias("digest"),
        F.when(header("WARC-Type") == "response", payload).alias("payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Size and digest of the full payload of each of ``records``, those of a
    revisit taken from the response that it repeats.

    Responses carry the digest of the payload as read, not as declared. A
    revisit whose response is missing has null ``payload_bytes``.
    """
    own = F.when(F.col("record_type") == "response", _digest(F.col("payload"))).otherwise(F.col("digest"))
    heads = stored(
        records.select("page_id", "record_type", "refers_to", own.alias("payload_digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes")),
        "warc-headers",
    )
    responses = heads.where("record_type = 'response'")
    known = responses.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = heads.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = revisits.join(stored(known, "warc-payloads"), "payload_digest", "left")
    return responses.unionByName(resolved)
