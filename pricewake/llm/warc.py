"""Write pages as WARC archives and read them back, in chunks.

A payload longer than ``chunk_chars`` becomes several records, as the WARC
standard's segments: the first carries the page's type, the others are
continuations with the first one's id and their own number. No task builds or
parses more than one chunk of a record, and a digest over all chunks is carried
along while they stream past in order.

Archives are gzipped text files in which each record starts with ``WARC/1.0``
and a line end. The reader cuts files there, so the writer keeps that text out of
everything else: a payload that holds it is cut into chunks inside it, and in
addresses its point is escaped.

Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
the smallest page_id is stored; the others are revisits that refer to it.
Defined cases: a null payload is empty; a null url is left out of the header;
repeated rows of one page_id are all stored; null page ids come last; an empty
table gives an empty archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.tables import fresh_path

START = "WARC/1.0\r\n"
INSIDE_START = r"(?<=WARC/1\.)(?=0)"
CHUNK_CHARS = 32_768


def with_first_page(pages: DataFrame, revisit_bytes: int = 100) -> DataFrame:
    """Rows (page_id, url, payload, digest, payload_bytes, first_id); first_id is set for revisits."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    firsts = (rows.filter(F.col("payload_bytes") >= revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    later = F.coalesce(F.col("first_id") < F.col("page_id"), F.col("first_id").isNotNull())
    return rows.join(firsts, "digest", "left").withColumn("first_id", F.when(later, F.col("first_id")))


def record_id(page_id: Column, digest: Column) -> Column:
    """A urn:uuid made from the page's id and payload."""
    key = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def write_archives(pages: DataFrame, path: str, chunk_chars: int = CHUNK_CHARS, revisit_bytes: int = 100) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files in the folder ``path``."""
    rows = with_first_page(pages, revisit_bytes).withColumns({
        "id": record_id(F.col("page_id"), F.col("digest")),
        "stored": F.when(F.col("first_id").isNull(), F.col("payload")).otherwise("")})
    cut = lambda piece: F.regexp_extract_all(piece, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    chunks = F.flatten(F.transform(F.split("stored", INSIDE_START), cut))
    chunks = F.when(F.size(chunks) > 0, chunks).otherwise(F.array(F.lit("")))
    rows = rows.withColumn("chunks", chunks).withColumn("n", F.size("chunks")).select(
        "*", F.posexplode("chunks").alias("at", "block")).drop("chunks", "payload", "stored")
    first, several = F.col("at") == 0, F.col("n") > 1
    field = lambda name, value, when: F.when(when & value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")))
    text = lambda c: F.col(c).cast("string")
    header = F.concat_ws(
        "",
        field("WARC-Type", F.when(~first, "continuation").when(F.col("first_id").isNull(), "response")
              .otherwise("revisit"), F.lit(True)),
        field("WARC-Record-ID", F.when(first, F.col("id")).otherwise(
            record_id(F.concat_ws("/", F.col("id"), text("at")), F.col("digest"))), F.lit(True)),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(True)),
        field("WARC-Target-URI", F.regexp_replace(F.regexp_replace("url", r"[\x00-\x20]", ""), r"WARC/1\.0", "WARC/1%2E0"), first),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")), first),
        field("WARC-Refers-To", record_id(F.col("first_id"), F.col("digest")), first & F.col("first_id").isNotNull()),
        field("WARC-Segment-Number", (F.col("at") + 1).cast("string"), several),
        field("WARC-Segment-Origin-ID", F.col("id"), ~first),
        field("WARC-Segment-Total-Length", text("payload_bytes"), several & (F.col("at") == F.col("n") - 1)),
        # Fields of this library: the page's own id, the page a revisit refers to, the payload's length.
        field("Page-ID", text("page_id"), first),
        field("Refers-To-Page", text("first_id"), first),
        field("Payload-Length", text("payload_bytes"), first),
        field("Content-Type", F.lit("text/html; charset=utf-8"), F.lit(True)),
        field("Content-Length", F.octet_length("block").cast("string"), F.lit(True)))
    rows.select(F.concat(F.lit(START), header, F.lit("\r\n"), F.col("block"), F.lit("\r\n")).alias("value")) \
        .write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: its header fields and block."""
    raw = spark.read.option("lineSep", START).text(path).filter("value <> ''")
    header = F.substring_index("value", "\r\n\r\n", 1)
    field = lambda name: F.regexp_extract(F.col("header"), rf"(?:^|\r\n){name}: ([^\r]*)", 1)
    block = F.expr("substring(value, char_length(header) + 5, char_length(value) - char_length(header) - 8)")
    number = lambda name: F.expr(f"try_cast({name} as bigint)")
    names = {"type": "WARC-Type", "id": "WARC-Record-ID", "origin": "WARC-Segment-Origin-ID",
             "segment": "WARC-Segment-Number", "digest": "WARC-Payload-Digest", "page_id": "Page-ID",
             "refers_to": "Refers-To-Page", "payload_bytes": "Payload-Length", "block_bytes": "Content-Length"}
    rows = raw.withColumn("header", header).select(*[field(v).alias(k) for k, v in names.items()], block.alias("block"))
    return rows.withColumns({k: number(k) for k in ("segment", "page_id", "refers_to", "payload_bytes", "block_bytes")})


def chunk_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest and length of each record whose chunks arrive in order; repeated chunks count once."""
    current, at, size, running = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for record, segment, block in zip(batch["record"], batch["segment"], batch["block"]):
            if record != current:
                if current is not None:
                    done.append((current, running.hexdigest(), size))
                current, at, size, running = record, 0, 0, hashlib.sha256()
            if segment > at:
                data = block.encode()
                running.update(data)
                at, size = segment, size + len(data)
        yield pd.DataFrame(done, columns=["record", "read_digest", "read_bytes"])
    if current is not None:
        yield pd.DataFrame([(current, running.hexdigest(), size)], columns=["record", "read_digest", "read_bytes"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Digest and length of stored payloads are computed from the blocks read;
    those of revisits come from their headers.
    """
    chunks = read_chunks(spark, path)
    parts = chunks.filter("segment is not null").select(
        F.when(F.col("type") == "continuation", F.col("origin")).otherwise(F.col("id")).alias("record"), "segment", "block")
    long = (parts.repartition("record").sortWithinPartitions("record", "segment")
            .mapInPandas(chunk_digests, "record string, read_digest string, read_bytes long"))
    stored = F.col("type") == "response"
    whole = stored & F.col("segment").isNull()
    pages = chunks.filter("type <> 'continuation'").select(
        "page_id", "id", F.col("type").alias("record_type"), "refers_to",
        F.when(whole, F.sha2("block", 256)).when(~stored, F.expr("substring(digest, 8)")).alias("digest"),
        F.when(whole, F.octet_length("block").cast("long")).when(~stored, F.col("payload_bytes")).alias("bytes"))
    return pages.join(long, pages["id"] == long["record"], "left").select(
        "page_id", F.coalesce("read_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("read_digest", "digest").alias("payload_digest"), "record_type", "refers_to")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and read them back."""
    path = fresh_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)


ship_by_value(__name__)
