"""The archive of filing documents: stored files, fetched ones, and the readable text of each.

What the web returned is a table (url, status, content), whoever fetched it.
Only addresses and states are used to decide what to keep; contents are joined
last, by address, and read into text where they are. Fetched files are appended to a folder,
so a later run looks only for what is still missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions import pdf
from pricewake.functions.shipping import ship_by_value
from pricewake.operators.dedup import keep_one
from pricewake.operators.documents import wanted_documents
from pricewake.operators.joins import broadcast_if_small
from pricewake.sources.sinks import read_if_there, write_table

ARCHIVE_COLUMNS = ("path", "origin", "source_url", "bytes", "text")


def with_text(files: DataFrame) -> DataFrame:
    """``files`` with ``text``, the readable text of ``content``, in place of the content itself."""
    others = [c for c in files.columns if c != "content"]
    source = files.select(*others, "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = pa.array([pdf.document_text(c.as_py()) for c in part.column(len(others))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*others, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.drop("content").schema)
    return source.mapInArrow(run, f"{schema}, text string")


def judged_fetches(wanted: DataFrame, responses: DataFrame) -> DataFrame:
    """(ingest_seq, path, url, status) of each wanted document: 'fetched', 'skipped' or 'failed'.

    The download link is preferred to the viewer link. A missing response or a status of 400 and above
    is a failure. Of filings that share a document the first success counts, the others are skipped.
    """
    filled = lambda c: F.when(F.coalesce(F.col(c), F.lit("")) != "", F.col(c))
    asked = wanted.select("ingest_seq", "document_name", F.coalesce(filled("download_url"), filled("document_url")).alias("url"),
                          F.concat(F.lit("filings/"), "company", F.lit("/"), "document_name").alias("path"))
    states = responses.groupBy("url").agg(F.min("status").alias("code"))
    seen = asked.join(states, "url", "left").withColumn("ok", F.coalesce(F.col("code") < 400, F.lit(False)))
    first = seen.filter("ok").groupBy("document_name").agg(F.min("ingest_seq").alias("first"))
    status = F.when(~F.col("ok"), "failed").when(F.col("ingest_seq") == F.col("first"), "fetched").otherwise("skipped")
    return seen.join(first, "document_name", "left").select("ingest_seq", "path", "url", status.alias("status"))


def complete_archive(silver_filings: DataFrame, files: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """Add what is missing to the archive in ``folder`` and return (ingest_seq, path, url, status) of this run's fetches.

    ``files`` (path, content) are documents stored elsewhere; ``folder`` holds
    the fetched ones as (path, source_url, content). Nothing is fetched twice.
    """
    held = read_if_there(files.sparkSession, f"{folder}/files")
    known = files.select("path") if held is None else files.select("path").union(held.select("path"))
    statuses = judged_fetches(wanted_documents(silver_filings, known), responses.select("url", "status")).checkpoint()
    new = statuses.filter("status = 'fetched'").select("path", "url")
    bodies = keep_one(responses.filter("status < 400").select("url", "status", "content"), ("url",), [F.col("status")])
    fetched = bodies.join(broadcast_if_small(new), "url").select("path", F.col("url").alias("source_url"), "content")
    write_table(fetched, f"{folder}/files", mode="append")
    return statuses


def archive_texts(files: DataFrame, folder: str) -> DataFrame:
    """One row per file of the archive: path, origin, source_url, bytes, text."""
    stored = files.select("path", F.lit("stored").alias("origin"), F.lit(None).cast("string").alias("source_url"), "content")
    held = read_if_there(files.sparkSession, f"{folder}/files")
    if held is not None:
        stored = stored.union(held.select("path", F.lit("fetched"), "source_url", "content"))
    return with_text(stored.withColumn("bytes", F.octet_length("content").cast("long"))).select(*ARCHIVE_COLUMNS)


ship_by_value(__name__)
ship_by_value(pdf.__name__)
