"""Readable text of documents, the document archive and labelling runs, on made-up files."""

from __future__ import annotations

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from pricewake.functions.pdf import document_text
from pricewake.operators import archive, relabel


def made_up_pdf(*pages: bytes, picture: bytes = b"") -> bytes:
    out = b"%PDF-1.4\n%\xe2\xe3\n"
    if picture:
        out += b"1 0 obj\n<< /Subtype /Image /Filter /FlateDecode >>\nstream\n" + zlib.compress(picture) + b"\nendstream\nendobj\n"
    for i, page in enumerate(pages):
        packed = i % 2 == 0
        out += b"2 0 obj\n<< %s >>\nstream\r\n" % (b"/Filter /FlateDecode" if packed else b"")
        out += (zlib.compress(page) if packed else page) + b"\nendstream\nendobj\n"
    return out + b"%%EOF"


def test_text_of_documents():
    shown = b"BT /F1 10 Tf 1 0 Td (S\xc3\xa3o \\(Paulo\\) (a\\\\b)) Tj T* [(Hel) -20 (lo) -300 (you)] TJ <4F6b> Tj (next\\040line) ' ET"
    assert document_text(made_up_pdf(shown, b"BT (two) Tj ET", b"(not shown) pop (three)Tj", picture=b"(x) Tj")) == (
        "São (Paulo) (a\\b) Hello you Ok next line two three")
    # Compressed bytes that hold an end mark by chance.
    stored = zlib.compressobj(0)
    body = stored.compress(b"(before) Tj endstream (after) Tj") + stored.flush()
    assert document_text(b"%PDF-1 obj << /FlateDecode >> stream\n" + body + b"\nendstream") == "before after"
    assert document_text(b"%PDF no streams <b>here") == "%PDF no streams here"
    assert document_text(b"%PDF obj /FlateDecode stream\nbroken endstream") == "%PDF obj /FlateDecode stream broken endstream"
    assert document_text(b"<p>Lucro\n</p>\xe9 <br> recorde ") == "Lucro recorde" and document_text(None) == ""


def test_archive_fetches_only_what_is_missing(spark, tmp_path):
    at = dt.datetime(2024, 3, 5)
    filings = spark.createDataFrame(
        [(1, "ACME", at, "Fact", "http://a", "", ), (2, "ACME", at, "Fact", "http://b", ""), (3, "ACME", at, "Fact", "http://c", ""),
         (4, "ACME", at, "Notice", "", "http://v"), (5, "ACME", at, "Held", "http://h", ""), (6, "ACME", at, "Lost", "http://x", "")],
        "ingest_seq long, company string, filed_ts timestamp_ntz, category string, download_url string, document_url string")
    files = spark.createDataFrame([("filings/run1/ACME/ACME_05-03-2024_held.pdf", b"held")], "path string, content binary")
    web = [("http://a", 404, b"no"), ("http://b", 200, b"<i>b</i>"), ("http://c", 200, b"c"), ("http://h", 200, b"h")]
    schema = "url string, status int, content binary"
    run = lambda rows: {r["ingest_seq"]: r["status"] for r in archive.complete_archive(
        filings, files, spark.createDataFrame(rows, schema), str(tmp_path)).collect()}
    assert run(web) == {1: "failed", 2: "fetched", 3: "skipped", 4: "failed", 6: "failed"}
    assert run([*web, ("http://v", 200, b"")]) == {4: "fetched", 6: "failed"}
    assert run(web) == {6: "failed"}
    got = {r["path"].rpartition("_")[2]: tuple(r)[1:] for r in archive.archive_texts(files, str(tmp_path)).collect()}
    assert got == {"held.pdf": ("stored", None, 4, "held"), "fact.pdf": ("fetched", "http://b", 8, "b"),
                   "notice.pdf": ("fetched", "http://v", 0, "")}


def test_a_stopped_labelling_run_repeats_nothing(spark, tmp_path):
    cache = spark.createDataFrame([(1, "old", "positive", "mild", 0.5, "link", True, None), (2, "e1", None, None, None, None, None, "down")],
                                  "ingest_seq long, event_id string, sentiment string, intensity string, materiality double, "
                                  "text_source string, has_text boolean, error string")
    events = spark.createDataFrame([(f"e{i}", "s", "t", "mna", "none", False) for i in range(20)],
                                   "event_id string, subject string, text string, category string, text_source string, has_text boolean")
    asked, folder = [], str(tmp_path / "log")

    def labeller(stop_after: int, broken: str = ""):
        def label(rows):
            if len(asked) >= stop_after:
                raise RuntimeError("stopped")
            asked.append({r["event_id"] for r in rows.collect()})
            failed = F.col("event_id") == broken
            return rows.withColumns({"sentiment": F.when(~failed, "negative"), "intensity": F.lit("severe"), "materiality": F.lit(0.1),
                                     "error": F.when(failed, "made-up failure")})
        return label

    def run(label) -> set[str]:
        done = relabel.refreshed_cache(cache, folder).filter("ok").select("event_id")
        relabel.label_in_parts(events.join(done, "event_id", "left_anti"), label, folder)
        return {r["event_id"] for r in relabel.refreshed_cache(cache, folder).filter("ok").collect()}

    with pytest.raises(RuntimeError):
        run(labeller(2))
    first = set().union(*asked)
    assert first and len(first) < 20
    asked.clear()
    assert run(labeller(99, broken="e1" if "e1" not in first else "none")) | {"e1"} == {"old", *(f"e{i}" for i in range(20))}
    assert not first & set().union(*asked)
    asked.clear()
    assert len(run(labeller(99))) == 21 and set().union(*asked) <= {"e1"}
    assert relabel.refreshed_cache(cache, folder).count() == 21


def test_keyword_labels_follow_subject_and_text(spark):
    from pricewake.operators.events import Lexicon
    lexicon = Lexicon((("mna", ("merger",)),), ("record",), ("loss", "fine"), ("bankruptcy",))
    rows = spark.createDataFrame([("Lóss", "fine merger", "mna"), ("record", "BANKRUPTCY", "x"), (None, None, "x")],
                                 "subject string, text string, category string")
    got = [(r["sentiment"], r["intensity"], r["materiality"]) for r in relabel.keyword_labeller(lexicon)(rows).collect()]
    assert got == [("negative", "moderate", 0.6), ("positive", "severe", 0.4), ("neutral", "mild", 0.0)]
