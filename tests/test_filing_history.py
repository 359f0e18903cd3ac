"""Versions of filings and reactions to their words, on small made-up rows."""

from __future__ import annotations

import re
import statistics

from pyspark.sql import functions as F

from pricewake.operators import refine
from pricewake.operators.versions import filing_versions, filings_as_of
from pricewake.operators.words import word_reactions
from pricewake.sources.tables import read_table


def test_any_earlier_state_can_be_rebuilt(spark, data_root):
    records = read_table(spark, f"{data_root}/odd", "filing_records")
    versions = filing_versions(records).cache()
    assert versions.agg(F.sum("copies")).first()[0] == records.count()
    last = records.agg(F.max("ingest_seq")).first()[0]
    state = ["document_url", "filed_at", "company", "subject", "status", "version"]
    for seq in (0, last // 3, last):
        then = refine.silver_filings(records.filter(F.col("ingest_seq") <= seq)).select(*state)
        assert filings_as_of(versions, seq).select(*state).exceptAll(then).isEmpty()
        assert then.exceptAll(filings_as_of(versions, seq).select(*state)).isEmpty()


def test_return_to_earlier_content_is_a_new_version(spark):
    rows = [(1, "u", "t", "c", "a", "1"), (2, "u", "t", "c", "a", "2"), (3, "u", "t", "c", None, "3"), (4, "u", "t", "c", "a", "4"),
            (5, None, None, None, None, None), (6, None, None, None, None, "6")]
    records = spark.createDataFrame(rows, "ingest_seq long, document_url string, filed_at string, company string, subject string, collected_at string")
    got = [tuple(r) for r in filing_versions(records).orderBy("from_seq").select(
        "from_seq", "to_seq", "version_no", "copies", "changed").collect()]
    assert got == [(1, 3, 1, 2, []), (3, 4, 2, 1, ["subject"]), (4, None, 3, 1, ["subject"]), (5, None, 1, 2, [])]
    assert filing_versions(records.limit(0)).count() == 0


def test_word_reactions_equal_counting_by_hand(spark):
    rows = [("Lucro récord, lucro!", 1, 0.2), ("fine2fine LUCRO", -1, -0.1), ("42 --", 0, 0.0), (None, 1, 0.3), ("fine", 0, 0.01)]
    events = spark.createDataFrame(rows, "text string, target int, car_6 double")
    terms = spark.createDataFrame([("lucro",), ("lucro",), ("loss",)], "term string")
    got = {r["word"]: r for r in word_reactions(events, terms).collect()}
    plain = lambda t: set(re.findall("[a-z]+", (t or "").lower().replace("é", "e")))
    assert set(got) == {w for t, _, _ in rows for w in plain(t)}
    for word, r in got.items():
        found = [(t, c) for text, t, c in rows if word in plain(text)]
        moves = [t for t, _ in found if t]
        assert (r["events"], r["moved"], r["ups"], r["downs"]) == (len(found), len(moves), moves.count(1), moves.count(-1))
        assert abs(r["lift"] - len(moves) / len(found) / (3 / 5)) < 1e-12 and r["listed"] == (word == "lucro")
        assert (r["std_car_6"] is None) if len(found) == 1 else abs(r["std_car_6"] - statistics.stdev(c for _, c in found)) < 1e-12
    assert {r["lift"] for r in word_reactions(events.filter("target = 0"), terms).collect()} == {None}
    assert word_reactions(events.limit(0), terms).count() == 0
