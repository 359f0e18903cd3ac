"""The whole corpus pipeline, and corpus functions on tables with clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewake.llm import bpe, mixing, near_text, personal, quality, queries, repeats

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the functions use for columns of their own.
CLASHING = ("draw", "target", "copies", "kept", "grade", "p_best", "times", "any", "learned", "key", "spans", "ids", "made",
            "n_spans", "a.b")


def sentence(rng: random.Random, words: str, n: int = 40) -> str:
    return " ".join(rng.choice(words.split()) + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def good_and_junk() -> list[tuple[int, str, int]]:
    """Invented texts (doc_id, text, grade) of three vocabularies."""
    rng = random.Random(4)
    kinds = ("vile nasty brute", "click buy now offer", "river stone garden market letter window")
    return [(i, f"{kinds[i % 3].split()[0]} {sentence(rng, kinds[i % 3])}", i % 3) for i in range(90)]


def test_pipeline_from_documents_to_ids(spark, tmp_path, good_and_junk):
    rows = [(i, t, "en", "web" if i % 2 else "books", len(t)) for i, t, _ in good_and_junk]
    long_copy = rows[2][1] + " more"
    # Made-up address; nulls, a repeated row, a near copy and an empty text.
    rows += [(200, long_copy, "en", None, None), rows[5], (201, None, None, None, None), (202, "", "en", "web", 0),
             (203, rows[8][1][::-1] + " " + rows[11][1] + " write to nobody@example.org", "en", "books", 1), (None, "river", "en", "web", 5)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(g == 2), int(g == 0)) for i, _, g in good_and_junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = queries.table(spark, str(tmp_path), "documents")
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    kept = {r["doc_id"] for r in good.select("doc_id").collect()}
    grades = {i: g for i, _, g in good_and_junk}
    assert good.columns == docs.columns
    assert {i for i in kept if grades.get(i) is not None} == {i for i, g in grades.items() if g == 2}

    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.columns == [*docs.columns, "ids", "n_tokens"]
    out = bpe.decode(done, queries.vocabulary()).collect()
    assert out and all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in out)
    assert {r["doc_id"] for r in out} <= kept - {200}
    assert not any("nobody@" in (r["text"] or "") for r in out)


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_few_ratings_do_not_reject_everything(spark, good_and_junk):
    docs = spark.createDataFrame([r[:2] for r in good_and_junk], "doc_id long, text string")
    ratings = lambda n: spark.createDataFrame([(i, g) for i, _, g in good_and_junk[:n]], "doc_id long, grade int")
    kept = {r["doc_id"] for r in quality.only_good(docs, ratings(30)).collect()}
    assert kept == {i for i, _, g in good_and_junk if g == 2}
    # Two ratings teach nothing, so nothing is rejected.
    assert quality.only_good(docs, ratings(2)).count() == len(good_and_junk)


def test_clashing_columns_come_back_unchanged(spark, good_and_junk):
    docs = spark.createDataFrame([(i, t, "web") for i, t, _ in good_and_junk], "doc_id long, text string, source string")
    marked = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
    ratings = spark.createDataFrame([(i, g) for i, _, g in good_and_junk], "doc_id long, grade int")
    for work, added in ((mixing.mixed, ()), (near_text.without_near_duplicates, ()), (personal.redact, ()),
                        (lambda d: quality.only_good(d, ratings), ()),
                        (lambda d: quality.select_good(d, ratings), ("expected_grade", "p_best", "kept")),
                        (repeats.without_repeats, ("kept", "n_spans")),
                        (lambda d: bpe.encode(d, queries.vocabulary()), ("ids",))):
        got = work(marked)
        own = [c for c in CLASHING if c not in added]
        assert sorted(got.columns) == sorted({*marked.columns, *added})
        rows = got.collect()
        assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in own)
