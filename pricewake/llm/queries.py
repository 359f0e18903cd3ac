"""Corpus jobs over the tables of one folder: documents, pages, embeddings and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.llm import (bpe, infilling, mixing, near_text, near_vectors, personal, quality, repeats, sketches,
                           toxicity, trie, url_trust, warc)

URL_RULES = (
    url_trust.Rule("com/", "allow"),
    url_trust.Rule("example.com/en/", "block"),
    url_trust.Rule("www.example.com/en/", "allow"),
    url_trust.Rule("net/es/", "block"),
    url_trust.Rule("net/fr/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix at one and a half times the corpus takes."""
    return mixing.mix_sizes(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules and by the trust of its host."""
    return url_trust.judge_urls(table(spark, folder, "pages"), URL_RULES)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC and list what the archives hold."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_text.near_duplicates(table(spark, folder, "documents"), words=2)


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """The multilingual byte-level vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode its ids again."""
    return bpe.round_trip(table(spark, folder, "documents"), vocabulary())


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of labelled documents: 0 toxic, 1 junk, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.select_good(docs, ratings(spark, folder)).drop("text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by form and by learned contexts."""
    return personal.find_spans(table(spark, folder, "documents"))


def near_vectors_of(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_vectors.near_duplicates(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur again."""
    return repeats.removal_report(table(spark, folder, "documents"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they are."""
    return sketches.compare_edits(table(spark, folder, "documents"))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every document for fill-in-the-middle training and restore it again."""
    return infilling.example_digests(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    return toxicity.held_out_scores(table(spark, folder, "documents"), table(spark, folder, "labels").select("doc_id", "toxic"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every shared beginning of the conversations, with what sharing it saves."""
    return trie.prefix_tree(trie.with_shared_openings(trie.turn_marks(table(spark, folder, "conversations"))))
