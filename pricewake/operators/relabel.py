"""Label pending events and keep the answers, so that nothing is labelled twice.

The labeller is the caller's: a function from rows (event_id, subject, text,
category, ...) to the same rows with sentiment, intensity, materiality and
error. Events are labelled in parts, and each part's answers are appended to a
log before the next one starts. After a stop only unfinished parts are asked again;
events whose labelling failed are asked again by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions import fold_text
from pricewake.operators import external
from pricewake.operators.events import Lexicon, keyword_intensity, keyword_sentiment
from pricewake.operators.labels import merge_label_cache, sanitize_labels
from pricewake.sources.sinks import read_if_there, write_table

RowLabeller = Callable[[DataFrame], DataFrame]
CACHE_COLUMNS = ("ingest_seq", "event_id", "sentiment", "intensity", "materiality", "text_source", "has_text", "error")
PARTS = 4


def keyword_labeller(lexicon: Lexicon) -> RowLabeller:
    """Labels from the lexicon's terms in subject and text; materiality is the share of all terms found."""
    rules = [terms for _, terms in lexicon.category_rules] + [lexicon.positive, lexicon.negative, lexicon.strong]
    terms = sorted({t for rule in rules for t in rule})

    def label(rows: DataFrame) -> DataFrame:
        said = F.concat(F.coalesce("subject", F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))
        found = sum((F.col("_said").contains(t).cast("int") for t in terms), F.lit(0))
        return rows.withColumn("_said", fold_text(said)).withColumns({
            "sentiment": keyword_sentiment(F.lit(""), F.col("_said"), lexicon),
            "intensity": keyword_intensity(F.col("category"), F.lit(""), F.col("_said"), lexicon),
            "materiality": found / F.lit(float(max(len(terms), 1))),
            "error": F.lit(None).cast("string")}).drop("_said")

    return label


def calling_labeller(answer: external.Labeller, tries: int = 5, partitions: int | None = None) -> RowLabeller:
    """Labels from ``answer(subject, text)``, an outside service asked once per event; failures become error rows."""
    return lambda rows: external.batch_label(rows, answer, tries=tries, partitions=partitions)


def event_texts(pending: DataFrame, responses: DataFrame, matched: DataFrame) -> DataFrame:
    """``pending`` with text, text_source and has_text: the linked document's text, else that of the matching one.

    ``responses``: (url, text) of what the events' download links returned; ``matched``: (event_id, match_text).
    """
    filled = lambda c: F.coalesce(F.col(c), F.lit("")) != ""
    found = (pending.join(responses.select(F.col("url").alias("download_url"), F.col("text").alias("link_text")), "download_url", "left")
             .join(matched, "event_id", "left"))
    source = F.when(filled("link_text"), "link").when(filled("match_text"), "match").otherwise("none")
    return found.withColumn("text_source", source).withColumn(
        "text", F.when(source == "link", F.col("link_text")).when(source == "match", F.col("match_text")).otherwise("")
    ).withColumn("has_text", F.col("text_source") != "none").drop("link_text", "match_text")


def label_log(like: DataFrame, folder: str) -> DataFrame:
    """Answers of all runs so far, in the layout of the label cache."""
    held = read_if_there(like.sparkSession, folder)
    return like.limit(0).select(*CACHE_COLUMNS) if held is None else held.select(*CACHE_COLUMNS)


def label_in_parts(pending: DataFrame, labeller: RowLabeller, folder: str, parts: int = PARTS) -> None:
    """Label ``pending`` part by part and append the answers to the log in ``folder``.

    Answers are numbered by their time in microseconds, later than anything that was collected.
    """
    part = F.pmod(F.xxhash64("event_id"), F.lit(parts))
    for i in range(parts):
        answers = labeller(pending.filter(part == i))
        write_table(answers.select(F.unix_micros(F.current_timestamp()).alias("ingest_seq"), *CACHE_COLUMNS[1:]), folder, mode="append")


def refreshed_cache(cache: DataFrame, folder: str) -> DataFrame:
    """The label cache with the log's answers: one row per event."""
    return merge_label_cache(sanitize_labels(cache.select(*CACHE_COLUMNS).unionByName(label_log(cache, folder))))
