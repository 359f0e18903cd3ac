"""Which words of filings go with price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.functions import fold_text


def word_reactions(events: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per word found in the ``text`` of ``events`` (text, target, car_6).

    Words are the longest runs of a-z in the folded text, each counted once per
    event. ``lift`` is the share of moved events (target not 0) among those with the
    word, divided by the share among all events; null if none moved. ``listed``
    says whether ``terms`` (term) has the word. Sums are formed before the
    shuffle, so a word of nearly all texts costs a row per task.
    """
    moved = lambda c: F.count(F.when(F.col(c) != 0, 1))
    everywhere = events.agg(moved("target").alias("moved"), F.count("*").alias("events")).first()
    share = everywhere["moved"] / everywhere["events"] if everywhere["moved"] else None
    word = F.explode(F.array_distinct(F.regexp_extract_all(fold_text(F.coalesce("text", F.lit(""))), F.lit("[a-z]+"), F.lit(0))))
    counted = events.select(word.alias("word"), "target", "car_6").groupBy("word").agg(
        F.count("*").alias("events"), moved("target").alias("moved"),
        F.count(F.when(F.col("target") == 1, 1)).alias("ups"), F.count(F.when(F.col("target") == -1, 1)).alias("downs"),
        F.avg("car_6").alias("mean_car_6"), F.stddev_samp("car_6").alias("std_car_6"))
    listed = terms.select(F.col("term").alias("word"), F.lit(True).alias("listed")).distinct()
    return counted.join(listed, "word", "left").select(
        *counted.columns, (F.col("moved") / F.col("events") / F.lit(share).cast("double")).alias("lift"),
        F.coalesce("listed", F.lit(False)).alias("listed"))
