"""Model-label cache: sanitising, merging, and what still needs labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewake.config import INTENSITIES, SENTIMENTS
from pricewake.functions.text import strip_ws
from pricewake.operators.dedup import keep_one

LABEL_COLUMNS = ("ingest_seq", "event_id", "ok", "sentiment", "intensity", "materiality",
                 "text_source", "has_text", "error")


def sanitize_labels(cache: DataFrame) -> DataFrame:
    """Valid sentiment, intensity and materiality per row, or an error row.

    A row is ok when it has no error and a sentiment. Unknown sentiment ->
    neutral, unknown intensity -> mild; materiality null/NaN -> 0, else
    clamped to [0, 1]. The three label columns are null on error rows.
    """
    ok = F.col("error").isNull() & F.col("sentiment").isNotNull()
    sent = F.lower(strip_ws(F.col("sentiment")))
    inten = F.lower(strip_ws(F.col("intensity")))
    m = F.col("materiality")
    mat = F.when(m.isNull() | F.isnan(m), F.lit(0.0)).otherwise(F.least(F.greatest(m, F.lit(0.0)), F.lit(1.0)))
    return cache.select(
        "ingest_seq", "event_id", ok.alias("ok"),
        F.when(ok, F.when(sent.isin(*SENTIMENTS), sent).otherwise("neutral")).alias("sentiment"),
        F.when(ok, F.when(inten.isin(*INTENSITIES), inten).otherwise("mild")).alias("intensity"),
        F.when(ok, mat).alias("materiality"),
        "text_source", "has_text", "error",
    )


def merge_label_cache(labels: DataFrame) -> DataFrame:
    """One label per event: a success beats an error, then the latest arrival.

    Order-free and idempotent: merging the cache with itself gives the same rows.
    """
    return keep_one(labels, ("event_id",), [F.col("ok").desc(), F.col("ingest_seq").desc()]).select(
        "event_id", "ok", "sentiment", "intensity", "materiality", "text_source", "has_text",
        "error", "ingest_seq")


def pending_labels(events: DataFrame, merged: DataFrame) -> DataFrame:
    """Events with no successful label yet (failures are retried)."""
    done = merged.filter(F.col("ok")).select("event_id")
    return events.join(done, "event_id", "left_anti").select(
        "event_id", "symbol", "event_ts", "subject",
        F.coalesce(F.col("document_url"), F.lit("")).alias("document_url"))
