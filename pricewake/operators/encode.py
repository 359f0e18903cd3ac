"""Event encodings: category flags, ordinals, sector one-hot and session timing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.config import CATEGORIES

SENTIMENT_ORD = {"negative": -1, "neutral": 0, "positive": 1}
INTENSITY_ORD = {"mild": 1, "moderate": 2, "severe": 3}


def _ordinal(c: Column, mapping: dict[str, int]) -> Column:
    out = F.lit(0)
    for k, v in mapping.items():
        out = F.when(c == k, F.lit(v)).otherwise(out)
    return out.cast("int")


def sentiment_ord(c: Column) -> Column:
    return _ordinal(c, SENTIMENT_ORD)


def intensity_ord(c: Column) -> Column:
    return _ordinal(c, INTENSITY_ORD)


def category_flags(c: Column) -> list[Column]:
    return [c.eqNullSafe(cat).cast("int").alias(f"cat_{cat}") for cat in CATEGORIES]


def sector_vocabulary(events: DataFrame) -> DataFrame:
    """One row: the sorted distinct non-null sectors of all events."""
    return events.filter(F.col("sector").isNotNull()).agg(
        F.array_sort(F.collect_set("sector")).alias("sectors"))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (an aggregate) to every row.

    The row is a scalar subquery, evaluated once and read by every task; no
    join is planned. Its columns are null when the table is empty.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_row")).scalar()
    return df.withColumn("_row", packed).select("*", *[F.col("_row")[c].alias(c) for c in cols]).drop("_row")


def encode_categoricals(events: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Category indicators, tone and intensity ordinals, and a sector one-hot array.

    ``vocabulary`` (one row, ``sectors``) freezes the sector list, e.g. the
    one a model was trained with; unseen sectors encode as all zeros.
    """
    vocab = vocabulary if vocabulary is not None else sector_vocabulary(events)
    d = attach_row(events, vocab)
    d = d.withColumn("sectors", F.coalesce(F.col("sectors"), F.array().cast("array<string>")))
    onehot = F.transform("sectors", lambda s: F.coalesce(s == F.col("sector"), F.lit(False)).cast("int"))
    return d.select("event_id", *category_flags(F.col("category")),
                    sentiment_ord(F.col("sentiment")).alias("sentiment_ord"),
                    intensity_ord(F.col("intensity")).alias("intensity_ord"),
                    "sectors", onehot.alias("sector_onehot"))


def session_timing(events: DataFrame, open_hour: int = 10, close_hour: int = 17) -> DataFrame:
    """Hour, weekend flag, in-session (Mon-Fri, open <= hour < close) and off-hours flags."""
    hour = F.hour("event_ts")
    wd = F.weekday("event_ts")
    weekend = wd >= 5
    in_session = ~weekend & (hour >= open_hour) & (hour < close_hour)
    return events.select("event_id", in_session.cast("int").alias("in_session"),
                         (~weekend & ~in_session).cast("int").alias("off_hours"),
                         weekend.cast("int").alias("weekend"), hour.cast("int").alias("hour"))


def dataset_profile(events: DataFrame, columns: tuple[str, ...] = ("category", "sentiment", "intensity", "sector")
                    ) -> DataFrame:
    """Counts per value of each categorical column plus one overall row.

    The columns are unpivoted into (column, value) pairs and counted in one
    aggregation; null values form their own group.
    """
    stacked = events.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.column", "p.value")
    per_value = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")).select(
        "column", "value", "count", F.lit(None).cast("long").alias("companies"),
        F.lit(None).cast("timestamp_ntz").alias("first_ts"), F.lit(None).cast("timestamp_ntz").alias("last_ts"))
    overall = events.agg(F.count(F.lit(1)).alias("count"), F.count_distinct("symbol").alias("companies"),
                         F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")).select(
        F.lit("all").alias("column"), F.lit(None).cast("string").alias("value"), "count", "companies",
        "first_ts", "last_ts")
    return per_value.unionByName(overall)
