"""Event selections: most recent, evenly spread over time, random."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.functions import epoch_micros
from pricewake.operators.encode import attach_row
from pricewake.operators.prefix import time_rank

MICROS_PER_DAY = 86_400_000_000


def latest_events(events: DataFrame, k: int = 500) -> DataFrame:
    """The k most recent events (ties at the cut by larger event id)."""
    return (events.orderBy(F.col("event_ts").desc(), F.col("event_id").desc()).limit(k)
            .select("event_id", "symbol", "event_ts"))


def spread_sample(spark: SparkSession, events: DataFrame, k: int = 200,
                  cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """k events spread evenly over time: ranks round_half_even(j (n-1) / (k-1)), j < k.

    All events when n <= k. The rank is 0-based by (event_ts, event_id).
    """
    d = events.select("event_id", "symbol", "event_ts", epoch_micros(F.col("event_ts")).alias("_o"))
    ranked = time_rank(d, "_o", ["event_id"], cfg.bucket_days * MICROS_PER_DAY).drop("_o")
    n = ranked.agg(F.count(F.lit(1)).alias("n"))
    with_n = attach_row(ranked, n)
    if k >= 2:
        j = spark.range(k).withColumnRenamed("id", "j")
        targets = attach_row(j, n).select(
            F.bround(F.col("j").cast("double") * (F.col("n") - 1).cast("double") / F.lit(float(k - 1)), 0)
            .cast("long").alias("rank")).distinct()
    else:
        targets = spark.range(max(k, 0)).select(F.lit(0).cast("long").alias("rank"))
    sampled = with_n.filter(F.col("n") > k).join(targets, "rank", "left_semi")
    return sampled.unionByName(with_n.filter(F.col("n") <= k)).select("event_id", "symbol", "event_ts", "rank")
