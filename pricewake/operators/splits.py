"""Time-ordered splits, folds and class weights of the labelled events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.functions import epoch_micros
from pricewake.operators.encode import attach_row
from pricewake.operators.prefix import time_rank

MICROS_PER_DAY = 86_400_000_000


def _with_total(df: DataFrame) -> DataFrame:
    """Attach the row count n through a one-row aggregate joined on a constant."""
    return attach_row(df, df.agg(F.count(F.lit(1)).alias("n")))


def labelled_ranks(labelled: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Add ``rank`` (0-based by event_ts, then event_id) and ``n`` to labelled rows."""
    d = labelled.withColumn("_o", epoch_micros(F.col("event_ts")))
    d = time_rank(d, "_o", ["event_id"], cfg.bucket_days * MICROS_PER_DAY).drop("_o")
    return _with_total(d)


def temporal_split(ranked: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """train / validation / test by rank, and the production cut train / test.

    Cut points are floor(fraction * n) computed in double precision
    (n = 90 gives 62 / 13 / 15).
    """
    n = F.col("n").cast("double")
    n_train = F.floor(F.lit(cfg.train_fraction) * n)
    n_val = F.floor(F.lit(cfg.validation_fraction) * n)
    i = F.col("rank")
    split = F.when(i < n_train, "train").when(i < n_train + n_val, "validation").otherwise("test")
    prod = F.when(i < F.floor(F.lit(cfg.production_cut) * n), "train").otherwise("test")
    return ranked.withColumn("split", split).withColumn("prod_split", prod)


def expanding_folds(ranked: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Rows (fold, event_id, role) of ``n_folds`` expanding time folds.

    With s = n div (folds + 1), fold f tests ranks [n - (k+1-f)s, n - (k-f)s)
    and trains on every rank before that block.
    """
    k = cfg.n_folds
    s = F.floor(F.col("n") / (k + 1))
    folds = ranked.select("event_id", "rank", "n", s.alias("s"),
                          F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"))
    lo = F.col("n") - (k + 1 - F.col("fold")) * F.col("s")
    hi = F.col("n") - (k - F.col("fold")) * F.col("s")
    role = F.when((F.col("rank") >= lo) & (F.col("rank") < hi), "test").when(F.col("rank") < lo, "train")
    return folds.select(F.col("fold").cast("int"), "event_id", role.alias("role")).filter(F.col("role").isNotNull())


def class_weights(labelled: DataFrame) -> DataFrame:
    """Balanced weights: three-class n / (classes * class count); gate negatives / positives."""
    counts = labelled.groupBy("target").agg(F.count(F.lit(1)).alias("cnt"))
    allw = Window.partitionBy()
    counts = counts.select(
        "target", "cnt", F.sum("cnt").over(allw).alias("n"), F.count("target").over(allw).alias("k"),
        F.sum(F.when(F.col("target") == 0, F.col("cnt")).otherwise(0)).over(allw).alias("n_still"),
        F.sum(F.when(F.col("target") != 0, F.col("cnt")).otherwise(0)).over(allw).alias("n_moved"),
    )
    d = labelled.select("event_id", "target", "moved").join(F.broadcast(counts), "target")
    gate = F.when(F.col("moved") == 1, F.col("n_still") / F.greatest(F.col("n_moved"), F.lit(1))).otherwise(1.0)
    return d.select("event_id", F.col("target").cast("int"),
                    (F.col("n") / (F.col("k") * F.col("cnt"))).cast("double").alias("weight_3"),
                    gate.cast("double").alias("weight_gate"))
