"""Per-event features from strictly earlier events.

"Earlier" means an event time strictly before t, so simultaneous events never
see each other. Every feature is a running total over a time-ordered key
(symbol, category, ...) read just before t; variances come from running
moments (n, sum, sum of squares). All use two-level running totals, so a busy
key is spread over time buckets rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.functions import epoch_micros
from pricewake.operators.prefix import running_totals, shared_totals

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _bucket(cfg: StudyConfig) -> int:
    return cfg.bucket_days * MICROS_PER_DAY


def _sample_std(n: Column, s: Column, ss: Column) -> Column:
    var = (ss - s * s / n) / (n - 1)
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def earlier_moments(df: DataFrame, keys: list[str], value: str, cfg: StudyConfig,
                    prefix: str) -> DataFrame:
    """Add {prefix}_n, _s, _ss over earlier rows (same keys) with non-null ``value``."""
    v = F.col(value)
    d = df.withColumn("_o", epoch_micros(F.col("event_ts"))).select(
        "*",
        F.when(v.isNotNull(), 1).otherwise(0).cast("long").alias(f"{prefix}_n"),
        F.coalesce(v, F.lit(0.0)).alias(f"{prefix}_s"),
        F.coalesce(v * v, F.lit(0.0)).alias(f"{prefix}_ss"),
    )
    cols = [f"{prefix}_n", f"{prefix}_s", f"{prefix}_ss"]
    totals = running_totals if keys else shared_totals
    r = totals(d, keys, "_o", cols, _bucket(cfg), frames=("lt",)).drop("_o", *cols)
    for c in cols:
        r = r.withColumnRenamed(f"{c}_lt", c)
    return r


def dynamic_threshold(study: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """sigma of earlier car_6 (symbol if >= 5, else all symbols if >= 20); threshold = k * sigma.

    The same for all events of a symbol at one time, so it is computed per distinct
    (symbol, time) and events are only shuffled to look it up.
    """
    c = F.col("car_6")
    events = study.select("event_id", "symbol", epoch_micros(F.col("event_ts")).alias("_o"), "car_6")
    sums = ["n", "s", "ss"]
    d = events.groupBy("symbol", "_o").agg(
        F.count(c).alias("n"), F.coalesce(F.sum(c), F.lit(0.0)).alias("s"), F.coalesce(F.sum(c * c), F.lit(0.0)).alias("ss"))
    d = running_totals(d, ["symbol"], "_o", sums, _bucket(cfg), frames=("lt",)).withColumnsRenamed(
        {f"{v}_lt": f"sym_{v}" for v in sums})
    d = shared_totals(d, [], "_o", sums, _bucket(cfg), frames=("lt",)).withColumnsRenamed(
        {f"{v}_lt": f"all_{v}" for v in sums})
    sigma = (F.when(F.col("sym_n") >= cfg.min_symbol_history,
                    _sample_std(F.col("sym_n"), F.col("sym_s"), F.col("sym_ss")))
             .when(F.col("all_n") >= cfg.min_global_history,
                   _sample_std(F.col("all_n"), F.col("all_s"), F.col("all_ss"))))
    d = d.select("symbol", "_o", sigma.alias("sigma"), (F.lit(cfg.threshold_k) * sigma).alias("threshold"))
    return events.join(d, ["symbol", "_o"], "left").select("event_id", "sigma", "threshold")


def reaction_target(study: DataFrame, thresholds: DataFrame) -> DataFrame:
    """+1 above the threshold, -1 below its negative, else 0; null without car_6 or threshold."""
    d = study.select("event_id", "car_6").join(thresholds.select("event_id", "threshold"), "event_id", "left")
    c, th = F.col("car_6"), F.col("threshold")
    target = (F.when(c.isNull() | th.isNull(), F.lit(None).cast("int"))
              .when(c > th, 1).when(c < -th, -1).otherwise(0))
    return d.select("event_id", "car_6", "threshold", target.alias("target"),
                    F.when(target.isNotNull(), (target != 0).cast("int")).alias("moved"))


def similar_event_mean(study: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Mean earlier car_6 of the same symbol, category and sentiment; 0 if none."""
    d = earlier_moments(study.select("event_id", "symbol", "category", "sentiment", "event_ts", "car_6"),
                        ["symbol", "category", "sentiment"], "car_6", cfg, "sim")
    return d.select("event_id", F.when(F.col("sim_n") > 0, F.col("sim_s") / F.col("sim_n"))
                    .otherwise(0.0).alias("similar_mean"))


def reaction_volatility(study: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Sample std of the symbol's earlier car_6 if there are >= 3, else 0."""
    d = earlier_moments(study.select("event_id", "symbol", "event_ts", "car_6"), ["symbol"], "car_6", cfg, "v")
    return d.select("event_id", F.when(F.col("v_n") >= 3, _sample_std(F.col("v_n"), F.col("v_s"), F.col("v_ss")))
                    .otherwise(0.0).alias("reaction_vol"))


def negative_count_12m(events: DataFrame, cfg: StudyConfig = DEFAULTS, days: int = 365,
                       asked: DataFrame | None = None) -> DataFrame:
    """Count of the symbol's negative events with time in [t - days, t), for the events ``asked`` (by default all)."""
    base = (events if asked is None else asked).select("event_id", "symbol", "event_ts")
    data = events.filter(F.col("sentiment") == "negative").select(
        "symbol", epoch_micros(F.col("event_ts")).alias("_o"), F.lit(1).cast("long").alias("neg"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("string").alias("side"))
    start = F.col("event_ts") - F.make_dt_interval(F.lit(days), F.lit(0), F.lit(0), F.lit(0))
    probes = base.select("symbol", epoch_micros(F.col("event_ts")).alias("_o"), F.lit(0).cast("long").alias("neg"),
                         "event_id", F.lit("end").alias("side")).unionByName(
        base.select("symbol", epoch_micros(start).alias("_o"), F.lit(0).cast("long").alias("neg"),
                    "event_id", F.lit("start").alias("side")))
    r = running_totals(data.unionByName(probes), ["symbol"], "_o", ["neg"], _bucket(cfg), frames=("lt",))
    r = r.filter(F.col("side").isNotNull())
    return r.groupBy("event_id").agg(
        (F.max(F.when(F.col("side") == "end", F.col("neg_lt")))
         - F.max(F.when(F.col("side") == "start", F.col("neg_lt")))).alias("negative_12m"))


def category_speed_recovery(study: DataFrame, cfg: StudyConfig = DEFAULTS,
                            min_events: int = 5, default_speed: float = 0.5,
                            default_recovery: float = 1.0) -> DataFrame:
    """Mean |car_1|/|car_6| and car_24/car_6 over earlier same-category events.

    Counts earlier events with all three CARs; needs at least ``min_events``.
    Events with car_6 = 0 count toward that minimum but not toward the means.
    """
    c1, c6, c24 = F.col("car_1"), F.col("car_6"), F.col("car_24")
    full = c1.isNotNull() & c6.isNotNull() & c24.isNotNull()
    nz = full & (c6 != 0)
    d = study.select(
        "event_id", "category", epoch_micros(F.col("event_ts")).alias("_o"),
        full.cast("long").alias("n_full"), nz.cast("long").alias("n_nz"),
        F.when(nz, F.abs(c1) / F.abs(c6)).otherwise(0.0).alias("s_speed"),
        F.when(nz, c24 / c6).otherwise(0.0).alias("s_rec"),
    )
    cols = ["n_full", "n_nz", "s_speed", "s_rec"]
    r = shared_totals(d, ["category"], "_o", cols, _bucket(cfg), frames=("lt",))
    ok = (F.col("n_full_lt") >= min_events) & (F.col("n_nz_lt") > 0)
    return r.select(
        "event_id",
        F.when(ok, F.col("s_speed_lt") / F.col("n_nz_lt")).otherwise(default_speed).alias("speed"),
        F.when(ok, F.col("s_rec_lt") / F.col("n_nz_lt")).otherwise(default_recovery).alias("recovery"),
    )
