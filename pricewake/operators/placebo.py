"""Event-study curve, placebo pseudo-events and the real-versus-placebo test.

All three place times among the bars as :mod:`pricewake.operators.study` does:
a place has the market model fitted on the 60 days before it and the prices h
bars after it, so a curve point or a placebo draw costs a few ordinal lookups,
never a scan of a window. Events at the same place are counted, not repeated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.functions import epoch_micros
from pricewake.operators.encode import attach_row
from pricewake.operators.prefix import running_totals
from pricewake.operators.ranking import sorted_rank
from pricewake.operators.study import PLACE, car, place_times, returns_at, timed

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# Offsets of the curve, in bars around the event.
PRE_BARS = 6
POST_BARS = 24


def event_study_curve(events: DataFrame, bars: DataFrame, cfg: StudyConfig = DEFAULTS,
                      pre: int = PRE_BARS, post: int = POST_BARS, z: float = 1.96) -> DataFrame:
    """Mean abnormal return path by offset k in [-pre, post], with standard errors.

    k > 0: car_k at the event. k = 0: null. k < 0: car over |k| bars from a
    model refitted at t - |k| clock hours. se = population std / sqrt(max(n, 1)).
    """
    times = (timed(events).groupBy("symbol", "us").agg(F.count(F.lit(1)).alias("events"))
             .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(pre))))
             .withColumn("us", F.col("us") - F.col("k") * F.lit(MICROS_PER_HOUR)))
    places, market = place_times(bars, times, cfg)
    places = times.join(places, ["symbol", "us"]).groupBy("symbol", "k", *PLACE).agg(F.sum("events").alias("events"))
    hs = F.when(F.col("k") == 0, F.sequence(F.lit(1), F.lit(post))).otherwise(F.array("k"))
    vals = returns_at(places, market, range(1, max(pre, post) + 1), cfg).withColumn("h", F.explode(hs)).select(
        F.when(F.col("k") > 0, -F.col("h")).otherwise(F.col("h")).alias("offset"), "events", car(F.col("h")).alias("v"))
    agg = (vals.filter(F.col("v").isNotNull()).groupBy("offset")
           .agg(F.sum("events").alias("n"), F.sum(F.col("v") * F.col("events")).alias("_s"),
                F.sum(F.col("v") * F.col("v") * F.col("events")).alias("_ss"))
           .withColumn("mean", F.col("_s") / F.col("n"))
           .withColumn("_sd", F.sqrt(F.greatest(F.col("_ss") / F.col("n") - F.col("mean") * F.col("mean"), F.lit(0.0)))))
    spark = events.sparkSession
    grid = spark.range(-pre, post + 1).select(F.col("id").cast("int").alias("offset"))
    se = F.col("_sd") / F.sqrt(F.greatest(F.col("n"), F.lit(1)).cast("double"))
    out = grid.join(agg, "offset", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("offset", n.alias("n"), F.when(n > 0, F.col("mean")).alias("mean"),
                      F.when(n > 0, se).alias("se"), F.when(n > 0, F.col("mean") - z * se).alias("lower"),
                      F.when(n > 0, F.col("mean") + z * se).alias("upper"))


def eligible_placebo_bars(bars: DataFrame, cfg: StudyConfig = DEFAULTS, lead_days: int = 70,
                          tail_days: int = 2) -> DataFrame:
    """(symbol, pt, ord) of bars that may host a pseudo-event, ord 1-based per symbol.

    pt lies in [first + lead_days, last - tail_days], first and last over all
    bars; the index is excluded. Ordinals come from a two-level running count.
    """
    span = bars.agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    lo = F.col("_first") + F.make_dt_interval(F.lit(lead_days), F.lit(0), F.lit(0), F.lit(0))
    hi = F.col("_last") - F.make_dt_interval(F.lit(tail_days), F.lit(0), F.lit(0), F.lit(0))
    b = (attach_row(bars.filter(F.col("symbol") != cfg.index_symbol).select("symbol", "ts"), span)
         .filter((F.col("ts") >= lo) & (F.col("ts") <= hi))
         .select("symbol", F.col("ts").alias("pt"), epoch_micros(F.col("ts")).alias("_o"), F.lit(1).alias("_one")))
    r = running_totals(b, ["symbol"], "_o", ["_one"], cfg.bucket_days * MICROS_PER_DAY, frames=("le",))
    return r.select("symbol", "pt", F.col("_one_le").alias("ord"))


def _draw(seed: int, salt: str, n_col) -> F.Column:
    """A uniform integer in [0, n) from a seeded hash of the draw number."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col("draw"))
    return F.pmod(h, n_col.cast("long"))


def placebo_events(bars: DataFrame, n: int = 200, seed: int = 0, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """n pseudo-events drawn with replacement: a symbol, then one of its eligible bar times; car_6 at each.

    Draws with a null car_6 drop, so fewer than n rows may come back.
    """
    elig = eligible_placebo_bars(bars, cfg)
    per_sym = elig.groupBy("symbol").agg(F.max("ord").alias("cnt"))
    # Symbols are numbered 0.. by a distributed sort of the per-symbol table.
    sym = sorted_rank(per_sym, [F.col("symbol")], name="_pos").select(
        "symbol", "cnt", (F.col("_pos") - 1).alias("sidx"))
    n_sym = per_sym.agg(F.count(F.lit(1)).alias("n_sym"))
    spark = bars.sparkSession
    draws = attach_row(spark.range(n).withColumnRenamed("id", "draw"), n_sym)
    draws = draws.filter(F.col("n_sym") > 0).select("draw", _draw(seed, "symbol", F.col("n_sym")).alias("sidx"))
    picked = draws.join(sym, "sidx").select("draw", "symbol", (_draw(seed, "bar", F.col("cnt")) + 1).alias("ord"))
    picked = picked.join(elig, ["symbol", "ord"]).select("draw", "symbol", "pt")
    picked = picked.withColumn("us", epoch_micros(F.col("pt")))
    places, market = place_times(bars, picked, cfg)
    found = returns_at(places, market, [6], cfg).select("symbol", "us", car(6).alias("car_6"))
    return (picked.join(found, ["symbol", "us"])
            .filter(F.col("car_6").isNotNull()).select("draw", "symbol", "pt", "car_6"))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


@pandas_udf(DoubleType())
def _t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([student_t_two_sided(float(a), float(b)) if pd.notna(a) and pd.notna(b) else np.nan
                      for a, b in zip(t, dof)])


def placebo_test(real_cars: DataFrame, placebo: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's two-sample test of |car_6| of real events against placebo draws; one row.

    ``real_cars``: (car_6) of the events, nulls ignored; ``placebo``: (car_6).
    """
    r = real_cars.filter(F.col("car_6").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_real"), F.avg("car_6").alias("real_mean"),
        F.avg(F.abs("car_6")).alias("real_mean_abs"), F.var_samp(F.abs("car_6")).alias("_rv"))
    p = placebo.filter(F.col("car_6").isNotNull()).agg(
        F.count(F.lit(1)).alias("n_placebo"), F.avg("car_6").alias("placebo_mean"),
        F.stddev_pop("car_6").alias("placebo_std"), F.avg(F.abs("car_6")).alias("_pm"),
        F.var_samp(F.abs("car_6")).alias("_pv"))
    d = attach_row(r, p)
    se_r = F.col("_rv") / F.col("n_real")
    se_p = F.col("_pv") / F.col("n_placebo")
    t = F.try_divide(F.col("real_mean_abs") - F.col("_pm"), F.sqrt(se_r + se_p))
    dof = F.try_divide((se_r + se_p) * (se_r + se_p),
                       F.try_divide(se_r * se_r, F.col("n_real") - 1) + F.try_divide(se_p * se_p, F.col("n_placebo") - 1))
    d = d.select("n_real", "real_mean", "real_mean_abs", "n_placebo", "placebo_mean", "placebo_std",
                 t.alias("t_stat"), dof.alias("dof"))
    pv = _t_p_value(F.col("t_stat"), F.col("dof"))
    d = d.withColumn("p_value", F.when(F.col("t_stat").isNotNull() & F.col("dof").isNotNull(), pv))
    return d.withColumn("supported", F.coalesce(F.col("p_value") < alpha, F.lit(False))).select(
        F.col("n_real").cast("long"), "real_mean", "real_mean_abs", F.col("n_placebo").cast("long"),
        "placebo_mean", "placebo_std", "t_stat", "dof", "p_value", "supported")
