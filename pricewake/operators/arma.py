"""ARMA abnormal returns: actual returns minus an automatically chosen ARMA forecast.

For each event, the stock's log returns between consecutive bars inside
[t - 60 days, t) are fitted with ARMA(p, q), p, q <= 3, by the Hannan-Rissanen
method (a long autoregression estimates the innovations, then each candidate
order is one least-squares fit) and the order of least AIC is kept. The
abnormal return over h bars is ln(Ph / P0) minus the sum of the first h
forecasts, with P0 and Ph the same prices as the market model uses.

Distribution: distinct event times are grouped by (symbol, four weeks), and a
busy group is split into slices of bounded size; each slice receives the returns
whose window can reach its times, so a task holds a bounded number of fits and
one window, whatever the size of the table or the activity of one symbol. Times
between the same two bars have the same window, which is fitted once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.functions import epoch_micros
from pricewake.functions.shipping import ship_by_value
from pricewake.operators.encode import attach_row
from pricewake.operators.prefix import along, running_totals
from pricewake.operators.study import place_times, returns_at, timed

ship_by_value(__name__)

MICROS_PER_DAY = 86_400_000_000
MAX_P = 3
MAX_Q = 3

FIT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("us", T.LongType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
])


def _lags(x: np.ndarray, k: int, start: int) -> np.ndarray:
    """Columns x[t-1], ..., x[t-k] for t = start .. len(x)-1."""
    n = len(x)
    return np.column_stack([x[start - i:n - i] for i in range(1, k + 1)]) if k else np.empty((n - start, 0))


def fit_arma(y: np.ndarray, steps: int, max_p: int = MAX_P, max_q: int = MAX_Q):
    """(p, q, forecasts) of the least-AIC ARMA(p, q) with a constant, or None.

    Hannan-Rissanen: innovations from a long AR fit, then one least-squares
    fit per order on a common sample; forecasts set future innovations to 0.
    """
    n = len(y)
    m = int(min(max(max_p, max_q) + 3, max(1, n // 4)))
    if n - m < 8:
        return None
    xa = np.column_stack([np.ones(n - m), _lags(y, m, m)])
    coef, *_ = np.linalg.lstsq(xa, y[m:], rcond=None)
    e = np.zeros(n)
    e[m:] = y[m:] - xa @ coef
    start = m + max(max_p, max_q)
    if n - start < 5:
        return None
    target = y[start:]
    full = np.column_stack([np.ones(n - start), _lags(y, max_p, start), _lags(e, max_q, start)])
    # Orthogonal steps keep least squares: each order is fitted on the few rows of one triangular factor.
    factor = np.linalg.qr(np.column_stack([full, target]), mode="r")
    best = None
    for p in range(max_p + 1):
        for q in range(max_q + 1):
            used = [0, *range(1, 1 + p), *range(1 + max_p, 1 + max_p + q)]
            if len(used) >= len(target):
                continue
            b, *_ = np.linalg.lstsq(factor[:, used], factor[:, -1], rcond=None)
            resid = factor[:, -1] - factor[:, used] @ b
            s2 = float(resid @ resid) / len(target)
            if not np.isfinite(s2) or s2 <= 0:
                continue
            aic = len(target) * np.log(s2) + 2 * (p + q + 1)
            if best is None or aic < best[0] - 1e-12:
                best = (aic, p, q, b, used)
    if best is None:
        return None
    _, p, q, b, used = best
    resid = target - full[:, used] @ b
    hist_y = list(y)
    hist_e = list(e[:start]) + list(resid)
    out = []
    for _ in range(steps):
        v = b[0]
        v += sum(b[1 + i] * hist_y[-1 - i] for i in range(p))
        v += sum(b[1 + p + j] * hist_e[-1 - j] for j in range(q))
        out.append(float(v))
        hist_y.append(v)
        hist_e.append(0.0)
    return p, q, out


def _fit_group(cfg_min_bars: int, cfg_min_returns: int, window_us: int, steps: int):
    def fit(o: np.ndarray, po: np.ndarray, r: np.ndarray):
        y = r[(po >= o[0]) & np.isfinite(r)] if len(o) >= cfg_min_bars else r[:0]
        if len(y) < cfg_min_returns or not np.var(y) > 0:
            return None, None, None
        try:
            return fit_arma(y, steps) or (None, None, None)
        except np.linalg.LinAlgError:
            return None, None, None

    def run(keys, times: pd.DataFrame, rets: pd.DataFrame) -> pd.DataFrame:
        rets = rets.sort_values("o")
        o, po, r = (rets[c].to_numpy() for c in ("o", "prev_o", "r"))
        us = times["us"].to_numpy()
        found = {}
        rows = []
        for t, *window in zip(us, np.searchsorted(o, us - window_us), np.searchsorted(o, us)):
            window = tuple(window)
            if window not in found:
                found[window] = fit(*(v[slice(*window)] for v in (o, po, r)))
            rows.append((keys[0], t, *found[window]))
        return pd.DataFrame(rows, columns=["symbol", "us", "p", "q", "forecast"])
    return run


def arma_forecasts(events: DataFrame, bars: DataFrame, cfg: StudyConfig = DEFAULTS,
                   horizons: Sequence[int] | None = None, events_per_group: int = 2_000) -> DataFrame:
    """(event_id, p, q, forecast array of max(horizons) returns) per event; null when no model."""
    ev = timed(events)
    fits = fits_at(ev, bars, cfg, max(horizons or cfg.horizons), events_per_group)
    return ev.join(fits, ["symbol", "us"], "left").select("event_id", "p", "q", "forecast")


def fits_at(times: DataFrame, bars: DataFrame, cfg: StudyConfig, steps: int, times_per_group: int = 2_000) -> DataFrame:
    """(symbol, us, p, q, forecast) of the distinct (symbol, us) of ``times`` that bars can reach."""
    span = 28 * MICROS_PER_DAY
    window_us = cfg.estimation_days * MICROS_PER_DAY
    stock = bars.filter(F.col("symbol") != cfg.index_symbol).select(
        "symbol", epoch_micros(F.col("ts")).alias("o"), F.ln("close").alias("lc"), F.lit(1).alias("_one"))
    ordn = running_totals(stock, ["symbol"], "o", ["_one"], cfg.bucket_days * MICROS_PER_DAY, frames=("le",))
    rets = along(ordn.select("symbol", "o", "lc", F.col("_one_le").alias("k")), ["symbol"], "k",
                 {"prev_o": ("o", -1), "lc_p": ("lc", -1)}).select(
        "symbol", "o", F.coalesce("prev_o", F.lit(-2**63)).alias("prev_o"), (F.col("lc") - F.col("lc_p")).alias("r"))
    # A return at o serves times in (o, o + window].
    rets = rets.withColumn("part", F.explode(F.sequence(F.floor(F.col("o") / span), F.floor((F.col("o") + window_us) / span))))
    at = times.select("symbol", "us").distinct().withColumn("part", F.floor(F.col("us") / span))
    at = at.join(rets.select("symbol", "part").distinct(), ["symbol", "part"], "left_semi")
    # A busy group is split into slices of about ``times_per_group`` times; its
    # returns are copied to each slice, so no single task fits all of it.
    slices = at.groupBy("symbol", "part").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(times_per_group)).cast("int").alias("_k"))
    hour = F.floor(F.col("us") / (MICROS_PER_DAY // 24))
    at = at.join(slices, ["symbol", "part"]).withColumn("slice", F.pmod(F.xxhash64(hour), F.col("_k")).cast("int")).drop("_k")
    rets = rets.join(slices, ["symbol", "part"]).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("_k") - 1))).drop("_k")
    fit = _fit_group(cfg.min_aligned_bars, cfg.min_returns, window_us, steps)
    return (at.groupBy("symbol", "part", "slice").cogroup(rets.groupBy("symbol", "part", "slice"))
            .applyInPandas(fit, FIT_SCHEMA))


def abnormal_return_arma(events: DataFrame, bars: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Per event: chosen order and ARMA abnormal return for each configured horizon."""
    hs = cfg.horizons
    ev = timed(events)
    places, market = place_times(bars, ev, cfg)
    prices = returns_at(places, market, hs, cfg).select("symbol", "us", "p0", "ph")

    def ar(h: int):
        actual = F.ln(F.try_element_at(F.col("ph"), F.lit(h))) - F.ln(F.col("p0"))
        predicted = F.aggregate(F.slice(F.col("forecast"), 1, h), F.lit(0.0), lambda acc, v: acc + v)
        return actual - predicted

    found = fits_at(ev, bars, cfg, max(hs)).join(prices, ["symbol", "us"]).select(
        "symbol", "us", "p", "q", *[ar(h).alias(f"arma_{h}") for h in hs])
    return ev.join(found, ["symbol", "us"], "left").drop("us").select(
        "event_id", "symbol", "event_ts", "p", "q", *[f"arma_{h}" for h in hs])


def abnormal_return_combined(market: DataFrame, arma: DataFrame, cfg: StudyConfig = DEFAULTS) -> DataFrame:
    """Per horizon: market-model and ARMA estimates and the mean of the non-null ones; car_6 coverage.

    ``market``: (event_id, symbol, event_ts, car_h...); ``arma``: (event_id, arma_h...).
    """
    d = market.join(arma.select("event_id", *[f"arma_{h}" for h in cfg.horizons]), "event_id", "left")
    cols = []
    for h in cfg.horizons:
        a, b = F.col(f"car_{h}"), F.col(f"arma_{h}")
        cols += [a.alias(f"market_{h}"), b.alias(f"arma_{h}"),
                 F.coalesce((a + b) / 2.0, a, b).alias(f"combined_{h}")]
    out = d.select("event_id", "symbol", "event_ts", *cols)
    cov = out.agg(F.avg(F.col("combined_6").isNotNull().cast("double")).alias("coverage_6"))
    return attach_row(out, cov)
