"""ARMA order choice and forecasts on planted series; the combined estimate's rule."""

from __future__ import annotations

import numpy as np

from pricewake.config import DEFAULTS
from pricewake.operators.arma import abnormal_return_combined, fit_arma


def test_recovers_planted_ar1():
    rng = np.random.default_rng(7)
    n, phi, c = 400, 0.6, 0.001
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = c + phi * y[t - 1] + rng.normal(0, 0.01)
    p, q, fc = fit_arma(y, 24)
    assert p >= 1
    # The one-step forecast follows the AR(1) recursion closely.
    expected = c + phi * y[-1]
    assert abs(fc[0] - expected) < 0.004
    # Far ahead, forecasts approach the series mean c / (1 - phi).
    assert abs(fc[-1] - c / (1 - phi)) < 0.003


def test_white_noise_prefers_small_orders():
    rng = np.random.default_rng(3)
    y = rng.normal(0, 0.01, 300)
    p, q, fc = fit_arma(y, 6)
    assert p + q <= 2
    assert all(abs(v) < 0.01 for v in fc)


def test_too_short_series_has_no_model():
    assert fit_arma(np.array([0.01, -0.02, 0.0, 0.01, 0.02]), 6) is None


def test_combined_takes_mean_of_non_null(spark):
    market = spark.createDataFrame(
        [("a", "S", None, 0.01, 0.02, 0.03), ("b", "S", None, None, None, None), ("c", "S", None, 0.05, None, 0.1)],
        "event_id string, symbol string, event_ts timestamp_ntz, car_1 double, car_6 double, car_24 double")
    arma = spark.createDataFrame([("a", 0.03, 0.04, 0.05), ("c", None, 0.02, None)],
                                 "event_id string, arma_1 double, arma_6 double, arma_24 double")
    got = {r["event_id"]: r for r in abnormal_return_combined(market, arma, DEFAULTS).collect()}
    assert abs(got["a"]["combined_6"] - 0.03) < 1e-12
    assert got["b"]["combined_6"] is None
    assert abs(got["c"]["combined_6"] - 0.02) < 1e-12 and abs(got["c"]["combined_1"] - 0.05) < 1e-12
    assert abs(got["a"]["coverage_6"] - 2 / 3) < 1e-12


def test_sliced_groups_give_the_same_forecasts(spark):
    import datetime as dt
    import random

    from pricewake.operators.arma import arma_forecasts
    rnd = random.Random(4)
    # Made-up hourly bars of one symbol and the index, and events on that symbol.
    bars, price = [], 10.0
    t0 = dt.datetime(2025, 10, 1, 10)
    for h in range(24 * 70):
        ts = t0 + dt.timedelta(hours=h)
        price *= 1 + rnd.gauss(0, 0.01)
        bars.append(("HOT4", ts, price))
        bars.append(("^MKTX", ts, 100.0))
    b = spark.createDataFrame(bars, "symbol string, ts timestamp_ntz, close double")
    ev = spark.createDataFrame([(f"e{i}", "HOT4", t0 + dt.timedelta(days=62, hours=i * 3)) for i in range(40)],
                               "event_id string, symbol string, event_ts timestamp_ntz")
    whole = {r["event_id"]: (r["p"], r["q"], r["forecast"]) for r in arma_forecasts(ev, b, DEFAULTS, (1, 6)).collect()}
    sliced = {r["event_id"]: (r["p"], r["q"], r["forecast"])
              for r in arma_forecasts(ev, b, DEFAULTS, (1, 6), events_per_group=3).collect()}
    assert whole == sliced and len(whole) == 40
    assert all(v[0] is not None for v in whole.values())


def test_times_between_the_same_bars_are_fitted_once(monkeypatch):
    import pandas as pd

    from pricewake.operators import arma
    fits, fit = [], arma.fit_arma
    monkeypatch.setattr(arma, "fit_arma", lambda y, steps: (fits.append(len(y)), fit(y, steps))[1])
    o = np.arange(100) * 60
    rets = pd.DataFrame({"o": o, "prev_o": o - 60, "r": np.random.default_rng(1).normal(0, 0.01, 100)})
    out = arma._fit_group(30, 20, 3000, 6)(("AAAA3", 0, 0), pd.DataFrame({"us": [5401, 5410, 5459, 5461]}), rets)
    assert fits == [49, 49] and len(out) == 4
    assert out["forecast"][0] == out["forecast"][2] != out["forecast"][3]
