"""Histories use strictly earlier events only, and do not depend on how time is bucketed."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random

from pricewake.config import DEFAULTS
from pricewake.operators import history

SCHEMA = ("event_id string, symbol string, category string, sentiment string, event_ts timestamp_ntz, "
          "car_1 double, car_6 double, car_24 double")


def _events(n, seed=5, start=dt.datetime(2025, 10, 1)):
    """Made-up events: one busy symbol, simultaneous events, null reactions."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = start + dt.timedelta(hours=rnd.randrange(0, 24 * 120))
        car6 = None if rnd.random() < 0.1 else rnd.gauss(0, 0.03)
        rows.append((f"e{i:04d}", "HOT4" if rnd.random() < 0.5 else rnd.choice(["AAA3", "BBB4"]),
                     rnd.choice(["earnings", "mna", "dividends"]), rnd.choice(["negative", "neutral", "positive"]),
                     t, rnd.gauss(0, 0.01), car6, rnd.gauss(0, 0.05)))
    rows.append(("tie-a", "HOT4", "mna", "negative", start + dt.timedelta(days=50), 0.01, 0.02, 0.03))
    rows.append(("tie-b", "HOT4", "mna", "negative", start + dt.timedelta(days=50), 0.02, -0.02, 0.01))
    return rows


def _features(spark, rows, cfg):
    df = spark.createDataFrame(rows, SCHEMA)
    out = {}
    for f in (history.similar_event_mean, history.reaction_volatility, history.negative_count_12m,
              history.category_speed_recovery):
        for r in f(df, cfg).collect():
            out.setdefault(r["event_id"], {}).update({k: v for k, v in r.asDict().items() if k != "event_id"})
    return out


def test_later_events_do_not_change_earlier_features(spark):
    base = _events(300)
    cut = max(r[4] for r in base)
    later = [(f"late{i}", r[1], r[2], r[3], cut + dt.timedelta(hours=1 + i), r[5], r[6], r[7])
             for i, r in enumerate(_events(60, seed=9))]
    a = _features(spark, base, DEFAULTS)
    b = _features(spark, base + later, DEFAULTS)
    for eid, feats in a.items():
        for k, v in feats.items():
            w = b[eid][k]
            assert (v is None and w is None) or abs(v - w) < 1e-12, (eid, k, v, w)
    # Simultaneous events do not see each other.
    assert a["tie-a"]["negative_12m"] == a["tie-b"]["negative_12m"]


def test_features_do_not_depend_on_bucket_width(spark):
    rows = _events(250, seed=2)
    a = _features(spark, rows, DEFAULTS)
    for days in (1, 30):
        b = _features(spark, rows, dataclasses.replace(DEFAULTS, bucket_days=days))
        for eid, feats in a.items():
            for k, v in feats.items():
                w = b[eid][k]
                assert (v is None and w is None) or abs(v - w) < 1e-9, (days, eid, k, v, w)
