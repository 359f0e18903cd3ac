"""Times placed among the bars: distinct places, and none before the first bar."""

from __future__ import annotations

import datetime as dt

from pricewake.operators.study import PLACE, place_times, timed

START = dt.datetime(2025, 10, 1, 10)


def test_times_between_two_bars_share_a_place_and_early_ones_have_none(spark):
    # Made-up hourly bars of one symbol and the index.
    bars = spark.createDataFrame([(s, START + dt.timedelta(hours=h), 10.0 + h) for s in ("AAAA3", "^MKTX") for h in range(50)],
                                 "symbol string, ts timestamp_ntz, close double")
    minutes = {"years before": -5_000_000, "at the first": 0, "later": 610, "later too": 640, "at a bar": 660, "after": 661}
    events = timed(spark.createDataFrame([(e, "AAAA3", START + dt.timedelta(minutes=m)) for e, m in minutes.items()],
                                         "event_id string, symbol string, event_ts timestamp_ntz"))
    places, market = place_times(bars, events)
    got = {r["event_id"]: tuple(r[c] for c in PLACE) for r in places.join(events, ["symbol", "us"]).collect()}
    assert got == {"later": (11, 11, 11, 11, 0, 11), "later too": (11, 11, 11, 11, 0, 11),
                   "at a bar": (11, 12, 11, 12, 0, 11), "after": (12, 12, 12, 12, 0, 12)}
    assert market.stocks.count() == market.index.count() == market.moments.count() == 50
