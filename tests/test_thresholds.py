"""Move thresholds from earlier reactions, with made-up reactions."""

import contextlib
import datetime as dt
import io
import statistics

import pytest

from pricewake.config import StudyConfig
from pricewake.operators.history import dynamic_threshold

CFG = StudyConfig(min_symbol_history=3, min_global_history=5)


def _study(spark):
    start = dt.datetime(2025, 1, 6, 10)
    # Several events of a symbol fall on one time; some have no reaction.
    rows = [(f"e{i}", f"S{i % 3 if i < 30 else 3}", start + dt.timedelta(days=i // 4), None if i % 7 == 0 else (i * 37 % 11 - 5) / 100)
            for i in range(36)]
    return rows, spark.createDataFrame(rows, "event_id string, symbol string, event_ts timestamp_ntz, car_6 double")


def test_threshold_equals_plain_spread_of_earlier_reactions(spark):
    rows, study = _study(spark)
    got = {r["event_id"]: r["sigma"] for r in dynamic_threshold(study, CFG).collect()}
    assert len(got) == len(rows)
    for event, symbol, t, _ in rows:
        earlier = [(s, c) for _, s, u, c in rows if u < t and c is not None]
        own = [c for s, c in earlier if s == symbol]
        used = own if len(own) >= 3 else [c for _, c in earlier] if len(earlier) >= 5 else None
        assert got[event] == (None if used is None else pytest.approx(statistics.stdev(used), abs=1e-12))


def test_events_are_not_shuffled_for_each_running_total(spark):
    """Sums are per symbol and time, so windows never see single events."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        dynamic_threshold(_study(spark)[1], CFG).explain("formatted")
    windows = [part for part in text.getvalue().split("\n\n") if ") Window" in part]
    assert windows and not any("event_id" in part for part in windows)
