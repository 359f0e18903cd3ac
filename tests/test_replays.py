"""The replay stream's state function keeps the filings of a group apart and forgets them in time."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from pricewake.streaming.replays import held_back

HOUR = 3_600_000_000


class State:
    """A stand-in for a group's stored state."""

    def __init__(self):
        self.get, self.exists, self.hasTimedOut, self.watermark = None, False, False, 0

    def update(self, value):
        self.get, self.exists = value, True

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark


def test_filings_of_a_group_are_told_apart_and_forgotten():
    a, b = b"a" * 32, b"b" * 32
    state, passing = State(), held_back(dt.timedelta(hours=2), ["ingest_seq"])

    def passed(*rows):
        batch = pd.DataFrame([(i, copy, hour * HOUR) for i, copy, hour in rows], columns=["ingest_seq", "copy", "micros"])
        return [i for out in passing((0,), iter([batch]), state) for i in out["ingest_seq"]]

    assert passed((3, a, 12), (1, a, 10), (2, b, 11)) == [1, 2]  # exactly the bound is within it
    assert passed((4, b, 13), (5, a, 13)) == [5]
    state.watermark = 14 * HOUR // 1000
    assert passed((6, b, 14), (7, a, 15)) == [6]
    state.watermark = 40 * HOUR // 1000
    assert passed((8, b, 41)) == [8]
    assert len(state.get[0]) == 40  # only the last filing is remembered
