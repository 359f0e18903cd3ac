"""Bad news of closely correlated peers, with made-up events and correlations."""

import datetime as dt

import pandas as pd

from pricewake.operators.peers import NEVER_LAST, _reach_block, peer_contagion

DAY = dt.timedelta(hours=24)


def test_contagion_equals_plain_search(spark):
    symbols = [f"S{i}" for i in range(7)]
    noon = dt.datetime(2025, 3, 3, 12)
    # Hours apart such that some news lies exactly 24 hours before another event, or at its time.
    events = [(f"e{i}", None if i == 50 else symbols[i % 7], noon + dt.timedelta(hours=12 * (i * i % 23)),
               "negative" if i % 3 == 0 else "neutral") for i in range(60)]
    edges = [(a, b, 0.6 if (i + j) % 4 == 0 else 0.9 if (i + j) % 4 == 1 else 0.1)
             for i, a in enumerate(symbols[:6]) for j, b in enumerate(symbols[:6]) if a != b]
    strong = {(a, b) for a, b, c in edges if c > 0.6}
    expected = {e: int(any((s, p) in strong and tone == "negative" and t - DAY <= u < t for _, p, u, tone in events))
                for e, s, t, _ in events}
    got = peer_contagion(spark.createDataFrame(events, "event_id string, symbol string, event_ts timestamp_ntz, sentiment string"),
                         spark.createDataFrame(edges, "symbol string, peer string, correlation double"), block_symbols=2).collect()
    assert len(got) == len(events)
    assert {r["event_id"]: r["contagion"] for r in got} == expected
    assert 0 < sum(expected.values()) < len(events)


def test_news_is_not_copied_to_every_peer():
    """A task returns one row per symbol and cell, however many peers had news."""
    n = 40
    news = pd.DataFrame({"pid": range(n), "cell": 5, "first": range(100, 100 + n), "last": NEVER_LAST})
    links = pd.DataFrame([(s, p) for s in range(n) for p in range(n) if s != p], columns=["sid", "pid"])
    out = _reach_block(news, links).set_index("sid")
    assert len(out) == n
    assert out["first"].to_dict() == {s: 101 if s == 0 else 100 for s in range(n)}
    assert _reach_block(news, links.iloc[:0]).empty
