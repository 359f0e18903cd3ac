"""Shared building blocks against brute force on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pricewake.operators.dedup import keep_one
from pricewake.operators.prefix import running_totals, shared_totals, time_rank


def _rows_with_hot_key(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c"])
        rows.append((key, rnd.randrange(0, 50), rnd.choice([1, 2, 3])))
    return rows


def test_running_totals_equal_plain_window(spark):
    rows = _rows_with_hot_key()
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = running_totals(df, ["k"], "o", ["v"], bucket_width=7, frames=("lt", "le"))
    w_lt = Window.partitionBy("k").orderBy("o").rangeBetween(Window.unboundedPreceding, -1)
    w_le = Window.partitionBy("k").orderBy("o").rangeBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "o", "v", F.coalesce(F.sum("v").over(w_lt), F.lit(0)).alias("v_lt"),
                     F.sum("v").over(w_le).alias("v_le"))
    assert sorted(got.select("k", "o", "v", "v_lt", "v_le").collect()) == sorted(want.collect())


def test_shared_totals_equal_running_totals(spark):
    df = spark.createDataFrame(_rows_with_hot_key(), "k string, o long, v long")
    columns = ["k", "o", "v", "v_lt", "v_le"]
    for keys in ([], ["k"]):
        got, want = (totals(df, keys, "o", ["v"], bucket_width=7, frames=("lt", "le")).select(columns)
                     for totals in (shared_totals, running_totals))
        assert sorted(got.collect()) == sorted(want.collect())


def test_time_rank_is_a_global_order(spark):
    rows = [(i, (i * 37) % 11) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, t long")
    got = {r["id"]: r["rank"] for r in time_rank(df, "t", ["id"], bucket_width=3).collect()}
    want = {i: r for r, (i, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert got == want


def test_keep_one_treats_null_keys_as_equal(spark):
    rows = [(None, 1, "a"), (None, 2, "b"), ("x", 5, "c"), ("x", 3, "d")]
    df = spark.createDataFrame(rows, "k string, seq long, v string")
    got = sorted((r["k"] or "", r["v"]) for r in keep_one(df, ["k"], [F.col("seq").desc()]).collect())
    assert got == [("", "b"), ("x", "c")]


def _auc_brute(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return round(tot / (len(pos) * len(neg)), 3)
