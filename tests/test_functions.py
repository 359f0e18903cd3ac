"""Column builders on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricewake.functions import (
    business_day_shift,
    canonical_code,
    fold_key,
    fold_text,
    parse_day_first_date,
    parse_filing_time,
    parse_locale_number,
)


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_locale_number(spark):
    got = _one(spark, ["1.234,56", "-3,20", "15,2%", "-", "", None, "abc", "12", "1.23"], parse_locale_number)
    assert got == [1234.56, -3.2, 15.2, None, None, None, None, 12.0, None]


def test_canonical_code(spark):
    got = _one(spark, ["000913", " 913", "913 ", "000", "0010", None], canonical_code)
    assert got == ["913", "913", "913", "", "10", None]


def test_fold_text_and_key(spark):
    assert _one(spark, ["Água Azul S.A.", "ÇÃO", None], fold_text) == ["água azul s.a.".replace("á", "a"), "cao", None]
    assert _one(spark, ["Água Azul S.A.", "São-Paulo 2"], fold_key) == ["aguaazulsa", "saopaulo2"]


def test_parse_filing_time(spark):
    got = _one(spark, ["05/03/2026 14:30", "2026-03-05 14:30:00", "31/02/2025 10:00", "n/d", "", " 05/03/2026 14:30 "],
               parse_filing_time)
    assert got[0] == dt.datetime(2026, 3, 5, 14, 30)
    assert got[1] == dt.datetime(2026, 3, 5, 14, 30)
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == dt.datetime(2026, 3, 5, 14, 30)


def test_parse_day_first_date(spark):
    got = _one(spark, ["05/03/2026", "31/02/2026", "", "2026-03-05"], parse_day_first_date)
    assert got == [dt.date(2026, 3, 5), None, None, None]


def test_business_day_shift(spark):
    # 2026-01-05 is a Monday; shifts keep the time of day and skip weekends.
    base = [dt.datetime(2026, 1, d, 11, 0) for d in range(5, 12)]
    df = spark.createDataFrame([(t,) for t in base], "t timestamp_ntz")
    fwd = [r[0] for r in df.select(business_day_shift(F.col("t"), 5)).collect()]
    back = [r[0] for r in df.select(business_day_shift(F.col("t"), -5)).collect()]
    for t, f, b in zip(base, fwd, back):
        wd = t.weekday()
        if wd < 5:
            assert f == t + dt.timedelta(days=7) and b == t - dt.timedelta(days=7)
        elif wd == 5:
            assert f == t + dt.timedelta(days=6) and b == t - dt.timedelta(days=5)
        else:
            assert f == t + dt.timedelta(days=5) and b == t - dt.timedelta(days=6)
