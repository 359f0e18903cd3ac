"""Placebo draws against brute force, and the Welch test against a direct computation."""

from __future__ import annotations

import math
import os

import pandas as pd

from pricewake.operators.placebo import placebo_test, student_t_two_sided
from pricewake.plans import statements as sql
from pricewake.plans import study_queries as study
from pricewake.plans.run import Run
from tests.compare import duck_over


def test_student_t_tail():
    assert abs(student_t_two_sided(2.0, 10) - 0.0733880) < 1e-6
    assert abs(student_t_two_sided(1.959964, 1e7) - 0.05) < 1e-5
    assert student_t_two_sided(0.0, 4) == 1.0
    assert abs(student_t_two_sided(-3.0, 3) - student_t_two_sided(3.0, 3)) < 1e-15


def test_placebo_draws_match_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    Run.reset()
    drawn = study.placebo_events(spark, data_dir, n=60, seed=5).toPandas()
    assert 0 < len(drawn) <= 60
    con = duck_over(data_dir)
    con.register("drawn", drawn[["draw", "symbol", "pt"]])
    stmt = sql.BASE + """,
span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM bar_series),
probes AS (SELECT CAST(draw AS VARCHAR) AS pid, symbol, CAST(pt AS TIMESTAMP) AS t, 6 AS h, 6 AS "offset" FROM drawn)
""" + sql.PROBE_CARS + """
SELECT CAST(p.pid AS BIGINT) AS draw, p.car, CAST(d.pt AS TIMESTAMP) >= s.lo + INTERVAL 70 DAY
       AND CAST(d.pt AS TIMESTAMP) <= s.hi - INTERVAL 2 DAY AND d.symbol <> '^MKTX' AS eligible
FROM pcar p JOIN drawn d ON CAST(p.pid AS BIGINT) = d.draw, span s"""
    want = {r[0]: (r[1], r[2]) for r in con.execute(stmt).fetchall()}
    for r in drawn.itertuples():
        car, eligible = want[r.draw]
        assert eligible
        assert abs(car - r.car_6) < 1e-9


def test_welch_against_direct_formula(spark):
    real = [0.05, -0.02, 0.11, -0.07, 0.03, None, 0.0]
    plac = [0.01, -0.015, 0.02, -0.005, 0.004, 0.03]
    r = spark.createDataFrame([(v,) for v in real], "car_6 double")
    p = spark.createDataFrame([(v,) for v in plac], "car_6 double")
    got = placebo_test(r, p).first()
    a = pd.Series([abs(v) for v in real if v is not None])
    b = pd.Series([abs(v) for v in plac])
    va, vb = a.var() / len(a), b.var() / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert got["n_real"] == 6 and got["n_placebo"] == 6
    assert abs(got["t_stat"] - t) < 1e-9 and abs(got["dof"] - dof) < 1e-9
    assert abs(got["p_value"] - student_t_two_sided(t, dof)) < 1e-12
    assert abs(got["placebo_std"] - pd.Series(plac).std(ddof=0)) < 1e-12
    assert got["supported"] == (got["p_value"] < 0.05)
