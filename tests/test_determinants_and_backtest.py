"""Regression on firm traits against a dense solution; yearly predictions against brute force and planted data."""

from __future__ import annotations

import datetime as dt

import numpy as np

from panelspark.plans.backtest import backtest
from panelspark.plans.determinants import TERMS, regress_on_traits


def test_regression_on_traits_matches_a_dense_solution(spark):
    draw = np.random.default_rng(4)
    n = 300
    surp, size, btm = draw.normal(0, 0.01, n), draw.normal(12, 2, n), draw.gamma(2, 0.3, n)
    y = 0.01 + 3 * surp - 0.5 * surp * (size - 12) + draw.normal(0, 0.05, n)
    rows = [tuple(map(float, r)) for r in zip(y, surp, size, btm)]
    schema = "AbEvRet double, surp double, size double, btm double"
    got = regress_on_traits(spark.createDataFrame(rows, schema)).toPandas()
    s, z, b = (v - v.mean() for v in (surp, size, btm))
    x = np.column_stack([np.ones(n), s, z, b, s * z, s * b])
    beta, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(rss[0] / (n - 6) * np.diag(np.linalg.inv(x.T @ x)))
    assert tuple(got["term"]) == TERMS and np.allclose(got["estimate"], beta) and np.allclose(got["std_error"], errors)
    assert got["p_value"][1] < 0.01 and (got["n"] == n).all()
    same_size = regress_on_traits(spark.createDataFrame([(r[0], r[1], 12.1, r[3]) for r in rows], schema)).toPandas()
    assert same_size[["estimate", "std_error", "p_value"]].isna().all().all() and (same_size["n"] == n).all()
    assert regress_on_traits(spark.createDataFrame(rows[:6], schema)).toPandas()["std_error"].isna().all()
    assert (regress_on_traits(spark.createDataFrame([], schema)).toPandas()["n"] == 0).all()


def test_backtest_is_calibrated_and_ignores_later_returns(spark):
    draw = np.random.default_rng(5)
    slopes = draw.normal(2, 1, 40)
    rows = []
    for year in range(2000, 2005):
        for firm in range(40 if year < 2004 else 41):  # one firm starts in the last year
            for quarter in range(4):
                x = float(draw.normal(0, 0.02))
                y = float((slopes[firm] if firm < 40 else 2.0) * x + draw.normal(0, 0.03))
                rows.append((f"F{firm:02d}", firm, dt.date(year, 1, 1), dt.date(year, 3 * quarter + 2, 1), x, y, firm + 1))
    schema = "ticker string, permno long, fpend_date date, ea_date date, earn_surp double, AbEvRet double, firm_id int"
    got = backtest(spark.createDataFrame(rows, schema)).toPandas()
    assert len(got) == len(rows) - 160 and set(got["year"]) == {2001, 2002, 2003, 2004}
    assert (got["train_events"] == 160 * (got["year"] - 2000)).all()
    assert abs(got["pit"].mean() - 0.5) < 0.04 and 0.86 < ((got["pit"] > 0.05) & (got["pit"] < 0.95)).mean() < 0.94
    assert abs(got["pred_sd"].median() - 0.035) < 0.007
    changed = [r if r[3].year < 2002 else (*r[:5], 9.0, r[6]) for r in rows]
    early = backtest(spark.createDataFrame(changed, schema)).where("year <= 2002").toPandas()
    key = ["ticker", "ea_date"]
    both = early.merge(got, on=key)
    assert len(both) == 320 and np.allclose(both["pred_mean_x"], both["pred_mean_y"], atol=0.003)
