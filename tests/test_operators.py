"""Operators on small hand-made rows: calendar, order statistics, least squares, histograms."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.functions.calendar import add_business_days, iso_weekday, next_business_day
from panelspark.functions.stats import betainc, norm_cdf_np, norm_ppf_np, t_two_sided_p_np
from panelspark.operators.ols import coefficient_table, regression_stats
from panelspark.operators.ranking import (
    average_rank, count_at_or_below, dense_ids, exact_quantiles, global_positions, grouped_exact_quantiles,
)


def _busday(d: dt.date, n: int) -> dt.date:
    """Brute-force business-day shift: weekends roll forward for n <= 0, backward for n > 0."""
    if n <= 0:
        while d.weekday() >= 5:
            d += dt.timedelta(days=1)
    else:
        while d.weekday() >= 5:
            d -= dt.timedelta(days=1)
    step = 1 if n > 0 else -1
    for _ in range(abs(n)):
        d += dt.timedelta(days=step)
        while d.weekday() >= 5:
            d += dt.timedelta(days=step)
    return d


def test_business_days_match_brute_force(spark):
    start = dt.date(1999, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(60)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    shifts = [-5, -3, -2, -1, 0, 1, 3, 7]
    out = df.select("d", iso_weekday("d").alias("wd"), next_business_day("d").alias("nb"),
                    *[add_business_days("d", n).alias(f"s{i}") for i, n in enumerate(shifts)]).collect()
    for row in out:
        d = row["d"]
        assert row["wd"] == d.isoweekday()
        assert row["nb"] == _busday(d, 0)
        for i, n in enumerate(shifts):
            assert row[f"s{i}"] == _busday(d, n), (d, n)


def test_saturday_minus_two_is_thursday(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 7),), (dt.date(2020, 3, 8),)], "d date")
    got = [r[0] for r in df.select(add_business_days("d", -2)).collect()]
    assert got == [dt.date(2020, 3, 5), dt.date(2020, 3, 5)]


def test_positions_are_a_permutation_in_order(spark):
    rng = np.random.default_rng(1)
    vals = [(float(v),) for v in rng.integers(0, 20, 500)]  # many ties
    df = spark.createDataFrame(vals, "v double").repartition(7)
    rows = global_positions(df, ["v"], num_partitions=5).collect()
    pos = sorted(r["_pos"] for r in rows)
    assert pos == list(range(1, 501))
    ordered = [r["v"] for r in sorted(rows, key=lambda r: r["_pos"])]
    assert ordered == sorted(ordered)


def test_positions_do_not_rely_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = global_positions(spark.range(20_000).select((F.col("id") % 777).alias("v")), ["v"], 7)
        assert rows.agg(F.countDistinct("_pos"), F.min("_pos"), F.max("_pos")).first()[:] == (20_000, 1, 20_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("n", [1, 2, 5, 101])
def test_exact_quantiles_match_numpy_type7(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.normal(size=n)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    row = exact_quantiles(df, "v", probs, [f"q{i}" for i in range(len(probs))]).collect()[0]
    assert row["n"] == n
    expected = np.quantile(vals, probs)
    for i, e in enumerate(expected):
        assert row[f"q{i}"] == pytest.approx(e, abs=1e-12)


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), float(v)) for g in range(4) for v in rng.normal(size=10 + 7 * g)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in grouped_exact_quantiles(df, ["g"], "v", [0.1, 0.5], ["a", "b"]).collect()}
    for g in range(4):
        vals = np.array([v for gg, v in rows if gg == g])
        assert got[g]["n"] == len(vals)
        assert got[g]["a"] == pytest.approx(np.quantile(vals, 0.1), abs=1e-12)
        assert got[g]["b"] == pytest.approx(np.quantile(vals, 0.5), abs=1e-12)


def test_average_rank_ties_and_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 5.0), ("e", None)], "k string, v double")
    ranks = {r["k"]: r["rank"] for r in average_rank(df, "v").collect()}
    assert ranks == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0, "e": None}
    counts = {r["k"]: r["c"] for r in count_at_or_below(df, "v").collect()}
    assert counts == {"a": 1, "b": 3, "c": 3, "d": 4, "e": None}


def test_dense_ids_binary_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("b",), ("É",)], "t string")
    ids = {r["t"]: r["id"] for r in dense_ids(df, "t").collect()}
    assert ids == {"B": 1, "a": 2, "b": 3, "É": 4}


def _ols_numpy(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    n = len(x)
    xb, yb = x.mean(), y.mean()
    sxx = ((x - xb) ** 2).sum()
    sxy = ((x - xb) * (y - yb)).sum()
    syy = ((y - yb) ** 2).sum()
    b = sxy / sxx
    a = yb - b * xb
    s2 = (syy - sxy * sxy / sxx) / (n - 2)
    se_b = math.sqrt(s2 / sxx)
    se_a = math.sqrt(s2 * (1 / n + xb * xb / sxx))
    return a, b, se_a, se_b


def test_grouped_ols_and_small_group_rules(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=30)
    y = 1 + 2 * x + rng.normal(size=30)
    rows = [("big", float(a), float(b)) for a, b in zip(x, y)]
    rows += [("one", 1.0, 2.0)]
    rows += [("two", 1.0, 2.0), ("two", 2.0, 5.0)]
    rows += [("flat", 3.0, 1.0), ("flat", 3.0, 2.0), ("flat", 3.0, 4.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = {(r["g"], r["term"]): r for r in coefficient_table(regression_stats(df, "y", "x", ["g"]), ["g"], "x").collect()}
    a, b, se_a, se_b = _ols_numpy(x, y)
    assert out[("big", "x")]["estimate"] == pytest.approx(b, rel=1e-10)
    assert out[("big", "x")]["std_error"] == pytest.approx(se_b, rel=1e-10)
    assert out[("big", "(Intercept)")]["std_error"] == pytest.approx(se_a, rel=1e-10)
    t = b / se_b
    assert out[("big", "x")]["p_value"] == pytest.approx(float(t_two_sided_p_np(np.array([t]), np.array([28.0]))[0]), rel=1e-9)
    # one row: slope NULL, intercept = y, no error
    assert out[("one", "x")]["estimate"] is None
    assert out[("one", "(Intercept)")]["estimate"] == 2.0
    assert out[("one", "(Intercept)")]["std_error"] is None
    # two rows with varying x: exact fit, NULL errors
    assert out[("two", "x")]["estimate"] == pytest.approx(3.0)
    assert out[("two", "x")]["std_error"] is None and out[("two", "x")]["p_value"] is None
    # constant x: NULL slope, intercept = mean with sqrt(Syy / (n (n - 1)))
    assert out[("flat", "x")]["estimate"] is None
    yy = np.array([1.0, 2.0, 4.0])
    assert out[("flat", "(Intercept)")]["estimate"] == pytest.approx(yy.mean())
    assert out[("flat", "(Intercept)")]["std_error"] == pytest.approx(yy.std(ddof=1) / math.sqrt(3))


def test_t_tail_known_values():
    # two-sided p for t = 2.0 with 10 df, and for the normal limit
    assert float(t_two_sided_p_np(np.array([2.0]), np.array([10.0]))[0]) == pytest.approx(0.0733880, abs=1e-6)
    assert float(t_two_sided_p_np(np.array([1.959964]), np.array([1e7]))[0]) == pytest.approx(0.05, abs=1e-5)
    assert float(betainc(np.array([2.0]), np.array([3.0]), np.array([0.4]))[0]) == pytest.approx(0.5248, abs=1e-10)


def test_normal_cdf_and_quantile():
    z = np.linspace(-6, 6, 49)
    exact = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in z])
    assert np.max(np.abs(norm_cdf_np(z) - exact)) < 2e-7
    p = np.array([1e-6, 0.01, 0.3, 0.5, 0.9, 0.999999])
    back = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in norm_ppf_np(p)])
    assert np.max(np.abs(back - p) / p) < 1e-9
