"""Firm slope posteriors, prior predictive returns and stored yearly quantiles against plain computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from panelspark.operators.bayes import HierPrior
from panelspark.plans import bayesian, firm_priors
from panelspark.plans.span_quantiles import add_year_summaries, read_year_summaries, span_quantiles


@pytest.fixture(scope="module")
def panel(spark):
    draw = np.random.default_rng(1)
    rows = []
    for ticker, n, beta in (("A", 30, 2.0), ("B", 5, -1.0), ("C", 1, 0.0)):
        for i in range(n):
            x = float(draw.normal(0, 0.01))
            rows.append((ticker, dt.date(2000, 1, 1) + dt.timedelta(days=90 * (i // 2)), beta * x + float(draw.normal(0, 0.05)), x))
    rows += [("D", dt.date(2001, 1, 1), 0.02, 0.0)] * 2
    return spark.createDataFrame(rows, "ticker string, ea_date date, ret_dm double, earn_surp_dm double")


def test_learning_path_ends_at_the_full_posterior_and_ignores_later_events(panel):
    path = firm_priors.learning_path(panel).toPandas().sort_values(["ticker", "ea_date"])
    full = bayesian.firm_bayes(panel).where("parameter = 'a1'").toPandas().set_index("ticker")
    last = path.groupby("ticker").tail(1).set_index("ticker")
    assert last["events"].to_dict() == {"A": 30, "B": 5, "C": 1, "D": 2} and len(path) == 15 + 3 + 1 + 1
    for c in ("mean", "sd", "q5", "q95"):
        assert np.allclose(last[c], full.loc[last.index, c], atol=1e-6)
    cut = dt.date(2001, 6, 1)
    early = firm_priors.learning_path(panel.where(panel["ea_date"] <= cut)).toPandas().sort_values(["ticker", "ea_date"])
    assert np.allclose(early["mean"], path[path.ea_date <= cut]["mean"], atol=1e-9)


def test_prior_comparison_has_both_priors_and_keeps_them_without_data(panel):
    got = firm_priors.prior_comparison(panel).toPandas().set_index(["ticker", "prior_sd"]).sort_index()
    full = bayesian.firm_bayes(panel).where("parameter = 'a1'").toPandas().set_index("ticker")
    assert len(got) == 8
    assert np.allclose(got.xs(4, level=1)["mean"], full["mean"].sort_index(), atol=1e-6)
    for sd in (4, 100):  # surprises that are all zero say nothing about the slope
        row = got.loc[("D", sd)]
        assert abs(row["sd"] / sd - 1) < 1e-3 and abs(row["q95"] / sd - 1.645) < 0.01 and abs(row["prob_le_zero"] - 0.5) < 1e-3


def test_prior_predictive_quantiles_match_draws(spark):
    surprises = {1: [0.0], 2: [0.001, -0.03], 3: [0.5, 0.0, 0.002, -0.002]}
    rows = [(f"T{g}", g, x, 0.01) for g, xs in surprises.items() for x in xs]
    got = firm_priors.predictive_by_firm(spark.createDataFrame(rows, "ticker string, firm_id int, earn_surp double, AbEvRet double"))
    prior, draw, n = HierPrior(), np.random.default_rng(2), 400_000
    for r in got.collect():
        x = np.array(surprises[r["firm_id"]])[draw.integers(0, r["events"], n)]
        t1, t2, s = (draw.exponential(m, n) for m in (*prior.tau_mean, prior.sigma_mean))
        corr = 2 * draw.beta(prior.lkj_eta, prior.lkj_eta, n) - 1
        z = draw.normal(size=(5, n))
        y = 0.01 + prior.mu_sd[0] * z[0] + t1 * z[1] + x * (prior.mu_sd[1] * z[2] + t2 * (corr * z[1] + np.sqrt(1 - corr**2) * z[3])) + s * z[4]
        exact = math.sqrt(0.0428 + 4800 * np.mean(np.square(surprises[r["firm_id"]])))
        assert abs(r["sd"] / exact - 1) < 1e-9 and r["mean"] == r["q50"] == pytest.approx(0.01)
        for name, p in firm_priors.PROBS.items():
            assert abs(r[name] - np.quantile(y, p)) < 0.03 * exact


def test_span_quantiles_stay_within_the_rank_error_and_new_years_are_added(spark, tmp_path):
    draw = np.random.default_rng(3)
    years = {2001: 6000, 2002: 3, 2005: 20_000}
    rows = [(dt.date(y, 5, 1), float(draw.normal(y - 2000)), float(draw.choice([0.0, 1.0]))) for y, n in years.items() for _ in range(n)]
    events = spark.createDataFrame([*rows, (dt.date(2001, 1, 1), None, 1.0)], "ea_date date, earn_surp double, AbEvRet double")
    path = str(tmp_path / "summaries")
    add_year_summaries(events.where("year(ea_date) < 2005"), path)
    add_year_summaries(events, path, read_year_summaries(spark, path))
    got = span_quantiles(read_year_summaries(spark, path)).toPandas()
    assert len(got) == 2 * 6 * 7
    for _, r in got.iterrows():
        values = np.sort([v[1 if r["var"] == "earn_surp" else 2] for v in rows if r["first_year"] <= v[0].year <= r["last_year"]])
        n = len(values)
        assert r["n"] == n
        low, high = max(1, math.floor((r["p"] - 0.01) * n)), min(n, math.ceil((r["p"] + 0.01) * n))
        assert values[low - 1] <= r["value"] <= values[high - 1]
