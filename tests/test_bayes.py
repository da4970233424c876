"""Bayesian operators against independent dense computations on small made-up panels."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators import bayes as B
from panelspark.operators import bayes_ar1 as P


def _mvn_logpdf(y: np.ndarray, cov: np.ndarray) -> float:
    sign, logdet = np.linalg.slogdet(cov)
    return float(-0.5 * (len(y) * math.log(2 * math.pi) + logdet + y @ np.linalg.solve(cov, y)))


def _panel(seed: int = 5, groups: int = 6):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(1, groups + 1):
        n = [1, 2, 3, 5, 8, 13][(g - 1) % 6]
        x = rng.normal(0.0, 0.01, n)
        y = 0.01 + 0.02 * rng.normal() + (3.0 + rng.normal()) * x + rng.normal(0, 0.05, n)
        for xi, yi in zip(x, y):
            rows.append((g, float(xi), float(yi), 1 + (len(rows) % 4)))
    return pd.DataFrame(rows, columns=["g", "x", "y", "t"])


def _stats(df: pd.DataFrame) -> dict:
    agg = df.assign(xx=df.x * df.x, xy=df.x * df.y, yy=df.y * df.y, one=1.0).groupby("g").sum()
    return {"n": agg.one.to_numpy(), "sx": agg.x.to_numpy(), "sy": agg.y.to_numpy(), "sxx": agg.xx.to_numpy(),
            "sxy": agg.xy.to_numpy(), "syy": agg.yy.to_numpy()}


def test_two_level_marginal_matches_dense_gaussian():
    df = _panel()
    st = _stats(df)
    theta = np.array([[0.03, 5.0, 0.4, 0.06], [0.001, 0.5, -0.9, 0.05]])
    prior = B.HierPrior()
    parts = B._group_terms(st, theta)
    totals = np.stack([p.sum(axis=0) for p in parts[:6]], -1)
    ll, mu_mean, mu_cov = B.mu_posterior(totals, prior)
    for c, (t1, t2, r, s) in enumerate(theta):
        sig_b = np.array([[t1 * t1, r * t1 * t2], [r * t1 * t2, t2 * t2]])
        x_full = np.column_stack([np.ones(len(df)), df.x.to_numpy()])
        cov = np.diag(np.full(len(df), s * s)) + x_full @ np.diag(np.array(prior.mu_sd) ** 2) @ x_full.T
        for g in df.g.unique():
            idx = np.nonzero(df.g.to_numpy() == g)[0]
            xg = x_full[idx]
            cov[np.ix_(idx, idx)] += xg @ sig_b @ xg.T
        assert ll[c] == pytest.approx(_mvn_logpdf(df.y.to_numpy(), cov), rel=1e-9, abs=1e-8)
        # posterior of mu given theta, by dense Gaussian conditioning
        prior_cov = np.diag(np.array(prior.mu_sd) ** 2)
        cross = prior_cov @ x_full.T
        dense_mean = cross @ np.linalg.solve(cov, df.y.to_numpy())
        dense_cov = prior_cov - cross @ np.linalg.solve(cov, cross.T)
        assert np.allclose(mu_mean[c], dense_mean, rtol=1e-7, atol=1e-10)
        assert np.allclose(mu_cov[c], dense_cov, rtol=1e-7, atol=1e-12)


def test_group_effects_match_dense_conditional():
    df = _panel(seed=9)
    st = _stats(df)
    theta = np.array([[0.02, 3.0, 0.3, 0.05]])
    prior = B.HierPrior()
    parts = B._group_terms(st, theta)
    totals = np.stack([p.sum(axis=0) for p in parts[:6]], -1)
    ll, mm, mc = B.mu_posterior(totals, prior)
    fit = B.ImportanceFit(np.zeros((1, 4)), theta, np.array([1.0]), ll, mm, mc, 1.0, 1)
    e1, e2, c11, c12, c22 = B._effects_for_groups(st, fit)
    # dense joint: stack (mu, b_1..b_G) and condition on y
    groups = sorted(df.g.unique())
    k = 2 + 2 * len(groups)
    t1, t2, r, s = theta[0]
    sig_b = np.array([[t1 * t1, r * t1 * t2], [r * t1 * t2, t2 * t2]])
    prior_cov = np.zeros((k, k))
    prior_cov[:2, :2] = np.diag(np.array(prior.mu_sd) ** 2)
    for j in range(len(groups)):
        sl = slice(2 + 2 * j, 4 + 2 * j)
        prior_cov[sl, sl] = sig_b + prior_cov[:2, :2]
        prior_cov[sl, :2] = prior_cov[:2, :2]
        prior_cov[:2, sl] = prior_cov[:2, :2]
        for j2 in range(len(groups)):
            if j2 != j:
                prior_cov[sl, 2 + 2 * j2: 4 + 2 * j2] = prior_cov[:2, :2]
    design = np.zeros((len(df), k))
    for i, (g, x) in enumerate(zip(df.g, df.x)):
        j = groups.index(g)
        design[i, 2 + 2 * j] = 1.0
        design[i, 3 + 2 * j] = x
    cov_y = design @ prior_cov @ design.T + s * s * np.eye(len(df))
    cross = prior_cov @ design.T
    post_mean = cross @ np.linalg.solve(cov_y, df.y.to_numpy())
    post_cov = prior_cov - cross @ np.linalg.solve(cov_y, cross.T)
    for j in range(len(groups)):
        assert e1[j, 0] == pytest.approx(post_mean[2 + 2 * j], rel=1e-6, abs=1e-9)
        assert e2[j, 0] == pytest.approx(post_mean[3 + 2 * j], rel=1e-6, abs=1e-9)
        assert c11[j, 0] == pytest.approx(post_cov[2 + 2 * j, 2 + 2 * j], rel=1e-6, abs=1e-12)
        assert c22[j, 0] == pytest.approx(post_cov[3 + 2 * j, 3 + 2 * j], rel=1e-6, abs=1e-9)


def test_path_model_marginal_matches_dense_gaussian():
    df = _panel(seed=2)
    m = 4
    theta = np.array([[0.02, 2.0, 0.2, 0.05, 0.6, 1.5]])
    prior = P.PathPrior()
    tot = df.assign(n=1.0, sx=df.x, sy=df.y, sxx=df.x * df.x, sxy=df.x * df.y, syy=df.y * df.y).groupby(
        ["g", "t"], as_index=False)[["n", "sx", "sy", "sxx", "sxy", "syy"]].sum()
    parts = next(P._partial_batches(iter([tot]), theta, m))
    fixed = {"ztz": np.zeros((m + 1, m + 1)), "zty": np.zeros(m + 1), "n": float(len(df)), "syy": float((df.y ** 2).sum())}
    for _, r in tot.iterrows():
        t = int(r.t)
        fixed["ztz"][0, 0] += r.n
        fixed["ztz"][0, t] += r.sx
        fixed["ztz"][t, 0] += r.sx
        fixed["ztz"][t, t] += r.sxx
        fixed["zty"][0] += r.sy
        fixed["zty"][t] += r.sxy
    out = P._finish_batch(parts, theta, fixed, m, prior)
    t1, t2, r, s, rho, sd_t = theta[0]
    sig_b = np.array([[t1 * t1, r * t1 * t2], [r * t1 * t2, t2 * t2]])
    path_cov = np.linalg.inv(P.path_precision(rho, sd_t, m))
    n = len(df)
    z = np.zeros((n, m + 1))
    z[:, 0] = 1.0
    z[np.arange(n), df.t.to_numpy()] = df.x.to_numpy()
    beta_cov = np.zeros((m + 1, m + 1))
    beta_cov[0, 0] = prior.mu0_sd ** 2
    beta_cov[1:, 1:] = path_cov
    cov = z @ beta_cov @ z.T + s * s * np.eye(n)
    x_full = np.column_stack([np.ones(n), df.x.to_numpy()])
    for g in df.g.unique():
        idx = np.nonzero(df.g.to_numpy() == g)[0]
        cov[np.ix_(idx, idx)] += x_full[idx] @ sig_b @ x_full[idx].T
    assert out["loglik"].iloc[0] == pytest.approx(_mvn_logpdf(df.y.to_numpy(), cov), rel=1e-9, abs=1e-8)
    cross = beta_cov @ z.T
    assert np.allclose(out["beta"].iloc[0], cross @ np.linalg.solve(cov, df.y.to_numpy()), rtol=1e-6, atol=1e-9)


def test_single_equation_posterior_matches_brute_force_grid(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 1, 12)
    y = 1.0 + 2.0 * x + rng.normal(0, 1.5, 12)
    df = spark.createDataFrame([("k", float(a), float(b)) for a, b in zip(x, y)], "g string, x double, y double")
    from panelspark.operators.ols import regression_stats

    out = {r["parameter"]: r for r in B.bayes_regression(regression_stats(df, "y", "x", ["g"]), "g").collect()}
    # brute force on a 3-d grid of (a0, a1, log sigma) over the raw rows
    a0 = np.linspace(-3, 5, 121)
    a1 = np.linspace(-1, 5, 121)
    ls = np.linspace(math.log(0.4), math.log(6.0), 121)
    A0, A1, LS = np.meshgrid(a0, a1, ls, indexing="ij")
    sig = np.exp(LS)
    resid2 = np.zeros_like(A0)
    for xi, yi in zip(x, y):
        resid2 += (yi - A0 - A1 * xi) ** 2
    logp = (-len(x) * LS - resid2 / (2 * sig * sig) - 0.5 * (A0 / 100) ** 2 - 0.5 * (A1 / 4) ** 2 - sig / 21 + LS)
    w = np.exp(logp - logp.max())
    w /= w.sum()
    for name, grid in (("a0", A0), ("a1", A1), ("sigma", sig)):
        mean = (w * grid).sum()
        sd = math.sqrt((w * grid * grid).sum() - mean * mean)
        assert out[name]["mean"] == pytest.approx(mean, abs=0.02 * sd)
        assert out[name]["sd"] == pytest.approx(sd, rel=0.02)


def test_prior_slope_mixture_quantiles_match_monte_carlo():
    sd, q = B.scale_mixture_quantiles(40.0, 40.0, (0.05, 0.5, 0.95))
    rng = np.random.default_rng(0)
    draws = rng.normal(0, 40, 400000) + rng.exponential(40, 400000) * rng.normal(0, 1, 400000)
    assert sd == pytest.approx(draws.std(), rel=0.01)
    assert np.allclose(q, np.quantile(draws, [0.05, 0.5, 0.95]), atol=0.02 * sd)


def test_hyperparameter_fit_recovers_planted_values(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g in range(1, 61):
        b = rng.multivariate_normal([0.01, 3.0], [[0.02 ** 2, 0], [0, 2.0 ** 2]])
        x = rng.normal(0, 0.05, 20)
        yv = b[0] + b[1] * x + rng.normal(0, 0.05, 20)
        rows += [(g, float(a), float(c)) for a, c in zip(x, yv)]
    df = spark.createDataFrame(rows, "firm_id long, earn_surp double, AbEvRet double")
    stats = B.group_statistics(df, "firm_id", "AbEvRet", "earn_surp").cache()
    fit = B.fit_hyperparameters(stats, B.HierPrior(), seed=3)
    summary = {r["variable"]: r for r in B.hyper_summary(fit)}
    assert fit.ess > 500
    assert summary["sigma"]["q5"] < 0.05 < summary["sigma"]["q95"]
    assert summary["mu_b[2]"]["q5"] < 3.0 < summary["mu_b[2]"]["q95"]
    assert summary["tau[2]"]["q5"] < 2.0 < summary["tau[2]"]["q95"]


def test_fold_training_statistics_equal_direct_sums(spark):
    from panelspark.plans.bayesian import fold_training_statistics

    rng = np.random.default_rng(8)
    rows = [(int(g), int(f), float(rng.normal()), float(rng.normal()))
            for g in range(1, 6) for f in range(1, 4) for _ in range(int(rng.integers(0, 3)))]
    df = spark.createDataFrame(rows, "firm_id int, fold int, earn_surp double, AbEvRet double")
    got = {(r["key"], r["g"]): r for r in fold_training_statistics(df, [1, 2, 3]).collect()}
    for f in (1, 2, 3):
        for g in range(1, 6):
            sel = [(x, y) for gg, ff, x, y in rows if gg == g and ff != f]
            if not sel:
                assert (f, g) not in got
                continue
            r = got[(f, g)]
            assert r["n"] == len(sel)
            assert r["sxy"] == pytest.approx(sum(x * y for x, y in sel), abs=1e-12)
            assert r["syy"] == pytest.approx(sum(y * y for _, y in sel), abs=1e-12)


def test_curves_of_many_groups_in_one_batch_stay_small():
    """3,000 made-up groups in one batch: memory stays bounded and each curve is a density."""
    draw, n = np.random.default_rng(2), 3000
    x, y = draw.normal(size=(n, 20)), draw.normal(size=(n, 20))
    dx, dy = x - x.mean(1, keepdims=True), y - y.mean(1, keepdims=True)
    stats = pd.DataFrame({"key": np.arange(n).astype(str), "n": 20.0, "x_bar": x.mean(1), "y_bar": y.mean(1),
                          "sxx": (dx * dx).sum(1), "sxy": (dx * dy).sum(1), "syy": (dy * dy).sum(1)})
    seen = []
    tracemalloc.start()
    for part in B.curve_batches([stats, stats.iloc[:0]], B.WEAKLY_INFORMATIVE, points=251):
        seen += part["key"].unique().tolist()
        area = part["posterior"].to_numpy().reshape(-1, 251).sum(1) * (50.0 / 250)
        assert np.allclose(area, 1.0, atol=0.05)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == stats["key"].tolist() and peak < 400e6


def test_few_bytes_of_firms_are_dealt_over_several_tasks(spark):
    stats = spark.range(400).selectExpr("id AS g", "1 + id % 3 AS t", "2D AS n", "0.1D AS sx", "0.2D AS sy", "0.3D AS sxx", "0.1D AS sxy", "0.5D AS syy")
    theta = np.array([[0.05, 1.0, 0.1, 0.1, 0.4, 1.0]])
    fit = P.PathFit(theta, theta, np.ones(1), np.ones((1, 4)), np.eye(4)[None], 1.0, 3, 0)
    effects = P.firm_effects(stats.coalesce(1), fit).withColumn("task", F.spark_partition_id())
    assert effects.count() == 800 and effects.select("task").distinct().count() > 1


def test_mixture_quantiles_take_few_steps(monkeypatch):
    from panelspark.functions import stats as S

    rng, calls, cdf = np.random.default_rng(4), [], S.norm_cdf_np
    monkeypatch.setattr(S, "norm_cdf_np", lambda z: calls.append(z.size) or cdf(z))
    means, sds, w = rng.normal(0, 1, (50, 200)), rng.uniform(0.1, 2.0, (50, 200)), np.full(200, 1 / 200)
    _, _, q = S.mixture_normal_summary(means, sds, w, (0.05, 0.5, 0.95))
    for j, p in enumerate((0.05, 0.5, 0.95)):
        assert np.allclose((w * cdf((q[:, j:j + 1] - means) / sds)).sum(axis=1), p, atol=1e-9)
    assert sum(calls) <= 15 * 3 * means.size


def test_summed_terms_equal_the_sums_of_each_groups_terms():
    rng = np.random.default_rng(3)
    x, y = rng.normal(0.0, 0.02, (40, 7)), rng.normal(0.0, 0.08, (40, 7))
    st = dict(zip(B.GROUP_STATS[1:], (np.full(40, 7.0), *(v.sum(axis=1) for v in (x, y, x * x, x * y, y * y)))))
    theta = np.array([[0.05, 2.0, 0.3, 0.08], [0.01, 0.5, -0.6, 0.1], [0.2, 10.0, 0.0, 0.05]])
    each = np.stack([part.sum(axis=0) for part in B._group_terms(st, theta)[:6]], axis=1)
    np.testing.assert_allclose(B._summed_terms(st, theta), each, rtol=1e-9)


def test_summed_terms_take_few_steps_per_candidate_and_group():
    import tracemalloc

    stats = np.random.default_rng(5).uniform(1.0, 2.0, (6, 400))
    st = dict(zip(B.GROUP_STATS[1:], stats))
    theta = np.tile([[0.05, 2.0, 0.3, 0.08]], (300, 1))
    tracemalloc.start()
    B._summed_terms(st, theta)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * 8 * 300 * 400  # bytes of four tables of candidates by groups
