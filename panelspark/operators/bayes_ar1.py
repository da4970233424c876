"""Partially pooled model with a shared first-order autoregressive yearly slope path.

``y ~ Normal(b[g,1] + (bt[t] + b[g,2]) x, sigma)``, ``b[g] ~ MVN((mu0, 0), diag(tau) Omega diag(tau))``,
``bt`` stationary AR(1) with persistence ``rho`` and innovation scale ``s``. Given the six
hyperparameters ``(tau1, tau2, r, sigma, rho, s)`` the model is Gaussian in the shared coefficients
``beta = (mu0, bt[1..M])`` and the firm effects, so:

* each firm's 2 x 2 effect block is eliminated on the executors from per-(firm, year) statistics,
  leaving a rank-two contribution to the (M + 1)-square precision of ``beta``;
* the contributions are summed per candidate, the AR(1) prior precision (tridiagonal, with every year
  of the path, also years without events) is added, and the small system is solved;
* the hyperparameters get adaptive importance sampling as in the two-level model.

Each importance round is one Spark job: partitions of firm statistics emit per-candidate partial
sums, which are combined per candidate in a grouped pandas function that also solves for ``beta``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.stats import mixture_normal_summary, weighted_quantiles
from panelspark.operators.bayes import LOG_2PI, _effect_blocks, _log_cosh, _mvt_logpdf, _mvt_sample, next_proposal
from panelspark.session import spread

PERIOD_STATS = ["g", "t", "n", "sx", "sy", "sxx", "sxy", "syy"]


@dataclass(frozen=True)
class PathPrior:
    """Priors of the yearly-path model (sds of normals, means of exponentials, Beta shape of rho)."""

    mu0_sd: float = 0.1
    tau_mean: tuple[float, float] = (0.1, 40.0)
    sigma_mean: float = 0.08
    s_mean: float = 40.0
    rho_beta: tuple[float, float] = (10.0, 5.0)
    lkj_eta: float = 2.0


def period_statistics(df: DataFrame, group: str, period: str, y: str, x: str) -> DataFrame:
    """Raw sums per (group, period): ``g, t, n, sx, sy, sxx, sxy, syy``."""
    xc, yc = F.col(x), F.col(y)
    return df.where(xc.isNotNull() & yc.isNotNull()).groupBy(
        F.col(group).cast("long").alias("g"), F.col(period).cast("int").alias("t")
    ).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(xc).alias("sx"), F.sum(yc).alias("sy"),
        F.sum(xc * xc).alias("sxx"), F.sum(xc * yc).alias("sxy"), F.sum(yc * yc).alias("syy"),
    )


def _group_arrays(pdf: pd.DataFrame, m: int):
    """Per group: (n, sx, sxx, sy, sxy, syy) totals and U = Z'X ((M + 1) x 2), Z'y (M + 1)."""
    codes, groups = pd.factorize(pdf["g"])
    k = len(groups)
    t = pdf["t"].to_numpy(dtype=np.int64)
    cols = {c: pdf[c].to_numpy(dtype=float) for c in ("n", "sx", "sy", "sxx", "sxy", "syy")}
    tot = {c: np.bincount(codes, weights=v, minlength=k) for c, v in cols.items()}
    u = np.zeros((k, m + 1, 2))
    u[:, 0, 0] = tot["n"]
    u[:, 0, 1] = tot["sx"]
    u[codes, t, 0] = cols["sx"]
    u[codes, t, 1] = cols["sxx"]
    zy = np.zeros((k, m + 1))
    zy[:, 0] = tot["sy"]
    zy[codes, t] = cols["sxy"]
    return np.asarray(groups), tot, u, zy


#: Firms whose matrices are held in memory at once.
FIRMS_AT_ONCE = 256


def _few_firms(batches, m: int):
    """The :func:`_group_arrays` of a partition, a few whole firms at a time."""
    frames = [pdf for pdf in batches if not pdf.empty]
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True).sort_values("g", kind="stable")
    codes = pd.factorize(pdf["g"])[0]
    cuts = np.searchsorted(codes, np.arange(0, codes[-1] + 1 + FIRMS_AT_ONCE, FIRMS_AT_ONCE))
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield _group_arrays(pdf.iloc[start:end], m)


def _products(u: np.ndarray):
    """Per group, the upper triangles of u1 u1', u1 u2' + u2 u1' and u2 u2' for the columns u1, u2 of U."""
    i, j = np.triu_indices(u.shape[1])
    u1, u2 = u[:, :, 0], u[:, :, 1]
    return u1[:, i] * u1[:, j], u1[:, i] * u2[:, j] + u2[:, i] * u1[:, j], u2[:, i] * u2[:, j]


def _partial_batches(batches, theta: np.ndarray, m: int):
    """mapInPandas body: per candidate, this partition's sums of U W U', U W h, h'W h, log|A|.

    The products of U do not depend on the candidate, so the sums over firms are matrix products of the
    candidates' weights with them.
    """
    d = m + 1
    i, j = np.triu_indices(d)
    uwu, uwh, rest = np.zeros((len(theta), len(i))), np.zeros((len(theta), d)), np.zeros((len(theta), 2))
    for _g, tot, u, _zy in _few_firms(batches, m):
        b11, b12, b22, logdet = _effect_blocks(tot, theta)
        s4 = theta[:, 3:4] ** 4
        w11, w12, w22 = b11 / s4, b12 / s4, b22 / s4
        p11, p12, p22 = _products(u)
        uwu += w11 @ p11 + w12 @ p12 + w22 @ p22
        h1, h2 = tot["sy"], tot["sxy"]
        wh1, wh2 = w11 * h1 + w12 * h2, w12 * h1 + w22 * h2
        uwh += wh1 @ u[:, :, 0] + wh2 @ u[:, :, 1]
        rest += np.stack([wh1 @ h1 + wh2 @ h2, logdet.sum(axis=1)], axis=1)
    full = np.zeros((len(theta), d, d))
    full[:, i, j] = full[:, j, i] = uwu
    acc = np.concatenate([full.reshape(len(theta), d * d), uwh, rest], axis=1)
    yield pd.DataFrame({"cid": np.arange(len(theta), dtype=np.int64), "part": list(acc)})


def path_precision(rho: float, s: float, m: int) -> np.ndarray:
    """Precision of a stationary AR(1) path of length m: tridiagonal over s^2."""
    if m == 1:
        return np.array([[(1.0 - rho * rho) / (s * s)]])
    q = np.zeros((m, m))
    idx = np.arange(m)
    q[idx, idx] = 1.0 + rho * rho
    q[0, 0] = q[-1, -1] = 1.0
    q[idx[:-1], idx[:-1] + 1] = -rho
    q[idx[:-1] + 1, idx[:-1]] = -rho
    return q / (s * s)


#: Candidates whose partials are summed and solved together in one task.
CANDIDATE_BATCH = 96


def _finish_batch(pdf: pd.DataFrame, theta: np.ndarray, fixed: dict, m: int, prior: PathPrior) -> pd.DataFrame:
    """Sum the partials of a batch of candidates over partitions and finish them (see :func:`finish_candidates`)."""
    pdf = pdf.sort_values("cid", kind="stable")
    cids, first = np.unique(pdf["cid"].to_numpy(), return_index=True)
    acc = np.add.reduceat(np.stack(pdf["part"].to_list()), first, axis=0)
    ll, beta, cov = finish_candidates(acc, theta[cids], fixed, m, prior)
    return pd.DataFrame({"cid": cids, "loglik": ll, "beta": list(beta), "cov": list(cov.reshape(len(cids), -1))})


def finish_candidates(acc: np.ndarray, theta: np.ndarray, fixed: dict, m: int, prior: PathPrior):
    """Vectorised over candidates: from the summed partials (C, size), the marginal log-likelihood
    and the Gaussian (mean, covariance) of beta. Candidates whose precision is not positive definite
    get a log-likelihood of minus infinity."""
    c = len(theta)
    d = m + 1
    s1 = acc[:, : d * d].reshape(c, d, d)
    s2 = acc[:, d * d: d * d + d]
    s3, sum_logdet = acc[:, -2], acc[:, -1]
    sig2 = theta[:, 3] ** 2
    rho, sd_t = theta[:, 4], theta[:, 5]
    p_data = fixed["ztz"][None] / sig2[:, None, None] - s1
    b_data = fixed["zty"][None] / sig2[:, None] - s2
    q = fixed["syy"] / sig2 - s3
    logdet_v = fixed["n"] * np.log(sig2) + sum_logdet
    p0 = np.zeros((c, d, d))
    p0[:, 0, 0] = 1.0 / prior.mu0_sd ** 2
    inv_s2 = 1.0 / (sd_t * sd_t)
    if m == 1:
        p0[:, 1, 1] = (1.0 - rho * rho) * inv_s2
    else:
        idx = np.arange(1, d)
        p0[:, idx, idx] = ((1.0 + rho * rho) * inv_s2)[:, None]
        p0[:, 1, 1] = inv_s2
        p0[:, d - 1, d - 1] = inv_s2
        p0[:, idx[:-1], idx[:-1] + 1] = (-rho * inv_s2)[:, None]
        p0[:, idx[:-1] + 1, idx[:-1]] = (-rho * inv_s2)[:, None]
    # |AR(1) precision| = (1 - rho^2) / s^(2m)
    logdet_p0 = math.log(1.0 / prior.mu0_sd ** 2) + np.log(1.0 - rho * rho) - 2.0 * m * np.log(sd_t)
    post = p0 + p_data
    post = 0.5 * (post + np.swapaxes(post, 1, 2))
    ll = np.full(c, -np.inf)
    beta = np.zeros((c, d))
    cov = np.zeros((c, d, d))
    eig_ok = np.all(np.linalg.eigvalsh(post) > 0, axis=1) & np.isfinite(post).all(axis=(1, 2))
    ok = np.nonzero(eig_ok)[0]
    if len(ok):
        chol = np.linalg.cholesky(post[ok])
        mean = np.linalg.solve(post[ok], b_data[ok][..., None])[..., 0]
        cov[ok] = np.linalg.inv(post[ok])
        beta[ok] = mean
        logdet_post = 2.0 * np.log(np.diagonal(chol, axis1=1, axis2=2)).sum(axis=1)
        quad = np.einsum("ci,ci->c", b_data[ok], mean)
        ll[ok] = -0.5 * (fixed["n"] * LOG_2PI + logdet_v[ok] + q[ok] - quad + logdet_post - logdet_p0[ok])
    return ll, beta, cov


def candidate_paths(stats: DataFrame, theta: np.ndarray, fixed: dict, m: int, prior: PathPrior):
    """One Spark job: per candidate the marginal log-likelihood and the Gaussian of beta."""
    schema = "cid long, loglik double, beta array<double>, cov array<double>"
    # A firm's effect block depends non-linearly on all its years, so whole firms go to one task.
    parts = spread(stats.select(*PERIOD_STATS), "g").mapInPandas(
        lambda it: _partial_batches(it, theta, m), "cid long, part array<double>")
    batch = F.floor(F.col("cid") / CANDIDATE_BATCH)
    done = parts.groupBy(batch).applyInPandas(lambda pdf: _finish_batch(pdf, theta, fixed, m, prior), schema)
    table = done.toArrow()
    ll = np.full(len(theta), -np.inf)
    beta = np.zeros((len(theta), m + 1))
    cov = np.zeros((len(theta), m + 1, m + 1))
    cid = table.column("cid").to_numpy()
    ll[cid] = table.column("loglik").to_numpy()
    beta[cid] = np.asarray(table.column("beta").combine_chunks().flatten().to_numpy()).reshape(len(cid), m + 1)
    cov[cid] = np.asarray(table.column("cov").combine_chunks().flatten().to_numpy()).reshape(len(cid), m + 1, m + 1)
    return ll, beta, cov


def fixed_sums(stats: DataFrame, m: int) -> dict:
    """Candidate-free sums: Z'Z and Z'y over all firms (bounded by the path length), total rows and
    sum of y^2. Computed as one aggregate per period."""
    per_t = stats.groupBy("t").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy", "syy")]).collect()
    d = m + 1
    ztz = np.zeros((d, d))
    zty = np.zeros(d)
    n_all = syy = 0.0
    for r in per_t:
        t = int(r["t"])
        ztz[0, 0] += r["n"]
        ztz[0, t] += r["sx"]
        ztz[t, 0] += r["sx"]
        ztz[t, t] += r["sxx"]
        zty[0] += r["sy"]
        zty[t] += r["sxy"]
        n_all += r["n"]
        syy += r["syy"]
    return {"ztz": ztz, "zty": zty, "n": n_all, "syy": syy}


def to_theta6(z: np.ndarray) -> np.ndarray:
    """(log tau1, log tau2, atanh r, log sigma, atanh rho, log s) to natural scale."""
    return np.stack([np.exp(z[:, 0]), np.exp(z[:, 1]), np.tanh(z[:, 2]), np.exp(z[:, 3]),
                     np.tanh(z[:, 4]), np.exp(z[:, 5])], -1)


def log_prior6(z: np.ndarray, prior: PathPrior) -> np.ndarray:
    r1, r2 = 1.0 / prior.tau_mean[0], 1.0 / prior.tau_mean[1]
    rs, rt = 1.0 / prior.sigma_mean, 1.0 / prior.s_mean
    lp = (math.log(r1) - r1 * np.exp(z[:, 0]) + z[:, 0] + math.log(r2) - r2 * np.exp(z[:, 1]) + z[:, 1]
          + math.log(rs) - rs * np.exp(z[:, 3]) + z[:, 3] + math.log(rt) - rt * np.exp(z[:, 5]) + z[:, 5])
    lp = lp + prior.lkj_eta * (-2.0 * _log_cosh(z[:, 2]))
    # (rho + 1) / 2 ~ Beta(a, b): density u^(a-1) (1-u)^(b-1); with rho = tanh(z), du/dz = (1 - rho^2) / 2
    a, b = prior.rho_beta
    rho = np.tanh(z[:, 4])
    u = np.clip((rho + 1.0) / 2.0, 1e-300, 1.0)
    one_minus = np.clip((1.0 - rho) / 2.0, 1e-300, 1.0)
    lp = lp + (a - 1.0) * np.log(u) + (b - 1.0) * np.log(one_minus) - 2.0 * _log_cosh(z[:, 4])
    return lp


@dataclass
class PathFit:
    z: np.ndarray
    theta: np.ndarray
    weights: np.ndarray
    beta: np.ndarray
    cov: np.ndarray
    ess: float
    m: int
    first_year: int


def fit_path_model(stats: DataFrame, m: int, prior: PathPrior = PathPrior(), seed: int = 4321,
                   per_round: int = 1536, max_rounds: int = 60, target_ess: float = 3000.0) -> PathFit:
    """Adaptive importance sampling over the six hyperparameters (see the module docstring).

    Raises ``RuntimeError`` if the target effective sample size is not reached."""
    rng = np.random.default_rng(seed)
    fixed = fixed_sums(stats, m)
    y_var = max(fixed["syy"] / max(fixed["n"], 1.0), 1e-12)
    mean = np.array([math.log(0.05), math.log(2.0), 0.0, math.log(math.sqrt(y_var)), 0.3, math.log(2.0)])
    cov = np.diag([1.5, 2.0, 0.8, 0.7, 0.8, 2.0]) ** 2
    zs, lps, betas, covs, props = [], [], [], [], []
    fit = None
    for t in range(max_rounds):
        z = _mvt_sample(rng, mean, cov, per_round)
        z[:, 2] = np.clip(z[:, 2], -6.0, 6.0)
        z[:, 4] = np.clip(z[:, 4], -6.0, 6.0)
        theta = to_theta6(z)
        ll, beta, bcov = candidate_paths(stats, theta, fixed, m, prior)
        lp = ll + log_prior6(z, prior)
        lp = np.where(np.isfinite(lp), lp, -np.inf)
        zs.append(z)
        lps.append(lp)
        betas.append(beta)
        covs.append(bcov)
        props.append((mean.copy(), cov.copy()))
        allz, alllp = np.vstack(zs), np.concatenate(lps)
        logq = np.logaddexp.reduce(np.stack([_mvt_logpdf(allz, mm, cc) for mm, cc in props]), axis=0) - math.log(len(props))
        lw = np.where(np.isfinite(alllp), alllp - logq, -np.inf)
        w = np.exp(lw - lw.max())
        w /= w.sum()
        ess = 1.0 / np.sum(w * w)
        fit = PathFit(allz, to_theta6(allz), w, np.vstack(betas), np.concatenate(covs), ess, m, 0)
        if ess >= target_ess and t >= 3:
            break
        mean, cov = next_proposal(allz, lw, per_round / 4.0)
    else:
        raise RuntimeError(f"effective sample size {fit.ess:.0f} of {target_ess:.0f} after {max_rounds} rounds")
    return fit


def _components(fit: PathFit, limit: int = 1000, seed: int = 5):
    keep = fit.weights > fit.weights.max() * 1e-9
    idx = np.nonzero(keep)[0]
    w = fit.weights[idx] / fit.weights[idx].sum()
    if len(idx) > limit:
        rng = np.random.default_rng(seed)
        pos = (rng.random() + np.arange(limit)) / limit
        idx = idx[np.minimum(np.searchsorted(np.cumsum(w), pos), len(idx) - 1)]
        w = np.full(limit, 1.0 / limit)
    return idx, w


def path_summary(fit: PathFit, probs=(0.05, 0.25, 0.5, 0.75, 0.95)) -> list[dict]:
    """Summaries of mu0 and each bt[t] (mixtures of Gaussians) and of the hyperparameters."""
    idx, w = _components(fit, 4000)
    rows = []
    names = ["mu_b[1]"] + [f"b_t[{t}]" for t in range(1, fit.m + 1)]
    for j, name in enumerate(names):
        mean = fit.beta[idx, j][None, :]
        sd = np.sqrt(np.maximum(fit.cov[idx, j, j], 0.0))[None, :]
        m, s, q = mixture_normal_summary(mean, sd, w, probs)
        rows.append({"variable": name, "mean": float(m[0]), "sd": float(s[0]),
                     **{f"q{int(p * 100)}": float(v) for p, v in zip(probs, q[0])}})
    for j, name in ((3, "sigma"), (0, "tau[1]"), (1, "tau[2]"), (4, "rho"), (5, "sig_t"), (2, "L_Omega[2,1]")):
        v = fit.theta[:, j]
        mm = float((fit.weights * v).sum())
        s = float(math.sqrt(max((fit.weights * v * v).sum() - mm * mm, 0.0)))
        q = weighted_quantiles(v, fit.weights, probs)
        rows.append({"variable": name, "mean": mm, "sd": s, **{f"q{int(p * 100)}": float(x) for p, x in zip(probs, q)}})
    return rows


FIRM_SCHEMA = ("g long, k int, posterior_mean double, posterior_sd double, q5 double, q25 double, "
               "q75 double, q95 double")


def _firm_batches(batches, theta, w, beta, cov, m):
    probs = (0.05, 0.25, 0.75, 0.95)
    i, j = np.triu_indices(m + 1)
    packed = cov[:, i, j] * np.where(i == j, 0.5, 1.0)
    s2 = theta[:, 3:4] ** 2
    for groups, tot, u, _zy in _few_firms(batches, m):
        b11, b12, b22, _ = _effect_blocks(tot, theta)
        u1, u2 = u[:, :, 0].T, u[:, :, 1].T
        # Effects given beta have mean (mu0, 0) + B (h - U' beta) / s2; beta has covariance V.
        e1, e2 = (tot["sy"] - beta @ u1) / s2, (tot["sxy"] - beta @ u2) / s2
        mean1, mean2 = beta[:, :1] + b11 * e1 + b12 * e2, b12 * e1 + b22 * e2
        # K V K' with K = E0 - B U' / s2, from U'V U (q) and the first row of V times U (f).
        p11, p12, p22 = _products(u)
        q11, q12, q22 = 2.0 * packed @ p11.T, packed @ p12.T, 2.0 * packed @ p22.T
        f1, f2 = cov[:, 0] @ u1, cov[:, 0] @ u2
        c1, c2, c3 = b11 / s2, b12 / s2, b22 / s2
        var1 = b11 + cov[:, 0, :1] - 2.0 * (c1 * f1 + c2 * f2) + c1 * c1 * q11 + 2.0 * c1 * c2 * q12 + c2 * c2 * q22
        var2 = b22 + c2 * c2 * q11 + 2.0 * c2 * c3 * q12 + c3 * c3 * q22
        for k, (mean, var) in enumerate(((mean1, var1), (mean2, var2)), start=1):
            mm, sd, q = mixture_normal_summary(mean.T, np.sqrt(np.maximum(var.T, 0.0)), w, probs)
            yield pd.DataFrame({"g": groups.astype(np.int64), "k": np.int32(k), "posterior_mean": mm, "posterior_sd": sd,
                                "q5": q[:, 0], "q25": q[:, 1], "q75": q[:, 2], "q95": q[:, 3]})


def firm_effects(stats: DataFrame, fit: PathFit, limit: int = 600) -> DataFrame:
    """Each firm's intercept (k = 1) and slope deviation from the path (k = 2), all else integrated out.
    Firm statistics are grouped by firm so that a partition holds whole firms."""
    idx, w = _components(fit, limit)
    theta, beta, cov, m = fit.theta[idx], fit.beta[idx], fit.cov[idx], fit.m
    return spread(stats.select(*PERIOD_STATS), "g").mapInPandas(
        lambda it: _firm_batches(it, theta, w, beta, cov, m), FIRM_SCHEMA)
