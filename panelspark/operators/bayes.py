"""Bayesian regression on tables, computed from distributed sufficient statistics.

Single equation (per group): ``y ~ Normal(a0 + a1 x, sigma)`` with independent priors
``a0 ~ N(0, 100)``, ``a1 ~ N(0, 4)``, ``sigma ~ Exponential(mean 21)``. Given sigma the coefficients
are Gaussian, so the exact posterior is a one-dimensional quadrature over ``log sigma`` of Gaussians.
Each group reduces to ``n, x_bar, y_bar, Sxx, Sxy, Syy``; a pandas function over batches of groups
does the quadrature with NumPy.

Hierarchical model (firms ``g``): ``y ~ Normal(b[g,1] + b[g,2] x, sigma)``, ``b[g] ~ MVN(mu, Sigma)``
with ``Sigma = diag(tau) Omega diag(tau)``. Given the hyperparameters ``theta = (tau1, tau2, r,
sigma)`` the model is Gaussian, so the group effects and ``mu`` integrate out in closed form from
per-group statistics ``n, Sx, Sy, Sxx, Sxy, Syy``. The posterior of ``theta`` is explored by adaptive
importance sampling: every round is one Spark job in which each partition of group statistics
returns, per candidate, the sums a candidate's marginal likelihood needs; the driver only sees
candidates and their totals. Group effects and predictions are mixtures of Gaussians over the
weighted candidates, computed per group (or per row) in pandas functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.stats import mixture_normal_summary, norm_cdf_np
from panelspark.session import spread

LOG_2PI = math.log(2.0 * math.pi)


# ------------------------------------------------------------------------------------------------
# Single-equation model
# ------------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class SinglePrior:
    """Independent priors: intercept and slope normal with mean 0, sigma exponential."""

    a0_sd: float = 100.0
    a1_sd: float = 4.0
    sigma_mean: float = 21.0


WEAKLY_INFORMATIVE = SinglePrior(100.0, 4.0, 21.0)
VERY_WEAK = SinglePrior(100.0, 100.0, 21.0)


def _single_conditional(stats: dict, u: np.ndarray, prior: SinglePrior):
    """For groups (rows of ``stats``) and log-sigma grids ``u`` (groups x K): the log posterior of
    ``u`` (unnormalised) and the conditional Gaussian of (a0, a1) given sigma."""
    n = stats["n"][:, None]
    xb = stats["x_bar"][:, None]
    yb = stats["y_bar"][:, None]
    sxx = stats["sxx"][:, None]
    sxy = stats["sxy"][:, None]
    syy = stats["syy"][:, None]
    has_x = sxx > 0
    bhat1 = np.where(has_x, sxy / np.where(has_x, sxx, 1.0), 0.0)
    r0 = np.where(has_x, syy - sxy * bhat1, syy)
    r0 = np.maximum(r0, 0.0)
    # Prior of (c, a1) with c = a0 + x_bar a1 (intercept at the mean of x).
    v0, v1 = prior.a0_sd ** 2, prior.a1_sd ** 2
    s11 = v0 + xb * xb * v1
    s12 = xb * v1
    s22 = v1 + 0 * xb
    det_s = s11 * s22 - s12 * s12
    i11, i12, i22 = s22 / det_s, -s12 / det_s, s11 / det_s
    sig2 = np.exp(2.0 * u)
    k1 = n / sig2
    k2 = sxx / sig2
    p11, p12, p22 = k1 + i11, i12 + 0 * k1, k2 + i22
    det_p = p11 * p22 - p12 * p12
    c11, c12, c22 = p22 / det_p, -p12 / det_p, p11 / det_p
    kb1, kb2 = k1 * yb, k2 * bhat1
    m1 = c11 * kb1 + c12 * kb2
    m2 = c12 * kb1 + c22 * kb2
    # b_hat' K P^-1 Sigma0^-1 b_hat, a product of non-negative factors (no cancellation).
    t1 = i11 * yb + i12 * bhat1
    t2 = i12 * yb + i22 * bhat1
    pt1 = c11 * t1 + c12 * t2
    pt2 = c12 * t1 + c22 * t2
    quad = kb1 * pt1 + kb2 * pt2
    loglik = -0.5 * n * (LOG_2PI + 2.0 * u) - r0 / (2.0 * sig2) - 0.5 * np.log(det_s) - 0.5 * np.log(det_p) - 0.5 * quad
    rate = 1.0 / prior.sigma_mean
    logpost = loglik + math.log(rate) - rate * np.exp(u) + u
    # back to (a0, a1): a0 = c - x_bar a1
    mean_a0 = m1 - xb * m2
    var_a0 = c11 - 2.0 * xb * c12 + xb * xb * c22
    return logpost, mean_a0, np.sqrt(np.maximum(var_a0, 0.0)), m2, np.sqrt(np.maximum(c22, 0.0))


def _single_grid(stats: dict, prior: SinglePrior, coarse: int = 500, fine: int = 800):
    """Adaptive log-sigma grid per group: locate the posterior mass on a wide coarse grid, then
    place ``fine`` points over it. Returns (u, normalised trapezoid weights, conditionals)."""
    g = len(stats["n"])
    uc = np.tile(np.linspace(math.log(1e-10), math.log(1e4), coarse), (g, 1))
    lp, *_ = _single_conditional(stats, uc, prior)
    top = lp.max(axis=1, keepdims=True)
    inside = lp > top - 45.0
    step = uc[0, 1] - uc[0, 0]
    lo = np.where(inside, uc, np.inf).min(axis=1) - step
    hi = np.where(inside, uc, -np.inf).max(axis=1) + step
    frac = np.linspace(0.0, 1.0, fine)[None, :]
    u = lo[:, None] + (hi - lo)[:, None] * frac
    lp, ma0, sa0, ma1, sa1 = _single_conditional(stats, u, prior)
    dens = np.exp(lp - lp.max(axis=1, keepdims=True))
    du = (hi - lo)[:, None] / (fine - 1)
    w = dens * du
    w[:, 0] *= 0.5
    w[:, -1] *= 0.5
    w /= w.sum(axis=1, keepdims=True)
    return u, w, ma0, sa0, ma1, sa1


SINGLE_SCHEMA = "key string, parameter string, mean double, sd double, q5 double, q50 double, q95 double"
_PROBS = (0.05, 0.5, 0.95)
#: Groups whose grids are held in memory at once; 32 of them take about 50 MB an array.
GROUPS_AT_ONCE = 32


def _stats_dict(pdf: pd.DataFrame) -> dict:
    return {c: pdf[c].to_numpy(dtype=float) for c in ("n", "x_bar", "y_bar", "sxx", "sxy", "syy")}


def _few_groups(batches, size: int = GROUPS_AT_ONCE):
    """Cut batches into frames of at most ``size`` rows, which bounds the memory of a task."""
    for pdf in batches:
        for start in range(0, len(pdf), size):
            yield pdf.iloc[start:start + size]


def single_posterior_batches(batches, prior: SinglePrior):
    """mapInPandas body: posterior summaries of a0, a1, sigma for each group row."""
    for pdf in _few_groups(batches):
        stats = _stats_dict(pdf)
        u, w, ma0, sa0, ma1, sa1 = _single_grid(stats, prior)
        out = []
        m0, s0, q0 = mixture_normal_summary(ma0, sa0, w, _PROBS)
        m1, s1, q1 = mixture_normal_summary(ma1, sa1, w, _PROBS)
        sig = np.exp(u)
        sm = (w * sig).sum(axis=1)
        ssd = np.sqrt(np.maximum((w * sig * sig).sum(axis=1) - sm * sm, 0.0))
        cdf = np.cumsum(w, axis=1) - 0.5 * w
        sq = np.array([[math.exp(np.interp(p, cdf[i], u[i])) for p in _PROBS] for i in range(len(sm))])
        keys = pdf["key"].astype(str).to_numpy()
        for name, m, s, q in (("a0", m0, s0, q0), ("a1", m1, s1, q1), ("sigma", sm, ssd, sq)):
            out.append(pd.DataFrame({"key": keys, "parameter": name, "mean": m, "sd": s,
                                     "q5": q[:, 0], "q50": q[:, 1], "q95": q[:, 2]}))
        yield pd.concat(out, ignore_index=True)


def bayes_regression(stats: DataFrame, key: str, prior: SinglePrior = WEAKLY_INFORMATIVE) -> DataFrame:
    """Exact posterior summaries of (a0, a1, sigma) per group from a table of regression statistics
    (``key, n, x_bar, y_bar, sxx, sxy, syy``); one row per group and parameter."""
    src = stats.select(F.col(key).cast("string").alias("key"), F.col("n").cast("double").alias("n"),
                       "x_bar", "y_bar", "sxx", "sxy", "syy")
    return src.mapInPandas(lambda it: single_posterior_batches(it, prior), SINGLE_SCHEMA)


SLOPE_SCHEMA = "mean double, sd double, q5 double, q95 double, prob_le_zero double"


def slope_posteriors(stats: DataFrame, prior: SinglePrior = WEAKLY_INFORMATIVE) -> DataFrame:
    """Exact posterior of the slope for each row of regression statistics (``n, x_bar, y_bar, sxx, sxy, syy``).

    The other columns of ``stats`` stay; mean, sd, q5, q95 and P(slope <= 0) are added.
    """
    used = ("n", "x_bar", "y_bar", "sxx", "sxy", "syy")
    kept = [f for f in stats.schema.fields if f.name not in used]

    def summaries(batches):
        for pdf in _few_groups(batches):
            _, w, _, _, mean, sd = _single_grid(_stats_dict(pdf), prior)
            m, s, q = mixture_normal_summary(mean, sd, w, (0.05, 0.95))
            below = (w * norm_cdf_np(-mean / np.where(sd > 0, sd, 1e-300))).sum(axis=1)
            yield pdf[[f.name for f in kept]].assign(mean=m, sd=s, q5=q[:, 0], q95=q[:, 1], prob_le_zero=below)

    ready = stats.select(*(f.name for f in kept), *(F.col(c).cast("double").alias(c) for c in used))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return ready.mapInPandas(summaries, f"{schema}, {SLOPE_SCHEMA}")


def slope_grid(points: int = 1000, lo: float = -20.0, hi: float = 30.0) -> np.ndarray:
    return lo + (hi - lo) * np.arange(points) / (points - 1)


CURVES_SCHEMA = "key string, i int, a1 double, prior double, likelihood double, posterior double, loglik double"


def curve_batches(batches, prior: SinglePrior, points: int = 1000):
    """mapInPandas body: prior, scaled likelihood and exact marginal posterior of the slope on a grid.

    The likelihood fixes the intercept at its least-squares value and sigma at the residual sd
    (divisor n - 1); it uses ``sum (y - a0 - a1 x)^2 = SSR + (b - a1)^2 sum x^2``.
    """
    grid = slope_grid(points)
    for pdf in _few_groups(batches):
        stats = _stats_dict(pdf)
        n, xb, sxx, sxy, syy = stats["n"], stats["x_bar"], stats["sxx"], stats["sxy"], stats["syy"]
        b = sxy / sxx
        ssr = np.maximum(syy - sxy * b, 0.0)
        usd = np.sqrt(ssr / (n - 1.0))
        sumx2 = sxx + n * xb * xb
        rss = ssr[:, None] + (b[:, None] - grid[None, :]) ** 2 * sumx2[:, None]
        loglik = -0.5 * n[:, None] * (LOG_2PI + 2.0 * np.log(usd)[:, None]) - rss / (2.0 * usd[:, None] ** 2)
        rel = np.exp(loglik - loglik.max(axis=1, keepdims=True))
        area = np.trapezoid(rel, grid, axis=1) if hasattr(np, "trapezoid") else np.trapz(rel, grid, axis=1)
        like = rel / area[:, None]
        pri = np.exp(-0.5 * (grid / prior.a1_sd) ** 2) / (prior.a1_sd * math.sqrt(2 * math.pi))
        u, w, _ma0, _sa0, ma1, sa1 = _single_grid(stats, prior)
        post = np.empty_like(rel)
        for start in range(0, points, 250):
            gpts = grid[start:start + 250]
            z = (gpts[None, :, None] - ma1[:, None, :]) / sa1[:, None, :]
            post[:, start:start + 250] = (w[:, None, :] * np.exp(-0.5 * z * z) / (sa1[:, None, :] * math.sqrt(2 * math.pi))).sum(axis=2)
        keys = pdf["key"].astype(str).to_numpy()
        g = len(keys)
        yield pd.DataFrame({
            "key": np.repeat(keys, points), "i": np.tile(np.arange(1, points + 1, dtype=np.int32), g),
            "a1": np.tile(grid, g), "prior": np.tile(pri, g), "likelihood": like.ravel(),
            "posterior": post.ravel(), "loglik": loglik.ravel(),
        })


def prior_likelihood_posterior(stats: DataFrame, key: str, prior: SinglePrior = WEAKLY_INFORMATIVE,
                               points: int = 1000) -> DataFrame:
    """Per group and slope grid point: prior density, scaled likelihood, exact marginal posterior
    density and the log-likelihood with intercept and sigma at their least-squares values."""
    src = stats.select(F.col(key).cast("string").alias("key"), F.col("n").cast("double").alias("n"),
                       "x_bar", "y_bar", "sxx", "sxy", "syy")
    return src.mapInPandas(lambda it: curve_batches(it, prior, points), CURVES_SCHEMA)


# ------------------------------------------------------------------------------------------------
# Hierarchical model
# ------------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class HierPrior:
    """Priors of the partially pooled model (sds of normals, means of exponentials, LKJ shape)."""

    mu_sd: tuple[float, float] = (0.1, 40.0)
    tau_mean: tuple[float, float] = (0.1, 40.0)
    sigma_mean: float = 0.08
    lkj_eta: float = 2.0


GROUP_STATS = ["g", "n", "sx", "sy", "sxx", "sxy", "syy"]


def group_statistics(df: DataFrame, group: str, y: str, x: str) -> DataFrame:
    """Raw per-group sums for the hierarchical model: ``g, n, sx, sy, sxx, sxy, syy``."""
    xc, yc = F.col(x), F.col(y)
    return df.where(xc.isNotNull() & yc.isNotNull()).groupBy(F.col(group).alias("g")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(xc).alias("sx"), F.sum(yc).alias("sy"),
        F.sum(xc * xc).alias("sxx"), F.sum(xc * yc).alias("sxy"), F.sum(yc * yc).alias("syy"),
    )


def _chol_factor(theta: np.ndarray):
    """L = diag(tau) chol(Omega) for 2 x 2: (L11, L21, L22) per candidate."""
    t1, t2, r = theta[:, 0], theta[:, 1], theta[:, 2]
    return t1, t2 * r, t2 * np.sqrt(np.maximum(1.0 - r * r, 0.0))


def _group_terms(st: dict, theta: np.ndarray):
    """Per (group, candidate) pieces of the marginal likelihood with group effects integrated out.

    Returns (c, Q11, Q12, Q22, l1, l2, B11, B12, B22): the log-likelihood is ``c - mu'Q mu / 2 + mu'l``
    and ``B = L A^-1 L'`` is the covariance of a group's effects given mu.
    """
    n, sx, sy = st["n"][:, None], st["sx"][:, None], st["sy"][:, None]
    sxx, sxy, syy = st["sxx"][:, None], st["sxy"][:, None], st["syy"][:, None]
    l11, l21, l22 = (v[None, :] for v in _chol_factor(theta))
    s2 = (theta[:, 3] ** 2)[None, :]
    m11 = n * l11 * l11 + 2.0 * sx * l11 * l21 + sxx * l21 * l21
    m12 = l22 * (sx * l11 + sxx * l21)
    m22 = l22 * l22 * sxx
    a11, a12, a22 = 1.0 + m11 / s2, m12 / s2, 1.0 + m22 / s2
    # |I + M/s2| = 1 + tr(M)/s2 + |M|/s2^2 with |M| = (L11 L22)^2 |G|: a sum of non-negative terms.
    det_g = np.maximum(n * sxx - sx * sx, 0.0)
    det = 1.0 + (m11 + m22) / s2 + (l11 * l22) ** 2 * det_g / (s2 * s2)
    i11, i12, i22 = a22 / det, -a12 / det, a11 / det
    b11 = l11 * l11 * i11
    b12 = l11 * (i11 * l21 + i12 * l22)
    b22 = l21 * l21 * i11 + 2.0 * l21 * l22 * i12 + l22 * l22 * i22
    s4 = s2 * s2
    w11, w12, w22 = b11 / s4, b12 / s4, b22 / s4
    wh1 = w11 * sy + w12 * sxy
    wh2 = w12 * sy + w22 * sxy
    hwh = sy * wh1 + sxy * wh2
    c = -0.5 * (n * (LOG_2PI + np.log(s2)) + np.log(det) + syy / s2 - hwh)
    gw11, gw12 = n * w11 + sx * w12, n * w12 + sx * w22
    gw21, gw22 = sx * w11 + sxx * w12, sx * w12 + sxx * w22
    q11 = n / s2 - (gw11 * n + gw12 * sx)
    q12 = sx / s2 - (gw11 * sx + gw12 * sxx)
    q22 = sxx / s2 - (gw21 * sx + gw22 * sxx)
    lv1 = sy / s2 - (n * wh1 + sx * wh2)
    lv2 = sxy / s2 - (sx * wh1 + sxx * wh2)
    return c, q11, q12, q22, lv1, lv2, b11, b12, b22


def _effect_blocks(st: dict, theta: np.ndarray):
    """Per candidate and group: B = L A^-1 L' (2 x 2 as three arrays) and log|A|."""
    t1, t2, r, sig = theta[:, :4].T[:, :, None]
    l11, l21, l22 = t1, t2 * r, t2 * np.sqrt(np.maximum(1.0 - r * r, 0.0))
    n, sx, sxx = st["n"], st["sx"], st["sxx"]
    s2 = sig * sig
    m11 = n * (l11 * l11) + sx * (2.0 * l11 * l21) + sxx * (l21 * l21)
    m12 = l22 * (sx * l11 + sxx * l21)
    m22 = l22 * l22 * sxx
    a11, a12, a22 = 1.0 + m11 / s2, m12 / s2, 1.0 + m22 / s2
    det = 1.0 + (m11 + m22) / s2 + ((l11 * l22) ** 2 / (s2 * s2)) * np.maximum(n * sxx - sx * sx, 0.0)
    i11, i12, i22 = a22 / det, -a12 / det, a11 / det
    b11 = l11 * l11 * i11
    b12 = l11 * (i11 * l21 + i12 * l22)
    b22 = l21 * l21 * i11 + 2.0 * l21 * l22 * i12 + l22 * l22 * i22
    return b11, b12, b22, np.log(det)


def _summed_terms(st: dict, theta: np.ndarray) -> np.ndarray:
    """Per candidate, the sums over groups of the (c, Q11, Q12, Q22, l1, l2) of :func:`_group_terms`: (C, 6).

    With ``S = L L'`` and a group's ``G = [[n, Sx], [Sx, Sxx]]``, each term is a sum of products of a factor of the
    candidate and one of the group, over ``|I + S G / s2| = 1 + tr(S G) / s2 + |S| |G| / s2^2``. The determinants and
    the sums over groups are therefore matrix products; only an inverse and a logarithm are taken per pair.
    """
    n, sx, sy, sxx, sxy, syy = (st[c] for c in GROUP_STATS[1:])
    l11, l21, l22 = _chol_factor(theta)
    s2 = theta[:, 3] ** 2
    v11, v12, v22, det_v = l11 * l11, l11 * l21, l21 * l21 + l22 * l22, (l11 * l22) ** 2
    det_g = np.maximum(n * sxx - sx * sx, 0.0)
    a1, a2 = sxx * sy - sx * sxy, n * sxy - sx * sy  # adj(G) (Sy, Sxy)
    det = 1.0 + np.stack([v11 / s2, 2.0 * v12 / s2, v22 / s2, det_v / (s2 * s2)], axis=1) @ np.stack([n, sx, sxx, det_g])
    of_group = np.stack([n, sx, sxx, det_g, sy, sxy, a1, a2, sy * sy, sy * sxy, sxy * sxy, sy * a1 + sxy * a2], axis=1)
    wn, wx, wxx, wg, wy, wxy, w1, w2, wyy, wyxy, wxyxy, wa = ((1.0 / det) @ of_group).T
    hbh = v11 * wyy + 2.0 * v12 * wyxy + v22 * wxyxy + det_v / s2 * wa
    c = -0.5 * (n.sum() * (LOG_2PI + np.log(s2)) + np.log(det).sum(axis=1) + syy.sum() / s2 - hbh / (s2 * s2))
    return np.stack([
        c, (wn + v22 * wg / s2) / s2, (wx - v12 * wg / s2) / s2, (wxx + v11 * wg / s2) / s2,
        (wy + (v22 * w1 - v12 * w2) / s2) / s2, (wxy + (v11 * w2 - v12 * w1) / s2) / s2,
    ], axis=1)


TOTALS_SCHEMA = "cid long, c double, q11 double, q12 double, q22 double, l1 double, l2 double"


def _totals_batches(batches, theta: np.ndarray, chunk: int = 256):
    acc = np.zeros((len(theta), 6))
    for pdf in _few_groups(batches, 256):
        st = {c: pdf[c].to_numpy(dtype=float) for c in GROUP_STATS[1:]}
        for s in range(0, len(theta), chunk):
            acc[s:s + chunk] += _summed_terms(st, theta[s:s + chunk])
    yield pd.DataFrame({"cid": np.arange(len(theta), dtype=np.int64), "c": acc[:, 0], "q11": acc[:, 1],
                        "q12": acc[:, 2], "q22": acc[:, 3], "l1": acc[:, 4], "l2": acc[:, 5]})


def candidate_totals(stats: DataFrame, theta: np.ndarray) -> np.ndarray:
    """One Spark job: for every candidate, the sums over groups of (c, Q, l). Returns (C, 6)."""
    part = spread(stats.select(*GROUP_STATS)).mapInPandas(lambda it: _totals_batches(it, theta), TOTALS_SCHEMA)
    rows = part.groupBy("cid").agg(*[F.sum(c).alias(c) for c in ("c", "q11", "q12", "q22", "l1", "l2")]).collect()
    out = np.zeros((len(theta), 6))
    for r in rows:
        out[r["cid"]] = [r["c"], r["q11"], r["q12"], r["q22"], r["l1"], r["l2"]]
    return out


KEYED_TOTALS_SCHEMA = "key long, cid long, c double, q11 double, q12 double, q22 double, l1 double, l2 double"


def _keyed_totals_batches(batches, thetas: dict, chunk: int = 256):
    acc = {k: np.zeros((len(th), 6)) for k, th in thetas.items()}
    for pdf in batches:
        if pdf.empty:
            continue
        for key, part in pdf.groupby("key"):
            key = int(key)
            if key not in thetas:
                continue
            theta = thetas[key]
            for few in _few_groups([part], 256):
                st = {c: few[c].to_numpy(dtype=float) for c in GROUP_STATS[1:]}
                for s in range(0, len(theta), chunk):
                    acc[key][s:s + chunk] += _summed_terms(st, theta[s:s + chunk])
    frames = []
    for key, a in acc.items():
        frames.append(pd.DataFrame({"key": np.int64(key), "cid": np.arange(len(a), dtype=np.int64), "c": a[:, 0],
                                    "q11": a[:, 1], "q12": a[:, 2], "q22": a[:, 3], "l1": a[:, 4], "l2": a[:, 5]}))
    if frames:
        yield pd.concat(frames, ignore_index=True)


def keyed_candidate_totals(stats: DataFrame, thetas: dict) -> dict:
    """One Spark job for several independent fits: ``stats`` carries a ``key`` column (for example a
    cross-validation fold) and ``thetas`` maps each key to its candidates. Returns key -> (C, 6)."""
    part = spread(stats.select("key", *GROUP_STATS)).mapInPandas(lambda it: _keyed_totals_batches(it, thetas), KEYED_TOTALS_SCHEMA)
    terms = ["c", "q11", "q12", "q22", "l1", "l2"]
    totals = part.groupBy("key", "cid").agg(*[F.sum(c).alias(c) for c in terms]).toArrow().to_pandas()
    out = {k: np.zeros((len(th), 6)) for k, th in thetas.items()}
    for key, of_key in totals.groupby("key"):
        out[int(key)][of_key["cid"].to_numpy()] = of_key[terms].to_numpy()
    return out


def fit_hyperparameters_by_key(stats: DataFrame, keys, prior: HierPrior = HierPrior(), seed: int = 1234,
                               per_round: int = 1024, max_rounds: int = 60, target_ess: float = 1500.0,
                               start: tuple[np.ndarray, np.ndarray] | None = None) -> dict:
    """Independent adaptive importance samplers, one per key, advanced in lockstep: every round is a
    single Spark job evaluating the candidates of all keys that have not converged yet."""
    keys = [int(k) for k in keys]
    tot = {int(r["key"]): r for r in stats.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", "sy", "syy")]).collect()}
    state = {}
    for k in keys:
        r = tot.get(k)
        n_all = max(float(r["n"] or 0.0), 1.0) if r else 1.0
        y_var = max(float(r["syy"] or 0.0) / n_all - (float(r["sy"] or 0.0) / n_all) ** 2, 1e-12) if r else 1e-4
        mean = np.array([math.log(0.05), math.log(2.0), 0.0, math.log(math.sqrt(y_var))])
        cov = np.diag([1.5, 2.0, 0.8, 0.7]) ** 2
        if start is not None:
            mean, cov = np.asarray(start[0], dtype=float), np.asarray(start[1], dtype=float) * 4.0
        state[k] = {"rng": np.random.default_rng(seed + k), "mean": mean, "cov": cov, "zs": [], "lps": [], "mus": [],
                    "covs": [], "props": [], "fit": None, "done": False}
    for t in range(max_rounds):
        active = [k for k in keys if not state[k]["done"]]
        if not active:
            break
        zs = {}
        for k in active:
            z = _mvt_sample(state[k]["rng"], state[k]["mean"], state[k]["cov"], per_round)
            z[:, 2] = np.clip(z[:, 2], -6.0, 6.0)
            zs[k] = z
        totals = keyed_candidate_totals(stats, {k: to_theta(z) for k, z in zs.items()})
        for k in active:
            st = state[k]
            z = zs[k]
            ll, mm, mc = mu_posterior(totals[k], prior)
            lp = ll + log_prior_z(z, prior)
            lp = np.where(np.isfinite(lp), lp, -np.inf)
            st["zs"].append(z)
            st["lps"].append(lp)
            st["mus"].append(mm)
            st["covs"].append(mc)
            st["props"].append((st["mean"].copy(), st["cov"].copy()))
            allz, alllp = np.vstack(st["zs"]), np.concatenate(st["lps"])
            logq = np.logaddexp.reduce(np.stack([_mvt_logpdf(allz, m, c) for m, c in st["props"]]), axis=0) - math.log(len(st["props"]))
            lw = np.where(np.isfinite(alllp), alllp - logq, -np.inf)
            w = np.exp(lw - lw.max())
            w /= w.sum()
            ess = 1.0 / np.sum(w * w)
            st["fit"] = ImportanceFit(allz, to_theta(allz), w, alllp, np.vstack(st["mus"]), np.concatenate(st["covs"]), ess, t + 1)
            if ess >= target_ess and (t >= 3 or (start is not None and t >= 1)):
                st["done"] = True
            else:
                st["mean"], st["cov"] = next_proposal(allz, lw, per_round / 4.0)
    short = {k: round(state[k]["fit"].ess) for k in keys if not state[k]["done"]}
    if short:
        raise RuntimeError(f"effective sample sizes below {target_ess:.0f} after {max_rounds} rounds: {short}")
    return {k: state[k]["fit"] for k in keys}


def _keyed_prediction_batches(batches, comps: dict):
    for pdf in batches:
        if pdf.empty:
            continue
        for key, part in pdf.groupby("key"):
            yield from _prediction_batches(iter([part.drop(columns=["key"])]), comps[int(key)])


def predict_means_by_key(rows: DataFrame, fits: dict, limit: int = 1500) -> DataFrame:
    """:func:`predict_means` for rows of several fits at once (``rows`` carries ``key``)."""
    comps = {k: f.components(limit) for k, f in fits.items()}
    return spread(rows.select("key", "rid", "x", *GROUP_STATS[1:])).mapInPandas(
        lambda it: _keyed_prediction_batches(it, comps), PRED_SCHEMA)


RETURN_SCHEMA = "rid long, pred_mean double, pred_sd double, q5 double, q95 double, pit double"


def predict_returns_by_key(rows: DataFrame, fits: dict, limit: int = 1500) -> DataFrame:
    """Predictive distribution of each row's outcome, noise included, under the fit of its ``key``.

    ``rows`` carries ``key, rid, x, y`` and its group's training statistics (NULL: the group has no training
    rows and draws its effects from the population). ``pit`` is the probability of an outcome up to ``y``.
    """
    comps = {k: f.components(limit) for k, f in fits.items()}

    def predict(batches):
        for pdf in batches:
            out = []
            for key, of_key in pdf.groupby("key"):
                comp = comps[int(key)]
                for part in _few_groups([of_key], 16):  # so few that a part's arrays stay in the processor's cache
                    e1, e2, c11, c12, c22 = _effects_for_groups({c: part[c].fillna(0.0).to_numpy(float) for c in GROUP_STATS[1:]}, comp)
                    x, y = part["x"].to_numpy(float)[:, None], part["y"].to_numpy(float)[:, None]
                    mean = e1 + e2 * x
                    sd = np.sqrt(np.maximum(c11 + 2.0 * x * c12 + x * x * c22, 0.0) + comp.theta[:, 3] ** 2)
                    m, s, q = mixture_normal_summary(mean, sd, comp.weights, (0.05, 0.95))
                    pit = (comp.weights * norm_cdf_np((y - mean) / sd)).sum(axis=1)
                    out.append(pd.DataFrame({"rid": part["rid"].to_numpy(np.int64), "pred_mean": m, "pred_sd": s, "q5": q[:, 0], "q95": q[:, 1], "pit": pit}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return spread(rows.select("key", "rid", "x", "y", *GROUP_STATS[1:])).mapInPandas(predict, RETURN_SCHEMA)


def mu_posterior(totals: np.ndarray, prior: HierPrior | None):
    """Marginal log-likelihood (mu integrated under its prior, or profiled out when ``prior`` is
    None) and the Gaussian of mu given each candidate: (loglik, mean (C, 2), cov (C, 2, 2))."""
    c, q11, q12, q22, l1, l2 = (totals[:, j] for j in range(6))
    if prior is not None:
        d1, d2 = prior.mu_sd[0] ** 2, prior.mu_sd[1] ** 2
        p11, p12, p22 = q11 + 1.0 / d1, q12, q22 + 1.0 / d2
    else:
        p11, p12, p22 = q11, q12, q22
    det = p11 * p22 - p12 * p12
    v11, v12, v22 = p22 / det, -p12 / det, p11 / det
    m1 = v11 * l1 + v12 * l2
    m2 = v12 * l1 + v22 * l2
    quad = l1 * m1 + l2 * m2
    if prior is not None:
        ll = c - 0.5 * math.log(d1 * d2) - 0.5 * np.log(det) + 0.5 * quad
    else:
        ll = c + 0.5 * quad
    cov = np.stack([np.stack([v11, v12], -1), np.stack([v12, v22], -1)], -2)
    return ll, np.stack([m1, m2], -1), cov


def _log_cosh(x: np.ndarray) -> np.ndarray:
    ax = np.abs(x)
    return ax + np.log1p(np.exp(-2.0 * ax)) - math.log(2.0)


def to_theta(z: np.ndarray) -> np.ndarray:
    """Unconstrained (log tau1, log tau2, atanh r, log sigma) to (tau1, tau2, r, sigma)."""
    return np.stack([np.exp(z[:, 0]), np.exp(z[:, 1]), np.tanh(z[:, 2]), np.exp(z[:, 3])], -1)


def log_prior_z(z: np.ndarray, prior: HierPrior) -> np.ndarray:
    """Log prior density of the unconstrained coordinates (Jacobians included)."""
    r1, r2, rs = 1.0 / prior.tau_mean[0], 1.0 / prior.tau_mean[1], 1.0 / prior.sigma_mean
    lp = (math.log(r1) - r1 * np.exp(z[:, 0]) + z[:, 0]
          + math.log(r2) - r2 * np.exp(z[:, 1]) + z[:, 1]
          + math.log(rs) - rs * np.exp(z[:, 3]) + z[:, 3])
    # LKJ(eta) on r: (1 - r^2)^(eta - 1); Jacobian of r = tanh(z): 1 - r^2 = cosh(z)^-2
    lp = lp + prior.lkj_eta * (-2.0 * _log_cosh(z[:, 2]))
    return lp


def _mvt_sample(rng, mean, cov, n, df=5.0):
    chol = np.linalg.cholesky(cov)
    zs = rng.standard_normal((n, len(mean)))
    g = rng.chisquare(df, n) / df
    return mean + (zs @ chol.T) / np.sqrt(g)[:, None]


def _mvt_logpdf(x, mean, cov, df=5.0):
    d = len(mean)
    chol = np.linalg.cholesky(cov)
    sol = np.linalg.solve(chol, (x - mean).T)
    maha = (sol * sol).sum(axis=0)
    logdet = 2.0 * np.log(np.diag(chol)).sum()
    return (math.lgamma((df + d) / 2) - math.lgamma(df / 2) - 0.5 * d * math.log(df * math.pi)
            - 0.5 * logdet - 0.5 * (df + d) * np.log1p(maha / df))


def next_proposal(z: np.ndarray, lw: np.ndarray, target: float, inflate: float = 1.44):
    """Mean and covariance for the next proposal from log importance weights ``lw``.

    When the weights are degenerate they are tempered (``w^beta``, beta found by bisection so the
    tempered effective sample size reaches ``target``): the moments then describe a distribution
    wider than the current posterior estimate, so the next proposal covers its tails.
    """
    finite = np.isfinite(lw)
    lw = np.where(finite, lw, -np.inf)

    def weights(beta: float) -> np.ndarray:
        v = beta * lw
        v = v - v[finite].max()
        w = np.where(finite, np.exp(v), 0.0)
        return w / w.sum()

    def ess_of(w: np.ndarray) -> float:
        return 1.0 / np.sum(w * w)

    beta = 1.0
    if ess_of(weights(1.0)) < target:
        lo, hi = 0.0, 1.0
        for _ in range(50):
            mid = 0.5 * (lo + hi)
            if ess_of(weights(mid)) >= target:
                lo = mid
            else:
                hi = mid
        beta = max(lo, 1e-6)
    w = weights(beta)
    mean = (w[:, None] * z).sum(axis=0)
    d = z - mean
    cov = (w[:, None, None] * np.einsum("ni,nj->nij", d, d)).sum(axis=0) * inflate
    cov = 0.5 * (cov + cov.T) + np.eye(z.shape[1]) * 1e-10
    return mean, cov


@dataclass
class ImportanceFit:
    """Weighted hyperparameter candidates and, per candidate, the Gaussian of mu."""

    z: np.ndarray
    theta: np.ndarray
    weights: np.ndarray
    logpost: np.ndarray
    mu_mean: np.ndarray
    mu_cov: np.ndarray
    ess: float
    rounds: int
    extra: dict = field(default_factory=dict)

    def components(self, limit: int = 1500, seed: int = 11) -> "ImportanceFit":
        """A mixture with at most ``limit`` components: weights below 1e-9 of the largest are
        dropped, and if more remain, a systematic resample keeps ``limit`` equally weighted ones."""
        keep = self.weights > self.weights.max() * 1e-9
        idx = np.nonzero(keep)[0]
        w = self.weights[idx] / self.weights[idx].sum()
        if len(idx) > limit:
            rng = np.random.default_rng(seed)
            pos = (rng.random() + np.arange(limit)) / limit
            pick = np.searchsorted(np.cumsum(w), pos)
            idx = idx[np.minimum(pick, len(idx) - 1)]
            w = np.full(limit, 1.0 / limit)
        return ImportanceFit(self.z[idx], self.theta[idx], w, self.logpost[idx], self.mu_mean[idx],
                             self.mu_cov[idx], self.ess, self.rounds, self.extra)


def fit_hyperparameters(stats: DataFrame, prior: HierPrior = HierPrior(), seed: int = 1234,
                        per_round: int = 1024, max_rounds: int = 60, target_ess: float = 1500.0,
                        start: tuple[np.ndarray, np.ndarray] | None = None) -> ImportanceFit:
    """Adaptive importance sampling for (tau1, tau2, r, sigma); mu integrated analytically.

    Round t draws from a multivariate t proposal whose mean and covariance match the (tempered, while
    the weights are degenerate) importance weights of all candidates so far. Weights use the
    deterministic-mixture rule over all proposals used so far, which keeps every candidate.
    """
    rng = np.random.default_rng(seed)
    tot = stats.agg(*[F.sum(c).alias(c) for c in ("n", "sy", "syy")]).collect()[0]
    n_all = max(float(tot["n"] or 0.0), 1.0)
    y_var = max(float(tot["syy"] or 0.0) / n_all - (float(tot["sy"] or 0.0) / n_all) ** 2, 1e-12)
    mean = np.array([math.log(0.05), math.log(2.0), 0.0, math.log(math.sqrt(y_var))])
    cov = np.diag([1.5, 2.0, 0.8, 0.7]) ** 2
    if start is not None:
        # a related fit (the same model on most of the same rows): start from its posterior, widened
        mean, cov = np.asarray(start[0], dtype=float), np.asarray(start[1], dtype=float) * 4.0
    zs, lps, mus, covs, props, counts = [], [], [], [], [], []
    fit = None
    for t in range(max_rounds):
        z = _mvt_sample(rng, mean, cov, per_round)
        z[:, 2] = np.clip(z[:, 2], -6.0, 6.0)
        theta = to_theta(z)
        totals = candidate_totals(stats, theta)
        ll, mm, mc = mu_posterior(totals, prior)
        lp = ll + log_prior_z(z, prior)
        lp = np.where(np.isfinite(lp), lp, -np.inf)
        zs.append(z)
        lps.append(lp)
        mus.append(mm)
        covs.append(mc)
        props.append((mean.copy(), cov.copy()))
        counts.append(per_round)
        allz, alllp = np.vstack(zs), np.concatenate(lps)
        logq = np.logaddexp.reduce(
            np.stack([np.log(cnt) + _mvt_logpdf(allz, m, c) for (m, c), cnt in zip(props, counts)]), axis=0
        ) - math.log(sum(counts))
        lw = alllp - logq
        lw = np.where(np.isfinite(lw), lw, -np.inf)
        w = np.exp(lw - lw.max())
        w /= w.sum()
        ess = 1.0 / np.sum(w * w)
        fit = ImportanceFit(allz, to_theta(allz), w, alllp, np.vstack(mus), np.concatenate(covs), ess, t + 1)
        if ess >= target_ess and (t >= 3 or (start is not None and t >= 1)):
            break
        mean, cov = next_proposal(allz, lw, per_round / 4.0)
    else:
        raise RuntimeError(f"effective sample size {fit.ess:.0f} of {target_ess:.0f} after {max_rounds} rounds")
    return fit


def posterior_moments(fit: ImportanceFit) -> tuple[np.ndarray, np.ndarray]:
    """Weighted mean and covariance of the unconstrained hyperparameters of a fit."""
    mean = (fit.weights[:, None] * fit.z).sum(axis=0)
    d = fit.z - mean
    cov = (fit.weights[:, None, None] * np.einsum("ni,nj->nij", d, d)).sum(axis=0)
    return mean, 0.5 * (cov + cov.T) + np.eye(fit.z.shape[1]) * 1e-10


def _mixture_rows(means: np.ndarray, sds: np.ndarray, w: np.ndarray, probs=(0.05, 0.25, 0.5, 0.75, 0.95)):
    return mixture_normal_summary(means, sds, w, probs)


def hyper_summary(fit: ImportanceFit, probs=(0.05, 0.25, 0.5, 0.75, 0.95)) -> list[dict]:
    """Posterior mean, sd and quantiles of mu (mixture of Gaussians) and of tau, sigma and r
    (weighted candidates)."""
    from panelspark.functions.stats import weighted_quantiles

    comp = fit.components(4000)
    rows = []
    for k, name in enumerate(("mu_b[1]", "mu_b[2]")):
        m, s, q = mixture_normal_summary(comp.mu_mean[None, :, k], np.sqrt(comp.mu_cov[None, :, k, k]), comp.weights, probs)
        rows.append({"variable": name, "mean": float(m[0]), "sd": float(s[0]), **{f"q{int(p * 100)}": float(v) for p, v in zip(probs, q[0])}})
    w = fit.weights
    for j, name in ((0, "tau[1]"), (1, "tau[2]"), (3, "sigma"), (2, "L_Omega[2,1]")):
        v = fit.theta[:, j]
        m = float((w * v).sum())
        s = float(math.sqrt(max((w * v * v).sum() - m * m, 0.0)))
        q = weighted_quantiles(v, w, probs)
        rows.append({"variable": name, "mean": m, "sd": s, **{f"q{int(p * 100)}": float(x) for p, x in zip(probs, q)}})
    return rows


def _effects_for_groups(st: dict, comp: ImportanceFit):
    """Per (group, component): posterior mean (2) and covariance (3 unique) of b[g] given theta,
    with mu integrated out. Groups with n = 0 get the population distribution."""
    n, sx, sy, sxx, sxy = (st[c][:, None] for c in GROUP_STATS[1:6])
    l11, l21, l22 = _chol_factor(comp.theta)
    s2 = comp.theta[:, 3] ** 2
    # S = L L' / s2 and G = [[n, Sx], [Sx, Sxx]]: M = (I + S G)^-1 and B / s2 = M S, by the 2 x 2 inverse
    s11, s12, s22, det_s = l11 * l11 / s2, l11 * l21 / s2, (l21 * l21 + l22 * l22) / s2, (l11 * l22 / s2) ** 2
    sg11, sg12, sg21, sg22 = s11 * n + s12 * sx, s11 * sx + s12 * sxx, s12 * n + s22 * sx, s12 * sx + s22 * sxx
    inv = 1.0 / (1.0 + sg11 + sg22 + det_s * np.maximum(n * sxx - sx * sx, 0.0))
    m11, m12, m21, m22 = (1.0 + sg22) * inv, -sg12 * inv, -sg21 * inv, (1.0 + sg11) * inv
    b11, b12, b22 = (s11 + det_s * sxx) * inv, (s12 - det_s * sx) * inv, (s22 + det_s * n) * inv
    mu1, mu2 = comp.mu_mean[None, :, 0], comp.mu_mean[None, :, 1]
    e1 = m11 * mu1 + m12 * mu2 + b11 * sy + b12 * sxy
    e2 = m21 * mu1 + m22 * mu2 + b12 * sy + b22 * sxy
    v11, v12, v22 = comp.mu_cov[None, :, 0, 0], comp.mu_cov[None, :, 0, 1], comp.mu_cov[None, :, 1, 1]
    # M V M'
    mv11 = m11 * v11 + m12 * v12
    mv12 = m11 * v12 + m12 * v22
    mv21 = m21 * v11 + m22 * v12
    mv22 = m21 * v12 + m22 * v22
    c11 = s2 * b11 + mv11 * m11 + mv12 * m12
    c12 = s2 * b12 + mv11 * m21 + mv12 * m22
    c22 = s2 * b22 + mv21 * m21 + mv22 * m22
    return e1, e2, c11, c12, c22


EFFECTS_SCHEMA = ("g long, k int, posterior_mean double, posterior_sd double, q5 double, q25 double, "
                  "q75 double, q95 double")


def _effects_batches(batches, comp: ImportanceFit):
    probs = (0.05, 0.25, 0.75, 0.95)
    for pdf in batches:
        if pdf.empty:
            continue
        for s in range(0, len(pdf), 256):
            part = pdf.iloc[s:s + 256]
            st = {c: part[c].to_numpy(dtype=float) for c in GROUP_STATS[1:]}
            e1, e2, c11, _c12, c22 = _effects_for_groups(st, comp)
            gs = part["g"].to_numpy(dtype=np.int64)
            for k, (e, v) in enumerate(((e1, c11), (e2, c22)), start=1):
                m, sd, q = mixture_normal_summary(e, np.sqrt(np.maximum(v, 0.0)), comp.weights, probs)
                yield pd.DataFrame({"g": gs, "k": np.int32(k), "posterior_mean": m, "posterior_sd": sd,
                                    "q5": q[:, 0], "q25": q[:, 1], "q75": q[:, 2], "q95": q[:, 3]})


def group_effects(stats: DataFrame, fit: ImportanceFit, limit: int = 1500) -> DataFrame:
    """Shrunken posterior of every group's intercept (k = 1) and slope (k = 2), hyperparameters and
    mu integrated out (mixture over the weighted candidates)."""
    comp = fit.components(limit)
    return spread(stats.select(*GROUP_STATS)).mapInPandas(lambda it: _effects_batches(it, comp), EFFECTS_SCHEMA)


PRED_SCHEMA = ("rid long, posterior_mean double, posterior_median double, posterior_sd double, q5 double, "
               "q25 double, q75 double, q95 double")


def _prediction_batches(batches, comp: ImportanceFit):
    probs = (0.05, 0.25, 0.5, 0.75, 0.95)
    for pdf in batches:
        if pdf.empty:
            continue
        for s in range(0, len(pdf), 256):
            part = pdf.iloc[s:s + 256]
            st = {c: part[c].fillna(0.0).to_numpy(dtype=float) for c in GROUP_STATS[1:]}
            e1, e2, c11, c12, c22 = _effects_for_groups(st, comp)
            x = part["x"].to_numpy(dtype=float)[:, None]
            mean = e1 + e2 * x
            var = c11 + 2.0 * x * c12 + x * x * c22
            m, sd, q = mixture_normal_summary(mean, np.sqrt(np.maximum(var, 0.0)), comp.weights, probs)
            yield pd.DataFrame({"rid": part["rid"].to_numpy(dtype=np.int64), "posterior_mean": m,
                                "posterior_median": q[:, 2], "posterior_sd": sd, "q5": q[:, 0],
                                "q25": q[:, 1], "q75": q[:, 3], "q95": q[:, 4]})


def predict_means(rows: DataFrame, fit: ImportanceFit, limit: int = 1500) -> DataFrame:
    """Posterior of each row's expected value ``b[g,1] + b[g,2] x`` (no noise). ``rows`` carries
    ``rid, x`` and its group's training statistics (NULL statistics = a group without training rows,
    which draws its effects from the population)."""
    comp = fit.components(limit)
    return spread(rows.select("rid", "x", *GROUP_STATS[1:])).mapInPandas(lambda it: _prediction_batches(it, comp), PRED_SCHEMA)


# ------------------------------------------------------------------------------------------------
# Empirical Bayes: maximise the marginal likelihood (mu profiled out)
# ------------------------------------------------------------------------------------------------

def maximise_marginal(stats: DataFrame, rounds: int = 40, batch: int = 96, seed: int = 7):
    """Pattern search with batches of candidates per Spark job over (log tau1, log tau2, atanh r,
    log sigma), with the boundaries tau = 0 and |r| = 1 evaluated explicitly. Returns
    (theta, mu, loglik)."""
    rng = np.random.default_rng(seed)
    tot = stats.agg(*[F.sum(c).alias(c) for c in ("n", "sy", "syy")]).collect()[0]
    n_all = max(float(tot["n"] or 0.0), 1.0)
    y_var = max(float(tot["syy"] or 0.0) / n_all - (float(tot["sy"] or 0.0) / n_all) ** 2, 1e-12)

    def evaluate(theta: np.ndarray):
        totals = candidate_totals(stats, theta)
        ll, mm, _ = mu_posterior(totals, None)
        return np.where(np.isfinite(ll), ll, -np.inf), mm

    # a coarse start: spread over plausible scales
    starts = []
    for lt1 in np.linspace(-8, 1, 7):
        for lt2 in np.linspace(-4, 5, 7):
            for r in (-0.6, 0.0, 0.6):
                starts.append([math.exp(lt1), math.exp(lt2), r, math.sqrt(y_var)])
    theta = np.array(starts)
    ll, mm = evaluate(theta)
    best = int(np.argmax(ll))
    cur, cur_ll = theta[best].copy(), ll[best]
    step = np.array([1.0, 1.0, 0.5, 0.5])
    for _ in range(rounds):
        cand = []
        z = np.array([math.log(max(cur[0], 1e-300)), math.log(max(cur[1], 1e-300)),
                      math.atanh(np.clip(cur[2], -0.999999, 0.999999)), math.log(cur[3])])
        for d in range(4):
            for sgn in (-1, 1):
                for mult in (1.0, 0.5, 0.25):
                    zz = z.copy()
                    zz[d] += sgn * step[d] * mult
                    cand.append(zz)
        for _r in range(batch - len(cand)):
            cand.append(z + rng.normal(size=4) * step * 0.5)
        zc = np.array(cand)
        th = to_theta(zc)
        # boundary candidates
        bounds = []
        for b in (0, 1):
            t = cur.copy()
            t[b] = 0.0
            bounds.append(t)
        for rv in (-1.0, 1.0):
            t = cur.copy()
            t[2] = rv
            bounds.append(t)
        th = np.vstack([th, np.array(bounds)])
        ll, mm = evaluate(th)
        i = int(np.argmax(ll))
        if ll[i] > cur_ll + 1e-9:
            cur, cur_ll = th[i].copy(), ll[i]
        else:
            step *= 0.5
        if step.max() < 1e-5:
            break
    ll, mm = evaluate(cur[None, :])
    return cur, mm[0], float(ll[0])


# ------------------------------------------------------------------------------------------------
# Prior predictive checks
# ------------------------------------------------------------------------------------------------

def exponential_quantiles(mean: float, probs) -> np.ndarray:
    return -mean * np.log1p(-np.asarray(probs, dtype=float))


def scale_mixture_quantiles(base_sd: float, tau_mean: float, probs, points: int = 4000) -> tuple[float, np.ndarray]:
    """sd and quantiles of ``N(0, base_sd^2 + tau^2)`` mixed over ``tau ~ Exponential(mean tau_mean)``
    (quadrature over tau on a fine grid)."""
    t = np.linspace(0.0, tau_mean * 40.0, points)
    w = np.exp(-t / tau_mean) / tau_mean
    w *= t[1] - t[0]
    w[0] *= 0.5
    w[-1] *= 0.5
    w /= w.sum()
    sds = np.sqrt(base_sd ** 2 + t * t)
    var = base_sd ** 2 + 2.0 * tau_mean ** 2
    lo, hi = -60 * math.sqrt(var), 60 * math.sqrt(var)
    out = []
    for p in probs:
        a, b = lo, hi
        for _ in range(100):
            mid = 0.5 * (a + b)
            if (w * norm_cdf_np(mid / sds)).sum() < p:
                a = mid
            else:
                b = mid
        out.append(0.5 * (a + b))
    return math.sqrt(var), np.array(out)
