"""Distribution functions: column expressions where Spark has the pieces, NumPy kernels where not.

Spark has no incomplete beta function, so the Student-t tail is a vectorised pandas UDF (Arrow
batches, continued fraction in NumPy). Normal densities stay as JVM column arithmetic.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)


def normal_pdf(x: Column, mean: Column | float = 0.0, sd: Column | float = 1.0) -> Column:
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd = sd if isinstance(sd, Column) else F.lit(float(sd))
    z = (x - mean) / sd
    return F.exp(-0.5 * z * z) / (sd * F.lit(math.sqrt(2.0 * math.pi)))


def normal_logpdf(x: Column, mean: Column | float = 0.0, sd: Column | float = 1.0) -> Column:
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd = sd if isinstance(sd, Column) else F.lit(float(sd))
    z = (x - mean) / sd
    return -0.5 * z * z - F.log(sd) - F.lit(LOG_SQRT_2PI)


def exponential_logpdf(x: Column, mean: float) -> Column:
    rate = 1.0 / mean
    return F.lit(math.log(rate)) - F.lit(rate) * x


# ---------------------------------------------------------------------------------------------
# NumPy kernels (used inside pandas UDFs and mapInPandas tasks, and on small driver-side tables)
# ---------------------------------------------------------------------------------------------

def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray, iters: int = 300) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz), vectorised."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < 1e-15):
            break
    return h


_lgamma = np.vectorize(math.lgamma, otypes=[float])


def betainc(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b), vectorised over arrays of equal shape."""
    a, b, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, x))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lbt = _lgamma(am + bm) - _lgamma(am) - _lgamma(bm) + am * np.log(xm) + bm * np.log1p(-xm)
        front = np.exp(lbt)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def t_two_sided_p_np(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Two-sided Student-t tail probability P(|T| >= |t|) with ``dof`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    dof = np.asarray(dof, dtype=float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = dof / (dof + t * t)
    p = betainc(dof / 2.0, np.full_like(x, 0.5), x)
    p = np.where(np.isinf(t) & (dof > 0), 0.0, p)
    return np.clip(p, 0.0, 1.0)


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided Student-t tail probability; NULL when either input is NULL or ``dof <= 0``."""
    tv = t.to_numpy(dtype=float, na_value=np.nan)
    dv = dof.to_numpy(dtype=float, na_value=np.nan)
    res = t_two_sided_p_np(tv, dv)
    res[~np.isfinite(tv) & ~np.isinf(tv)] = np.nan
    res[~(dv > 0)] = np.nan
    return pd.Series(res)


def norm_cdf_np(z: np.ndarray) -> np.ndarray:
    """Standard normal CDF, vectorised (erfc by a rational Chebyshev fit, |error| < 1.2e-7)."""
    z = np.asarray(z, dtype=float)
    x = -z / math.sqrt(2.0)
    ax = np.abs(x)
    t = 1.0 / (1.0 + 0.5 * ax)
    poly = -ax * ax - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418 + t * (
        -0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (
            -0.82215223 + t * 0.17087277))))))))
    erfc_ax = t * np.exp(poly)
    erfc_x = np.where(x >= 0, erfc_ax, 2.0 - erfc_ax)
    return 0.5 * erfc_x


def norm_ppf_np(p: np.ndarray) -> np.ndarray:
    """Standard normal quantile (Acklam's rational approximation refined by one Halley step)."""
    p = np.asarray(p, dtype=float)
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
         -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
         -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
         4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00]
    plow, phigh = 0.02425, 1 - 0.02425
    x = np.full(p.shape, np.nan)
    lo = (p > 0) & (p < plow)
    hi = (p > phigh) & (p < 1)
    mid = (p >= plow) & (p <= phigh)
    if lo.any():
        q = np.sqrt(-2 * np.log(p[lo]))
        x[lo] = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    if hi.any():
        q = np.sqrt(-2 * np.log(1 - p[hi]))
        x[hi] = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    if mid.any():
        q = p[mid] - 0.5
        r = q * q
        x[mid] = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (
            ((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    x[p == 0] = -np.inf
    x[p == 1] = np.inf
    ok = np.isfinite(x)
    if ok.any():
        e = 0.5 * np.array([math.erfc(-v / math.sqrt(2)) for v in x[ok]]) - p[ok]
        u = e * math.sqrt(2 * math.pi) * np.exp(x[ok] * x[ok] / 2)
        x[ok] = x[ok] - u / (1 + x[ok] * u / 2)
    return x


def mixture_normal_summary(
    means: np.ndarray, sds: np.ndarray, weights: np.ndarray, probs: tuple[float, ...],
    iters: int = 60,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, sd and quantiles of mixtures of normals, one mixture per row.

    ``means``/``sds`` are (rows, components), ``weights`` is (components,) or (rows, components)
    and sums to one per row. Quantiles come from Newton steps on the mixture CDF; a step that leaves the
    bracket, or a bracket that does not shrink, is bisected. ``iters`` bounds the bisections.
    Returns (mean (rows,), sd (rows,), quantiles (rows, len(probs))).
    """
    means = np.atleast_2d(means)
    sds = np.atleast_2d(sds)
    w = np.broadcast_to(weights, means.shape)
    mean = np.sum(w * means, axis=1)
    second = np.sum(w * (sds * sds + means * means), axis=1)
    sd = np.sqrt(np.maximum(second - mean * mean, 0.0))
    safe_sds = np.where(sds > 0, sds, 1e-300)
    lo0 = np.min(means - 10 * sds, axis=1)
    hi0 = np.max(means + 10 * sds, axis=1)
    out = np.empty((means.shape[0], len(probs)))
    for j, (p, z) in enumerate(zip(probs, norm_ppf_np(np.array(probs)))):
        lo, hi = lo0.copy(), hi0.copy()
        at = np.clip(mean + z * sd, lo, hi)
        left = np.arange(len(at))  # rows whose quantile still moves
        m, s, v = means, safe_sds, w
        for step in range(2 * iters):
            x = at[left]
            score = (x[:, None] - m) / s
            off = np.sum(v * norm_cdf_np(score), axis=1) - p
            with np.errstate(all="ignore"):
                newton = x - off / np.sum(v * np.exp(-0.5 * score * score) / s, axis=1) * math.sqrt(2.0 * math.pi)
            lo[left] = np.where(off < 0, x, lo[left])
            hi[left] = np.where(off < 0, hi[left], x)
            good = (newton >= lo[left]) & (newton <= hi[left]) & (step % 8 != 7)
            at[left] = np.where(good, newton, 0.5 * (lo[left] + hi[left]))
            moves = (np.abs(at[left] - x) > 1e-10 * sd[left]) & (hi[left] - lo[left] > 1e-15 * np.abs(x))
            if not moves.any():
                break
            if not moves.all():
                left, m, s, v = left[moves], m[moves], s[moves], v[moves]
        out[:, j] = at
    return mean, sd, out


def weighted_quantiles(values: np.ndarray, weights: np.ndarray, probs: tuple[float, ...]) -> np.ndarray:
    """Quantiles of a weighted sample (inverse of the midpoint-interpolated weighted CDF)."""
    order = np.argsort(values)
    v = values[order]
    w = weights[order] / np.sum(weights)
    cum = np.cumsum(w) - 0.5 * w
    return np.interp(np.asarray(probs), cum, v)
