"""Tables of posterior draws: tidy form, summaries, intervals, convergence diagnostics, densities.

Draws are a long table ``(chain, iteration, variable, value)``. A variable's draws number chains
times iterations, fixed by the sampler and independent of the data size, so per-variable work
(exact percentiles, rank windows, a pandas function over one variable) is bounded. Work across
variables is spread over partitions by grouping on ``variable``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.functions.stats import norm_ppf_np
from panelspark.operators.describe import histogram
from panelspark.operators.ranking import type7_percentile

#: Name before the first bracket, and up to two indexes; further ones stay in the variable's full name.
BRACKET = r"^([^\[]*)(\[([0-9]+)(,([0-9]+))?.*)?$"


def tidy_draws(draws: DataFrame, warmup: int = 0) -> DataFrame:
    """Drop warm-up iterations, number draws globally, split ``name[i1,i2]`` into its parts."""
    kept = draws.where(F.col("iteration") > warmup)
    top = draws.select(F.max("iteration")).scalar()
    return kept.select(
        "chain", "iteration",
        ((F.col("chain") - 1).cast("long") * top + F.col("iteration")).cast("long").alias("draw"),
        "variable",
        F.regexp_extract("variable", BRACKET, 1).alias("name"),
        F.when(F.regexp_extract("variable", BRACKET, 3) != "", F.regexp_extract("variable", BRACKET, 3).cast("int")).alias("i1"),
        F.when(F.regexp_extract("variable", BRACKET, 5) != "", F.regexp_extract("variable", BRACKET, 5).cast("int")).alias("i2"),
        "value",
    )


def summarise(draws: DataFrame, by: str = "variable") -> DataFrame:
    """mean, median, sd, scaled MAD (1.4826 times the median absolute deviation), q5, q95, n."""
    w = Window.partitionBy(by)
    with_med = draws.withColumn("_med", F.median("value").over(w))
    agg = with_med.groupBy(by).agg(
        F.avg("value").alias("mean"), F.first("_med").alias("median"), F.stddev_samp("value").alias("sd"),
        F.median(F.abs(F.col("value") - F.col("_med"))).alias("_mad"),
        type7_percentile("value", [0.05, 0.95]).alias("_q"),
        F.count(F.lit(1)).alias("n_draws"),
    )
    return agg.select(
        by, "mean", "median", "sd", (F.lit(1.4826) * F.col("_mad")).alias("mad"),
        F.col("_q")[0].alias("q5"), F.col("_q")[1].alias("q95"), "n_draws",
    )


def credible_intervals(draws: DataFrame, by: str = "variable") -> DataFrame:
    """Equal-tailed 50% and 90% intervals, their widths and P(value <= 0)."""
    agg = draws.groupBy(by).agg(
        type7_percentile("value", [0.05, 0.25, 0.75, 0.95]).alias("_q"),
        F.avg((F.col("value") <= 0).cast("double")).alias("prob_le_zero"),
        F.count(F.lit(1)).alias("n_draws"),
    )
    q = [F.col("_q")[i] for i in range(4)]
    return agg.select(
        by, q[0].alias("q5"), q[1].alias("q25"), q[2].alias("q75"), q[3].alias("q95"),
        (q[2] - q[1]).alias("width50"), (q[3] - q[0]).alias("width90"), "prob_le_zero", "n_draws",
    )


def chain_mixing(draws: DataFrame) -> DataFrame:
    """Per (variable, chain): draws, mean and sd; per variable the largest chain offset in pooled sds."""
    per = draws.groupBy("variable", "chain").agg(
        F.count(F.lit(1)).alias("n_draws"), F.avg("value").alias("chain_mean"), F.stddev_samp("value").alias("chain_sd"),
    )
    pooled = draws.groupBy("variable").agg(F.avg("value").alias("_pm"), F.stddev_samp("value").alias("_psd"))
    joined = per.join(pooled, "variable")
    off = F.max(F.abs(F.col("chain_mean") - F.col("_pm"))).over(Window.partitionBy("variable"))
    return joined.select(
        "variable", "chain", "n_draws", "chain_mean", "chain_sd",
        F.when(F.col("_psd") > 0, off / F.col("_psd")).alias("max_offset"),
    )


@F.pandas_udf(T.DoubleType())
def _normal_scores(r: pd.Series, s: pd.Series) -> pd.Series:
    """Normal quantile of (r - 3/8) / (S + 1/4): Blom's rank-normalisation."""
    p = (r.to_numpy(dtype=float) - 0.375) / (s.to_numpy(dtype=float) + 0.25)
    return pd.Series(norm_ppf_np(p))


def _split_chains(draws: DataFrame) -> DataFrame:
    """Each chain's first and second halves (middle draw dropped when odd) as ``split`` 1..2M."""
    w = Window.partitionBy("variable", "chain").orderBy("iteration")
    d = draws.withColumn("_k", F.row_number().over(w)).withColumn(
        "_nc", F.count(F.lit(1)).over(Window.partitionBy("variable", "chain")))
    half = F.floor(F.col("_nc") / 2)
    part = F.when(F.col("_k") <= half, F.lit(0)).when(F.col("_k") > F.col("_nc") - half, F.lit(1))
    return d.withColumn("_half", part).where(F.col("_half").isNotNull()).withColumn(
        "split", F.col("chain") * 2 + F.col("_half"))


def _rank_normalised_rhat(split: DataFrame, value: str) -> DataFrame:
    """Split R-hat of the rank-normalised ``value`` per variable."""
    wv = Window.partitionBy("variable")
    ties = Window.partitionBy("variable", value)
    ranked = split.withColumn("_rank", F.rank().over(wv.orderBy(value)) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
    ranked = ranked.withColumn("_S", F.count(F.lit(1)).over(wv))
    z = ranked.withColumn("_z", _normal_scores(F.col("_rank"), F.col("_S")))
    per = z.groupBy("variable", "split").agg(
        F.count(F.lit(1)).alias("_N"), F.avg("_z").alias("_m"), F.var_samp("_z").alias("_s2"))
    agg = per.groupBy("variable").agg(
        F.count(F.lit(1)).alias("M"), F.min("_N").alias("N"), F.var_samp("_m").alias("_varm"), F.avg("_s2").alias("W"))
    n = F.col("N").cast("double")
    b = n * F.col("_varm")
    rhat = F.sqrt(((n - 1) / n * F.col("W") + b / n) / F.col("W"))
    return agg.select("variable", F.when(F.col("W") > 0, rhat).alias("r"))


def rhat(draws: DataFrame) -> DataFrame:
    """Rank-normalised split R-hat (bulk, tail of the folded draws, and their maximum)."""
    split = _split_chains(draws)
    bulk = _rank_normalised_rhat(split, "value").withColumnRenamed("r", "rhat_bulk")
    med = split.withColumn("_med", F.median("value").over(Window.partitionBy("variable")))
    folded = med.withColumn("_fold", F.abs(F.col("value") - F.col("_med")))
    tail = _rank_normalised_rhat(folded, "_fold").withColumnRenamed("r", "rhat_tail")
    out = bulk.join(tail, "variable", "outer")
    return out.select("variable", "rhat_bulk", "rhat_tail", F.greatest("rhat_bulk", "rhat_tail").alias("rhat"))


def _ess_of_chains(chains: np.ndarray) -> float:
    """Effective sample size of an (M, N) array of chains (autocovariance by FFT, Geyer's initial
    monotone positive sequence), as in the rank-normalised diagnostics of Vehtari et al. (2021)."""
    m, n = chains.shape
    if n < 4:
        return float("nan")
    centred = chains - chains.mean(axis=1, keepdims=True)
    size = 1 << int(math.ceil(math.log2(2 * n)))
    f = np.fft.rfft(centred, size, axis=1)
    acov = np.fft.irfft(f * np.conjugate(f), size, axis=1)[:, :n] / n
    chain_var = acov[:, 0] * n / (n - 1.0)
    mean_var = chain_var.mean()
    var_plus = mean_var * (n - 1.0) / n
    if m > 1:
        var_plus += chains.mean(axis=1).var(ddof=1)
    if not var_plus > 0:
        return float("nan")
    rho = 1.0 - (mean_var - acov.mean(axis=0)) / var_plus
    rho[0] = 1.0
    t = 0
    pairs = []
    while t + 1 < n:
        s = rho[t] + rho[t + 1]
        if s < 0:
            break
        pairs.append(s)
        t += 2
    pairs = np.minimum.accumulate(np.asarray(pairs)) if pairs else np.asarray([1.0])
    tau = -1.0 + 2.0 * pairs.sum()
    tau = max(tau, 1.0 / math.log10(m * n))
    return float(m * n / tau)


def _split_array(pdf: pd.DataFrame, value: str) -> np.ndarray:
    rows = []
    for _, g in pdf.sort_values(["chain", "iteration"]).groupby("chain"):
        v = g[value].to_numpy(dtype=float)
        h = len(v) // 2
        if h == 0:
            continue
        rows.append(v[:h])
        rows.append(v[len(v) - h:])
    k = min(len(r) for r in rows)
    return np.vstack([r[:k] for r in rows])


def _rank_normal(x: np.ndarray) -> np.ndarray:
    flat = x.ravel()
    order = np.argsort(flat, kind="mergesort")
    ranks = np.empty(len(flat))
    ranks[order] = np.arange(1, len(flat) + 1)
    # average ranks over ties
    vals, inv = np.unique(flat, return_inverse=True)
    sums = np.bincount(inv, weights=ranks)
    counts = np.bincount(inv)
    avg = (sums / counts)[inv]
    return norm_ppf_np((avg - 0.375) / (len(flat) + 0.25)).reshape(x.shape)


ESS_SCHEMA = "variable string, n_draws long, ess_bulk double, ess_tail double"


def _ess_group(pdf: pd.DataFrame) -> pd.DataFrame:
    var = pdf["variable"].iloc[0]
    arr = _split_array(pdf, "value")
    v = arr.ravel()
    if np.all(v == v[0]):
        bulk = tail = float("nan")
    else:
        bulk = _ess_of_chains(_rank_normal(arr))
        q05, q95 = np.quantile(v, [0.05, 0.95])
        t1 = _ess_of_chains((arr <= q05).astype(float))
        t2 = _ess_of_chains((arr <= q95).astype(float))
        tail = min(t1, t2)
    return pd.DataFrame({"variable": [var], "n_draws": [len(pdf)], "ess_bulk": [bulk], "ess_tail": [tail]})


def ess(draws: DataFrame) -> DataFrame:
    """Bulk ESS (rank-normalised split chains) and tail ESS (minimum over the 5% and 95% quantile
    indicators), per variable; one pandas call per variable, whose size is chains x iterations."""
    return draws.select("variable", "chain", "iteration", "value").groupBy("variable").applyInPandas(_ess_group, ESS_SCHEMA)


DENSITY_SCHEMA = "variable string, i int, x double, density double, is_mode boolean"


DENSITY_POINTS = 512


def _density_group(pdf: pd.DataFrame) -> pd.DataFrame:
    n_grid = DENSITY_POINTS
    x = pdf["value"].to_numpy(dtype=float)
    n = len(x)
    if n < 2:
        return pd.DataFrame(columns=["variable", "i", "x", "density", "is_mode"])
    sd = x.std(ddof=1)
    q25, q75 = np.quantile(x, [0.25, 0.75])
    bw = 0.9 * min(sd, (q75 - q25) / 1.34) * n ** (-0.2)
    if not bw > 0:
        return pd.DataFrame(columns=["variable", "i", "x", "density", "is_mode"])
    grid = np.linspace(x.min() - 3 * bw, x.max() + 3 * bw, n_grid)
    dens = np.zeros(n_grid)
    for start in range(0, n, 2048):
        chunk = x[start:start + 2048]
        z = (grid[:, None] - chunk[None, :]) / bw
        dens += np.exp(-0.5 * z * z).sum(axis=1)
    dens /= n * bw * math.sqrt(2 * math.pi)
    mode = np.zeros(n_grid, dtype=bool)
    mode[int(np.argmax(dens))] = True
    return pd.DataFrame({"variable": pdf["variable"].iloc[0], "i": np.arange(1, n_grid + 1, dtype=np.int32),
                         "x": grid, "density": dens, "is_mode": mode})


def kernel_density(draws: DataFrame) -> DataFrame:
    """Gaussian kernel density on a 512-point grid per variable (exact kernel sum), with its mode.
    Bandwidth ``0.9 min(sd, IQR / 1.34) n^(-1/5)``; variables with zero bandwidth are left out."""
    return draws.select("variable", "value").groupBy("variable").applyInPandas(_density_group, DENSITY_SCHEMA)


ON_GRID_SCHEMA = "variable string, i int, a double, density double"


def _on_grid_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("x")
    a = -20.0 + 50.0 * np.arange(1000) / 999.0
    xs, ds = pdf["x"].to_numpy(dtype=float), pdf["density"].to_numpy(dtype=float)
    dens = np.interp(a, xs, ds, left=0.0, right=0.0)
    return pd.DataFrame({"variable": pdf["variable"].iloc[0], "i": np.arange(1, 1001, dtype=np.int32), "a": a, "density": dens})


def density_on_grid(density: DataFrame) -> DataFrame:
    """Each variable's density curve interpolated linearly onto ``a_i = -20 + 50 (i - 1) / 999``,
    zero outside the curve's range."""
    return density.select("variable", "x", "density").groupBy("variable").applyInPandas(_on_grid_group, ON_GRID_SCHEMA)


JOINT_SCHEMA = "j int, iu int, iv int, u double, v double, density double"


JOINT_POINTS = 100


def _joint_group(pdf: pd.DataFrame) -> pd.DataFrame:
    n_grid = JOINT_POINTS
    x = pdf["x"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    n = len(x)
    empty = pd.DataFrame(columns=["j", "iu", "iv", "u", "v", "density"])
    if n < 2:
        return empty

    def bandwidth(v: np.ndarray) -> float:
        q25, q75 = np.quantile(v, [0.25, 0.75])
        return 1.06 * min(v.std(ddof=1), (q75 - q25) / 1.34) * n ** (-0.2)

    hx, hy = bandwidth(x), bandwidth(y)
    if not (hx > 0 and hy > 0):
        return empty
    gu = np.linspace(x.min(), x.max(), n_grid)
    gv = np.linspace(y.min(), y.max(), n_grid)
    kx = np.exp(-0.5 * ((gu[:, None] - x[None, :]) / hx) ** 2) / (math.sqrt(2 * math.pi) * hx)
    ky = np.exp(-0.5 * ((gv[:, None] - y[None, :]) / hy) ** 2) / (math.sqrt(2 * math.pi) * hy)
    dens = kx @ ky.T / n
    iu, iv = np.meshgrid(np.arange(1, n_grid + 1), np.arange(1, n_grid + 1), indexing="ij")
    return pd.DataFrame({
        "j": int(pdf["j"].iloc[0]), "iu": iu.ravel().astype(np.int32), "iv": iv.ravel().astype(np.int32),
        "u": gu[iu.ravel() - 1], "v": gv[iv.ravel() - 1], "density": dens.ravel(),
    })


def joint_density(draws: DataFrame, name: str = "b") -> DataFrame:
    """Joint kernel density of each group's (``name[j,1]``, ``name[j,2]``) draws on a 100 x 100 grid."""
    t = tidy_draws(draws).where((F.col("name") == name) & F.col("i1").isNotNull() & F.col("i2").isin(1, 2))
    first = t.where(F.col("i2") == 1).select("chain", "iteration", F.col("i1").alias("j"), F.col("value").alias("x"))
    second = t.where(F.col("i2") == 2).select("chain", "iteration", F.col("i1").alias("j"), F.col("value").alias("y"))
    pairs = first.join(second, ["chain", "iteration", "j"])
    return pairs.select("j", "x", "y").groupBy("j").applyInPandas(_joint_group, JOINT_SCHEMA)


def draws_histogram(draws: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(draws, "value", bins, ["variable"])


#: Points of the default table of tail probabilities.
ECDF_POINTS = (-10.0, -5.0, -1.0, -0.01, 0.0, 0.01, 1.0, 2.0, 3.0, 5.0, 10.0)


def share_at_or_below(draws: DataFrame, points: Sequence[float] = ECDF_POINTS) -> DataFrame:
    """Share of each variable's draws at or below each point, one row per variable and point.

    The points are sorted, so a draw counts from one place in the list on: draws are counted by that place
    (a small table per variable, combined before the shuffle) and the counts are summed from the left.
    Missing and NaN draws lie above every point.
    """
    ordered = sorted({float(p) for p in points})
    value = F.when(~F.isnan("value"), F.col("value"))
    place = F.lit(len(ordered))
    for i in reversed(range(len(ordered))):
        place = F.when(value <= ordered[i], F.lit(i)).otherwise(place)
    counts = draws.groupBy("variable", place.alias("_place")).agg(F.count(F.lit(1)).alias("_n"))
    per = counts.groupBy("variable").agg(
        F.sum("_n").alias("n_draws"), *(F.sum(F.when(F.col("_place") <= i, F.col("_n")).otherwise(0)).alias(f"_c{i}") for i in range(len(ordered))))
    rows = F.array(*(F.struct(F.lit(p).alias("point"), (F.col(f"_c{i}") / F.col("n_draws")).alias("share")) for i, p in enumerate(ordered)))
    return per.select("variable", F.explode(rows).alias("r"), "n_draws").select("variable", "r.point", "r.share", "n_draws")


def density_bands(density: DataFrame, draws: DataFrame) -> DataFrame:
    """Mark each density point as below (0), inside (1) or above (2) its variable's 90% credible interval.

    The interval's ends are quantiles of the draws, not of the curve.
    """
    ends = credible_intervals(draws).select("variable", "q5", "q95")
    band = F.when(F.col("x") < F.col("q5"), 0).when(F.col("x") < F.col("q95"), 1).otherwise(2)
    return density.join(ends, "variable").select("variable", "i", "x", "density", band.alias("band"), "q5", "q95")
