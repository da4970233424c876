"""How much a firm's prior and its data say about its response slope.

``learning_path`` follows the slope's posterior as a firm's announcements accumulate; ``prior_comparison`` puts the
posteriors under a very weak and a weakly informative prior side by side; ``predictive_by_firm`` gives the
returns that the priors of the partially pooled model expect on a firm's own surprises.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.stats import norm_cdf_np
from panelspark.operators import bayes as B
from panelspark.operators.ols import regression_stats
from panelspark.plans.sample import SampleTables
from panelspark.sources.tables import VendorTables

PATH_COLUMNS = ["ticker", "ea_date", "events", "mean", "sd", "q5", "q95"]
COMPARISON_COLUMNS = ["ticker", "prior_sd", "events", "mean", "sd", "q5", "q95", "prob_le_zero"]


def learning_path(panel: DataFrame) -> DataFrame:
    """The slope's posterior per ticker after each of its announcement dates.

    Running regression moments are updated row by row in date order (counts, means and centred sums, which
    stay accurate where plain sums of squares would cancel); announcements of one day enter together.
    """
    so_far = Window.partitionBy("ticker").orderBy("ea_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    y, x = F.col("ret_dm"), F.col("earn_surp_dm")
    moments = {"n": F.regr_count, "x_bar": F.regr_avgx, "y_bar": F.regr_avgy, "sxx": F.regr_sxx, "sxy": F.regr_sxy, "syy": F.regr_syy}
    running = panel.select("ticker", "ea_date", *(f(y, x).over(so_far).alias(name) for name, f in moments.items()))
    per_date = running.dropDuplicates(["ticker", "ea_date"])
    return B.slope_posteriors(per_date.withColumn("events", F.col("n"))).select(*PATH_COLUMNS)


def prior_comparison(panel: DataFrame, priors: tuple[B.SinglePrior, ...] = (B.VERY_WEAK, B.WEAKLY_INFORMATIVE)) -> DataFrame:
    """The slope's posterior per ticker under each prior; only the priors' slope scales should differ."""
    stats = regression_stats(panel, "ret_dm", "earn_surp_dm", ["ticker"]).withColumn("events", F.col("n"))
    out = None
    for prior in priors:
        rows = B.slope_posteriors(stats.withColumn("prior_sd", F.lit(int(prior.a1_sd))), prior).select(*COMPARISON_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------------------------------------------------
# Prior predictive returns per firm
# ------------------------------------------------------------------------------------------------

#: Points of the tabulated distribution: absolute surprises, and distances from the centre in sds.
SURPRISE_POINTS, DISTANCE_POINTS = 100, 200
#: Joint settings of the scales and the correlation that the table averages over.
SCALE_SETTINGS = 1024
PROBS = {"q5": 0.05, "q25": 0.25, "q75": 0.75, "q95": 0.95}


def _scale_settings(prior: B.HierPrior, n: int = SCALE_SETTINGS) -> tuple[np.ndarray, ...]:
    """Evenly spread joint settings of (tau1, tau2, sigma, r) under their priors (a rank-1 lattice)."""
    step = 1.0
    for _ in range(60):  # the positive root of s**5 = s + 1, whose powers give a well-spread lattice
        step = (1 + step) ** 0.2
    u = (0.5 + np.outer(np.arange(1, n + 1), step ** -np.arange(1.0, 5.0))) % 1.0
    u = np.clip(u, 0.5 / n, 1 - 0.5 / n)
    tau1, tau2, sigma = (-mean * np.log(u[:, i]) for i, mean in enumerate((*prior.tau_mean, prior.sigma_mean)))
    grid = np.linspace(-1, 1, 4001)  # the LKJ density of one correlation, inverted by its tabulated distribution
    share = np.cumsum((1 - grid**2) ** (prior.lkj_eta - 1))
    return tau1, tau2, sigma, np.interp(u[:, 3], share / share[-1], grid)


def predictive_table(prior: B.HierPrior, largest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """P(return - centre <= distance) for a grid of absolute surprises and positive distances."""
    surprises = np.append(0.0, np.geomspace(1e-6, max(largest, 1e-5), SURPRISE_POINTS - 1))
    tau1, tau2, sigma, r = _scale_settings(prior)
    widest = np.sqrt(prior.mu_sd[1] ** 2 + 2 * prior.tau_mean[1] ** 2) * surprises[-1] + 1.0
    distances = np.append(0.0, np.geomspace(1e-5, 20 * widest, DISTANCE_POINTS - 1))
    table = np.empty((len(surprises), len(distances)))
    for i, x in enumerate(surprises):
        # The correlation counts with both signs, as the prior is symmetric and so are surprises.
        base = prior.mu_sd[0] ** 2 + (x * prior.mu_sd[1]) ** 2 + tau1**2 + (x * tau2) ** 2 + sigma**2
        for sign in (1, -1):
            sd = np.sqrt(base + sign * 2 * r * x * tau1 * tau2)
            part = np.array([norm_cdf_np(distances[k : k + 50, None] / sd).mean(axis=1) for k in range(0, len(distances), 50)])
            table[i] = part.ravel() / 2 if sign == 1 else table[i] + part.ravel() / 2
    return surprises, distances, table


def predictive_by_firm(sample: DataFrame, prior: B.HierPrior = B.HierPrior()) -> DataFrame:
    """The prior predictive distribution of returns on each firm's own surprises.

    A firm's distribution is the even mixture over its rows. Given the surprise it is symmetric about the mean
    return, and its distribution function depends on the surprise's size alone, so it is tabulated once.
    A firm is reduced to weights on the table's rows (at most ``SURPRISE_POINTS``), and the quantiles
    come from inverting the weighted table: no draws, and no firm's rows are gathered.
    """
    size = F.abs("earn_surp")
    centre, largest = sample.agg(F.avg("AbEvRet"), F.max(size)).first()
    if centre is None:
        centre, largest = 0.0, 0.0
    surprises, distances, table = predictive_table(prior, largest)
    below, step = float(surprises[1]), float(np.log(surprises[2] / surprises[1]))
    place = F.when(size < below, size / below).otherwise(1 + F.log(size / below) / step)
    low = F.least(F.floor(place), F.lit(SURPRISE_POINTS - 2))
    shares = F.array(F.struct(low.alias("at"), (1 - (place - low)).alias("w")), F.struct((low + 1).alias("at"), (place - low).alias("w")))
    rows = sample.where("earn_surp is not null").select("ticker", "firm_id", F.explode(shares).alias("s"), (size * size / 2).alias("_x2"))
    weights = rows.groupBy("ticker", "firm_id", "s.at").agg(F.sum("s.w").alias("w"), F.sum("_x2").alias("_x2"))
    firms = weights.groupBy("ticker", "firm_id").agg(
        F.sum("w").alias("n"), F.sum("_x2").alias("x2"), F.collect_list("at").alias("at"), F.collect_list("w").alias("w"))

    def quantiles(batches):
        for pdf in batches:
            out = {name: np.empty(len(pdf)) for name in PROBS}
            for i, (at, w, n) in enumerate(zip(pdf["at"], pdf["w"], pdf["n"])):
                share = np.asarray(w) @ table[np.asarray(at, dtype=int)] / n
                for name, p in PROBS.items():
                    out[name][i] = centre + np.sign(p - 0.5) * np.interp(max(p, 1 - p), share, distances)
            yield pd.DataFrame({"ticker": pdf["ticker"], "firm_id": pdf["firm_id"], "n": pdf["n"], "x2": pdf["x2"], **out})

    got = firms.mapInPandas(quantiles, "ticker string, firm_id int, n double, x2 double, q5 double, q25 double, q75 double, q95 double")
    fixed = prior.mu_sd[0] ** 2 + 2 * prior.tau_mean[0] ** 2 + 2 * prior.sigma_mean**2
    by_surprise = prior.mu_sd[1] ** 2 + 2 * prior.tau_mean[1] ** 2
    return got.select("ticker", "firm_id", F.round("n").cast("long").alias("events"), F.lit(centre).alias("mean"),
                      F.sqrt(fixed + by_surprise * F.col("x2") / F.col("n")).alias("sd"), "q5", "q25", F.lit(centre).alias("q50"), "q75", "q95")


# ------------------------------------------------------------------------------------------------
# Jobs: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def firm_erc_learning_path(spark: SparkSession, path: str) -> DataFrame:
    """Each firm's slope posterior after each of its announcement dates."""
    return learning_path(SampleTables(VendorTables(spark, path)).panel)


def firm_prior_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Each firm's slope posterior under a very weak and a weakly informative prior."""
    return prior_comparison(SampleTables(VendorTables(spark, path)).panel)


def prior_predictive_by_firm(spark: SparkSession, path: str) -> DataFrame:
    """Returns that the priors expect on each firm's own surprises, before any return is seen."""
    return predictive_by_firm(SampleTables(VendorTables(spark, path)).sample)
