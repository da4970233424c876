"""Bayesian response-coefficient jobs: per-firm regressions, the partially pooled model, its
empirical-Bayes counterpart, prior predictive checks and out-of-fold posterior predictions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators import bayes as B
from panelspark.operators.describe import regression_metrics
from panelspark.operators.ols import regression_stats
from panelspark.operators.ranking import grouped_exact_quantiles
from panelspark.plans.crossval import ROW_KEY, firm_ols_predictions, folded_panel
from panelspark.plans.estimation import firm_fits
from panelspark.plans.report import publish, resumable_fold_batch
from panelspark.plans.sample import SampleTables
from panelspark.session import materialize
from panelspark.sources.tables import VendorTables

SUMMARY_COLUMNS = ["variable", "mean", "sd", "q5", "q25", "q50", "q75", "q95"]
EFFECT_COLUMNS = ["variable", "firm_id", "ticker", "k", "posterior_mean", "posterior_sd", "q5", "q25", "q75", "q95"]
DESCRIBE_COLUMNS = ["var", "mean", "sd", "q5", "q25", "q50", "q75", "q95", "n"]


def _summary_frame(spark: SparkSession, rows: list[dict], columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(columns[0], T.StringType())] +
                          [T.StructField(c, T.DoubleType()) for c in columns[1:]])
    data = [tuple([str(r[columns[0]])] + [None if r[c] is None else float(r[c]) for c in columns[1:]]) for r in rows]
    return spark.createDataFrame(data, schema)


# ------------------------------------------------------------------------------------------------
# Single-equation model per firm
# ------------------------------------------------------------------------------------------------

def firm_stats(panel: DataFrame) -> DataFrame:
    return regression_stats(panel, "ret_dm", "earn_surp_dm", ["ticker"])


def firm_bayes(panel: DataFrame, prior: B.SinglePrior = B.WEAKLY_INFORMATIVE) -> DataFrame:
    """Posterior summaries of a0, a1 and sigma per ticker."""
    out = B.bayes_regression(firm_stats(panel), "ticker", prior)
    return out.withColumnRenamed("key", "ticker")


def _curve_stats(panel: DataFrame) -> DataFrame:
    """Tickers with a least-squares slope and a positive residual sd (more than two rows, not an
    exact fit)."""
    st = firm_stats(panel)
    ssr = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    return st.where((F.col("sxx") > 0) & (F.col("n") > 2) & (ssr > F.lit(1e-12) * F.col("syy")))


def slope_curves(panel: DataFrame, prior: B.SinglePrior = B.WEAKLY_INFORMATIVE) -> DataFrame:
    return B.prior_likelihood_posterior(_curve_stats(panel), "ticker", prior).withColumnRenamed("key", "ticker")


# ------------------------------------------------------------------------------------------------
# Partially pooled model
# ------------------------------------------------------------------------------------------------

class HierarchicalFit:
    """The partially pooled model fitted to a sample: statistics per firm and the weighted
    hyperparameter candidates."""

    def __init__(self, sample: DataFrame, prior: B.HierPrior = B.HierPrior(), seed: int = 1234):
        self.sample = sample
        self.prior = prior
        self.stats = materialize(B.group_statistics(sample, "firm_id", "AbEvRet", "earn_surp"), "firm_stats")
        self.fit = B.fit_hyperparameters(self.stats, prior, seed)

    def summary(self) -> DataFrame:
        rows = B.hyper_summary(self.fit)
        return _summary_frame(self.sample.sparkSession, rows, SUMMARY_COLUMNS)

    def effects(self) -> DataFrame:
        eff = B.group_effects(self.stats, self.fit)
        firms = self.sample.select(F.col("firm_id").cast("long").alias("g"), "ticker").distinct()
        out = eff.join(firms, "g")
        return out.select(
            F.format_string("b[%d,%d]", F.col("g"), F.col("k")).alias("variable"),
            F.col("g").cast("int").alias("firm_id"), "ticker", "k",
            "posterior_mean", "posterior_sd", "q5", "q25", "q75", "q95",
        )


def describe_sets(long: DataFrame, order: list[str]) -> DataFrame:
    """Describe each set of values (``var``, ``value``): mean, sd, exact quantiles, n."""
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    names = ["q5", "q25", "q50", "q75", "q95"]
    vals = long.where(F.col("value").isNotNull())
    mom = vals.groupBy("var").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    qs = grouped_exact_quantiles(vals, ["var"], "value", probs, names)
    out = mom.join(qs, "var").join(mom.sparkSession.createDataFrame([(v,) for v in order], "var string"), "var", "right")
    out = out.withColumn("n", F.coalesce("n", F.lit(0)))
    rank = F.array_position(F.array(*[F.lit(v) for v in order]), F.col("var"))
    return out.orderBy(rank).select(*DESCRIBE_COLUMNS)


def compare_estimates(effects: DataFrame, ols: DataFrame) -> DataFrame:
    """Pooled posterior slopes and interval widths next to per-firm least-squares slopes and
    p-values, matched by ticker."""
    post = effects.where(F.col("k") == 2).select("ticker", "posterior_mean", (F.col("q95") - F.col("q5")).alias("w90"))
    slopes = ols.where(F.col("term") == "earn_surp_dm").select("ticker", "estimate", "p_value")
    matched = post.join(slopes, "ticker")
    long = matched.select(F.explode(F.array(
        F.struct(F.lit("post_mean").alias("var"), F.col("posterior_mean").alias("value")),
        F.struct(F.lit("post90_width").alias("var"), F.col("w90").alias("value")),
        F.struct(F.lit("OLS").alias("var"), F.col("estimate").alias("value")),
        F.struct(F.lit("OLS pval").alias("var"), F.col("p_value").alias("value")),
    )).alias("r")).select("r.*")
    return describe_sets(long, ["post_mean", "post90_width", "OLS", "OLS pval"])


def side_by_side(effects: DataFrame, ols: DataFrame) -> DataFrame:
    post = effects.where(F.col("k") == 2).select(
        "ticker", F.col("posterior_mean").alias("post_mean"), F.col("posterior_sd").alias("post_sd"),
        (F.col("q95") - F.col("q5")).alias("post_width90"))
    slopes = ols.where(F.col("term") == "earn_surp_dm").select(
        "ticker", "firm_id", "n_EAs", F.col("estimate").alias("ols_estimate"), F.col("p_value").alias("ols_p_value"))
    return slopes.join(post, "ticker").select(
        "ticker", "firm_id", "n_EAs", "ols_estimate", "ols_p_value", "post_mean", "post_sd", "post_width90")


def empirical_bayes(sample: DataFrame) -> DataFrame:
    """Maximum marginal likelihood estimates of mu, tau, r and sigma, and the maximised log-likelihood."""
    stats = materialize(B.group_statistics(sample, "firm_id", "AbEvRet", "earn_surp"), "firm_stats")
    theta, mu, ll = B.maximise_marginal(stats)
    rows = [("mu_b[1]", float(mu[0])), ("mu_b[2]", float(mu[1])), ("tau[1]", float(theta[0])),
            ("tau[2]", float(theta[1])), ("r", float(theta[2])), ("sigma", float(theta[3])), ("loglik", ll)]
    return sample.sparkSession.createDataFrame(rows, "parameter string, value double")


PRIOR_PREDICTIVE_DRAWS = 200


def prior_predictive(sample: DataFrame, prior: B.HierPrior = B.HierPrior(), draws: int = PRIOR_PREDICTIVE_DRAWS,
                     seed: int = 2024) -> DataFrame:
    """What the priors imply for the sample: the prior mean slope, slope scale and firm slopes (exact,
    by quadrature) and the predicted return on each event's own surprise plus the mean return.

    The predicted return pools ``draws`` joint prior draws per event, each from a hash of
    (seed, event, draw) through Box-Muller, so the result does not depend on partitioning; its mean
    and sd are exact (closed form over the rows), its quantiles are approximate (Greenwald-Khanna).
    """
    probs = (0.05, 0.25, 0.5, 0.75, 0.95)
    mu2_sd, tau2_mean = prior.mu_sd[1], prior.tau_mean[1]
    rows = []
    zq = np.array([math.sqrt(2.0) * _erfinv(2 * p - 1) for p in probs])
    rows.append({"var": "mu_a1_prip", "mean": 0.0, "sd": mu2_sd, **dict(zip(["q5", "q25", "q50", "q75", "q95"], mu2_sd * zq))})
    eq = B.exponential_quantiles(tau2_mean, probs)
    rows.append({"var": "sig_a1_prip", "mean": tau2_mean, "sd": tau2_mean, **dict(zip(["q5", "q25", "q50", "q75", "q95"], eq))})
    sd_b2, qb2 = B.scale_mixture_quantiles(mu2_sd, tau2_mean, probs)
    rows.append({"var": "a_1_prip", "mean": 0.0, "sd": sd_b2, **dict(zip(["q5", "q25", "q50", "q75", "q95"], qb2))})
    spark = sample.sparkSession
    fixed = _summary_frame(spark, rows, ["var", "mean", "sd", "q5", "q25", "q50", "q75", "q95"])

    ev = sample.select("ticker", "permno", "fpend_date", "ea_date", "earn_surp", "AbEvRet")
    mean_ret = ev.select(F.avg("AbEvRet")).scalar()
    key = F.xxhash64(F.lit(seed), "ticker", "permno", "fpend_date", "ea_date", "earn_surp")
    d = ev.select(key.alias("_k"), F.col("earn_surp").alias("x"), F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("_d"))

    def unif(stream: int):
        h = F.xxhash64(F.col("_k"), F.col("_d"), F.lit(stream))
        return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)

    def normal(stream: int):
        return F.sqrt(-2.0 * F.log(unif(stream))) * F.cos(2.0 * math.pi * unif(stream + 1))

    def expo(stream: int, mean: float):
        return -mean * F.log(unif(stream))

    # r = 2 Beta(2, 2) - 1 for LKJ(2) on 2 x 2; Beta(2, 2) as the median of three uniforms.
    u1, u2, u3 = unif(20), unif(21), unif(22)
    beta22 = F.greatest(F.least(u1, u2), F.least(F.greatest(u1, u2), u3))
    r = 2.0 * beta22 - 1.0
    mu1, mu2 = prior.mu_sd[0] * normal(1), prior.mu_sd[1] * normal(3)
    t1, t2, sig = expo(5, prior.tau_mean[0]), expo(6, prior.tau_mean[1]), expo(7, prior.sigma_mean)
    z1, z2, e = normal(9), normal(11), normal(13)
    b1 = mu1 + t1 * z1
    b2 = mu2 + t2 * (r * z1 + F.sqrt(1.0 - r * r) * z2)
    y = b1 + b2 * F.col("x") + sig * e + mean_ret
    pred = d.select(y.alias("v"), F.col("x"))
    # exact moments: E[y] = mean return; Var = mean over rows of the prior variance at x
    var_rows = (prior.mu_sd[0] ** 2 + 2 * prior.tau_mean[0] ** 2 + 2 * prior.sigma_mean ** 2
                + F.col("earn_surp") * F.col("earn_surp") * (prior.mu_sd[1] ** 2 + 2 * prior.tau_mean[1] ** 2))
    sd_ret = ev.select(F.sqrt(F.avg(var_rows))).scalar()
    pa = F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), 20000)
    ret = pred.agg(pa.alias("_q")).select(
        F.lit("Ret_prip").alias("var"), F.lit(mean_ret).cast("double").alias("mean"), sd_ret.cast("double").alias("sd"),
        *[F.col("_q")[i].alias(nm) for i, nm in enumerate(["q5", "q25", "q50", "q75", "q95"])])
    return fixed.unionByName(ret)


def _erfinv(y: float) -> float:
    """Inverse error function by Newton iterations on math.erf (driver-side scalars only)."""
    if y <= -1:
        return -math.inf
    if y >= 1:
        return math.inf
    x = 0.0
    for _ in range(100):
        err = math.erf(x) - y
        x -= err / (2.0 / math.sqrt(math.pi) * math.exp(-x * x))
        if abs(err) < 1e-15:
            break
    return x


# ------------------------------------------------------------------------------------------------
# Out-of-fold predictions of the partially pooled model
# ------------------------------------------------------------------------------------------------

def hierarchical_fold_predictions(folded: DataFrame, fold: int, prior: B.HierPrior = B.HierPrior(),
                                  seed: int = 1234, start=None) -> DataFrame:
    """Refit on the rows outside ``fold`` (every firm id of the sample kept) and describe each held-out
    row's expected return. ``start`` (mean and covariance of the hyperparameters from a fit on all
    rows) only places the first proposal; the fold's posterior is still sampled afresh."""
    train = folded.where(F.col("fold") != fold)
    test = folded.where(F.col("fold") == fold)
    stats = materialize(B.group_statistics(train, "firm_id", "AbEvRet", "earn_surp"), f"firm_stats_fold{fold}")
    fit = B.fit_hyperparameters(stats, prior, seed + fold, start=start)
    rid = F.monotonically_increasing_id()
    rows = materialize(test.withColumn("rid", rid), f"fold{fold}_rows")
    st = stats.withColumnRenamed("g", "_g")
    joined = rows.join(st, rows["firm_id"].cast("long") == st["_g"], "left").select(
        "rid", F.col("earn_surp").alias("x"), *B.GROUP_STATS[1:])
    pred = B.predict_means(joined, fit)
    return rows.join(pred, "rid").select(
        *ROW_KEY, "firm_id", "fold", "ret_dm", "posterior_mean", "posterior_median", "posterior_sd",
        "q5", "q25", "q75", "q95")


def full_sample_start(folded: DataFrame, prior: B.HierPrior = B.HierPrior()):
    """Posterior moments of the hyperparameters on all rows, to place the folds' first proposals."""
    stats = materialize(B.group_statistics(folded, "firm_id", "AbEvRet", "earn_surp"), "firm_stats_all")
    return B.posterior_moments(B.fit_hyperparameters(stats, prior))


def fold_training_statistics(folded: DataFrame, folds) -> DataFrame:
    """Per (fold, firm): statistics of the firm's rows outside the fold, as the firm's totals minus the
    fold's share (one aggregation by firm and fold, no per-fold rescan). Rows with no training rows are
    left out."""
    cols = B.GROUP_STATS[1:]
    part = B.group_statistics(folded.withColumn("_g2", F.struct(F.col("firm_id").cast("long").alias("g"), F.col("fold").alias("k"))),
                              "_g2", "AbEvRet", "earn_surp").select(F.col("g.g").alias("g"), F.col("g.k").alias("key"), *cols)
    total = part.groupBy("g").agg(*[F.sum(c).alias(c) for c in cols])
    grid = total.select("g", F.explode(F.array(*[F.lit(int(f)) for f in folds])).alias("key"), *cols)
    joined = grid.join(part.select("g", "key", *[F.col(c).alias(f"_p_{c}") for c in cols]), ["g", "key"], "left")
    train = joined.select("key", "g", *[(F.col(c) - F.coalesce(F.col(f"_p_{c}"), F.lit(0.0))).alias(c) for c in cols])
    return train.where(F.col("n") > 0)


def hierarchical_cv_folds(folded: DataFrame, folds, prior: B.HierPrior = B.HierPrior(), seed: int = 1234) -> DataFrame:
    """Out-of-fold predictions for the given folds, all fitted together: every importance round is one
    Spark job over all folds, and one pass predicts every held-out row."""
    folds = [int(f) for f in folds]
    start = full_sample_start(folded, prior)
    stats = materialize(fold_training_statistics(folded, folds), "fold_firm_stats")
    fits = B.fit_hyperparameters_by_key(stats, folds, prior, seed, start=start)
    rows = materialize(folded.where(F.col("fold").isin(*folds)).withColumn("rid", F.monotonically_increasing_id()), "fold_rows")
    st = stats.select(F.col("key").alias("_k"), F.col("g").alias("_g"), *B.GROUP_STATS[1:])
    joined = rows.join(st, (rows["fold"] == st["_k"]) & (rows["firm_id"].cast("long") == st["_g"]), "left").select(
        F.col("fold").cast("long").alias("key"), "rid", F.col("earn_surp").alias("x"), *B.GROUP_STATS[1:])
    pred = B.predict_means_by_key(joined, fits)
    return rows.join(pred, "rid").select(
        *ROW_KEY, "firm_id", "fold", "ret_dm", "posterior_mean", "posterior_median", "posterior_sd",
        "q5", "q25", "q75", "q95")


def hierarchical_cv(folded: DataFrame, folds: int = 10) -> DataFrame:
    """Out-of-fold predictions for all folds (see :func:`hierarchical_cv_folds`)."""
    return hierarchical_cv_folds(folded, range(1, folds + 1))


def hierarchical_cv_one_by_one(folded: DataFrame, folds: int = 10) -> DataFrame:
    """The same predictions with one refit per fold in turn (rows outside the fold rescanned each
    time); slower, kept as an independent route to the same posterior."""
    start = full_sample_start(folded)
    out = None
    for f in range(1, folds + 1):
        part = hierarchical_fold_predictions(folded, f, start=start)
        out = part if out is None else out.unionByName(part)
    return out


def model_metrics(bayes: DataFrame, ols: DataFrame) -> DataFrame:
    """Accuracy of the pooled Bayesian and per-firm least-squares predictions on all Bayesian rows
    and on the rows both predict (matched one to one on the row key and fold)."""
    key = ROW_KEY + ["fold"]
    seq_b = F.row_number().over(Window.partitionBy(*key).orderBy("ret_dm", "posterior_mean"))
    seq_o = F.row_number().over(Window.partitionBy(*key).orderBy("_t", "ols_pred"))
    b = bayes.select(*key, "ret_dm", "posterior_mean").withColumn("_s", seq_b)
    o = ols.select(*key, F.col("ret_dm").alias("_t"), "ols_pred").withColumn("_s", seq_o)
    both = b.join(o, key + ["_s"])
    full = regression_metrics(bayes, "ret_dm", "posterior_mean").select(F.lit("Bayes (Full sample)").alias("case"), "*")
    part = regression_metrics(both, "ret_dm", "posterior_mean").select(F.lit("Bayes (OLS sample)").alias("case"), "*")
    olsm = regression_metrics(both, "ret_dm", "ols_pred").select(F.lit("OLS").alias("case"), "*")
    return full.unionByName(part).unionByName(olsm)


# ------------------------------------------------------------------------------------------------
# Jobs: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def _sample(spark: SparkSession, path: str) -> SampleTables:
    return SampleTables(VendorTables(spark, path))


def bayes_firm_regression(spark: SparkSession, path: str) -> DataFrame:
    """Exact per-firm posterior of intercept, slope and sigma."""
    return firm_bayes(_sample(spark, path).panel)


def slope_loglik_curve(spark: SparkSession, path: str) -> DataFrame:
    """Slope likelihood on a grid; prior, likelihood and posterior curves."""
    return slope_curves(_sample(spark, path).panel).select("ticker", "i", "a1", "loglik")


def prior_likelihood_posterior_curves(spark: SparkSession, path: str) -> DataFrame:
    """Slope likelihood on a grid; prior, likelihood and posterior curves."""
    return slope_curves(_sample(spark, path).panel).select("ticker", "i", "a1", "prior", "likelihood", "posterior")


def hierarchical_erc_posterior(spark: SparkSession, path: str) -> DataFrame:
    """Partially pooled model: population parameters; shrunken firm coefficients."""
    return publish(spark, path, "hierarchical_erc_posterior", HierarchicalFit(_sample(spark, path).sample).summary())


def firm_erc_posteriors(spark: SparkSession, path: str) -> DataFrame:
    """Partially pooled model: population parameters; shrunken firm coefficients."""
    return publish(spark, path, "firm_erc_posteriors", HierarchicalFit(_sample(spark, path).sample).effects())


def compare_bayes_ols_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Pooled posterior against per-firm least squares."""
    st = _sample(spark, path)
    return publish(spark, path, "compare_bayes_ols_estimates",
                   compare_estimates(HierarchicalFit(st.sample).effects(), firm_fits(st.panel)))


def firm_estimates_side_by_side(spark: SparkSession, path: str) -> DataFrame:
    """Pooled posterior against per-firm least squares."""
    st = _sample(spark, path)
    return side_by_side(HierarchicalFit(st.sample).effects(), firm_fits(st.panel))


def empirical_bayes_erc(spark: SparkSession, path: str) -> DataFrame:
    """Maximum marginal likelihood estimates of the population parameters."""
    return empirical_bayes(_sample(spark, path).sample)


def prior_predictive_summary(spark: SparkSession, path: str) -> DataFrame:
    """What the priors imply for slopes and returns on the sample's surprises."""
    return publish(spark, path, "prior_predictive_summary", prior_predictive(_sample(spark, path).sample))


def cv_hierarchical_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Out-of-fold posterior predictions, written fold by fold; a restart skips finished folds."""
    folded = folded_panel(spark, path)
    out = resumable_fold_batch(spark, path, "cv_hierarchical_predictions", range(1, 11),
                               lambda missing: hierarchical_cv_folds(folded, missing))
    return out.select(*ROW_KEY, "firm_id", "fold", "ret_dm", "posterior_mean", "posterior_median", "posterior_sd",
                      "q5", "q25", "q75", "q95")


def cv_model_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Out-of-fold posterior predictions; accuracy of both models."""
    folded = folded_panel(spark, path)
    bayes = resumable_fold_batch(spark, path, "cv_hierarchical_predictions", range(1, 11),
                                 lambda missing: hierarchical_cv_folds(folded, missing))
    return publish(spark, path, "cv_model_metrics", model_metrics(bayes, firm_ols_predictions(folded)))


# ------------------------------------------------------------------------------------------------
# Yearly autoregressive slope path
# ------------------------------------------------------------------------------------------------

class PathModelFit:
    """The yearly-path model fitted to the estimation panel (y = AbEvRet, x = earn_surp, g = firm_id,
    t = year_id; years without events stay in the path)."""

    def __init__(self, panel: DataFrame, prior: "P.PathPrior | None" = None, seed: int = 4321):
        from panelspark.operators import bayes_ar1 as P

        self.panel = panel
        self.prior = prior or P.PathPrior()
        self.stats = materialize(P.period_statistics(panel, "firm_id", "year_id", "AbEvRet", "earn_surp"), "firm_year_stats")
        bounds = panel.agg(F.max("year_id").alias("m"), F.min("EAYear").alias("y0")).collect()[0]
        self.m = int(bounds["m"])
        self.first_year = int(bounds["y0"])
        self.fit = P.fit_path_model(self.stats, self.m, self.prior, seed)

    def summary(self) -> DataFrame:
        from panelspark.operators import bayes_ar1 as P

        return _summary_frame(self.panel.sparkSession, P.path_summary(self.fit), SUMMARY_COLUMNS)

    def effects(self) -> DataFrame:
        from panelspark.operators import bayes_ar1 as P

        eff = P.firm_effects(self.stats, self.fit)
        firms = self.panel.select(F.col("firm_id").cast("long").alias("g"), "ticker").distinct()
        return eff.join(firms, "g").select(
            F.format_string("b_i[%d,%d]", F.col("g"), F.col("k")).alias("variable"),
            F.col("g").cast("int").alias("firm_id"), "ticker", "k",
            "posterior_mean", "posterior_sd", "q5", "q25", "q75", "q95",
        )


def year_path(summary: DataFrame, yearly_ols: DataFrame, first_year: int) -> DataFrame:
    """The yearly slope path beside the yearly least-squares slopes, joined on the calendar year."""
    path = summary.where(F.col("variable").startswith("b_t[")).select(
        F.regexp_extract("variable", r"\[(\d+)\]", 1).cast("int").alias("t"),
        F.col("mean").alias("posterior_mean"), F.col("sd").alias("posterior_sd"), "q5", "q25", "q75", "q95",
    ).withColumn("Year", (F.col("t") + F.lit(first_year - 1)).cast("int"))
    ols = yearly_ols.where(F.col("term") == "earn_surp_dm").select(F.col("EAYear").alias("Year"), F.col("estimate").alias("OLS"))
    return path.join(ols, "Year", "left").select(
        "t", "Year", "posterior_mean", "posterior_sd", "q5", "q25", "q75", "q95", "OLS").orderBy("t")


def hierarchical_ar1_erc_posterior(spark: SparkSession, path: str) -> DataFrame:
    """Yearly-path model: parameters, the yearly path beside yearly OLS, firm effects."""
    return publish(spark, path, "hierarchical_ar1_erc_posterior", PathModelFit(_sample(spark, path).panel).summary())


def year_erc_path(spark: SparkSession, path: str) -> DataFrame:
    """Yearly-path model: parameters, the yearly path beside yearly OLS, firm effects."""
    from panelspark.plans.estimation import year_fits

    panel = _sample(spark, path).panel
    fit = PathModelFit(panel)
    return publish(spark, path, "year_erc_path", year_path(fit.summary(), year_fits(panel), fit.first_year))


def firm_erc_ar1_posteriors(spark: SparkSession, path: str) -> DataFrame:
    """Yearly-path model: parameters, the yearly path beside yearly OLS, firm effects."""
    return publish(spark, path, "firm_erc_ar1_posteriors", PathModelFit(_sample(spark, path).panel).effects())
