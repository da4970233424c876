"""Least squares with one regressor from distributed sufficient statistics.

Each group reduces to ``n``, the means and the centred sums ``Sxx``, ``Sxy``, ``Syy`` (Spark's
``regr_*`` aggregates, which combine partial states stably), so a fit costs one aggregation with
map-side combining however large or skewed the groups are. Coefficients, classical errors and
two-sided Student-t p-values follow in column arithmetic; only the t tail is a pandas UDF.

Small-group rules: ``Sxx = 0`` (one row or constant x) gives a NULL slope and the intercept ``y_bar``
with error ``sqrt(Syy / (n (n - 1)))`` on ``n - 1`` degrees of freedom; with ``n = 2`` and ``Sxx > 0``
the fit is exact and errors are NULL; a zero error gives NULL statistic and p-value; any division
by zero gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.stats import t_two_sided_p

INTERCEPT = "(Intercept)"


def regression_stats(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Per-group ``n, x_bar, y_bar, sxx, sxy, syy`` over rows where both x and y are present."""
    yc, xc = F.col(y), F.col(x)
    aggs = [
        F.regr_count(yc, xc).alias("n"),
        F.regr_avgx(yc, xc).alias("x_bar"),
        F.regr_avgy(yc, xc).alias("y_bar"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.regr_syy(yc, xc).alias("syy"),
    ]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def _nz(c: Column) -> Column:
    """NULL for zero, so that a division by it gives NULL."""
    return F.when(c != 0, c)


def _floor0(c: Column) -> Column:
    """Clamp tiny negative rounding residue to zero; NULL stays NULL."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def coefficient_columns(stats: DataFrame) -> DataFrame:
    """Add slope, intercept and their errors (NULL per the small-group rules) to a stats table."""
    n = F.col("n").cast("double")
    sxx, sxy, syy = F.col("sxx"), F.col("sxy"), F.col("syy")
    slope = F.when(sxx > 0, sxy / _nz(sxx))
    intercept = F.when(sxx > 0, F.col("y_bar") - slope * F.col("x_bar")).otherwise(F.col("y_bar"))
    s2 = F.when((sxx > 0) & (n > 2), (syy - sxy * sxy / _nz(sxx)) / (n - 2))
    s2 = _floor0(s2)
    se_slope = F.sqrt(s2 / _nz(sxx))
    se_icpt_fit = F.sqrt(s2 * (1.0 / n + F.col("x_bar") * F.col("x_bar") / _nz(sxx)))
    se_icpt_mean = F.when(n > 1, F.sqrt(_floor0(syy) / (n * (n - 1))))
    dof_fit = F.when(n > 2, n - 2)
    dof_mean = F.when(n > 1, n - 1)
    return stats.select(
        "*",
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.when(sxx > 0, se_slope).alias("se_slope"),
        F.when(sxx > 0, se_icpt_fit).otherwise(se_icpt_mean).alias("se_intercept"),
        F.when(sxx > 0, dof_fit).otherwise(dof_mean).alias("dof_intercept"),
        F.when(sxx > 0, dof_fit).alias("dof_slope"),
    )


def coefficient_table(stats: DataFrame, by: Sequence[str], x_name: str, n_name: str | None = "n") -> DataFrame:
    """Long table: per group two rows, ``term`` = '(Intercept)' and ``x_name``, with
    ``estimate, std_error, statistic, p_value`` (and the group size as ``n_name``)."""
    coef = coefficient_columns(stats)
    rows = F.explode(F.array(
        F.struct(F.lit(INTERCEPT).alias("term"), F.col("intercept").alias("estimate"),
                 F.col("se_intercept").alias("std_error"), F.col("dof_intercept").alias("dof")),
        F.struct(F.lit(x_name).alias("term"), F.col("slope").alias("estimate"),
                 F.col("se_slope").alias("std_error"), F.col("dof_slope").alias("dof")),
    )).alias("r")
    keep = list(by) + ([F.col("n").alias(n_name)] if n_name else [])
    long = coef.select(*keep, rows).select(*[c for c in (list(by) + ([n_name] if n_name else []))], "r.*")
    se = F.col("std_error")
    stat = F.when(se != 0, F.col("estimate") / _nz(se))
    long = long.withColumn("statistic", stat)
    long = long.withColumn("p_value", F.when(F.col("statistic").isNotNull() & F.col("dof").isNotNull(),
                                             t_two_sided_p(F.col("statistic"), F.col("dof"))))
    return long.drop("dof")


def fitted_values(df: DataFrame, fits: DataFrame, by: Sequence[str], x: str, name: str = "fitted") -> DataFrame:
    """Join each row to its group's fit and add ``intercept + slope x`` (the intercept alone when the
    slope is NULL). ``fits`` carries ``by`` plus ``intercept`` and ``slope``."""
    joined = df.join(fits.select(*by, "intercept", "slope"), list(by), "inner")
    fitted = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col(x)
    return joined.withColumn(name, fitted)
