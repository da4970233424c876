"""Jobs over posterior draws exported by an external sampler (the ``sampler_draws`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import draws as d
from panelspark.sources.tables import VendorTables


def _draws(spark: SparkSession, path: str) -> DataFrame:
    return VendorTables(spark, path).sampler_draws


def tidy_draws(spark: SparkSession, path: str) -> DataFrame:
    """Long draws with parsed indexes; summaries; intervals."""
    return d.tidy_draws(_draws(spark, path))


def summarise_draws(spark: SparkSession, path: str) -> DataFrame:
    """Long draws with parsed indexes; summaries; intervals."""
    from panelspark.plans.report import publish

    return publish(spark, path, "summarise_draws", d.summarise(_draws(spark, path)))


def credible_intervals(spark: SparkSession, path: str) -> DataFrame:
    """Long draws with parsed indexes; summaries; intervals."""
    return d.credible_intervals(_draws(spark, path))


def draws_rhat(spark: SparkSession, path: str) -> DataFrame:
    """Convergence diagnostics per variable and chain."""
    return d.rhat(_draws(spark, path))


def draws_ess(spark: SparkSession, path: str) -> DataFrame:
    """Convergence diagnostics per variable and chain."""
    return d.ess(_draws(spark, path))


def draws_density(spark: SparkSession, path: str) -> DataFrame:
    """Kernel densities (one and two dimensional) and histograms of draws."""
    return d.kernel_density(_draws(spark, path))


def draws_density_on_grid(spark: SparkSession, path: str) -> DataFrame:
    """Kernel densities (one and two dimensional) and histograms of draws."""
    return d.density_on_grid(d.kernel_density(_draws(spark, path)))


def draws_joint_density(spark: SparkSession, path: str) -> DataFrame:
    """Kernel densities (one and two dimensional) and histograms of draws."""
    return d.joint_density(_draws(spark, path))


def draws_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Kernel densities (one and two dimensional) and histograms of draws."""
    return d.draws_histogram(_draws(spark, path))


def chain_mixing_report(spark: SparkSession, path: str) -> DataFrame:
    """Convergence diagnostics per variable and chain."""
    return d.chain_mixing(_draws(spark, path))


def draws_ecdf_at(spark: SparkSession, path: str) -> DataFrame:
    """Share of each variable's draws at or below a list of points: its tail probabilities."""
    return d.share_at_or_below(_draws(spark, path))


def draws_density_bands(spark: SparkSession, path: str) -> DataFrame:
    """Each posterior density split into the parts below, inside and above its 90% credible interval."""
    return d.density_bands(d.kernel_density(_draws(spark, path)), _draws(spark, path))


# ------------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB)
# ------------------------------------------------------------------------------------------------

TIDY_DRAWS_SQL = r"""
SELECT chain, iteration, CAST((chain - 1) * (SELECT max(iteration) FROM sampler_draws) + iteration AS BIGINT) AS draw,
       variable, regexp_extract(variable, '^([^\[]*)', 1) AS name,
       CAST(nullif(regexp_extract(variable, '\[([0-9]+)', 1), '') AS INTEGER) AS i1,
       CAST(nullif(regexp_extract(variable, '\[[0-9]+,([0-9]+)\]', 1), '') AS INTEGER) AS i2, value
FROM sampler_draws WHERE iteration > 0"""
SUMMARISE_DRAWS_SQL = """
WITH m AS (SELECT variable, median(value) AS med FROM sampler_draws GROUP BY variable)
SELECT d.variable, avg(value) AS mean, any_value(m.med) AS median, stddev_samp(value) AS sd,
       1.4826 * median(abs(value - m.med)) AS mad, quantile_cont(value, 0.05) AS q5, quantile_cont(value, 0.95) AS q95,
       count(*) AS n_draws
FROM sampler_draws d JOIN m USING (variable) GROUP BY d.variable"""
CREDIBLE_INTERVALS_SQL = """
SELECT variable, quantile_cont(value, 0.05) AS q5, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
       quantile_cont(value, 0.95) AS q95, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS width50,
       quantile_cont(value, 0.95) - quantile_cont(value, 0.05) AS width90,
       avg(CASE WHEN value <= 0 THEN 1.0 ELSE 0.0 END) AS prob_le_zero, count(*) AS n_draws
FROM sampler_draws GROUP BY variable"""
CHAIN_MIXING_REPORT_SQL = """
WITH per AS (SELECT variable, chain, count(*) AS n_draws, avg(value) AS chain_mean, stddev_samp(value) AS chain_sd
             FROM sampler_draws GROUP BY variable, chain),
pooled AS (SELECT variable, avg(value) AS pm, stddev_samp(value) AS psd FROM sampler_draws GROUP BY variable)
SELECT p.variable, p.chain, p.n_draws, p.chain_mean, p.chain_sd,
       CASE WHEN o.psd > 0 THEN max(abs(p.chain_mean - o.pm)) OVER (PARTITION BY p.variable) / o.psd END AS max_offset
FROM per p JOIN pooled o USING (variable)"""
DRAWS_HISTOGRAM_SQL = """
WITH r AS (SELECT variable, min(value) AS lo, (max(value) - min(value)) / 30 AS w FROM sampler_draws GROUP BY variable),
b AS (SELECT d.variable, CASE WHEN r.w = 0 THEN 1 ELSE least(greatest(
        CASE WHEN d.value < r.lo + (b0 - 1) * r.w THEN b0 - 1 WHEN d.value >= r.lo + b0 * r.w THEN b0 + 1 ELSE b0 END, 1), 30) END AS bin
      FROM sampler_draws d JOIN r USING (variable),
      LATERAL (SELECT CAST(floor((d.value - r.lo) / nullif(r.w, 0)) AS INTEGER) + 1 AS b0)),
g AS (SELECT variable, lo, w, unnest(CASE WHEN w = 0 THEN [1] ELSE range(1, 31) END) AS bin FROM r)
SELECT g.variable, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN (SELECT variable, bin, count(*) AS n FROM b GROUP BY variable, bin) c USING (variable, bin)"""
DRAWS_ECDF_AT_SQL = """
WITH points AS (SELECT CAST(unnest([-10, -5, -1, -0.01, 0, 0.01, 1, 2, 3, 5, 10]) AS DOUBLE) AS point)
SELECT variable, point, avg(CASE WHEN value <= point THEN 1.0 ELSE 0.0 END) AS share, count(*) AS n_draws
FROM sampler_draws, points GROUP BY variable, point"""
