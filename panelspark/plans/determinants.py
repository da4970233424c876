"""Which firms' returns respond more strongly to earnings news: one regression with firm size and book-to-market."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.stats import t_two_sided_p_np
from panelspark.plans.sample import SampleTables
from panelspark.session import materialize
from panelspark.sources.tables import VendorTables

TERMS = ("(Intercept)", "surp", "size", "btm", "surp:size", "surp:btm")
#: Regressors whose correlations leave less than this share of one of them unexplained count as dependent.
DEPENDENT = 1e-10


def with_firm_traits(sample: DataFrame, panel: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Events with ``surp``, ``size`` (log market value) and ``btm``; events without a clear value of each drop.

    Market value is that of two business days before the announcement, book equity that of the fiscal quarter.
    """
    value = panel.select(F.col("permno").alias("_p"), F.col("date").alias("_d"), "mve").distinct()
    equity = report_dates.groupBy(F.col("ticker").alias("_t"), F.col("pends").alias("_q")).agg(
        F.min("ceqq").alias("ceqq"), F.max("ceqq").alias("_most"), F.count_if(F.col("ceqq").isNull()).alias("_missing"))
    events = sample.join(value, (F.col("permno") == F.col("_p")) & (F.col("two_days_bef_ea") == F.col("_d")) & (F.col("mve") > 0))
    events = events.join(equity, (F.col("ticker") == F.col("_t")) & (F.col("fpend_date") == F.col("_q")) & (F.col("_missing") == 0) & (F.col("ceqq") == F.col("_most")))
    return events.select("AbEvRet", F.col("earn_surp").alias("surp"), F.log("mve").alias("size"), (1000 * F.col("ceqq") / F.col("mve")).alias("btm"))


def regress_on_traits(events: DataFrame) -> DataFrame:
    """Least squares of ``AbEvRet`` on centred surprise, size, book-to-market and their products with the surprise.

    The rows are reduced to means and then to sums of products; only the 6 x 6 system is solved outside Spark.
    The residuals are summed in a pass of their own, which is exact where a difference of sums is not.
    """
    names = ("surp", "size", "btm")
    about = events.agg(F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{k}_{c}") for c in names for k, f in (("avg", F.avg), ("min", F.min), ("max", F.max)))).first()
    n = about["n"]
    centred = {c: F.lit(0.0) if about[f"min_{c}"] == about[f"max_{c}"] else F.col(c) - F.lit(about[f"avg_{c}"]) for c in names}
    x = [F.lit(1.0), *centred.values(), centred["surp"] * centred["size"], centred["surp"] * centred["btm"]]
    y = F.col("AbEvRet")
    estimates, errors, p = [None] * 6, [None] * 6, [None] * 6
    sums = np.array(events.agg(*(F.sum(a * b) for i, a in enumerate(x) for b in [*x[: i + 1], y])).first(), dtype=float)
    gram, right, at = np.zeros((6, 6)), np.zeros(6), 0
    for i in range(6):
        gram[i, : i + 1], right[i], at = sums[at : at + i + 1], sums[at + i + 1], at + i + 2
    gram = gram + np.tril(gram, -1).T
    scale = np.sqrt(np.diag(gram))
    if n >= 6 and np.all(scale > 0) and np.linalg.eigvalsh(gram / np.outer(scale, scale))[0] > DEPENDENT:
        inverse = np.linalg.inv(gram / np.outer(scale, scale)) / np.outer(scale, scale)
        estimates = (inverse @ right).tolist()
        residual = y - sum(F.lit(b) * a for b, a in zip(estimates, x))
        if n > 6:
            variance = events.agg(F.sum(residual * residual)).first()[0] / (n - 6)
            errors = np.sqrt(variance * np.diag(inverse)).tolist()
            ratios = [b / e if e else None for b, e in zip(estimates, errors)]
            p = [None if t is None else float(t_two_sided_p_np(np.array([t]), np.array([n - 6.0]))[0]) for t in ratios]
    rows = [(name, b, e, b / e if e else None, q, n) for name, b, e, q in zip(TERMS, estimates, errors, p)]
    return events.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double, statistic double, p_value double, n long")


def erc_determinants(spark: SparkSession, path: str) -> DataFrame:
    """Whether returns respond more strongly to earnings surprises in small or in highly valued firms."""
    t = SampleTables(VendorTables(spark, path))
    # Written once: the regression reads the events three times.
    return regress_on_traits(materialize(with_firm_traits(t.sample, t.events.daily.panel, t.events.report_dates), "firm-traits"))
