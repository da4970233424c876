"""Cross-validation: balanced random folds and out-of-fold least squares by fold subtraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.ranking import POS, global_positions


def assign_folds(df: DataFrame, key: Sequence[str], k: int = 10, seed: int = 90_417, name: str = "fold") -> DataFrame:
    """Row-level random folds 1..k whose sizes differ by at most one.

    Rows are ordered by a seeded hash of their ``key`` and dealt round-robin, so the assignment depends
    only on the seed and the keys. Columns derived from floating-point sums stay out of it: their last
    bits change with the order of summation, and so with partitioning.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in key]))
    pos = global_positions(keyed, ["_h", *key])
    return pos.withColumn(name, (F.pmod(F.col(POS) - 1, F.lit(k)) + 1).cast("int")).drop("_h", POS)


def out_of_fold_ols(df: DataFrame, y: str, x: str, by: Sequence[str], fold: str = "fold") -> DataFrame:
    """Per group and fold, the least-squares fit on the group's rows outside that fold.

    Sums are taken on values centred at the group mean (so subtracting a fold's sums from the
    group's does not cancel digits), and a training set's singularity is decided from its count and
    the minimum and maximum of x over the other folds, not from a tiny ``Sxx``. Output: ``by``,
    ``fold``, ``n_train``, ``intercept``, ``slope`` (NULL when the training x is constant); groups and
    folds without training rows are absent.
    """
    by = list(by)
    w = Window.partitionBy(*by)
    c = df.select(*by, fold, F.col(x).alias("_x"), F.col(y).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    ).withColumn("_mx", F.avg("_x").over(w)).withColumn("_my", F.avg("_y").over(w))
    c = c.withColumn("_dx", F.col("_x") - F.col("_mx")).withColumn("_dy", F.col("_y") - F.col("_my"))
    per = c.groupBy(*by, fold, "_mx", "_my").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_dx").alias("_sx"), F.sum("_dy").alias("_sy"),
        F.sum(F.col("_dx") * F.col("_dx")).alias("_sxx"), F.sum(F.col("_dx") * F.col("_dy")).alias("_sxy"),
        F.min("_x").alias("_xmin"), F.max("_x").alias("_xmax"),
    )
    # A group has at most k fold rows, so windows over a group are tiny.
    g = Window.partitionBy(*by)
    tot = {s: F.sum(s).over(g) for s in ("_n", "_sx", "_sy", "_sxx", "_sxy")}
    folds = F.collect_list(F.struct(F.col(fold).alias("f"), F.col("_xmin").alias("lo"), F.col("_xmax").alias("hi"))).over(g)
    per = per.select(
        "*",
        *[(tot[s] - F.col(s)).alias("t" + s) for s in tot],
        folds.alias("_folds"),
    )
    others = F.filter(F.col("_folds"), lambda s: s["f"] != F.col(fold))
    per = per.withColumn("_tmin", F.array_min(F.transform(others, lambda s: s["lo"]))).withColumn(
        "_tmax", F.array_max(F.transform(others, lambda s: s["hi"])))
    n = F.col("t_n").cast("double")
    mx = F.col("t_sx") / n
    my = F.col("t_sy") / n
    sxx = F.col("t_sxx") - F.col("t_sx") * mx
    sxy = F.col("t_sxy") - F.col("t_sx") * my
    varying = (F.col("t_n") > 1) & (F.col("_tmax") > F.col("_tmin"))
    slope = F.when(varying & (sxx > 0), sxy / sxx)
    # Intercept on the original scale: y = (my + _my) + slope (x - (mx + _mx)).
    intercept = (my + F.col("_my")) - F.coalesce(slope, F.lit(0.0)) * (mx + F.col("_mx"))
    return per.where(F.col("t_n") > 0).select(
        *by, fold, F.col("t_n").alias("n_train"), intercept.alias("intercept"), slope.alias("slope")
    )
