"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import bayes as B
from panelspark.operators.ranking import exact_quantiles, global_positions
from panelspark.operators.validation import assign_folds


def _frame(spark, parts: int):
    rng = np.random.default_rng(21)
    rows = [(int(g), float(x), float(y)) for g in range(1, 40) for x, y in rng.normal(size=(int(rng.integers(1, 9)), 2))]
    rows += rows[:5]  # repeated rows stay separate rows
    return spark.createDataFrame(rows, "firm_id long, earn_surp double, AbEvRet double").repartition(parts)


def test_folds_do_not_depend_on_partitioning(spark):
    def folds(parts):
        # A mean over all rows: its last bits follow the order of summation, which must not move a row.
        df = _frame(spark, parts)
        df = df.withColumn("dm", F.col("AbEvRet") - df.agg(F.avg("AbEvRet")).first()[0] * (1 + parts * 1e-15))
        out = assign_folds(df, ["firm_id", "earn_surp"], k=10, seed=7).collect()
        return sorted((r["firm_id"], r["earn_surp"], r["AbEvRet"], r["fold"]) for r in out)

    a, b = folds(1), folds(7)
    assert a == b
    sizes = np.bincount([f for *_, f in a])[1:]
    assert sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_positions_and_quantiles_do_not_depend_on_partitioning(spark, parts):
    df = _frame(spark, parts)
    pos = sorted((r["AbEvRet"], r["_pos"]) for r in global_positions(df.select("AbEvRet"), ["AbEvRet"], 4).collect())
    assert [p for _, p in pos] == list(range(1, len(pos) + 1))
    q = exact_quantiles(df, "AbEvRet", [0.01, 0.5, 0.99], ["a", "b", "c"]).collect()[0]
    vals = np.array([v for v, _ in pos])
    assert [q["a"], q["b"], q["c"]] == pytest.approx(list(np.quantile(vals, [0.01, 0.5, 0.99])), abs=1e-12)


def test_candidate_sums_do_not_depend_on_partitioning(spark):
    theta = np.array([[0.05, 2.0, 0.3, 0.8], [0.5, 0.1, -0.5, 1.2]])
    one = B.candidate_totals(B.group_statistics(_frame(spark, 1), "firm_id", "AbEvRet", "earn_surp"), theta)
    many = B.candidate_totals(B.group_statistics(_frame(spark, 9), "firm_id", "AbEvRet", "earn_surp").repartition(5), theta)
    assert np.allclose(one, many, rtol=1e-10, atol=1e-10)
