"""Out-of-sample comparison: folds over the estimation panel and out-of-fold predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.validation import assign_folds, out_of_fold_ols
from panelspark.plans.sample import SampleTables
from panelspark.session import materialize
from panelspark.sources.tables import VendorTables

FOLDS = 10
SEED = 90_417
ROW_KEY = ["ticker", "permno", "fpend_date", "ea_date"]


def panel_with_folds(panel: DataFrame, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """The estimation panel with a ``fold`` column (written, as every model reads it)."""
    return materialize(assign_folds(panel, ROW_KEY, k, seed), "panel_folds")


def firm_ols_predictions(folded: DataFrame) -> DataFrame:
    """Out-of-fold predictions from each firm's fit on its other folds."""
    fits = out_of_fold_ols(folded, "ret_dm", "earn_surp_dm", ["ticker"], "fold")
    rows = folded.select(*ROW_KEY, "firm_id", "fold", "ret_dm", "earn_surp_dm")
    joined = rows.join(fits, ["ticker", "fold"])
    pred = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("earn_surp_dm")
    return joined.select(*ROW_KEY, "firm_id", "fold", "ret_dm", pred.alias("ols_pred"))


def folded_panel(spark: SparkSession, path: str) -> DataFrame:
    """The folded panel of the run folder: drawn once, then read back by every job and every restart."""
    from panelspark.plans.report import is_complete, report_dir

    stored = f"{report_dir(spark, path)}/parquet/panel_folds"
    if not is_complete(spark, stored):
        assign_folds(SampleTables(VendorTables(spark, path)).panel, ROW_KEY, FOLDS, SEED).write.mode("overwrite").parquet(stored)
    return spark.read.parquet(stored)


def cv_fold_assignment(spark: SparkSession, path: str) -> DataFrame:
    """Balanced seeded folds; out-of-fold per-firm least-squares predictions."""
    return folded_panel(spark, path).select(*ROW_KEY, "firm_id", "fold")


def cv_firm_ols_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Out-of-fold least-squares predictions, written fold by fold; a restart skips finished folds."""
    from panelspark.plans.report import resumable_fold_batch

    preds = firm_ols_predictions(folded_panel(spark, path))
    out = resumable_fold_batch(spark, path, "cv_firm_ols_predictions", range(1, FOLDS + 1),
                               lambda missing: preds.where(F.col("fold").isin(*missing)))
    return out.select(*ROW_KEY, "firm_id", "fold", "ret_dm", "ols_pred")
