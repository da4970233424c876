"""The estimation stage as one restartable job, and the paper's results tables.

:func:`run_estimation_report` reads the written event sample (building and writing it first when it
is not there), adds the estimation columns, and writes every result table as CSV with a header row.
Each result is written to its own folder; a folder whose ``_SUCCESS`` marker exists is complete
and is skipped when the job is restarted, so a stop loses at most the result being written.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.session import is_local_path, output_root, strip_scheme

#: Result tables written by the estimation stage, in order, with what each holds.
REPORT_RESULTS = (
    ("tab1-panA", "descriptive statistics of abnormal return and surprise"),
    ("ols_bi", "per-firm least-squares slope rows"),
    ("tab1-panC", "pooled posterior against per-firm least-squares slopes"),
    ("tab1-panD", "posterior of the partially pooled model's parameters"),
    ("fit_wkinfo_bi", "every firm's shrunken intercept and slope"),
    ("tab1-panE", "posterior of the yearly-path model's parameters"),
    ("fit_wkinfo_time_bt", "yearly slope path beside yearly least-squares slopes"),
    ("fit_wkinfo_time_bi", "every firm's intercept and slope deviation under the path model"),
)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; missing values written as NA."""
    df.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("nullValue", "NA")
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", True).csv(path)


def write_sample(df: DataFrame, path: str) -> None:
    """The event sample as gzip-compressed Parquet."""
    df.write.mode("overwrite").option("compression", "gzip").parquet(path)


def input_fingerprint(path: str, spark: SparkSession | None = None) -> str:
    """A short id of an input folder, so that changed inputs get a fresh output folder: its name, plus
    for local folders the sizes and modification times of its files, and for other storage the data
    files Spark lists for each vendor table (a rewrite produces new part files)."""
    h = hashlib.sha1(path.encode())
    if is_local_path(path) and os.path.isdir(strip_scheme(path)):
        for base, _dirs, files in sorted(os.walk(strip_scheme(path))):
            for name in sorted(files):
                st = os.stat(os.path.join(base, name))
                h.update(f"{name}:{st.st_size}:{int(st.st_mtime)}".encode())
    elif spark is not None:
        from panelspark.sources.tables import VENDOR_TABLES

        for name in VENDOR_TABLES:
            try:
                files = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet").inputFiles()
            except AnalysisException:
                files = []
            for f in sorted(files):
                h.update(f.encode())
    return h.hexdigest()[:16]


_CODE_HASH: list[str] = []


def code_fingerprint() -> str:
    """A short hash of this package's source, so outputs written by other code are never reused."""
    if not _CODE_HASH:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        h = hashlib.sha1()
        for base, _dirs, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    with open(os.path.join(base, name), "rb") as fh:
                        h.update(name.encode())
                        h.update(fh.read())
        _CODE_HASH.append(h.hexdigest()[:10])
    return _CODE_HASH[0]


def report_dir(spark: SparkSession, path: str) -> str:
    """The run folder of an input folder: stable across restarts of the same code on the same input."""
    return f"{output_root(spark).rstrip('/')}/erc-report-{input_fingerprint(path, spark)}-{code_fingerprint()}"


class _Lazy:
    """Builds the shared model fits only when a result that needs them is still missing."""

    def __init__(self, spark: SparkSession, sample: DataFrame):
        from panelspark.plans.sample import add_estimation_columns

        self.spark = spark
        self.sample = sample
        self.panel = add_estimation_columns(sample)
        self._hier = None
        self._path = None
        self._fits = None

    @property
    def firm_fits(self) -> DataFrame:
        from panelspark.plans.estimation import firm_fits

        if self._fits is None:
            self._fits = firm_fits(self.panel)
        return self._fits

    @property
    def hier(self):
        from panelspark.plans.bayesian import HierarchicalFit

        if self._hier is None:
            self._hier = HierarchicalFit(self.sample)
        return self._hier

    @property
    def path_model(self):
        from panelspark.plans.bayesian import PathModelFit

        if self._path is None:
            self._path = PathModelFit(self.panel)
        return self._path

    def build(self, name: str) -> DataFrame:
        from panelspark.plans import bayesian
        from panelspark.plans.estimation import year_fits
        from panelspark.plans.sample import describe_sample

        if name == "tab1-panA":
            return describe_sample(self.sample)
        if name == "ols_bi":
            return self.firm_fits.where(F.col("term") == "earn_surp_dm")
        if name == "tab1-panC":
            return bayesian.compare_estimates(self.hier.effects(), self.firm_fits)
        if name == "tab1-panD":
            return self.hier.summary()
        if name == "fit_wkinfo_bi":
            return self.hier.effects()
        if name == "tab1-panE":
            return self.path_model.summary()
        if name == "fit_wkinfo_time_bt":
            return bayesian.year_path(self.path_model.summary(), year_fits(self.panel), self.path_model.first_year)
        if name == "fit_wkinfo_time_bi":
            return self.path_model.effects()
        if name == "tab1-panB":
            return bayesian.prior_predictive(self.sample)
        if name == "tab2":
            from panelspark.plans.crossval import firm_ols_predictions, panel_with_folds
            from panelspark.session import materialize

            folded = panel_with_folds(self.panel)
            bayes = materialize(bayesian.hierarchical_cv(folded), "cv_bayes")
            return bayesian.model_metrics(bayes, firm_ols_predictions(folded))
        raise KeyError(name)


def run_estimation_report(spark: SparkSession, tables_path: str, out_dir: str,
                          results=tuple(n for n, _ in REPORT_RESULTS)) -> DataFrame:
    """Write the event sample (if missing) and each result (if missing) under ``out_dir``; return one
    row per result with the row count of the written table."""
    from panelspark.plans.sample import SampleTables
    from panelspark.sources.tables import VendorTables

    sample_path = f"{out_dir.rstrip('/')}/event_sample"
    if not is_complete(spark, sample_path):
        built = SampleTables(VendorTables(spark, tables_path)).sample
        if not is_complete(spark, sample_path):
            write_sample(built, sample_path)
    sample = spark.read.parquet(sample_path)
    lazy = _Lazy(spark, sample)
    counts = []
    for name in results:
        target = f"{out_dir.rstrip('/')}/results/{name}"
        if not is_complete(spark, target):
            write_csv(lazy.build(name), target)
        counts.append((name, int(read_csv(spark, target).count())))
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


#: Panel labels of the first results table, in order.
PANELS = (
    ("tab1-panA", "A. Event sample"),
    ("tab1-panB", "B. Returns implied by the priors"),
    ("tab1-panC", "C. Pooled and separate slope estimates"),
    ("tab1-panD", "D. Partially pooled model"),
    ("tab1-panE", "E. Model with a yearly slope path"),
)


def stack_panels(spark: SparkSession, results_dir: str) -> DataFrame:
    """Stack the saved summary tables under their panel labels, drop the yearly path rows, put the
    label, variable and count first, and give the statistics their display names."""
    out = None
    for order, (name, label) in enumerate(PANELS):
        path = f"{results_dir.rstrip('/')}/{name}"
        if not is_complete(spark, path):
            continue
        df = read_csv(spark, path)
        if "var" in df.columns:
            df = df.withColumnRenamed("var", "variable")
        count = F.col("N") if "N" in df.columns else (F.col("n") if "n" in df.columns else F.lit(None))
        part = df.where(~F.col("variable").startswith("b_t[")).select(
            F.lit(order).alias("_panel"), F.monotonically_increasing_id().alias("_row"),
            F.lit(label).alias("panel"), F.col("variable").cast("string").alias("variable"),
            count.cast("long").alias("N"),
            *[F.col(c).cast("double").alias(c) for c in ("mean", "sd", "q5", "q25", "q50", "q75", "q95")],
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise FileNotFoundError(f"no saved summary tables under {results_dir}")
    return out.orderBy("_panel", "_row").select(
        "panel", "variable", "N", F.col("mean").alias("Mean"), F.col("sd").alias("SD"), F.col("q5").alias("Q5"),
        F.col("q25").alias("Q25"), F.col("q50").alias("Median"), F.col("q75").alias("Q75"), F.col("q95").alias("Q95"),
    )


def accuracy_table(spark: SparkSession, results_dir: str) -> DataFrame:
    """The out-of-sample accuracy table with display names."""
    df = read_csv(spark, f"{results_dir.rstrip('/')}/tab2")
    return df.select(F.col("case").alias("Case"), "N", F.col("rsq").alias("OOS-Rsq"), F.col("mae").alias("MAE"),
                     F.col("rmse").alias("RMSE"))


# ------------------------------------------------------------------------------------------------
# Jobs: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def erc_estimation_report(spark: SparkSession, path: str) -> DataFrame:
    """Run (or resume) the estimation stage for a folder of vendor tables."""
    return run_estimation_report(spark, path, report_dir(spark, path))


def results_table_panels(spark: SparkSession, path: str) -> DataFrame:
    """The first results table, from the saved summaries (running the stage first if needed)."""
    out_dir = report_dir(spark, path)
    names = tuple(n for n, _ in REPORT_RESULTS) + ("tab1-panB",)
    run_estimation_report(spark, path, out_dir, names)
    return stack_panels(spark, f"{out_dir}/results")


def publish(spark: SparkSession, tables_path: str, name: str, df: DataFrame) -> DataFrame:
    """Write a job's result as CSV with a header row under the run folder of ``tables_path`` and return
    it. The result is computed once and stored as Parquet, then the CSV is written from that copy; a
    restart of the same code on the same input finds both complete and does not recompute."""
    from panelspark.session import materialize

    target = f"{report_dir(spark, tables_path)}/results/{name}"
    stored = f"{report_dir(spark, tables_path)}/parquet/{name}"
    if not is_complete(spark, stored):
        df.write.mode("overwrite").parquet(stored)
    out = spark.read.parquet(stored)
    if not is_complete(spark, target):
        write_csv(out, target)
    return out


def resumable_folds(spark: SparkSession, tables_path: str, name: str, folds, build) -> DataFrame:
    """Per-fold results written as CSV with a header row (and Parquet for reading back), one folder per
    fold; folds already written are skipped when the job is restarted. ``build(f)`` returns fold f."""
    base = f"{report_dir(spark, tables_path)}"
    for f in folds:
        stored = f"{base}/parquet/{name}/fold={f}"
        if not is_complete(spark, stored):
            build(f).drop("fold").write.mode("overwrite").parquet(stored)
        target = f"{base}/results/{name}/fold={f}"
        if not is_complete(spark, target):
            write_csv(spark.read.parquet(stored), target)
    return spark.read.option("basePath", f"{base}/parquet/{name}").parquet(
        *[f"{base}/parquet/{name}/fold={f}" for f in folds])


def resumable_fold_batch(spark: SparkSession, tables_path: str, name: str, folds, build_many) -> DataFrame:
    """Like :func:`resumable_folds`, but the folds still missing are built together:
    ``build_many(missing)`` returns their rows with a ``fold`` column, and each fold is then written
    to its own folder. A restart builds only the folds whose folders are not complete."""
    base = f"{report_dir(spark, tables_path)}"
    folds = list(folds)
    missing = [f for f in folds if not is_complete(spark, f"{base}/parquet/{name}/fold={f}")]
    if missing:
        from panelspark.session import materialize

        built = materialize(build_many(missing), f"{name}-folds")
        for f in missing:
            built.where(F.col("fold") == f).drop("fold").write.mode("overwrite").parquet(f"{base}/parquet/{name}/fold={f}")
    for f in folds:
        target = f"{base}/results/{name}/fold={f}"
        if not is_complete(spark, target):
            write_csv(spark.read.parquet(f"{base}/parquet/{name}/fold={f}"), target)
    return spark.read.option("basePath", f"{base}/parquet/{name}").parquet(
        *[f"{base}/parquet/{name}/fold={f}" for f in folds])
