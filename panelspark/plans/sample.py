"""The earnings-announcement event sample and the estimation panel built on it.

``build_event_sample`` is one lazy plan from the ten vendor tables to the trimmed sample with firm
ids: links, daily panel, consensus, surprises, window returns, alignment, trimming and numbering.
Global statistics (trim bounds, means, the first year) enter as scalar subqueries, and exact
quantiles and ids come from range-partitioned positions, so no step funnels rows into one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.calendar import next_business_day
from panelspark.operators.ranking import (
    count_at_or_below, dense_ids, exact_quantiles, grouped_exact_quantiles, with_scalar_row,
)
from panelspark.plans.forecasts import EVENT_CTES, EventTables, reported_actuals
from panelspark.plans.links import LINK_CTES
from panelspark.plans.returns import DAILY_CTES
from panelspark.plans.sqltext import next_business_day_sql, with_ctes
from panelspark.session import materialize
from panelspark.sources.tables import VendorTables

SURPRISE_COLUMNS = [
    "ticker", "permno", "fpend_date", "ea_date", "actual_eps", "median_fcast_eps", "num_forecasts",
    "two_days_bef_ea", "price", "earn_surp",
]
ALIGNED_COLUMNS = SURPRISE_COLUMNS + ["ea_match_date", "AbEvRet"]
SAMPLE_COLUMNS = [
    "ticker", "permno", "fpend_date", "ea_date", "actual_eps", "median_fcast_eps", "num_forecasts",
    "two_days_bef_ea", "Price", "earn_surp", "ea_match_date", "AbEvRet", "firm_id",
]
TRIM_LOW, TRIM_HIGH = 0.01, 0.99


def align_events(surprises: DataFrame, windows: DataFrame) -> DataFrame:
    """Roll weekend announcements to Monday and attach the window return keyed to that day.

    Holidays are not skipped, so an announcement whose window row is missing drops.
    """
    ev = surprises.withColumn("ea_match_date", next_business_day(F.col("ea_date")))
    w = windows.select(F.col("permno").alias("_wp"), F.col("ea_match_date").alias("_wd"), F.col("ab_ret").alias("AbEvRet"))
    joined = ev.join(w, (ev["permno"] == w["_wp"]) & (ev["ea_match_date"] == w["_wd"]))
    return joined.select(*ALIGNED_COLUMNS)


def trim_tails(aligned: DataFrame, cols: tuple[str, ...] = ("earn_surp", "AbEvRet"),
               lo: float = TRIM_LOW, hi: float = TRIM_HIGH) -> DataFrame:
    """Drop rows outside the inclusive ``[lo, hi]`` quantile bounds of any column.

    All bounds come from the same pre-trim rows (those with every column present); rows are
    dropped, never clipped. The columns are stacked and sorted once, and the few bounds become constants of the
    filter, so later steps that read the trimmed rows do not derive them again.
    """
    base = aligned.where(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    stacked = base.select(F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols))).alias("r")).select("r.*")
    bounds = grouped_exact_quantiles(stacked, ["name"], "value", [lo, hi], ["low", "high"]).collect()  # one row a column
    for r in bounds:
        base = base.where(F.col(r["name"]).between(r["low"], r["high"]))
    return base


def number_firms(trimmed: DataFrame) -> DataFrame:
    """Add ``firm_id`` = position of the ticker among the sample's distinct tickers (binary order)."""
    out = dense_ids(trimmed.withColumnRenamed("price", "Price"), "ticker", "firm_id")
    return out.select(*SAMPLE_COLUMNS)


def event_sample(tables: VendorTables) -> DataFrame:
    """The trimmed event sample with firm ids, from the vendor tables."""
    ev = EventTables(tables)
    aligned = align_events(ev.surprises, ev.daily.windows)
    return number_firms(trim_tails(aligned))


def add_estimation_columns(sample: DataFrame) -> DataFrame:
    """Demeaned return and surprise (means over all rows), announcement year and a year index
    ``EAYear - min(EAYear) + 1`` (a year without events keeps its number)."""
    stats = sample.agg(
        F.avg("AbEvRet").alias("_m_ret"), F.avg("earn_surp").alias("_m_surp"),
        F.min(F.year("ea_date")).alias("_y0"),
    )
    out = with_scalar_row(sample, stats)
    return out.select(
        *sample.columns,
        (F.col("AbEvRet") - F.col("_m_ret")).alias("ret_dm"),
        (F.col("earn_surp") - F.col("_m_surp")).alias("earn_surp_dm"),
        F.year("ea_date").cast("int").alias("EAYear"),
        (F.year("ea_date") - F.col("_y0") + 1).cast("int").alias("year_id"),
    )


def describe_columns(df: DataFrame, cols: dict[str, str], probs=(0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Descriptive rows ``var, mean, sd, q5 .. q95`` for each labelled column (exact quantiles)."""
    names = [f"q{int(round(p * 100))}" for p in probs]
    out = None
    for label, col in cols.items():
        mom = df.agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd"))
        q = exact_quantiles(df, col, probs, names).drop("n")
        row = with_scalar_row(mom, q).select(F.lit(label).alias("var"), "mean", "sd", *names)
        out = row if out is None else out.unionByName(row)
    return out


def describe_sample(sample: DataFrame) -> DataFrame:
    """Abnormal return ('Ret') and scaled surprise ('X'): moments, quantiles, events and firms."""
    desc = describe_columns(sample, {"Ret": "AbEvRet", "X": "earn_surp"})
    counts = sample.agg(F.count(F.lit(1)).alias("N"), F.max("firm_id").cast("long").alias("Firms"))
    return with_scalar_row(desc, counts)


def series_length_counts(sample: DataFrame) -> DataFrame:
    """Number of firms with each number of events."""
    per = sample.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_EAs"))
    return per.groupBy("n_EAs").agg(F.count(F.lit(1)).alias("firms"))


def yearly_counts(panel: DataFrame) -> DataFrame:
    """Events, firms and mean surprise, return and analyst count per announcement year."""
    return panel.groupBy("EAYear", "year_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("ticker").alias("firms"),
        F.avg("earn_surp").alias("mean_surp"), F.avg("AbEvRet").alias("mean_ret"),
        F.avg("num_forecasts").alias("mean_analysts"),
    )


#: Probabilities reported by the approximate quantile summary.
APPROX_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approximate_quantiles(aligned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of surprise and abnormal return (Greenwald-Khanna sketches merged
    across partitions, rank error at most ``n / accuracy``), with the exact row count."""
    base = aligned.where(F.col("AbEvRet").isNotNull() & F.col("earn_surp").isNotNull())
    probs = F.array(*[F.lit(p) for p in APPROX_PROBS])
    agg = base.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("earn_surp", probs, accuracy).alias("_s"),
        F.percentile_approx("AbEvRet", probs, accuracy).alias("_r"),
    )
    rows = []
    for i, p in enumerate(APPROX_PROBS):
        rows.append(F.struct(F.lit("earn_surp").alias("var"), F.lit(p).alias("p"), F.col("_s")[i].alias("value")))
        rows.append(F.struct(F.lit("AbEvRet").alias("var"), F.lit(p).alias("p"), F.col("_r")[i].alias("value")))
    return agg.select(F.explode(F.array(*rows)).alias("r"), "n").select("r.var", "r.p", "r.value", "n")


def with_deciles(panel: DataFrame) -> DataFrame:
    """Add the row's surprise ``decile``: ``ceil(10 c / n)`` with ``c`` the rows at or below its surprise,
    so tied surprises share a decile."""
    n = panel.select(F.count(F.lit(1))).scalar()
    with_c = count_at_or_below(panel, "earn_surp", "_c")
    return with_c.withColumn("decile", F.ceil(F.lit(10.0) * F.col("_c") / n).cast("int")).drop("_c")


def surprise_deciles(panel: DataFrame) -> DataFrame:
    """Events, mean surprise, mean and sd of abnormal return per surprise decile."""
    return with_deciles(panel).groupBy("decile").agg(
        F.count(F.lit(1)).alias("events"), F.avg("earn_surp").alias("mean_surp"),
        F.avg("AbEvRet").alias("mean_ret"), F.stddev_samp("AbEvRet").alias("sd_ret"),
    )


#: Stages an earnings event passes on its way into the sample, in order.
STAGES = ("reported", "linked", "followed", "priced", "returns", "trimmed")


def selection_counts(stages: list[DataFrame]) -> DataFrame:
    """Events and tickers left after each stage; ``stages`` hold (ticker, fpend_date) rows in the order of ``STAGES``.

    An event carries a set of bits, one for each stage that has it, and a ticker those of its events, so two
    small aggregates count all stages at once. A stage that keeps nothing has its row too.
    """
    reached = None
    for k, rows in enumerate(stages):
        rows = rows.select("ticker", "fpend_date", F.lit(1 << k).alias("bits"))
        reached = rows if reached is None else reached.unionByName(rows)
    events = reached.groupBy("ticker", "fpend_date").agg(F.bit_or("bits").alias("bits"))

    def having(k: int):
        return F.col("bits").bitwiseAND(F.lit(1 << k)) > 0

    tickers = events.groupBy("ticker").agg(
        F.bit_or("bits").alias("bits"), *(F.count_if(having(k)).alias(f"_e{k}") for k in range(len(stages))))
    totals = tickers.agg(*(F.coalesce(F.sum(f"_e{k}"), F.lit(0)).alias(f"_e{k}") for k in range(len(stages))),
                         *(F.count_if(having(k)).alias(f"_t{k}") for k in range(len(stages))))
    rows = F.array(*(F.struct(
        F.lit(k + 1).alias("step"), F.lit(name).alias("stage"), F.col(f"_e{k}").alias("events"), F.col(f"_t{k}").alias("tickers"),
        (F.col(f"_e{k - 1}") - F.col(f"_e{k}") if k else F.lit(None).cast("long")).alias("dropped")) for k, name in enumerate(STAGES)))
    return totals.select(F.explode(rows).alias("r")).select("r.*")


class SampleTables:
    """Event-sample stages over one set of vendor tables.

    The aligned (pre-trim) events are read several times by the trim, and the sample by every
    estimation step; both are small next to the daily panel, so they are written once. For tables
    read from a folder they are written to the folder's run folder (keyed by the input files and this
    code) and later jobs on the same input read them instead of rebuilding them, as the estimation
    stage reads the written sample.
    """

    def __init__(self, tables: VendorTables):
        from panelspark.plans.report import is_complete, report_dir, write_sample

        self.tables = tables
        spark = tables.spark
        run = report_dir(spark, tables.path) if tables.path and not tables.frames else None
        aligned_path = f"{run}/aligned_events" if run else None
        sample_path = f"{run}/event_sample" if run else None
        if run and is_complete(spark, aligned_path):
            self.aligned = spark.read.parquet(aligned_path)
        else:
            aligned = align_events(self.events.surprises, self.events.daily.windows)
            if run:
                aligned.write.mode("overwrite").parquet(aligned_path)
                self.aligned = spark.read.parquet(aligned_path)
            else:
                self.aligned = materialize(aligned, "aligned_events")
        if run and is_complete(spark, sample_path):
            self.sample = spark.read.parquet(sample_path)
        elif run:
            write_sample(number_firms(self.trimmed), sample_path)
            self.sample = spark.read.parquet(sample_path)
        else:
            self.sample = materialize(number_firms(self.trimmed), "event_sample")

    @cached_property
    def events(self) -> EventTables:
        return EventTables(self.tables)

    @cached_property
    def trimmed(self) -> DataFrame:
        return trim_tails(self.aligned)

    @property
    def panel(self) -> DataFrame:
        return add_estimation_columns(self.sample)


def estimation_panel_from(sample: DataFrame) -> DataFrame:
    return add_estimation_columns(sample)


# ------------------------------------------------------------------------------------------------
# Jobs: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def aligned_event_returns(spark: SparkSession, path: str) -> DataFrame:
    """Surprise events with the abnormal return around the (weekday-rolled) announcement."""
    return SampleTables(VendorTables(spark, path)).aligned


def trim_event_tails(spark: SparkSession, path: str) -> DataFrame:
    """Events inside the 1st-99th percentile bounds of both variables."""
    return SampleTables(VendorTables(spark, path)).trimmed


def build_event_sample(spark: SparkSession, path: str) -> DataFrame:
    """The event sample, written as gzip Parquet under the run folder of ``path``."""
    return SampleTables(VendorTables(spark, path)).sample


def estimation_panel(spark: SparkSession, path: str) -> DataFrame:
    """The sample with demeaned variables, year and year index."""
    return SampleTables(VendorTables(spark, path)).panel


def describe_event_sample(spark: SparkSession, path: str) -> DataFrame:
    """Moments and quantiles of return and surprise, events and firms."""
    from panelspark.plans.report import publish

    return publish(spark, path, "describe_event_sample", describe_sample(SampleTables(VendorTables(spark, path)).sample))


def firm_series_length_counts(spark: SparkSession, path: str) -> DataFrame:
    """Firms per number of events."""
    return series_length_counts(SampleTables(VendorTables(spark, path)).sample)


def events_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Events, firms and mean surprise and return per year."""
    return yearly_counts(SampleTables(VendorTables(spark, path)).panel)


def approx_event_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate quantiles with a stated rank error, for very large samples."""
    return approximate_quantiles(SampleTables(VendorTables(spark, path)).aligned)


def surprise_decile_returns(spark: SparkSession, path: str) -> DataFrame:
    """Mean abnormal return per surprise decile."""
    return surprise_deciles(SampleTables(VendorTables(spark, path)).panel)


def sample_selection_table(spark: SparkSession, path: str) -> DataFrame:
    """Earnings events that each step of building the sample keeps and loses."""
    t = SampleTables(VendorTables(spark, path))
    return selection_counts([
        reported_actuals(t.tables.actuals).where("value is not null").withColumnRenamed("pends", "fpend_date"),
        t.events.actuals_sec, t.events.consensus, t.events.surprises, t.aligned.where("AbEvRet is not null"), t.sample,
    ])


# ------------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB)
# ------------------------------------------------------------------------------------------------

#: Alignment, trimming, firm ids and estimation columns as SQL CTEs.
SAMPLE_CTES = f"""
aligned AS (
  SELECT s.*, w.ea_match_date, w.ab_ret AS AbEvRet
  FROM (SELECT *, {next_business_day_sql('ea_date')} AS match_day FROM surprises) s
  JOIN windows w ON s.permno = w.permno AND s.match_day = w.ea_match_date),
pretrim AS (SELECT * FROM aligned WHERE AbEvRet IS NOT NULL AND earn_surp IS NOT NULL),
trim_bounds AS (
  SELECT quantile_cont(earn_surp, 0.01) AS s_lo, quantile_cont(earn_surp, 0.99) AS s_hi,
         quantile_cont(AbEvRet, 0.01) AS r_lo, quantile_cont(AbEvRet, 0.99) AS r_hi FROM pretrim),
trimmed AS (
  SELECT p.* FROM pretrim p, trim_bounds b
  WHERE p.earn_surp BETWEEN b.s_lo AND b.s_hi AND p.AbEvRet BETWEEN b.r_lo AND b.r_hi),
event_sample AS (
  SELECT ticker, permno, fpend_date, ea_date, actual_eps, median_fcast_eps, num_forecasts, two_days_bef_ea,
         price AS Price, earn_surp, ea_match_date, AbEvRet, CAST(dense_rank() OVER (ORDER BY ticker) AS INTEGER) AS firm_id
  FROM trimmed),
est_panel AS (
  SELECT *, AbEvRet - avg(AbEvRet) OVER () AS ret_dm, earn_surp - avg(earn_surp) OVER () AS earn_surp_dm,
         CAST(year(ea_date) AS INTEGER) AS EAYear, CAST(year(ea_date) - min(year(ea_date)) OVER () + 1 AS INTEGER) AS year_id
  FROM event_sample)
"""
_ALL = [LINK_CTES, DAILY_CTES, EVENT_CTES, SAMPLE_CTES]
_ALIGNED_COLS = ("ticker, permno, fpend_date, ea_date, actual_eps, median_fcast_eps, num_forecasts, two_days_bef_ea, "
                 "price, earn_surp, ea_match_date, AbEvRet")

ALIGNED_EVENT_RETURNS_SQL = with_ctes(_ALL, f"SELECT {_ALIGNED_COLS} FROM aligned")
TRIM_EVENT_TAILS_SQL = with_ctes(_ALL, f"SELECT {_ALIGNED_COLS} FROM trimmed")
BUILD_EVENT_SAMPLE_SQL = with_ctes(_ALL, "SELECT * FROM event_sample")
ESTIMATION_PANEL_SQL = with_ctes(_ALL, "SELECT * FROM est_panel")
DESCRIBE_EVENT_SAMPLE_SQL = with_ctes(_ALL, """
SELECT 'Ret' AS var, avg(AbEvRet) AS mean, stddev_samp(AbEvRet) AS sd, quantile_cont(AbEvRet, 0.05) AS q5,
       quantile_cont(AbEvRet, 0.25) AS q25, quantile_cont(AbEvRet, 0.5) AS q50, quantile_cont(AbEvRet, 0.75) AS q75,
       quantile_cont(AbEvRet, 0.95) AS q95, count(*) AS N, CAST(max(firm_id) AS BIGINT) AS Firms FROM event_sample
UNION ALL
SELECT 'X', avg(earn_surp), stddev_samp(earn_surp), quantile_cont(earn_surp, 0.05), quantile_cont(earn_surp, 0.25),
       quantile_cont(earn_surp, 0.5), quantile_cont(earn_surp, 0.75), quantile_cont(earn_surp, 0.95), count(*),
       CAST(max(firm_id) AS BIGINT) FROM event_sample""")
FIRM_SERIES_LENGTH_COUNTS_SQL = with_ctes(_ALL, """
SELECT n_EAs, count(*) AS firms FROM (SELECT ticker, count(*) AS n_EAs FROM event_sample GROUP BY ticker) GROUP BY n_EAs""")
EVENTS_BY_YEAR_SQL = with_ctes(_ALL, """
SELECT EAYear, year_id, count(*) AS events, count(DISTINCT ticker) AS firms, avg(earn_surp) AS mean_surp,
       avg(AbEvRet) AS mean_ret, avg(num_forecasts) AS mean_analysts FROM est_panel GROUP BY EAYear, year_id""")
SURPRISE_DECILE_RETURNS_SQL = with_ctes(_ALL, """
SELECT decile, count(*) AS events, avg(earn_surp) AS mean_surp, avg(AbEvRet) AS mean_ret, stddev_samp(AbEvRet) AS sd_ret
FROM (SELECT *, CAST(ceil(10.0 * count(*) OVER (ORDER BY earn_surp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                          / count(*) OVER ()) AS INTEGER) AS decile FROM est_panel)
GROUP BY decile""")

SAMPLE_SELECTION_TABLE_SQL = with_ctes([*_ALL, """
stages AS (
  SELECT 1 AS step, 'reported' AS stage, ticker, pends AS fpend_date FROM actuals
  WHERE measure = 'EPS' AND pdicity = 'QTR' AND curr_act = 'USD' AND value IS NOT NULL AND pends BETWEEN DATE '1990-01-01' AND DATE '2020-12-31'
  UNION ALL SELECT 2, 'linked', ticker, fpend_date FROM actuals_sec
  UNION ALL SELECT 3, 'followed', ticker, fpend_date FROM consensus_events
  UNION ALL SELECT 4, 'priced', ticker, fpend_date FROM surprises
  UNION ALL SELECT 5, 'returns', ticker, fpend_date FROM aligned WHERE AbEvRet IS NOT NULL
  UNION ALL SELECT 6, 'trimmed', ticker, fpend_date FROM event_sample),
counts AS (SELECT step, stage, count(DISTINCT (ticker, fpend_date)) AS events, count(DISTINCT ticker) AS tickers FROM stages GROUP BY step, stage)"""],
    "SELECT step, stage, events, tickers, lag(events) OVER (ORDER BY step) - events AS dropped FROM counts")
