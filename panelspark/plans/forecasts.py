"""Actuals, report dates, analyst forecasts, consensus and earnings surprises.

The forecast table is the largest analyst input and is skewed (one ticker can hold a large share
of all rows). The "latest forecast per analyst" step is an aggregate (``max`` of a struct ordered by
date then time), which combines partially on the map side, so a hot ticker is reduced before it
is shuffled. Group sizes after that are analysts per quarter, small by nature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import add_business_days
from panelspark.operators.ranking import grouped_exact_quantiles
from panelspark.plans.links import LINK_CTES, LinkTables
from panelspark.plans.sqltext import add_business_days_sql, with_ctes
from panelspark.plans.returns import DAILY_CTES, SAMPLE_END, SAMPLE_START, DailyTables
from panelspark.sources.tables import VendorTables

#: Forecast period indicator of one-quarter-ahead forecasts.
NEXT_QUARTER = "6"
MIN_ANALYSTS = 3
MAX_FORECAST_AGE_DAYS = 180
MAX_REPORT_DELAY_DAYS = 180


def _in_window(col: str, start: str = SAMPLE_START, end: str = SAMPLE_END):
    return F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def span_match(date_col: str):
    """The date lies in the link span (with a known start), the link span overlaps the security
    span, and the date lies in both vendors' spans. Comparisons with NULL are false."""
    d = F.col(date_col)
    return (
        (F.col("linkdt").isNull() | ((F.col("linkdt") <= d) & (d <= F.col("linkenddt"))))
        & ~(F.col("linkenddt") < F.col("fdate_c"))
        & ~(F.col("ldate_c") < F.col("linkdt"))
        & (F.col("fdate_c") <= d) & (d <= F.col("ldate_c"))
        & (F.col("fdate_i") <= d) & (d <= F.col("ldate_i"))
    )


def match_report_dates(fundamentals: DataFrame, chained: DataFrame) -> DataFrame:
    """Report date and book equity per linked ticker and fiscal quarter.

    Industrial, standard-format, domestic, consolidated quarters in the sample window, matched to
    links valid at the quarter end. Where a (gvkey, quarter) maps to several links, only primary
    (``liid = '01'``) links are kept, and quarters still ambiguous are dropped.
    """
    fq = fundamentals.where(
        (F.col("indfmt") == "INDL") & (F.col("datafmt") == "STD") & (F.col("popsrc") == "D")
        & (F.col("consol") == "C") & _in_window("datadate")
    ).select("gvkey", "conm", "rdq", "datadate", "ceqq").distinct()
    matched = fq.join(chained, "gvkey").where(span_match("datadate"))
    # A firm quarter's rows are its few candidate links, so per-quarter windows stay small.
    quarter = Window.partitionBy("gvkey", "datadate")
    primary = matched.withColumn("_n", F.count(F.lit(1)).over(quarter)).where(
        (F.col("_n") == 1) | (F.col("liid") == "01")
    )
    unique = primary.withColumn("_n2", F.count(F.lit(1)).over(quarter)).where(F.col("_n2") == 1)
    return unique.select("ticker", F.col("datadate").alias("pends"), "rdq", "ceqq").distinct()


def reported_actuals(actuals: DataFrame) -> DataFrame:
    """Quarterly US-dollar EPS actuals of the sample window."""
    return actuals.where(
        (F.col("measure") == "EPS") & (F.col("pdicity") == "QTR") & (F.col("curr_act") == "USD") & _in_window("pends"))


def dated_actuals(actuals: DataFrame, link_tickers: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Quarterly US-dollar EPS actuals of linked tickers, dated by the report date when known, else
    by the analyst vendor's announcement date; actuals without a value are dropped."""
    act = reported_actuals(actuals).join(link_tickers, "ticker", "left_semi")
    joined = act.join(report_dates, ["ticker", "pends"], "left")
    return joined.where(F.col("value").isNotNull()).select(
        "ticker", "cname", F.col("pends").alias("fpend_date"),
        F.coalesce(F.col("rdq"), F.col("anndats")).alias("ea_date"),
        F.col("value").alias("actual_eps"), "ceqq",
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: NULL (or NaN) cells and total rows, from a single aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        miss = F.col(c).isNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count(F.when(miss, 1)).alias(f"_n_{c}"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"_n_{c}").alias("nulls")) for c in columns]
    return wide.select(F.explode(F.array(*pairs)).alias("r"), "_rows").select(
        "r.column", "r.nulls", F.col("_rows").alias("rows")
    )


def attach_security(dated: DataFrame, spans: DataFrame) -> DataFrame:
    """Map each actual to the security valid at its period end under all three spans."""
    joined = dated.select("ticker", "fpend_date", "ea_date", "actual_eps").join(spans, "ticker")
    return joined.where(span_match("fpend_date")).select(
        "ticker", "permno", "fpend_date", "ea_date", "actual_eps"
    ).distinct()


def next_quarter_forecasts(forecasts: DataFrame) -> DataFrame:
    """One-quarter-ahead US EPS forecasts in dollars, issued before the end of a period of the sample window."""
    return forecasts.where(
        (F.col("fpi") == NEXT_QUARTER) & (F.col("measure") == "EPS") & (F.col("usfirm") == 1)
        & (F.col("report_curr") == "USD") & (F.col("anndats") < F.col("fpedats")) & _in_window("fpedats")
    )


def latest_forecasts(forecasts: DataFrame, link_tickers: DataFrame, min_count: int = MIN_ANALYSTS) -> DataFrame:
    """Each analyst's last one-quarter-ahead US EPS forecast per ticker and quarter.

    Forecasts must predate the period end. The last is the latest by date, then by time of day;
    quarters need at least ``min_count`` analysts.
    """
    # Reduced to one row per analyst and quarter before anything is dealt by ticker alone.
    last = next_quarter_forecasts(forecasts).groupBy("ticker", "fpedats", "estimator").agg(
        F.max(F.struct("anndats", "anntims", "value", "pdf")).alias("_last")
    ).join(link_tickers, "ticker", "left_semi")
    # After the reduction a (ticker, quarter) holds one row per analyst: a small window.
    counted = last.withColumn("num_forecasts", F.count(F.lit(1)).over(Window.partitionBy("ticker", "fpedats")))
    kept = counted.where(F.col("num_forecasts") >= min_count)
    return kept.select(
        "ticker", F.col("fpedats").alias("fpend_date"), F.col("estimator").alias("analyst"),
        F.col("_last.anndats").alias("forecast_date"), F.col("_last.value").alias("forecast"),
        F.col("_last.pdf").alias("pdf"), "num_forecasts",
    )


def drop_stale(
    actuals_sec: DataFrame, latest: DataFrame, max_age: int = MAX_FORECAST_AGE_DAYS,
    max_delay: int = MAX_REPORT_DELAY_DAYS, min_count: int = MIN_ANALYSTS,
) -> DataFrame:
    """Pair actuals with the latest forecasts; keep forecasts younger than ``max_age`` days at the
    announcement and announcements within ``max_delay`` days of the period end; recount analysts per
    (ticker, quarter) across securities and keep events with at least ``min_count``."""
    pairs = actuals_sec.join(latest.drop("num_forecasts", "pdf"), ["ticker", "fpend_date"]).where(
        (F.datediff(F.col("ea_date"), F.col("forecast_date")) < max_age)
        & (F.datediff(F.col("ea_date"), F.col("fpend_date")) < max_delay)
    )
    counted = pairs.withColumn("num_forecasts", F.count(F.lit(1)).over(Window.partitionBy("ticker", "fpend_date")))
    kept = counted.where(F.col("num_forecasts") >= min_count)
    return kept.select(
        "ticker", "permno", "fpend_date", "ea_date", "actual_eps", "analyst", "forecast_date", "forecast", "num_forecasts"
    )


def split_adjust(fresh: DataFrame, panel: DataFrame) -> DataFrame:
    """Restate forecasts on the share basis of the announcement date: multiply by
    ``cfacshr(event date) / cfacshr(forecast date)``, unchanged when either factor is missing."""
    factors = panel.select("permno", "date", "cfacshr").distinct()
    ea = factors.select(F.col("permno").alias("_p1"), F.col("date").alias("_d1"), F.col("cfacshr").alias("ea_cfacshr"))
    fc = factors.select(F.col("permno").alias("_p2"), F.col("date").alias("_d2"), F.col("cfacshr").alias("fcst_cfacshr"))
    out = fresh.join(ea, (fresh["permno"] == ea["_p1"]) & (fresh["ea_date"] == ea["_d1"]), "left")
    out = out.join(fc, (out["permno"] == fc["_p2"]) & (out["forecast_date"] == fc["_d2"]), "left")
    adj = F.try_divide(F.col("ea_cfacshr"), F.col("fcst_cfacshr"))
    return out.select(
        "ticker", "permno", "fpend_date", "ea_date", "actual_eps", "analyst", "forecast_date", "forecast",
        adj.alias("adj_factor"),
        F.when(adj.isNull(), F.col("forecast")).otherwise(F.col("forecast") * adj).alias("forecast_adj"),
    )


EVENT_KEY = ["ticker", "permno", "fpend_date", "ea_date", "actual_eps"]


def consensus(fresh: DataFrame, value: str = "forecast") -> DataFrame:
    """Median forecast and analyst count per event; the median is NULL when any forecast is NULL.

    An event's group is its analysts, so the exact median runs within small groups.
    """
    return fresh.groupBy(*EVENT_KEY).agg(
        F.when(F.count(F.col(value)) == F.count(F.lit(1)), F.median(F.col(value))).alias("median_fcast_eps"),
        F.count(F.lit(1)).alias("num_forecasts"),
    )


def scaled_surprises(cons: DataFrame, panel: DataFrame, lag: int = 2) -> DataFrame:
    """Forecast error scaled by the share price ``lag`` business days before the announcement.

    Events without a panel row on that day (also a holiday) drop, and so do NULL surprises
    (including a zero price)."""
    prices = panel.select(F.col("permno").alias("_pp"), F.col("date").alias("_pd"), "price").distinct()
    ev = cons.withColumn("two_days_bef_ea", add_business_days(F.col("ea_date"), -lag))
    joined = ev.join(prices, (ev["permno"] == prices["_pp"]) & (ev["two_days_bef_ea"] == prices["_pd"]))
    surp = F.try_divide(F.col("actual_eps") - F.col("median_fcast_eps"), F.col("price"))
    return joined.withColumn("earn_surp", surp).where(F.col("earn_surp").isNotNull()).select(
        *EVENT_KEY, "median_fcast_eps", "num_forecasts", "two_days_bef_ea", "price", "earn_surp"
    )


class EventTables:
    """Actuals, forecasts, consensus and surprises over one set of vendor tables (lazy)."""

    def __init__(self, tables: VendorTables, links: LinkTables | None = None, daily: DailyTables | None = None):
        self.tables = tables
        self.links = links or LinkTables(tables)
        self._daily = daily
        tickers = self.links.link_tickers()
        self.report_dates = match_report_dates(tables.fundamentals, self.links.chained)
        self.actuals = dated_actuals(tables.actuals, tickers, self.report_dates)
        self.actuals_sec = attach_security(self.actuals, self.links.security_spans())
        self.latest = latest_forecasts(tables.forecasts, tickers)
        self.fresh = drop_stale(self.actuals_sec, self.latest)
        self.consensus = consensus(self.fresh)

    @property
    def daily(self) -> DailyTables:
        if self._daily is None:
            self._daily = DailyTables(self.tables)
        return self._daily

    @property
    def surprises(self) -> DataFrame:
        return scaled_surprises(self.consensus, self.daily.panel)


def revision_path(forecasts: DataFrame, link_tickers: DataFrame, max_age: int = MAX_FORECAST_AGE_DAYS) -> DataFrame:
    """The consensus of each ticker and quarter on every date on which a forecast was issued.

    A forecast stands from its date until the analyst's next one, or until it is ``max_age`` days old. Standing spans
    meet the dates of their own ticker and quarter only, so each date gathers its analysts and nothing else.
    """
    quarter = ["ticker", "fpedats"]
    daily = next_quarter_forecasts(forecasts).where("value is not null").groupBy(*quarter, "estimator", "anndats").agg(
        F.max(F.struct("anntims", "value")).alias("_last")).join(link_tickers, "ticker", "left_semi")
    following = F.lead("anndats").over(Window.partitionBy(*quarter, "estimator").orderBy("anndats"))
    standing = daily.select(*quarter, F.col("anndats").alias("_from"), F.col("_last.value").alias("value"),
                            F.least(following, F.date_add("anndats", max_age)).alias("_to"))
    dates = daily.select(*quarter, F.col("anndats").alias("date")).distinct()
    path = dates.join(standing, quarter).where((F.col("_from") <= F.col("date")) & (F.col("date") < F.col("_to"))).groupBy(*quarter, "date").agg(
        F.count(F.lit(1)).alias("analysts"), F.median("value").alias("median_fcast_eps"), F.min("value").alias("low"), F.max("value").alias("high"))
    before = F.lag("median_fcast_eps").over(Window.partitionBy(*quarter).orderBy("date"))
    return path.select("ticker", F.col("fpedats").alias("fpend_date"), "date", "analysts", "median_fcast_eps", "low", "high",
                       F.round(F.col("median_fcast_eps") - before, 9).alias("revision"))


def coverage_by_year(forecasts: DataFrame) -> DataFrame:
    """Per calendar year of the period end: tickers, analysts, distinct forecasts, ticker-quarters and
    the median number of analysts per ticker-quarter (one-quarter-ahead EPS)."""
    f = forecasts.where((F.col("fpi") == NEXT_QUARTER) & (F.col("measure") == "EPS")).distinct()
    f = f.withColumn("year", F.year("fpedats"))
    per_year = f.groupBy("year").agg(
        F.countDistinct("ticker").alias("tickers"),
        F.countDistinct("estimator").alias("analysts"),
        F.count(F.lit(1)).alias("forecasts"),
    )
    tq = f.groupBy("year", "ticker", "fpedats").agg(F.countDistinct("estimator").alias("_k"))
    med = grouped_exact_quantiles(tq, ["year"], "_k", [0.5], ["median_analysts"]).withColumnRenamed("n", "ticker_quarters")
    return per_year.join(med, "year").select(
        F.col("year").cast("int").alias("year"), "tickers", "analysts", "forecasts", "ticker_quarters",
        F.col("median_analysts").cast("double").alias("median_analysts"),
    )


def analyst_accuracy(fresh: DataFrame) -> DataFrame:
    """Per analyst: events, tickers, mean and mean absolute forecast error, and a competition rank
    of the mean absolute error (1 = most accurate)."""
    from panelspark.operators.ranking import global_positions
    from panelspark.session import materialize

    e = fresh.where(F.col("forecast").isNotNull()).withColumn("_e", F.col("forecast") - F.col("actual_eps"))
    per = e.groupBy("analyst").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("ticker").alias("tickers"),
        F.avg("_e").alias("mean_error"), F.avg(F.abs("_e")).alias("mean_abs_error"),
    )
    # Written once, so the value joined back is the value ranked (a recomputed floating average could
    # differ in its last bits). Competition rank = lowest position in the tie.
    per = materialize(per, "analyst_errors")
    # Means that are equal in exact arithmetic can differ in their last bits with the summation
    # order, so the rank compares them rounded to 12 decimals.
    pos = global_positions(per.select(F.round("mean_abs_error", 12).alias("_m")), ["_m"])
    lowest = pos.groupBy("_m").agg(F.min("_pos").cast("int").alias("accuracy_rank"))
    return per.join(lowest, F.round(per["mean_abs_error"], 12).eqNullSafe(lowest["_m"]), "left").select(
        "analyst", "events", "tickers", "mean_error", "mean_abs_error", "accuracy_rank"
    )


def surprise_moments(surprises: DataFrame) -> DataFrame:
    """Count, missing count, min, quartiles, median, mean and max of the unscaled forecast error."""
    from panelspark.operators.ranking import exact_quantiles, with_scalar_row

    d = surprises.select((F.col("actual_eps") - F.col("median_fcast_eps")).alias("d"))
    basic = d.agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("d").isNull(), 1)).alias("n_missing"),
        F.min("d").alias("min"), F.avg("d").alias("mean"), F.max("d").alias("max"),
    )
    q = exact_quantiles(d, "d", [0.25, 0.5, 0.75], ["q25", "median", "q75"]).drop("n")
    return with_scalar_row(basic, q).select("n", "n_missing", "min", "q25", "median", "mean", "q75", "max")


# ------------------------------------------------------------------------------------------------
# Jobs: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def quarter_report_dates(spark: SparkSession, path: str) -> DataFrame:
    """Report date and book equity per linked ticker-quarter."""
    t = VendorTables(spark, path)
    return match_report_dates(t.fundamentals, LinkTables(t).chained)


def quarterly_actuals(spark: SparkSession, path: str) -> DataFrame:
    """Quarterly US-dollar EPS actuals with their event dates."""
    return EventTables(VendorTables(spark, path)).actuals


def actuals_null_counts(spark: SparkSession, path: str) -> DataFrame:
    """Missing values per column of the dated actuals."""
    acts = EventTables(VendorTables(spark, path)).actuals
    return null_counts(acts, ["ticker", "cname", "fpend_date", "ea_date", "actual_eps", "ceqq"])


def actuals_with_security(spark: SparkSession, path: str) -> DataFrame:
    """Actuals mapped to the security valid at the period end."""
    return EventTables(VendorTables(spark, path)).actuals_sec


def latest_analyst_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Each analyst's last forecast per ticker-quarter, three-analyst quarters."""
    return EventTables(VendorTables(spark, path)).latest


def fresh_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Forecasts paired with actuals after staleness and delay screens."""
    return EventTables(VendorTables(spark, path)).fresh


def split_adjusted_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Fresh forecasts restated on the announcement-date share basis."""
    ev = EventTables(VendorTables(spark, path))
    return split_adjust(ev.fresh, ev.daily.panel)


def consensus_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Median forecast and analyst count per event."""
    return EventTables(VendorTables(spark, path)).consensus


def earnings_surprises(spark: SparkSession, path: str) -> DataFrame:
    """Forecast error scaled by the price two business days before."""
    return EventTables(VendorTables(spark, path)).surprises


def consensus_revision_path(spark: SparkSession, path: str) -> DataFrame:
    """How the consensus of each quarter moves from the first forecast to the last."""
    t = VendorTables(spark, path)
    return revision_path(t.forecasts, LinkTables(t).link_tickers())


def surprise_summary(spark: SparkSession, path: str) -> DataFrame:
    """Quartiles and range of the unscaled forecast error."""
    return surprise_moments(EventTables(VendorTables(spark, path)).surprises)


def analyst_coverage_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Tickers, analysts and typical coverage per year."""
    return coverage_by_year(VendorTables(spark, path).forecasts)


def analyst_forecast_errors(spark: SparkSession, path: str) -> DataFrame:
    """Analysts ranked by mean absolute forecast error."""
    return analyst_accuracy(EventTables(VendorTables(spark, path)).fresh)


# ------------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB)
# ------------------------------------------------------------------------------------------------

_SPAN_MATCH_SQL = """(s.linkdt IS NULL OR (s.linkdt <= {d} AND {d} <= s.linkenddt))
    AND NOT (s.linkenddt < s.fdate_c) AND NOT (s.ldate_c < s.linkdt)
    AND s.fdate_c <= {d} AND {d} <= s.ldate_c AND s.fdate_i <= {d} AND {d} <= s.ldate_i"""

#: Actuals, report dates, latest forecasts, freshness screens and consensus as SQL CTEs.
EVENT_CTES = f"""
link_tickers AS (SELECT DISTINCT ticker FROM chained_links),
fund_quarters AS (
  SELECT DISTINCT gvkey, conm, rdq, datadate, ceqq FROM fundamentals
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C'
    AND datadate BETWEEN DATE '1990-01-01' AND DATE '2020-12-31'),
fund_matched AS (
  SELECT f.gvkey, f.rdq, f.datadate, f.ceqq, s.ticker, s.liid FROM fund_quarters f JOIN chained_links s ON f.gvkey = s.gvkey
  WHERE {_SPAN_MATCH_SQL.format(d='f.datadate')}),
fund_primary AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY gvkey, datadate) AS k FROM fund_matched) WHERE k = 1 OR liid = '01'),
report_dates AS (
  SELECT DISTINCT ticker, datadate AS pends, rdq, ceqq FROM (
    SELECT *, count(*) OVER (PARTITION BY gvkey, datadate) AS k2 FROM fund_primary) WHERE k2 = 1),
dated_actuals AS (
  SELECT a.ticker, a.cname, a.pends AS fpend_date, coalesce(r.rdq, a.anndats) AS ea_date, a.value AS actual_eps, r.ceqq
  FROM actuals a LEFT JOIN report_dates r ON a.ticker = r.ticker AND a.pends = r.pends
  WHERE a.measure = 'EPS' AND a.pdicity = 'QTR' AND a.curr_act = 'USD'
    AND a.pends BETWEEN DATE '1990-01-01' AND DATE '2020-12-31'
    AND a.ticker IN (SELECT ticker FROM link_tickers) AND a.value IS NOT NULL),
link_spans AS (SELECT DISTINCT ticker, permno, fdate_i, ldate_i, fdate_c, ldate_c, linkdt, linkenddt FROM chained_links),
actuals_sec AS (
  SELECT DISTINCT a.ticker, s.permno, a.fpend_date, a.ea_date, a.actual_eps
  FROM dated_actuals a JOIN link_spans s ON a.ticker = s.ticker
  WHERE {_SPAN_MATCH_SQL.format(d='a.fpend_date')}),
forecast_rows AS (
  SELECT * FROM forecasts
  WHERE fpi = '6' AND measure = 'EPS' AND usfirm = 1 AND report_curr = 'USD' AND anndats < fpedats
    AND fpedats BETWEEN DATE '1990-01-01' AND DATE '2020-12-31' AND ticker IN (SELECT ticker FROM link_tickers)),
forecast_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, fpedats, estimator
                                 ORDER BY anndats DESC, anntims DESC, value DESC NULLS LAST, pdf DESC NULLS LAST) AS rn
    FROM forecast_rows) WHERE rn = 1),
latest AS (
  SELECT ticker, fpedats AS fpend_date, estimator AS analyst, anndats AS forecast_date, value AS forecast, pdf, num_forecasts
  FROM (SELECT *, count(*) OVER (PARTITION BY ticker, fpedats) AS num_forecasts FROM forecast_last) WHERE num_forecasts >= 3),
fresh AS (
  SELECT * FROM (
    SELECT a.ticker, a.permno, a.fpend_date, a.ea_date, a.actual_eps, l.analyst, l.forecast_date, l.forecast,
           count(*) OVER (PARTITION BY a.ticker, a.fpend_date) AS num_forecasts
    FROM actuals_sec a JOIN latest l ON a.ticker = l.ticker AND a.fpend_date = l.fpend_date
    WHERE datediff('day', l.forecast_date, a.ea_date) < 180 AND datediff('day', a.fpend_date, a.ea_date) < 180)
  WHERE num_forecasts >= 3),
consensus_events AS (
  SELECT ticker, permno, fpend_date, ea_date, actual_eps,
         CASE WHEN count(forecast) = count(*) THEN median(forecast) END AS median_fcast_eps, count(*) AS num_forecasts
  FROM fresh GROUP BY ticker, permno, fpend_date, ea_date, actual_eps),
panel_prices AS (SELECT DISTINCT permno, date, price FROM screened),
consensus_dated AS (SELECT *, {add_business_days_sql('ea_date', -2)} AS two_days_bef_ea FROM consensus_events),
surprises AS (
  SELECT * FROM (
    SELECT c.ticker, c.permno, c.fpend_date, c.ea_date, c.actual_eps, c.median_fcast_eps, c.num_forecasts,
           c.two_days_bef_ea, p.price, (c.actual_eps - c.median_fcast_eps) / nullif(p.price, 0) AS earn_surp
    FROM consensus_dated c JOIN panel_prices p ON c.permno = p.permno AND c.two_days_bef_ea = p.date)
  WHERE earn_surp IS NOT NULL)
"""

QUARTER_REPORT_DATES_SQL = with_ctes([LINK_CTES, EVENT_CTES], "SELECT * FROM report_dates")
QUARTERLY_ACTUALS_SQL = with_ctes([LINK_CTES, EVENT_CTES], "SELECT * FROM dated_actuals")
ACTUALS_NULL_COUNTS_SQL = with_ctes([LINK_CTES, EVENT_CTES], """
SELECT c AS "column", n AS nulls, r AS rows FROM (
  SELECT 'ticker' AS c, count(*) FILTER (WHERE ticker IS NULL) AS n, count(*) AS r FROM dated_actuals
  UNION ALL SELECT 'cname', count(*) FILTER (WHERE cname IS NULL), count(*) FROM dated_actuals
  UNION ALL SELECT 'fpend_date', count(*) FILTER (WHERE fpend_date IS NULL), count(*) FROM dated_actuals
  UNION ALL SELECT 'ea_date', count(*) FILTER (WHERE ea_date IS NULL), count(*) FROM dated_actuals
  UNION ALL SELECT 'actual_eps', count(*) FILTER (WHERE actual_eps IS NULL OR isnan(actual_eps)), count(*) FROM dated_actuals
  UNION ALL SELECT 'ceqq', count(*) FILTER (WHERE ceqq IS NULL OR isnan(ceqq)), count(*) FROM dated_actuals)""")
ACTUALS_WITH_SECURITY_SQL = with_ctes([LINK_CTES, EVENT_CTES], "SELECT * FROM actuals_sec")
LATEST_ANALYST_FORECASTS_SQL = with_ctes([LINK_CTES, EVENT_CTES], "SELECT * FROM latest")
FRESH_FORECASTS_SQL = with_ctes([LINK_CTES, EVENT_CTES], "SELECT * FROM fresh")
SPLIT_ADJUSTED_FORECASTS_SQL = with_ctes([LINK_CTES, DAILY_CTES, EVENT_CTES], """
SELECT f.ticker, f.permno, f.fpend_date, f.ea_date, f.actual_eps, f.analyst, f.forecast_date, f.forecast,
       e.cfacshr / nullif(c.cfacshr, 0) AS adj_factor,
       CASE WHEN e.cfacshr / nullif(c.cfacshr, 0) IS NULL THEN f.forecast ELSE f.forecast * e.cfacshr / nullif(c.cfacshr, 0) END AS forecast_adj
FROM fresh f
LEFT JOIN (SELECT DISTINCT permno, date, cfacshr FROM screened) e ON f.permno = e.permno AND f.ea_date = e.date
LEFT JOIN (SELECT DISTINCT permno, date, cfacshr FROM screened) c ON f.permno = c.permno AND f.forecast_date = c.date""")
CONSENSUS_FORECASTS_SQL = with_ctes([LINK_CTES, EVENT_CTES], "SELECT * FROM consensus_events")
EARNINGS_SURPRISES_SQL = with_ctes([LINK_CTES, DAILY_CTES, EVENT_CTES], "SELECT * FROM surprises")
SURPRISE_SUMMARY_SQL = with_ctes([LINK_CTES, DAILY_CTES, EVENT_CTES], """
SELECT count(*) AS n, count(*) FILTER (WHERE d IS NULL) AS n_missing, min(d) AS min, quantile_cont(d, 0.25) AS q25,
       median(d) AS median, avg(d) AS mean, quantile_cont(d, 0.75) AS q75, max(d) AS max
FROM (SELECT actual_eps - median_fcast_eps AS d FROM surprises)""")
ANALYST_COVERAGE_BY_YEAR_SQL = """
WITH f AS (SELECT DISTINCT * FROM forecasts WHERE fpi = '6' AND measure = 'EPS'),
tq AS (SELECT year(fpedats) AS y, ticker, fpedats, count(DISTINCT estimator) AS k FROM f GROUP BY ALL)
SELECT CAST(a.y AS INTEGER) AS year, a.tickers, a.analysts, a.forecasts, b.ticker_quarters, b.median_analysts
FROM (SELECT year(fpedats) AS y, count(DISTINCT ticker) AS tickers, count(DISTINCT estimator) AS analysts, count(*) AS forecasts
      FROM f GROUP BY ALL) a
JOIN (SELECT y, count(*) AS ticker_quarters, CAST(median(k) AS DOUBLE) AS median_analysts FROM tq GROUP BY y) b USING (y)"""
ANALYST_FORECAST_ERRORS_SQL = with_ctes([LINK_CTES, EVENT_CTES], """
SELECT analyst, events, tickers, mean_error, mean_abs_error,
       CAST(rank() OVER (ORDER BY round(mean_abs_error, 12)) AS INTEGER) AS accuracy_rank
FROM (SELECT analyst, count(*) AS events, count(DISTINCT ticker) AS tickers, avg(forecast - actual_eps) AS mean_error,
             avg(abs(forecast - actual_eps)) AS mean_abs_error
      FROM fresh WHERE forecast IS NOT NULL GROUP BY analyst)""")

CONSENSUS_REVISION_PATH_SQL = with_ctes([LINK_CTES, """
f AS (
  SELECT * FROM forecasts WHERE fpi = '6' AND measure = 'EPS' AND usfirm = 1 AND report_curr = 'USD' AND anndats < fpedats
    AND fpedats BETWEEN DATE '1990-01-01' AND DATE '2020-12-31' AND value IS NOT NULL AND NOT isnan(value)
    AND ticker IN (SELECT ticker FROM chained_links)),
dates AS (SELECT DISTINCT ticker, fpedats, anndats AS date FROM f),
standing AS (
  SELECT d.ticker, d.fpedats, d.date, f.estimator, arg_max(f.value, (f.anndats, f.anntims, f.value)) AS value, max(f.anndats) AS issued
  FROM dates d JOIN f ON f.ticker = d.ticker AND f.fpedats = d.fpedats AND f.anndats <= d.date GROUP BY ALL),
path AS (SELECT ticker, fpedats AS fpend_date, date, count(*) AS analysts, median(value) AS median_fcast_eps, min(value) AS low, max(value) AS high
         FROM standing WHERE date - issued < 180 GROUP BY ALL)"""], """
SELECT *, round(median_fcast_eps - lag(median_fcast_eps) OVER (PARTITION BY ticker, fpend_date ORDER BY date), 9) AS revision FROM path""")
