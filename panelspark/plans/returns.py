"""Daily return panel and five-row event-window abnormal returns.

The daily table is the largest input. It is de-duplicated by an aggregate that combines copies on
the map side; every later step is keyed by security (``permno``): the delisting lookup, the
whole-history price floor, the listing-period join and the ordered return window. The distinct rows
are hash-partitioned by ``permno`` once, and the window functions and joins reuse that partitioning. A security has at most one row per trading day, so the
per-security window is bounded by the calendar (about 9,400 rows for 1985-2021), not by the data.
The market index is one row per trading day, also bounded by the calendar, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import add_business_days, business_index, iso_weekday, next_business_day
from panelspark.plans.sqltext import add_business_days_sql, next_business_day_sql, with_ctes
from panelspark.sources.tables import VendorTables

SAMPLE_START = "1990-01-01"
SAMPLE_END = "2020-12-31"
#: Default for a missing delisting return: a total loss.
MISSING_DELISTING_RETURN = -1.0
#: Listing screens: ordinary common shares on NYSE, AMEX or NASDAQ.
COMMON_SHARE_CODES = (10, 11)
MAJOR_EXCHANGE_CODES = (1, 2, 3)
MAJOR_PRIMARY_EXCHANGES = ("N", "A", "Q")
#: Excluded industry ranges (inclusive SIC codes): transportation and utilities, and financials.
EXCLUDED_SIC_RANGES = ((4400, 5500), (6000, 6500))
#: Securities whose price ever was this low or lower are left out.
MIN_PRICE = 1.0
#: Rows in the return window: one business day before the announcement to three after.
WINDOW_ROWS = 5


def distinct_daily(stock_daily: DataFrame) -> DataFrame:
    """Daily rows with exact copies removed.

    The de-duplication is an aggregate, so copies collapse on the map side before anything is
    shuffled (however many copies one row has); the distinct rows are then hash-partitioned by
    security once, and every later per-security step reuses that partitioning.
    """
    return stock_daily.dropDuplicates()


def adjust_delistings(daily: DataFrame, delistings: DataFrame, default: float = MISSING_DELISTING_RETURN, keep: Sequence[str] = ()) -> DataFrame:
    """Fill a missing daily return on the delisting date with the delisting return (missing -> ``default``).

    A delisting return never compounds with a present daily return, and a delisting date without a
    daily row changes nothing. Delistings hold one row per security, so the lookup joins on permno.
    Further columns of ``daily`` stay if ``keep`` names them.
    """
    dl = delistings.select(
        F.col("permno").alias("_dl_permno"), F.col("dlstdt"),
        F.coalesce(F.col("dlret"), F.lit(default)).alias("_dlret"),
    )
    joined = daily.join(dl, daily["permno"] == dl["_dl_permno"], "left")
    ret = F.when(F.col("ret").isNotNull(), F.col("ret")).when(F.col("date") == F.col("dlstdt"), F.col("_dlret"))
    return joined.select("permno", "date", "prc", ret.alias("ret"), "shrout", "cfacshr", *keep)


def eligible_listings(listings: DataFrame) -> DataFrame:
    """Listing periods of common shares on major exchanges outside the excluded industries."""
    sic = F.col("siccd")
    excluded = None
    for lo, hi in EXCLUDED_SIC_RANGES:
        cond = sic.between(lo, hi)
        excluded = cond if excluded is None else (excluded | cond)
    return listings.where(
        F.col("shrcd").isin(*COMMON_SHARE_CODES)
        & F.col("exchcd").isin(*MAJOR_EXCHANGE_CODES)
        & F.col("primexch").isin(*MAJOR_PRIMARY_EXCHANGES)
        & ~excluded
    ).select(F.col("permno").alias("_l_permno"), "namedt", "nameendt")


def screen_universe(
    adjusted: DataFrame, market_index: DataFrame, listings: DataFrame,
    start: str = SAMPLE_START, end: str = SAMPLE_END, min_price: float = MIN_PRICE,
) -> DataFrame:
    """The screened daily panel: price, market value, market return, listing screens.

    The price floor uses each security's whole history, including dates outside ``[start, end]``
    (it looks ahead by design); the date filter comes after it.
    """
    price = F.abs(F.col("prc"))
    w = Window.partitionBy("permno")
    panel = (
        adjusted.withColumn("price", price)
        .withColumn("mve", F.col("price") * F.col("shrout"))
        .withColumn("_min_price", F.min("price").over(w))
        .where(F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))) & (F.col("_min_price") > min_price))
    )
    market = market_index.select(F.col("date").alias("_m_date"), F.col("vwretd").alias("mkt_ret"))
    panel = panel.join(F.broadcast(market), panel["date"] == market["_m_date"], "inner")
    lst = eligible_listings(listings)
    panel = panel.join(
        lst,
        (panel["permno"] == lst["_l_permno"]) & (panel["date"] >= lst["namedt"]) & (panel["date"] <= lst["nameendt"]),
        "inner",
    )
    return panel.select("permno", "date", "ret", "price", "mve", "cfacshr", "mkt_ret")


def window_returns(panel: DataFrame, rows: int = WINDOW_ROWS, lead_days: int = 3) -> DataFrame:
    """Buy-and-hold return minus the market's over each row and the ``rows - 1`` rows before it.

    Windows count rows, not calendar days, so they span gaps. NULL when fewer than ``rows`` rows
    exist up to the row or any of the values is missing (Spark's ``product`` skips NULLs, hence the
    count guards; a -100% return makes the product 0). ``ea_match_date`` is the row's date minus
    ``lead_days`` business days: the announcement day the window covers.
    """
    w = Window.partitionBy("permno").orderBy("date").rowsBetween(-(rows - 1), 0)
    complete = (
        (F.count(F.lit(1)).over(w) == rows)
        & (F.count("ret").over(w) == rows)
        & (F.count("mkt_ret").over(w) == rows)
    )
    ab = F.product(F.col("ret") + 1.0).over(w) - F.product(F.col("mkt_ret") + 1.0).over(w)
    return panel.select(
        "permno", "date",
        add_business_days(F.col("date"), -lead_days).alias("ea_match_date"),
        F.when(complete, ab).alias("ab_ret"),
    )


class DailyTables:
    """Daily-panel stages over one set of vendor tables."""

    def __init__(self, tables: VendorTables):
        self.tables = tables
        self.adjusted = adjust_delistings(distinct_daily(tables.stock_daily), tables.delistings)
        self.panel = screen_universe(self.adjusted, tables.market_index, tables.listings)
        self.windows = window_returns(self.panel)


def report_date_calendar(fundamentals: DataFrame) -> DataFrame:
    """Event-study dates for each distinct report date."""
    rdq = fundamentals.select("rdq").where(F.col("rdq").isNotNull()).distinct()
    match = next_business_day(F.col("rdq"))
    return rdq.select(
        "rdq",
        iso_weekday(F.col("rdq")).alias("iso_weekday"),
        match.alias("match_date"),
        add_business_days(F.col("rdq"), -2).alias("two_days_before"),
        add_business_days(match, -1).alias("window_start"),
        add_business_days(match, 3).alias("window_end"),
    )


def panel_gaps(stock_daily: DataFrame) -> DataFrame:
    """Per security: repeated rows, date range, trading days, missing weekdays, NULL returns,
    negative prices and the largest gap between consecutive dates."""
    cols = ["permno", "date", "prc", "ret", "shrout", "cfacshr"]
    distinct_rows = stock_daily.groupBy(*cols).agg(F.count(F.lit(1)).alias("_mult"))
    dates = distinct_rows.groupBy("permno", "date").agg(F.lit(1).alias("_one"))
    w = Window.partitionBy("permno").orderBy("date")
    gaps = dates.select(
        "permno", "date", F.datediff(F.col("date"), F.lag("date").over(w)).alias("_gap"),
        (iso_weekday(F.col("date")) <= 5).alias("_weekday"),
    ).groupBy("permno").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.sum(F.col("_weekday").cast("long")).alias("_weekdays_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )
    rows = distinct_rows.groupBy("permno").agg(
        F.sum("_mult").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count(F.when(F.col("ret").isNull(), 1)).alias("null_ret"),
        F.count(F.when(F.col("prc") < 0, 1)).alias("negative_prc"),
    )
    out = rows.join(gaps, "permno")
    weekdays = F.greatest(
        business_index(F.col("last_date"), "backward") - business_index(F.col("first_date"), "forward") + 1,
        F.lit(0),
    )
    return out.select(
        "permno", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "first_date", "last_date", "trading_days",
        (weekdays - F.col("_weekdays_present")).alias("missing_weekdays"),
        "null_ret", "negative_prc", "max_gap_days",
    )


def universe_counts(panel: DataFrame) -> DataFrame:
    """Per calendar year of the screened panel: securities, rows, NULL returns, mean market value and
    the exact median price (computed without gathering a year into one task)."""
    from panelspark.operators.ranking import grouped_exact_quantiles

    yearly = panel.withColumn("year", F.year("date"))
    counts = yearly.groupBy("year").agg(
        F.countDistinct("permno").alias("securities"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ret").isNull(), 1)).alias("null_ret_rows"),
        F.avg("mve").alias("mean_mve"),
    )
    med = grouped_exact_quantiles(yearly, ["year"], "price", [0.5], ["median_price"]).drop("n")
    return counts.join(med, "year", "left").select(
        F.col("year").cast("int").alias("year"), "securities", "rows", "null_ret_rows", "mean_mve", "median_price"
    )


# ------------------------------------------------------------------------------------------------
# Jobs: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def delisting_adjusted_returns(spark: SparkSession, path: str) -> DataFrame:
    """Distinct daily rows with delisting returns filling missing returns on delisting dates."""
    t = VendorTables(spark, path)
    return adjust_delistings(distinct_daily(t.stock_daily), t.delistings)


def screened_daily_panel(spark: SparkSession, path: str) -> DataFrame:
    """The screened daily return panel."""
    return DailyTables(VendorTables(spark, path)).panel


def event_window_returns(spark: SparkSession, path: str) -> DataFrame:
    """Five-row abnormal returns keyed to the announcement day each window covers."""
    return DailyTables(VendorTables(spark, path)).windows


def business_day_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Event-study calendar dates for each report date."""
    return report_date_calendar(VendorTables(spark, path).fundamentals)


def daily_panel_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Per-security profile of repeated rows, gaps and NULLs in the daily table."""
    return panel_gaps(VendorTables(spark, path).stock_daily)


def universe_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Size of the screened universe per calendar year."""
    return universe_counts(DailyTables(VendorTables(spark, path)).panel)


# ------------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB)
# ------------------------------------------------------------------------------------------------

#: The daily panel and window returns as SQL common table expressions.
DAILY_CTES = f"""
daily_distinct AS (SELECT DISTINCT permno, date, prc, ret, shrout, cfacshr FROM stock_daily),
adjusted AS (
  SELECT d.permno, d.date, d.prc,
         coalesce(d.ret, CASE WHEN dl.permno IS NOT NULL THEN coalesce(dl.dlret, -1.0) END) AS ret,
         d.shrout, d.cfacshr
  FROM daily_distinct d LEFT JOIN delistings dl ON d.permno = dl.permno AND d.date = dl.dlstdt),
priced AS (
  SELECT *, abs(prc) AS price, abs(prc) * shrout AS mve, min(abs(prc)) OVER (PARTITION BY permno) AS min_price
  FROM adjusted),
eligible_listings AS (
  SELECT permno, namedt, nameendt FROM listings
  WHERE shrcd IN (10, 11) AND exchcd IN (1, 2, 3) AND primexch IN ('N', 'A', 'Q')
    AND NOT (siccd BETWEEN 4400 AND 5500 OR siccd BETWEEN 6000 AND 6500)),
screened AS (
  SELECT p.permno, p.date, p.ret, p.price, p.mve, p.cfacshr, m.vwretd AS mkt_ret
  FROM priced p JOIN market_index m ON p.date = m.date
  JOIN eligible_listings l ON p.permno = l.permno AND p.date BETWEEN l.namedt AND l.nameendt
  WHERE p.date BETWEEN DATE '1990-01-01' AND DATE '2020-12-31' AND p.min_price > 1),
windows AS (
  SELECT permno, date, {add_business_days_sql('date', -3)} AS ea_match_date,
         CASE WHEN count(*) OVER w = 5 AND count(ret) OVER w = 5 AND count(mkt_ret) OVER w = 5
              THEN product(1 + ret) OVER w - product(1 + mkt_ret) OVER w END AS ab_ret
  FROM screened WINDOW w AS (PARTITION BY permno ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
"""

DELISTING_ADJUSTED_RETURNS_SQL = with_ctes([DAILY_CTES], "SELECT * FROM adjusted")
SCREENED_DAILY_PANEL_SQL = with_ctes([DAILY_CTES], "SELECT * FROM screened")
EVENT_WINDOW_RETURNS_SQL = with_ctes([DAILY_CTES], "SELECT * FROM windows")
BUSINESS_DAY_OFFSETS_SQL = f"""
SELECT rdq, CAST(isodow(rdq) AS INTEGER) AS iso_weekday, {next_business_day_sql('rdq')} AS match_date,
       {add_business_days_sql('rdq', -2)} AS two_days_before,
       {add_business_days_sql(next_business_day_sql('rdq'), -1)} AS window_start,
       {add_business_days_sql(next_business_day_sql('rdq'), 3)} AS window_end
FROM (SELECT DISTINCT rdq FROM fundamentals WHERE rdq IS NOT NULL)"""
DAILY_PANEL_GAPS_SQL = """
WITH d AS (SELECT DISTINCT permno, date, prc, ret, shrout, cfacshr FROM stock_daily),
dates AS (SELECT DISTINCT permno, date FROM d),
gaps AS (SELECT permno, max(g) AS max_gap, sum(CASE WHEN isodow(date) <= 5 THEN 1 ELSE 0 END) AS wk_present FROM (
  SELECT permno, date, datediff('day', lag(date) OVER (PARTITION BY permno ORDER BY date), date) AS g FROM dates) GROUP BY permno),
r AS (SELECT permno, count(*) AS rows FROM stock_daily GROUP BY permno),
s AS (SELECT permno, count(*) AS distinct_rows, min(date) AS first_date, max(date) AS last_date,
        count(DISTINCT date) AS trading_days, count(*) FILTER (WHERE ret IS NULL) AS null_ret,
        count(*) FILTER (WHERE prc < 0) AS negative_prc FROM d GROUP BY permno),
cal AS (SELECT s.permno, count(*) AS weekdays FROM s, generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) AS t(day)
        WHERE isodow(t.day) <= 5 GROUP BY s.permno)
SELECT s.permno, r.rows, r.rows - s.distinct_rows AS repeated_rows, s.first_date, s.last_date, s.trading_days,
       coalesce(cal.weekdays, 0) - g.wk_present AS missing_weekdays, s.null_ret, s.negative_prc,
       CAST(coalesce(g.max_gap, 0) AS INTEGER) AS max_gap_days
FROM s JOIN r USING (permno) JOIN gaps g USING (permno) LEFT JOIN cal USING (permno)"""
UNIVERSE_BY_YEAR_SQL = with_ctes([DAILY_CTES], """
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT permno) AS securities, count(*) AS rows,
       count(*) FILTER (WHERE ret IS NULL) AS null_ret_rows, avg(mve) AS mean_mve, median(price) AS median_price
FROM screened GROUP BY year(date)""")
