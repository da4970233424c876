"""What happens on the days around an announcement: the return path, and returns beyond a security's own market model.

An event's abnormal return covers five rows of the screened daily panel. Both jobs find these rows again through the
event's security and match date. Only securities that have events are read from the panel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import add_business_days
from panelspark.plans.returns import DAILY_CTES, WINDOW_ROWS
from panelspark.plans.forecasts import EVENT_CTES
from panelspark.plans.links import LINK_CTES
from panelspark.plans.sample import SAMPLE_CTES, SampleTables, with_deciles
from panelspark.plans.sqltext import with_ctes
from panelspark.sources.tables import VendorTables

#: Panel rows before the event window that a security's market model is fitted on, at most.
ESTIMATION_ROWS = 120
#: Day of the window's first row, relative to the announcement.
FIRST_DAY = -1
#: Days from the announcement to the window's last row.
LEAD_DAYS = 3


def _panel_of_events(panel: DataFrame, events: DataFrame) -> DataFrame:
    return panel.select("permno", "date", "ret", "mkt_ret").join(events.select("permno").distinct(), "permno", "left_semi")


def return_path(sample: DataFrame, panel: DataFrame) -> DataFrame:
    """Mean daily and cumulative abnormal return per surprise decile and day of the event window.

    Each panel row carries the five rows up to it as an array; the row that closes an event's window brings
    all five days along, and cumulative products are taken inside the array.
    """
    window = Window.partitionBy("permno").orderBy("date").rowsBetween(1 - WINDOW_ROWS, 0)
    days = _panel_of_events(panel, sample).select(
        F.col("permno").alias("_p"), add_business_days(F.col("date"), -LEAD_DAYS).alias("_d"),
        F.collect_list(F.struct("ret", "mkt_ret")).over(window).alias("days"))
    events = with_deciles(sample).select("permno", "ea_match_date", "decile")
    held = events.join(days, (F.col("permno") == F.col("_p")) & (F.col("ea_match_date") == F.col("_d")) & (F.size("days") == WINDOW_ROWS))

    def held_to(column: str, last):
        return F.aggregate(F.slice(F.col(f"days.{column}"), F.lit(1), last), F.lit(1.0), lambda total, r: total * (1 + r))

    path = held.select("decile", F.posexplode("days").alias("i", "today"), "days").select(
        "decile", (F.col("i") + FIRST_DAY).alias("day"), (F.col("today.ret") - F.col("today.mkt_ret")).alias("day_ret"),
        (held_to("ret", F.col("i") + 1) - held_to("mkt_ret", F.col("i") + 1)).alias("cum_ret"))
    return path.groupBy("decile", "day").agg(
        F.count(F.lit(1)).alias("events"), F.avg("day_ret").alias("mean_day_ret"), F.avg("cum_ret").alias("mean_cum_ret"))


MODEL_COLUMNS = ["n_est", "alpha", "beta", "resid_sd", "car", "t_stat"]


def _market_model(ret: np.ndarray, market: np.ndarray, last: int) -> tuple:
    """Market model on the rows before the window that ends at row ``last``, and the window's return beyond it."""
    start = last + 1 - WINDOW_ROWS
    y, x = ret[max(start - ESTIMATION_ROWS, 0) : start], market[max(start - ESTIMATION_ROWS, 0) : start]
    known = ~(np.isnan(y) | np.isnan(x))
    y, x, n = y[known], x[known], int(known.sum())
    if n < 3 or x.min() == x.max():
        return n, None, None, None, None, None
    beta = ((x - x.mean()) @ (y - y.mean())) / ((x - x.mean()) @ (x - x.mean()))
    alpha = y.mean() - beta * x.mean()
    sd = np.sqrt(((y - alpha - beta * x) ** 2).sum() / (n - 2))
    car = (ret[start : last + 1] - alpha - beta * market[start : last + 1]).sum()
    exact = sd <= 1e-12 * max(np.abs(y).max(), 1e-300)  # nothing but rounding is left
    return n, alpha, beta, 0.0 if exact else sd, car, None if exact else car / (sd * np.sqrt(WINDOW_ROWS))


def risk_adjusted(sample: DataFrame, panel: DataFrame) -> DataFrame:
    """Each event's return beyond its security's market model, with a t statistic.

    A security's panel rows (bounded by the calendar) meet its events in one group, so every event costs one look
    at the rows before it.
    """
    schema = sample.select("ticker", "permno", "fpend_date", "ea_date", "AbEvRet").schema
    names = schema.names

    def per_security(events: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values(["_match", "date"], kind="stable")
        ret, market = days["ret"].to_numpy(float), days["mkt_ret"].to_numpy(float)
        closing = {d: i for i, d in enumerate(days["_match"])}
        fits = [_market_model(ret, market, closing[d]) for d in events["ea_match_date"]]
        return pd.concat([events[names].reset_index(drop=True), pd.DataFrame(fits, columns=MODEL_COLUMNS)], axis=1)

    days = _panel_of_events(panel, sample).withColumn("_match", add_business_days(F.col("date"), -LEAD_DAYS))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return sample.select(*names, "ea_match_date").groupBy("permno").cogroup(days.groupBy("permno")).applyInPandas(
        per_security, f"{fields}, n_est long, alpha double, beta double, resid_sd double, car double, t_stat double")


# ------------------------------------------------------------------------------------------------
# Jobs: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def announcement_return_path(spark: SparkSession, path: str) -> DataFrame:
    """Cumulative abnormal returns day by day through the announcement window, by surprise decile."""
    t = SampleTables(VendorTables(spark, path))
    return return_path(t.sample, t.events.daily.panel)


def risk_adjusted_event_returns(spark: SparkSession, path: str) -> DataFrame:
    """Each announcement's return against the security's own market model from the days before it."""
    t = SampleTables(VendorTables(spark, path))
    return risk_adjusted(t.sample, t.events.daily.panel)


# ------------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB)
# ------------------------------------------------------------------------------------------------

_NUMBERED = """
numbered AS (SELECT permno, date, ret, mkt_ret, row_number() OVER (PARTITION BY permno ORDER BY date) AS k FROM screened),
closing AS (SELECT e.*, n.k FROM event_sample e JOIN windows w ON w.permno = e.permno AND w.ea_match_date = e.ea_match_date
            JOIN numbered n ON n.permno = w.permno AND n.date = w.date)"""
_CTES = [LINK_CTES, DAILY_CTES, EVENT_CTES, SAMPLE_CTES, _NUMBERED]
ANNOUNCEMENT_RETURN_PATH_SQL = with_ctes([*_CTES, """
ranked AS (SELECT permno, k, CAST(ceil(10.0 * count(*) OVER (ORDER BY earn_surp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                       / count(*) OVER ()) AS INTEGER) AS decile FROM closing),
days AS (
  SELECT r.decile, CAST(a.k - r.k + 3 AS INTEGER) AS day, a.ret - a.mkt_ret AS day_ret,
         (SELECT product(1 + b.ret) - product(1 + b.mkt_ret) FROM numbered b WHERE b.permno = r.permno AND b.k BETWEEN r.k - 4 AND a.k) AS cum_ret
  FROM ranked r JOIN numbered a ON a.permno = r.permno AND a.k BETWEEN r.k - 4 AND r.k)"""],
    "SELECT decile, day, count(*) AS events, avg(day_ret) AS mean_day_ret, avg(cum_ret) AS mean_cum_ret FROM days GROUP BY decile, day")
RISK_ADJUSTED_EVENT_RETURNS_SQL = with_ctes([*_CTES, """
events AS (SELECT *, row_number() OVER () AS id FROM closing),
fits AS (
  SELECT e.id, count(n.ret + n.mkt_ret) AS n_est, regr_slope(n.ret, n.mkt_ret) AS b, regr_intercept(n.ret, n.mkt_ret) AS a,
         regr_syy(n.ret, n.mkt_ret) - regr_sxy(n.ret, n.mkt_ret) ^ 2 / nullif(regr_sxx(n.ret, n.mkt_ret), 0) AS rss
  FROM events e LEFT JOIN numbered n ON n.permno = e.permno AND n.k BETWEEN e.k - 124 AND e.k - 5 GROUP BY e.id),
models AS (SELECT id, n_est, CASE WHEN n_est >= 3 THEN a END AS alpha, CASE WHEN n_est >= 3 THEN b END AS beta,
                  CASE WHEN n_est >= 3 THEN sqrt(rss / (n_est - 2)) END AS resid_sd FROM fits),
sums AS (SELECT e.id, sum(n.ret - m.alpha - m.beta * n.mkt_ret) AS car FROM events e JOIN models m USING (id)
         JOIN numbered n ON n.permno = e.permno AND n.k BETWEEN e.k - 4 AND e.k GROUP BY e.id)"""],
    """SELECT ticker, permno, fpend_date, ea_date, AbEvRet, n_est, alpha, beta, resid_sd, car, car / nullif(resid_sd * sqrt(5), 0) AS t_stat
FROM events JOIN models USING (id) JOIN sums USING (id)""")
