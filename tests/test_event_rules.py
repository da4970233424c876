"""Event-study rules on small hand-made vendor rows. All firms, tickers, codes and values below are
made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark.plans.forecasts import consensus, drop_stale, latest_forecasts
from panelspark.plans.links import chain_links, clean_links, match_cusips, scored_cusip_pairs
from panelspark.plans.returns import adjust_delistings, screen_universe, window_returns
from panelspark.sources.tables import SCHEMAS

D = dt.date


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_link_scores_special_tickers_nesting_and_reused_ticker(spark):
    tickers = _df(spark, "ticker_names", [
        ("TCH", "11111111", "TOUCH CO", D(1990, 1, 1), 1), ("TCH", "11111111", "TOUCH CO", D(1995, 1, 1), 1),
        ("SAME", "22222222", "SAME NAME", D(1990, 1, 1), 1),
        ("DIFF", "33333333", "OLD NAME", D(1990, 1, 1), 1),
        ("AB/1", "44444444", "CLASS B", D(1990, 1, 1), 1),
        ("FOR", "55555555", "FOREIGN", D(1990, 1, 1), 0),
        ("QVX", "66666666", "QUILL VANE", D(1988, 3, 3), 1), ("QVX", "66666666", "QUILL VANE", D(1994, 7, 7), 1),
        ("QVX", "77777777", "OSTREL MILLS", D(2001, 4, 5), 1), ("QVX", "77777777", "OSTREL MILLS", D(2006, 8, 9), 1),
        ("NST", "88888888", "NEST", D(1990, 1, 1), 1), ("NST", "88888888", "NEST", D(2000, 1, 1), 1),
        ("NST", "99999999", "NEST", D(1992, 1, 1), 1), ("NST", "99999999", "NEST", D(1995, 1, 1), 1),
    ])
    securities = _df(spark, "security_names", [
        (1, "11111111", "TOUCH CO", D(1995, 1, 1), D(1999, 1, 1)),          # touches the ticker span: score 0
        (2, "22222222", "SAME NAME", D(2001, 1, 1), D(2002, 1, 1)),         # disjoint, same name: score 1
        (3, "33333333", "NEW NAME", D(2001, 1, 1), D(2002, 1, 1)),          # disjoint, other name: score 2
        (4, "44444444", "CLASS B", D(1990, 1, 1), D(1999, 1, 1)),
        (5, "55555555", "FOREIGN", D(1990, 1, 1), D(1999, 1, 1)),
        (61, "66666666", "QUILL VANE INC", D(1987, 1, 5), D(1999, 12, 30)),
        (72, "77777777", "OSTREL MILLS CO", D(2000, 10, 2), D(2009, 2, 27)),
        (8, "88888888", "NEST", D(1990, 1, 1), D(2000, 1, 1)),
        (9, "99999999", "NEST", D(1990, 1, 1), D(2000, 1, 1)),
    ])
    scores = {(r["ticker"], r["permno"]): r["score"] for r in scored_cusip_pairs(tickers, securities).collect()}
    assert scores[("TCH", 1)] == 0 and scores[("SAME", 2)] == 1 and scores[("DIFF", 3)] == 2
    assert ("FOR", 5) not in scores
    clean = clean_links(match_cusips(tickers, securities))
    kept = {(r["ticker"], r["permno"]) for r in clean.collect()}
    assert ("AB/1", 4) not in kept and ("DIFF", 3) not in kept
    # the second NST span (1992-1995) lies inside the first (1990-2000) and is dropped
    assert ("NST", 8) in kept and ("NST", 9) not in kept
    assert {("QVX", 61), ("QVX", 72)} <= kept
    links = spark.createDataFrame([
        ("900061", 61, "01", "LC", "P", 1, D(1986, 2, 3), D(2003, 5, 5)),
        ("900072", 72, "01", "LC", "P", 1, D(2000, 10, 2), D(2009, 2, 27)),
        ("000001", 1, "01", "NR", "P", 1, D(1990, 1, 1), None),              # unusable link type
        ("000002", 2, "01", "LU", "C", 0, None, None),                       # unknown start: kept
    ], SCHEMAS["company_links"])
    chained = {(r["ticker"], r["permno"], r["gvkey"]): r for r in chain_links(links, clean).collect()}
    assert set(chained) == {("QVX", 61, "900061"), ("QVX", 72, "900072"), ("SAME", 2, "000002")}
    assert chained[("SAME", 2, "000002")]["linkenddt"] == D(2030, 6, 30)


def test_daily_screens_delistings_and_windows(spark):
    days = [D(2000, 1, 3) + dt.timedelta(days=i) for i in range(14)]
    days = [d for d in days if d.weekday() < 5]
    daily = []
    for i, d in enumerate(days):
        daily.append((1, d, -10.0 - i, 0.01, 100.0, 1.0))                     # bid-ask midpoint prices
        daily.append((2, d, 5.0, -1.0 if i == 6 else 0.02, 50.0, 1.0))        # a -100% return
        daily.append((3, d, 1.0 if i == 3 else 3.0, 0.0, 10.0, 1.0))          # minimum exactly 1: dropped
        daily.append((4, d, 5.0, None if i == 5 else 0.01, 10.0, 1.0))       # missing return
    daily.append((5, D(1985, 6, 3), 0.5, 0.0, 10.0, 1.0))                     # low price before the window
    daily.append((5, days[0], 9.0, 0.0, 10.0, 1.0))
    daily.append((4, days[5], 5.0, None, 10.0, 1.0))                          # exact copy
    stock = _df(spark, "stock_daily", daily)
    delist = _df(spark, "delistings", [(4, days[5], None), (1, D(2001, 1, 1), -0.5)])
    market = _df(spark, "market_index", [(d, 0.001) for d in days])
    listings = _df(spark, "listings", [(p, D(1980, 1, 1), D(2010, 1, 1), 11, 1, "N", 2000) for p in (1, 2, 3, 4, 5)])
    adjusted = adjust_delistings(stock.dropDuplicates(), delist)
    filled = {(r["permno"], r["date"]): r["ret"] for r in adjusted.collect()}
    assert filled[(4, days[5])] == -1.0                                       # missing delisting return: total loss
    panel = screen_universe(adjusted, market, listings)
    rows = panel.collect()
    assert {r["permno"] for r in rows} == {1, 2, 4}                           # 3 floors at exactly 1, 5 looks ahead
    assert all(r["price"] > 0 for r in rows if r["permno"] == 1)
    win = {(r["permno"], r["date"]): r for r in window_returns(panel).collect()}
    assert win[(1, days[3])]["ab_ret"] is None                                # fewer than five rows
    expected = 1.01 ** 5 - 1.001 ** 5
    assert win[(1, days[4])]["ab_ret"] == pytest.approx(expected)
    assert win[(2, days[6])]["ab_ret"] == pytest.approx(0.0 - 1.001 ** 5)    # product 0, not NULL
    assert win[(1, days[4])]["ea_match_date"] == D(2000, 1, 4)               # Friday 7 Jan minus 3 business days


def test_forecast_freshness_counts_and_medians(spark):
    qtr = D(2005, 3, 31)
    fc = [
        ("TKR", qtr, 1, D(2005, 1, 10), 100, 0.10, "D", "6", "EPS", 1, "USD"),
        ("TKR", qtr, 1, D(2005, 2, 1), 100, 0.11, "D", "6", "EPS", 1, "USD"),
        ("TKR", qtr, 1, D(2005, 2, 1), 200, 0.12, "D", "6", "EPS", 1, "USD"),   # same day, later time wins
        ("TKR", qtr, 2, D(2005, 3, 1), 100, 0.20, "D", "6", "EPS", 1, "USD"),
        ("TKR", qtr, 3, D(2005, 3, 2), 100, 0.30, "D", "6", "EPS", 1, "USD"),
        ("TKR", qtr, 4, D(2004, 11, 1), 100, 0.40, "D", "6", "EPS", 1, "USD"),  # 180 days before: stale
        ("TKR", qtr, 5, qtr, 100, 0.50, "D", "6", "EPS", 1, "USD"),             # on the period end: ignored
        ("TKR", qtr, 6, D(2005, 1, 5), 100, 0.60, "D", "6", "SAL", 1, "USD"),   # other measure
        ("TWO", qtr, 1, D(2005, 1, 1), 100, 0.1, "D", "6", "EPS", 1, "USD"),
        ("TWO", qtr, 2, D(2005, 1, 1), 100, 0.2, "D", "6", "EPS", 1, "USD"),
        ("TWO", qtr, 3, D(2004, 10, 1), 100, 0.3, "D", "6", "EPS", 1, "USD"),   # stale: three fall to two
    ]
    forecasts = _df(spark, "forecasts", fc)
    tickers = spark.createDataFrame([("TKR",), ("TWO",)], "ticker string")
    latest = latest_forecasts(forecasts, tickers)
    got = {(r["ticker"], r["analyst"]): r for r in latest.collect()}
    assert got[("TKR", 1)]["forecast"] == 0.12
    assert ("TKR", 5) not in got and ("TKR", 6) not in got
    ea = D(2005, 4, 30)                                                       # a Saturday
    actuals = spark.createDataFrame([("TKR", 7, qtr, ea, 0.25), ("TWO", 8, qtr, ea, 0.2)],
                                    "ticker string, permno long, fpend_date date, ea_date date, actual_eps double")
    fresh = drop_stale(actuals, latest)
    kept = {(r["ticker"], r["analyst"]) for r in fresh.collect()}
    # 2004-11-01 to 2005-04-30 is 180 days: not strictly under the limit
    assert kept == {("TKR", 1), ("TKR", 2), ("TKR", 3)}
    cons = consensus(fresh).collect()
    assert len(cons) == 1 and cons[0]["median_fcast_eps"] == pytest.approx(0.20) and cons[0]["num_forecasts"] == 3
    even = consensus(fresh.where(F.col("analyst") != 3)).collect()[0]
    assert even["median_fcast_eps"] == pytest.approx((0.12 + 0.20) / 2)
