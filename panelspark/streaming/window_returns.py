"""Event-window abnormal returns kept current while daily stock rows arrive as a stream.

Delisting returns, market returns and listing screens depend on the row alone, so they are joined before any
state. A stateful operator keyed by security then keeps its days (at most one row per trading day, so the state
is bounded by the calendar) in Spark's checkpointed state store, and emits only what a micro-batch changes: the
windows that hold a new or corrected row, with the rows they need. Late rows take their place in date order, a
later row of the same day replaces the earlier one, and exact repeats change nothing. A first low price takes all
of a security's windows out of the result table. After the whole stream the table equals the batch job's result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from panelspark.plans.returns import MIN_PRICE, SAMPLE_END, SAMPLE_START, WINDOW_ROWS, adjust_delistings, eligible_listings, window_returns
from panelspark.session import materialize
from panelspark.sources.tables import SCHEMAS, VendorTables, nan_to_null
from panelspark.streaming.files import ARRIVAL, file_stream
from panelspark.streaming.upsert import UpsertTable

DAILY_SCHEMA = SCHEMAS["stock_daily"]
STATE_SCHEMA = "shown boolean, date array<date>, price array<double>, ret array<double>, mkt_ret array<double>, listed array<boolean>"
#: ``changed`` marks the days whose windows changed; the others only complete those windows.
CHANGES_SCHEMA = "permno long, date date, ret double, mkt_ret double, changed boolean, shown boolean"


def judged_days(daily: DataFrame, static: VendorTables) -> DataFrame:
    """(permno, date, price, ret, mkt_ret, listed) of every daily row and its arrival; ``listed`` days pass the listing screens."""
    days = adjust_delistings(daily, static.delistings, keep=ARRIVAL)
    market = static.market_index.select(F.col("date").alias("_m_date"), F.col("vwretd").alias("mkt_ret"))
    listings = eligible_listings(static.listings)
    days = days.join(F.broadcast(market), F.col("date") == F.col("_m_date"), "left")
    days = days.join(listings, (F.col("permno") == F.col("_l_permno")) & F.col("date").between(F.col("namedt"), F.col("nameendt")), "left")
    listed = F.col("_m_date").isNotNull() & F.col("_l_permno").isNotNull() & F.col("date").between(F.lit(SAMPLE_START).cast("date"), F.lit(SAMPLE_END).cast("date"))
    return days.select("permno", "date", F.abs("prc").alias("price"), "ret", "mkt_ret", listed.alias("listed"), *ARRIVAL)


def _clean(v):
    return None if pd.isna(v) else float(v)


def changed_windows(key, batches, state):
    """applyInPandasWithState body: merge new rows into the security's days, emit the windows they change."""
    days, shown, arrivals = {}, False, {}
    if state.exists:
        shown, dates, *values = state.get
        days = dict(zip(dates, zip(*values)))
    before = dict(days)
    for rows in batches:
        for date, price, ret, mkt_ret, listed, *arrival in rows[["date", "price", "ret", "mkt_ret", "listed", *ARRIVAL]].itertuples(index=False, name=None):
            if date not in arrivals or arrival >= arrivals[date]:
                arrivals[date] = arrival
                days[date] = (_clean(price), _clean(ret), _clean(mkt_ret), bool(listed))
    changed = {date for date in arrivals if days[date] != before.get(date)}
    prices = [price for price, *_ in days.values() if price is not None]
    now_shown = bool(prices) and min(prices) > MIN_PRICE
    if now_shown != shown:
        changed = set(days)
    elif not shown:
        changed = set()
    state.update((now_shown, list(days), *map(list, zip(*days.values()))))

    listed = sorted(date for date, day in days.items() if day[3])
    if not listed or not changed:
        return
    window = np.ones(WINDOW_ROWS, int)
    hit = np.convolve([date in changed for date in listed], window)[: len(listed)] > 0
    needed = np.convolve(hit[::-1], window)[: len(listed)][::-1] > 0
    out = [(key[0], listed[i], *days[listed[i]][1:3], bool(hit[i]), now_shown) for i in np.flatnonzero(needed)]
    yield pd.DataFrame(out, columns=["permno", "date", "ret", "mkt_ret", "changed", "shown"])


def run_streaming_window_returns(spark: SparkSession, tables_path: str, source: str, result_dir: str,
                                 checkpoint: str, available_now: bool = True):
    """Start (or resume, from ``checkpoint``) the streaming window returns; returns the started query."""
    static = VendorTables(spark, tables_path)
    table = UpsertTable(spark, result_dir, ["permno", "date"])
    changes = judged_days(file_stream(spark, DAILY_SCHEMA, source), static).groupBy("permno").applyInPandasWithState(
        changed_windows, CHANGES_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = nan_to_null(materialize(batch, "changed-windows"))
        touched = rows.where("changed").select("permno", "date")
        table.upsert(batch_id, touched, window_returns(rows.where("shown")).join(touched, ["permno", "date"], "left_semi"))

    writer = changes.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def window_returns_table(spark: SparkSession, result_dir: str) -> DataFrame:
    rows = UpsertTable(spark, result_dir, ["permno", "date"]).read()
    if rows is None:
        return spark.createDataFrame([], "permno long, date date, ea_match_date date, ab_ret double")
    return rows.select("permno", "date", "ea_match_date", "ab_ret")
