"""Streaming jobs against their batch counterparts, with input split into several files that carry
late rows and repeated rows, and with a stop and restart in the middle."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelspark.plans import forecasts as fc
from panelspark.plans import returns as rt
from panelspark.sources.tables import VendorTables
from panelspark.streaming import jobs
from panelspark.streaming.consensus import consensus_table, run_streaming_consensus
from panelspark.streaming.window_returns import run_streaming_window_returns, window_returns_table


def _split_files(source: str, folder: str, name: str, order_col: str, parts: int = 3, seed: int = 1) -> list:
    """Split a table into ``parts`` files: rows sorted by ``order_col`` and dealt in blocks, then a
    sample of old rows moved to the last file (late arrivals) and a sample repeated in the next file."""
    table = pq.read_table(source)
    order = np.argsort(table.column(order_col).to_numpy(zero_copy_only=False), kind="stable")
    table = table.take(pa.array(order))
    rng = np.random.default_rng(seed)
    n = table.num_rows
    late = rng.random(n) < 0.05
    blocks = np.minimum((np.arange(n) * parts) // n, parts - 1)
    blocks[late] = parts - 1
    out = []
    for b in range(parts):
        idx = np.nonzero(blocks == b)[0]
        if b > 0:
            prev = np.nonzero(blocks == b - 1)[0]
            idx = np.concatenate([idx, rng.choice(prev, size=min(len(prev), 50), replace=False)])
        out.append((os.path.join(folder, f"{name}-{b}.parquet"), table.take(pa.array(idx))))
    return out


def _key_rows(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def test_streaming_consensus_equals_batch_with_late_rows_and_restart(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-stream-")
    files = _split_files(os.path.join(sf0001, "forecasts.parquet"), folder, "forecasts", "anndats")
    result, checkpoint = os.path.join(folder, "result"), os.path.join(folder, "checkpoint")
    for path, table in files[:2]:
        pq.write_table(table, path)
    run_streaming_consensus(spark, sf0001, os.path.join(folder, "forecasts-*.parquet"), result, checkpoint).awaitTermination()
    path, table = files[2]
    pq.write_table(table, path)
    run_streaming_consensus(spark, sf0001, os.path.join(folder, "forecasts-*.parquet"), result, checkpoint).awaitTermination()
    cols = ["ticker", "permno", "fpend_date", "ea_date", "actual_eps", "median_fcast_eps", "num_forecasts"]
    got = _key_rows(consensus_table(spark, result).collect(), cols)
    want = _key_rows(fc.consensus_forecasts(spark, sf0001).collect(), cols)
    assert len(want) > 0
    assert got == want


def test_streaming_window_returns_equal_batch_with_late_rows(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-stream-")
    files = _split_files(os.path.join(sf0001, "stock_daily.parquet"), folder, "stock_daily", "date")
    for path, table in files:
        pq.write_table(table, path)
    result, checkpoint = os.path.join(folder, "result"), os.path.join(folder, "checkpoint")
    run_streaming_window_returns(spark, sf0001, os.path.join(folder, "stock_daily-*.parquet"), result, checkpoint).awaitTermination()
    cols = ["permno", "date", "ea_match_date", "ab_ret"]
    got = window_returns_table(spark, result).collect()
    want = rt.event_window_returns(spark, sf0001).collect()
    assert len(want) > 0
    g = sorted((r["permno"], r["date"], r["ea_match_date"], None if r["ab_ret"] is None else round(r["ab_ret"], 12)) for r in got)
    w = sorted((r["permno"], r["date"], r["ea_match_date"], None if r["ab_ret"] is None else round(r["ab_ret"], 12)) for r in want)
    assert g == w, cols


@pytest.mark.parametrize("name", ["consensus", "window_returns"])
def test_streamed_folder_equals_the_batch_job(spark, sf0001, name):
    streamed, batch = {"consensus": (jobs.streaming_consensus, fc.consensus_forecasts),
                       "window_returns": (jobs.streaming_event_window_returns, rt.event_window_returns)}[name]
    rows = [sorted(str([round(v, 12) if isinstance(v, float) else v for v in r]) for r in job(spark, sf0001).collect()) for job in (streamed, batch)]
    assert rows[0] == rows[1] and rows[0]


def test_corrected_rows_and_a_low_price_change_only_their_windows(spark, sf0001):
    """The corrections are made up: two securities get another return on one day, a third a price below the floor."""
    tables, folder = VendorTables(spark, sf0001), tempfile.mkdtemp(prefix="run-stream-")
    before = rt.event_window_returns(spark, sf0001).where("ab_ret is not null").groupBy("permno").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("date"))[50].alias("middle"))
    picked = before.where("n > 100").orderBy("permno").limit(3).collect()
    daily = rt.distinct_daily(tables.stock_daily)
    fixed = None
    for k, (permno, _, middle) in enumerate(picked):
        row = daily.where((F.col("permno") == permno) & (F.col("date") == middle))
        row = row.withColumn("ret", F.lit(0.5)) if k < 2 else row.withColumn("prc", F.lit(0.25))
        fixed = row if fixed is None else fixed.unionByName(row)
    fixed = spark.createDataFrame(fixed.collect(), daily.schema)
    result, checkpoint = os.path.join(folder, "result"), os.path.join(folder, "checkpoint")
    for name, rows in (("first", daily), ("second", fixed)):
        rows.coalesce(1).write.parquet(os.path.join(folder, "daily", name))
        run_streaming_window_returns(spark, sf0001, os.path.join(folder, "daily", "*"), result, checkpoint).awaitTermination()
    merged = daily.join(fixed, ["permno", "date"], "left_anti").unionByName(fixed)
    want = rt.window_returns(rt.screen_universe(rt.adjust_delistings(merged, tables.delistings), tables.market_index, tables.listings))
    got = window_returns_table(spark, result)
    rounded = [sorted((r[0], r[1], None if r[3] is None else round(r[3], 12)) for r in rows.collect()) for rows in (got, want)]
    assert rounded[0] == rounded[1] and picked[2]["permno"] not in {r[0] for r in rounded[0]}
    touched = spark.read.parquet(f"{result}/keys/*").where("_batch = 1 and not _marker").groupBy("permno").count()
    assert {r["permno"]: r["count"] for r in touched.where(F.col("permno") != picked[2]["permno"]).collect()} == {r["permno"]: 5 for r in picked[:2]}


def test_many_files_share_a_batch_and_the_latest_row_counts(spark, sf0001):
    """Twelve files, the last with one made-up return, which replaces the day's earlier row."""
    folder = tempfile.mkdtemp(prefix="run-stream-")
    daily = rt.distinct_daily(VendorTables(spark, sf0001).stock_daily)
    permno, day = rt.event_window_returns(spark, sf0001).where("ab_ret is not null").orderBy("permno", "date").select("permno", "date").first()
    fixed = spark.createDataFrame(daily.where((F.col("permno") == permno) & (F.col("date") == day)).withColumn("ret", F.lit(0.5)).collect(), daily.schema)
    daily.repartition(11).write.parquet(os.path.join(folder, "daily", "a"))
    fixed.coalesce(1).write.parquet(os.path.join(folder, "daily", "b"))
    result = os.path.join(folder, "result")
    run_streaming_window_returns(spark, sf0001, os.path.join(folder, "daily", "*"), result, os.path.join(folder, "checkpoint")).awaitTermination()
    merged = daily.join(fixed, ["permno", "date"], "left_anti").unionByName(fixed)
    tables = VendorTables(spark, sf0001)
    want = rt.window_returns(rt.screen_universe(rt.adjust_delistings(merged, tables.delistings), tables.market_index, tables.listings))
    rounded = [sorted((r[0], r[1], None if r[3] is None else round(r[3], 12)) for r in rows.collect()) for rows in (window_returns_table(spark, result), want)]
    assert rounded[0] == rounded[1]
    assert spark.read.parquet(f"{result}/keys/*").select("_batch").distinct().count() == 1
