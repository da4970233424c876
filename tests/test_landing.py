"""Landing and validating vendor tables, and the options of database reads (no database is needed)."""

from __future__ import annotations

import datetime as dt

import panelspark.sources.landing as landing
from panelspark.sources.landing import land_table, read_landed, snapshot_tables, table_options
from panelspark.sources.tables import SCHEMAS


def test_range_reads_and_plain_reads():
    split = table_options("crsp.daily", "permno", (10, 99), 8)
    assert split == {"dbtable": "crsp.daily", "partitionColumn": "permno", "lowerBound": 10, "upperBound": 100, "numPartitions": 8}
    assert table_options("crsp.daily", "permno", (None, None), 8) == {"dbtable": "crsp.daily"}
    assert table_options("ibes.names", None, None, 8) == {"dbtable": "ibes.names"}


def test_empty_tables_land_and_unfinished_snapshots_stay_hidden(spark, tmp_path):
    rows = {"delistings": [(1, dt.date(2001, 2, 3), -0.5)], "listings": []}  # made up for the test
    frames = {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}
    counts = snapshot_tables(spark, frames.get, str(tmp_path), list(rows))
    assert sorted(map(tuple, counts.collect())) == [("delistings", 1, 1), ("listings", 0, 0)]
    land_table(frames["delistings"].unionByName(frames["delistings"]), str(tmp_path), "delistings", "99999999T000000-half")
    assert read_landed(spark, str(tmp_path), "delistings").count() == 1
    assert read_landed(spark, str(tmp_path), "listings").count() == 0


def test_distinct_rows_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_A_TASK", 10)
    rows = spark.range(400).selectExpr("id % 300 AS a", "nullif(id % 3, 0) AS b")
    distinct = landing.distinct_rows(rows)
    assert distinct.rdd.getNumPartitions() == 40
    assert distinct.count() == 300
