"""The refreshed event sample equals a rebuild from the merged tables, and a repeated extract changes nothing."""

from __future__ import annotations

import datetime as dt

from panelspark.plans.incremental import BUCKETS, UPDATES, compare_samples, event_sample_revisions, initial_build, merge_by_key, refresh
from panelspark.plans.sample import SampleTables
from panelspark.sources.tables import NATURAL_KEYS, VENDOR_TABLES, VendorTables


def _rows(df):
    return sorted(str([round(v, 12) if isinstance(v, float) else v for v in r]) for r in df.collect())


def test_second_extract_equals_a_rebuild_and_counts_once(spark, sf001, tmp_path):
    tables = VendorTables(spark, sf001)
    updates = {name: spark.read.parquet(f"{sf001}/{update}.parquet") for name, update in UPDATES.items()}
    merged = {n: tables.table(n) for n in VENDOR_TABLES}
    merged |= {n: merge_by_key(merged[n], rows, NATURAL_KEYS.get(n)) for n, rows in updates.items()}
    rebuilt = SampleTables(VendorTables.from_frames(spark, merged)).sample
    store = str(tmp_path / "store")
    before = initial_build(spark, tables, store)
    after = refresh(spark, store, updates)
    assert _rows(after) == _rows(rebuilt)
    assert _rows(refresh(spark, store, updates)) == _rows(after)
    assert _rows(event_sample_revisions(spark, sf001)) == _rows(compare_samples(before, after))
    assert _rows(before) != _rows(after)


def test_only_touched_buckets_of_the_daily_table_are_rewritten(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    initial_build(spark, VendorTables(spark, sf0001), store)
    one = VendorTables(spark, sf0001).stock_daily.limit(1)
    refresh(spark, store, {"stock_daily": one})
    buckets = VendorTables(spark, sf0001).stock_daily.selectExpr(f"pmod(hash(permno), {BUCKETS})").distinct().count()
    assert len(list((tmp_path / "store" / "landing" / "stock_daily").glob("snapshot=*"))) == buckets + 1


def test_events_may_enter_and_leave(spark):
    day = dt.date(2001, 3, 31)
    schema = "ticker string, permno long, fpend_date date, earn_surp double, AbEvRet double"
    got = compare_samples(spark.createDataFrame([("A", 1, day, 0.1, 0.2), ("A", 1, day, 0.3, 0.2)], schema),
                          spark.createDataFrame([("B", 1, day, 0.5, 0.6)], schema)).collect()
    assert {tuple(r) for r in got} == {("A", 1, day, 2, 0, 0.2, None, 0.2, None), ("B", 1, day, 0, 1, None, 0.5, None, 0.6)}
