"""Refresh the written event sample after new or corrected vendor rows arrive.

A store folder holds the landed vendor tables in parts, and
versions of the pre-trim events, the chained links and the written sample; each version names the parts its tables
consist of. The daily table has a part for each of ``BUCKETS`` buckets of securities. A refresh:

1. merges the new rows into the landed tables by natural key (a new row replaces the stored row
   with the same key) and lands the changed tables; of the daily table it rewrites only the buckets that have
   new rows, and to tables without a natural key it adds the new rows as a further part;
2. finds the affected tickers: those with new analyst rows, those linked (before or after) to a
   security or firm key with new rows, and those whose chained links changed; a new market-index
   row affects every security;
3. recomputes the pre-trim events of the affected tickers only, from inputs restricted to those
   tickers and to the securities and firm keys linked to them (every step of the event pipeline is
   per ticker, security or firm key, so the events are the ones a full rebuild would give);
4. replaces the affected tickers' events, recomputes the trim bounds and firm ids over the whole
   new pre-trim set, writes a new version and commits it with a one-row commit record.

Readers use the newest committed version, so a stopped refresh leaves the previous sample in place
and running it again (or twice) gives the same sample. Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.forecasts import EventTables
from panelspark.plans.links import LinkTables
from panelspark.plans.report import write_sample
from panelspark.plans.returns import DailyTables
from panelspark.plans.sample import align_events, number_firms, trim_tails
from panelspark.session import fresh_dir
from panelspark.sources.landing import land_table, new_snapshot_id
from panelspark.sources.tables import NATURAL_KEYS, SCHEMAS, VENDOR_TABLES, VendorTables, conform, nan_to_null

LINK_COLUMNS = ["gvkey", "permno", "liid", "linktype", "linkprim", "usedflag", "linkdt", "linkenddt",
                "ticker", "fdate_i", "ldate_i", "fdate_c", "ldate_c"]


#: Parts of the daily table; a security's rows are all in one.
BUCKETS = 64


class SampleStore:
    """The landed tables and the versions of the sample in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> dict | None:
        """The newest committed version: ``{"version", "snapshots"}`` or None."""
        try:
            commits = self.spark.read.parquet(f"{self.path}/commits/*")
        except AnalysisException:
            return None
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        return {"version": row[0]["version"], "snapshots": json.loads(row[0]["snapshots"])}

    def landed(self, name: str, parts: list[str]) -> DataFrame:
        """The rows of the named parts; Spark reads no other files."""
        df = self.spark.read.parquet(f"{self.path}/landing/{name}").where(F.col("snapshot").isin(parts)).drop("snapshot")
        return conform(df, SCHEMAS[name])

    def land(self, name: str, rows: DataFrame) -> list[str]:
        """Land rows as a new part, or a new part for each of their buckets; returns the parts' names."""
        snap = new_snapshot_id()
        if name != "stock_daily":
            land_table(rows, f"{self.path}/landing", name, snap)
            return [snap]
        part = F.format_string("%s-b%02d", F.lit(snap), F.pmod(F.hash("permno"), F.lit(BUCKETS)))
        rows.withColumn("snapshot", part).repartition("snapshot").write.mode("append").partitionBy("snapshot").option(
            "compression", "gzip").parquet(f"{self.path}/landing/{name}")
        return [f"{snap}-b{bucket:02d}" for bucket in range(BUCKETS)]

    def merge(self, name: str, parts: list[str], new: DataFrame) -> list[str]:
        """Merge new rows into a landed table; returns the parts it consists of afterwards."""
        key = NATURAL_KEYS.get(name)
        if not key:
            return parts + self.land(name, new)
        if name != "stock_daily":
            return self.land(name, merge_by_key(self.landed(name, parts), new, key))
        buckets = new.select(F.pmod(F.hash("permno"), F.lit(BUCKETS)).alias("b")).distinct().collect()  # at most BUCKETS
        touched = {f"-b{r['b']:02d}" for r in buckets}
        stale = [p for p in parts if p[-4:] in touched]
        landed = self.land(name, merge_by_key(self.landed(name, stale), new, key))
        return [p for p in parts if p[-4:] not in touched] + [p for p in landed if p[-4:] in touched]

    def tables(self, state: dict) -> VendorTables:
        frames = {n: self.landed(n, s) for n, s in state["snapshots"].items()}
        return VendorTables.from_frames(self.spark, frames)

    def part(self, version: str, name: str) -> str:
        return f"{self.path}/versions/{version}/{name}"

    def commit(self, version: str, snapshots: dict) -> None:
        record = self.spark.createDataFrame([(version, json.dumps(snapshots, sort_keys=True))], "version string, snapshots string")
        record.coalesce(1).write.parquet(f"{self.path}/commits/{version}")

    def sample(self) -> DataFrame:
        state = self.current()
        if state is None:
            raise FileNotFoundError(f"no committed event sample in {self.path}")
        return self.spark.read.parquet(self.part(state["version"], "sample"))


def _new_version() -> str:
    return new_snapshot_id() + "-" + uuid.uuid4().hex[:6]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _finish(store: SampleStore, version: str, aligned: DataFrame, chained: DataFrame, snapshots: dict) -> DataFrame:
    aligned = _write(aligned, store.part(version, "aligned"))
    _write(chained.select(*LINK_COLUMNS), store.part(version, "links"))
    sample = number_firms(trim_tails(aligned))
    write_sample(sample, store.part(version, "sample"))
    store.commit(version, snapshots)
    return store.spark.read.parquet(store.part(version, "sample"))


def initial_build(spark: SparkSession, tables: VendorTables, store_path: str) -> DataFrame:
    """Land the tables, build the event sample from them and commit it as the first version."""
    store = SampleStore(spark, store_path)
    state = {"snapshots": {name: store.land(name, tables.table(name)) for name in VENDOR_TABLES}}
    landed = store.tables(state)
    links = LinkTables(landed)
    events = EventTables(landed, links, DailyTables(landed))
    aligned = align_events(events.surprises, events.daily.windows)
    return _finish(store, _new_version(), aligned, links.chained, state["snapshots"])


def merge_by_key(current: DataFrame, new: DataFrame, key: tuple[str, ...] | None) -> DataFrame:
    """Upsert: rows of ``new`` replace rows of ``current`` with the same key; without a key, append."""
    if not key:
        return current.unionByName(new)
    keep = current.join(new.select(*key).distinct(), list(key), "left_anti")
    return keep.unionByName(new.select(*current.columns))


def refresh(spark: SparkSession, store_path: str, new_rows: dict[str, DataFrame]) -> DataFrame:
    """Merge ``new_rows`` (table name -> rows) into the store and refresh the event sample."""
    store = SampleStore(spark, store_path)
    state = store.current()
    if state is None:
        raise FileNotFoundError(f"no committed event sample in {store_path}")
    new = {n: nan_to_null(conform(df, SCHEMAS[n])) for n, df in new_rows.items() if n in VENDOR_TABLES}
    snapshots = dict(state["snapshots"])
    for name, rows in new.items():
        snapshots[name] = store.merge(name, snapshots[name], rows)
    current = store.tables({"snapshots": snapshots})
    links = LinkTables(current)
    chained = links.chained.select(*LINK_COLUMNS)
    old_chained = spark.read.parquet(store.part(state["version"], "links"))
    old_aligned = spark.read.parquet(store.part(state["version"], "aligned"))

    if "market_index" in new:
        affected = None  # a market return feeds every security's window
    else:
        changed_links = chained.exceptAll(old_chained).unionByName(old_chained.exceptAll(chained))
        tickers = [changed_links.select("ticker")]
        permnos = [changed_links.select("permno")]
        gvkeys = [changed_links.select("gvkey")]
        for name in ("ticker_names", "actuals", "forecasts"):
            if name in new:
                tickers.append(new[name].select("ticker"))
        for name in ("security_names", "stock_daily", "delistings", "listings"):
            if name in new:
                permnos.append(new[name].select("permno"))
        if "company_links" in new:
            permnos.append(new["company_links"].select(F.col("lpermno").alias("permno")))
            gvkeys.append(new["company_links"].select("gvkey"))
        if "fundamentals" in new:
            gvkeys.append(new["fundamentals"].select("gvkey"))
        both = chained.unionByName(old_chained).select("ticker", "permno", "gvkey")
        perm = _union(permnos).distinct()
        gv = _union(gvkeys).distinct()
        affected = _union(tickers + [
            both.join(perm, "permno", "left_semi").select("ticker"),
            both.join(gv, "gvkey", "left_semi").select("ticker"),
        ]).distinct()

    if affected is None:
        events = EventTables(current, links, DailyTables(current))
        fresh_aligned = align_events(events.surprises, events.daily.windows)
        aligned = fresh_aligned
    else:
        affected = _write(affected, f"{store.path}/work/{uuid.uuid4().hex[:12]}/tickers")
        linked = chained.join(affected, "ticker", "left_semi")
        permno_set = linked.select("permno").distinct()
        gvkey_set = linked.select("gvkey").distinct()
        restricted = VendorTables.from_frames(spark, {
            "ticker_names": current.ticker_names,
            "security_names": current.security_names,
            "company_links": current.company_links,
            "delistings": current.delistings.join(permno_set, "permno", "left_semi"),
            "stock_daily": current.stock_daily.join(permno_set, "permno", "left_semi"),
            "market_index": current.market_index,
            "listings": current.listings.join(permno_set, "permno", "left_semi"),
            "fundamentals": current.fundamentals.join(gvkey_set, "gvkey", "left_semi"),
            "actuals": current.actuals.join(affected, "ticker", "left_semi"),
            "forecasts": current.forecasts.join(affected, "ticker", "left_semi"),
        })
        events = EventTables(restricted, links, DailyTables(restricted))
        fresh_aligned = align_events(events.surprises, events.daily.windows)
        kept = old_aligned.join(affected, "ticker", "left_anti")
        aligned = kept.unionByName(fresh_aligned.select(*kept.columns))
    return _finish(store, _new_version(), aligned, chained, snapshots)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Tables of a second vendor extract and the tables they update.
UPDATES = {"stock_daily": "stock_daily_updates", "actuals": "actuals_updates", "forecasts": "forecasts_updates"}


def compare_samples(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each event's rows, mean surprise and mean abnormal return in two versions of the sample."""
    sides = {"before": before, "after": after}
    both = _union([df.select("ticker", "permno", "fpend_date", "earn_surp", "AbEvRet", F.lit(side).alias("side")) for side, df in sides.items()])

    def of(side: str, column: str):
        return F.when(F.col("side") == side, F.col(column))

    return both.groupBy("ticker", "permno", "fpend_date").agg(
        *(F.count(of(s, "side")).alias(f"events_{s}") for s in sides), *(F.avg(of(s, "earn_surp")).alias(f"surp_{s}") for s in sides),
        *(F.avg(of(s, "AbEvRet")).alias(f"ret_{s}") for s in sides))


def event_sample_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Refresh the written event sample with a second vendor extract and report each event before and after."""
    store = fresh_dir(spark, "revised-sample")
    before = initial_build(spark, VendorTables(spark, path), store)
    after = refresh(spark, store, {name: spark.read.parquet(f"{path}/{update}.parquet") for name, update in UPDATES.items()})
    return compare_samples(before, after)
