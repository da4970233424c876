"""Event consensus forecasts maintained while analyst forecasts arrive as a stream.

The stream is filtered like the batch job (one-quarter-ahead US EPS forecasts of linked tickers
dated before the period end). A stateful operator keyed by (ticker, quarter) keeps each analyst's
latest forecast as Spark-managed, checkpointed state: a later revision replaces an earlier one,
repeated rows change nothing, and a straggler older than the kept forecast is ignored. Each
micro-batch then recomputes the consensus of the touched quarters with the batch code (freshness
screens and analyst counts against the static actuals) and upserts those events into the result
table, removing events that no longer qualify. After the whole stream the table equals the batch
consensus over the same forecasts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from panelspark.plans.forecasts import (
    EVENT_KEY, MIN_ANALYSTS, NEXT_QUARTER, EventTables, _in_window, consensus, drop_stale,
)
from panelspark.session import materialize
from panelspark.sources.tables import SCHEMAS, VendorTables
from panelspark.streaming.files import ARRIVAL, file_stream
from panelspark.streaming.upsert import UpsertTable

LATEST_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("fpedats", T.DateType()),
    T.StructField("estimator", T.LongType()), T.StructField("anndats", T.DateType()),
    T.StructField("anntims", T.IntegerType()), T.StructField("value", T.DoubleType()),
    T.StructField("pdf", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("estimator", T.ArrayType(T.LongType())), T.StructField("anndats", T.ArrayType(T.DateType())),
    T.StructField("anntims", T.ArrayType(T.IntegerType())), T.StructField("value", T.ArrayType(T.DoubleType())),
    T.StructField("pdf", T.ArrayType(T.StringType())),
])


def _order_key(anndats, anntims, value, pdf):
    """Latest by date, then time; remaining ties broken like ``max`` of a struct (NULL lowest)."""
    v_missing = value is None or (isinstance(value, float) and value != value)
    return (anndats, anntims, not v_missing, 0.0 if v_missing else value, pdf is not None, pdf or "")


def keep_latest(key, batches, state):
    """applyInPandasWithState body: merge new forecasts into the per-analyst latest ones and emit
    the quarter's current latest set."""
    ticker, fpedats = key
    kept: dict[int, tuple] = {}
    if state.exists:
        est, dts, tms, vals, pdfs = state.get
        for e, d, t, v, p in zip(est, dts, tms, vals, pdfs):
            kept[int(e)] = (d, t, v, p)
    for pdf in batches:
        for row in pdf.itertuples(index=False):
            value = None if pd.isna(row.value) else float(row.value)
            cand = (row.anndats, int(row.anntims), value, None if pd.isna(row.pdf) else row.pdf)
            e = int(row.estimator)
            old = kept.get(e)
            if old is None or _order_key(*cand) > _order_key(*old):
                kept[e] = cand
    ests = sorted(kept)
    state.update((
        ests, [kept[e][0] for e in ests], [kept[e][1] for e in ests],
        [kept[e][2] for e in ests], [kept[e][3] for e in ests],
    ))
    yield pd.DataFrame({
        "ticker": [ticker] * len(ests), "fpedats": [fpedats] * len(ests), "estimator": ests,
        "anndats": [kept[e][0] for e in ests], "anntims": [kept[e][1] for e in ests],
        "value": [kept[e][2] for e in ests], "pdf": [kept[e][3] for e in ests],
    })


def filtered_forecast_stream(spark: SparkSession, source: str, link_tickers: DataFrame) -> DataFrame:
    """One-quarter-ahead US EPS forecasts from a folder (or glob) of forecast files, oldest file first."""
    return file_stream(spark, SCHEMAS["forecasts"], source).drop(*ARRIVAL).where(
        (F.col("fpi") == NEXT_QUARTER) & (F.col("measure") == "EPS") & (F.col("usfirm") == 1)
        & (F.col("report_curr") == "USD") & (F.col("anndats") < F.col("fpedats")) & _in_window("fpedats")
    ).join(link_tickers, "ticker", "left_semi")


def run_streaming_consensus(spark: SparkSession, tables_path: str, source: str, result_dir: str,
                            checkpoint: str, available_now: bool = True):
    """Start (or resume, from ``checkpoint``) the streaming consensus; returns the started query."""
    static = EventTables(VendorTables(spark, tables_path))
    actuals_sec = materialize(static.actuals_sec, "stream-actuals")  # every batch reads them
    table = UpsertTable(spark, result_dir, ["ticker", "fpend_date"])
    latest = filtered_forecast_stream(spark, source, static.links.link_tickers()).groupBy("ticker", "fpedats").applyInPandasWithState(
        keep_latest, LATEST_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "latest-forecasts")
        sets = batch.withColumn("num_forecasts", F.count(F.lit(1)).over(Window.partitionBy("ticker", "fpedats")))
        touched = batch.select("ticker", F.col("fpedats").alias("fpend_date")).distinct()
        kept = sets.where(F.col("num_forecasts") >= MIN_ANALYSTS).select(
            "ticker", F.col("fpedats").alias("fpend_date"), F.col("estimator").alias("analyst"),
            F.col("anndats").alias("forecast_date"), F.col("value").alias("forecast"), "pdf", "num_forecasts")
        events = consensus(drop_stale(actuals_sec, kept))
        table.upsert(batch_id, touched, events.select(*EVENT_KEY, "median_fcast_eps", "num_forecasts"))

    writer = latest.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def consensus_table(spark: SparkSession, result_dir: str) -> DataFrame:
    table = UpsertTable(spark, result_dir, ["ticker", "fpend_date"])
    rows = table.read()
    if rows is None:
        schema = "ticker string, permno long, fpend_date date, ea_date date, actual_eps double, median_fcast_eps double, num_forecasts long"
        return spark.createDataFrame([], schema)
    return rows.select(*EVENT_KEY, "median_fcast_eps", "num_forecasts")
