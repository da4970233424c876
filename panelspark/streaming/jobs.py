"""Streaming jobs over a folder of tables: the stream source is the folder's files of one table,
read oldest first; the other tables are static. Each run keeps its checkpoint and result table in a
fresh folder under the output root and returns the result after the stream is consumed. A table may be a
single file or a folder of files; the ``*`` after its name lets a stream read either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import fresh_dir
from panelspark.streaming.consensus import consensus_table, run_streaming_consensus
from panelspark.streaming.window_returns import run_streaming_window_returns, window_returns_table


def streaming_consensus(spark: SparkSession, path: str) -> DataFrame:
    """Consensus kept current while forecasts arrive as a stream."""
    base = fresh_dir(spark, "stream-consensus")
    query = run_streaming_consensus(spark, path, f"{path.rstrip('/')}/forecasts.parquet*", f"{base}/result",
                                    f"{base}/checkpoint")
    query.awaitTermination()
    return consensus_table(spark, f"{base}/result")


def streaming_event_window_returns(spark: SparkSession, path: str) -> DataFrame:
    """Window returns kept current while daily rows arrive as a stream."""
    base = fresh_dir(spark, "stream-window-returns")
    query = run_streaming_window_returns(spark, path, f"{path.rstrip('/')}/stock_daily.parquet*", f"{base}/result",
                                         f"{base}/checkpoint")
    query.awaitTermination()
    return window_returns_table(spark, f"{base}/result")
