"""Files of a table read as a stream, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.sources.tables import nan_to_null

#: A micro-batch takes files up to this size (at least one), so that a table of many files needs few batches.
BATCH_BYTES = 1 << 30
#: Place of a row in the stream: its file's time and name, and its place there.
ARRIVAL = ["file_time", "file_name", "file_row"]


def file_stream(spark: SparkSession, schema: T.StructType, source: str) -> DataFrame:
    """The rows of a folder (or glob) of Parquet files, with the columns of ``ARRIVAL`` for the order within a batch."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).option("latestFirst", False).parquet(source)
    return nan_to_null(stream.select(
        "*", F.col("_metadata.file_modification_time").alias("file_time"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.row_index").alias("file_row")))
