"""A keyed result table updated from streaming micro-batches (merge on read).

Each micro-batch writes the complete new rows of the keys it touched to ``rows/<batch>-<attempt>``
and then the touched keys to ``keys/<batch>-<attempt>``; the keys folder is the commit record. A
reader keeps, for every key, the rows of the latest committed batch that touched it, so deleting a
key is touching it with no rows. A replayed batch whose keys are already committed is skipped, and
a failed attempt leaves folders that no committed key points to. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)

    def _committed(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/keys/*")
        except AnalysisException:
            return None

    def is_committed(self, batch_id: int) -> bool:
        keys = self._committed()
        return keys is not None and keys.where(F.col("_batch") == batch_id).limit(1).count() > 0

    def upsert(self, batch_id: int, touched: DataFrame, rows: DataFrame) -> None:
        """Replace the rows of the ``touched`` keys by ``rows`` (which may lack some touched keys)."""
        if self.is_committed(batch_id):
            return
        attempt = uuid.uuid4().hex[:8]
        tag = F.lit(int(batch_id)).cast("long")
        rows.withColumn("_batch", tag).withColumn("_attempt", F.lit(attempt)).write.parquet(
            f"{self.path}/rows/{batch_id:012d}-{attempt}")
        # a marker row per batch keeps the commit record non-empty even when no key was touched
        keys = touched.select(*self.key).distinct().withColumn("_marker", F.lit(False))
        marker = self.spark.range(1).select(*[F.lit(None).cast(dict(touched.dtypes)[k]).alias(k) for k in self.key],
                                             F.lit(True).alias("_marker"))
        keys.unionByName(marker).withColumn("_batch", tag).withColumn("_attempt", F.lit(attempt)).write.parquet(
            f"{self.path}/keys/{batch_id:012d}-{attempt}")

    def read(self) -> DataFrame | None:
        """Current rows: for every key, those of the latest committed batch that touched it."""
        keys = self._committed()
        if keys is None:
            return None
        keys = keys.where(~F.col("_marker"))
        latest = keys.withColumn("_last", F.max("_batch").over(Window.partitionBy(*self.key))).where(
            F.col("_batch") == F.col("_last")).select(*self.key, "_batch", "_attempt")
        rows = self.spark.read.parquet(f"{self.path}/rows/*")
        return rows.join(latest, self.key + ["_batch", "_attempt"], "left_semi").drop("_batch", "_attempt")
