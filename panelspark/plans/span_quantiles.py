"""Quantiles of surprises and returns for any span of years, from one stored summary per year.

A summary is a KLL sketch: a few thousand values that give any quantile of the year's rows within a fixed rank error.
Sketches merge, and the merged one keeps the error, so a span's quantiles need its years' summaries alone. Each
year is a partition of the stored table; a new year is added beside the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans.sample import APPROX_PROBS, SampleTables
from panelspark.session import fresh_dir
from panelspark.sources.tables import VendorTables

COLUMNS = ("earn_surp", "AbEvRet")
#: Size parameter of the sketches. The rank error is about 2.3 / K**0.9: 0.2% of the rows.
K = 2400


def read_year_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: var, sketch, n and year."""
    return spark.read.schema("var string, sketch binary, n long, year int").parquet(path)


def add_year_summaries(events: DataFrame, path: str, stored: DataFrame | None = None) -> None:
    """Add one summary per column for each year of ``events`` to ``path``; years that ``stored`` has are skipped."""
    events = events.where(F.col("earn_surp").isNotNull() & F.col("AbEvRet").isNotNull() & F.col("ea_date").isNotNull())
    long = events.select(F.year("ea_date").alias("year"), F.explode(F.array(*(
        F.struct(F.lit(c).alias("var"), F.col(c).alias("value")) for c in COLUMNS))).alias("r")).select("year", "r.*")
    if stored is not None:
        long = long.join(stored.select("year").distinct(), "year", "left_anti")
    summaries = long.groupBy("year", "var").agg(F.kll_sketch_agg_double("value", K).alias("sketch"), F.count(F.lit(1)).alias("n"))
    summaries.write.mode("append").partitionBy("year").parquet(path)


def span_quantiles(summaries: DataFrame, probs: tuple[float, ...] = APPROX_PROBS) -> DataFrame:
    """Quantiles over every span of the stored years, from the summaries alone.

    The table of spans grows with the square of the number of years, not with the events.
    """
    years = summaries.select("year").distinct()
    spans = years.select(F.col("year").alias("first_year")).join(years.select(F.col("year").alias("last_year")), F.col("first_year") <= F.col("last_year"))
    merged = summaries.join(F.broadcast(spans), F.col("year").between(F.col("first_year"), F.col("last_year"))).groupBy(
        "var", "first_year", "last_year").agg(F.kll_merge_agg_double("sketch", K).alias("sketch"), F.sum("n").alias("n"))
    values = F.kll_sketch_get_quantile_double("sketch", F.array(*(F.lit(float(p)) for p in probs)))
    points = F.arrays_zip(F.array(*(F.lit(float(p)) for p in probs)).alias("p"), values.alias("value"))
    return merged.select("var", "first_year", "last_year", F.explode(points).alias("r"), "n").select(
        "var", "first_year", "last_year", "r.p", "r.value", "n")


def event_quantiles_by_span(spark: SparkSession, path: str) -> DataFrame:
    """Quantiles of surprise and abnormal return for every span of years, answered from stored yearly summaries."""
    target = fresh_dir(spark, "year-summaries")
    add_year_summaries(SampleTables(VendorTables(spark, path)).aligned, target)
    return span_quantiles(read_year_summaries(spark, target))
