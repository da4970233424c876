"""Yearly backtest of the partially pooled model: predict each year's returns from earlier years alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import bayes as B
from panelspark.plans.sample import SampleTables
from panelspark.session import materialize
from panelspark.sources.tables import VendorTables

SUMS = B.GROUP_STATS[1:]
COLUMNS = ["ticker", "permno", "fpend_date", "ea_date", "year", "train_events", "earn_surp", "AbEvRet", "pred_mean", "pred_sd", "q5", "q95", "pit"]


def backtest(sample: DataFrame, prior: B.HierPrior = B.HierPrior(), seed: int = 1234) -> DataFrame:
    """Predictive distribution of every event from the second year on, and where its return fell in it (``pit``).

    Firm statistics are summed once per year; a year's training statistics are the sums over the years before.
    The models of all years are fitted together, one Spark job a round, and one pass predicts all events.
    """
    events = materialize(sample.withColumn("year", F.year("ea_date")).where("year is not null").withColumn("rid", F.monotonically_increasing_id()), "backtest-events")
    years = sorted(r["year"] for r in events.select("year").distinct().collect())[1:]
    if not years:
        return events.where("false").select(*COLUMNS[:5], F.lit(0).cast("long").alias("train_events"), "earn_surp", "AbEvRet", *(F.lit(0.0).alias(c) for c in COLUMNS[8:]))
    yearly = B.group_statistics(events.withColumn("cell", F.struct("firm_id", "year")), "cell", "AbEvRet", "earn_surp").withColumnRenamed("g", "cell")
    later = F.explode(F.filter(F.array(*(F.lit(y) for y in years)), lambda y: y > F.col("cell.year")))
    training = materialize(yearly.select(F.col("cell.firm_id").cast("long").alias("g"), later.alias("key"), *SUMS).groupBy("key", "g").agg(
        *(F.sum(c).alias(c) for c in SUMS)), "training-statistics")
    fits = B.fit_hyperparameters_by_key(training, years, prior, seed)
    known = training.select(F.col("key").alias("_key"), F.col("g").alias("_g"), *SUMS)
    rows = events.where(F.col("year").isin(years)).join(known, (F.col("year") == F.col("_key")) & (F.col("firm_id") == F.col("_g")), "left")
    predicted = B.predict_returns_by_key(rows.select(F.col("year").cast("long").alias("key"), "rid", F.col("earn_surp").alias("x"), F.col("AbEvRet").alias("y"), *SUMS), fits)
    counts = training.groupBy(F.col("key").alias("_key")).agg(F.sum("n").cast("long").alias("train_events"))
    return events.join(predicted, "rid").join(F.broadcast(counts), F.col("year") == F.col("_key")).select(*COLUMNS)


def yearly_return_backtest(spark: SparkSession, path: str) -> DataFrame:
    """Each year's announcement returns against the model fitted to earlier years."""
    return backtest(SampleTables(VendorTables(spark, path)).sample)
