"""Exact global order statistics without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task. Instead rows are
range-partitioned and sorted within partitions; each row's position is its record number inside the
partition plus the row count of all earlier partitions. The per-partition counts form a table with
one row per partition, a size bounded by the partition count, so it is broadcast.

On top of positions: exact quantiles (linear interpolation between order statistics, the rule
``1 + p (n - 1)``), average ranks with ties, cumulative counts and dense ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize

POS = "_pos"

def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    num_partitions: int | None = None,
    name: str = POS,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ascending, nulls first).

    Rows tied on ``order`` get distinct, arbitrary positions among themselves. A hash of the whole
    row is appended to the sort key, so a value shared by many rows still spreads over several range
    partitions (only exact copies stay together).
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_spread")
    n_parts = _partition_count(df, num_partitions)
    ranged = (
        df.withColumn("_spread", spread)
        .repartitionByRange(n_parts, *keys, F.col("_spread"))
        .sortWithinPartitions(*keys, F.col("_spread"))
        .withColumn("_pid", F.spark_partition_id())
    )
    # monotonically_increasing_id numbers rows within a partition in iteration (sorted) order,
    # with the partition index in the upper 31 bits. Both numbers are written with the rows: counting
    # and numbering then read one and the same partitioning, whatever Spark recomputes or reuses.
    ranged = materialize(ranged.withColumn(
        "_rec", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    ).drop("_spread"), "positions")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # Bounded by the partition count: a window over it is a tiny single task.
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_before"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_before") + F.col("_rec") + 1)
        .drop("_pid", "_rec", "_before")
    )


def quantile_positions(n: Column, p: float) -> tuple[Column, Column, Column]:
    """Lower and upper order-statistic positions and the interpolation weight for ``1 + p (n - 1)``."""
    h = F.lit(1.0) + F.lit(float(p)) * (n - F.lit(1))
    lo = F.floor(h).cast("long")
    hi = F.ceil(h).cast("long")
    return lo, hi, h - lo


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """One-row DataFrame: ``n`` (non-NULL values) and one column per probability.

    Quantiles interpolate linearly between sorted values at position ``1 + p (n - 1)``; NULL when
    there are no values. Positions are written once; a scalar count and a
    filter that keeps at most two rows per probability before the final aggregate.
    """
    names = list(names) if names else [f"q{p}" for p in probs]
    values = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    pos = global_positions(values, ["_v"], num_partitions)
    n = pos.select(F.count(F.lit(1))).scalar()
    wanted = []
    parts = []
    for p in probs:
        lo, hi, w = quantile_positions(n, p)
        wanted += [lo, hi]
        parts.append((lo, hi, w))
    picked = pos.where(F.col(POS).isin(*wanted))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (lo, hi, _w) in enumerate(parts):
        aggs.append(F.max(F.when(F.col(POS) == lo, F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col(POS) == hi, F.col("_v"))).alias(f"_hi{i}"))
    agg = picked.agg(*aggs)
    out = [n.alias("n")]
    for i, (name, (_lo, _hi, w)) in enumerate(zip(names, parts)):
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo_v + w * (hi_v - lo_v)).alias(name))
    return agg.select(*out)


def average_rank(df: DataFrame, col: str, name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the ascending rank of ``col`` where tied values share the mean of their positions.

    Rows with NULL ``col`` get a NULL rank. The tie blocks are found with an aggregate by value,
    which combines partially before shuffling, so a heavily repeated value costs one small row.
    Ranks join back on the value itself, so ``df`` should be deterministic (read from storage, not a
    floating aggregate that could be recomputed with different rounding).
    """
    base = df.where(F.col(col).isNotNull())
    pos = global_positions(base.select(F.col(col).alias("_v")), ["_v"], num_partitions)
    blocks = pos.groupBy("_v").agg(((F.min(POS) + F.max(POS)) / 2.0).alias(name))
    return df.join(blocks, df[col].eqNullSafe(blocks["_v"]) & df[col].isNotNull(), "left").drop("_v")


def count_at_or_below(df: DataFrame, col: str, name: str = "c", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the number of rows whose ``col`` is less than or equal to the row's own value."""
    base = df.where(F.col(col).isNotNull())
    pos = global_positions(base.select(F.col(col).alias("_v")), ["_v"], num_partitions)
    blocks = pos.groupBy("_v").agg(F.max(POS).alias(name))
    return df.join(blocks, df[col] == blocks["_v"], "left").drop("_v")


def dense_ids(df: DataFrame, key: str, name: str = "id", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..J, the position of the row's key among the distinct keys in ascending order.

    Strings compare in binary (UTF-8 byte) order. Distinct keys are numbered with global positions
    and joined back on the key.
    """
    keys = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    ids = global_positions(keys, ["_k"], num_partitions).select("_k", F.col(POS).cast("int").alias(name))
    return df.join(ids, df[key] == ids["_k"], "left").drop("_k")


def type7_percentile(col: str, probs: Sequence[float]) -> Column:
    """Per-group exact quantiles (array), linear interpolation at ``1 + p (n - 1)``.

    For groups of bounded size only (the aggregate keeps each group's values in one task).
    """
    return F.percentile(F.col(col), F.array(*[F.lit(float(p)) for p in probs]))


def grouped_exact_quantiles(
    df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float], names: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Exact per-group quantiles for groups of any size (``1 + p (n - 1)`` interpolation).

    Rows are numbered in the global order of (group, value), so each group's values occupy a
    contiguous run of positions; a per-group aggregate gives each run's start and length, and only
    the rows at the wanted positions reach the final aggregate. No group is gathered into one task.
    Output: ``by`` columns, ``n`` and one column per probability.
    """
    names = list(names) if names else [f"q{p}" for p in probs]
    values = df.select(*by, F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    pos = global_positions(values, [*by, "_v"], num_partitions)
    groups = pos.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min(POS).alias("_first"))
    joined = pos.join(groups, list(by)).withColumn("_rel", F.col(POS) - F.col("_first") + 1)
    n = F.col("_n")
    conds = []
    aggs = [F.first("_n").alias("n")]
    weights = []
    for i, p in enumerate(probs):
        lo, hi, w = quantile_positions(n, p)
        conds += [F.col("_rel") == lo, F.col("_rel") == hi]
        aggs.append(F.max(F.when(F.col("_rel") == lo, F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col("_rel") == hi, F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.first(w).alias(f"_w{i}"))
        weights.append(w)
    keep = conds[0]
    for c in conds[1:]:
        keep = keep | c
    agg = joined.where(keep).groupBy(*by).agg(*aggs)
    out = [F.col(b) for b in by] + [F.col("n")]
    for i, name in enumerate(names):
        out.append((F.col(f"_lo{i}") + F.col(f"_w{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    return agg.select(*out)


def with_scalar_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row DataFrame to every row of ``df``.

    The row is a scalar subquery (evaluated once, then a literal in the projection), so there is no
    join and no single-partition window.
    """
    packed = one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("_row")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])
