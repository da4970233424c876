"""Near-duplicate embeddings by epsilon grid order.

Vectors of unit length with cosine c are sqrt(2 - 2c) apart. Rotated to the principal axes of a sample,
they are sorted by grid cells of that width on the leading axes, and cut into blocks of the sorted
sequence. Blocks, and sequences of blocks, keep the box of their vectors on the leading axes. The
join descends from the whole sequence to pairs of blocks and drops every pair of intervals whose boxes
are farther apart than the distance sought: a rotation keeps distances, so no link is lost. Only the
remaining pairs of blocks are compared, in double precision, one task holding two blocks at a time.

Equal vectors are one from the start, and a pair of blocks reports link counts and as many links as connect
its vectors, never all pairs. Vectors of different length have no angle: each length is joined on its own.
Nulls and odd rows: vectors that are null, empty, zero or hold null or
non-finite components link with nothing and form their own component; rows with the same id and equal vectors count as one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelspark.llm.components import components
from panelspark.llm.tables import broadcast_if_small, key_runs
from panelspark.session import materialize, ship_package

LEAST_COSINE = 0.9
#: Vectors that the axes are fitted on, leading axes used, vectors of a block, intervals joined into one.
SAMPLE, AXES, BLOCK, FAN = 10_000, 6, 2048, 8


def _unit(packed: np.ndarray) -> np.ndarray:
    vectors = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares in range
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _block_links(least: float):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, runs in key_runs(batches, ["a", "b"]):
            for i, j in zip(runs[:-1], runs[1:]):
                part = frame.iloc[i:j]
                unit, ids, n = _unit(part["packed"].to_numpy()), part["vec_id"].to_numpy(), part["copies"].to_numpy()
                left = (part["block"] == part["a"]).to_numpy()
                own = part["a"].iat[0] == part["b"].iat[0]
                right = left if own else ~left
                close = unit[left] @ unit[right].T >= least
                if own:
                    np.fill_diagonal(close, False)
                links = np.zeros(len(part), np.int64)
                links[left] = close @ n[right]
                if not own:
                    links[right] = n[left] @ close
                groups, before = np.arange(len(part)), None
                a, b = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
                close, a, b = close[np.ix_(a, b)], np.flatnonzero(left)[a], np.flatnonzero(right)[b]
                while len(a) and (before is None or (before != groups).any()):
                    before = groups.copy()
                    groups[a] = np.minimum(groups[a], np.where(close, groups[b], len(part)).min(1))
                    groups[b] = np.minimum(groups[b], np.where(close, groups[a][:, None], len(part)).min(0))
                found = links > 0
                yield pd.DataFrame({"vec_id": ids[found], "links": links[found], "other": ids[groups[found]]})

    return link


def principal_axes(vectors: DataFrame, count: int = AXES, limit: int = SAMPLE) -> np.ndarray:
    """Leading principal axes of at most ``limit`` of the packed vectors, one a column."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(limit).select("packed").toPandas()["packed"].to_numpy()
    if not len(sample):
        return np.zeros((0, count))
    unit = _unit(sample)
    return np.linalg.eigh(np.cov(unit.T, bias=True).reshape(unit.shape[1], -1))[1][:, ::-1][:, :count]


def close_blocks(boxes: DataFrame, distance: float) -> DataFrame:
    """(a, b), a <= b: pairs of the blocks numbered 0, 1, ... whose boxes are within ``distance``."""
    levels, size = [boxes], boxes.count()
    while size > 1:
        size = -(-size // FAN)
        edges = [f(F.col(s)[k]).alias(f"{s}{k}") for s, f in (("low", F.min), ("high", F.max)) for k in range(AXES)]
        up = levels[-1].groupBy(F.floor(F.col("block") / FAN).alias("block")).agg(*edges)
        up = up.select("block", *(F.array(*(f"{s}{k}" for k in range(AXES))).alias(s) for s in ("low", "high")))
        levels.append(materialize(up, "boxes"))
    pairs = levels[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    gap = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gap, F.lit(0.0), lambda s, x: s + x * x)
    for level in levels[-2::-1]:
        below = F.sequence(F.lit(0), F.lit(FAN - 1))
        pairs = pairs.withColumn("i", F.explode(below)).withColumn("j", F.explode(below)).select((F.col("a") * FAN + F.col("i")).alias("a"), (F.col("b") * FAN + F.col("j")).alias("b")).where("a <= b")
        for side in "ab":
            pairs = pairs.join(level.select(F.col("block").alias(side), F.col("low").alias(f"low_{side}"), F.col("high").alias(f"high_{side}")), side)
        pairs = materialize(pairs.where(apart <= distance * distance + 1e-9).select("a", "b"), "block-pairs")
    return pairs


def _links_of_length(packed: DataFrame, least: float) -> DataFrame:
    """(vec_id, n, c): links and component of vectors of one length, given as ``packed(vec_id, packed)``."""
    spark = packed.sparkSession
    distinct = materialize(packed.groupBy("packed").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    axes, width = principal_axes(distinct), float(np.sqrt(2 - 2 * least))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            at = _unit(frame["packed"].to_numpy()) @ axes if len(frame) else np.zeros((0, 1))
            yield frame.assign(at=list(at), cells=list(np.floor(at / width).astype(np.int32)))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = distinct.mapInPandas(place, "packed binary, vec_id long, copies long, at array<double>, cells array<int>")
    order = [*(F.get("cells", F.lit(k)) for k in range(AXES)), F.get("at", F.lit(0)), F.col("vec_id")]
    placed = placed.repartitionByRange(max(1, min(parts, distinct.count() // BLOCK + 1)), *order).sortWithinPartitions(*order)
    run = F.floor(F.monotonically_increasing_id() / BLOCK)  # tasks start at multiples of 2 ** 33, so no run spans two
    placed = materialize(placed.withColumn("run", run), "grid-order")
    edges = [f(F.get("at", F.lit(k))).alias(f"{s}{k}") for s, f in (("low", F.min), ("high", F.max)) for k in range(AXES)]
    boxes = placed.groupBy("run").agg(*edges)
    boxes = boxes.select("run", (F.row_number().over(Window.orderBy("run")) - 1).cast("long").alias("block"),
                         *(F.array(*(F.coalesce(f"{s}{k}", F.lit(0.0)) for k in range(AXES))).alias(s) for s in ("low", "high")))
    boxes = materialize(boxes, "boxes")
    pairs = close_blocks(boxes.drop("run"), width)
    sides = pairs.select(F.col("a").alias("block"), "a", "b").unionByName(pairs.where("a < b").select(F.col("b").alias("block"), "a", "b"))
    sides = materialize(sides.join(boxes.select("run", "block"), "block"), "block-sides")
    met = placed.select("run", "vec_id", "copies", "packed").join(broadcast_if_small(sides), "run").drop("run")
    found = materialize(met.repartition("a", "b").sortWithinPartitions("a", "b").mapInPandas(_block_links(least), "vec_id long, links long, other long"), "vector-links")
    groups = materialize(components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b"))), "vector-groups")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "packed", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "vec_id").alias("c"))
    return packed.join(classes, "packed").groupBy("vec_id").agg(F.max("n").alias("n"), F.min("c").alias("c"))


def link_vectors(rows: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``rows(vec_id, embedding)``."""
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    whole = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce((F.size("v") > 0) & whole & F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"vec_id": frame["vec_id"], "packed": [np.asarray(v, np.float64).tobytes() for v in frame["v"]]})

    packed = materialize(rows.where(usable).mapInPandas(pack, "vec_id long, packed binary").distinct(), "vectors")
    size = F.octet_length("packed")
    lengths = sorted(r["bytes"] for r in packed.select(size.alias("bytes")).distinct().collect())  # one for each model, as a rule
    linked = [_links_of_length(packed.where(size == n), least) for n in lengths] or [packed.select("vec_id", F.lit(0).alias("n"), F.col("vec_id").alias("c"))]
    linked = reduce(DataFrame.unionByName, linked).groupBy("vec_id").agg(F.max("n").alias("n"), F.min("c").alias("c"))
    linked = materialize(linked, "linked-vectors")
    component = F.coalesce("c", "vec_id")
    return rows.select("vec_id").join(broadcast_if_small(linked), "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings by cosine and mark the one of each group to keep."""
    ship_package(spark)
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
