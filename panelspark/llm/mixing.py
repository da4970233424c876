"""Mix of document sources to target weights by Pareto order sampling.

All sources together keep the number of words of the input. Each source's share follows its weight, up
to ``MOST_COPIES`` times its own words; what is cut off goes to the other sources by their weights.

A source whose target is f times its words takes floor(f) copies of every document for certain. The
rest is a sample without replacement: documents are ranked by random odds divided by inclusion odds,

    u / (1 - u)  /  (p / (1 - p)),    u from a hash of the id,  p = f - floor(f)

and taken in that order up to the words still missing. Near the end of the budget, documents that would
overshoot it are passed over for later ones that fit.

A large source is never sorted in one task: words are first summed over narrow ranges of the rank, which
shows the range where the budget ends, and only the documents from there on are ranked one by one, a number
of them at a time. What is then left goes to later documents that fit it, in the same way, until the budget is
filled or none fits.

Nulls and odd rows: a null source is a source, sorted last; null and blank texts have size zero and are
taken zero times over; documents without an id share one random number, as do repeated ids. An empty
table gives an empty mix. Other columns are ignored by the sampling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.tables import broadcast_if_small, clear_of
from panelspark.llm.words import text_steps, word_spans
from panelspark.session import materialize, ship_package

#: Weights of the sources in their order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
SEED = 20_231
#: Ranges of the rank over which words are summed, and documents beyond the budget's end tried at a time.
RANGES, TRIED = 4096, 1000


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, text_hash): size is the number of words of the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(word_spans(data, offsets)[2]) for _, data, offsets in text_steps(batch.column(0))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))], ["doc_id", "source", "text_hash", "size"])

    return docs.select("text", F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64("text").alias("text_hash")).mapInArrow(
        count, "doc_id long, source string, text_hash long, size long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(source, source_size, target), one row per source.

    With sources sorted by cap over weight, a source is capped if its cap is at most its share of what
    the sources before it left over.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weighted = by_source.withColumn("w", F.get(F.array(*map(F.lit, weights)), (place - 1) % len(weights)))
    weighted = weighted.withColumn("cap", F.col("source_size").cast("double") * MOST_COPIES)
    order = Window.orderBy(F.col("cap") / F.col("w"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(rest), F.lit(0.0))
    judged = weighted.withColumn("capped", F.col("cap") * open_weight <= left * F.col("w"))
    free = F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    share = free * F.col("w") / F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("w"))).over(everything)
    return judged.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(share).alias("target"))


def _fill(key, rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents in rank order while they fit the words left; ``rows`` are of one source."""
    rows = rows.sort_values(["rank", "doc_id", "text_hash", "size"]).reset_index(drop=True)
    left, sizes = float(rows["left"].iat[0]), rows["size"].to_numpy()
    total = np.cumsum(sizes)
    sure = int(np.searchsorted(total, left, "right"))
    taken = np.arange(len(rows)) < sure
    left -= total[sure - 1] if sure else 0
    for i in range(sure, len(rows)):
        if sizes[i] <= left:
            taken[i], left = True, left - sizes[i]
    return rows.loc[taken].groupby(["source", "doc_id", "text_hash"], dropna=False, as_index=False)["size"].sum()


def _ranges_to_fill(fits: DataFrame) -> DataFrame:
    """(_source, _range, inside, tried, left, most): ranges whose documents of up to ``most`` words all fit the
    budget, and those after them to try one by one with the words ``left``."""
    sums = fits.groupBy("source", "range").agg(F.sum("size").alias("words"), F.count("*").alias("n"), F.first("budget").alias("budget"))
    order = Window.partitionBy("source").orderBy("range")
    sums = sums.withColumn("through", F.sum("words").over(order)).withColumn("docs_through", F.sum("n").over(order))
    ends = F.min(F.when(F.col("through") > F.col("budget"), F.col("docs_through"))).over(Window.partitionBy("source"))
    sums = sums.withColumn("inside", F.col("through") <= F.col("budget")).withColumn("tried", ~F.col("inside") & (F.col("docs_through") - F.col("n") < ends + TRIED))
    left = F.col("budget") - F.coalesce(F.max(F.when(F.col("inside"), F.col("through"))).over(Window.partitionBy("source")), F.lit(0))
    return sums.select(F.col("source").alias("_source"), F.col("range").alias("_range"), "inside", "tried", left.alias("left"), F.col("budget").alias("most")).where("inside or tried")


def sample_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(doc_id, text_hash, size, source_size, target, copies, taken) of every document."""
    sizes = materialize(word_counts(docs), "sizes")
    sources = materialize(source_targets(sizes, weights), "targets").withColumnRenamed("source", "_source")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    u = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    odds = (u / (1 - u)) / (F.col("p") / (1 - F.col("p")))
    ranked = (
        sizes.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("whole", F.floor(copies + 1e-12)).withColumn("p", F.greatest(copies - F.col("whole"), F.lit(0.0)))
        .withColumn("rank", F.when(F.col("p") > 1e-12, odds / (1 + odds)))
        .withColumn("range", F.floor(F.col("rank") * RANGES))
    )
    left = sources.select("_source", F.lit(-1).cast("long").alias("after"), (F.col("target") - F.floor(copies + 1e-12) * F.col("source_size")).alias("budget"))
    ranges, chosen = [], []
    while not ranges or not left.isEmpty():
        fits = ranked.where("rank is not null and size > 0").join(
            broadcast_if_small(left), F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") > F.col("after")) & (F.col("size") <= F.col("budget"))).drop("_source")
        ranges.append(materialize(_ranges_to_fill(fits), "ranges"))
        tried = ranges[-1].where("tried")
        last = fits.join(broadcast_if_small(tried), F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        last = last.select("source", "doc_id", "text_hash", "size", "rank", "left").groupBy("source").applyInPandas(_fill, "source string, doc_id long, text_hash long, size long")
        chosen.append(materialize(last, "last-range").toDF("_s", "_id", "_hash", "_size"))
        words = chosen[-1].groupBy("_s").agg(F.sum("_size").alias("words"))
        left = tried.groupBy("_source").agg(F.max("_range").alias("after"), F.first("left").alias("left")).join(words, F.col("_source").eqNullSafe(F.col("_s")), "left")
        left = materialize(left.select("_source", "after", (F.col("left") - F.coalesce("words", F.lit(0))).alias("budget")).where("budget >= 1"), "left")
    ranges, chosen = reduce(DataFrame.unionByName, ranges), reduce(DataFrame.unionByName, chosen).drop("_size").withColumn("chosen", F.lit(1))
    ranges = ranges.drop("left")
    placed = ranked.join(broadcast_if_small(ranges), F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")) & (F.col("size") > 0) & (F.col("size") <= F.col("most")), "left")
    out = placed.join(broadcast_if_small(chosen), F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash")) & F.col("source").eqNullSafe(F.col("_s")) & F.col("tried"), "left")
    total = (F.col("whole") + F.when(F.col("inside"), 1).otherwise(F.coalesce("chosen", F.lit(0)))).cast("long")
    return out.select("doc_id", "source", "text_hash", "size", "source_size", "target", total.alias("copies"), (total * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The documents of the mix with the number of ``copies`` of each (a column of that name is replaced)."""
    mix = materialize(sample_mix(docs, weights).where("copies > 0 and size > 0").groupBy("doc_id", "source", "text_hash").agg(F.max("copies").alias("copies")), "mix")
    mix = clear_of(mix, docs.columns)
    doc_id, source, text_hash, copies = mix.columns
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash)) & F.col("source").eqNullSafe(F.col(source))
    return docs.join(broadcast_if_small(mix), same).select(*(c for c in docs.columns if c != "copies"), F.col(copies).alias("copies"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to the sources' target weights; reports the words taken of each document."""
    ship_package(spark)
    return sample_mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_hash", "source", "copies")
