"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's set is its distinct five-word shingles. Two documents are linked if their sets' Jaccard
similarity reaches the threshold; linked documents form groups, of which the smallest id is kept.

1. Each text gives its set's size, a digest, and a sketch: the k smallest shingle fingerprints.
   Documents with equal sets are one from here on.
2. The first retained values of all sketches form inverted lists. A pair at the threshold misses all
   of them with probability (1 - threshold) ** LISTED, about one in a million.
3. Within a list, the union-sketch estimate of a pair decides whether it is a candidate. Only enough
   candidates to connect the list's documents leave the task. Lists of any length are compared whole:
   long ones are cut into parts that meet pairwise in cells of bounded size.
4. Candidates connect documents to families. The full sets of a family's documents are compared
   exactly, again in cells, and only pairs that reach the threshold link documents.

Nulls and odd rows: a null or blank text has no shingles and links with nothing; a text of fewer words
than a shingle is one shingle; a null id links with nothing and is kept. Rows with the same id count as
one document for linking. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import components
from panelspark.llm.tables import broadcast_if_small, deal_pairs, key_runs
from panelspark.llm.words import shingle_sets
from panelspark.session import materialize, ship_package

#: Retained values of a sketch, and how many of them are looked up in inverted lists.
RETAINED, LISTED = 64, 10
#: Documents of one part of a long list, and shingles of one part of a large family.
LIST_PART, FAMILY_PART = 2048, 2_000_000
#: Standard deviations by which an estimate may fall short of the threshold and stay a candidate.
SLACK = 4.0

_PAD = np.iinfo(np.int64).max


def sketches(docs: DataFrame, words: int = 5, retained: int = RETAINED) -> DataFrame:
    """(doc_id, n_shingles, digest, sketch) of each document; the sketch is packed 64-bit values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept = [], [], []
            for found in shingle_sets(batch.column(1), words):
                found = found >> np.uint64(1)
                sizes.append(len(found))
                digests.append(int(np.bitwise_xor.reduce(found) ^ (found * np.uint64(0x9E3779B97F4A7C15)).sum() >> np.uint64(1)) if len(found) else None)
                kept.append(found[:retained].astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest long, sketch binary")


def connecting_links(
    values: np.ndarray, offsets: np.ndarray, test: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> list[tuple[int, int]]:
    """Links that connect sets exactly as all pairs passing ``test`` would.

    Set i holds ``values[offsets[i]:offsets[i + 1]]``. ``test(i, others, common)`` judges set i against
    others by the number of common values. A pair is only skipped when both are already connected.
    """
    n = len(offsets) - 1
    _, codes = np.unique(values, return_inverse=True)
    group, links, flags = np.arange(n), [], np.zeros(codes.max(initial=-1) + 1, bool)
    sizes = np.diff(offsets)
    for i in range(n - 1):
        others = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
        if not len(others):
            continue
        own = codes[offsets[i] : offsets[i + 1]]
        flags[own] = True
        if len(others) * 2 > n - i:
            common = np.add.reduceat(flags[codes[offsets[i + 1] :]], offsets[i + 1 : -1] - offsets[i + 1], dtype=np.int64)[others - i - 1]
        else:
            own_sizes = sizes[others]
            first = np.cumsum(own_sizes) - own_sizes
            at = np.repeat(offsets[others] - first, own_sizes) + np.arange(own_sizes.sum())
            common = np.add.reduceat(flags[codes[at]], first, dtype=np.int64)
        flags[own] = False
        close = others[common > 0]
        close = close[test(i, close, common[common > 0])] if len(close) else close
        if len(close):
            joined, first = np.unique(group[close], return_index=True)
            links += [(i, int(j)) for j in close[first]]
            group[np.isin(group, joined)] = group[i]
    return links


def _estimate(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Union-sketch estimate of the Jaccard similarity of one padded sketch with others."""
    k = len(sketch)
    both = np.sort(np.concatenate([others, np.broadcast_to(sketch, others.shape)], axis=1), axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = both[:, 1:] == both[:, :-1]
    real = both != _PAD
    within = (np.cumsum(~again, axis=1) <= k) & real
    return (again & within).sum(1) / np.maximum((~again & within).sum(1), 1)


def _candidates(threshold: float, retained: int):
    least = threshold - SLACK * float(np.sqrt(threshold * (1 - threshold) / retained))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, runs in key_runs(batches, ["value", "_cell"]):
            ids, packed, out = frame["doc_id"].to_numpy(), frame["sketch"].to_numpy(), []
            for a, b in zip(runs[:-1], runs[1:]):
                if b - a < 2:
                    continue
                sets = [np.frombuffer(x, np.int64) for x in packed[a:b]]
                sizes = np.array([len(x) for x in sets])
                padded = np.full((b - a, retained), _PAD)
                padded[np.arange(retained) < sizes[:, None]] = np.concatenate(sets)

                def near(i: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
                    passed = common >= least * np.minimum(sizes[i], sizes[others]) * 0.999
                    passed[passed] = _estimate(padded[i], padded[others[passed]]) >= least
                    return passed

                out += [(ids[a + i], ids[a + j]) for i, j in connecting_links(np.concatenate(sets), np.append(0, np.cumsum(sizes)), near)]
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return link


def _confirm(percent: int, words: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, runs in key_runs(batches, ["component", "_cell"]):
            ids, out = frame["doc_id"].to_numpy(), []
            for a, b in zip(runs[:-1], runs[1:]):
                sets = list(shingle_sets(pa.array(frame["text"].iloc[a:b], pa.large_string()), words))
                sizes = np.array([len(x) for x in sets])

                def near(i: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
                    return 100 * common >= percent * (sizes[i] + sizes[others] - common)

                out += [(ids[a + i], ids[a + j]) for i, j in connecting_links(np.concatenate(sets), np.append(0, np.cumsum(sizes)), near)]
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return link


def near_copy_groups(docs: DataFrame, percent: int = 75, words: int = 5, retained: int = RETAINED, listed: int = LISTED) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs(doc_id, text)``.

    Documents are linked if 100 * common shingles >= ``percent`` * all shingles of both.
    """
    drawn = materialize(sketches(docs, words, retained), "sketches")
    sets = materialize(
        drawn.where("digest is not null and doc_id is not null").groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.min_by("sketch", "doc_id").alias("sketch")),
        "distinct-sets",
    )

    head = F.expr(f"transform(sequence(0, least({listed}, n_shingles) - 1), i -> substring(sketch, cast(i * 8 + 1 as int), 8))")
    listed_rows = sets.select(F.col("first_id").alias("doc_id"), F.explode(head).alias("value"))
    lists = listed_rows.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    rows = (
        listed_rows.join(lists, "value").withColumn("slots", F.ceil(F.col("n") / LIST_PART))
        .join(sets.select(F.col("first_id").alias("doc_id"), "sketch"), "doc_id")
        .select("doc_id", "value", "sketch", "slots")
    )
    rows = deal_pairs(rows.withColumn("value", F.xxhash64("value")), "value", "doc_id", "slots").drop("slots")
    found = rows.repartition("value", "_cell").sortWithinPartitions("value", "_cell").mapInPandas(_candidates(percent / 100, retained), "a long, b long")
    families = materialize(components(materialize(found, "candidates")), "families")

    sizes = families.join(sets, F.col("node") == F.col("first_id")).groupBy("component").agg(F.ceil(F.sum("n_shingles") / FAMILY_PART).alias("slots"))
    members = materialize(families.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "slots"), "members")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(members), "doc_id").where("text is not null")
    texts = deal_pairs(texts, "component", "doc_id", "slots").drop("slots")
    links = texts.repartition("component", "_cell").sortWithinPartitions("component", "_cell").mapInPandas(_confirm(percent, words), "a long, b long")
    groups = materialize(components(materialize(links, "confirmed")), "groups")

    firsts = sets.join(groups, F.col("first_id") == F.col("node"), "left").select("digest", "n_shingles", F.coalesce("component", "first_id").alias("found"))
    component = F.coalesce("found", "doc_id")
    return drawn.drop("sketch").join(firsts, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose group keeps another one. Rows that share an id stay together."""
    dropped = materialize(near_copy_groups(docs).where("not kept").select("doc_id").distinct(), "dropped")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the near copies of all documents and mark the one of each group to keep."""
    ship_package(spark)
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
