"""Repeated passages across documents, found by hashing sentences and lines.

A unit is a line, cut further after sentence ends. Units are compared by their words alone: runs of
letters and digits with A-Z folded. Passages are one or more units side by side with ``LEAST_WORDS`` words
or more; fewer words are left alone, since ordinary prose repeats them. Of all passages with the same words,
the one earliest by document id and place stays; the others are reported with their offsets in the original
text.

Only the shortest passages that start or end with each unit are hashed. They cover every longer one, so
short sentences and lines are found wherever they repeat together, as in a list or a whole paragraph.

Counts and first places of digests are grouped with map-side combining, so a line that a third of all
documents share costs no task more than another. Nulls and odd rows: null and blank texts have no units;
documents without an id are left out; rows with the same id count as one document. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.words import NOT_ALPHANUMERIC, mix, sequence_hashes, span_hashes, text_steps, word_spans
from panelspark.session import materialize, ship_package

LEAST_WORDS = 10

_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_BLANK = np.isin(np.arange(256), [9, 11, 12, 13, 32])


def text_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start, end, word, n_words, digest) of the shortest passages that start or end with each unit.

    Offsets count code points, ends are exclusive; ``word`` is the number of the first word in its text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_steps(batch.column(1)):
                starts, ends, words = word_spans(data, offsets, NOT_ALPHANUMERIC)
                if not len(starts):
                    continue
                after = data == 10
                after[:-1] |= _SENTENCE_END[data[:-1]] & _BLANK[data[1:]]
                edges = np.unique(np.concatenate([np.flatnonzero(after) + 1, offsets]))
                first = np.searchsorted(starts, edges)
                unit = np.flatnonzero(np.diff(first))
                begin, end, rows = first[unit], first[unit + 1], np.searchsorted(offsets, edges[unit], "right") - 1
                at = np.arange(len(unit))
                pairs = np.concatenate([
                    np.column_stack([at, np.searchsorted(end, begin + least_words)]),
                    np.column_stack([np.searchsorted(begin, end - least_words, "right") - 1, at])])
                pairs = pairs[(pairs[:, 0] >= 0) & (pairs[:, 1] < len(unit))]
                i, j = np.unique(pairs[rows[pairs[:, 0]] == rows[pairs[:, 1]]], axis=0).T
                a, b, rows, after = begin[i], end[j], rows[i], edges[unit[j] + 1]
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                # A passage runs from its first word to the end of its last mark.
                stop = np.where(data[after - 1] == 10, after - 1, after)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows + row)), pa.array(chars[starts[a]] - chars[offsets[rows]]), pa.array(chars[stop] - chars[offsets[rows]]),
                     pa.array(a - words[rows]), pa.array(b - a), pa.array(sequence_hashes(span_hashes(data, starts, ends), a, b).view(np.int64))],
                    ["doc_id", "start", "end", "word", "n_words", "digest"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, end long, word long, n_words long, digest long")


def repeated_units(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start, end, n_words, first_doc_id): passages to remove, with the first document that has a part.

    Passages that overlap are reported as one.
    """
    units = materialize(text_units(docs, least_words), "units")
    firsts = units.groupBy("digest", "n_words").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = materialize(firsts, "repeated-digests")
    # Where a text repeats itself at once, the first passage stays whole.
    later = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("start") >= F.col("first.end"))
    # Both sides are sorted by digest, whatever their size; a digest that very many rows share is split by Spark.
    found = units.join(firsts.hint("merge"), ["digest", "n_words"]).where(later)
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    found = found.withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return found.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max(F.col("word") + F.col("n_words")) - F.min("word")).alias("n_words"),
        F.min("first.doc_id").alias("first_doc_id")).drop("passage")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the sentences and lines of the documents that an earlier place already has."""
    ship_package(spark)
    return repeated_units(spark.read.parquet(f"{sf_dir}/documents.parquet"))
