"""Quality selection by ordinal regression on graded documents.

Grades are ordered: 0 abusive, 1 poor, 2 good. One weight vector over hashed text features gives a
score; ordered thresholds cut it into grades (cumulative logit):

    P(grade <= g) = sigmoid(threshold[g] - score)

from which a document gets its expected grade and its tail probability P(grade = 2). Features are the
distinct words of the text, the beginnings of its longer words (by the logarithm of their count), the
marks between words (as shares of all gaps) and the share of words that repeat the word before, each
hashed to one of 2**18 weights.

The model is fitted on at most ``SAMPLE`` graded documents, chosen by a hash of their id; every document
is scored. Nulls and odd rows: a null text and one without words have nothing
against them and get the highest grade; rows without an id are scored too; a document graded several
times enters the sample with its lowest grade; with no graded documents at all nothing can be told apart and every document is selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.words import NOT_ALPHANUMERIC, span_hashes, text_steps, word_spans
from panelspark.session import ship_package

#: Graded documents the model is fitted on, at most.
SAMPLE = 10_000
#: Weights of the hashed text features.
BUCKETS = 1 << 18
#: A document is selected if its probability of the highest grade reaches this.
LEAST_TAIL = 0.5
#: Weight of a feature that is present in a share of all gaps, at a share of one.
SHARE_SCALE = 8.0

#: Bytes of a longer word that count as its beginning.
STEM_BYTES = 6

def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Features of each step of rows: (row in step, bucket, value, rows of the step).

    With ``wanted`` (one flag per bucket), features of other buckets are left out.
    """
    for _, data, offsets in text_steps(column):
        starts, ends, first = word_spans(data, offsets, NOT_ALPHANUMERIC)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        words = span_hashes(data, starts, ends)
        within = np.flatnonzero(rows[1:] == rows[:-1])
        gaps = span_hashes(data, ends[within], starts[within + 1], fold_case=False)
        again = within[words[within] == words[within + 1]]

        def bucket(hashes: np.ndarray, kind: int) -> np.ndarray:
            return ((hashes ^ np.uint64(kind)) % np.uint64(BUCKETS)).astype(np.int64)

        def counted(at: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            if wanted is not None:
                at, buckets = at[wanted[buckets]], buckets[wanted[buckets]]
            pairs, n = np.unique(at * BUCKETS + buckets, return_counts=True)
            return pairs // BUCKETS, pairs % BUCKETS, n

        word_rows, word_buckets, n = counted(rows, bucket(words, 0))
        long = np.flatnonzero(ends - starts > STEM_BYTES)
        stem_rows, stem_buckets, stems = counted(rows[long], bucket(span_hashes(data, starts[long], starts[long] + STEM_BYTES), 2))
        sizes = np.maximum(np.bincount(rows[within], minlength=len(offsets) - 1), 1)
        share_rows, share_buckets, shares = counted(
            np.concatenate([rows[within], rows[again]]),
            np.concatenate([bucket(gaps, 1), np.full(len(again), 7, np.int64)]),
        )
        yield (
            np.concatenate([word_rows, stem_rows, share_rows]), np.concatenate([word_buckets, stem_buckets, share_buckets]),
            np.concatenate([np.ones(len(n)), np.log2(1 + stems), SHARE_SCALE * shares / sizes[share_rows]]), len(offsets) - 1,
        )


@dataclass
class OrdinalModel:
    """Shared weights and ordered thresholds of the cumulative-link regression."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= g) for every score and every grade but the highest."""
        return 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -50, 50)))


def fit_ordinal(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray,
                steps: int = 250, rate: float = 0.05, shrink: float = 2e-3) -> OrdinalModel:
    """Maximum likelihood with an absolute-value penalty, by proximal Adam steps over all graded rows.

    Thresholds are the first one plus positive gaps, which keeps them in order. The penalty holds a
    weight at zero if its feature's values sum to less than ``shrink`` a row, so those are left out first.
    """
    n, levels = len(grades), 3
    frequent = (np.bincount(buckets, values, BUCKETS) > shrink * n)[buckets]
    rows, buckets, values = rows[frequent], buckets[frequent], values[frequent]
    used, at = np.unique(buckets, return_inverse=True)
    w = np.zeros(len(used))
    share = np.cumsum(np.bincount(grades, minlength=levels) + 1.0)[:-1] / (n + levels)
    cut = np.log(share / (1 - share))
    free = np.array([cut[0], *np.log(np.maximum(np.diff(cut), 1e-2))])
    moments = [np.zeros(len(w)), np.zeros(len(w)), np.zeros(len(free)), np.zeros(len(free))]
    for step in range(1, steps + 1):
        cut = free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])
        below = OrdinalModel(w, cut).at_most(np.bincount(rows, values * w[at], n))
        below = np.column_stack([np.zeros(n), below, np.ones(n)])
        slope = below * (1 - below)
        i = np.arange(n)
        p = np.maximum(below[i, grades + 1] - below[i, grades], 1e-12)
        upper, lower = slope[i, grades + 1] / p, slope[i, grades] / p
        by_score = (upper - lower) / n
        by_cut = np.array([(lower[grades == g + 1].sum() - upper[grades == g].sum()) / n for g in range(levels - 1)])
        by_free = np.array([by_cut.sum(), *(np.exp(free[k]) * by_cut[k:].sum() for k in range(1, levels - 1))])
        for x, gradient, m, v in ((w, np.bincount(at, values * by_score[rows], len(w)), *moments[:2]), (free, by_free, *moments[2:])):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            scale = np.sqrt(v / (1 - 0.99**step)) + 1e-6
            x -= rate * m / (1 - 0.9**step) / scale
            if x is w:
                x[:] = np.sign(x) * np.maximum(np.abs(x) - rate * shrink / scale, 0)
    weights = np.zeros(BUCKETS)
    weights[used] = w
    return OrdinalModel(weights, free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))]))


def graded_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """(doc_id, grade) of at most ``limit`` labelled documents: 0 if toxic, else 1 or 2 by quality."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    return (
        labels.where("doc_id is not null and (toxic is not null or quality is not null)").select("doc_id", grade.alias("grade"))
        .join(docs.where("doc_id is not null").select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> OrdinalModel:
    """Fit the model on the graded sample. Only hashed features of the sample reach the driver."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for at, buckets, values, n in text_features(batch.column(0)):
                order = np.argsort(at, kind="stable")
                cuts = pa.array(np.searchsorted(at[order], np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(row, n), pa.ListArray.from_arrays(cuts, pa.array(buckets[order], pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(values[order], pa.float32()))], ["grade", "buckets", "values"])
                row += n

    sample = F.broadcast(graded_sample(docs, labels, limit))  # at most ``limit`` rows
    got = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "grade").mapInArrow(
        features, "grade int, buckets array<int>, values array<float>").toArrow()
    if not got.num_rows:
        return OrdinalModel(np.zeros(BUCKETS), np.array([-2.0, -1.0]))
    buckets, values = (got.column(c).combine_chunks() for c in ("buckets", "values"))
    rows = np.repeat(np.arange(got.num_rows, dtype=np.int32), np.diff(buckets.offsets.to_numpy()))
    return fit_ordinal(rows, buckets.flatten().to_numpy(), values.flatten().to_numpy(), got.column("grade").to_numpy().astype(np.int64))


def quality_scores(model: OrdinalModel, spark: SparkSession):
    """A function of a text column giving ``expected_grade`` and ``tail_probability`` as a struct."""
    used = np.flatnonzero(model.weights)
    sent = spark.sparkContext.broadcast((used, model.weights[used], model.thresholds))

    @F.arrow_udf("expected_grade double, tail_probability double")
    def scores(text: pa.Array) -> pa.Array:
        used, weights, thresholds = sent.value
        dense = np.zeros(BUCKETS)
        dense[used] = weights
        found = [np.bincount(at, values * dense[buckets], n) for at, buckets, values, n in text_features(text, dense != 0)]
        found = np.concatenate([np.zeros(0), *found])
        worded = pc.match_substring_regex(text.fill_null(""), r"[0-9A-Za-z]|[^\x00-\x7F]").to_numpy(zero_copy_only=False)
        below = OrdinalModel(dense, thresholds).at_most(np.where(worded, found, np.inf))
        return pa.StructArray.from_arrays([pa.array(thresholds.size - below.sum(1)), pa.array(1 - below[:, -1])], ["expected_grade", "tail_probability"])

    return scores


def select_by_quality(docs: DataFrame, labels: DataFrame, least: float = LEAST_TAIL) -> DataFrame:
    """The documents whose probability of the highest grade is at least ``least``; all columns stay."""
    scores = quality_scores(fit_quality(docs, labels), docs.sparkSession)
    return docs.where(scores("text")["tail_probability"] >= least)


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the documents likely to be graded good: (doc_id, expected_grade, tail_probability)."""
    ship_package(spark)
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = quality_scores(fit_quality(docs, labels), spark)
    return docs.select("doc_id", scores("text").alias("s")).select("doc_id", "s.*").where(F.col("tail_probability") >= LEAST_TAIL)
