"""Toxicity of documents and the sentences that cause it, learnt from document labels alone.

A document is a bag of sentences (multiple-instance learning). Each sentence gets a probability of being
toxic from a logistic score over its distinct words, hashed to one of 2**18 weights, and a document is
toxic if any of its sentences is (noisy-or), or by a small probability that no sentence explains:

    P(document) = 1 - (1 - leak) * product over its sentences of (1 - P(sentence))

Weights are fitted to document labels through this formula, so the model finds by itself which sentences
of a toxic document are to blame. A sentence ends at ``.``, ``!`` or ``?`` before white space and at a line
break; a text without such marks is one sentence.

The model is fitted on at most ``SAMPLE`` labelled documents, chosen by a hash of their id; every document is
scored over its whole text. Odd rows: a null text and one without words have no sentences and get the leak
alone; rows without an id are scored too; a document labelled several times counts as toxic if one
label says so; without any labels every document scores the prior of an empty sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.words import NOT_ALPHANUMERIC, SPACE, span_hashes, text_steps, word_spans
from panelspark.session import ship_package

#: Labelled documents the model is fitted on, at most.
SAMPLE = 10_000
#: Weights of the hashed words.
BUCKETS = 1 << 18
#: A document is called toxic, and a sentence offending, from this probability on.
LEAST = 0.3
#: Score and offending sentences (places in characters, end exclusive) of a document.
RESULT = "score double, sentences array<struct<start int, end int, score double>>"

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


@dataclass
class Sentences:
    """Sentences of one step of texts, and their distinct words as (sentence, bucket) pairs."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word_sentence: np.ndarray
    word_bucket: np.ndarray
    rows: int


def sentences(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[Sentences]:
    """Split whole texts into sentences; with ``wanted`` (one flag per bucket) other words are left out."""
    for _, data, offsets in text_steps(column):
        starts, ends, first = word_spans(data, offsets, NOT_ALPHANUMERIC)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        mark = data == 10
        mark[:-1] |= _ENDS[data[:-1]] & SPACE[data[1:]]
        marks = np.cumsum(mark)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (marks[1:] != marks[:-1])
        number = np.cumsum(new) - 1
        opening = np.flatnonzero(new)
        closing = np.append(opening[1:], len(starts)) - 1 if len(opening) else opening
        chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        before = chars[offsets[rows[opening]]]
        bucket = (span_hashes(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
        if wanted is not None:
            keep = wanted[bucket]
            number, bucket = number[keep], bucket[keep]
        pairs = np.unique(number * BUCKETS + bucket)
        yield Sentences(rows[opening], chars[starts[opening]] - before, chars[ends[closing]] - before,
                        pairs // BUCKETS, pairs % BUCKETS, len(offsets) - 1)


@dataclass
class ToxicityModel:
    """Word weights, the score of a sentence without any, and the leak as -log(1 - probability)."""

    weights: np.ndarray
    base: float
    leak: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        return self.base + np.bincount(found.word_sentence, self.weights[found.word_bucket], len(found.row))


def fit_noisy_or(doc: np.ndarray, sentence: np.ndarray, bucket: np.ndarray, toxic: np.ndarray,
                 steps: int = 300, rate: float = 0.1, shrink: float = 5e-5) -> ToxicityModel:
    """Maximum likelihood of the document labels with an absolute-value penalty on the weights.

    ``doc`` names the document of each sentence, ``sentence`` and ``bucket`` the words of each sentence.
    With z the sentence scores, -log(1 - P(document)) is ``leak + sum(log(1 + exp(z)))``, through which the
    proximal Adam steps go. Words in fewer than 3 sentences are left out. The base score and the leak stay
    at their start, which blames the sentences, for the first half of the steps: free from the start, the
    leak would explain all labels before any word has a weight.
    """
    n, used = len(toxic), np.flatnonzero(np.bincount(bucket, minlength=BUCKETS) >= 3)
    at = np.full(BUCKETS, -1)
    at[used] = np.arange(len(used))
    sentence, word = sentence[at[bucket] >= 0], at[bucket][at[bucket] >= 0]
    prior = (toxic.sum() + 0.5) / (n + 1)
    free = np.array([np.log(prior * n / (2 * max(len(doc), 1))), np.log(prior / 2)])  # base score, log of the leak
    w = np.zeros(len(used))
    moments = [(np.zeros(len(x)), np.zeros(len(x))) for x in (w, free)]
    for step in range(1, steps + 1):
        z = free[0] + np.bincount(sentence, w[word], len(doc))
        total = np.exp(free[1]) + np.bincount(doc, np.logaddexp(0, z), n)
        by_total = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(total, 50)), 1e-9), 1.0) / n
        by_score = by_total[doc] / (1 + np.exp(-np.clip(z, -50, 50)))
        by_free = np.array([by_score.sum(), by_total.sum() * np.exp(free[1])])
        for x, gradient, (m, v) in ((w, np.bincount(word, by_score[sentence], len(w)), moments[0]), (free, by_free, moments[1])):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            scale = np.sqrt(v / (1 - 0.99**step)) + 1e-6
            if x is free and step <= steps // 2:
                continue
            x -= rate * m / (1 - 0.9**step) / scale
            if x is w:
                x[:] = np.sign(x) * np.maximum(np.abs(x) - rate * shrink / scale, 0)
    weights = np.zeros(BUCKETS)
    weights[used] = w
    return ToxicityModel(weights, free[0], float(np.exp(free[1])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> ToxicityModel:
    """Fit the model on at most ``limit`` labelled documents. Only their hashed words reach the driver."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found in sentences(batch.column(0)):
                cut = np.searchsorted(found.row[found.word_sentence], np.arange(found.rows + 1))
                lists = [pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(v, pa.int32())) for v in (found.word_sentence, found.word_bucket)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, found.rows), *lists], ["toxic", "sentence", "bucket"])
                row += found.rows

    sample = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .join(docs.where("doc_id is not null").select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    got = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").mapInArrow(
        words, "toxic int, sentence array<int>, bucket array<int>").toArrow()
    toxic = got.column("toxic").to_numpy() > 0
    if not len(toxic):
        return ToxicityModel(np.zeros(BUCKETS), -10.0, 0.01)
    sentence, bucket = (got.column(c).combine_chunks() for c in ("sentence", "bucket"))
    rows = np.repeat(np.arange(len(toxic)), np.diff(sentence.offsets.to_numpy()))
    keys = rows * (1 << 32) + sentence.flatten().to_numpy()
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return fit_noisy_or(rows[new], np.cumsum(new) - 1, bucket.flatten().to_numpy().astype(np.int64), toxic)


def toxicity(model: ToxicityModel, spark: SparkSession, least: float = LEAST):
    """A function of a text column giving a struct: the document's ``score`` and its offending ``sentences``."""
    used = np.flatnonzero(model.weights)
    sent = spark.sparkContext.broadcast((used, model.weights[used], model.base, model.leak))

    @F.arrow_udf(RESULT)
    def judge(text: pa.Array) -> pa.Array:
        used, weights, base, leak = sent.value
        known = ToxicityModel(np.zeros(BUCKETS), base, leak)
        known.weights[used] = weights
        scores, cuts, spans = [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros((0, 3))]
        for found in sentences(text, known.weights != 0):
            z = known.sentence_scores(found)
            scores.append(-np.expm1(-leak - np.bincount(found.row, np.logaddexp(0, z), found.rows)))
            p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
            bad = np.flatnonzero(p >= least)
            cuts.append(cuts[-1][-1] + np.searchsorted(found.row[bad], np.arange(1, found.rows + 1)))
            spans.append(np.column_stack([found.start[bad], found.end[bad], p[bad]]))
        start, end, p = np.concatenate(spans).T
        parts = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(p)], ["start", "end", "score"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(cuts), pa.int32()), parts)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), lists], ["score", "sentences"])

    return judge


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the fit: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents by a model fitted without the held-out labels.

    Columns: doc_id, held_out, score, predicted (1 from ``LEAST`` on) and the offending sentences.
    """
    judge = toxicity(fit_toxicity(docs, labels.where(~held_out(F.col("doc_id")))), docs.sparkSession)
    judged = docs.select("doc_id", judge("text").alias("_judged"))
    return judged.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "_judged.score",
        (F.col("_judged.score") >= LEAST).cast("int").alias("predicted"), "_judged.sentences",
    )


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document of ``documents.parquet``, learnt from ``labels.parquet``."""
    ship_package(spark)
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
