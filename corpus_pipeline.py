"""Prepare a corpus of documents for training a language model.

Stages in order: select good documents, keep one of each group of near copies, drop documents that
contain benchmark items, mask secrets, and mix the sources to their target weights. Each stage works on
all that the one before kept; its result is written as Parquet and read again by the next.

Every stage keeps the columns of the documents, also extra ones; the last adds ``copies``, how many times
the mix uses a document. Null and blank texts pass the filters and are left out of the mix, which counts
words. An empty table passes through as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.leaks import drop_leaks
from panelspark.llm.mixing import mixed_documents
from panelspark.llm.near_copies import drop_near_copies
from panelspark.llm.quality import select_by_quality
from panelspark.llm.secrets import mask_secrets
from panelspark.session import materialize, ship_package


def select_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents likely to be graded good, judged by a model fitted on the graded ones."""
    ship_package(spark)
    return select_by_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    ship_package(spark)
    return drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, exactly or with few words changed."""
    ship_package(spark)
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents and their number of copies so that the sources reach their target weights."""
    ship_package(spark)
    return mixed_documents(docs)


STAGES = [
    ("quality selection", select_good),
    ("near copies", drop_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
