"""Connected components of a large link table by alternating star contraction.

Each round hooks every node's larger neighbours, then its smaller ones, to the smallest id it sees, so
paths shrink by about half a round. Minima are grouped aggregates with map-side combining and links are
joined back to them, which leaves a node with very many links to Spark's skew-join splitting. Every
round is written to shared storage: a lost executor costs a reread, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize


def _hook(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the smallest id it can reach.

    Links of a node to itself, repeated links and links with a null end are ignored; nodes without a
    link do not appear.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b and b is not null").distinct()
    before, state = None, None
    while state is None or state != before:
        links = materialize(_hook(links) if state else links, "links")
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select("b", F.col("b").alias("c")).distinct().toDF("node", "component")
    )
