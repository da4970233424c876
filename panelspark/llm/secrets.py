"""Secrets in texts: patterns that stand alone, and credentials whose parts only count together.

Strong matches are reported wherever they occur: assigned secrets (``assign``), cloud access ids
(``access``) and long hexadecimal tokens (``hex``). Weak parts are account names or ids (``login``), random
looking tokens (``opaque``) and service addresses (``endpoint``). Each is common in ordinary text, so an
opaque token is only reported with an access id, a login or an endpoint within ``SCOPE`` characters of the
same document, and the latter two only with such a token. An endpoint is an address up to its ``?`` or ``#``; what it
consists of, such as a long path, is never a token, while a key among its parameters can be one.

All steps are DataFrame functions. Positions count code points; ends are exclusive. The parts of a
document are joined by a sorted sweep that remembers the nearest complementary part on each side, so a
text with many parts never produces their pairs.

Nulls and odd rows: a null text is empty and has no spans; every row is reported, also repeated rows and
rows without an id. Other columns are ignored by the scan and kept by masking.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.tables import broadcast_if_small, clear_of
from panelspark.session import materialize

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Strong kinds in the order of reports: pattern, and the least length of the group that must reach it.
STRONG = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))" + _VALUE, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
_ADDRESS = r"\b(?:https?|ftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?|s3)://[^\s\"'<>?#]+"
_OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{28,}={0,2}"
#: Weak kinds, reported only with a complementary part in scope.
WEAK = {
    "login": (r"(?i:\b(user(?:name)?|login|account|(?:client|account|access|key)_?(?:key_?)?id))" + _VALUE, 2, 3),
    "opaque": (f"{_ADDRESS}|({_OPAQUE})", 1, 28),  # an address is passed over as a whole
    "endpoint": (_ADDRESS, 0, 10),
}
KINDS = [*STRONG, *WEAK]
#: Characters between a weak part and its complement, at most.
SCOPE = 300
#: What masked secrets are replaced with.
MASK = "[SECRET]"

_BLOCK = 256


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of a numeric array under an associative ``merge`` with zero as its start.

    Works block by block, which keeps the cost of appending to arrays low for very long ones.
    """

    def scan(items: Column, start: Column) -> Column:
        return F.aggregate(
            items, F.struct(start.alias("t"), F.expr("cast(array() as array<long>)").alias("all")),
            lambda s, x: F.struct(merge(s["t"], x).alias("t"), F.concat(s["all"], F.array(merge(s["t"], x))).alias("all")),
        )["all"]

    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")), lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))
    before = F.concat(F.array(zero), scan(F.transform(blocks, lambda b: F.aggregate(b, zero, merge)), zero))
    return F.when(F.size(values) == 0, F.expr("cast(array() as array<long>)")).when(F.size(values) <= _BLOCK, scan(values, zero)).otherwise(
        F.flatten(F.transform(F.arrays_zip(blocks.alias("b"), F.slice(before, F.lit(1), F.size(blocks)).alias("s")), lambda x: scan(x["b"], x["s"])))
    )


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches of one kind as array<struct<start, kind, end>>, the kind by its number."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    lengths = F.transform(found, lambda m: F.char_length(m).cast("long"))
    steps = F.zip_with(F.transform(F.slice(between, F.lit(1), F.size(found)), lambda p: F.char_length(p).cast("long")), lengths, lambda p, m: p + m)
    long_enough = (lambda m: F.char_length(F.regexp_extract(m, pattern, group)) >= least) if group else (lambda m: F.char_length(m) >= least)
    spans = F.zip_with(found, running(steps, lambda a, b: a + b), lambda m, end: F.struct(
        (end - F.char_length(m)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), long_enough(m).alias("ok")))
    spans = F.transform(F.filter(spans, lambda s: s["ok"]), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.expr("cast(array() as array<struct<start: bigint, kind: int, end: bigint>>)"))


def _linked(parts: DataFrame) -> DataFrame:
    """(row, linked): of exploded weak parts and access ids, the weak parts with a complementary part in scope."""
    opaque = F.col("p.kind") == KINDS.index("opaque")
    order = Window.partitionBy("row")
    before = order.orderBy("p.start", "p.kind").rowsBetween(Window.unboundedPreceding, -1)
    after = order.orderBy(F.desc("p.start"), F.desc("p.kind")).rowsBetween(Window.unboundedPreceding, -1)

    def near(other: Column) -> Column:
        back = F.col("p.start") - F.max(F.when(other, F.col("p.end"))).over(before)
        ahead = F.min(F.when(other, F.col("p.start"))).over(after) - F.col("p.end")
        return F.coalesce(back <= SCOPE, F.lit(False)) | F.coalesce(ahead <= SCOPE, F.lit(False))

    judged = parts.withColumn("near", F.when(opaque, near(~opaque)).otherwise(near(opaque)))
    return judged.where(F.col("near") & (F.col("p.kind") != KINDS.index("access"))).groupBy("row").agg(F.collect_list("p").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, strong, spans) of every row: arrays of (start, kind, end), sorted."""
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.array_sort(F.concat(*(_spans(text, k, *v) for k, v in STRONG.items())))
    weak = F.concat(*(_spans(text, k, *v) for k, v in WEAK.items()))
    both = text.rlike(_OPAQUE) & (text.rlike(STRONG["access"][0]) | text.rlike(WEAK["login"][0]) | text.rlike(WEAK["endpoint"][0]))
    scanned = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), strong.alias("strong"), F.when(both, weak).alias("weak"))
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "secrets")
    parts = F.concat("weak", F.filter("strong", lambda s: s["kind"] == KINDS.index("access")))
    linked = materialize(_linked(scanned.where("weak is not null").select("row", F.explode(parts).alias("p"))), "linked-secrets")
    spans = F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.array_sort(F.concat("strong", "linked")))
    return scanned.join(broadcast_if_small(linked), "row", "left").select("doc_id", "text_hash", "strong", spans.alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``MASK``; other rows are unchanged."""
    found = materialize(find_secrets(docs).where("size(spans) > 0").groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans")), "masks")
    found = clear_of(found.withColumn("reached", running(F.transform("spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b))), docs.columns)
    doc_id, text_hash, spans, reached = found.columns
    starts = F.transform(spans, lambda s: s["start"])
    rows = docs.join(broadcast_if_small(found), F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash)), "left")
    gaps = F.filter(
        F.zip_with(F.concat(F.array(F.lit(0).cast("long")), reached), F.concat(starts, F.array(F.char_length("text").cast("long") + 1)),
                   lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda g: (g["a"] < g["b"]) | (g["b"] == 0))
    masked = F.array_join(F.transform(gaps, lambda g: F.substring(F.col("text"), g["a"] + 1, g["b"] - g["a"])), MASK)
    return rows.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets of every document: counts of the strong kinds and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.array(*(F.lit(k) for k in KINDS))

    def text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(k) for k in STRONG), F.sha2(text("strong"), 256).alias("base_sha256"), text("spans").alias("spans"))
