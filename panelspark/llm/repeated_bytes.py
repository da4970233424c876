"""Removal of byte strings that an earlier document already has.

Of every string of ``LEAST`` bytes that starts in several documents, the occurrences in the document with the
smallest id stay; all others are removed, overlaps included.

1. Every such string has a smallest fingerprint among its substrings of ``ANCHOR`` bytes: its anchor. Strings
   with the same anchor side by side form a block. Equal strings have equal anchors, so only blocks of one
   anchor need to meet. Their fingerprints are shuffled, about one for 17 bytes of text.
2. A block that a smaller document has in full is removed. Of blocks that differ but share an anchor, about
   one in 25, the bytes are fetched.
3. An enhanced suffix array over the blocks of each anchor gives their maximal repeats with all occurrences,
   and each repeat is removed from all but its smallest document.

Records travel packed by bucket; the number of buckets follows the size of the texts. Blocks that documents
read in one step share are settled there, so a passage that very many documents share sends few records.
Texts are shuffled by document once, for fetching blocks and for removing spans, at every size.
Nulls and odd rows: a null text is empty and loses nothing; documents without an id are kept whole and
remove nothing; rows with the same id count as one document, and spans found in one apply to all of them,
up to their lengths. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.suffix_intervals import Repeats, maximal_repeats
from panelspark.llm.tables import key_runs
from panelspark.llm.words import span_hashes, text_steps
from panelspark.session import materialize, ship_package

LEAST, ANCHOR = 50, 20
#: Text bytes whose block records share a bucket, and block records that a task collects before it sends them.
BUCKET_BYTES, SENT_RECORDS = 4 << 20, 1 << 19
#: Bytes of blocks that are compared in one step; the blocks of one anchor stay together.
STEP_BYTES = 1 << 18

_RECORD = {"key": np.int64, "block": np.int64, "doc": np.int64, "start": np.int32, "size": np.int32}
_PACKED = "bucket long, " + ", ".join(f"{c} binary" for c in _RECORD)


def text_blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor fingerprint, row, start, end) of each run of ``LEAST``-byte strings with one anchor."""
    if len(data) < LEAST:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    at = np.arange(len(data) - ANCHOR + 1)
    least, width = span_hashes(data, at, at + ANCHOR, fold_case=False), 1
    while width < LEAST - ANCHOR + 1:
        step = min(width, LEAST - ANCHOR + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) + LEAST <= offsets[row + 1])
    least, row = least[at], row[at]
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]))[: len(at)])
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return least[first], row[first], at[first], at[last] + LEAST


def _pack(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row a bucket, its records packed by column in the order of documents.

    First come the lowest bytes of all values, then the next ones, and so on: the high bytes hardly differ, so
    they compress to almost nothing on their way.
    """
    order = np.lexsort([columns["doc"], buckets])
    found, first = np.unique(buckets[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    packed = {c: v[order].astype(_RECORD[c]).view(np.uint8).reshape(len(order), -1) for c, v in columns.items()}
    return pd.DataFrame({"bucket": found, **{c: [v[a:b].T.tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for c, v in packed.items()}})


def _unpack(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    def values(packed: bytes, kind: type) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]

    return {c: np.concatenate([values(x, t) for x in rows[c]]) for c, t in _RECORD.items()}


def _runs(*keys: np.ndarray) -> np.ndarray:
    """First places of the runs of equal keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _settled(r: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Records sorted by anchor, block and document, and which of them a smaller document has in full."""
    order = np.lexsort([r["doc"], r["block"], r["key"]])
    r = {c: v[order] for c, v in r.items()}
    first = _runs(r["key"], r["block"])
    return r, r["doc"] != np.repeat(r["doc"][first], np.diff(np.append(first, len(order))))


def _by_document(r: dict[str, np.ndarray], removed: np.ndarray, buckets: int) -> pd.DataFrame:
    """Pack records by document; ``block`` becomes 1 for spans to remove, 0 for blocks to compare."""
    return _pack(r["doc"] % buckets, r | {"block": removed.astype(np.int64)})


def _send_blocks(buckets: int):
    def packed(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        r, removed = _settled({c: np.concatenate([p[c] for p in parts]) for c in _RECORD})
        doc, start, end = merged_spans(r["doc"][removed], r["start"][removed], (r["start"] + r["size"])[removed])
        settled = _by_document({"key": np.zeros_like(doc), "doc": doc, "start": start, "size": end - start}, np.ones(len(doc), bool), buckets)
        open_ = _pack(r["key"][~removed] >> 32, {c: v[~removed] for c, v in r.items()})
        # Settled spans travel in buckets of their own, numbered from -1 down.
        return pa.RecordBatch.from_pandas(pd.concat([open_, settled.assign(bucket=-1 - settled["bucket"])]), preserve_index=False)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_steps(batch.column(1)):
                anchor, at, start, end = text_blocks(data, offsets)
                if not len(anchor):
                    continue
                # The bucket and half of the fingerprint tell anchors apart; the few that coincide are compared in vain.
                key = ((anchor >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (anchor & np.uint64(0xFFFFFFFF))
                block = span_hashes(data, start, end, fold_case=False)
                parts.append({"key": key.view(np.int64), "block": block.view(np.int64), "doc": ids[row + at], "start": start - offsets[at], "size": end - start})
                held += len(key)
                if held >= SENT_RECORDS:
                    yield packed(parts)
                    parts, held = [], 0
        if parts:
            yield packed(parts)

    return send


def _meet_blocks(buckets: int):
    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iat[0] < 0:
            return rows.assign(bucket=-1 - rows["bucket"])
        r, removed = _settled(_unpack(rows))
        first = _runs(r["key"])
        sizes = np.diff(np.append(first, len(removed)))
        shared = np.minimum.reduceat(r["doc"], first) != np.maximum.reduceat(r["doc"], first)
        differ = np.minimum.reduceat(r["block"], first) != np.maximum.reduceat(r["block"], first)
        wanted = removed | np.repeat(shared & differ, sizes)
        return _by_document({c: v[wanted] for c, v in r.items()}, removed[wanted], buckets)

    return meet


def merged_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of spans by document, as maximal spans."""
    order = np.lexsort([start, doc])
    doc, start, end = doc[order], start[order], end[order]
    first = _runs(doc)
    number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(doc))))
    lift = number * (int(end.max(initial=0)) + 2)  # keeps the running maximum within a document
    reach = np.maximum.accumulate(end + lift)
    new = np.append(True, start[1:] + lift[1:] > reach[:-1])[: len(doc)]
    at = np.flatnonzero(new)
    return doc[at], start[at], (reach - lift)[np.append(at[1:], len(doc))[: len(at)] - 1]


def _spans_by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row a document: spans to remove, and blocks to compare with their anchors."""
    r = _unpack(rows)
    removed = r["block"] == 1
    start = r["start"].astype(np.int64)
    doc, a, b = merged_spans(r["doc"][removed], start[removed], start[removed] + r["size"][removed])
    order = np.flatnonzero(~removed)[np.argsort(r["doc"][~removed], kind="stable")]
    spans, blocks = np.column_stack([a, b]), np.column_stack([r["key"], start, r["size"]])[order]
    docs = np.union1d(doc, r["doc"][order])
    cut = [np.searchsorted(doc, docs, side) for side in ("left", "right")]
    part = [np.searchsorted(r["doc"][order], docs, side) for side in ("left", "right")]
    return pd.DataFrame({"doc_id": docs, "spans": [spans[i:j].tobytes() for i, j in zip(*cut)], "blocks": [blocks[i:j].tobytes() for i, j in zip(*part)]})


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the blocks to compare."""
    for batch in batches:
        for doc, text, packed in zip(*batch.columns):
            raw, blocks = (text.as_py() or "").encode(), np.frombuffer(packed.as_py(), np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks[:, 0]), pa.array(np.full(len(blocks), doc.as_py())), pa.array(blocks[:, 1]), pa.array([raw[a : a + n] for _, a, n in blocks.tolist()], pa.binary())],
                ["key", "doc_id", "start", "bytes"])


def _reach(found: Repeats, doc: np.ndarray) -> np.ndarray:
    """Bytes from each suffix on that a smaller document has too.

    Repeats lie within each other, the inner ones first, so all their occurrences together can be many times
    the suffixes. A suffix is settled by the innermost repeat that a smaller document has; the others of a
    repeat are all of its smallest document and wait together for the next one around it.
    """
    reach, docs = np.zeros(len(doc), np.int64), doc.tolist()
    waiting: list[tuple[int, int, int, list[int]]] = []  # first and last suffix, document, suffixes not settled
    for length, first, last in zip(found.lengths.tolist(), found.first.tolist(), found.last.tolist()):
        parts, at = [], last
        while at >= first:
            inner = waiting.pop() if waiting and waiting[-1][1] == at else (at, at, docs[at], [at])
            parts.append(inner[2:])
            at = inner[0] - 1
        smallest = min(d for d, _ in parts)
        reach[[i for d, p in parts if d > smallest for i in p]] = length
        same = sorted((p for d, p in parts if d == smallest), key=len)
        rest = same.pop()
        for p in same:
            rest += p
        waiting.append((first, last, smallest, rest))
    return reach


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of maximal repeats that a smaller document has, by document."""
    for frame, runs in key_runs(batches, ["key"]):
        through = np.append(0, np.cumsum(frame["bytes"].str.len().to_numpy()))[runs]
        edges = runs[np.unique(np.append(np.searchsorted(through, np.arange(0, through[-1], STEP_BYTES)), len(runs) - 1))]
        for i, j in zip(edges[:-1], edges[1:]):
            part = frame.iloc[i:j]
            texts = part["bytes"].tolist()
            offsets = np.append(0, np.cumsum([len(x) for x in texts]))
            found = maximal_repeats(np.frombuffer(b"".join(texts), np.uint8), offsets, part["key"].to_numpy(), LEAST)
            if not len(found.lengths):
                continue
            row = np.searchsorted(offsets, found.suffixes, "right") - 1
            doc = part["doc_id"].to_numpy()[row]
            start = part["start"].to_numpy()[row] + found.suffixes - offsets[row]
            reach = _reach(found, doc)
            removed = reach > 0
            d, a, b = merged_spans(doc[removed], start[removed], (start + reach)[removed])
            yield pd.DataFrame({"doc_id": d, "start": a, "end": b})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, pieces) of documents that lose bytes: packed (start, end) pairs and a list of them, not yet merged.

    ``docs(doc_id long, text)`` has no null ids.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    met = docs.mapInArrow(_send_blocks(buckets), _PACKED).groupBy("bucket").applyInPandas(_meet_blocks(buckets), _PACKED)
    found = materialize(met.groupBy("bucket").applyInPandas(_spans_by_document, "doc_id long, spans binary, blocks binary"), "block-spans")
    wanted = found.where("octet_length(blocks) > 0").select("doc_id", "blocks")
    fetched = docs.join(wanted.hint("merge"), "doc_id").select("doc_id", "text", "blocks").mapInArrow(_fetch, "key long, doc_id long, start long, bytes binary")
    pieces = fetched.repartition("key").sortWithinPartitions("key").mapInPandas(_compare, "doc_id long, start long, end long")
    pieces = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("pieces"))
    return found.where("octet_length(spans) > 0").select("doc_id", "spans").join(pieces, "doc_id", "full")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text; results leave in batches of about ``STEP_BYTES`` of text."""

    def packed(out: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 4 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    for batch in batches:
        out, size = [], 0
        for row in zip(*batch.columns):
            doc, text, spans, pieces = (x.as_py() for x in row)
            raw = (text or "").encode()
            found = np.concatenate([np.frombuffer(spans or b"", np.int64).reshape(-1, 2), np.array([(p["start"], p["end"]) for p in pieces or []], np.int64).reshape(-1, 2)])
            found = np.minimum(found[found[:, 0] < len(raw)], len(raw))
            _, a, b = merged_spans(np.zeros(len(found), np.int64), found[:, 0], found[:, 1])
            kept = b"".join(raw[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(raw)]))
            out.append((doc, len(raw), int((b - a).sum()), len(a), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            size += len(raw)
            if size >= STEP_BYTES:
                yield packed(out)
                out, size = [], 0
        if out:
            yield packed(out)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every row of ``docs(doc_id, text)``.

    ``kept`` is the remaining text; half a character at the edge of a removed span is left out of it, while
    the hash is over all remaining bytes.
    """
    # Both joins read one shuffle of the texts; a cast that does nothing would make their plans differ.
    docs = docs.select("doc_id" if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id is not null")
    rows = known.join(repeated_spans(known).hint("merge"), "doc_id", "left").select("doc_id", "text", "spans", "pieces")
    rows = rows.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)
    return rows.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from every document the byte strings that an earlier document has; reports what is left."""
    ship_package(spark)
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
