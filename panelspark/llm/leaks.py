"""Benchmark passages in documents, found within a word edit distance.

An item leaks where a stretch of a document is within ``SHARE`` of the item's words by insertions,
deletions and replacements. Words are runs of letters and digits with Latin letters folded, so punctuation,
spacing and line breaks do not matter.

1. Items are cut into pieces of ``PIECE_WORDS`` words or a few more. If an item is within the allowed share
   of edits, so is one of its pieces at least, and edits drift less far within a piece.
2. Every word of every document that some item has starts a window of the size of each length class of
   pieces. One edit changes at most two word pairs, so a window is dropped only if it holds too few word
   pairs of the items to be within the allowed distance.
3. Random walks read piece and window alike: at each step a walk emits the current word and a random bit
   of (step, word) decides whether to move on. Words shared in order bring two walks back together, so
   edits turn into few differing positions.
4. Groups of sampled positions are hash keys. As many samples are taken as give ``RECALL`` at the
   allowed distance. A piece and a window that share any key are compared exactly, and where the piece is
   within its share of edits, so is the whole item with the text around it.

Items of fewer than ``LEAST_WORDS`` words leak only where a document has exactly their words.

Nulls and odd rows: null and blank texts hold no leak, and items without words are in none; repeated items are reported under each id; documents without an
id are reported without it. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.tables import broadcast_if_small, clear_of
from panelspark.llm.words import NOT_ALPHANUMERIC, fold_latin, mix, span_hashes, text_steps, word_spans
from panelspark.session import materialize, ship_package

#: Allowed edits as a share of the item's words, and the least words of an item that may be edited.
SHARE, LEAST_WORDS = 0.25, 8
#: Wanted share of leaks found, positions of a key, and the share of walk positions that agree in pairs
#: at the allowed distance (measured on edited passages; closer pairs agree more).
RECALL, KEY_POSITIONS, AGREEING = 0.99, 3, 0.5
#: Keys taken from one walk, and benchmark items compared in one pass over the documents.
KEYS_PER_WALK, PASS_ITEMS = 6, 20_000
#: Least words of a piece of a longer item.
PIECE_WORDS = 10

_FLAGS = 1 << 22


@dataclass
class LengthClass:
    """Pieces of items, of similar length, with their keys; codes are word numbers, -1 past the end.

    A window within the allowed edits of any of the pieces holds ``pairs`` of their word pairs at least.
    """

    least: int
    width: int
    pairs: int
    codes: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    keys: list[tuple[np.ndarray, np.ndarray]]


@dataclass
class Items:
    """Benchmark items: ids and word codes, the vocabulary, flags of words and word pairs by hash, and pieces."""

    ids: np.ndarray
    codes: list[np.ndarray]
    vocabulary: np.ndarray
    flags: np.ndarray
    classes: list[LengthClass]


def walk_keys(codes: np.ndarray, steps: int, seed: int) -> Iterator[np.ndarray]:
    """Keys of each row of word codes: sampled positions of random walks, one array per sample."""
    draw = np.random.default_rng(seed)
    wanted = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEING**KEY_POSITIONS))
    rows = np.arange(len(codes))
    for walk in range(math.ceil(wanted / KEYS_PER_WALK)):
        samples = [set(draw.choice(steps, KEY_POSITIONS, replace=False).tolist()) for _ in range(KEYS_PER_WALK)]
        at, keys = np.zeros(len(codes), np.int64), np.zeros((KEYS_PER_WALK, len(codes)), np.uint64)
        for step in range(max(map(max, samples)) + 1):
            word = codes[rows, np.minimum(at, codes.shape[1] - 1)].astype(np.uint64)
            scrambled = mix(word * np.uint64(1 << 20) + np.uint64(step * 64 + walk))
            for k, sample in enumerate(samples):
                if step in sample:
                    keys[k] = mix(keys[k] ^ scrambled)
            at += (scrambled >> np.uint64(63)).astype(np.int64)
        yield from keys


def allowed_edits(lengths: np.ndarray) -> np.ndarray:
    """Edits up to which items of these numbers of words leak."""
    return np.where(lengths < LEAST_WORDS, 0, (SHARE * lengths).astype(int))


def class_keys(codes: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Keys of each row for the class of items from ``least`` words; short items have one key of all words."""
    if least >= LEAST_WORDS:
        yield from walk_keys(codes, 2 * least, least)
        return
    key = np.zeros(len(codes), np.uint64)
    for word in codes[:, :least].T:
        key = mix(key ^ mix(word.astype(np.uint64)))
    yield key


def edits(item: np.ndarray, stretch: np.ndarray, lengths: np.ndarray, anywhere: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Least word edits between each item and a part of its stretch, and where that part ends.

    The part begins with the stretch, or ``anywhere`` in it.
    """
    n, width = stretch.shape
    row = np.tile(np.zeros(width + 1, np.int64) if anywhere else np.arange(width + 1), (n, 1))
    best = np.where((lengths == 0)[:, None], row, 0)
    for i in range(item.shape[1]):
        step = row[:, :-1] + (item[:, i : i + 1] != stretch)
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(step, row[:, 1:] + 1)
        new = np.minimum.accumulate(new - np.arange(width + 1), axis=1) + np.arange(width + 1)
        row = new
        best[lengths == i + 1] = row[lengths == i + 1]
    end = best.argmin(1)
    return best[np.arange(n), end], end


def word_pairs(hashes: np.ndarray) -> np.ndarray:
    """Fingerprint of each word with the next one."""
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def prepare_items(items: list[tuple[int, str]]) -> Items:
    """Number the words of the items and cut them into pieces, in classes of up to 1.15 times the least length."""
    found = []
    for row, data, offsets in text_steps(pa.array([t for _, t in items], pa.large_string())):
        starts, ends, first = word_spans(data, offsets, NOT_ALPHANUMERIC)
        hashes = span_hashes(fold_latin(data), starts, ends)
        found += [(items[row + k][0], hashes[a:b]) for k, (a, b) in enumerate(zip(first[:-1], first[1:])) if b > a]
    vocabulary = np.unique(np.concatenate([h for _, h in found])) if found else np.zeros(0, np.uint64)
    flags = np.zeros((2, _FLAGS), bool)
    flags[0, vocabulary % np.uint64(_FLAGS)] = True
    for _, hashes in found:
        flags[1, word_pairs(hashes) % np.uint64(_FLAGS)] = True
    coded = [np.searchsorted(vocabulary, hashes) for _, hashes in found]
    pieces = []
    for i, words in enumerate(coded):
        cuts = np.linspace(0, len(words), max(1, len(words) // PIECE_WORDS) + 1).astype(int)
        pieces += [(i, a, words[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    classes, pieces = [], sorted(pieces, key=lambda x: len(x[2]))
    while pieces:
        least = len(pieces[0][2])
        part = [x for x in pieces if len(x[2]) <= (least if least < LEAST_WORDS else 1.15 * least)]
        pieces = pieces[len(part) :]
        lengths = np.array([len(words) for *_, words in part])
        width = int((lengths + allowed_edits(lengths)).max())
        codes = np.full((len(part), width), -1)
        for k, (*_, words) in enumerate(part):
            codes[k, : len(words)] = words
        keys = []
        for key in class_keys(codes, least):
            order = np.argsort(key, kind="stable")
            keys.append((key[order], order))
        classes.append(LengthClass(least, width, int((lengths - 1 - 2 * allowed_edits(lengths)).min()), codes[:, : lengths.max()], lengths,
                                   np.array([i for i, *_ in part]), np.array([a for _, a, _ in part]), keys))
    return Items(np.array([i for i, _ in found], np.int64), coded, vocabulary, flags, classes)


def _matches(c: LengthClass, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, piece) pairs that share a key."""
    pairs = []
    for (keys, order), got in zip(c.keys, class_keys(windows, c.least)):
        low, high = np.searchsorted(keys, got, "left"), np.searchsorted(keys, got, "right")
        hit = np.flatnonzero(high > low)
        n = high[hit] - low[hit]
        at = np.repeat(low[hit] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        pairs.append(np.repeat(hit, n) * len(c.items) + order[at])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // len(c.items), pairs % len(c.items)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits, text_hash): the closest stretch of each document for each leaked item.

    ``start`` and ``end`` are byte offsets in the UTF-8 text, ``text_hash`` is the text's ``xxhash64``.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    passes = max(1, math.ceil(items.count() / PASS_ITEMS))
    found = None
    for k in range(passes):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text").collect()]
        sent = spark.sparkContext.broadcast(prepare_items(part))
        one = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
            _search(sent), "doc_id long, item_id long, start long, end long, edits long, text_hash long")
        found = one if found is None else found.unionByName(one)
    return found


def _rows(rows: list[np.ndarray]) -> np.ndarray:
    """Word codes as rows of equal length, -1 past the end."""
    out = np.full((len(rows), max(map(len, rows))), -1)
    for k, words in enumerate(rows):
        out[k, : len(words)] = words
    return out


def _whole_items(items: Items, found: np.ndarray, codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """(item, first word, last word, edits) of the items that leak where one of their pieces was found.

    ``found`` has (item, word at which the item would start without edits); ``codes`` are those of all words,
    ``first`` and ``last`` bound the text of each word found.
    """
    item, at = found.T
    words = _rows([items.codes[i] for i in item])
    lengths = np.array([len(items.codes[i]) for i in item])
    room = allowed_edits(lengths)
    place = (at - room)[:, None] + np.arange((lengths + 2 * room).max())
    inside = (place >= first[:, None]) & (place < last[:, None])
    stretch = np.where(inside, codes[np.clip(place, 0, len(codes) - 1)], -3)
    n, end = edits(words, stretch, lengths, anywhere=True)
    ok = np.flatnonzero((n <= room) & (end > 0))
    if not len(ok):
        return np.zeros((0, 4), np.int64)
    # Read backwards from the end, the closest part shows where it begins.
    words, stretch = _rows([items.codes[i][::-1] for i in item[ok]]), _rows([s[:e][::-1] for s, e in zip(stretch[ok], end[ok])])
    _, length = edits(words, np.where(stretch == -1, -3, stretch), lengths[ok])
    stop = place[ok, end[ok] - 1]
    return np.column_stack([item[ok], stop - length + 1, stop, n[ok]])[length > 0]


def _search(sent):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        for batch in batches:
            for row, data, offsets in text_steps(batch.column(1)):
                starts, ends, first = word_spans(data, offsets, NOT_ALPHANUMERIC)
                if not len(starts) or not items.classes:
                    continue
                hashes = span_hashes(fold_latin(data), starts, ends)
                total = np.zeros(len(hashes) + 1, np.int32)
                np.cumsum(items.flags[1, word_pairs(hashes) % np.uint64(_FLAGS)], out=total[1:-1])
                total[-1] = total[-2]
                begins, last = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
                here = np.flatnonzero(items.flags[0, hashes % np.uint64(_FLAGS)])
                codes = np.full(len(hashes), -2)
                code = np.minimum(np.searchsorted(items.vocabulary, hashes[here]), len(items.vocabulary) - 1)
                codes[here] = np.where(items.vocabulary[code] == hashes[here], code, -2)
                near, out = [], []
                for c in items.classes:
                    stop = np.minimum(here + c.width, last[here])
                    begin = here[total[stop - 1] - total[here] >= c.pairs]
                    for part in np.array_split(begin, max(1, len(begin) >> 15)):
                        if not len(part):
                            continue
                        at = part[:, None] + np.arange(c.width)
                        windows = np.where(at < last[part][:, None], codes[np.minimum(at, len(codes) - 1)], -1)
                        w, i = _matches(c, windows)
                        if len(w):
                            n, _ = edits(c.codes[i], np.where(windows[w] == -1, -3, windows[w]), c.lengths[i])
                            near.append(np.column_stack([c.items[i], part[w] - c.offsets[i], part[w]])[n <= allowed_edits(c.lengths[i])])
                near = np.concatenate(near) if near else np.zeros((0, 3), np.int64)
                # Pieces of one item often agree on its place in one text.
                near = near[np.unique(np.column_stack([near[:, :2], begins[near[:, 2]]]), axis=0, return_index=True)[1]]
                for part in np.array_split(near, max(1, len(near) >> 12)):
                    if len(part):
                        out.append(_whole_items(items, part[:, :2], codes, begins[part[:, 2]], last[part[:, 2]]))
                if out:
                    item, a, b, n = np.concatenate(out).T
                    out = [np.column_stack([items.ids[item], starts[a], ends[b], n, a])]
                out = np.concatenate(out) if out else np.zeros((0, 5), np.int64)
                if not len(out):
                    continue
                rows = np.searchsorted(first, out[:, 4], "right") - 1
                order = np.lexsort((out[:, 1], out[:, 3], out[:, 0], rows))
                out, rows = out[order], rows[order]
                new = np.append(True, (rows[1:] != rows[:-1]) | (out[1:, 0] != out[:-1, 0]))
                out, rows = out[new], rows[new]
                at = pa.array(rows + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), pa.array(out[:, 0]), pa.array(out[:, 1] - offsets[rows]),
                     pa.array(out[:, 2] - offsets[rows]), pa.array(out[:, 3]), batch.column(2).take(at)], ["doc_id", "item_id", "start", "end", "edits", "text_hash"])

    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = clear_of(materialize(find_leaks(docs, benchmark).select("doc_id", "text_hash").distinct(), "leaks"), docs.columns)
    doc_id, text_hash = found.columns
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text_hash))
    return docs.join(broadcast_if_small(found), same, "left_anti").select(*docs.columns)


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain, exactly or with few words changed."""
    ship_package(spark)
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("text_hash")
