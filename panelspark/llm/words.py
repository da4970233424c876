"""Vectorised word and shingle fingerprints of Arrow string columns.

Words are maximal runs of characters other than space and the control characters tab to carriage
return; only A-Z are folded to lower case. All functions work on the UTF-8 bytes of a whole batch at
once, so a document costs no Python loop over its words. Fingerprints are 64-bit and depend on the
text alone: every task and every run gives the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled by one vectorised step; a longer document forms a step of its own.
STEP_BYTES = 1 << 20

#: Bytes that separate words when punctuation is ignored: ASCII other than letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def fold_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case the accented Latin letters of two bytes (U+00C0 to U+00DE) in UTF-8 bytes."""
    capital = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = capital[(data[capital] >= 0x80) & (data[capital] <= 0x9E)]
    if len(capital):
        data = data.copy()
        data[capital] += 0x20
    return data


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes * np.uint64(_BASE) + np.uint64(1))


_FOLDED, _EXACT = _byte_values(True), _byte_values(False)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, STEP_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.cumprod(p, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit fingerprint of each byte span ``[start, end)`` of ``data``."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sequence_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit fingerprint of each run ``[first, last)`` of 64-bit values, in their order."""
    up, down = _powers(len(values) + 1)
    total = np.append(np.uint64(0), np.cumsum(values * up[: len(values)], dtype=np.uint64))
    return mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64))


def text_steps(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into steps of bounded size.

    Yields the first row of the step, the step's UTF-8 bytes and the rows' offsets in them. Null
    texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + STEP_BYTES, "right")) - 1)
        yield row, raw[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word number of each row (one more than rows).

    ``apart`` says for each of the 256 byte values whether it separates words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~apart[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1] | first[1:-1]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the runs of ``size`` words of one text; a shorter text is one run; none if empty."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : len(hashes) - size + 1 + k]
    return mix(out)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text, one array per row."""
    for _, data, offsets in text_steps(column):
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            found = np.sort(shingles(hashes[a:b], size))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
