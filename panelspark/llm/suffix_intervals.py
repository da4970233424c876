"""Maximal repeats of byte strings from an enhanced suffix array.

Suffixes of at least the wanted length are sorted; neighbours' common prefixes form a tree of intervals,
walked with a stack. An interval is a maximal repeat if its occurrences are not all preceded by the same
byte: otherwise the repeat one byte to the left has the same occurrences and is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelspark.llm.words import mix, span_hashes

#: Suffixes that are sorted and compared at a time; those with equal first bytes stay together.
STEP_SUFFIXES = 1 << 15


@dataclass
class Repeats:
    """Maximal repeats: lengths, and the bounds of their occurrences in ``suffixes``.

    ``suffixes`` holds positions in the joined text; ``text_of`` gives the text of each position.
    """

    suffixes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _walk(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each interval of suffixes that share at least ``least`` bytes.

    ``common[i]`` is the common prefix of suffixes i - 1 and i.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][0] > length:
            deep, first = stack.pop()
            yield deep, first, i - 1
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def suffix_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Place of each suffix in the order of all, by doubling the bytes compared; suffixes end with their text."""
    rank, width = data.astype(np.int64) + 1, 1
    at, end = np.arange(len(data)), np.repeat(offsets[1:], np.diff(offsets))
    while width < np.diff(offsets).max(initial=0):
        ahead = np.where(at + width < end, rank[np.minimum(at + width, len(data) - 1)], 0)
        rank = np.unique(rank * (len(data) + 257) + ahead, return_inverse=True)[1] + 1
        width *= 2
    return rank


def common_prefixes(data: np.ndarray, a: np.ndarray, b: np.ndarray, low: int, high: np.ndarray) -> np.ndarray:
    """Equal bytes from positions ``a`` and ``b`` on, between ``low`` and ``high``, by bisection of fingerprints."""
    low, high = np.full(len(a), low), high.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        same = span_hashes(data, a, a + half, fold_case=False) == span_hashes(data, b, b + half, fold_case=False)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, least: int) -> Repeats:
    """Repeats of at least ``least`` bytes among texts of the same group.

    Text i is ``data[offsets[i]:offsets[i + 1]]``; matches stay within texts. Most suffixes differ within twice
    ``least`` bytes and are sorted by these; those of longer texts are ranked whole.
    """
    reach = 2 * least
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(offsets[text + 1] - np.arange(len(data)) >= least)
    none = np.zeros(0, np.int64)
    if not len(at):
        return Repeats(none, none, none, none)
    # Suffixes that share their first bytes come together by a fingerprint of these.
    prefix = mix(span_hashes(data, at, at + least, fold_case=False) ^ mix(groups[text[at]].view(np.uint64)))
    order = np.argsort(prefix, kind="stable")
    at, prefix = at[order], prefix[order]
    same = prefix[1:] == prefix[:-1]
    del prefix

    before = np.where(at == offsets[text[at]], -1, data[at - 1].astype(np.int64))
    run = np.append(0, np.cumsum(~same))
    begin = np.flatnonzero(np.append(True, ~same))
    varied = np.maximum.reduceat(before, begin) != np.minimum.reduceat(before, begin)
    varied |= np.minimum.reduceat(before, begin) < 0
    at, before, run = (x[(varied & (np.diff(np.append(begin, len(order))) > 1))[run]] for x in (at, before, run))
    if not len(at):
        return Repeats(none, none, none, none)
    # The suffixes left are sorted and compared by the bytes after those, some groups of equal first bytes at a time.
    padded = np.zeros(len(data) + reach, np.int16)
    padded[: len(data)] = data + np.int16(1)
    windows = np.lib.stride_tricks.sliding_window_view(padded, reach - least)
    room = offsets[text[at] + 1] - at
    sizes, rank = np.diff(offsets), np.zeros(len(data), np.int64)
    if (long := sizes > reach).any():
        inside = np.repeat(long, sizes)
        rank[inside] = suffix_ranks(data[inside], np.append(0, np.cumsum(sizes[long])))
    bounds = np.append(np.flatnonzero(np.append(True, run[1:] != run[:-1])), len(at))
    cuts = bounds[np.unique(np.append(np.searchsorted(bounds, np.arange(0, len(at), STEP_SUFFIXES)), len(bounds) - 1))]
    found = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        window = windows[at[a:b] + least] * (np.arange(least, reach) < room[a:b, None])
        order = np.lexsort([rank[at[a:b]], *window[:, ::-1].T, run[a:b]])
        window, runs, left = window[order], run[a:b][order], before[a:b][order]
        at[a:b], room[a:b] = at[a:b][order], room[a:b][order]
        equal = (window[1:] == window[:-1]) & (window[1:] > 0)
        common = np.append(0, np.where(runs[1:] == runs[:-1], least + np.where(equal.all(1), reach - least, equal.argmin(1)), 0))
        if len(more := np.flatnonzero(common == reach)):
            common[more] = common_prefixes(data, at[a + more - 1], at[a + more], reach, np.minimum(room[a + more - 1], room[a + more]))
        changes = np.append(0, np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0)))
        found += [(n, a + i, a + j) for n, i, j in _walk(common, least) if changes[j] > changes[i]]
    lengths, first, last = np.array(found, np.int64).reshape(-1, 3).T
    return Repeats(at, lengths, first, last)
