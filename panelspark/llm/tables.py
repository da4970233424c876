"""Shared steps of the text operators: joins on a checked size, pairwise cells of large groups, row runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A written id table of at most this many rows (16 bytes each in a hash table) is sent to every
#: executor; a larger one is joined by shuffling both sides. The result is the same.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(written: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written (already computed) table for broadcast if its row count allows it."""
    return F.broadcast(written) if written.count() <= rows else written


def clear_of(table: DataFrame, taken: Sequence[str]) -> DataFrame:
    """``table`` with an own prefix before its column names, so that none of them equals one of ``taken``."""
    prefix = "_"
    while any(name.lower().startswith(prefix) for name in taken):
        prefix += "_"
    return table.toDF(*(prefix + name for name in table.columns))


def deal_pairs(rows: DataFrame, key: str, member: str, slots: str) -> DataFrame:
    """Deal each group of ``key`` to cells so that every two members meet in at least one cell.

    ``slots`` says how many equal parts a group is cut into. A group of one part is one cell; with s
    parts each row goes to the s - 1 cells that pair its part with another, so a cell never holds more
    than two parts, however large the group. Adds the integer column ``_cell``.
    """
    own = F.pmod(F.xxhash64(member, F.lit(17)), F.col(slots)).cast("long")
    others = F.when(F.col(slots) <= 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.col(slots).cast("long") - 1), F.array(F.col("_own")))
    )
    dealt = rows.withColumn("_own", own).withColumn("_other", F.explode(others))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return dealt.withColumn("_cell", low * F.col(slots) + high).drop("_own", "_other")


def key_runs(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that no run of equal ``keys`` is cut.

    Yields frames of whole runs with the run boundaries (one more than runs). At most one unfinished
    run is held back at a time.
    """
    held: list[pd.DataFrame] = []

    def bounds(frame: pd.DataFrame) -> np.ndarray:
        new = np.zeros(len(frame), bool)
        new[0] = True
        for k in keys:
            v = frame[k].to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.append(np.flatnonzero(new), len(frame))

    for frame in batches:
        if not len(frame):
            continue
        if held and all(held[0][k].iat[0] == frame[k].iat[-1] for k in keys):
            held.append(frame)
            continue
        frame = pd.concat([*held, frame], ignore_index=True)
        at = bounds(frame)
        held = [frame.iloc[at[-2]:].reset_index(drop=True)]
        if len(at) > 2:
            yield frame.iloc[: at[-2]], at[:-1]
    if held:
        frame = pd.concat(held, ignore_index=True)
        yield frame, bounds(frame)
