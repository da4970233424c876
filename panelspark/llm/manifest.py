"""Merkle manifest of a dataset: one digest for a whole table, and a proof for each of its rows.

Every row has a digest. The rows of a group, in order of their id, are the leaves of a tree in which each run
of ``FAN`` neighbouring nodes (the last run may be shorter) is replaced by the digest of its digests until
one node is left; the tops of all groups, in order of the group, are the leaves of a last tree, whose top is
the digest of the dataset. A row's proof holds the other nodes of its run on every level up to that digest:
whoever has the row and its proof can recompute the digest without the other rows.

Proofs are made for blocks of ``BLOCK`` neighbouring leaves at a time (an octopus multiproof). On each level a
block lacks at most the nodes that share a run with its first or last node: the smallest set from
which, with its own leaves, all proofs follow. These few coordinates are looked up once for the whole block;
the task derives the inner nodes its leaves share and writes out each leaf's own proof.

Null ids and null groups come first. Repeated rows are leaves of their own; the order among equal ids is that
of their digests. An empty table has no rows to prove and gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.tables import broadcast_if_small
from panelspark.operators.ranking import global_positions
from panelspark.session import materialize

#: Nodes that share a parent.
FAN = 16
#: Neighbouring leaves proved together.
BLOCK = 1024
#: Number of the tree over the groups' tops; the groups' own trees count from 0.
TOP_TREE = -1
#: One step of a proof for each level: the other digests of the run, joined, and the own place among them.
PROOF = "array<struct<place: int, siblings: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the joined strings."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text; nulls as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, proof: Column) -> Column:
    """The dataset's digest that follows from a leaf and its proof."""

    def up(own: Column, step: Column) -> Column:
        cut = step["place"] * 64
        return digest(F.substring(step["siblings"], F.lit(1), cut), own, F.substring(step["siblings"], cut + 1, F.length(step["siblings"])))

    return F.aggregate(proof, leaf, up)


def _levels(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """All levels of the trees of ``nodes(tree, at, size, digest)``, where ``size`` counts a tree's nodes on the level."""
    levels = [nodes]
    while largest > 1:
        in_order = F.array_sort(F.collect_list(F.struct("at", "digest")))
        above = levels[-1].where("size > 1").groupBy("tree", F.expr(f"at div {FAN}").alias("at")).agg(
            F.ceil(F.first("size") / FAN).alias("size"), digest(F.concat_ws("", in_order["digest"])).alias("digest"))
        levels.append(materialize(above, "tree-level"))
        largest = -(-largest // FAN)
    return levels


def _missing(first: Column, last: Column, size: Column, level: int) -> Column:
    """Places on a level that share a run with a block's first or last node there but not the block's leaves."""
    width = FAN**level
    low, high, count = (F.floor(x / width) for x in (first, last, size + width - 1))
    end = F.least(high - high % FAN + FAN, count) - 1
    around = F.array_union(F.sequence(low - low % FAN, low), F.sequence(high, end))
    return F.when(count > 1, F.filter(around, lambda at: (at < low) | (at > high)))


def climb(own: list[str], low: int, size: int, other: Callable[[int, int], str], level: int = 0) -> tuple[list[list], str]:
    """Proof steps from each of the neighbouring nodes ``own`` (from place ``low``) to the top of its tree, and the top.

    ``other(level, place)`` gives the nodes that the own ones do not determine.
    """
    if size == 1:
        return [[]], own[0]
    high, start = low + len(own), low - low % FAN
    end = min(high + -high % FAN, size)
    nodes = [other(level, at) for at in range(start, low)] + own + [other(level, at) for at in range(high, end)]
    runs = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
    parents = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    above, top = climb(parents, start // FAN, -(-size // FAN), other, level + 1)
    steps = []
    for i in range(low - start, high - start):
        run, place = runs[i // FAN], i % FAN
        steps.append([(place, "".join(run[:place] + run[place + 1 :])), *above[i // FAN]])
    return steps, top


def _prove_block(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Adds ``subroot``, ``root`` and ``proof`` to the leaves of one block."""
    leaves = leaves.sort_by([("tree", "ascending"), ("at", "ascending")])
    known = {(t, k, i): d for t, k, i, d in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "at", "digest")))}
    trees, digests = leaves.column("tree").to_pylist(), leaves.column("leaf").to_pylist()
    places, sizes, groups = (leaves.column(c) for c in ("at", "size", "trees"))
    starts = [i for i in range(len(trees)) if i == 0 or trees[i] != trees[i - 1]]
    steps, tops = [], []
    for a, b in zip(starts, [*starts[1:], len(trees)]):
        own, top = climb(digests[a:b], places[a].as_py(), sizes[a].as_py(), lambda level, at: known[trees[a], level, at])
        steps.append(own)
        tops.append(top)
    above, root = climb(tops, trees[0], groups[0].as_py(), lambda level, at: known[TOP_TREE, level, at])
    proofs = [step + rest for own, rest in zip(steps, above) for step in own]
    subroots = [top for own, top in zip(steps, tops) for _ in own]
    flat = [s for proof in proofs for s in proof]
    cuts = [0]
    for proof in proofs:
        cuts.append(cuts[-1] + len(proof))
    parts = pa.StructArray.from_arrays([pa.array([s[0] for s in flat], pa.int32()), pa.array([s[1] for s in flat], pa.string())], ["place", "siblings"])
    out = leaves.drop_columns(["block", "tree", "at", "size", "trees"])
    out = out.append_column("subroot", pa.array(subroots, pa.string())).append_column("root", pa.array([root] * len(out), pa.string()))
    return out.append_column("proof", pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), parts))


def prove_rows(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest in the column ``leaf``.

    ``group`` and ``order`` name the columns that say which tree a row belongs to and where it stands in it.
    Other columns stay; keep them narrow, as the rows are sorted and dealt to blocks.
    """
    kept = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), "leaf")
    placed = global_positions(kept, ["group", "order", "leaf"], name="position")
    groups = materialize(placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size")), "groups")
    groups = materialize(global_positions(groups, ["first"], name="tree").withColumn("tree", F.col("tree") - 1), "trees")
    known = groups.agg(F.count("*"), F.max("size")).first()
    if not known[0]:
        return rows.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.lit(None).cast(PROOF).alias("proof"))
    tops = broadcast_if_small(groups.select(F.col("group").alias("_group"), "first", "size", "tree"))
    leaves = placed.join(tops, F.col("group").eqNullSafe(F.col("_group"))).select(
        F.expr(f"(position - 1) div {BLOCK}").alias("block"), "tree", (F.col("position") - F.col("first")).alias("at"),
        "size", F.lit(known[0]).alias("trees"), "row", "leaf", (F.col("position") - 1).alias("position"),
    )
    inner = _levels(leaves.select("tree", "at", "size", F.col("leaf").alias("digest")), known[1])
    subroots = [level.where("size = 1").select(F.lit(TOP_TREE).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(known[0]).alias("size"), "digest") for level in inner]
    for more in subroots[1:]:
        subroots[0] = subroots[0].unionByName(more)
    upper = _levels(materialize(subroots[0], "subroots"), known[0])
    # Only a run that lies in two blocks can be asked for on the lowest level, so only its leaves are looked at.
    begin = F.col("position") - F.col("at") % FAN
    end = F.least(begin + FAN, F.col("position") - F.col("at") + F.col("size")) - 1
    cut = leaves.where(F.floor(begin / BLOCK) != F.floor(end / BLOCK)).select("tree", "at", "size", F.col("leaf").alias("digest"))
    nodes = None
    for levels in ([cut, *inner[1:]], upper):
        for k, level in enumerate(levels):
            level = level.select("tree", F.lit(k).alias("level"), "at", "digest")
            nodes = level if nodes is None else nodes.unionByName(level)
    held = leaves.groupBy("block", "tree").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.first("size").alias("size"))
    spans = held.unionByName(held.groupBy("block").agg(F.min("tree").alias("first"), F.max("tree").alias("last"), F.lit(known[0]).alias("size")).withColumn("tree", F.lit(TOP_TREE).cast("long")))
    deep = max(len(inner), len(upper))
    wanted = spans.select("block", "tree", F.posexplode(F.array(*(_missing(F.col("first"), F.col("last"), F.col("size"), k) for k in range(deep)))).alias("level", "places"))
    fetched = materialize(wanted.select("block", "tree", "level", F.explode("places").alias("at")).join(nodes, ["tree", "level", "at"]), "missing-nodes")
    schema = f"row {rows.schema.simpleString()}, leaf string, subroot string, root string, proof {PROOF}"
    proved = leaves.drop("position").groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(_prove_block, schema)
    return proved.select("row.*", "subroot", "root", "proof")
