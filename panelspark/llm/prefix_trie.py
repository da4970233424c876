"""Prefix trie of conversations: which openings they share, and what training on each opening once would save.

A node is a distinct sequence of first turns (role and text); the root is the empty one. Nodes are found without
building the sequences: every turn is hashed together with its place, and the exclusive or of the hashes up to
a turn (128 bits) identifies the opening that ends there. A node is named by the smallest id among
the conversations that begin with it, and its depth.

Sums over subtrees come from parallel tree contraction. Each round first rakes the leaves: they are complete and
add their totals to their parents. Then it compresses chains: of the nodes with a single child, those whose
depth has a certain bit set (another bit each round, so a chain halves) are taken out and their child is tied to
their parent, remembering what lay between. When no node is left, the rounds are gone through backwards, and each
node taken out gets its total from that of its child. The number of rounds grows with the logarithm of the
longest chain, whatever the number of conversations.

Turns are ordered by ``turn`` (null first), repeated turn numbers by a hash of the turn. A null role or text counts
as empty; rows without a conversation id are left out; a conversation listed without turns belongs to the
root. An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.ranking import global_positions
from panelspark.session import materialize

#: Rows of one conversation that are hashed one after the other in one task.
CHUNK = 4096
#: Bits of the depth that take turns in choosing the chain nodes to take out.
BITS = 20


@dataclass
class Trie:
    """``nodes``: one row per node. ``ends``: the conversations that end at a node (conv_id, depth, member)."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, 1 for a conversation's first turn, and ``position``, the place among all turns."""
    placed = global_positions(turns.where("conv_id is not null"), ["conv_id", "turn"], name="position")
    first = placed.groupBy(F.col("conv_id").alias("_id")).agg(F.min("position").alias("_first"))
    return placed.join(first, F.col("conv_id") == F.col("_id")).withColumn("place", F.col("position") - F.col("_first") + 1).drop("_id", "_first")


def _openings(turns: DataFrame) -> DataFrame:
    """One row per turn: its conversation, depth, the keys (a, b) of the opening it ends and of the one before."""
    text = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    narrow = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), *text).alias("a"), F.xxhash64(F.lit(2), *text).alias("b"), F.length(text[1]).alias("chars"))
    rows = number_turns(narrow).select(
        "conv_id", "place", "chars", F.expr(f"position div {CHUNK}").alias("chunk"),
        F.xxhash64("place", "a").alias("own_a"), F.xxhash64("place", "b").alias("own_b"))
    # Conversations that lie in several chunks carry the keys of their earlier chunks over.
    so_far = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("conv_id", "chunk").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b")).select(
        F.col("conv_id").alias("_id"), F.col("chunk").alias("_chunk"), F.bit_xor("a").over(so_far).alias("_a"), F.bit_xor("b").over(so_far).alias("_b"))
    within = Window.partitionBy("conv_id", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({c: F.bit_xor(f"own_{c}").over(within) for c in ("a", "b")})
    rows = rows.join(earlier.where("_a is not null"), (F.col("conv_id") == F.col("_id")) & (F.col("chunk") == F.col("_chunk")), "left")
    keys = {c: F.col(c).bitwiseXOR(F.coalesce(f"_{c}", F.lit(0))) for c in ("a", "b")}
    return rows.select("conv_id", F.col("place").alias("depth"), "chars", *(k.alias(c) for c, k in keys.items()),
                       *(k.bitwiseXOR(F.col(f"own_{c}")).alias(f"before_{c}") for c, k in keys.items()))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, one total per value) over each node's subtree, for ``tree(node, parent, depth, children, values)``.

    ``parent`` is null at a top; ``depth`` grows from parent to child.
    """
    zero = {f"passed_{v}": F.lit(0).cast("long") for v in values}
    state = tree.withColumns(zero)
    complete, taken_out = [], []
    while True:
        state = materialize(state, "trie-round")
        if state.isEmpty():
            break
        leaves = state.where("children = 0")
        complete.append(leaves.select("node", *values))
        given = leaves.where("parent is not null").groupBy(F.col("parent").alias("_to")).agg(
            F.count("*").alias("_raked"), *(F.sum(F.col(v) + F.col(f"passed_{v}")).alias(f"_{v}") for v in values))
        left = state.where("children > 0").join(given, F.col("node") == F.col("_to"), "left")
        left = materialize(left.select(
            "node", "parent", "depth", (F.col("children") - F.coalesce("_raked", F.lit(0))).alias("children"),
            *((F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values), *zero), "trie-raked")
        chosen = (F.col("children") == 1) & F.col("parent").isNotNull() & (F.shiftright("depth", len(taken_out) % BITS) % 2 == 1)
        links = left.where(chosen).select(*(F.col(c).alias(f"_{c}") for c in ("node", "parent", *values, *zero)))
        tied = materialize(left.join(links, ~chosen & (F.col("parent") == F.col("_node")), "left"), "trie-tied")
        taken_out.append(tied.where("_node is not null").select(
            F.col("node").alias("below"), F.col("_node").alias("node"), *((F.col(f"_{v}") + F.col(f"passed_{v}")).alias(v) for v in values)))
        state = tied.join(taken_out[-1].select(F.col("node").alias("_gone")), F.col("node") == F.col("_gone"), "left_anti").select(
            "node", F.when(F.col("_node").isNotNull(), F.col("_parent")).otherwise(F.col("parent")).alias("parent"), "depth", "children", *values,
            *((F.col(f"passed_{v}") + F.coalesce(F.col(f"_{v}") + F.col(f"_passed_{v}"), F.lit(0))).alias(f"passed_{v}") for v in values))
    for k in reversed(range(len(taken_out) - 1)):
        later = _union(complete[k + 1 :]).select(F.col("node").alias("_below"), *(F.col(v).alias(f"_{v}") for v in values))
        back = taken_out[k].join(later, F.col("below") == F.col("_below")).select("node", *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values))
        complete[k] = complete[k].unionByName(back)
        complete[k] = materialize(complete[k], "trie-totals")
    return _union(complete) if complete else tree.select("node", *values)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns(conv_id, turn, role, text)``; ``conversations(conv_id)`` lists also those without turns.

    Columns of the nodes: conv_id, depth, parent_conv_id, n_convs (conversations beginning with the node),
    n_children, n_leaves (childless nodes in its subtree) and saved_chars (characters of its subtree that
    are repeated: those of a node's last text, once for every conversation but one).
    """
    rows = materialize(_openings(turns), "openings")
    ids = rows.select("conv_id").unionByName((turns if conversations is None else conversations).select("conv_id")).where("conv_id is not null")
    ids = materialize(ids.distinct(), "conversations")
    none = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        none.alias("depth"), none.alias("a"), none.alias("b"), "conv_id", "n_convs", none.alias("before_a"), none.alias("before_b"), F.lit(0).alias("chars"))
    nodes = rows.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("before_a", "before_b", "chars"))).unionByName(root)
    nodes = materialize(nodes, "nodes")
    above = nodes.select((F.col("depth") + 1).alias("_depth"), F.col("a").alias("_a"), F.col("b").alias("_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, (F.col("depth") == F.col("_depth")) & (F.col("before_a") == F.col("_a")) & (F.col("before_b") == F.col("_b")), "left")
    nodes = materialize(nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"), "a", "b"), "linked-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("_id"), (F.col("depth") - 1).alias("_depth")).agg(F.count("*").alias("children"))
    nodes = materialize(nodes.join(children, (F.col("conv_id") == F.col("_id")) & (F.col("depth") == F.col("_depth")), "left").withColumn(
        "children", F.coalesce("children", none)).drop("_id", "_depth"), "counted-nodes")
    tree = nodes.select(
        F.struct("conv_id", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        "depth", "children", (F.col("children") == 0).cast("long").alias("n_leaves"), "saved_chars")
    totals = subtree_totals(tree, ["n_leaves", "saved_chars"]).select(
        F.col("node.conv_id").alias("_id"), F.col("node.depth").alias("_depth"), "n_leaves", F.col("saved_chars").alias("_saved"))
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("_end")).withColumnRenamed("conv_id", "_member")
    last = ids.join(last, F.col("conv_id") == F.col("_member"), "left").select(
        F.col("conv_id").alias("member"), *(F.coalesce(f"_end.{c}", none).alias(f"_{c}") for c in ("depth", "a", "b")))
    ends = last.join(nodes.select("conv_id", "depth", "a", "b"), (F.col("depth") == F.col("_depth")) & (F.col("a") == F.col("_a")) & (F.col("b") == F.col("_b")))
    out = nodes.join(totals, (F.col("conv_id") == F.col("_id")) & (F.col("depth") == F.col("_depth"))).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves", F.col("_saved").alias("saved_chars"))
    return Trie(out, ends.select("conv_id", "depth", "member"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the ids that end at each node, ascending, joined by commas.

    The ids of a node are sorted by Spark and hashed as they pass, so memory does not grow with their
    number; a digest of a sequence can't be split over tasks, but each id costs only a few bytes.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, depths, members = (np.asarray(batch.column(c)) for c in range(3))
            cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (depths[1:] != depths[:-1])) + 1
            done = []
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                joined = ",".join(map(str, members[a:b].tolist())).encode()
                if node == (ids[a], depths[a]):
                    state.update(b"," + joined)
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (ids[a], depths[a]), hashlib.sha256(joined)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "depth", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], ["conv_id", "depth", "ends_sha256"])

    dealt = ends.select("conv_id", "depth", "member").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return dealt.mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string")


def empty_digest() -> Column:
    """The digest of a node at which no conversation ends."""
    return F.sha2(F.lit("").cast("binary"), 256)
