"""Prefix trie, toxicity and dataset manifest against plain versions. All texts and chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelspark.llm import manifest, prefix_trie
from panelspark.llm.toxicity import held_out, score_documents


def _plain_trie(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:d]] += children[node] == 0
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node],
             ",".join(str(c) for c in ids if len(conversations[c]) == len(node))) for node, ids in members.items()}


def test_trie_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 7)  # long conversations lie in several chunks
    draw = random.Random(3)
    chats = {c: tuple((draw.choice(["user", ""]), draw.choice(["a", "bé", ""])) for _ in range(draw.randint(1, 6))) for c in range(60)}
    long = tuple(("user", f"turn {k}") for k in range(70))
    chats |= {100: long, 101: long, 102: long[:40], 103: long[:33] + (("user", "x"),), 104: ()}
    rows = [(c, None if k == 0 else k, r or None, t or None, "extra") for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], "conv_id long, turn long, role string, text string, depth string")
    trie = prefix_trie.prefix_trie(turns.repartition(5), spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    digests = {(r[0], r[1]): r[2] for r in prefix_trie.end_digests(trie.ends).collect()}
    wanted = _plain_trie(chats)
    assert {tuple(r) for r in trie.nodes.collect()} == {w[:7] for w in wanted}
    assert digests == {w[:2]: hashlib.sha256(w[7].encode()).hexdigest() for w in wanted if w[7]}


def test_empty_conversations_give_no_nodes(spark):
    trie = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == 0 and prefix_trie.end_digests(trie.ends).count() == 0


def test_toxic_documents_and_their_sentences_are_found(spark):
    draw = random.Random(5)
    rows, labels = [], []
    for i in range(1600):
        lines = [" ".join("".join(draw.choices("etaoins", k=draw.randint(2, 3))) for _ in range(draw.randint(3, 12))) for _ in range(draw.randint(1, 30))]
        toxic = i % 6 == 0
        if toxic:
            lines[draw.randrange(len(lines))] = "é you vileword person"
        rows.append((i, ". ".join(lines), "x"))
        labels.append((i, int(toxic)))
    rows += [(5000, None, "x"), (5001, "", "x"), (None, "you vileword person", "x"), (0, rows[0][1], "x"), (5002, "calm " * 300_000 + "\nyou vileword person", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int")
    got = score_documents(docs, marks).collect()
    unseen = [r for r in got if r["held_out"] and r["doc_id"] < 1600]
    assert len(got) == len(rows) and len(unseen) > 300
    assert sum(r["predicted"] == (r["doc_id"] % 6 == 0) for r in unseen) >= 0.99 * len(unseen)
    for r in unseen:
        found = [rows[r["doc_id"]][1][s["start"] : s["end"]] for s in r["sentences"]]
        assert not r["predicted"] or "é you vileword person" in found
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[5000]["score"] == by_id[5001]["score"] < 0.1 and by_id[None]["predicted"] == 1
    assert by_id[5002]["predicted"] == 1 and by_id[5002]["sentences"][-1]["start"] == 1_500_001
    assert score_documents(docs.limit(0), marks).count() == 0
    assert {r["predicted"] for r in score_documents(docs, marks.where(held_out(F.col("doc_id")))).collect()} == {0}


def _sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _top(nodes):
    while len(nodes) > 1:
        nodes = [_sha(nodes[i : i + manifest.FAN]) for i in range(0, len(nodes), manifest.FAN)]
    return nodes[0]


@pytest.mark.parametrize("block", [5, 40, 1024])
def test_proofs_fold_to_the_root_of_a_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    sizes = {None: 3, "": 1, "Z": 300, "a": 16, "é": 17} | {f"s{k}": 1 for k in range(15)}
    rows = [(k if k else None, s, f"{s} {k}") for s, n in sizes.items() for k in range(n)] + [(2, "a", "a 2")]
    docs = spark.createDataFrame(rows, "id long, kind string, row string")
    leaves = docs.withColumn("leaf", manifest.row_digest(["id", "kind", "row"]))
    got = manifest.prove_rows(leaves, "kind", "id").withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()

    def leaf(row):
        return _sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    tops = {s: _top([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] or -1, leaf(r)))]) for s in sizes}
    root = _top([tops[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted(r["leaf"] for r in got) == sorted(leaf(r) for r in rows)
    assert all(r["folded"] == r["root"] == root and r["subroot"] == tops[r["kind"]] for r in got)
    assert manifest.prove_rows(leaves.limit(0), "kind", "id").count() == 0
