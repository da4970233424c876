"""Near copies, vector links and repeated text against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from panelspark.llm import suffix_intervals
from panelspark.llm.components import components
from panelspark.llm.near_copies import drop_near_copies, near_copy_groups
from panelspark.llm.repeated_bytes import remove_repeats
from panelspark.llm.repeated_units import repeated_units
from panelspark.llm.vector_links import link_vectors

SCHEMA = "doc_id long, text string, source string, kept string, component string"


def _words(draw, n):
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]


def _texts(seed=3):
    """Originals, exact copies, copies with changed words, a shared passage, and odd texts."""
    draw, texts = random.Random(seed), []
    shared = " ".join(_words(draw, 60))
    for k in range(12):
        words = _words(draw, 120)
        texts += [" ".join(words), " ".join(words)] if k % 3 == 0 else [" ".join(words)]
        for changes in (1, 2, 6):
            copy = list(words)
            for i in draw.sample(range(len(copy)), changes):
                copy[i] = "changed" + str(i)
            texts.append(" ".join(copy))
        texts.append(" ".join(words[:30]) + " " + shared)
    return [*texts, None, "", " \n", "one", "one", "é" * 40 + shared[:45], "two words", "long " + "x y z " * 20_000]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def _components(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_near_copies_match_all_pairs(spark):
    texts = _texts()
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 75 * len(a | b)]
    got = {r["doc_id"]: r for r in near_copy_groups(_docs(spark, texts)).collect()}
    expected = _components(len(texts), links)
    assert [got[i]["component_id"] for i in range(len(texts))] == expected
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    kept = drop_near_copies(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "kept", "component"]
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {i for i, c in enumerate(expected) if i == c}


def _texts_with_long_runs():
    """Runs of dashes, spaces and words and rows of tables, between different texts."""
    draw, rows = random.Random(6), "".join(f"| {k % 3} | cell | ---- |\n" for k in range(40))
    runs = ["-" * 150 + "\n", "-" * 400 + "\n", " " * 230 + "x", "again " * 70 + "end", rows, rows[9:700], "=" * 99 + "\n\n"]
    return [" ".join([*_words(draw, 4), *(draw.choice(runs) + draw.choice("abc") for _ in range(2)), *_words(draw, 4)]) for _ in range(60)]


@pytest.mark.parametrize("texts", [_texts()[:40] + _texts()[-8:-1], _texts_with_long_runs()])
def test_removed_bytes_match_brute_force(spark, texts):
    seen = set()
    got = {r["doc_id"]: r for r in remove_repeats(_docs(spark, texts)).collect()}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        covered, strings = np.zeros(len(raw) + 1, int), [raw[k : k + 50] for k in range(len(raw) - 49)]
        for k, s in enumerate(strings):
            covered[k : k + 50] |= s in seen
        seen.update(strings)
        rest = bytes(b for b, c in zip(raw, covered) if not c)
        spans = int((np.diff(np.append(0, covered)) == 1).sum())
        assert got[i][:5] == (i, len(raw), int(covered.sum()), spans, hashlib.sha256(rest).hexdigest())


def test_later_copies_of_a_sentence_are_reported(spark):
    line = "Eleven short words make one sentence that two documents have here."
    docs = _docs(spark, [f"Own start. {line}", None, f"é {line.upper()} More.\nother", "", "few words. few words."])
    found = [tuple(r) for r in repeated_units(docs).select("doc_id", "start", "end", "first_doc_id").collect()]
    assert len(found) <= 1  # "é" begins the second unit, so its words differ
    docs = _docs(spark, [f"Own start. {line}", f"Ünd. {line.upper()} More."])
    found = [tuple(r) for r in repeated_units(docs).select("doc_id", "start", "end", "first_doc_id").collect()]
    assert found == [(1, 5, 5 + len(line), 0)]


def test_short_sentences_that_repeat_together_are_reported(spark):
    shared = "Mix the flour. Add two eggs.\nStir well! Bake it. Let it cool."
    docs = _docs(spark, [f"{shared} Eat.", f"Cake:\n{shared}\nServe warm.", "Stir well! Bake it. Then rest.", "Ha ha. " * 20])
    found = sorted(tuple(r) for r in repeated_units(docs).collect())
    # Five units of two words are the first passage of the last text.
    assert found == [(1, 6, 6 + len(shared), 13, 0), (3, 35, 139, 30, 3)]


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 16))
    rows = [v + draw.normal(size=16) * s for v in base for s in (0, 0, 0.1, 0.3, 0.5)]
    rows = [[float(x) for x in v] for v in rows] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e200] * 16, [1e200] * 16, [1.0] * 3, [1.0, 1.0, 1.1], [1.0] * 4]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, links int")
    usable = [i for i, v in enumerate(rows) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([rows[i] for i in usable])
    unit /= np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = np.triu(unit @ unit.T >= 0.9, 1)
    links = [(usable[a], usable[b]) for a, b in np.argwhere(close)] + [(len(rows) - 3, len(rows) - 2)]  # of three components both
    got = {r["vec_id"]: r for r in link_vectors(df).collect()}
    assert [got[i]["component_id"] for i in range(len(rows))] == _components(len(rows), links)
    assert [got[i]["n_links"] for i in range(len(rows))] == [sum(i in p for p in links) for i in range(len(rows))]


def test_components_of_a_path_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(3, 3), (None, 4), (101, 100)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 141)}, **{k: 7 for k in (7, *range(200, 260))}}


@pytest.mark.parametrize("run", [near_copy_groups, remove_repeats, repeated_units])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0


def test_empty_vector_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_repeats_do_not_depend_on_the_size_of_steps(monkeypatch):
    """Strings over two letters repeat a lot; comparing few suffixes at a time finds the same repeats."""
    draw = np.random.default_rng(5)
    data = draw.integers(97, 99, 4000).astype(np.uint8)
    data[2000:2300] = data[100:400]
    offsets, groups = np.arange(0, 4001, 200), np.zeros(20, np.int64)

    def occurrences() -> set[tuple[int, frozenset[int]]]:
        found = suffix_intervals.maximal_repeats(data, offsets, groups, 8)
        return {(n, frozenset(found.suffixes[a : b + 1].tolist())) for n, a, b in zip(found.lengths, found.first, found.last)}

    whole = occurrences()
    monkeypatch.setattr(suffix_intervals, "STEP_SUFFIXES", 10)
    assert len(whole) > 100 and occurrences() == whole
