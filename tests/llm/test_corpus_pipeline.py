"""The whole preparation of a small corpus with odd rows. All texts and credentials are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def _prose(draw, n):
    return " ".join("".join(draw.choices("etaoins", k=draw.randint(3, 8))) for _ in range(n))


def test_each_stage_takes_effect_and_odd_rows_pass(spark, tmp_path):
    draw = random.Random(9)
    item = _prose(draw, 30)
    texts = [_prose(draw, 120) for _ in range(300)]
    texts[10] = texts[5]
    texts[20] += " " + item
    texts[30] += " password=hunter22"
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t), "kept") for i, t in enumerate(texts)]
    rows += [(None, _prose(draw, 90), "en", None, None, "kept"), (900, None, None, "web", None, "kept"), (901, "", "en", "web", 0, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _id string"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*schema.replace("string", "").replace("long", "").replace(" ", "").split(","), "copies"]
    kept = {r["doc_id"]: r for r in out.collect()}
    assert not {10, 20, 900, 901} & set(kept) and len(kept) > 150
    assert all(r["_id"] == "kept" and r["copies"] > 0 for r in kept.values())
    assert 30 not in kept or "hunter22" not in kept[30]["text"]
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], schema).write.parquet(f"{empty}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
