"""The corpus pipeline on a small made-up corpus and on the test tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    """Invented text: an insult, a near copy, a shared passage and a benchmark item among clean documents."""
    rng = random.Random(3)
    salad = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(n))
    texts = {i: salad(80) for i in range(60)}
    item, passage = salad(30), salad(40)
    for i in range(5):
        texts[100 + i] = f"{salad(40)} you stupid pathetic loser, what a moron and worthless clown {salad(10)}"
    texts |= {200: texts[7], 201: f"{salad(50)} {item} {salad(50)}", 202: f"{salad(50)} {passage} {salad(60)}"}
    texts |= {203: f"{salad(60)} {passage} {salad(50)}", 204: None, 205: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(60), 202, 203, 204}
    assert all(got[i] == texts[i] for i in (*range(60), 202, 204))
    assert passage[5:-5] not in got[203] and len(got[203]) < len(texts[203]) - 0.9 * len(passage)


def test_runs_on_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.5 * before < corpus_pipeline.run(spark, folder).count() < before
