"""Toxicity scores: the label model on drawn votes, and held-out accuracy on the document table."""

from __future__ import annotations

import os

import numpy as np

from vagus.llm.toxicity import label_model, logistic, score_documents_query, toxicity_scores, without_toxic


def test_label_model_finds_the_toxic_votes():
    """Votes drawn from known rates: two independent voters, one of them present three times."""
    rng = np.random.default_rng(0)
    truth = rng.random(20000) < 0.1
    a = np.where(truth, rng.random(20000) < 0.7, rng.random(20000) < 0.01)
    b = np.where(truth, rng.random(20000) < 0.6, rng.random(20000) < 0.02)
    votes, inverse, counts = np.unique(np.stack([a, a, a, b], 1).astype(float), axis=0, return_inverse=True, return_counts=True)
    posterior = label_model(votes, counts.astype(float))[inverse]
    assert posterior[a & b].min() > 0.9
    assert posterior[~a & ~b].max() < 0.1


def test_logistic_regression_equals_a_dense_one():
    """Drawn rows of few features, some of them repeated, against Newton steps on the whole matrix."""
    rng = np.random.default_rng(1)
    rows = [sorted(rng.choice(12, rng.integers(0, 5), replace=False).tolist()) for _ in range(200)]
    labels, repeats = rng.random(200), rng.integers(1, 4, 200).astype(float)
    x = np.zeros((200, 13))
    x[:, -1] = 1
    for line, found in zip(x, rows):
        line[found] = 1
    weights, ridge = np.zeros(13), np.append(np.full(12, 0.5), 1e-6)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (repeats * fitted * (1 - fitted))[:, None]).T @ x + np.diag(ridge)
        weights += np.linalg.solve(curve, x.T @ (repeats * (labels - fitted)) - ridge * weights)
    assert np.allclose(logistic(rows, labels, repeats, 12, 0.5), weights, atol=1e-6)


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = score_documents_query(spark, folder).toPandas().set_index("doc_id")
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas().set_index("doc_id")["toxic"]
    texts = spark.read.parquet(f"{folder}/documents.parquet").toPandas().set_index("doc_id")
    assert len(scores) == len(texts)
    tested = scores[scores.held_out].join(labels, how="inner").join(texts["lang"])
    tested = tested[tested.lang == "en"]
    assert tested.score[tested.toxic == 1].mean() > 0.5 > 0.1 > tested.score[tested.toxic == 0].mean()
    assert (tested.predicted[tested.toxic == 0] == 0).mean() > 0.97


def test_held_out_documents_of_all_languages(spark, data_root):
    """Hostile words of languages without a word list are learned from labelled documents."""
    folder = os.path.join(data_root, "sf0.1")
    scores = score_documents_query(spark, folder).toPandas().set_index("doc_id")
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas().set_index("doc_id")["toxic"]
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id")["lang"]
    tested = scores[scores.held_out].join(labels, how="inner").join(lang)
    other = tested[tested.lang != "en"]
    assert tested.predicted[tested.toxic == 1].mean() > 0.8
    assert other.predicted[other.toxic == 1].mean() > 0.6
    assert other.predicted[other.toxic == 0].mean() < 0.02


def test_odd_rows(spark):
    """Made-up insults, missing texts, repeated rows and a column that is already called score."""
    rows = [(i, f"calm words number {i}", 7) for i in range(40)] + [(50 + i, "you stupid pathetic loser", 7) for i in range(8)]
    rows += [(None, None, 7), (90, "", 7), (90, "", 7), (91, "you stupid pathetic loser " + "calm " * 50000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = toxicity_scores(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.predicted} == {*range(50, 58), 91}
    kept = without_toxic(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 9
    assert toxicity_scores(docs.limit(0)).count() == 0
