"""Language identification against a plain context tree, and on held-out documents."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from vagus.llm.language import ORDER, ContextTree, LanguageModel, grams, predict_languages_query, predicted_languages


def plain_bits(train, text):
    """Code length of ``text`` from counts kept in plain dictionaries."""
    counts = [Counter() for _ in range(ORDER + 1)]
    for t in train:
        data = bytes(ORDER) + t.encode()
        for i in range(ORDER, len(data)):
            for order in range(ORDER + 1):
                counts[order][data[i - order : i + 1]] += 1
    data, bits = bytes(ORDER) + text.encode(), 0.0
    for i in range(ORDER, len(data)):
        for order in range(ORDER, -1, -1):
            after = {g[-1]: n for g, n in counts[order].items() if g[:-1] == data[i - order : i]}
            if not after:
                continue
            total = sum(after.values()) + len(after)
            if data[i] in after:
                bits -= math.log2(after[data[i]] / total)
                break
            bits -= math.log2(len(after) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_tree():
    rng = random.Random(4)
    make = lambda letters: ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(12)]
    trains = {"x": make("aab cé"), "y": make("bcd  e")}
    model = LanguageModel({
        k: ContextTree(*(a.astype(t) for a, t in zip(np.unique(grams(v)[0], return_counts=True), (np.uint64, float))))
        for k, v in trains.items()
    })
    texts = make("abcdeé zq") + ["q"]
    for _ in range(2):
        got = model.lengths(texts)
        for row, text in zip(got, texts):
            assert row == pytest.approx([plain_bits(trains["x"], text), plain_bits(trains["y"], text)], rel=1e-5)


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    got = predict_languages_query(spark, folder).collect()
    assert len(got) == len(truth)
    tested = [r.lang_pred == truth[r.doc_id] for r in got if r.held_out]
    assert sum(tested) > 0.97 * len(tested)


def test_odd_rows(spark):
    """Missing texts and languages, texts without letters, repeated rows, a clashing column."""
    rows = [(i, "the cat and the dog " * 3, "en", 1) for i in range(9)] + [(20 + i, "der Hund und die Katze", "de", 1) for i in range(9)]
    rows += [(None, None, "en", 1), (40, "", None, 1), (43, "½ ² Ⅷ", None, 1), (41, "12 34 !", "en", 1), (41, "12 34 !", "en", 1), (42, "the dog " * 90000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = [(r.doc_id, r.lang_pred) for r in predicted_languages(docs).collect()]
    assert len(got) == len(rows)
    assert {(None, "und"), (40, "und"), (41, "und"), (43, "und"), (42, "en"), (0, "en"), (20, "de")} <= set(got)
    assert predicted_languages(docs.limit(0)).count() == 0
