"""Ranked search against scoring every pair in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from vagus.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, most):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    holding, total = len(counted), sum(sum(c.values()) for _, c in counted)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        asked = {t for i, text in items if i == item for t in plain_terms(text)}
        scores = []
        for doc_id, counts in counted:
            length = 50 + 50 * sum(counts.values()) * holding // total
            score = 0
            for term in asked & counts.keys():
                weight = math.floor(1000 * math.log((2 * holding + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


def test_ranks_equal_plain_ones(spark, monkeypatch):
    """Made-up texts of few words, so that there are many ties; in one and in several blocks of items, with tiny tiles."""
    pick = random.Random(3)
    words = "Alpha beta GAMMA délta É x_y 10 ½ 日本 a-b".split()
    docs = [(2**53 + i, " ".join(pick.choices(words, k=pick.randint(0, 6)))) for i in range(120)]
    docs += [(None, "alpha beta"), (None, None), (5, "beta"), (5, "beta"), (6, "beta " * 50_000), (7, "\u00a0beta")]
    items = [(i, " ".join(pick.choices(words, k=3))) for i in range(9)] + [(20, None), (21, "unseen"), (8, "beta"), (None, "délta")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(3)
    questions = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    for at_once, tile in ((200_000, 4096), (8, 2)):
        monkeypatch.setattr(search, "QUESTION_TERMS_AT_ONCE", at_once)
        monkeypatch.setattr(search, "DOCUMENTS_PER_TILE", 16 * tile)
        got = [tuple(r) for r in search.search_documents(table, questions, 10).collect()]
        assert sorted(got, key=str) == plain_search(docs, items, 10)
    assert search.search_documents(table.limit(0), questions).count() == search.search_documents(table, questions.limit(0)).count() == 0
