"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from vagus.llm import copies

# Made-up rows: ties, equal rows, nulls, texts that differ in white space only, and one text that most rows share.
ROWS = [
    (5, "a b"), (3, "ab"), (9, "a\tb\n"), (4, "a \v b"), (2, "x"), (2, "x"), (1, "\u00a0x"), (None, "x"), (7, None), (8, ""), (6, " \r\n"),
    (10, "é" * 70_000), (11, "é" * 70_000 + " "), (None, "alone"), (None, "alone"),
] + [(i, "common" + " " * (i % 3)) for i in range(100, 160)]


def plain_groups(rows):
    groups = defaultdict(list)
    for at, (doc_id, text) in enumerate(rows):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, at))
    out = []
    for text, members in groups.items():
        best = min(members)
        for _, unnamed, doc_id, _ in members:
            digest = hashlib.sha256(text.encode()).hexdigest()
            out.append((None if unnamed else doc_id, None if best[1] else best[2], len(members), digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent", [2, 3, 1000])
def test_groups_equal_plain_ones(spark, monkeypatch, frequent):
    """With few and with many texts that count as frequent."""
    monkeypatch.setattr(copies, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, t, "a", 0) for i, t in ROWS], "doc_id long, text string, digest string, row int").repartition(5)
    got = copies.copy_groups(docs).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == plain_groups(ROWS)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_frequent_texts_are_found(spark):
    """A text with a third of the rows is settled by broadcast, others are not."""
    rows = spark.range(30_000).selectExpr(
        "id as doc_id", "0 as chars", "unhex(sha2(if(id % 3 = 0, 'hot', string(id)), 256)) as digest", "id as row"
    )
    found = copies.frequent_winners(rows).collect()
    assert [(r.group_size, r.keep_id) for r in found] == [(10_000, 0)]


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(i, t, "de") for i, t in ROWS], "doc_id long, text string, lang string")
    left = copies.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "101", "11", "2", "4", "6", "None"]
    assert copies.copy_groups(docs.limit(0)).count() == copies.without_copies(docs.limit(0)).count() == 0
