"""Suffix arrays and the removal of repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from vagus.llm import suffixes
from vagus.llm.suffixes import LENGTH, common_prefixes, suffix_array, without_repeats


@pytest.mark.parametrize("letters", [b"ab", b"abcdefgh", b"a", bytes(range(256))])
def test_suffix_array(letters):
    rng = random.Random(len(letters))
    text = bytes(rng.choices(letters, k=700))
    text += text[100:350] + b"\0" + text[:200]
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert sorted(order) == list(range(len(text)))
    cut = [text[i : i + LENGTH] for i in order if i + LENGTH <= len(text)]
    assert cut == sorted(cut)
    whole = np.array([i for i in order if i + LENGTH <= len(text)])
    same = lambda a, b: next((k for k in range(LENGTH) if a[k] != b[k]), LENGTH)
    assert common_prefixes(np.frombuffer(text, np.uint8), whole).tolist()[1:] == [same(a, b) for a, b in zip(cut, cut[1:])]


def plain(docs):
    seen, out = set(), []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            passage = data[i : i + LENGTH]
            if passage in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(passage)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_documents():
    """Invented text: copies, near copies, passages in new surroundings, repeats within a text."""
    rng = random.Random(9)
    salad = lambda n: "".join(rng.choices("abcdé  ", k=n))
    texts = [None, "", "short", "x" * 500, "ab" * 120, salad(99), salad(100)]
    shared = [salad(rng.randint(60, 400)) for _ in range(6)]
    for _ in range(70):
        text = salad(rng.randint(0, 300))
        for _ in range(rng.randint(0, 3)):
            text += rng.choice(shared)[rng.randint(0, 30) :] + salad(rng.randint(0, 50))
        texts.append(text)
    texts += texts[10:20] + [texts[30] + texts[30]]
    return list(enumerate(texts))


@pytest.mark.parametrize("in_lot", [2000, 8])
def test_repeats_equal_a_plain_search(spark, monkeypatch, in_lot):
    monkeypatch.setattr(suffixes, "REGIONS_IN_LOT", in_lot)
    monkeypatch.setattr(suffixes, "BYTES_AT_ONCE", 150 if in_lot == 8 else 1 << 21)
    docs = made_up_documents()
    got = without_repeats(spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, version int")).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == plain(docs)


def test_text_that_fills_a_block(spark):
    """An invented text as long as the bytes taken at once, which repeats a passage of its own, alone in its batch."""
    text = "".join(random.Random(3).choices("abcdefgh", k=suffixes.BYTES_AT_ONCE - 1001))
    text += "-" + text[5000:6000]
    (got,) = without_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (got.n_bytes, got.n_removed, got.n_spans) == (suffixes.BYTES_AT_ONCE, 1000, 1)


def test_odd_rows(spark):
    text = "some words that are long enough to be found again " * 3
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = without_repeats(docs).collect()
    assert len(got) == 5
    removed = {(r.doc_id, r.n_removed) for r in got}
    assert (2, len(text)) in removed and (None, 0) in removed and len({n for d, n in removed if d == 1}) == 1
    assert without_repeats(docs.limit(0)).count() == 0


def test_filtered_texts_are_cut_once(spark):
    docs = spark.createDataFrame([(1, "some words " * 20), (2, None)], "doc_id long, text string")
    kept = without_repeats(docs, with_text=True).where("n_removed < n_bytes or n_bytes = 0")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.n_bytes) for r in kept.collect()) == [(1, 220), (2, 0)]
