"""The masked model: its gradient, its use of context, and odd rows."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from vagus.llm.masked_lm import (
    KNOWN,
    RARE,
    learn,
    learn_words,
    log_likelihood,
    new_weights,
    numbered,
    scored_documents,
    with_likelihood,
    words_of,
)


def test_probabilities_add_up_and_learning_uses_both_sides():
    """A drawn text in which the neighbours on both sides together determine the word."""
    rng = np.random.default_rng(0)
    a, b = rng.integers(1, 4, 6000), rng.integers(1, 4, 6000)
    ids = np.stack([a, 70 + 3 * a + b, 200 + b], 1).ravel().astype(np.int16)
    ids = np.concatenate([[0, 0], ids, [0, 0]]).astype(np.int16)
    weights = new_weights()
    memory = {k: np.full_like(v, 1e-2) for k, v in weights.items()}
    total = sum(np.exp(log_likelihood(weights, np.array([0, 5, w, 9, 0], np.int16))[2]) for w in range(1, 4096))
    assert 0.9 < total < 1.0001
    for _ in range(40):
        learn(weights, memory, ids)
    middle = log_likelihood(weights, ids)[3:-2:3]
    assert middle.mean() > -0.5  # one side alone leaves three choices, about -1.1


def test_scores_of_documents(spark):
    """Regular sentences, the same words shuffled, and odd rows."""
    rng = np.random.default_rng(1)
    good = lambda: " ".join(f"the {rng.choice(['cat', 'dog'])} sat on a {rng.choice(['mat', 'rug'])} ." for _ in range(30))
    rows = [(i, good(), "x") for i in range(1500)]
    mixed = good().split()
    rng.shuffle(mixed)
    rows += [(9000, " ".join(mixed), "x"), (9001, None, "x"), (None, "", "x"), (9002, "the cat " * 30000, "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in scored_documents(docs).collect()}
    assert got[9000].per_word < got[1].per_word - 1
    assert got[1].log_likelihood == pytest.approx(got[1].per_word * 210) and got[1].n_words == 210
    assert (got[9001].n_words, got[9001].log_likelihood, got[None].per_word) == (0, 0, None)
    assert scored_documents(docs.limit(0)).count() == 0


def test_numbers_of_words():
    ids, sizes = numbered([words_of(t) for t in ("A b", None, "zzz")], {"a": 1, "b": 2})
    assert ids[:8].tolist() == [0, 0, 1, 2, 0, 0, 0, 0] and sizes.tolist() == [2, 0, 1] and ids[8] > 3800


@pytest.mark.parametrize("common", [0, 900, 200_000])
def test_rare_words_count_with_their_own_frequency(spark, common):
    """Against plain counting, wherever the counts of rare words are looked up; one text has words the corpus lacks."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"W{int(k)}é" for k in rng.exponential(3000, 400)) for _ in range(80)] + ["x" * 500 + " w1é", None, ""]
    words = learn_words(spark.createDataFrame([(t,) for t in texts], "text string"), common)
    counts = Counter(w for t in texts for w in words_of(t))
    assert len(words.known) == KNOWN < len(counts) and len(words.common) <= common
    rare = Counter({w: n for w, n in counts.items() if w not in words.known})
    number = lambda w: zlib.crc32(w.encode()) % RARE
    size = Counter()
    for w, n in rare.items():
        size[number(w)] += n + 1
    asked = [*texts, "never seen w1é w1é"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], "doc_id long, text string, n_words string")
    weights = new_weights()
    got = {r.doc_id: r for r in with_likelihood(rows, words, weights).collect()}
    for i, text in enumerate(asked):
        split = words_of(text)
        want = log_likelihood(weights, numbered([split], words.known)[0]).sum()
        want += sum(math.log((rare[w] + 1) / (size[number(w)] + 1)) for w in split if w not in words.known)
        assert (got[i].n_words, got[i].log_likelihood) == (len(split), pytest.approx(want, rel=1e-5))
