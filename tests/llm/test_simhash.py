"""SimHash fingerprints and groups against a plain all-pairs version."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from vagus.llm.blocks import components
from vagus.llm import simhash
from vagus.llm.simhash import close_pairs, fingerprint_links, gray_rank, simhash_groups, without_near_duplicates


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, linked):
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def made_up_texts():
    """Invented word salad: near copies, exact copies, odd spaces and empty texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t ", "One", "one two", "ONE TWO\x1cthree É", "a b c " * 400]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 200))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            base = [*base]
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append("  ".join(base).upper())
    return texts


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "One", "x")]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, code string")).collect()
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    roots = plain_roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert sorted(map(tuple, got)) == sorted((i, f"{prints[i]:016x}", roots[i]) for i, _, _ in rows)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (2, "a  b c D"), (None, "a b c d"), (5, "entirely other words here")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {1, 5, None}


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_survive_small_blocks(spark, monkeypatch):
    """Many codes around few centres, with blocks far smaller than the crowded keys."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 7)
    rng = random.Random(1)
    codes = {rng.getrandbits(64) for _ in range(40)}
    for centre in rng.sample(sorted(codes), 4):
        codes |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}) for _ in range(60)}
    signed = [int(np.uint64(c).astype(np.int64)) for c in codes]
    links = fingerprint_links(spark.createDataFrame([(c,) for c in signed], "code long"))
    got = {r.node: r.root for r in components(links).collect()}
    roots = plain_roots(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {n: got.get(n, n) for n in signed} == roots


def test_index_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**64, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 20), dtype=np.uint64)
    codes = np.concatenate([codes, (codes[:, None] ^ flips).ravel(), (codes[:, None] ^ flips ^ flips[:, ::-1]).ravel()])
    codes = codes[np.argsort(gray_rank(codes))]
    found = {(int(i), int(j)) for a, b in close_pairs(codes, np.array([0]), 3) for i, j in zip(a, b)}
    apart = np.bitwise_count(codes[:, None] ^ codes[None])
    assert found == {(i, j) for i, j in np.argwhere(apart <= 3).tolist() if i < j}
