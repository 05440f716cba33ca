"""Vector groups against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from vagus.llm import embeddings
from vagus.llm.embeddings import vector_groups


@pytest.mark.parametrize("copy_cost", [0, 512])
def test_groups_equal_all_pairs(spark, monkeypatch, copy_cost):
    """Drawn vectors around a few centres, with copies, scaled copies and unusable ones; in many bands and in one."""
    monkeypatch.setattr(embeddings, "COPY_COST", copy_cost)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    rows = []
    for centre in rng.standard_normal((12, 32)):
        spread = rng.uniform(0.05, 0.5)
        for _ in range(25):
            rows.append((centre + spread * rng.standard_normal(32), int(rng.integers(0, 2))))
    rows += [(rows[3][0], rows[3][1])] * 60 + [(rows[5][0] * 7, rows[5][1])] * 2
    vectors = [[float(np.float32(x)) for x in v] for v, _ in rows]
    labels = [l for _, l in rows]
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf")] * 32, vectors[0], vectors[0][:5]]
    ids = np.arange(len(vectors) + len(odd)) + 3
    table = list(zip(ids.tolist(), vectors + odd, labels + [0, 0, 0, 0, 0, 0, None, 1]))
    got = {r.vec_id: r for r in vector_groups(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(table)
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    root = np.arange(len(x))
    for _ in range(len(x)):
        lower = np.where(linked, root[None], len(x)).min(1)
        if (lower == root).all():
            break
        root = lower
    for i, node in enumerate(ids.tolist()):
        expected = (int(linked[i].sum()) - 1, int(ids[root[i]])) if i < len(x) else (0, node)
        assert (got[node].n_links, got[node].component_id) == expected
        assert got[node].kept == (node == expected[1])


def test_missing_and_repeated_ids(spark):
    """Large ids keep their value beside a missing one; a repeated row links with its copy."""
    one, other = [1.0, 0.0], [0.0, 1.0]
    rows = [(2**53 + 3, one, 1), (2**53 + 1, [2.0, 0.1], 1), (None, [3.0, 0.0], 1), (5, one, 2), (5, one, 2), (None, other, 2)]
    got = vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in got), key=str) == sorted([
        (2**53 + 3, 2, 2**53 + 1, False), (2**53 + 1, 2, 2**53 + 1, True), (None, 2, 2**53 + 1, False),
        (5, 1, 5, True), (5, 1, 5, True), (None, 0, None, True),
    ], key=str)


def test_empty_table(spark):
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
