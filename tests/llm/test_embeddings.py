"""Embedding groups against the full matrix of cosines."""

import tracemalloc

import numpy as np

from geoweft.llm import embeddings
from geoweft.llm.embeddings import embedding_groups, new_pairs, table_shape


def _expected(ids, vectors, threshold=0.9):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= threshold
    root = np.arange(len(ids))
    for _ in ids:
        root = np.where(linked, root[None, :], len(ids)).min(1)
    return {(i, int(n) - 1, ids[r], i == ids[r]) for i, n, r in zip(ids, linked.sum(1), root)}


def test_groups_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    near = np.concatenate([c + 0.25 * rng.standard_normal((12, 16)) for c in centres])
    vectors = np.concatenate([near, np.repeat(near[:2], 30, 0), rng.standard_normal((100, 16))]).astype(np.float32).astype(float)
    ids = list(range(5, 5 + len(vectors)))
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, None), (904, [], None), (905, [1.0, 2.0], 3)]
    rows = [(i, v.tolist(), 7) for i, v in zip(ids, vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component_id int")
    monkeypatch.setattr(embeddings, "MISS", 1e-6)
    expected = _expected(ids, vectors) | {(i, 0, i, True) for i, *_ in odd}
    assert {tuple(r) for r in embedding_groups(df).collect()} == expected
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    assert {tuple(r) for r in embedding_groups(df).collect()} == expected
    assert embedding_groups(df.limit(0)).count() == 0


def test_nearly_all_links_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(3)
    a, b = rng.standard_normal((2, 1500, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    vectors = np.concatenate([a, 0.901 * a + np.sqrt(1 - 0.901**2) * b])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = embedding_groups(df).agg({"n_links": "sum"}).first()[0]
    expected = sum(n for _, n, *_ in _expected(range(len(vectors)), vectors))
    assert 0.99 * expected <= found <= expected


def test_a_full_block_of_close_vectors_needs_little_memory():
    near, blocks = np.ones((1024, 1024), bool), np.zeros(1024, int)
    tracemalloc.start()
    a, b = new_pairs(near, blocks, np.tile(np.arange(1024)[:, None] % 2, 200))
    assert len(a) == 1024 * 512 and tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_tables_grow_with_the_input():
    shapes = [table_shape(n) for n in (1, 10**4, 10**6, 10**9)]
    assert shapes == sorted(shapes) and shapes[-1][0] == 22
